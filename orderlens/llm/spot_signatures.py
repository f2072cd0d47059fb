"""Fingerprint documents by spot signatures: what follows common words, compared as sets.

Common short words (the, de, und) stand all over natural prose but not in menus or code, and
an edit moves only those near it. Each content word that directly follows a common word
starts a chain: the common word and the next content words. So does each word after a stretch
of four content words, or else lists and menus had next to no chains. The chains' hashes are
the document's fingerprint. Two fingerprints are compared by Jaccard similarity; where the sets'
lengths alone rule out a given likeness, their elements are not looked at.

All of it is made of built-in column functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import written
from orderlens.session import new_run_dir

CHAIN = 2
STRETCH = 4
ANCHORS = 100
ANCHOR_LETTERS = 5

_WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORDS), F.lit(0))


def common_words(docs: DataFrame, count: int = ANCHORS, letters: int = ANCHOR_LETTERS) -> list[str]:
    """The ``count`` most frequent words of at most ``letters`` letters in all texts."""
    short = F.filter(_words(F.col("text")), lambda w: F.length(w) <= letters)
    top = (
        docs.select(F.explode(short).alias("word")).groupBy("word").count()
        .orderBy(F.desc("count"), "word").limit(count)
    )
    return sorted(row["word"] for row in top.collect())


def spots(text: Column, anchors: list[str], chain: int = CHAIN) -> Column:
    """The fingerprint of a text: a sorted array of distinct 32-bit hashes, never empty.

    The first content word counts as following a common word. A text without content words
    is its words' hash; null counts as empty. Equal texts have equal fingerprints.
    """

    def chains(words: Column) -> Column:
        places = F.filter(
            F.transform(words, lambda w, i: F.when(~w.isin(anchors), i)), lambda i: i.isNotNull()
        )

        def hashed(at: Column) -> Column:
            starts = F.filter(
                F.transform(at, lambda i, j: F.when(
                    (j == 0) | (F.get(at, j - 1) != i - 1) | (F.get(at, j - STRETCH) == i - STRETCH), j
                )),
                lambda j: j.isNotNull(),
            )
            return F.transform(starts, lambda j: F.hash(
                F.get(words, F.get(at, j) - 1), *(F.get(words, F.get(at, j + k)) for k in range(chain))
            ))

        return _let(places, lambda at: F.when(F.size(at) > 0, hashed(at)).otherwise(F.array(F.hash(words))))

    return F.sort_array(F.array_distinct(_let(_words(text), chains)))


def digest(fingerprint: Column) -> Column:
    """A short name of a fingerprint; equal for equal fingerprints only."""
    return F.sha2(F.array_join(fingerprint.cast("array<string>"), ","), 256)


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprints; values under ``least`` count as 0."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    exact = _let(F.size(F.array_intersect(a, b)), lambda both: both / (F.size(a) + F.size(b) - both))
    return F.when(small < large * least, 0.0).otherwise(
        _let(exact, lambda value: F.when(value >= least, value).otherwise(0.0))
    )


def fingerprints(docs: DataFrame, anchors: list[str], path: str) -> tuple[DataFrame, DataFrame]:
    """Write the documents' fingerprints under ``path``: who has which, and each one's spots once.

    Returns ``doc_id`` and ``fingerprint``, and ``fingerprint`` and ``spots``. However many copies
    a document has, its spots are stored and compared once.
    """
    marked = written(docs.select("doc_id", spots(F.col("text"), anchors).alias("spots")).withColumn(
        "fingerprint", digest(F.col("spots"))
    ), f"{path}/documents")
    members = marked.select("doc_id", "fingerprint")
    return members, written(marked.groupBy("fingerprint").agg(F.first("spots").alias("spots")), f"{path}/fingerprints")


def find_similar(queries: DataFrame, docs: DataFrame, least: float = 0.5, often: int = 1000) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Find all documents that are at least ``least`` alike to one of ``queries``, by fingerprints.

    Both tables need ``doc_id`` and ``text``. Returns three tables: pairs (``query``, ``found``,
    ``likeness``) of different or equal fingerprints, and the members (``doc_id``,
    ``fingerprint``) of the queries' and of the documents' fingerprints. No pair is missed.

    Fingerprints are partitioned by their length, so that two similar ones lie in the same or in
    neighbouring partitions. Similar ones also share a spot among the first few of each, in any
    order that is the same for all; spots that more than one fingerprint in ``often`` has come
    last, so that they bring few candidates together. There are at most ``often`` times as
    many such spots as a fingerprint has on average.
    """
    root = new_run_dir(docs.sparkSession, "similar")
    anchors = common_words(docs)
    members, corpus = fingerprints(docs, anchors, f"{root}/corpus")
    asking, asked = fingerprints(queries, anchors, f"{root}/queries")
    spot = F.explode("spots").alias("spot")
    frequent = written(
        corpus.select(spot).groupBy("spot").count().where(F.col("count") * often > corpus.count()).select("spot", F.lit(True).alias("often")),
        f"{root}/frequent",
    )

    def firsts(prints: DataFrame) -> DataFrame:
        """The spots that a similar fingerprint must share one of, with size and length partition."""
        size = F.size("spots")
        ranked = prints.select("fingerprint", size.alias("size"), spot).join(F.broadcast(frequent), "spot", "left").groupBy(
            "fingerprint", "size"
        ).agg(F.sort_array(F.collect_list(F.struct(F.coalesce("often", F.lit(False)).alias("often"), "spot"))).alias("ranked"))
        # A little less than the exact share, so that rounding cannot cut a spot too many.
        needed = F.ceil(F.col("size") * least - 1e-9)
        return ranked.select(
            "fingerprint", "size", F.floor(F.log("size") / -math.log(least) + 1e-9).alias("part"),
            F.explode(F.slice("ranked.spot", F.lit(1), (F.col("size") - needed + 1).cast("int"))).alias("spot"),
        )

    near = F.explode(F.sequence(F.col("part") - 1, F.col("part") + 1)).alias("part")
    wanted = firsts(asked).select(F.col("fingerprint").alias("query"), F.col("size").alias("wanted"), near, "spot")
    fits = (F.col("size") >= F.col("wanted") * least - 1e-9) & (F.col("wanted") >= F.col("size") * least - 1e-9)
    pairs = wanted.join(firsts(corpus), ["part", "spot"]).where(fits).select("query", F.col("fingerprint").alias("found")).distinct()
    compared = pairs.join(asked.select(F.col("fingerprint").alias("query"), F.col("spots").alias("a")), "query").join(
        corpus.select(F.col("fingerprint").alias("found"), F.col("spots").alias("b")), "found"
    ).select("query", "found", likeness(F.col("a"), F.col("b"), least).alias("likeness"))
    return compared.where(F.col("likeness") >= least), asking, members


def compare_versions(versions: DataFrame, corpus: DataFrame, least: float = 0.02) -> DataFrame:
    """Compare each document with an edited version of it and with the document after it.

    ``versions`` needs ``doc_id``, ``text``, ``edited_text`` and ``next_id``; ``corpus`` is
    the table whose texts name the common words. Returns both fingerprints' digests
    (``fingerprint``, ``edited_fingerprint``), their likeness ``near_edited``, and
    ``near_next``, the document's likeness to its next one (null where ``next_id`` names no
    row), with the text's length and the edited text's checksum. Ids must not repeat. Only
    fingerprints, not texts, move to be compared.
    """
    anchors = common_words(corpus)
    marked = versions.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("next_id").cast("long").alias("next_id"),
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"),
        spots(F.col("text"), anchors).alias("spots"), spots(F.col("edited_text"), anchors).alias("edited"),
    )
    near = likeness(F.col("spots"), F.col("edited"), least).alias("near_edited")
    marked = written(
        marked.select(
            "doc_id", "next_id", "n_chars", "edited_sha256", digest(F.col("spots")).alias("fingerprint"),
            digest(F.col("edited")).alias("edited_fingerprint"), near, "spots",
        ),
        f"{new_run_dir(versions.sparkSession, 'spots')}/marked",
    )
    other = marked.select(F.col("doc_id").alias("next_id"), F.col("spots").alias("next_spots"))
    return marked.join(other, "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited",
        likeness(F.col("spots"), F.col("next_spots"), least).alias("near_next"),
    )
