"""Near-duplicate documents: HyperMinHash registers, banding, estimates, exact checks.

1. Each text becomes its set of word shingles. Texts with equal sets form one class, and
   only the class's smallest document goes on, so exact copies never meet each other.
2. A shingle's hash picks one of 350 buckets; a bucket keeps its smallest value, stored as
   a leading-zero count and ten mantissa bits (16 bits). A bucket without a shingle borrows
   from another one, in an order that all documents share.
3. The registers are cut into 50 bands of 7. Documents that agree in a whole band are
   compared. At a similarity of 0.8 a pair misses every band about once in 100,000 times.
4. Agreeing registers, corrected for chance agreements, estimate the similarity. Pairs far
   below the threshold stop here; all others are decided by their full shingle sets.

Within a band group not every pair is compared. Each pass compares the members with one
pivot (then with more and more), skips pairs that earlier links already connect, and retires
the pivots. That links groups of copies at the cost of one comparison per member.

What is left after two passes are documents that share much, but too little, with many
others, such as a long passage that thousands quote. They are grouped anew by their rarest
shingles: two sets that reach the threshold must share one of these, and a common passage is
not among them. For the smaller set it is even one of about half as many, its core; only
documents with a shingle in their core are pivots of its group. The passes go on over these
groups until all are connected or used up, so no link between unconnected documents is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import components
from orderlens.llm.tables import map_batches, read, written
from orderlens.llm.words import ALNUM, NOT_SPACE, Words, grams, hash_words, mix
from orderlens.session import new_run_dir

BANDS, ROWS = 50, 7
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
#: Estimates this far below the threshold (over four standard errors) need no exact check.
MARGIN = 0.1
#: Passes over the band groups before the rest is grouped by rare shingles.
BAND_PASSES = 2
#: Counters that tell rare shingles from common ones; shingles may share one.
COUNTERS = 1 << 18
#: Columns of a member of a group.
MEMBER = ["band", "doc_id", "core", "size", "most"]

_EMPTY = np.uint32(0xFFFFFFFF)
#: For each bucket (column), the order in which it asks the others for a value.
_DONORS = np.random.Generator(np.random.PCG64(7)).permuted(
    np.tile(np.arange(REGISTERS), (REGISTERS, 1)), axis=1
).T.copy()


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of all rows, and where each row's begin.

    A row of fewer than ``size`` words has its whole sequence as one shingle.
    """
    counts = np.diff(words.start)
    whole = [grams(words, k)[0] for k in range(1, size + 1)]
    sets = []
    for first, n in zip(words.start[:-1], counts):
        if n >= size:
            s = np.sort(whole[-1][first : first + n - size + 1])
            sets.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif n:
            sets.append(whole[n - 1][first : first + 1] ^ np.uint64(n))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets])))


def registers(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of 16-bit registers per shingle set; rows of empty sets stay without meaning."""
    rows = len(starts) - 1
    h = mix(shingles ^ np.uint64(0x9E3779B97F4A7C15))
    bucket = ((h & np.uint64(0xFFFFFFFF)) * np.uint64(REGISTERS)) >> np.uint64(32)
    low = np.full(rows * REGISTERS, _EMPTY, np.uint32)
    row = np.repeat(np.arange(rows), np.diff(starts))
    np.minimum.at(low, row * REGISTERS + bucket.astype(np.int64), (h >> np.uint64(32)).astype(np.uint32))
    own = low.reshape(rows, REGISTERS)
    full = own.copy()
    holes = np.flatnonzero((low == _EMPTY) & np.repeat(np.diff(starts) > 0, REGISTERS))
    for donor in _DONORS:
        if not len(holes):
            break
        r, c = np.divmod(holes, REGISTERS)
        value = own[r, donor[c]]
        full[r, c] = value
        holes = holes[value == _EMPTY]
    # A float's exponent is 31 less the leading zeros; its first mantissa bits follow.
    bits = (full.astype(np.float64) + 1).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    return (bits - np.uint64(1023 << MANTISSA_BITS)).astype(np.uint16)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers, less the agreements that chance explains."""
    chance = 1 / (3 * 2**MANTISSA_BITS)
    return np.maximum(((a == b).mean(axis=1) - chance) / (1 - chance), 0)


def _signatures(docs: DataFrame, size: int, letters: np.ndarray) -> DataFrame:
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, starts = shingle_sets(hash_words(batch["text"], letters), size)
        sums = np.concatenate(([0], np.cumsum(mix(shingles), dtype=np.uint64))).astype(np.uint64)
        more = np.concatenate(([0], np.cumsum(mix(~shingles), dtype=np.uint64))).astype(np.uint64)
        raw = np.concatenate(
            [registers(shingles[starts[i] : starts[min(i + 500, len(starts) - 1)]], starts[i : i + 501] - starts[i])
             for i in range(0, len(starts) - 1, 500)]
        )
        return pa.record_batch({
            "doc_id": batch["doc_id"],
            "n_shingles": pa.array(np.diff(starts), pa.int64()),
            "set_a": (sums[starts[1:]] - sums[starts[:-1]]).view(np.int64),
            "set_b": (more[starts[1:]] - more[starts[:-1]]).view(np.int64),
            "registers": pa.array([r.tobytes() for r in raw], pa.binary()),
        })

    return map_batches(docs, work, "doc_id long, n_shingles long, set_a long, set_b long, registers binary")


def _estimated(pairs: DataFrame, signatures: DataFrame, floor: float) -> DataFrame:
    """Pairs whose registers agree often enough to need an exact check."""
    side = lambda c: signatures.select(F.col("doc_id").alias(c), F.col("registers").alias(f"r{c}"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
        return batch.select(["a", "b"]).filter(pa.array(estimate(a, b) >= floor))

    return map_batches(pairs.join(side("a"), "a").join(side("b"), "b"), work, "b long, a long").select("a", "b")


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, letters: np.ndarray, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the threshold."""
    side = lambda c: docs.select(F.col("doc_id").alias(c), F.col("text").alias(f"t{c}"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        (x, at_x), (y, at_y) = (shingle_sets(hash_words(batch[c], letters), size) for c in ("ta", "tb"))
        keep = []
        for i in range(batch.num_rows):
            s, t = x[at_x[i] : at_x[i + 1]], y[at_y[i] : at_y[i + 1]]
            both = len(np.intersect1d(s, t, assume_unique=True))
            keep.append(both > 0 and 100 * both >= percent * (len(s) + len(t) - both))
        return batch.select(["a", "b"]).filter(pa.array(keep))

    return map_batches(pairs.join(side("a"), "a").join(side("b"), "b"), work, "b long, a long").select("a", "b")


def _shingle_counts(docs: DataFrame, size: int, letters: np.ndarray) -> np.ndarray:
    """How many shingles fall on each of a fixed number of counters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            shingles = shingle_sets(hash_words(batch["text"], letters), size)[0]
            total += np.bincount((shingles & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.record_batch({"counter": pa.array(used), "n": pa.array(total[used])})

    counts = np.zeros(COUNTERS, np.int64)
    sums = docs.select("text").mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    found = sums.toArrow()
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def _rare_shingles(docs: DataFrame, size: int, letters: np.ndarray, percent: int) -> DataFrame:
    """Group documents by their rarest shingles, as many as a linked document cannot all lack."""
    counts = _shingle_counts(docs, size, letters)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, starts = shingle_sets(hash_words(batch["text"], letters), size)
        sizes = np.diff(starts)
        row = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((shingles, counts[(shingles & np.uint64(COUNTERS - 1)).astype(np.int64)], row))
        rank = np.arange(len(row)) - starts[row]
        few = sizes - (percent * sizes + 99) // 100 + 1
        core = sizes - (2 * percent * sizes + 99 + percent) // (100 + percent) + 1
        take = rank < few[row]
        return pa.record_batch({
            "band": pa.array(shingles[order][take].view(np.int64)),
            "doc_id": batch["doc_id"].take(pa.array(row[take])), "core": pa.array((rank < core[row])[take]),
            "size": pa.array(sizes[row][take]), "most": pa.array((sizes[row] - rank)[take]),
        })

    return map_batches(docs, work, "band long, doc_id long, core boolean, size long, most long")


def _within_reach(percent: int) -> Column:
    """Whether a member's and the pivot's sets can reach the threshold, by their sizes alone.

    ``most`` is how many shingles a member can share with another one of its group: all it has,
    or in a group of a rare shingle, that one and those behind it. (Two sets that share an
    earlier one also meet in that one's group.)
    """
    both = F.least("most", "pivot.most")
    return both * 100 >= (F.col("size") + F.col("pivot.size") - both) * percent


def _shared(members: DataFrame) -> DataFrame:
    """Members of groups that hold a possible pivot and another document."""
    return _several(members, "doc_id")


def _several(members: DataFrame, column: str) -> DataFrame:
    groups = members.groupBy("band").agg(F.min(column).alias("x"), F.max(column).alias("y"), F.max("core").alias("core"))
    return members.join(groups.where("x < y and core").select("band"), "band", "left_semi")


def _unlike(members: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Members, with their labels, of groups that links do not connect yet."""
    if labels is None:
        return members.withColumn("label", F.col("doc_id"))
    live = members.join(labels, members.doc_id == labels.node, "left").select(
        *MEMBER, F.coalesce("component", "doc_id").alias("label")
    )
    return _several(live, "label")


def near_duplicates(
    docs: DataFrame, shingle: int = 5, percent: int = 80, letters: np.ndarray = ALNUM
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest document that links
    lead to, itself included) and ``kept`` (whether that is this document). A null or empty
    text has no shingles and is linked with nothing. Rows that share a ``doc_id`` stand for
    one document: a link of one is a link of all. A null ``doc_id`` gets no component and is
    kept. An empty table gives an empty result.
    """
    folder = new_run_dir(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = written(_signatures(docs, shingle, letters), f"{folder}/signatures")
    known = signed.where("n_shingles > 0 and doc_id is not null")
    alike = ["set_a", "set_b", "n_shingles"]
    classes = written(known.groupBy(*alike).agg(F.min("doc_id").alias("first")), f"{folder}/classes")
    firsts = known.join(classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")

    bands = firsts.select(
        F.explode(F.transform(
            F.sequence(F.lit(0), F.lit(BANDS - 1)),
            lambda b: F.xxhash64(b, F.substring("registers", b * (2 * ROWS) + 1, F.lit(2 * ROWS))),
        )).alias("band"),
        "doc_id", F.lit(True).alias("core"), F.col("n_shingles").alias("size"), F.col("n_shingles").alias("most"),
    )
    members = written(_shared(bands), f"{folder}/members")
    labels = links = None
    turn, pivots_each = 0, 1
    texts = docs
    while True:
        here = f"{folder}/turn={turn}"
        live = written(_unlike(members, labels), f"{here}/live")
        if turn == BAND_PASSES:
            # From here on, only these texts are read.
            texts = written(docs.join(live.select("doc_id").distinct(), "doc_id", "left_semi"), f"{folder}/rest")
            rare = _rare_shingles(texts, shingle, letters, percent)
            live = written(_unlike(written(_shared(rare), f"{folder}/rare"), labels), f"{folder}/rare-live")
            pivots_each = 16
        pivots = live.where("core").groupBy("band", F.pmod(F.hash("doc_id"), F.lit(pivots_each)).alias("part")).agg(
            F.min(F.struct("doc_id", "size", "most", "label")).alias("pivot")
        ).select("band", "pivot")
        pairs = written(
            live.join(pivots, "band").where("label <> pivot.label").where(_within_reach(percent))
            .select(F.least("doc_id", "pivot.doc_id").alias("a"), F.greatest("doc_id", "pivot.doc_id").alias("b"))
            .distinct(),
            f"{here}/pairs",
        )
        if pairs.isEmpty() and (turn >= BAND_PASSES or live.isEmpty()):
            break
        likely = written(_estimated(pairs, known.select("doc_id", "registers"), percent / 100 - MARGIN), f"{here}/likely")
        found = written(_confirmed(likely, texts, shingle, letters, percent).distinct(), f"{here}/links")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            labels = components(links, f"{here}/components")
        members = live.join(
            pivots.select("band", "pivot.doc_id", "pivot.size", "pivot.most"), ["band", "doc_id", "size", "most"], "left_anti"
        ).select(*MEMBER)
        pivots_each *= 4 if turn < BAND_PASSES else 64
        turn += 1

    groups = classes
    if labels is not None:
        groups = classes.join(labels, classes["first"] == labels.node, "left").select(
            *alike, F.coalesce("component", "first").alias("first")
        )
    return (
        signed.select("doc_id", *alike).join(groups, alike, "left")
        .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` by pairs of words that white space separates."""
    return near_duplicates(read(spark, folder, "documents"), shingle=2, letters=NOT_SPACE)
