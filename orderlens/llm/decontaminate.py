"""Find benchmark passages inside documents by winnowed word fingerprints.

A benchmark item is the set of its windows: every run of 13 words, or the whole item when it
is shorter. A window's fingerprint is the smallest hash among the runs of 5 words inside it,
so a document that holds the window holds the fingerprint too, whatever stands around it.

One pass over the documents slides the same windows and keeps one record per stretch of
windows with the same smallest hash. Those records are joined with the benchmark's
fingerprints; the windows of matching records are then compared in full, which extends each
hit to every shared window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import lists, map_batches, passes, read, sieve, written
from orderlens.llm.words import Words, grams, hash_words, mix
from orderlens.session import new_run_dir

GRAM = 5


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every run of ``size`` words: its fingerprint, its full hash, whether one row holds it."""
    whole, inside = grams(words, size)
    k = min(GRAM, size)
    small = grams(words, k)[0]
    low = small
    if size > k and len(whole):
        low = np.lib.stride_tricks.sliding_window_view(small, size - k + 1).min(axis=1)
    salt = np.uint64(size)
    return mix(low ^ salt), mix(whole ^ salt), inside


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = hash_words(batch["text"])
        counts = np.diff(words.start)
        row, size, print_, full = [], [], [], []
        for n in np.unique(np.minimum(counts, window)):
            if n == 0:
                continue
            low, whole, inside = _windows(words, int(n))
            owner = np.repeat(np.arange(len(counts)), counts)[: len(whole)]
            take = inside & (np.minimum(counts[owner], window) == n)
            row.append(owner[take])
            size.append(np.full(take.sum(), n))
            print_.append(low[take])
            full.append(whole[take])
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
        return pa.record_batch({
            "item_id": batch["item_id"].take(pa.array(join(row, np.int64))),
            "size": pa.array(join(size, np.int32)),
            "fingerprint": pa.array(join(print_, np.uint64).view(np.int64)),
            "window": pa.array(join(full, np.uint64).view(np.int64)),
        })

    return map_batches(items, work, "item_id string, size int, fingerprint long, window long")


def _document_stretches(docs: DataFrame, sizes: list[int], flags: np.ndarray) -> DataFrame:
    """Per document: its words, and the stretches of windows whose fingerprint passes the sieve."""
    kind = pa.struct([("size", pa.int32()), ("start", pa.int64()), ("fingerprint", pa.int64()), ("windows", pa.list_(pa.int64()))])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = hash_words(batch["text"])
        counts = np.diff(words.start)
        owner = np.repeat(np.arange(len(counts)), counts)
        found = []
        for size in sizes:
            low, whole, inside = _windows(words, size)
            at = np.flatnonzero(inside & passes(flags, low))
            if not len(at):
                continue
            new = np.concatenate(([True], (np.diff(at) != 1) | (low[at[1:]] != low[at[:-1]]) | (owner[at[1:]] != owner[at[:-1]])))
            begin = np.flatnonzero(new)
            found.append((
                owner[at[begin]], np.full(len(begin), size), at[begin] - words.start[owner[at[begin]]],
                low[at[begin]].view(np.int64), np.diff(np.append(begin, len(at))), whole[at].view(np.int64),
            ))
        if found:
            row, size, start, low, length, full = (np.concatenate(x) for x in zip(*found))
            spans = lists(full, np.concatenate(([0], np.cumsum(length))))
            order = np.argsort(row, kind="stable")
            parts = [pa.array(size.astype(np.int32)), pa.array(start), pa.array(low), spans]
            flat = pa.StructArray.from_arrays([p.take(pa.array(order)) for p in parts], fields=list(kind))
            ends = np.searchsorted(row[order], np.arange(len(counts) + 1))
        else:
            flat, ends = pa.array([], kind), np.zeros(len(counts) + 1, np.int64)
        return pa.record_batch({
            "doc_id": batch["doc_id"], "mark": batch["mark"],
            "n_words": pa.array(counts, pa.int64()), "stretches": lists(flat, ends),
        })

    return map_batches(
        docs, work,
        "doc_id long, mark long, n_words long, "
        "stretches array<struct<size:int,start:long,fingerprint:long,windows:array<long>>>",
    )


def _covered(spans) -> F.Column:
    """Words inside any of the sorted ``spans`` (start, end)."""
    return F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(s["end"] - F.greatest(s["start"], done["upto"]), F.lit(0))).alias("n"),
            F.greatest(s["end"], done["upto"]).alias("upto"),
        ),
        lambda done: done["n"],
    )


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """How much of each document stands in ``items``: one row per document row.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``; other columns
    are ignored. Returns ``doc_id``, ``mark`` (a hash of the text, which tells apart rows that
    share a ``doc_id``), ``n_words``, ``n_hit`` (words inside any shared window), ``items``
    (sorted distinct ids, as text) and ``contaminated``: some word is hit and the hit words
    are at least one in ``share``. Null and empty texts have no words and no windows. An item
    without id counts for the hit words but is not listed. Repeated items count once.
    """
    folder = new_run_dir(docs.sparkSession, "benchmark-overlap")
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    windows = written(_item_windows(items, window).distinct(), f"{folder}/windows")
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())  # at most `window` numbers
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("mark"), "text")
    scanned = written(
        _document_stretches(texts, sizes, sieve(windows, "fingerprint")), f"{folder}/documents"
    )
    row = ["doc_id", "mark"]
    near = scanned.select(*row, F.explode("stretches").alias("s")).select(*row, "s.*")
    near = near.join(windows.select("fingerprint").distinct(), "fingerprint", "left_semi")
    hits = written(
        near.select(*row, "size", "start", F.posexplode("windows").alias("i", "window"))
        .join(windows.select("window").distinct(), "window", "left_semi")
        .select(*row, "window", (F.col("start") + F.col("i")).alias("start"), (F.col("start") + F.col("i") + F.col("size")).alias("end")),
        f"{folder}/hits",
    )
    key = F.struct(*row).alias("key")  # equal also where the id is null
    words = hits.groupBy(key).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    named = (
        hits.select(*row, "window").distinct().join(windows.select("window", "item_id"), "window")
        .groupBy(key).agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    found = words.join(named, "key").select("key", _covered(F.col("spans")).alias("hit"), "items")
    n_hit = F.coalesce("hit", F.lit(0).cast("long"))
    return scanned.withColumn("key", key).join(found, "key", "left").select(
        *row, "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * share >= F.col("n_words"))).alias("contaminated"),
    )


def document_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of every row of ``documents`` with ``benchmark``, with a digest of the items found."""
    found = benchmark_overlap(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "items",
    )
