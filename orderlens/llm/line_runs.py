"""Drop lines that many documents share, counted in levelled sorted runs of line hashes.

Documents arrive in batches. A batch's line hashes, with the number of its documents that
hold each, become one sorted run. Lines that a run already shows to be common need no more
counting, so a new batch first anti-joins them away. When a level has collected ``fanout``
runs they are merged into one run of the next level; a table of n batches thus keeps about
log(n) runs per level, and each hash is rewritten once per level.

Lines are compared by 64-bit hashes of their keys: the line without white space at its ends,
ASCII letters in lower case. Lines whose key is empty are never dropped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import lists, map_batches, read, unused_name, written
from orderlens.llm.words import NOT_SPACE, hash_spans, lower, mix, utf8
from orderlens.session import new_run_dir

NEWLINE = 10


class LineRuns:
    """Sorted runs of (``line``, ``docs``) under ``folder``, by level."""

    def __init__(self, folder: str, least: int, fanout: int = 4) -> None:
        self.folder, self.least, self.fanout = folder, least, fanout
        self.levels: list[list[DataFrame]] = []
        self._made = 0

    def _run(self, counts: DataFrame) -> DataFrame:
        self._made += 1
        return written(counts.sortWithinPartitions("line"), f"{self.folder}/run={self._made}")

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Count a batch: ``lines`` has one row per document and distinct line."""
        counts = lines.groupBy("line").agg(F.count("*").alias("docs"))
        for run in self._runs():
            common = run.where(F.col("docs") >= self.least).select("line")
            counts = counts.join(common.hint("merge"), "line", "left_anti")
        self._push(self._run(counts), 0)

    def _push(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            merged, self.levels[level] = self._run(self._merged(self.levels[level])), []
            self._push(merged, level + 1)

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        every = runs[0]
        for run in runs[1:]:
            every = every.union(run)
        return every.groupBy("line").agg(F.sum("docs").alias("docs"))

    def common(self) -> DataFrame:
        """Lines that at least ``least`` documents of all batches hold."""
        return self._merged(self._runs()).where(F.col("docs") >= self.least).select("line")


def _lines(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all rows; each line's first byte, end, key hash (0: empty key) and row."""
    raw, rows = utf8(column)
    cuts = np.flatnonzero(raw == NEWLINE)
    first = np.sort(np.concatenate((rows[:-1], cuts + 1)), kind="stable")
    row = np.repeat(np.arange(len(rows) - 1), np.diff(np.searchsorted(cuts, rows)) + 1)
    # A row that follows a final newline starts where that row's last, empty line does.
    last = np.append(row[1:] != row[:-1], True)
    end = np.where(last, rows[row + 1], np.append(first[1:], 0) - 1)
    solid = np.flatnonzero(NOT_SPACE[raw])
    a, b = np.searchsorted(solid, first), np.searchsorted(solid, end)
    some = np.flatnonzero(a < b)
    key = np.zeros(len(first), np.uint64)
    begin = solid[a[some]]
    key[some] = hash_spans(lower(raw), begin, solid[b[some] - 1] + 1 - begin)
    return raw, first, end, key, row


def _line_sets(docs: DataFrame, batches: int) -> DataFrame:
    """Per document its distinct line hashes; scan tasks are dealt over ``batches`` batches."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        *_, key, row = _lines(batch["text"])
        order = np.lexsort((key, row))
        key, row = key[order], row[order]
        new = np.append(True, (key[1:] != key[:-1]) | (row[1:] != row[:-1])) & (key != 0)
        arrival = TaskContext.get().partitionId() % batches
        return pa.record_batch({
            "doc_id": batch["doc_id"], "mark": batch["mark"],
            "lines": lists(key[new].view(np.int64), np.searchsorted(row[new], np.arange(batch.num_rows + 1))),
            "batch": pa.array(np.full(batch.num_rows, arrival, np.int32)),
        })

    return map_batches(docs, work, "doc_id long, mark long, lines array<long>, batch int")


def _without(docs: DataFrame, listed: str) -> DataFrame:
    """Cut the lines whose keys column ``listed`` holds out of its text and count all and cut lines."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        raw, first, end, key, row = _lines(batch["text"])
        drop = batch[listed]
        size = drop.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        # A hash counts for its own row only, so the row is mixed into what is looked up.
        named = drop.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        named = named ^ mix(np.repeat(np.arange(len(size)), size).astype(np.uint64))
        gone = (key != 0) & np.isin(key ^ mix(row.astype(np.uint64)), named)
        kept = np.flatnonzero(~gone)
        more = np.append(row[kept][1:] == row[kept][:-1], False) if len(kept) else np.zeros(0, bool)
        # Mark the bytes to keep: each kept line, and its newline when another kept line follows.
        step = np.zeros(len(raw) + 2, np.int8)
        np.add.at(step, first[kept], 1)
        np.add.at(step, end[kept], -1)
        mask = np.cumsum(step[: len(raw)], dtype=np.int8).astype(bool)
        data = raw.copy()
        mask[end[kept[more]]] = True
        data[end[kept[more]]] = NEWLINE
        length = np.bincount(row[kept], weights=end[kept] - first[kept] + more, minlength=batch.num_rows).astype(np.int64)
        offsets = np.concatenate(([0], np.cumsum(length)))
        text = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets), pa.py_buffer(data[mask].tobytes()))
        out = {n: batch[n] for n in batch.schema.names if n != listed}
        out["text"] = text.cast(pa.string())
        out["n_lines"] = pa.array(np.bincount(row, minlength=batch.num_rows))
        out["n_dropped"] = pa.array(np.bincount(row[gone], minlength=batch.num_rows))
        return pa.record_batch(out)

    count = F.lit(0).cast("long")
    return map_batches(docs, work, docs.drop(listed).select("*", count.alias("n_lines"), count.alias("n_dropped")).schema)


def drop_common_lines(docs: DataFrame, least: int = 10, batches: int = 4) -> DataFrame:
    """Remove every line whose key stands in at least ``least`` documents, from all of them.

    ``docs`` needs ``doc_id`` and ``text``. Returns its rows and columns with ``text`` reduced to
    the other lines, joined by newlines, and ``n_lines`` (before) and ``n_dropped``, which
    replace earlier columns of these names. A null text counts as empty, which is one line
    with an empty key.
    Every row is a document of its own, also when ids repeat or are null. A line repeated
    within one document counts once. ``batches`` is the number of parts in which the table
    is counted; it does not change the result.
    """
    folder = new_run_dir(docs.sparkSession, "line-runs")
    docs = docs.drop("n_lines", "n_dropped")
    row, gone = unused_name(docs, "row"), unused_name(docs, "gone")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("mark"), "text")
    sets = written(_line_sets(texts, batches), f"{folder}/sets")
    runs = LineRuns(f"{folder}/runs", least)
    for batch in range(batches):
        runs.add(sets.where(F.col("batch") == batch).select(F.explode("lines").alias("line")))
    common = written(runs.common(), f"{folder}/common")
    drop = (
        sets.select("doc_id", "mark", F.explode("lines").alias("line")).join(common, "line", "left_semi")
        .groupBy("doc_id", "mark").agg(F.collect_set("line").alias("drop"))
        .select(F.struct("doc_id", "mark").alias(row), F.col("drop").alias(gone))
    )
    rows = docs.withColumn(row, F.struct(F.col("doc_id").cast("long"), F.xxhash64("text")))
    return _without(rows.join(drop, row, "left").drop(row), gone)


def document_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text of ``documents`` without lines that ten documents share."""
    kept = drop_common_lines(read(spark, folder, "documents").select("doc_id", "text"), least=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
