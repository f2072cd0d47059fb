"""Pack tokenized documents into fixed-length training sequences: concatenate and cut.

Pass 1 tokenizes every document and notes, for each task, where in the task's own token
stream each document starts. The tasks' totals, summed in order, give every task its offset
in one global stream. Pass 2 adds that offset and cuts the stream every ``length`` tokens.
No token moves between tasks: a sequence that begins in one task and ends in the next is
described by boundary records, pieces with the same sequence number.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.tables import lists, read, written
from orderlens.llm.words import NOT_SPACE, Spans, hash_spans, lower, word_spans
from orderlens.session import new_run_dir

SEQUENCE = 4096
#: Words whose tokens a task remembers; beyond it, it starts afresh.
REMEMBERED = 2_000_000
#: Words handed to the tokenizer at a time.
TOGETHER = 20_000

#: Bytes behind which no tokenizer pattern reaches back when a mark of ``MARKS`` follows.
_PLAIN = np.zeros(256, bool)
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_MARKS = np.zeros(256, bool)
_MARKS[list(b".,;:!?#$%&*")] = True


def _parts(column: pa.Array) -> Spans:
    """Words that white space separates, with the punctuation behind a word as its own part.

    Upper and lower case are one here, unless a text may hold the tokenizer's special tokens.
    """
    text, first, size, start = word_spans(column, NOT_SPACE, fold=False)
    if b"<|" not in text.tobytes():
        text = lower(text)
    cuts = np.flatnonzero(_MARKS[text[1:]] & _PLAIN[text[:-1]]) + 1
    begin = np.sort(np.concatenate((first, cuts)), kind="stable")
    word = np.searchsorted(first, begin, side="right") - 1
    end = np.minimum(np.append(begin[1:], len(text)), (first + size)[word])
    return Spans(text, begin, end - begin, np.searchsorted(begin, np.append(first, len(text))[start]))


class WordTokens:
    """Token ids of words that white space separates, each distinct word tokenized once.

    Only for tokenizers that ignore white space and letter case and split punctuation from
    words, so that a text's ids are its parts' ids in order.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # sorted
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [
            e.ids
            for i in range(0, len(words), TOGETHER)
            for e in self.tokenizer.encode_batch_fast(words[i : i + TOGETHER], add_special_tokens=False)
        ]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.int32, int(sizes.sum()))])
        every = np.concatenate([self.hashes, hashes])
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in order, and where each row's begin (rows + 1 entries)."""
        text, first, size, rows = _parts(column)
        distinct, at, which = np.unique(hash_spans(text, first, size), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self._forget()
        at_most = np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)
        new = self.hashes[at_most] != distinct if len(self.hashes) else np.ones(len(distinct), bool)
        if new.any():
            raw = text.tobytes()
            spans = zip(first[at[new]].tolist(), size[at[new]].tolist())
            self._learn(distinct[new], [raw[a : a + n].decode() for a, n in spans])
        known = np.searchsorted(self.hashes, distinct)[which]
        starts, sizes = self.starts[known], self.sizes[known]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        take = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)
        return self.ids[take], ends[rows]


_open: dict[str, WordTokens] = {}


def _word_tokens(path: str) -> WordTokens:
    """One per worker process, kept from task to task."""
    if path not in _open:
        _open[path] = WordTokens(path)
    return _open[path]


def _tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Every document's ids, its task, and how many tokens the task had before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, done = _word_tokens(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                some = batch.slice(i, 1000)
                ids, starts = words.encode(some["text"])
                ids = np.insert(ids, starts[1:], end_id)
                starts = starts + np.arange(len(starts))
                yield pa.record_batch({
                    "doc_id": some["doc_id"], "part": pa.array(np.full(some.num_rows, part, np.int32)),
                    "before": pa.array(done + starts[:-1]), "ids": lists(ids, starts),
                })
                done += int(starts[-1])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, part int, before long, ids array<int>"
    )


def _cut(placed: DataFrame, length: int) -> DataFrame:
    """Cut each document where a sequence ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 2000):
                some = batch.slice(i, 2000)
                at = some["at"].to_numpy()
                sizes = some["ids"].value_lengths().to_numpy()
                ids = some["ids"].flatten().to_numpy().astype("<i4", copy=False)
                count = (at + sizes - 1) // length - at // length + 1
                row = np.repeat(np.arange(len(at)), count)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                sequence = at[row] // length + nth
                begin = np.maximum(sequence * length, at[row])
                end = np.minimum((sequence + 1) * length, at[row] + sizes[row])
                cuts = np.concatenate(([0], np.cumsum(end - begin)))
                raw = memoryview(ids).cast("B")
                yield pa.record_batch({
                    "doc_id": some["doc_id"].take(pa.array(row)), "start": pa.array(begin - at[row]),
                    "length": pa.array(end - begin), "doc_tokens": pa.array(sizes[row].astype(np.int64)),
                    "sequence_id": pa.array(sequence), "offset": pa.array(begin - sequence * length),
                    "ids_crc32": pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())], pa.int64()),
                    "ids": lists(ids, cuts),
                })

    return placed.mapInArrow(
        run,
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
        "ids_crc32 long, ids array<int>",
    )


def pack(docs: DataFrame, tokenizer: str, length: int = SEQUENCE, end_id: int = 2) -> DataFrame:
    """Pack documents into sequences of ``length`` tokens; only the last one is shorter.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the
    path of a tokenizers file that every worker can read (see ``WordTokens``). Each document
    is its text's ids and then ``end_id``; a null or empty text is that id alone. Returns one
    row per piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the sequence), ``ids`` and
    ``ids_crc32``. Rows that share a ``doc_id``, or have none, are packed one by one.
    """
    folder = new_run_dir(docs.sparkSession, "packing")
    tokens = written(_tokenized(docs, tokenizer, end_id), f"{folder}/tokens")
    totals = tokens.groupBy("part").agg(F.max(F.col("before") + F.size("ids")).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per task of pass 1
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    placed = tokens.join(F.broadcast(offsets), "part").select("doc_id", (F.col("before") + F.col("offset")).alias("at"), "ids")
    return _cut(placed, length)


def sequences(pieces: DataFrame) -> DataFrame:
    """Join the pieces of each sequence: ``sequence_id``, ``ids`` and the ``doc_ids`` in it."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return pieces.groupBy("sequence_id").agg(ordered.alias("p")).select(
        "sequence_id", F.flatten("p.ids").alias("ids"), F.col("p.doc_id").alias("doc_ids")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in sequences of 4096 tokens of the word-level tokenizer."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read(spark, folder, "documents"), path).drop("ids")
