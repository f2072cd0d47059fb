"""Reject documents that repeat themselves, judged by the suffix array of their words.

Sorted, the suffixes of a text that begin alike stand side by side. The longest common prefix
of neighbours gives, for every word, the longest repeated passage that begins there: the
deepest interval of the suffix array that the suffix lies in. The union of these passages is
the repeated part of the document. A document fails when that part, or its longest repeat, is
too large. Passages count wherever they lie, overlapping ones too, and however long they are.

The suffixes of many documents are sorted together by prefix doubling: each pass sorts only
those still tied, by twice as many words. Memory stays a small multiple of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import lists, read
from orderlens.llm.words import NOT_SPACE, hash_spans, utf8, word_spans

#: Words that a passage must have at least to count as repeated.
PASSAGE = 8
#: Percentage of a document's words that may lie in repeated passages.
MOST_PERCENT = 30
#: Words of the longest repeat allowed. A recurring phrase or line stays well below it.
LONGEST = 100
#: Words that a document must have at least.
LEAST_WORDS = 20

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_TOGETHER = 4 << 20  # bytes of text whose suffixes are sorted at once; a longer text is sorted alone


def suffix_array(words: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of every row; row r has ``words[start[r]:start[r + 1]]``.

    Returns the suffixes in order, row by row, and each one's place in that order.
    """
    n = len(words)
    row = np.repeat(np.arange(len(start) - 1), np.diff(start))
    end = start[1:][row]
    kinds, kind = np.unique(words, return_inverse=True)
    key = row * len(kinds) + kind
    order = np.argsort(key, kind="stable")
    key = key[order]
    new = np.ones(n, bool)
    new[1:] = key[1:] != key[:-1]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    tied = order[~(new & np.append(new[1:], True))]
    length = 1
    while len(tied):
        behind = tied + length
        inside = behind < end[tied]
        following = np.where(inside, rank[np.where(inside, behind, 0)] + 1, 0)
        by = np.argsort(rank[tied] * (n + 1) + following)
        tied, following = tied[by], following[by]
        before, i = rank[tied], np.arange(len(tied))
        first = np.ones(len(tied), bool)  # of all that were tied with it
        first[1:] = before[1:] != before[:-1]
        new = first.copy()  # no longer tied with the one before
        new[1:] |= following[1:] != following[:-1]
        group = np.maximum.accumulate(np.where(first, i, 0))
        order[before + i - group] = tied
        rank[tied] = before + np.maximum.accumulate(np.where(new, i, 0)) - group
        tied = tied[~(new & np.append(new[1:], True))]
        length *= 2
    return order, rank


def _common(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words are equal from ``a`` and from ``b`` on, ``most`` at most."""
    out = np.zeros(len(a), np.int64)
    left = np.flatnonzero(most > 0)
    for length in range(32):
        left = left[words[a[left] + length] == words[b[left] + length]]
        out[left] = length + 1
        left = left[most[left] > length + 1]
    for i in left.tolist():
        length, step = 32, 1024
        while length < most[i]:
            step = min(2 * step, int(most[i]) - length)
            differ = words[a[i] + length : a[i] + length + step] != words[b[i] + length : b[i] + length + step]
            if differ.any():
                length += int(differ.argmax())
                break
            length += step
        out[i] = length
    return out


def longest_repeats(words: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For every word, the length of the longest passage from it on that its row holds twice.

    A suffix shares one word less with its neighbour than the suffix a word earlier, unless the
    words before the two differ. Only at those places are words compared.
    """
    if not len(words):
        return np.zeros(0, np.int64)
    order, rank = suffix_array(words, start)
    row = np.repeat(np.arange(len(start) - 1), np.diff(start))
    end = start[1:][row]
    at = np.arange(len(words))
    near = order[rank - 1]  # the suffix sorted just before
    has = (rank > 0) & (row[near] == row)
    opening = at == start[:-1][row]
    compare = ~has | opening | opening[near] | (words[at - 1] != words[near - 1])
    shared = np.zeros(len(words), np.int64)
    here = np.flatnonzero(compare & has)
    shared[here] = _common(words, here, near[here], end[here] - np.maximum(here, near[here]))
    last = np.maximum.accumulate(np.where(compare, at, 0))
    shared = shared[last] - (at - last)
    longest = shared.copy()
    longest[near[has]] = np.maximum(longest[near[has]], shared[has])
    return longest


def _totals(values: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in every row."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[start[1:]] - sums[start[:-1]]


def _repeated_lines(text: np.ndarray, rows: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Per row, the lines with a word that equal an earlier line."""
    first = np.union1d(np.flatnonzero(text[:-1] == 10) + 1, rows[:-1][rows[:-1] < len(text)])
    end = np.append(first[1:], len(text))
    end = end - ((text[end - 1] == 10) if len(first) else 0)  # without the line break
    inside = np.concatenate(([0], np.cumsum(letters)))
    used = inside[end] > inside[first]
    first, end = first[used], end[used]
    row = np.searchsorted(rows, first, side="right") - 1
    lines = np.stack([row, hash_spans(text, first, end - first).view(np.int64)], axis=1)
    distinct = np.unique(lines, axis=0)[:, 0]
    n = len(rows) - 1
    return np.bincount(row, minlength=n) - np.bincount(distinct, minlength=n)


def _measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    raw, rows = utf8(batch["text"])
    spans = word_spans(batch["text"], NOT_SPACE, fold=False)
    start = spans.start
    n_words = np.diff(start)
    repeat = longest_repeats(hash_spans(spans.text, spans.first, spans.size), start)
    at = np.arange(len(repeat))
    counted = np.where(repeat >= PASSAGE, repeat, 0)
    repeated = np.maximum.accumulate(at + counted) > at if len(at) else np.zeros(0, bool)
    opens = start[:-1][n_words > 0]
    before, after = np.roll(repeated, 1), np.roll(repeated, -1)
    before[opens] = after[opens - 1] = False  # repeated parts end with their row
    begins, ends = np.flatnonzero(repeated & ~before), np.flatnonzero(repeated & ~after) + 1
    places = np.searchsorted(begins, start)
    inside = begins - np.repeat(start[:-1], np.diff(places))
    longest = np.zeros(len(n_words), np.int64)
    np.maximum.at(longest, np.repeat(np.arange(len(n_words)), n_words), counted)
    letters = NOT_SPACE[raw]
    return pa.record_batch({
        "doc_id": batch["doc_id"],
        "n_words": pa.array(n_words),
        "word_chars": pa.array(_totals(letters & ((raw & 0xC0) != 0x80), rows)),
        "n_symbols": pa.array(_totals(_SYMBOLS[raw], rows)),
        "n_dup_lines": pa.array(_repeated_lines(raw, rows, letters)),
        "n_repeat_words": pa.array(_totals(repeated, start)),
        "longest_repeat": pa.array(longest),
        "repeat_first": lists(inside, places),
        "repeat_length": lists(ends - begins, places),
    })


def measure_repetition(docs: DataFrame) -> DataFrame:
    """Describe how far each document repeats itself.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are separated by
    ASCII white space and compare exactly. Returns one row per input row, also for rows that
    share an id or have none:

    - ``n_words``, ``word_chars`` (characters in words) and ``n_symbols`` (of ``#*$%&|<>``),
    - ``n_dup_lines``: lines that hold a word and equal an earlier line,
    - ``n_repeat_words``: words in passages of ``PASSAGE`` words or more that the text holds
      twice, the first occurrence included,
    - ``longest_repeat``: words of the longest such passage, else 0,
    - ``repeat_first``, ``repeat_length``: where the repeated parts begin, in words from 0, and
      their lengths.

    A null or empty text has no words and all counts 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.diff(utf8(batch["text"])[1])
            group = np.cumsum(size) // _TOGETHER
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    yield _measure(batch.slice(a, b - a))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "longest_repeat long, repeat_first array<long>, repeat_length array<long>",
    )


def judge_repetition(measured: DataFrame, most_percent: int = MOST_PERCENT, longest: int = LONGEST) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to what ``measure_repetition`` returns.

    ``base_failed``: fewer than ``LEAST_WORDS`` words, or more than ``most_percent`` of them in
    repeated passages. A document is kept unless it failed or its longest repeat has more than
    ``longest`` words, which in a long document can be a small part.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > most_percent * F.col("n_words"))
    return measured.withColumns({"base_failed": failed, "kept": ~failed & (F.col("longest_repeat") <= longest)})


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for all ``documents``, without the places of the repeats."""
    return judge_repetition(measure_repetition(read(spark, folder, "documents"))).drop("repeat_first", "repeat_length")
