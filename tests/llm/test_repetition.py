"""Repetition counts and verdicts against a plain search for equal passages."""

from __future__ import annotations

import random
import re

import pytest

from orderlens.llm.repetition import PASSAGE, document_repetition, judge_repetition, measure_repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, seen = WORD.findall(text), {}
    for i in range(len(words) - PASSAGE + 1):
        seen.setdefault(tuple(words[i : i + PASSAGE]), []).append(i)
    inside = {j for places in seen.values() if len(places) > 1 for i in places for j in range(i, i + PASSAGE)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def plain_longest(text: str | None) -> int:
    words, longest = WORD.findall(text or ""), 0
    for i in range(len(words)):
        for j in range(i + 1, len(words)):
            n = 0
            while j + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            longest = max(longest, n)
    return longest if longest >= PASSAGE else 0


def made_up_texts() -> list[str | None]:
    rng = random.Random(7)
    drawn = [" ".join(rng.choices(rng.choice(["ab", "abc", "ab\n", "é#\n"]), k=rng.randint(0, 60))) for _ in range(300)]
    passage = " ".join(f"w{i}" for i in range(150))
    long = f"{passage} {' '.join(f'x{i}' for i in range(2000))} {passage}"
    return [None, "", " \n\t", "a", "a " * 50, "b " * 7, "\n\nx\nx\n x\nx", "#*$%&|<>", None, long, *drawn]


def test_counts_equal_a_plain_search(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r["doc_id"]: r for r in judge_repetition(measure_repetition(rows)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        row = got[i]
        assert tuple(row[c] for c in COUNTS) == plain_counts(text), text
        assert sum(row["repeat_length"]) == row["n_repeat_words"]
        words = WORD.findall(text or "")
        assert all(0 <= a and a + n <= len(words) for a, n in zip(row["repeat_first"], row["repeat_length"]))
        if len(words) < 200:
            assert row["longest_repeat"] == plain_longest(text), text
    long = got[texts.index(max(filter(None, texts), key=len))]
    assert long["longest_repeat"] == 150 and not long["base_failed"] and not long["kept"]


def test_rows_without_ids_or_with_equal_ones_are_measured_one_by_one(spark):
    rows = spark.createDataFrame([(None, "a b"), (1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    assert sorted(r["n_words"] for r in measure_repetition(rows).collect()) == [0, 1, 1, 2]
    assert measure_repetition(rows.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_documents(spark, sf0001, scale):
    folder = sf0001.replace("sf0.001", scale)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    rows = document_repetition(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    for row in rows:
        if scale == "sf0.001":
            assert tuple(row[c] for c in COUNTS) == plain_counts(texts[row["doc_id"]])
        n_words, repeated = row["n_words"], row["n_repeat_words"]
        assert row["base_failed"] == (n_words < 20 or 100 * repeated > 30 * n_words)
