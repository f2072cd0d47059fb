"""Each stage of the corpus pipeline on odd rows: shared ids, missing ids, equal rows, clashing columns."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from orderlens.session import new_run_dir

SCHEMA = "doc_id long, text string, score string, row string, gone string, _drop string, n_chars long"
RNG = np.random.default_rng(4)


def prose(n: int) -> str:
    """Invented words, so that no two texts are alike by chance."""
    return " ".join(f"w{i}" for i in RNG.integers(0, 10**6, n)) + "."


def changed(text: str, every: int) -> str:
    return " ".join(f"x{i}" if i % every == 0 else w for i, w in enumerate(text.split(), 1))


@pytest.fixture
def rows(spark):
    return lambda pairs: spark.createDataFrame([(i, t, "s", "r", "g", "d", 0) for i, t in pairs], SCHEMA)


def kept(df) -> list:
    assert df.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    found = df.collect()
    assert all((r["score"], r["row"], r["gone"], r["_drop"]) == ("s", "r", "g", "d") for r in found)
    return sorted(((r["doc_id"], r["text"]) for r in found), key=str)


def test_one_of_each_group_stays(spark, rows):
    a, b, c, d = (prose(400) for _ in range(4))
    near = [changed(a, 60), changed(a, 90), changed(a, 130)]
    pairs = [(5, a), (5, a), (5, a), (7, b), (7, c), (None, d), (None, d), *enumerate(near, 10), (1, None), (2, ""), (1, None)]
    want = [(5, a), (7, b), (7, c), (None, d), (1, None), (2, ""), (1, None)]
    assert kept(corpus_pipeline.keep_one_of_each(spark, rows(pairs), "")) == sorted(want, key=str)
    assert kept(corpus_pipeline.keep_one_of_each(spark, rows([(1, a)]).limit(0), "")) == []


def test_nine_in_ten_near_copies_are_caught(spark, rows):
    """Copies with one word in fifty changed share nine tenths or more of their pairs and 80 % of their runs."""
    texts = [prose(300) for _ in range(60)]
    pairs = list(enumerate(texts)) + [(100 + i, changed(t, 50)) for i, t in enumerate(texts)]
    left = [i for i, _ in kept(corpus_pipeline.keep_one_of_each(spark, rows(pairs), ""))]
    assert set(range(60)) <= set(left) and len(left) <= 60 + 6


def test_benchmark_copies_go_by_their_text(spark, rows):
    folder, item = new_run_dir(spark, "stage"), prose(40)
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    clean, quoting = prose(100), f"{prose(30)} {item} {prose(30)}"
    pairs = [(1, clean), (1, quoting), (None, item), (None, clean), (2, None), (3, prose(2000) + " " + " ".join(item.split()[:13]))]
    got = kept(corpus_pipeline.drop_benchmark_copies(spark, rows(pairs), folder))
    assert got == sorted([pairs[0], pairs[3], pairs[4], pairs[5]], key=str)


def test_shared_lines_go_and_all_rows_stay(spark, rows):
    pairs = [(i % 3 or None, f"Menu\n{i}") for i in range(12)] + [(1, None), (1, None)]
    got = corpus_pipeline.drop_shared_lines(spark, rows(pairs), "")
    assert kept(got) == sorted([(i, (t or "").removeprefix("Menu\n")) for i, t in pairs], key=str)
    assert all(r["n_chars"] == len(r["text"]) for r in got.collect())


def test_low_quality_goes(spark, rows):
    folder = new_run_dir(spark, "stage")
    good, bad = "The quiet river runs past the old mill. ", "BUY NOW!! $$$ ### CHEAP!! "
    pairs = [(i, (good if i % 3 else bad) * (i % 7 + 1)) for i in range(300)]
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    more = [(None, good * 3), (1, bad * 3), (None, bad * 3)]
    got = kept(corpus_pipeline.keep_good(spark, rows(pairs + more), folder))
    assert got == sorted([p for p in pairs + more if good in p[1]], key=str)
