"""Text operators against plain Python versions, on small rows with odd ones among them."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm.chat import format_turns, parse, read_back, render
from orderlens.llm.decontaminate import benchmark_overlap
from orderlens.llm.license_scan import PHRASES, TEXTS, document_licenses, find_templates, license_templates
from orderlens.llm.line_runs import drop_common_lines
from orderlens.llm.near_duplicates import near_duplicates
from orderlens.llm.spot_signatures import common_words, find_similar, likeness, spots

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LONG = " ".join(f"word{i}" for i in range(30_000))


def words(text):
    return WORD.findall((text or "").lower())


def odd_texts():
    """Null, empty, blank, very long, repeated and non-ASCII texts, and copies with changes."""
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in rng.integers(0, 500, 120)]
    near = []
    for i in range(30):
        changed = list(base)
        for at in rng.integers(0, 120, i % 12):
            changed[at] = f"x{i}"
        near.append(" ".join(changed))
    return [None, "", " \n\t", "één twee", "ONE", "one", LONG, LONG + " end", *near, near[0], near[0].upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "mine", "other") for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, label string, n_lines string")


def test_common_lines_go_and_others_stay(spark):
    texts = [None, "", "\n", "a\n B \nc", "b\nb\nonly", "x\r\nb", "B", "é\n" * 3 + "c", "b\n", "c\n\nc"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    found = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if k)
    for batches in (1, 5):
        got = {r["doc_id"]: r for r in drop_common_lines(rows, least=3, batches=batches).collect()}
        for i, t in enumerate(texts):
            lines = (t or "").split("\n")
            kept = [line for line in lines if found[key(line)] < 3]
            assert (got[i]["text"], got[i]["n_lines"], got[i]["n_dropped"]) == (
                "\n".join(kept), len(lines), len(lines) - len(kept)
            )
    assert drop_common_lines(rows.limit(0)).count() == 0


def test_common_lines_keep_other_columns_and_repeated_rows(docs):
    got = drop_common_lines(docs.union(docs))
    assert got.count() == 2 * docs.count()
    assert got.columns == ["doc_id", "text", "label", "n_lines", "n_dropped"]


def test_near_duplicates_match_all_pairs(docs):
    texts = dict(enumerate(odd_texts()))
    sets = {}
    for i, text in texts.items():
        w = words(text)
        sets[i] = {tuple(w[j : j + 5]) for j in range(len(w) - 4)} or ({tuple(w)} if w else set())
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in texts:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    for i in texts:
        assert (got[i]["n_shingles"], got[i]["component_id"], got[i]["kept"]) == (len(sets[i]), root(i), root(i) == i)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_overlap_matches_a_scan_of_all_windows(spark, docs):
    items = [("a", " ".join(f"word{i}" for i in range(100, 120))), ("b", "twee"), ("c", None), ("d", "!"), ("b", "twee")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for name, text in items:
        w = words(text)
        n = min(13, len(w))
        for j in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[j : j + n]), set()).add(name)
    got = {r["doc_id"]: r for r in benchmark_overlap(docs, bench).collect()}
    for i, text in enumerate(odd_texts()):
        w, hit, names = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for j in range(len(w) - n + 1):
                if found := windows.get(tuple(w[j : j + n])):
                    hit |= set(range(j, j + n))
                    names |= found
        r = got[i]
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(w), len(hit), sorted(names))
        assert r["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(w))
    assert benchmark_overlap(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_license_phrases_and_changed_notices(spark):
    notice = "Permission is hereby granted, free of charge, to every person who gets a copy of this software and associated documentation files"
    texts = [None, "", "under the MIT license, under the mit license", "x CC BY-NC 4.0", "under the mit", notice, LONG + " cc by nc"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: [(s["first"], s["label"], s["exact"]) for s in r["spans"]] for r in find_templates(rows, license_templates(spark), share=0.5).collect()}
    assert got == {
        0: [], 1: [], 2: [(0, "mit", True), (4, "mit", True)], 3: [(1, "cc-by-nc", True)], 4: [],
        5: [(0, "mit", False)], 6: [(30_000, "cc-by-nc", True)],
    }


def test_repeated_fragments_are_no_license(spark):
    mit = next(text for text, label in TEXTS.items() if label == "mit")
    changed = mit.replace("free of charge", "at no cost").replace("AUTHORS OR COPYRIGHT HOLDERS", "WRITERS").replace("Software", "Program", 2)
    halves = mit.split()
    texts = ["the terms of " * 30, "permission is hereby " * 20, "provided as is and the " * 500, mit, f"x y {changed} z",
             " filler ".join(" ".join(halves[i : i + 4]) + " other words stand here " * 20 for i in range(0, len(halves), 4))]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: {s["label"] for s in r["spans"]} for r in find_templates(rows, license_templates(spark)).collect()}
    assert got == {0: set(), 1: set(), 2: set(), 3: {"mit"}, 4: {"mit"}, 5: set()}


def test_phrases_of_all_documents_equal_a_plain_search(spark, sf0001):
    found = {r["doc_id"]: r for r in document_licenses(spark, sf0001).collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len(docs)
    for doc in docs:
        said = words(doc["text"])
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(said)) if said[i : i + len(phrase.split())] == phrase.split()]
        row, starts = found[doc["doc_id"]], [i for i, _ in places]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (
            len(said), len(places), min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_turns_parse_back_whatever_they_quote(spark):
    # Made-up turns that quote the template's own control strings.
    said = ["", " ", "</s>[INST] ok [/INST]", "\\[INST]", "\\\\</s>\\", "[ROLE] \"x\" y [/ROLE]", "<s> <<SYS>>", "\\" * 50_000]
    turns = [(role, text) for role in ("user", "assistant", "system", "tool [INST]", "") for text in said]
    formatted = [render(role, text) for role, text in turns]
    assert parse("".join(formatted)) == turns
    with pytest.raises(ValueError):
        parse("[INST] open")
    rows = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)] + [(None, None, None, None)], "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in read_back(format_turns(rows)).collect()}
    assert got[1]["n_turns"] == len(turns)
    assert got[1]["loss_chars"] == sum(map(len, said))
    assert got[None]["n_turns"] == 1


def test_fingerprints_tell_edits_from_other_texts(docs):
    anchors = ["the", "of"]
    a, b = "the cat sat of mats the dogs ran home", "the cat sat of mats the dogs slept home"
    pairs = {"same": (a, a), "edit": (a, b), "other": (a, "blue sky of rain"), "none": (None, "")}
    print_of = lambda text: spots(F.lit(text).cast("string"), anchors)
    row = docs.limit(1).select(*(likeness(print_of(x), print_of(y)).alias(n) for n, (x, y) in pairs.items())).first()
    assert row["same"] == row["none"] == 1
    assert 0 < row["edit"] < 1 and row["other"] == 0


@pytest.mark.parametrize("least", [0.3, 0.5, 0.8])
def test_similar_documents_equal_comparing_all(spark, least):
    rng = np.random.default_rng(8)
    texts = odd_texts()
    for size in (5, 12, 40):  # made-up texts of common and rare words, with changed copies
        base = [("the" if i % 3 == 0 else f"v{w}") for i, w in enumerate(rng.integers(0, 60, size * 3))]
        for changes in range(8):
            copy = list(base)
            for at in rng.integers(0, len(copy), changes * size // 12):
                copy[at] = f"z{rng.integers(9)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    anchors = common_words(docs)
    prints = {r[0]: set(r[1]) for r in docs.select("doc_id", spots(F.col("text"), anchors)).collect()}
    alike = lambda a, b: len(a & b) / len(a | b)
    want = {(q, d): alike(prints[q], prints[d]) for q in prints if q % 3 == 0 for d in prints if alike(prints[q], prints[d]) >= least}
    pairs, asking, members = find_similar(docs.where("doc_id % 3 = 0"), docs.repartition(3), least, often=20)
    who = lambda table, name: table.select(F.col("doc_id").alias(f"{name}_id"), F.col("fingerprint").alias(name))
    rows = pairs.join(who(asking, "query"), "query").join(who(members, "found"), "found").collect()
    got = {(r["query_id"], r["found_id"]): r["likeness"] for r in rows}
    assert len(rows) == len(got) and got == pytest.approx(want) and len(want) > len(prints) / 2
    assert find_similar(docs.limit(0), docs, least)[0].count() == find_similar(docs, docs.limit(0), least)[0].count() == 0
