"""Packing, shards, archives and the quality model: round trips, balance, held-out accuracy."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import sharding
from orderlens.llm.packing import pack, sequences
from orderlens.llm.quality import fit, score
from orderlens.llm.warc import _packed, _record, read_archives, write_archives
from orderlens.session import new_run_dir

TEXTS = [None, "", "Hello, world!", "it's 2024; naïve café...", "a" * 5000, "word " * 20_000, "Hello, world!", "<|endoftext|> x", "<|ENDOFTEXT|>"]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_packed_sequences_hold_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack(docs.repartition(3), path, length=64)
    rows = sorted(pieces.collect(), key=lambda r: (r["doc_id"], r["start"]))
    for i, text in enumerate(TEXTS):
        ids = [t for r in rows if r["doc_id"] == i for t in r["ids"]]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    assert all(zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] for r in rows)
    joined = sorted(sequences(pieces).collect(), key=lambda r: r["sequence_id"])
    assert [r["sequence_id"] for r in joined] == list(range(len(joined)))
    assert all(len(r["ids"]) == 64 for r in joined[:-1]) and 0 < len(joined[-1]["ids"]) <= 64
    assert pack(docs.limit(0), path).count() == 0


def test_shards_balance_and_rebalancing_moves_little(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.expr("repeat('x', cast(id % 97 as int))").alias("text"))
    sized = sharding.records(docs, slots=512)
    sizes = sharding.slot_sizes(sized)
    folder = new_run_dir(spark, "slot-map")
    first = sharding.assign(sizes, 4, slots=512)
    placed = sharding.place(sized, sharding.save_map(spark, folder, 1, first))
    shards = placed.groupBy("shard").agg(F.sum("size").alias("bytes"), F.max("slot").alias("last"), F.count("*").alias("n")).collect()
    assert max(r["bytes"] for r in shards) < 1.02 * min(r["bytes"] for r in shards)
    assert all(r["last"] == r["n"] - 1 for r in shards) and sum(r["n"] for r in shards) == 5000
    assert sharding.load_map(spark, folder, 1) == first
    grown = sharding.assign(sizes, 5, slots=512, current=first)
    load = np.bincount(grown, weights=[sizes.get(s, 0) for s in range(512)])
    assert load.max() < 1.1 * load.min()
    assert sum(a != b for a, b in zip(first, grown)) < 0.35 * 512


def test_archives_round_trip_from_small_byte_ranges(spark):
    pages = [None, "", "<p>é</p>", "<p>é</p>", "same" * 9000, "same" * 9000, "same" * 9000]
    rows = spark.createDataFrame([(i, f"http://a/{i}\n", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    path = f"{new_run_dir(spark, 'warc-test')}/a"
    write_archives(rows, path)
    got = {r["record_id"]: r for r in read_archives(spark, path).collect()}
    newest = {p or "": i for i, p in enumerate(pages)}
    for i, page in enumerate(pages):
        r, payload = got[f"urn:page:{i}"], (page or "").encode()
        refers = None if newest[page or ""] == i else f"urn:page:{newest[page or '']}"
        assert (r["payload_bytes"], r["refers_to"]) == (len(payload), refers)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert bytes(r["payload"]) == (b"" if refers else payload)


def test_a_magic_inside_a_record_does_not_split_it(spark):
    # Made up for the test: stored, not compressed, so that the payload's bytes stand in the file.
    magic = b"\x1f\x8b\x08\x00"
    bodies = [magic * 3 + b"tail", b"plain", (b"x" * 3000 + magic) * 5]
    members = []
    for i, body in enumerate(bodies):
        block = b"HTTP/1.1 200 OK\r\n\r\n" + body
        head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{i}>\r\nContent-Length: {len(block)}\r\n\r\n"
        stored = zlib.compressobj(0, zlib.DEFLATED, 31)
        members.append(stored.compress(head.encode() + block + b"\r\n\r\n") + stored.flush())
    path = f"{new_run_dir(spark, 'warc-magic')}/a"
    raw = spark.createDataFrame([(bytearray(b"".join(members)),)], "m binary").select(F.col("m").cast("string"))
    raw.coalesce(1).write.options(encoding="ISO-8859-1", lineSep=_packed(b"").decode("latin-1")).text(path)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for size in ("128m", "4000b", "700b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "1b")
            got = {r["record_id"]: bytes(r["payload"]) for r in read_archives(spark, path).collect()}
            assert [got[str(i)].removesuffix(b"\r\n\r\n") for i in range(3)] == bodies
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_archives_named_gz_are_read(spark, tmp_path):
    # Made up for the test: two files as crawlers name them, one record with gzip's magic inside.
    bodies = {f"{f}-{i}": f"page {i} of {f} ".encode() * (1 + 900 * i) + b"\x1f\x8b\x08" * (i == 2) for f in "ab" for i in range(5)}
    for f in "ab":
        members = [
            _record(i, "http://x", bodies[f"{f}-{i}"], "", None, "2020-01-01T00:00:00Z") for i in range(5)
        ]
        (tmp_path / f"{f}.warc.gz").write_bytes(b"".join(members))
    got = [bytes(r["payload"]) for r in read_archives(spark, str(tmp_path)).collect()]
    assert sorted(got) == sorted(bodies.values())


def test_quality_model_on_held_out_rows(spark):
    text = F.when(F.col("doc_id") % 3 == 0, "BUY NOW!! $$$ ### CHEAP!! ").otherwise("The quiet river runs past the old mill. ")
    rows = spark.range(900).select(F.col("id").alias("doc_id")).withColumn("text", F.repeat(text, (F.col("doc_id") % 7 + 1).cast("int")))
    labels = rows.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("label"))
    model = fit(rows, labels.where("doc_id < 600"), trees=5)
    wrong = score(rows.where("doc_id >= 600"), model).where((F.col("score") >= 0.5) != (F.col("doc_id") % 3 != 0))
    assert wrong.count() == 0
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "x")], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in score(odd, model).collect())
    assert score(odd, fit(rows, labels.limit(0))).select("score").distinct().collect()[0][0] == 0.5
