"""Loading exports into the raw layer, header clean-up and type inference."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest

from orderlens.functions.names import ColumnNameCollision
from orderlens.session import new_run_dir
from orderlens.sources import ingest


def test_ingest_loads_present_files_and_reports_missing_ones(spark, sf0001):
    root = new_run_dir(spark, "ingest-test")
    manifest = {
        f"{sf0001}/sellers.parquet": "sellers",
        f"{sf0001}/no_such_table.parquet": "products",
    }
    ns = f"raw_{uuid.uuid4().hex[:8]}"
    report = {r["table_name"]: r for r in ingest.ingest_raw_tables(spark, sf0001, root, manifest, ns).collect()}
    assert report["sellers"]["status"] == "loaded"
    assert report["sellers"]["rows"] == spark.read.parquet(f"{sf0001}/sellers.parquet").count()
    assert report["products"]["status"] == "missing" and report["products"]["rows"] is None
    assert spark.table(f"{ns}.sellers").count() == report["sellers"]["rows"]
    with pytest.raises(ingest.MissingInputFolder):
        ingest.ingest_raw_tables(spark, f"{sf0001}/absent", root, {}, ns)


def test_csv_export_is_normalized_and_typed(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "sellers.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up seller rows with a quoted line break and a null token.
        fh.write('Seller Id,Seller-Zip_Code_Prefix,seller_city,seller_state\n')
        fh.write('a1,01037,"sao\npaulo",SP\n')
        fh.write('a2,NA,rio,RJ\n')
    df = ingest.prepare_raw(ingest.read_source(spark, path), "sellers")
    assert df.columns == ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"]
    rows = sorted(df.collect())
    assert rows[0]["seller_zip_code_prefix"] == 1037 and rows[0]["seller_city"] == "sao\npaulo"
    assert rows[1]["seller_zip_code_prefix"] is None


def test_collisions_fail(spark):
    df = spark.createDataFrame([(1, 2)], "`Order Id` int, `order_id` int")
    with pytest.raises(ColumnNameCollision):
        ingest.normalize_columns(df, "t")


def test_type_inference(spark):
    df = spark.createDataFrame(
        [("01037", "1.5", "2018-01-01 00:00:00", None, " 7 "), ("NA", "2", "x", None, "8")],
        "a string, b string, c string, d string, e string",
    )
    got = {r["column_name"]: r["inferred_type"] for r in ingest.infer_column_types("t", ingest.tokens_to_null(df)).collect()}
    assert got == {"a": "bigint", "b": "double", "c": "string", "d": "double", "e": "bigint"}
