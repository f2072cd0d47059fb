"""Building the fact table from CSV exports, however they are split."""

from __future__ import annotations

import csv
import math
import os
import tempfile
import uuid

import pyarrow.parquet as pq
import pytest
from compare import assert_same_rows, duck

from orderlens.plans.fact import FACT_ORDERS_SQL
from orderlens.plans.publish import build_from_exports
from orderlens.session import new_run_dir
from orderlens.sources.ingest import MissingRawTable
from orderlens.sources.raw import FACT_INPUTS, RAW_TABLES


def write_csv(folder: str, name: str, columns: list[str], rows: list[tuple], files: int) -> None:
    """One CSV file, or a folder of several with the rows in order."""
    path = os.path.join(folder, f"{name}.csv")
    size = math.ceil(len(rows) / files)
    if files > 1:
        os.mkdir(path)
    for i in range(files):
        part = os.path.join(path, f"part-{i:03}.csv") if files > 1 else path
        with open(part, "w", encoding="utf-8", newline="") as out:
            writer = csv.writer(out, lineterminator="\n")
            writer.writerow(columns)
            writer.writerows(["" if v is None else repr(v) if isinstance(v, float) else v for v in row] for row in rows[i * size : (i + 1) * size])


@pytest.fixture(scope="module")
def tables(sf0001):
    """Rows in stored order, read without Spark."""
    stored = {name: pq.read_table(os.path.join(sf0001, f"{name}.parquet")) for name in RAW_TABLES}
    return {name: (t.column_names, list(zip(*(c.to_pylist() for c in t.columns)))) for name, t in stored.items()}


@pytest.mark.parametrize("files", [1, 7])
def test_fact_table_is_the_same_however_exports_are_split(spark, sf0001, tables, files):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, (columns, rows) in tables.items():
        write_csv(folder, name, columns, rows, files)
    spaces = {k: f"{k}_{uuid.uuid4().hex[:8]}" for k in ("raw", "analytics")}
    fact, report = build_from_exports(spark, folder, new_run_dir(spark, "exports"), **spaces)
    assert_same_rows(fact, duck(sf0001, FACT_ORDERS_SQL))
    found = {r["table_name"]: (r["status"], r["rows"], r["columns"]) for r in report.collect()}
    assert found["fact_orders"] == ("published", fact.count(), 37)
    assert all(found[name] == ("loaded", len(rows), len(columns)) for name, (columns, rows) in tables.items())
    columns, rows = tables["order_reviews"]
    stored = spark.table(f"{spaces['raw']}.order_reviews").orderBy("_metadata.file_path", "_metadata.row_index").collect()
    assert [r["review_comment_message"] for r in stored] == [row[columns.index("review_comment_message")] for row in rows]


def test_a_missing_export_keeps_the_older_table(spark, tables):
    folder, root = tempfile.mkdtemp(prefix="run-", dir="/tmp"), new_run_dir(spark, "exports")
    later = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spaces = {k: f"{k}_{uuid.uuid4().hex[:8]}" for k in ("raw", "analytics")}
    # Made up for the test: ids and a comment with every character that CSV treats in its own way.
    odd = ' "a", \\ \r\nb\n"" \t'
    order = ["007", "NA", "delivered", "2018-01-01 10:00:00", None, None, "2018-01-05 09:00:00", "2018-01-04 00:00:00"]
    rows = {name: [] for name in FACT_INPUTS} | {
        "order_headers": [tuple(order)],
        "buyers": [("NA", "x", 1000, odd, "SP")],
        "order_reviews": [("r1", "007", None, odd, odd, None, None), ("r2", "007", 2, None, None, None, None), ("r0", "007", 5, None, None, None, None)],
    }
    for name in FACT_INPUTS:
        write_csv(folder, name, tables[name][0], rows[name], 1)
    fact, report = build_from_exports(spark, folder, root, **spaces)
    row = fact.first()
    assert (row["order_id"], row["customer_id"], row["customer_city"], row["review_score"], row["delay_days"]) == ("007", None, None, 2, 1)
    assert spark.table(f"{spaces['raw']}.buyers").first()["customer_city"] == odd
    assert [r["review_comment_title"] for r in spark.table(f"{spaces['raw']}.order_reviews").where("review_id = 'r1'").collect()] == [odd]
    write_csv(later, "order_headers", tables["order_headers"][0], [tuple(order), tuple(["008", *order[1:]])], 1)
    fact, report = build_from_exports(spark, later, root, **spaces)
    assert {r["order_id"]: r["review_score"] for r in fact.collect()} == {"007": 2, "008": None}
    assert {r["table_name"] for r in report.where("status = 'missing'").collect()} == set(RAW_TABLES) - {"order_headers"}
    with pytest.raises(MissingRawTable, match="buyers"):
        build_from_exports(spark, later, root, raw=f"none_{uuid.uuid4().hex[:8]}", analytics=spaces["analytics"])
