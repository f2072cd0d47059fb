"""Loading raw exports into the raw layer, and reports on what the layer holds.

A manifest maps exports (CSV with a header, or Parquet) to raw table names. An export is one
file or a folder of files, which are read in parallel: a quoted line break can lie anywhere
in a CSV file, so one task reads each. Headers are normalized, null tokens turned into nulls,
declared columns cast to their types (dates stay text), and the result replaces the raw
table. Only counts come back to the driver.

Reviews are stored in the order of their export, since an order's first score counts. However
the export was split, ``read_loaded`` gives that order back.

The raw layer is a catalog namespace whose tables are Parquet folders under a root the
caller chooses, normally in the cluster's shared storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.missing import NULL_TOKENS, WHITE_SPACE
from orderlens.functions.names import normalize_names
from orderlens.operators.profile import table_null_profile
from orderlens.session import path_exists
from orderlens.sources.raw import RAW_SCHEMAS, RAW_TABLES, SOURCE_FILE, SOURCE_ROW, table_path, with_stored_order

#: Raw tables whose row order has a meaning.
ORDERED_TABLES = ("order_reviews",)


class MissingInputFolder(FileNotFoundError):
    """The folder that should hold the raw exports does not exist."""


class MissingRawTable(LookupError):
    """A raw table was never loaded."""


def default_manifest(spark: SparkSession, folder: str) -> dict[str, str]:
    """The nine raw tables, each at ``<folder>/<table>.parquet`` or else ``<folder>/<table>.csv``."""
    paths = {}
    for table in RAW_TABLES:
        csv = f"{folder}/{table}.csv"
        stored = table_path(folder, table)
        paths[csv if path_exists(spark, csv) and not path_exists(spark, stored) else stored] = table
    return paths


def read_source(spark: SparkSession, path: str, with_order: bool = False) -> DataFrame:
    """Read one export. CSV is read as text with its header; Parquet keeps its types.

    ``with_order`` adds the columns ``_source_file`` and ``_source_row``, which sort as the rows
    stand in the export: files by path, then rows.
    """
    if not path.lower().rstrip("/").endswith(".csv"):
        df = spark.read.parquet(path)
        return with_stored_order(df) if with_order else df
    df = spark.read.options(header=True, multiLine=True, escape='"', inferSchema=False).csv(path)
    if with_order:  # each file is read from its first row to its last by one task
        df = df.select("*", F.col("_metadata.file_path").alias(SOURCE_FILE), F.monotonically_increasing_id().alias(SOURCE_ROW))
    return df


def normalize_columns(df: DataFrame, table: str = "") -> DataFrame:
    """Rename every column as ``normalize_name`` does; raise when two collide."""
    return df.toDF(*normalize_names(df.columns, table))


def _null_tokens(df: DataFrame) -> DataFrame:
    """Exact null tokens become null in text columns; NaN becomes null in float columns."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            cols.append(F.when(~c.isin(*NULL_TOKENS), c).alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(~F.isnan(c), c).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def _declared_types(df: DataFrame, table: str) -> DataFrame:
    declared = dict(RAW_SCHEMAS.get(table, []))
    cols = []
    for f in df.schema.fields:
        want = declared.get(f.name)
        c = F.col(f"`{f.name}`")
        if want is None or f.dataType == want:
            cols.append(c)
        elif isinstance(want, (T.LongType, T.DoubleType)) and isinstance(f.dataType, T.StringType):
            v = F.btrim(c, F.lit(WHITE_SPACE)).try_cast(want)
            if isinstance(want, T.DoubleType):
                v = F.when(~F.isnan(v), v)
            cols.append(v.alias(f.name))
        else:
            cols.append(c.try_cast(want).alias(f.name))
    return df.select(*cols)


def tokens_to_null(df: DataFrame, table: str = "") -> DataFrame:
    """Normalize names and null the tokens, keeping the stored types."""
    return _null_tokens(normalize_columns(df, table))


def prepare_raw(df: DataFrame, table: str) -> DataFrame:
    """Normalize names, null the tokens and give declared columns their types."""
    return _declared_types(_null_tokens(normalize_columns(df, table)), table)


def ensure_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the catalog namespace at ``location`` if it does not exist yet."""
    spark.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:ns) LOCATION :loc",
        args={"ns": namespace, "loc": location},
    )


def replace_table(df: DataFrame, namespace: str, table: str, location: str) -> None:
    """Replace rows and schema of ``namespace.table``, stored as Parquet at ``location``.

    Ids are most of a table's bytes. Zstandard halves them; Parquet's usual Snappy leaves them as they are.
    """
    df.write.mode("overwrite").format("parquet").options(path=location, compression="zstd").saveAsTable(
        f"`{namespace}`.`{table}`"
    )


def ingest_raw_tables(
    spark: SparkSession,
    input_folder: str,
    layer_root: str,
    manifest: dict[str, str] | None = None,
    namespace: str = "raw",
) -> DataFrame:
    """Load every manifest file that exists into ``namespace``; report each entry.

    A missing input folder is an error. A missing file is reported as ``missing`` and
    leaves any older table of that name in place. Loading nothing is not an error.
    """
    if not path_exists(spark, input_folder):
        raise MissingInputFolder(f"input folder {input_folder!r} does not exist")
    manifest = manifest if manifest is not None else default_manifest(spark, input_folder)
    ensure_namespace(spark, namespace, f"{layer_root}/{namespace}")
    report = []
    for path, table in manifest.items():
        if not path_exists(spark, path):
            report.append((table, "missing", None, None))
            continue
        df = prepare_raw(read_source(spark, path, with_order=table in ORDERED_TABLES), table)
        if table in ORDERED_TABLES:
            df = df.orderBy(SOURCE_FILE, SOURCE_ROW).drop(SOURCE_FILE, SOURCE_ROW)
        location = f"{layer_root}/{namespace}/{table}"
        replace_table(df, namespace, table, location)
        written = spark.read.parquet(location)
        rows = written.agg(F.count(F.lit(1))).first()[0]
        report.append((table, "loaded", int(rows), len(written.columns)))
    return spark.createDataFrame(
        report, "table_name string, status string, rows bigint, columns bigint"
    )


def read_loaded(spark: SparkSession, names: tuple[str, ...], namespace: str = "raw") -> dict[str, DataFrame]:
    """Tables of the raw layer; those whose row order has a meaning carry it as columns."""
    absent = [name for name in names if not spark.catalog.tableExists(f"{namespace}.{name}")]
    if absent:
        raise MissingRawTable(f"the raw layer {namespace!r} has no table {', '.join(absent)}; load its export first")
    tables = {name: spark.table(f"`{namespace}`.`{name}`") for name in names}
    return {name: with_stored_order(df) if name in ORDERED_TABLES else df for name, df in tables.items()}


def column_name_mapping(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, position, source_name, normalized_name)`` of every column.

    Works on the schemas alone; raises on a collision within a table.
    """
    rows = []
    spark = None
    for name, df in tables.items():
        spark = df.sparkSession
        for pos, (src, dst) in enumerate(zip(df.columns, normalize_names(df.columns, name)), 1):
            rows.append((name, pos, src, dst))
    return spark.createDataFrame(
        rows, "table_name string, position int, source_name string, normalized_name string"
    )


#: A decimal number as text; casts alone would also read ``7d`` as one.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def infer_column_types(name: str, df: DataFrame) -> DataFrame:
    """``(table_name, column_name, inferred_type)`` from the values, in one pass.

    A column is ``bigint`` when every non-null trimmed value reads as a 64-bit whole
    number, else ``double`` when every one reads as a number, else ``string``; a column
    with no value at all is ``double``.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        text = F.col(f"`{c}`").cast("string")
        v = F.when(~text.isin(*NULL_TOKENS), F.btrim(text, F.lit(WHITE_SPACE)))
        present = v.isNotNull()
        aggs += [
            F.count_if(present).alias(f"np{i}"),
            F.count_if(present & v.try_cast("bigint").isNull()).alias(f"nl{i}"),
            F.count_if(present & ~(v.rlike(NUMBER_PATTERN) & v.try_cast("double").isNotNull())).alias(f"nd{i}"),
        ]
    wide = df.agg(*aggs)
    typed = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.when(F.col(f"np{i}") == 0, F.lit("double"))
            .when(F.col(f"nl{i}") == 0, F.lit("bigint"))
            .when(F.col(f"nd{i}") == 0, F.lit("double"))
            .otherwise(F.lit("string")).alias("inferred_type"),
        )
        for i, c in enumerate(df.columns)
    ])
    return wide.select(F.explode(typed).alias("t")).select(
        F.lit(name).alias("table_name"), "t.column_name", "t.inferred_type"
    )


def raw_type_inference(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [infer_column_types(n, df) for n, df in tables.items()])


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count, column_count, column_names)`` per table, one count each."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def raw_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls per column of each loaded raw table (null tokens and NaN already null)."""
    return reduce(DataFrame.unionByName, [table_null_profile(n, df) for n, df in tables.items()])


def read_loaded_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The nine raw tables as the loading job leaves them, prepared on read."""
    return {
        t: prepare_raw(spark.read.parquet(table_path(folder, t)), t)
        for t in RAW_TABLES
        if path_exists(spark, table_path(folder, t))
    }
