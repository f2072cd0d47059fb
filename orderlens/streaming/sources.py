"""Raw tables read as streams, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.raw import RAW_SCHEMAS, table_path

ARRIVAL = "_arrival"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream the raw table ``name`` of ``folder``, with declared types and arrival order.

    A table stored as a folder of Parquet files is streamed file by file as files land;
    a table stored as one file is picked out of its folder by name. ``_arrival`` orders
    rows as the batch jobs do: file path, then row position.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(path.rsplit("/", 1)[0])
    declared = dict(RAW_SCHEMAS.get(name, []))
    cols = [
        F.col(f.name).try_cast(declared[f.name]).alias(f.name)
        if f.name in declared and f.dataType != declared[f.name] else F.col(f.name)
        for f in schema.fields
    ]
    arrival = F.struct(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.row_index").alias("row"),
    )
    return df.select(*cols, arrival.alias(ARRIVAL))
