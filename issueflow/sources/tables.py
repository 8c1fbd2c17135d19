"""Read the landed tables of a folder under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issueflow import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_table(spark: SparkSession, root: str, name: str, *, optional: bool = False) -> DataFrame:
    """One landed table, read with its declared schema (no inference).

    With optional=True an absent table reads as an empty one.
    """
    schema = schemas.INPUTS[name]
    path = table_path(root, name)
    if optional and not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
