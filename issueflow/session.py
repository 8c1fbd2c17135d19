"""Session helpers: the shared checkpoint folder and tables written there."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/issueflow/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "table") -> DataFrame:
    """Write a frame as a Parquet table in the shared checkpoint folder and read it back.

    The written table survives the loss of executors (unlike cached or
    locally checkpointed blocks), costs one job, and gives later stages a
    short lineage: a file scan.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_counted(df: DataFrame, path: str) -> int:
    """Write a frame as a Parquet table; returns its row count, observed during the
    write itself rather than by a second job over the written table."""
    obs = Observation(f"rows-{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return int(obs.get["rows"])


def cut_lineage_counted(df: DataFrame, name: str = "table") -> tuple[DataFrame, int]:
    """cut_lineage() that also returns the row count."""
    path = scratch_path(df.sparkSession, name)
    rows = write_counted(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path), rows


def bucketed_table(df: DataFrame, keys: list[str], name: str = "bucketed", table: str | None = None) -> tuple[DataFrame, str]:
    """Write a frame bucketed by `keys` in the shared checkpoint folder; returns (frame, table name).

    A table that is joined again and again on the same keys (the edge table of
    the link closure) is hashed into spark.sql.shuffle.partitions buckets
    once; every later join on those keys then shuffles only the other side.
    Given the name of an earlier such table, the rows are added to it.
    The session catalog entry is external: drop_table() forgets it and
    leaves the files to the checkpoint folder's lifecycle.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartition(n, *keys).write.bucketBy(n, *keys).sortBy(*keys).format("parquet")
    if table is None:
        table = f"issueflow_{name}_{uuid.uuid4().hex}"
        writer.option("path", scratch_path(spark, name)).saveAsTable(table)
    else:
        writer.mode("append").saveAsTable(table)
    return spark.table(table), table


def drop_table(spark: SparkSession, table: str) -> None:
    """Forget a table that bucketed_table() registered in this run."""
    spark.sql(f"DROP TABLE IF EXISTS `{table}`")
