"""Deal rows into shards so that every shard, and every stretch of one, holds the source mixture.

Rows are shuffled by a seeded hash and ranked within their source. A row's
fractional rank (rank - 1/2) / source rows spreads each source evenly over
0..1, so sorting all rows by it interleaves the sources in proportion. Equal
cuts of that order are the shards: row counts differ by one at most, and each
source is split as evenly as whole rows allow. Ranks come from range-sorted
partitions and their offsets, so neither a large source nor the whole table
meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow.operators.numbering import dense_positions


def stratum_key(source: Column) -> Column:
    """A never-null key for a source; null is a source of its own, last in order."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def assign_shards(
    docs: DataFrame,
    shards: int = 16,
    seed: int = 17,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """id, size, text_crc32, shard and slot of every row of docs.

    size is the text's UTF-8 bytes plus one line end. shard is 0..shards-1,
    slot counts each shard's rows from 0 without gaps. A null text has size 1
    and a null checksum; a null source is a source of its own. Rows with equal
    ids are placed one by one. With fewer rows than shards some shards stay
    empty; an empty table gives an empty result. Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        stratum_key(F.col(source_col)).alias("stratum"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.col(text_col).cast("binary")).alias("text_crc32"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("shuffled"),
    )
    order = [F.col(c) for c in ("shuffled", "id", "size", "text_crc32")]
    ranked = dense_positions(rows, ["stratum"], order, "rank")
    sources = ranked.groupBy("stratum").agg(F.count(F.lit(1)).alias("source_rows"))
    total = sources.agg(F.coalesce(F.sum("source_rows"), F.lit(0))).first()[0]
    spread = ranked.join(sources, "stratum").withColumn(
        "fraction", (F.col("rank") - 0.5) / F.col("source_rows")
    )
    placed = dense_positions(spread, [], [F.col("fraction"), *order, F.col("stratum")], "place")
    rows_in_all = max(total, 1)
    shard = F.expr(f"(place - 1) * {shards}L div {rows_in_all}L")
    first_place = F.expr(f"(shard * {rows_in_all}L + {shards - 1}L) div {shards}L")
    return (
        placed.withColumn("shard", shard)
        .withColumn("slot", F.col("place") - 1 - first_place)
        .select(F.col("id").alias(id_col), "size", "text_crc32", F.col("shard").cast("int"), "slot")
    )


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write docs as Parquet folders shard=0, shard=1, ..., rows in slot order within each file.

    placed is assign_shards()' result; ids must be unique. A shard is written by as
    many tasks as its bytes need, each holding a range of slots.
    """
    plain = docs.drop("shard", "slot", "size", "text_crc32")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        plain.join(placed.select(id_col, "shard", "slot"), id_col)
        .repartitionByRange(n, "shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
