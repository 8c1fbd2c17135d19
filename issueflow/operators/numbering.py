"""Dense positions 1..N per group in a fixed order, without one task per group.

A window partitioned by the group would put a whole export (possibly a third
of all rows) into one task. Instead the rows are range-partitioned on
(group, order) and sorted within each range; the range index and each row's
index inside its range (monotonically_increasing_id is consecutive within a
partition) are computed in that same task and written out, so they are fixed
even if tasks are rerun. A small table of per-range counts then gives the
offsets of the preceding ranges. Only that table, one row per (range, group)
and so bounded by the number of ranges plus groups, is joined back, by
broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issueflow.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def _in_ranges(df: DataFrame, group_cols: list[str], order_cols: list[Column], num_ranges: int | None) -> DataFrame:
    """df in sorted ranges, with each row's range (_rid) and index inside it (_idx, from 0)."""
    sort_cols = [F.col(c) for c in group_cols] + list(order_cols)
    n = num_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_rid", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
    )


def dense_positions(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    name: str,
    num_ranges: int | None = None,
) -> DataFrame:
    """df plus a bigint column `name` numbering rows 1..N within each group.

    order_cols must order rows totally within a group; ties would make the
    numbering depend on partitioning.
    """
    local = cut_lineage(_in_ranges(df, group_cols, order_cols, num_ranges), "positions")
    counts = local.groupBy("_rid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")
    )
    w = Window.partitionBy(*[F.col(c) for c in group_cols]).orderBy("_rid") if group_cols else Window.orderBy("_rid")
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_rid", *group_cols, "_offset", "_first")
    joined = local.join(F.broadcast(offsets), ["_rid", *group_cols], "inner")
    return joined.withColumn(
        name, (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("bigint")
    ).drop("_rid", "_idx", "_offset", "_first")


def _run_positions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Count equal neighbours from 1, across the batches of a partition."""
    last, count = None, 0
    for batch in batches:
        groups = batch.to_numpy(zero_copy_only=False)
        if not len(groups):
            yield pa.array([], pa.int64())
            continue
        begins = np.ones(len(groups), bool)
        begins[1:] = groups[1:] != groups[:-1]
        at = np.arange(len(groups))
        found = at - np.maximum.accumulate(np.where(begins, at, 0)) + 1
        if groups[0] == last:
            found[: np.append(np.flatnonzero(begins[1:]) + 1, len(groups))[0]] += count
        last, count = groups[-1], int(found[-1])
        yield pa.array(found, pa.int64())


def positions_in_many_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    name: str,
    num_ranges: int | None = None,
) -> DataFrame:
    """dense_positions() for any number of groups.

    Rows are counted within their range as it is written. Only the group that
    leads a range can have begun in an earlier one, so the offsets to broadcast
    are at most one for each range, however many groups there are.
    """
    count = F.arrow_udf(_run_positions, "bigint").asNondeterministic()
    ranged = _in_ranges(df, group_cols, order_cols, num_ranges).withColumn("_run", count(F.xxhash64(*group_cols)))
    local = cut_lineage(ranged, "positions")
    group = F.struct(*group_cols)
    ends = local.groupBy("_rid").agg(
        F.min_by(group, "_idx").alias("leads"), F.max_by(group, "_idx").alias("ends"), F.max_by("_run", "_idx").alias("n")
    )
    borders = ends.select("_rid", F.col("ends").alias("group"), "n", F.lit(False).alias("leads")).union(
        ends.select("_rid", "leads", F.lit(0).cast("bigint"), F.lit(True))
    )
    earlier = Window.partitionBy("group").orderBy("_rid").rangeBetween(Window.unboundedPreceding, -1)
    offsets = borders.withColumn("_offset", F.sum("n").over(earlier)).where("leads and _offset > 0").select("_rid", "_offset")
    leading = F.col("_run") == F.col("_idx") + 1
    return local.join(F.broadcast(offsets), "_rid", "left").withColumn(
        name, F.col("_run") + F.when(leading, F.coalesce("_offset", F.lit(0))).otherwise(0)
    ).drop("_rid", "_idx", "_run", "_offset")
