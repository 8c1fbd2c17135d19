"""Find which members of candidate lists are alike, without comparing all pairs.

Members of a list share a key, so they may be alike; lists overlap and may be
very long. In star rounds every list compares its members with one leader
only, and what is alike joins a component. Most lists then lie within one
component and are done. In those that don't, members are compared in blocks of
bounded size, and a block returns edges that span what it found, not pairs.
No two members that share a list and are alike end up in different components.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issueflow.llm.components import connected_components
from issueflow.session import cut_lineage, cut_lineage_counted

BLOCK_ROWS = 1024

#: Compares payloads row by row.
PairTest = Callable[[pa.Array, pa.Array], np.ndarray]
#: Finds alike members among payloads, by position. For each (left, right) of a bundle of lists, those in `left` are compared with those in `right`.
BlockTest = Callable[[pa.Array, list[tuple[np.ndarray, np.ndarray]]], tuple[np.ndarray, np.ndarray]]


def list_by_list(test: Callable[[pa.Array, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> BlockTest:
    """A block test that takes each list of a bundle by itself."""

    def run(column: pa.Array, lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        found = [test(column, left, right) for left, right in lists]
        return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])

    return run


def spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For edges (a, b) among n members, each member's first connected one."""
    root = np.arange(n)
    while len(a):
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            break
    return root


def link_lists(lists: DataFrame, payload: DataFrame, pair_test: PairTest, block_test: BlockTest, star_rounds: int = 2) -> DataFrame:
    """node and component for every member that is alike another.

    lists has rows (key, id, standing), ids being bigint; the member of lowest
    standing leads its list. payload has one row (id, payload) for each member.
    """
    alike = F.arrow_udf(lambda a, b: pa.array(pair_test(a, b), pa.bool_()), "boolean")
    edges: DataFrame | None = None
    components: DataFrame | None = None
    left = lists.withColumn("component", F.col("id"))
    for turn in range(star_rounds + 1):
        if components is not None:
            left = lists.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn(
                "component", F.coalesce("component", "id")
            )
        standing = F.col("standing") if turn % 2 == 0 else F.xxhash64(F.lit(turn), "id")
        heads = (
            left.groupBy("key")
            .agg(
                F.min(F.struct(standing.alias("standing"), "id", "component")).alias("head"),
                F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("members"),
            )
            .where("low <> high")
            .select("key", F.col("head.id").alias("leader"), F.col("head.component").alias("led"), "members")
        )
        if turn == star_rounds:
            break
        pairs = left.join(heads, "key").where("component <> led").select("leader", "id").distinct()
        tested = (
            pairs.join(payload.withColumnRenamed("payload", "p"), "id")
            .join(payload.select(F.col("id").alias("leader"), F.col("payload").alias("q")), "leader")
            .where(alike("p", "q"))
            .select(F.col("leader").alias("a"), F.col("id").alias("b"))
        )
        tested = cut_lineage(tested, "alike")
        edges = tested if edges is None else edges.union(tested)
        components = connected_components(edges)
    open_lists, rows = cut_lineage_counted(
        left.join(heads.select("key", "members"), "key").select("key", "id", "members"), "open-lists"
    )
    if not rows:
        return components

    parts = F.ceil(F.col("members") / BLOCK_ROWS)
    bundles = rows // BLOCK_ROWS + 1
    blocks = (
        open_lists.withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
        .select(
            "key", "id", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
            F.when(F.col("parts") > 1, F.xxhash64("key")).otherwise(F.pmod(F.xxhash64("key"), F.lit(bundles))).alias("bundle"),
        )
        .join(payload, "id")
    )

    def compared(block: pa.Table) -> pa.Table:
        ids, part = block["id"].to_numpy(), block["part"].to_numpy()
        i, j = block["i"][0].as_py(), block["j"][0].as_py()
        rows_of = block["payload"].combine_chunks()
        _, key = np.unique(block["key"].to_numpy(), return_inverse=True)
        order = np.argsort(key, kind="stable")
        lists = np.split(order, np.flatnonzero(np.diff(key[order])) + 1)
        a, b = block_test(rows_of, [(members[part[members] == i], members[part[members] == j]) for members in lists])
        root = spanning(a, b, len(ids))
        said = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[root[said]], "b": ids[said]})

    more = blocks.groupBy("bundle", "i", "j").applyInArrow(compared, "a bigint, b bigint")
    return connected_components(edges.union(cut_lineage(more, "alike")))
