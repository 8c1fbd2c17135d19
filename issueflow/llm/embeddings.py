"""Near-duplicate vectors: random-hyperplane hashing, exact cosines, connected components.

Each of several tables cuts the space by a few random hyperplanes; vectors on
the same side of all of them share a bucket. Vectors of a bucket are compared
exactly, block by block, so a crowded bucket is many tasks of bounded size.
Bits and tables follow from the number of vectors and the wanted recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issueflow.llm.components import connected_components
from issueflow.session import cut_lineage

BLOCK_ROWS = 512
_BUCKET_ROWS = 64


def plan_tables(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits for buckets of about 64 of `rows` random vectors, and tables that find a pair at `cosine` with `recall`."""
    bits = max(1, min(62, round(math.log2(max(rows, 1) / _BUCKET_ROWS)))) if rows > _BUCKET_ROWS else 1
    same_side = 1 - math.acos(cosine) / math.pi
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - same_side**bits))


def _matrix(column: pa.Array) -> list[np.ndarray | None]:
    """Each row's vector in double precision; None unless all components are finite and some isn't zero."""
    out = []
    for row in column:
        values = row.as_py()
        vector = np.array([np.nan if v is None else v for v in values], np.float64) if values else None
        out.append(vector if vector is not None and np.isfinite(vector).all() and vector.any() else None)
    return out


def _link_block(ids: np.ndarray, weights: np.ndarray, vectors: np.ndarray, sides: np.ndarray, table: int, left: np.ndarray, right: np.ndarray, cosine: float):
    """For rows left x right of a block: newly found links of each row, and edges that span what is linked."""
    close = vectors[left] @ vectors[right].T >= cosine
    a, b = np.nonzero(close)
    a, b = left[a], right[b]
    keep = ids[a] < ids[b] if left is right else np.ones(len(a), bool)
    a, b = a[keep], b[keep]
    new = np.ones(len(a), bool)
    for t in range(table):  # an earlier table has already counted pairs that shared its bucket
        new &= sides[a, t] != sides[b, t]
    links = np.bincount(a[new], weights[b[new]], len(ids)) + np.bincount(b[new], weights[a[new]], len(ids))
    root = np.arange(len(ids))
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            break
    return links, root


def near_duplicates(
    vectors: DataFrame,
    cosine: float = 0.93,
    recall: float = 0.999,
    seed: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """id, n_links, component_id and kept of every row of vectors.

    Rows link if their labels are equal and not null and their cosine reaches the
    threshold. n_links counts other rows linked directly, component_id is the
    smallest id reachable, kept marks the row that has it. Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing. Equal
    vectors are compared once and counted as often as they occur; vectors of
    different lengths are told apart like labels. Other columns are ignored. An
    empty table gives an empty result. `recall` is the chance to find a pair at
    the threshold itself; closer pairs are found more surely.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    sizes = rows.where("label is not null").groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, tables = plan_tables(sizes, cosine, recall)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        powers = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            found = _matrix(batch.column(1))
            keys: list[list[int] | None] = [None] * len(found)
            for size in {len(v) for v in found if v is not None}:
                at = [i for i, v in enumerate(found) if v is not None and len(v) == size]
                if size not in planes:
                    planes[size] = np.random.Generator(np.random.PCG64([seed, size])).standard_normal((size, tables * bits))
                stacked = np.stack([found[i] for i in at])
                stacked /= np.abs(stacked).max(axis=1, keepdims=True)
                over = (stacked @ planes[size] > 0).reshape(len(at), tables, bits)
                for i, sides in zip(at, (over @ powers).tolist()):
                    keys[i] = sides
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int64()))], ["id", "vector", "label", "sides"])

    kinds = rows.schema
    schema = f"id {kinds['id'].dataType.simpleString()}, vector {kinds['vector'].dataType.simpleString()}, label {kinds['label'].dataType.simpleString()}, sides array<bigint>"
    sided = cut_lineage(rows.mapInArrow(hashed, schema).withColumn("text", F.when(F.col("sides").isNotNull() & F.col("label").isNotNull(), F.to_json(F.struct("label", "vector")))).withColumn("same", F.sha2("text", 256)).drop("text"), "sided-vectors")
    groups = cut_lineage(
        sided.where("same is not null").groupBy("same").agg(
            F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"), F.first("vector").alias("vector"),
            F.first("label").alias("label"), F.first("sides").alias("sides"),
        ),
        "distinct-vectors",
    )
    placed = groups.select(
        "id", "weight", "vector", "label", "sides", F.posexplode("sides").alias("tab", "side")
    ).withColumn("size", F.size("vector"))
    bucket = ["label", "size", "tab", "side"]
    crowded = placed.groupBy(*bucket).count().where("count > 1").withColumn("parts", F.ceil(F.col("count") / BLOCK_ROWS))
    blocks = (
        placed.join(crowded.drop("count"), bucket)
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
        .withColumn("i", F.least("part", "other"))
        .withColumn("j", F.greatest("part", "other"))
    )

    def compared(block: pa.Table) -> pa.Table:
        ids = block["id"].to_numpy()
        vectors = np.stack(_matrix(block["vector"].combine_chunks()))
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        part, i, j = block["part"].to_numpy(), block["i"][0].as_py(), block["j"][0].as_py()
        left, right = np.flatnonzero(part == i), np.flatnonzero(part == j)
        right = left if i == j else right
        links, root = _link_block(
            ids, block["weight"].to_numpy(), vectors, np.stack(block["sides"].to_pylist()), block["tab"][0].as_py(), left, right, cosine
        )
        said = np.flatnonzero((links > 0) | (root != np.arange(len(ids))))
        return pa.table({"id": ids[said], "links": links[said].astype(np.int64), "near": ids[root[said]]})

    picked = blocks.select("id", "weight", "vector", "sides", *bucket[:1], "size", "tab", "side", "part", "i", "j")
    id_kind = kinds["id"].dataType.simpleString()
    found = cut_lineage(
        picked.groupBy("label", "size", "tab", "side", "i", "j").applyInArrow(compared, f"id {id_kind}, links bigint, near {id_kind}"),
        "vector-links",
    )
    components = connected_components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (
        groups.select("same", "id", "weight")
        .join(counted, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("same", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return sided.select("id", "same").join(named, "same", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )
