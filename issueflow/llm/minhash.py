"""Near-duplicate documents from bottom-k sketches of their word shingles.

One hash function maps a document's shingles to numbers, and the k smallest
are its sketch. Inverted lists of sketch values name documents that may be
alike; only a document's rarest values are listed, as many as two alike
documents can't all miss. The sketch of a union is part of both sketches, so
the share of it that both hold estimates the Jaccard similarity. Pairs that
may reach the threshold are confirmed on their full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issueflow.llm.bitmap import bitmap_of, may_hold
from issueflow.llm.linking import link_lists, list_by_list
from issueflow.llm.words import windows, words
from issueflow.session import cut_lineage


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a text without words has none."""
    for part in words(texts):
        hashes, bounds = windows(part.hashes, part.bounds, size)
        hashes = hashes.view(np.int64)
        for i in range(part.count):
            yield np.unique(hashes[bounds[i] : bounds[i + 1]])


def least_common(k: int, percent: int) -> int:
    """Values that the sketches of two sets at the threshold share but for a chance of about 1 in 300,000."""
    share = percent / 100
    return max(1, math.floor(k * share - 4.5 * math.sqrt(k * share * (1 - share))))


def _lists(column: pa.Array) -> list[np.ndarray]:
    values, offsets = column.values.to_numpy(), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


def similar_sets(k: int, percent: int):
    """Tests for link_lists() on sorted shingle sets: the union sketch estimates, full sets confirm."""
    enough = least_common(k, percent)

    def similar(a: np.ndarray, b: np.ndarray) -> bool:
        if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
            return False
        union = np.union1d(a[:k], b[:k])[:k]
        if len(union) == k and np.isin(union, a[:k]).astype(int) @ np.isin(union, b[:k]) < enough:
            return False
        common = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * common >= percent * (len(a) + len(b) - common)

    def pairs(a: pa.Array, b: pa.Array) -> np.ndarray:
        return np.array([similar(x, y) for x, y in zip(_lists(a), _lists(b))], bool)

    def block(column: pa.Array, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sets = _lists(column)
        members = np.union1d(left, right)
        values, owner = np.concatenate([sets[m] for m in members]), np.repeat(np.arange(len(members)), [len(sets[m]) for m in members])
        _, place, often = np.unique(values, return_inverse=True, return_counts=True)
        shared = np.cumsum(often > 1) - 1
        keep = often[place] > 1
        place, owner = shared[place[keep]], owner[keep]
        order = np.argsort(place, kind="stable")
        place, owner = place[order], owner[order]
        common = np.zeros((len(members), len(members)), np.float32)
        for start in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
            a, b = np.searchsorted(place, (start, start + 4096))
            held = np.zeros((len(members), 4096), np.float32)
            held[owner[a:b], place[a:b] - start] = 1
            common += held @ held.T
        size = np.array([len(sets[m]) for m in members], np.float64)
        close = 100 * common >= percent * (size[:, None] + size[None, :] - common)
        x, y = np.searchsorted(members, left), np.searchsorted(members, right)
        a, b = np.nonzero(close[np.ix_(x, y)])
        return left[a], right[b]

    return pairs, list_by_list(block)


def near_duplicates(docs: DataFrame, percent: int = 85, size: int = 5, k: int = 48, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_shingles, component_id and kept of every row of docs.

    Texts are lower-cased (A-Z) and split at white space; their sets hold distinct
    runs of `size` words, or all words of a shorter text. Documents link if their
    sets have a Jaccard similarity of percent / 100 or more. component_id is the
    smallest id reachable by links, kept marks the document that has it. Null and
    empty texts, and those without words, have no shingles and link with nothing.
    Texts with equal sets are compared once. Other columns are ignored; an empty
    table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, same, sketch = [], [], []
            for found in shingle_sets(batch.column(1), size):
                n.append(len(found))
                same.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                sketch.append(found[:k])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(same, pa.binary()), pa.array(sketch, pa.list_(pa.int64()))],
                ["id", "n", "same", "sketch"],
            )

    sets = cut_lineage(rows.mapInArrow(sketched, "id bigint, n bigint, same binary, sketch array<bigint>"), "sketches")
    classes = sets.where("n > 0").groupBy("same").agg(F.min("id").alias("id"))
    values = (
        sets.join(classes, ["same", "id"])
        .select("id", F.size("sketch").alias("held"), F.explode("sketch").alias("key"))
    )
    often = values.groupBy("key").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    own = Window.partitionBy("id")
    need = F.least(F.lit(least_common(k, percent)), F.ceil(F.col("held") * percent / 100))
    lists = cut_lineage(
        values.join(often, "key")
        .withColumn("shared", F.count(F.lit(1)).over(own))
        .withColumn("place", F.row_number().over(own.orderBy("often", "key")))
        .where((F.col("shared") >= need) & (F.col("place") <= F.col("shared") - need + 1))
        .select("key", "id", (F.col("held") - F.col("shared")).cast("bigint").alias("standing")),
        "sketch-lists",
    )
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap_of(lists, "id"))

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(wanted.value, batch.column(0).to_numpy())))
            found = list(shingle_sets(batch.column(1), size))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "payload"])

    payload = cut_lineage(
        rows.where("id is not null").mapInArrow(full, "id bigint, payload array<bigint>").join(lists.select("id").distinct(), "id", "left_semi"),
        "shingle-sets",
    )
    components = link_lists(lists, payload, *similar_sets(k, percent))
    named = classes.join(components.withColumnRenamed("node", "id"), "id", "left").select("same", F.coalesce("component", "id").alias("component_id"))
    found = F.coalesce("component_id", "id")
    return sets.select("id", "n", "same").join(named, "same", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), found.alias("component_id"), (found == F.col("id")).alias("kept")
    )
