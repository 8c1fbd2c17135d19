"""Next-fit packing of an export's issues into batches under a byte budget.

Batch 1 opens with the first issue (in id order); each next issue joins the
open batch if the batch total plus its size stays within max_bytes, else it
opens the next batch. An oversized issue sits alone and no batch is empty.

Each cut depends on the previous one, yet the work is split into chunks of
consecutive ids that are processed in parallel:

1. Per chunk, for every possible position of its first cut (only the items
   within the first max_bytes of the chunk qualify) the batches opened and the
   bytes left in the last batch are computed, following batch starts rather
   than items, so a chunk costs about one pass.
2. Per export, those small summaries are chained in chunk order to find each
   chunk's entry state: the open batch number and its bytes.
3. Per chunk, items are labelled from the entry state.

Only (export, id, size) rows are shuffled; steps 1 and 3 see one chunk each.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The per-chunk functions run in Python workers. Shipping this module by value
# means executors need numpy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_SCHEMA = (
    "export string, chunk bigint, k bigint, p_incl bigint, opened bigint, used_out bigint, "
    "total bigint, is_first boolean"
)
ENTRY_SCHEMA = "export string, chunk bigint, k bigint, batch_in bigint"
LABEL_SCHEMA = "export string, external_id bigint, size bigint, batch_no bigint"


def _next_start(p_incl: np.ndarray, p_excl: np.ndarray, cur: np.ndarray, max_bytes: int) -> np.ndarray:
    """Index after the batch that opens at each cur: first j with P[j] - P[cur-1] > max."""
    nxt = np.searchsorted(p_incl, p_excl[cur] + max_bytes, side="right")
    return np.maximum(nxt, cur + 1)


def _simulate(p_incl: np.ndarray, p_excl: np.ndarray, starts: np.ndarray, max_bytes: int):
    """For each first start, batches opened through the chunk end and the last batch's start."""
    n = len(p_incl)
    cur = starts.astype(np.int64).copy()
    opened = np.ones(len(cur), dtype=np.int64)
    active = np.arange(len(cur))
    while len(active):
        nxt = _next_start(p_incl, p_excl, cur[active], max_bytes)
        go = nxt < n
        active = active[go]
        cur[active] = nxt[go]
        opened[active] += 1
    return opened, cur


def summarise_chunk(max_bytes: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("external_id")
        sizes = pdf["size"].to_numpy(dtype=np.int64)
        p_incl = np.cumsum(sizes)
        p_excl = p_incl - sizes
        is_first = bool(pdf["is_first"].iloc[0])
        if is_first:
            starts = np.array([0], dtype=np.int64)
        else:
            starts = np.arange(int(np.searchsorted(p_excl, max_bytes, side="left")), dtype=np.int64)
            starts = starts[starts < len(sizes)]
        opened, last = _simulate(p_incl, p_excl, starts, max_bytes)
        total = int(p_incl[-1])
        used_out = total - p_excl[last]
        return pd.DataFrame(
            {
                "export": pdf["export"].iloc[0],
                "chunk": int(pdf["chunk"].iloc[0]),
                "k": starts,
                "p_incl": p_incl[starts] if len(starts) else np.array([], dtype=np.int64),
                "opened": opened,
                "used_out": used_out,
                "total": total,
                "is_first": is_first,
            }
        )

    return run


def chain_chunks(max_bytes: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["chunk", "k"])
        rows = []
        batch = 0
        used = 0
        for chunk, g in pdf.groupby("chunk", sort=True):
            if bool(g["is_first"].iloc[0]):
                rows.append((g["export"].iloc[0], chunk, 0, 0))
                batch = int(g["opened"].iloc[0])
                used = int(g["used_out"].iloc[0])
                continue
            total = int(g["total"].iloc[0])
            if used + total <= max_bytes:
                rows.append((g["export"].iloc[0], chunk, -1, batch))
                used += total
                continue
            p = g["p_incl"].to_numpy(dtype=np.int64)
            i = int(np.searchsorted(p, max_bytes - used, side="right"))
            rows.append((g["export"].iloc[0], chunk, int(g["k"].iloc[i]), batch))
            batch += int(g["opened"].iloc[i])
            used = int(g["used_out"].iloc[i])
        return pd.DataFrame(rows, columns=["export", "chunk", "k", "batch_in"])

    return run


def label_chunk(max_bytes: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("external_id")
        sizes = pdf["size"].to_numpy(dtype=np.int64)
        n = len(sizes)
        p_incl = np.cumsum(sizes)
        p_excl = p_incl - sizes
        k = int(pdf["k"].iloc[0])
        batch_in = int(pdf["batch_in"].iloc[0])
        labels = np.full(n, batch_in, dtype=np.int64)
        if k >= 0:
            cur, b = k, batch_in + 1
            while cur < n:
                nxt = int(_next_start(p_incl, p_excl, np.array([cur]), max_bytes)[0])
                labels[cur:nxt] = b
                b += 1
                cur = nxt
        return pd.DataFrame(
            {
                "export": pdf["export"].to_numpy(),
                "external_id": pdf["external_id"].to_numpy(dtype=np.int64),
                "size": sizes,
                "batch_no": labels,
            }
        )

    return run


def pack_batches(sized: DataFrame, max_bytes: int, chunk_ids: int = 1 << 20, batch_base: DataFrame | None = None) -> DataFrame:
    """(export, external_id, size) -> plus batch_no, next-fit in id order.

    batch_base (export, batch_base), when given, makes batch numbers continue
    after batch_base.
    """
    items = sized.select(
        "export",
        F.col("external_id").cast("bigint").alias("external_id"),
        F.col("size").cast("bigint").alias("size"),
    )
    chunked = items.withColumn("chunk", F.floor((F.col("external_id") - 1) / F.lit(chunk_ids)).cast("bigint"))
    first_chunk = chunked.groupBy("export").agg(F.min("chunk").alias("first_chunk"))
    chunked = chunked.join(first_chunk, "export").withColumn(
        "is_first", F.col("chunk") == F.col("first_chunk")
    ).drop("first_chunk")
    summaries = chunked.groupBy("export", "chunk").applyInPandas(summarise_chunk(max_bytes), SUMMARY_SCHEMA)
    entries = summaries.groupBy("export").applyInPandas(chain_chunks(max_bytes), ENTRY_SCHEMA)
    labelled = (
        chunked.join(entries, ["export", "chunk"])
        .groupBy("export", "chunk")
        .applyInPandas(label_chunk(max_bytes), LABEL_SCHEMA)
    )
    if batch_base is not None:
        labelled = labelled.join(F.broadcast(batch_base), "export", "left").select(
            "export", "external_id", "size",
            (F.col("batch_no") + F.coalesce("batch_base", F.lit(0))).alias("batch_no"),
        )
    return labelled


def batch_summary(packed: DataFrame, max_bytes: int) -> DataFrame:
    """Per batch: n_issues, issue_bytes, first_id, last_id, over_budget."""
    return packed.groupBy("export", "batch_no").agg(
        F.count(F.lit(1)).alias("n_issues"),
        F.sum("size").alias("issue_bytes"),
        F.min("external_id").alias("first_id"),
        F.max("external_id").alias("last_id"),
    ).withColumn("over_budget", F.col("issue_bytes") > F.lit(max_bytes))
