"""Joins against lookup tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issueflow.session import cut_lineage_counted


class Lookup:
    """A materialised lookup table with a known row count.

    The table is written once (it is reused by many joins), counted, and
    broadcast only when it has at most max_rows rows. Larger tables are
    joined by shuffle; adaptive execution then splits skewed partitions of
    the large side.
    """

    def __init__(self, df: DataFrame, max_rows: int):
        self.df, self.rows = cut_lineage_counted(df, "lookup")
        self.max_rows = max_rows

    @property
    def broadcastable(self) -> bool:
        return self.rows <= self.max_rows

    def side(self) -> DataFrame:
        return F.broadcast(self.df) if self.broadcastable else self.df

    def join(self, big: DataFrame, on, how: str = "left") -> DataFrame:
        return big.join(self.side(), on, how)
