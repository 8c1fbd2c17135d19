"""Issue key helpers: a key is PROJECT-NUMBER."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_project(key: Column | str) -> Column:
    """Text before the first hyphen (the whole key when there is none)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.substring_index(key, "-", 1)


def key_number(key: Column | str) -> Column:
    """Text after the first hyphen as a bigint; null when it is not a number."""
    key = F.col(key) if isinstance(key, str) else key
    rest = F.when(F.instr(key, "-") > 0, F.substr(key, F.instr(key, "-") + 1))
    return rest.try_cast("bigint")
