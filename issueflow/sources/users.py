"""Directory lookups: source-directory profiles and target-directory searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issueflow.config import ExportConfig


def scan_users(profiles: DataFrame) -> DataFrame:
    """One row per lookup: account_id, name, email, ok, groups.

    groups lists the exact group names in order (repeats kept); it is empty
    when the lookup succeeded without groups and null when it failed.
    """
    ok = F.col("http_status") == 200
    names = F.transform(F.col("groups.items"), lambda g: g["name"])
    return profiles.select(
        F.col("accountId").alias("account_id"),
        "name",
        F.col("emailAddress").alias("email"),
        ok.alias("ok"),
        F.when(ok, F.coalesce(names, F.array().cast("array<string>"))).alias("groups"),
    )


def flag_exempt_users(profiles: DataFrame, cfg: ExportConfig) -> DataFrame:
    """account_id, name, exempt: a successful lookup with an exempt group."""
    groups = list(cfg.exempt_groups)
    hit = F.exists(
        F.coalesce(F.col("groups.items"), F.array().cast("array<struct<name:string>>")),
        lambda g: g["name"].isin(groups),
    )
    return profiles.select(
        F.col("accountId").alias("account_id"),
        "name",
        F.coalesce((F.col("http_status") == 200) & hit, F.lit(False)).alias("exempt"),
    )


def first_account_match(searches: DataFrame) -> DataFrame:
    """email, account_id of the first candidate, for searches with candidates."""
    return searches.where(F.size("results") > 0).select(
        "email", F.col("results")[0]["accountId"].alias("account_id")
    )


# Reference SQL (DuckDB dialect) with the default exempt group.

SCAN_USERS_SQL = """
SELECT accountId AS account_id, name, emailAddress AS email, http_status = 200 AS ok,
       CASE WHEN http_status = 200
            THEN coalesce(list_transform(groups.items, lambda g: g.name), CAST([] AS VARCHAR[])) END AS groups
FROM user_profiles"""

EXEMPT_USERS_SQL = """
SELECT accountId AS account_id, name,
       coalesce(http_status = 200
                AND list_bool_or(list_transform(coalesce(groups.items, []), lambda g: g.name = 'tracker-administrators')),
                false) AS exempt
FROM user_profiles"""

FIRST_ACCOUNT_MATCH_SQL = """
SELECT email, results[1].accountId AS account_id FROM account_searches WHERE len(results) > 0"""
