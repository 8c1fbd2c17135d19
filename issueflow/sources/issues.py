"""Landed issue fetches: the raw scan, the quarantine split and the first valid fetch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow.functions.json import is_present, member, string_value


def is_valid_fetch() -> F.Column:
    """A fetch is usable when it answered 200, parsed, and carries fields."""
    return (
        (F.col("http_status") == 200)
        & F.col("fields").isNotNull()
        & F.col("corrupt_record").isNull()
    )


def scan_issues(fetches: DataFrame) -> DataFrame:
    """Every landed fetch, duplicates included, with light metadata.

    n_members counts the entries of fields (null when fields is null) and
    has_changelog tells whether history was requested.
    """
    return fetches.select(
        "seq",
        "http_status",
        "key",
        "fetched_at",
        "corrupt_record",
        F.when(F.col("fields").isNotNull(), F.size("fields")).cast("int").alias("n_members"),
        F.col("changelog").isNotNull().alias("has_changelog"),
    )


def reject_reason() -> F.Column:
    return (
        F.when(F.col("corrupt_record").isNotNull(), F.lit("corrupt"))
        .when(
            F.col("http_status").isNull() | (F.col("http_status") != 200),
            F.concat(F.lit("http_"), F.coalesce(F.col("http_status").cast("string"), F.lit("null"))),
        )
        .when(F.col("fields").isNull(), F.lit("empty"))
    )


def split_failed_responses(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) fetches; together they hold every input row.

    Rejected rows carry a reason: corrupt, http_<status> or empty.
    """
    flagged = fetches.withColumn("reason", reject_reason())
    accepted = flagged.where(F.col("reason").isNull()).drop("reason")
    rejected = flagged.where(F.col("reason").isNotNull()).select(
        "seq", "key", "http_status", "reason"
    )
    return accepted, rejected


def first_valid_fetches(fetches: DataFrame, carry: dict[str, Column] | None = None) -> DataFrame:
    """Per key, the valid fetch with the smallest seq; later edits are ignored.

    Implemented as an aggregation (min_by on seq) rather than a window so the
    map-side partial aggregate collapses repeated fetches of a hot key before
    the shuffle. Columns: key, seq, then the carried columns (default
    fetched_at, fields, changelog), then n_valid. Carrying fewer columns lets
    the scan read fewer.
    """
    if carry is None:
        carry = {c: F.col(c) for c in ("fetched_at", "fields", "changelog")}
    valid = fetches.where(is_valid_fetch())
    return (
        valid.groupBy("key")
        .agg(
            F.min("seq").alias("seq"),
            F.count(F.lit(1)).alias("n_valid"),
            F.min_by(F.struct(*[c.alias(n) for n, c in carry.items()]), F.col("seq")).alias("doc"),
        )
        .select("key", "seq", *[F.col(f"doc.{n}").alias(n) for n in carry], "n_valid")
    )


def dedupe_issues(fetches: DataFrame) -> DataFrame:
    """One row per key with a valid fetch: key, seq, fetched_at, n_valid, summary."""
    summary = member("fields", "summary")
    issues = first_valid_fetches(
        fetches,
        {"fetched_at": F.col("fetched_at"), "summary": F.when(is_present(summary), string_value(summary))},
    )
    return issues.select("key", "seq", "fetched_at", "n_valid", "summary")


def refetch_candidates(fetches: DataFrame) -> DataFrame:
    """Keys fetched but never successfully, with their last failure.

    n_attempts counts distinct seq; last_status is the status of the largest
    seq (200 when that row was corrupt) and last_fetched_at its time.
    """
    return (
        fetches.groupBy("key")
        .agg(
            F.max(is_valid_fetch().cast("int")).alias("any_valid"),
            F.count_distinct("seq").alias("n_attempts"),
            F.max_by(F.struct("http_status", "fetched_at"), F.col("seq")).alias("last"),
        )
        .where(F.col("any_valid") == 0)
        .select(
            "key",
            "n_attempts",
            F.col("last.http_status").alias("last_status"),
            F.col("last.fetched_at").alias("last_fetched_at"),
        )
    )


# Reference SQL (DuckDB dialect) over the landed tables, registered as views
# under their table names. Used to check the operators above.

VALID_FETCH_SQL = "http_status = 200 AND fields IS NOT NULL AND corrupt_record IS NULL"

FIRST_VALID_FETCH_CTE = f"""
valid AS (SELECT * FROM issue_fetches WHERE {VALID_FETCH_SQL}),
first_seq AS (SELECT key, min(seq) AS seq, count(*) AS n_valid FROM valid GROUP BY key),
issues AS (
  SELECT f.key, f.seq, f.n_valid, any_value(v.fetched_at) AS fetched_at, any_value(v.fields) AS fields
  FROM first_seq f JOIN valid v ON v.key = f.key AND v.seq = f.seq
  GROUP BY f.key, f.seq, f.n_valid
)"""

SCAN_ISSUES_SQL = """
SELECT seq, http_status, key, fetched_at, corrupt_record,
       CAST(CASE WHEN fields IS NULL THEN NULL ELSE cardinality(fields) END AS INTEGER) AS n_members,
       changelog IS NOT NULL AS has_changelog
FROM issue_fetches"""

REJECTED_FETCHES_SQL = f"""
SELECT seq, key, http_status,
       CASE WHEN corrupt_record IS NOT NULL THEN 'corrupt'
            WHEN http_status <> 200 THEN 'http_' || CAST(http_status AS VARCHAR)
            ELSE 'empty' END AS reason
FROM issue_fetches WHERE NOT ({VALID_FETCH_SQL})"""

FIRST_VALID_FETCH_SQL = f"""
WITH {FIRST_VALID_FETCH_CTE}
SELECT key, seq, fetched_at, n_valid,
       CASE WHEN fields['summary'] IS NULL OR trim(fields['summary']) = 'null' THEN NULL
            ELSE json_extract_string(fields['summary'], '$') END AS summary
FROM issues"""

REFETCH_CANDIDATES_SQL = f"""
SELECT key, count(DISTINCT seq) AS n_attempts,
       arg_max(http_status, seq) AS last_status, arg_max(fetched_at, seq) AS last_fetched_at
FROM issue_fetches GROUP BY key
HAVING max(CASE WHEN {VALID_FETCH_SQL} THEN 1 ELSE 0 END) = 0"""
