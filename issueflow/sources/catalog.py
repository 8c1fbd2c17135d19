"""Field catalog, project documents and listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issueflow.config import ExportConfig


def scan_field_catalog(catalog: DataFrame) -> DataFrame:
    """id, name and custom_type (schema.custom; null when schema is null)."""
    return catalog.select("id", "name", F.col("schema.custom").alias("custom_type"))


def allowed_fields(catalog: DataFrame, cfg: ExportConfig) -> DataFrame:
    """Catalog entries whose custom type is exactly one of the allowed types."""
    return catalog.where(F.col("schema.custom").isin(list(cfg.allowed_types))).select(
        F.col("id").alias("field_id"),
        F.col("name").alias("field_name"),
        F.col("schema.custom").alias("field_type"),
    )


def scan_projects(projects: DataFrame) -> DataFrame:
    """Projects that answered 200, with the document carried unchanged.

    Columns: key, name, doc_key, n_members, doc (the JSON text as landed).
    """
    ok = projects.where(F.col("http_status") == 200)
    return ok.select(
        "key",
        F.get_json_object("doc", "$.name").alias("name"),
        F.get_json_object("doc", "$.key").alias("doc_key"),
        F.size(F.json_object_keys("doc")).cast("int").alias("n_members"),
        "doc",
    )


def scan_search_pages(pages: DataFrame) -> DataFrame:
    """Listed keys per listing run: run_id, project, rank, key, total.

    A page's element p has rank startAt + p. Of pages repeating a
    (run_id, startAt), the one with the smallest page_id is kept; the run's
    total is the one on its smallest page_id.
    """
    kept = pages.groupBy("run_id", "startAt").agg(
        F.min_by(F.struct("project", "issues"), F.col("page_id")).alias("page")
    )
    totals = pages.groupBy("run_id").agg(F.min_by("total", F.col("page_id")).alias("total"))
    listed = kept.select(
        "run_id",
        F.col("page.project").alias("project"),
        "startAt",
        F.posexplode("page.issues").alias("p", "entry"),
    ).select(
        "run_id",
        "project",
        (F.col("startAt") + F.col("p")).alias("rank"),
        F.col("entry.key").alias("key"),
    )
    return listed.join(totals, "run_id").select("run_id", "project", "rank", "key", "total")


def latest_runs(pages: DataFrame) -> DataFrame:
    """The largest run_id of each project."""
    return pages.groupBy("project").agg(F.max("run_id").alias("run_id"))




# Reference SQL (DuckDB dialect) for the scans above.

SCAN_FIELD_CATALOG_SQL = "SELECT id, name, schema.custom AS custom_type FROM field_catalog"


def allowed_fields_sql(cfg: ExportConfig) -> str:
    """Reference SQL of allowed_fields for a configuration."""
    types = ", ".join("'" + t.replace("'", "''") + "'" for t in cfg.allowed_types)
    return (
        "SELECT id AS field_id, name AS field_name, schema.custom AS field_type "
        f"FROM field_catalog WHERE schema.custom IN ({types})"
    )


SCAN_PROJECTS_SQL = """
SELECT key, json_extract_string(doc, '$.name') AS name, json_extract_string(doc, '$.key') AS doc_key,
       CAST(len(json_keys(doc)) AS INTEGER) AS n_members
FROM projects WHERE http_status = 200"""

LISTED_KEYS_CTE = """
kept AS (
  SELECT run_id, startAt, arg_min(project, page_id) AS project, arg_min(issues, page_id) AS issues
  FROM search_pages GROUP BY run_id, startAt
),
totals AS (SELECT run_id, arg_min(total, page_id) AS total FROM search_pages GROUP BY run_id),
entries AS (
  SELECT run_id, project, startAt, unnest(issues) AS e, unnest(generate_series(0, CAST(len(issues) AS BIGINT) - 1)) AS p
  FROM kept WHERE len(issues) > 0
),
listed AS (
  SELECT entries.run_id, project, startAt + p AS rank, e.key AS key, total
  FROM entries JOIN totals ON totals.run_id = entries.run_id
)"""

LISTED_KEYS_SQL = f"WITH {LISTED_KEYS_CTE} SELECT run_id, project, rank, key, total FROM listed"
