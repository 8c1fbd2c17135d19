"""Issue-level operators: project selection, ordering, paging and system fields.

Input is the first valid fetch per key (see sources.issues.first_valid_fetches):
key, seq, fetched_at, fields (member name -> JSON text) and changelog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow import schemas
from issueflow.functions.json import is_present, member, string_value
from issueflow.functions.keys import key_number, key_project
from issueflow.operators.numbering import dense_positions
from issueflow.sources.catalog import LISTED_KEYS_CTE
from issueflow.sources.issues import FIRST_VALID_FETCH_CTE

REQUIRED_MEMBERS = ("status", "issuetype", "created", "updated")
SYSTEM_MEMBERS = (
    *REQUIRED_MEMBERS, "priority", "description", "labels", "resolution", "resolutiondate", "duedate", "versions", "summary",
    "fixVersions", "components",
)


def filter_project(issues: DataFrame, project_key: str) -> DataFrame:
    """Issues whose key prefix equals project_key exactly: key, number."""
    return issues.where(key_project("key") == F.lit(project_key)).select(
        "key", key_number("key").alias("number")
    )


def order_issues(issues: DataFrame, project_key: str) -> DataFrame:
    """A project's issues, pos 1 for the highest key number (compared as integers)."""
    seeds = filter_project(issues, project_key)
    ranked = dense_positions(
        seeds, [], [F.col("number").desc_nulls_last(), F.col("key")], "pos"
    )
    return ranked.select("pos", "key")


def page_issues(issues: DataFrame, project_key: str, start_at: int = 0, max_results: int = 100) -> DataFrame:
    """Positions start_at+1 .. start_at+max_results of order_issues."""
    if start_at < 0 or max_results < 0:
        raise ValueError("start_at and max_results must not be negative")
    ordered = order_issues(issues, project_key)
    return ordered.where(
        (F.col("pos") > start_at) & (F.col("pos") <= start_at + max_results)
    )


def hydrate_issues(listed: DataFrame, issues: DataFrame) -> DataFrame:
    """Listed (run_id, rank, key) rows that match an issue exactly, with its seq."""
    return listed.join(issues.select("key", "seq"), "key", "inner").select(
        "run_id", "rank", "key", "seq"
    )


def _name_of(text: F.Column) -> F.Column:
    return F.from_json(text, schemas.NAMED_DDL)["name"]


def _names(text: F.Column) -> F.Column:
    """name of every element of a JSON array of objects; [] when absent or null."""
    parsed = F.from_json(text, schemas.NAMED_LIST_DDL)
    return F.coalesce(F.transform(parsed, lambda e: e["name"]), F.array().cast("array<string>"))


def pluck_names(issues: DataFrame) -> DataFrame:
    """Names of versions, fix versions and components, in order, repeats and nulls kept."""
    f = F.col("fields")
    return issues.select(
        "key",
        _names(member(f, "versions")).alias("versions_names"),
        _names(member(f, "fixVersions")).alias("fix_versions_names"),
        _names(member(f, "components")).alias("component_names"),
    )


def _text_or(text: F.Column, absent: str | None) -> F.Column:
    """Decoded text member: the default when absent, null when JSON null."""
    return (
        F.when(text.isNull(), F.lit(absent))
        .when(~is_present(text), F.lit(None).cast("string"))
        .otherwise(string_value(text))
    )


def system_fields(issues: DataFrame, *others: Column) -> DataFrame:
    """The export's system columns for every issue, plus is_complete, missing and the other columns given."""
    f = F.col("fields")
    status = _name_of(member(f, "status"))
    issue_type = _name_of(member(f, "issuetype"))
    created = _text_or(member(f, "created"), None)
    updated = _text_or(member(f, "updated"), None)
    labels_text = member(f, "labels")
    missing = F.array_compact(
        F.array(
            F.when(status.isNull(), F.lit("status")),
            F.when(issue_type.isNull(), F.lit("issuetype")),
            F.when(created.isNull(), F.lit("created")),
            F.when(updated.isNull(), F.lit("updated")),
        )
    )
    return issues.select(
        "key",
        _name_of(member(f, "priority")).alias("priority"),
        _text_or(member(f, "description"), "").alias("description"),
        status.alias("status"),
        F.when(labels_text.isNull(), F.array().cast("array<string>"))
        .when(~is_present(labels_text), F.lit(None).cast("array<string>"))
        .otherwise(F.from_json(labels_text, "array<string>"))
        .alias("labels"),
        issue_type.alias("issueType"),
        _name_of(member(f, "resolution")).alias("resolution"),
        created.alias("created"),
        updated.alias("updated"),
        _text_or(member(f, "resolutiondate"), None).alias("resolutiondate"),
        _text_or(member(f, "duedate"), None).alias("duedate"),
        _names(member(f, "versions")).alias("affectedVersions"),
        _text_or(member(f, "summary"), "").alias("summary"),
        _names(member(f, "fixVersions")).alias("fixedVersions"),
        _names(member(f, "components")).alias("components"),
        (F.size(missing) == 0).alias("is_complete"),
        missing.alias("missing"),
        *others,
    )


PROJECTED_COLUMNS = (
    "key",
    "priority",
    "description",
    "status",
    "labels",
    "issueType",
    "resolution",
    "created",
    "updated",
    "resolutiondate",
    "duedate",
    "affectedVersions",
    "summary",
    "fixedVersions",
    "components",
)


def project_issue_fields(issues: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejects): system fields of complete issues, and the incomplete ones.

    An issue needs status, issue type, created and updated; rejects list the
    missing members.
    """
    projected = system_fields(issues)
    accepted = projected.where("is_complete").select(*PROJECTED_COLUMNS)
    rejects = projected.where(~F.col("is_complete")).select(
        "key", F.lit("incomplete").alias("reason"), "missing"
    )
    return accepted, rejects


def raw_attachments(issues: DataFrame) -> DataFrame:
    """key, pos and each attachment element as a map of member JSON texts."""
    parsed = F.from_json(member("fields", "attachment"), schemas.ATTACHMENTS_DDL)
    return issues.select("key", F.posexplode(parsed).alias("pos", "a")).select(
        "key",
        F.col("pos").cast("int").alias("pos"),
        F.col("a")["filename"].alias("name"),
        F.col("a")["author"].alias("author_json"),
        F.col("a")["created"].alias("created"),
        F.col("a")["content"].alias("uri"),
        F.when(~F.map_contains_key("a", "description"), F.lit(""))
        .otherwise(F.col("a")["description"])
        .alias("description"),
    )


def raw_comments(issues: DataFrame) -> DataFrame:
    parsed = F.from_json(member("fields", "comment"), schemas.COMMENTS_DDL)["comments"]
    return issues.select("key", F.posexplode(parsed).alias("pos", "c")).select(
        "key",
        F.col("pos").cast("int").alias("pos"),
        F.col("c.body").alias("body"),
        F.col("c.author").alias("author_json"),
        F.col("c.created").alias("created"),
    )


def raw_history_items(issues: DataFrame) -> DataFrame:
    """One row per history item: key, hpos, ipos, author struct, created and the six members."""
    entries = issues.select("key", F.posexplode("changelog.histories").alias("hpos", "h"))
    return entries.select(
        "key",
        F.col("hpos").cast("int").alias("hpos"),
        F.col("h.author").alias("author"),
        F.col("h.created").alias("created"),
        F.posexplode("h.items").alias("ipos", "i"),
    ).select(
        "key",
        "hpos",
        F.col("ipos").cast("int").alias("ipos"),
        "author",
        "created",
        F.col("i.fieldtype").alias("fieldType"),
        F.col("i.field").alias("field"),
        F.col("i.from").alias("from"),
        F.col("i.fromString").alias("fromString"),
        F.col("i.to").alias("to"),
        F.col("i.toString").alias("toString"),
    )


# Reference SQL (DuckDB dialect) for the default project.


_NUMBER_SQL = "CASE WHEN position('-' IN key) > 0 THEN TRY_CAST(substr(key, position('-' IN key) + 1) AS BIGINT) END"


def project_issues_sql(project_key: str) -> str:
    return f"""
WITH {FIRST_VALID_FETCH_CTE}
SELECT key, {_NUMBER_SQL} AS number FROM issues WHERE split_part(key, '-', 1) = '{project_key}'"""


def ordered_issues_sql(project_key: str, start_at: int = 0, max_results: int | None = None) -> str:
    upper = "" if max_results is None else f" AND pos <= {start_at + max_results}"
    return f"""
WITH {FIRST_VALID_FETCH_CTE},
seeds AS (SELECT key, {_NUMBER_SQL} AS number FROM issues WHERE split_part(key, '-', 1) = '{project_key}'),
ordered AS (SELECT row_number() OVER (ORDER BY number DESC NULLS LAST, key) AS pos, key FROM seeds)
SELECT pos, key FROM ordered WHERE pos > {start_at}{upper}"""


HYDRATED_KEYS_SQL = f"""
WITH {FIRST_VALID_FETCH_CTE}, {LISTED_KEYS_CTE}
SELECT listed.run_id, listed.rank, listed.key, issues.seq FROM listed JOIN issues ON issues.key = listed.key"""

_NAMES = "coalesce(list_transform(from_json({m}, '[{{\"name\":\"VARCHAR\"}}]'), lambda e: e.name), CAST([] AS VARCHAR[]))"

PLUCKED_NAMES_SQL = f"""
WITH {FIRST_VALID_FETCH_CTE}
SELECT key,
  {_NAMES.format(m="fields['versions']")} AS versions_names,
  {_NAMES.format(m="fields['fixVersions']")} AS fix_versions_names,
  {_NAMES.format(m="fields['components']")} AS component_names
FROM issues"""


def _text_sql(m: str, absent: str) -> str:
    return (
        f"CASE WHEN {m} IS NULL THEN {absent} WHEN trim({m}) = 'null' THEN NULL "
        f"ELSE json_extract_string({m}, '$') END"
    )


SYSTEM_FIELDS_SQL = f"""
WITH {FIRST_VALID_FETCH_CTE},
projected AS (
  SELECT key,
    json_extract_string(fields['priority'], '$.name') AS priority,
    {_text_sql("fields['description']", "''")} AS description,
    json_extract_string(fields['status'], '$.name') AS status,
    CASE WHEN fields['labels'] IS NULL THEN CAST([] AS VARCHAR[])
         WHEN trim(fields['labels']) = 'null' THEN NULL
         ELSE from_json(fields['labels'], '["VARCHAR"]') END AS labels,
    json_extract_string(fields['issuetype'], '$.name') AS issueType,
    json_extract_string(fields['resolution'], '$.name') AS resolution,
    {_text_sql("fields['created']", "NULL")} AS created,
    {_text_sql("fields['updated']", "NULL")} AS updated,
    {_text_sql("fields['resolutiondate']", "NULL")} AS resolutiondate,
    {_text_sql("fields['duedate']", "NULL")} AS duedate,
    {_NAMES.format(m="fields['versions']")} AS affectedVersions,
    {_text_sql("fields['summary']", "''")} AS summary,
    {_NAMES.format(m="fields['fixVersions']")} AS fixedVersions,
    {_NAMES.format(m="fields['components']")} AS components
  FROM issues
)
SELECT * FROM projected
WHERE status IS NOT NULL AND issueType IS NOT NULL AND created IS NOT NULL AND updated IS NOT NULL"""
