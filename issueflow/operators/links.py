"""Links: edge extraction, closure from a project's seeds, ids, resolution and dedupe.

The closure is a breadth-first search written as a loop of joins. Each round
joins the frontier to the edge table, keeps targets that are exportable
issues and not yet visited, and writes the new level as a table in the
checkpoint folder, so lineage stays short and a lost executor only
recomputes one round. Rounds equal the graph depth from the seeds. The edge
table is written once bucketed by owner key, and visited issues once bucketed
by export and key, so a round shuffles only its frontier and what that leads
to, never the edges or the issues visited before. Visited issues too few to
be worth a bucketed write are broadcast until they are many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issueflow import schemas
from issueflow.functions.json import member
from issueflow.functions.keys import key_number, key_project
from issueflow.operators.numbering import dense_positions
from issueflow.session import bucketed_table, drop_table, scratch_path, write_counted
from issueflow.sources.issues import FIRST_VALID_FETCH_CTE


def extract_links(issues: DataFrame) -> DataFrame:
    """owner_key, pos, other_key, name for each link entry naming another issue.

    other_key is inwardIssue.key when inwardIssue is present, else
    outwardIssue.key; entries with neither are dropped.
    """
    parsed = F.from_json(member("fields", "issuelinks"), schemas.LINKS_DDL)
    entries = issues.select(F.col("key").alias("owner_key"), F.posexplode(parsed).alias("pos", "e"))
    other = F.when(F.col("e.inwardIssue").isNotNull(), F.col("e.inwardIssue.key")).otherwise(
        F.col("e.outwardIssue.key")
    )
    return entries.select(
        "owner_key",
        F.col("pos").cast("int").alias("pos"),
        other.alias("other_key"),
        F.col("e.type.name").alias("name"),
    ).where(F.col("other_key").isNotNull())


def remaining_issues(issues: DataFrame, ledger_keys: DataFrame) -> DataFrame:
    """Issues not listed in the ledger (exact key match)."""
    return issues.join(ledger_keys.select("key").distinct(), "key", "left_anti")


def link_closure(
    remaining_keys: DataFrame,
    edges: DataFrame,
    seeds: DataFrame,
    max_hops: int | None = None,
    broadcast_rows: int = 250_000,
) -> DataFrame:
    """(export, key, hop) of every issue reachable from its export's seeds.

    remaining_keys: key of every exportable issue. edges: owner_key,
    other_key among exportable issues' entries. seeds: export, key. hop is the
    least number of edges from a seed; issues outside remaining_keys are
    never visited, so they are not traversed either. broadcast_rows: how many
    visited issues may be broadcast in a round.
    """
    spark = seeds.sparkSession
    folder = scratch_path(spark, "closure")
    read = lambda paths: spark.read.schema("export string, key string, hop int").parquet(*paths)
    targets, targets_table = bucketed_table(
        edges.select("owner_key", "other_key")
        .join(remaining_keys.select(F.col("key").alias("other_key")), "other_key", "left_semi")
        .distinct(),
        ["owner_key"],
        "edges",
    )
    visited, visited_table = None, None
    levels, recent, n_recent = [], [], 0  # recent: levels that are not in the visited table yet
    step = seeds.select("export", "key").distinct()
    try:
        while True:
            hop = len(levels)
            path = f"{folder}/hop-{hop}"
            n_new = write_counted(step.withColumn("hop", F.lit(hop)), path)
            if n_new == 0 and levels:
                break
            if max_hops is not None and hop > max_hops:
                raise RuntimeError(f"link closure did not finish within {max_hops} rounds")
            levels.append(path)
            recent.append(path)
            n_recent += n_new
            if n_recent > broadcast_rows:
                visited, visited_table = bucketed_table(read(recent).select("export", "key"), ["export", "key"], "visited", visited_table)
                recent, n_recent = [], 0
            step = (
                read([path]).select("export", F.col("key").alias("owner_key"))
                .join(targets, "owner_key")
                .select("export", F.col("other_key").alias("key"))
                .distinct()
            )
            if visited is not None:
                step = step.join(visited, ["export", "key"], "left_anti")
            if recent:
                step = step.join(F.broadcast(read(recent).select("export", "key")), ["export", "key"], "left_anti")
    finally:
        for table in filter(None, (targets_table, visited_table)):
            drop_table(spark, table)
    return read(levels)


def id_order():
    """Order of external ids: hop, then project, then key number descending."""
    return [
        F.col("hop").asc(),
        F.col("project").asc(),
        F.col("number").desc_nulls_last(),
        F.col("key").asc(),
    ]


def assign_external_ids(members: DataFrame, first_ids: DataFrame | None = None) -> DataFrame:
    """members (export, key, hop) plus project, number and external_id 1..N per export.

    first_ids, when given (export, id_base), shifts each export's ids to start
    after id_base, so ids continue across runs.
    """
    base = members.select(
        "export", "key", "hop", key_project("key").alias("project"), key_number("key").alias("number")
    )
    numbered = dense_positions(base, ["export"], id_order(), "external_id")
    if first_ids is not None:
        numbered = numbered.join(F.broadcast(first_ids), "export", "left").select(
            "export", "key", "hop", "project", "number",
            (F.col("external_id") + F.coalesce(F.col("id_base"), F.lit(0))).alias("external_id"),
        )
    return numbered


def resolve_link_ids(links: DataFrame, ids: DataFrame) -> DataFrame:
    """Entries held by export issues whose far end also has an id.

    links: owner_key, pos, other_key, name. ids: export, key, external_id.
    Output: export, owner_key, pos, owner_id, other_id, name.
    """
    owners = ids.select("export", F.col("key").alias("owner_key"), F.col("external_id").alias("owner_id"))
    others = ids.select("export", F.col("key").alias("other_key"), F.col("external_id").alias("other_id"))
    return (
        links.join(owners, "owner_key")
        .join(others, ["export", "other_key"])
        .select("export", "owner_key", "pos", "owner_id", "other_id", "name")
    )


def dedupe_links(resolved: DataFrame) -> DataFrame:
    """One link per unordered id pair: export, source, destination, sourceId, destinationId, name.

    The smaller id is the source; the name is that of the entry with the
    smallest (owner_id, pos). Partial aggregation runs before the shuffle.
    """
    lo = F.least("owner_id", "other_id")
    hi = F.greatest("owner_id", "other_id")
    return (
        resolved.groupBy("export", lo.alias("source"), hi.alias("destination"))
        .agg(F.min_by("name", F.struct("owner_id", "pos")).alias("name"))
        .select(
            "export",
            "source",
            "destination",
            F.col("source").cast("string").alias("sourceId"),
            F.col("destination").cast("string").alias("destinationId"),
            "name",
        )
    )


def export_links(deduped: DataFrame) -> DataFrame:
    """Deduplicated links numbered by (source, destination) as numbers, from 1."""
    numbered = dense_positions(
        deduped, ["export"], [F.col("source").asc(), F.col("destination").asc()], "pos"
    )
    return numbered.select("export", "pos", "name", "sourceId", "destinationId", "source", "destination")


def dangling_links(links: DataFrame, ids: DataFrame, ledger_keys: DataFrame) -> DataFrame:
    """Entries of export issues whose far end has no id, with reason 'ledger' or 'missing'."""
    owners = ids.select("export", F.col("key").alias("owner_key"))
    others = ids.select("export", F.col("key").alias("other_key"))
    held = links.join(owners, "owner_key")
    dropped = held.join(others, ["export", "other_key"], "left_anti")
    ledger = ledger_keys.select(F.col("key").alias("other_key")).distinct().withColumn("in_ledger", F.lit(True))
    return dropped.join(ledger, "other_key", "left").select(
        "export",
        "owner_key",
        "pos",
        "other_key",
        "name",
        F.when(F.col("in_ledger"), F.lit("ledger")).otherwise(F.lit("missing")).alias("reason"),
    )


# Reference SQL (DuckDB dialect). The closure is a bounded recursive walk
# (a shortest path never has more edges than there are issues) followed by
# the least hop per key.

_LINKS_TYPE = '[{"type":{"name":"VARCHAR"},"inwardIssue":{"key":"VARCHAR"},"outwardIssue":{"key":"VARCHAR"}}]'

EXTRACTED_LINKS_CTE = f"""
{FIRST_VALID_FETCH_CTE},
parsed AS (
  SELECT key AS owner_key, from_json(fields['issuelinks'], '{_LINKS_TYPE}') AS ls FROM issues
),
entries AS (
  SELECT owner_key, unnest(ls) AS e, unnest(generate_series(0, CAST(len(ls) AS BIGINT) - 1)) AS pos FROM parsed WHERE len(ls) > 0
),
links AS (
  SELECT owner_key, CAST(pos AS INTEGER) AS pos,
         CASE WHEN e.inwardIssue IS NOT NULL THEN e.inwardIssue.key ELSE e.outwardIssue.key END AS other_key,
         e.type.name AS name
  FROM entries
),
extracted AS (SELECT * FROM links WHERE other_key IS NOT NULL)"""

EXTRACTED_LINKS_SQL = f"WITH {EXTRACTED_LINKS_CTE} SELECT owner_key, pos, other_key, name FROM extracted"

UNLISTED_ISSUES_SQL = f"""
WITH {FIRST_VALID_FETCH_CTE}
SELECT key FROM issues WHERE key NOT IN (SELECT line FROM ledger_lines)"""


def closure_cte(project_keys: list[str] | None = None) -> str:
    """CTEs ending in `members(export, key, hop, project, number, external_id)`."""
    if project_keys is None:
        seed_filter = "split_part(key, '-', 1) IN (SELECT key FROM projects WHERE http_status = 200)"
    else:
        seed_filter = "split_part(key, '-', 1) IN (" + ", ".join(f"'{k}'" for k in project_keys) + ")"
    return f"""
{EXTRACTED_LINKS_CTE},
remaining AS (SELECT key FROM issues WHERE key NOT IN (SELECT line FROM ledger_lines)),
edges AS (
  SELECT DISTINCT owner_key, other_key FROM extracted
  WHERE owner_key IN (SELECT key FROM remaining) AND other_key IN (SELECT key FROM remaining)
),
walk(export, key, hop) AS (
  SELECT split_part(key, '-', 1), key, 0 FROM remaining WHERE {seed_filter}
  UNION
  SELECT w.export, e.other_key, w.hop + 1 FROM walk w JOIN edges e ON e.owner_key = w.key
  WHERE w.hop < (SELECT count(*) FROM remaining)
),
closure AS (SELECT export, key, CAST(min(hop) AS INTEGER) AS hop FROM walk GROUP BY export, key),
members AS (
  SELECT export, key, hop, split_part(key, '-', 1) AS project,
         CASE WHEN position('-' IN key) > 0 THEN TRY_CAST(substr(key, position('-' IN key) + 1) AS BIGINT) END AS number,
         row_number() OVER (
           PARTITION BY export ORDER BY hop, split_part(key, '-', 1),
           CASE WHEN position('-' IN key) > 0 THEN TRY_CAST(substr(key, position('-' IN key) + 1) AS BIGINT) END DESC NULLS LAST,
           key
         ) AS external_id
  FROM closure
),
resolved AS (
  SELECT m.export, x.owner_key, x.pos, m.external_id AS owner_id, o.external_id AS other_id, x.name
  FROM extracted x JOIN members m ON m.key = x.owner_key
  JOIN members o ON o.export = m.export AND o.key = x.other_key
),
deduped AS (
  SELECT export, least(owner_id, other_id) AS source, greatest(owner_id, other_id) AS destination,
         arg_min(name, (owner_id, pos)) AS name
  FROM resolved GROUP BY export, least(owner_id, other_id), greatest(owner_id, other_id)
)"""


def closure_sql(project_key: str) -> str:
    return f"WITH RECURSIVE {closure_cte([project_key])} SELECT key, hop FROM members"


def external_ids_sql(project_key: str) -> str:
    return f"WITH RECURSIVE {closure_cte([project_key])} SELECT key, hop, external_id FROM members"


def membership_sql(project_key: str) -> str:
    return (
        f"WITH RECURSIVE {closure_cte([project_key])} SELECT export, key, hop, external_id, hop = 0 AS seed, project "
        "FROM members"
    )


def resolved_links_sql(project_key: str) -> str:
    return f"WITH RECURSIVE {closure_cte([project_key])} SELECT owner_key, pos, owner_id, other_id, name FROM resolved"


def deduped_links_sql(project_key: str) -> str:
    return (
        f"WITH RECURSIVE {closure_cte([project_key])} SELECT CAST(source AS VARCHAR) AS sourceId, "
        "CAST(destination AS VARCHAR) AS destinationId, name FROM deduped"
    )


def numbered_links_sql(project_key: str) -> str:
    return (
        f"WITH RECURSIVE {closure_cte([project_key])} SELECT export, "
        "row_number() OVER (PARTITION BY export ORDER BY source, destination) AS pos, name, "
        "CAST(source AS VARCHAR) AS sourceId, CAST(destination AS VARCHAR) AS destinationId FROM deduped"
    )


def dangling_links_sql(project_key: str) -> str:
    return f"""WITH RECURSIVE {closure_cte([project_key])}
SELECT x.owner_key, x.pos, x.other_key, x.name,
       CASE WHEN x.other_key IN (SELECT line FROM ledger_lines) THEN 'ledger' ELSE 'missing' END AS reason
FROM extracted x JOIN members m ON m.key = x.owner_key
WHERE x.other_key NOT IN (SELECT key FROM members WHERE export = m.export)"""


EXPORT_PLAN_BY_PROJECT_SQL = f"""WITH RECURSIVE {closure_cte(None)},
docs AS (SELECT key AS export FROM projects WHERE http_status = 200),
hops AS (
  SELECT export, sum(CASE WHEN hop = 0 THEN 1 ELSE 0 END) AS n_seeds,
         sum(CASE WHEN hop = 1 THEN 1 ELSE 0 END) AS n_hop1,
         sum(CASE WHEN hop = 2 THEN 1 ELSE 0 END) AS n_hop2,
         sum(CASE WHEN hop >= 3 THEN 1 ELSE 0 END) AS n_deeper,
         max(hop) AS max_hop
  FROM members GROUP BY export
),
nl AS (SELECT export, count(*) AS n_links FROM deduped GROUP BY export)
SELECT docs.export,
       CAST(coalesce(n_seeds, 0) AS BIGINT) AS n_seeds, CAST(coalesce(n_hop1, 0) AS BIGINT) AS n_hop1,
       CAST(coalesce(n_hop2, 0) AS BIGINT) AS n_hop2, CAST(coalesce(n_deeper, 0) AS BIGINT) AS n_deeper,
       CAST(max_hop AS INTEGER) AS max_hop, CAST(coalesce(n_links, 0) AS BIGINT) AS n_links
FROM docs LEFT JOIN hops ON hops.export = docs.export LEFT JOIN nl ON nl.export = docs.export"""
