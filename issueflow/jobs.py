"""Ready-to-run jobs: each takes a session and a folder of landed tables.

Every job reads the tables it needs under declared schemas and returns a
DataFrame. Jobs that export write their files and state below a fresh
folder in the cluster's shared checkpoint folder (spark.checkpoint.dir)
unless out_dir / state_dir are given.

Jobs that need one project default to DEFAULT_PROJECT.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issueflow.config import ExportConfig
from issueflow.functions.keys import key_project
from issueflow.operators import batching
from issueflow.operators import custom_fields as cf
from issueflow.operators import identity as idn
from issueflow.operators import issues as iss
from issueflow.operators import links as lk
from issueflow.operators import privacy as prv
from issueflow.operators import records as rec
from issueflow.plans import export as ex
from issueflow.plans import losses, site, verify
from issueflow.plans.context import ExportContext, Inputs
from issueflow.session import cut_lineage, scratch_path
from issueflow.sources import catalog as cat
from issueflow.sources import files
from issueflow.sources import issues as src
from issueflow.sources import state
from issueflow.sources import users as usr
from issueflow.sources.catalog import LISTED_KEYS_CTE
from issueflow.sources.issues import FIRST_VALID_FETCH_CTE
from issueflow.sources.tables import read_table

DEFAULT_PROJECT = "CORE"


def _ctx(spark, root, mode="cloud", state_dir=None, members=None, changelog=True, **cfg) -> ExportContext:
    """The tables of a folder; members and changelog tell what the job needs of issue documents."""
    return ExportContext(spark, Inputs.load(spark, root), ExportConfig(mode=mode, **cfg), state_dir, members=members, changelog=changelog)


def _keys(spark: SparkSession, root: str, project_key: str | None = None) -> DataFrame:
    """key and seq of the first valid fetches, of one project or of all."""
    fetches = read_table(spark, root, "issue_fetches").where(src.is_valid_fetch())
    if project_key is not None:
        fetches = fetches.where(key_project("key") == project_key)
    return fetches.groupBy("key").agg(F.min("seq").alias("seq"))


# --- scans ----------------------------------------------------------------


def scan_issues(spark: SparkSession, root: str) -> DataFrame:
    return src.scan_issues(read_table(spark, root, "issue_fetches"))


def split_failed_responses(spark: SparkSession, root: str) -> DataFrame:
    _, rejected = src.split_failed_responses(read_table(spark, root, "issue_fetches"))
    return rejected


def dedupe_issues(spark: SparkSession, root: str) -> DataFrame:
    return src.dedupe_issues(read_table(spark, root, "issue_fetches"))


def refetch_candidates(spark: SparkSession, root: str) -> DataFrame:
    return src.refetch_candidates(read_table(spark, root, "issue_fetches"))


def scan_search_pages(spark: SparkSession, root: str) -> DataFrame:
    return cat.scan_search_pages(read_table(spark, root, "search_pages"))


def scan_field_catalog(spark: SparkSession, root: str) -> DataFrame:
    return cat.scan_field_catalog(read_table(spark, root, "field_catalog", optional=True))


def scan_users(spark: SparkSession, root: str) -> DataFrame:
    return usr.scan_users(read_table(spark, root, "user_profiles"))


def scan_projects(spark: SparkSession, root: str) -> DataFrame:
    return cat.scan_projects(read_table(spark, root, "projects")).drop("doc")


def read_exemption_state(spark: SparkSession, root: str) -> DataFrame:
    return state.read_exemption_state(read_table(spark, root, "exemption_lines", optional=True))


def read_account_state(spark: SparkSession, root: str) -> DataFrame:
    return state.read_account_state(read_table(spark, root, "account_lines", optional=True))


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    return state.read_ledger(read_table(spark, root, "ledger_lines", optional=True))


def migrate_state_files(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    i = Inputs.load(spark, root)
    return state.migrate_state_files(
        spark, i.exemption_lines, i.account_lines, i.ledger_lines, state_dir or scratch_path(spark, "state")
    )


# --- issues ---------------------------------------------------------------


def filter_project(spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT) -> DataFrame:
    return iss.filter_project(_keys(spark, root, project_key), project_key)


def order_issues(spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT) -> DataFrame:
    return iss.order_issues(_keys(spark, root, project_key), project_key)


def page_issues(
    spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT, start_at: int = 0, max_results: int = 100
) -> DataFrame:
    return iss.page_issues(_keys(spark, root, project_key), project_key, start_at, max_results)


def hydrate_issues(spark: SparkSession, root: str) -> DataFrame:
    return iss.hydrate_issues(cat.scan_search_pages(read_table(spark, root, "search_pages", optional=True)), _keys(spark, root))


def listing_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per listing run: keys listed but not fetched validly, and the shortfall against the total."""
    all_pages = read_table(spark, root, "search_pages", optional=True)
    listed = cat.scan_search_pages(all_pages)
    keys = listed.select("run_id", "key").distinct()
    matched = keys.join(_keys(spark, root), "key", "left_semi")
    runs = listed.groupBy("run_id").agg(F.first("project").alias("project"), F.first("total").alias("total"))
    n_listed = keys.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_listed"))
    n_fetched = matched.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_fetched"))
    pages = all_pages.groupBy("run_id").agg(
        F.first("project").alias("p_project"), F.min_by("total", "page_id").alias("p_total")
    )
    out = pages.join(runs, "run_id", "left").join(n_listed, "run_id", "left").join(n_fetched, "run_id", "left")
    n_l = F.coalesce("n_listed", F.lit(0)).cast("bigint")
    n_f = F.coalesce("n_fetched", F.lit(0)).cast("bigint")
    return out.select(
        "run_id",
        F.coalesce("project", "p_project").alias("project"),
        F.coalesce("total", "p_total").cast("bigint").alias("total"),
        n_l.alias("n_listed"),
        n_f.alias("n_fetched"),
        (n_l - n_f).alias("n_missing"),
        (F.coalesce("total", "p_total") - n_f).cast("bigint").alias("shortfall"),
    )


LISTING_GAPS_SQL = f"""
WITH {FIRST_VALID_FETCH_CTE}, {LISTED_KEYS_CTE},
runs AS (SELECT run_id, arg_min(project, page_id) AS project, arg_min(total, page_id) AS total
         FROM search_pages GROUP BY run_id),
keys AS (SELECT DISTINCT run_id, key FROM listed),
counts AS (
  SELECT run_id, count(*) AS n_listed, count(*) FILTER (WHERE key IN (SELECT key FROM issues)) AS n_fetched
  FROM keys GROUP BY run_id
)
SELECT runs.run_id, runs.project, runs.total,
       CAST(coalesce(n_listed, 0) AS BIGINT) AS n_listed, CAST(coalesce(n_fetched, 0) AS BIGINT) AS n_fetched,
       CAST(coalesce(n_listed, 0) - coalesce(n_fetched, 0) AS BIGINT) AS n_missing,
       CAST(runs.total - coalesce(n_fetched, 0) AS BIGINT) AS shortfall
FROM runs LEFT JOIN counts ON counts.run_id = runs.run_id"""


def project_issue_fields(spark: SparkSession, root: str, rejects_dir: str | None = None) -> DataFrame:
    """Complete issues in the export's shape. Those that lack a required member are written to rejects_dir."""
    ctx = _ctx(spark, root, members=iss.SYSTEM_MEMBERS, changelog=False)
    accepted, rejects = iss.project_issue_fields(ctx.issues)
    rejects.write.mode("overwrite").parquet(rejects_dir or scratch_path(spark, "rejects"))
    return accepted


def pluck_names(spark: SparkSession, root: str) -> DataFrame:
    return iss.pluck_names(_ctx(spark, root, members=("versions", "fixVersions", "components"), changelog=False).issues)


def _roles(ctx: ExportContext, role: str) -> DataFrame:
    return ctx.resolved_refs.where(F.col("role") == role).select("key", "pos", "identity")


def map_attachments(spark: SparkSession, root: str, mode: str = "cloud") -> DataFrame:
    ctx = _ctx(spark, root, mode, members=("attachment",), changelog=False)
    raw = iss.raw_attachments(ctx.issues)
    return raw.join(_roles(ctx, "attachment"), ["key", "pos"], "left").select(
        "key", "pos", "name", F.col("identity").alias("attacher"), "created", "uri", "description"
    )


def map_comments(spark: SparkSession, root: str, mode: str = "cloud") -> DataFrame:
    ctx = _ctx(spark, root, mode, members=("comment",), changelog=False)
    raw = iss.raw_comments(ctx.issues)
    return raw.join(_roles(ctx, "comment"), ["key", "pos"], "left").select(
        "key", "pos", "body", F.col("identity").alias("author"), "created"
    )


def map_history(spark: SparkSession, root: str, mode: str = "cloud") -> DataFrame:
    ctx = _ctx(spark, root, mode, members=())
    items = iss.raw_history_items(ctx.issues)
    authors = _roles(ctx, "history").withColumnRenamed("pos", "hpos")
    return items.join(authors, ["key", "hpos"], "left").select(
        "key", "hpos", "ipos", F.col("identity").alias("author"), "created",
        "fieldType", "field", "from", "fromString", "to", "toString",
    )


# --- users ----------------------------------------------------------------


def flag_exempt_users(spark: SparkSession, root: str) -> DataFrame:
    return usr.flag_exempt_users(read_table(spark, root, "user_profiles"), ExportConfig())


def first_account_match(spark: SparkSession, root: str) -> DataFrame:
    return usr.first_account_match(read_table(spark, root, "account_searches"))


def map_accounts(spark: SparkSession, root: str) -> DataFrame:
    ctx = _ctx(spark, root, "datacenter")
    return idn.map_accounts(ctx.stored_accounts, ctx.inputs.searches, ctx.cfg)


def resolve_users(spark: SparkSession, root: str, mode: str = "cloud") -> DataFrame:
    ctx = _ctx(spark, root, mode, members=("reporter", "assignee"), changelog=False)
    return ctx.resolved_refs.where(F.col("role").isin("reporter", "assignee")).select("key", "role", "identity")


def user_identity_map(spark: SparkSession, root: str, mode: str = "cloud") -> DataFrame:
    """The identity of every distinct user that issues name by an object; bare picker texts are none."""
    ctx = _ctx(spark, root, mode)
    users = ctx.resolved_refs.where(~F.col("u.empty") & ~F.col("u.bare"))
    return users.select("u.user_key", "u.email", "identity", "rule").distinct()


def privacy_audit(spark: SparkSession, root: str, mode: str = "cloud") -> DataFrame:
    """Where exported text still names people whom the export anonymises: item, place and term."""
    ctx = _ctx(spark, root, mode)
    texts = prv.exported_texts(ctx.records).unionByName(prv.project_texts(cat.scan_projects(ctx.inputs.projects)))
    return prv.find_terms(texts, prv.anonymised_terms(ctx.resolved_refs, ctx.cfg.placeholder))


def user_rule_counts(
    spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT, mode: str = "cloud"
) -> DataFrame:
    ctx = _ctx(spark, root, mode, members=("reporter",), changelog=False).for_keys(_keys(spark, root, project_key))
    seeds = ctx.resolved_refs.where(
        (F.col("role") == "reporter") & (key_project("key") == F.lit(project_key))
    )
    return seeds.groupBy(F.col("rule").cast("int").alias("rule")).agg(F.count(F.lit(1)).alias("n"))


def anonymised_issue_listing(
    spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT, mode: str = "cloud"
) -> DataFrame:
    """One project's issues, highest key first, with non-exempt reporters anonymised."""
    ctx = _ctx(spark, root, mode, members=("status", "reporter"), changelog=False)
    ordered = iss.order_issues(_keys(spark, root, project_key), project_key)
    scoped = ctx.for_keys(ordered)
    status = scoped.issues.select(
        "key", F.from_json(F.try_element_at("fields", F.lit("status")), "struct<name:string>")["name"].alias("status")
    )
    reporters = scoped.resolved_refs.where(F.col("role") == "reporter").select("key", F.col("identity").alias("reporter"))
    return ordered.join(status, "key", "left").join(reporters, "key", "left").select("pos", "key", "status", "reporter")


def resolve_user_fields(spark: SparkSession, root: str, mode: str = "cloud") -> DataFrame:
    ctx = _ctx(spark, root, mode, members=("customfield_",), changelog=False)
    fields = ctx.unwrapped.where(
        F.col("field_type").endswith(":userpicker") | F.col("field_type").endswith(":multiuserpicker")
    ).select("key", "field_id")
    picked = cf.picker_values(ctx.resolved_refs.where(F.col("role").isin("userpicker", "multiuserpicker")))
    return fields.join(picked.select("key", "field_id", "identities"), ["key", "field_id"], "left").select(
        "key", "field_id", F.coalesce("identities", F.array().cast("array<string>")).alias("identities")
    )


def refresh_user_state(
    spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT, mode: str = "datacenter",
    state_dir: str | None = None,
) -> DataFrame:
    """Stored entries, from state_dir if it has any, and those the project's issues add. Accounts only matter in datacenter mode."""
    refreshed = _refreshed(spark, root, project_key, mode, state_dir)
    return refreshed if mode == "datacenter" else refreshed.where("kind = 'exemption'")


def _refreshed(spark: SparkSession, root: str, project_key: str, mode: str, state_dir: str | None) -> DataFrame:
    ctx = _ctx(spark, root, mode, state_dir)
    plan = ex.build_plan(ctx, [project_key])
    return idn.refresh_user_state(plan.scoped.identities, ctx.stored_flags, ctx.stored_accounts, ctx.cfg)


def write_user_state(
    spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT, mode: str = "datacenter",
    state_dir: str | None = None,
) -> DataFrame:
    sd = state_dir or scratch_path(spark, "state")
    refreshed = cut_lineage(_refreshed(spark, root, project_key, mode, sd), "user-state")
    _, counts = state.write_user_state(spark, refreshed, sd)
    return counts


def user_state_lines(
    spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT, out_dir: str | None = None,
    state_dir: str | None = None, rejects_dir: str | None = None,
) -> DataFrame:
    """The refreshed user state as the plain text files that the earlier exporter reads."""
    entries = refresh_user_state(spark, root, project_key, "datacenter", state_dir)
    return files.write_user_lines(
        spark, entries, out_dir or scratch_path(spark, "state-files"), rejects_dir or scratch_path(spark, "rejects")
    )


# --- custom fields --------------------------------------------------------


def allowed_fields(spark: SparkSession, root: str) -> DataFrame:
    return cat.allowed_fields(read_table(spark, root, "field_catalog", optional=True), ExportConfig())


def unpivot_custom_fields(spark: SparkSession, root: str) -> DataFrame:
    return _ctx(spark, root, members=("customfield_",), changelog=False).unpivoted


def attach_field_catalog(spark: SparkSession, root: str) -> DataFrame:
    return _ctx(spark, root, members=("customfield_",), changelog=False).attached.select("key", "field_id", "pos", "field_name", "field_type")


def unwrap_field_values(spark: SparkSession, root: str) -> DataFrame:
    return _ctx(spark, root, members=("customfield_",), changelog=False).unwrapped.select("key", "field_id", F.col("unwrapped_json").alias("value_json"))


def format_datetime_fields(spark: SparkSession, root: str) -> DataFrame:
    return cf.format_datetime_fields(_ctx(spark, root, members=("customfield_",), changelog=False).unwrapped)


def collect_custom_fields(spark: SparkSession, root: str, mode: str = "cloud") -> DataFrame:
    return _ctx(spark, root, mode, members=("customfield_",), changelog=False).collected


def field_usage_profile(spark: SparkSession, root: str) -> DataFrame:
    ctx = _ctx(spark, root, members=("customfield_",), changelog=False)
    return cf.field_usage_profile(ctx.attached, ctx.allowed.df)


# --- records --------------------------------------------------------------


def map_issue_documents(spark: SparkSession, root: str, mode: str = "cloud", rejects_dir: str | None = None) -> DataFrame:
    """Every complete issue's export record, counted. Those that lack a required member are written to rejects_dir."""
    ctx = _ctx(spark, root, mode)
    ctx.rejects.write.mode("overwrite").parquet(rejects_dir or scratch_path(spark, "rejects"))
    return rec.flat_records(ctx.records)


def _plan(spark, root, project_key, mode="cloud", **cfg) -> ex.ExportPlan:
    return ex.build_plan(_ctx(spark, root, mode, **cfg), [project_key])


def measure_issue_sizes(spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT) -> DataFrame:
    return _plan(spark, root, project_key).sized.select("key", "size")


def pack_batches(
    spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT, max_bytes: int | None = None
) -> DataFrame:
    cfg = {} if max_bytes is None else {"max_bytes": max_bytes}
    plan = _plan(spark, root, project_key, **cfg)
    plan.keeps_text = False
    return plan.packed


def batch_manifest(
    spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT, max_bytes: int | None = None
) -> DataFrame:
    cfg = {} if max_bytes is None else {"max_bytes": max_bytes}
    plan = _plan(spark, root, project_key, **cfg)
    return batching.batch_summary(plan.packed, plan.ctx.cfg.max_bytes).select(
        "batch_no", "n_issues", "issue_bytes", "first_id", "last_id", "over_budget"
    )


def assemble_batches(
    spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT, links: str = "all"
) -> DataFrame:
    return ex.assemble_batches(_plan(spark, root, project_key, links=links))


def write_batches(
    spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT, out_dir: str | None = None,
    links: str = "all",
) -> DataFrame:
    plan = _plan(spark, root, project_key, links=links)
    manifest = ex.write_files(plan, out_dir or scratch_path(spark, "batches"))
    return manifest.select("file_name", "batch_no", "n_issues")


# --- links ----------------------------------------------------------------


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    return _ctx(spark, root).links


def skip_processed(spark: SparkSession, root: str) -> DataFrame:
    return lk.remaining_issues(_keys(spark, root).select("key"), _ctx(spark, root).ledger_keys)


def link_closure(spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT) -> DataFrame:
    ctx = _ctx(spark, root)
    exports = spark.createDataFrame([(project_key,)], "export string")
    return ex.plan_closure(ctx, exports).select("key", F.col("hop").cast("int").alias("hop"))


def _membership(spark, root, project_key) -> DataFrame:
    ctx = _ctx(spark, root)
    exports = spark.createDataFrame([(project_key,)], "export string")
    return ex.plan_membership(ctx, exports)


def assign_external_ids(spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT) -> DataFrame:
    return _membership(spark, root, project_key).select("key", F.col("hop").cast("int").alias("hop"), "external_id")


def export_membership(spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT) -> DataFrame:
    m = _membership(spark, root, project_key)
    return m.select(
        "export", "key", F.col("hop").cast("int").alias("hop"), "external_id",
        (F.col("hop") == 0).alias("seed"), "project",
    )


def resolve_link_ids(spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT) -> DataFrame:
    ctx = _ctx(spark, root)
    exports = spark.createDataFrame([(project_key,)], "export string")
    m = ex.plan_membership(ctx, exports)
    return lk.resolve_link_ids(ctx.links, m).drop("export")


def dedupe_links(spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT) -> DataFrame:
    return export_links(spark, root, project_key).select("sourceId", "destinationId", "name")


def export_links(spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT) -> DataFrame:
    return _plan(spark, root, project_key).links.select("export", "pos", "name", "sourceId", "destinationId")


def dangling_link_report(spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT) -> DataFrame:
    return _plan(spark, root, project_key).dangling.select("owner_key", "pos", "other_key", "name", "reason")


def reject_report(spark: SparkSession, root: str, project_keys: list[str] | None = None) -> DataFrame:
    """Issues left out of each export's files, one row for each required member they lack."""
    return ex.reject_report(ex.build_plan(_ctx(spark, root), project_keys))


def export_plan_by_project(spark: SparkSession, root: str) -> DataFrame:
    """For every project with a document: seeds, issues by hop and links, before writing."""
    ctx = _ctx(spark, root)
    docs = cat.scan_projects(ctx.inputs.projects).select(F.col("key").alias("export"))
    m = ex.plan_membership(ctx, docs)
    scoped = ctx.for_keys(m)
    resolved = lk.resolve_link_ids(scoped.links, m)
    n_links = lk.dedupe_links(resolved).groupBy("export").agg(F.count(F.lit(1)).alias("n_links"))
    hops = m.groupBy("export").agg(
        F.sum((F.col("hop") == 0).cast("int")).alias("n_seeds"),
        F.sum((F.col("hop") == 1).cast("int")).alias("n_hop1"),
        F.sum((F.col("hop") == 2).cast("int")).alias("n_hop2"),
        F.sum((F.col("hop") >= 3).cast("int")).alias("n_deeper"),
        F.max("hop").alias("max_hop"),
    )
    out = docs.join(hops, "export", "left").join(n_links, "export", "left")
    return out.select(
        "export",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_seeds", "n_hop1", "n_hop2", "n_deeper")],
        F.col("max_hop").cast("int").alias("max_hop"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
    )


# --- whole exports --------------------------------------------------------


def export_counts(spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT) -> DataFrame:
    return ex.export_counts(_plan(spark, root, project_key))


def export_project(
    spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT, mode: str = "cloud",
    out_dir: str | None = None, state_dir: str | None = None, **cfg,
) -> DataFrame:
    sd = state_dir or scratch_path(spark, "state")
    ctx = _ctx(spark, root, mode, sd, **cfg)
    return ex.run_export(spark, ctx, out_dir or scratch_path(spark, "out"), [project_key])


def export_from_files(
    spark: SparkSession, folder: str, project_key: str = DEFAULT_PROJECT, mode: str = "cloud",
    out_dir: str | None = None, state_dir: str | None = None, **cfg,
) -> DataFrame:
    """export_project() over landed JSON responses and text state files; one row per written issue."""
    ctx = ExportContext(spark, Inputs.from_files(spark, folder), ExportConfig(mode=mode, **cfg), state_dir or scratch_path(spark, "state"))
    out = out_dir or scratch_path(spark, "out")
    ex.run_export(spark, ctx, out, [project_key])
    return ex.read_batch_files(spark, out, ctx.cfg.prefix)


def export_all_projects(
    spark: SparkSession, root: str, project_keys: list[str] | None = None, mode: str = "cloud",
    out_dir: str | None = None, state_dir: str | None = None, **cfg,
) -> DataFrame:
    sd = state_dir or scratch_path(spark, "state")
    ctx = _ctx(spark, root, mode, sd, **cfg)
    return ex.run_export(spark, ctx, out_dir or scratch_path(spark, "out"), project_keys)


def export_site(
    spark: SparkSession, root: str, mode: str = "cloud", out_dir: str | None = None, state_dir: str | None = None, **cfg
) -> DataFrame:
    """All projects as one export with one id space; one row per written issue."""
    ctx = _ctx(spark, root, mode, state_dir or scratch_path(spark, "state"), **{"links": "once", **cfg})
    return site.export_site(ctx, out_dir or scratch_path(spark, "out"))


def verify_export(
    spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT, mode: str = "cloud",
    out_dir: str | None = None, state_dir: str | None = None, **cfg,
) -> DataFrame:
    """Checks on the files of a project's export. Without its folders, the export runs first."""
    if out_dir is None or state_dir is None:
        out_dir, state_dir = scratch_path(spark, "out"), scratch_path(spark, "state")
        export_project(spark, root, project_key, mode, out_dir, state_dir, **cfg)
    ctx = _ctx(spark, root, mode, state_dir, members=("reporter", "assignee", "attachment", "comment", "customfield_"), **cfg)
    issues, links = verify.read_export(spark, out_dir, ctx.cfg.prefix, project_key)
    ledger = ctx.state_ledger.where(F.col("export") == project_key)
    users = ctx.resolved_refs.where(~F.col("u.empty") & ~F.col("u.bare"))
    return verify.verify(issues, links, ledger, users, ctx.cfg.placeholder, ctx.cfg.max_bytes)


def export_loss_report(spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT) -> DataFrame:
    """What a project's export drops or flattens, by kind and detail."""
    return losses.loss_report(_plan(spark, root, project_key))


def append_ledger(
    spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT, state_dir: str | None = None
) -> DataFrame:
    sd = state_dir or scratch_path(spark, "state")
    run_id = state.next_run_id(spark, sd)
    export_project(spark, root, project_key, state_dir=sd)
    return state.read_state_ledger(spark, sd).where(F.col("run_id") == run_id).select(
        "key", "export", "external_id", "batch_no", "run_id"
    )


def resume_export(
    spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT, mode: str = "cloud",
    out_dir: str | None = None, state_dir: str | None = None,
) -> DataFrame:
    """An export stopped between its files and its ledger, then rerun to completion."""
    sd = state_dir or scratch_path(spark, "state")
    od = out_dir or scratch_path(spark, "out")
    cfg = ExportConfig(mode=mode)
    ex.run_export(spark, ExportContext.from_folder(spark, root, cfg, sd), od, [project_key], stop_before_ledger=True)
    ex.run_export(spark, ExportContext.from_folder(spark, root, cfg, sd), od, [project_key])
    return ex.read_batch_files(spark, od, cfg.prefix)


def export_incremental(
    spark: SparkSession, root: str, project_key: str = DEFAULT_PROJECT, mode: str = "cloud",
    out_dir: str | None = None, state_dir: str | None = None,
) -> DataFrame:
    from issueflow.streaming.incremental import run_incremental

    return run_incremental(
        spark, root, project_key, ExportConfig(mode=mode),
        out_dir or scratch_path(spark, "out"), state_dir or scratch_path(spark, "state"),
    )
