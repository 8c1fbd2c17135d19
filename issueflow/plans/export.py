"""The export job: one or many projects, written as size-budgeted JSON batch files.

Order of one run (a run commits by writing its ledger rows last):

1. plan     seeds (the project's issues not in the ledger), link closure, dense ids
2. records  nested issue records with resolved users and custom values
3. pack     next-fit batches under the byte budget
4. write    batch files (staged, then renamed into place), then the manifest
5. state    refreshed user state, export counts, rejects
6. commit   ledger rows of the run

A run that stopped before its ledger rows is repeated under the same run id
on the next call; it computes the same ids and batches and replaces its own
files, so no key is lost or written twice.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issueflow.config import ExportConfig
from issueflow.functions.keys import key_project
from issueflow.operators import batching
from issueflow.operators import identity as idn
from issueflow.operators import links as lk
from issueflow.operators import records as rec
from issueflow.operators.issues import REQUIRED_MEMBERS, project_issue_fields
from issueflow.plans.context import ExportContext
from issueflow.session import cut_lineage
from issueflow.sources import state
from issueflow.sources.issues import split_failed_responses
from issueflow.sources.catalog import latest_runs, scan_projects, scan_search_pages
from issueflow.sources.sinks import batch_lines, write_batch_files

MANIFEST_SCHEMA = (
    "export string, batch_no bigint, file_name string, n_issues bigint, first_id bigint, "
    "last_id bigint, issue_bytes bigint"
)

#: Links that one row of text holds while they are copied to every batch file (about 60 KB).
LINKS_IN_A_ROW = 1000


def plan_closure(ctx: ExportContext, exports: DataFrame) -> DataFrame:
    """(export, key, hop) for the exports listed in `exports`: export, and project where
    an export starts from other projects than the one it is named after."""
    projects = exports if "project" in exports.columns else exports.withColumn("project", F.col("export"))
    remaining = cut_lineage(lk.remaining_issues(ctx.outlines.select("key"), ctx.ledger_keys))
    edges = ctx.links.join(remaining.select(F.col("key").alias("owner_key")), "owner_key", "left_semi")
    seeds = remaining.select(key_project("key").alias("project"), "key").join(projects, "project").select("export", "key")
    return lk.link_closure(remaining, edges, seeds, ctx.cfg.max_hops, ctx.cfg.broadcast_rows)


def id_bases(ctx: ExportContext) -> DataFrame:
    """Per export, the largest id and batch number our earlier runs committed."""
    return ctx.state_ledger.groupBy("export").agg(
        F.max("external_id").alias("id_base"), F.max("batch_no").alias("batch_base")
    )


def numbered_members(ctx: ExportContext, members: DataFrame) -> DataFrame:
    """(export, key, hop, project, number, external_id) of members (export, key, hop), checkpointed.

    Ids continue after those our earlier runs committed."""
    return cut_lineage(lk.assign_external_ids(members, id_bases(ctx).select("export", "id_base")))


def plan_membership(ctx: ExportContext, exports: DataFrame) -> DataFrame:
    """Numbered members of the exports listed in `exports`."""
    return numbered_members(ctx, plan_closure(ctx, exports))


class ExportPlan:
    """Everything an export run writes, computed but not yet written.

    Each piece is built on first use and at most once, so a query that needs
    only the links or the membership never serialises or packs records.
    """

    #: Whether the text of records is kept to be written to files; else only their sizes are.
    keeps_text = True

    def __init__(self, ctx: ExportContext, exports: DataFrame, documents: DataFrame):
        self.ctx = ctx
        self.exports = exports  # projects to plan for
        self.documents = documents  # those of them that have a document, and so can be written

    @cached_property
    def membership(self) -> DataFrame:
        return plan_membership(self.ctx, self.exports)

    @cached_property
    def scoped(self) -> ExportContext:
        return self.ctx.for_keys(self.membership)

    @cached_property
    def serialised(self) -> DataFrame:
        """key, size and json of every record, with an empty id: a record differs between
        the exports holding it only in its id, so it is serialised and kept once."""
        records = rec.serialised_records(self.scoped.records)
        return cut_lineage(records if self.keeps_text else records.drop("json"), "serialised")

    @cached_property
    def sized(self) -> DataFrame:
        """export, key, external_id and size of every export member, its id's digits included."""
        members = self.membership.select("export", "key", "external_id")
        size = F.col("size") + F.length(F.col("external_id").cast("string"))
        return cut_lineage(
            self.serialised.select("key", "size").join(members, "key").select("export", "key", "external_id", size.alias("size")), "sized"
        )

    @cached_property
    def packed(self) -> DataFrame:
        cfg = self.ctx.cfg
        bases = id_bases(self.ctx)
        return cut_lineage(
            batching.pack_batches(
                self.sized.select("export", "external_id", "size"),
                cfg.max_bytes,
                cfg.pack_chunk,
                bases.select("export", "batch_base"),
            ),
            "packed",
        )

    @cached_property
    def placed(self) -> DataFrame:
        """key, export, external_id and batch_no of every written issue."""
        batches = self.packed.select("export", "external_id", "batch_no")
        return cut_lineage(
            self.sized.select("export", "key", "external_id").join(batches, ["export", "external_id"]).select("key", "export", "external_id", "batch_no"),
            "placed",
        )

    @cached_property
    def id_map(self) -> DataFrame:
        """export, key, external_id of members and of what earlier runs exported."""
        earlier = self.ctx.state_ledger.where(F.col("external_id").isNotNull()).select("export", "key", "external_id")
        return self.membership.select("export", "key", "external_id").unionByName(earlier)

    @property
    def rejects(self) -> DataFrame:
        """key, reason, missing of members that lack a required member."""
        return self.scoped.rejects

    @cached_property
    def _owners(self) -> DataFrame:
        return self.membership.select("export", F.col("key").alias("owner_key"))

    @cached_property
    def links(self) -> DataFrame:
        resolved = lk.resolve_link_ids(self.scoped.links, self.id_map).join(
            self._owners, ["export", "owner_key"], "left_semi"
        )
        return cut_lineage(lk.export_links(lk.dedupe_links(resolved)), "links")

    @cached_property
    def dangling(self) -> DataFrame:
        return lk.dangling_links(self.scoped.links, self.id_map, self.ctx.ledger_keys).join(
            self._owners, ["export", "owner_key"], "left_semi"
        )


def build_plan(ctx: ExportContext, project_keys: list[str] | None = None) -> ExportPlan:
    """Plan exports for the given project keys (default: every project with a document).

    A project without a document has members, links and sizes, but no batches."""
    documents = scan_projects(ctx.inputs.projects).select(F.col("key").alias("export"), "doc")
    if project_keys is None:
        return ExportPlan(ctx, documents.select("export"), documents)
    wanted = ctx.spark.createDataFrame([(k,) for k in project_keys], "export string")
    return ExportPlan(ctx, wanted, documents.join(wanted, "export", "left_semi"))


def batch_table(plan: ExportPlan) -> DataFrame:
    """export, batch_no, file_name, n_issues, first_id, last_id, issue_bytes, over_budget, doc."""
    cfg = plan.ctx.cfg
    summary = batching.batch_summary(plan.packed, cfg.max_bytes)
    return summary.join(plan.documents, "export").withColumn(
        "file_name",
        F.concat(F.lit(cfg.prefix + "_"), F.col("export"), F.lit("_batch_"), F.col("batch_no").cast("string"), F.lit(".json")),
    )


def links_by_batch(plan: ExportPlan, batches: DataFrame) -> DataFrame:
    """file_name, pos, leads, json of the links each batch file carries; leads marks a file's first.

    batches: export, batch_no, file_name. Where every file repeats all links of its
    export, a row holds a run of them, joined as lines, so that there are few rows to
    copy and sort. The batches are broadcast, lest one task copy all links of an export.
    """
    links = plan.links.select(
        "export",
        "pos",
        "destination",
        F.to_json(F.struct("name", "sourceId", "destinationId")).alias("json"),
    )
    files = F.broadcast(batches.select("export", "batch_no", "file_name"))
    if plan.ctx.cfg.links == "all":
        run = F.transform(F.array_sort(F.collect_list(F.struct("pos", "json"))), lambda link: link["json"])
        runs = links.groupBy("export", F.floor((F.col("pos") - 1) / LINKS_IN_A_ROW).alias("run")).agg(
            F.min("pos").alias("pos"), F.array_join(run, "\n,").alias("json")
        )
        return runs.join(files, "export").select("file_name", "pos", (F.col("pos") == 1).alias("leads"), "json")
    placed = links.join(_batch_of_larger_id(plan), ["export", "destination"]).join(files, ["export", "batch_no"])
    first = placed.groupBy("file_name").agg(F.min("pos").alias("first"))
    return placed.join(first, "file_name").select("file_name", "pos", (F.col("pos") == F.col("first")).alias("leads"), "json")


def _batch_of_larger_id(plan: ExportPlan) -> DataFrame:
    return plan.packed.select("export", F.col("external_id").alias("destination"), "batch_no")


def assemble_batches(plan: ExportPlan) -> DataFrame:
    """export, batch_no, n_projects, n_issues, first_id, last_id, n_links per batch."""
    if plan.ctx.cfg.links == "all":  # all batches of an export carry the same links
        links, carrier = plan.links, ["export"]
    else:
        links, carrier = plan.links.join(_batch_of_larger_id(plan), ["export", "destination"]), ["export", "batch_no"]
    n_links = links.groupBy(*carrier).agg(F.count(F.lit(1)).alias("n_links"))
    return batch_table(plan).join(n_links, carrier, "left").select(
        "export",
        "batch_no",
        F.lit(1).alias("n_projects"),
        "n_issues",
        "first_id",
        "last_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
    )


def write_files(plan: ExportPlan, out_dir: str) -> DataFrame:
    """Write every batch file of the plan; returns the manifest rows (not yet persisted)."""
    batches = cut_lineage(batch_table(plan))
    issues = plan.serialised.select("key", "json").join(plan.placed, "key").select(
        "export", "batch_no", "external_id", rec.with_external_id(F.col("json"), F.col("external_id").cast("string")).alias("json")
    )
    lines = batch_lines(
        batches.select("export", "batch_no", "file_name", "doc", "first_id"),
        issues,
        links_by_batch(plan, batches),
    )
    write_batch_files(plan.ctx.spark, lines, out_dir)
    return batches.select("export", "batch_no", "file_name", "n_issues", "first_id", "last_id", "issue_bytes")


def export_counts(plan: ExportPlan) -> DataFrame:
    """Per export: allowed fields, listing totals, fetched, seeds, exported, links, dangling."""
    ctx = plan.ctx
    listed = scan_search_pages(ctx.inputs.pages)
    latest = latest_runs(ctx.inputs.pages).withColumnRenamed("project", "export")
    listed_latest = listed.join(latest, "run_id").select("export", "key")
    totals = (
        ctx.inputs.pages.join(latest, "run_id").groupBy("export").agg(F.max("total").alias("listed_total"))
    )
    listed_counts = totals.join(
        listed_latest.groupBy("export").agg(F.count_distinct("key").alias("n_listed")), "export", "left"
    )
    fetched = (
        listed_latest.select("export", "key").distinct()
        .join(ctx.outlines.select("key"), "key", "left_semi")
        .groupBy("export").agg(F.count(F.lit(1)).alias("n_fetched"))
    )
    m = plan.membership.groupBy("export").agg(
        F.sum((F.col("hop") == 0).cast("int")).alias("n_seeds"), F.count(F.lit(1)).alias("n_exported")
    )
    nl = plan.links.groupBy("export").agg(F.count(F.lit(1)).alias("n_links"))
    nd = plan.dangling.groupBy("export").agg(F.count(F.lit(1)).alias("n_dangling"))
    n_allowed = F.lit(ctx.allowed.rows).cast("bigint")
    out = plan.exports
    for part in (listed_counts, fetched, m, nl, nd):
        out = out.join(part, "export", "left")
    return out.select(
        "export",
        n_allowed.alias("n_allowed_fields"),
        F.col("listed_total").cast("bigint"),
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("n_listed", "n_fetched", "n_seeds", "n_exported", "n_links", "n_dangling")
        ],
    )


def reject_report(plan: ExportPlan) -> DataFrame:
    """export, key, member, seq: required members that keep an issue out of its export's files."""
    issues = plan.ctx.for_keys(plan.membership).with_members(*REQUIRED_MEMBERS).issues
    _, rejects = project_issue_fields(issues)
    missing = rejects.select("key", F.explode("missing").alias("member")).join(issues.select("key", "seq"), "key")
    return plan.membership.select("export", "key").join(missing, "key").select("export", "key", "member", "seq")


def run_export(
    spark: SparkSession,
    ctx: ExportContext,
    out_dir: str,
    project_keys: list[str] | None = None,
    stop_before_ledger: bool = False,
) -> DataFrame:
    """Run one export job over the context; returns the manifest of written files.

    The context must have a state_dir. stop_before_ledger leaves the run
    uncommitted, as after a crash between writing files and the ledger.
    """
    if ctx.state_dir is None:
        raise ValueError("run_export needs a context with a state_dir")
    plan = build_plan(ctx, project_keys)
    plan.exports = plan.documents.select("export")  # the rest can't be written
    return write_export(plan, out_dir, current_run_id(spark, ctx.state_dir), stop_before_ledger)


def current_run_id(spark: SparkSession, state_dir: str) -> int:
    """The id of a run that stopped before its ledger rows, or else a new one."""
    stopped = incomplete_runs(spark, state_dir)
    return stopped[-1] if stopped else state.next_run_id(spark, state_dir)


def write_export(plan: ExportPlan, out_dir: str, run_id: int, stop_before_ledger: bool = False) -> DataFrame:
    """Write a plan's files, then the run's state, then its ledger rows; returns the manifest."""
    ctx = plan.ctx
    spark, sd = ctx.spark, ctx.state_dir.rstrip("/")
    manifest = write_files(plan, out_dir)
    if manifest.isEmpty():
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    manifest.write.mode("overwrite").parquet(f"{sd}/manifest/run_id={run_id}")
    written = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{sd}/manifest/run_id={run_id}")
    refreshed = idn.refresh_user_state(plan.scoped.identities, ctx.stored_flags, ctx.stored_accounts, ctx.cfg)
    state.write_user_state(spark, cut_lineage(refreshed), ctx.state_dir)
    export_counts(plan).write.mode("overwrite").parquet(f"{sd}/counts/run_id={run_id}")
    plan.rejects.write.mode("overwrite").parquet(f"{sd}/rejects/run_id={run_id}")
    _, failed = split_failed_responses(ctx.inputs.fetches)
    failed.write.mode("overwrite").parquet(f"{sd}/failed_fetches/run_id={run_id}")
    if not stop_before_ledger:
        state.append_ledger(plan.placed, ctx.state_dir, run_id)
    return written


def incomplete_runs(spark: SparkSession, state_dir: str) -> list[int]:
    """Runs whose manifest exists but whose ledger rows were never written."""
    sd = state_dir.rstrip("/")
    manifests = {int(d.split("=", 1)[1]) for d in state.list_dirs(spark, f"{sd}/manifest") if d.startswith("run_id=")}
    ledgers = {int(d.split("=", 1)[1]) for d in state.list_dirs(spark, f"{sd}/ledger") if d.startswith("run_id=")}
    return sorted(manifests - ledgers)


def read_batch_files(spark: SparkSession, out_dir: str, prefix: str) -> DataFrame:
    """key, external_id, batch_no of every issue in the batch files of out_dir."""
    schema = "issues ARRAY<STRUCT<key: STRING, externalId: STRING>>"
    if not any(name.startswith(f"{prefix}_") for name in state.list_files(spark, out_dir)):
        return spark.createDataFrame([], "key string, external_id bigint, batch_no bigint")
    files = spark.read.schema(schema).option("multiLine", True).json(f"{out_dir.rstrip('/')}/{prefix}_*_batch_*.json")
    name = F.regexp_extract(F.input_file_name(), r"_batch_(\d+)\.json$", 1).cast("bigint")
    return files.select(name.alias("batch_no"), F.explode("issues").alias("i")).select(
        F.col("i.key").alias("key"), F.col("i.externalId").cast("bigint").alias("external_id"), "batch_no"
    )
