"""A whole site as one export: every project's issues in one id space, each in one file.

One search starts from the issues of all projects that have a document, so an issue
that several projects lead to is found once. Issues that lack a required member are
searched through, but get no id, file or link.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issueflow.operators.issues import system_fields
from issueflow.plans import export as ex
from issueflow.plans.context import ExportContext
from issueflow.sources.catalog import scan_projects

#: Names the export in the ledger and in file names; project keys are upper case.
SITE = "site"


class SitePlan(ex.ExportPlan):
    """One export of all projects with a document; its files each list all those documents."""

    def __init__(self, ctx: ExportContext):
        projects = scan_projects(ctx.inputs.projects)
        listed = F.transform(F.array_sort(F.collect_list(F.struct("key", "doc"))), lambda p: p["doc"])
        documents = projects.agg(F.array_join(listed, ",").alias("doc")).where("doc <> ''")
        documents = documents.select(F.lit(SITE).alias("export"), "doc")
        super().__init__(ctx, documents.select("export"), documents)
        self._projects = projects.select(F.lit(SITE).alias("export"), F.col("key").alias("project"))

    @cached_property
    def reached(self) -> DataFrame:
        """export, key and hop of all issues found, incomplete ones included."""
        return ex.plan_closure(self.ctx, self._projects)

    @cached_property
    def scoped(self) -> ExportContext:
        return self.ctx.for_keys(self.reached)

    @cached_property
    def membership(self) -> DataFrame:
        complete = system_fields(self.scoped.issues).where("is_complete").select("key")
        return ex.numbered_members(self.ctx, self.reached.join(complete, "key", "left_semi"))


def export_site(ctx: ExportContext, out_dir: str) -> DataFrame:
    """Write the site's files, state and ledger rows; returns key, hop, external_id and batch_no of written issues.

    The context needs a state_dir, and links='once' for each link to be in one file only.
    """
    plan = SitePlan(ctx)
    ex.write_export(plan, out_dir, ex.current_run_id(ctx.spark, ctx.state_dir))
    return plan.membership.join(plan.packed.select("export", "external_id", "batch_no"), ["export", "external_id"]).select(
        "key", F.col("hop").cast("int").alias("hop"), "external_id", "batch_no"
    )
