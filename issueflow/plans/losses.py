"""What an export leaves out or flattens, counted by kind and detail, to judge before a migration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issueflow.functions.json import is_truthy, json_type
from issueflow.operators import links as lk
from issueflow.operators.issues import system_fields
from issueflow.plans.export import ExportPlan


def lost_values(issues: DataFrame, allowed: DataFrame) -> DataFrame:
    """key, kind and detail of each custom value that isn't exported as it is.

    field  a value of a field that isn't exported at all
    zero   false or a zero number in an exported field, taken for no value
    child  the second level of a cascading choice
    The detail is the field id.
    """
    values = issues.select("key", F.explode("fields").alias("field_id", "text")).where(F.col("field_id").startswith("customfield_"))
    known = values.join(allowed.select("field_id", F.lit(True).alias("exported")), "field_id", "left")
    scalar = json_type(F.col("text")).isin("boolean", "number")
    parts = F.try_parse_json("text")
    part = lambda name: F.try_variant_get(parts, f"$.{name}", "variant")
    has_child = part("value").isNotNull() & part("child").isNotNull() & (F.schema_of_variant(part("child")) != "VOID")
    kind = (
        F.when(F.col("exported").isNull(), F.when(is_truthy(F.col("text")), F.lit("field")))
        .when(scalar & ~is_truthy(F.col("text")), F.lit("zero"))
        .when((json_type(F.col("text")) == "object") & has_child, F.lit("child"))
    )
    return known.select("key", kind.alias("kind"), F.col("field_id").alias("detail")).where("kind is not null")


def lost_links(plan: ExportPlan, written: DataFrame) -> DataFrame:
    """key, kind and detail of written issues' link entries that are dropped, or whose
    name gives way to that of another entry between the same two issues."""
    owners = written.select(F.col("key").alias("owner_key"))
    dropped = plan.dangling.join(owners, "owner_key", "left_semi").select(
        F.col("owner_key").alias("key"), F.lit("link").alias("kind"), F.col("reason").alias("detail")
    )
    kept = plan.links.select("export", "source", "destination", F.col("name").alias("kept"))
    renamed = (
        lk.resolve_link_ids(plan.scoped.links, plan.id_map)
        .join(owners, "owner_key", "left_semi")
        .withColumns({"source": F.least("owner_id", "other_id"), "destination": F.greatest("owner_id", "other_id")})
        .join(kept, ["export", "source", "destination"])
        .where(~F.col("name").eqNullSafe(F.col("kept")))
    )
    return dropped.unionByName(renamed.select(F.col("owner_key").alias("key"), F.lit("link_type").alias("kind"), F.col("name").alias("detail")))


def loss_report(plan: ExportPlan) -> DataFrame:
    """kind, detail, n_values and n_issues over the issues that the plan's files will hold."""
    members = plan.membership.join(plan.documents, "export", "left_semi")
    issues = plan.scoped.issues.join(members, "key", "left_semi")
    written = system_fields(issues).where("is_complete").select("key")
    values = lost_values(issues.join(written, "key", "left_semi"), plan.ctx.allowed.df)
    return values.unionByName(lost_links(plan, written)).groupBy("kind", "detail").agg(
        F.count(F.lit(1)).alias("n_values"), F.count_distinct("key").alias("n_issues")
    )
