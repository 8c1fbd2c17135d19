"""Custom field values: unpivot, catalog attach, unwrap, datetime format, user pickers, collect.

Values stay JSON text end to end. Text keeps the member order of objects and
the written form of numbers (13.0 stays 13.0), which the byte budget of a
batch depends on. Shapes are read with variant functions where only the type
of a value is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow.config import ExportConfig
from issueflow.functions.datetime import format_tracker_datetime
from issueflow.functions.json import compact, is_truthy, json_type, quote, string_value
from issueflow.operators.lookups import Lookup
from issueflow.sources.catalog import allowed_fields_sql
from issueflow.sources.issues import FIRST_VALID_FETCH_CTE


def unpivot_custom_fields(issues: DataFrame) -> DataFrame:
    """key, pos, field_id, value_json for every customfield_* member with a truthy value.

    pos is the member's position among all members of fields, from 0.
    """
    exploded = issues.select("key", F.posexplode("fields").alias("pos", "field_id", "value_json"))
    return exploded.where(
        F.col("field_id").startswith("customfield_") & is_truthy(F.col("value_json"))
    ).select("key", F.col("pos").cast("int").alias("pos"), "field_id", "value_json")


def attach_field_catalog(values: DataFrame, allowed: Lookup) -> DataFrame:
    """Unpivoted values of allowed fields, with field_name and field_type."""
    return values.join(allowed.side(), "field_id", "inner").select(
        "key", "field_id", "pos", "field_name", "field_type", "value_json"
    )


def _member_text(obj_text: Column, value_variant: Column) -> Column:
    """Compact JSON text of the value member of an object given as text."""
    kind = F.schema_of_variant(value_variant)
    inner = F.get_json_object(obj_text, "$.value")
    return (
        F.when(kind == "STRING", quote(inner))
        .when(kind == "VOID", F.lit("null"))
        .otherwise(inner)
    )


def unwrap_value(text: Column) -> Column:
    """Unwrap by shape: an object's value member, or each option of a list.

    An object with a value member gives that member (a cascading select loses
    its child; {"value": null} gives null). A list has each object element
    with a value member replaced by it. Anything else passes through.
    """
    parsed = F.try_parse_json(text)
    value_member = F.try_variant_get(parsed, "$.value", "variant")
    kind = json_type(text)

    def element(e: Column) -> Column:
        s, v = e["s"], e["v"]
        ekind = F.schema_of_variant(v)
        vm = F.try_variant_get(v, "$.value", "variant")
        return (
            F.when(ekind.startswith("OBJECT") & vm.isNotNull(), _member_text(s, vm))
            .when(ekind == "STRING", quote(s))
            .when(v.isNull() | (ekind == "VOID"), F.lit("null"))
            .otherwise(s)
        )

    zipped = F.arrays_zip(
        F.from_json(text, "array<string>").alias("s"),
        F.from_json(text, "array<variant>").alias("v"),
    )
    as_list = F.concat(F.lit("["), F.array_join(F.transform(zipped, element), ","), F.lit("]"))
    return (
        F.when((kind == "object") & value_member.isNotNull(), _member_text(text, value_member))
        .when(kind == "array", as_list)
        .otherwise(compact(text))
    )


def unwrap_field_values(attached: DataFrame) -> DataFrame:
    """attached rows plus unwrapped_json, the unwrapped value as compact JSON text."""
    return attached.withColumn("unwrapped_json", unwrap_value(F.col("value_json")))


def format_datetime_value(unwrapped: Column) -> Column:
    """Datetime strings rewritten as dd/MMM/yy hh:mm AM|PM; other values unchanged (JSON text)."""
    is_string = json_type(unwrapped) == "string"
    formatted = format_tracker_datetime(string_value(unwrapped))
    return F.when(is_string & formatted.isNotNull(), quote(formatted)).otherwise(unwrapped)


def format_datetime_fields(unwrapped: DataFrame) -> DataFrame:
    """key, field_id, value for datetime fields: text for strings, JSON text otherwise."""
    dt = unwrapped.where(F.col("field_type").endswith(":datetime"))
    final = format_datetime_value(F.col("unwrapped_json"))
    value = F.when(json_type(final) == "string", string_value(final)).otherwise(final)
    return dt.select("key", "field_id", value.alias("value"))


def picker_values(picker_refs: DataFrame) -> DataFrame:
    """key, field_id, identities (in order) of resolved user-picker references."""
    return picker_refs.groupBy("key", F.col("sub").alias("field_id")).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("pos", "identity"))), lambda e: e["identity"]
        ).alias("identities"),
        F.first("role").alias("role"),
    )


def final_values(unwrapped: DataFrame, pickers: DataFrame) -> DataFrame:
    """unwrapped rows plus final_json: datetimes formatted and user pickers resolved."""
    joined = unwrapped.join(
        pickers.select("key", "field_id", "identities"), ["key", "field_id"], "left"
    )
    ftype = F.col("field_type")
    as_list = F.concat(
        F.lit("["),
        F.array_join(F.transform(F.coalesce("identities", F.array().cast("array<string>")), quote), ","),
        F.lit("]"),
    )
    final = (
        F.when(ftype.endswith(":datetime"), format_datetime_value(F.col("unwrapped_json")))
        .when(ftype.endswith(":multiuserpicker"), as_list)
        .when(ftype.endswith(":userpicker"), quote(F.col("identities")[0]))
        .otherwise(F.col("unwrapped_json"))
    )
    return joined.withColumn("final_json", final).drop("identities")


def collect_custom_fields(issues: DataFrame, finals: DataFrame) -> DataFrame:
    """One row per issue: field_names, field_types, values_json in member order ([] when none)."""
    grouped = finals.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("pos", "field_name", "field_type", "final_json"))).alias("cf")
    )
    empty = F.array().cast("array<string>")
    return (
        issues.select("key")
        .join(grouped, "key", "left")
        .select(
            "key",
            F.coalesce(F.transform("cf", lambda e: e["field_name"]), empty).alias("field_names"),
            F.coalesce(F.transform("cf", lambda e: e["field_type"]), empty).alias("field_types"),
            F.coalesce(F.transform("cf", lambda e: e["final_json"]), empty).alias("values_json"),
        )
    )


def field_usage_profile(attached: DataFrame, allowed: DataFrame) -> DataFrame:
    """Per allowed field: n_issues with a truthy value and n_projects among them."""
    from issueflow.functions.keys import key_project

    usage = attached.groupBy("field_id").agg(
        F.count_distinct("key").alias("n_issues"),
        F.count_distinct(key_project("key")).alias("n_projects"),
    )
    return allowed.join(usage, "field_id", "left").select(
        "field_id",
        "field_name",
        "field_type",
        F.coalesce("n_issues", F.lit(0)).cast("bigint").alias("n_issues"),
        F.coalesce("n_projects", F.lit(0)).cast("bigint").alias("n_projects"),
    )


# Reference SQL (DuckDB dialect).

_TRUTHY = """NOT (
  json_type(v) = 'NULL'
  OR (json_type(v) = 'BOOLEAN' AND trim(v) = 'false')
  OR (json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND TRY_CAST(trim(v) AS DOUBLE) = 0)
  OR (json_type(v) = 'VARCHAR' AND json_extract_string(v, '$') = '')
  OR (json_type(v) = 'ARRAY' AND json_array_length(v) = 0)
  OR (json_type(v) = 'OBJECT' AND len(json_keys(v)) = 0)
)"""

UNPIVOTED_VALUES_CTE = f"""
{FIRST_VALID_FETCH_CTE},
members AS (
  SELECT key, unnest(map_keys(fields)) AS field_id, unnest(map_values(fields)) AS v,
         unnest(generate_series(0, CAST(cardinality(fields) AS BIGINT) - 1)) AS pos
  FROM issues WHERE cardinality(fields) > 0
),
unpivoted AS (
  SELECT key, CAST(pos AS INTEGER) AS pos, field_id, v AS value_json FROM members
  WHERE starts_with(field_id, 'customfield_') AND {_TRUTHY}
)"""

UNPIVOTED_VALUES_SQL = f"WITH {UNPIVOTED_VALUES_CTE} SELECT key, pos, field_id, value_json FROM unpivoted"


def attached_values_sql(cfg: ExportConfig) -> str:
    return f"""WITH {UNPIVOTED_VALUES_CTE}, allowed AS ({allowed_fields_sql(cfg)})
SELECT u.key, u.field_id, u.pos, a.field_name, a.field_type
FROM unpivoted u JOIN allowed a ON a.field_id = u.field_id"""


def field_usage_sql(cfg: ExportConfig) -> str:
    return f"""WITH {UNPIVOTED_VALUES_CTE}, allowed AS ({allowed_fields_sql(cfg)}),
usage AS (
  SELECT field_id, count(DISTINCT key) AS n_issues, count(DISTINCT split_part(key, '-', 1)) AS n_projects
  FROM unpivoted GROUP BY field_id
)
SELECT a.field_id, a.field_name, a.field_type,
       CAST(coalesce(n_issues, 0) AS BIGINT) AS n_issues, CAST(coalesce(n_projects, 0) AS BIGINT) AS n_projects
FROM allowed a LEFT JOIN usage USING (field_id)"""
