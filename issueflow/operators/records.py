"""Export records: the nested issue document and its size under the budget encoding.

User references inside arrays (attachments, comments, history) cannot be
joined from inside a lambda, so each issue gets a small map from reference
to identity (built by one explode, join and group by key) that the lambdas
look up. Maps and custom values are grouped by key and joined to the issues
first; the whole record is then built in one pass, so documents are shuffled
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow import schemas
from issueflow.config import ExportConfig
from issueflow.functions.json import member, python_json_size, quote
from issueflow.operators.identity import user_from_json, user_from_struct
from issueflow.operators.issues import system_fields

RECORD_ORDER = (
    "key",
    "externalId",
    "priority",
    "description",
    "status",
    "reporter",
    "labels",
    "issueType",
    "resolution",
    "created",
    "updated",
    "resolutiondate",
    "duedate",
    "affectedVersions",
    "summary",
    "assignee",
    "fixedVersions",
    "components",
    "customFieldValues",
    "attachments",
    "comments",
    "history",
)

_CUSTOM_MARK = '"customFieldValues":[]'
_JSON_OPTIONS = {"ignoreNullFields": "false"}
_ASCII_OPTIONS = {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"}


def _ref_key(u: Column) -> Column:
    """Map key of a resolved reference: JSON of (user_key, email), telling null from ''."""
    return F.to_json(F.struct(u["user_key"].alias("k"), u["email"].alias("e")))


def identity_maps(resolved_refs: DataFrame) -> DataFrame:
    """key, idmap: per issue, reference -> identity for its non-empty references."""
    known = resolved_refs.where(~F.col("u.empty"))
    return known.groupBy("key").agg(
        F.map_from_entries(F.array_distinct(F.collect_list(F.struct(_ref_key(F.col("u")), F.col("identity"))))).alias("idmap")
    )


def _identity(u: Column, idmap: Column, placeholder: str) -> Column:
    return F.when(u["empty"], F.lit(placeholder)).otherwise(
        F.coalesce(F.try_element_at(idmap, _ref_key(u)), F.lit(placeholder))
    )


def issue_records(
    issues: DataFrame,
    resolved_refs: DataFrame,
    collected: DataFrame,
    cfg: ExportConfig,
) -> tuple[DataFrame, DataFrame]:
    """(records, rejects).

    records: key, the flat system columns, reporter, assignee, custom (array of
    struct(fieldName, fieldType, value_json)), attachments, comments, history.
    rejects: key, reason, missing for issues lacking required members.
    """
    ph = cfg.placeholder
    rejects = system_fields(issues).where(~F.col("is_complete")).select("key", F.lit("incomplete").alias("reason"), "missing")
    custom = collected.select(
        "key",
        F.transform(
            F.arrays_zip("field_names", "field_types", "values_json"),
            lambda e: F.struct(
                e["field_names"].alias("fieldName"),
                e["field_types"].alias("fieldType"),
                e["values_json"].alias("value_json"),
            ),
        ).alias("custom"),
    )
    docs = issues.where("key is not null").join(identity_maps(resolved_refs), "key", "left").join(custom, "key", "left")
    f = F.col("fields")
    idmap = F.col("idmap")
    attachments = F.coalesce(
        F.transform(
            F.from_json(member(f, "attachment"), schemas.ATTACHMENTS_DDL),
            lambda a: F.struct(
                a["filename"].alias("name"),
                _identity(user_from_json(a["author"], cfg), idmap, ph).alias("attacher"),
                a["created"].alias("created"),
                a["content"].alias("uri"),
                F.when(~F.map_contains_key(a, F.lit("description")), F.lit("")).otherwise(a["description"]).alias("description"),
            ),
        ),
        F.array().cast("array<struct<name:string,attacher:string,created:string,uri:string,description:string>>"),
    )
    comments = F.coalesce(
        F.transform(
            F.from_json(member(f, "comment"), schemas.COMMENTS_DDL)["comments"],
            lambda c: F.struct(
                c["body"].alias("body"),
                _identity(user_from_json(c["author"], cfg), idmap, ph).alias("author"),
                c["created"].alias("created"),
            ),
        ),
        F.array().cast("array<struct<body:string,author:string,created:string>>"),
    )
    item_type = "array<struct<fieldType:string,field:string,from:string,fromString:string,to:string,toString:string>>"
    history = F.coalesce(
        F.transform(
            F.col("changelog.histories"),
            lambda h: F.struct(
                _identity(user_from_struct(h["author"], cfg), idmap, ph).alias("author"),
                h["created"].alias("created"),
                F.coalesce(
                    F.transform(
                        h["items"],
                        lambda i: F.struct(
                            i["fieldtype"].alias("fieldType"),
                            i["field"].alias("field"),
                            i["from"].alias("from"),
                            i["fromString"].alias("fromString"),
                            i["to"].alias("to"),
                            i["toString"].alias("toString"),
                        ),
                    ),
                    F.array().cast(item_type),
                ).alias("items"),
            ),
        ),
        F.array().cast(f"array<struct<author:string,created:string,items:{item_type}>>"),
    )
    records = system_fields(
        docs,
        _identity(user_from_json(member(f, "reporter"), cfg), idmap, ph).alias("reporter"),
        _identity(user_from_json(member(f, "assignee"), cfg), idmap, ph).alias("assignee"),
        attachments.alias("attachments"),
        comments.alias("comments"),
        history.alias("history"),
        F.coalesce("custom", F.array().cast("array<struct<fieldName:string,fieldType:string,value_json:string>>")).alias("custom"),
    )
    return records.where("is_complete").drop("is_complete", "missing"), rejects


def _custom_json(custom: Column) -> Column:
    """Compact JSON text of the customFieldValues array, values spliced in as written."""
    entries = F.transform(
        custom,
        lambda e: F.concat(
            F.lit('{"fieldName":'),
            quote(e["fieldName"]),
            F.lit(',"fieldType":'),
            quote(e["fieldType"]),
            F.lit(',"value":'),
            e["value_json"],
            F.lit("}"),
        ),
    )
    return F.concat(F.lit("["), F.array_join(entries, ","), F.lit("]"))


def _record_struct(external_id: Column) -> Column:
    cols = []
    for name in RECORD_ORDER:
        if name == "externalId":
            cols.append(external_id.cast("string").alias("externalId"))
        elif name == "customFieldValues":
            cols.append(F.array().cast("array<string>").alias("customFieldValues"))
        else:
            cols.append(F.col(name).alias(name))
    return F.struct(*cols)


def serialised_records(records: DataFrame) -> DataFrame:
    """key, size and json of every record, with an empty externalId.

    size is the bytes of the record as a default Python JSON dump (', ' and ': ',
    ASCII only); json is its compact UTF-8 text, custom values as written.
    """
    record = _record_struct(F.lit(""))
    texts = records.select(
        "key",
        F.to_json(record, _ASCII_OPTIONS).alias("ascii"),
        F.to_json(record, _JSON_OPTIONS).alias("skeleton"),
        _custom_json(F.col("custom")).alias("custom"),
    )
    skeleton, custom = F.col("skeleton"), F.col("custom")
    head = F.substring_index(skeleton, _CUSTOM_MARK, 1)
    tail = F.substr(skeleton, F.instr(skeleton, _CUSTOM_MARK) + F.lit(len(_CUSTOM_MARK)))
    return texts.select(
        "key",
        (python_json_size(F.col("ascii")) - F.lit(2) + python_json_size(custom)).alias("size"),
        F.concat(head, F.lit('"customFieldValues":'), custom, tail).alias("json"),
    )


_EMPTY_ID_MARK = ',"externalId":""'


def with_external_id(json_with_empty_id: Column, digits: Column) -> Column:
    """Record JSON written with an empty externalId, given its id's digits.

    The key member comes first and a string member cannot hold an unescaped
    quote, so the first ',"externalId":""' is the member itself.
    """
    head = F.substring_index(json_with_empty_id, _EMPTY_ID_MARK, 1)
    tail = F.substr(json_with_empty_id, F.instr(json_with_empty_id, _EMPTY_ID_MARK) + F.lit(len(_EMPTY_ID_MARK)))
    return F.concat(head, F.lit(',"externalId":"'), digits, F.lit('"'), tail)


def flat_records(records: DataFrame) -> DataFrame:
    """The record summary: key, status, issueType, reporter, assignee and counts."""
    return records.select(
        "key",
        "status",
        "issueType",
        "reporter",
        "assignee",
        F.size("custom").cast("int").alias("n_custom"),
        F.size("attachments").cast("int").alias("n_attachments"),
        F.size("comments").cast("int").alias("n_comments"),
        F.aggregate("history", F.lit(0), lambda acc, h: acc + F.size(h["items"])).cast("int").alias("n_history_items"),
    )
