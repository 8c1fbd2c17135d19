"""Declared schemas of the landed inputs and of the JSON members of an issue.

Inputs are always read under these schemas, never inferred, so a column that
is null everywhere in one file still has its type.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER_DDL = "STRUCT<accountId: STRING, name: STRING, emailAddress: STRING>"

ISSUE_FETCHES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
        T.StructField(
            "changelog",
            T.StructType(
                [
                    T.StructField("startAt", T.IntegerType()),
                    T.StructField("maxResults", T.IntegerType()),
                    T.StructField("total", T.IntegerType()),
                    T.StructField(
                        "histories",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("id", T.StringType()),
                                    T.StructField(
                                        "author",
                                        T.StructType(
                                            [
                                                T.StructField("accountId", T.StringType()),
                                                T.StructField("name", T.StringType()),
                                                T.StructField("emailAddress", T.StringType()),
                                            ]
                                        ),
                                    ),
                                    T.StructField("created", T.StringType()),
                                    T.StructField(
                                        "items",
                                        T.ArrayType(
                                            T.StructType(
                                                [
                                                    T.StructField(n, T.StringType())
                                                    for n in (
                                                        "field",
                                                        "fieldtype",
                                                        "from",
                                                        "fromString",
                                                        "to",
                                                        "toString",
                                                    )
                                                ]
                                            )
                                        ),
                                    ),
                                ]
                            )
                        ),
                    ),
                ]
            ),
        ),
        T.StructField("corrupt_record", T.StringType()),
    ]
)

SEARCH_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("project", T.StringType()),
        T.StructField("startAt", T.LongType()),
        T.StructField("maxResults", T.IntegerType()),
        T.StructField("total", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField(
            "issues", T.ArrayType(T.StructType([T.StructField("key", T.StringType())]))
        ),
    ]
)

FIELD_CATALOG = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("custom", T.BooleanType()),
        T.StructField(
            "schema",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField("custom", T.StringType()),
                    T.StructField("customId", T.LongType()),
                ]
            ),
        ),
    ]
)

PROJECTS = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("doc", T.StringType()),
    ]
)

USER_PROFILES = T.StructType(
    [
        T.StructField("accountId", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("emailAddress", T.StringType()),
        T.StructField("displayName", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField(
            "groups",
            T.StructType(
                [
                    T.StructField("size", T.IntegerType()),
                    T.StructField(
                        "items",
                        T.ArrayType(T.StructType([T.StructField("name", T.StringType())])),
                    ),
                ]
            ),
        ),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

ACCOUNT_SEARCHES = T.StructType(
    [
        T.StructField("email", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("accountId", T.StringType()),
                        T.StructField("displayName", T.StringType()),
                        T.StructField("emailAddress", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

STATE_LINES = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

INPUTS: dict[str, T.StructType] = {
    "issue_fetches": ISSUE_FETCHES,
    "search_pages": SEARCH_PAGES,
    "field_catalog": FIELD_CATALOG,
    "projects": PROJECTS,
    "user_profiles": USER_PROFILES,
    "account_searches": ACCOUNT_SEARCHES,
    "exemption_lines": STATE_LINES,
    "account_lines": STATE_LINES,
    "ledger_lines": STATE_LINES,
}

# Types that members of an issue's fields are parsed into (each member holds
# the JSON text of its value).
NAMED_DDL = "STRUCT<name: STRING>"
NAMED_LIST_DDL = "ARRAY<STRUCT<name: STRING>>"
# Attachment elements are maps so an absent description differs from a null one;
# user members are kept as their JSON text and parsed by the user resolver.
ATTACHMENTS_DDL = "ARRAY<MAP<STRING, STRING>>"
COMMENTS_DDL = "STRUCT<comments: ARRAY<STRUCT<body: STRING, author: STRING, created: STRING>>>"
LINKS_DDL = (
    "ARRAY<STRUCT<type: STRUCT<name: STRING>, inwardIssue: STRUCT<key: STRING>, "
    "outwardIssue: STRUCT<key: STRING>>>"
)
