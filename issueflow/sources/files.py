"""Landed JSON responses and plain text state files, read into the shapes of the tables.

A folder of files holds, each as one file or a folder of them:

    issue_fetches.json              one response a line: seq, http_status, key, fetched_at, body (text)
    search_pages.json, field_catalog.json, projects.json, user_profiles.json,
    account_searches.json           one record a line, with the members of the table
    users_cache.txt                 user key and exemption flag of earlier exports
    users_accounts.txt              email and target account
    processed_issues_cache.txt      exported issue keys

Only issue_fetches.json must exist; what is absent reads as empty.
"""

from __future__ import annotations

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issueflow import schemas
from issueflow.session import cut_lineage
from issueflow.sources.sinks import write_batch_files
from issueflow.sources.state import path_exists, touch

# Sent to Python workers by value, so that executors needn't have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_FILES = {
    "exemption_lines": "users_cache.txt",
    "account_lines": "users_accounts.txt",
    "ledger_lines": "processed_issues_cache.txt",
}

_ENVELOPE = "seq BIGINT, http_status INT, key STRING, fetched_at TIMESTAMP, body STRING, corrupt_record STRING"
_BODY = "struct<fields: map<string,string>, changelog: string, parsed: boolean>"
_SPACE = re.compile(r"[ \t\n\r]*")


def members(text: str, at: int = 0) -> tuple[list[tuple[str, str]], int]:
    """Members of the JSON object that begins at a place, each with its text as written, and where the object ends.

    Keeps their order, and all of equal names. Raises ValueError for text that isn't an object.
    """
    skip = lambda i: _SPACE.match(text, i).end()
    decode = json.JSONDecoder().raw_decode
    found: list[tuple[str, str]] = []
    at = skip(at)
    if text[at : at + 1] != "{":
        raise ValueError("not an object")
    at = skip(at + 1)
    if text[at : at + 1] == "}":
        return found, at + 1
    while True:
        name, at = decode(text, at)
        at = skip(at)
        if not isinstance(name, str) or text[at : at + 1] != ":":
            raise ValueError("expected a name and a colon")
        begin = skip(at + 1)
        _, end = decode(text, begin)
        found.append((name, text[begin:end]))
        at = skip(end)
        if text[at : at + 1] == "}":
            return found, at + 1
        if text[at : at + 1] != ",":
            raise ValueError("expected a comma or the end")
        at = skip(at + 1)


def parse_body(body: str | None) -> tuple[list[tuple[str, str]] | None, str | None, bool]:
    """fields and changelog of an issue response, and whether it is one at all."""
    try:
        found, end = members(body or "")
        if body[end:].strip():
            raise ValueError("text after the object")
        whole = dict(found)
        fields = whole.get("fields", "null")
        return None if fields == "null" else members(fields)[0], whole.get("changelog"), True
    except (ValueError, RecursionError):
        return None, None, False


def _parsed(bodies: pa.Array) -> pa.Array:
    rows = [parse_body(body) for body in bodies.to_pylist()]
    return pa.StructArray.from_arrays(
        [
            pa.array([fields for fields, _, _ in rows], pa.map_(pa.string(), pa.string())),
            pa.array([changelog for _, changelog, _ in rows], pa.string()),
            pa.array([parsed for _, _, parsed in rows], pa.bool_()),
        ],
        ["fields", "changelog", "parsed"],
    )


def read_issue_responses(spark: SparkSession, path: str) -> DataFrame:
    """Issue fetches from landed responses.

    Members keep their JSON text and order. The body of a 200 response that doesn't
    parse goes to corrupt_record, as does a line that isn't a response.
    """
    landed = spark.read.schema(_ENVELOPE).option("columnNameOfCorruptRecord", "corrupt_record").json(path)
    answered = F.col("http_status") == 200
    body = F.arrow_udf(_parsed, _BODY)(F.when(answered, F.col("body")))
    rows = landed.withColumn("b", body)
    changelog = next(f.dataType for f in schemas.ISSUE_FETCHES if f.name == "changelog")
    return rows.select(
        "seq", "http_status", "key", "fetched_at", F.col("b.fields").alias("fields"), F.from_json("b.changelog", changelog).alias("changelog"),
        F.coalesce("corrupt_record", F.when(answered & ~F.col("b.parsed"), F.coalesce("body", F.lit("")))).alias("corrupt_record"),
    )


def read_records(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Another response table, from JSON records."""
    path = f"{folder.rstrip('/')}/{name}.json"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.INPUTS[name])
    return spark.read.schema(schemas.INPUTS[name]).json(path)


def read_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lines of a text state file. line_no only orders them: where a part of the file begins, then the place in it."""
    path = f"{folder.rstrip('/')}/{STATE_FILES[name]}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.INPUTS[name])
    number = F.struct(F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("place"))
    return spark.read.text(path).select(number.alias("line_no"), F.col("value").alias("line"))


def write_user_lines(spark: SparkSession, entries: DataFrame, folder: str, rejects_dir: str) -> DataFrame:
    """Write user state (kind, k, v) as the two text files that read_lines() reads; returns file and line, read back.

    Each entry is one line, k, a comma and v, as they are. Entries with a line break
    don't fit and go to the table rejects_dir. A kind without entries has an empty file.
    """
    line = F.concat(F.col("k"), F.lit(","), F.coalesce("v", F.lit("")))
    lines = cut_lineage(entries.where("k is not null").select("kind", "k", "v", line.alias("line"), line.rlike(r"[\n\r]").alias("broken")), "user-lines")
    lines.where("broken").select("kind", "k", "v").write.mode("overwrite").parquet(rejects_dir)
    names = {kind: STATE_FILES[f"{kind}_lines"] for kind in ("exemption", "account")}
    name = F.when(F.col("kind") == "exemption", names["exemption"]).otherwise(names["account"])
    first = F.lit(0)
    written = write_batch_files(
        spark, lines.where("not broken").select(name.alias("file_name"), first.alias("section"), first.alias("ord"), "line"), folder
    )
    read = []
    for kind, file in names.items():
        path = f"{folder.rstrip('/')}/{file}"
        if file not in written:
            touch(spark, path)
        read.append(spark.read.text(path).select(F.lit(kind).alias("file"), F.col("value").alias("line")))
    return read[0].unionByName(read[1])
