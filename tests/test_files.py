"""Landed JSON responses and text state files against what they say, on made-up files."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from issueflow.sources import files, issues, state


def test_members_keep_their_text():
    text = ' { "a" : 1.0 , "b\\"c":{"z":1, "a":[ ]}, "\\u0064": "x,\\"}" ,"a":null } '
    found, end = files.members(text)
    assert found == [("a", "1.0"), ('b"c', '{"z":1, "a":[ ]}'), ("d", '"x,\\"}"'), ("a", "null")]
    assert text[end:] == " " and files.members("{}") == ([], 2)


@pytest.mark.parametrize("body", [None, "", "[]", "null", '{"fields":{"a":1}', '{"fields":[1]}', '{"fields":{"a":}}', '{"a":1}}', "<html>", '{"a" 1}', "{1:2}"])
def test_other_bodies_do_not_parse(body):
    assert files.parse_body(body) == (None, None, False)


def test_responses_become_fetches(spark, scratch):
    good = '{"key":"A-1","fields":{"summary":"x \\u00e9","n":13.0,"none":null,"list":[1, 2]},"changelog":{"total":1,"histories":[{"created":"c","items":null}]}}'
    rows = [(1, 200, good), (2, 200, good[:60]), (3, 404, None), (4, 200, '{"key":"A-1"}'), (5, 500, "{}"), (6, 200, '{"fields":{}}'), (7, 200, None)]
    with open(f"{scratch}/issue_fetches.json", "w", encoding="utf-8") as out:
        for seq, status, body in rows:
            out.write(json.dumps({"seq": seq, "http_status": status, "key": "A-1", "fetched_at": "2025-03-05T23:30:00.123456Z", "body": body}) + "\n")
        out.write("no response\n")
    found = files.read_issue_responses(spark, f"{scratch}/issue_fetches.json")
    got = {r.seq: r for r in found.withColumn("entries", F.map_entries("fields")).collect()}
    assert list(map(tuple, got[1].entries)) == [("summary", '"x \\u00e9"'), ("n", "13.0"), ("none", "null"), ("list", "[1, 2]")]
    assert got[1].changelog.total == 1 and got[1].changelog.histories[0].created == "c" and got[1].fetched_at.microsecond == 123456
    assert got[4].fields is None and got[6].fields == {} and got[None].corrupt_record == "no response"
    _, rejected = issues.split_failed_responses(found)
    assert {r.seq: r.reason for r in rejected.collect()} == {2: "corrupt", 3: "http_404", 4: "empty", 5: "http_500", 7: "corrupt", None: "corrupt"}


def test_text_state_files(spark, scratch):
    with open(f"{scratch}/users_cache.txt", "w", encoding="utf-8") as out:
        out.writelines(f"user{i % 700},{i >= 60_000}\n" for i in range(60_700))
        out.write("# no entry\n\n last , True \nlast,False")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")  # several parts, whose order counts
    try:
        lines = files.read_lines(spark, scratch, "exemption_lines")
        assert lines.rdd.getNumPartitions() > 3
        flags = {r.user_key: r.exempt for r in state.read_exemption_state(lines).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert flags == {f"user{i}": True for i in range(700)} | {"last ": False, "last": False}
    assert not os.path.exists(f"{scratch}/users_accounts.txt") and files.read_lines(spark, scratch, "account_lines").count() == 0
