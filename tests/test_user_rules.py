"""Who keeps an identity, is translated or becomes anonymous: made-up users that reach each rule, with results written out."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from issueflow import jobs, schemas

T0 = datetime(2025, 1, 1)
EXEMPT, OTHER = "tracker-administrators", "Tracker-Administrators"
PICKER, PICKERS = ("org.tracker.plugin.system.customfieldtypes:" + t for t in ("userpicker", "multiuserpicker"))


def user(name, email=True):
    found = {"accountId": f"{name}-id", "name": name, "emailAddress": f"{name}@x.org"}
    return found if email else {k: v for k, v in found.items() if k != "emailAddress"}


# Each user with what the rules give: in cloud mode, and in datacenter mode.
RULES = {
    "ann": (("ann-id", 3), ("T-ann", 5)),  # exempt by group, target account stored
    "bob": (("bob-id", 3), ("T-bob", 6)),  # exempt by stored flag, target account found by search
    "cat": (("cat-id", 3), ("cat", 4)),  # exempt, no email
    "dan": (("dan-id", 3), ("anonymous", 7)),  # exempt, no target account
    "eve": (("anonymous", 2), ("anonymous", 2)),  # in the group, but the stored flag says no
    "fay": (("anonymous", 2), ("anonymous", 2)),  # in a group of nearly the same name
    "gus": (("gus-id", 3), ("anonymous", 6)),  # exempt, the first account found has no id
    "hal": (("anonymous", 2), ("anonymous", 2)),  # never looked up
}
USERS = {name: user(name, email=name != "cat") for name in RULES}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("run") / "tables")
    one = {
        "status": {"name": "Open"}, "issuetype": {"name": "Bug"}, "created": "c1", "updated": "u1",
        "reporter": USERS["ann"], "assignee": None,
        "attachment": [
            {"filename": "a.txt", "author": USERS["eve"], "created": "c2", "content": "http://a", "description": None},
            {"filename": "b.txt", "author": USERS["bob"], "created": "c3", "content": "http://b"},
        ],
        "comment": {"comments": [{"body": "first", "author": USERS["cat"], "created": "c4"}, {"body": None, "author": None, "created": "c5"}]},
        "customfield_1": USERS["gus"],
        "customfield_2": [USERS["ann"], "ann", USERS["hal"], USERS["ann"], None],
        "customfield_3": 0,
        "customfield_4": {"value": "x", "child": {"value": "y"}},
        "customfield_5": "bare@x.org",
    }
    two = {"issuetype": {"name": "Bug"}, "created": "c", "updated": "u", "reporter": {}, "assignee": USERS["dan"]}
    change = {"field": "status", "fieldtype": "system", "from": "1", "fromString": "Open", "to": None, "toString": "Done"}
    history = {"startAt": 0, "maxResults": 1, "total": 1, "histories": [{"id": "1", "author": USERS["fay"], "created": "c6", "items": [change, change]}]}
    text = lambda fields: {k: json.dumps(v) for k, v in fields.items()}
    in_group = lambda name, group: (f"{name}-id", name, None, None, True, {"size": 1, "items": [{"name": group}]}, 200, T0)
    typed = lambda n, kind: (f"customfield_{n}", f"field {n}", True, {"type": "x", "custom": kind, "customId": n})
    tables = {
        "issue_fetches": [(1, 200, "P-1", T0, text(one), history, None), (2, 200, "P-2", T0, text(two), None, None)],
        "field_catalog": [typed(1, PICKER), typed(2, PICKERS), typed(3, PICKER.replace("userpicker", "float")), typed(4, PICKER.replace("userpicker", "cascadingselect")), typed(5, PICKER)],
        "projects": [("P", 404, T0, "{}")],
        "search_pages": [(1, 1, "P", 0, 100, 5, T0, [("P-1",), ("P-3",)])],
        "user_profiles": [in_group(n, EXEMPT) for n in ("ann", "cat", "dan", "eve", "gus")] + [in_group("fay", OTHER), ("bob-id", "bob", None, None, None, None, 404, T0)],
        "account_searches": [("bob@x.org", T0, [("T-bob", None, None), ("T-other", None, None)]), ("gus@x.org", T0, [(None, None, None)]), ("dan@x.org", T0, [])],
        "exemption_lines": list(enumerate(["bob-id,True", "bob,True", "eve-id,True", "eve,False", "eve-id,False"])),
        "account_lines": [(0, "ann@x.org,T-ann")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.INPUTS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("mode", ["cloud", "datacenter"])
def test_each_rule(spark, root, mode):
    at = ("cloud", "datacenter").index(mode)
    identity = {name: results[at][0] for name, results in RULES.items()}
    key = "accountId" if at == 0 else "name"
    want = [(u[key], u.get("emailAddress"), *RULES[name][at]) for name, u in USERS.items()]
    assert rows(jobs.user_identity_map(spark, root, mode)) == sorted(want, key=repr)

    assert rows(jobs.resolve_users(spark, root, mode)) == sorted(
        [("P-1", "reporter", identity["ann"]), ("P-1", "assignee", "anonymous"), ("P-2", "reporter", "anonymous"), ("P-2", "assignee", identity["dan"])]
    )
    assert rows(jobs.map_attachments(spark, root, mode)) == [
        ("P-1", 0, "a.txt", "anonymous", "c2", "http://a", None), ("P-1", 1, "b.txt", identity["bob"], "c3", "http://b", ""),
    ]
    assert rows(jobs.map_comments(spark, root, mode)) == [("P-1", 0, "first", identity["cat"], "c4"), ("P-1", 1, None, "anonymous", "c5")]
    change = ("anonymous", "c6", "system", "status", "1", "Open", None, "Done")
    assert rows(jobs.map_history(spark, root, mode)) == [("P-1", 0, 0, *change), ("P-1", 0, 1, *change)]
    assert rows(jobs.resolve_user_fields(spark, root, mode)) == [
        ("P-1", "customfield_1", [identity["gus"]]), ("P-1", "customfield_2", [identity["ann"], "anonymous", identity["ann"]]), ("P-1", "customfield_5", ["anonymous"]),
    ]
    (one, two) = sorted(jobs.collect_custom_fields(spark, root, mode).collect())
    assert {n: json.loads(v) for n, v in zip(one.field_names, one.values_json)} == {
        "field 1": identity["gus"], "field 2": [identity["ann"], "anonymous", identity["ann"]], "field 4": "x", "field 5": "anonymous",
    }
    assert two.values_json == []
    assert rows(jobs.anonymised_issue_listing(spark, root, "P", mode)) == [(1, "P-2", None, "anonymous"), (2, "P-1", "Open", identity["ann"])]
    assert rows(jobs.map_issue_documents(spark, root, mode)) == [("P-1", "Open", "Bug", identity["ann"], "anonymous", 4, 2, 2, 2)]


def test_target_accounts(spark, root):
    assert rows(jobs.map_accounts(spark, root)) == sorted(
        [("ann@x.org", "T-ann", "stored", False), ("bob@x.org", "T-bob", "search", True), ("dan@x.org", None, "none", False), ("gus@x.org", "anonymous", "search", True)]
    )


def test_new_user_state(spark, root):
    stored = [("exemption", "bob", "True"), ("exemption", "bob-id", "True"), ("exemption", "eve", "False"), ("exemption", "eve-id", "False")]
    fresh = lambda end: [("exemption", n + end, "False" if n == "fay" else "True") for n in ("ann", "cat", "dan", "fay", "gus")]
    accounts = [("account", "ann@x.org", "T-ann"), ("account", "bob@x.org", "T-bob"), ("account", "gus@x.org", "anonymous")]
    assert rows(jobs.refresh_user_state(spark, root, "P")) == sorted([*stored, *fresh(""), *accounts], key=repr)
    assert rows(jobs.refresh_user_state(spark, root, "P", "cloud")) == sorted([*stored, *fresh("-id")], key=repr)


def test_rejects_are_written_and_counts_need_no_document(spark, root, scratch):
    assert [r.key for r in jobs.project_issue_fields(spark, root, f"{scratch}/fields").collect()] == ["P-1"]
    jobs.map_issue_documents(spark, root, rejects_dir=f"{scratch}/documents")
    for name in ("fields", "documents"):
        assert [(r.key, r.missing) for r in spark.read.parquet(f"{scratch}/{name}").collect()] == [("P-2", ["status"])]
    assert rows(jobs.export_counts(spark, root, "P")) == [("P", 5, 5, 2, 1, 2, 2, 0, 0)]
