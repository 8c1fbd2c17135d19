"""A site export, checks on written files, losses and state lines, on made-up issues with results written out."""

from __future__ import annotations

import glob
import json
import os
from datetime import datetime

import pytest

from issueflow import jobs, schemas
from issueflow.sources import files, state

T0 = datetime(2025, 1, 1)
SELECT, FLOAT = ("org.tracker.plugin.system.customfieldtypes:" + t for t in ("cascadingselect", "float"))


def issue(*links, complete=True, **more):
    """Made-up members of an issue; each link is (far key, name)."""
    found = {"issuetype": {"name": "Bug"}, "created": "c", "updated": "u", "summary": "Grüße,   \"x\"", **more}
    if complete:
        found["status"] = {"name": "Open"}
    found["issuelinks"] = [{"type": {"name": name}, "outwardIssue": {"key": key}} for key, name in links]
    return {k: json.dumps(v) for k, v in found.items()}


ISSUES = {
    "A-1": issue(("B-1", "blocks"), ("C-1", "blocks"), ("A-9", "blocks"), ("A-8", "blocks"), customfield_1=0, customfield_2={"value": "x", "child": {"value": "y"}}),
    "A-2": issue(("A-1", "relates"), ("A-1", "copies"), customfield_1=2.50, customfield_2={"value": "x", "child": None}, customfield_3="lost", customfield_4=0),
    "A-9": issue(),  # exported earlier
    "B-1": issue(("A-1", "is blocked"), customfield_1=False, customfield_3=["lost"],
                 reporter={"accountId": "ann-id", "name": "ann", "emailAddress": "ann@x.org"}),
    "B-2": issue(("C-2", "blocks"), complete=False),
    "C-1": issue(("C-3", "blocks"), complete=False),
    "C-2": issue(),
    "C-3": issue(("A-2", "blocks")),
    "C-4": issue(),  # nothing leads here
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("run") / "tables")
    typed = lambda n, kind: (f"customfield_{n}", f"field {n}", True, {"type": "x", "custom": kind, "customId": n})
    tables = {
        "issue_fetches": [(n, 200, key, T0, fields, None, None) for n, (key, fields) in enumerate(ISSUES.items())],
        "field_catalog": [typed(1, FLOAT), typed(2, SELECT)],
        "projects": [("B", 200, T0, '{"key":"B"}'), ("A", 200, T0, '{"key":"A"}'), ("C", 404, T0, "{}")],
        "search_pages": [], "user_profiles": [], "account_searches": [], "account_lines": [],
        "exemption_lines": [(0, "ann-id,True")],
        "ledger_lines": [(0, "A-9")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.INPUTS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def documents(folder):
    found = {}
    for path in glob.glob(os.path.join(folder, "*.json")):
        with open(path, encoding="utf-8") as f:
            found[path] = json.load(f)
    return found


def test_site_has_each_issue_and_link_once(spark, root, tmp_path):
    out, sd = str(tmp_path / "out"), str(tmp_path / "state")
    rows = jobs.export_site(spark, root, out_dir=out, state_dir=sd, max_bytes=1500).collect()
    assert sorted((r.external_id, r.key, r.hop) for r in rows) == [(1, "A-2", 0), (2, "A-1", 0), (3, "B-1", 0), (4, "C-2", 1), (5, "C-3", 2)]
    batch = {r.external_id: r.batch_no for r in rows}
    assert len(set(batch.values())) > 1
    written, links = [], []
    for path, doc in documents(out).items():
        assert [p["key"] for p in doc["projects"]] == ["A", "B"]
        number = int(path.rsplit("_", 1)[1].split(".")[0])
        written += [(i["key"], number) for i in doc["issues"]]
        links += [(link["sourceId"], link["destinationId"], link["name"], number) for link in doc["links"]]
    assert sorted(written) == sorted((r.key, r.batch_no) for r in rows)
    assert sorted(links) == [("1", "2", "relates", batch[2]), ("1", "5", "blocks", batch[5]), ("2", "3", "blocks", batch[3])]
    rejected = spark.read.parquet(f"{sd}/rejects").select("key").collect()
    assert sorted(r.key for r in rejected) == ["B-2", "C-1"]
    assert jobs.export_site(spark, root, out_dir=out, state_dir=sd, max_bytes=1500).count() == 0


def test_checks_on_an_export_without_files(spark, root):
    rows = jobs.verify_export(spark, root, "C").collect()
    assert len(rows) == 6 and {(r.n_checked, r.n_failed) for r in rows} == {(0, 0)}


def test_losses_are_counted(spark, root):
    rows = {(r.kind, r.detail): (r.n_values, r.n_issues) for r in jobs.export_loss_report(spark, root, "A").collect()}
    assert rows == {
        ("field", "customfield_3"): (2, 2),
        ("zero", "customfield_1"): (2, 2),
        ("child", "customfield_2"): (1, 1),
        ("link", "ledger"): (1, 1),
        ("link", "missing"): (1, 1),
        ("link_type", "copies"): (1, 1),
        ("link_type", "is blocked"): (1, 1),
    }
    assert jobs.export_loss_report(spark, root, "C").count() == 0


def test_state_lines_parse_back(spark, tmp_path):
    entries = [
        ("exemption", "ann", "True"), ("exemption", "Bob ß", "False"), ("exemption", "two\nlines", "True"),
        ("account", "a@x.org", "id,with,commas"), ("account", "b@x.org", ""), ("account", "c@x.org", "two\rlines"),
    ]
    out, rejects = str(tmp_path / "files"), str(tmp_path / "rejects")
    written = files.write_user_lines(spark, spark.createDataFrame(entries, "kind string, k string, v string"), out, rejects)
    assert sorted(map(tuple, written.collect())) == [
        ("account", "a@x.org,id,with,commas"), ("account", "b@x.org,"), ("exemption", "Bob ß,False"), ("exemption", "ann,True"),
    ]
    flags = state.read_exemption_state(files.read_lines(spark, out, "exemption_lines")).collect()
    accounts = state.read_account_state(files.read_lines(spark, out, "account_lines")).collect()
    assert sorted(map(tuple, flags)) == [("Bob ß", False), ("ann", True)]
    assert sorted(map(tuple, accounts)) == [("a@x.org", "id,with,commas"), ("b@x.org", "")]
    assert sorted(r.k for r in spark.read.parquet(rejects).collect()) == ["c@x.org", "two\nlines"]
    assert sorted(f for f in os.listdir(out) if f.endswith(".txt")) == ["users_accounts.txt", "users_cache.txt"]
    none = files.write_user_lines(spark, spark.createDataFrame([], "kind string, k string, v string"), str(tmp_path / "none"), rejects)
    assert none.count() == 0 and len(os.listdir(tmp_path / "none")) >= 2


def test_state_lines_of_a_project(spark, root):
    assert [tuple(r) for r in jobs.user_state_lines(spark, root, "A").collect()] == [("exemption", "ann-id,True")]
