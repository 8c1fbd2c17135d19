"""State folders, projects without a document, and issues that can't be exported."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from issueflow import jobs, schemas
from issueflow.config import ExportConfig
from issueflow.plans import export as ex
from issueflow.plans.context import ExportContext
from issueflow.sources import state
from tests.conftest import tables_dir

PROJECT = jobs.DEFAULT_PROJECT


@pytest.fixture(scope="module")
def root():
    return tables_dir("sf0.001")


def test_project_without_a_document_has_links_but_writes_nothing(spark, root, scratch):
    failed = [r.key for r in spark.read.parquet(f"{root}/projects.parquet").where("http_status <> 200").collect()]
    assert failed
    assert jobs.dedupe_links(spark, root, failed[0]).count() > 0
    out, kept = os.path.join(scratch, "out"), os.path.join(scratch, "state")
    assert jobs.export_project(spark, root, failed[0], out_dir=out, state_dir=kept).count() == 0
    assert not os.path.exists(kept) or os.listdir(kept) == []


def test_migrated_ledger_keeps_exported_keys_out(spark, root, scratch):
    """The ledger table counts even when the old line tables are gone."""
    kept, bare = os.path.join(scratch, "state"), os.path.join(scratch, "tables")
    jobs.migrate_state_files(spark, root, kept).collect()
    os.makedirs(bare)
    for name in os.listdir(root):
        if not name.endswith("_lines.parquet"):
            os.symlink(os.path.join(root, name), os.path.join(bare, name))
    for name in ("exemption_lines", "account_lines", "ledger_lines"):
        spark.createDataFrame([], "line_no bigint, line string").write.parquet(f"{bare}/{name}.parquet")
    out = os.path.join(scratch, "out")
    jobs.export_project(spark, bare, PROJECT, out_dir=out, state_dir=kept).collect()
    exported = {r.key for r in ex.read_batch_files(spark, out, ExportConfig().prefix).collect()}
    earlier = {r.line for r in spark.read.parquet(f"{root}/ledger_lines.parquet").collect()}
    assert exported and not exported & earlier


def test_stored_users_survive_a_run_that_adds_none(spark, root):
    kept = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.write_user_state(spark, root, PROJECT, state_dir=kept).collect()
    before = [sorted(df.collect()) for df in state.read_user_state(spark, kept)]
    jobs.write_user_state(spark, root, "NOSUCHPROJECT", state_dir=kept).collect()
    assert [sorted(df.collect()) for df in state.read_user_state(spark, kept)] == before


def test_rejected_issues_name_what_they_lack(spark, root):
    first = {}
    for r in spark.read.parquet(f"{root}/issue_fetches.parquet").orderBy("seq").collect():
        if r.http_status == 200 and r.fields is not None:
            first.setdefault(r.key, r)

    def lacks(fields, name):
        value = json.loads(fields.get(name) or "null")
        return value is None or name in ("status", "issuetype") and value.get("name") is None

    members = {r.key for r in jobs.export_membership(spark, root, PROJECT).collect()}
    want = {
        (PROJECT, k, m, first[k].seq) for k in members for m in ("status", "issuetype", "created", "updated") if lacks(first[k].fields, m)
    }
    assert {tuple(r) for r in jobs.reject_report(spark, root, [PROJECT]).collect()} == want


def test_report_of_rejects_resolves_no_users(spark, scratch, monkeypatch):
    """Only whether required members are there counts, also for repeated fetches, odd values and issues without a key."""
    whole = {"status": '{"name": "Open"}', "issuetype": '{"name": "Bug"}', "created": '"2024-01-01"', "updated": '"2024-01-02"'}
    rows = [
        (1, 200, "A-1", whole), (2, 200, "A-2", {**whole, "status": '{"name": null}', "updated": "null"}), (2, 200, "A-2", {**whole, "status": '{"name": null}', "updated": "null"}),
        (3, 200, "A-2", whole), (4, 500, "A-3", {}), (5, 200, "A-3", {}), (6, 200, "A-4", None), (7, 200, None, {}),
    ]
    schema = "seq bigint, http_status int, key string, fields map<string,string>"
    fetches = spark.createDataFrame(rows, schema)
    for name, kind in schemas.INPUTS.items():
        table = fetches if name == "issue_fetches" else spark.createDataFrame([], kind)
        table.select(*[(F.col(c.name) if c.name in table.columns else F.lit(None)).cast(c.dataType).alias(c.name) for c in kind]).write.parquet(f"{scratch}/{name}.parquet")
    monkeypatch.setattr(ExportContext, "refs", property(lambda self: pytest.fail("user references were read")))
    want = {("A", "A-2", "status", 2), ("A", "A-2", "updated", 2)} | {("A", "A-3", m, 5) for m in ("status", "issuetype", "created", "updated")}
    found = jobs.reject_report(spark, scratch, ["A"]).collect()
    assert sorted(map(tuple, found)) == sorted(want)


def test_packing_keeps_no_text_of_records(spark, root, monkeypatch):
    """Batches are the same as those of a plan that also keeps what its files will hold."""
    plans, plan = [], jobs._plan
    monkeypatch.setattr(jobs, "_plan", lambda *args, **cfg: plans.append(plan(*args, **cfg)) or plans[-1])
    packed = sorted(jobs.pack_batches(spark, root, PROJECT, 20_000).collect())
    assert plans[0].serialised.columns == ["key", "size"]
    whole = ex.ExportPlan(plans[0].ctx, plans[0].exports, plans[0].documents)
    whole.membership, whole.scoped = plans[0].membership, plans[0].scoped
    assert packed and packed == sorted(whole.packed.collect())
    assert whole.serialised.columns == ["key", "size", "json"]
