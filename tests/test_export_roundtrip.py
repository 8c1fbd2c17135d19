"""Whole exports on the smallest tables: files read back equal the planned ids,
batches and links; a resumed run, a rerun and the stream agree with one run."""

from __future__ import annotations

import glob
import json
import os
import tempfile
from types import SimpleNamespace

import pytest

from issueflow import jobs
from issueflow.config import ExportConfig
from issueflow.plans import export as ex
from issueflow.plans.context import ExportContext
from tests.conftest import tables_dir

PROJECT = jobs.DEFAULT_PROJECT


def _fresh():
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return os.path.join(base, "out"), os.path.join(base, "state")


def _triples(df):
    return sorted((r.key, r.external_id, r.batch_no) for r in df.collect())


@pytest.fixture(scope="module")
def root():
    return tables_dir("sf0.001")


@pytest.fixture(scope="module")
def one_run(spark, root):
    out, state = _fresh()
    manifest = jobs.export_project(spark, root, PROJECT, out_dir=out, state_dir=state).collect()
    files = ex.read_batch_files(spark, out, ExportConfig().prefix)
    return out, state, manifest, _triples(files)


def test_files_hold_planned_ids_and_batches(spark, root, one_run):
    out, _, manifest, triples = one_run
    keys = [k for k, _, _ in triples]
    assert len(keys) == len(set(keys)) > 0
    planned = {r.key: r.external_id for r in jobs.assign_external_ids(spark, root, PROJECT).collect()}
    assert {k: i for k, i, _ in triples} == planned
    assert sorted(planned.values()) == list(range(1, len(planned) + 1))
    packed = {r.external_id: r.batch_no for r in jobs.pack_batches(spark, root, PROJECT).collect()}
    assert {i: b for _, i, b in triples} == packed
    names = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "*.json")))
    assert names == sorted(r.file_name for r in manifest)


def test_file_documents_parse_with_links_and_project(spark, root, one_run):
    out, _, manifest, _ = one_run
    links = {(r.sourceId, r.destinationId, r.name) for r in jobs.export_links(spark, root, PROJECT).collect()}
    for row in manifest:
        with open(os.path.join(out, row.file_name), encoding="utf-8") as fh:
            doc = json.load(fh)
        assert list(doc) == ["projects", "issues", "links"]
        assert [p["key"] for p in doc["projects"]] == [PROJECT]
        assert len(doc["issues"]) == row.n_issues
        assert [int(i["externalId"]) for i in doc["issues"]] == list(range(row.first_id, row.last_id + 1))
        assert len(doc["issues"][0]) == 22
        assert {(link["sourceId"], link["destinationId"], link["name"]) for link in doc["links"]} == links


def test_rerun_on_same_state_writes_nothing(spark, root, one_run):
    out, state, _, triples = one_run
    again = jobs.export_project(spark, root, PROJECT, out_dir=out, state_dir=state).collect()
    assert again == []
    assert _triples(ex.read_batch_files(spark, out, ExportConfig().prefix)) == triples


def test_resume_after_stop_before_ledger(spark, root, one_run):
    out, state = _fresh()
    cfg = ExportConfig()
    ex.run_export(spark, ExportContext.from_folder(spark, root, cfg, state), out, [PROJECT], stop_before_ledger=True)
    assert ex.incomplete_runs(spark, state) == [1]
    ex.run_export(spark, ExportContext.from_folder(spark, root, cfg, state), out, [PROJECT])
    assert ex.incomplete_runs(spark, state) == []
    assert _triples(ex.read_batch_files(spark, out, cfg.prefix)) == one_run[3]


def test_stream_exports_each_key_once(spark, root, one_run):
    out, state = _fresh()
    got = _triples(jobs.export_incremental(spark, root, PROJECT, out_dir=out, state_dir=state))
    assert [k for k, _, _ in got] == [k for k, _, _ in one_run[3]]
    assert sorted(i for _, i, _ in got) == list(range(1, len(got) + 1))
    again = _triples(jobs.export_incremental(spark, root, PROJECT, out_dir=out, state_dir=state))
    assert again == got


def test_measured_sizes_equal_python_dump_of_written_issues(spark, root, one_run):
    out, _, manifest, _ = one_run
    measured = {r.key: r.size for r in jobs.measure_issue_sizes(spark, root, PROJECT).collect()}
    dumped = {}
    for row in manifest:
        with open(os.path.join(out, row.file_name), encoding="utf-8") as fh:
            for issue in json.load(fh)["issues"]:
                dumped[issue["key"]] = len(json.dumps(issue).encode("utf-8"))
    assert dumped == measured


def test_user_resolution_same_without_broadcast(spark, root):
    def identities(**cfg):
        ctx = jobs._ctx(spark, root, "datacenter", **cfg)
        return sorted(
            (r.key, r.role, r.pos, r.identity, r.rule)
            for r in ctx.resolved_refs.select("key", "role", "pos", "identity", "rule").collect()
        )

    assert identities(broadcast_rows=0) == identities()


def test_counts_agree_with_the_queries_they_count(spark, root):
    counts = jobs.export_counts(spark, root, PROJECT).collect()
    assert len(counts) == 1
    c = counts[0]
    assert c.n_allowed_fields == jobs.allowed_fields(spark, root).count()
    assert c.n_exported == jobs.link_closure(spark, root, PROJECT).count()
    assert c.n_links == jobs.export_links(spark, root, PROJECT).count()
    assert c.n_dangling == jobs.dangling_link_report(spark, root, PROJECT).count()
    assert c.n_seeds <= c.n_exported
    project_issues = jobs.dedupe_issues(spark, root).where(f"key LIKE '{PROJECT}-%'").count()
    rules = jobs.user_rule_counts(spark, root, PROJECT).collect()
    assert sum(r.n for r in rules) == project_issues
    assert all(1 <= r.rule <= 7 for r in rules)


def test_assembled_batches_count_links_without_copying_them(spark, monkeypatch):
    """Batches that all repeat an export's links are counted from one count of these links."""
    monkeypatch.setattr(ex, "links_by_batch", None)
    plan = SimpleNamespace(
        ctx=SimpleNamespace(cfg=ExportConfig()),
        packed=spark.createDataFrame([("A", 1, 9, 1), ("A", 2, 9, 2), ("B", 1, 9, 1)], "export string, external_id bigint, size bigint, batch_no bigint"),
        documents=spark.createDataFrame([("A", "{}"), ("B", "{}")], "export string, doc string"),
        links=spark.createDataFrame([("A", i, i) for i in range(1, 4)], "export string, pos bigint, destination bigint"),
    )
    got = {(r.export, r.batch_no): r.n_links for r in ex.assemble_batches(plan).collect()}
    assert got == {("A", 1): 3, ("A", 2): 3, ("B", 1): 0}
