"""Operators without a SQL statement of their result, checked on small rows built here
against brute-force Python versions of the same rule."""

from __future__ import annotations

import json
import random
from collections import deque
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from issueflow.config import ExportConfig
from issueflow.functions.json import python_json_size
from issueflow.operators import batching
from issueflow.operators import custom_fields as cf
from issueflow.operators import links as lk
from issueflow.operators.numbering import dense_positions, positions_in_many_groups
from issueflow.plans import export as ex


def next_fit(sizes, max_bytes):
    """Sequential next-fit: the rule the distributed packing must reproduce."""
    out, batch, used = [], 0, None
    for s in sizes:
        if used is None or used + s > max_bytes:
            batch += 1
            used = s
        else:
            used += s
        out.append(batch)
    return out


def _pack(spark, rows, max_bytes, chunk):
    df = spark.createDataFrame(rows, "export string, external_id bigint, size bigint")
    got = batching.pack_batches(df, max_bytes, chunk).select("export", "external_id", "batch_no").collect()
    return {(r.export, r.external_id): r.batch_no for r in got}


@pytest.mark.parametrize(
    "sizes, expected",
    [([6, 6, 6], [1, 2, 3]), ([4, 6, 1], [1, 1, 2]), ([10, 1], [1, 2]), ([25, 1, 9], [1, 2, 2]), ([3], [1])],
)
def test_pack_batches_examples(spark, sizes, expected):
    rows = [("A", i + 1, s) for i, s in enumerate(sizes)]
    got = _pack(spark, rows, 10, 2)
    assert [got[("A", i + 1)] for i in range(len(sizes))] == expected


@pytest.mark.parametrize("chunk", [1, 3, 7, 1000])
def test_pack_batches_equals_sequential_fold(spark, chunk):
    rng = random.Random(chunk)
    rows, expected = [], {}
    for export, n in (("BIG", 300), ("SMALL", 5), ("ONE", 1)):
        # oversized items, exact fits and runs of tiny items
        sizes = [rng.choice([1, 2, 5, 50, 99, 100, 101, 250]) for _ in range(n)]
        for i, (s, b) in enumerate(zip(sizes, next_fit(sizes, 100))):
            rows.append((export, i + 1, s))
            expected[(export, i + 1)] = b
    assert _pack(spark, rows, 100, chunk) == expected


@pytest.mark.parametrize("positions", [dense_positions, positions_in_many_groups])
def test_dense_positions_ignore_partitioning(spark, positions):
    rows = [("A" if i % 3 else "B", i * 7 % 101) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(5)
    for ranges in (1, 4, 16):
        got = positions(df, ["g"], [F.col("v").desc()], "n", ranges).collect()
        by_group = {}
        for r in got:
            by_group.setdefault(r.g, []).append((r.n, r.v))
        for pairs in by_group.values():
            pairs.sort()
            assert [n for n, _ in pairs] == list(range(1, len(pairs) + 1))
            assert [v for _, v in pairs] == sorted((v for _, v in pairs), reverse=True)


# Made-up values for the test: non-ASCII text, an emoji, DEL, quotes, escapes and nesting.
SIZE_CASES = [
    {"a": "x", "b": []},
    {"k": None, "n": 1, "t": True, "l": [1, 2, {"z": "y"}]},
    {"text": "caf\u00e9 \u2603 \U0001F600 end"},
    {"del": "a\x7fb", "quote": 'he said "hi", ok: yes', "back": "c:\\path\\to"},
    {"nl": "line1\nline2\ttab", "empty": "", "obj": {}},
    ["x", {"deep": [[], [{}], {"a": [None]}]}],
]


def test_python_json_size_matches_json_dumps(spark):
    rows = [(i, json.dumps(v, separators=(",", ":"), ensure_ascii=False)) for i, v in enumerate(SIZE_CASES)]
    df = spark.createDataFrame(rows, "i int, j string")
    got = {r.i: r.size for r in df.select("i", python_json_size(F.col("j")).alias("size")).collect()}
    for i, v in enumerate(SIZE_CASES):
        assert got[i] == len(json.dumps(v).encode("utf-8")), (i, v)


DATETIME_CASES = [
    ('"2024-03-05T23:30:00.000-0300"', "05/Mar/24 11:30 PM"),
    ('"2025-03-05T23:30:00.000+0530"', "05/Mar/25 11:30 PM"),
    ('"2024-01-01T00:05:59.5Z"', "01/Jan/24 12:05 AM"),
    ('"2024-07-15T12:00:00.123456+05:30"', "15/Jul/24 12:00 PM"),
    # daylight-saving gap in many zones; the wall clock as written is kept
    ('"2024-03-10T02:30:00.000-0500"', "10/Mar/24 02:30 AM"),
    ('"2024-02-30T10:00:00.000+0000"', "2024-02-30T10:00:00.000+0000"),
    ('"2024-03-05T23:30:00+0000"', "2024-03-05T23:30:00+0000"),
    ('"not a date"', "not a date"),
    ("12345", "12345"),
    ('{"value":"x"}', '{"value":"x"}'),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_format_datetime_fields_keeps_wall_clock(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [(f"K-{i}", "customfield_1", "x:datetime", v) for i, (v, _) in enumerate(DATETIME_CASES)]
        rows.append(("K-99", "customfield_2", "x:textfield", '"2024-03-05T23:30:00.000-0300"'))
        df = spark.createDataFrame(rows, "key string, field_id string, field_type string, unwrapped_json string")
        got = {r.key: r.value for r in cf.format_datetime_fields(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert "K-99" not in got
    assert got == {f"K-{i}": want for i, (_, want) in enumerate(DATETIME_CASES)}


def bfs(seeds, edges, allowed):
    """Least hop of every allowed key reachable from each export's seeds."""
    adj = {}
    for a, b in edges:
        if a in allowed and b in allowed:
            adj.setdefault(a, set()).add(b)
    out = {}
    for export, keys in seeds.items():
        dist = {k: 0 for k in keys}
        q = deque(keys)
        while q:
            k = q.popleft()
            for n in adj.get(k, ()):
                if n not in dist:
                    dist[n] = dist[k] + 1
                    q.append(n)
        out.update({(export, k): h for k, h in dist.items()})
    return out


def test_link_closure_equals_graph_search(spark):
    rng = random.Random(7)
    keys = [f"{p}-{n}" for p in ("A", "B", "C") for n in range(1, 41)]
    allowed = set(keys) - {"B-3", "C-7"}  # two issues never fetched or already exported
    edges = [(rng.choice(keys), rng.choice(keys)) for _ in range(150)]
    edges += [("A-1", "A-1"), ("A-1", "A-2"), ("A-2", "A-1"), ("A-2", "X-404"), ("B-2", "B-3"), ("B-3", "B-4")]
    seeds = {p: [k for k in allowed if k.startswith(p + "-")] for p in ("A", "B")}
    remaining = spark.createDataFrame([(k,) for k in sorted(allowed)], "key string")
    edge_df = spark.createDataFrame(edges, "owner_key string, other_key string")
    seed_df = spark.createDataFrame([(p, k) for p, ks in seeds.items() for k in ks], "export string, key string")
    got = {(r.export, r.key): r.hop for r in lk.link_closure(remaining, edge_df, seed_df).collect()}
    assert got == bfs(seeds, edges, allowed)


def test_link_closure_round_never_shuffles_visited_issues(spark, monkeypatch):
    """With nothing broadcast, a late round of a long chain shuffles its frontier and what that leads to."""
    keys = [f"A-{i}" for i in range(1, 9)]
    plans = []
    write = lk.write_counted
    monkeypatch.setattr(lk, "write_counted", lambda df, path: (plans.append(df), write(df, path))[1])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = lk.link_closure(
            spark.createDataFrame([(k,) for k in keys], "key string"),
            spark.createDataFrame([*zip(keys, keys[1:]), (keys[-1], keys[0])], "owner_key string, other_key string"),
            spark.createDataFrame([("A", keys[0])], "export string, key string"),
            broadcast_rows=0,
        ).collect()
        plan = plans[5]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted((r.key, r.hop) for r in got) == [(k, i) for i, k in enumerate(keys)]
    assert plan.count("Exchange hashpartitioning") == 2


def test_link_closure_round_bound_raises(spark):
    chain = [(f"A-{i}", f"A-{i + 1}") for i in range(1, 6)]
    remaining = spark.createDataFrame([(f"A-{i}",) for i in range(1, 7)], "key string")
    edge_df = spark.createDataFrame(chain, "owner_key string, other_key string")
    seed_df = spark.createDataFrame([("A", "A-1")], "export string, key string")
    with pytest.raises(RuntimeError):
        lk.link_closure(remaining, edge_df, seed_df, max_hops=2)
    exact = lk.link_closure(remaining, edge_df, seed_df, max_hops=5).collect()
    assert len(exact) == 6
    got = lk.link_closure(remaining, edge_df, seed_df, max_hops=10).collect()
    assert sorted((r.key, r.hop) for r in got) == [(f"A-{i}", i - 1) for i in range(1, 7)]


def test_dedupe_links_keeps_first_entry_per_pair(spark):
    rows = [
        ("A", "A-1", 0, 1, 2, "Blocks"),
        ("A", "A-2", 0, 2, 1, "Relates"),
        ("A", "A-1", 1, 1, 2, "Clones"),
        ("A", "A-3", 0, 3, 3, "Self"),
        ("A", "A-10", 0, 10, 2, "Duplicate"),
    ]
    df = spark.createDataFrame(rows, "export string, owner_key string, pos int, owner_id bigint, other_id bigint, name string")
    got = sorted((r.sourceId, r.destinationId, r.name) for r in lk.dedupe_links(df).collect())
    assert got == [("1", "2", "Blocks"), ("2", "10", "Duplicate"), ("3", "3", "Self")]


def test_links_are_copied_to_batches_in_runs(spark, monkeypatch):
    """2 files that each repeat 5 links take 3 rows each, in order, and hold every link."""
    monkeypatch.setattr(ex, "LINKS_IN_A_ROW", 2)
    links = spark.createDataFrame(
        [("A", i, "Blocks", str(i), str(i + 1), i, i + 1) for i in (3, 1, 5, 2, 4)],
        "export string, pos bigint, name string, sourceId string, destinationId string, source bigint, destination bigint",
    )
    batches = spark.createDataFrame([("A", 1, "a1"), ("A", 2, "a2"), ("B", 1, "b1")], "export string, batch_no bigint, file_name string")
    plan = SimpleNamespace(links=links, ctx=SimpleNamespace(cfg=ExportConfig()))
    rows = sorted(tuple(r) for r in ex.links_by_batch(plan, batches).select("file_name", "pos", "leads", "json").collect())
    assert [r[:3] for r in rows] == [(f, pos, pos == 1) for f in ("a1", "a2") for pos in (1, 3, 5)]
    for file in ("a1", "a2"):
        held = json.loads("[" + ",".join(r[3] for r in rows if r[0] == file) + "]")
        assert held == [{"name": "Blocks", "sourceId": str(i), "destinationId": str(i + 1)} for i in range(1, 6)]
