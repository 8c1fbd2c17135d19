"""URL, conversation and vector operators, and the pipeline, on small made-up rows."""

from __future__ import annotations

import os

import numpy as np

import corpus_pipeline
from issueflow.llm import chat, embeddings, jobs, urls
from issueflow.llm.components import connected_components


def test_url_rules(spark):
    cases = [
        ("https://A.Example.com/en/1?x", "a.example.com", "/en/1", "example.com/en/", "block"),
        ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://x.net/es/a#b", "x.net", "/es/a", "net/es/", "block"),
        ("http://x.com?q=http://y.net/es/", "x.com", "", None, None),
        ("no scheme", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "page_id int, url string, host string")
    for r in urls.judge_urls(pages, jobs.URL_RULES).collect():
        _, host, path, rule, verdict = cases[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert urls.judge_urls(pages.limit(0), jobs.URL_RULES).count() == 0


def test_url_models_tell_held_out_urls_apart():
    rng = np.random.default_rng(2)
    make = lambda words, n: [f"http://{rng.choice(words)}{rng.choice(words)}.org/{rng.integers(1e6)}" for _ in range(n)]
    good, bad = ["garden", "school", "river", "music"], ["casino", "winbig", "cheap", "pills"]
    judge = urls.fit([(u, True) for u in make(good, 400)] + [(u, False) for u in make(bad, 400)])
    right = (judge.scores(make(good, 200)) >= judge.threshold).mean() + (judge.scores(make(bad, 200)) < judge.threshold).mean()
    assert right / 2 > 0.95


def test_only_maximal_conversations_stay(spark):
    # made-up chat turns
    turns = [(1, 0, "user", "a"), (1, 1, "bot", "b")]
    turns += [(2, 5, "user", "a"), (2, 6, "bot", "b"), (2, 7, "user", "c <|im_end|>"), (2, 7, "user", "c <|im_end|>")]
    turns += [(3, 0, "user", "a"), (3, 1, "bot", None), (4, 0, "user", "a"), (4, 1, "bot", ""), (5, 0, "user", "b"), (6, 0, "user", "b")]
    turns += [(7, i, "user", str(i)) for i in range(1100)] + [(8, i, "user", str(i)) for i in range(1030)] + [(None, 0, "user", "z")]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    found = sorted(chat.render_maximal(df).collect())
    assert sorted({r.conv_id for r in found}) == [2, 3, 4, 5, 7]
    assert found[0].text.count("<|im_end|>") == 3 == found[0].turns
    long = "".join(r.text for r in found if r.conv_id == 7)
    assert long == "".join(f"<|im_start|>user\n{i}<|im_end|>\n" for i in range(1100))
    assert chat.render_maximal(df.limit(0)).count() == 0


def test_many_conversations_need_no_large_broadcast(spark):
    # made-up chat turns
    turns = spark.range(200_000).selectExpr("id div 2 as conv_id", "id % 2 as turn", "'user' as role", "string(id) as text")
    limits = {"spark.sql.maxBroadcastTableSize": "8MB", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in limits.items():
        spark.conf.set(key, value)
    try:
        places = chat.number_turns(turns).groupBy("place").count().collect()
    finally:
        for key in limits:
            spark.conf.unset(key)
    assert sorted(places) == [(1, 100_000), (2, 100_000)]


def test_vector_links_are_those_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    rows = [(i, (centres[i % 12] + 0.12 * rng.standard_normal(16)).tolist(), i % 2) for i in range(240)]
    rows += [(240, rows[0][1], 0), (241, rows[0][1], None), (242, None, 1), (243, [0.0] * 16, 1), (244, [float("nan")] * 16, 1), (245, [None] * 16, 1), (246, [], 1)]
    good = [r for r in rows if r[2] is not None and r[0] not in (242, 243, 244, 245, 246)]
    unit = np.array([r[1] for r in good]) / np.linalg.norm([r[1] for r in good], axis=1, keepdims=True)
    label = np.array([r[2] for r in good])
    close = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(close, False)
    links = dict(zip([r[0] for r in good], close.sum(axis=1)))
    found = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    assert len(found) == len(rows)
    assert sum(r.n_links for r in found.values()) >= 0.99 * sum(links.values()) > 0
    assert all(r.n_links <= links.get(i, 0) for i, r in found.items())
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(300, 299), (299, 300), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{100 + i: 100 for i in range(50)}, 299: 299, 300: 299}


def test_pipeline_on_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = jobs.read(spark, folder, "documents").selectExpr("*", "1 as quality", "2 as size", "3 as row")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, folder), "stage")
        assert docs.columns == columns and docs.count() > 0, name
    assert corpus_pipeline.encode_documents(spark, docs, folder).where("not round_trip").count() == 0
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0, name
