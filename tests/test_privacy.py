"""The search for left-over names against a plain search of every term in every text."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from issueflow import jobs
from issueflow.operators import privacy
from tests.conftest import tables_dir


def holds(text, term):
    """Whether no letter or digit touches the term somewhere in the text."""
    text, at = text.lower(), -1
    touches = lambda c: c.isalpha() or c.isdecimal()
    while (at := text.find(term, at + 1)) >= 0:
        if not touches(text[at - 1 : at] or " ") and not touches(text[at + len(term) : at + len(term) + 1] or " "):
            return True
    return False


def strings(value):
    if isinstance(value, str):
        yield value
    elif isinstance(value, (list, dict)):
        for part in value.values() if isinstance(value, dict) else value:
            yield from strings(part)


def test_terms_in_any_script(spark):
    rng = random.Random(1)
    parts = ["ann", "lee", "Ann", "é", "李", "ß9", "٣", "x", ".", "@", " ", "-", "'", "\\E", "\\Q", "a.b", "(", "*", "\n", "example.com"]
    make = lambda n: "".join(rng.choice(parts) for _ in range(rng.randint(1, n)))
    terms = sorted({t for t in (make(4).lower().strip() for _ in range(400)) if t} | {"@", "\\e", "ann lee"})
    texts = [(f"i{i % 90}", "pq"[i % 2], make(25)) for i in range(600)] + [("i1", "p", None), ("i1", "p", "")]
    want = {(item, place, term) for item, place, text in texts for term in terms if holds(text or "", term)}
    found = privacy.find_terms(
        spark.createDataFrame(texts, "item string, place string, text string").repartition(3), spark.createDataFrame([(t,) for t in terms], "term string")
    )
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_string_values_at_any_depth(spark):
    docs = ['{"na\\"me": "a \\"b\\": c", "x" : ["d\\u00e9", {"y":"z\\\\"}], "n":1, "e":""}', '"alone"', "5", "null", "[]"]
    found = spark.createDataFrame([(d,) for d in docs], "doc string").select("doc", privacy.string_values(F.col("doc")).alias("s")).collect()
    assert {r.doc: r.s for r in found} == {d: list(strings(json.loads(d))) for d in docs}


def test_texts_of_a_place_are_searched_together(spark):
    docs = spark.createDataFrame(
        [("A", '["Ann Lee", "", "ann", "Lee", "ann lee"]'), ("B", '["ann", "lee"]'), ("B", '["ann", "lee"]'), ("C", '["", null]'), ("D", None), (None, '["x - ann"]')],
        "key string, doc string",
    )
    texts = privacy.project_texts(docs)
    assert sorted(r.item or "" for r in texts.collect()) == ["", "A", "B", "B"]
    terms = spark.createDataFrame([("ann lee",), ("ann",), ("-",)], "term string")
    found = {tuple(r) for r in privacy.find_terms(texts, terms).collect()}
    assert found == {("A", "project", "ann lee"), ("A", "project", "ann"), ("B", "project", "ann"), (None, "project", "ann"), (None, "project", "-")}


def test_audit_of_the_tables(spark):
    root = tables_dir("sf0.001")
    ctx = jobs._ctx(spark, root)
    terms = set()
    for r in ctx.resolved_refs.where("identity = 'anonymous'").select("u.*").collect():
        if not r.bare:
            terms |= {t.strip().lower() for t in (r.account_id, r.name, r.email) if t and t.strip()}
    want = set()
    for r in ctx.records.collect():
        places = {
            "summary": [r.summary], "description": [r.description], "comment": [c.body for c in r.comments],
            "attachment": [t for a in r.attachments for t in (a.name, a.description)],
            "history": [t for h in r.history for i in h["items"] for t in (i["from"], i.fromString, i.to, i.toString)],
            "custom": [t for c in r.custom for t in strings(json.loads(c.value_json))],
        }
        want |= {(r.key, place, term) for place, texts in places.items() for text in texts if text for term in terms if holds(text, term)}
    for r in spark.read.parquet(f"{root}/projects.parquet").where("http_status = 200").collect():
        want |= {(r.key, "project", term) for text in strings(json.loads(r.doc)) for term in terms if holds(text, term)}
    assert len(want) > 5
    assert sorted(map(tuple, jobs.privacy_audit(spark, root).collect())) == sorted(want)
