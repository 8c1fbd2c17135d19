"""Spelling variants against a search of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from issueflow.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def grouped(texts, least_letters=5, least_count=3):
    """What spelling_variants() promises, in plain Python."""
    lower = lambda run: re.sub("[A-Z]", lambda m: m[0].lower(), run)
    count = Counter(lower(run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    count = {w: n for w, n in count.items() if len(w) >= least_letters and n >= least_count}
    around = {w: [x for x in count if near(w, x)] for w in count}
    form = {}
    for w, found in around.items():
        best = min(found, key=lambda x: (-count[x], x), default=None)
        form[w] = best if best and count[best] >= 2 * count[w] else None
    out = []
    for w, n in count.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(around[w]), form[w] and count[form[w]]))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few letters, so that many words are near."""
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdÉéßÿ") for _ in range(rng.randint(3, 9))) for _ in range(900)]
    words += [w[:k] + w[k + 1 :] for w in words[:600] for k in (1, 4)] + ["x" * 300, "x" * 301]
    often = [rng.choice((1, 2, 5, 20)) for _ in words]
    texts = [" ".join(f"{w}{rng.choice(' .,9漢')}" for w in rng.choices(words, often, k=60)) for _ in range(300)]
    return [None, "", "  ", *texts, texts[0], texts[0], f"{'x' * 300} " * 9 + f"{'x' * 301} " * 4, "aaaaa " * 40000]


def test_variants_are_those_of_all_pairs(spark, texts, monkeypatch):
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word int").repartition(4)
    want = grouped(texts)
    assert sum(row[1] is not None for row in want) > 100
    order = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert order(spelling.spelling_variants(docs)) == want
    monkeypatch.setattr(spelling, "CELL_WORDS", 40)  # as on a large corpus: cells within a word length
    assert order(spelling.spelling_variants(docs)) == want
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_roots_end_long_chains(spark):
    chain = [(f"w{i}", f"w{i + 1}") for i in range(37)]
    found = {r.word: r.root for r in spelling.last_forms(spark.createDataFrame(chain, "word string, form string")).collect()}
    assert found == {w: "w37" for w, _ in chain}


def test_a_tree_finds_all_points_within_reach():
    rng = np.random.default_rng(2)
    words = pa.array(["".join(rng.choice(list("abcdefgé"), 7)) for _ in range(3000)])
    points = spelling.letter_counts(spelling.letters(words))
    for tree in (spelling.Tree(points, 20), spelling.Tree(points[:300], 20, whole=True)):
        leaves = {node: set(at.tolist()) for node, at, _ in tree.near(points, 2)}
        home = {int(i): node for node, at, gap in tree.near(points, 0) for i in at}
        if tree.rows[max(leaves)] is None:
            assert len(home) == len(points)
            close = np.argwhere(np.bitwise_count(points[:400, None] ^ points[None, :]) <= 2)
            assert all(i in leaves[home[j]] for i, j in close.tolist())
