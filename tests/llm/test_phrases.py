"""Frequent phrases against counts of all phrases in plain Python."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from issueflow.llm import jobs, phrases


def best(rows, most, least_count=10, inside=50):
    """What frequent_phrases() promises, in plain Python."""
    f, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in f.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least_count}
        covered = {part for p, a in often.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= inside * count[part]}
        rows = []
        for p, a in often.items():
            if p not in covered:
                score, k = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up prose of few words with set phrases in it."""
    rng = random.Random(9)
    words = ["".join(rng.choice("abéß漢'") for _ in range(rng.randint(1, 5))) for _ in range(90)]
    sets = [rng.choices(words, k=rng.randint(2, 4)) for _ in range(40)]
    prose = lambda n: " ".join(x for _ in range(n) for x in (rng.choice(sets) if rng.random() < 0.4 else rng.choices(words, range(90), k=1)))
    joined = lambda n: "".join(rng.choice([" ", "  ", "\t", ", ", ".\n", "\x0b", "A b"]) + prose(rng.randint(1, 12)) for _ in range(n))
    out = [(joined(rng.randint(1, 12)), rng.choice(["en", "en", "en", "de", "", None])) for _ in range(500)]
    return [*out, out[0], out[0], (None, "en"), ("", "fr"), (" .\n", "fr"), ("one", "es"), ("so it is " * 30000, "en")]


@pytest.mark.parametrize("most", [3, 40, 2000])
def test_phrases_are_the_best_of_all(spark, rows, most):
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, n int, phrase string").repartition(3)
    found = sorted(map(tuple, phrases.frequent_phrases(docs, most).collect()))
    assert found == best(rows, most)


def test_empty_table(spark):
    assert phrases.frequent_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_phrases_of_the_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [tuple(r) for r in jobs.read(spark, root, "documents").select("text", "lang").collect()]
    assert sorted(map(tuple, jobs.collocations(spark, root).collect())) == best(rows, 2000)
