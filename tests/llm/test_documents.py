"""Document operators against plain Python versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from issueflow.llm import bpe, jobs, lines, markov, minhash, mixing, quality, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, row int, n int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: prose, near and exact copies, nulls, empty, repeated rows, one long text."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdeéß漢") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: "\n".join(" ".join(rng.choice(vocabulary) for _ in range(12)) for _ in range(n // 12 + 1))
    out = [(i, prose(rng.randint(5, 200)), rng.choice(["a", "b", "ü", None])) for i in range(120)]
    for i in range(120, 200):  # copies with a few changed words
        words = out[rng.randrange(40)][1].split(" ")
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        out.append((i, " ".join(words), "a"))
    out += [(200, None, "a"), (201, "", None), (202, " \n\t", "b"), (203, "one", "b"), (204, "ONE", "b"), (205, prose(9000), "a")]
    return [(*r, 1, 2) for r in [*out, out[3], out[3]]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


class Groups:
    def __init__(self, members):
        self.up = {m: m for m in members}

    def first(self, m):
        while self.up[m] != m:
            m = self.up[m]
        return m

    def join(self, a, b):
        a, b = self.first(a), self.first(b)
        self.up[max(a, b)] = min(a, b)


def test_near_duplicates_are_those_of_all_pairs(docs, no_docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    groups = Groups(sets)
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                groups.join(a, b)
    found = minhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        first = groups.first(r.doc_id)
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), first, first == r.doc_id)
    assert minhash.near_duplicates(no_docs).count() == 0


def test_quality_counts(docs, no_docs, rows):
    def counts(text):
        text = text or ""
        words, seen, repeated = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                repeated += line in seen
                seen.add(line)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        covered = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), repeated, len(covered)

    texts = {r[0]: r[1] for r in rows}
    for r in quality.judge(docs).select("doc_id", "quality.*").collect():
        n = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n
        assert r.base_failed == (n[0] < 50 or 2 * n[4] > n[0])
        assert not (r.base_failed and r.kept)
    assert quality.judge(no_docs).count() == 0


def test_compression_rejects_repeats_and_noise(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    noise = " ".join("".join(chr(rng.randrange(33, 0x2FF)) for _ in range(12)) for _ in range(300))
    same = [" ".join(f"{rng.choice(words[:3])}{rng.randrange(3)}" for _ in range(1500))]
    texts = [(0, " ".join(rng.choice(words) for _ in range(900))), (1, same[0]), (2, noise)]
    kept = {r.doc_id: r.quality.kept for r in quality.judge(spark.createDataFrame(texts, "doc_id int, text string")).collect()}
    assert kept == {0: True, 1: False, 2: False}


def test_learned_bands_reject_symbol_junk_and_keep_prose(spark):
    docs = jobs.read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    long = quality.judge(docs).select("quality.*").where("n_bytes >= 2000 and not base_failed")
    junk = F.col("n_symbols") * 5 > F.col("n_words")
    kept = {r.junk: r.kept for r in long.groupBy(junk.alias("junk")).agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[True] < 0.1 and kept[False] > 0.98


def test_language_model_scores(docs, no_docs, rows):
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    tokens = [(i, zlib.crc32(str(i).encode()) % 5 == 1, [*WORD.findall(lower(t)), None]) for i, t, *_ in rows]
    count = Counter(w for _, out, words in tokens if not out for w in words)
    total, kinds = sum(count.values()), len(count)
    base = lambda words: sum(math.log10((count[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
    want = {i: (out, len(w), sum(count[x] > 0 for x in w), total, base(w)) for i, out, w in tokens}
    for shared in (131_072, 50):  # all words shared, or most of them joined
        found = markov.score_texts(docs, held, classes=40, shared_words=shared).collect()
        assert len(found) == len(rows)
        for r in found:
            *exact, score = want[r.doc_id]
            assert [r.held_out, r.n_tokens, r.n_known, r.train_tokens] == exact
            assert r.base_score == pytest.approx(score, abs=1e-6)
    assert markov.score_texts(no_docs, held).count() == 0


def test_forward_pass_and_training():
    rng = np.random.default_rng(1)
    norm = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    model = markov.Parameters(norm(rng.random(3), 0), norm(rng.random((3, 3)), 1), norm(rng.random((6, 3)), 0))
    bounds = np.array([0, 4, 4 + 150, 155])
    tokens = rng.integers(0, 6, 155).astype(np.uint16)
    by_paths = 0.0
    for path in np.ndindex(3, 3, 3, 3):
        p = model.start[path[0]] * model.emit[tokens[0], path[0]]
        for t in range(1, 4):
            p *= model.move[path[t - 1], path[t]] * model.emit[tokens[t], path[t]]
        by_paths += p
    assert markov.log10_likelihoods(model, tokens, bounds)[0] == pytest.approx(math.log10(by_paths))
    starts, moves, emits = markov.expected_counts(model, tokens, bounds)
    assert starts.sum() == pytest.approx(3) and emits.sum() == pytest.approx(155)
    assert moves.sum() == pytest.approx(155 - 4)  # one token of each run has none before it; the second text has two runs


def test_held_out_text_is_likelier_than_by_word_counts(spark):
    docs = jobs.read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    found = markov.score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
    score, base = found.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.96 * base


def test_token_ids_are_those_of_tiktoken(spark, docs):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=bpe.PRE_TOKENS, mergeable_ranks={t: i for i, t in enumerate(ranks)}, special_tokens={})
    use = bpe.Tokenizer(spark, ranks)
    for r in docs.select("text", use.encode(F.col("text")).alias("ids")).withColumn("back", use.decode(F.col("ids"))).collect():
        assert r.ids == known.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()
    for r in docs.select("text", use.summarise(F.col("text")).alias("s"), use.encode_and_check(F.col("text")).alias("c")).collect():
        ids = known.encode_ordinary(r.text or "")
        digest = lambda data: hashlib.sha256(data).hexdigest()
        assert r.s == (len(ids), digest(np.array(ids, "<u4").tobytes()), digest((r.text or "").encode()))
        assert r.c == (ids, True)
    rng = random.Random(3)
    codec = bpe.codec(bpe.piece_model(ranks), bpe.PRE_TOKENS)
    odd = ["".join(rng.choice("ab \n\t'sé漢😀 ▁\x00\x1c²०09ßİ<|endoftext|>_") for _ in range(rng.randint(0, 40))) for _ in range(2000)]
    assert [x.tolist() for x in codec.encode(odd)] == [known.encode_ordinary(t) for t in odd]


def test_long_batches_keep_their_order(spark):
    use = bpe.Tokenizer(spark, [bytes([b]) for b in range(256)])
    texts = [None if i % 7 == 0 else f"text {i}" for i in range(1201)]
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string").coalesce(1)
    for r in docs.select("text", use.encode(F.col("text")).alias("ids"), use.encode_and_check(F.col("text")).alias("c")).collect():
        assert r.ids == list((r.text or "").encode()) and r.c == (r.ids, True)


def test_memory_of_text_counts_does_not_follow_the_batch():
    column = pa.array(["some words of prose that\nfill a few lines " * 50] * 2000)
    tracemalloc.start()
    counts = quality.text_counts(column)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(counts[0]) == 2000 and most < 8 * column.nbytes, most / column.nbytes


def test_faster_split_is_the_same():
    split, plain = bpe.regex.compile(bpe.PRE_TOKENS).findall, bpe.re.compile(bpe._PLAIN_TOKENS).findall
    for c in map(chr, range(0x250)):
        if not bpe._NOT_PLAIN.search(c):
            for text in (c, f"a{c}b", f" {c}1", f"1{c}  {c}", f"{c}{c} x", f"!{c}!", f"\n{c} \t"):
                assert split(text) == plain(text)


def test_shards_hold_the_mixture(docs, no_docs, rows):
    found = sharding.assign_shards(docs, shards=7).collect()
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(7)]
    assert sum(map(len, slots)) == len(rows) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert all(x == list(range(len(x))) for x in slots)
    source = {r[0]: r[2] for r in rows}
    for name in set(source.values()):
        by_shard = Counter(r.shard for r in found if source[r.doc_id] == name)
        assert max(by_shard.values()) - min(by_shard[s] for s in range(7)) <= 2
    place = lambda rows: sorted((r.shard, r.slot, r.doc_id) for r in rows)
    assert place(found) == place(sharding.assign_shards(docs.repartition(5), shards=7).collect())
    assert sharding.assign_shards(no_docs).count() == 0


def test_mixture_meets_its_targets(docs, no_docs, rows):
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len(WORD.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    target, full = {}, set()
    while True:
        level = (sum(sizes.values()) - sum(3 * sizes[s] for s in full)) / sum(weight[s] for s in order if s not in full)
        target = {s: 3 * sizes[s] if s in full else weight[s] * level for s in order}
        over = {s for s in order if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    source = {r[0]: r[2] for r in rows}
    found = mixing.mix_sources(docs).collect()
    taken = Counter()
    for r in found:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(target[source[r.doc_id]])
        assert r.taken == r.copies * r.size <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
    longest = {s: max(r.size for r in found if source[r.doc_id] == s) for s in order}
    assert all(abs(taken[s] - target[s]) < longest[s] for s in order)
    assert all(abs(taken[s] - target[s]) < 0.02 * target[s] for s in order if longest[s] < 1000)
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    assert mixing.mix_sources(no_docs).count() == 0


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def changed(rng, text, most):
    out = list(text)
    for _ in range(rng.randint(0, most)):
        k, kind = rng.randint(0, len(out)), rng.random()
        if kind < 0.4 or k == len(out):
            out.insert(k, rng.choice("abcd"))
        elif kind < 0.7:
            del out[k]
        else:
            out[k] = rng.choice("abcd")
    return "".join(out)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_edit_distance_and_index(edits):
    rng = random.Random(edits)
    a = ["".join(rng.choice("abcé") for _ in range(rng.randint(0, 40))) for _ in range(1500)]
    b = [changed(rng, x, 5) for x in a]
    want = [edits_between(x, y) <= edits for x, y in zip(a, b)]
    assert lines.within_edits(a, b, edits).tolist() == want
    for x, y, close in zip(a, b, want):
        if close and x != y and min(len(x), len(y)) > edits:
            keys = [set(), set()]
            group = lines.Substrings([x, y])
            for found in (lines.index_keys(group, edits), lines.probe_keys(group, edits)):
                for which, values in found:
                    for i, key in zip(which, values):
                        keys[i].add(int(key))
            assert keys[0] & keys[1]


def test_repeated_lines_go(spark):
    rng = random.Random(8)
    pool = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randint(10, 90))) for _ in range(60)]
    texts = [(i, "\n".join(changed(rng, rng.choice(pool), 2) for _ in range(rng.randint(1, 6))), "x") for i in range(80)]
    texts += [(80, None, "x"), (81, "", "x"), (82, pool[0] + "\n" + pool[0], "x"), (83, "Les.\n\n \t\nLes.\n\n \t", "x"), (84, "Les.\nles.", "x")]
    first = {}
    for i, text, _ in texts:
        for k, line in enumerate((text or "").split("\n")):
            if line.strip():
                first.setdefault(line, (i, k))
    groups = Groups(first.values())
    for a in first:
        for b in first:
            if first[a] < first[b] and min(len(a), len(b)) >= 50 and edits_between(a, b) <= 2:
                groups.join(first[a], first[b])
    docs = spark.createDataFrame(texts, "doc_id int, text string, n_lines string")
    found = {r.doc_id: r for r in lines.drop_repeated_lines(docs).collect()}
    for i, text, _ in texts:
        rest = text and "\n".join(x for k, x in enumerate(text.split("\n")) if not x.strip() or groups.first(first[x]) == (i, k))
        assert found[i].text == rest
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0
