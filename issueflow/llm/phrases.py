"""Phrases that occur far more often than chance: the best of each language.

A phrase scores f * f / (l * r), f being its count and l and r those of its parts at
the worst place to cut it. No longer phrase is more frequent than its beginning, so
a beginning's count over that of its first word bounds the score of all that grow
from it. Pairs of words are counted first. Then the most promising ones are grown,
with those whose own score is high enough to matter, until each language's last
wanted phrase is settled: nothing that hasn't been grown can reach its score.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issueflow.llm.bitmap import bitmap_of, may_hold
from issueflow.llm.words import Words, mix, words
from issueflow.session import cut_lineage

MILLION = 1_000_000

_BREAKS = np.zeros(256, dtype=bool)  # phrases don't reach across these
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_APART = _BREAKS.copy()
_APART[[0x20, 0x09]] = True
_DEALT = 64


def _tagged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Words, np.ndarray, np.ndarray]]:
    """Languages, words, each word's id, which differs by language, and whether the next word follows it in a phrase."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        seeds = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.dictionary.to_pylist()], np.uint64)
        tags = langs.indices.to_numpy()
        for part in words(batch.column(1), apart=_APART):
            texts = np.repeat(np.arange(part.count), np.diff(part.bounds))
            ids = mix(part.hashes ^ seeds[tags[part.first + texts]]) if len(texts) else part.hashes
            piece = np.cumsum(_BREAKS[part.data])[part.starts] if len(texts) else part.starts
            follows = np.zeros(len(ids), bool)
            follows[:-1] = (texts[1:] == texts[:-1]) & (piece[1:] == piece[:-1])
            yield langs, part, ids, follows


def _spelt(part: Words, at: np.ndarray) -> pa.Array:
    """The words at some positions, as text."""
    gaps = np.append(np.flatnonzero(_APART[part.data]), len(part.data))
    starts = part.starts[at]
    ends = gaps[np.searchsorted(gaps, starts)]
    ends = np.minimum(ends, part.texts[np.searchsorted(part.texts, starts, side="right")])
    data = part.data.tobytes()
    return pa.array([data[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()).cast(pa.string())


def word_counts(texts: DataFrame) -> DataFrame:
    """lang, id, word and f of every word of texts (lang, text); a row without a word has the language's total."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, part, ids, _ in _tagged(batches):
            if not len(ids):
                continue
            found, first, n = np.unique(ids, return_index=True, return_counts=True)
            lang = langs.indices.to_numpy()[part.first + np.searchsorted(part.bounds, first, side="right") - 1]
            total = np.bincount(lang, n, len(langs.dictionary)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    langs.dictionary.take(pa.array(np.concatenate([lang, np.arange(len(total))]))),
                    pa.array(np.concatenate([found.view(np.int64), np.zeros(len(total), np.int64)])),
                    pa.concat_arrays([_spelt(part, first), pa.nulls(len(total), pa.string())]),
                    pa.array(np.concatenate([n, total])),
                ],
                ["lang", "id", "word", "n"],
            )

    found = texts.mapInArrow(counted, "lang string, id bigint, word string, n bigint")
    return found.groupBy("lang", "id", "word").agg(F.sum("n").alias("f"))


def _runs(texts: DataFrame, names: list[str], wanted: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Counts f of runs of as many words as there are names, at places that wanted() picks."""
    size = len(names)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, ids, follows in _tagged(batches):
            if len(ids) < size:
                continue
            n = len(ids) - size + 1
            at = np.flatnonzero(np.logical_and.reduce([follows[k : k + n] for k in range(size - 1)]) & wanted(ids)[:n])
            key = np.zeros(len(at), np.uint64)
            for k in range(size):
                key = (key << np.uint64(1)) ^ ids[at + k]
            _, first, count = np.unique(key, return_index=True, return_counts=True)
            columns = [pa.array(ids[at[first] + k].view(np.int64)) for k in range(size)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(count)], [*names, "n"])

    schema = ", ".join(f"{name} bigint" for name in [*names, "n"])
    return texts.mapInArrow(counted, schema).groupBy(*names).agg(F.sum("n").alias("f"))


def _pair(ids: np.ndarray) -> np.ndarray:
    """One number for each word and the next, as _pair_key() gives it; the last has none."""
    return np.append((ids[:-1] << np.uint64(1)) ^ ids[1:], np.uint64(0))


def _pair_key(a: str, b: str) -> Column:
    return F.shiftleft(a, 1).bitwiseXOR(F.col(b))


def _score(f: str, left: str, right: str) -> Column:
    """floor(1,000,000 * f * f / (left * right)), exact for counts below 10 ** 15."""
    count = lambda name: F.col(name).cast("decimal(15,0)")
    return F.call_function("div", F.lit(MILLION).cast("decimal(7,0)") * count(f) * count(f), count(left) * count(right))


def _kth(scores: DataFrame, k: int) -> DataFrame:
    """lang and floor: the k-th highest score of each language, 0 if it has fewer."""
    ahead = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    counts = scores.groupBy("lang", "score").agg(F.count(F.lit(1)).alias("n")).withColumn("ahead", ahead)
    return counts.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("ahead") >= k, F.col("score"))), F.lit(0)).alias("floor"))


def _best(phrases: DataFrame, most: int) -> DataFrame:
    """The first `most` of each language, with rank. Many may tie, so most drop out in parts of a language."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(_DEALT))
    some = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= most)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= most)


def frequent_phrases(
    docs: DataFrame, most: int = 2000, least_count: int = 10, inside: int = 50, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's best phrases of two or three words.

    Texts are lower-cased (A-Z) and split into pieces at . , ; : ! ? and line ends, and those into
    words at spaces and tabs; phrases lie within a piece. a is a phrase's count, least_count or more,
    overlaps included. l and r are the counts of its parts at the cut that scores lowest, the first of
    several, and score is floor(1,000,000 * a * a / (l * r)). n counts all words of the language.
    Two words within a phrase of three that occurs at least `inside` percent as often are left out.
    Ties in score go by a, then by phrase in byte order. Texts without a language count as `und`, null
    and empty texts have no words, repeated rows count again, and other columns are ignored. An empty
    table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    counts = cut_lineage(word_counts(texts).where(F.col("word").isNull() | (F.col("f") >= least_count)), "words")
    known = counts.where("word is not null")
    common = docs.sparkSession.sparkContext.broadcast(bitmap_of(known, "id"))

    def both_common(ids: np.ndarray) -> np.ndarray:
        held = may_hold(common.value, ids)
        return held & np.append(held[1:], False)

    first = known.select(F.col("id").alias("x"), "lang", F.col("f").alias("fx"))
    second = known.select(F.col("id").alias("y"), F.col("f").alias("fy"))
    pairs = cut_lineage(
        _runs(texts, ["x", "y"], both_common).where(F.col("f") >= least_count).join(first, "x").join(second, "y")
        .withColumn("score", _score("f", "fx", "fy"))
        .withColumn("bound", F.call_function("div", MILLION * F.col("f"), F.col("fx"))),
        "pairs",
    )
    looked_at = 2 * most
    while True:
        floors = cut_lineage(_kth(pairs, looked_at), "floors")
        open_pairs = pairs.join(floors, "lang").where("bound >= floor").withColumn("key", _pair_key("x", "y"))
        grown = docs.sparkSession.sparkContext.broadcast(bitmap_of(open_pairs, "key"))
        weighed = docs.sparkSession.sparkContext.broadcast(bitmap_of(open_pairs.where("score >= floor"), "key"))

        def promising(ids: np.ndarray) -> np.ndarray:
            pair = _pair(ids)
            return may_hold(grown.value, pair) | np.append(may_hold(weighed.value, pair[1:]), False)

        begins = pairs.select("x", "y", "lang", "fx", F.col("f").alias("fxy"))
        ends = pairs.select(F.col("x").alias("y"), F.col("y").alias("z"), F.col("fy").alias("fz"), F.col("f").alias("fyz"))
        triples = cut_lineage(
            _runs(texts, ["x", "y", "z"], promising).where(F.col("f") >= least_count).join(begins, ["x", "y"]).join(ends, ["y", "z"])
            .withColumn("early", _score("f", "fx", "fyz"))
            .withColumn("late", _score("f", "fxy", "fz")),
            "triples",
        )
        often = lambda whole: 100 * F.col("f") >= inside * F.col(whole)
        within = triples.where(often("fxy")).select("x", "y").union(triples.where(often("fyz")).select("y", "z")).distinct()
        early = F.col("early") <= F.col("late")
        found = (
            open_pairs.where("score >= floor").join(within, ["x", "y"], "left_anti")
            .select("lang", "floor", "x", "y", F.lit(None).cast("bigint").alias("z"), F.col("f").alias("a"), F.col("fx").alias("l"), F.col("fy").alias("r"), "score")
            .union(
                triples.join(floors, "lang").where(F.least("early", "late") >= F.col("floor")).select(
                    "lang", "floor", "x", "y", "z", F.col("f").alias("a"), F.when(early, F.col("fx")).otherwise(F.col("fxy")).alias("l"),
                    F.when(early, F.col("fyz")).otherwise(F.col("fz")).alias("r"), F.least("early", "late").alias("score"),
                )
            )
        )
        found = cut_lineage(found, "phrases")
        enough = found.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= most)
        if floors.where("floor > 0").join(enough, "lang", "left_anti").isEmpty():
            break
        looked_at *= 4

    for name in ("x", "y", "z"):
        found = found.join(known.select(F.col("id").alias(name), F.col("word").alias(f"word_{name}")), name, "left")
    named = found.withColumn("phrase", F.concat_ws(" ", "word_x", "word_y", "word_z"))
    totals = counts.where("word is null").select("lang", F.col("f").alias("n"))
    return _best(named, most).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
