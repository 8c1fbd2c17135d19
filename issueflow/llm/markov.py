"""Score texts with a hidden Markov language model trained on the corpus itself.

Latent states emit words. Baum-Welch alternates between expected counts, which
tasks sum up over all training texts, and new parameters; a scaled forward
pass then gives a text's exact likelihood. States tell the most frequent words
apart; all other words share one class, within which a word's probability
follows its count in the corpus. So the parameters have a fixed size, while
the word counts grow with the corpus and are joined, not shared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow.llm.words import words
from issueflow.session import cut_lineage

SEGMENT = 128  # training texts are cut into runs of so many tokens, which are fitted independently
_FLOOR = 1e-300


@dataclass
class Parameters:
    """start: K; move: K x K; emit: classes x K, each state's column summing to 1."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def segments(tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of all runs, longest first, and whether each begins its text."""
    lengths = np.diff(bounds)
    runs = -(-lengths // SEGMENT)
    owner = np.repeat(np.arange(len(lengths)), runs)
    k = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    start, size = bounds[owner] + k * SEGMENT, np.minimum(SEGMENT, lengths[owner] - k * SEGMENT)
    order = np.argsort(-size, kind="stable")
    return start[order], size[order], (k == 0)[order]


def expected_counts(model: Parameters, tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of all texts under a model (the E step)."""
    k = len(model.start)
    starts, moves, emits = np.zeros(k), np.zeros((k, k)), np.zeros_like(model.emit)
    even = np.full(k, 1 / k)
    every = segments(tokens, bounds)
    for low in range(0, len(every[0]), 4096):
        at, size, first = (x[low : low + 4096] for x in every)
        steps, n = int(size[0]), len(at)
        alive = np.searchsorted(-size, -np.arange(steps), side="left")  # runs longer than t
        seen = np.zeros((steps, n), np.int64)
        forward, given = np.zeros((steps, n, k)), np.zeros((steps, n, k))
        for t in range(steps):
            m = alive[t]
            seen[t, :m] = tokens[at[:m] + t]
            given[t, :m] = model.emit[seen[t, :m]]
            before = forward[t - 1, :m] @ model.move if t else np.where(first[:, None], model.start, even)
            now = before * given[t, :m]
            forward[t, :m] = now / np.maximum(now.sum(axis=1, keepdims=True), _FLOOR)
        backward = np.ones((n, k))
        for t in range(steps - 1, -1, -1):
            m = alive[t]
            state = forward[t, :m] * backward[:m]
            state /= np.maximum(state.sum(axis=1, keepdims=True), _FLOOR)
            forward[t, :m] = state
            if t:
                ahead = given[t, :m] * backward[:m]
                scale = np.maximum(((forward[t - 1, :m] @ model.move) * ahead).sum(axis=1, keepdims=True), _FLOOR)
                moves += forward[t - 1, :m].T @ (ahead / scale)
                backward[:m] = ahead @ model.move.T
                backward[:m] /= np.maximum(backward[:m].max(axis=1, keepdims=True), _FLOOR)
        starts += forward[0][first].sum(axis=0)
        filled = np.arange(n) < alive[:, None]
        flat = seen[filled]
        for j in range(k):
            emits[:, j] += np.bincount(flat, forward[..., j][filled], len(emits))
    return starts, moves * model.move, emits


def refit(counts: tuple[np.ndarray, np.ndarray, np.ndarray], prior: np.ndarray) -> Parameters:
    """Parameters from expected counts (the M step), drawn slightly to the corpus frequencies."""
    starts, moves, emits = counts
    starts, moves = starts + 1.0, moves + 0.5
    emits = emits + 100.0 * prior[:, None]
    return Parameters(starts / starts.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def log10_likelihoods(model: Parameters, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Exact log10 probability of each whole token sequence, by the scaled forward pass."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    at, size = bounds[:-1][order], lengths[order]
    total = np.zeros(len(order))
    state = np.tile(model.start, (len(order), 1))
    steps = int(size[0]) if len(size) else 0
    alive = np.searchsorted(-size, -np.arange(steps), side="left")
    for t in range(steps):
        m = alive[t]
        if t:
            state = state[:m] @ model.move
        state = state[:m] * model.emit[tokens[at[:m] + t]]
        scale = state.sum(axis=1)
        total[:m] += np.log10(scale)
        state /= scale[:, None]
    out = np.zeros(len(order))
    out[order] = total
    return out


def warm_start(tokens: np.ndarray, bounds: np.ndarray, prior: np.ndarray, states: int, rounds: int = 25) -> Parameters:
    """First parameters from a small sample: random emissions, states that tend to last."""
    rng = np.random.Generator(np.random.PCG64(11))
    emit = prior[:, None] * rng.uniform(0.5, 1.5, (len(prior), states))
    move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    model = Parameters(np.full(states, 1 / states), move, emit / emit.sum(axis=0))
    for _ in range(rounds if len(tokens) else 0):
        model = refit(expected_counts(model, tokens, bounds), prior)
    return model


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    rows = [np.frombuffer(x.as_buffer(), np.uint16) for x in column]
    return np.concatenate([np.zeros(0, np.uint16), *rows]), np.concatenate(([0], np.cumsum([len(r) for r in rows], dtype=np.int64)))


def frequent_words(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """At most so many words (by hash, sorted) and their counts: all above some frequency."""
    band = F.floor(F.log2("n") * 16).cast("int")
    cut, total = None, 0
    for row in sorted(counts.groupBy(band.alias("band")).count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            break
        cut = row["band"]
    rows = counts.where(band >= cut).collect() if cut is not None else []
    found = np.array(sorted((r["word"], r["n"]) for r in rows), np.int64).reshape(-1, 2)
    return found[:, 0], found[:, 1]


def score_texts(
    docs: DataFrame,
    held_out: Column,
    states: int = 8,
    rounds: int = 3,
    classes: int = 16_384,
    shared_words: int = 131_072,
    sample_tokens: int = 300_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """id, held_out, n_tokens, n_known, train_tokens, base_score and score of every row of docs.

    Tokens are the words of the whole text, A-Z lower-cased, and one end. All rows
    for which held_out isn't true train the model. base_score is the text's log10
    probability by smoothed word frequencies, score that by the hidden Markov model;
    words never seen in training share what both leave for them. Null and empty
    texts consist of their end alone. Rows with equal ids are scored one by one;
    other columns are ignored, and an empty table gives an empty result.

    states, classes and shared_words bound what is sent to tasks; sample_tokens is
    the size of the sample that only the first parameters come from.
    """
    spark = docs.sparkSession
    share = spark.sparkContext.broadcast
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).cast("string").alias("text")
    )
    kind = rows.schema["id"].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column(0)):
                found, n = np.unique(part.hashes.view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["word", "n"])

    training = rows.where("not held_out")
    counts = cut_lineage(
        training.select("text").mapInArrow(counted, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    texts = training.count()
    distinct, in_words = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, kinds = in_words + texts, distinct + (texts > 0)
    known, often = frequent_words(counts, shared_words)
    top = np.sort(np.lexsort((known, -often))[:classes])
    code = np.full(len(known), len(top) + 1, np.uint16)  # classes: top words, the end, all others
    code[top] = np.arange(len(top))
    end, other = len(top), len(top) + 1
    other_total = in_words - int(often[top].sum()) + 0.5 * (distinct - len(top) + 1)
    prior = np.concatenate((often[top], [texts, other_total])) + 0.5
    prior /= prior.sum()
    table = share((known, often, code))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often, code = table.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            out: list[list] = [[] for _ in range(7)]
            for part in words(batch.column(2)):
                hashes = part.hashes.view(np.int64)
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                tokens = np.full(len(hashes), other, np.uint16)
                tokens[hit] = code[at[hit]]
                logs = np.zeros(len(hashes))
                logs[hit] = np.log10(often[at[hit]] + 0.5)
                for a, b in zip(part.bounds[:-1], part.bounds[1:]):
                    outside = tokens[a:b] == other
                    rare, n = np.unique(hashes[a:b][~hit[a:b]], return_counts=True)
                    for column, value in zip(
                        out,
                        (np.append(tokens[a:b], np.uint16(end)).tobytes(), logs[a:b].sum(), logs[a:b][outside].sum(), int(outside.sum()), int(hit[a:b].sum()), rare, n),
                    ):
                        column.append(value)
            kinds_out = (pa.binary(), pa.float64(), pa.float64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            ids = pa.array(np.arange(row, row + len(batch)))
            row += len(batch)
            yield pa.RecordBatch.from_arrays([ids, batch.column(0), batch.column(1), *(pa.array(c, t) for c, t in zip(out, kinds_out))], names)

    schema = (
        f"row bigint, id {kind}, held_out boolean, tokens binary, logs double, outside_logs double, "
        "n_outside bigint, n_hit bigint, rare array<bigint>, rare_n array<bigint>"
    )
    names = [c.split()[0] for c in schema.split(", ")]
    texts_as_tokens = cut_lineage(rows.mapInArrow(encoded, schema), "tokens")
    train = texts_as_tokens.where("not held_out").select("tokens")

    picked = min(1.0, sample_tokens / max(total, 1))
    few = train.where(F.length("tokens") <= 20_000).where(F.pmod(F.xxhash64("tokens"), F.lit(1_000_003)) < picked * 1_000_003)
    model = warm_start(*_sequences(pa.array([bytes(r["tokens"]) for r in few.limit(sample_tokens).collect()], pa.binary())), prior, states)

    for _ in range(rounds if texts else 0):
        model = _train_round(train, share(model), prior, states)
    final = share(model)

    def likelihoods(column: pa.Array) -> pa.Array:
        return pa.array(log10_likelihoods(final.value, *_sequences(column)), pa.float64())

    rare = (
        texts_as_tokens.select("row", F.explode(F.arrays_zip("rare", "rare_n")).alias("r"))
        .select("row", F.col("r.rare").alias("word"), F.col("r.rare_n").alias("times"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"),
            F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
        )
    )
    zero = F.lit(0.0)
    n_tokens = (F.length("tokens") / 2).cast("bigint")
    rare_logs = F.coalesce("rare_logs", zero)
    base = F.col("logs") + rare_logs + float(np.log10(texts + 0.5)) - n_tokens * float(np.log10(total + 0.5 * (kinds + 1)))
    within = F.col("outside_logs") + rare_logs - F.col("n_outside") * float(np.log10(max(other_total, 0.5)))
    scored = texts_as_tokens.drop("rare", "rare_n").withColumn("likelihood", F.arrow_udf(likelihoods, "double")("tokens"))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", n_tokens.alias("n_tokens"),
        (F.col("n_hit") + F.coalesce("rare_known", F.lit(0)) + int(texts > 0)).cast("bigint").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), base.alias("base_score"), (F.col("likelihood") + within).alias("score"),
    )


def _train_round(train: DataFrame, shared, prior: np.ndarray, states: int) -> Parameters:
    """One Baum-Welch round over all training texts; tasks return sums of fixed size."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, sums = shared.value, None
        for batch in batches:
            for low in range(0, len(batch), 1024):
                found = expected_counts(model, *_sequences(batch.column(0)[low : low + 1024]))
                sums = found if sums is None else tuple(x + y for x, y in zip(sums, found))
        if sums is not None:
            table = np.vstack((sums[0][None, :], sums[1], sums[2]))
            used = np.flatnonzero(table.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(table[used, k]) for k in range(states))], names)

    names = ["place", *(f"s{k}" for k in range(states))]
    parts = train.mapInArrow(summed, ", ".join(["place bigint", *(f"{n} double" for n in names[1:])]))
    table = np.zeros((1 + states + len(prior), states))
    for row in parts.groupBy("place").agg(*(F.sum(n).alias(n) for n in names[1:])).collect():
        table[row[0]] = row[1:]
    return refit((table[0], table[1 : 1 + states], table[1 + states :]), prior)
