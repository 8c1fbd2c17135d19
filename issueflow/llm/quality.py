"""Quality rules: counts of words, symbols and repeats, and bands of compression ratios.

Text that says the same thing again compresses far better than prose, and
encoded or random data hardly at all. Each text is compressed with zstandard
as a whole and in fixed chunks; the ratio of plain to compressed bytes has to
lie in the band for its length, since longer texts always compress better.
How well prose compresses also depends on the corpus, so the bands are learned
from the ratios of all its texts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow.llm.words import windows, words

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class CompressionBands:
    """Accepted ratios of plain to compressed bytes.

    whole: (shorter than so many bytes, lowest, highest ratio), in order of length.
    Texts under the first length are too short to tell and always pass.
    The default bands are wide, for when there are too few texts to learn from.
    Chunks that end a text and are shorter than half a chunk aren't judged.
    A text fails if more than max_bad_chunks of its chunks lie outside their band.
    """

    whole: tuple[tuple[float, float, float], ...] = (
        (250, 0.0, float("inf")),
        (500, 1.0, 2.2),
        (1_000, 1.3, 2.2),
        (2_000, 1.4, 2.3),
        (4_000, 1.5, 2.4),
        (8_000, 1.6, 2.5),
        (16_000, 1.65, 2.65),
        (float("inf"), 1.7, 3.0),
    )
    chunk_bytes: int = 4096
    chunk: tuple[float, float] = (1.35, 2.8)
    max_bad_chunks: float = 0.25
    level: int = 3


SHORTEST = 250  # bytes; shorter texts are never judged by their ratio
_STEPS = 200  # histogram steps for each 1.0 of ratio
_MOST = 20 * _STEPS
_CHUNKS = -1

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_bytes bigint, ratio double, bad_chunks double"
)


def _group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the hashes that their owner has more than once: all of them, and all but the first."""
    order = np.lexsort((np.arange(len(hashes)), hashes, owner))
    h, o = hashes[order], owner[order]
    same = (h[1:] == h[:-1]) & (o[1:] == o[:-1])
    again = np.zeros(len(h), bool)
    again[1:] = same
    both = again.copy()
    both[:-1] |= same
    every, later = np.zeros(len(h), bool), np.zeros(len(h), bool)
    every[order], later[order] = both, again
    return every, later


def _line_hashes(part) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every line that has a word, from the bytes between line feeds."""
    ends = np.flatnonzero(part.data == 10)
    cuts = np.unique(np.concatenate((part.texts, ends, ends + 1)))
    begins = cuts[:-1]
    filled = np.searchsorted(part.starts, cuts[1:]) > np.searchsorted(part.starts, begins)
    begins, stops = begins[filled], cuts[1:][filled]
    raw = part.data.tobytes()
    lines: dict[bytes, int] = {}
    codes = [lines.setdefault(raw[a:b], len(lines)) for a, b in zip(begins.tolist(), stops.tolist())]
    return np.array(codes, np.uint64), np.searchsorted(part.texts, begins, side="right") - 1


def text_counts(column: pa.Array) -> list[np.ndarray]:
    """The first five MEASURES of every text of a string column."""
    out: list[list[np.ndarray]] = [[] for _ in range(5)]
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    space = np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    for part in words(column, lower=False):
        n_words = np.diff(part.bounds)
        shown = (part.data & 0xC0) != 0x80  # bytes that begin a character
        codes, line_owner = _line_hashes(part)
        _, later = _repeats(codes, line_owner)
        runs, run_bounds = windows(part.hashes, part.bounds, 3)
        owner = np.repeat(np.arange(part.count), np.diff(run_bounds))
        found, _ = _repeats(runs, owner)
        found &= (n_words >= 3)[owner]
        first = np.arange(len(runs)) - run_bounds[:-1][owner] + part.bounds[:-1][owner]
        covered = np.zeros(len(part.hashes) + 3, bool)
        for k in range(3):
            covered[first[found] + k] = True
        for values, column_out in zip(
            (
                n_words,
                _group_sums(shown & ~space[part.data], part.texts),
                _group_sums(symbol[part.data], part.texts),
                np.bincount(line_owner[later], minlength=part.count),
                _group_sums(covered[: len(part.hashes)], part.bounds),
            ),
            out,
        ):
            column_out.append(values.astype(np.int64))
    return [np.concatenate(x) if x else np.zeros(0, np.int64) for x in out]


def chunk_ratios(raw: bytes, bands: CompressionBands, pack: zstandard.ZstdCompressor) -> list[float]:
    """Ratios of the chunks to judge; texts shorter than a chunk have none."""
    size = bands.chunk_bytes
    chunks = [raw[i : i + size] for i in range(0, len(raw), size)] if len(raw) >= size else []
    return [len(c) / len(pack.compress(c)) for c in chunks if 2 * len(c) >= size]


def compression(text: str | None, bands: CompressionBands, pack: zstandard.ZstdCompressor) -> tuple[int, float, float]:
    """Bytes and ratio of the whole text, and the share of its chunks outside the band."""
    raw = (text or "").encode()
    if not raw:
        return 0, 1.0, 0.0
    ratio = len(raw) / len(pack.compress(raw))
    low, high = bands.chunk
    ratios = chunk_ratios(raw, bands, pack)
    return len(raw), ratio, sum(not low <= r <= high for r in ratios) / max(len(ratios), 1)


def limits(ratios: Counter[int], spreads: float = 3.0, least_spread: float = 0.02) -> tuple[float, float]:
    """Lowest and highest ratio so many spreads off the median.

    A spread is the way from the lowest tenth to the median: repetitive junk lies
    above both and hardly moves them. It is at least a small part of the median, so
    that many near copies of one text don't shut out all others.
    """
    steps = np.array(sorted(ratios))
    share = np.cumsum([ratios[s] for s in steps]) / ratios.total()
    tenth, middle = (steps[np.searchsorted(share, q)] / _STEPS for q in (0.1, 0.5))
    reach = spreads * max(middle - tenth, least_spread * middle)
    return float(middle - reach), float(middle + reach)


def learn_bands(docs: DataFrame, start: CompressionBands = CompressionBands(), least_texts: int = 50, text_col: str = "text") -> CompressionBands:
    """Bands from the ratios of all different texts, with two length classes for each doubling.

    Ratios outside the bands of start aren't those of prose and don't count.
    Classes of fewer than least_texts texts are merged with their neighbours; if
    there are fewer in all, the bands of start stay.
    """

    def entries(column: pa.Array) -> pa.Array:
        pack = zstandard.ZstdCompressor(level=start.level)
        out = []
        for x in column:
            raw = (x.as_py() or "").encode()
            found = []
            if len(raw) >= SHORTEST:
                found.append((int(2 * np.log2(len(raw) / SHORTEST)), len(raw) / len(pack.compress(raw))))
                found += [(_CHUNKS, ratio) for ratio in chunk_ratios(raw, start, pack)]
            out.append([{"class": c, "step": min(round(ratio * _STEPS), _MOST)} for c, ratio in found])
        return pa.array(out, pa.list_(pa.struct([("class", pa.int32()), ("step", pa.int32())])))

    text = F.col(text_col).cast("string")
    found = docs.select(F.xxhash64(text).alias("id"), F.arrow_udf(entries, "array<struct<class int, step int>>")(text).alias("entries"))
    different = found.groupBy("id").agg(F.first("entries").alias("entries"))
    ratios: dict[int, Counter[int]] = defaultdict(Counter)
    for row in different.select(F.explode("entries").alias("e")).groupBy("e.class", "e.step").count().collect():
        size = SHORTEST * 2 ** (row[0] / 2)
        low, high = start.chunk if row[0] == _CHUNKS else next((a, b) for below, a, b in start.whole if size < below)
        if low <= row[1] / _STEPS <= high:
            ratios[row[0]][row[1]] = row[2]
    chunks = ratios.pop(_CHUNKS, Counter())
    groups: list[tuple[float, Counter[int]]] = []
    for c in sorted(ratios, reverse=True):
        if not groups or groups[-1][1].total() >= least_texts:
            groups.append((SHORTEST * 2 ** ((c + 1) / 2) if groups else float("inf"), Counter()))
        groups[-1][1].update(ratios[c])
    if len(groups) > 1 and groups[-1][1].total() < least_texts:
        groups[-2][1].update(groups.pop()[1])
    if groups and groups[0][1].total() >= least_texts:
        whole = ((SHORTEST, 0.0, float("inf")), *((below, *limits(found)) for below, found in reversed(groups)))
        start = replace(start, whole=whole)
    return replace(start, chunk=limits(chunks)) if chunks.total() >= least_texts else start


def measures(bands: CompressionBands = CompressionBands()):
    """Column function: the MEASURES of a whole text as a struct; null counts as empty."""

    def measured(column: pa.Array) -> pa.Array:
        pack = zstandard.ZstdCompressor(level=bands.level)
        ratios = [compression(x.as_py(), bands, pack) for x in column]
        arrays = [*map(pa.array, text_counts(column))]
        arrays += [pa.array([r[k] for r in ratios], kind) for k, kind in enumerate((pa.int64(), pa.float64(), pa.float64()))]
        return pa.StructArray.from_arrays(arrays, [c.split()[0] for c in MEASURES.split(", ")])

    return F.arrow_udf(measured, MEASURES)


def in_band(q: Column, bands: CompressionBands) -> tuple[Column, Column]:
    """Whether a measured text is above, and whether it is below, the band for its length."""
    low, high = F.lit(0.0), F.lit(float("inf"))
    for below, least, most in reversed(bands.whole):
        short = q["n_bytes"] < below
        low, high = F.when(short, least).otherwise(low), F.when(short, most).otherwise(high)
    return q["ratio"] > high, q["ratio"] < low


def judge(docs: DataFrame, bands: CompressionBands | None = None, text_col: str = "text") -> DataFrame:
    """docs with one more column, quality: MEASURES plus base_failed, reason and kept.

    base_failed: fewer than 50 words, or over half of them in repeated three-word
    runs. reason names the first rule that rejects a text: base, repetitive,
    incompressible or chunks; else null. kept is true where there is none. A null
    or empty text has no words and fails. Without given bands, they are learned from
    docs, which are then read twice; repeated texts count once there. Rows with
    equal ids are judged one by one; a column named quality is replaced.
    """
    bands = bands or learn_bands(docs, text_col=text_col)
    q = F.col("quality")
    repetitive, incompressible = in_band(q, bands)
    base = (q["n_words"] < 50) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
    reason = (
        F.when(base, "base")
        .when(repetitive, "repetitive")
        .when(incompressible, "incompressible")
        .when(q["bad_chunks"] > bands.max_bad_chunks, "chunks")
    )
    return docs.withColumn("quality", measures(bands)(F.col(text_col).cast("string"))).withColumn(
        "quality",
        q.withField("base_failed", base).withField("reason", reason).withField("kept", reason.isNull()),
    )
