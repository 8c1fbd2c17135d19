"""Remove lines that an earlier line already says, give or take a few characters.

Near-equal lines are found by a segment-partition join. A line is cut into one
segment more than the edits allowed, so in any line within that distance at
least one segment is still whole, not far from its old place. Segments are
indexed by the line's length, and lines probe the index with their own
substrings for every length that can match. Candidates are confirmed by a
banded, bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issueflow.llm.bitmap import bitmap_of, may_hold
from issueflow.llm.linking import link_lists
from issueflow.llm.words import mix
from issueflow.session import cut_lineage

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_GROUP_CHARS = 1 << 19
_BLANK = " \t\n\v\f\r"


def codes_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all texts as numbers, and the texts' bounds."""
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), bounds


class Substrings:
    """Hashes of any substrings of a group of lines, from one running sum."""

    def __init__(self, texts: list[str]):
        codes, bounds = codes_of(texts)
        self.starts, self.lengths = bounds[:-1], np.diff(bounds)
        up, down = np.full(len(codes) + 1, _BASE), np.full(len(codes) + 1, _BACK)
        up[0] = down[0] = 1
        values = mix(codes.astype(np.uint64) + np.uint64(1)) * np.cumprod(up)[:-1]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))
        self.down = np.cumprod(down)

    def keys(self, lines: np.ndarray, start: np.ndarray, length: np.ndarray, segment: int, indexed: np.ndarray) -> np.ndarray:
        """Index keys of the lines' substrings, as segments of lines `indexed` characters long."""
        at = self.starts[lines] + start
        value = (self.sums[at + length] - self.sums[at]) * self.down[at]
        salt = (indexed * 64 + segment).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        return mix(mix(value) + salt).view(np.int64)


def segment(length: np.ndarray, i: int, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of segment i of lines cut into edits + 1 nearly equal segments."""
    size, longer = length // (edits + 1), length % (edits + 1)
    short = edits + 1 - longer
    return i * size + np.maximum(0, i - short), size + (i >= short)


def index_keys(lines: Substrings, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(lines, keys) for every segment."""
    every = np.arange(len(lines.lengths))
    for i in range(edits + 1):
        start, size = segment(lines.lengths, i, edits)
        yield every, lines.keys(every, start, size, i, lines.lengths)


def probe_keys(lines: Substrings, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(lines, keys) for the substrings that can be a segment of an equally long or shorter line.

    Left of a whole segment and right of it no more edits are left than segments
    there, which bounds how far it can have moved. A line's own segments are left out.
    """
    for less in range(edits + 1):
        indexed = lines.lengths - less
        for i in range(edits + 1):
            start, size = segment(indexed, i, edits)
            rest = edits - i
            for move in range(max(-i, less - rest), min(i, less + rest) + 1):
                at = start + move
                fits = np.flatnonzero((at >= 0) & (at + size <= lines.lengths) & (size > 0))
                if less or move:
                    yield fits, lines.keys(fits, at[fits], size[fits], i, indexed[fits])


def within_edits(a: list[str], b: list[str], edits: int) -> np.ndarray:
    """Whether each a can be turned into its b by at most `edits` insertions, deletions and substitutions.

    Only cells at most `edits` off the diagonal matter. Bit k of a pair's words
    stands for row column - edits + k; one step handles a column of all pairs.
    """
    swap = np.array([len(x) < len(y) for x, y in zip(a, b)], bool)
    long = [y if s else x for x, y, s in zip(a, b, swap)]
    short = [x if s else y for x, y, s in zip(a, b, swap)]
    m, n = np.array([len(x) for x in long], np.int64), np.array([len(x) for x in short], np.int64)
    result = np.zeros(len(a), bool)
    live = np.flatnonzero(m - n <= edits)
    live = live[np.argsort(n[live], kind="stable")]
    width = 2 * edits + 1
    full = np.uint64((1 << width) - 1)
    one = np.uint64(1)
    first = 0
    while first < len(live):
        last = first + 1
        while last < len(live) and (last - first + 1) * (n[live[last]] + width) <= _GROUP_CHARS:
            last += 1
        group, first = live[first:last], last
        columns = int(n[group].max(initial=0))
        rows = np.zeros((columns + 2 * width, len(group)), np.uint32)
        other = np.zeros((columns + 1, len(group)), np.uint32)
        for k, g in enumerate(group):
            x, y = codes_of([long[g]])[0], codes_of([short[g]])[0]
            rows[edits : edits + len(x), k] = x + 1
            other[: len(y), k] = y + 1
        off = m[group] - n[group]
        diagonal = (off + edits).astype(np.uint64)
        cost, ends, who = off.copy(), n[group], np.arange(len(group))
        up = np.full(len(group), full & ~np.uint64((1 << (edits + 1)) - 1))
        down = np.zeros(len(group), np.uint64)
        for j in range(columns):
            over = ends <= j
            if over.any() or (j % 32 == 0 and (cost > edits).any()):
                result[group[who[over & (cost <= edits)]]] = True
                stay = ~over & (cost <= edits)
                rows, other = rows[:, stay], other[:, stay]
                diagonal, cost, ends, who, up, down = (v[stay] for v in (diagonal, cost, ends, who, up, down))
                if not len(who):
                    break
            match = np.zeros(len(who), np.uint64)
            for k in range(width):
                match |= (rows[j + k] == other[j]).astype(np.uint64) << np.uint64(k)
            up, down = (up >> one) | (one << np.uint64(width - 1)), down >> one
            same = ((((match & up) + up) ^ up) | match | down) & full
            right_up, right_down = (down | ~(same | up)) & full, same & up
            cost += 1 - ((same >> diagonal) & one).astype(np.int64)
            right_up = (right_up << one) | one
            up, down = ((right_down << one) | ~(same | right_up)) & full, right_up & same & full
        result[group[who[cost <= edits]]] = True
    return result


def character_kinds(column: pa.Array) -> np.ndarray:
    """How many characters of each of 64 kinds each text has."""
    kinds = np.zeros((len(column), 64), np.int32)
    for first in range(0, len(column), 256):
        codes, bounds = codes_of(column[first : first + 256].to_pylist())
        rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        cells = rows * 64 + (mix(codes.astype(np.uint64)) & np.uint64(63)).astype(np.int64)
        kinds[first : first + 256] = np.bincount(cells, minlength=(len(bounds) - 1) * 64).reshape(-1, 64)
    return kinds


def line_tests(edits: int):
    """Tests for link_lists() on lines."""

    def pairs(a: pa.Array, b: pa.Array) -> np.ndarray:
        return within_edits(a.to_pylist(), b.to_pylist(), edits)

    def block(column: pa.Array, lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        kinds = character_kinds(column)
        found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for left, right in lists:
            same = np.array_equal(left, right)
            for k, row in enumerate(left):  # an edit changes the number of each kind of character by two in all at most
                others = right[k + 1 :] if same else right
                near = others[np.abs(kinds[others] - kinds[row]).sum(axis=1) <= 2 * edits]
                found_a.append(np.full(len(near), row))
                found_b.append(near)
        a, b = np.concatenate(found_a), np.concatenate(found_b)
        close = [np.zeros(0, bool)]
        for first in range(0, len(a), 1 << 14):
            some = slice(first, first + (1 << 14))
            close.append(pairs(column.take(pa.array(a[some])), column.take(pa.array(b[some]))))
        close = np.concatenate(close)
        return a[close], b[close]

    return pairs, block


def _hash(line: str) -> tuple[int, int]:
    whole = xxhash.xxh3_128_intdigest(line.encode("utf-8", "surrogatepass"))
    return (whole >> 64) - (1 << 63), (whole & ((1 << 64) - 1)) - (1 << 63)


def _portions(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, since a worker keeps the memory that its largest batch took."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)
    pa.default_memory_pool().release_unused()


def _long_lines(texts: pa.Array, least: int) -> dict[str, tuple[int, int]]:
    """Distinct lines of at least so many characters, with their hashes."""
    return {line: _hash(line) for line in {x for text in texts for x in (text.as_py() or "").split("\n") if len(x) >= least}}


def _in_groups(lines: dict[str, tuple[int, int]]) -> Iterator[tuple[np.ndarray, Substrings]]:
    texts, ids, size = [], [], 0
    for text, (line, _) in lines.items():
        texts.append(text)
        ids.append(line)
        size += len(text)
        if size >= _GROUP_CHARS:
            yield np.array(ids, np.int64), Substrings(texts)
            texts, ids, size = [], [], 0
    if texts:
        yield np.array(ids, np.int64), Substrings(texts)


def near_equal_lines(texts: DataFrame, edits: int, least: int) -> DataFrame:
    """node and component of every line (by hash) with another one within so many edits; texts has one column."""
    context = texts.sparkSession.sparkContext

    def rows(keys, wanted=None):
        def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _portions(batches, 500):
                for ids, group in _in_groups(_long_lines(batch.column(0), least)):
                    for lines, found in keys(group, edits):
                        if wanted is not None:
                            hit = may_hold(wanted.value, found)
                            lines, found = lines[hit], found[hit]
                        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(ids[lines])], ["key", "id"])

        return texts.mapInArrow(listed, "key bigint, id bigint")

    indexed = cut_lineage(rows(index_keys), "line-index")
    shared = context.broadcast(bitmap_of(indexed, "key", 26))
    keyed = cut_lineage(rows(probe_keys, shared), "line-probes").union(indexed)
    several = keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high").select("key")
    lists = cut_lineage(keyed.join(several, "key").distinct().withColumn("standing", F.lit(0).cast("bigint")), "line-lists")
    wanted = context.broadcast(bitmap_of(lists, "id", 26))

    def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches, 500):
            lines = _long_lines(batch.column(0), least)
            ids = np.array([h for h, _ in lines.values()], np.int64)
            hit = pa.array(may_hold(wanted.value, ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(list(lines), pa.string())], ["id", "payload"]).filter(hit)

    payload = texts.mapInArrow(texts_of, "id bigint, payload string").join(lists.select("id").distinct(), "id", "left_semi")
    payload = cut_lineage(payload.groupBy("id").agg(F.first("payload").alias("payload")), "line-texts")
    return link_lists(lists, payload, *line_tests(edits))


def drop_repeated_lines(
    docs: DataFrame, edits: int = 2, near_chars: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """docs with repeated lines taken out of the text, and n_lines and n_dropped added.

    Lines that hold a word are repeated if an earlier line, by document id and
    place, is equal or is joined to them by a chain of lines that are within
    `edits` edits of each other; only lines of near_chars or more are compared
    that way. Blank lines stay. Null texts stay null and have no lines;
    rows with equal id and text count as one document and keep the same lines.
    Other columns stay as they are, except that n_lines and n_dropped are replaced.
    """
    read = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).cast("string").alias("text"))
    kind = read.schema["id"].dataType.simpleString()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches, 500):
            owner, place, line, check = [], [], [], []
            known = {}
            for i, text in enumerate(batch.column(2)):
                for k, x in enumerate((text.as_py() or "").split("\n")):
                    if x not in known:
                        known[x] = _hash(x) if x.strip(_BLANK) else None
                    if h := known[x]:
                        owner.append(i)
                        place.append(k)
                        line.append(h[0])
                        check.append(h[1])
            owner = pa.array(owner, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), batch.column(1).take(owner), *(pa.array(x, pa.int64()) for x in (place, line, check))],
                ["id", "version", "place", "line", "check"],
            )

    lines = cut_lineage(read.mapInArrow(listed, f"id {kind}, version bigint, place bigint, line bigint, check bigint"), "lines")
    near = near_equal_lines(read.select("text"), edits, near_chars).select(F.col("node").alias("line"), "component")
    several = lines.groupBy("line", "check").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "version", "place")).alias("first")
    ).join(near, "line", "left")
    named = several.withColumn("said", F.when(F.col("component").isNull(), F.struct("line", "check")).otherwise(F.struct(F.col("component").alias("line"), F.lit(0).cast("bigint").alias("check"))))
    firsts = named.where("component is not null").groupBy("said").agg(F.min("first").alias("earliest"))
    repeated = (
        named.join(firsts, "said", "left")
        .where("n > 1 or component is not null")
        .select("line", "check", F.coalesce("earliest", "first").alias("first"))
    )
    dropped = cut_lineage(
        lines.join(repeated, ["line", "check"])
        .where(F.struct("id", "version", "place") != F.col("first"))
        .groupBy("id", "version")
        .agg(F.collect_set("place").alias("places")),
        "dropped-lines",
    )

    def rest(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts.to_pylist(), places.to_pylist()):
            if text is not None and gone:
                gone = set(gone)
                text = "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)
            out.append(text)
        return pa.array(out, pa.string())

    whole = docs.drop("n_lines", "n_dropped").select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"))
    text = F.col(f"row.`{text_col}`")
    return whole.join(dropped, ["id", "version"], "left").select(
        F.col("row").withField(f"`{text_col}`", F.when(F.col("places").isNull(), text).otherwise(F.arrow_udf(rest, "string")(text, "places"))).alias("row"),
        F.coalesce(F.size(F.split(text, "\n", -1)), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).alias("n_dropped"),
    ).select("row.*", "n_lines", "n_dropped")
