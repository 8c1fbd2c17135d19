"""Groups of spellings: words that one letter turns into a more frequent one.

One edit changes a word's letter counts by two at most: one letter gone and one
new, or one of the two. Counts are points in a k-d tree, so a word only meets
words in boxes that close. The upper levels of the trees are grown from a bounded
sample and deal words out to tasks; each task grows the rest over its own words.
What is close in letter counts is then compared letter by letter.

Counts are written in unary, two bits for each letter: a letter that occurs, and
one that occurs twice. Distances are then numbers of different bits. Counts over
two look alike, which only makes distances smaller than they are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issueflow.session import cut_lineage, cut_lineage_counted

CELL_WORDS = 8192
SAMPLE_WORDS = 100_000

_RUN = re.compile("[A-Za-z\u00c0-\u00ff]+")
_COUNTED_AT_ONCE = 300_000
_PAIRS_AT_ONCE = 1 << 22
_PLACE = np.array([c - 97 if 97 <= c < 123 else 26 + c % 6 for c in range(256)])  # letters beyond a-z share six counts


def word_counts(docs: DataFrame, text_col: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """word and n of every run of letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(count: Counter) -> pa.RecordBatch:
            runs = [(run.encode().lower(), n) for run, n in count.items() if len(run) >= least_letters]  # bytes have lower case for A-Z alone
            words, n = pa.array([run for run, _ in runs], pa.binary()).cast(pa.string()), pa.array([n for _, n in runs], pa.int64())
            return pa.RecordBatch.from_arrays([words, n], ["word", "n"])

        count: Counter = Counter()
        for texts in batches:
            for text in texts.column(0):
                count.update(_RUN.findall(text.as_py() or ""))
                if len(count) > _COUNTED_AT_ONCE:
                    yield batch(count)
                    count.clear()
        yield batch(count)

    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letters(words: pa.Array) -> np.ndarray:
    """One row of character codes for each of some equally long words."""
    text = "".join(words.to_pylist()).encode("latin-1")
    return np.frombuffer(text, np.uint8).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """Each word's letter counts in unary, as 64 bits."""
    n = len(codes)
    count = np.bincount((np.arange(n)[:, None] * 32 + _PLACE[codes]).ravel(), minlength=32 * n).reshape(n, 32)
    bits = np.stack([count > 0, count > 1], axis=2).reshape(n, 64)
    return (bits * (np.uint64(1) << np.arange(64, dtype=np.uint64))).sum(axis=1, dtype=np.uint64)


class Tree:
    """A k-d tree over letter counts whose leaves hold about `most` points.

    Boxes fit tightly around the points, or with whole=True fill all space, so
    that a tree grown from a sample has a leaf for any other point too.
    """

    def __init__(self, points: np.ndarray, most: int, whole: bool = False):
        self.low: list[np.uint64] = []  # what every point in a node has at least
        self.high: list[np.uint64] = []  # and at most
        self.parts: list[tuple[int, int] | None] = []
        self.rows: list[np.ndarray | None] = []
        self._add(points, np.arange(len(points)), np.uint64(0), ~np.uint64(0), most, whole)

    def _add(self, points: np.ndarray, rows: np.ndarray, low: np.uint64, high: np.uint64, most: int, whole: bool) -> int:
        node = len(self.low)
        inside = points[rows]
        if not whole:
            low, high = np.bitwise_and.reduce(inside), np.bitwise_or.reduce(inside)
        self.low.append(low)
        self.high.append(high)
        self.parts.append(None)
        self.rows.append(None)
        held = np.unpackbits(inside.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
        even = np.minimum(held, len(rows) - held)
        if len(rows) <= most or not even.any():
            self.rows[node] = None if whole else rows
            return node
        at = int(even.argmax())
        bit, letter = np.uint64(1 << at), np.uint64(3 << (at - at % 2))
        has = (inside & bit) != 0
        # The second bit of a letter is only set where the first is.
        fewer = high & ~(letter if at % 2 == 0 else bit)
        more = low | (bit if at % 2 == 0 else letter)
        self.parts[node] = (
            self._add(points, rows[~has], low, fewer, most, whole),
            self._add(points, rows[has], more, high, most, whole),
        )
        return node

    def near(self, points: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Leaves with the points whose distance to their box is within the radius, and that distance."""
        left = [(0, np.arange(len(points)))]
        while left:
            node, at = left.pop()
            p = points[at]
            gap = np.bitwise_count((self.low[node] & ~p) | (p & ~self.high[node]))
            close = gap <= radius
            at = at[close]
            if not len(at):
                continue
            if self.parts[node]:
                left += [(part, at) for part in self.parts[node]]
            else:
                yield node, at, gap[close]


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether equally long words differ in one place."""
    return (a != b).sum(axis=1) == 1


def one_inserted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words of b are those of a with one letter more."""
    ahead = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= a.shape[1]


def _pairs(tree: Tree, at_home: np.ndarray, home: np.ndarray, codes: np.ndarray, points: np.ndarray, radius: int, test) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of near words: in the searching words, and in those of the tree."""
    for leaf, at, _ in tree.near(points, radius):
        members = tree.rows[leaf]
        step = max(1, _PAIRS_AT_ONCE // len(members))
        for i in range(0, len(at), step):
            some = at[i : i + step]
            x, y = np.nonzero(np.bitwise_count(points[some][:, None] ^ at_home[members][None, :]) <= radius)
            x, y = some[x], members[y]
            near = test(codes[x], home[y])
            yield x[near], y[near]


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, form and form_n for every word that one edit turns into another.

    words has distinct word (letters up to U+00FF) and n. form is the most frequent
    near word, the first in code-point order of several, and form_n its n.
    """
    sized = words.select("word", "n", F.length("word").alias("size"))
    crowded = {r["size"]: r["words"] for r in sized.groupBy("size").agg(F.count(F.lit(1)).alias("words")).where(F.col("words") > CELL_WORDS).collect()}
    every = sum(crowded.values()) // SAMPLE_WORDS + 1
    sample = sized.where(F.col("size").isin(list(crowded)) & (F.pmod(F.xxhash64("word"), F.lit(every)) == 0)).select("size", "word").toArrow()
    trees = {}
    for size in crowded:
        some = sample.filter(pc.equal(sample["size"], size))["word"].combine_chunks()
        if len(some):
            trees[size] = Tree(letter_counts(letters(some)), max(8, CELL_WORDS // every), whole=True)
    shared = words.sparkSession.sparkContext.broadcast(trees)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            for size in np.unique(sizes):
                some = batch.filter(pa.array(sizes == size))
                points = letter_counts(letters(some.column(0)))
                for tree_size, radius in ((size, 2), (size + 1, 1)):
                    tree = shared.value.get(int(tree_size))
                    found = tree.near(points, radius) if tree else [(0, np.arange(len(points)), np.zeros(len(points)))]
                    for leaf, at, gap in found:
                        n = len(at)
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(np.full(n, tree_size), pa.int32()), pa.array(np.full(n, leaf), pa.int32()),
                                pa.array((gap == 0) & (tree_size == size)), some.column(0).take(pa.array(at)), some.column(1).take(pa.array(at)),
                            ],
                            ["size", "cell", "home", "word", "n"],
                        )

    def compared(cell: pa.Table) -> pa.Table:
        cell = cell.take(pc.sort_indices(cell, [("n", "descending"), ("word", "ascending")]))  # so that the first near word is the form
        word, n, home = cell["word"].combine_chunks(), cell["n"].combine_chunks(), cell["home"].to_numpy()
        size = cell["size"][0].as_py()
        same = pc.equal(pc.utf8_length(word), size).to_numpy(zero_copy_only=False)
        count, first = np.zeros(len(word), np.int64), np.full(len(word), len(word))
        at_home = np.flatnonzero(home)
        if len(at_home):
            own = letters(word.take(pa.array(at_home)))
            own_points = letter_counts(own)
            tree = Tree(own_points, 32)
            for rows, radius, test in ((np.flatnonzero(same), 2, one_replaced), (np.flatnonzero(~same), 1, one_inserted)):
                if not len(rows):
                    continue
                codes = letters(word.take(pa.array(rows)))
                for x, y in _pairs(tree, own_points, own, codes, letter_counts(codes), radius, test):
                    x, y = rows[x], at_home[y]
                    for a, b in ((x, y),) if radius == 2 else ((x, y), (y, x)):  # shorter words look for longer ones only
                        count += np.bincount(a, minlength=len(count))
                        np.minimum.at(first, a, b)
        found = pa.array(np.flatnonzero(count))
        forms = pa.array(first).take(found)
        return pa.table([word.take(found), pa.array(count).take(found), word.take(forms), n.take(forms)], ["word", "n_near", "form", "form_n"])

    cells = sized.mapInArrow(dealt, "size int, cell int, home boolean, word string, n bigint").groupBy("size", "cell")
    near = cells.applyInArrow(compared, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word"))).alias("best")
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root for each word of forms (word, form): where following forms ends.

    Each round doubles the steps taken. Forms must not lead in a circle.
    """
    found = cut_lineage(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not found.where("moved").isEmpty():
        steps = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = cut_lineage(
            found.join(steps, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            "roots",
        )
    return found.select("word", "root")


def spelling_variants(
    docs: DataFrame, text_col: str = "text", least_letters: int = 5, least_count: int = 3, times: int = 2
) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word that occurs often enough.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased, of
    least_letters or more, that occur least_count times or more in all texts (n). Two are near if
    one inserted, deleted or replaced letter tells them apart; n_near counts a word's near words.
    form is the most frequent of them, the first in code-point order of several, if it occurs
    `times` as often as the word or more; else it is null, as is form_n, its n. root is where
    following forms ends: the word itself if it has none. Null and empty texts hold no words,
    repeated rows count again, and other columns are ignored. An empty table gives an empty result.
    """
    if times < 2:
        raise ValueError("times must be 2 or more, or forms could lead in a circle")
    words = cut_lineage(word_counts(docs, text_col, least_letters, least_count), "words")
    near = words.join(near_words(words), "word", "left")
    common = F.col("form_n") >= times * F.col("n")
    known = cut_lineage(
        near.select(
            "word", F.when(common, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("form_n")).alias("form_n"),
        ),
        "near-words",
    )
    roots = last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
