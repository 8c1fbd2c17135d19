"""Mix sources to target token shares by entropy balancing.

Every document gets a rate: how often the mix repeats it on average. Among
all rates that meet the token targets, entropy balancing takes those closest
to 1 in relative entropy. The convex dual has one multiplier for each
constraint, and a document's rate is exp(multiplier * tokens), here bounded
by a highest rate. Newton iterations on the dual run as aggregates over a
histogram of (source, size), which is all that the rates depend on.

A single constraint for a source would favour short documents whenever the
source has to shrink. So each source's target is shared out among bands of
sizes that differ by less than a factor of two, in proportion to what they
hold, and every band is a constraint: lengths stay as they were.

Rates become whole copies by systematic rounding along (source, size): at any
point the copies given differ by less than one from the rates summed so far,
so a source misses its target by less than its longest document. Up to four
documents of each source are then rounded the other way to close what is left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issueflow.llm.sharding import stratum_key
from issueflow.operators.numbering import dense_positions
from issueflow.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """stratum, source_size and target from one row (stratum, source_size) per source.

    Sources in key order take the weights in turn. Targets share the sum of all
    sizes by weight; one that passes most * source_size stops there, and what it
    leaves is shared again by weight among the others until none is above.
    """
    listed = F.array(*[F.lit(float(w)) for w in weights])
    placed = dense_positions(sizes, [], [F.col("stratum")], "place")
    table = cut_lineage(
        placed.select(
            "stratum",
            "source_size",
            F.element_at(listed, ((F.col("place") - 1) % len(weights) + 1).cast("int")).alias("weight"),
        ),
        "source-weights",
    )
    limit, level, stopped = F.col("source_size") * float(most), 0.0, -1
    while True:
        full = F.col("weight") * level >= limit if stopped >= 0 else F.lit(False)
        all_sizes, taken, weight, count = table.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)),
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(full, F.lit(1))),
        ).first()
        if count == stopped or not weight:
            break
        stopped, level = count, (all_sizes - taken) / weight
    return table.select(
        "stratum", "source_size", F.least(F.col("weight") * level, limit).alias("target")
    )


def tilted_rates(cells: DataFrame, most: float, tolerance: float = 1e-9, rounds: int = 60) -> DataFrame:
    """stratum, size, n and rate for a histogram (stratum, size, n, goal) of documents.

    goal is the wanted ratio of the stratum's taken tokens to its tokens, from 0
    to `most`. Each band of sizes is solved on its own; Newton steps that leave
    the interval known to hold the solution are replaced by halving it.
    """
    ratio = F.greatest(F.col("goal"), F.lit(1e-12))
    mean = F.col("tokens") / F.col("documents")
    small, large = F.log(ratio) * mean / F.col("least"), F.log(ratio) * mean / F.col("largest")
    banded = cut_lineage(cells.withColumn("band", F.floor(F.log2("size"))), "size-histogram")
    state = banded.groupBy("stratum", "band").agg(
        F.sum(F.col("n") * F.col("size")).alias("tokens"),
        F.sum("n").alias("documents"),
        F.min("size").alias("least"),
        F.max("size").alias("largest"),
        F.first("goal").alias("goal"),
    ).select(
        "stratum", "band", "tokens", mean.alias("mean"), "goal",
        F.least(small, large).alias("low"),
        F.when(ratio >= most, F.log(F.lit(float(most))) * mean / F.col("least")).otherwise(F.greatest(small, large)).alias("high"),
        F.when(ratio >= most, F.log(F.lit(float(most))) * mean / F.col("least")).otherwise(F.log(ratio)).alias("tilt"),
    )
    free = F.exp(F.col("tilt") * F.col("size") / F.col("mean"))
    rate = F.least(free, F.lit(float(most)))
    state = cut_lineage(state, "tilt")
    for _ in range(rounds):
        tokens = F.col("n") * F.col("size")
        sums = banded.select("stratum", "band", "size", "n").join(state, ["stratum", "band"]).groupBy("stratum", "band").agg(
            F.sum(tokens * rate).alias("reached"),
            F.sum(F.when(free < most, tokens * free * F.col("size") / F.col("mean")).otherwise(0.0)).alias("slope"),
        )
        off = F.col("reached") - F.col("goal") * F.col("tokens")
        checked = state.join(sums, ["stratum", "band"]).withColumn("off", off)
        low = F.when(F.col("off") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("off") > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.col("off") / F.nullif(F.col("slope"), F.lit(0.0))
        done = F.abs("off") <= tolerance * F.col("tokens")
        state = cut_lineage(
            checked.select("*", low.alias("l"), high.alias("h"), newton.alias("step"), done.alias("done")).select(
                "stratum", "band", "tokens", "mean", "goal", F.col("l").alias("low"), F.col("h").alias("high"),
                F.when(F.col("done"), F.col("tilt"))
                .when(F.col("step").between(F.col("l"), F.col("h")), F.col("step"))
                .otherwise((F.col("l") + F.col("h")) / 2)
                .alias("tilt"),
                "done",
            ),
            "tilt",
        )
        open_cells = state.agg(F.count(F.when(~F.col("done"), F.lit(1)))).first()[0]
        state = state.drop("done")
        if not open_cells:
            break
    return banded.join(state.select("stratum", "band", "mean", "tilt"), ["stratum", "band"]).select(
        "stratum", "size", "n", rate.alias("rate")
    )


def close_gaps(rounded: DataFrame) -> DataFrame:
    """Round one document of each source the other way where that brings it nearer its target."""
    gaps = rounded.groupBy("stratum").agg(
        (F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap")
    )
    movable = rounded.groupBy("stratum", "size").agg(
        F.min(F.when(F.col("copies") < F.ceil("rate"), F.col("rank"))).alias("more"),
        F.min(F.when(F.col("copies") > F.floor("rate"), F.col("rank"))).alias("fewer"),
    )
    gap, size = F.col("gap"), F.col("size")
    left, rank = F.abs(size - F.abs(gap)), F.when(gap > 0, F.col("more")).otherwise(F.col("fewer"))
    moves = cut_lineage(
        movable.join(gaps, "stratum")
        .where(rank.isNotNull() & (left < F.abs(gap)))
        .groupBy("stratum")
        .agg(F.min(F.struct(left.alias("left"), "size", rank.alias("rank"), F.signum(gap).cast("int").alias("by"))).alias("m"))
        .select("stratum", "m.size", "m.rank", "m.by"),
        "moves",
    )
    return rounded.join(moves, ["stratum", "size", "rank"], "left").withColumn(
        "copies", F.col("copies") + F.coalesce("by", F.lit(0))
    ).drop("by")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most: float = 3,
    seed: int = 23,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """id, size, source_size, target, rate, copies and taken of every row of docs.

    size counts words; taken = copies * size. Copies are the rate rounded down or
    up, `most` at the highest, and depend on the rows and the seed alone. Rows
    without words have size 0, rate 1 and one copy, which takes nothing. A null
    source is a source of its own, last in order. Rows with equal ids count one by
    one. An empty table gives an empty result. Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        stratum_key(F.col(source_col)).alias("stratum"),
        word_count(F.col(text_col)).alias("size"),
    ).withColumn("shuffled", F.xxhash64(F.lit(seed), F.col("id")))
    ranked = dense_positions(rows, ["stratum", "size"], [F.col("shuffled"), F.col("id")], "rank")
    histogram = cut_lineage(ranked.groupBy("stratum", "size").agg(F.count(F.lit(1)).alias("n")), "sizes")
    sizes = histogram.groupBy("stratum").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = cut_lineage(source_targets(sizes, weights, most), "targets")
    cells = (
        histogram.where("size > 0")
        .join(targets, "stratum")
        .select("stratum", "size", "n", (F.col("target") / F.col("source_size")).alias("goal"))
    )
    before = Window.partitionBy("stratum").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    rates = tilted_rates(cells, most).withColumn(
        "before", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(before), F.lit(0.0))
    )
    table = cut_lineage(
        histogram.select("stratum", "size").join(targets, "stratum").join(rates.drop("n"), ["stratum", "size"], "left"),
        "rates",
    )
    upto = lambda k: F.floor(F.col("before") + k * F.col("rate") + 0.5)
    copies = F.greatest(
        F.floor("rate"), F.least(F.ceil("rate"), upto(F.col("rank")) - upto(F.col("rank") - 1))
    )
    rounded = cut_lineage(
        ranked.join(table, ["stratum", "size"]).select(
            "id", "stratum", "size", "rank", "source_size", "target",
            F.coalesce("rate", F.lit(1.0)).alias("rate"),
            F.coalesce(copies, F.lit(1)).cast("int").alias("copies"),
        ),
        "copies",
    )
    for _ in range(4):
        rounded = close_gaps(rounded)
    return rounded.select(
        F.col("id").alias(id_col), "size", "source_size", "target", "rate", "copies",
        (F.col("copies") * F.col("size")).cast("bigint").alias("taken"),
    )
