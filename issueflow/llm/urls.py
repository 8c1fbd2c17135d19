"""URL filter: host and path rules first, then a comparison of two character models.

URLs that a rule decides are the examples for the rest. One smoothed Markov
model learns accepted URLs and one rejected URLs; for each character they use
the longest context seen, blended with all shorter ones (Witten-Bell). A URL's
score is the difference of both log-likelihoods by character, and the
threshold is the one that separates examples held back from training best.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 5
_END, _START, _SYMBOLS = 129, 130, 131


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host after the first ://, A-Z lower-cased, and path up to ? or #; both empty without ://."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.regexp_extract(url, pattern, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(url, pattern, 2)


def first_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule (host + path prefix -> verdict) that fits, and its verdict; else nulls."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def _symbols(urls: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All URLs after their scheme as symbols, each after ORDER starts and before an end; and their bounds."""
    parts, n = [], [0]
    pad = np.full(ORDER, _START, np.int64)
    for url in urls:
        text = (url or "").partition("://")
        codes = np.frombuffer((text[2] or text[0]).lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        codes = np.where((codes >= 48) & (codes < 58), 48, np.minimum(codes, 128))  # numbers tell pages apart, not sites
        parts += [pad, codes, [_END]]
        n.append(n[-1] + ORDER + len(codes) + 1)
    return np.concatenate(parts or [np.zeros(0, np.int64)]), np.array(n)


def _contexts(symbols: np.ndarray, order: int) -> np.ndarray:
    """The `order` symbols before each place, as one number."""
    key = np.zeros(len(symbols), np.int64)
    for k in range(1, order + 1):
        key[k:] += symbols[:-k] * _SYMBOLS ** (k - 1)
    return key


def _count(keys: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    values, counts = table
    at = np.minimum(np.searchsorted(values, keys), len(values) - 1)
    return np.where(values[at] == keys, counts[at], 0)


class MarkovModel:
    """Variable-order character model of URLs."""

    def __init__(self, urls: Iterable[str]):
        symbols, _ = _symbols(urls)
        real = symbols != _START
        self.tables = []
        for order in range(ORDER + 1):
            context = _contexts(symbols, order)[real]
            pairs = np.unique(context * _SYMBOLS + symbols[real], return_counts=True)
            follow = np.unique(pairs[0] // _SYMBOLS, return_counts=True)
            self.tables.append((pairs, np.unique(context, return_counts=True), follow))

    def log_likelihoods(self, urls: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood and length, end included, of each URL."""
        symbols, bounds = _symbols(urls)
        p = np.full(len(symbols), 1 / _SYMBOLS)
        for order, (pairs, totals, follow) in enumerate(self.tables):
            context = _contexts(symbols, order)
            kinds = _count(context, follow)
            seen = _count(context, totals) + kinds
            p = np.where(seen > 0, (_count(context * _SYMBOLS + symbols, pairs) + kinds * p) / np.maximum(seen, 1), p)
        logs = np.concatenate(([0.0], np.cumsum(np.where(symbols == _START, 0.0, np.log(p)))))
        return logs[bounds[1:]] - logs[bounds[:-1]], np.diff(bounds) - ORDER


@dataclass
class UrlJudge:
    """Both models and the threshold that an accepted URL's score reaches."""

    accepted: MarkovModel
    rejected: MarkovModel
    threshold: float = 0.0

    def scores(self, urls: list[str | None]) -> np.ndarray:
        good, length = self.accepted.log_likelihoods(urls)
        return (good - self.rejected.log_likelihoods(urls)[0]) / length


def fit(examples: list[tuple[str, bool]]) -> UrlJudge | None:
    """Train on four fifths of (url, accepted) and calibrate on the others; None unless both kinds occur."""
    both = [[u for u, ok in examples if ok == kind] for kind in (True, False)]
    if not all(both):
        return None
    held = [x[::5] for x in both]
    used = [[u for i, u in enumerate(x) if i % 5] or x for x in both]
    judge = UrlJudge(MarkovModel(used[0]), MarkovModel(used[1]))
    good, bad = (np.sort(judge.scores(x)) for x in held)
    tried = np.unique(np.concatenate((good, bad)))
    tried = np.concatenate((tried[:1] - 1e-9, (tried[1:] + tried[:-1]) / 2, tried[-1:] + 1e-9))
    right = 1 - np.searchsorted(good, tried) / len(good) + np.searchsorted(bad, tried) / len(bad)
    best = tried[right >= right.max() - 1e-12]
    judge.threshold = float(best[len(best) // 2])
    return judge


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    id_col: str = "page_id",
    url_col: str = "url",
    example_chars: int = 2_000_000,
) -> DataFrame:
    """id, host, path, rule, verdict and score of every row of pages.

    verdict is that of the longest fitting rule, else allow or block by the
    models; score is null where a rule decides. The models learn from URLs of up
    to 2,000 characters that a rule decides, sampled by row to example_chars of
    each verdict, which bounds what is gathered and shared. If the rules don't
    give examples of both verdicts, the other URLs are allowed. A null URL, or
    one without ://, has an empty host and path and is judged by the models.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), host.alias("host"), path.alias("path"))
    rule, verdict = first_rule(F.col("host"), F.col("path"), rules)
    ruled = rows.withColumn("rule", rule).withColumn("given", verdict)
    labelled = ruled.where("given is not null and length(url) <= 2000")
    chars = {r["given"]: r["n"] for r in labelled.groupBy("given").agg(F.sum(F.length("url")).alias("n")).collect()}
    share = F.lit(0.0)
    for kind, n in chars.items():
        share = F.when(F.col("given") == kind, min(1.0, example_chars / max(n, 1))).otherwise(share)
    picked = F.pmod(F.xxhash64("id", "url"), F.lit(1_000_003)) < share * 1_000_003
    examples = sorted((r["url"], r["given"] == "allow") for r in labelled.where(picked).select("url", "given").collect())
    shared = pages.sparkSession.sparkContext.broadcast(fit(examples))

    def scored(urls: pa.Array) -> pa.Array:
        judge = shared.value
        if judge is None:
            return pa.nulls(len(urls), pa.float64())
        return pa.array(judge.scores(urls.to_pylist()) - judge.threshold, pa.float64())

    score = F.when(F.col("given").isNull(), F.arrow_udf(scored, "double")(F.col("url")))
    by_model = F.when(F.col("score") < 0, "block").otherwise("allow")
    return ruled.withColumn("score", score).select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("given", by_model).alias("verdict"), "score"
    )
