"""Whether the ranking of firewalls would hold with other sites and attack lists."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from wafscope.functions.scores import rate
from wafscope.operators.common import CLASSES, LEGITIMATE, MALICIOUS, distinct_projection, materialize
from wafscope.operators.metrics import answered_only

#: At 10,000 draws a share is off by 0.005 in one case of three at most.
DRAWS = 10_000
#: Tests whose draws are made in one task, and the most tasks of a class.
BLOCK_TESTS, MOST_BLOCKS = 1000, 64
#: Numbers in memory at a time while drawing, and draws ranked together.
HELD, RANKED = 4_000_000, 500


def counts_per_test(results: DataFrame) -> DataFrame:
    """Answered (``n``) and rightly judged requests of every target, class and test; identical rows count once."""
    right = (F.col("is_blocked") == (F.col("dataset_type") == MALICIOUS)).alias("right")
    keys = ["waf_name", "dataset_type", "test_name"]
    rows = distinct_projection(answered_only(results.where(F.col("dataset_type").isin(*CLASSES))), [*keys, right])
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count_if("right").alias("right"))


def _drawn(counts: DataFrame, draws: int, seed: int) -> DataFrame:
    """``(draw, waf_name, dataset_type, n, right)``: parts of each target's sums over the tests picked in every draw.

    A draw first says how many tests come from each block, the same in every
    task, and each block then picks its own.
    """
    tests = counts.select("dataset_type", "test_name").distinct()
    blocks = min(ceil(tests.count() / BLOCK_TESTS), MOST_BLOCKS) or 1
    block = F.pmod(F.xxhash64("test_name"), F.lit(blocks)).cast("int").alias("block")
    sizes: dict[str, dict[int, int]] = {name: {} for name in CLASSES}
    for name, at, n in tests.groupBy("dataset_type", block).count().orderBy("dataset_type", "block").collect():
        sizes[name][at] = n

    def draw(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        name, at = key
        own, kind = sizes[name], CLASSES.index(name)
        total = sum(own.values())
        times = np.random.default_rng([seed, kind]).multinomial(
            total, np.array(list(own.values())) / total, size=draws)[:, list(own).index(at)]
        table = rows.pivot(index="test_name", columns="waf_name", values=["n", "right"]).fillna(0).sort_index()
        names, rng, sums = table["n"].columns, np.random.default_rng([seed, kind, at]), []
        step = max(1, HELD // len(table))
        for start in range(0, draws, step):
            picks = rng.multinomial(times[start:start + step], np.full(len(table), 1 / len(table)))
            sums.append(picks.astype(float) @ table.to_numpy(float))
        found = np.concatenate(sums).astype(np.int64)
        return pd.DataFrame({"draw": np.repeat(np.arange(draws), len(names)), "waf_name": np.tile(names, draws),
                             "dataset_type": name, "n": found[:, :len(names)].ravel(),
                             "right": found[:, len(names):].ravel()})

    return counts.groupBy("dataset_type", block).applyInPandas(
        draw, "draw int, waf_name string, dataset_type string, n long, right long")


def _ranked(rows: pd.DataFrame) -> pd.DataFrame:
    """Each target's score in every draw and whether no other is higher, compared as exact fractions."""
    scores = [Fraction(a, b) + Fraction(c, d) for a, b, c, d in
              zip(*(rows[c].tolist() for c in ("blocked", "malicious", "allowed", "legitimate")))]
    best: dict[int, Fraction] = {}
    draws = rows["draw"].tolist()
    for draw, score in zip(draws, scores):
        best[draw] = max(score, best.get(draw, score))
    return pd.DataFrame({"waf_name": rows["waf_name"], "score": [float(50 * score) for score in scores],
                         "first": [score == best[draw] for draw, score in zip(draws, scores)]})


def _by_class(counts: DataFrame, *keys: str) -> DataFrame:
    """Sums of both classes side by side, for targets that have rows of both."""
    def total(column: str, name: str) -> Column:
        return F.sum(F.when(F.col("dataset_type") == name, F.col(column)).otherwise(0))

    return counts.groupBy(*keys).agg(
        total("right", MALICIOUS).alias("blocked"), total("n", MALICIOUS).alias("malicious"),
        total("right", LEGITIMATE).alias("allowed"), total("n", LEGITIMATE).alias("legitimate"),
    ).where("malicious > 0 AND legitimate > 0")


def score_stability(results: DataFrame, draws: int = DRAWS, seed: int = 0) -> DataFrame:
    """Per target, its balanced accuracy, the range of 95 % of its scores, and its chance of coming first.

    Each draw picks as many tests of each class as there are, with replacement and
    the same for all targets, and scores every target on the picked tests.  Several
    targets can come first in one draw.  Equal seeds give equal rows.
    """
    counts = materialize(counts_per_test(results))
    drawn = _by_class(_drawn(counts, draws, seed), "draw", "waf_name")
    ranked = drawn.groupBy(F.floor(F.col("draw") / RANKED)).applyInPandas(
        _ranked, "waf_name string, score double, first boolean")
    spread = ranked.groupBy("waf_name").agg(
        F.percentile("score", F.lit(0.025)).alias("ba_low"), F.percentile("score", F.lit(0.975)).alias("ba_high"),
        (F.count_if("first") / F.lit(draws)).alias("first_share"))
    ba = (rate(F.col("blocked"), F.col("malicious")) + rate(F.col("allowed"), F.col("legitimate"))) / 2
    return (_by_class(counts, "waf_name").select("waf_name", ba.alias("ba")).join(spread, "waf_name", "left")
            .select("waf_name", "ba", "ba_low", "ba_high", F.coalesce("first_share", F.lit(0.0)).alias("first_share")))
