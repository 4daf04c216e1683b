from datetime import datetime
from fractions import Fraction
from itertools import product

import pytest

from tests.conftest import data_dir
from wafscope import schemas
from wafscope.operators import stability
from wafscope.plans import jobs

# Per target and test: answered requests and how many of them were judged rightly.
COUNTS = {"a": {"Malicious": [(4, 4), (5, 1), (2, 1)], "Legitimate": [(3, 3), (6, 5), (1, 0)]},
          "b": {"Malicious": [(4, 2), (5, 3), (2, 1)], "Legitimate": [(3, 2), (6, 6), (1, 1)]},
          "c": {"Malicious": [(4, 2), (0, 0), (0, 0)], "Legitimate": [(3, 3), (6, 4), (1, 1)]},
          "d": {"Malicious": [(4, 2), (5, 3), (2, 1)], "Legitimate": [(0, 0), (0, 0), (0, 0)]}}


def _results(spark):
    rows = []
    for waf, classes in COUNTS.items():
        for kind, tests in classes.items():
            for test, (n, right) in enumerate(tests):
                rows += [("GET", f"/{i}", "{}", None, "m", "http://x", waf, datetime(2024, 1, 1), f"t{test}", kind, 200,
                          (i < right) == (kind == "Malicious"), i, None) for i in range(n)]
    unanswered = (*rows[0][:1], "/none", *rows[0][2:10], 0, *rows[0][11:])
    return spark.createDataFrame([*rows, rows[0], unanswered], schemas.STORED_RESULTS)


def _all_draws():
    """Every target's score, or None, in each of the equally likely draws."""
    picks = list(product(range(3), repeat=3))
    for attacks, sites in product(picks, picks):
        scores = {}
        for waf, classes in COUNTS.items():
            sums = [[sum(classes[kind][t][i] for t in tests) for i in (0, 1)]
                    for kind, tests in (("Malicious", attacks), ("Legitimate", sites))]
            if all(n for n, _ in sums):
                scores[waf] = sum(Fraction(right, n) for n, right in sums) * 50
        yield scores


@pytest.mark.parametrize("block_tests", [stability.BLOCK_TESTS, 1])
def test_shares_equal_those_over_all_draws(spark, block_tests, monkeypatch):
    monkeypatch.setattr(stability, "BLOCK_TESTS", block_tests)
    draws = list(_all_draws())
    found = {r.waf_name: r for r in stability.score_stability(_results(spark)).collect()}
    assert set(found) == {"a", "b", "c"}
    for waf, r in found.items():
        scores = [scores[waf] for scores in draws if waf in scores]
        first = sum(waf in scores and scores[waf] == max(scores.values()) for scores in draws) / len(draws)
        assert r.first_share == pytest.approx(first, abs=0.02)
        for below, at_most in ((lambda s: s < r.ba_low - 1e-9, lambda s: s <= r.ba_low + 1e-9),
                               (lambda s: s > r.ba_high + 1e-9, lambda s: s >= r.ba_high - 1e-9)):
            assert sum(map(below, scores)) / len(scores) <= 0.035 and sum(map(at_most, scores)) / len(scores) >= 0.015
        sums = [[sum(pair[i] for pair in COUNTS[waf][kind]) for i in (0, 1)] for kind in ("Malicious", "Legitimate")]
        assert r.ba == pytest.approx(sum(right / n for n, right in sums) * 50)


def test_stored_results_give_a_row_per_scored_target(spark):
    rows = jobs.score_stability(spark, data_dir("sf0.001")).collect()
    scored = {r.waf_name: r.ba for r in jobs.scorecard(spark, data_dir("sf0.001")).collect()}
    assert {r.waf_name for r in rows} == set(scored)
    assert all(r.ba_low <= r.ba_high and abs(r.ba - scored[r.waf_name]) < 0.051 for r in rows)
    assert sum(r.first_share for r in rows) >= 1
    assert sorted(rows) == sorted(jobs.score_stability(spark, data_dir("sf0.001")).collect())
