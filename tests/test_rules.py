"""Hand-computed cases, properties and plan checks."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wafscope.operators import metrics, samples
from wafscope.operators.common import distinct_projection
from wafscope.plans import jobs, runs

RESULTS = ("waf_name string, dataset_type string, category string, response_status_code int, "
           "is_blocked boolean, method string, url string, headers string, data string, machine_name string, "
           "destination_url string, recorded_at timestamp_ntz, test_name string, test_id bigint")


def _results(spark, spec):
    rows = []
    i = 0
    for waf, cls, cat, status, blocked, n in spec:
        for _ in range(n):
            i += 1
            rows.append((waf, cls, cat, status, blocked, "GET", f"/r{i}", "{}", "", "m", "http://t", None,
                         cat or "site", i))
    return spark.createDataFrame(rows, RESULTS)


def test_rates_counts_and_coverage_by_hand(spark):
    df = _results(spark, [("a", "Malicious", "sqli", 403, True, 2), ("a", "Malicious", "xss", 200, False, 1),
                          ("a", "Malicious", "xss", 0, False, 1), ("a", "Legitimate", "Shops", 200, False, 3),
                          ("a", "Legitimate", "Shops", 403, True, 1), ("a", "Legitimate", None, 0, False, 1),
                          ("b", "Legitimate", "Shops", 200, False, 1)])
    sc = [tuple(r) for r in metrics.scorecard(df).collect()]
    assert sc == [("a", 25.0, 33.3, 66.7, 75.0, 70.8, 1)]
    assert {tuple(r) for r in metrics.legitimate_counts(df).collect()} == {("a", 5), ("b", 1)}
    assert {tuple(r) for r in metrics.malicious_counts(df).collect()} == {("a", 4)}
    att = {(r.category, r.rate) for r in metrics.attack_coverage(df).collect()}
    assert att == {("sqli", 100.0), ("xss", 0.0)}
    leg = {(r.waf_name, r.category): (r.rate, r.position) for r in metrics.legitimate_coverage(df).collect()}
    assert leg == {("a", "Shops"): (75.0, 1), ("a", None): (100.0, 2), ("b", "Shops"): (100.0, 1)}


@pytest.mark.parametrize("blocked,total,tpr,fnr", [(1, 16, 6.3, 93.8), (771, 2000, 38.6, 61.5)])
def test_rounding_halves_away_from_zero(spark, blocked, total, tpr, fnr):
    df = _results(spark, [("a", "Malicious", "x", 403, True, blocked),
                          ("a", "Malicious", "x", 200, False, total - blocked),
                          ("a", "Legitimate", "s", 200, False, 1)])
    r = metrics.scorecard(df).first()
    assert (r.tpr, r.fnr) == (tpr, fnr)


def test_empty_scorecard_fails(spark):
    df = _results(spark, [("a", "Legitimate", "s", 200, False, 3)])
    with pytest.raises(Exception):
        metrics.scorecard(df)


def test_repeated_rows_count_once(spark):
    df = _results(spark, [("a", "Malicious", "x", 403, True, 1), ("a", "Legitimate", "s", 200, False, 1)])
    twice = df.unionByName(df)
    assert [tuple(r) for r in metrics.scorecard(twice).collect()] == [tuple(r) for r in metrics.scorecard(df).collect()]
    assert metrics.outcome_labels(twice).count() == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_confusion_matrix_adds_up(spark, folder):
    root = data_dir(folder)
    cm = jobs.confusion_matrix(spark, root).groupBy("waf_name").agg(F.sum("rows").alias("n"))
    legit = jobs.legitimate_counts(spark, root)
    mal = jobs.malicious_counts(spark, root)
    total = (legit.join(mal, "waf_name", "full_outer")
             .select("waf_name", (F.coalesce("legitimate_count", F.lit(0))
                                  + F.coalesce("malicious_count", F.lit(0))).alias("n")))
    assert sorted(tuple(r) for r in cm.collect()) == sorted(tuple(r) for r in total.collect())


def test_fingerprint_and_exact_deduplication_agree(spark):
    stored = spark.read.parquet(f"{data_dir('odd')}/stored_results.parquet")
    cols = ["waf_name", "dataset_type", "category", "is_blocked"]
    from collections import Counter
    fast = Counter(tuple(r) for r in distinct_projection(stored, cols).collect())
    exact = Counter(tuple(r) for r in distinct_projection(stored, cols, exact=True).collect())
    assert fast == exact


def test_repartitioning_changes_nothing(spark):
    stored = spark.read.parquet(f"{data_dir('sf0.01')}/stored_results.parquet")
    shuffled = stored.repartition(13, F.rand(7)).orderBy(F.rand(5))
    from collections import Counter
    for op in (metrics.scorecard, samples.all_samples, metrics.attack_coverage):
        assert Counter(tuple(r) for r in op(stored).collect()) == Counter(tuple(r) for r in op(shuffled).collect())


def _plan(df) -> str:
    """The physical plan text as ``explain()`` prints it."""
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_headline_plans_stay_in_the_jvm(spark):
    root = data_dir("sf0.001")
    for job in (jobs.attack_coverage, jobs.true_positive_samples, jobs.request_verdicts, jobs.comparison_table,
                jobs.test_labels, jobs.fast_sample):
        plan = _plan(job(spark, root))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_run_plan_broadcasts_lookups_and_has_no_cartesian_product(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        inputs = jobs.run_inputs(spark, data_dir("sf0.001"))
        plan = _plan(runs.result_rows(inputs, runs.RunOptions()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 2
    assert not any(node in plan for node in PYTHON_NODES)


def test_small_helpers(spark, scratch):
    from wafscope.schemas import RESULT_COLUMNS
    from wafscope.sources import config_docs, corpus
    doc = spark.createDataFrame([('{"b": "http://b", "a": "http://a", "b": "http://b2"}',)], "content string")
    assert [tuple(r) for r in config_docs.target_config(doc).orderBy("target_pos").collect()] == \
        [(0, "b", "http://b2"), (1, "a", "http://a")]
    df = _results(spark, [("a", "Malicious", "x", 403, True, 2), ("a", "Malicious", "x", 0, False, 1)])
    assert metrics.answered_only(df).count() == 2
    sc = metrics.report_columns(metrics.scorecard(_results(spark, [("a", "Malicious", "x", 403, True, 1),
                                                                     ("a", "Legitimate", "s", 200, False, 1)])))
    assert sc.columns == ["WAF Name", "False Positive Rate", "False Negative Rate", "True Positive Rate",
                          "True Negative Rate", "Balanced Accuracy", "position"]
    both = corpus.corpus_union(df, df)
    assert both.count() == 6
    inputs = jobs.run_inputs(spark, data_dir("sf0.001"))
    rows = runs.result_rows(inputs, runs.RunOptions())
    first = rows.where(F.col("source_pos") == 0)
    rest = rows.where(F.col("source_pos") != 0)
    runs.append_results(first, scratch)
    runs.append_results(rest, scratch)
    assert runs.read_results(spark, scratch).count() == rows.count()
    assert runs.read_results(spark, scratch).columns == RESULT_COLUMNS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    from collections import Counter
    from wafscope.operators.common import join_per_group
    # One hot group with most rows, a few small ones, one without a match, a NULL key.
    rows = spark.createDataFrame([("hot", i) for i in range(500)] + [("a", 1), ("b", 2), ("b", 2), ("zz", 3), (None, 4)],
                                 "g string, v long")
    groups = spark.createDataFrame([("hot", 10), ("a", 20), ("b", 30), ("c", 40)], "g string, n long")
    want = Counter(tuple(r) for r in rows.join(groups, ["g"], how).collect())
    got = Counter(tuple(r) for r in join_per_group(rows, groups, ["g"], how, salts=7).collect())
    assert got == want


def test_rounding_and_truncation_of_every_small_rate(spark):
    import math
    from decimal import ROUND_HALF_UP, Decimal
    from wafscope.functions.scores import round_score, truncate_score
    rates = [k / n * 100 for n in range(1, 301) for k in range(0, n + 1)]
    df = spark.createDataFrame([(r,) for r in rates], "v double")
    got = df.select(round_score(F.col("v")).alias("r"), truncate_score(F.col("v")).alias("t")).collect()
    for v, row in zip(rates, got):
        # Ten times the double, rounded to an integer with halves away from zero, divided by ten.
        want = float(Decimal(v * 10).quantize(Decimal(1), rounding=ROUND_HALF_UP)) / 10
        assert row.r == want, v
        assert row.t == math.floor(v * 10) / 10, v
