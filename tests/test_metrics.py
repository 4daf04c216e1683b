import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from wafscope.operators import metrics
from wafscope.plans import jobs

CASES = [
    (jobs.scorecard, metrics.SCORECARD_SQL),
    (jobs.true_positive_rate, metrics.TRUE_POSITIVE_RATE_SQL),
    (jobs.true_negative_rate, metrics.TRUE_NEGATIVE_RATE_SQL),
    (jobs.legitimate_counts, metrics.LEGITIMATE_COUNTS_SQL),
    (jobs.malicious_counts, metrics.MALICIOUS_COUNTS_SQL),
    (jobs.attack_coverage, metrics.ATTACK_COVERAGE_SQL),
    (jobs.legitimate_coverage, metrics.LEGITIMATE_COVERAGE_SQL),
    (jobs.confusion_matrix, metrics.CONFUSION_MATRIX_SQL),
    (jobs.outcome_labels, metrics.OUTCOME_LABELS_SQL),
    (jobs.status_breakdown, metrics.STATUS_BREAKDOWN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same_rows(job(spark, root), root, sql)


def test_targets_that_block_nothing_or_everything_keep_their_scores(spark):
    # Made-up counts: a normal firewall, one in monitor mode, one that blocks everything.
    rows = [(name, cls, None, True, blocked, 10)
            for name, pairs in {"normal": [("Malicious", True), ("Legitimate", False)],
                                "monitor": [("Malicious", False), ("Legitimate", False)],
                                "wall": [("Malicious", True), ("Legitimate", True)]}.items()
            for cls, blocked in pairs]
    counts = spark.createDataFrame(
        rows, "waf_name string, dataset_type string, category string, answered boolean, is_blocked boolean, rows long")
    found = {r.waf_name: (r.tpr, r.tnr, r.ba) for r in metrics.scorecard_from_counts(counts).collect()}
    assert found == {"normal": (100.0, 100.0, 100.0), "monitor": (0.0, 100.0, 50.0), "wall": (100.0, 0.0, 50.0)}


def test_coverage_chart_rows_label_whole_numbers_without_decimals(spark):
    from wafscope.operators.comparison import coverage_chart_rows

    rates = [("a", "x", 1, 11 / 125 * 100), ("a", "y", 2, 37 / 40 * 100), ("a", None, 3, 100.0)]
    attack = spark.createDataFrame(rates, "waf_name string, category string, position int, rate double")
    found = coverage_chart_rows(attack, attack.limit(0)).orderBy("position").collect()
    assert [(r.kind, r.truncated, r.label, r.band) for r in found] == [
        ("attack", 8.7, "8.7", 1), ("attack", 92.5, "92.5", 16), ("attack", 100.0, "100", 18)]
