import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from wafscope.operators import comparison, targets
from wafscope.plans import jobs
from wafscope.sources import config_docs

CASES = [
    (jobs.score_grades, comparison.SCORE_GRADES_SQL),
    (jobs.metric_leaderboard, comparison.METRIC_LEADERBOARD_SQL),
    (jobs.top_targets, comparison.TOP_TARGETS_SQL),
    (jobs.coverage_bands, comparison.COVERAGE_BANDS_SQL),
    (jobs.validate_targets, targets.VALIDATE_TARGETS_SQL),
    (jobs.target_lookup, targets.TARGET_LOOKUP_SQL),
    (jobs.health_summary, targets.HEALTH_SUMMARY_SQL),
    (jobs.scored_targets, targets.SCORED_TARGETS_SQL),
    (jobs.manifest_parse, config_docs.MANIFEST_SQL),
    (jobs.category_map_parse, config_docs.CATEGORY_MAP_SQL),
    (jobs.published_scores_parse, config_docs.PUBLISHED_SCORES_SQL),
    (jobs.product_profiles, comparison.PRODUCT_PROFILES_SQL),
    (jobs.comparison_table, comparison.COMPARISON_TABLE_SQL),
    (jobs.comparison_order, comparison.COMPARISON_ORDER_SQL),
    (jobs.quality_zones, comparison.QUALITY_ZONES_SQL),
    (jobs.score_labels, comparison.SCORE_LABELS_SQL),
    (jobs.comparison_roles, comparison.COMPARISON_ROLES_SQL),
    (jobs.display_names, comparison.DISPLAY_NAMES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same_rows(job(spark, root), root, sql)


def _doc(spark, text):
    return spark.createDataFrame([(text,)], "content string")


def test_category_map_later_key_wins_and_null(spark):
    doc = _doc(spark, '{"a": "Shop", "b": null, "c": "Shop ", "a": "e-commerce"}')
    got = sorted(tuple(r) for r in config_docs.category_map(doc).collect())
    assert got == [("a", "e-commerce"), ("b", None), ("c", "Shop ")]


@pytest.mark.parametrize("text", ['["a"]', '{"a": 1}', '{"a": {"b": "c"}}', '{"a": "b"'])
def test_category_map_rejects_bad_documents(spark, text):
    with pytest.raises(Exception):
        config_docs.category_map(_doc(spark, text)).collect()


def _scores(tpr, tnr, ba):
    return (f'{{"Security Quality (TPR)": {tpr}, "Detection Quality (TNR)": {tnr}, '
            f'"Balanced Accuracy": {ba}}}')


def test_published_scores_first_position_later_values(spark):
    text = '{"X - p": %s, "Y": %s, "X - p": %s}' % (_scores(1, 2, 3), _scores(4, 5, 6), _scores(7, 8.5, 9))
    got = sorted(tuple(r) for r in config_docs.published_scores(_doc(spark, text)).collect())
    assert got == [("X - p", 7.0, 8.5, 9.0, 0, True), ("Y", 4.0, 5.0, 6.0, 1, True)]


def test_published_scores_incomplete_entry_empties_the_table(spark):
    text = '{"X": %s, "Y": {"Security Quality (TPR)": 1}}' % _scores(1, 2, 3)
    assert config_docs.published_scores(_doc(spark, text)).count() == 0


def test_manifest_crlf_and_blank_lines(spark):
    doc = _doc(spark, "testName,category,numberOfRequests\r\nshop,E-Commerce,12\r\n\r\nnews,Media,7\r\n")
    got = [tuple(r) for r in config_docs.manifest(doc).orderBy("line_no").collect()]
    assert got == [(1, "shop", "E-Commerce", 12), (3, "news", "Media", 7)]


def _scorecard(spark, rows):
    return spark.createDataFrame(rows, "waf_name string, fpr double, fnr double, tpr double, tnr double, "
                                       "ba double, position int")


def test_leaderboard_worst_first_later_row_on_ties(spark):
    sc = _scorecard(spark, [("a", 1.0, 1.0, 99.0, 99.0, 90.0, 1), ("b", 1.0, 1.0, 99.0, 99.0, 80.0, 2),
                            ("c", 1.0, 1.0, 99.0, 99.0, 80.0, 3)])
    lb = comparison.metric_leaderboard(sc).where(F.col("metric") == "ba").orderBy("position")
    assert [r.waf_name for r in lb.collect()] == ["c", "b", "a"]


def test_comparison_keeps_same_name_twice_and_roles(spark):
    sc = _scorecard(spark, [("a", 5.0, 10.0, 90.0, 95.0, 92.5, 1), ("b", 20.0, 30.0, 70.0, 80.0, 75.0, 2)])
    pub = spark.createDataFrame([("a", 50.0, 60.0, 55.0, 0, True), ("z" * 60, 99.95, 99.0, 99.475, 1, True)],
                                "waf_name string, tpr double, tnr double, ba double, file_pos int, "
                                "is_pre_tested boolean")
    table = comparison.comparison_table(sc, pub)
    rows = {(r.waf_name, r.is_pre_tested): r.row_index for r in table.collect()}
    assert rows == {("a", False): 0, ("b", False): 1, ("a", True): 2, ("z" * 60, True): 3}
    roles = {(r.report_for, r.waf_name, r.is_pre_tested): r.role
             for r in comparison.comparison_roles(sc, table).collect()}
    assert roles[("a", "a", False)] == "current" and roles[("a", "a", True)] == "baseline"
    assert roles[("a", "b", False)] == "measured" and len(roles) == 8
    names = {(r.report_for, r.waf_name, r.is_pre_tested): r.display_name
             for r in comparison.display_names(sc, table).collect()}
    assert names[("a", "a", False)] == "<b>a - Your result</b>"
    assert names[("a", "z" * 60, True)] == "z" * 53 + "..."
    order = {(r.waf_name, r.is_pre_tested): r.position for r in comparison.comparison_order(table).collect()}
    assert order == {("a", True): 1, ("b", False): 2, ("a", False): 3, ("z" * 60, True): 4}
    only = comparison.comparison_table(sc, pub, include_published=False)
    assert only.count() == 2


def test_labels_truncate_never_round_up(spark):
    table = spark.createDataFrame([("a", False, 87.29, 99.0, 11 / 125 * 100), ("b", True, 77.123, None, 0.0)],
                                  "waf_name string, is_pre_tested boolean, tpr double, tnr double, ba double")
    got = {(r.waf_name, r.metric): (r.value, r.label) for r in comparison.score_labels(table).collect()}
    assert got[("a", "tpr")] == (87.2, "87.2")
    assert got[("a", "tnr")] == (99.0, "99")
    assert got[("a", "ba")] == (8.7, "8.7")
    assert got[("b", "tpr")] == (77.1, "77.1")
    assert got[("b", "tnr")] == (None, None)


def test_grades_and_zones(spark):
    sc = _scorecard(spark, [("a", 5.0, 5.1, 95.0, 94.9, 90.0, 1), ("b", 20.0, 40.1, 80.0, 60.0, 59.9, 2)])
    g = {r.waf_name: r for r in comparison.score_grades(sc).collect()}
    assert (g["a"].tpr_grade, g["a"].tnr_grade, g["a"].fpr_grade, g["a"].fnr_grade, g["a"].ba_grade) == \
        ("excellent", "good", "excellent", "good", "good")
    assert (g["b"].tpr_grade, g["b"].tnr_grade, g["b"].fnr_grade, g["b"].ba_grade) == \
        ("normal", "poor", "bad", "bad")
    table = spark.createDataFrame([("a", False, 96.0, 91.0), ("b", True, 5.0, 30.0), ("c", True, None, 99.0)],
                                  "waf_name string, is_pre_tested boolean, tpr double, tnr double")
    z = {r.waf_name: (r.x, r.y, r.zone) for r in comparison.quality_zones(table).collect()}
    assert z == {"a": (91.0, 96.0, 90), "b": (40.0, 10.0, 0), "c": (99.0, None, None)}


def test_bands(spark):
    cov = spark.createDataFrame([("w", "c1", 0.0), ("w", "c2", 63.99), ("w", "c3", 64.0), ("w", "c4", 97.5),
                                 ("w", "c5", 100.0)], "waf_name string, category string, rate double")
    empty = cov.limit(0)
    got = {r.category: r.band for r in comparison.coverage_bands(cov, empty).collect()}
    assert got == {"c1": 1, "c2": 7, "c3": 8, "c4": 18, "c5": 18}


def test_assessment_wording_follows_grades(spark):
    grades = spark.createDataFrame([("a", "good", "bad", "x", "x", "good"), ("b", "good", "bad", "x", "x", "good"),
                                    ("c", "bad", "good", "x", "x", "poor")],
                                   "waf_name string, tpr_grade string, tnr_grade string, fpr_grade string, "
                                   "fnr_grade string, ba_grade string")
    rows = {r.waf_name: r for r in comparison.assessments(grades).collect()}
    assert rows["a"].verdict == rows["b"].verdict and rows["a"].explanation == rows["b"].explanation
    assert rows["a"].verdict != rows["c"].verdict and rows["a"].explanation != rows["c"].explanation


def test_validate_targets_rules(spark):
    df = spark.createDataFrame(
        [(1, 0, "a", "http://a"), (2, 0, "  ", "http://x"), (2, 1, None, "http://y"),
         (2, 2, "b", " HTTPS://B "), (2, 3, "c", "ftp://c"), (2, 4, "c", ""), (2, 5, "d", "http://y")],
        "list_id bigint, target_pos int, waf_name string, destination_url string")
    got = sorted((r.list_id, r.target_pos, r.rule) for r in targets.validate_targets(df).collect())
    assert got == [(2, 0, "blank_name"), (2, 1, "duplicate_url"), (2, 1, "unpaired"), (2, 3, "bad_scheme"),
                   (2, 3, "duplicate_name"), (2, 4, "blank_url"), (2, 4, "duplicate_name"),
                   (2, 5, "duplicate_url")]


def _published_by_python(spark, root):
    """Published rows computed with Python's json module, the independent way."""
    import json
    text = spark.read.parquet(f"{root}/config_documents.parquet").where("doc_name = 'published_scores.json'") \
        .first().content
    pairs = json.loads(text, object_pairs_hook=list)
    names, values = [], {}
    for name, entry in pairs:
        if name not in values:
            names.append(name)
        values[name] = dict(entry) if isinstance(entry, list) else None
    fields = ["Security Quality (TPR)", "Detection Quality (TNR)", "Balanced Accuracy"]
    if any(v is None or any(not isinstance(v.get(f), (int, float)) or isinstance(v.get(f), bool) for f in fields)
           for v in values.values()):
        return []
    return [(n, *[float(values[n][f]) for f in fields], i) for i, n in enumerate(names)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_comparison_family_by_brute_force(spark, folder):
    import math
    root = data_dir(folder)
    sc = sorted(jobs.scorecard(spark, root).collect(), key=lambda r: r.position)
    pub = _published_by_python(spark, root)
    want = [(r.waf_name, False, r.fpr, r.fnr, r.tpr, r.tnr, r.ba, i) for i, r in enumerate(sc)]
    want += [(n, True, None, None, t, s, b, len(sc) + i) for n, t, s, b, i in pub]
    got = sorted(tuple(r) for r in jobs.comparison_table(spark, root).collect())
    assert got == sorted(want, key=lambda r: (r[0], r[1]))
    # Order: ba ascending, later row first on ties.
    order = sorted(want, key=lambda r: (r[6], -r[7]))
    got_order = {(r.waf_name, r.is_pre_tested): r.position for r in jobs.comparison_order(spark, root).collect()}
    assert got_order == {(r[0], r[1]): i + 1 for i, r in enumerate(order)}
    # Labels: floor(10 v) / 10, whole numbers without decimals.
    labels = {(r.waf_name, r.is_pre_tested, r.metric): (r.value, r.label) for r in jobs.score_labels(spark, root).collect()}
    for name, pre, _, _, tpr, tnr, ba, _ in want:
        for metric, v in (("tpr", tpr), ("tnr", tnr), ("ba", ba)):
            value = math.floor(v * 10) / 10
            text = str(int(value)) if value == int(value) else f"{value:.1f}"
            assert labels[(name, pre, metric)] == (value, text)
    zones = {(r.waf_name, r.is_pre_tested): (r.x, r.y, r.zone) for r in jobs.quality_zones(spark, root).collect()}
    for name, pre, _, _, tpr, tnr, _, _ in want:
        zone = next((b for b in (95, 90, 80) if tpr >= b and tnr >= b), 0)
        assert zones[(name, pre)] == (max(tnr, 40.0), max(tpr, 10.0), zone)
    profiles = {r.waf_name: (r.product, r.profile) for r in jobs.product_profiles(spark, root).collect()}
    for name, *_ in pub:
        head, sep, tail = name.partition(" - ")
        assert profiles[name] == (head, tail if sep else None)
    names = {(r.report_for, r.waf_name, r.is_pre_tested): r.display_name
             for r in jobs.display_names(spark, root).collect()}
    for m in sc:
        for name, pre, *_ in want:
            current = (not pre) and name == m.waf_name
            if current:
                cut = name if len(name) <= 38 else name[:35] + "..."
                expected = f"<b>{cut} - Your result</b>"
            else:
                expected = name if len(name) <= 56 else name[:53] + "..."
            assert names[(m.waf_name, name, pre)] == expected
