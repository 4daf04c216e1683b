import pytest
from pyspark.sql import Row

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from wafscope.operators import samples
from wafscope.plans import jobs

CASES = [
    (jobs.true_positive_samples, samples.TRUE_POSITIVE_SAMPLES_SQL),
    (jobs.false_negative_samples, samples.FALSE_NEGATIVE_SAMPLES_SQL),
    (jobs.false_positive_samples, samples.FALSE_POSITIVE_SAMPLES_SQL),
    (jobs.true_negative_samples, samples.TRUE_NEGATIVE_SAMPLES_SQL),
    (jobs.sample_candidates, samples.SAMPLE_CANDIDATES_SQL),
    (jobs.sample_details, samples.SAMPLE_DETAILS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same_rows(job(spark, root), root, sql)


def _rows(spark, rows):
    base = dict(method="GET", headers="{}", data="", machine_name="m", destination_url="http://a",
                recorded_at=None, response_status_code=403, is_blocked=True, category=None,
                dataset_type="Malicious", waf_name="w")
    return spark.createDataFrame([Row(**{**base, **r}) for r in rows],
                                 "method string, headers string, data string, machine_name string, "
                                 "destination_url string, recorded_at timestamp_ntz, "
                                 "response_status_code int, is_blocked boolean, category string, "
                                 "dataset_type string, waf_name string, test_name string, url string, "
                                 "test_id bigint")


def test_shared_url_drops_the_test(spark):
    df = _rows(spark, [dict(test_name="t1", url="/aa", test_id=1), dict(test_name="t1", url="/bbbb", test_id=2),
                       dict(test_name="t2", url="/aa", test_id=1), dict(test_name="t2", url="/ccccc", test_id=2),
                       dict(test_name="t3", url="/dd", test_id=1)])
    got = [tuple(r) for r in samples.true_positive_samples(df).orderBy("position").collect()]
    assert got == [("w", 1, "t1", "/aa", 1), ("w", 2, "t3", "/dd", 1)]


def test_header_limit_fallback_replaces_and_may_shrink(spark):
    # t1..t3 pass at 800 (three examples, fewer than k); t0 only passes at 1600, where it takes /page1 from t1.
    rows = [dict(test_name=f"t{i}", url=f"/page{i}", test_id=1, headers="x" * 799) for i in (1, 2, 3)]
    rows.append(dict(test_name="t0", url="/page1", test_id=1, headers="y" * 1000))
    df = _rows(spark, [{**r, "dataset_type": "Legitimate"} for r in rows])
    got = [tuple(r) for r in samples.false_positive_samples(df, k=7).orderBy("position").collect()]
    assert got == [("w", 1, "t0", "/page1", 1, 1600), ("w", 2, "t2", "/page2", 1, 1600),
                   ("w", 3, "t3", "/page3", 1, 1600)]


def test_url_length_and_header_boundaries(spark):
    rows = [dict(test_name="a", url="/abcd", test_id=1),          # length 5: out
            dict(test_name="b", url="/abcde", test_id=1),         # length 6: in
            dict(test_name="c", url="/cccccc", test_id=1, headers="h" * 799),
            dict(test_name="d", url="/dddddd", test_id=1, headers="h" * 800),
            dict(test_name="e", url="/eeeeee", test_id=1, headers="h" * 1600)]
    df = _rows(spark, [{**r, "dataset_type": "Legitimate", "is_blocked": False} for r in rows])
    got = {r.test_name: r.header_limit for r in samples.true_negative_samples(df, k=7).collect()}
    assert got == {"b": 1600, "c": 1600, "d": 1600}
    got_k2 = {r.test_name: r.header_limit for r in samples.true_negative_samples(df, k=2).collect()}
    assert got_k2 == {"b": 800, "c": 800}
