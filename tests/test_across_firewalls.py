import datetime
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from wafscope.operators import outages, request_profiles
from wafscope.plans import jobs
from wafscope.schemas import RESPONSE_ATTEMPTS, STORED_RESULTS

START = datetime.datetime(2026, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.outages, outages.OUTAGES_SQL),
    (jobs.request_difficulty, request_profiles.REQUEST_DIFFICULTY_SQL),
    (jobs.layered_defence, request_profiles.LAYERED_DEFENCE_SQL)])
def test_jobs_agree_with_reference_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same_rows(job(spark, root), root, sql)


@pytest.fixture()
def many_ranges(spark):
    """Keep Spark from merging the small ranges of a test."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def _scanned(rows, min_tries):
    found = []
    for name in {r[0] for r in rows}:
        moments = {}
        for row in set(rows):
            if row[0] == name:
                moments.setdefault(row[6], []).append(row)
        silence = []
        for at in [*sorted(moments), None]:
            if at and all(r[4] is None for r in moments[at]):
                silence.append(at)
                continue
            tries = [r for t in silence for r in moments[t]]
            if silence and len(tries) >= min_tries:
                found.append((name, silence[0], silence[-1], at, len(tries), len({r[1:3] for r in tries})))
            silence = []
    return sorted(found, key=str)


@pytest.mark.parametrize("min_tries", [1, 3, 40])
def test_outages_equal_a_scan_in_time_order(spark, many_ranges, min_tries):
    """Made-up attempts, with one silence that spans several ranges and one that never ends."""
    draw = random.Random(min_tries)
    rows = []
    for name in ("a", "b", "c"):
        for i in range(400):
            silent = name == "a" and 100 < i < 320 or name == "b" and i > 380 or draw.random() < 0.4
            at = START + datetime.timedelta(seconds=i // 2 * (1 if i < 200 else 50))
            rows.append((name, f"f{i % 3}", i % 7, draw.randint(1, 3), None if silent else 200, None, at))
    found = outages.outages(spark.createDataFrame([*rows, *rows[:50]], RESPONSE_ATTEMPTS), min_tries).collect()
    want = _scanned(rows, min_tries)
    assert sorted((tuple(r) for r in found), key=str) == want
    assert any(r[0] == "a" and r[4] > 200 for r in want) and (min_tries > 3 or any(r[3] is None for r in want))


def _result(name, kind, test_id, blocked, status=200):
    row = dict.fromkeys(f.name for f in STORED_RESULTS.fields) | {
        "waf_name": name, "dataset_type": kind, "test_name": "t", "test_id": test_id, "is_blocked": blocked,
        "response_status_code": status}
    return tuple(row.values())


def test_an_attack_that_two_of_three_let_through(spark):
    rows = [_result("b", "Malicious", 1, False), _result("a", "Malicious", 1, False), _result("c", "Malicious", 1, True),
            _result("d", "Malicious", 1, False, 0), _result("a", "old", 1, False)]
    found = request_profiles.request_difficulty(spark.createDataFrame(rows * 2, STORED_RESULTS)).collect()
    assert [tuple(r) for r in found] == [("Malicious", "t", 1, 3, ["a", "b"], False)]


def test_two_firewalls_stop_at_least_what_either_stops(spark):
    draw = random.Random(2)
    rows = [(name, kind, i, draw.random() < 0.5) for kind in ("Malicious", "Legitimate") for i in range(60)
            for name in "abcd" if draw.random() < 0.8]
    table = spark.createDataFrame([_result(*r) for r in rows], STORED_RESULTS)
    found = {(r.first_waf, r.second_waf): r for r in request_profiles.layered_defence(table).collect()}
    assert set(found) == set(itertools.combinations("abcd", 2))
    verdicts = {r[:3]: r[3] for r in rows}
    for (a, b), r in found.items():
        for kind, total, rate in (("Malicious", r.malicious, r.tpr), ("Legitimate", r.legitimate, 100 - r.tnr)):
            both = [(verdicts[a, kind, i], verdicts[b, kind, i]) for i in range(60)
                    if (a, kind, i) in verdicts and (b, kind, i) in verdicts]
            assert total == len(both) and rate == pytest.approx(100 * sum(map(any, both)) / total)
            assert rate >= 100 * max(sum(x) for x in zip(*both)) / total - 1e-9


def test_pairs_come_from_one_scan_of_the_results(spark):
    plan = request_profiles.layered_defence(jobs._stored(spark, data_dir("sf0.001")).where(F.lit(True)))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("FileScan") == 1 and "Join" not in text and "url" not in text.split("ReadSchema")[1]
