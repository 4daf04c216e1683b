from collections import Counter

import pytest

from tests.conftest import data_dir
from wafscope.operators.targets import TargetCheckError
from wafscope.plans import jobs, reruns, runs
from wafscope.schemas import STORED_RESULTS


def _table(spark, rows):
    """Made-up results: (name, class, test, url, data, status, blocked[, position])."""
    names = ["waf_name", "dataset_type", "test_name", "url", "data", "response_status_code", "is_blocked", "test_id"]
    empty = dict.fromkeys(f.name for f in STORED_RESULTS.fields)
    return spark.createDataFrame([tuple((empty | dict(zip(names, r))).values()) for r in rows], STORED_RESULTS)


EARLIER = [("a", "Malicious", "t", "/1", None, 200, False), ("a", "Malicious", "t", "/2", "x", 403, True),
           ("a", "Malicious", "t", "/3", "x", 403, True), ("a", "Malicious", "t", "/3", "x", 200, False, 9),
           ("a", "Legitimate", "t", "/1", None, 200, False), ("a", "Legitimate", "t", "/2", None, 0, False),
           ("a", "archive", "t", "/1", None, 200, False), ("b", "Malicious", "t", "/1", None, 403, True)]
NEW = [("a", "Malicious", "t", "/1", None, 403, True, 5), ("a", "Malicious", "t", "/2", "x", 200, False),
       ("a", "Malicious", "t", "/3", "x", 403, True), ("a", "Legitimate", "t", "/1", None, 403, True),
       ("a", "Legitimate", "t", "/2", None, 403, True), ("a", "archive", "t", "/1", None, 403, True),
       ("b", "Malicious", "t", "/1", "", 200, False)]


def test_changed_verdicts_and_their_effect(spark):
    earlier, new = _table(spark, EARLIER * 2), _table(spark, NEW)
    found = {(r.dataset_type, r.url): (r.is_blocked, r.effect) for r in reruns.changed_verdicts(earlier, new).collect()}
    # /3 had two verdicts before, /2 of the legitimate ones no answer, and NULL data is not the empty text.
    assert found == {("Malicious", "/1"): (True, "fixed"), ("Malicious", "/2"): (False, "broken"),
                     ("Legitimate", "/1"): (True, "broken")}
    back = {(r.dataset_type, r.url): r.effect for r in reruns.changed_verdicts(new, earlier).collect()}
    assert back == {key: {"fixed": "broken", "broken": "fixed"}[effect] for key, (_, effect) in found.items()}


def test_shares_are_compared_as_fractions(spark):
    def run(right, total):
        return [("a", "Malicious", f"{i}", f"/{n}", None, 403, n < r) for i, (r, t) in enumerate(zip(right, total))
                for n in range(t)]

    rows = reruns.rerun_comparison(_table(spark, run([1, 1, 2, 0], [3, 3, 3, 1]) * 2 + [("b", "Malicious", "t", "", "", 0, False)]),
                                   _table(spark, run([2, 3, 1, 0], [6, 4, 3, 0]))).collect()
    trends = {(r.waf_name, r.test_name): (r.old_right, r.new_right, r.trend) for r in rows}
    assert trends == {("a", "0"): (1, 2, "same"), ("a", "1"): (1, 3, "better"), ("a", "2"): (2, 1, "worse"),
                      ("a", "3"): (0, 0, None), ("b", "t"): (0, 0, None)}
    assert {r.old_rate for r in rows if r.waf_name == "b"} == {None}


def test_a_run_that_was_not_finished_is_not_read(spark, scratch):
    first, second = _table(spark, EARLIER * 2), _table(spark, NEW)
    assert reruns.read_runs(spark, scratch).count() == 0
    reruns.append_run(first, scratch)
    # The rows of a run that stopped before it was named.
    second.write.parquet(f"{scratch}/rows/run=stopped")
    assert Counter(reruns.read_runs(spark, scratch).collect()) == Counter(first.collect())
    reruns.append_run(second, scratch)
    assert Counter(reruns.read_runs(spark, scratch).collect()) == Counter(first.collect() + second.collect())


def test_appending_keeps_every_stored_row(spark):
    root = data_dir("sf0.001")
    found, stored = jobs.results_append(spark, root), jobs._stored(spark, root)
    rows = Counter(found.collect())
    assert not Counter(stored.collect()) - rows
    assert sum(rows.values()) == stored.count() + jobs.fresh_run(spark, root).count()


def test_no_run_is_appended_for_an_invalid_list(spark, monkeypatch):
    def fail(*_):
        raise TargetCheckError("made-up failure")

    monkeypatch.setattr(runs, "check_targets", fail)
    monkeypatch.setattr(reruns, "append_run", lambda *_: pytest.fail("wrote rows"))
    with pytest.raises(TargetCheckError):
        jobs.results_append(spark, data_dir("sf0.001"))
