from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from wafscope.operators import payload_outcomes, pending, response_pages
from wafscope.plans import jobs, runs
from wafscope.schemas import RESPONSE_ATTEMPTS, STORED_RESULTS


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.response_pages, response_pages.RESPONSE_PAGES_SQL),
                                      (jobs.payload_outcomes, payload_outcomes.PAYLOAD_OUTCOMES_SQL)])
def test_jobs_agree_with_reference_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same_rows(job(spark, root), root, sql)


def test_pages_that_differ_in_numbers_are_one(spark):
    # Made-up answers of one firewall.
    rows = [("a", "Malicious/x.json", i, 1, 200, body, None)
            for i, body in enumerate(["ID 12-7", "ID 3-45", "ID 3-", "id 3-45", "", None, "ID 12-7"])]
    rows += [("a", "Legitimate/x.json", 0, 9, 403, "ID 1-1", None), ("a", "Legitimate/old/x.json", 0, 1, 403, "ID 1-1", None)]
    found = response_pages.response_pages(spark.createDataFrame([*rows, rows[0]], RESPONSE_ATTEMPTS)).collect()
    assert {tuple(r)[1:] for r in found} == {("ID #-#", 0, 3, 1, 0), ("ID #-", 0, 1, 0, 0), ("id #-#", 0, 1, 0, 0)}


def _attack(spark, rows):
    """Made-up answers to attacks: (place, payload as sent, blocked[, status])."""
    empty = dict.fromkeys(f.name for f in STORED_RESULTS.fields) | {"waf_name": "a", "dataset_type": "Malicious", "test_name": "t"}
    table = []
    for place, payload, blocked, *status in rows:
        sent = ({"method": "GET", "url": f"/?p={payload}"} if place == "url" else
                {"method": "POST", "url": "/", "data": f"p={payload}"})
        table.append(tuple((empty | sent | {"is_blocked": blocked, "response_status_code": (status or [200])[0]}).values()))
    return spark.createDataFrame(table, STORED_RESULTS)


def test_payloads_with_one_encoding_share_their_outcomes(spark):
    payloads = spark.createDataFrame([("t", i, p) for i, p in enumerate(["'", "%27", "", "", "never sent"])],
                                     "family string, line_no long, payload string")
    results = _attack(spark, [("url", "%27", True), ("url", "%27", True), ("body", "%27", True), ("body", "%27", False),
                              ("url", "", True), ("body", "", False, 0)])
    found = {r.payload: (r.url_blocked, r.body_blocked)
             for r in payload_outcomes.payload_outcomes(payloads, results).collect()}
    assert found == {"'": (True, False), "%27": (True, False), "": (True, None), "never sent": (None, None)}


@pytest.mark.parametrize("payload, pattern", [
    ("%253CB%3E%2017", "<b>#"), ("%C3%A9%c3%A9", "éé"), ("%C3%28", "%c#("), ("%ED%A0%80", "%ed%a#%#"),
    ("É \x0b\x1c1", "É \x1c#"), ("%F0%9F%98%80", "😀"), ("%25", "%"), ("%252532x", "#x"), ("", "")])
def test_attack_patterns(payload, pattern):
    assert payload_outcomes.attack_pattern(payload) == pattern


def test_every_character_may_be_escaped():
    text = "".join(map(chr, [*range(0x21, 0x30), 0x7F, 0x80, 0x7FF, 0x800, 0xD7FF, 0xE000, 0xFFFF, 0x10000, 0x10FFFF]))
    assert payload_outcomes.attack_pattern("".join(quote(quote(c, safe=""), safe="") for c in text)) == text


def test_evasions_name_the_shortest_spellings(spark):
    results = _attack(spark, [("url", "<B>", True), ("url", "<b>", True), ("url", "%3Cb%3E", False), ("url", "<%20b>", True),
                              ("url", "<%20b>", False), ("body", "<b>", True), ("url", "x", True), ("url", "<b >", False, 0)])
    found = [tuple(r) for r in payload_outcomes.attack_evasions(results.union(results)).collect()]
    assert found == [("a", "url", "<b>", 2, 2, "<B>", "<%20b>")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pending_requests_are_the_plan_without_what_was_answered(spark, folder):
    root = data_dir(folder)
    inputs = jobs.run_inputs(spark, root)
    full = runs.result_rows(inputs, runs.RunOptions()).checkpoint(eager=True)
    stored = full.where(F.pmod(F.xxhash64("source_pos", "source_file"), F.lit(3)) > 0)
    form = ["waf_name", *pending.REQUEST]
    answered = {tuple(r) for r in stored.where("response_status_code <> 0").select(*form).collect()}
    want = {(r.waf_name, r.source_file, r.source_pos) for r in full.select("source_file", "source_pos", *form).collect()
            if tuple(r)[2:] not in answered}
    plan = {(r.waf_name, r.source_file, r.source_pos): r for r in jobs.request_plan(spark, root).collect()}
    again = stored.union(stored)
    found = pending.pending_requests(inputs.requests, inputs.targets(), again).collect()
    assert {(r.waf_name, r.source_file, r.source_pos) for r in found} == want and len(found) == len(want) < len(plan)
    assert all(r == plan[r.waf_name, r.source_file, r.source_pos] for r in found)
    assert pending.pending_requests(inputs.requests, inputs.targets(), stored.limit(0)).count() == len(plan)
