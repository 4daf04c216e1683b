import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from wafscope.functions.text import encode_payload, headers_json, strip_host
from wafscope.operators import verdicts
from wafscope.plans import jobs
from wafscope.sources import payloads

CASES = [
    (jobs.resolve_attempts, verdicts.RESOLVE_ATTEMPTS_SQL),
    (jobs.classify_responses, verdicts.CLASSIFY_RESPONSES_SQL),
    (jobs.request_verdicts, verdicts.REQUEST_VERDICTS_SQL),
    (jobs.encoded_payloads, payloads.ENCODED_PAYLOADS_SQL),
    (jobs.request_plan, verdicts.REQUEST_PLAN_SQL),
    (jobs.payload_corpus, payloads.PAYLOAD_CORPUS_SQL),
    (jobs.fresh_run_scorecard, verdicts.FRESH_RUN_SCORECARD_SQL),
    (jobs.live_scorecard, verdicts.LIVE_SCORECARD_SQL),
]

MARKER = "The requested URL was rejected. Please consult with your administrator."
ATTEMPTS = "waf_name string, source_file string, source_pos bigint, attempt_no int, status_code int, body string"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same_rows(job(spark, root), root, sql)


def test_first_answered_attempt_wins(spark):
    rows = [("w", "f", 1, 1, None, None), ("w", "f", 1, 2, 403, None),
            ("w", "f", 2, 1, 500, None), ("w", "f", 2, 2, 403, None),
            ("w", "f", 3, 1, None, None), ("w", "f", 3, 2, None, None), ("w", "f", 3, 3, None, None),
            ("w", "f", 3, 4, 200, None),
            ("w", "f", 4, 1, 200, "x " + MARKER), ("w", "f", 4, 1, 200, "x " + MARKER),
            ("w", "f", 5, 1, 200, MARKER.lower()), ("w", "f", 6, 1, 406, MARKER[:-1]),
            ("w", "f", 7, 1, 429, None)]
    df = spark.createDataFrame(rows, ATTEMPTS)
    got = {r.source_pos: (r.status_code, r.is_blocked) for r in verdicts.classify_responses(df).collect()}
    assert got == {1: (403, True), 2: (500, False), 3: (0, False), 4: (200, True), 5: (200, False),
                   6: (406, False), 7: (429, False)}
    resolved = {r.source_pos: r.answered_at for r in verdicts.resolve_attempts(df).collect()}
    assert resolved[1] == 2 and resolved[3] is None


def test_headers_json_matches_python_json(spark):
    root = data_dir("sf0.01")
    reqs = spark.read.parquet(f"{root}/corpus_requests.parquet")
    out = reqs.select("source_file", "source_pos", F.map_entries("headers").alias("entries"),
                      headers_json(strip_host(F.col("headers"))).alias("text")).collect()
    for r in out:
        h = None if r.entries is None else {e.key: e.value for e in r.entries if e.key.lower() != "host"}
        assert r.text == json.dumps(h), (r.source_file, r.source_pos)


def test_headers_json_edge_values(spark):
    # Made-up header values exercising escapes, non-ASCII and astral characters.
    # Maps are built from key/value arrays so their entry order is the written order.
    df = spark.createDataFrame([(["Z", "A"], ["1", "é"]), ([], []), (None, None),
                                (["HOST", "q"], ["x", 'a"b\\c\n\t\x01\x7f😀']),
                                (["end", "n\n"], ["line\n", "\n"])],
                               "k array<string>, v array<string>").select(F.map_from_arrays("k", "v").alias("h"))
    got = [r.t for r in df.select(headers_json(strip_host(F.col("h"))).alias("t")).collect()]
    assert got[0] == '{"Z": "1", "A": "\\u00e9"}' and len(got[0]) == 25
    assert got[1] == "{}" and got[2] == "null"
    assert got[3] == json.dumps({"q": 'a"b\\c\n\t\x01\x7f😀'})
    assert got[4] == json.dumps({"end": "line\n", "n\n": "\n"})


@pytest.mark.parametrize("raw,enc", [("a b+c", "a%20b%2Bc"), ("*~/", "%2A~/"), ("100%", "100%"),
                                     ("%2F", "%2F"), ("é", "%C3%A9"), ("", "")])
def test_encode_payload_examples(spark, raw, enc):
    got = spark.createDataFrame([(raw,)], "p string").select(encode_payload(F.col("p"))).first()[0]
    assert got == enc


def test_request_plan_joins_urls_verbatim_and_drops_host(spark):
    reqs = spark.createDataFrame([("Legitimate/a.json", 0, "GET", "/cart", {"Host": "h", "hOsT": "g", "A": "1"}, ""),
                                  ("Legitimate/a.json", 0, "GET", "/cart", {"Host": "h", "hOsT": "g", "A": "1"}, ""),
                                  ("Legitimate/a.json", 1, "get", "/", None, None)],
                                 "source_file string, source_pos bigint, method string, url string, "
                                 "headers map<string,string>, data string")
    targets = spark.createDataFrame([(0, "elm", "http://elm.waf.test/"), (1, "oak", "http://oak")],
                                    "target_pos int, waf_name string, destination_url string")
    got = {(r.waf_name, r.source_pos): (r.full_url, r.headers) for r in verdicts.request_plan(reqs, targets).collect()}
    assert got == {("elm", 0): ("http://elm.waf.test//cart", {"A": "1"}), ("oak", 0): ("http://oak/cart", {"A": "1"}),
                   ("elm", 1): ("http://elm.waf.test//", None), ("oak", 1): ("http://oak/", None)}
