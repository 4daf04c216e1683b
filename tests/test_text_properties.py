"""Randomized comparisons of the text functions with Python's own encoders."""

import json
import random
import urllib.parse

from pyspark.sql import functions as F

from wafscope.functions.text import encode_payload, json_string, with_headers_json

ALPHABET = (list("abcXYZ019 _-.~/%+*!'\"\\:,{}[]=&?#") + ["\n", "\t", "\r", "\b", "\f", "\x00", "\x01", "\x1f",
            "\x7f", "é", "ß", "€", "中", " ", "😀", "𝒜"])


def _strings(n, seed):
    rng = random.Random(seed)
    out = ["", " ", "%", "%25", "%2F", "~", "100%", "a b+c"]
    while len(out) < n:
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 40))))
    return out


def test_encode_payload_matches_python_quote(spark):
    values = _strings(600, 1)
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = [r.e for r in df.select(encode_payload(F.col("p")).alias("e")).collect()]
    assert got == [urllib.parse.quote(v).replace("%25", "%") for v in values]


def test_json_text_matches_python_json(spark):
    values = _strings(600, 2)
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.j for r in df.select(json_string(F.col("s")).alias("j")).collect()]
    assert got == [json.dumps(v) for v in values]


def test_header_maps_match_python_json(spark):
    rng = random.Random(3)
    keys_pool = _strings(60, 4)
    rows = []
    for _ in range(300):
        keys = list(dict.fromkeys(rng.sample(keys_pool, rng.randint(0, 5))))
        rows.append((keys, [rng.choice(keys_pool) for _ in keys]))
    # Maps are built from key/value arrays so their entry order is the written order.
    df = spark.createDataFrame(rows, "k array<string>, v array<string>").select(
        "k", "v", F.map_from_arrays("k", "v").alias("headers"))
    got = with_headers_json(df, drop_host=False).collect()
    for r in got:
        assert r.headers == json.dumps(dict(zip(r.k, r.v)))


def test_plain_header_maps_with_edge_colons_and_commas_match_python_json(spark):
    rng = random.Random(5)
    parts = [":authority", "text/html,", ":8080", "accept", "a,b", "x:", ",", ":", "", "gzip"]
    rows = []
    for _ in range(300):
        keys = rng.sample(parts, rng.randint(0, 5))
        rows.append((keys, [rng.choice(parts) for _ in keys]))
    df = spark.createDataFrame(rows, "k array<string>, v array<string>").select(
        "k", "v", F.map_from_arrays("k", "v").alias("headers"))
    for r in with_headers_json(df, drop_host=False).collect():
        assert r.headers == json.dumps(dict(zip(r.k, r.v)))
