"""Attack payload lists turned into malicious test requests.

Every payload line (empty, repeated or padded lines included) becomes a GET
of ``/?p=<encoded>`` and a form POST to ``/`` with body ``p=<encoded>``.  In
a family of ``L`` lines, the line of rank ``r`` (0-based, by line number)
gives the GET at position ``r`` and the POST at position ``L + r``, so a
written file lists all GETs before all POSTs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wafscope.functions.text import encode_payload
from wafscope.operators.common import join_per_group, numbered_in_buckets

# User agent sent with generated attack requests.
DEFAULT_AGENT = "Mozilla/5.0 (Windows NT 10.0; Win64; x64; rv:105.0) Gecko/20100101 Firefox/105.0"
FORM_CONTENT_TYPE = "application/x-www-form-urlencoded"
PAYLOAD_PARAM = "p"
BUCKET_LINES = 100_000


def payload_requests(payloads: DataFrame, agent: str = DEFAULT_AGENT) -> DataFrame:
    """``(source_file, source_pos, method, url, headers, data)`` for every payload line."""
    sizes = payloads.groupBy("family").agg(F.count(F.lit(1)).alias("_lines"))
    bucket = F.floor(F.col("line_no").cast("double") / F.lit(BUCKET_LINES)).cast("bigint")
    ranked = numbered_in_buckets(join_per_group(payloads, sizes, ["family"]), ["family"], bucket, [F.col("line_no")])
    enc = encode_payload(F.col("payload"))
    rank = F.col("row_no") - 1
    get = F.struct(rank.alias("source_pos"), F.lit("GET").alias("method"),
                   F.concat(F.lit(f"/?{PAYLOAD_PARAM}="), enc).alias("url"),
                   F.create_map(F.lit("User-Agent"), F.lit(agent),
                                F.lit("Connection"), F.lit("close")).alias("headers"),
                   F.lit("").alias("data"))
    post = F.struct((F.col("_lines") + rank).alias("source_pos"), F.lit("POST").alias("method"),
                    F.lit("/").alias("url"),
                    F.create_map(F.lit("User-Agent"), F.lit(agent),
                                 F.lit("Content-Type"), F.lit(FORM_CONTENT_TYPE),
                                 F.lit("Connection"), F.lit("close")).alias("headers"),
                    F.concat(F.lit(f"{PAYLOAD_PARAM}="), enc).alias("data"))
    rows = ranked.select(F.concat(F.lit("Malicious/"), F.col("family"), F.lit(".json")).alias("source_file"),
                         F.inline(F.array(get, post)))
    return rows.select("source_file", F.col("source_pos").cast("bigint"), "method", "url", "headers", "data")


ENCODED_PAYLOADS_SQL = """
SELECT family, line_no, payload,
  replace(replace(url_encode(payload), '%2F', '/'), '%25', '%') AS encoded
FROM payload_lists
"""

PAYLOAD_CORPUS_SQL = f"""
WITH p AS (
  SELECT family, replace(replace(url_encode(payload), '%2F', '/'), '%25', '%') AS enc,
    row_number() OVER (PARTITION BY family ORDER BY line_no) - 1 AS r,
    count(*) OVER (PARTITION BY family) AS lines
  FROM payload_lists)
SELECT 'Malicious/' || family || '.json' AS source_file, CAST(r AS BIGINT) AS source_pos, 'GET' AS method,
  '/?p=' || enc AS url, MAP {{'User-Agent': '{DEFAULT_AGENT}', 'Connection': 'close'}} AS headers, '' AS data
FROM p
UNION ALL
SELECT 'Malicious/' || family || '.json', CAST(lines + r AS BIGINT), 'POST', '/',
  MAP {{'User-Agent': '{DEFAULT_AGENT}', 'Content-Type': '{FORM_CONTENT_TYPE}', 'Connection': 'close'}},
  'p=' || enc
FROM p
"""
