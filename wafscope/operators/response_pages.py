"""The pages firewalls answer with, to find block pages that the verdict does not recognise.

A block page with status 200 and without the rejection sentence counts as
"allowed".  It shows here as a page with many malicious requests under allowed and
hardly any legitimate ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from wafscope.functions.paths import dataset_type
from wafscope.operators.common import CLASSES, LEGITIMATE, MALICIOUS, distinct_projection
from wafscope.operators.targets import DEFAULT_BLOCK_MARKER, DEFAULT_BLOCK_STATUSES, is_blocked


def page_template(body: Column) -> Column:
    """The body with every run of digits as one ``#``: pages that differ in a support number are one."""
    return F.regexp_replace(body, "[0-9]+", "#")


def response_pages(attempts: DataFrame, statuses=DEFAULT_BLOCK_STATUSES, marker: str = DEFAULT_BLOCK_MARKER) -> DataFrame:
    """Per target and page template: blocked and allowed responses to malicious and legitimate requests.

    Only answers with a body count, whatever their attempt number; identical rows
    count once.  Rows travel with a 128-bit hash of their page, and each distinct
    page once, so a page that makes up half the log costs no more than any other.
    """
    page = page_template(F.col("body"))
    marks = {"page_a": F.xxhash64(F.lit("a"), page), "page_b": F.xxhash64(F.lit("b"), page)}
    told = attempts.where(F.col("status_code").isNotNull() & (F.col("body") != "")
                          & dataset_type(F.col("source_file")).isin(*CLASSES))
    rows = distinct_projection(told, [
        "waf_name", dataset_type(F.col("source_file")).alias("dataset_type"),
        is_blocked(F.col("status_code"), F.col("body"), statuses, marker).alias("blocked"),
        *(mark.alias(name) for name, mark in marks.items())])

    def responses(kind: str, blocked: bool) -> Column:
        name = f"{kind.lower()}_{'blocked' if blocked else 'allowed'}"
        return F.count_if((F.col("dataset_type") == kind) & (F.col("blocked") == F.lit(blocked))).alias(name)

    counts = rows.groupBy("waf_name", *marks).agg(*[responses(kind, blocked) for kind in (MALICIOUS, LEGITIMATE)
                                                    for blocked in (True, False)])
    pages = told.select(page.alias("page")).distinct()
    page = F.col("page")
    pages = pages.select("page", F.xxhash64(F.lit("a"), page).alias("page_a"), F.xxhash64(F.lit("b"), page).alias("page_b"))
    return counts.join(pages, list(marks)).select("waf_name", "page", *counts.columns[3:])


RESPONSE_PAGES_SQL = f"""
WITH r AS (
  SELECT waf_name, regexp_replace(body, '[0-9]+', '#', 'g') AS page,
    regexp_extract(source_file, '([^/]*)/[^/]*$', 1) AS kind,
    status_code = 403 OR contains(body, '{DEFAULT_BLOCK_MARKER}') AS blocked
  FROM (SELECT DISTINCT * FROM response_attempts) WHERE status_code IS NOT NULL AND body <> '')
SELECT waf_name, page, count_if(kind = 'Malicious' AND blocked) AS malicious_blocked,
  count_if(kind = 'Malicious' AND NOT blocked) AS malicious_allowed,
  count_if(kind = 'Legitimate' AND blocked) AS legitimate_blocked,
  count_if(kind = 'Legitimate' AND NOT blocked) AS legitimate_allowed
FROM r WHERE kind IN ('Malicious', 'Legitimate') GROUP BY ALL
"""
