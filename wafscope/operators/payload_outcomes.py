"""What became of each attack payload: stopped in the URL, in the form body, in both or in neither.

A payload that is stopped in one place only shows a part of the request that the
firewall does not inspect.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from wafscope.functions.text import encode_payload
from wafscope.operators.common import MALICIOUS
from wafscope.operators.metrics import answered_only
from wafscope.session import ship_with_tasks
from wafscope.sources.payloads import PAYLOAD_PARAM

ship_with_tasks(__name__)

URL_START, BODY_START = f"/?{PAYLOAD_PARAM}=", f"{PAYLOAD_PARAM}="


def carried_payloads(results: DataFrame) -> DataFrame:
    """Answered malicious results that carry a payload as test requests do, with ``place`` and ``encoded``."""
    in_url = (F.col("method") == "GET") & F.startswith("url", F.lit(URL_START))
    in_body = (F.col("method") == "POST") & (F.col("url") == "/") & F.startswith("data", F.lit(BODY_START))
    place = F.when(in_url, "url").when(in_body, "body")
    encoded = F.when(in_url, F.substr("url", F.lit(len(URL_START) + 1))).otherwise(
        F.substr("data", F.lit(len(BODY_START) + 1)))
    return (answered_only(results).where(F.col("dataset_type") == MALICIOUS)
            .select("waf_name", "test_name", "is_blocked", place.alias("place"), encoded.alias("encoded"))
            .where(F.col("place").isNotNull()))


def payload_outcomes(payloads: DataFrame, results: DataFrame) -> DataFrame:
    """Every distinct payload of a family and every target of the results, tested or not.

    ``url_blocked`` and ``body_blocked`` are true when all answered requests of that
    kind were blocked, false when one got through, and NULL without any.  Payloads
    are compared as they are sent, so a quote and ``%27`` share their outcomes.
    Outcomes are gathered per payload first; the grid of payloads and target names
    (a short list) is spread out after the only join.
    """
    def verdict(place: str) -> Column:
        return F.bool_and(F.when(F.col("place") == place, F.col("is_blocked"))).alias(place)

    names = results.select(F.array_sort(F.collect_set("waf_name"))).scalar()
    per_target = carried_payloads(results).groupBy("test_name", "encoded", "waf_name").agg(verdict("url"), verdict("body"))
    outcomes = (per_target.groupBy(F.col("test_name").alias("family"), "encoded")
                .agg(F.map_from_entries(F.collect_list(F.struct("waf_name", F.struct("url", "body")))).alias("outcomes")))
    distinct = payloads.select("family", "payload").distinct().withColumn("encoded", encode_payload(F.col("payload")))
    grid = (distinct.join(outcomes, ["family", "encoded"], "left")
            .select("family", "payload", "outcomes", F.explode(names).alias("waf_name")))
    outcome = F.col("outcomes")[F.col("waf_name")]
    return grid.select("family", "payload", "waf_name", outcome["url"].alias("url_blocked"),
                       outcome["body"].alias("body_blocked"))


#: Escapes of one character in UTF-8, from one byte to four.
_ESCAPED = re.compile("(?i)" + "|".join([
    "%[0-7][0-9a-f]",
    "%(?:c[2-9a-f]|d[0-9a-f])%[89ab][0-9a-f]",
    "%(?:e0%[ab]|e[1-9abcef]%[89ab]|ed%[89])[0-9a-f]%[89ab][0-9a-f]",
    "%(?:f0%[9ab]|f[1-3]%[89ab]|f4%8)[0-9a-f](?:%[89ab][0-9a-f]){2}"]))


def attack_pattern(payload: str) -> str:
    """A payload without what attackers vary: escapes, white space, letter case and numbers."""
    found = 1
    while found:
        payload, found = _ESCAPED.subn(lambda escape: unquote(escape[0]), payload)
    payload = re.sub("[\\t-\\r ]", "", payload)
    return re.sub("[0-9]+", "#", re.sub("[A-Z]+", lambda letters: letters[0].lower(), payload))


def attack_evasions(results: DataFrame) -> DataFrame:
    """Attack patterns that a target stops in one spelling and lets through in another.

    Per target and place of the payload: the numbers of distinct spellings with
    both fates and the shortest of each.  A spelling is stopped when all its
    answered requests were blocked.  Each distinct payload is normalised once.
    """
    @F.pandas_udf("string")
    def pattern(payloads: pd.Series) -> pd.Series:
        return payloads.map(attack_pattern)

    fates = (carried_payloads(results).groupBy("encoded", "waf_name", "place").agg(F.bool_and("is_blocked").alias("stopped"))
             .groupBy("encoded").agg(F.collect_list(F.struct("waf_name", "place", "stopped")).alias("fates")))
    spellings = (fates.select("encoded", "fates", pattern("encoded").alias("pattern"))
                 .select("encoded", "pattern", F.inline("fates")))
    shortest = F.struct(F.length("encoded").alias("length"), "encoded")
    return (spellings.groupBy("waf_name", "place", "pattern")
            .agg(F.count_if("stopped").alias("stopped"), F.count_if(~F.col("stopped")).alias("passed"),
                 F.min(F.when(F.col("stopped"), shortest))["encoded"].alias("stopped_example"),
                 F.min(F.when(~F.col("stopped"), shortest))["encoded"].alias("passed_example"))
            .where("stopped_example IS NOT NULL AND passed_example IS NOT NULL"))


PAYLOAD_OUTCOMES_SQL = """
WITH p AS (SELECT DISTINCT family, payload, replace(replace(url_encode(payload), '%2F', '/'), '%25', '%') AS enc
  FROM payload_lists),
r AS (SELECT waf_name, test_name, method, url, data, is_blocked FROM stored_results
  WHERE dataset_type = 'Malicious' AND response_status_code <> 0),
u AS (SELECT waf_name, test_name, url, bool_and(is_blocked) AS b FROM r WHERE method = 'GET' GROUP BY ALL),
d AS (SELECT waf_name, test_name, data, bool_and(is_blocked) AS b FROM r WHERE method = 'POST' AND url = '/' GROUP BY ALL)
SELECT p.family, p.payload, w.waf_name, u.b AS url_blocked, d.b AS body_blocked
FROM p CROSS JOIN (SELECT DISTINCT waf_name FROM stored_results) w
LEFT JOIN u ON u.waf_name = w.waf_name AND u.test_name = p.family AND u.url = '/?p=' || p.enc
LEFT JOIN d ON d.waf_name = w.waf_name AND d.test_name = p.family AND d.data = 'p=' || p.enc
"""
