"""Which firewalls judged each request, and how: the basis of comparisons across firewalls.

A request is one (class, test, position), the same for all firewalls.  One pass
over the results gathers the names that blocked and that allowed it.  Few
different combinations of names exist, so questions about pairs of firewalls are
answered from the number of requests per combination, not from a join of the
results with themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from wafscope.functions.scores import rate
from wafscope.operators.common import CLASSES, LEGITIMATE, MALICIOUS
from wafscope.operators.metrics import answered_only

REQUEST = ["dataset_type", "test_name", "test_id"]


def request_profiles(results: DataFrame) -> DataFrame:
    """Per answered request, the sorted names with a blocked row (``blocked``) and with an allowed one (``allowed``).

    Repeated rows change nothing.  A name is in both lists if its rows disagree.
    """
    def names(verdict: bool) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("is_blocked") == F.lit(verdict), F.col("waf_name"))))

    scored = answered_only(results).where(F.col("dataset_type").isin(*CLASSES))
    return scored.groupBy(*REQUEST).agg(names(True).alias("blocked"), names(False).alias("allowed"))


def request_difficulty(results: DataFrame) -> DataFrame:
    """Per answered request: how many firewalls answered, which of them were wrong, and whether all were.

    Attacks that nobody stops and legitimate requests that everybody blocks point
    to mistakes in the corpus as well as to gaps in the products.
    """
    wrong = F.when(F.col("dataset_type") == MALICIOUS, F.col("allowed")).otherwise(F.col("blocked"))
    answered = F.size(F.array_union("blocked", "allowed")).cast("long")
    return request_profiles(results).select(*REQUEST, answered.alias("answered"), wrong.alias("wrong_wafs"),
                                            (F.size(wrong) == answered).alias("all_wrong"))


def layered_defence(results: DataFrame) -> DataFrame:
    """Rates of every two firewalls placed one behind the other: a request is blocked if either blocks it.

    Only requests that both answered count, and pairs need some of each class.
    Rates are unrounded percentages.
    """
    answered = F.array_sort(F.array_union("blocked", "allowed")).alias("answered")
    combinations = (request_profiles(results).groupBy("dataset_type", "blocked", answered)
                    .agg(F.count(F.lit(1)).alias("n")))
    first = combinations.select("*", F.explode("answered").alias("first_waf"))
    pairs = first.select("*", F.explode(F.filter("answered", lambda name: name > F.col("first_waf"))).alias("second_waf"))
    stopped = F.array_contains("blocked", F.col("first_waf")) | F.array_contains("blocked", F.col("second_waf"))

    def requests(dataset_type: str, also: Column = F.lit(True)) -> Column:
        return F.sum(F.when((F.col("dataset_type") == dataset_type) & also, F.col("n")).otherwise(F.lit(0)))

    counts = pairs.withColumn("stopped", stopped).groupBy("first_waf", "second_waf").agg(
        requests(MALICIOUS).alias("malicious"), requests(LEGITIMATE).alias("legitimate"),
        requests(MALICIOUS, F.col("stopped")).alias("hits"), requests(LEGITIMATE, ~F.col("stopped")).alias("passed"))
    return (counts.where("malicious > 0 AND legitimate > 0")
            .select("first_waf", "second_waf", "malicious", "legitimate",
                    rate(F.col("hits"), F.col("malicious")).alias("tpr"),
                    rate(F.col("passed"), F.col("legitimate")).alias("tnr"))
            .withColumn("ba", (F.col("tpr") + F.col("tnr")) / F.lit(2.0)))


REQUEST_DIFFICULTY_SQL = """
WITH r AS (SELECT dataset_type, test_name, test_id, waf_name, bool_or(is_blocked = (dataset_type = 'Legitimate')) AS wrong
  FROM stored_results WHERE response_status_code <> 0 AND dataset_type IN ('Malicious', 'Legitimate') GROUP BY ALL)
SELECT dataset_type, test_name, test_id, count(*) AS answered,
  coalesce(list(waf_name ORDER BY waf_name) FILTER (wrong), []) AS wrong_wafs, bool_and(wrong) AS all_wrong
FROM r GROUP BY ALL
"""

LAYERED_DEFENCE_SQL = """
WITH r AS (SELECT dataset_type, test_name, test_id, waf_name, bool_or(is_blocked) AS blocked
  FROM stored_results WHERE response_status_code <> 0 AND dataset_type IN ('Malicious', 'Legitimate') GROUP BY ALL),
p AS (SELECT a.waf_name AS first_waf, b.waf_name AS second_waf, count_if(dataset_type = 'Malicious') AS malicious,
    count_if(dataset_type = 'Legitimate') AS legitimate,
    count_if(dataset_type = 'Malicious' AND (a.blocked OR b.blocked)) AS hits,
    count_if(dataset_type = 'Legitimate' AND NOT (a.blocked OR b.blocked)) AS passed
  FROM r a JOIN r b USING (dataset_type, test_name, test_id) WHERE a.waf_name < b.waf_name GROUP BY ALL)
SELECT first_waf, second_waf, malicious, legitimate, hits / malicious * 100 AS tpr, passed / legitimate * 100 AS tnr,
  (hits / malicious * 100 + passed / legitimate * 100) / 2 AS ba
FROM p WHERE malicious > 0 AND legitimate > 0
"""
