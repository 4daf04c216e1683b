"""Stretches of time in which a firewall answered nothing.

Unanswered requests count as "not blocked" in the coverage figures, so a
firewall that was down for a while looks worse than it is.  The stretches found
here say which requests to send again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from wafscope.operators.common import distinct_projection, materialize

#: Tries after which a request is given up; a stretch with fewer says nothing about the firewall.
MIN_TRIES = 3


def _moments(tries: DataFrame) -> DataFrame:
    """Each target's distinct times of sending, with their tries, and ``before``: how many answered times precede.

    A window over a whole target would sort all its traffic in one task.  Times
    are cut into ranges of similar size instead; answered times are counted per
    range, and a range's count starts at the sum of those before it.
    """
    moments = tries.groupBy("waf_name", "sent_at").agg(F.bool_or("answered").alias("answered"),
                                                       F.count(F.lit(1)).alias("tries"))
    # Stored, since another attempt at a lost task could cut the ranges elsewhere.
    ranged = materialize(moments.repartitionByRange("waf_name", "sent_at")
                         .withColumn("range", F.spark_partition_id()))
    hits = F.sum(F.col("answered").cast("long"))
    earlier = Window.partitionBy("waf_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("waf_name", "range").agg(hits.alias("hits"))
               .select("waf_name", "range", F.coalesce(F.sum("hits").over(earlier), F.lit(0)).alias("offset")))
    within = Window.partitionBy("waf_name", "range").orderBy("sent_at").rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(offsets, ["waf_name", "range"]).select(
        "waf_name", "sent_at", "answered", "tries", (F.col("offset") + F.coalesce(hits.over(within), F.lit(0))).alias("before"))


def outages(attempts: DataFrame, min_tries: int = MIN_TRIES) -> DataFrame:
    """Longest unbroken sequences of times at which none of a target's tries was answered.

    All silent times between two answered ones have the same number of answered
    times before them, and so has the answered time that ends them: one group per
    sequence, in whatever range its times lie.  A pause without tries ends
    nothing.  ``min_tries`` drops shorter sequences.  Identical attempt rows count
    once; rows without a time are left out.
    """
    tries = distinct_projection(attempts.where(F.col("sent_at").isNotNull()), [
        "waf_name", "sent_at", "source_file", "source_pos", F.col("status_code").isNotNull().alias("answered")])
    moments = materialize(_moments(tries))
    silent = ~F.col("answered")
    found = (moments.groupBy("waf_name", "before")
             .agg(F.min(F.when(silent, F.col("sent_at"))).alias("started_at"),
                  F.max(F.when(silent, F.col("sent_at"))).alias("ended_at"),
                  F.max(F.when(~silent, F.col("sent_at"))).alias("resumed_at"),
                  F.sum(F.when(silent, F.col("tries"))).alias("tries"))
             .where(F.col("tries") >= F.lit(min_tries)))
    found = materialize(found)
    times = moments.where(silent).join(found.select("waf_name", "before"), ["waf_name", "before"], "left_semi")
    hit = tries.join(times.select("waf_name", "sent_at", "before"), ["waf_name", "sent_at"])
    requests = (hit.select("waf_name", "before", "source_file", "source_pos").distinct()
                .groupBy("waf_name", "before").agg(F.count(F.lit(1)).alias("requests")))
    return found.join(requests, ["waf_name", "before"]).select(
        "waf_name", "started_at", "ended_at", "resumed_at", "tries", "requests")


OUTAGES_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM response_attempts),
m AS (SELECT waf_name, sent_at, bool_or(status_code IS NOT NULL) AS answered, count(*) AS n FROM t GROUP BY ALL),
g AS (SELECT *, count_if(answered) OVER (PARTITION BY waf_name ORDER BY sent_at) AS island,
        lead(sent_at) OVER (PARTITION BY waf_name ORDER BY sent_at) AS next_at FROM m),
o AS (SELECT waf_name, island, min(sent_at) AS started_at, max(sent_at) AS ended_at, max_by(coalesce(next_at, 'infinity'), sent_at) AS resumed_at,
        CAST(sum(n) AS BIGINT) AS tries
      FROM g WHERE NOT answered GROUP BY waf_name, island HAVING sum(n) >= {MIN_TRIES})
SELECT o.waf_name, o.started_at, o.ended_at, CASE WHEN isfinite(o.resumed_at) THEN o.resumed_at END AS resumed_at, o.tries,
  (SELECT count(*) FROM (SELECT DISTINCT source_file, source_pos FROM t
   WHERE t.waf_name = o.waf_name AND t.sent_at BETWEEN o.started_at AND o.ended_at)) AS requests
FROM o
"""
