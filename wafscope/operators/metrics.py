"""Detection metrics per target: rates, counts, coverage, confusion matrix.

All metrics come from one small table of counts per (target, class,
category, answered, blocked).  It is built with a single scan of the results
table, so the results are read once however many metrics a report needs, and
only the count table (targets x categories x 4 rows) outlives the scan.

Rows identical in every column count once.  Only the classes ``Malicious``
and ``Legitimate`` are scored; files in nested folders carry another label
and drop out.  Unanswered requests (status 0) are left out of the headline
rates but count everywhere else, where they are "not blocked".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from wafscope.functions.scores import rate, round_score
from wafscope.operators.common import (CLASSES, LEGITIMATE, MALICIOUS, answered,
                                       distinct_projection, materialize, require_rows)

COUNT_KEYS = ["waf_name", "dataset_type", "category", "answered", "is_blocked"]


def outcome_counts(results: DataFrame, assume_distinct: bool = False, exact: bool = False) -> DataFrame:
    """Rows per (waf_name, dataset_type, category, answered, is_blocked) over distinct rows.

    ``assume_distinct`` skips deduplication for tables known to hold each
    row once (a fresh run's output).
    """
    scored = results.where(F.col("dataset_type").isin(*CLASSES))
    cols = [F.col("waf_name"), F.col("dataset_type"), F.col("category"),
            answered(F.col("response_status_code")).alias("answered"), F.col("is_blocked")]
    base = scored.select(*cols) if assume_distinct else distinct_projection(scored, cols, exact=exact)
    return base.groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("rows"))


def answered_only(results: DataFrame) -> DataFrame:
    """Rows that got an HTTP answer (status 0 records no answer)."""
    return results.where(answered(F.col("response_status_code")))


# Display names of result columns in printed reports.
DISPLAY_NAMES = {
    "waf_name": "WAF Name",
    "fpr": "False Positive Rate",
    "fnr": "False Negative Rate",
    "tpr": "True Positive Rate",
    "tnr": "True Negative Rate",
    "ba": "Balanced Accuracy",
    "legitimate_count": "Legitimate Count",
    "malicious_count": "Malicious Count",
}


def report_columns(df: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Rename the columns that have a display name; other columns keep theirs."""
    mapping = names or DISPLAY_NAMES
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def _class_rates(counts: DataFrame) -> DataFrame:
    """Unrounded TPR and TNR per target over answered rows (NULL without rows, 0 without hits)."""
    mal = F.col("dataset_type") == MALICIOUS
    leg = F.col("dataset_type") == LEGITIMATE
    ans = F.col("answered")
    blocked = F.col("is_blocked")
    rows = F.col("rows")
    return counts.groupBy("waf_name").agg(
        rate(F.sum(F.when(mal & ans & blocked, rows).otherwise(0)), F.sum(F.when(mal & ans, rows))).alias("tpr_raw"),
        rate(F.sum(F.when(leg & ans & ~blocked, rows).otherwise(0)), F.sum(F.when(leg & ans, rows))).alias("tnr_raw"))


def scorecard_from_counts(counts: DataFrame) -> DataFrame:
    """FPR, FNR, TPR, TNR and balanced accuracy, each rounded on its own to one decimal.

    A target needs answered rows in both classes.  ``position`` ranks by
    balanced accuracy, best first, ties by name.  The ranking window has no
    partition key because it runs over one row per target.
    """
    r = _class_rates(counts).where(F.col("tpr_raw").isNotNull() & F.col("tnr_raw").isNotNull())
    tpr, tnr = F.col("tpr_raw"), F.col("tnr_raw")
    scored = r.select(
        "waf_name",
        round_score(F.lit(100.0) - tnr).alias("fpr"),
        round_score(F.lit(100.0) - tpr).alias("fnr"),
        round_score(tpr).alias("tpr"),
        round_score(tnr).alias("tnr"),
        round_score((tpr + tnr) / F.lit(2.0)).alias("ba"))
    order = Window.orderBy(F.col("ba").desc(), F.col("waf_name").asc())
    return scored.withColumn("position", F.row_number().over(order).cast("int"))


def scorecard(results: DataFrame, assume_distinct: bool = False, check: bool = True) -> DataFrame:
    """Flagship scorecard of every target, best balanced accuracy first.

    With ``check`` the scorecard (one row per target) is materialised and an
    empty one raises :class:`EmptyResultError`, so the results are scanned once.
    """
    sc = scorecard_from_counts(outcome_counts(results, assume_distinct=assume_distinct))
    if not check:
        return sc
    return require_rows(materialize(sc), "scorecard")


def true_positive_rate(results: DataFrame) -> DataFrame:
    """Unrounded share of answered malicious requests that were blocked, per target."""
    return (_class_rates(outcome_counts(results)).where(F.col("tpr_raw").isNotNull())
            .select("waf_name", F.col("tpr_raw").alias("rate")))


def true_negative_rate(results: DataFrame) -> DataFrame:
    """Unrounded share of answered legitimate requests that were allowed, per target."""
    return (_class_rates(outcome_counts(results)).where(F.col("tnr_raw").isNotNull())
            .select("waf_name", F.col("tnr_raw").alias("rate")))


def class_counts(counts: DataFrame, dataset_type: str, name: str) -> DataFrame:
    """Requests of one class per target, answered or not."""
    return (counts.where(F.col("dataset_type") == dataset_type)
            .groupBy("waf_name").agg(F.sum("rows").cast("bigint").alias(name)))


def legitimate_counts(results: DataFrame) -> DataFrame:
    return class_counts(outcome_counts(results), LEGITIMATE, "legitimate_count")


def malicious_counts(results: DataFrame) -> DataFrame:
    return class_counts(outcome_counts(results), MALICIOUS, "malicious_count")


def coverage_from_counts(counts: DataFrame, dataset_type: str, waf_name: str | None = None) -> DataFrame:
    """Share per (target, category) of malicious rows blocked or legitimate rows allowed.

    All statuses count; an unanswered request is "not blocked".  Categories
    compare exactly and NULL is a category of its own, listed last.
    """
    hit = F.col("is_blocked") if dataset_type == MALICIOUS else ~F.col("is_blocked")
    rows = counts.where(F.col("dataset_type") == dataset_type)
    if waf_name is not None:
        rows = rows.where(F.col("waf_name") == F.lit(waf_name))
    cov = rows.groupBy("waf_name", "category").agg(
        rate(F.sum(F.when(hit, F.col("rows")).otherwise(F.lit(0))), F.sum("rows")).alias("rate"))
    order = Window.partitionBy("waf_name").orderBy(F.col("category").asc_nulls_last())
    return cov.withColumn("position", F.row_number().over(order).cast("int"))


def attack_coverage(results: DataFrame, waf_name: str | None = None) -> DataFrame:
    return coverage_from_counts(outcome_counts(results), MALICIOUS, waf_name)


def legitimate_coverage(results: DataFrame, waf_name: str | None = None) -> DataFrame:
    return coverage_from_counts(outcome_counts(results), LEGITIMATE, waf_name)


def outcome_label():
    """TP/FN for malicious rows blocked/allowed, FP/TN for legitimate rows blocked/allowed."""
    mal = F.col("dataset_type") == MALICIOUS
    blocked = F.col("is_blocked")
    return (F.when(mal & blocked, F.lit("TP")).when(mal, F.lit("FN"))
            .when(blocked, F.lit("FP")).otherwise(F.lit("TN")))


def confusion_matrix_from_counts(counts: DataFrame) -> DataFrame:
    return (counts.groupBy("waf_name", outcome_label().alias("outcome"), "answered")
            .agg(F.sum("rows").cast("bigint").alias("rows")))


def confusion_matrix(results: DataFrame) -> DataFrame:
    """TP, FN, FP and TN counts per target, split by answered and unanswered."""
    return confusion_matrix_from_counts(outcome_counts(results))


def outcome_labels(results: DataFrame) -> DataFrame:
    """Every distinct scored row with its TP/FN/FP/TN label, for export and drill-down."""
    scored = results.where(F.col("dataset_type").isin(*CLASSES))
    cols = ["waf_name", "dataset_type", "test_name", "test_id", "url", "response_status_code"]
    return distinct_projection(scored, [*cols, outcome_label().alias("outcome")])


def status_breakdown(results: DataFrame) -> DataFrame:
    """Rows per (target, class, response status, verdict) over distinct scored rows.

    Shows which statuses a firewall answers with and which of them count as
    blocked: a 406 or 429 without the rejection marker counts as allowed,
    a 200 carrying the marker as blocked, and status 0 is an unanswered request.
    """
    scored = results.where(F.col("dataset_type").isin(*CLASSES))
    cols = ["waf_name", "dataset_type", "response_status_code", "is_blocked"]
    return (distinct_projection(scored, cols).groupBy(*cols)
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


# Reference SQL (DuckDB) over a view named stored_results, used by the tests.
def scorecard_sql(rows: str = "(SELECT DISTINCT * FROM stored_results)") -> str:
    """The scorecard over a relation of distinct result rows (``waf_name``,
    ``dataset_type``, ``response_status_code``, ``is_blocked``)."""
    return f"""
WITH d AS (SELECT * FROM {rows} AS src WHERE response_status_code <> 0),
r AS (
  SELECT waf_name,
    count_if(dataset_type = 'Malicious' AND is_blocked)::DOUBLE
      / nullif(count_if(dataset_type = 'Malicious'), 0) * 100 AS tpr,
    count_if(dataset_type = 'Legitimate' AND NOT is_blocked)::DOUBLE
      / nullif(count_if(dataset_type = 'Legitimate'), 0) * 100 AS tnr
  FROM d GROUP BY waf_name),
s AS (
  SELECT waf_name, round((100 - tnr) * 10) / 10 AS fpr, round((100 - tpr) * 10) / 10 AS fnr,
    round(tpr * 10) / 10 AS tpr, round(tnr * 10) / 10 AS tnr, round((tpr + tnr) / 2 * 10) / 10 AS ba
  FROM r WHERE tpr IS NOT NULL AND tnr IS NOT NULL)
SELECT *, CAST(row_number() OVER (ORDER BY ba DESC, waf_name) AS INTEGER) AS position FROM s
"""


SCORECARD_SQL = scorecard_sql()

TRUE_POSITIVE_RATE_SQL = """
SELECT waf_name, count_if(is_blocked)::DOUBLE / count(*) * 100 AS rate
FROM (SELECT DISTINCT * FROM stored_results)
WHERE dataset_type = 'Malicious' AND response_status_code <> 0
GROUP BY waf_name
"""

TRUE_NEGATIVE_RATE_SQL = """
SELECT waf_name, count_if(NOT is_blocked)::DOUBLE / count(*) * 100 AS rate
FROM (SELECT DISTINCT * FROM stored_results)
WHERE dataset_type = 'Legitimate' AND response_status_code <> 0
GROUP BY waf_name
"""

LEGITIMATE_COUNTS_SQL = """
SELECT waf_name, CAST(count(*) AS BIGINT) AS legitimate_count
FROM (SELECT DISTINCT * FROM stored_results) WHERE dataset_type = 'Legitimate' GROUP BY waf_name
"""

MALICIOUS_COUNTS_SQL = """
SELECT waf_name, CAST(count(*) AS BIGINT) AS malicious_count
FROM (SELECT DISTINCT * FROM stored_results) WHERE dataset_type = 'Malicious' GROUP BY waf_name
"""

ATTACK_COVERAGE_SQL = """
SELECT waf_name, category, count_if(is_blocked)::DOUBLE / count(*) * 100 AS rate,
  CAST(row_number() OVER (PARTITION BY waf_name ORDER BY category ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT DISTINCT * FROM stored_results) WHERE dataset_type = 'Malicious'
GROUP BY waf_name, category
"""

LEGITIMATE_COVERAGE_SQL = """
SELECT waf_name, category, count_if(NOT is_blocked)::DOUBLE / count(*) * 100 AS rate,
  CAST(row_number() OVER (PARTITION BY waf_name ORDER BY category ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT DISTINCT * FROM stored_results) WHERE dataset_type = 'Legitimate'
GROUP BY waf_name, category
"""

CONFUSION_MATRIX_SQL = """
SELECT waf_name,
  CASE WHEN dataset_type = 'Malicious' AND is_blocked THEN 'TP' WHEN dataset_type = 'Malicious' THEN 'FN'
       WHEN is_blocked THEN 'FP' ELSE 'TN' END AS outcome,
  response_status_code <> 0 AS answered, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM stored_results) WHERE dataset_type IN ('Malicious', 'Legitimate')
GROUP BY ALL
"""

OUTCOME_LABELS_SQL = """
SELECT waf_name, dataset_type, test_name, test_id, url, response_status_code,
  CASE WHEN dataset_type = 'Malicious' AND is_blocked THEN 'TP' WHEN dataset_type = 'Malicious' THEN 'FN'
       WHEN is_blocked THEN 'FP' ELSE 'TN' END AS outcome
FROM (SELECT DISTINCT * FROM stored_results) WHERE dataset_type IN ('Malicious', 'Legitimate')
"""

STATUS_BREAKDOWN_SQL = """
SELECT waf_name, dataset_type, response_status_code, is_blocked, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM stored_results) WHERE dataset_type IN ('Malicious', 'Legitimate')
GROUP BY ALL
"""
