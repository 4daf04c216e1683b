"""Example requests per target for the report: one per test, short distinct URLs.

A candidate is chosen when it comes first, in the order (URL length, URL,
test name, tie-break columns), both among its target's candidates with the
same URL and among those with the same test.  The two conditions are
independent: a test whose best row loses its URL to another test gets no
example at all.  The first ``k`` chosen tests by name are reported.

Both "first" conditions are computed as ``min(struct(order key))`` aggregates,
which Spark combines map-side before the shuffle.  A window partitioned by
test or URL would pull a whole hot test (one test can hold a large share of
all rows) or a URL shared by many files (``/``) into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from wafscope.operators.common import LEGITIMATE, MALICIOUS, distinct_projection, materialize

DEFAULT_K = 7
DEFAULT_HEADER_LIMIT = 800
MIN_LEGITIMATE_URL_LENGTH = 5

SAMPLE_KINDS = {
    # outcome: (class, blocked)
    "TP": (MALICIOUS, True),
    "FN": (MALICIOUS, False),
    "FP": (LEGITIMATE, True),
    "TN": (LEGITIMATE, False),
}


def header_length(results: DataFrame) -> Column:
    """Length of the stored header text, from ``headers_len`` when the table has it."""
    if "headers_len" in results.columns:
        return F.col("headers_len")
    return F.length("headers").cast("bigint")


def _order_key(tie_break: tuple[str, ...]) -> Column:
    return F.struct(F.length("url").alias("url_len"), F.col("url"), F.col("test_name"),
                    *[F.col(c) for c in tie_break])


def choose_examples(candidates: DataFrame, k: int = DEFAULT_K, group: tuple[str, ...] = ("waf_name",),
                    tie_break: tuple[str, ...] = ("test_id",)) -> DataFrame:
    """Chosen examples per ``group``: ``group + (position, test_name, url, test_id)``.

    ``candidates`` holds at least ``group``, ``test_name``, ``url``,
    ``test_id`` and the ``tie_break`` columns.
    """
    g = list(group)
    keyed = candidates.where(F.col("url").isNotNull()).select(*g, "url", "test_name", "test_id",
                              _order_key(tie_break).alias("key"),
                              F.col("test_id").alias("_test_id"))
    # First row of every test and of every URL, from one scan: a grouping-sets
    # aggregate whose minima are combined map-side, so neither a hot test nor
    # a URL shared by many tests (such as "/") meets row by row in one task.
    best = (keyed.groupingSets([[*g, "test_name"], [*g, "url"]], *g, "test_name", "url")
            .agg(F.min(F.struct("key", "_test_id")).alias("best"))
            .select(*g, "best.*"))
    # A key names its test and its URL, so it wins at most once at each level:
    # two wins are a win at both.
    chosen = (best.groupBy(*g, "key").agg(F.count(F.lit(1)).alias("wins"), F.min("_test_id").alias("test_id"))
              .where(F.col("wins") == F.lit(2))
              .select(*g, F.col("key.test_name").alias("test_name"), F.col("key.url").alias("url"), "test_id"))
    order = Window.partitionBy(*g).orderBy(F.col("test_name"))
    ranked = chosen.withColumn("position", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("position") <= F.lit(k)).select(*g, "position", "test_name", "url", "test_id")


def _outcome(kinds: dict[str, tuple[str, bool]]) -> Column:
    expr = None
    for outcome, (cls, blocked) in kinds.items():
        cond = (F.col("dataset_type") == F.lit(cls)) & (F.col("is_blocked") == F.lit(blocked))
        expr = F.when(cond, F.lit(outcome)) if expr is None else expr.when(cond, F.lit(outcome))
    return expr


def examples(results: DataFrame, kinds: list[str] | None = None, k: int = DEFAULT_K,
             limit: int = DEFAULT_HEADER_LIMIT, tie_break: tuple[str, ...] = ("test_id",)) -> DataFrame:
    """Example lists of the requested outcomes (default all four) in one pass.

    ``(waf_name, outcome, position, test_name, url, test_id, header_limit)``;
    ``header_limit`` is NULL for attack outcomes.

    Attack candidates are GETs of the class with the outcome's verdict, any
    status.  Legitimate candidates also need a URL over five characters and
    a header text shorter than the limit.  When fewer than ``k`` legitimate
    examples result for a target and outcome, they are recomputed with twice
    the limit, which replaces them even if it yields fewer.  Every candidate
    is tagged with each limit it passes, so both limits and all outcomes are
    decided by the same aggregates.
    """
    wanted = {o: SAMPLE_KINDS[o] for o in (kinds or list(SAMPLE_KINDS))}
    classes = sorted({cls for cls, _ in wanted.values()})
    hlen = header_length(results)
    base = results.where((F.col("method") == "GET") & F.col("dataset_type").isin(*classes))
    tagged = base.withColumn("outcome", _outcome(wanted)).where(F.col("outcome").isNotNull())
    legit = F.col("dataset_type") == LEGITIMATE
    limits = F.array(F.lit(limit), F.lit(2 * limit))
    passes = F.when(~legit, F.array(F.lit(0))).when(
        F.length("url") > F.lit(MIN_LEGITIMATE_URL_LENGTH), F.filter(limits, lambda lim: hlen < lim)
    ).otherwise(F.array().cast("array<int>"))
    tagged = tagged.withColumn("header_limit", F.explode(passes))
    chosen = choose_examples(tagged, k, group=("waf_name", "outcome", "header_limit"), tie_break=tie_break)
    # Per target and outcome: the first limit if it gave k examples, else the
    # doubled one.  A window over the chosen rows (at most 2k per target and
    # outcome) decides without joining them to themselves.
    per_kind = Window.partitionBy("waf_name", "outcome")
    first_count = F.count_if(F.col("header_limit") == F.lit(limit)).over(per_kind)
    top = F.max("header_limit").over(per_kind)
    use = (F.when(top == F.lit(0), F.lit(0)).when(first_count >= F.lit(k), F.lit(limit))
           .otherwise(F.lit(2 * limit)))
    kept = chosen.withColumn("_use", use).where(F.col("header_limit") == F.col("_use"))
    return kept.select("waf_name", "outcome", "position", "test_name", "url", "test_id",
                       F.when(F.col("header_limit") > 0, F.col("header_limit").cast("int")).alias("header_limit"))


ATTACK_COLUMNS = ["waf_name", "position", "test_name", "url", "test_id"]
LEGITIMATE_COLUMNS = ATTACK_COLUMNS + ["header_limit"]


def true_positive_samples(results: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Blocked malicious GETs: one per test, short distinct URLs."""
    return examples(results, ["TP"], k).select(*ATTACK_COLUMNS)


def false_negative_samples(results: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Malicious GETs that got through, unanswered ones included."""
    return examples(results, ["FN"], k).select(*ATTACK_COLUMNS)


def false_positive_samples(results: DataFrame, k: int = DEFAULT_K, limit: int = DEFAULT_HEADER_LIMIT) -> DataFrame:
    """Legitimate GETs that were blocked, with the header-length fallback."""
    return examples(results, ["FP"], k, limit).select(*LEGITIMATE_COLUMNS)


def true_negative_samples(results: DataFrame, k: int = DEFAULT_K, limit: int = DEFAULT_HEADER_LIMIT) -> DataFrame:
    """Legitimate GETs that were allowed, unanswered ones included, with the fallback."""
    return examples(results, ["TN"], k, limit).select(*LEGITIMATE_COLUMNS)


def all_samples(results: DataFrame, k: int = DEFAULT_K, limit: int = DEFAULT_HEADER_LIMIT,
                tie_break: tuple[str, ...] = ("test_id",)) -> DataFrame:
    """The four example lists in one table with an ``outcome`` column."""
    return examples(results, None, k, limit, tie_break).drop("header_limit")


def sample_details(results: DataFrame, k: int = DEFAULT_K, limit: int = DEFAULT_HEADER_LIMIT) -> DataFrame:
    """The full stored rows behind every example, so a reader can inspect them.

    The examples are a few rows per target; the results table is filtered by
    a broadcast semi-join against them before anything is deduplicated, so
    only the matching rows move.
    """
    samples = all_samples(results, k, limit)
    kinds = F.create_map(*[x for outcome, (cls, _) in SAMPLE_KINDS.items() for x in (F.lit(outcome), F.lit(cls))])
    # Two joins read these few rows; written once, they cost one scan of the results.
    keys = materialize(samples.select("outcome", "position", "waf_name", "test_name", "test_id",
                                      kinds[F.col("outcome")].alias("dataset_type")))
    join_keys = ["waf_name", "test_name", "test_id", "dataset_type"]
    cols = ["waf_name", "dataset_type", "test_name", "test_id", "method", "url", "headers", "data",
            "response_status_code", "is_blocked", "category", "recorded_at"]
    # At most 4 * k example keys per target: broadcast them, so the results
    # table is filtered where it is read and a hot test never meets in one task.
    matched = results.join(F.broadcast(keys.select(*join_keys)), join_keys, "left_semi")
    rows = distinct_projection(matched, cols, exact=True)
    return keys.join(rows, join_keys, "inner").select("outcome", "position", *cols)


def sample_candidates(results: DataFrame, header_limit: int = DEFAULT_HEADER_LIMIT) -> DataFrame:
    """Distinct rows that may serve as examples, before any ranking."""
    hlen = F.length("headers").cast("bigint")
    keep = (F.col("method") == "GET") & (
        (F.col("dataset_type") == MALICIOUS)
        | ((F.col("dataset_type") == LEGITIMATE) & (F.length("url") > F.lit(MIN_LEGITIMATE_URL_LENGTH))
           & (hlen < F.lit(header_limit))))
    cols = ["waf_name", "dataset_type", "test_name", "test_id", "url", "is_blocked", "response_status_code"]
    return distinct_projection(results.where(keep), [*cols, hlen.alias("headers_len")])


# Reference SQL (DuckDB): the two independent ranks of the example rules, written
# as windows.  {cls}, {blocked}, {extra} and {k} are filled in per outcome.
_SAMPLES_SQL = """
WITH c AS (
  SELECT DISTINCT waf_name, test_name, url, test_id FROM stored_results
  WHERE dataset_type = '{cls}' AND method = 'GET' AND is_blocked = {blocked} {extra}),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY waf_name, url ORDER BY length(url), url, test_name, test_id) AS by_url,
    row_number() OVER (PARTITION BY waf_name, test_name ORDER BY length(url), url, test_name, test_id) AS by_test
  FROM c),
w AS (SELECT *, row_number() OVER (PARTITION BY waf_name ORDER BY test_name) AS position
      FROM r WHERE by_url = 1 AND by_test = 1)
SELECT waf_name, CAST(position AS INTEGER) AS position, test_name, url, test_id {limit_col}
FROM w WHERE position <= {k}
"""


def _legit_sql(blocked: str, k: int = DEFAULT_K, limit: int = DEFAULT_HEADER_LIMIT) -> str:
    def at(lim: int) -> str:
        return _SAMPLES_SQL.format(
            cls=LEGITIMATE, blocked=blocked, k=k, limit_col=f", {lim} AS header_limit",
            extra=f"AND length(url) > 5 AND length(headers) < {lim}")
    return f"""
WITH a AS ({at(limit)}), b AS ({at(2 * limit)}),
n AS (SELECT waf_name, count(*) AS n FROM a GROUP BY waf_name)
SELECT a.* FROM a JOIN n USING (waf_name) WHERE n.n >= {k}
UNION ALL
SELECT b.* FROM b LEFT JOIN n USING (waf_name) WHERE coalesce(n.n, 0) < {k}
"""


TRUE_POSITIVE_SAMPLES_SQL = _SAMPLES_SQL.format(cls=MALICIOUS, blocked="true", extra="", k=DEFAULT_K, limit_col="")
FALSE_NEGATIVE_SAMPLES_SQL = _SAMPLES_SQL.format(cls=MALICIOUS, blocked="false", extra="", k=DEFAULT_K, limit_col="")
FALSE_POSITIVE_SAMPLES_SQL = _legit_sql("true")
TRUE_NEGATIVE_SAMPLES_SQL = _legit_sql("false")

SAMPLE_CANDIDATES_SQL = """
SELECT waf_name, dataset_type, test_name, test_id, url, is_blocked, response_status_code,
  CAST(length(headers) AS BIGINT) AS headers_len
FROM (SELECT DISTINCT * FROM stored_results)
WHERE method = 'GET' AND (dataset_type = 'Malicious'
  OR (dataset_type = 'Legitimate' AND length(url) > 5 AND length(headers) < 800))
"""

SAMPLE_DETAILS_SQL = f"""
WITH s AS (
  SELECT 'TP' AS outcome, waf_name, position, test_name, test_id, 'Malicious' AS cls
    FROM ({TRUE_POSITIVE_SAMPLES_SQL})
  UNION ALL SELECT 'FN', waf_name, position, test_name, test_id, 'Malicious' FROM ({FALSE_NEGATIVE_SAMPLES_SQL})
  UNION ALL SELECT 'FP', waf_name, position, test_name, test_id, 'Legitimate' FROM ({FALSE_POSITIVE_SAMPLES_SQL})
  UNION ALL SELECT 'TN', waf_name, position, test_name, test_id, 'Legitimate' FROM ({TRUE_NEGATIVE_SAMPLES_SQL})),
d AS (SELECT DISTINCT * FROM stored_results)
SELECT s.outcome, s.position, d.waf_name, d.dataset_type, d.test_name, d.test_id, d.method, d.url, d.headers,
  d.data, d.response_status_code, d.is_blocked, d.category, d.recorded_at
FROM s JOIN d ON d.waf_name = s.waf_name AND d.test_name = s.test_name AND d.test_id = s.test_id
  AND d.dataset_type = s.cls
"""
