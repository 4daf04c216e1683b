"""From recorded traffic to verdicts: resolve retries, classify responses, plan requests.

The attempt log holds every try to send a corpus request to a target.  The
first try (within the retry budget) that got any HTTP answer wins; a request
with no answered try counts as unanswered (status 0, not blocked).  Bodies
are classified on each attempt, map-side, so response texts never enter a
shuffle on the run path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wafscope.functions.text import strip_host
from wafscope.operators.targets import DEFAULT_BLOCK_MARKER, DEFAULT_BLOCK_STATUSES, is_blocked

DEFAULT_MAX_ATTEMPTS = 3
KEY = ["waf_name", "source_file", "source_pos"]
REQUEST_KEY = ["source_file", "source_pos"]


def _counted(attempts: DataFrame, max_attempts: int):
    return (F.col("attempt_no") >= F.lit(1)) & (F.col("attempt_no") <= F.lit(max_attempts)) \
        & F.col("status_code").isNotNull()


def resolve_attempts(attempts: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """One response per (target, request): the lowest counted attempt with a status.

    ``status_code`` is 0 and ``body``/``answered_at`` NULL when no counted
    attempt got an answer.  Repeated identical attempt rows change nothing.
    """
    winner = F.min(F.when(_counted(attempts, max_attempts),
                          F.struct("attempt_no", "status_code", "body")))
    resolved = attempts.groupBy(*KEY).agg(winner.alias("w"))
    return resolved.select(*KEY, F.coalesce(F.col("w.status_code"), F.lit(0)).alias("status_code"),
                           F.col("w.body").alias("body"), F.col("w.attempt_no").alias("answered_at"))


def attempt_verdicts(attempts: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS,
                     statuses=DEFAULT_BLOCK_STATUSES, marker: str = DEFAULT_BLOCK_MARKER) -> DataFrame:
    """Per attempt: the key and, for counted attempts with an answer, ``a = (attempt_no,
    status_code, is_blocked)``.  The body is read here and dropped."""
    return attempts.select(
        *KEY, F.when(_counted(attempts, max_attempts),
                     F.struct("attempt_no", "status_code",
                              ((F.col("status_code") != F.lit(0))
                               & is_blocked(F.col("status_code"), F.col("body"), statuses, marker))
                              .alias("is_blocked"))).alias("a"))


def _winners(per_attempt: DataFrame) -> DataFrame:
    resolved = per_attempt.groupBy(*KEY).agg(F.min("a").alias("w"))
    return resolved.select(*KEY, F.coalesce(F.col("w.status_code"), F.lit(0)).alias("status_code"),
                           F.coalesce(F.col("w.is_blocked"), F.lit(False)).alias("is_blocked"))


def classify_responses(attempts: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS,
                       statuses=DEFAULT_BLOCK_STATUSES, marker: str = DEFAULT_BLOCK_MARKER) -> DataFrame:
    """Resolved responses with ``is_blocked``: a block status or the marker in the body.

    The verdict of every attempt is taken before the shuffle, so only
    ``(attempt_no, status, verdict)`` travels, never the body.  Status 0
    (no answer) is never blocked.
    """
    return _winners(attempt_verdicts(attempts, max_attempts, statuses, marker))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request key; a repeated key is an exact repeat of the row."""
    return requests.dropDuplicates(REQUEST_KEY)


def configured_names(targets: DataFrame) -> DataFrame:
    """Names of the configured targets, broadcast: a target list is a short
    configuration list, and joining on the target name without a broadcast
    would put each target's traffic in one task."""
    return F.broadcast(targets.select("waf_name"))


def target_array(targets: DataFrame):
    """The configured targets as one array value, evaluated once as a scalar subquery.

    Pairing every request with every target explodes this array, so each
    request row is read once and the targets never shuffle.
    """
    return targets.select(F.collect_list(F.struct("target_pos", "waf_name", "destination_url"))).scalar()


def request_plan(requests: DataFrame, targets: DataFrame) -> DataFrame:
    """Every distinct request for every target, with the full URL and without ``Host``.

    The full URL is the target's base URL followed by the request URL,
    verbatim.
    """
    reqs = distinct_requests(requests)
    paired = reqs.select("*", F.explode(target_array(targets)).alias("t"))
    return paired.select("t.waf_name", "t.target_pos", "source_file", "source_pos", "method",
                         F.concat(F.col("t.destination_url"), F.col("url")).alias("full_url"),
                         strip_host(F.col("headers")).alias("headers"), "data")


def verdict_map(attempts: DataFrame, targets: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS,
                statuses=DEFAULT_BLOCK_STATUSES, marker: str = DEFAULT_BLOCK_MARKER) -> DataFrame:
    """Per request key, a map from target name to ``(status_code, is_blocked)``.

    Attempts of unconfigured targets are dropped first.  Grouping by the
    request key lets the wide request rows join the verdicts once, before
    they are multiplied by the number of targets.
    """
    configured = attempts.join(configured_names(targets), "waf_name", "left_semi")
    # One shuffle of the narrow per-attempt rows by request key serves both
    # the per-target winner and the per-request grouping.
    per_attempt = attempt_verdicts(configured, max_attempts, statuses, marker).repartition(*REQUEST_KEY)
    verdicts = _winners(per_attempt)
    return verdicts.groupBy(*REQUEST_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct(
            "waf_name", F.struct("status_code", "is_blocked")))).alias("verdicts"))


def request_verdicts(attempts: DataFrame, requests: DataFrame, targets: DataFrame,
                     max_attempts: int = DEFAULT_MAX_ATTEMPTS, statuses=DEFAULT_BLOCK_STATUSES,
                     marker: str = DEFAULT_BLOCK_MARKER) -> DataFrame:
    """Verdict for every configured target and distinct request; no recorded try means
    status 0, not blocked."""
    keys = distinct_requests(requests.select(*REQUEST_KEY))
    vm = verdict_map(attempts, targets, max_attempts, statuses, marker)
    joined = keys.join(vm, REQUEST_KEY, "left")
    paired = joined.select(*REQUEST_KEY, "verdicts", F.explode(target_array(targets)).alias("t"))
    v = F.col("verdicts")[F.col("t.waf_name")]
    return paired.select(F.col("t.waf_name").alias("waf_name"), *REQUEST_KEY,
                         F.coalesce(v["status_code"], F.lit(0)).alias("status_code"),
                         F.coalesce(v["is_blocked"], F.lit(False)).alias("is_blocked"))


RESOLVE_ATTEMPTS_SQL = """
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY waf_name, source_file, source_pos ORDER BY attempt_no) AS rn
  FROM response_attempts WHERE attempt_no BETWEEN 1 AND 3 AND status_code IS NOT NULL),
w AS (SELECT waf_name, source_file, source_pos, status_code, body, attempt_no AS answered_at FROM c WHERE rn = 1),
k AS (SELECT DISTINCT waf_name, source_file, source_pos FROM response_attempts)
SELECT k.waf_name, k.source_file, k.source_pos, coalesce(w.status_code, 0) AS status_code, w.body,
  w.answered_at
FROM k LEFT JOIN w USING (waf_name, source_file, source_pos)
"""

CLASSIFY_RESPONSES_SQL = f"""
WITH r AS ({RESOLVE_ATTEMPTS_SQL})
SELECT waf_name, source_file, source_pos, status_code,
  status_code <> 0 AND (status_code = 403
    OR coalesce(contains(body, '{DEFAULT_BLOCK_MARKER}'), false)) AS is_blocked
FROM r
"""

REQUEST_VERDICTS_SQL = f"""
WITH v AS ({CLASSIFY_RESPONSES_SQL}),
t AS (SELECT waf_name FROM target_lists WHERE list_id = 1),
k AS (SELECT DISTINCT source_file, source_pos FROM corpus_requests)
SELECT t.waf_name, k.source_file, k.source_pos, coalesce(v.status_code, 0) AS status_code,
  coalesce(v.is_blocked, false) AS is_blocked
FROM t CROSS JOIN k LEFT JOIN v ON v.waf_name = t.waf_name AND v.source_file = k.source_file
  AND v.source_pos = k.source_pos
"""

REQUEST_PLAN_SQL = """
WITH t AS (SELECT target_pos, waf_name, destination_url FROM target_lists WHERE list_id = 1),
r AS (SELECT * FROM corpus_requests QUALIFY row_number() OVER (PARTITION BY source_file, source_pos) = 1)
SELECT t.waf_name, t.target_pos, r.source_file, r.source_pos, r.method, t.destination_url || r.url AS full_url,
  CASE WHEN r.headers IS NOT NULL
       THEN map_from_entries(list_filter(map_entries(r.headers), lambda e: lower(e.key) <> 'host')) END AS headers,
  r.data
FROM t CROSS JOIN r
"""


def _scorecard_over(pairs_sql: str) -> str:
    from wafscope.operators.metrics import scorecard_sql
    rows = f"""(
  SELECT waf_name, regexp_extract(source_file, '([^/]*)/[^/]*$', 1) AS dataset_type,
    status_code AS response_status_code, is_blocked
  FROM ({pairs_sql}))"""
    return scorecard_sql(rows)


# Scorecard of a run over every configured target and distinct request.
FRESH_RUN_SCORECARD_SQL = _scorecard_over(REQUEST_VERDICTS_SQL)

# Scorecard of the pairs of configured targets and corpus requests that have attempts.
LIVE_SCORECARD_SQL = _scorecard_over(f"""
SELECT v.* FROM ({CLASSIFY_RESPONSES_SQL}) v
WHERE v.waf_name IN (SELECT waf_name FROM target_lists WHERE list_id = 1)
  AND (v.source_file, v.source_pos) IN (SELECT source_file, source_pos FROM corpus_requests)""")
