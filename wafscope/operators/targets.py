"""Targets under test: list validation, the pre-run health gate and name/URL lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

CONFIGURED_LIST = 1
NOT_AVAILABLE = "N/A"
# Rejection-page sentence that marks a response as blocked whatever its status.
DEFAULT_BLOCK_MARKER = "The requested URL was rejected. Please consult with your administrator."
DEFAULT_BLOCK_STATUSES = (403,)
HEALTH_PROBE = "health"
FUNCTIONAL_PROBE = "functional"
HEALTHY_STATUS = 200

RULES = ["unpaired", "blank_name", "blank_url", "bad_scheme", "duplicate_name", "duplicate_url"]

_BLANK = r"(?U)^\s*$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


class TargetCheckError(RuntimeError):
    """The target list or the targets themselves are not fit for a run."""


def configured_targets(target_lists: DataFrame, list_id: int = CONFIGURED_LIST) -> DataFrame:
    """``(target_pos, waf_name, destination_url)`` of one submitted list."""
    return (target_lists.where(F.col("list_id") == F.lit(list_id))
            .select("target_pos", "waf_name", "destination_url"))


def is_blocked(status: Column, body: Column, statuses=DEFAULT_BLOCK_STATUSES,
               marker: str = DEFAULT_BLOCK_MARKER) -> Column:
    """Blocked when the status is a block status or the body holds the marker
    (case-sensitive).  Never NULL: no status and no body mean "not blocked"."""
    by_status = status.isin(*statuses) if statuses else F.lit(False)
    by_body = F.contains(body, F.lit(marker)) if marker else F.lit(False)
    return F.coalesce(by_status, F.lit(False)) | F.coalesce(by_body, F.lit(False))


def validate_targets(target_lists: DataFrame) -> DataFrame:
    """One row per (list_id, target_pos, rule) that a submitted target breaks.

    A list with no row here is valid.  Blank means empty or Unicode white
    space only; the scheme check trims and lower-cases; duplicates compare
    names and URLs exactly and never count NULLs.
    """
    name, url = F.col("waf_name"), F.col("destination_url")
    same_name = Window.partitionBy("list_id", "waf_name")
    same_url = Window.partitionBy("list_id", "destination_url")
    scheme = F.lower(F.regexp_replace(url, _EDGE_SPACE, ""))
    url_blank = url.rlike(_BLANK)
    broken = {
        "unpaired": name.isNull() | url.isNull(),
        "blank_name": F.coalesce(name.rlike(_BLANK), F.lit(False)),
        "blank_url": F.coalesce(url_blank, F.lit(False)),
        "bad_scheme": url.isNotNull() & ~url_blank
                      & ~(scheme.startswith("http://") | scheme.startswith("https://")),
        "duplicate_name": name.isNotNull() & (F.col("_n_name") > 1),
        "duplicate_url": url.isNotNull() & (F.col("_n_url") > 1),
    }
    flags = F.array(*[F.when(cond, F.lit(rule)) for rule, cond in broken.items()])
    counted = target_lists.withColumns({"_n_name": F.count(F.lit(1)).over(same_name),
                                        "_n_url": F.count(F.lit(1)).over(same_url)})
    return (counted
            .select("list_id", "target_pos", "waf_name", "destination_url",
                    F.explode(F.filter(flags, lambda r: r.isNotNull())).alias("rule"))
            .select("list_id", "target_pos", "rule", "waf_name", "destination_url"))


def require_valid_list(target_lists: DataFrame, list_id: int = CONFIGURED_LIST) -> None:
    """Raise :class:`TargetCheckError` if the list is empty or breaks any rule."""
    one = target_lists.where(F.col("list_id") == F.lit(list_id))
    problems = (validate_targets(one).select("target_pos", "rule")
                .unionByName(one.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0)
                             .select(F.lit(None).cast("int").alias("target_pos"), F.lit("empty").alias("rule"))))
    found = problems.collect()
    if found:
        raise TargetCheckError(f"target list {list_id} is invalid: "
                               + ", ".join(f"{r.target_pos}:{r.rule}" for r in found))


def health_summary(targets: DataFrame, probes: DataFrame, statuses=DEFAULT_BLOCK_STATUSES,
                   marker: str = DEFAULT_BLOCK_MARKER) -> DataFrame:
    """Per configured target: did a benign probe get exactly 200, and was an attack
    probe blocked?  ``all_ok`` is the same in every row: true when all pass."""
    probe, status = F.col("probe"), F.col("status_code")
    checks = probes.groupBy("waf_name").agg(
        F.bool_or(F.coalesce((probe == HEALTH_PROBE) & (status == HEALTHY_STATUS), F.lit(False))).alias("h"),
        F.bool_or((probe == FUNCTIONAL_PROBE) & status.isNotNull()
                  & is_blocked(status, F.col("body"), statuses, marker)).alias("f"))
    joined = targets.join(checks, "waf_name", "left")
    everyone = Window.partitionBy()
    out = joined.select("target_pos", "waf_name", "destination_url",
                        F.coalesce(F.col("h"), F.lit(False)).alias("health_ok"),
                        F.coalesce(F.col("f"), F.lit(False)).alias("functional_ok"))
    return out.withColumn("all_ok", F.bool_and(F.col("health_ok") & F.col("functional_ok")).over(everyone))


def require_healthy(summary: DataFrame) -> None:
    """Raise :class:`TargetCheckError` naming every target that failed a probe."""
    failed = summary.where(~(F.col("health_ok") & F.col("functional_ok"))).select("waf_name").collect()
    if failed:
        raise TargetCheckError("targets failed the health or functional probe: "
                               + ", ".join(str(r.waf_name) for r in failed))


def target_lookup(results: DataFrame, targets: DataFrame) -> DataFrame:
    """Stored (name, URL) pairs resolved against the configured targets, ``N/A`` when unmatched."""
    pairs = results.select("waf_name", "destination_url").distinct()
    by_name = targets.select("waf_name", F.col("destination_url").alias("configured_url"))
    by_url = targets.select("destination_url", F.col("waf_name").alias("configured_name"))
    return (pairs.join(by_name, "waf_name", "left").join(by_url, "destination_url", "left")
            .select("waf_name", "destination_url",
                    F.coalesce("configured_url", F.lit(NOT_AVAILABLE)).alias("configured_url"),
                    F.coalesce("configured_name", F.lit(NOT_AVAILABLE)).alias("configured_name")))


def scored_targets(targets: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Configured targets that have a scorecard row."""
    return (targets.join(scorecard.select("waf_name"), "waf_name", "left_semi")
            .select("target_pos", "waf_name", "destination_url"))


def configured_url(targets: DataFrame, names: DataFrame) -> DataFrame:
    """``names`` plus the configured URL of each name, ``N/A`` when not configured."""
    urls = targets.select("waf_name", F.col("destination_url").alias("_url"))
    return (names.join(urls, "waf_name", "left")
            .withColumn("destination_url", F.coalesce("_url", F.lit(NOT_AVAILABLE))).drop("_url"))


# Unicode white space in DuckDB regular expressions: \s misses \v, U+0085 and the
# separators of category Z.
VALIDATE_TARGETS_SQL = r"""
WITH t AS (
  SELECT *, count(*) OVER (PARTITION BY list_id, waf_name) AS n_name,
    count(*) OVER (PARTITION BY list_id, destination_url) AS n_url
  FROM target_lists),
r AS (
  SELECT list_id, target_pos, 'unpaired' AS rule, waf_name, destination_url FROM t
    WHERE waf_name IS NULL OR destination_url IS NULL
  UNION ALL SELECT list_id, target_pos, 'blank_name', waf_name, destination_url FROM t
    WHERE regexp_matches(waf_name, '^[\s\v\x{85}\p{Z}]*$')
  UNION ALL SELECT list_id, target_pos, 'blank_url', waf_name, destination_url FROM t
    WHERE regexp_matches(destination_url, '^[\s\v\x{85}\p{Z}]*$')
  UNION ALL SELECT list_id, target_pos, 'bad_scheme', waf_name, destination_url FROM t
    WHERE NOT regexp_matches(destination_url, '^[\s\v\x{85}\p{Z}]*$')
      AND NOT (starts_with(lower(regexp_replace(destination_url, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')), 'http://')
               OR starts_with(lower(regexp_replace(destination_url, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')), 'https://'))
  UNION ALL SELECT list_id, target_pos, 'duplicate_name', waf_name, destination_url FROM t
    WHERE waf_name IS NOT NULL AND n_name > 1
  UNION ALL SELECT list_id, target_pos, 'duplicate_url', waf_name, destination_url FROM t
    WHERE destination_url IS NOT NULL AND n_url > 1)
SELECT * FROM r
"""

TARGET_LOOKUP_SQL = """
WITH p AS (SELECT DISTINCT waf_name, destination_url FROM stored_results),
t AS (SELECT * FROM target_lists WHERE list_id = 1)
SELECT p.waf_name, p.destination_url, coalesce(a.destination_url, 'N/A') AS configured_url,
  coalesce(b.waf_name, 'N/A') AS configured_name
FROM p LEFT JOIN t a ON a.waf_name = p.waf_name LEFT JOIN t b ON b.destination_url = p.destination_url
"""

HEALTH_SUMMARY_SQL = """
WITH t AS (SELECT target_pos, waf_name, destination_url FROM target_lists WHERE list_id = 1),
p AS (
  SELECT waf_name,
    bool_or(coalesce(probe = 'health' AND status_code = 200, false)) AS h,
    bool_or(probe = 'functional' AND status_code IS NOT NULL AND (status_code = 403
      OR coalesce(contains(body, 'The requested URL was rejected. Please consult with your administrator.'), false))) AS f
  FROM probe_log GROUP BY waf_name),
j AS (SELECT t.*, coalesce(p.h, false) AS health_ok, coalesce(p.f, false) AS functional_ok
      FROM t LEFT JOIN p USING (waf_name))
SELECT *, bool_and(health_ok AND functional_ok) OVER () AS all_ok FROM j
"""

def _scored_targets_sql() -> str:
    from wafscope.operators.metrics import SCORECARD_SQL
    return f"""
WITH sc AS ({SCORECARD_SQL})
SELECT target_pos, waf_name, destination_url FROM target_lists
WHERE list_id = 1 AND waf_name IN (SELECT waf_name FROM sc)
"""


SCORED_TARGETS_SQL = _scored_targets_sql()
