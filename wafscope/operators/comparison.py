"""Comparison of measured targets with published results: tables, ranks, grades, labels.

Everything here works on the scorecard (one row per measured target) and the
published scores (one row per published name), so every input is small.
Windows without a partition key are used only on those one-row-per-target
tables.  Pairing each measured target's report with every comparison row
explodes a collected array of the comparison rows, whose size is the number
of targets plus published names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from wafscope.functions import scores as S
from wafscope.functions.text import display_name, product_and_profile

METRICS = ["fpr", "fnr", "tpr", "tnr", "ba"]
ERROR_METRICS = {"fpr", "fnr"}
LABEL_METRICS = ["tpr", "tnr", "ba"]
DEFAULT_TOP = 4


def comparison_table(scorecard: DataFrame, published: DataFrame | None, include_published: bool = True) -> DataFrame:
    """Measured rows (rounded scores) followed by published rows (as published).

    ``row_index`` is 0-based: measured rows in scorecard order, then published
    rows in file order.  A name in both keeps both rows.
    """
    measured = scorecard.select("waf_name", F.lit(False).alias("is_pre_tested"), *METRICS,
                                F.col("position").cast("long").alias("_order"))
    rows = measured
    if include_published and published is not None:
        pub = published.select("waf_name", F.lit(True).alias("is_pre_tested"),
                               F.lit(None).cast("double").alias("fpr"), F.lit(None).cast("double").alias("fnr"),
                               "tpr", "tnr", "ba", F.col("file_pos").cast("long").alias("_order"))
        rows = measured.unionByName(pub)
    order = Window.orderBy(F.col("is_pre_tested"), F.col("_order"))
    return rows.withColumn("row_index", (F.row_number().over(order) - 1).cast("int")).drop("_order")


def metric_leaderboard(scorecard: DataFrame) -> DataFrame:
    """Every measured target ranked on each metric, worst first.

    Error rates rank by value descending, success rates ascending; equal
    values put the later scorecard row first.
    """
    long = scorecard.select("waf_name", "position", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])).alias("m"))
    long = long.select("waf_name", F.col("position").alias("_sc_pos"), "m.metric", "m.value")
    worst_first = F.when(F.col("metric").isin(*ERROR_METRICS), -F.col("value")).otherwise(F.col("value"))
    order = Window.partitionBy("metric").orderBy(worst_first.asc(), F.col("_sc_pos").desc())
    return long.select("metric", F.row_number().over(order).cast("int").alias("position"),
                       "waf_name", "value")


def comparison_order(comparison: DataFrame) -> DataFrame:
    """Bar chart order: balanced accuracy ascending, later row first on ties."""
    order = Window.orderBy(F.col("ba").asc(), F.col("row_index").desc())
    return comparison.select("waf_name", "is_pre_tested", "ba",
                             F.row_number().over(order).cast("int").alias("position"))


def top_targets(comparison: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """Measured targets by balanced accuracy, best first; the first ``k`` are singled out."""
    measured = comparison.where(~F.col("is_pre_tested"))
    order = Window.orderBy(F.col("ba").desc(), F.col("row_index").asc())
    ranked = measured.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("waf_name", "rank", (F.col("rank") <= F.lit(k)).alias("is_top"))


def _report_pairs(scorecard: DataFrame, comparison: DataFrame) -> DataFrame:
    """Each measured target (``report_for``) with every comparison row."""
    rows = comparison.select(F.collect_list(F.struct(*comparison.columns))).scalar()
    return (scorecard.select(F.col("waf_name").alias("report_for"))
            .select("report_for", F.explode(rows).alias("r"))
            .select("report_for", "r.*"))


def comparison_roles(scorecard: DataFrame, comparison: DataFrame) -> DataFrame:
    """Tag every comparison row, per report, as current, another measured target, or baseline."""
    pairs = _report_pairs(scorecard, comparison)
    role = (F.when(F.col("is_pre_tested"), F.lit("baseline"))
            .when(F.col("waf_name") == F.col("report_for"), F.lit("current"))
            .otherwise(F.lit("measured")))
    return pairs.select("report_for", "waf_name", "is_pre_tested", role.alias("role"))


def display_names(scorecard: DataFrame, comparison: DataFrame) -> DataFrame:
    """Names as each report's comparison chart shows them."""
    pairs = _report_pairs(scorecard, comparison)
    current = ~F.col("is_pre_tested") & (F.col("waf_name") == F.col("report_for"))
    return pairs.select("report_for", "waf_name", "is_pre_tested",
                        display_name(F.col("waf_name"), current).alias("display_name"))


def score_grades(scorecard: DataFrame) -> DataFrame:
    """Grade of each rounded score; error rates graded on their complement."""
    return scorecard.select(
        "waf_name",
        S.score_grade(F.col("tpr")).alias("tpr_grade"),
        S.score_grade(F.col("tnr")).alias("tnr_grade"),
        S.score_grade(F.col("fpr"), inverted=True).alias("fpr_grade"),
        S.score_grade(F.col("fnr"), inverted=True).alias("fnr_grade"),
        S.score_grade(F.col("ba")).alias("ba_grade"))


def score_labels(comparison: DataFrame) -> DataFrame:
    """TPR, TNR and BA of every comparison row cut down to one decimal, with chart text."""
    long = comparison.select("waf_name", "is_pre_tested", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("v")) for m in LABEL_METRICS])).alias("m"))
    value = S.truncate_score(F.col("m.v"))
    return long.select("waf_name", "is_pre_tested", F.col("m.metric").alias("metric"),
                       value.alias("value"), S.score_label(value).alias("label"))


def coverage_chart_rows(attack: DataFrame, legitimate: DataFrame) -> DataFrame:
    """Truncated coverage, its label and its colour band for every bar of the coverage charts.

    A whole number is labelled without decimals.
    """
    columns = ["waf_name", "category", "position", "rate"]
    rows = (attack.select(F.lit("attack").alias("kind"), *columns)
            .unionByName(legitimate.select(F.lit("legitimate").alias("kind"), *columns)))
    truncated = F.col("truncated")
    whole = truncated == F.floor(truncated)
    return (rows.withColumn("truncated", S.truncate_score(F.col("rate")))
            .select("kind", "waf_name", "category", "position", "truncated",
                    F.when(whole, F.format_string("%.0f", truncated)).otherwise(F.format_string("%.1f", truncated))
                    .alias("label"), S.coverage_band(truncated).alias("band")))


def coverage_bands(attack: DataFrame, legitimate: DataFrame) -> DataFrame:
    """Colour band (1..18) of every category coverage value."""
    rows = (attack.select(F.lit("attack").alias("kind"), "waf_name", "category", "rate")
            .unionByName(legitimate.select(F.lit("legitimate").alias("kind"), "waf_name", "category", "rate")))
    truncated = S.truncate_score(F.col("rate"))
    return rows.select("kind", "waf_name", "category", truncated.alias("truncated"),
                       S.coverage_band(truncated).alias("band"))


def quality_zones(comparison: DataFrame) -> DataFrame:
    """Chart position of every compared firewall and the quality square it reaches."""
    return comparison.select("waf_name", "is_pre_tested",
                             S.chart_x(F.col("tnr")).alias("x"), S.chart_y(F.col("tpr")).alias("y"),
                             S.quality_zone(F.col("tpr"), F.col("tnr")).alias("zone"))


def product_profiles(published: DataFrame) -> DataFrame:
    """Split published names into product and profile at the first `` - ``."""
    product, profile = product_and_profile(F.col("waf_name"))
    return published.select("waf_name", product.alias("product"), profile.alias("profile"))


# Verdict and advice per balanced-accuracy grade, and one sentence per TPR and
# per TNR grade for the explanation.  The wording is this library's own.
VERDICTS = {
    "excellent": ("Excellent protection",
                  "Keep the current policy and re-run the benchmark after every rule update."),
    "good": ("Good protection",
             "Review the missed attack families and the blocked sites before tightening rules."),
    "normal": ("Adequate protection",
               "Tune the policy: both missed attacks and blocked legitimate traffic need attention."),
    "poor": ("Weak protection",
             "Rework the policy; a large share of traffic is misjudged."),
    "bad": ("Ineffective protection",
            "Treat the firewall as unprotective until its configuration is rebuilt and re-tested."),
}
TPR_SENTENCES = {
    "excellent": "Nearly every attack request was blocked.",
    "good": "Most attack requests were blocked.",
    "normal": "A noticeable share of attack requests got through.",
    "poor": "Many attack requests got through.",
    "bad": "Most attack requests got through.",
}
TNR_SENTENCES = {
    "excellent": "Legitimate traffic was almost never blocked.",
    "good": "Legitimate traffic was rarely blocked.",
    "normal": "Some legitimate traffic was blocked.",
    "poor": "Legitimate traffic was often blocked.",
    "bad": "Most legitimate traffic was blocked.",
}


def _lookup(table: dict[str, str], key) -> F.Column:
    return F.create_map(*[F.lit(x) for kv in table.items() for x in kv])[key]


def assessments(grades: DataFrame) -> DataFrame:
    """Verdict, advice and explanation for each measured target, from its grades."""
    verdict = {g: v for g, (v, _) in VERDICTS.items()}
    advice = {g: a for g, (_, a) in VERDICTS.items()}
    return grades.select(
        "waf_name", F.col("ba_grade").alias("grade"),
        _lookup(verdict, F.col("ba_grade")).alias("verdict"),
        _lookup(advice, F.col("ba_grade")).alias("advice"),
        F.concat_ws(" ", _lookup(TPR_SENTENCES, F.col("tpr_grade")),
                    _lookup(TNR_SENTENCES, F.col("tnr_grade"))).alias("explanation"))


# Reference SQL (DuckDB) for the parts that need no published scores.
def _with_scorecard(body: str) -> str:
    from wafscope.operators.metrics import SCORECARD_SQL
    return f"WITH sc AS ({SCORECARD_SQL})\n{body}"


_GRADE_SQL = ("CASE WHEN {v} IS NULL THEN NULL WHEN {v} >= 95 THEN 'excellent' WHEN {v} >= 90 THEN 'good' "
              "WHEN {v} >= 80 THEN 'normal' WHEN {v} >= 60 THEN 'poor' ELSE 'bad' END")

SCORE_GRADES_SQL = _with_scorecard(f"""
SELECT waf_name, {_GRADE_SQL.format(v='tpr')} AS tpr_grade, {_GRADE_SQL.format(v='tnr')} AS tnr_grade,
  {_GRADE_SQL.format(v='(100 - fpr)')} AS fpr_grade, {_GRADE_SQL.format(v='(100 - fnr)')} AS fnr_grade,
  {_GRADE_SQL.format(v='ba')} AS ba_grade
FROM sc
""")

METRIC_LEADERBOARD_SQL = _with_scorecard("""
, l AS (
  SELECT 'fpr' AS metric, waf_name, position, fpr AS value, -fpr AS k FROM sc
  UNION ALL SELECT 'fnr', waf_name, position, fnr, -fnr FROM sc
  UNION ALL SELECT 'tpr', waf_name, position, tpr, tpr FROM sc
  UNION ALL SELECT 'tnr', waf_name, position, tnr, tnr FROM sc
  UNION ALL SELECT 'ba', waf_name, position, ba, ba FROM sc)
SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY k, position DESC) AS INTEGER) AS position,
  waf_name, value
FROM l
""")

TOP_TARGETS_SQL = _with_scorecard("""
SELECT waf_name, CAST(row_number() OVER (ORDER BY ba DESC, position) AS INTEGER) AS rank,
  row_number() OVER (ORDER BY ba DESC, position) <= 4 AS is_top
FROM sc
""")

COVERAGE_BANDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM stored_results),
c AS (
  SELECT 'attack' AS kind, waf_name, category, count_if(is_blocked)::DOUBLE / count(*) * 100 AS rate
  FROM d WHERE dataset_type = 'Malicious' GROUP BY ALL
  UNION ALL
  SELECT 'legitimate', waf_name, category, count_if(NOT is_blocked)::DOUBLE / count(*) * 100
  FROM d WHERE dataset_type = 'Legitimate' GROUP BY ALL),
t AS (SELECT kind, waf_name, category, floor(rate * 10) / 10 AS truncated FROM c)
SELECT *, CAST(len(list_filter([0, 10, 20, 30, 40, 50, 60, 64, 68, 72, 76, 80, 83, 86, 90, 92.5, 95, 97.5],
                               lambda b: b <= truncated)) AS INTEGER) AS band
FROM t
"""


def _with_published(body: str) -> str:
    from wafscope.operators.metrics import SCORECARD_SQL
    from wafscope.sources.config_docs import PUBLISHED_SCORES_SQL
    return f"""
WITH sc AS ({SCORECARD_SQL}), pub AS ({PUBLISHED_SCORES_SQL}),
ct AS (
  SELECT waf_name, false AS is_pre_tested, fpr, fnr, tpr, tnr, ba, CAST(position - 1 AS INTEGER) AS row_index
  FROM sc
  UNION ALL
  SELECT waf_name, true, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), tpr, tnr, ba,
    CAST((SELECT count(*) FROM sc) + file_pos AS INTEGER)
  FROM pub)
{body}"""


COMPARISON_TABLE_SQL = _with_published("SELECT * FROM ct")

COMPARISON_ORDER_SQL = _with_published("""
SELECT waf_name, is_pre_tested, ba,
  CAST(row_number() OVER (ORDER BY ba, row_index DESC) AS INTEGER) AS position
FROM ct""")

QUALITY_ZONES_SQL = _with_published("""
SELECT waf_name, is_pre_tested, CASE WHEN tnr IS NOT NULL THEN greatest(tnr, 40.0) END AS x,
  CASE WHEN tpr IS NOT NULL THEN greatest(tpr, 10.0) END AS y,
  CASE WHEN tpr IS NULL OR tnr IS NULL THEN NULL WHEN tpr >= 95 AND tnr >= 95 THEN 95
       WHEN tpr >= 90 AND tnr >= 90 THEN 90 WHEN tpr >= 80 AND tnr >= 80 THEN 80 ELSE 0 END AS zone
FROM ct""")

SCORE_LABELS_SQL = _with_published("""
, l AS (
  SELECT waf_name, is_pre_tested, 'tpr' AS metric, floor(tpr * 10) / 10 AS value FROM ct
  UNION ALL SELECT waf_name, is_pre_tested, 'tnr', floor(tnr * 10) / 10 FROM ct
  UNION ALL SELECT waf_name, is_pre_tested, 'ba', floor(ba * 10) / 10 FROM ct)
SELECT waf_name, is_pre_tested, metric, value,
  CASE WHEN value IS NULL THEN NULL WHEN value = floor(value) THEN CAST(CAST(value AS BIGINT) AS VARCHAR)
       ELSE printf('%.1f', value) END AS label
FROM l""")


def _product_profiles_sql() -> str:
    from wafscope.sources.config_docs import PUBLISHED_SCORES_SQL
    return f"""
WITH pub AS ({PUBLISHED_SCORES_SQL})
SELECT waf_name,
  CASE WHEN strpos(waf_name, ' - ') > 0 THEN substr(waf_name, 1, strpos(waf_name, ' - ') - 1) ELSE waf_name END
    AS product,
  CASE WHEN strpos(waf_name, ' - ') > 0 THEN substr(waf_name, strpos(waf_name, ' - ') + 3) END AS profile
FROM pub
"""


PRODUCT_PROFILES_SQL = _product_profiles_sql()

COMPARISON_ROLES_SQL = _with_published("""
SELECT m.waf_name AS report_for, c.waf_name, c.is_pre_tested,
  CASE WHEN c.is_pre_tested THEN 'baseline' WHEN c.waf_name = m.waf_name THEN 'current' ELSE 'measured' END AS role
FROM sc m CROSS JOIN ct c""")

DISPLAY_NAMES_SQL = _with_published("""
SELECT m.waf_name AS report_for, c.waf_name, c.is_pre_tested,
  CASE WHEN NOT c.is_pre_tested AND c.waf_name = m.waf_name
       THEN '<b>' || CASE WHEN length(c.waf_name) > 38 THEN left(c.waf_name, 35) || '...' ELSE c.waf_name END
            || ' - Your result</b>'
       WHEN length(c.waf_name) > 56 THEN left(c.waf_name, 53) || '...'
       ELSE c.waf_name END AS display_name
FROM sc m CROSS JOIN ct c""")
