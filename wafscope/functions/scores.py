"""Rounding, grading and banding of percentage scores."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Grade thresholds, highest first: a score at or above the bound earns the name.
GRADE_BOUNDS = [(95.0, "excellent"), (90.0, "good"), (80.0, "normal"), (60.0, "poor")]
LOWEST_GRADE = "bad"
GRADES = [name for _, name in GRADE_BOUNDS] + [LOWEST_GRADE]

# Lower bounds of the 18 colour bands used for category coverage charts.
COVERAGE_BAND_BOUNDS = [0, 10, 20, 30, 40, 50, 60, 64, 68, 72, 76, 80, 83, 86, 90, 92.5, 95, 97.5]

# Nested quality squares of the detection-versus-security chart, largest bound first.
QUALITY_SQUARES = [95, 90, 80]
CHART_MIN_TNR = 40.0
CHART_MIN_TPR = 10.0


def rate(hits: Column, total: Column) -> Column:
    """Percentage ``hits / total * 100`` in double arithmetic; NULL when total is 0."""
    return F.try_divide(hits.cast("double"), total.cast("double")) * F.lit(100.0)


def round_score(value: Column) -> Column:
    """One decimal, halves away from zero, by rounding ten times the value.

    ``round(x, 1)`` works on the decimal text of ``x`` and can round the other
    way for values such as 61.45 stored as 61.4999...; scaling first keeps the
    behaviour of rounding the double itself.
    """
    return F.round(value * F.lit(10.0)) / F.lit(10.0)


def truncate_score(value: Column) -> Column:
    """The largest multiple of 0.1 not above ``value``: ``floor(10 v) / 10``."""
    return F.floor(value * F.lit(10.0)).cast("double") / F.lit(10.0)


def score_label(truncated: Column) -> Column:
    """Chart text of a truncated score: one decimal, or none for whole numbers."""
    whole = truncated == F.floor(truncated)
    return (F.when(truncated.isNull(), F.lit(None).cast("string"))
            .when(whole, F.floor(truncated).cast("string"))
            .otherwise(F.format_string("%.1f", truncated)))


def score_grade(value: Column, inverted: bool = False) -> Column:
    """Grade name of a score; error rates (``inverted``) are graded on ``100 - v``."""
    v = (F.lit(100.0) - value) if inverted else value
    expr = None
    for bound, name in GRADE_BOUNDS:
        cond = v >= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(LOWEST_GRADE)))


def coverage_band(truncated: Column) -> Column:
    """Band 1..18: how many band lower bounds are at most the truncated value."""
    bounds = F.array(*[F.lit(float(b)) for b in COVERAGE_BAND_BOUNDS])
    return F.when(truncated.isNull(), F.lit(None).cast("int")).otherwise(
        F.size(F.filter(bounds, lambda b: b <= truncated)).cast("int"))


def chart_x(tnr: Column) -> Column:
    """Detection axis position: TNR raised to the chart minimum; NULL stays NULL."""
    return F.when(tnr.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(tnr.cast("double"), F.lit(CHART_MIN_TNR)))


def chart_y(tpr: Column) -> Column:
    """Security axis position: TPR raised to the chart minimum; NULL stays NULL."""
    return F.when(tpr.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(tpr.cast("double"), F.lit(CHART_MIN_TPR)))


def quality_zone(tpr: Column, tnr: Column) -> Column:
    """The largest quality square both raw rates reach (95, 90, 80), else 0."""
    low = F.least(tpr, tnr)
    expr = F.when(tpr.isNull() | tnr.isNull(), F.lit(None).cast("int"))
    for bound in QUALITY_SQUARES:
        expr = expr.when(low >= F.lit(float(bound)), F.lit(bound))
    return expr.otherwise(F.lit(0))
