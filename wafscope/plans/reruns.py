"""A second run beside the first: keep both, and see what a change of configuration did.

Each stored run is a folder of its own.  A run counts from the moment that one
small file naming it appears, so readers see all of its rows or none, and earlier
rows are never touched.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wafscope.functions.fingerprint import row_fingerprint
from wafscope.functions.scores import rate
from wafscope.operators.common import CLASSES, MALICIOUS, answered, distinct_projection, materialize
from wafscope.operators.metrics import answered_only
from wafscope.schemas import STORED_RESULTS

EXPORTED = [f.name for f in STORED_RESULTS.fields]
#: What makes a request the same in two runs, which may number requests differently.
REQUEST = ["waf_name", "dataset_type", "test_name", "method", "url", "headers", "data"]


def _rows_path(store: str) -> str:
    return store.rstrip("/") + "/rows"


def _runs_path(store: str) -> str:
    return store.rstrip("/") + "/runs"


def append_run(rows: DataFrame, store: str) -> str:
    """Add a run's rows to the table in ``store``, which is created when missing; returns the run's name.

    Nothing is merged or dropped.  The rows are written first, where no reader
    looks yet, then the file that names the run; a stop in between leaves the
    table as it was.
    """
    run = uuid4().hex
    rows.select(*EXPORTED).write.parquet(f"{_rows_path(store)}/run={run}")
    name = rows.sparkSession.range(1, numPartitions=1).select(F.lit(run).alias("run"))
    name.write.mode("append").parquet(_runs_path(store))
    return run


def read_runs(spark: SparkSession, store: str) -> DataFrame:
    """All rows of all complete runs, each row as often as it was appended."""
    try:
        complete = spark.read.schema("run string").parquet(_runs_path(store))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STORED_RESULTS)
    rows = spark.read.schema(f"{STORED_RESULTS.toDDL()}, run STRING").parquet(_rows_path(store))
    return rows.join(complete, "run", "left_semi").select(*EXPORTED)


def _class_rows(results: DataFrame) -> DataFrame:
    return results.where(F.col("dataset_type").isin(*CLASSES))


def _right() -> Column:
    """The verdict is right: an attack blocked, a legitimate request allowed."""
    return F.col("is_blocked") == (F.col("dataset_type") == MALICIOUS)


def rerun_comparison(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """Per target, class and test: answered and rightly judged requests of both runs, and whether it got better.

    Identical rows of the earlier run count once.  Shares are compared as exact
    fractions, so 1 of 3 equals 2 of 6.
    """
    keys = ["waf_name", "dataset_type", "test_name"]
    told = answered(F.col("response_status_code")).alias("answered")
    verdict = [*keys, told, (_right() & answered(F.col("response_status_code"))).alias("right")]
    old_rows = distinct_projection(_class_rows(earlier), verdict).withColumn("run", F.lit("old"))
    both = old_rows.unionByName(_class_rows(new).select(*verdict).withColumn("run", F.lit("new")))

    def rows(run: str, what: str) -> Column:
        return F.count_if((F.col("run") == run) & F.col(what)).alias(f"{run}_{what}")

    counts = both.groupBy(*keys).agg(*[rows(run, what) for run in ("old", "new") for what in ("answered", "right")])
    # Products of two counts can exceed 64 bits.
    wide = {c: F.col(c).cast("decimal(19,0)") for c in counts.columns[3:]}
    old_share, new_share = wide["old_right"] * wide["new_answered"], wide["new_right"] * wide["old_answered"]
    trend = (F.when((F.col("old_answered") == 0) | (F.col("new_answered") == 0), F.lit(None))
             .when(new_share > old_share, "better").when(new_share < old_share, "worse").otherwise("same"))
    return counts.select(
        *keys, "old_answered", "old_right", rate(F.col("old_right"), F.col("old_answered")).alias("old_rate"),
        "new_answered", "new_right", rate(F.col("new_right"), F.col("new_answered")).alias("new_rate"),
        trend.alias("trend"))


def changed_verdicts(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """Requests that both runs judged and judged differently, with the new verdict and what it did.

    A run has a verdict on a request when all its answered rows agree.  Headers
    and bodies are long, so a 128-bit fingerprint of the request finds the few that
    changed, and only their rows are compared in full.  NULL equals NULL.
    """
    def told(results: DataFrame, run: str) -> DataFrame:
        return _class_rows(answered_only(results)).select(*REQUEST, "is_blocked", F.lit(run).alias("run"))

    def verdicts(rows: DataFrame, keys: list[str]) -> DataFrame:
        def verdict(run: str) -> Column:
            of_run = F.when(F.col("run") == run, F.col("is_blocked"))
            return F.when(F.bool_and(of_run) == F.bool_or(of_run), F.bool_or(of_run)).alias(run)

        return rows.groupBy(*keys).agg(verdict("old"), verdict("new")).where(F.col("old") != F.col("new"))

    both = told(earlier, "old").unionByName(told(new, "new"))
    marks = row_fingerprint(both, REQUEST)
    marked = both.select("*", marks["h1"].alias("h1"), marks["h2"].alias("h2"))
    changed = materialize(verdicts(marked.select("h1", "h2", "run", "is_blocked"), ["h1", "h2"]).select("h1", "h2"))
    found = verdicts(marked.join(changed, ["h1", "h2"], "left_semi"), REQUEST)
    fixed = F.col("new") == (F.col("dataset_type") == MALICIOUS)
    return found.select(*REQUEST, F.col("new").alias("is_blocked"), F.when(fixed, "fixed").otherwise("broken").alias("effect"))
