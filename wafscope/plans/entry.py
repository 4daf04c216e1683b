"""The command entry point: report on stored results, or run afresh first."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wafscope.operators import targets as T
from wafscope.plans import report, runs


def load(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The table ``read`` returns, or None when it does not exist."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            raise
        return None


def benchmark(spark: SparkSession, inputs: runs.RunInputs, published: DataFrame | None,
              stored_results: Callable[[], DataFrame], saved_targets: Callable[[], DataFrame],
              store: str, fresh: bool = False, fast: bool = False,
              opts: runs.RunOptions | None = None, report_time=None) -> DataFrame:
    """Report records, from a fresh run when asked or when no stored state exists.

    Stored state is the results table together with its saved target list.
    A fresh run validates the targets and passes the health gate before it
    replaces anything; any failure raises, leaving stored results untouched.
    Reusing stored results ignores the target, sampling and run options.
    """
    stored = None if fresh else load(stored_results)
    saved = None if fresh else load(saved_targets)
    if stored is not None and saved is not None:
        targets = T.configured_targets(saved, inputs.list_id) if "list_id" in saved.columns else saved
        return report.report_records(stored, published, targets, report_time=report_time)
    results = runs.fresh_run(spark, inputs, store, opts, fast=fast)
    return report.report_records(results, published, inputs.targets(), report_time=report_time,
                                 assume_distinct=True, tie_break=("source_file", "source_pos"))
