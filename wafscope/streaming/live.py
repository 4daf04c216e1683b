"""Keep the results table current while response attempts stream in.

Attempts arrive in any order and any batch split, late and repeated rows
included.  The verdict of a (target, request) pair is the lowest counted
attempt that got an answer, which is a running minimum: Structured
Streaming keeps it as aggregation state per pair, so a late attempt with a
lower number replaces the verdict and a repeated row changes nothing.

Each micro-batch emits the pairs it touched (update mode) and writes their
verdicts, a few narrow columns, as its slice of a log.  It reads neither the
corpus nor earlier slices, so its cost follows the number of new attempts.  A
batch that runs again after a restart replaces its own slice.

Readers take the newest verdict per pair and join it with the corpus, which is
rendered once per start.  The scorecard reads only the columns it counts.
:func:`compact` folds the log into one slice when it grows long; a batch that
runs again after that writes verdicts that the slice already holds, which
changes no result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wafscope.operators import metrics, verdicts as V
from wafscope.operators.common import materialize, require_rows
from wafscope.plans import runs

KEY = V.KEY
LOG_SCHEMA = ("waf_name string, source_file string, source_pos long, machine_name string, recorded_at timestamp_ntz, "
              "response_status_code int, is_blocked boolean, batch_id long")
#: The slice of compacted verdicts: older than any batch.
COMPACTED = -1


def log_path(store: str) -> str:
    return store.rstrip("/") + "/verdict_log"


def requests_path(store: str) -> str:
    return store.rstrip("/") + "/rendered_requests"


def verdict_updates(attempts: DataFrame, targets: DataFrame, opts: runs.RunOptions) -> DataFrame:
    """Streaming running verdict per configured (target, request) pair."""
    configured = attempts.join(V.configured_names(targets), "waf_name", "left_semi")
    return V.classify_responses(configured, opts.max_attempts, opts.statuses, opts.marker)


def write_slice(verdicts: DataFrame, store: str, batch_id: int) -> None:
    """Write ``verdicts`` as the log's slice ``batch_id``, in place of an earlier one of that number."""
    (verdicts.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(log_path(store)))


def start(spark: SparkSession, attempts_stream: DataFrame, inputs: runs.RunInputs, store: str,
          checkpoint: str, opts: runs.RunOptions | None = None, available_now: bool = True,
          processing_time: str | None = None):
    """Start the streaming job; returns the ``StreamingQuery``.

    ``available_now`` processes what the source holds and stops (a scheduled
    catch-up run); otherwise the query runs on ``processing_time`` triggers.
    """
    opts = opts or runs.RunOptions()
    runs.rendered_requests(inputs.requests, inputs.category_map).write.mode("overwrite").parquet(requests_path(store))
    runs.save_targets(inputs.target_lists, inputs.list_id, store)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_slice(batch.select(*KEY, F.lit(opts.machine).alias("machine_name"),
                                 runs.run_time_column(opts).cast("timestamp_ntz").alias("recorded_at"),
                                 F.col("status_code").alias("response_status_code"), "is_blocked"), store, batch_id)

    writer = (verdict_updates(attempts_stream, inputs.targets(), opts).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def current_verdicts(spark: SparkSession, store: str, *columns: str) -> DataFrame:
    """The newest verdict of every pair, as of the last written batch, with the ``columns`` asked for."""
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path(store))
    newest = log.groupBy(*KEY).agg(F.max_by(F.struct(*columns), "batch_id").alias("v"))
    return newest.select(*KEY, "v.*")


def current_results(spark: SparkSession, store: str) -> DataFrame:
    """The results table: a full row for every pair of a configured target and a corpus request with attempts."""
    verdicts = current_verdicts(spark, store, "machine_name", "recorded_at", "response_status_code", "is_blocked")
    urls = runs.read_saved_targets(spark, store).select("waf_name", "destination_url")
    return (verdicts.join(spark.read.parquet(requests_path(store)), V.REQUEST_KEY)
            .join(F.broadcast(urls), "waf_name").select(*runs.RESULT_COLUMNS))


def compact(spark: SparkSession, store: str) -> None:
    """Replace the log by one slice holding the newest verdicts; run between triggers."""
    columns = ["machine_name", "recorded_at", "response_status_code", "is_blocked"]
    current = materialize(current_verdicts(spark, store, *columns))
    (current.withColumn("batch_id", F.lit(COMPACTED).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("batch_id").parquet(log_path(store)))


def live_scorecard(spark: SparkSession, store: str) -> DataFrame:
    """Scorecard of the newest verdicts; fails when no target has a score."""
    requests = spark.read.parquet(requests_path(store)).select(*V.REQUEST_KEY, "dataset_type", "category")
    scored = current_verdicts(spark, store, "response_status_code", "is_blocked").join(requests, V.REQUEST_KEY)
    counts = metrics.outcome_counts(scored, assume_distinct=True)
    return require_rows(materialize(metrics.scorecard_from_counts(counts)), "live scorecard")
