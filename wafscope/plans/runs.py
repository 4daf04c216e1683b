"""Benchmark runs: from recorded traffic to the stored results table.

A run pairs every distinct corpus request with every configured target,
looks up the recorded verdict and stamps the result row.  The results table
is Parquet, partitioned by ``(waf_name, dataset_type)``: scoring prunes to
the two classes and to one target when asked, and a resumed run rewrites
only the partitions that hold rows of an unfinished batch (one corpus file
sent to one target); missing batches are added.  The configured targets are stored beside the results.

Order of work, chosen for scale:

* validation and the health gate run before anything is written or deleted;
* requests are deduplicated, sampled (fast mode) and rendered (header JSON,
  NUL replacement, labels) once per request, before the target fan-out;
* verdicts are classified per attempt and grouped per request key, so the
  request rows join them once and the fan-out happens after the only shuffle.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wafscope.functions.text import replace_nul, with_headers_json
from wafscope.operators import sampling, targets as T, verdicts as V
from wafscope.operators.common import join_per_group, materialize
from wafscope.operators.corpus_labels import file_sizes, mapped_categories
from wafscope.schemas import RESULT_COLUMNS, RESULTS, TARGET_LISTS
from wafscope.session import work_dir
from wafscope.functions.paths import dataset_type, test_name
from wafscope.sources.config_docs import lookup_category

PARTITION_COLUMNS = ["waf_name", "dataset_type"]
BATCH = ["waf_name", "source_file"]
DEFAULT_MACHINE = "spark"

OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Result files that a task keeps open, and how much of each it holds in memory:
# together no more than one file with Parquet's default row groups of 128 MB.
OPEN_FILES = 16
ROW_GROUP_BYTES = 8 * 1024 * 1024


@dataclass
class RunInputs:
    """Everything a run reads: the corpus, the submitted target lists, the recorded
    probes and attempts, and the category map."""
    requests: DataFrame
    target_lists: DataFrame
    probes: DataFrame
    attempts: DataFrame
    category_map: DataFrame
    list_id: int = T.CONFIGURED_LIST

    def targets(self) -> DataFrame:
        return T.configured_targets(self.target_lists, self.list_id)


@dataclass
class RunOptions:
    machine: str = DEFAULT_MACHINE
    marker: str = T.DEFAULT_BLOCK_MARKER
    statuses: tuple = T.DEFAULT_BLOCK_STATUSES
    max_attempts: int = V.DEFAULT_MAX_ATTEMPTS
    fraction: float = sampling.DEFAULT_FRACTION
    seed: int = sampling.DEFAULT_SEED
    run_time: Column | datetime.datetime | None = None


def run_time_column(opts: RunOptions) -> Column:
    """The run's ``recorded_at``: the given time, else the session's local time."""
    if opts.run_time is None:
        return F.localtimestamp()
    if isinstance(opts.run_time, datetime.datetime):
        return F.lit(opts.run_time)
    return opts.run_time


def results_path(store: str) -> str:
    return store.rstrip("/") + "/results"


def targets_path(store: str) -> str:
    return store.rstrip("/") + "/targets"


def read_results(spark: SparkSession, store: str) -> DataFrame:
    """The stored results table with its fixed schema."""
    return spark.read.schema(RESULTS).parquet(results_path(store)).select(*RESULT_COLUMNS)


def read_saved_targets(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(TARGET_LISTS).parquet(targets_path(store))


def check_targets(inputs: RunInputs, opts: RunOptions) -> None:
    """Fail before anything is written: the list must be valid and every target healthy.

    Both checks run as one small job; a broken list is reported before
    failed probes.
    """
    one = inputs.target_lists.where(F.col("list_id") == F.lit(inputs.list_id))
    broken = (T.validate_targets(one).select(F.lit(0).alias("kind"), F.col("target_pos").cast("string").alias("who"),
                                             "rule")
              .unionByName(one.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0)
                           .select(F.lit(0).alias("kind"), F.lit(None).cast("string").alias("who"),
                                   F.lit("empty").alias("rule"))))
    summary = T.health_summary(inputs.targets(), inputs.probes, opts.statuses, opts.marker)
    unhealthy = summary.where(~(F.col("health_ok") & F.col("functional_ok"))).select(
        F.lit(1).alias("kind"), F.col("waf_name").alias("who"), F.lit("probe").alias("rule"))
    problems = broken.unionByName(unhealthy).collect()
    invalid = [p for p in problems if p.kind == 0]
    if invalid:
        raise T.TargetCheckError(f"target list {inputs.list_id} is invalid: "
                                 + ", ".join(f"{p.who}:{p.rule}" for p in invalid))
    if problems:
        raise T.TargetCheckError("targets failed the health or functional probe: "
                                 + ", ".join(str(p.who) for p in problems))


def rendered_requests(requests: DataFrame, category_map: DataFrame, sample: DataFrame | None = None,
                      carried: tuple[str, ...] = ()) -> DataFrame:
    """Distinct requests with everything a result row needs that does not depend on the target.

    Columns of ``requests`` named in ``carried`` are kept as they are.
    """
    reqs = V.distinct_requests(requests)
    if sample is not None:
        reqs = reqs.join(sample, V.REQUEST_KEY, "inner")
    else:
        reqs = reqs.withColumn("test_id", F.col("source_pos") + F.lit(1))
    rendered = with_headers_json(reqs).select(
        "source_file", "source_pos", "method", replace_nul(F.col("url")).alias("url"),
        "headers", replace_nul(F.col("data")).alias("data"),
        test_name(F.col("source_file")).alias("test_name"),
        dataset_type(F.col("source_file")).alias("dataset_type"),
        F.col("test_id").cast("bigint").alias("test_id"), *carried)
    labelled = rendered.join(mapped_categories(category_map), "test_name", "left")
    return labelled.select(
        "*", lookup_category(F.col("test_name"), F.col("dataset_type"), F.col("mapped")).alias("category"),
        F.length("headers").cast("bigint").alias("headers_len")).drop("mapped")


def result_rows(inputs: RunInputs, opts: RunOptions, sample: DataFrame | None = None,
                batches: DataFrame | None = None) -> DataFrame:
    """One result row per configured target and distinct (optionally sampled) request.

    ``batches`` (``waf_name``, ``source_file``) restricts the rows to these batches.
    """
    targets, requests, carried = inputs.targets(), inputs.requests, ()
    if batches is not None:
        # Each request carries the targets it is for, so that the many wide result rows need no join.
        wanted = batches.groupBy("source_file").agg(F.collect_set("waf_name").alias("wanted"))
        requests, carried = join_per_group(requests, wanted, ["source_file"]), ("wanted",)
    reqs = rendered_requests(requests, inputs.category_map, sample, carried)
    vm = V.verdict_map(inputs.attempts, targets, opts.max_attempts, opts.statuses, opts.marker)
    joined = reqs.join(vm, V.REQUEST_KEY, "left")
    paired = joined.select("*", F.explode(V.target_array(targets)).alias("t"))
    if batches is not None:
        paired = paired.where(F.array_contains("wanted", F.col("t.waf_name")))
    verdict = F.col("verdicts")[F.col("t.waf_name")]
    run_time = run_time_column(opts)
    return paired.select(
        "method", "url", "headers", "data", F.lit(opts.machine).alias("machine_name"),
        F.col("t.destination_url").alias("destination_url"), F.col("t.waf_name").alias("waf_name"),
        run_time.cast("timestamp_ntz").alias("recorded_at"), "test_name", "dataset_type",
        F.coalesce(verdict["status_code"], F.lit(0)).alias("response_status_code"),
        F.coalesce(verdict["is_blocked"], F.lit(False)).alias("is_blocked"),
        "test_id", "category", "source_file", "source_pos", "headers_len")


def _write_partitions(rows: DataFrame, store: str, mode: str, overwrite: str = "static") -> None:
    """Write rows to their partitions, without sorting them by partition first.

    A task keeps a file open for each partition it meets, because a sort of
    all the wide result rows spills to disk once a task's share outgrows its
    memory.  Only rows of partitions beyond ``OPEN_FILES`` are sorted.
    """
    conf = rows.sparkSession.conf
    before = conf.get(OPEN_FILES_CONF)
    conf.set(OPEN_FILES_CONF, str(OPEN_FILES))
    try:
        (rows.write.partitionBy(*PARTITION_COLUMNS).option("partitionOverwriteMode", overwrite)
         .option("parquet.block.size", str(ROW_GROUP_BYTES)).mode(mode).parquet(results_path(store)))
    finally:
        conf.set(OPEN_FILES_CONF, before)


def write_results(rows: DataFrame, store: str, replace_batches_only: bool = False,
                  balance_files: bool = True) -> None:
    """Write result rows; either replace the whole table or only the partitions present in ``rows``.

    By default rows are written where they were computed, without another
    shuffle: each task holds a slice of the requests for every target and
    writes one file per (target, class) partition it touches.  With
    ``balance_files`` the rows are first rebalanced by partition (a
    ``REBALANCE`` hint): adaptive execution then splits a large partition,
    such as the legitimate class of one target, into evenly sized files and
    merges small ones, at the cost of one shuffle of the result rows.
    """
    if balance_files:
        rows = rows.hint("rebalance", *PARTITION_COLUMNS)
    _write_partitions(rows, store, "overwrite", "dynamic" if replace_batches_only else "static")


def append_results(rows: DataFrame, store: str) -> None:
    """Add a batch of result rows, creating the table if it does not exist."""
    _write_partitions(rows.select(*RESULT_COLUMNS), store, "append")


def save_targets(target_lists: DataFrame, list_id: int, store: str) -> None:
    target_lists.where(F.col("list_id") == F.lit(list_id)).write.mode("overwrite").parquet(targets_path(store))


def fresh_run(spark: SparkSession, inputs: RunInputs, store: str, opts: RunOptions | None = None,
              fast: bool = False, balance_files: bool = True) -> DataFrame:
    """Run the benchmark over recorded traffic and replace the stored results.

    ``fast`` keeps a reproducible share of every corpus file (sampled before
    the target fan-out); ``balance_files`` evens out file sizes (see
    :func:`write_results`).  Returns the stored results.
    """
    opts = opts or RunOptions()
    check_targets(inputs, opts)
    sample = sampling.fast_sample(inputs.requests, opts.fraction, opts.seed) if fast else None
    write_results(result_rows(inputs, opts, sample), store, balance_files=balance_files)
    save_targets(inputs.target_lists, inputs.list_id, store)
    return read_results(spark, store)


def batch_status(existing: DataFrame, requests: DataFrame, targets: DataFrame) -> DataFrame:
    """Every (configured target, corpus file) batch with what a results table holds for it.

    ``(waf_name, source_file, n_requests, rows, distinct_keys, finished)``:
    the file's distinct requests, the table's rows for the batch, how many
    distinct request keys of the file they cover, and whether the batch is
    finished (exactly one row per request), so a resume would keep it.
    """
    keys = V.distinct_requests(requests.select(*V.REQUEST_KEY))
    sizes = file_sizes(requests)
    rows = existing.groupBy(*BATCH).agg(F.count(F.lit(1)).alias("rows"))
    covered = (existing.select("waf_name", "source_file", "source_pos").distinct()
               .join(keys, V.REQUEST_KEY, "left_semi")
               .groupBy(*BATCH).agg(F.count(F.lit(1)).alias("distinct_keys")))
    batches = sizes.select("source_file", F.explode(V.target_array(targets)).alias("t"), "n_requests").select(
        F.col("t.waf_name").alias("waf_name"), "source_file", "n_requests")
    joined = batches.join(rows, BATCH, "left").join(covered, BATCH, "left")
    n_rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    n_keys = F.coalesce("distinct_keys", F.lit(0)).cast("bigint")
    return joined.select("waf_name", "source_file", "n_requests", n_rows.alias("rows"), n_keys.alias("distinct_keys"),
                         ((n_rows == F.col("n_requests")) & (n_keys == F.col("n_requests"))).alias("finished"))


def resume_run(spark: SparkSession, inputs: RunInputs, store: str, opts: RunOptions | None = None) -> DataFrame:
    """Finish an interrupted run: keep finished batches, recompute every other batch.

    A partition that holds rows of an unfinished batch is rewritten (dynamic
    partition overwrite): its finished batches' rows are copied unchanged and
    its other batches recomputed.  To all other partitions the missing batches
    are added, and the files already there stay as they are.  So no key appears
    twice, and a resume that stops again can simply be run again.

    Rows are written where they were computed, without a shuffle for evenly
    sized files.
    """
    opts = opts or RunOptions()
    check_targets(inputs, opts)
    existing, targets = read_results(spark, store), inputs.targets()
    # A written table has a known size: Spark sends it to the wide rows while it is small.
    batches = work_dir(spark, "resumed_batches", uuid4().hex)
    batch_status(existing, inputs.requests, targets).write.parquet(batches)
    status = spark.read.parquet(batches)
    done = status.where("finished").select(*BATCH)
    missing = status.where("NOT finished").select(*BATCH, dataset_type(F.col("source_file")).alias("dataset_type"))
    held = existing.select(*BATCH, "dataset_type").distinct().join(V.configured_names(targets), "waf_name", "left_semi")
    # At most two partitions per configured target.
    partial = held.join(done, BATCH, "left_anti").select(*PARTITION_COLUMNS).distinct().collect()
    rewritten = F.lit(False)
    for name, kind in partial:
        rewritten |= (F.col("waf_name") == name) & F.col("dataset_type").eqNullSafe(F.lit(kind))
    if partial:
        # Copy the kept rows out before their partitions are overwritten.
        kept = materialize(join_per_group(existing.where(rewritten), done, BATCH, "left_semi"))
        attempts = inputs.attempts.where(F.col("waf_name").isin([p.waf_name for p in partial]))
        again = result_rows(replace(inputs, attempts=attempts), opts, batches=missing.where(rewritten))
        write_results(kept.unionByName(again), store, replace_batches_only=True, balance_files=False)
    added = missing.where(~rewritten)
    if not added.isEmpty():
        append_results(result_rows(inputs, opts, batches=added), store)
    save_targets(inputs.target_lists, inputs.list_id, store)
    return (read_results(spark, store).join(V.configured_names(targets), "waf_name", "left_semi")
            .select(*RESULT_COLUMNS))
