import datetime
import os
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_dir
from wafscope.plans import jobs, runs
from wafscope.schemas import RESPONSE_ATTEMPTS
from wafscope.streaming import live

KEY = ["waf_name", "source_file", "source_pos"]
WHEN = datetime.datetime(2026, 11, 20, 12, 0)


def test_live_results_survive_restart_late_and_repeated_rows(spark, scratch):
    root = data_dir("sf0.001")
    attempts = spark.read.parquet(f"{root}/response_attempts.parquet")
    src = os.path.join(scratch, "attempts")
    # Split the log into three arrivals: latest attempts first, so earlier
    # attempt numbers arrive late; the last arrival repeats rows already seen.
    late = attempts.where(F.col("attempt_no") >= 2)
    early = attempts.where(F.col("attempt_no") < 2)
    late.write.parquet(os.path.join(src, "part1"))
    early.write.parquet(os.path.join(src, "part2"))
    inputs = jobs.run_inputs(spark, root)
    opts = runs.RunOptions(machine="m", run_time=WHEN)
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")

    def stream():
        return (spark.readStream.schema(RESPONSE_ATTEMPTS).option("maxFilesPerTrigger", 1)
                .option("recursiveFileLookup", True).parquet(src))

    live.start(spark, stream(), inputs, store, ckpt, opts).awaitTermination()
    attempts.sample(fraction=0.3, seed=1).write.parquet(os.path.join(src, "part3"))
    # A restart from the same checkpoint only reads the new arrival.
    live.start(spark, stream(), inputs, store, ckpt, opts).awaitTermination()

    got = live.current_results(spark, store)
    fresh = runs.result_rows(inputs, opts)
    with_attempts = attempts.select(*KEY).distinct()
    want = fresh.join(with_attempts, KEY, "left_semi")
    cols = [c for c in fresh.columns if c != "recorded_at"]
    assert got.count() == want.count() == got.select(*KEY).distinct().count()
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    sc = {tuple(r) for r in live.live_scorecard(spark, store).collect()}
    from wafscope.operators import metrics
    assert sc == {tuple(r) for r in metrics.scorecard(want, assume_distinct=True).collect()}


def test_compact_keeps_the_current_rows(spark, scratch):
    root = data_dir("sf0.001")
    src = os.path.join(scratch, "attempts")
    attempts = spark.read.parquet(f"{root}/response_attempts.parquet")
    attempts.where(F.col("attempt_no") >= 2).write.parquet(os.path.join(src, "a"))
    attempts.where(F.col("attempt_no") < 2).write.parquet(os.path.join(src, "b"))
    inputs = jobs.run_inputs(spark, root)
    opts = runs.RunOptions(machine="m", run_time=WHEN)
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    stream = (spark.readStream.schema(RESPONSE_ATTEMPTS).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(src))
    query = live.start(spark, stream, inputs, store, ckpt, opts)
    query.awaitTermination()
    before = sorted(tuple(r) for r in live.current_results(spark, store).collect())
    live.compact(spark, store)
    after = sorted(tuple(r) for r in live.current_results(spark, store).collect())
    assert before == after
    log = spark.read.parquet(live.log_path(store))
    assert [r.batch_id for r in log.select("batch_id").distinct().collect()] == [live.COMPACTED]


def test_batch_that_runs_again_after_compaction_changes_nothing(spark, scratch):
    root = data_dir("sf0.001")
    src = os.path.join(scratch, "attempts")
    attempts = spark.read.parquet(f"{root}/response_attempts.parquet")
    attempts.where(F.col("attempt_no") >= 2).write.parquet(os.path.join(src, "a"))
    attempts.where(F.col("attempt_no") < 2).write.parquet(os.path.join(src, "b"))
    inputs = jobs.run_inputs(spark, root)
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    stream = (spark.readStream.schema(RESPONSE_ATTEMPTS).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(src))
    query = live.start(spark, stream, inputs, store, ckpt, runs.RunOptions(run_time=WHEN))
    query.awaitTermination()

    def state():
        return (Counter(map(tuple, live.current_results(spark, store).collect())),
                live.live_scorecard(spark, store).collect())

    before = state()
    log = spark.read.schema(live.LOG_SCHEMA).parquet(live.log_path(store))
    last = log.agg(F.max("batch_id")).first()[0]
    again = log.where(F.col("batch_id") == last).drop("batch_id").checkpoint(eager=True)
    assert last > 0 and again.count() > 0
    live.compact(spark, store)
    live.write_slice(again, store, last)
    assert state() == before
