import datetime
import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import duckdb_rows
from wafscope.operators import metrics, targets as T, verdicts
from wafscope.operators import verdicts as V
from wafscope.plans import jobs, runs

FIXED_TIME = datetime.datetime(2026, 11, 20, 12, 0, 0)


@pytest.fixture(scope="module")
def fresh(spark, tmp_path_factory):
    root = data_dir("sf0.001")
    store = str(tmp_path_factory.mktemp("store"))
    inputs = jobs.run_inputs(spark, root)
    results = runs.fresh_run(spark, inputs, store, runs.RunOptions(machine="m1", run_time=FIXED_TIME))
    return root, store, inputs, results


def test_fresh_run_has_one_row_per_target_and_request(spark, fresh):
    root, _, inputs, results = fresh
    n_targets = inputs.targets().count()
    n_keys = inputs.requests.select("source_file", "source_pos").distinct().count()
    assert results.count() == n_targets * n_keys
    assert results.select("waf_name", "source_file", "source_pos").distinct().count() == n_targets * n_keys


def test_fresh_run_rows_follow_the_rules(spark, fresh):
    root, _, inputs, results = fresh
    v = verdicts.request_verdicts(inputs.attempts, inputs.requests, inputs.targets())
    joined = results.join(v, ["waf_name", "source_file", "source_pos"])
    assert joined.where((F.col("response_status_code") != F.col("status_code"))
                        | (results.is_blocked != v.is_blocked)).count() == 0
    assert results.where(F.col("headers_len") != F.length("headers")).count() == 0
    assert results.where(F.col("test_id") != F.col("source_pos") + 1).count() == 0
    assert results.where(F.col("url").contains("\u0000") | F.col("data").contains("\u0000")).count() == 0
    assert results.where(F.lower("headers").contains('"host"')).count() == 0
    mal = results.where((F.col("dataset_type") == "Malicious") & F.col("category").isNull()).count()
    assert mal == 0
    assert set(r.machine_name for r in results.select("machine_name").distinct().collect()) == {"m1"}


def test_fresh_scorecard_matches_reference_sql(spark, fresh, tmp_path):
    _, _, _, results = fresh
    path = tmp_path / "stored_results.parquet"
    results.drop("source_file", "source_pos", "headers_len").coalesce(1).write.parquet(str(path))
    import glob
    part = glob.glob(str(path / "*.parquet"))[0]
    folder = tmp_path / "view"
    folder.mkdir()
    os.symlink(part, folder / "stored_results.parquet")
    cols, want = duckdb_rows(str(folder), metrics.SCORECARD_SQL)
    got = metrics.scorecard(results, assume_distinct=True).collect()
    assert sorted(tuple(r) for r in got) == sorted(tuple(r) for r in want)


def test_fast_run_keeps_k_per_file_for_every_target(spark, fresh, tmp_path):
    root, _, inputs, full = fresh
    fast = runs.fresh_run(spark, inputs, str(tmp_path), runs.RunOptions(machine="m1", run_time=FIXED_TIME),
                          fast=True)
    per = fast.groupBy("waf_name", "source_file").agg(F.count("*").alias("n"),
                                                     F.countDistinct("test_id").alias("ids"),
                                                     F.max("test_id").alias("mx"))
    sizes = inputs.requests.select("source_file", "source_pos").distinct().groupBy("source_file").count()
    chk = per.join(sizes, "source_file").withColumn(
        "k", F.greatest(F.lit(1), F.bround(F.col("count") * 0.15, 0)).cast("long"))
    assert chk.where((F.col("n") != F.col("k")) | (F.col("ids") != F.col("k")) | (F.col("mx") != F.col("k"))).count() == 0
    same = fast.groupBy("source_file", "source_pos").agg(F.countDistinct("test_id").alias("t"))
    assert same.where(F.col("t") != 1).count() == 0
    cols = ["waf_name", "source_file", "source_pos", "method", "url", "headers", "data", "response_status_code",
            "is_blocked", "category", "headers_len"]
    assert fast.select(*cols).subtract(full.select(*cols)).count() == 0


def test_invalid_list_fails_before_writing(spark, tmp_path):
    root = data_dir("sf0.001")
    inputs = jobs.run_inputs(spark, root)
    inputs.list_id = 4  # a list with a bad scheme and a missing scheme
    with pytest.raises(T.TargetCheckError):
        runs.fresh_run(spark, inputs, str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()


def test_unhealthy_target_fails(spark, tmp_path):
    root = data_dir("sf0.001")
    inputs = jobs.run_inputs(spark, root)
    inputs.probes = inputs.probes.where(F.col("waf_name") != "Cedar Shield")
    with pytest.raises(T.TargetCheckError):
        runs.fresh_run(spark, inputs, str(tmp_path / "store"))


def test_resume_keeps_finished_batches(spark, fresh, tmp_path):
    root, _, inputs, full = fresh
    store = str(tmp_path)
    old = F.lit(datetime.datetime(2026, 10, 30)).cast("timestamp_ntz")
    # An interrupted earlier run: half the batches finished, one partly written, the rest missing.
    batches = full.select("waf_name", "source_file").distinct().orderBy("waf_name", "source_file").collect()
    finished = batches[: len(batches) // 2]
    sizes = {r.source_file: r["count"] for r in full.groupBy("waf_name", "source_file").count().collect()}
    partial = next(b for b in batches[len(batches) // 2:] if sizes[b.source_file] > 1)
    fin_df = spark.createDataFrame(finished, "waf_name string, source_file string")
    earlier = full.join(fin_df, ["waf_name", "source_file"], "left_semi").withColumn("recorded_at", old)
    part = (full.where((F.col("waf_name") == partial.waf_name) & (F.col("source_file") == partial.source_file))
            .where(F.col("source_pos") == 0).withColumn("recorded_at", old))
    runs.write_results(earlier.unionByName(part), store)
    finished_files = {f for f in (tmp_path / "results").rglob("*.parquet") if partial.waf_name not in str(f).replace("%20", " ")}
    resumed = runs.resume_run(spark, inputs, store, runs.RunOptions(machine="m1", run_time=FIXED_TIME))
    keys = ["waf_name", "source_file", "source_pos"]
    assert resumed.count() == full.count() == resumed.select(*keys).distinct().count()
    kept = resumed.join(fin_df, ["waf_name", "source_file"], "left_semi")
    assert kept.where(F.col("recorded_at") != old).count() == 0
    assert kept.count() == earlier.count()
    rest = resumed.join(fin_df, ["waf_name", "source_file"], "left_anti")
    assert rest.where(F.col("recorded_at") == old).count() == 0
    cols = [c for c in full.columns if c not in ("recorded_at", "machine_name")]
    assert resumed.select(*cols).exceptAll(full.select(*cols)).count() == 0
    assert finished_files and all(f.exists() for f in finished_files)  # only the partition with the partial batch is rewritten
    again = runs.resume_run(spark, inputs, store, runs.RunOptions(machine="m2", run_time=FIXED_TIME))
    assert again.where(F.col("machine_name") == "m2").count() == 0


def test_run_rows_over_odd_tables_by_brute_force(spark):
    import json
    from tests.oracle import duckdb_rows
    root = data_dir("odd")
    inputs = jobs.run_inputs(spark, root)
    rows = runs.result_rows(inputs, runs.RunOptions(run_time=FIXED_TIME))
    got = {(r.waf_name, r.source_file, r.source_pos): r for r in rows.collect()}
    text = spark.read.parquet(f"{root}/config_documents.parquet").where("doc_name = 'category_map.json'").first().content
    cmap = dict(json.loads(text, object_pairs_hook=list))
    reqs = {}
    for r in spark.read.parquet(f"{root}/corpus_requests.parquet").select(
            "source_file", "source_pos", "url", "data", F.map_entries("headers").alias("h")).collect():
        reqs[(r.source_file, r.source_pos)] = r
    _, verdicts = duckdb_rows(root, V.REQUEST_VERDICTS_SQL)
    verdict = {(w, f, p): (s, b) for w, f, p, s, b in verdicts}
    assert set(got) == set(verdict)
    for key, r in got.items():
        req = reqs[key[1:]]
        h = None if req.h is None else {e.key: e.value for e in req.h if e.key.lower() != "host"}
        assert r.headers == json.dumps(h) and r.headers_len == len(r.headers)
        assert r.url == req.url.replace("\x00", "\ufffd")
        assert r.data == (None if req.data is None else req.data.replace("\x00", "\ufffd"))
        stem = key[1].rsplit("/", 1)[-1][: -len(".json")]
        folder = key[1].rsplit("/", 2)[-2] if "/" in key[1] else ""
        mapped = cmap.get(stem)
        assert r.test_name == stem and r.dataset_type == folder
        assert r.category == (mapped if mapped is not None else (stem if folder == "Malicious" else None))
        assert (r.response_status_code, r.is_blocked) == verdict[key]
        assert r.test_id == key[2] + 1


def test_entry_point_reuses_or_runs_fresh_and_fails_cleanly(spark, tmp_path):
    from wafscope.plans import entry
    root = data_dir("sf0.001")
    inputs = jobs.run_inputs(spark, root)
    published = jobs.published_scores_parse(spark, root)
    store = str(tmp_path / "store")
    stored = lambda: runs.read_results(spark, store)
    saved = lambda: runs.read_saved_targets(spark, store)
    # Nothing stored yet: a fresh run happens and its report comes back.
    first = entry.benchmark(spark, inputs, published, stored, saved, store, report_time=FIXED_TIME)
    names = {r.waf_name for r in first.collect()}
    assert names == {r.waf_name for r in metrics.scorecard(runs.read_results(spark, store)).collect()}
    before = runs.read_results(spark, store).count()
    # Stored state exists: reused, with a broken target list having no effect.
    broken = jobs.run_inputs(spark, root)
    broken.list_id = 4
    again = entry.benchmark(spark, broken, published, stored, saved, store, report_time=FIXED_TIME)
    assert {r.waf_name for r in again.collect()} == names
    # A fresh run with a broken list fails before touching the stored results.
    with pytest.raises(T.TargetCheckError):
        entry.benchmark(spark, broken, published, stored, saved, store, fresh=True)
    assert runs.read_results(spark, store).count() == before


def test_balanced_write_keeps_the_rows(spark, fresh, tmp_path):
    root, _, inputs, full = fresh
    balanced = runs.fresh_run(spark, inputs, str(tmp_path), runs.RunOptions(machine="m1", run_time=FIXED_TIME),
                              balance_files=True)
    cols = [c for c in full.columns]
    assert balanced.count() == full.count()
    assert balanced.select(*cols).exceptAll(full.select(*cols)).count() == 0


# A session of its own, in which every sort of more than 100 rows spills; the rows are made up for the test.
WRITE_WHERE_SORTS_SPILL = """
import sys
from pyspark.sql import SparkSession
from wafscope.plans import runs
store, log = sys.argv[1:]
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.shuffle.spill.numElementsForceSpillThreshold", "100")
         .config("spark.eventLog.enabled", "true").config("spark.eventLog.dir", "file://" + log)
         .config("spark.eventLog.rolling.enabled", "false").config("spark.eventLog.compress", "false").getOrCreate())
rows = spark.range(0, 3000, 1, 1).selectExpr(
    "id", "concat('Firewall ', id % 6) AS waf_name", "if(id % 5 < 2, 'Malicious', 'Legitimate') AS dataset_type")
runs.write_results(rows, store, balance_files=False)
assert rows.exceptAll(spark.read.parquet(runs.results_path(store)).select(rows.columns)).isEmpty()
spark.stop()
"""


def test_writing_results_spills_nothing(tmp_path):
    log = tmp_path / "log"
    log.mkdir()
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", WRITE_WHERE_SORTS_SPILL, str(tmp_path / "store"), str(log)], cwd=repo, check=True,
                   timeout=300)
    events = [json.loads(line) for path in log.iterdir() if not path.name.startswith(".") for line in path.open()]
    tasks = [e["Task Metrics"] for e in events if e["Event"] == "SparkListenerTaskEnd"]
    writing = [t for t in tasks if t["Output Metrics"]["Records Written"]]
    assert sum(t["Output Metrics"]["Records Written"] for t in writing) == 3000
    assert all(t["Memory Bytes Spilled"] == 0 for t in writing)


def test_batch_status(spark, fresh):
    root, _, inputs, full = fresh
    status = runs.batch_status(full, inputs.requests, inputs.targets())
    assert status.where(~F.col("finished")).count() == 0
    assert status.count() == full.select("waf_name", "source_file").distinct().count()
    gappy = full.where(~((F.col("source_pos") == 0) & (F.col("waf_name") == "Alder Edge - Default")))
    doubled = gappy.unionByName(full.where((F.col("source_pos") == 1) & (F.col("waf_name") == "Cedar Shield")))
    got = {(r.waf_name, r.source_file): r for r in runs.batch_status(doubled, inputs.requests, inputs.targets()).collect()}
    unfinished = {k for k, r in got.items() if not r.finished}
    alder = {k for k in got if k[0] == "Alder Edge - Default"}
    cedar_two = {(r.waf_name, r.source_file) for r in full.where((F.col("source_pos") == 1)
                                                                  & (F.col("waf_name") == "Cedar Shield")).collect()}
    assert unfinished == alder | cedar_two
    assert all(got[k].rows == got[k].n_requests + 1 for k in cedar_two)


def test_fast_run_law_on_odd_tables(spark, tmp_path):
    root = data_dir("odd")
    inputs = jobs.run_inputs(spark, root)
    fast = runs.fresh_run(spark, inputs, str(tmp_path), runs.RunOptions(run_time=FIXED_TIME), fast=True)
    sizes = {r.source_file: r["count"] for r in
             inputs.requests.select("source_file", "source_pos").distinct().groupBy("source_file").count().collect()}
    per = fast.groupBy("waf_name", "source_file").agg(F.count("*").alias("n"), F.countDistinct("test_id").alias("ids"),
                                                      F.max("test_id").alias("top")).collect()
    n_targets = inputs.targets().count()
    assert len(per) == n_targets * len(sizes)
    for r in per:
        k = max(1, round(sizes[r.source_file] * 0.15))
        assert (r.n, r.ids, r.top) == (k, k, k), r
    same = fast.groupBy("source_file", "source_pos").agg(F.countDistinct("test_id").alias("t"), F.count("*").alias("c"))
    assert same.where((F.col("t") != 1) | (F.col("c") != n_targets)).count() == 0


def test_later_reports_use_the_results_of_a_fresh_run(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "work_folder", lambda *parts: f"{scratch}/{parts[-1]}")
    root = data_dir("sf0.001")
    exported = jobs.benchmark_entry(spark, root).count()
    fresh = {r.waf_name for r in jobs.benchmark_entry(spark, root, fresh=True).collect()}
    later = {r.waf_name for r in jobs.benchmark_entry(spark, root).collect()}
    assert later == fresh and len(fresh) != exported
