"""Jobs over a folder of input tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one Parquet file per input table (``stored_results.parquet``,
``response_attempts.parquet`` and so on).  Jobs that write tables put them in
the session's shared working folder (see :func:`wafscope.session.work_dir`).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, functions as F

from wafscope.functions.text import encode_payload, with_headers_json
from wafscope.operators import (comparison, corpus_labels, metrics, outages as outage, payload_outcomes as outcomes, pending,
                                request_profiles, response_pages as pages, samples, sampling, stability, targets, verdicts)
from wafscope.operators.common import LEGITIMATE, MALICIOUS, materialize
from wafscope.plans import entry, report, reruns, runs
from wafscope.schemas import TABLE_SCHEMAS
from wafscope.session import work_dir
from wafscope.sources import config_docs, corpus, payloads, recordings, request_files
from wafscope.streaming import live
from wafscope.sources.tables import config_document, read_table


def work_folder(spark: SparkSession, root: str, *parts: str) -> str:
    """The job's working folder, one per input folder, so that runs (and
    streaming checkpoints) over different inputs never share state."""
    tag = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return work_dir(spark, parts[0], tag, *parts[1:])


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_results")


# --- metrics over stored results -------------------------------------------------

def scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per target FPR, FNR, TPR, TNR and balanced accuracy, best first; fails when empty."""
    return metrics.scorecard(_stored(spark, root))


def score_stability(spark: SparkSession, root: str) -> DataFrame:
    """Range of each target's balanced accuracy, and its chance of coming first, with other tests."""
    return stability.score_stability(_stored(spark, root))


def true_positive_rate(spark: SparkSession, root: str) -> DataFrame:
    return metrics.true_positive_rate(_stored(spark, root))


def true_negative_rate(spark: SparkSession, root: str) -> DataFrame:
    return metrics.true_negative_rate(_stored(spark, root))


def legitimate_counts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.legitimate_counts(_stored(spark, root))


def malicious_counts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.malicious_counts(_stored(spark, root))


def attack_coverage(spark: SparkSession, root: str) -> DataFrame:
    return metrics.attack_coverage(_stored(spark, root))


def legitimate_coverage(spark: SparkSession, root: str) -> DataFrame:
    return metrics.legitimate_coverage(_stored(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_matrix(_stored(spark, root))


def status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return metrics.status_breakdown(_stored(spark, root))


def outcome_labels(spark: SparkSession, root: str) -> DataFrame:
    return metrics.outcome_labels(_stored(spark, root))


def request_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Per request, which firewalls judged it wrongly."""
    return request_profiles.request_difficulty(_stored(spark, root))


def layered_defence(spark: SparkSession, root: str) -> DataFrame:
    """The rates of every two firewalls one behind the other."""
    return request_profiles.layered_defence(_stored(spark, root))


# --- example requests ------------------------------------------------------------

def true_positive_samples(spark: SparkSession, root: str) -> DataFrame:
    return samples.true_positive_samples(_stored(spark, root))


def false_negative_samples(spark: SparkSession, root: str) -> DataFrame:
    return samples.false_negative_samples(_stored(spark, root))


def false_positive_samples(spark: SparkSession, root: str) -> DataFrame:
    return samples.false_positive_samples(_stored(spark, root))


def true_negative_samples(spark: SparkSession, root: str) -> DataFrame:
    return samples.true_negative_samples(_stored(spark, root))


def sample_details(spark: SparkSession, root: str) -> DataFrame:
    return samples.sample_details(_stored(spark, root))


def sample_candidates(spark: SparkSession, root: str) -> DataFrame:
    return samples.sample_candidates(_stored(spark, root))


# --- configuration documents -----------------------------------------------------

def _doc(spark: SparkSession, root: str, name: str) -> DataFrame:
    return config_document(spark, root, name)


def category_map_parse(spark: SparkSession, root: str) -> DataFrame:
    return config_docs.category_map(_doc(spark, root, config_docs.CATEGORY_MAP_DOC))


def published_scores_parse(spark: SparkSession, root: str) -> DataFrame:
    return config_docs.published_scores(_doc(spark, root, config_docs.PUBLISHED_SCORES_DOC))


def manifest_parse(spark: SparkSession, root: str) -> DataFrame:
    return config_docs.manifest(_doc(spark, root, config_docs.MANIFEST_DOC))


# --- comparison with published results ---------------------------------------------

def _scorecard_and_comparison(spark: SparkSession, root: str, include_published: bool = True):
    sc = metrics.scorecard(_stored(spark, root))
    published = published_scores_parse(spark, root)
    return sc, comparison.comparison_table(sc, published, include_published)


def comparison_table(spark: SparkSession, root: str) -> DataFrame:
    return _scorecard_and_comparison(spark, root)[1]


def metric_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return comparison.metric_leaderboard(metrics.scorecard(_stored(spark, root)))


def comparison_order(spark: SparkSession, root: str) -> DataFrame:
    return comparison.comparison_order(comparison_table(spark, root))


def top_targets(spark: SparkSession, root: str) -> DataFrame:
    return comparison.top_targets(comparison_table(spark, root))


def comparison_roles(spark: SparkSession, root: str) -> DataFrame:
    return comparison.comparison_roles(*_scorecard_and_comparison(spark, root))


def display_names(spark: SparkSession, root: str) -> DataFrame:
    return comparison.display_names(*_scorecard_and_comparison(spark, root))


def score_grades(spark: SparkSession, root: str) -> DataFrame:
    return comparison.score_grades(metrics.scorecard(_stored(spark, root)))


def score_labels(spark: SparkSession, root: str) -> DataFrame:
    return comparison.score_labels(comparison_table(spark, root))


def coverage_bands(spark: SparkSession, root: str) -> DataFrame:
    counts = metrics.outcome_counts(_stored(spark, root))
    return comparison.coverage_bands(metrics.coverage_from_counts(counts, MALICIOUS),
                                     metrics.coverage_from_counts(counts, LEGITIMATE))


def coverage_chart_rows(spark: SparkSession, root: str, waf_name: str | None = None) -> DataFrame:
    """The bars of every firewall's two coverage charts, in chart order; of one firewall if named."""
    counts = metrics.outcome_counts(_stored(spark, root))
    rows = comparison.coverage_chart_rows(metrics.coverage_from_counts(counts, MALICIOUS),
                                          metrics.coverage_from_counts(counts, LEGITIMATE))
    return rows if waf_name is None else rows.where(F.col("waf_name") == waf_name)


def quality_zones(spark: SparkSession, root: str) -> DataFrame:
    return comparison.quality_zones(comparison_table(spark, root))


def assessments(spark: SparkSession, root: str) -> DataFrame:
    return comparison.assessments(score_grades(spark, root))


def product_profiles(spark: SparkSession, root: str) -> DataFrame:
    return comparison.product_profiles(published_scores_parse(spark, root))


# --- targets -------------------------------------------------------------------------

def _targets(spark: SparkSession, root: str) -> DataFrame:
    return targets.configured_targets(read_table(spark, root, "target_lists"))


def validate_targets(spark: SparkSession, root: str) -> DataFrame:
    return targets.validate_targets(read_table(spark, root, "target_lists"))


def health_summary(spark: SparkSession, root: str) -> DataFrame:
    """The pre-run gate; raises when any configured target fails a probe."""
    summary = targets.health_summary(_targets(spark, root), read_table(spark, root, "probe_log"))
    targets.require_healthy(summary)
    return summary


def target_lookup(spark: SparkSession, root: str) -> DataFrame:
    return targets.target_lookup(_stored(spark, root), _targets(spark, root))


def scored_targets(spark: SparkSession, root: str) -> DataFrame:
    return targets.scored_targets(_targets(spark, root), metrics.scorecard(_stored(spark, root)))


# --- corpus --------------------------------------------------------------------------

def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "corpus_requests")


def _category_map(spark: SparkSession, root: str) -> DataFrame:
    return category_map_parse(spark, root)


def test_labels(spark: SparkSession, root: str) -> DataFrame:
    return corpus_labels.test_labels(_requests(spark, root), _category_map(spark, root))


def unmapped_tests(spark: SparkSession, root: str) -> DataFrame:
    return corpus_labels.unmapped_tests(_requests(spark, root), _category_map(spark, root))


def manifest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return corpus_labels.manifest_reconciliation(manifest_parse(spark, root), _requests(spark, root),
                                                 _category_map(spark, root))


def encoded_payloads(spark: SparkSession, root: str) -> DataFrame:
    payloads = read_table(spark, root, "payload_lists")
    return payloads.select("family", "line_no", "payload", encode_payload(F.col("payload")).alias("encoded"))


def request_headers_json(spark: SparkSession, root: str) -> DataFrame:
    reqs = verdicts.distinct_requests(_requests(spark, root)).select("source_file", "source_pos", "headers")
    rendered = with_headers_json(reqs)
    return rendered.select("source_file", "source_pos", "headers",
                           F.length("headers").cast("bigint").alias("headers_len"))


def fast_sample(spark: SparkSession, root: str) -> DataFrame:
    return sampling.fast_sample(_requests(spark, root))


def fast_sample_exact(spark: SparkSession, root: str) -> DataFrame:
    return sampling.fast_sample_exact(_requests(spark, root))


def corpus_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse the raw corpus files; bad files go to a quarantined partition beside the requests."""
    out = work_folder(spark, root, "corpus_ingest")
    corpus.write_parsed(corpus.classify_files(read_table(spark, root, "corpus_files")), out)
    return corpus.read_parsed(spark, out)


def corpus_export(spark: SparkSession, root: str) -> DataFrame:
    """Write every corpus file back under its own name, and return the files as rows."""
    request_files.write_corpus(_requests(spark, root), work_folder(spark, root, "corpus_export", uuid4().hex))
    return corpus.export_files(_requests(spark, root))


def payload_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Malicious test requests from the payload lists, also written as one file per family."""
    rows = materialize(payloads.payload_requests(read_table(spark, root, "payload_lists")))
    request_files.write_corpus(rows, work_folder(spark, root, "payload_corpus", uuid4().hex))
    return rows


def recorded_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Legitimate test requests from recorded browsing sessions, also written as one file per site."""
    rows = materialize(recordings.recorded_corpus(read_table(spark, root, "recorded_requests")))
    request_files.write_corpus(rows, work_folder(spark, root, "recorded_corpus", uuid4().hex))
    return rows


# --- verdicts --------------------------------------------------------------------------

def _attempts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "response_attempts")


def request_plan(spark: SparkSession, root: str) -> DataFrame:
    return verdicts.request_plan(_requests(spark, root), _targets(spark, root))


def resolve_attempts(spark: SparkSession, root: str) -> DataFrame:
    return verdicts.resolve_attempts(_attempts(spark, root))


def classify_responses(spark: SparkSession, root: str) -> DataFrame:
    return verdicts.classify_responses(_attempts(spark, root))


def request_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return verdicts.request_verdicts(_attempts(spark, root), _requests(spark, root), _targets(spark, root))


def outages(spark: SparkSession, root: str, min_tries: int = outage.MIN_TRIES) -> DataFrame:
    """When firewalls stopped answering, and how many requests fell into these times."""
    return outage.outages(_attempts(spark, root), min_tries)


def response_pages(spark: SparkSession, root: str) -> DataFrame:
    """The distinct pages of each firewall, and how often they count as blocked or allowed."""
    return pages.response_pages(_attempts(spark, root))


def payload_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Whether each firewall stopped each attack payload in the URL and in the form body."""
    return outcomes.payload_outcomes(read_table(spark, root, "payload_lists"), _stored(spark, root))


def attack_evasions(spark: SparkSession, root: str) -> DataFrame:
    """Attacks that a firewall stops in one spelling and lets through in another."""
    return outcomes.attack_evasions(_stored(spark, root))


def pending_requests(spark: SparkSession, root: str) -> DataFrame:
    """The requests that each configured firewall has not answered yet."""
    return pending.pending_requests(_requests(spark, root), _targets(spark, root), _stored(spark, root))


# --- runs and reports ------------------------------------------------------------------

def run_inputs(spark: SparkSession, root: str) -> runs.RunInputs:
    return runs.RunInputs(requests=_requests(spark, root),
                          target_lists=read_table(spark, root, "target_lists"),
                          probes=read_table(spark, root, "probe_log"),
                          attempts=_attempts(spark, root),
                          category_map=_category_map(spark, root))


def fresh_run(spark: SparkSession, root: str) -> DataFrame:
    """Full run over the recorded traffic; replaces the results table in the working folder."""
    return runs.fresh_run(spark, run_inputs(spark, root), work_folder(spark, root, "fresh_run"))


def fast_run(spark: SparkSession, root: str) -> DataFrame:
    """Run over a reproducible 15% of every corpus file."""
    return runs.fresh_run(spark, run_inputs(spark, root), work_folder(spark, root, "fast_run"), fast=True)


def fresh_run_scorecard(spark: SparkSession, root: str) -> DataFrame:
    results = runs.fresh_run(spark, run_inputs(spark, root), work_folder(spark, root, "fresh_run_scorecard"))
    return metrics.scorecard(results, assume_distinct=True)


def fast_run_scorecard(spark: SparkSession, root: str) -> DataFrame:
    results = runs.fresh_run(spark, run_inputs(spark, root), work_folder(spark, root, "fast_run_scorecard"), fast=True)
    return metrics.scorecard(results, assume_distinct=True)


def _rerun(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, DataFrame]:
    """The stored results and those of a new run, which is kept apart from them."""
    store = work_folder(spark, root, name, uuid4().hex)
    return _stored(spark, root), runs.fresh_run(spark, run_inputs(spark, root), store, balance_files=False)


def results_append(spark: SparkSession, root: str) -> DataFrame:
    """The stored results with those of a new run added."""
    inputs, opts = run_inputs(spark, root), runs.RunOptions()
    runs.check_targets(inputs, opts)
    store = work_folder(spark, root, "results_append", uuid4().hex)
    reruns.append_run(_stored(spark, root), store)
    reruns.append_run(runs.result_rows(inputs, opts), store)
    return reruns.read_runs(spark, store)


def rerun_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per firewall and test, whether a new run judges requests better than the stored one."""
    return reruns.rerun_comparison(*_rerun(spark, root, "rerun_comparison"))


def changed_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The requests that a new run judges differently from the stored one."""
    return reruns.changed_verdicts(*_rerun(spark, root, "changed_verdicts"))


def reuse_report(spark: SparkSession, root: str) -> DataFrame:
    """Report records from the stored results and published scores, without new traffic."""
    return report.report_records(_stored(spark, root), published_scores_parse(spark, root),
                                 _targets(spark, root))


def fresh_run_report(spark: SparkSession, root: str) -> DataFrame:
    results = runs.fresh_run(spark, run_inputs(spark, root), work_folder(spark, root, "fresh_run_report"))
    return report.report_records(results, published_scores_parse(spark, root), _targets(spark, root),
                                 assume_distinct=True, tie_break=("source_file", "source_pos"))


def report_header(spark: SparkSession, root: str) -> DataFrame:
    counts = materialize(metrics.outcome_counts(_stored(spark, root)))
    sc = metrics.scorecard_from_counts(counts)
    return report.report_header(sc, counts, _targets(spark, root))


def benchmark_entry(spark: SparkSession, root: str, fresh: bool = False, fast: bool = False) -> DataFrame:
    """Report on the newest results, or run afresh when asked or when nothing is stored.

    A fresh run's results take the place of the exported ones in all later calls.
    """
    store = work_folder(spark, root, "benchmark")

    def newest(own: Callable[[], DataFrame], table: str) -> DataFrame:
        found = entry.load(own)
        return read_table(spark, root, table) if found is None else found

    return entry.benchmark(spark, run_inputs(spark, root), published_scores_parse(spark, root),
                           stored_results=lambda: newest(lambda: runs.read_results(spark, store), "stored_results"),
                           saved_targets=lambda: newest(lambda: runs.read_saved_targets(spark, store), "target_lists"),
                           store=store, fresh=fresh, fast=fast)


# --- streaming -------------------------------------------------------------------------

def _attempt_stream(spark: SparkSession, root: str) -> DataFrame:
    """The attempt log of ``root``, a file or a folder of part files, read as a file stream."""
    # A stream takes a single file only where the path is a pattern.
    return (spark.readStream.schema(TABLE_SCHEMAS["response_attempts"])
            .parquet(f"{root.rstrip('/')}/response_attempts.parque[t]"))


def _run_live(spark: SparkSession, root: str, name: str) -> str:
    # A new folder for each call, so that a replaced log is read from its start.
    run = uuid4().hex
    store = work_folder(spark, root, name, run, "store")
    query = live.start(spark, _attempt_stream(spark, root), run_inputs(spark, root), store,
                       work_folder(spark, root, name, run, "checkpoint"))
    query.awaitTermination()
    return store


def live_results(spark: SparkSession, root: str) -> DataFrame:
    """Results table kept by the streaming job, after it has read the attempt log."""
    return live.current_results(spark, _run_live(spark, root, "live_results"))


def live_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return live.live_scorecard(spark, _run_live(spark, root, "live_scorecard"))
