"""Which requests a firewall still has to answer, so that only these are sent instead of a whole new run."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wafscope.functions.fingerprint import row_fingerprint
from wafscope.functions.paths import dataset_type, test_name
from wafscope.functions.text import replace_nul, strip_host, with_headers_json
from wafscope.operators.metrics import answered_only
from wafscope.operators.verdicts import REQUEST_KEY, configured_names, distinct_requests, target_array

#: What makes a corpus request and a stored result the same request.
REQUEST = ["dataset_type", "test_name", "method", "url", "headers", "data"]


def pending_requests(requests: DataFrame, targets: DataFrame, results: DataFrame) -> DataFrame:
    """The rows of the request plan that no answered result covers.

    Corpus requests are compared in the form in which results are stored, by a
    128-bit fingerprint.  Results are first reduced to the names that answered each
    request, so requests join them once and are paired with targets afterwards.
    """
    mark = row_fingerprint(results, REQUEST)
    answers = (answered_only(results).join(configured_names(targets), "waf_name", "left_semi")
               .select(mark["h1"].alias("h1"), mark["h2"].alias("h2"), "waf_name")
               .groupBy("h1", "h2").agg(F.collect_set("waf_name").alias("answered_by")))
    sent = distinct_requests(requests).withColumn("sent_headers", strip_host(F.col("headers")))
    stored = with_headers_json(sent, source="sent_headers", drop_host=False)
    stored = stored.select(
        *REQUEST_KEY, "method", F.col("url").alias("sent_url"), "sent_headers", F.col("data").alias("sent_data"), "headers",
        replace_nul(F.col("url")).alias("url"), replace_nul(F.col("data")).alias("data"),
        test_name(F.col("source_file")).alias("test_name"), dataset_type(F.col("source_file")).alias("dataset_type"))
    mark = row_fingerprint(stored, REQUEST)
    found = stored.select("*", mark["h1"].alias("h1"), mark["h2"].alias("h2")).join(answers, ["h1", "h2"], "left")
    paired = found.select("*", F.explode(target_array(targets)).alias("t"))
    answered = F.coalesce(F.array_contains("answered_by", F.col("t.waf_name")), F.lit(False))
    return paired.where(~answered).select(
        "t.waf_name", "t.target_pos", *REQUEST_KEY, "method", F.concat("t.destination_url", "sent_url").alias("full_url"),
        F.col("sent_headers").alias("headers"), F.col("sent_data").alias("data"))
