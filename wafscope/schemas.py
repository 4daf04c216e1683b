"""Fixed schemas of the tables the operators read and write.

Inputs are read with these schemas instead of inferring them, so a missing
column fails at once and an extra column is ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

TARGET_LISTS = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("target_pos", T.IntegerType()),
    T.StructField("waf_name", T.StringType()),
    T.StructField("destination_url", T.StringType()),
])

CONFIG_DOCUMENTS = T.StructType([
    T.StructField("doc_name", T.StringType()),
    T.StructField("content", T.StringType()),
])

PROBE_LOG = T.StructType([
    T.StructField("waf_name", T.StringType()),
    T.StructField("probe", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("probed_at", T.TimestampNTZType()),
])

CORPUS_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
])

HEADERS = T.MapType(T.StringType(), T.StringType())

CORPUS_REQUESTS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("source_pos", T.LongType()),
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("headers", HEADERS),
    T.StructField("data", T.StringType()),
])

PAYLOAD_LISTS = T.StructType([
    T.StructField("family", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("payload", T.StringType()),
])

RESPONSE_ATTEMPTS = T.StructType([
    T.StructField("waf_name", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_pos", T.LongType()),
    T.StructField("attempt_no", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("sent_at", T.TimestampNTZType()),
])

# The results table as exported by earlier runs: one row per request and target.
STORED_RESULTS = T.StructType([
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("headers", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("machine_name", T.StringType()),
    T.StructField("destination_url", T.StringType()),
    T.StructField("waf_name", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("test_name", T.StringType()),
    T.StructField("dataset_type", T.StringType()),
    T.StructField("response_status_code", T.IntegerType()),
    T.StructField("is_blocked", T.BooleanType()),
    T.StructField("test_id", T.LongType()),
    T.StructField("category", T.StringType()),
])

# The results table this library writes: the exported columns plus the
# request key and the measured header length.
RESULTS = T.StructType(STORED_RESULTS.fields + [
    T.StructField("source_file", T.StringType()),
    T.StructField("source_pos", T.LongType()),
    T.StructField("headers_len", T.LongType()),
])

RESULT_COLUMNS = [f.name for f in RESULTS.fields]

# Parsed corpus requests with their path labels.
REQUESTS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("source_pos", T.LongType()),
    T.StructField("test_name", T.StringType()),
    T.StructField("dataset_type", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("headers", HEADERS),
    T.StructField("data", T.StringType()),
])

RECORDED_REQUESTS = T.StructType([
    T.StructField("recording_id", T.LongType()),
    T.StructField("entry_no", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]))),
    T.StructField("body", T.StringType()),
])

TABLE_SCHEMAS = {
    "target_lists": TARGET_LISTS,
    "config_documents": CONFIG_DOCUMENTS,
    "probe_log": PROBE_LOG,
    "corpus_files": CORPUS_FILES,
    "corpus_requests": CORPUS_REQUESTS,
    "payload_lists": PAYLOAD_LISTS,
    "response_attempts": RESPONSE_ATTEMPTS,
    "stored_results": STORED_RESULTS,
    "recorded_requests": RECORDED_REQUESTS,
}
