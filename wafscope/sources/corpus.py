"""Request corpora: parse raw corpus files, and render them again.

A corpus file is a JSON array of ``{method, url, headers, data}`` objects.
Its label comes from its path: the test name is the file stem and the class
is the folder that holds the file (``Malicious`` or ``Legitimate``; nested
folders carry their own name and are scored in neither class).

Each file is parsed twice: as VARIANT elements, which keep the JSON types for
strict checks, and as typed rows with header entries in file order.  A file that fails the checks
goes whole to a quarantine table with its path and a reason, and the rest of
the corpus is still ingested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from wafscope.functions.paths import dataset_type, test_name
from wafscope.schemas import HEADERS, REQUESTS

REQUEST_ARRAY = T.ArrayType(T.StructType([
    T.StructField("method", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("headers", HEADERS), T.StructField("data", T.StringType())]))

REASON_INVALID_JSON = "content is not valid JSON"
REASON_NOT_ARRAY = "content is not a JSON array"
REASON_BAD_ELEMENT = "an element is not a request object with string method and url"

QUARANTINE_SCHEMA = "path string, reason string, content string"


def _kind(value: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(value, path, "variant"))


def _is_request(e: Column) -> Column:
    """Element is an object with string method and url, string-or-null data and
    an object of strings (or null) as headers."""
    h = _kind(e, "$.headers")
    headers_ok = (h.isNull() | (h == "VOID")
                  | (F.startswith(h, F.lit("OBJECT"))
                     & F.coalesce(F.forall(F.map_values(F.try_variant_get(e, "$.headers", "map<string,variant>")),
                                           lambda x: F.schema_of_variant(x) == "STRING"), F.lit(False))))
    return (F.startswith(F.schema_of_variant(e), F.lit("OBJECT"))
            & F.coalesce(_kind(e, "$.method") == "STRING", F.lit(False))
            & F.coalesce(_kind(e, "$.url") == "STRING", F.lit(False))
            & F.coalesce(_kind(e, "$.data").isin("STRING", "VOID"), F.lit(True))
            & headers_ok)


def _last_of_repeated(headers: Column) -> Column:
    """Each name once, at its first place and with its last value; ``from_json`` keeps every entry."""
    names, values = F.map_keys(headers), F.map_values(headers)
    distinct = F.array_distinct(names)
    last = F.transform(distinct, lambda name: F.element_at(
        values, (F.size(names) - F.array_position(F.reverse(names), name) + 1).cast("int")))
    return F.when(F.size(distinct) == F.size(names), headers).otherwise(F.map_from_arrays(distinct, last))


def classify_files(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """``files`` plus ``parsed`` (typed request array) and ``reason`` (NULL when good).

    Only paths ending in ``.json`` are kept, at any depth, including names
    that start with ``_``.  Each file is parsed once as an array of VARIANT
    elements, so that Spark's size limit for a VARIANT holds for one request
    and not for a file, and once as typed rows; each parse has a projection of
    its own, so none is repeated for the several checks that read it.

    Of a key that an object repeats, the last value counts.  Spark decides
    that by a session setting, which this function turns on.
    """
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    json_files = files.where(F.col(path).endswith(".json"))
    parsed = json_files.select(F.col(path).alias("path"), F.col(content).alias("content"),
                               F.from_json(F.col(content), "array<variant>").alias("_elements"),
                               F.from_json(F.col(content), REQUEST_ARRAY).alias("parsed"))
    elements = F.col("_elements")
    reason = (F.when(elements.isNull() & F.try_parse_json("content").isNull(), F.lit(REASON_INVALID_JSON))
              .when(elements.isNull(), F.lit(REASON_NOT_ARRAY))
              .when(~F.coalesce(F.forall(elements, _is_request), F.lit(False)), F.lit(REASON_BAD_ELEMENT)))
    requests = F.transform("parsed", lambda r: F.struct(r["method"].alias("method"), r["url"].alias("url"),
                                                        _last_of_repeated(r["headers"]).alias("headers"),
                                                        r["data"].alias("data")))
    return parsed.withColumn("reason", reason).withColumn("parsed", requests).drop("_elements")


def requests_from_files(classified: DataFrame) -> DataFrame:
    """One row per element of every good file, keyed by (source_file, source_pos)."""
    good = classified.where(F.col("reason").isNull())
    return (good.select(F.col("path").alias("source_file"), F.posexplode("parsed").alias("pos", "r"))
            .select("source_file", F.col("pos").cast("bigint").alias("source_pos"),
                    test_name(F.col("source_file")).alias("test_name"),
                    dataset_type(F.col("source_file")).alias("dataset_type"),
                    "r.method", "r.url", "r.headers", "r.data"))


def write_parsed(classified: DataFrame, out: str) -> None:
    """Write the requests of good files and the text of bad ones in one pass over the files.

    The table is partitioned by ``quarantined``; see :func:`read_parsed` and
    :func:`read_quarantine`.
    """
    bad = F.col("reason").isNotNull()
    # The text of a good file is dropped first, or every request would carry it.
    split = classified.select(bad.alias("quarantined"), F.col("path").alias("source_file"), "reason",
                              F.when(bad, F.col("content")).alias("content"),
                              F.when(~bad, F.col("parsed")).alias("parsed"))
    rows = split.select("quarantined", "source_file", "reason", "content", F.posexplode_outer("parsed").alias("pos", "r"))
    (rows.where(F.col("quarantined") | F.col("pos").isNotNull())
     .select("quarantined", "source_file", F.col("pos").cast("bigint").alias("source_pos"),
             test_name(F.col("source_file")).alias("test_name"), dataset_type(F.col("source_file")).alias("dataset_type"),
             "r.method", "r.url", "r.headers", "r.data", "reason", "content")
     .write.mode("overwrite").partitionBy("quarantined").parquet(out))


def read_parsed(spark: SparkSession, out: str) -> DataFrame:
    """The requests that :func:`write_parsed` wrote."""
    stored = T.StructType([*REQUESTS.fields, T.StructField("quarantined", T.BooleanType())])
    return spark.read.schema(stored).parquet(out).where(~F.col("quarantined")).drop("quarantined")


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """``(path, reason, content)`` of the bad files that :func:`write_parsed` wrote."""
    return (spark.read.schema("source_file string, reason string, content string, quarantined boolean").parquet(out)
            .where("quarantined").select(F.col("source_file").alias("path"), "reason", "content"))


def quarantine_from_files(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("path", "reason", "content")


def read_corpus_folder(spark: SparkSession, root: str) -> DataFrame:
    """``(path, content)`` of every ``*.json`` file under ``root``, path relative to ``root``.

    Each file is one value (``wholetext``), so parallelism comes from the
    number of files.  Spark's file listing skips names that start with ``_``
    or ``.``; keep such files out of corpus folders or load them through a
    ``(path, content)`` table.
    """
    base = root.rstrip("/")
    df = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json")
          .text(base, wholetext=True))
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rel = F.regexp_extract(full, r"^.*?" + _escape_regex(_strip_scheme(base)) + r"/(.*)$", 1)
    return df.select(rel.alias("path"), F.col("value").alias("content"))


def _strip_scheme(path: str) -> str:
    return path.split(":", 1)[1].lstrip("/") if "://" in path or path.startswith("file:") else path.lstrip("/")


def _escape_regex(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)


def corpus_union(*corpora: DataFrame) -> DataFrame:
    """Concatenate request tables (malicious and legitimate corpora), keeping repeats."""
    out = corpora[0]
    for more in corpora[1:]:
        out = out.unionByName(more)
    return out


# --- export ------------------------------------------------------------------------

def export_files(requests: DataFrame) -> DataFrame:
    """``(source_file, n_requests, content)``: each file's distinct requests as a JSON array
    in source_pos order, NULL headers and data written as JSON null.

    The output format is one value per file, so a file's requests meet in one
    task; a corpus file is bounded by the whole-file limit just as it is when
    read.  Repeated request keys are dropped first.
    """
    distinct = requests.dropDuplicates(["source_file", "source_pos"])
    element = F.to_json(F.struct("method", "url", "headers", "data"), {"ignoreNullFields": "false"})
    per_file = distinct.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.array_sort(F.collect_list(F.struct(F.col("source_pos"), element.alias("json")))).alias("items"))
    return per_file.select("source_file", F.col("n_requests").cast("bigint"),
                           F.concat(F.lit("["), F.array_join(F.transform("items", lambda x: x["json"]), ", "),
                                    F.lit("]")).alias("content"))
