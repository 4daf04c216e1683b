"""Configuration documents: the category map, published scores and the corpus manifest.

Each document is one small text value (a row of ``config_documents`` or a
whole-text file read with ``spark.read.text(path, wholetext=True)``).  JSON
objects are read as ``map<string, variant>``: Spark keeps every entry in file
order, repeated keys included, and the VARIANT value tells its JSON type, so
the documents are checked and flattened without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

CATEGORY_MAP_DOC = "category_map.json"
PUBLISHED_SCORES_DOC = "published_scores.json"
MANIFEST_DOC = "manifest.csv"

# Score fields of a published result, as the published document names them.
PUBLISHED_TPR = "Security Quality (TPR)"
PUBLISHED_TNR = "Detection Quality (TNR)"
PUBLISHED_BA = "Balanced Accuracy"

_NON_NUMBERS = ["STRING", "BOOLEAN", "VOID"]


def _entries(document: DataFrame, content: str, what: str) -> DataFrame:
    """``(pos, key, value)`` for every entry of a JSON object, in file order.

    Anything but a JSON object fails the job.
    """
    parsed = F.from_json(F.col(content), "map<string,variant>")
    checked = F.when(parsed.isNull(), F.raise_error(F.lit(f"{what} is not a JSON object"))).otherwise(parsed)
    return document.select(F.posexplode(checked).alias("pos", "key", "value"))


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def category_map(document: DataFrame, content: str = "content") -> DataFrame:
    """``(test_name, category)`` for every distinct key of a JSON category map.

    A repeated key keeps its later value; a JSON null gives a NULL category;
    text is kept exactly.  Anything but an object of strings or nulls fails.
    """
    entries = _entries(document, content, CATEGORY_MAP_DOC)
    kind = _json_type(F.col("value"))
    checked = entries.select(
        "pos", "key",
        F.when(kind == "STRING", F.variant_get("value", "$", "string"))
        .when(kind == "VOID", F.lit(None).cast("string"))
        .otherwise(F.raise_error(F.concat(F.lit("category of "), F.col("key"),
                                          F.lit(" is not a string or null")))).alias("category"))
    return (checked.groupBy(F.col("key").alias("test_name"))
            .agg(F.max_by("category", "pos").alias("category")))


def _score(value: Column, field: str) -> Column:
    path = f"$['{field}']"
    kind = _json_type(F.try_variant_get(value, path, "variant"))
    number = F.try_variant_get(value, path, "double")
    return F.when(kind.isNotNull() & ~kind.isin(*_NON_NUMBERS), number)


def published_scores(document: DataFrame, content: str = "content") -> DataFrame:
    """Published results as comparison rows marked ``is_pre_tested``.

    One row per name in file order (``file_pos``, first appearance); a
    repeated name keeps its later scores.  If any entry lacks one of the
    three scores the result is empty, as such a document is unusable.
    """
    entries = _entries(document, content, PUBLISHED_SCORES_DOC)
    scores = entries.select(
        "pos", "key", _score(F.col("value"), PUBLISHED_TPR).alias("tpr"),
        _score(F.col("value"), PUBLISHED_TNR).alias("tnr"), _score(F.col("value"), PUBLISHED_BA).alias("ba"))
    complete = F.col("tpr").isNotNull() & F.col("tnr").isNotNull() & F.col("ba").isNotNull()
    # One document's entries: the window runs over the names of one file.
    everything = Window.partitionBy()
    usable = scores.withColumn("_all", F.bool_and(complete).over(everything)).where(F.col("_all"))
    per_name = usable.groupBy("key").agg(
        F.min("pos").alias("first_pos"),
        F.max_by(F.struct("tpr", "tnr", "ba"), "pos").alias("s"))
    ordered = Window.orderBy("first_pos")
    return per_name.select(
        F.col("key").alias("waf_name"), "s.tpr", "s.tnr", "s.ba",
        (F.row_number().over(ordered) - 1).cast("int").alias("file_pos"),
        F.lit(True).alias("is_pre_tested"))


def target_config(document: DataFrame, content: str = "content") -> DataFrame:
    """A run's saved target configuration: a JSON object from target name to base URL.

    ``(target_pos, waf_name, destination_url)`` in file order; a repeated name
    keeps its first position and its later URL.  Values must be strings.
    """
    entries = _entries(document, content, "target configuration")
    kind = _json_type(F.col("value"))
    urls = entries.select(
        "pos", "key",
        F.when(kind == "STRING", F.variant_get("value", "$", "string"))
        .otherwise(F.raise_error(F.concat(F.lit("URL of "), F.col("key"), F.lit(" is not a string"))))
        .alias("url"))
    per_name = urls.groupBy("key").agg(F.min("pos").alias("first_pos"), F.max_by("url", "pos").alias("url"))
    return per_name.select((F.row_number().over(Window.orderBy("first_pos")) - 1).cast("int").alias("target_pos"),
                           F.col("key").alias("waf_name"), F.col("url").alias("destination_url"))


def manifest(document: DataFrame, content: str = "content") -> DataFrame:
    """Corpus manifest lines: ``(line_no, test_name, category, request_count)``.

    The first line is the header; lines end in CRLF or LF; empty lines are
    skipped but still counted by ``line_no``.
    """
    lines = document.select(F.posexplode(F.split(F.col(content), r"\r?\n")).alias("pos", "line"))
    pattern = r"^([^,]*),(.*),([^,]*)$"
    return (lines.where((F.col("pos") > 0) & (F.col("line") != ""))
            .select(F.col("pos").cast("int").alias("line_no"),
                    F.regexp_extract("line", pattern, 1).alias("test_name"),
                    F.regexp_extract("line", pattern, 2).alias("category"),
                    F.regexp_extract("line", pattern, 3).cast("bigint").alias("request_count")))


def lookup_category(test_name: Column, dataset_type: Column, mapped: Column) -> Column:
    """Category stamped on a result row: the mapped value, else the test name for
    attacks, else NULL."""
    return F.when(mapped.isNotNull(), mapped).when(dataset_type == F.lit("Malicious"), test_name)


MANIFEST_SQL = r"""
WITH d AS (SELECT content FROM config_documents WHERE doc_name = 'manifest.csv'),
l AS (SELECT unnest(regexp_split_to_array(content, '\r?\n')) AS line,
             generate_subscripts(regexp_split_to_array(content, '\r?\n'), 1) - 1 AS pos FROM d)
SELECT CAST(pos AS INTEGER) AS line_no,
  regexp_extract(line, '^([^,]*),(.*),([^,]*)$', 1) AS test_name,
  regexp_extract(line, '^([^,]*),(.*),([^,]*)$', 2) AS category,
  CAST(regexp_extract(line, '^([^,]*),(.*),([^,]*)$', 3) AS BIGINT) AS request_count
FROM l WHERE pos > 0 AND line <> ''
"""


# Reference SQL (DuckDB): json_each lists an object's entries in file order,
# repeated keys included, with an increasing id.
CATEGORY_MAP_SQL = """
WITH e AS (
  SELECT j.key, j.value, j.type, j.id FROM config_documents d, json_each(d.content) j
  WHERE d.doc_name = 'category_map.json'),
r AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY id DESC) AS rn FROM e)
SELECT key AS test_name, CASE WHEN type = 'NULL' THEN NULL ELSE value ->> '$' END AS category
FROM r WHERE rn = 1
"""

PUBLISHED_SCORES_SQL = """
WITH e AS (
  SELECT j.key, j.value, j.id FROM config_documents d, json_each(d.content) j
  WHERE d.doc_name = 'published_scores.json'),
s AS (
  SELECT key, id,
    CASE WHEN json_type(value, '$."Security Quality (TPR)"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN CAST(value ->> '$."Security Quality (TPR)"' AS DOUBLE) END AS tpr,
    CASE WHEN json_type(value, '$."Detection Quality (TNR)"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN CAST(value ->> '$."Detection Quality (TNR)"' AS DOUBLE) END AS tnr,
    CASE WHEN json_type(value, '$."Balanced Accuracy"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN CAST(value ->> '$."Balanced Accuracy"' AS DOUBLE) END AS ba
  FROM e),
ok AS (SELECT bool_and(tpr IS NOT NULL AND tnr IS NOT NULL AND ba IS NOT NULL) AS complete FROM s),
n AS (
  SELECT key, min(id) AS first_id, arg_max(tpr, id) AS tpr, arg_max(tnr, id) AS tnr, arg_max(ba, id) AS ba
  FROM s GROUP BY key)
SELECT key AS waf_name, tpr, tnr, ba,
  CAST(row_number() OVER (ORDER BY first_id) - 1 AS INTEGER) AS file_pos, true AS is_pre_tested
FROM n WHERE (SELECT complete FROM ok)
"""
