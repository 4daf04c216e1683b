"""Per corpus file: the labels a run stamps on its rows, and checks against the map and manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from wafscope.functions.paths import dataset_type, test_name
from wafscope.operators.common import LEGITIMATE
from wafscope.sources.config_docs import lookup_category


def file_sizes(requests: DataFrame) -> DataFrame:
    """``(source_file, n_requests)``: distinct request positions per file.

    Counted as distinct keys first (shuffled by the whole key, so a large
    file spreads over many tasks), then summed per file.
    """
    keys = requests.select("source_file", "source_pos").distinct()
    return keys.groupBy("source_file").agg(F.count(F.lit(1)).cast("bigint").alias("n_requests"))


def mapped_categories(category_map: DataFrame) -> DataFrame:
    """Map entries with a category (a JSON null counts as absent), broadcast.

    The map comes from one configuration document, so its size is bounded
    by that single value; a shuffled join on the test name would instead put
    a whole hot test in one task.
    """
    return F.broadcast(category_map.where(F.col("category").isNotNull()).select(
        "test_name", F.col("category").alias("mapped")))


def test_labels(requests: DataFrame, category_map: DataFrame) -> DataFrame:
    """Test name, class label, request count and category of every corpus file."""
    files = file_sizes(requests).select(
        "source_file", test_name(F.col("source_file")).alias("test_name"),
        dataset_type(F.col("source_file")).alias("dataset_type"), "n_requests")
    joined = files.join(mapped_categories(category_map), "test_name", "left")
    return joined.select("source_file", "test_name", "dataset_type", "n_requests",
                         lookup_category(F.col("test_name"), F.col("dataset_type"), F.col("mapped"))
                         .alias("category"))


def unmapped_tests(requests: DataFrame, category_map: DataFrame) -> DataFrame:
    """Legitimate files whose test has no category: their rows get a NULL category."""
    labels = test_labels(requests, category_map)
    return (labels.where((F.col("dataset_type") == LEGITIMATE) & F.col("category").isNull())
            .select("source_file", "test_name", "n_requests"))


def manifest_reconciliation(manifest: DataFrame, requests: DataFrame, category_map: DataFrame) -> DataFrame:
    """Manifest claims next to the corpus and the map, per test name.

    A name repeated in the manifest takes its later line.  Corpus counts
    cover the files directly in the ``Legitimate`` folder.
    """
    latest = Window.partitionBy("test_name").orderBy(F.col("line_no").desc())
    claims = (manifest.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1)
              .select("test_name", F.col("category").alias("manifest_category"),
                      F.col("request_count").alias("manifest_count")))
    legit = requests.where(dataset_type(F.col("source_file")) == LEGITIMATE)
    corpus = (file_sizes(legit).select(test_name(F.col("source_file")).alias("test_name"), "n_requests")
              .groupBy("test_name").agg(F.sum("n_requests").cast("bigint").alias("corpus_count")))
    both = claims.join(corpus, "test_name", "full_outer")
    return (both.join(mapped_categories(category_map), "test_name", "left")
            .select("test_name", "manifest_category", "manifest_count",
                    F.coalesce("corpus_count", F.lit(0).cast("bigint")).alias("corpus_count"),
                    F.col("mapped").alias("map_category")))


# Reference SQL (DuckDB), with the category map read from its document.
def _labels_sql() -> str:
    from wafscope.sources.config_docs import CATEGORY_MAP_SQL
    return f"""
WITH category_map AS ({CATEGORY_MAP_SQL}),
f AS (
  SELECT source_file, regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\\.json$', '') AS test_name,
    regexp_extract(source_file, '([^/]*)/[^/]*$', 1) AS dataset_type,
    CAST(count(DISTINCT source_pos) AS BIGINT) AS n_requests
  FROM corpus_requests GROUP BY source_file),
labels AS (
  SELECT f.source_file, f.test_name, f.dataset_type, f.n_requests,
    coalesce(m.category, CASE WHEN f.dataset_type = 'Malicious' THEN f.test_name END) AS category
  FROM f LEFT JOIN (SELECT * FROM category_map WHERE category IS NOT NULL) m USING (test_name))
"""


TEST_LABELS_SQL = _labels_sql() + "SELECT * FROM labels"

UNMAPPED_TESTS_SQL = _labels_sql() + """SELECT source_file, test_name, n_requests FROM labels
WHERE dataset_type = 'Legitimate' AND category IS NULL"""


def _reconciliation_sql() -> str:
    from wafscope.sources.config_docs import CATEGORY_MAP_SQL, MANIFEST_SQL
    return f"""
WITH category_map AS ({CATEGORY_MAP_SQL}), manifest AS ({MANIFEST_SQL}),
claims AS (
  SELECT test_name, category AS manifest_category, request_count AS manifest_count FROM (
    SELECT *, row_number() OVER (PARTITION BY test_name ORDER BY line_no DESC) AS rn FROM manifest) WHERE rn = 1),
legit AS (
  SELECT regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\\.json$', '') AS test_name,
    CAST(count(DISTINCT (source_file, source_pos)) AS BIGINT) AS corpus_count
  FROM corpus_requests WHERE regexp_extract(source_file, '([^/]*)/[^/]*$', 1) = 'Legitimate' GROUP BY 1),
names AS (SELECT test_name FROM claims UNION SELECT test_name FROM legit)
SELECT n.test_name, c.manifest_category, c.manifest_count, coalesce(l.corpus_count, 0) AS corpus_count,
  m.category AS map_category
FROM names n LEFT JOIN claims c USING (test_name) LEFT JOIN legit l USING (test_name)
  LEFT JOIN (SELECT * FROM category_map WHERE category IS NOT NULL) m USING (test_name)
"""


MANIFEST_RECONCILIATION_SQL = _reconciliation_sql()
