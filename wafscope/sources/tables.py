"""Read the benchmark's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wafscope.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def config_document(spark: SparkSession, root: str, doc_name: str) -> DataFrame:
    """The one-row ``content`` of a named configuration document."""
    docs = read_table(spark, root, "config_documents")
    return docs.where(docs.doc_name == doc_name).select("content")
