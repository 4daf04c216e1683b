"""From raw documents to packed training sequences.

``STAGES`` run in order.  Each takes what the one before it kept; all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wafscope.functions.fingerprint import row_fingerprint
from wafscope.llm import near_dedup, packing, repeated_text, toxicity
from wafscope.llm.queries import tokenizer_file
from wafscope.session import work_dir
from wafscope.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn toxicity from the labelled documents and drop every document scored 0.7 or more."""
    model = toxicity.fit(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return toxicity.score(docs, model, score_column="toxicity").where("toxicity < 0.7").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, that of the smallest id, of each group of documents with a 5-word shingle similarity of 0.8 or more.

    Rows are told apart by all their columns, not by id: of equal rows one stays,
    texts that share an id are judged each by itself, and null ids come last.
    """
    rows = docs.withColumn("_row", row_fingerprint(docs)["h1"])
    groups = near_dedup.near_duplicates(rows, words=5, id_column="_row").select("_row", "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row")
    kept = groups.join(rows.select("_row", "doc_id").distinct(), "_row").groupBy("component_id").agg(first)
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words that a document with a smaller id also holds.

    Shorter ones, such as a shared sentence or licence line, and all documents stay.
    """
    cut = repeated_text.remove_repeats(docs, length=51, words=True)
    text = F.col("text").cast("string")
    return (cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, in sequences of 2,048."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result but the last is written to the shared folder and read again."""
    from uuid import uuid4

    folder = work_dir(spark, "pipeline", uuid4().hex)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
