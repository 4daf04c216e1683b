"""The package's operators applied to a folder of tables, with production settings.

Every query takes the session and the folder that holds ``documents.parquet``,
``labels.parquet`` and ``embeddings.parquet``, works on all their rows and whole
texts, and returns one row per document, vector, piece or match.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, functions as F

from wafscope.llm import (centroids, embedding_dedup, language_model, near_dedup, packing, periodic_runs,
                          piece_lattice, quality, repeated_text, resharding, token_counts, top_k, toxicity)
from wafscope.operators.common import materialize
from wafscope.session import work_dir
from wafscope.sources.tables import table_path


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles have a similarity of 0.8 or more."""
    return near_dedup.near_duplicates(_table(spark, sf_dir, "documents"), words=4)


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, sf_dir, "embeddings"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """log10 probability of every document; a tenth of the ids, by checksum, is never learned from."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    scored = language_model.score(_table(spark, sf_dir, "documents"), ~held_out)
    return scored.withColumn("held_out", ~F.col("learned")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def best_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three most probable ways to write every document in pieces, and a checksum of the text that the best one gives back."""
    docs, model = _table(spark, sf_dir, "documents"), tokenizer_file("piece_bpe_32k.model")
    scores = piece_lattice.piece_scores(docs, model)
    found = piece_lattice.decode(piece_lattice.encode(docs, model, scores, best=3), model)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "score", "next",
                        F.crc32(F.col("text").cast("binary")).alias("text_crc32"))


def exact_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 best other vectors, by integer inner product, of every vector whose id is divisible by 50."""
    return top_k.top_k(_table(spark, sf_dir, "embeddings"), F.col("id") % 50 == 0)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids, by checksum, is never learned from."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs.where(~held_out), _table(spark, sf_dir, "labels"))
    return (toxicity.score(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that also start in one with a smaller id."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return (repeated_text.remove_repeats(docs, 50)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256")))


def even_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that arrive sharded by source, placed in 8 shards of nearly equal bytes.

    One large source overfills its shard; the fewest bytes that even the sizes out move.
    Shards that change are written to the shared folder, and their rows come from there.
    """
    docs, old = _table(spark, sf_dir, "documents"), F.pmod(F.xxhash64("source"), F.lit(8)).cast("int")
    placed = materialize(resharding.reshard(docs, old, shards=8))
    folder = work_dir(spark, "shards", uuid4().hex)
    changed = resharding.rewrite_changed(docs, placed, folder, old)
    columns = ["doc_id", "size", "text_crc32", "old_shard", "shard", "slot"]
    rows = placed.where(~F.col("shard").isin(changed)).select(*columns)
    if changed:
        written = spark.read.parquet(folder).select("*", *resharding.measured(F.col("text")), old.alias("old_shard"))
        rows = rows.unionByName(written.select(*columns))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096."""
    counts = token_counts.count_tokens(_table(spark, sf_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed in sequences of 2,048 tokens; one row per piece, with a checksum of its ids."""
    pieces = packing.pack(_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the ids, by checksum, is never learned from."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    model = quality.fit(docs.where(~held_out), _table(spark, sf_dir, "labels"))
    return (quality.score(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def periodic_passages(docs: DataFrame) -> DataFrame:
    """How many stretches of each document repeat themselves, the longest one, and checksums of all and of what is left.

    Of equally long stretches the first counts, then the one of the shortest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                                 (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"),
                                                               r["period"].cast("string")), F.lit("\n")))
    found = periodic_runs.collapse_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div (-longest.period)").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest of 16 centroids for every embedding of 64 numbers, after 3 rounds."""
    found = centroids.cluster_vectors(_table(spark, sf_dir, "embeddings"), clusters=16, rounds=3)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
