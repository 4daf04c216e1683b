"""Exact nearest vectors by integer inner product, with whole blocks skipped by their bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from wafscope.operators.common import materialize

#: Vectors that share one bound, blocks that one task scores in turn, and
#: queries that it scores them for.
BLOCK, BLOCKS, QUERIES = 256, 64, 256


def quantized(vectors: DataFrame, levels: int, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``v``, each component as floor(levels * x); vectors without a full set of numbers are left out."""
    limit = float(1 << 62)
    v = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & usable)
            .select(F.col(id_column).cast("long").alias("id"),
                    F.transform(v, lambda x: F.floor(F.greatest(F.least(x * levels, F.lit(limit)), F.lit(-limit))))
                    .alias("v")))


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer inner products: in floating point while every partial sum is exact there."""
    if not rows.size or not queries.size:
        return np.zeros((len(queries), len(rows)), np.int64)
    most = float(np.abs(queries).max()) * float(np.abs(rows).max()) * queries.shape[1]
    if most < 2.0 ** 53:
        return (queries.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return queries @ rows.T


def best_of_blocks(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                   k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query position, ids, scores) of each query's ``k`` best rows, ties to smaller ids.

    A block's bound is the sum over components of the larger of query value
    times block minimum or maximum.  Each query takes blocks by falling bound and
    stops when the next bound lies below its k-th score.
    """
    starts = range(0, len(rows), BLOCK)
    high = np.stack([rows[s:s + BLOCK].max(0) for s in starts]).astype(float)
    low = np.stack([rows[s:s + BLOCK].min(0) for s in starts]).astype(float)
    q = queries.astype(float)
    bounds = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
    bounds += np.abs(bounds) * 1e-12 + 1
    order = np.argsort(-bounds, axis=1)
    none = np.zeros(0, np.int64)
    found: list[tuple[np.ndarray, np.ndarray]] = [(none, none)] * len(queries)
    open_queries = np.arange(len(queries))
    for turn in range(len(high)):
        block = order[open_queries, turn]
        floor = np.array([found[i][1][-1] if len(found[i][1]) == k else -np.inf for i in open_queries], float)
        still = bounds[open_queries, block] >= floor
        open_queries, block = open_queries[still], block[still]
        if not len(open_queries):
            break
        for b in np.unique(block):
            asking = open_queries[block == b]
            part = slice(b * BLOCK, (b + 1) * BLOCK)
            scores = _products(queries[asking], rows[part])
            for i, row in zip(asking, scores):
                least = found[i][1][-1] if len(found[i][1]) == k else row.min()
                other = (ids[part] != query_ids[i]) & (row >= least)
                all_ids = np.concatenate([found[i][0], ids[part][other]])
                all_scores = np.concatenate([found[i][1], row[other]])
                best = np.lexsort((all_ids, -all_scores))[:k]
                found[i] = all_ids[best], all_scores[best]
    for i, (best_ids, best_scores) in enumerate(found):
        yield i, best_ids, best_scores


def _bundled(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows in id order, ``size`` at a time: one row each with a number, ids and components."""
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []

        def out(table: pa.Table) -> Iterator[pa.RecordBatch]:
            nonlocal number
            for start in range(0, len(table), size):
                part = table.slice(start, size)
                width = np.array([len(v) for v in part["v"]], np.int64)
                for dims in np.unique(width):  # only vectors of one length have an inner product
                    rows = part.filter(pa.array(width == dims))
                    values = rows["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
                    ids = rows["id"].to_numpy()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number]), pa.array([int(dims)]), pa.array([ids.astype("<i8").tobytes()]),
                         pa.array([values.astype("<i8").tobytes()])], [name, "dims", f"{name}_ids", f"{name}_values"])
                    number += 1

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= size:
                table = pa.Table.from_batches(held)
                whole = len(table) // size * size
                yield from out(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if held:
            yield from out(pa.Table.from_batches(held))

    return rows.mapInArrow(bundle, f"{name} long, dims long, {name}_ids binary, {name}_values binary")


def top_k(vectors: DataFrame, is_query, k: int = 5, levels: int = 256, id_column: str = "vec_id",
          vector_column: str = "embedding") -> DataFrame:
    """Each query's ``k`` other rows of highest integer inner product: query_id, rank, id, score.

    Queries are the rows where ``is_query`` (a condition on ``id``) holds.  They
    are compared with every row in bundles: ``QUERIES`` queries against
    ``BLOCK * BLOCKS`` rows, which one task scores block by block.  Only the best
    ``k`` of each bundle go on.  Rows with a null id, or a vector that is null or
    holds null or non-finite components, take no part; vectors of another length
    are not compared; equal scores go to the smaller id; a row repeated under its
    own id is no candidate for itself and asks once, with its smallest vector.
    """
    rows = quantized(vectors, levels, id_column, vector_column)
    in_order = rows.repartitionByRange("id").sortWithinPartitions("id")
    stored = materialize(_bundled(in_order, BLOCK * BLOCKS, "bundle"))
    asked = materialize(_bundled(rows.where(is_query).groupBy("id").agg(F.min("v").alias("v")), QUERIES, "asked"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, query_ids = (np.frombuffer(pair[c], "<i8") for c in ("bundle_ids", "asked_ids"))
                data = np.frombuffer(pair["bundle_values"], "<i8").reshape(len(ids), -1)
                queries = np.frombuffer(pair["asked_values"], "<i8").reshape(len(query_ids), -1)
                found = list(best_of_blocks(queries, query_ids, data, ids, k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, [len(f[1]) for f in found])),
                     pa.array(np.concatenate([f[1] for f in found])), pa.array(np.concatenate([f[2] for f in found]))],
                    ["query_id", "id", "score"])

    # Bundle numbers are paired first; each side's vectors then join by number.
    keys = stored.select("bundle", "dims").join(asked.select("asked", "dims"), "dims").drop("dims")
    pairs = keys.join(stored.drop("dims"), "bundle").join(asked.drop("dims"), "asked")
    scored = pairs.select("bundle_ids", "bundle_values", "asked_ids", "asked_values").mapInArrow(
        score, "query_id long, id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (scored.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
