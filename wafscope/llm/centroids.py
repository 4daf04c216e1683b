"""Clusters of vectors in whole numbers: far centroids are ruled out by their leading Walsh-Hadamard coefficients."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wafscope.operators.common import materialize

#: Components of a vector, and the coefficients after which centroids are ruled out.
SIZE, STEPS = 64, (8, 16, 32, 64)
#: Vectors compared at once, and the size of components from which squared
#: distances between coefficients could leave 64 bits.
ROWS, LARGEST = 4096, 1 << 21


def _sign_changes() -> np.ndarray:
    """The order of the transform's rows from few to many changes of sign, so from coarse to fine."""
    signs = np.ones((1, 1), np.int8)
    while len(signs) < SIZE:
        signs = np.block([[signs, signs], [signs, -signs]])
    return np.argsort((np.diff(signs, axis=1) != 0).sum(1))


_COARSE_FIRST = _sign_changes()


def walsh(rows: np.ndarray) -> np.ndarray:
    """Exact integer Walsh-Hadamard coefficients of each row, coarse ones first.

    Squared distances between coefficients are ``SIZE`` times those between the rows.
    """
    half = 1
    while half < SIZE:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), SIZE)
        half *= 2
    return rows[:, _COARSE_FIRST]


def _added(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    rest = a - b
    return np.einsum("...i,...i->...", rest, rest)


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid, ties to the smaller number, and its squared distance.

    What leading coefficients add up to never exceeds the whole distance.  The
    likeliest centroid's distance is finished first; others go as soon as their
    sum is strictly larger, and those left have all coefficients compared.
    """
    best, least = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    far = walsh(centroids)
    for start in range(0, len(rows), ROWS):
        near = walsh(rows[start:start + ROWS])
        leading = _added(near[:, None, :STEPS[0]], far[None, :, :STEPS[0]])
        bound = _added(near, far[leading.argmin(1)])
        row, number = np.nonzero(leading <= bound[:, None])
        sums = leading[row, number]
        for done, step in zip(STEPS, STEPS[1:]):
            sums = sums + _added(near[row, done:step], far[number, done:step])
            left = sums <= bound[row]
            row, number, sums = row[left], number[left], sums[left]
        order = np.lexsort((number, sums, row))
        first = order[np.unique(row[order], return_index=True)[1]]
        best[start:start + ROWS], least[start:start + ROWS] = number[first], sums[first] // SIZE
    return best, least


def _whole(batch: pa.RecordBatch, levels: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and floor(levels * x) of the vectors of ``SIZE`` usable components."""
    import pyarrow.compute as pc

    batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch["v"]), SIZE), False))
    values = batch["v"].flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, SIZE) * levels
    usable = (np.abs(values) < LARGEST).all(1)  # false for NaN, which stands for null as well
    return batch["id"].filter(pa.array(usable)), np.floor(values[usable]).astype(np.int64)


def first_centroids(vectors: DataFrame, clusters: int, levels: int, seed: int) -> np.ndarray:
    """The vectors whose ``<seed>:<id>`` has the smallest SHA-256, in the order of these."""
    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = _whole(batch, levels)
            names = keys.to_numpy(zero_copy_only=False)
            order = np.argsort(names)
            order = order[names[order] <= names[order[:clusters][-1:]]] if len(order) else order
            order = order[np.lexsort((*rows[order].T[::-1], names[order]))][:clusters]
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(order)),
                                              pa.array(rows[order].tolist(), pa.list_(pa.int64()))], ["key", "v"])

    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    drawn = (vectors.where("id IS NOT NULL").select(key.alias("id"), "v")
             .mapInArrow(smallest, "key string, v array<long>")
             .orderBy("key", "v").limit(clusters).collect())
    return np.array([r["v"] for r in drawn], np.int64).reshape(-1, SIZE)


def _moved(vectors: DataFrame, centroids: np.ndarray, levels: int) -> np.ndarray:
    """Every centroid at the floored mean of the vectors nearest to it; one without vectors stays."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            rows = _whole(batch, levels)[1]
            chosen = nearest(rows, centroids)[0]
            count += np.bincount(chosen, minlength=len(centroids))
            np.add.at(total, chosen, rows)
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(count[held]),
                                          pa.array(total[held].tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "n", "total"])

    parts = vectors.mapInArrow(sums, "cluster long, n long, total array<long>")
    added = parts.groupBy("cluster").agg(F.sum("n").alias("n"),
                                         F.array(*[F.sum(F.col("total")[i]) for i in range(SIZE)]).alias("total"))
    moved = centroids.copy()
    for row in added.collect():
        moved[row["cluster"]] = np.array(row["total"], np.int64) // row["n"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, levels: int = 64, seed: int = 1,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Id, ``cluster``, squared ``distance``, inertia of the cluster and of all, and the final ``centroid``.

    Components become floor(levels * x).  Each of ``rounds`` rounds assigns every
    vector to its nearest centroid and moves the centroids; then all vectors are
    assigned once more.  Only one sum per centroid leaves a task, and only
    ``clusters`` rows reach the driver.

    Vectors that are null, have other than ``SIZE`` components or hold a null,
    non-finite or huge one (2**21 / levels or more) have no row.  Repeated rows
    count each time; a null id is assigned but starts no centroid; other columns
    are ignored.  Fewer vectors than clusters give one cluster per vector.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("v"))
    kind = rows.schema["id"].dataType.simpleString()
    centroids = first_centroids(rows, clusters, levels, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(rows, centroids, levels)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, whole = _whole(batch, levels)
            chosen, distance = nearest(whole, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(chosen.astype(np.int32)), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    if not len(centroids):
        rows = rows.limit(0)  # without a centroid no vector can be assigned
    assigned = materialize(rows.mapInArrow(assign, f"id {kind}, cluster int, distance long"))
    inertia = {r["cluster"]: r["total"] for r in
               assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    facts = assigned.sparkSession.createDataFrame(
        [(number, inertia.get(number, 0), sum(inertia.values()), row.tolist()) for number, row in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (assigned.join(F.broadcast(facts), "cluster")
            .select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
