"""Near-duplicate embeddings by cosine: every vector meets all others of its label, block by block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wafscope.llm.components import connected_components
from wafscope.operators.common import materialize

#: Bytes of a block's vectors as doubles, about.  A group holds two blocks at most.
BLOCK_BYTES = 32 << 20
#: Vectors in a tile at most, and directions that bound a tile.
TILE, BOUNDED = 1024, 8
_SLACK = 1e-9


def _units(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)  # squares of very large or small numbers would not fit
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _leading(units: np.ndarray) -> np.ndarray:
    """The vectors along the few orthogonal directions in which they differ most, about."""
    axes = np.random.default_rng(0).normal(size=(units.shape[1], min(BOUNDED, units.shape[1])))
    for _ in range(4):
        axes = np.linalg.qr(units.T @ (units @ axes))[0]
    return units @ axes


def _split(leading: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Halve the rows at the median of their widest direction until they fit a tile."""
    if len(rows) <= TILE:
        yield rows
        return
    lead = leading[rows]
    order = rows[np.argsort(lead[:, np.ptp(lead, axis=0).argmax()], kind="stable")]
    yield from _split(leading, order[:len(order) // 2])
    yield from _split(leading, order[len(order) // 2:])


def _linked(a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
    """Which rows of the unit vectors ``a`` and ``b`` have a cosine of ``cosine`` or more.

    Single precision decides all pairs but those too near the limit for it.
    """
    error = (a.shape[1] + 8) * np.finfo(np.float32).eps
    products = a.astype(np.float32) @ b.astype(np.float32).T
    linked = products >= cosine - error
    if linked.any():
        i, j = np.nonzero(linked & (products <= cosine + error))
        for s in range(0, len(i), 16384):
            x, y = i[s:s + 16384], j[s:s + 16384]
            linked[x, y] = np.einsum("ij,ij->i", a[x], b[y]) >= cosine
    return linked


def _merge(least: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest id of each row's component after links between the rows ``i`` and ``j``."""
    names, at = np.unique(least, return_inverse=True)
    i, j, low = at[i], at[j], np.arange(len(names))
    while True:
        joint, new = np.minimum(low[i], low[j]), low.copy()
        np.minimum.at(new, i, joint)
        np.minimum.at(new, j, joint)
        new = new[new]
        if (new == low).all():
            return names[low[at]]
        low = new


def link_counts(units: np.ndarray, ids: np.ndarray, second: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """How many rows each row is linked with, and the smallest id it reaches over links.

    All rows are compared with each other or, where some are marked as
    ``second``, only these with the rest.  Tiles of neighbouring rows are left
    out where they are too far from each other to hold a link.
    """
    leading = _leading(units)
    tiles = [list(_split(leading, np.flatnonzero(second == side))) for side in (False, True)]
    one_side = not second.any()
    if one_side:
        tiles[1] = tiles[0]
    low, high = (np.array([f(leading[rows], axis=0) for rows in tiles[1]]) for f in (np.min, np.max))
    counts, least, pending, waiting = np.zeros(len(ids), np.int64), ids, [], 0
    for k, a in enumerate(tiles[0]):
        gaps = np.maximum(0, np.maximum(low - leading[a].max(0), leading[a].min(0) - high))
        # Unit vectors with this cosine are no further apart than this.
        near = np.flatnonzero((gaps ** 2).sum(1) <= 2 - 2 * cosine + _SLACK)
        for m in near[near >= k] if one_side else near:
            b = tiles[1][m]
            linked = _linked(units[a], units[b], cosine)
            same = one_side and m == k
            if same:
                np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            counts[a] += linked.sum(1)
            if not same:
                counts[b] += linked.sum(0)
            i, j = np.nonzero(linked & (least[a][:, None] != least[b]))
            pending.append((a[i], b[j]))
            waiting += len(i)
            if waiting > 1 << 20:
                least, pending, waiting = _merge(least, *map(np.concatenate, zip(*pending))), [], 0
    return counts, _merge(least, *map(np.concatenate, zip(*pending))) if pending else least


def paired_blocks(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Deal the vectors of each label and length to blocks, and send each to every pair of blocks it is in.

    ``sizes`` has the number of vectors ``n`` per ``label`` and ``dims``.  A
    label that fits a block is sent once.
    """
    # Only labels of several blocks, so at most one row for each block of input.
    blocks = (sizes.withColumn("blocks", F.ceil(F.col("n") * F.col("dims") * 8 / BLOCK_BYTES).cast("long"))
              .where("blocks > 1").select("label", "dims", "blocks"))
    dealt = (rows.join(F.broadcast(blocks), ["label", "dims"], "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))))
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("label", "dims", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    (F.col("block") > F.col("other")).alias("second"), "id", "v"))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, id_column: str = "vec_id",
                           vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    Returns one row per row of ``vectors``: the id, ``n_links`` (other ids linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (it is its
    own component's).

    Vectors travel in large blocks, so that each is sent once for every block
    of its label, and a comparison gives link counts and the smallest id around
    each vector, not pairs.

    Vectors that are null, zero, or hold null or non-finite components, and those
    without a label, link with nothing; so do vectors of different lengths.  An
    id that comes with several vectors counts with the smallest one.  Rows with a
    null id are returned with a null component and kept.
    """
    v = F.col(vector_column)
    if dict(vectors.dtypes)[vector_column] != "array<float>":  # floats travel as they are, at half the size
        v = F.transform(v, lambda x: x.cast("double"))
    usable = (F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(v, lambda x: x != 0))
    given = (vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & usable)
             .select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
                     F.size(v).cast("long").alias("dims"), v.alias("v")))
    rows = (given.groupBy("id").agg(F.min(F.struct("label", "v", "dims")).alias("row"))
            .select("id", "row.label", "row.dims", "row.v"))
    sizes = given.groupBy("label", "dims").agg(F.count(F.lit(1)).alias("n"))

    def compare(group: pa.Table) -> pa.Table:
        ids, second = group["id"].to_numpy(), group["second"].to_numpy()
        values = group["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        counts, least = link_counts(_units(values.astype(np.float64)), ids, second, cosine)
        linked = counts > 0
        return pa.table({"id": ids[linked], "n": counts[linked], "least": least[linked]})

    found = materialize(paired_blocks(rows, sizes).groupBy("label", "dims", "low", "high")
                        .applyInArrow(compare, "id long, n long, least long"))
    links = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    components = connected_components(found.select("id", "least"))
    return (vectors.select(F.col(id_column).cast("long").alias("id")).join(links, "id", "left")
            .join(components, "id", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))
