"""Near-duplicate documents: fast similarity sketches, banding, and exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, functions as F

from wafscope.llm.batches import text_slices
from wafscope.llm.components import connected_components
from wafscope.llm.words import mix, shingles
from wafscope.operators.common import join_per_group, materialize

#: Coordinates of a sketch, in bands of ROWS.  Two sets of similarity 0.8 share
#: no band with a probability of 3e-6, and less the more similar they are.
ROWS, BANDS = 4, 24
SIZE = ROWS * BANDS
#: Four bits of each coordinate are kept to compare sketches.  Sets of similarity
#: 0.8 differ in 18 of 96 coordinates on average, with a deviation of 4.
PLANES, MOST_DIFFERENT = 4, 38
#: Shingles of the documents on each side of a tile, and documents on its first side.
TILE_SHINGLES, TILE_DOCUMENTS = 1 << 20, 1024
#: Comparisons left per bucket entry at which the rest is compared in tiles.
PAIRS_LEFT = 1024


def sketches(values: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """One sketch of SIZE coordinates for each of ``count`` sets; ``values`` are hashes and ``owner`` their sets.

    In round i every element of a set falls in one random bin, where the least
    value counts; earlier rounds beat later ones.  A set leaves when all its bins
    are filled.  From round SIZE on, all elements fall in bin i - SIZE, so no bin
    can stay empty.  Sets without elements keep the highest value everywhere.
    """
    filled = np.full(count * SIZE, np.iinfo(np.uint64).max, np.uint64)
    for turn in range(2 * SIZE):
        if not len(values):
            break
        drawn = mix(values + np.uint64((turn + 1) * 0xA0761D6478BD642F % (1 << 64)))
        bins = ((drawn >> np.uint64(40)) * np.uint64(SIZE) >> np.uint64(24)).astype(np.int64)
        at = owner * SIZE + (bins if turn < SIZE else turn - SIZE)
        np.minimum.at(filled, at, (np.uint64(turn) << np.uint64(40)) | (drawn & np.uint64((1 << 40) - 1)))
        empty = (filled.reshape(count, SIZE) == np.iinfo(np.uint64).max).any(1)[owner]
        values, owner = values[empty], owner[empty]
    return filled.reshape(count, SIZE)


def _long_lists(rows: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(rows).reshape(-1).view(np.int64)))


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """id, n_shingles, two hashes of the whole set, band keys and bit planes of every row."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]
            values, owner = shingles(texts, words)
            sizes = np.bincount(owner, minlength=len(texts))
            totals = np.zeros((2, len(texts)), np.uint64)
            np.add.at(totals[0], owner, values)
            np.add.at(totals[1], owner, mix(values ^ np.uint64(0x2545F4914F6CDD1D)))
            found = sketches(values, owner, len(texts))
            keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(texts), BANDS)).copy()
            for row in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + found[:, row::ROWS])
            bits = mix(found)[:, :, None] >> np.arange(PLANES, dtype=np.uint64) & np.uint64(1)
            padding = -SIZE % 64
            packed = np.packbits(np.pad(bits.astype(np.uint8), ((0, 0), (0, padding), (0, 0))).transpose(0, 2, 1), axis=2)
            planes = np.ascontiguousarray(packed).reshape(len(texts), -1).view(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes.astype(np.int64)), pa.array(totals[0].view(np.int64)),
                 pa.array(totals[1].view(np.int64)), _long_lists(keys), _long_lists(planes)],
                ["id", "n_shingles", "set_a", "set_b", "bands", "planes"])

    return docs.mapInArrow(sign, "id long, n_shingles long, set_a long, set_b long, bands array<long>, "
                                 "planes array<long>")


def _different() -> Column:
    """Coordinates in which the sketches ``planes_a`` and ``planes_b`` differ."""
    words = (SIZE + 63) // 64
    changed = [[F.col("planes_a")[p * words + w].bitwiseXOR(F.col("planes_b")[p * words + w]) for p in range(PLANES)]
               for w in range(words)]
    return reduce(add, [F.bit_count(reduce(Column.bitwiseOR, planes)) for planes in changed])


def _may_link(percent: int) -> Column:
    """Set sizes and sketches leave room for the similarity asked for."""
    fewer, more = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    return (fewer * 100 >= more * percent) & (_different() <= MOST_DIFFERENT)


def _sketch_of(sketched: DataFrame, side: str) -> DataFrame:
    return sketched.select(F.col("id").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                           F.col("planes").alias(f"planes_{side}"))


def _closest(pairs: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """For each ``a``, the one ``b`` whose sketch is nearest, if it may link."""
    near = (pairs.join(_sketch_of(sketched, "a"), "a").join(_sketch_of(sketched, "b"), "b")
            .where(_may_link(percent)).select("a", F.struct(_different().alias("far"), "b").alias("nearest")))
    return near.groupBy("a").agg(F.min("nearest").alias("nearest")).select("a", "nearest.b")


def _tiles(placed: DataFrame, open_buckets: DataFrame) -> DataFrame:
    """Tiles that bring together every two documents of different components in a bucket.

    One of the two is always outside the bucket's largest component.  These
    documents form the first side of tiles and meet all members of all their
    buckets on the second side.  Those that share a bucket with the same much-shared
    document lie together, so that few tiles ask for one bucket.
    """
    away = placed.join(open_buckets, "bucket").where("component <> largest")
    first = away.groupBy("id").agg(F.max("centre").alias("home"), F.max("n_shingles").alias("n_shingles"))
    first = materialize(first.select("id", F.col("home.id").alias("home"), "n_shingles"))
    parts = F.ceil(F.greatest(F.count("*") / TILE_DOCUMENTS, F.sum("n_shingles") / TILE_SHINGLES))
    crowded = materialize(first.groupBy("home").agg(parts.alias("parts")).where("parts > 1"))
    part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1).cast("long")))
    first = materialize(join_per_group(first, crowded, ["home"], "left").select("id", F.xxhash64("home", part).alias("tile")))
    reached = away.select("id", "bucket").join(first, "id").select("tile", "bucket").distinct()
    second = materialize(reached.join(placed.select("bucket", "id", "n_shingles"), "bucket")
                         .groupBy("tile", "id").agg(F.max("n_shingles").alias("n_shingles")))
    # Second sides that are too large for one task are cut into chunks.
    large = (second.groupBy("tile").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).alias("chunks")).where("chunks > 1"))
    large = materialize(large)
    chunks = F.coalesce("chunks", F.lit(1).cast("long"))
    second = join_per_group(second, large, ["tile"], "left").select(
        "tile", F.pmod(F.xxhash64("id", F.lit("chunk")), chunks).alias("chunk"), "id", F.lit(False).alias("first"))
    first = join_per_group(first, large, ["tile"], "left").select(
        "tile", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("chunk"), "id", F.lit(True).alias("first"))
    return first.unionByName(second)


class _Side:
    """The documents on one side of a tile."""

    def __init__(self, table: pa.Table, first: bool):
        table = table.filter(pa.compute.equal(table["first"], first)).combine_chunks()
        self.ids, self.sizes, self.components = (table[c].to_numpy() for c in ("id", "n_shingles", "component"))
        self.planes = self._flat(table, "planes").view(np.uint64).reshape(len(self.ids), PLANES, -1)
        if "shingles" in table.column_names:
            self.sets = np.split(self._flat(table, "shingles"), np.cumsum(self.sizes)[:-1])

    @staticmethod
    def _flat(table: pa.Table, column: str) -> np.ndarray:
        chunks = [chunk.flatten().to_numpy() for chunk in table[column].chunks]
        return np.concatenate([np.zeros(0, np.int64), *chunks])

    def may_link(self, other: _Side, at: int, percent: int) -> np.ndarray:
        """Documents here of other components whose sizes and sketches leave room for a link with ``other``'s."""
        size = other.sizes[at]
        fits = np.minimum(self.sizes, size) * 100 >= np.maximum(self.sizes, size) * percent
        found = np.flatnonzero(fits & (self.components != other.components[at]))
        changed = np.bitwise_or.reduce(self.planes[found] ^ other.planes[at], axis=1)
        return found[np.bitwise_count(changed).sum(1) <= MOST_DIFFERENT]


class _Linker:
    """Confirms candidate pairs on the full shingle sets of the documents that share a bucket."""

    def __init__(self, docs: DataFrame, ids: DataFrame, words: int, percent: int):
        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, "text"):
                values, owner = shingles([t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()], words)
                offsets = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
                values = values.view(np.int64)
                values = values[np.lexsort((values, owner))]
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
                yield pa.RecordBatch.from_arrays([batch["id"], lists], ["id", "shingles"])

        self.percent = percent
        self.sets = materialize(docs.join(ids, "id", "left_semi").mapInArrow(build, "id long, shingles array<long>"))

    def confirm(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose sets have the similarity asked for."""
        side = [self.sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab"]
        common = F.size(F.array_intersect("set_a", "set_b"))
        union = F.size("set_a") + F.size("set_b") - common
        return (pairs.select("a", "b").join(side[0], "a").join(side[1], "b")
                .where(common * 100 >= union * self.percent).select("a", "b"))

    def confirm_tiles(self, tiles: DataFrame, labels: DataFrame, sketched: DataFrame) -> DataFrame:
        """Links between the two sides of each tile, without those that others in the tile make needless.

        Sketches are compared first, and sets only of documents that may link.
        """
        percent = self.percent

        def narrow(table: pa.Table) -> pa.Table:
            first, second = _Side(table, True), _Side(table, False)
            near = [second.may_link(first, at, percent) for at in range(len(first.ids))]
            kept = [first.ids[[len(x) > 0 for x in near]], second.ids[np.unique(np.concatenate(near))]]
            n = sum(map(len, kept))
            return pa.table({"tile": pa.array([table["tile"][0].as_py()] * n, pa.int64()),
                             "chunk": pa.array([table["chunk"][0].as_py()] * n, pa.int64()),
                             "id": np.concatenate(kept), "first": np.arange(n) < len(kept[0])})

        def link(table: pa.Table) -> pa.Table:
            first, second = _Side(table, True), _Side(table, False)
            links = [np.zeros((0, 2), np.int64)]
            for at, own in enumerate(first.sets):
                near = second.may_link(first, at, percent)
                if len(near):
                    sizes = second.sizes[near]
                    values = np.concatenate([second.sets[i] for i in near])
                    shared = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
                    common = np.add.reduceat(shared.astype(np.int64), np.cumsum(sizes) - sizes)
                    near = near[common * 100 >= (sizes + len(own) - common) * percent]
                    near = near[np.unique(second.components[near], return_index=True)[1]]
                    links.append(np.stack([np.full(len(near), first.ids[at]), second.ids[near]], 1))
                    merged = np.append(second.components[near], first.components[at])
                    for side in (first, second):
                        side.components = np.where(np.isin(side.components, merged), merged[-1], side.components)
            a, b = np.concatenate(links).T
            return pa.table({"a": np.ascontiguousarray(a), "b": np.ascontiguousarray(b)})

        about = sketched.join(labels, "id")
        near = materialize(tiles.join(about, "id").groupBy("tile", "chunk").applyInArrow(
            narrow, "tile long, chunk long, id long, first boolean"))
        return near.join(about, "id").join(self.sets, "id").groupBy("tile", "chunk").applyInArrow(link, "a long, b long")


def _relabel(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components that confirmed links connect."""
    of = [labels.select(F.col("id").alias(c), F.col("component").alias(f"{c}_component")) for c in "ab"]
    merged = connected_components(links.join(of[0], "a").join(of[1], "b").select("a_component", "b_component"))
    merged = merged.toDF("component", "merged")
    return materialize(labels.join(merged, "component", "left")
                       .select("id", F.coalesce("merged", "component").alias("component"), "company"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of word shingles of at least ``percent`` / 100.

    Returns one row per row of ``docs``: the id, ``n_shingles``, ``component_id``
    (the smallest id reachable by links) and ``kept`` (it is its own component's).

    Documents with equal sets count as one.  The rest fall in buckets by bands of
    their sketches.  In each bucket one leader is compared with the others, by turns
    the one that shares most buckets and a random one, every document with its
    closest leader, and components merge; members of one
    component need no further comparison.  When this no longer halves the
    comparisons left, or few are left, all documents of different components in a
    bucket are compared in tiles, so no link in a bucket is lost and large groups
    of near copies never become pairs.
    Sketches only rule out pairs; links are confirmed on whole sets.

    Null or empty texts link with nothing.  Rows with a null id are returned with
    a null component and kept.  An id that comes with several texts is linked by
    each of them.
    ``percent`` below 80 needs wider sketches and is refused.
    """
    if percent < 80:
        raise ValueError("the sketches are laid out for similarities of 0.8 and more")
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = materialize(signatures(docs, words))
    known = signed.where("id IS NOT NULL AND n_shingles > 0")
    first = known.groupBy("set_a", "set_b").agg(F.min("id").alias("first"))
    same = known.select("id", "set_a", "set_b").join(first, ["set_a", "set_b"]).where("id <> first").select("id", "first")
    distinct = known.join(first.select(F.col("first").alias("id"), "set_a", "set_b"), ["id", "set_a", "set_b"], "left_semi")
    entries = distinct.select("id", "n_shingles", F.explode("bands").alias("bucket")).distinct()
    shared = materialize(entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"))
    entries = materialize(entries.join(shared, "bucket"))
    # A text that others were copied from shares the most bands with them.
    ids = materialize(entries.groupBy("id").agg(F.sum("n").alias("company")))
    entries = entries.drop("n")
    sketched = materialize(distinct.select("id", "n_shingles", "planes").distinct().join(ids, "id", "left_semi"))
    linker = _Linker(docs, ids, words, percent)
    labels = ids.select("id", F.col("id").alias("component"), "company")
    total, turn, before = entries.count(), 0, float("inf")
    while total:
        turn += 1
        placed = materialize(entries.join(labels, "id"))
        first_choice = -F.col("company") if turn % 2 else F.xxhash64("id", F.lit(turn))
        leader = F.min(F.struct(first_choice.alias("rank"), F.col("id"), F.col("component"))).alias("leader")
        centre = F.max(F.struct("company", "id")).alias("centre")
        sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"), leader, centre)
        most = F.max(F.struct("n", "component"))
        open_buckets = (sizes.groupBy("bucket").agg(F.min("leader").alias("leader"), most.alias("most"),
                                                    F.sum("n").alias("n"), F.max("centre").alias("centre"))
                        .where("most.n < n")
                        .select("bucket", "n", "centre", F.col("leader.id").alias("leader"),
                                F.col("leader.component").alias("leader_component"),
                                F.col("most.component").alias("largest"), F.expr("n - most.n").alias("others")))
        open_buckets = materialize(open_buckets)
        # Buckets that hold one component are done.
        entries = entries.join(open_buckets, "bucket", "left_semi")
        left = open_buckets.agg(F.sum(F.col("n").cast("double") * F.col("others"))).first()[0]
        if not left:
            break
        if left <= PAIRS_LEFT * total or left > before / 2:
            tiles = _tiles(placed, open_buckets.drop("leader", "leader_component"))
            labels = _relabel(labels, materialize(linker.confirm_tiles(tiles, labels, sketched)))
            break
        before = left
        away = placed.join(open_buckets, "bucket").where("component <> leader_component")
        pairs = away.select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
        labels = _relabel(labels, materialize(linker.confirm(_closest(pairs, sketched, percent))))
    links = same.toDF("a", "b").unionByName(labels.select(F.col("id").alias("a"), F.col("component").alias("b")))
    components = connected_components(links)
    return (signed.select("id", "n_shingles").join(components, "id", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))
