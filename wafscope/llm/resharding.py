"""Even out shards by moving the fewest bytes between them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from wafscope.functions.fingerprint import row_fingerprint
from wafscope.operators.common import materialize

#: Rows that are ordered together, about; bounds a window's partition.
BLOCK_ROWS = 500_000


def cheapest_transfers(sizes: list[int], capacities: list[int],
                       cost: list[list[float]] | None = None) -> list[list[int]]:
    """Bytes that go from each old shard to each new one at the least total cost.

    A minimum-cost flow: every step sends as much as possible along the cheapest
    remaining path, which may take back earlier transfers.  By default a byte
    that stays costs nothing and a byte that moves costs 1.
    """
    old, new = len(sizes), len(capacities)
    if sum(capacities) < sum(sizes):
        raise ValueError("the new shards have less room than the old ones hold")
    cost = cost or [[float(i != j) for j in range(new)] for i in range(old)]
    flow = [[0] * new for _ in range(old)]
    left, room = list(sizes), list(capacities)
    while any(left):
        # Bellman-Ford over old shards 0..old-1 and new shards old..old+new-1.
        far = [0.0 if left[i] else float("inf") for i in range(old)] + [float("inf")] * new
        via = [-1] * (old + new)
        changed = True
        while changed:
            changed = False
            for i in range(old):
                for j in range(new):
                    if far[i] + cost[i][j] < far[old + j] - 1e-9:
                        far[old + j], via[old + j], changed = far[i] + cost[i][j], i, True
                    if flow[i][j] and far[old + j] - cost[i][j] < far[i] - 1e-9:
                        far[i], via[i], changed = far[old + j] - cost[i][j], old + j, True
        end = min((j for j in range(new) if room[j]), key=lambda j: far[old + j])
        path, at = [], old + end
        while via[at] >= 0:
            path.append((via[at], at))
            at = via[at]
        amount = min([left[at], room[end], *(flow[b][a - old] for a, b in path if a >= old)])
        for a, b in path:
            if a < old:
                flow[a][b - old] += amount
            else:
                flow[b][a - old] -= amount
        left[at] -= amount
        room[end] -= amount
    return flow


def _position(offset: Column, within: Column) -> Column:
    return F.coalesce(offset, F.lit(0)) + within


def measured(text: Column) -> list[Column]:
    """``size``, the UTF-8 bytes of a text plus 1, and ``text_crc32``."""
    return [(F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32")]


def reshard(docs: DataFrame, old_shard: Column, shards: int, old_shards: int | None = None,
            id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every row in shards 0 to ``shards`` - 1 of nearly equal bytes.

    ``old_shard`` tells where a row is now (null counts as 0).  Returns the id,
    ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``old_shard``,
    ``shard``, ``slot``, the row's gapless place in its shard, and ``row``, a
    fingerprint by which ``rewrite_changed`` finds the row again.  Old shards
    keep their largest texts and give away blocks of smaller ones, so that sizes
    differ by about one small text.  Null texts count as empty but have a null
    checksum; null ids and repeated rows each get their own slot; an empty table
    gives no rows.  Only block totals reach the driver's plan; positions are
    running sums inside blocks of about ``BLOCK_ROWS`` rows plus block offsets.
    """
    old_shards = old_shards or shards
    rows = docs.select(
        F.col(id_column).alias("id"),
        *measured(F.col(text_column)),
        F.coalesce(old_shard.cast("int"), F.lit(0)).alias("old_shard"),
        row_fingerprint(docs).alias("row"))
    totals = {r["old_shard"]: (r["n"], r["bytes"]) for r in
              rows.groupBy("old_shard").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).collect()}
    if set(totals) - set(range(old_shards)):
        raise ValueError(f"old shards must lie in 0 to {old_shards - 1}: {sorted(totals)}")
    sizes = [totals.get(i, (0, 0))[1] for i in range(old_shards)]
    capacities = [sum(sizes) // shards + (i < sum(sizes) % shards) for i in range(shards)]
    flow = cheapest_transfers(sizes, capacities)

    # Largest texts first, so that every cut falls between small ones.
    splits = 1 + sum(n for n, _ in totals.values()) // BLOCK_ROWS
    block = ["old_shard", "scale", "part"]
    rows = (rows.withColumn("scale", -F.floor(F.log2("size")).cast("int"))
            .withColumn("part", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(splits)).cast("int")))
    before = Window.partitionBy("old_shard").orderBy("scale", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(*block).agg(F.sum("size").alias("bytes"))
               .select(*block, F.sum("bytes").over(before).alias("offset")))
    inside = Window.partitionBy(*block).orderBy("id", "text_crc32", "size", "row")
    middle = _position(F.col("offset"), F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
                       - F.col("size") / 2)
    placed = materialize(rows.join(offsets, block).withColumn("shard", _target(middle, flow)).drop("offset"))

    group = ["shard", *block]
    before = Window.partitionBy("shard").orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    slots = placed.groupBy(*group).agg(F.count("*").alias("n")).select(*group, F.sum("n").over(before).alias("offset"))
    within = F.row_number().over(Window.partitionBy(*group).orderBy("id", "text_crc32", "size", "row")) - 1
    return (placed.join(slots, group)
            .select(F.col("id").alias(id_column), "size", "text_crc32", "old_shard", "shard",
                    _position(F.col("offset"), within).cast("long").alias("slot"), "row"))


def _target(middle: Column, flow: list[list[int]]) -> Column:
    """The new shard that takes this position of the row's old shard: first what stays, then each transfer."""
    cases = []
    for old, amounts in enumerate(flow):
        order = sorted((new for new, n in enumerate(amounts) if n), key=lambda new: (new != old, new))
        end, pick = 0, F.lit(order[-1] if order else 0)
        ends = []
        for new in order:
            end += amounts[new]
            ends.append((end, new))
        for stop, new in reversed(ends[:-1]):
            pick = F.when(middle < stop, new).otherwise(pick)
        cases.append((old, pick))
    return reduce(lambda rest, case: F.when(F.col("old_shard") == case[0], case[1]).otherwise(rest), cases, F.lit(0))


def rewrite_changed(docs: DataFrame, placed: DataFrame, folder: str, old_shard: Column) -> list[int]:
    """Write the shards that gained or lost rows as ``folder/shard=N``; returns their numbers.

    ``placed`` comes from ``reshard`` with the same ``docs`` and ``old_shard``.
    Rows are written with all columns and their ``slot``, which with ``shard``
    replaces a column of that name.  ``folder`` must be new, so that nothing is
    overwritten: a changed shard without files there has become empty.  Shards
    that keep exactly their rows are not written.  Null ids and repeated rows are
    written like all others.
    """
    moved = placed.where("shard <> old_shard").select(F.explode(F.array("shard", "old_shard")).alias("shard"))
    changed = sorted(r["shard"] for r in moved.distinct().collect())
    if changed:
        target = placed.where(F.col("shard").isin(changed)).select("row", "shard", "slot")
        names = [name for name in docs.columns if name not in ("shard", "slot")]
        # Equal rows are one text with several places.
        texts = (docs.where(F.coalesce(old_shard.cast("int"), F.lit(0)).isin(changed))
                 .select(row_fingerprint(docs).alias("row"), F.struct(*names).alias("columns")).dropDuplicates(["row"]))
        (texts.join(target, "row").select("columns.*", "shard", "slot").sortWithinPartitions("shard", "slot")
         .write.partitionBy("shard").parquet(folder))
    return changed
