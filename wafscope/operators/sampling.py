"""Fast-mode sampling: an exact-size, reproducible share of every corpus file.

Each file with ``n`` distinct requests keeps ``k = max(1, round_half_even(n *
fraction))`` of them, the same ones for every target and every run with the
same seed.  Which requests is decided by a seeded hash of the request key, so
the choice does not depend on how the data is split or ordered, and the
numbering uses :func:`numbered_in_buckets`, so a huge file never sorts in one
task.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from wafscope.operators.common import join_per_group, numbered_in_buckets

from wafscope.session import ship_with_tasks

ship_with_tasks(__name__)

DEFAULT_FRACTION = 0.15
DEFAULT_SEED = 42
# Rows per sort bucket when numbering the kept requests of a file.
BUCKET_ROWS = 100_000
_HASH_SPAN = float(2 ** 63)


def sample_size(n: Column, fraction: float) -> Column:
    """``max(1, n * fraction rounded half to even)``: 30 gives 4, 10 gives 2, 1 gives 1."""
    return F.greatest(F.lit(1), F.bround(n.cast("double") * F.lit(fraction), 0).cast("bigint"))


def fast_sample(requests: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(source_file, source_pos, test_id)`` of the kept requests; test_id runs 1..k per file."""
    keys = requests.select("source_file", "source_pos").distinct()
    sizes = keys.groupBy("source_file").agg(F.count(F.lit(1)).alias("_n")).select(
        "source_file", sample_size(F.col("_n"), fraction).alias("_k"),
        F.ceil(F.col("_n") / F.lit(BUCKET_ROWS)).alias("_buckets"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("source_file"), F.col("source_pos")), 1)
    keyed = join_per_group(keys, sizes, ["source_file"]).withColumn("_draw", draw)
    bucket = F.floor(F.col("_draw").cast("double") / F.lit(_HASH_SPAN) * F.col("_buckets")).cast("bigint")
    numbered = numbered_in_buckets(keyed, ["source_file"], bucket, [F.col("_draw"), F.col("source_pos")],
                                   keep_below=F.col("_k"))
    return (numbered.where(F.col("row_no") <= F.col("_k"))
            .select("source_file", "source_pos", F.col("row_no").cast("bigint").alias("test_id")))


def _shuffled_prefix(fraction: float, seed: int):
    def kept_positions(group: pd.DataFrame) -> pd.DataFrame:
        n = int(group["n"].iloc[0])
        k = max(1, round(n * fraction))
        # The stdlib shuffle of a NumPy array draws the same numbers as for a
        # list and holds 8 bytes per position.
        order = np.arange(n, dtype=np.int64)
        random.Random(seed).shuffle(order)
        return pd.DataFrame({"n": n, "list_pos": order[:k], "test_id": np.arange(1, k + 1, dtype=np.int64)})
    return kept_positions


def fast_sample_exact(requests: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    """The sample a seeded Python shuffle of each file's request list keeps.

    The list position of a request is its rank by ``source_pos``.  The
    shuffle re-seeds for every file, so the kept positions depend only on
    the file size: one permutation is drawn per distinct size (in parallel
    over sizes) and joined back.  Drawing a permutation is sequential and
    holds ``n`` integers, so this mode suits files up to tens of millions of
    requests; :func:`fast_sample` has no such limit.
    """
    keys = requests.select("source_file", "source_pos").distinct()
    sizes = keys.groupBy("source_file").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    with_n = join_per_group(keys, sizes, ["source_file"])
    bucket = F.floor(F.col("source_pos").cast("double") / F.lit(BUCKET_ROWS)).cast("bigint")
    ranked = numbered_in_buckets(with_n, ["source_file"], bucket, [F.col("source_pos")])
    ranked = ranked.withColumn("list_pos", F.col("row_no") - 1)
    perms = (sizes.select("n").distinct()
             .groupBy("n").applyInPandas(_shuffled_prefix(fraction, seed), "n bigint, list_pos bigint, test_id bigint"))
    return (ranked.join(perms, ["n", "list_pos"])
            .select("source_file", "source_pos", F.col("test_id").cast("bigint")))
