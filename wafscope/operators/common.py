"""Helpers shared by operators: class labels, distinct rows, guards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from wafscope.functions.fingerprint import row_fingerprint
from wafscope.session import use_configured_checkpoint_dir

MALICIOUS = "Malicious"
LEGITIMATE = "Legitimate"
CLASSES = (MALICIOUS, LEGITIMATE)


class EmptyResultError(RuntimeError):
    """A step that must produce rows produced none."""


def distinct_projection(df: DataFrame, columns: list[Column | str], exact: bool = False) -> DataFrame:
    """The listed columns of every distinct row of ``df``.

    Distinctness is judged on the whole row, but only a 128-bit fingerprint
    and the listed columns take part in the shuffle.  ``exact=True`` compares
    whole rows instead, at the cost of shuffling them.
    """
    if exact:
        return df.dropDuplicates().select(*columns)
    fp = row_fingerprint(df).alias("_row_fp")
    return df.select(fp, *columns).distinct().drop("_row_fp")


def answered(status: Column) -> Column:
    """A response was received: status 0 records that no HTTP answer came back."""
    return status != F.lit(0)


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Raise when ``df`` is empty; return it unchanged otherwise.

    Runs a job, so callers pass a small, already materialised result.
    """
    if df.isEmpty():
        raise EmptyResultError(f"{what} is empty")
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and cut its lineage.

    Used for results that several later steps read (the count table behind
    every metric, parsed corpus files written twice, batches kept by a
    resume), so the work behind them runs once and a lost executor does not
    send later steps back to the start.
    """
    use_configured_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def numbered_in_buckets(df: DataFrame, group: list[str], bucket: Column, order: list[Column],
                        keep_below: Column | None = None) -> DataFrame:
    """``df`` plus ``row_no`` (1-based) within ``group``, ordered by ``bucket`` then ``order``.

    A window partitioned by ``group`` alone would sort a whole group in one
    task, and one group (a corpus file, a payload family) can hold a large
    share of all rows.  Rows are instead split into buckets that follow the
    order; rows per bucket are counted (combined map-side), each bucket's
    offset is a running sum over the small table of bucket counts, and only
    the rows of one bucket are sorted together.

    ``keep_below`` (a column of ``df``, constant per group) drops buckets
    whose offset is already at or past it before anything is sorted.
    """
    with_b = df.withColumn("_bucket", bucket)
    counts = with_b.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = with_b.join(offsets, [*group, "_bucket"], "inner")
    if keep_below is not None:
        joined = joined.where(F.col("_offset") < keep_below)
    within = Window.partitionBy(*group, "_bucket").orderBy(*order)
    return (joined.withColumn("row_no", F.col("_offset") + F.row_number().over(within))
            .drop("_bucket", "_offset"))


# Spread of a salted join: a hot group is split over this many tasks.
JOIN_SALTS = 32


def join_per_group(rows: DataFrame, per_group: DataFrame, keys: list[str], how: str = "inner",
                   salts: int = JOIN_SALTS) -> DataFrame:
    """Join a table with one row per group onto a table with many rows per group.

    The join key is salted: each row gets a salt from a hash of its other
    columns (so a retried task computes the same salt) and the per-group
    table is repeated once per salt.  A group that holds a large share of the
    rows is then split over ``salts`` tasks instead of landing in one, while
    the per-group side grows only by ``salts`` times the number of groups.
    Works for inner, left, left_semi and left_anti joins.
    """
    # Spark does not hash maps.
    others = [F.col(c) for c, kind in rows.dtypes if c not in keys and "map<" not in kind]
    salt = F.pmod(F.xxhash64(F.lit("salt"), *others), F.lit(salts)) if others else F.lit(0)
    salted_rows = rows.withColumn("_salt", salt)
    salted_groups = per_group.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"),
                                                                      F.lit(salts - 1).cast("long"))))
    return salted_rows.join(salted_groups, [*keys, "_salt"], how).drop("_salt")
