"""Recorded browsing sessions of real sites turned into legitimate test requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from wafscope.operators.common import LEGITIMATE, numbered_in_buckets

#: Entries of one recording that are sorted together.
BUCKET_ENTRIES = 100_000
_HOST = r"^[hH][tT][tT][pP][sS]?://([^/?#]*)"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _header_entries(fields: Column) -> Column:
    """One ``(key, value)`` per header name, sorted, from the ``(name, value)`` fields that a browser sent.

    Pseudo-headers of HTTP/2 (``:path`` and the like) and fields without a name or
    value are left out.  A repeated name keeps its first spelling and all its values.
    """
    sent = F.filter(fields, lambda f: f["name"].isNotNull() & f["value"].isNotNull() & ~f["name"].startswith(":"))

    def entry(name: Column) -> Column:
        same = F.filter(sent, lambda f: _ascii_lower(f["name"]) == name)
        values = F.transform(same, lambda f: f["value"])
        joined = F.when(name == "cookie", F.array_join(values, "; ")).otherwise(F.array_join(values, ", "))
        return F.struct(same[0]["name"].alias("key"), joined.alias("value"))

    names = F.array_distinct(F.transform(sent, lambda f: _ascii_lower(f["name"])))
    return F.coalesce(F.array_sort(F.transform(names, entry)), F.expr("cast(array() AS array<struct<key: string, value: string>>)"))


def recorded_corpus(recorded: DataFrame) -> DataFrame:
    """``(source_file, source_pos, method, url, headers, data)`` of every distinct request to a recording's own site.

    Requests to other hosts (trackers, content networks) are left out: the
    firewall in front of the site never sees them.  Requests are numbered within
    a site in the order in which they were first recorded.
    """
    host = F.regexp_replace(F.regexp_extract("url", _HOST, 1), r":[0-9]+\z", "")
    own = recorded.where(F.col("url").rlike(_HOST) & (_ascii_lower(host) == _ascii_lower(F.col("site"))))
    path = F.regexp_extract("url", _HOST + "([^#]*)", 2)
    requests = own.select(
        F.concat(F.lit(f"{LEGITIMATE}/"), _ascii_lower(F.col("site")), F.lit(".json")).alias("source_file"), "method",
        F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)).alias("url"),
        _header_entries(F.col("headers")).alias("entries"), F.coalesce("body", F.lit("")).alias("data"),
        F.struct("recording_id", "entry_no").alias("place"))
    first = requests.groupBy("source_file", "method", "url", "entries", "data").agg(F.min("place").alias("place"))
    bucket = F.struct(F.col("place.recording_id"), F.floor(F.col("place.entry_no") / BUCKET_ENTRIES).alias("part"))
    return numbered_in_buckets(first, ["source_file"], bucket, [F.col("place")]).select(
        "source_file", (F.col("row_no") - 1).cast("bigint").alias("source_pos"), "method", "url",
        F.map_from_entries("entries").alias("headers"), "data")
