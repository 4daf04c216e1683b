"""Labels taken from corpus file paths."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def test_name(path: Column) -> Column:
    """Last path segment without its final ``.json``."""
    return F.regexp_replace(F.regexp_extract(path, r"([^/]*)$", 1), r"\.json$", "")


def dataset_type(path: Column) -> Column:
    """Name of the folder that holds the file (empty for a file at the root).

    Only ``Malicious`` and ``Legitimate`` count as classes; files in nested
    folders carry the nested folder's name and fall out of every metric.
    """
    return F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)
