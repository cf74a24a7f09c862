"""Text normalization shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spelling_key(c: str) -> Column:
    """Lower-cased text without edge white space of any script: the key that spelling variants share."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))
