"""Joining many rows to one row per key when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECES = 256


def join_spread(rows: DataFrame, shared: DataFrame, keys: list[str], spread: Column, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``shared``, which has at most one row per key.

    A plain join sends all rows of a key to one task.  Here ``spread``, any
    whole number that varies within a key, deals each key's rows into pieces;
    every piece that occurs fetches its copy of the shared row, and rows meet
    it by key and piece.  Null keys match nothing.
    """
    rows = rows.withColumn("_piece", F.pmod(spread, F.lit(PIECES)))
    copies = rows.select(*keys, "_piece").distinct().join(shared, keys)
    return rows.join(copies, [*keys, "_piece"], how).drop("_piece")
