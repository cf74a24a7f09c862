"""Deterministic text ids built without coordination between tasks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_key(c: Column | str) -> Column:
    """Length-prefixed text of a value: ``<utf8 bytes>:<text>``, or ``~`` for null.

    Because the length comes first, concatenating several of these can be
    split back unambiguously whatever separators or quotes the text holds.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = c.cast("string")
    return F.when(s.isNull(), F.lit("~")).otherwise(
        F.concat(F.octet_length(s).cast("string"), F.lit(":"), s))


def session_key(keys: list[str] | tuple[str, ...], start_second: Column) -> Column:
    """Session id from its key columns and the whole epoch second it starts.

    The mapping is injective: different (keys, second) give different ids, and
    the same input gives the same id on every run and in every task.
    """
    parts = [text_key(k) for k in keys] + [start_second.cast("string")]
    return F.concat_ws("|", *parts)
