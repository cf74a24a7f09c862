"""Merging time intervals of a key into sessions, without a hot-key bottleneck.

A session is a maximal chain of intervals of one key in which each interval
starts at most ``gap`` whole seconds after the greatest end seen before it.
Events are intervals of length zero, so the same code sessionizes events,
merges stored fragments and upserts one with the other.

Partitioning by the key alone would put all rows of a heavy key (a guest
account can hold a large share of all traffic) into one task.  Instead each
key's timeline is cut into *slabs* of ``w <= gap`` seconds by start second:

1. every interval starting in one slab belongs to one session, because their
   starts lie less than ``gap`` apart, so a slab reduces to one *group* row by a
   plain aggregation that Spark combines map-side;
2. groups of a key are stitched in time order with a running maximum of the
   end second.  A key has at most (time span / w) groups, however many rows
   it holds, so this window is bounded by time, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.functions.time import epoch_second, floor_div

DEFAULT_SLAB_S = 300


def slab_width(gap: int, slab_s: int = DEFAULT_SLAB_S) -> int:
    """Slab width in seconds: at most the gap, so each slab is one session piece."""
    if gap < 0:
        raise ValueError("gap must be >= 0 seconds")
    if slab_s < 1:
        raise ValueError("slab_s must be >= 1 second")
    return max(1, min(int(gap), int(slab_s)))


def with_slab(df: DataFrame, start: str, gap: int, slab_s: int = DEFAULT_SLAB_S,
              sec: str = "_sec", slab: str = "_slab") -> DataFrame:
    """Add the whole epoch second of ``start`` and the slab it falls in."""
    w = slab_width(gap, slab_s)
    return df.withColumn(sec, epoch_second(start)).withColumn(slab, floor_div(F.col(sec), w))


def stitch(groups: DataFrame, keys: list[str], gap: int, lo: str = "_lo", hi: str = "_hi",
           out: str = "_seq") -> DataFrame:
    """Number the sessions of each key over its time-ordered groups.

    A group opens a new session when its first second ``lo`` lies more than
    ``gap`` after the greatest last second ``hi`` of all earlier groups; the
    running maximum (not the previous row's end) keeps nested intervals whole.
    """
    w = Window.partitionBy(*keys).orderBy(lo, hi)
    prev_hi = F.max(hi).over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(prev_hi.isNull() | (F.col(lo) > prev_hi + F.lit(gap)), 1).otherwise(0)
    running = F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return groups.withColumn("_open", opens).withColumn(out, running).drop("_open")


def merge_intervals(df: DataFrame, keys: list[str], start: str, end: str, gap: int,
                    aggs: list[Column], merge_aggs: list[Column],
                    slab_s: int = DEFAULT_SLAB_S) -> DataFrame:
    """Merge intervals ``[start, end]`` per key into sessions.

    ``aggs`` are evaluated per slab group (over input rows) and ``merge_aggs``
    combine them per session (over group rows); both must be mergeable
    aggregates such as min, max, sum and count.  Returns one row per session
    with ``_lo``/``_hi`` (first start and last end second), ``session_start``,
    ``session_end`` and the merge aggregates.
    """
    slabbed = with_slab(df, start, gap, slab_s).withColumn("_end_sec", epoch_second(end))
    groups = slabbed.groupBy(*keys, "_slab").agg(
        F.min("_sec").alias("_lo"), F.max("_end_sec").alias("_hi"),
        F.min(start).alias("_first"), F.max(end).alias("_last"), *aggs)
    stitched = stitch(groups, keys, gap)
    return stitched.groupBy(*keys, "_seq").agg(
        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"),
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        *merge_aggs).drop("_seq")
