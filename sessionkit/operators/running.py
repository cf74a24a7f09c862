"""Running totals along each key's timeline, without one task per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.functions.time import epoch_second, floor_div

#: How two partial results of each aggregate become one; nulls count as nothing.
MERGE = {"sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), "max": F.greatest}


def running(rows: DataFrame, keys: list[str], time: str, order: list[str], totals: dict[str, tuple[str, Column]],
            slab_s: int = 3600, itself: bool = True) -> DataFrame:
    """Add totals over each key's rows up to and including each row, or with ``itself=False`` over those before it.

    ``totals`` maps new columns to (``sum`` or ``max``, value); ``order`` sorts a
    key's rows and must begin with ``time``.  Timelines are cut into slabs of
    ``slab_s`` seconds: rows are ordered within their slab, and what earlier
    slabs add comes from one row per slab.  A key with a large share of all
    rows is so spread over as many tasks as it has slabs.
    """
    rows = rows.withColumn("_slab", floor_div(epoch_second(time), slab_s))
    calls = {name: (getattr(F, f), value) for name, (f, value) in totals.items()}
    slabs = rows.groupBy(*keys, "_slab").agg(*(f(v).alias(n) for n, (f, v) in calls.items()))
    earlier = Window.partitionBy(*keys).orderBy("_slab").rowsBetween(Window.unboundedPreceding, -1)
    slabs = slabs.select(*keys, "_slab", *(f(n).over(earlier).alias(f"_before_{n}") for n, (f, _) in calls.items()))
    within = Window.partitionBy(*keys, "_slab").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if itself else -1)
    own = rows.select("*", *(f(v).over(within).alias(f"_own_{n}") for n, (f, v) in calls.items()))
    return own.join(slabs, [*keys, "_slab"]).select(
        *(c for c in rows.columns if c != "_slab"),
        *(MERGE[f](F.col(f"_own_{n}"), F.col(f"_before_{n}")).alias(n) for n, (f, _) in totals.items()))
