"""Numbering rows 1..N in a global order without funnelling them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.config import checkpoint_dir

_POS_BITS = 33


def global_row_number(df: DataFrame, order: list[Column | str], name: str = "row_number") -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total order ``order``.

    An unpartitioned ``row_number()`` window moves every row to one task.
    Here the rows are range-partitioned and sorted by Spark, each row takes a
    monotonically increasing id (partition index in the high bits, position
    in the low bits), and a table of per-partition counts (one row per
    partition, so its size is bounded by the partition count) turns ids into
    positions.  The sorted rows are checkpointed first, so both uses of the
    ids see the same partitioning even if a task is recomputed.
    """
    checkpoint_dir(df.sparkSession)
    ordered = (df.orderBy(*order)
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    ordered = ordered.withColumn("_part", F.shiftright(F.col("_mid"), _POS_BITS))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_off") + pos + 1).cast("long"))
            .drop("_part", "_mid", "_off"))
