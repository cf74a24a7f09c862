"""Small hand-built event tables for exact checks.

``CLICKS`` has 17 events of three users on five products, invented for these
tests: pauses below, at and above 300 seconds, products revisited after
another one, and a run that outlasts its gap session.  Times are seconds after
an arbitrary base instant.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_time", T.TimestampType()),
])

CLICKS = [
    ("amy", "garden", "rake", [40, 95, 700]),
    ("amy", "garden", "hose", [180, 980]),
    ("amy", "toys", "kite", [250, 260]),
    ("bo", "toys", "kite", [15, 500, 801]),
    ("bo", "toys", "puzzle", [210]),
    ("cy", "garden", "rake", [0, 60, 3600]),
    ("cy", "toys", "drum", [3605, 3700, 4000]),
]


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def events(spark: SparkSession, rows, shuffle_seed: int | None = 7, partitions: int = 3) -> DataFrame:
    """Rows of (event_id, user, category, product, event_type, seconds) as an event table."""
    data = [(eid, u, c, p, et, at(s) if s is not None else None, at(s if s is not None else 0))
            for eid, u, c, p, et, s in rows]
    if shuffle_seed is not None:
        random.Random(shuffle_seed).shuffle(data)
    return spark.createDataFrame(data, EVENT_SCHEMA).repartition(partitions)


def click_rows():
    rows, eid = [], 0
    for user, cat, prod, times in CLICKS:
        for s in times:
            eid += 1
            rows.append((eid, user, cat, prod, "view", s))
    return rows


def clicks(spark: SparkSession, **kw) -> DataFrame:
    return events(spark, click_rows(), **kw)
