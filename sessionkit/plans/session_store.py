"""A stored session table, kept by start date and fed in batches that may arrive in any order.

Below one folder lie

``batches/``   the sessions of each batch's own events,
``sessions/``  folders of merged sessions by start date, one set per update,
``manifest/``  one small file per update that says which folder holds each date
               and which batches are in.

An update merges a batch's sessions into those dates that they can touch and
writes only these anew.  It counts once its manifest file is there; what an
interrupted run left behind is named by no manifest and gets replaced.  Merging
sessions gives the same table in any order, so a batch that has grown since is
sessionized again and the table is merged anew from all batches.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.functions.time import epoch_second, utc_date
from sessionkit.operators.intervals import merge_intervals
from sessionkit.operators.sessions import gap_session_table
from sessionkit.sources.sinks import write_parquet

KEYS = ["user_id", "category"]
SESSION = "user_id string, category string, session_start timestamp, session_end timestamp, n_events long"
COLUMNS = [c.split()[0] for c in SESSION.split(", ")]
MANIFEST = "version int, kind string, day date, folder string, value long"
DAY_S = 86400
EPOCH = dt.date(1970, 1, 1)


@dataclass
class Manifest:
    """What is stored: per start date its folder and latest second, per batch day its folder and event count."""

    version: int = 0
    dates: dict[dt.date, tuple[str, int]] = field(default_factory=dict)
    batches: dict[dt.date, tuple[str, int]] = field(default_factory=dict)


def read_manifest(spark: SparkSession, root: str) -> Manifest:
    """The latest manifest below ``root``, or an empty one."""
    try:
        rows = spark.read.schema(MANIFEST).parquet(f"{root}/manifest")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return Manifest()
    found = Manifest(rows.agg(F.max("version")).first()[0] or 0)
    for r in rows.where(F.col("version") == found.version).collect():  # a row per date and batch
        (found.dates if r.kind == "date" else found.batches)[r.day] = (r.folder, r.value)
    return found


def _write_manifest(spark: SparkSession, root: str, new: Manifest) -> None:
    """Adds one file; it appears whole or not at all."""
    rows = [(new.version, kind, day, folder, value) for kind, part in (("date", new.dates), ("batch", new.batches))
            for day, (folder, value) in part.items()]
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(f"{root}/manifest")


def _spans(sessions: DataFrame) -> dict[dt.date, tuple[int, int]]:
    """First and last second of the sessions that start on each date."""
    rows = sessions.groupBy(utc_date("session_start").alias("day")).agg(
        F.min(epoch_second("session_start")).alias("lo"), F.max(epoch_second("session_end")).alias("hi")).collect()
    return {r.day: (r.lo, r.hi) for r in rows}


def read_sessions(spark: SparkSession, stored: Manifest, days: list[dt.date] | None = None) -> DataFrame:
    """Stored sessions, of all dates or of those given."""
    folders = [stored.dates[d][0] for d in (stored.dates if days is None else days)]
    return spark.read.schema(SESSION).parquet(*folders) if folders else spark.createDataFrame([], SESSION)


def add_batch(spark: SparkSession, root: str, stored: Manifest, day: dt.date, events: DataFrame, n_events: int, gap: int = 300) -> Manifest:
    """Store the events received on ``day``, in place of what was stored for that day before."""
    version = stored.version + 1
    folder = f"{root}/batches/{day:%Y%m%d}-{version:06d}"
    write_parquet(gap_session_table(events, KEYS, gap=gap).select(*COLUMNS), folder)
    batches = stored.batches | {day: (folder, n_events)}
    again = day in stored.batches
    pieces = spark.read.schema(SESSION).parquet(*([f for f, _ in batches.values()] if again else [folder]))
    spans = _spans(pieces)
    starts = {d: (d - EPOCH).days * DAY_S for d in stored.dates}
    touched = [] if again else [d for d, (_, last) in stored.dates.items()
                                if d in spans or any(lo - gap <= last and starts[d] <= hi + gap for lo, hi in spans.values())]
    merged = merge_intervals(read_sessions(spark, stored, touched).unionByName(pieces), KEYS, "session_start", "session_end", gap,
                             aggs=[F.sum("n_events").alias("_n")], merge_aggs=[F.sum("_n").alias("n_events")])
    target = f"{root}/sessions/{version:06d}"
    write_parquet(merged.select(*COLUMNS, utc_date("session_start").alias("start_date")), target, partition_by=["start_date"])
    kept = {} if again else {d: v for d, v in stored.dates.items() if d not in touched}
    written = _spans(spark.read.schema(SESSION).parquet(target))
    new = Manifest(version, kept | {d: (f"{target}/start_date={d}", hi) for d, (_, hi) in written.items()}, batches)
    _write_manifest(spark, root, new)
    return new


def update_sessions(spark: SparkSession, events: DataFrame, root: str, gap: int = 300, stop_after: int | None = None) -> Manifest:
    """Bring the sessions below ``root`` up to date with ``events``, one UTC day of ``received_time`` at a time.

    Days whose events are all in are skipped, so a stopped run goes on where it
    ended; days with more events than before are stored again.  ``stop_after``
    ends the run after that many days.
    """
    stored = read_manifest(spark, root)
    counts = events.groupBy(utc_date("received_time").alias("day")).agg(F.count(F.lit(1)).alias("n")).collect()  # a row per day
    due = sorted((r.day, r.n) for r in counts if stored.batches.get(r.day, ("", -1))[1] != r.n)
    for day, n in due[:stop_after]:
        begin = (day - EPOCH).days * DAY_S
        received = F.col("received_time")
        batch = events.where((received >= F.timestamp_seconds(F.lit(begin))) & (received < F.timestamp_seconds(F.lit(begin + DAY_S))))
        stored = add_batch(spark, root, stored, day, batch, n, gap)
    return stored
