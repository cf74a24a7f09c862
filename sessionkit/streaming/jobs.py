"""Streaming jobs over an event stream.

All jobs keep their progress and state in a checkpoint folder and write to a
sink folder; a stopped job restarted on the same folders continues where it
left off without losing or doubling input.

* gap sessions: watermarked ``session_window`` aggregation in append mode,
  so each closed session is written once; sessions still open when the input
  ends are read from the checkpoint's state store.
* hourly counts and per-user totals: aggregations in update mode; each
  micro-batch writes its updated rows to its own folder of the sink
  (replaced if the batch is replayed), and the current table is the latest
  row per key.
* deduplication: ``dropDuplicatesWithinWatermark`` on the event id, appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sessionkit.functions.time import epoch_second
from sessionkit.sources.tables import SCHEMAS

FUTURE_US = 300 * 1_000_000


def read_event_stream(spark: SparkSession, source: str, schema: T.StructType | None = None,
                      files_per_batch: int = 1) -> DataFrame:
    """Stream of event rows from Parquet files arriving under ``source`` (a path or glob)."""
    return (spark.readStream.schema(schema or SCHEMAS["shop_events"])
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def not_from_future(events: DataFrame, slack_us: int = FUTURE_US) -> DataFrame:
    """Drop rows whose device time is more than ``slack_us`` after they were received."""
    return events.where(F.unix_micros("event_time") - F.unix_micros("received_time") <= slack_us)


def gap_session_stream(events: DataFrame, gap: int = 300, lateness: str = "1 day") -> DataFrame:
    """Gap sessions per (user, category) from a stream, closed by an event-time watermark.

    Times are cut to whole seconds for the gap test (a pause of exactly
    ``gap`` continues a session) while the bounds keep the full event time.
    """
    kept = not_from_future(events.where(F.col("user_id").isNotNull() & F.col("category").isNotNull()
                                        & F.col("event_time").isNotNull()))
    kept = kept.withColumn("_t", F.date_trunc("second", "event_time")).withWatermark("_t", lateness)
    return (kept.groupBy("user_id", "category", F.session_window("_t", f"{gap} seconds"))
            .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
                 F.count(F.lit(1)).alias("n_events"))
            .select("user_id", "category", "session_start", "session_end", "n_events"))


def start_gap_sessions(events: DataFrame, checkpoint: str, sink: str, gap: int = 300,
                       lateness: str = "1 day") -> StreamingQuery:
    """Write each closed session once to Parquet at ``sink``."""
    return (gap_session_stream(events, gap, lateness).writeStream.outputMode("append")
            .format("parquet").option("checkpointLocation", checkpoint).start(sink))


def with_duration(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("duration_s", epoch_second("session_end") - epoch_second("session_start") + 1)


def final_gap_sessions(spark: SparkSession, checkpoint: str, sink: str) -> DataFrame:
    """Closed sessions written by the stream plus those still open in its state."""
    closed = spark.read.parquet(sink).select("user_id", "category", "session_start", "session_end", "n_events")
    state = spark.read.format("statestore").load(checkpoint)
    still_open = state.select(F.col("value.user_id").alias("user_id"), F.col("value.category").alias("category"),
                              F.col("value.min").alias("session_start"), F.col("value.max").alias("session_end"),
                              F.col("value.count").cast("long").alias("n_events"))
    return with_duration(closed.unionByName(still_open))


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def start_updates(aggregated: DataFrame, checkpoint: str, sink: str) -> StreamingQuery:
    """Run an aggregation in update mode, writing each batch's updated rows to its own folder."""
    return (aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(_batch_writer(sink)).start())


def _latest(updates: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"),
                                        F.max("batch_id").alias("batch_id"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], "batch_id")


def latest_rows(spark: SparkSession, sink: str, keys: list[str], snapshot: str | None = None) -> DataFrame:
    """The current table of an update-mode sink: each key's row from its latest batch.

    With ``snapshot`` (written by :func:`compact_updates`) only batches newer
    than the snapshot are read from the sink (the batch id is a partition
    column, so older folders are pruned).
    """
    updates = spark.read.parquet(sink)
    if snapshot:
        snap = spark.read.parquet(snapshot)
        upto = snap.agg(F.max("batch_id")).first()[0]
        if upto is not None:
            updates = updates.where(F.col("batch_id") > upto)
        updates = updates.unionByName(snap.select(*updates.columns))
    return _latest(updates, keys).drop("batch_id")


def compact_updates(spark: SparkSession, sink: str, keys: list[str], snapshot: str,
                    previous: str | None = None) -> None:
    """Write the sink's current table, with each row's batch id, as a snapshot.

    ``previous`` is an earlier snapshot to start from; the new snapshot must
    be a different folder.  Batch folders are left in place.
    """
    updates = spark.read.parquet(sink)
    if previous:
        prev = spark.read.parquet(previous)
        upto = prev.agg(F.max("batch_id")).first()[0]
        if upto is not None:
            updates = updates.where(F.col("batch_id") > upto)
        updates = updates.unionByName(prev.select(*updates.columns))
    _latest(updates, keys).write.mode("overwrite").parquet(snapshot)


def hourly_count_stream(events: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Rows per category in fixed UTC hours of event time, with a lateness allowance."""
    kept = not_from_future(events.where(F.col("category").isNotNull() & F.col("event_time").isNotNull()))
    kept = kept.withWatermark("event_time", lateness)
    return (kept.groupBy(F.window("event_time", "1 hour").alias("w"), "category")
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "category", "events"))


def user_total_stream(events: DataFrame) -> DataFrame:
    """Running per-user totals: rows, purchases, event-time range and last receipt."""
    return (events.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("event_type") == "purchase").alias("purchases"),
                 F.min("event_time").alias("first_event_time"),
                 F.max("event_time").alias("last_event_time"),
                 F.max("received_time").alias("last_received_time")))


def dedup_stream(events: DataFrame, window: str = "1 day") -> DataFrame:
    """Each event id passed on once while its deliveries fall within ``window`` of receipt."""
    return events.withWatermark("received_time", window).dropDuplicatesWithinWatermark(["event_id"])


def start_append(stream: DataFrame, checkpoint: str, sink: str) -> StreamingQuery:
    return (stream.writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", checkpoint).start(sink))
