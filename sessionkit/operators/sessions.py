"""Gap sessionization of events.

Per key (by default user and category), events in time order form one
session while each follows the previous within ``gap`` whole seconds; a
pause of exactly ``gap`` continues it.  Sub-second parts are ignored when
comparing with the gap but kept in the session bounds.

The work is done by slab groups (see :mod:`sessionkit.operators.intervals`):
events reduce to one row per (key, slab) by map-side combined aggregation,
the groups are stitched per key, and events are labelled by an equi-join on
(key, slab).  No step holds all events of one key in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.functions.keys import session_key
from sessionkit.functions.time import epoch_second
from sessionkit.operators.intervals import DEFAULT_SLAB_S, stitch, with_slab
from sessionkit.operators.ordering import global_row_number

KEYS = ("user_id", "category")


def session_groups(events: DataFrame, keys=KEYS, time: str = "event_time", gap: int = 300,
                   slab_s: int = DEFAULT_SLAB_S, aggs=()) -> tuple[DataFrame, DataFrame]:
    """Return (events with ``_sec``/``_slab``, stitched slab groups with ``_seq``).

    ``aggs`` are extra aggregates evaluated over the events of each slab group.
    """
    keys = list(keys)
    slabbed = with_slab(events, time, gap, slab_s)
    groups = slabbed.groupBy(*keys, "_slab").agg(
        F.min("_sec").alias("_lo"), F.max("_sec").alias("_hi"),
        F.min(time).alias("_first"), F.max(time).alias("_last"),
        F.count(F.lit(1)).alias("_n"), *aggs)
    return slabbed, stitch(groups, keys, gap)


def gap_session_table(events: DataFrame, keys=KEYS, time: str = "event_time", gap: int = 300,
                      slab_s: int = DEFAULT_SLAB_S, with_id: bool = False,
                      aggs=(), merge_aggs=()) -> DataFrame:
    """One row per session: keys, session_start, session_end, n_events, duration_s.

    ``duration_s`` is last second - first second + 1, so a single event lasts
    1 s.  With ``with_id`` a deterministic ``session_id`` is added.  Extra
    per-session measures are given as mergeable pairs: ``aggs`` over the
    events of a slab group and ``merge_aggs`` over a session's groups.
    """
    keys = list(keys)
    _, groups = session_groups(events, keys, time, gap, slab_s, aggs)
    out = groups.groupBy(*keys, "_seq").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.sum("_n").alias("n_events"),
        (F.max("_hi") - F.min("_lo") + 1).alias("duration_s"),
        F.min("_lo").alias("_lo"), *merge_aggs)
    if with_id:
        out = out.withColumn("session_id", session_key(keys, F.col("_lo")))
    return out.drop("_seq", "_lo")


def slab_session_map(groups: DataFrame, keys=KEYS, id_col: str = "session_id",
                     start_col: str = "session_start", end_col: str = "session_end",
                     count_col: str | None = None) -> DataFrame:
    """One row per (keys, slab) with the id and bounds of the session holding that slab."""
    keys = list(keys)
    per_session = Window.partitionBy(*keys, "_seq")
    cols = [*keys, "_slab",
            session_key(keys, F.min("_lo").over(per_session)).alias(id_col),
            F.min("_first").over(per_session).alias(start_col),
            F.max("_last").over(per_session).alias(end_col)]
    if count_col:
        cols.append(F.sum("_n").over(per_session).alias(count_col))
    return groups.select(*cols)


def label_gap_sessions(events: DataFrame, keys=KEYS, time: str = "event_time", gap: int = 300,
                       slab_s: int = DEFAULT_SLAB_S, id_col: str = "session_id",
                       start_col: str = "session_start", end_col: str = "session_end") -> DataFrame:
    """Add the session id and bounds to every event row (repeats included)."""
    keys = list(keys)
    slabbed, groups = session_groups(events, keys, time, gap, slab_s)
    mapping = slab_session_map(groups, keys, id_col, start_col, end_col)
    return slabbed.join(mapping, [*keys, "_slab"]).drop("_sec", "_slab")


def with_duration(sessions: DataFrame, start: str = "session_start", end: str = "session_end",
                  out: str = "duration_s") -> DataFrame:
    """Whole-second duration ``end - start + 1`` of each row's session."""
    return sessions.withColumn(out, epoch_second(end) - epoch_second(start) + 1)


def session_keys(sessions: DataFrame, keys=KEYS, start: str = "session_start",
                 out: str = "session_id") -> DataFrame:
    """Add an id that depends only on the keys and the whole start second."""
    return sessions.withColumn(out, session_key(list(keys), epoch_second(start)))


def number_sessions(sessions: DataFrame, order=("user_id", "session_start", "category"),
                    out: str = "session_number") -> DataFrame:
    """Number all sessions 1..N in ``order`` (strings compare by UTF-8 bytes)."""
    return global_row_number(sessions, list(order), out)


def interleaved_session_numbers(events: DataFrame, keys=KEYS, user: str = "user_id",
                                time: str = "event_time", tiebreak: str = "event_id",
                                gap: int = 300, slab_s: int = DEFAULT_SLAB_S) -> DataFrame:
    """Session groups under one running counter per table, not per key.

    Start flags are computed per key as in gap sessions, but each event's
    number counts all starts at or before it in (user, time, tiebreak) order,
    across the user's keys.  Interleaved keys of one user therefore split
    sessions: A, B, A within the gap give numbers 1, 2, 2.  Returns one row
    per (keys, number) with its bounds and row count.

    Each session's first (time, tiebreak) is carried through the slab groups
    (no event is labelled for it) and gets its global rank (see
    ``global_row_number``); an event's number is the greatest rank of a start of its user at or before
    it, found per (user, slab) with a running max and carried across slabs
    from a per-user table with one row per slab.
    """
    keys = list(keys)
    first = F.min(F.struct(F.col(time).alias("t"), F.col(tiebreak).alias("e")))
    _, groups = session_groups(events, keys, time, gap, slab_s, aggs=[first.alias("_fk")])
    starts = (groups.groupBy(*keys, "_seq").agg(F.min("_fk").alias("_k"))
              .select(user, F.col("_k.t").alias("_t"), F.col("_k.e").alias("_e")))
    ranked = global_row_number(starts, [user, "_t", "_e"], "_rank")
    ranked = with_slab(ranked, "_t", gap, slab_s)

    ev = with_slab(events.select(*keys, time, tiebreak), time, gap, slab_s)
    rows = ev.select(*keys, F.col(time).alias("_t"), F.col(tiebreak).alias("_e"), "_slab",
                     F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_rank"))
    marks = ranked.select(*[F.lit(None).cast("string").alias(k) if k != user else F.col(user)
                            for k in keys],
                          "_t", "_e", "_slab", F.lit(0).alias("_kind"), "_rank")
    w = (Window.partitionBy(user, "_slab").orderBy("_t", "_e", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = rows.unionByName(marks)
    within = both.withColumn("_in", F.max("_rank").over(w)).where(F.col("_kind") == 1)

    per_slab = both.groupBy(user, "_slab").agg(F.max("_rank").alias("_top"))
    earlier = Window.partitionBy(user).orderBy("_slab").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slab.select(user, "_slab", F.max("_top").over(earlier).alias("_carry"))

    numbered = (within.join(carry, [user, "_slab"], "left")
                .withColumn("number", F.coalesce("_in", "_carry")))
    return numbered.groupBy(*keys, "number").agg(
        F.min("_t").alias("session_start"), F.max("_t").alias("session_end"),
        F.count(F.lit(1)).alias("n_events"))
