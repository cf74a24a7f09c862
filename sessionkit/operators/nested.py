"""Sessions as nested records, and back to one row per event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionkit.functions.keys import session_key
from sessionkit.functions.time import epoch_second
from sessionkit.operators.intervals import DEFAULT_SLAB_S
from sessionkit.operators.sessions import KEYS, label_gap_sessions

EVENT_FIELDS = ("event_id", "product", "event_type", "event_time")


def collect_sessions(events: DataFrame, keys=KEYS, time: str = "event_time", gap: int = 300,
                     fields=EVENT_FIELDS, order=("event_time", "event_id"),
                     slab_s: int = DEFAULT_SLAB_S, part_s: int | None = None) -> DataFrame:
    """One row per session holding its event rows, sorted by ``order``.

    The result does not depend on input order: sessions come from the
    order-free slab merge and the list is sorted by (time, id) with the other
    fields as final tiebreak, so identical repeats sit next to each other.
    Each session's list is built by ``collect_list``, which Spark combines
    map-side; one session must fit in one row.  With ``part_s`` a session is
    instead split into records per ``part_s`` seconds of its time (column
    ``part``, the part's first epoch second), which bounds every record for
    sessions of any length; :func:`flatten_sessions` accepts both forms.
    """
    keys = list(keys)
    labelled = label_gap_sessions(events, keys, time, gap, slab_s, id_col="_sid")
    group = [*keys, "session_start", "session_end"]
    if part_s:
        labelled = labelled.withColumn("part", F.floor(F.unix_seconds(time) / part_s).cast("long") * part_s)
        group.append("part")
    sort_fields = list(order) + [f for f in fields if f not in order]
    packed = F.struct(*[F.col(f).alias(f) for f in sort_fields])
    grouped = labelled.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.array_sort(F.collect_list(packed)).alias("_ev"))
    reshaped = F.transform("_ev", lambda e: F.struct(*[e[f].alias(f) for f in fields]))
    return grouped.select(*group, "n_events", reshaped.alias("events"))


def flatten_sessions(nested: DataFrame, keys=KEYS, events: str = "events",
                     id_col: str = "session_id") -> DataFrame:
    """One row per element of each session's event list, with the session's id and bounds."""
    keys = list(keys)
    return (nested
            .withColumn(id_col, session_key(keys, epoch_second("session_start")))
            .select(*keys, id_col, "session_start", "session_end", F.inline(events)))
