"""Binding raw rows to the session schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SESSION_EVENT_COLUMNS = ["event_id", "user_id", "category", "product", "event_type", "event_time"]


def bind_events(raw: DataFrame, keys: tuple[str, ...] = ("user_id", "category"),
                time: str = "event_time", columns: list[str] | None = None) -> DataFrame:
    """Keep the event fields and drop rows that cannot be placed in a session.

    A row needs every session key and its time; everything else (product,
    event type) may be null.  Values are copied unchanged and repeated
    deliveries stay repeated: sessions count every delivered row.
    """
    cols = columns or [c for c in SESSION_EVENT_COLUMNS if c in raw.columns]
    cond = F.col(time).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return raw.select(*cols).where(cond)


def valid_fragments(fragments: DataFrame) -> DataFrame:
    """Stored session fragments a merge may use: category and end present, end >= start."""
    return fragments.where(
        F.col("category").isNotNull() & F.col("fragment_end").isNotNull()
        & (F.col("fragment_end") >= F.col("fragment_start")))
