"""Parquet tables of the shop: declared schemas and a reader.

Reading with a declared schema (not inference) keeps the column types fixed
when new files arrive, and lets Catalyst prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EVENT_COLUMNS = ["event_id", "user_id", "category", "product", "event_type",
                 "event_time", "received_time", "page_url"]

SCHEMAS: dict[str, T.StructType] = {
    "shop_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_time", T.TimestampType()),
        T.StructField("page_url", T.StringType()),
    ]),
    "landing_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "session_fragments": T.StructType([
        T.StructField("fragment_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("fragment_start", T.TimestampType()),
        T.StructField("fragment_end", T.TimestampType()),
        T.StructField("n_events", T.LongType()),
        T.StructField("collector", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]),
    "product_catalog": T.StructType([
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("listed_at", T.TimestampType()),
    ]),
    "bot_reviews": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("is_bot", T.IntegerType()),
        T.StructField("reviewed_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` by its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
