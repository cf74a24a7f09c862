"""Writing results: headered CSV that reads back unchanged, Parquet, partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TS_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

# A null value that no data holds keeps "" apart from an empty field; values may hold line breaks.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\x00null\x00", "emptyValue": "", "mode": "FAILFAST", "multiLine": "true"}
#: Files whose values may hold line breaks are read whole by one task each, so their size is bounded.
FILE_RECORDS = 500_000


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as headered CSV, replacing earlier output at ``path``.

    Quotes are doubled inside quoted values, edge blanks are kept, nulls are
    written as empty fields and empty strings as ``""``, and timestamps carry
    microseconds and an offset, so :func:`read_csv` returns the same rows.
    Output is written in parallel; ``single_file`` funnels it through one task
    and is meant only for small results.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("maxRecordsPerFile", FILE_RECORDS).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  replace_partitions: bool = False) -> None:
    """Write Parquet, replacing earlier output; with ``replace_partitions`` only
    the partitions present in ``df`` are replaced.

    Partitioned writes are rebalanced on the partition columns first, so that
    adaptive execution gives each output partition a few advisory-sized files
    (splitting large dates over several tasks) instead of one file per task
    and partition.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if replace_partitions:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)
