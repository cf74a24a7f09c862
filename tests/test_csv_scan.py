"""Scanning CSV files: names stay as they are and lines keep their numbers in files cut into splits."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sessionkit.sources.landing import HEADER, read_event_csv

#: Made-up names with signs that paths and addresses treat in their own way.
NAMES = ["b/a+b.csv", "b/%41 é.csv", "2026-03-05", "c d/e=f&g.csv"]
LINES = [HEADER, 'toys,"a, ""b""",u1,2026-03-02 10:00:00,page_view', "", "toys,,u2", "x,y,z,1,2,3\r", HEADER + "\r"]


def _lines(name: str, n: int) -> list[str]:
    return [*LINES, *(f"c,{name.replace(',', '')},u{i},t,v" for i in range(n))]


@pytest.fixture()
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def _expected(name: str, n: int) -> set[tuple]:
    first = {(name, 2, "toys", 'a, "b"', "u1", "2026-03-02 10:00:00", "page_view"), (name, 4, "toys", None, "u2", None, None),
             (name, 5, "x", "y", "z", "1", "2")}
    return first | {(name, len(LINES) + 1 + i, "c", name.replace(",", ""), f"u{i}", "t", "v") for i in range(n)}


def test_plain_files(spark, scratch, small_splits):
    for i, name in enumerate(NAMES):
        path = os.path.join(scratch, "in", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(_lines(name, 900 * i)))
    got = [tuple(r) for r in read_event_csv(spark, scratch + "/in").select(
        "file_name", "line_no", "category", "product", "userId", "eventTime", "eventType").collect()]
    assert set(got) == set().union(*(_expected(name, 900 * i) for i, name in enumerate(NAMES))) and len(got) == len(set(got))


def test_files_named_by_a_partition_column(spark, scratch, small_splits):
    names = ["_hidden.csv", ".dot", " ", *NAMES]
    rows = [(name, i, line) for k, name in enumerate(names) for i, line in enumerate(_lines(name, 500 * k))]
    lines = spark.createDataFrame(rows, "name string, i int, line string")
    (lines.repartitionByRange(5, "name", "i").sortWithinPartitions("name", "i").select("name", "line")
     .write.partitionBy("name").text(scratch + "/in"))
    scanned = read_event_csv(spark, scratch + "/in", "name")
    assert scanned.select(F.spark_partition_id()).distinct().count() > 1
    got = [tuple(r) for r in scanned.select("file_name", "line_no", "category", "product", "userId", "eventTime", "eventType").collect()]
    assert set(got) == set().union(*(_expected(name, 500 * k) for k, name in enumerate(names))) and len(got) == len(set(got))
