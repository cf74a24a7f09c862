"""Uniform shuffle of a corpus into shards of exact size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionkit.functions.time import floor_div
from sessionkit.llm.common import documents, with_own_names


#: From this many items on, numpy refuses to draw.
LARGE = 10**9


def _inverted(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good items among ``draws`` out of any number, by inverting the distribution around its mean.

    It is built from the exact ratios of neighbouring probabilities; what lies
    outside the range is rarer than a random number can tell.
    """
    total = good + bad
    mean = draws * good / total
    reach = 12 * math.sqrt(mean * bad / total * (total - draws) / max(1, total - 1)) + 40
    low, high = max(0, draws - bad, int(mean - reach)), min(good, draws, int(mean + reach))
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    weights = np.concatenate(([0.0], np.cumsum(steps)))
    below = np.cumsum(np.exp(weights - weights.max()))
    return low + min(high - low, int(np.searchsorted(below, rng.random() * below[-1], side="right")))


def hypergeometric(rng: np.random.Generator, good: np.ndarray, bad: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Good items among ``draws`` out of good + bad, for every entry of the arrays."""
    large = (good >= LARGE) | (bad >= LARGE)
    taken = np.zeros(len(good), np.int64)
    taken[~large] = rng.hypergeometric(good[~large], bad[~large], draws[~large])
    for i in np.flatnonzero(large):
        taken[i] = _inverted(rng, int(good[i]), int(bad[i]), int(draws[i]))
    return taken


def fall(rng: np.random.Generator, room: np.ndarray, n: int) -> np.ndarray:
    """How many of ``n`` random places lie in each bin, if the bins hold ``room`` places.

    The bins are halved again and again, and all halves of one size drawn together.
    """
    levels = [np.pad(room, (0, (1 << (len(room) - 1).bit_length()) - len(room)))]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].reshape(-1, 2).sum(axis=1))
    taken = np.array([n], np.int64)
    for sizes in levels[-2::-1]:
        first = hypergeometric(rng, sizes[::2], sizes[1::2], taken)
        taken = np.stack([first, taken - first], axis=1).ravel()
    return taken[:len(room)]


def matrix_row(part: int, begins: np.ndarray, room: np.ndarray, seed: int) -> np.ndarray:
    """How many rows partition ``part`` sends to each bin, as a uniform shuffle would.

    ``begins`` has the number of rows before each partition and, last, of all
    rows, which is also the sum of ``room``.  The partitions are halved until
    one is left; each time the first half's rows fall to the bins' free places.
    A half's draw depends on the seed and the half alone, so every task finds its
    own row of the matrix, and all rows fit together.
    """
    low, high = 0, len(begins) - 1
    while high - low > 1:
        middle = (low + high) // 2
        first = fall(np.random.default_rng([seed, low, high]), room, int(begins[middle] - begins[low]))
        low, high, room = (low, middle, first) if part < middle else (middle, high, room - first)
    return room


def shuffled_shards(docs: DataFrame, shards: int = 8, seed: int = 42, bin_rows: int = 1 << 16) -> DataFrame:
    """``docs`` with columns shard (0 to ``shards`` - 1) and slot (0, 1, ... within the shard).

    Every order of the rows is equally likely, and shard sizes differ by at
    most one row.  A shard consists of bins small enough for one task.  Every
    partition draws how many of its rows go to each bin and deals them out in
    random order; rows are exchanged once, and every bin orders its rows at
    random.  The driver sees one number per partition.

    ``docs`` must come in the same partitions each time it is read, as a table
    or checkpoint does; a changed partition stops the job instead of losing
    rows.  Null values, repeated rows and equal texts are rows like any other.
    Columns named shard or slot are replaced.
    """
    return with_own_names(docs, [], ["shard", "slot"], lambda d: _shuffled(d, shards, seed, bin_rows))


def _shuffled(docs: DataFrame, shards: int, seed: int, bin_rows: int) -> DataFrame:
    counts = {r.p: r.n for r in docs.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
    begins = np.cumsum([0, *(counts.get(p, 0) for p in range(max(counts, default=0) + 1))])
    total = int(begins[-1])
    per = max(1, -(-total // (shards * bin_rows)))
    names = docs.columns

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        rng = np.random.default_rng([seed, part])
        size = total // shards + (np.arange(shards) < total % shards)
        room = (size[:, None] // per + (np.arange(per) < size[:, None] % per)).ravel()
        own_rows = matrix_row(part, begins, room, seed) if part + 1 < len(begins) else np.zeros(len(room), np.int64)
        to = rng.permutation(np.repeat(np.arange(len(room)), own_rows))
        at = 0
        for rows in batches:
            own = to[at:at + rows.num_rows]
            if len(own) < rows.num_rows:
                raise RuntimeError("the input's partitions changed between two reads; write it to a table first")
            at += rows.num_rows
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(own), pa.array(rng.random(len(own)))],
                                             [*names, "_bin", "_order"])
        if at < len(to):
            raise RuntimeError("the input's partitions changed between two reads; write it to a table first")

    schema = T.StructType([*docs.schema, T.StructField("_bin", T.LongType()), T.StructField("_order", T.DoubleType())])
    shard, nth = floor_div(F.col("_bin"), per), F.col("_bin") % per
    size = F.lit(total // shards) + (shard < total % shards).cast("long")
    begin = nth * floor_div(size, per) + F.least(nth, size % per)  # the first bins of a shard hold one row more
    place = F.row_number().over(Window.partitionBy("_bin").orderBy("_order"))
    return docs.mapInArrow(deal, schema).withColumn("_place", place).select(
        *[F.col(f"`{c}`") for c in names], shard.cast("int").alias("shard"), (begin + F.col("_place") - 1).alias("slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in eight shards of equal row counts.

    ``size`` is the text's UTF-8 bytes plus one, ``text_crc32`` its checksum
    (null: an empty text).  ``law`` names what holds for the shards: their row
    counts are at most one apart.  ``grown_shard`` is null, as a new shard
    means a new shuffle.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return shuffled_shards(documents(spark, base_dir).select("doc_id", "text"), 8).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
