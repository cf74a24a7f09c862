"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from sessionkit.config import checkpoint_dir
from sessionkit.sources.tables import read_table

#: ASCII white space, the only thing that separates words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table of ``base_dir``: doc_id, text, lang, source, n_chars."""
    return read_table(spark, base_dir, "documents")


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, lineage cut.

    Spark removes the files when the frame is garbage collected if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on; otherwise they
    stay until the owner of the checkpoint folder clears it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_own_names(docs: DataFrame, used: list[str], made: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` on ``docs``, whose columns may have any names.

    Columns that ``work`` does not use go by numbers meanwhile, so they can't
    clash with its own; those it makes replace input columns of the same name.
    """
    docs = docs.drop(*made)
    names = {c if c in used else f"column {i}": c for i, c in enumerate(docs.columns)}
    out = work(docs.toDF(*names))
    return out.toDF(*(names.get(c, c) for c in out.columns))


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of ``text``; a longer text comes alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, side="right")))
            yield batch.slice(at, upto - at)
            at = upto
