"""Inputs shared by the plans."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sessionkit.config import checkpoint_dir
from sessionkit.sources.events import bind_events
from sessionkit.sources.tables import read_table


def shop_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shop_events")


def session_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events that can be sessionized: user, category and time present."""
    return bind_events(shop_events(spark, base_dir))


def run_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Output folder of one job run.

    With ``out_dir`` the job writes there (replacing earlier output); without
    it, a fresh folder under the shared checkpoint folder is used.
    """
    if out_dir:
        return out_dir.rstrip("/")
    return f"{checkpoint_dir(spark)}/sessionkit-runs/{job}-{uuid.uuid4().hex}"
