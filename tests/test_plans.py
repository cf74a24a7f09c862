"""Physical plans keep the shape that lets the jobs scale."""

from __future__ import annotations

import os

from sessionkit.plans import revisions, sessions, stats


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns_and_push_filters(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = _plan(sessions.session_table(spark, base))
    assert "ReadSchema: struct<user_id:string,category:string,event_time:timestamp>" in plan
    assert "IsNotNull(user_id)" in plan and "IsNotNull(event_time)" in plan


def test_bands_need_no_expand(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    assert "Expand" not in _plan(stats.time_bands(spark, base))


def test_report_revisions_hold_no_lists_and_use_all_partitions(spark, data_root):
    plan = _plan(revisions.daily_report_revisions_job(spark, os.path.join(data_root, "sf0.001")))
    assert "ObjectHashAggregate" not in plan and "REPARTITION_BY_NUM" in plan
