"""Command line: run one report or job over a folder of tables.

    python -m sessionkit <name> --base-dir DIR [--out DIR] [--master local[8]] [--show N]

``<name>`` is a function of ``sessionkit.plans.<module>`` taking (spark,
base_dir), e.g. ``stats.median_duration`` or ``jobs.session_report_job``.  The
result is written as Parquet to ``--out`` (replacing it) or shown.
"""

from __future__ import annotations

import argparse
import importlib

from sessionkit.config import build_session


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="sessionkit")
    p.add_argument("name", help="plan function, e.g. stats.median_duration")
    p.add_argument("--base-dir", required=True)
    p.add_argument("--out")
    p.add_argument("--master")
    p.add_argument("--show", type=int, default=20)
    a = p.parse_args(argv)
    module, _, func = a.name.rpartition(".")
    fn = getattr(importlib.import_module(f"sessionkit.plans.{module}"), func)
    spark = build_session(master=a.master)
    df = fn(spark, a.base_dir)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(a.show, truncate=False)


if __name__ == "__main__":
    main()
