"""sessionkit: clickstream sessionization and session statistics on Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark SQL functions, windows, joins and aggregations, so Catalyst plans it and
the work stays in the JVM.  Sub-packages:

``sources``    reading and binding event tables, CSV export lines, sinks
``functions``  column expressions shared by the operators (epoch seconds, ids)
``operators``  sessionization, product runs, interval merging, nesting
``plans``      the named reports and jobs, each a function of (spark, base_dir)
``streaming``  Structured Streaming versions of the session and count jobs
"""

from sessionkit.config import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
