"""Lines that many sites share, found by sketches of the distinct sites per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.llm.common import BLANKS, documents, materialized, with_own_names

#: Sketch precision: 2**8 registers, a standard error of about 6.5%.
SKETCH_BITS = 8
#: Estimates within this factor of the threshold are counted exactly (over four standard errors).
MARGIN = 1.3


def shared_lines(lines: DataFrame, min_sites: int = 5) -> DataFrame:
    """Column ``line`` (hash) of the lines that at least ``min_sites`` distinct sites hold.

    ``lines`` has a line's hash in ``line`` and its site in ``site``; rows
    without site count for none.  One sketch per line, merged map-side, tells
    clear cases apart; only lines near the threshold are counted exactly.
    """
    known = lines.where("site is not null")
    sketched = known.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
    near = sketched.where(F.col("sites").between(min_sites / MARGIN, min_sites * MARGIN)).select("line")
    # a line's repeats on one site go before the join, so a line found everywhere brings one row per site
    exact = (known.select("line", "site").distinct().join(near, "line", "left_semi").groupBy("line").agg(F.count(F.lit(1)).alias("sites"))
             .where(F.col("sites") >= min_sites))
    return sketched.where(F.col("sites") > min_sites * MARGIN).select("line").unionByName(exact.select("line"))


def without_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = 5) -> DataFrame:
    """``docs`` without lines found on at least ``min_sites`` sites; adds n_lines and n_removed.

    Lines are split at line feeds and compared without the white space around
    them; blank lines are never boilerplate.  All documents stay, also those
    whose text becomes empty.  A null text stays null and has no lines; rows
    without site lose lines but do not count as a site.  Input columns named
    n_lines or n_removed are replaced.
    """
    return with_own_names(docs, ["text", site], ["n_lines", "n_removed"], lambda d: _without_shared_lines(d, site, min_sites))


def _without_shared_lines(docs: DataFrame, site: str, min_sites: int) -> DataFrame:
    bare = F.btrim("line", F.lit(BLANKS))
    text_lines = F.split("text", "\n")
    lines = (docs.select(F.col(site).cast("string").alias("site"), F.explode(text_lines).alias("line"))
             .where(bare != "").select("site", F.xxhash64(bare).alias("line")))
    shared = materialized(shared_lines(lines, min_sites))
    # the texts of shared lines, which are few, pick the affected documents without moving all texts by line
    keyed = docs.withColumn("_id", F.xxhash64(F.col("text")))
    hits = (keyed.select("_id", F.explode(text_lines).alias("line")).where(bare != "")
            .select("_id", F.xxhash64(bare).alias("line")).join(shared, "line", "left_semi")
            .groupBy("_id").agg(F.collect_set("line").alias("_shared")).withColumnRenamed("_id", "_text"))
    kept = F.filter(text_lines, lambda line: ~F.coalesce(
        F.array_contains("_shared", F.xxhash64(F.btrim(line, F.lit(BLANKS)))), F.lit(False)))
    out = keyed.join(hits, F.col("_id") == F.col("_text"), "left").withColumn("_kept", kept)
    total = F.when(F.col("text").isNull(), 0).otherwise(F.size(text_lines))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns if c != "text"],
                      F.when(F.col("_shared").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")).alias("text"),
                      total.cast("long").alias("n_lines"),
                      F.when(F.col("_shared").isNull(), 0).otherwise(F.size(text_lines) - F.size("_kept")).cast("long").alias("n_removed"))


def documents_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that at least five sources share."""
    return without_shared_lines(documents(spark, base_dir)).select("doc_id", "source", "text", "n_lines", "n_removed")
