"""Products to suggest on product pages, learned from what visitors looked at next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionkit.functions.time import utc_instant
from sessionkit.operators.running import running
from sessionkit.plans.common import run_folder
from sessionkit.plans.curation import curated_events_job
from sessionkit.sources.sinks import write_parquet
from sessionkit.sources.tables import read_table

#: How many moves the category's habits, and all visitors' habits, weigh against a product's own.
CATEGORY_WEIGHT, GENERAL_WEIGHT = 300.0, 50.0


def product_moves(events: DataFrame) -> DataFrame:
    """Each visitor's steps from one product to another: came_from, product, event_time of the second."""
    rows = events.select("user_id", "event_time", "event_id", "product")
    last = F.struct("event_time", "event_id", "product")
    return (running(rows, ["user_id"], "event_time", ["event_time", "event_id"], {"last": ("max", last)}, itself=False)
            .where(F.col("last.product") != F.col("product")).select(F.col("last.product").alias("came_from"), "product", "event_time"))


def _best(rows: DataFrame, by: list[str], n: int, score: str) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), "suggested")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def suggestions(moves: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products that visitors of each catalog product will most likely turn to.

    The chance of a next product is its share among the moves from this
    product, smoothed by its share among moves from the whole category, which
    is smoothed by its share overall.  Candidates are a product's own
    successors and the best of its category and of the shop, which is all that
    can be among the ``n`` best.
    """
    catalog = catalog.select("product", "category")
    to = F.col("product").alias("suggested")
    own = moves.groupBy(F.col("came_from").alias("product"), to).agg(F.count(F.lit(1)).alias("own"))
    total = own.agg(F.greatest(F.sum("own"), F.lit(1)).alias("total"))
    overall = (catalog.select(to).join(own.groupBy("suggested").agg(F.sum("own").alias("n")), "suggested", "left")
               .crossJoin(F.broadcast(total)).select("suggested", (F.coalesce("n", F.lit(0)) / F.col("total")).alias("share")))
    habits = own.join(catalog, "product").groupBy("category", "suggested").agg(F.sum("own").alias("n"))
    sizes = habits.groupBy("category").agg(F.sum("n").alias("size"))

    top = overall.orderBy(F.desc("share"), "suggested").limit(n + 1).select("suggested")
    shared = habits.select("category", "suggested").unionByName(catalog.select("category").distinct().crossJoin(F.broadcast(top))).distinct()
    shared = (shared.join(overall, "suggested").join(habits, ["category", "suggested"], "left").join(sizes, "category", "left")
              .select("category", "suggested", ((F.coalesce("n", F.lit(0)) + GENERAL_WEIGHT * F.col("share"))
                                                / (F.coalesce("size", F.lit(0)) + GENERAL_WEIGHT)).alias("habit")))
    likely = _best(shared, ["category"], n + 1, "habit").select("category", "suggested")
    pairs = own.select("product", "suggested").unionByName(catalog.join(likely, "category").select("product", "suggested")).distinct()
    scored = (pairs.where("product != suggested").join(catalog, "product").join(shared, ["category", "suggested"])
              .join(own, ["product", "suggested"], "left")
              .withColumn("score", F.coalesce("own", F.lit(0)) + CATEGORY_WEIGHT * F.col("habit")))
    return _best(scored, ["product"], n, "score").select("product", "rank", "suggested")


def hit_shares(suggested: DataFrame, earlier: DataFrame, later: DataFrame, n: int = 10) -> DataFrame:
    """Share of later moves that were suggested, and the share that the ``n`` most frequent earlier targets reach everywhere."""
    frequent = earlier.groupBy("product").count().orderBy(F.desc("count"), "product").limit(n).select("product", F.lit(1).alias("plain"))
    hits = suggested.select(F.col("product").alias("came_from"), F.col("suggested").alias("product"), F.lit(1).alias("hit"))
    return (later.join(hits, ["came_from", "product"], "left").join(F.broadcast(frequent), "product", "left")
            .agg(F.count(F.lit(1)).alias("later_moves"), F.avg(F.coalesce("hit", F.lit(0))).alias("hit_share"),
                 F.avg(F.coalesce("plain", F.lit(0))).alias("frequent_share")))


def next_product_recommender(spark: SparkSession, base_dir: str, out_dir: str | None = None, until: str = "2026-03-23 00:00:00") -> DataFrame:
    """Ten products to suggest on each product page, learned from moves before ``until`` (UTC).

    How often later moves were among the suggestions is written to ``quality``
    beside them.
    """
    out = run_folder(spark, "next_products", out_dir)
    write_parquet(product_moves(curated_events_job(spark, base_dir, out).where("in_catalog")), f"{out}/moves")
    moves, split = spark.read.parquet(f"{out}/moves"), utc_instant(until)
    earlier, later = moves.where(F.col("event_time") < split), moves.where(F.col("event_time") >= split)
    write_parquet(suggestions(earlier, read_table(spark, base_dir, "product_catalog")), f"{out}/suggestions")
    found = spark.read.parquet(f"{out}/suggestions")
    write_parquet(hit_shares(found, earlier, later), f"{out}/quality")
    return found
