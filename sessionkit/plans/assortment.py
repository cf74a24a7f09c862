"""How the listed products do from week to week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionkit.config import checkpoint_dir
from sessionkit.functions.time import utc_date
from sessionkit.plans.common import run_folder
from sessionkit.plans.curation import CURATED_CTE, curated_events_job
from sessionkit.sources.sinks import write_parquet
from sessionkit.sources.tables import read_table

COUNTED = {"views": "page_view", "adds": "add_to_cart", "purchases": "purchase"}


def product_weeks(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Views, carts, purchases, visitors and view rank of every catalog product in every week with events.

    ``events`` are curated ones, whose products are spelled as in the catalog.
    They shrink to one row per visitor, product and week first, so a product
    that everybody looks at is no single task.  Products that nobody touched in
    a week count zero.  Equal views share a rank; ``rank_change`` is positive
    for a product that rose since the calendar week before, and null where that
    week has no events.
    """
    checkpoint_dir(events.sparkSession)
    week = F.trunc(utc_date("event_time"), "week")
    seen = (events.where("in_catalog").groupBy(week.alias("week"), "product", "user_id")
            .agg(*(F.count_if(F.col("event_type") == kind).alias(name) for name, kind in COUNTED.items()))
            .groupBy("week", "product").agg(F.count(F.lit(1)).alias("visitors"), *(F.sum(n).alias(n) for n in COUNTED))).checkpoint()
    weeks = [r.week for r in seen.select("week").distinct().collect()]  # one date per week of trading
    listed = (catalog.where("product is not null").groupBy("product")
              .agg(F.min("category").alias("category"), F.min("list_price").alias("list_price"))
              .withColumn("week", F.explode(F.array(*map(F.lit, weeks)).cast("array<date>"))))
    full = listed.join(seen, ["week", "product"], "left").fillna(0, ["visitors", *COUNTED])
    ranked = full.withColumn("view_rank", F.rank().over(Window.partitionBy("week", "category").orderBy(F.desc("views"))).cast("long"))
    by_week = Window.partitionBy("product").orderBy("week")
    follows = F.date_sub("week", 7) == F.lag("week").over(by_week)
    return ranked.select("week", "product", "category", "views", "visitors", "adds", "purchases",
                         (F.col("purchases") * F.col("list_price")).alias("revenue"), "view_rank",
                         F.when(follows, F.lag("view_rank").over(by_week) - F.col("view_rank")).alias("rank_change"))


def weekly_product_report_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The weekly product report, as written."""
    out = run_folder(spark, "weekly_product_report", out_dir)
    events = curated_events_job(spark, base_dir, out)
    write_parquet(product_weeks(events, read_table(spark, base_dir, "product_catalog")), f"{out}/product_weeks")
    return spark.read.parquet(f"{out}/product_weeks")


WEEKLY_PRODUCT_REPORT_JOB_SQL = f"""WITH {CURATED_CTE}, sold AS (
  SELECT CAST(date_trunc('week', make_timestamp(epoch_us(event_time))) AS DATE) AS week, * FROM curated WHERE in_catalog
), counted AS (
  SELECT w.week, p.product, any_value(p.category) AS category, count(*) FILTER (WHERE event_type = 'page_view') AS views,
         count(DISTINCT user_id) AS visitors, count(*) FILTER (WHERE event_type = 'add_to_cart') AS adds,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases, any_value(list_price) AS list_price
  FROM product_catalog p CROSS JOIN (SELECT DISTINCT week FROM sold) w LEFT JOIN sold s ON s.week = w.week AND s.product = p.product
  GROUP BY w.week, p.product
), ranked AS (
  SELECT *, (SELECT count(*) + 1 FROM counted o WHERE o.week = c.week AND o.category IS NOT DISTINCT FROM c.category AND o.views > c.views) AS view_rank
  FROM counted c
)
SELECT r.week, r.product, r.category, r.views, r.visitors, r.adds, r.purchases, r.purchases * r.list_price AS revenue, r.view_rank,
       b.view_rank - r.view_rank AS rank_change
FROM ranked r LEFT JOIN ranked b ON b.product = r.product AND b.week = r.week - 7"""
