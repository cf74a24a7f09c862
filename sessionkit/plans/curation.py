"""The clean event table that shop reports start from, and the reports on it.

``curated_events_job`` keeps one row per event under its catalog spelling and
sets unbelievable events aside.  Revenue, campaign and cart reports read the
table that it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionkit.functions.text import spelling_key
from sessionkit.functions.time import utc_date
from sessionkit.operators.running import running
from sessionkit.plans.common import run_folder, shop_events
from sessionkit.plans.quality import FUTURE_US, STALE_US, dedup_deliveries
from sessionkit.sources.sinks import write_parquet
from sessionkit.sources.tables import EVENT_COLUMNS, SCHEMAS, read_table

#: Seconds of a visitor's timeline that are ordered together.
SLAB_S = 3600
CREDIT_US = 7 * 86400 * 1_000_000
CART_EVENTS = ["add_to_cart", "remove_from_cart", "purchase"]
ROUTED = T.StructType([*SCHEMAS["shop_events"].fields, T.StructField("in_catalog", T.BooleanType()),
                       T.StructField("reason", T.StringType()), T.StructField("outcome", T.StringType())])


def reject_reason() -> Column:
    """First reason not to believe an event, or null."""
    ahead = F.unix_micros("event_time") - F.unix_micros("received_time")
    return (F.when(F.col("user_id").isNull(), "missing_user").when(F.col("event_time").isNull(), "missing_time")
            .when(ahead > FUTURE_US, "future").when(-ahead > STALE_US, "stale"))


def in_catalog_spelling(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Events with product and category as the catalog has them, and whether it has the product.

    A product takes the catalog row with exactly its name, otherwise the one
    whose name has the same spelling key (the smallest such name).  Equal names
    share their key, so one join on the key finds both: each key brings its few
    names along.  Events that match nothing keep their product and take the
    spelling key of their own category.
    """
    row = F.struct("product", "category")
    names = (catalog.where("product is not null").groupBy("product").agg(F.min("category").alias("category"))
             .groupBy(spelling_key("product").alias("_key"))
             .agg(F.map_from_entries(F.collect_list(row)).alias("_names"), F.min(row).alias("_first")))
    found = events.withColumn("_key", spelling_key("product")).join(names, "_key", "left")
    exact = F.coalesce(F.map_contains_key("_names", F.coalesce("product", F.lit(""))), F.lit(False))
    return found.select(*(c for c in events.columns if c not in ("product", "category")),
                        F.when(exact, F.col("product")).otherwise(F.coalesce("_first.product", "product")).alias("product"),
                        F.coalesce(F.when(exact, F.try_element_at("_names", "product")).otherwise(F.col("_first.category")),
                                   spelling_key("category")).alias("category"),
                        F.col("_first").isNotNull().alias("in_catalog"))


def route_events(events: DataFrame, catalog: DataFrame, path: str) -> None:
    """Write every event once, below ``outcome=accepted`` or ``outcome=rejected``, in one pass.

    Rejected events stay as they were sent and carry their reason.  Earlier
    output is replaced.
    """
    once = dedup_deliveries(events.select(*EVENT_COLUMNS)).withColumn("reason", reject_reason())
    spelled = in_catalog_spelling(once.withColumn("_sent", F.struct("product", "category")), catalog)
    good = F.col("reason").isNull()
    routed = spelled.select(*(F.when(good, F.col(c)).otherwise(F.col(f"_sent.{c}")).alias(c) if c in ("product", "category") else F.col(c)
                              for c in [*EVENT_COLUMNS, "in_catalog", "reason"]),
                            F.when(good, "accepted").otherwise("rejected").alias("outcome"))
    routed.write.mode("overwrite").partitionBy("outcome").parquet(path)


def read_events(spark: SparkSession, path: str, outcome: str = "accepted") -> DataFrame:
    """Accepted or rejected events that ``route_events`` wrote; only their folder is read."""
    return spark.read.schema(ROUTED).parquet(path).where(F.col("outcome") == outcome).drop("outcome")


def curated_events_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per event worth reporting on, under its catalog spelling, from the table just written.

    Events without user or time, from the future, or over a week old on arrival
    go to the quarantine beside it, with the reason.
    """
    path = f"{run_folder(spark, 'curated_events', out_dir)}/events"
    route_events(shop_events(spark, base_dir), read_table(spark, base_dir, "product_catalog"), path)
    return read_events(spark, path).drop("reason")


CURATED_CTE = r"""once AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_time) AS rn FROM shop_events)
  WHERE rn = 1
), believed AS (
  SELECT *, lower(regexp_replace(product, '^\s+|\s+$', '', 'g')) AS k FROM once
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    AND epoch_us(event_time) - epoch_us(received_time) BETWEEN -604800000000 AND 300000000
), keyed AS (
  SELECT lower(regexp_replace(product, '^\s+|\s+$', '', 'g')) AS k, min(product) AS product FROM product_catalog GROUP BY 1
), curated AS (
  SELECT e.event_id, e.user_id, coalesce(c.category, lower(regexp_replace(e.category, '^\s+|\s+$', '', 'g'))) AS category,
         coalesce(c.product, e.product) AS product, e.event_type, e.event_time, e.received_time, e.page_url,
         c.product IS NOT NULL AS in_catalog
  FROM believed e LEFT JOIN product_catalog x ON x.product = e.product LEFT JOIN keyed n ON n.k = e.k
  LEFT JOIN product_catalog c ON c.product = coalesce(x.product, n.product)
)"""
CURATED_EVENTS_JOB_SQL = f"WITH {CURATED_CTE} SELECT * FROM curated"


def revenue_by_level(purchases: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue by (day, category, brand), (day, category), day and overall.

    ``level`` is the number of grouping columns; those beyond it are null.
    Purchases shrink to one row per buyer and group first, and each level is
    made from the buyers of the finer one, so buyers are counted exactly while
    no purchase is copied per level.
    """
    groups = ["day", "category", "brand"]
    measures = ["purchases", "unpriced", "revenue"]
    buyers = purchases.groupBy(*groups, "user_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_if(F.col("list_price").isNull()).alias("unpriced"),
        F.coalesce(F.sum("list_price"), F.lit(0.0)).alias("revenue"))
    levels = []
    for n in range(len(groups), -1, -1):
        if n < len(groups):
            buyers = buyers.groupBy(*groups[:n], "user_id").agg(*(F.sum(m).alias(m) for m in measures))
        level = buyers.groupBy(*groups[:n]).agg(F.count(F.lit(1)).alias("buyers"), *(F.sum(m).alias(m) for m in measures))
        missing = [F.lit(None).cast(purchases.schema[g].dataType).alias(g) for g in groups[n:]]
        levels.append(level.where("buyers > 0").select(F.lit(n).alias("level"), *groups[:n], *missing, "purchases", "buyers", "unpriced", "revenue"))
    first, *others = levels
    for level in others:
        first = first.unionByName(level)
    return first


def revenue_report_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily revenue, purchases and buyers by category and brand, with subtotals."""
    out = run_folder(spark, "revenue_report", out_dir)
    catalog = read_table(spark, base_dir, "product_catalog").select("product", "brand", "list_price")
    bought = curated_events_job(spark, base_dir, out).where("event_type = 'purchase'")
    purchases = bought.join(catalog, "product", "left").select(utc_date("event_time").alias("day"), "category", "brand", "user_id", "list_price")
    write_parquet(revenue_by_level(purchases), f"{out}/revenue")
    return spark.read.parquet(f"{out}/revenue")


REVENUE_REPORT_JOB_SQL = f"""WITH {CURATED_CTE}, bought AS (
  SELECT CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS day, e.category, brand, user_id, list_price
  FROM curated e LEFT JOIN product_catalog c ON c.product = e.product WHERE event_type = 'purchase'
)
SELECT CAST(3 - grouping(day) - grouping(category) - grouping(brand) AS INT) AS level, day, category, brand, count(*) AS purchases,
       count(DISTINCT user_id) AS buyers, count(*) FILTER (WHERE list_price IS NULL) AS unpriced, coalesce(sum(list_price), 0) AS revenue
FROM bought GROUP BY ROLLUP (day, category, brand) HAVING count(*) > 0"""


def campaign_of(url: str) -> Column:
    """The first ``utm_campaign`` of an address that has a value, as written; an empty text if there is none."""
    query = F.regexp_extract(url, r"^[^?]*\?([^#]*)", 1)
    return F.regexp_extract(query, r"(?:^|&)utm_campaign=([^&]+)", 1)


def credited_purchases(events: DataFrame) -> DataFrame:
    """Every purchase with the campaign link that its visitor last followed, up to seven days before.

    Links and purchases are ordered by (event_time, event_id); a purchase's own
    address counts.  Visitors' timelines are worked off in slabs of hours, so
    an id that many visitors share is no single task.
    """
    campaign = F.coalesce(campaign_of("page_url"), F.lit(""))
    rows = (events.select("event_id", "user_id", "event_time", "event_type", campaign.alias("campaign"))
            .where("campaign != '' or event_type = 'purchase'"))
    touch = F.when(F.col("campaign") != "", F.struct("event_time", "event_id", "campaign"))
    last = running(rows, ["user_id"], "event_time", ["event_time", "event_id"], {"touch": ("max", touch)}, SLAB_S)
    recent = F.unix_micros("event_time") - F.unix_micros("touch.event_time") <= CREDIT_US
    return (last.where("event_type = 'purchase'").withColumn("touch", F.when(recent, F.col("touch")))
            .select("event_id", "user_id", F.col("event_time").alias("purchased_at"), "touch.campaign",
                    F.col("touch.event_id").alias("touch_event_id"), F.col("touch.event_time").alias("touched_at")))


def campaign_attribution_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Purchases with the campaign they are credited to; purchases per campaign are written beside them."""
    out = run_folder(spark, "campaign_attribution", out_dir)
    write_parquet(credited_purchases(curated_events_job(spark, base_dir, out)), f"{out}/purchases")
    credited = spark.read.parquet(f"{out}/purchases")
    write_parquet(credited.groupBy("campaign").agg(F.count(F.lit(1)).alias("purchases")), f"{out}/campaigns")
    return credited


CAMPAIGN_ATTRIBUTION_JOB_SQL = f"""WITH {CURATED_CTE}, addressed AS (
  SELECT *, regexp_extract(regexp_extract(page_url, '^[^?]*\\?([^#]*)', 1), '(?:^|&)utm_campaign=([^&]+)', 1) AS campaign FROM curated
), touches AS (SELECT * FROM addressed WHERE campaign <> ''), matched AS (
  SELECT p.event_id, p.user_id, p.event_time, t.campaign, t.event_id AS touch_event_id, t.event_time AS touched_at,
         row_number() OVER (PARTITION BY p.event_id ORDER BY t.event_time DESC, t.event_id DESC) AS rn
  FROM addressed p LEFT JOIN touches t ON t.user_id = p.user_id AND (t.event_time, t.event_id) <= (p.event_time, p.event_id)
    AND epoch_us(p.event_time) - epoch_us(t.event_time) <= 604800000000
  WHERE p.event_type = 'purchase'
)
SELECT event_id, user_id, event_time AS purchased_at, campaign, touch_event_id, touched_at FROM matched WHERE rn = 1"""


def cart_lines(events: DataFrame) -> DataFrame:
    """What became of every product put into a cart, one row per time it was in the cart.

    An add opens a line, further adds join it, and the next removal or purchase
    of the product closes it.  A line is known by the number of removals and
    purchases before it, a running count over the visitor's time with the
    product.
    """
    rows = events.where(F.col("product").isNotNull() & F.col("event_type").isin(CART_EVENTS)).select(
        "event_id", "user_id", "category", "product", "event_type", "event_time")
    add = F.col("event_type") == "add_to_cart"
    closes = F.when(add, 0).otherwise(1)
    rows = running(rows, ["user_id", "product"], "event_time", ["event_time", "event_id"], {"line": ("sum", closes)}, SLAB_S, itself=False)
    lines = rows.groupBy("user_id", "product", "line").agg(
        F.min(F.when(add, F.struct("event_time", "event_id", "category"))).alias("first"), F.count_if(add).alias("adds"),
        F.min(F.when(~add, F.struct("event_time", "event_type"))).alias("last"))
    outcome = F.when(F.col("last.event_type") == "purchase", "purchased").when(F.col("last").isNotNull(), "removed").otherwise("abandoned")
    return lines.where("adds > 0").select(
        "first.event_id", "user_id", "first.category", "product", F.col("first.event_time").alias("added_at"), "adds",
        outcome.alias("outcome"), F.col("last.event_time").alias("closed_at"))


def cart_outcomes_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cart lines of all visitors: purchased, removed or abandoned."""
    out = run_folder(spark, "cart_outcomes", out_dir)
    write_parquet(cart_lines(curated_events_job(spark, base_dir, out)), f"{out}/cart_lines")
    return spark.read.parquet(f"{out}/cart_lines")


CART_OUTCOMES_JOB_SQL = f"""WITH {CURATED_CTE}, acts AS (
  SELECT *, event_type = 'add_to_cart' AS is_add FROM curated
  WHERE product IS NOT NULL AND event_type IN ('add_to_cart', 'remove_from_cart', 'purchase')
), numbered AS (
  SELECT *, coalesce(sum(CASE WHEN is_add THEN 0 ELSE 1 END) OVER (PARTITION BY user_id, product ORDER BY event_time, event_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS line FROM acts
)
SELECT arg_min(event_id, (event_time, event_id)) FILTER (WHERE is_add) AS event_id, user_id,
       nullif(arg_min(coalesce(category, ''), (event_time, event_id)) FILTER (WHERE is_add), '') AS category, product,
       min(event_time) FILTER (WHERE is_add) AS added_at, count(*) FILTER (WHERE is_add) AS adds,
       coalesce(max(CASE event_type WHEN 'purchase' THEN 'purchased' WHEN 'remove_from_cart' THEN 'removed' END), 'abandoned') AS outcome,
       max(event_time) FILTER (WHERE NOT is_add) AS closed_at
FROM numbered GROUP BY user_id, product, line HAVING count(*) FILTER (WHERE is_add) > 0"""
