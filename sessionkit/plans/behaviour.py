"""Behaviour of sessions and visitors: funnels, co-views, product graph, bots, segments."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionkit.config import checkpoint_dir
from sessionkit.operators.sessions import KEYS, session_groups, slab_session_map
from sessionkit.plans.common import run_folder, session_events, shop_events
from sessionkit.plans.products import transitions_of
from sessionkit.plans.sql import sessions_cte
from sessionkit.sources.tables import read_table

FUNNEL = ("page_view", "add_to_cart", "checkout", "purchase")


def _chain(pos: Column, step: Column, steps: list[int], part: Window) -> Column:
    """Number of ``steps`` matched greedily in order within a window partition."""
    prev, found = None, F.lit(0)
    for k in steps:
        cond = step == k if prev is None else (step == k) & (pos > prev)
        hit = F.min(F.when(cond, pos)).over(part)
        found = found + F.when(hit.isNotNull(), 1).otherwise(0)
        prev = hit
    return found


def funnel_reach(events: DataFrame, steps=FUNNEL, gap: int = 300) -> DataFrame:
    """Per gap session, how many funnel steps it reaches in order.

    A session reaches step k when it holds rows of steps 1..k at strictly
    increasing (time, id) positions.  Matching greedily is optimal, and the
    greedy match is a small automaton (state = steps matched so far).  For
    each (key, slab) the automaton's transition from every start state is
    found with window minima over the slab's rows; a session then composes
    its slabs' transitions in time order, folding one small array per slab.
    No task sorts all events of a session.
    """
    keys = list(KEYS)
    slabbed, groups = session_groups(events, keys, "event_time", gap)
    mapping = slab_session_map(groups, keys, "_sid")
    step = F.coalesce(*[F.when(F.col("event_type") == s, i + 1) for i, s in enumerate(steps)])
    pos = F.struct("event_time", "event_id")
    part = Window.partitionBy(*keys, "_slab")
    n = len(steps)
    per_row = slabbed.withColumn("_step", step).withColumn("_pos", pos)
    trans = [_chain(F.col("_pos"), F.col("_step"), list(range(s + 1, n + 1)), part) + s for s in range(n)]
    per_row = per_row.select(*keys, "_slab", *[t.alias(f"_f{s}") for s, t in enumerate(trans)])
    per_slab = per_row.groupBy(*keys, "_slab").agg(*[F.first(f"_f{s}").alias(f"_f{s}") for s in range(n)])
    with_sid = per_slab.join(mapping, [*keys, "_slab"])
    table = F.struct(F.col("_slab").alias("slab"),
                     F.array(*[F.col(f"_f{s}") for s in range(n)], F.lit(n)).alias("f"))
    sessions = with_sid.groupBy(*keys, "_sid").agg(F.array_sort(F.collect_list(table)).alias("_t"))
    reach = F.aggregate("_t", F.lit(0), lambda state, x: F.element_at(x["f"], state + 1))
    return sessions.select(*keys, "_sid", reach.alias("reached"))


def session_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per category reaching view, add-to-cart, checkout and purchase in that order."""
    reach = funnel_reach(session_events(spark, base_dir))
    counts = reach.groupBy("category").agg(
        *[F.count_if(F.col("reached") >= k).alias(f"s{k}") for k in range(1, len(FUNNEL) + 1)])
    steps = F.array(*[F.struct(F.lit(k).alias("step"), F.lit(s).alias("event_type"),
                               F.col(f"s{k}").cast("long").alias("sessions"))
                      for k, s in enumerate(FUNNEL, start=1)])
    return counts.select("category", F.inline(steps))


SESSION_FUNNEL_SQL = "WITH " + sessions_cte(300) + """, e AS (
  SELECT user_id, category, seq, event_type,
         CAST(epoch_us(event_time) AS HUGEINT) * 100000000000000 + event_id AS pos
  FROM numbered
), a AS (
  SELECT s.user_id, s.category, s.seq,
         (SELECT min(pos) FROM e WHERE e.user_id = s.user_id AND e.category = s.category
            AND e.seq = s.seq AND e.event_type = 'page_view') AS t1
  FROM sessions s
), b AS (
  SELECT a.*, (SELECT min(pos) FROM e WHERE e.user_id = a.user_id AND e.category = a.category
            AND e.seq = a.seq AND e.event_type = 'add_to_cart' AND e.pos > a.t1) AS t2 FROM a
), c AS (
  SELECT b.*, (SELECT min(pos) FROM e WHERE e.user_id = b.user_id AND e.category = b.category
            AND e.seq = b.seq AND e.event_type = 'checkout' AND e.pos > b.t2) AS t3 FROM b
), d AS (
  SELECT c.*, (SELECT min(pos) FROM e WHERE e.user_id = c.user_id AND e.category = c.category
            AND e.seq = c.seq AND e.event_type = 'purchase' AND e.pos > c.t3) AS t4 FROM c
)
SELECT category, step, event_type, sessions FROM (
  SELECT category, 1 AS step, 'page_view' AS event_type, count(t1) AS sessions FROM d GROUP BY category
  UNION ALL SELECT category, 2, 'add_to_cart', count(t2) FROM d GROUP BY category
  UNION ALL SELECT category, 3, 'checkout', count(t3) FROM d GROUP BY category
  UNION ALL SELECT category, 4, 'purchase', count(t4) FROM d GROUP BY category)"""


def co_view_pairs(events: DataFrame, min_sessions: int = 5, gap: int = 300,
                  wide_session: int = 64, buckets: int = 8) -> DataFrame:
    """Unordered pairs of products viewed in the same gap session, by session count.

    A pair can reach ``min_sessions`` only if both products do, so products
    viewed in fewer sessions are dropped before pairing; the count stays exact.
    Sessions viewing at least ``wide_session`` products (a guest account's
    session can view a whole category) are salted: each product falls in one
    of ``buckets`` buckets and its row is repeated once per bucket on the
    other side, so the pairs of one session meet under buckets**2 different
    join keys instead of one, each pair exactly once.
    """
    keys = list(KEYS)
    slabbed, groups = session_groups(events, keys, "event_time", gap)
    mapping = slab_session_map(groups, keys, "_sid")
    views = (slabbed.where((F.col("event_type") == "page_view") & F.col("product").isNotNull())
             .select(*keys, "_slab", "product").distinct()
             .join(mapping, [*keys, "_slab"]).select("_sid", "product").distinct())
    support = views.groupBy("product").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_sessions)
    frequent = views.join(support.select("product"), "product", "left_semi")
    width = frequent.groupBy("_sid").agg(F.count(F.lit(1)).alias("_w"))
    frequent = frequent.join(width, "_sid")
    wide = F.col("_w") >= wide_session
    bucket = F.pmod(F.xxhash64("product"), F.lit(buckets)).cast("int")
    every = F.sequence(F.lit(0), F.lit(buckets - 1))
    a = frequent.select("_sid", F.col("product").alias("product_a"),
                        F.when(wide, bucket).otherwise(0).alias("_k1"),
                        F.explode(F.when(wide, every).otherwise(F.array(F.lit(0)))).alias("_k2"))
    b = frequent.select("_sid", F.col("product").alias("product_b"),
                        F.explode(F.when(wide, every).otherwise(F.array(F.lit(0)))).alias("_k1"),
                        F.when(wide, bucket).otherwise(0).alias("_k2"))
    pairs = a.join(b, ["_sid", "_k1", "_k2"]).where(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sessions"))
            .where(F.col("sessions") >= min_sessions))


def product_co_view_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product pairs viewed together in at least five gap sessions."""
    return co_view_pairs(session_events(spark, base_dir))


PRODUCT_CO_VIEW_PAIRS_SQL = "WITH " + sessions_cte(300) + """, v AS (
  SELECT DISTINCT user_id, category, seq, product FROM numbered
  WHERE event_type = 'page_view' AND product IS NOT NULL
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS sessions
FROM v a JOIN v b ON a.user_id = b.user_id AND a.category = b.category AND a.seq = b.seq
 AND a.product < b.product
GROUP BY 1, 2 HAVING count(*) >= 5"""


def transition_rank(transitions: DataFrame, damping: float = 0.85, tol: float = 1e-8,
                    max_iter: int = 200, check_every: int = 5) -> DataFrame:
    """Stationary rank of products in the weighted graph of run-to-run moves.

    Power iteration with DataFrames: each step joins the ranks to the edges
    (weights normalised by the source's out-weight), sums per target, and
    spreads the rank of nodes without out-edges evenly.  Only scalars (the
    node count, the mass on edges, the change between steps) reach the
    driver.  Ranks are checkpointed every step to keep the plan short.
    """
    spark = transitions.sparkSession
    checkpoint_dir(spark)
    edges = transitions.select(F.col("from_product").alias("src"), F.col("to_product").alias("dst"),
                               F.col("transitions").cast("double").alias("w"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_wout"))
    norm = (edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_wout")).alias("p"))
            .checkpoint(eager=True))
    nodes = (edges.select(F.col("src").alias("product")).union(edges.select(F.col("dst").alias("product")))
             .distinct().checkpoint(eager=True))
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint(eager=True)
    for i in range(max_iter):
        contrib = (norm.join(ranks.withColumnRenamed("product", "src"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("_c")))
        # rank that followed edges; the rest (teleport and dangling mass) is spread evenly
        followed = (nodes.join(contrib.withColumnRenamed("dst", "product"), "product", "left")
                    .select("product", (F.lit(damping) * F.coalesce("_c", F.lit(0.0))).alias("_y"))
                    .checkpoint(eager=True))
        spread = (1.0 - (followed.agg(F.sum("_y")).first()[0] or 0.0)) / n
        new = followed.select("product", (F.col("_y") + F.lit(spread)).alias("rank"))
        if (i + 1) % check_every == 0:
            change = (new.join(ranks.withColumnRenamed("rank", "_old"), "product")
                      .agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("_old"))).first()[0])
            ranks = new
            if change is not None and change < tol:
                break
        else:
            ranks = new
    return ranks


def product_transition_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products ranked by stationary importance among product-to-product moves."""
    return transition_rank(transitions_of(shop_events(spark, base_dir)))


#: Distinct values of visitors with more rows than this are counted exactly.
BUSY_ROWS = 2000


def _few_distinct(value: Column) -> Column:
    """Estimated distinct values among at most ``BUSY_ROWS`` rows, by linear counting over 4,096 hash buckets.

    ``approx_count_distinct(value, 0.02)`` gives the same figure for so few
    values, but its sketch takes 3 KB even for a single row.
    """
    used = F.size(F.collect_set(F.when(value.isNotNull(), F.shiftrightunsigned(F.xxhash64(value), 52).cast("int"))))
    return F.round(4096 * F.log(4096 / (4096 - used))).cast("long")


def user_features(events: DataFrame, gap: int = 300) -> DataFrame:
    """Per-visitor behaviour features from event rows (all computed by grouped aggregates).

    Most visitors have few rows, spread over many tasks.  Their distinct counts
    come from small sets of hash buckets that grow with those rows, and only
    the rows of busy visitors are expanded to count their values exactly.

    Volume and variety (rows, distinct events, products, categories, types),
    event-type shares, timing (active span, rows per active second and minute,
    share of whole-second and same-second rows, night share) and session
    shape (sessions, rows and seconds per session).
    """
    from sessionkit.operators.sessions import gap_session_table

    ev = events.where(F.col("user_id").isNotNull())
    t = F.col("event_time")

    def measured(rows: DataFrame, distinct: Callable[[Column], Column]) -> DataFrame:
        return rows.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("rows"),
            distinct(F.col("event_id")).alias("ids"),
            distinct(F.col("product")).alias("products"),
            distinct(F.col("category")).alias("categories"),
            *[F.avg(F.when(F.col("event_type") == s, 1.0).otherwise(0.0)).alias(f"share_{s}")
              for s in ("page_view", "search", "add_to_cart", "remove_from_cart", "wishlist", "review",
                        "checkout", "purchase")],
            F.avg(F.when(F.unix_micros(t) % 1_000_000 == 0, 1.0).otherwise(0.0)).alias("whole_second"),
            F.avg(F.when(F.pmod(F.unix_seconds(t), F.lit(86400)) < 6 * 3600, 1.0).otherwise(0.0)).alias("night"),
            distinct(F.unix_seconds(t)).alias("seconds"),
            distinct(F.floor(F.unix_seconds(t) / 60)).alias("minutes"),
            distinct(F.floor(F.unix_seconds(t) / 3600)).alias("hours"),
            ((F.max(F.unix_seconds(t)) - F.min(F.unix_seconds(t))) / 3600.0).alias("span_h"),
            F.avg(F.length("page_url")).alias("url_len"),
            F.avg(F.when(F.col("product").isNull(), 1.0).otherwise(0.0)).alias("null_product"),
            F.avg(F.unix_micros("received_time") - F.unix_micros(t)).alias("delay_us"))

    busy = F.broadcast(ev.groupBy("user_id").count().where(F.col("count") > BUSY_ROWS).select("user_id"))
    per_user = (measured(ev.join(busy, "user_id", "left_anti"), _few_distinct)
                .unionByName(measured(ev.join(busy, "user_id", "left_semi"), F.count_distinct)))
    sessions = gap_session_table(ev.where(F.col("category").isNotNull() & t.isNotNull()), gap=gap)
    per_session = sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("n_events").alias("rows_per_session"),
        F.avg("duration_s").alias("session_s"), F.max("n_events").alias("max_session_rows"))
    f = per_user.join(per_session, "user_id", "left").fillna(0)
    return (f.withColumn("rows_per_minute", F.col("rows") / F.greatest(F.col("minutes"), F.lit(1)))
            .withColumn("rows_per_second", F.col("rows") / F.greatest(F.col("seconds"), F.lit(1)))
            .withColumn("rows_per_hour_span", F.col("rows") / F.greatest(F.col("span_h"), F.lit(1.0)))
            .withColumn("log_rows", F.log1p("rows"))
            .withColumn("log_sessions", F.log1p("sessions"))
            .withColumn("log_delay", F.log1p(F.greatest(F.col("delay_us"), F.lit(0.0)) / 1e6)))


FEATURES = ["log_rows", "ids", "products", "categories", "share_page_view", "share_search",
            "share_add_to_cart", "share_remove_from_cart", "share_wishlist", "share_review",
            "share_checkout", "share_purchase", "whole_second", "night", "span_h", "url_len",
            "null_product", "log_delay", "log_sessions", "rows_per_session", "session_s",
            "max_session_rows", "rows_per_minute", "rows_per_second", "rows_per_hour_span", "hours"]


def _pipeline(label: str = "label", weight: str = "weight"):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol=label, weightCol=weight, regParam=0.01,
                           elasticNetParam=0.0, maxIter=200, probabilityCol="_prob")])


def _balanced(labelled: DataFrame) -> DataFrame:
    """Weight classes so both count equally (the labelled set over-samples bots).

    Called on each training set separately, so no held-out label shapes the
    weights of the model that scores it.
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    total = sum(counts.values())
    w = {k: total / (2.0 * v) for k, v in counts.items()}
    return labelled.withColumn("weight", F.when(F.col("label") == 1, w.get(1, 1.0)).otherwise(w.get(0, 1.0)))


def score_bots(features: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Bot scores for every user, labelled users scored only by models that never saw their label.

    Labelled users are split into ``folds`` by a hash of their id; each fold
    is scored by a model fitted on the other folds, and unlabelled users by a
    model fitted on all labels.  If the other folds hold one class only, the
    fold's users are held out in smaller groups; where that still leaves one
    class, the score is the share of bots among the labels left.  Returns user_id, bot_score, is_bot_pred and,
    for labelled users, is_bot.
    """
    from pyspark.ml.functions import vector_to_array

    checkpoint_dir(features.sparkSession)
    features = features.checkpoint(eager=True)
    lab = (features.join(labels.select("user_id", F.col("is_bot").cast("double").alias("label")), "user_id")
           .withColumn("_fold", F.pmod(F.xxhash64("user_id"), F.lit(folds))))
    lab = lab.checkpoint(eager=True)
    unlabelled = features.join(labels.select("user_id"), "user_id", "left_anti")
    prob = vector_to_array("_prob")[1]
    parts = []

    def has_both(train: DataFrame) -> bool:
        return train.select("label").distinct().count() == 2

    def score(train: DataFrame, users: DataFrame, label: Column) -> None:
        if has_both(train):
            scored, value = _pipeline().fit(_balanced(train)).transform(users), prob
        else:
            scored, value = users, F.lit(float(train.agg(F.avg("label")).first()[0] or 0.0))
        parts.append(scored.select("user_id", value.alias("bot_score"), label.cast("int").alias("is_bot")))

    group = F.pmod(F.xxhash64("user_id", F.lit(1)), F.lit(folds))
    for k in range(folds):
        held = F.col("_fold") == k
        whole = has_both(lab.where(~held))
        for part in [held] if whole else [held & (group == j) for j in range(folds)]:
            score(lab.where(~part), lab.where(part), F.col("label"))
    score(lab, unlabelled, F.lit(None))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("is_bot_pred", (F.col("bot_score") >= 0.5).cast("int"))


def bot_quality(scored: DataFrame) -> dict:
    """Area under the ROC curve and balanced accuracy over labelled users."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    lab = scored.where(F.col("is_bot").isNotNull()).withColumn("label", F.col("is_bot").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="bot_score", labelCol="label",
                                        metricName="areaUnderROC").evaluate(lab)
    r = lab.agg(F.avg(F.when(F.col("is_bot") == 1, (F.col("is_bot_pred") == 1).cast("double"))).alias("tpr"),
                F.avg(F.when(F.col("is_bot") == 0, (F.col("is_bot_pred") == 0).cast("double"))).alias("tnr"),
                F.count_if(F.col("is_bot") == 1).alias("bots"), F.count(F.lit(1)).alias("labelled")).first()
    bal = ((r["tpr"] or 0.0) + (r["tnr"] or 0.0)) / 2.0
    return {"auc": auc, "balanced_accuracy": bal, "labelled_bots": r["bots"], "labelled": r["labelled"]}


def bot_classifier(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every visitor for being a scripted client, learned from analyst labels.

    The quality figures over held-out labelled users are written beside the
    scores (``quality`` folder) and the scores are returned.
    """
    out = run_folder(spark, "bot_classifier", out_dir)
    scored = score_bots(user_features(shop_events(spark, base_dir)), read_table(spark, base_dir, "bot_reviews"))
    scored.write.mode("overwrite").parquet(f"{out}/scores")
    scored = spark.read.parquet(f"{out}/scores")
    q = bot_quality(scored)
    spark.createDataFrame([tuple(q.values())], "auc double, balanced_accuracy double, labelled_bots long, "
                                               "labelled long").write.mode("overwrite").parquet(f"{out}/quality")
    return scored.select("user_id", "bot_score", "is_bot_pred")


SEGMENT_FEATURES = ["log_sessions", "log_events", "log_total_s", "log_session_s", "categories", "purchase_share"]


def segment_users(events: DataFrame, k: int = 4, seed: int = 7, gap: int = 300) -> DataFrame:
    """Cluster visitors into ``k`` behaviour segments with k-means on session statistics.

    Features per user: sessions, rows and seconds spent (log scale), mean
    session length, number of categories and share of purchase rows; they are
    standardized so no single scale dominates.  Returns one row per user with
    the segment index (0..k-1) and the raw statistics.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    from sessionkit.operators.sessions import gap_session_table

    sessions = gap_session_table(events, gap=gap, aggs=[F.count_if(F.col("event_type") == "purchase").alias("_p")],
                                 merge_aggs=[F.sum("_p").alias("purchases")])
    stats = sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("n_events").alias("events"),
        F.sum("duration_s").alias("total_s"), F.count_distinct("category").alias("categories"),
        F.sum("purchases").alias("purchases"))
    feats = (stats.withColumn("log_sessions", F.log1p("sessions")).withColumn("log_events", F.log1p("events"))
             .withColumn("log_total_s", F.log1p("total_s"))
             .withColumn("log_session_s", F.log1p(F.col("total_s") / F.col("sessions")))
             .withColumn("purchase_share", F.col("purchases") / F.col("events")))
    checkpoint_dir(events.sparkSession)
    feats = feats.checkpoint(eager=True)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed, maxIter=50)]).fit(feats)
    return model.transform(feats).select(
        "user_id", F.col("segment").cast("int"), "sessions", "events", "total_s", "categories",
        (F.col("total_s") / F.col("sessions")).alias("mean_session_s"), "purchase_share")


def user_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour segments of visitors from their gap-session statistics."""
    return segment_users(session_events(spark, base_dir))


def bot_filtered_session_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The session report (median, time bands, top products) without visitors scored as bots.

    Scores come from :func:`score_bots` and are written under ``out_dir``
    with the report; the events of users predicted to be scripted clients
    are removed by an anti join before sessionizing, since their traffic
    skews medians and product totals.
    """
    from sessionkit.plans.jobs import report_from_events
    from sessionkit.sources.events import bind_events

    out = run_folder(spark, "bot_filtered_report", out_dir)
    raw = shop_events(spark, base_dir)
    scored = score_bots(user_features(raw), read_table(spark, base_dir, "bot_reviews"))
    scored.write.mode("overwrite").parquet(f"{out}/scores")
    bots = spark.read.parquet(f"{out}/scores").where(F.col("is_bot_pred") == 1).select("user_id")
    humans = raw.join(bots, "user_id", "left_anti")
    return report_from_events(spark, bind_events(humans), humans, f"{out}/report")
