"""Which visitors will come back within a week, learned from the weeks before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.config import checkpoint_dir
from sessionkit.functions.time import utc_date
from sessionkit.plans.common import run_folder
from sessionkit.plans.curation import curated_events_job
from sessionkit.sources.sinks import write_parquet

FORECAST_FROM = dt.date(2026, 3, 23)
WEEK = dt.timedelta(days=7)
#: Days before a forecast that its features look back, in windows of growing length.
WINDOWS = [2, 7, 14]
FEATURES = ["log_away", "log_known", "visit_rate", *(f"{name}_{n}" for n in WINDOWS for name in ("days", "log_events", "log_carts"))]


def visitor_days(events: DataFrame) -> DataFrame:
    """One row per visitor and UTC day with events: how many, and how many were carts or purchases."""
    return events.groupBy("user_id", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type").isin("add_to_cart", "checkout", "purchase")).alias("carts"))


def habits(days: DataFrame, until: dt.date) -> DataFrame:
    """Features of every visitor seen before ``until``, from the days before it alone."""
    age = F.date_diff(F.lit(until), "day")
    recent = lambda n, value: F.sum(F.when(age <= n, value).otherwise(0))
    return days.where(F.col("day") < F.lit(until)).groupBy("user_id").agg(
        F.log(F.min(age)).alias("log_away"), F.log(F.max(age)).alias("log_known"),
        ((F.count(F.lit(1)) + 1) / (F.max(age) + 7)).alias("visit_rate"), *(
        f for n in WINDOWS for f in (recent(n, F.lit(1)).cast("double").alias(f"days_{n}"), F.log1p(recent(n, F.col("events"))).alias(f"log_events_{n}"),
                                     F.log1p(recent(n, F.col("carts"))).alias(f"log_carts_{n}"))))


def with_outcome(visitors: DataFrame, days: DataFrame, since: dt.date) -> DataFrame:
    """``visitors`` with column returned: 1.0 if seen in the week from ``since`` on, else 0.0."""
    back = days.where((F.col("day") >= F.lit(since)) & (F.col("day") < F.lit(since + WEEK))).select("user_id").distinct()
    return visitors.join(back.withColumn("_back", F.lit(1.0)), "user_id", "left").withColumn(
        "returned", F.coalesce("_back", F.lit(0.0))).drop("_back")


def return_forecast(days: DataFrame, since: dt.date) -> DataFrame:
    """user_id and return_probability of every visitor seen before ``since``.

    Each earlier week that has a week of history before it serves as examples:
    the visitors known by then, and whether they came in that week.  Nothing
    from ``since`` on is read.  Without two kinds of examples, everybody gets
    the share that returned (0.5 if there are no examples).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    known = days.where(F.col("day") < F.lit(since))
    first = known.agg(F.min("day")).first()[0]
    visitors, week, examples = habits(known, since), since - WEEK, None
    while first is not None and week - WEEK >= first:
        part = with_outcome(habits(known, week), known, week)
        examples, week = part if examples is None else examples.unionByName(part), week - WEEK
    if examples is None:
        return visitors.select("user_id", F.lit(0.5).alias("return_probability"))
    examples = examples.checkpoint()
    share = examples.agg(F.avg("returned")).first()[0]
    if share in (0.0, 1.0):
        return visitors.select("user_id", F.lit(share).alias("return_probability"))
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             LogisticRegression(labelCol="returned", regParam=1e-3, probabilityCol="chance")]).fit(examples)
    return model.transform(visitors).select("user_id", vector_to_array("chance")[1].alias("return_probability"))


def forecast_quality(forecast: DataFrame, days: DataFrame, since: dt.date) -> DataFrame:
    """One row: visitors, area under the ROC curve, squared error, and the error of one share for everybody."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    judged = with_outcome(forecast, days, since)
    area = BinaryClassificationEvaluator(rawPredictionCol="return_probability", labelCol="returned").evaluate(judged) if not judged.isEmpty() else None
    return judged.agg(F.count(F.lit(1)).alias("visitors"), F.lit(area).cast("double").alias("area_under_curve"),
                      F.avg((F.col("return_probability") - F.col("returned")) ** 2).alias("squared_error"),
                      F.var_pop("returned").alias("squared_error_of_share"))


def returning_visitor_forecast_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chance of every visitor to return in the week from 2026-03-23 on; ``quality`` beside it says how good it was."""
    out = run_folder(spark, "returning_visitor_forecast", out_dir)
    checkpoint_dir(spark)
    write_parquet(visitor_days(curated_events_job(spark, base_dir, out)), f"{out}/visitor_days")
    days = spark.read.parquet(f"{out}/visitor_days")
    write_parquet(return_forecast(days, FORECAST_FROM), f"{out}/forecast")
    forecast = spark.read.parquet(f"{out}/forecast")
    write_parquet(forecast_quality(forecast, days, FORECAST_FROM), f"{out}/quality")
    return forecast
