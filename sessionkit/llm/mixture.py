"""Sampling of sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionkit.llm.common import BLANKS, documents, materialized
from sessionkit.llm.quality import BLANK_RUN

#: Ranks are first cut at one of this many steps, then exactly inside that step.
STEPS = 4096
FILLERS = 3


def word_count(text: str) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    bare = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(BLANKS))
    return F.when(bare == "", 0).otherwise(F.size(F.split(bare, BLANK_RUN))).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """``sources`` (source, source_size) with column target.

    Sources take the weights in turn by code point order, null last, and share
    the sum of all sizes.  A target stops at ``most`` times its source's size
    and the excess goes to the others by weight until none is above: sources
    are filled in the order in which they reach their limit, so one pass over
    this table (a row per source) settles it.
    """
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    limit, everything = most * F.col("source_size"), Window.partitionBy()
    full = Window.orderBy(limit / F.col("_weight"), F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(full), F.lit(0.0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(full), F.lit(0.0)))
    # the level at the first source that stays below its limit; treating later ones as full only lowers it
    return (sources.withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
            .withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") * F.col("_weight") < limit, F.col("_level")))
                        .over(everything))
            .withColumn("target", F.coalesce(F.least(F.col("_level") * F.col("_weight"), limit), limit))
            .drop("_weight", "_level"))


def _uniform(seed: int) -> Column:
    """A number strictly between 0 and 1 fixed by doc_id and text, so reruns agree."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))), 11)
    return (draw + 0.5) / F.lit(float(1 << 53))


def _rank(scale: Column, preference: Column, uniform: Column) -> Column:
    """Random odds over inclusion odds, scaled into (0, 1); smaller ranks are taken first."""
    chance = F.least(scale * preference, F.lit(1.0))
    odds = uniform / (1 - uniform) * (1 - chance) / chance
    return F.when(chance > 0, odds / (1 + odds)).otherwise(1.0)


def preference() -> Column:
    """Relative chance of a text's extra copy: grows with its length in bytes, from 0.5 to 1.5, in steps of 1/1024."""
    size = F.octet_length(F.coalesce(F.col("text"), F.lit(""))).cast("double")
    return F.round((0.5 + size / (size + 2000)) * 1024) / 1024


def _scales(sized: DataFrame, part: DataFrame) -> DataFrame:
    """Per source the factor that turns preferences into chances whose expected words are the wanted ones.

    Texts whose chance would pass 1 are certain; the others share what is left.
    Preferences have few levels, so a source has few rows here.
    """
    higher = Window.partitionBy("_s").orderBy(F.desc("_p")).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.partitionBy("_s").orderBy(F.desc("_p")).rowsBetween(0, Window.unboundedFollowing)
    return (sized.where("size > 0").groupBy("source", "_p").agg(F.sum("size").alias("words"))
            .join(part.where("share > 0"), F.col("source").eqNullSafe(F.col("_s")))
            .withColumn("scale", (F.col("_want") - F.coalesce(F.sum("words").over(higher), F.lit(0)))
                        / F.sum(F.col("words") * F.col("_p")).over(rest))
            .where("scale * _p < 1").groupBy(F.col("_s").alias("_k")).agg(F.max_by("scale", "_p").alias("scale")))


def mixture_plan(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Word counts per document, and per source what to take.

    The second frame has source, source_size, target, copies (whole copies that
    every document gives) and what gives one copy more: ranks before
    the cut, and up to ``FILLERS`` documents whose sizes best fill what is then
    missing (long documents would otherwise leave small sources off target).
    The cut is found from word sums per rank step, then among the documents of
    one step, so no task orders a whole source.
    """
    sized = materialized(docs.select(
        "doc_id", "source", word_count("text").alias("size"), _uniform(seed).alias("_u"), preference().alias("_p")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = materialized(source_targets(sources, weights, most).withColumn("copies", F.floor(ratio + 1e-9)).withColumn(
        "share", F.greatest(ratio - F.col("copies"), F.lit(0.0))))
    part = targets.select(F.col("source").alias("_s"), "share", (F.col("share") * F.col("source_size")).alias("_want"))
    scales = materialized(_scales(sized, part))
    targets = targets.join(scales, F.col("source").eqNullSafe(F.col("_k")), "left").drop("_k")
    part = part.join(scales, F.col("_s").eqNullSafe(F.col("_k"))).drop("_k")
    ranked = (sized.join(part, F.col("source").eqNullSafe(F.col("_s"))).where("share > 0")
              .select("source", "size", "_want", "_u", _rank(F.col("scale"), F.col("_p"), F.col("_u")).alias("rank"))
              .withColumn("step", F.floor(F.col("rank") * STEPS)))
    before = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = (ranked.groupBy("source", "step", "_want").agg(F.sum("size").alias("words"))
             .withColumn("_before", F.coalesce(F.sum("words").over(before), F.lit(0)))
             .where("_before <= _want and _before + words > _want")
             .select(F.col("source").alias("_s"), F.col("step").alias("_step"), "_before"))
    running = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    inside = (ranked.join(steps, F.col("source").eqNullSafe(F.col("_s")) & (F.col("step") == F.col("_step")))
              .withColumn("_sum", F.col("_before") + F.sum("size").over(running)).where("_sum <= _want")
              .groupBy(F.col("source").alias("_i")).agg(F.max("rank").alias("_last"), F.max("_sum").alias("_got")))
    cuts = (steps.join(inside, F.col("_s").eqNullSafe(F.col("_i")), "left")
            .select("_s", (F.col("_step") / STEPS).alias("below"), F.coalesce("_last", F.lit(-1.0)).alias("upto"),
                    F.coalesce("_got", "_before").alias("_got"), F.array().cast("array<double>").alias("fillers")))
    gap = F.col("_want") - F.col("_got")
    for most_words in [gap] * (FILLERS - 1) + [2 * gap - 1]:  # only the last may pass the target, if that ends nearer
        cuts = materialized(cuts)
        best = (ranked.join(cuts, F.col("source").eqNullSafe(F.col("_s")))
                .where(~_picked() & F.col("size").between(1, most_words)).groupBy(F.col("source").alias("_c"))
                .agg(F.min_by(F.struct("_u", "size"), F.struct(F.abs(F.col("size") - gap), "_u")).alias("_best")))
        cuts = (cuts.join(best, F.col("_s").eqNullSafe(F.col("_c")), "left")
                .select("_s", "below", "upto", (F.col("_got") + F.coalesce("_best.size", F.lit(0))).alias("_got"),
                        F.array_compact(F.array_append("fillers", F.col("_best._u"))).alias("fillers")))
    plan = (targets.join(cuts, F.col("source").eqNullSafe(F.col("_s")), "left")
            .select("source", "source_size", "target", "copies", "share", "scale", F.coalesce("below", F.lit(2.0)).alias("below"),
                    F.coalesce("upto", F.lit(-1.0)).alias("upto"),
                    F.coalesce("fillers", F.array().cast("array<double>")).alias("fillers")))
    return sized, materialized(plan)


def _picked() -> Column:
    return ((F.col("rank") < F.col("below")) | (F.col("rank") <= F.col("upto"))
            | F.array_contains("fillers", F.col("_u")))


def _with_copies(rows: DataFrame) -> DataFrame:
    """Adds how often the mix takes each document."""
    extra = (F.col("share") > 0) & _picked()
    return (rows.withColumn("rank", _rank(F.col("scale"), F.col("_p"), F.col("_u")))
            .withColumn("times", F.col("copies") + extra.cast("long")))


def mixture(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0, seed: int = 42) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target, taken.

    ``taken`` counts words, repeats included: the whole copies that every
    document of the source gives, and one more for those that Pareto order
    sampling picks.  Null texts have size 0; rows without source form a source
    of their own; equal rows share their fate.
    """
    sized, plan = mixture_plan(docs, weights, most, seed)
    return _with_copies(sized.join(plan.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0, seed: int = 42) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it; columns unchanged."""
    _, plan = mixture_plan(docs, weights, most, seed)
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col("source").alias("_source"),
                      _uniform(seed).alias("_u"), preference().alias("_p"))
    return (_with_copies(row.join(plan, F.col("_source").eqNullSafe(F.col("source"))))
            .select("_row", F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int"))))
            .select("_row.*"))


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all documents with source weights 1, 2, 3 in turn and at most three copies."""
    return mixture(documents(spark, base_dir))
