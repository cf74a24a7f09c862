"""Document quality from rules that vote or abstain, weighed by weak supervision."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.llm.common import BLANKS, documents, materialized, with_own_names
from sessionkit.llm.files import fresh_folder

BLANK_RUN = "[\\x20\\x09-\\x0D]+"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row."""
    return F.transform(F.array(value), use)[0]


def with_text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_lines and n_repeat_words of each text.

    Words are separated by ASCII white space.  n_repeat_words counts the words
    inside 3-word windows that occur at least twice in the text: windows are
    hashed, position and hash share one 64-bit number, and sorting those
    brings equal windows together without leaving the row.  Null texts count
    as empty.  Input columns with these names are replaced.
    """
    return with_own_names(docs, ["text"], COUNTS, _with_text_counts)


def _with_text_counts(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.btrim(text, F.lit(BLANKS))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    first = docs.withColumns({
        "_words": F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, BLANK_RUN)),
        "_lines": lines,
        "_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long")})
    n = F.size("_words")
    low = F.pow(F.lit(2), F.ceil(F.log2(n + 1))).cast("long") - 1
    # the last two windows lack words and so equal no other
    window = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    marked = _let(low, lambda m: F.transform(window, lambda h, i: h.bitwiseAND(F.bitwise_not(m)).bitwiseOR(i.cast("long"))))
    second = first.withColumns({
        "_low": low,
        "_marked": F.sort_array(marked)})

    def repeated(x: Column, k: Column) -> Column:
        def same(y: Column) -> Column:
            return F.coalesce(x.bitwiseXOR(y) <= F.col("_low"), F.lit(False)) & (x.bitwiseXOR(y) >= 0)
        return same(F.get("_marked", k + 1)) | same(F.get("_marked", k - 1))

    places = F.transform(F.filter("_marked", repeated), lambda x: x.bitwiseAND(F.col("_low")))
    covered = F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(p, p + 1, p + 2))))
    counts = {"n_words": n, "word_chars": F.length(F.array_join("_words", "")), "n_symbols": F.col("_symbols"),
              "n_lines": F.size("_lines"), "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
              "n_repeat_words": F.size(covered)}
    # inline() makes one row of the counts; filters on them stay above it instead of repeating the expressions
    return second.select(*[F.col(f"`{c}`") for c in docs.columns],
                         F.inline(F.array(F.struct(*[c.cast("long").alias(name) for name, c in counts.items()]))))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote on a counted text: 1 good, -1 bad, 0 abstains."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    lines = F.greatest(F.col("n_lines"), F.lit(1))
    mean = F.col("word_chars") / n
    return {
        "length": _vote(n >= 100, n < 50),
        "word_length": _vote(mean.between(3, 6.5), ~mean.between(2.5, 7)),
        "symbols": _vote(100 * F.col("n_symbols") <= n, 10 * F.col("n_symbols") >= n),
        "repeated_lines": _vote((F.col("n_dup_lines") == 0) & (lines > 1), 10 * F.col("n_dup_lines") >= 3 * lines),
        "repeated_words": _vote(10 * F.col("n_repeat_words") <= n, 10 * F.col("n_repeat_words") >= 3 * n),
    }


@dataclass(frozen=True)
class VoteModel:
    """Share of good texts and, per rule, how often its vote is right on good and on bad texts."""

    good: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    def log_odds(self, votes: Sequence):
        """Log odds that a text with these votes is good; works on numbers only."""
        total = math.log(self.good / (1 - self.good))
        for vote, for_good, for_bad in zip(votes, self.weights(1), self.weights(-1)):
            total += for_good if vote > 0 else for_bad if vote < 0 else 0.0
        return total

    def weights(self, vote: int) -> list[float]:
        """What a vote adds to the log odds, per rule."""
        pairs = zip(self.right_on_good, self.right_on_bad)
        return [math.log(g / (1 - b)) if vote > 0 else math.log((1 - g) / b) for g, b in pairs]

    def probability(self, rules: dict[str, Column]) -> Column:
        """Posterior probability that a text is good."""
        total = F.lit(math.log(self.good / (1 - self.good)))
        for rule, for_good, for_bad in zip(rules.values(), self.weights(1), self.weights(-1)):
            total = total + F.when(rule > 0, for_good).when(rule < 0, for_bad).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_votes(patterns: dict[tuple[int, ...], int], steps: int = 100) -> VoteModel:
    """Estimate the model by expectation-maximisation from how often each combination of votes occurs.

    Starts from rules that rarely blame good texts and catch some bad ones.
    Pseudo-counts of a hundredth of the corpus at those values keep one rule's
    evidence from being explained away, and rates inside (0, 1), also for an
    empty corpus or a rule that always abstains.
    """
    rules = len(next(iter(patterns), ()))
    start_good, start_bad, pseudo = 0.998, 0.2, max(1.0, 0.01 * sum(patterns.values()))
    model = VoteModel(0.8, (start_good,) * rules, (start_bad,) * rules)
    for _ in range(steps):
        good_n, bad_n = pseudo * 0.8, pseudo * 0.2
        good, bad = [[pseudo * start_good, pseudo] for _ in range(rules)], [[pseudo * start_bad, pseudo] for _ in range(rules)]
        for votes, n in patterns.items():
            p = 1 / (1 + math.exp(-model.log_odds(votes)))
            good_n, bad_n = good_n + n * p, bad_n + n * (1 - p)
            for j, vote in enumerate(votes):
                if vote:
                    good[j][0] += n * p * (vote > 0)
                    good[j][1] += n * p
                    bad[j][0] += n * (1 - p) * (vote < 0)
                    bad[j][1] += n * (1 - p)
        model = VoteModel(good_n / (good_n + bad_n), tuple(a / b for a, b in good), tuple(a / b for a, b in bad))
    return model


def base_failed() -> Column:
    """Too short, or mostly repetition: no vote can save such a text."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def vote_model(counted: DataFrame) -> VoteModel:
    """The vote model of a corpus with text counts, learned from all texts that pass the base checks.

    Only the numbers of equal vote combinations are collected.
    """
    rules = rule_votes()
    rows = counted.where(~base_failed()).groupBy(*[vote.alias(name) for name, vote in rules.items()]).count().collect()
    return fit_votes({tuple(r)[:-1]: r["count"] for r in rows})


def with_verdict(counted: DataFrame, model: VoteModel) -> DataFrame:
    """``counted`` with base_failed, quality (posterior probability) and kept.

    base_failed marks texts of under 50 words and texts of which over half the
    words repeat; such a text is never kept, any other one if quality is at
    least a half.
    """
    return counted.withColumns({"base_failed": base_failed(), "quality": model.probability(rule_votes())}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text counts, posterior quality and whether it is kept."""
    counted = materialized(with_text_counts(documents(spark, base_dir).select("doc_id", "text")).drop("text"))
    return with_verdict(counted, vote_model(counted)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is kept, all columns unchanged.

    The text is held in a struct beside the counts, so columns of any name pass
    through.  Rows and counts are written once, to a table below the shared
    checkpoint folder, because counting costs more than writing.
    """
    spark, path = docs.sparkSession, fresh_folder(docs.sparkSession, "quality")
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col("text"))
    with_text_counts(row).drop("text").write.parquet(path)
    counted = spark.read.parquet(path)
    return with_verdict(counted, vote_model(counted)).where("kept").select("_row.*")
