"""Credentials in texts: a trigram index proposes texts for each rule, the rule's pattern confirms."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.llm.common import documents
from sessionkit.llm.trigrams import TrigramIndex, trigram_query, trigrams_in


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "[0-9a-f]+", 16),
)
#: Formats with a fixed mark of their own.
MARKED_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", "gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


def find_secrets(texts: pa.Array, rules: Sequence[Rule]) -> list[list[tuple[int, int, int]]]:
    """Per text the (start, rule number, end) of all secrets, in order; places in code points."""
    queries = [trigram_query(r.pattern, re.ASCII) for r in rules]
    texts = pc.fill_null(texts, "")
    index = TrigramIndex(pc.ascii_lower(texts).cast(pa.binary()).to_pylist(), set().union(*map(trigrams_in, queries)))
    texts = texts.to_pylist()
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for n, (rule, query) in enumerate(zip(rules, queries)):
        pattern = re.compile(rule.pattern, re.ASCII)
        for i in index.candidates(query).tolist():
            found[i] += [(m.start(), n, m.end()) for m in pattern.finditer(texts[i])
                         if m.end(rule.group) - m.start(rule.group) >= rule.least]
    return [sorted(spans) for spans in found]


def secret_spans(text: str, rules: Sequence[Rule] = BASE_RULES + MARKED_RULES) -> Column:
    """Array column of (kind, start, end) for the secrets in column ``text``, by start, then by rule order.

    Matches of one rule never overlap; those of different rules may.  Ends are
    exclusive and count code points.  Null and empty texts have none.  Each
    batch of texts gets an index of the trigrams that the rules' patterns
    demand; a rule that demands none reads every text.
    """
    def batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array([[{"kind": rules[n].kind, "start": a, "end": b} for a, n, b in spans]
                            for spans in find_secrets(texts, rules)],
                           pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return F.arrow_udf(batches, "array<struct<kind: string, start: long, end: long>>")(F.col(text))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts of the three base kinds, their digest and all spans as text."""
    found = documents(spark, base_dir).select("doc_id", secret_spans("text").alias("found"))
    kinds = [r.kind for r in BASE_RULES]
    base = F.filter("found", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id", *[_number("found", k).alias(f"n_{k}") for k in kinds],
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
