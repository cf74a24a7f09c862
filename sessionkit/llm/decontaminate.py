"""Passages of evaluation sets in the corpus, found by multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.llm.common import documents, slices, with_own_names
from sessionkit.llm.files import fresh_folder, open_file, open_new
from sessionkit.llm.multi_search import MultiSearch
from sessionkit.sources.tables import read_table

#: Bytes of evaluation text searched at once, and how many such blocks a Python worker holds.
PASS_BYTES, HELD = 4_000_000, 2
#: Bytes of documents searched at once.
TEXT_BYTES = 16_000_000
_BYTES = bytes(range(256)).lower()
#: Every ASCII character but digits and letters becomes a blank.
WORD_BYTES = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in _BYTES)


def plain(text: bytes | None) -> bytes:
    """The text's lower-cased words with one blank before, between and after them; empty without words."""
    words = (text or b"").translate(WORD_BYTES).split()
    return b" " + b" ".join(words) + b" " if words else b""


class Passages:
    """All ``window``-word passages of the items (id, text); shorter items are one passage.

    A passage that many items share is searched once and knows all of them.
    """

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int):
        known: dict[bytes, int] = {}
        parts, starts, lengths, words, owners, at = [], [], [], [], [], 0
        for name, text in items:
            text = plain(text)
            if not text:
                continue
            blanks = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
            n = min(window, len(blanks) - 1)
            for first, last in zip(blanks[:-n].tolist(), blanks[n:].tolist()):
                k = known.setdefault(text[first:last + 1], len(known))
                if k == len(owners):
                    starts.append(at + first)
                    lengths.append(last - first + 1)
                    words.append(n)
                    owners.append({})
                owners[k][name] = None
            parts.append(text)
            at += len(text)
        groups: dict[tuple, int] = {}  # neighbouring passages mostly have the same items
        self.group = [groups.setdefault(tuple(o), len(groups)) for o in owners]
        self.items = [set(names) - {None} for names in groups]
        self.words = np.array(words, np.int64)
        self.search = MultiSearch(b"".join(parts), np.array(starts), np.array(lengths)) if parts else None

    def find(self, texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, set[str]]]:
        """For plain texts with passages: number, [first, last) word ranges covered, items they come from."""
        if not self.search:
            return
        begins = np.cumsum([0] + [len(t) for t in texts])
        places, found = self.search.search(b"".join(texts))
        order = np.argsort(places, kind="stable")
        places, found = places[order], found[order]
        cut = np.searchsorted(places, begins)
        for i in np.flatnonzero(np.diff(cut)).tolist():
            own = slice(cut[i], cut[i + 1])
            blanks = np.flatnonzero(np.frombuffer(texts[i], np.uint8) == 32)
            first = np.searchsorted(blanks, places[own] - begins[i])
            groups = {self.group[k] for k in found[own].tolist()}
            yield i, np.stack([first, first + self.words[found[own]]], 1), set().union(*(self.items[g] for g in groups))


def merged(ranges: np.ndarray) -> np.ndarray:
    """Overlapping or touching [first, last) ranges joined."""
    if not len(ranges):
        return ranges
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    last = np.maximum.accumulate(ranges[:, 1])
    new = np.concatenate(([True], ranges[1:, 0] > last[:-1]))
    return np.stack([ranges[new, 0], last[np.append(np.flatnonzero(new)[1:] - 1, len(last) - 1)]], 1)


def _write_blocks(benchmark: DataFrame, limit: int) -> list[str]:
    """Write the items in files of at most ``limit`` bytes of text (a longer text is alone) and return their names."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    folder = fresh_folder(benchmark.sparkSession, "benchmark")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, block in enumerate(slices(batches, "text", limit)):
            name, stream = open_new(folder, f"-{i}.arrow")
            with stream, pa.ipc.new_file(stream, block.schema) as out:
                out.write_batch(block)
            yield pa.record_batch([pa.array([name])], ["file"])

    blocks = items.repartition(max(1, -(-size // limit))).mapInArrow(write, "file string")
    return sorted(r.file for r in blocks.collect())  # a name per block


@lru_cache(maxsize=HELD)
def _passages(file: str, window: int) -> Passages:
    with open_file(file) as stream, pa.ipc.open_file(stream) as rows:
        items = rows.read_all()
    return Passages(zip(items["item"].to_pylist(), items["text"].to_pylist()), window)


def _overlaps(texts: list[bytes | None], files: list[str], window: int) -> list[dict]:
    texts = [plain(t) for t in texts]
    ranges, items = [[] for _ in texts], [set() for _ in texts]
    for file in files:
        for i, covered, names in _passages(file, window).find(texts):
            ranges[i].append(covered)
            items[i] |= names
    return [{"n_words": max(0, t.count(b" ") - 1), "ranges": merged(np.concatenate(r)).ravel().tolist() if r else [], "items": sorted(names)}
            for t, r, names in zip(texts, ranges, items)]


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13, name: str = "overlap") -> DataFrame:
    """``docs`` with struct column ``name``: n_words, ranges and items found in each text.

    Words are runs of digits, a-z (after lower-casing A-Z) and non-ASCII
    characters.  A passage is ``window`` consecutive words of an item, or a
    whole shorter item.  ``ranges`` lists first and last-plus-one word of each
    covered stretch in turn; ``items`` the item_ids as sorted strings.

    The evaluation set is written to the shared folder in blocks of at most
    ``PASS_BYTES`` of text.  Tasks search one block after the other in all their
    texts and hold few blocks at a time, so its size is not limited by memory.
    Null texts have no words, items without words match nothing, and an item
    without id marks words but is not listed.  A column called ``name`` is
    replaced.
    """
    files = _write_blocks(benchmark, PASS_BYTES)
    kind = pa.struct([("n_words", pa.int64()), ("ranges", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])

    def batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            rows = slices(iter([pa.record_batch([texts], ["text"])]), "text", TEXT_BYTES)
            yield pa.array([found for part in rows for found in _overlaps(part["text"].to_pylist(), files, window)], kind)

    search = F.arrow_udf(batches, "n_words long, ranges array<long>, items array<string>")
    return docs.withColumn(name, search(F.col("text").cast("binary")))


def _hit_words(name: str) -> Column:
    ranges = F.col(f"{name}.ranges")
    signed = F.transform(ranges, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda a, x: a + x)


def _is_contaminated(hit: Column, words: Column, share: int) -> Column:
    return (hit > 0) & (share * hit >= words)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """Per document how much of it evaluation passages cover.

    Columns doc_id, n_words, n_hit (covered words), n_items, items_sha256 (of
    the comma-joined item ids) and contaminated: some word is covered, and at
    least one in ``share`` is.
    """
    found = benchmark_overlap(docs.select("doc_id", "text"), benchmark, window).select(
        "doc_id", F.col("overlap.n_words").alias("n_words"), _hit_words("overlap").alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ",").cast("binary"), 256).alias("items_sha256"))
    return found.withColumn("contaminated", _is_contaminated(F.col("n_hit"), F.col("n_words"), share))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """``docs`` without contaminated rows, all columns kept."""
    def clean(docs: DataFrame) -> DataFrame:
        found = benchmark_overlap(docs, benchmark, window)
        return found.where(~_is_contaminated(_hit_words("overlap"), F.col("overlap.n_words"), share)).drop("overlap")

    return with_own_names(docs, ["text"], [], clean)


def benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``benchmark`` table of ``base_dir``: item_id, text."""
    return read_table(spark, base_dir, "benchmark")


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's overlap with the ``benchmark`` items (13-word passages, 5% of words)."""
    return contamination(documents(spark, base_dir), benchmark(spark, base_dir))
