"""Near-duplicate documents by SimHash fingerprints joined through a binary trie."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.llm.common import documents, materialized
from sessionkit.llm.components import components

SEED = 42
#: Node pairs compared element by element once both nodes are this small.
LEAF = 8
#: Node pairs taken from the stack at a time, which bounds a task's memory.
STEP = 1 << 18


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles: a bit is 1 if set in over half of their hashes."""
    words = (text or b"").lower().split()  # bytes: A-Z only, ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle, len(words))
    digest = xxhash.xxh64_digest
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1:].tolist())
    hashes = np.frombuffer(b"".join([digest(joined[i:j], SEED) for i, j in spans]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255):  # 255 ones still fit a byte, which keeps the sum fast
        ones += np.unpackbits(hashes[at:at + 255], axis=1).sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint_column(text: str, shingle: int):
    """Column with the fingerprint of ``text`` as a signed 64-bit integer."""
    def batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            prints = np.fromiter((text_fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.array(prints.view(np.int64))

    return F.arrow_udf(batches, "long")(F.col(text).cast("binary"))


def _split(keys: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
    """Where each node's second child begins: nodes are ranges of sorted keys that agree above ``bit``."""
    mask = np.uint64(1 << bit)
    upper = (keys[lo] & ~np.uint64((2 << bit) - 1)) | mask
    return np.clip(np.searchsorted(keys, upper), lo, hi)


def _union(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the sets of i and j; ``root`` points every element to its set's smallest one."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root[:] = root[root]


def linked_sets(keys: np.ndarray, budget: int, pairs: list[tuple[int, int, int, int, int, int]]) -> np.ndarray:
    """For sorted distinct ``keys``: the index of the smallest key linked to each one.

    Walks pairs of trie nodes together.  A pair carries the number of bits in
    which its two prefixes differ and is dropped once that exceeds ``budget``.
    ``pairs`` are the starting node pairs (lo, hi, lo, hi, next bit, differing bits).
    """
    root = np.arange(len(keys))
    stack = [(bit, np.array([[a, b, c, d, e]])) for a, b, c, d, bit, e in pairs]
    while stack:
        bit, nodes = stack.pop()
        if len(nodes) > STEP:
            stack.append((bit, nodes[STEP:]))
            nodes = nodes[:STEP]
        small = ((nodes[:, 1] - nodes[:, 0] <= LEAF) & (nodes[:, 3] - nodes[:, 2] <= LEAF)) | (bit < 0)
        if small.any():
            lo, hi, lo2, hi2 = nodes[small, :4].T
            per = (hi - lo) * (hi2 - lo2)
            of = np.repeat(np.arange(len(per)), per)
            nth = np.arange(per.sum()) - np.repeat(np.cumsum(per) - per, per)
            i, j = lo[of] + nth // (hi2 - lo2)[of], lo2[of] + nth % (hi2 - lo2)[of]
            near = (i != j) & (np.bitwise_count(keys[i] ^ keys[j]) <= budget)
            _union(root, i[near], j[near])
        lo, hi, lo2, hi2, errors = nodes[~small].T
        if not len(lo):
            continue
        mid, mid2 = _split(keys, lo, hi, bit), _split(keys, lo2, hi2, bit)
        same = lo == lo2  # a node paired with itself: its two mixed child pairs are one
        children = np.concatenate([
            np.stack([lo, mid, lo2, mid2, errors], 1), np.stack([mid, hi, mid2, hi2, errors], 1),
            np.stack([lo, mid, mid2, hi2, errors + 1], 1),
            np.stack([mid, hi, lo2, mid2, errors + 1], 1)[~same]])
        alive = (children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3]) & (children[:, 4] <= budget)
        if alive.any():
            stack.append((bit - 1, children[alive]))
    return root


def _upper_pairs(counts: dict[int, int], depth: int, budget: int, rows: int) -> list[tuple[int, int, int, int]]:
    """Node pairs of the trie's upper ``depth`` levels that one task each can finish.

    Walks the same node pairs as ``linked_sets`` on the counts of the prefixes
    alone, and stops where a pair holds at most ``rows`` keys.  Returns
    (prefix length, first prefix, second prefix, differing bits).
    """
    levels = [counts]
    for _ in range(depth):
        above: dict[int, int] = {}
        for prefix, n in levels[0].items():
            above[prefix >> 1] = above.get(prefix >> 1, 0) + n
        levels.insert(0, above)
    found, stack = [], [(0, 0, 0, 0)]
    while stack:
        d, a, b, errors = stack.pop()
        if errors > budget or a not in levels[d] or b not in levels[d]:
            continue
        if d == depth or levels[d][a] + (a != b) * levels[d][b] <= rows:
            found.append((d, a, b, errors))
            continue
        stack += [(d + 1, 2 * a, 2 * b, errors), (d + 1, 2 * a + 1, 2 * b + 1, errors),
                  (d + 1, 2 * a, 2 * b + 1, errors + 1)]
        if a != b:
            stack.append((d + 1, 2 * a + 1, 2 * b, errors + 1))
    return found


def fingerprint_links(prints: DataFrame, budget: int, task_rows: int = 1 << 17) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``budget`` differing bits.

    ``prints`` has distinct 64-bit integers in column ``fp``.  The upper trie
    levels are walked on prefix counts to find the node pairs that can still
    hold links; each such pair is finished in one task, which returns a
    spanning forest instead of every link.  A fingerprint is copied to a number
    of pairs that grows with the square of the trie's depth, not with the data.
    """
    total = prints.count()
    task_rows = max(task_rows, total >> 12)  # at most a few thousand upper nodes, whatever the input
    depth = min(14, max(0, math.ceil(math.log2(max(1, total) / task_rows)) + 2))
    cell = F.shiftrightunsigned("fp", 64 - depth) if depth else F.lit(0).cast("long")
    cells = prints.select("fp", cell.alias("cell"))
    counts = {r.cell: r.n for r in cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    pairs = _upper_pairs(counts, depth, budget, task_rows) if total else []
    places = []
    for d, a, b, errors in pairs:
        for prefix in {a, b}:
            places += [(c, d, a, b, errors) for c in range(prefix << (depth - d), (prefix + 1) << (depth - d))
                       if c in counts]
    plan = prints.sparkSession.createDataFrame(places, "cell long, depth int, first long, second long, errors int")

    def finish(key: tuple, rows: pa.Table) -> pa.Table:
        d, a, b, errors = (k.as_py() for k in key)
        keys = np.sort(rows["fp"].to_numpy().view(np.uint64))

        def span(prefix: int) -> tuple[int, int]:
            low = np.searchsorted(keys, np.uint64(prefix << (64 - d)))
            high = len(keys) if prefix + 1 == 1 << d else np.searchsorted(keys, np.uint64((prefix + 1) << (64 - d)))
            return int(low), int(high)

        root = linked_sets(keys, budget, [(*span(a), *span(b), 63 - d, errors)])
        moved = np.flatnonzero(root != np.arange(len(root)))
        signed = keys.view(np.int64)
        return pa.table({"a": signed[moved], "b": signed[root[moved]]})

    # the plan's size is bounded by the number of upper nodes, so every task can hold it
    return (cells.join(F.broadcast(plan), "cell").drop("cell")
            .groupBy("depth", "first", "second", "errors").applyInArrow(finish, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Columns doc_id, fingerprint (16 hex digits) and component_id for every row of ``docs``.

    Texts are lower-cased (A-Z), split at ASCII white space and shingled into
    ``shingle`` words; two documents are linked if their SimHash fingerprints
    differ in at most ``max_bits`` bits, and component_id is the smallest doc_id
    reachable over links.  Equal fingerprints are handled once, so a group of
    copies costs one row however large it is.

    A null or blank text has fingerprint zero and is linked like any other.  A
    row without doc_id takes part in linking but names no component; a group of
    such rows alone has a null component_id.  Repeated rows are kept.  Columns
    besides doc_id and text are ignored.
    """
    prints = materialized(docs.select("doc_id", fingerprint_column("text", shingle).alias("fp")))
    firsts = materialized(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))
    labels = components(fingerprint_links(firsts.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    linked = labels.join(firsts, "fp")
    lowest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = (firsts.join(linked.join(lowest, "root").select("fp", "root", "component_id"), "fp", "left")
              .select("fp", F.when(F.col("root").isNull(), F.col("first")).otherwise(F.col("component_id"))
                      .alias("component_id")))
    return prints.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group (3-word shingles, 2 bits)."""
    return near_duplicates(documents(spark, base_dir), shingle=3, max_bits=2)


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document left of each near-duplicate group: the one with the smallest doc_id.

    All columns stay.  Rows that repeat a doc_id are one document and share its
    fate; rows without doc_id stay.
    """
    extra = (near_duplicates(docs, shingle, max_bits).where("doc_id <> component_id")
             .select("doc_id").distinct())
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
