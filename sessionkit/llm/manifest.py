"""Merkle manifest of a document table, and checks of single documents against it.

Leaves are documents, by source and doc_id; every ``ARITY`` consecutive nodes
have a parent, up to one root per source and one root over all sources.  A
parent keeps a copy of its hash state before each child.  To fold a changed
child into a new parent, hashing resumes from the child's copy with the
replacement and the siblings to its right; what lies to the left is not read
again.

Trees are built in blocks of ``ARITY ** LEVELS`` nodes: tasks turn blocks into
their top nodes, these form smaller trees, and the way from each block to the
root comes back to the block.  So no task holds more than a block, whatever a
source's share of the documents.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionkit.llm.common import materialized
from sessionkit.operators.lookup import join_spread
from sessionkit.operators.ordering import global_row_number

ARITY, LEVELS = 16, 3
BLOCK = ARITY ** LEVELS
LEAF = ("doc_id", "source", "lang", "n_chars", "text")
TREE = "tree string, at long, size long, digest string"
WAY = "tree string, at long, root string, lefts array<string>, rights array<string>"
STRINGS = pa.list_(pa.string())


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 over the values: a null is ``-``, others are their UTF-8 byte count, a colon and the text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


class Parent:
    """Hash over children, with a copy of its state before each of them."""

    def __init__(self, children: list[str]):
        self.children, self.before, state = children, [], hashlib.sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def fold(self, slot: int, replacement: str) -> str:
        """The digest with another child in ``slot``."""
        return _resumed(self.before[slot], replacement, "".join(self.children[slot + 1:]).encode())


def _resumed(before, replacement: str, after: bytes) -> str:
    state = before.copy()
    state.update(replacement.encode())
    state.update(after)
    return state.hexdigest()


def _levels(nodes: list[str], size: int) -> list[list[Parent]]:
    """Parents over a block's nodes, level by level; a tree of ``size`` nodes may end below the block's top."""
    levels = []
    while size > 1 and len(levels) < LEVELS:
        levels.append([Parent(nodes[i:i + ARITY]) for i in range(0, len(nodes), ARITY)])
        nodes, size = [p.digest for p in levels[-1]], -(-size // ARITY)
    return levels


def _ordered(nodes: pa.Table) -> pa.Table:
    return nodes.sort_by("at")


def _top(nodes: pa.Table) -> pa.Table:
    """A block's top node."""
    nodes = _ordered(nodes)
    size, digests = nodes["size"][0].as_py(), nodes["digest"].to_pylist()
    levels = _levels(digests, size)
    return pa.table({"tree": nodes["tree"].slice(0, 1), "at": [nodes["at"][0].as_py() // BLOCK], "size": [-(-size // BLOCK)],
                     "digest": [levels[-1][0].digest if levels else digests[0]]})


def _ways(nodes: DataFrame) -> DataFrame:
    """From every node of the trees in ``nodes`` to its root: the siblings on each level, joined, left and right of the way."""
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        none = F.array().cast("array<string>")
        return nodes.select("tree", "at", F.col("digest").alias("root"), none.alias("lefts"), none.alias("rights"))

    def attach(nodes: pa.Table, way: pa.Table) -> pa.Table:
        nodes, above = _ordered(nodes), way.to_pylist()[0]
        levels = _levels(nodes["digest"].to_pylist(), nodes["size"][0].as_py())
        lefts, rights = [], []
        for i in range(nodes.num_rows):
            left, right = [], []
            for parents in levels:
                i, slot = divmod(i, ARITY)
                left.append("".join(parents[i].children[:slot]))
                right.append("".join(parents[i].children[slot + 1:]))
            lefts.append(left + above["lefts"])
            rights.append(right + above["rights"])
        return pa.table({"tree": nodes["tree"], "at": nodes["at"], "root": pa.array([above["root"]] * nodes.num_rows, pa.string()),
                         "lefts": pa.array(lefts, STRINGS), "rights": pa.array(rights, STRINGS)})

    block = F.floor(F.col("at") / BLOCK).alias("block")
    tops = materialized(nodes.groupBy("tree", block).applyInArrow(_top, TREE))
    return nodes.groupBy("tree", block).cogroup(_ways(tops).groupBy("tree", F.col("at").alias("block"))).applyInArrow(attach, WAY)


def _proofs(leaves: pa.Table, way: pa.Table) -> pa.Table:
    """Proof and folded root of each document in a block, whose top has the given way to the root."""
    leaves, above = _ordered(leaves), way.to_pylist()[0]
    levels = _levels(leaves["digest"].to_pylist(), leaves["size"][0].as_py())
    # hash states before the way's own slots, made once per block
    upper = [(hashlib.sha256(left.encode()), right.encode()) for left, right in zip(above["lefts"], above["rights"])]
    rest = "".join(a + b for a, b in zip(above["lefts"], above["rights"])).encode()
    proofs, folded = [], []
    for i, found in enumerate(leaves["found"].to_pylist()):
        proof = hashlib.sha256()
        for parents in levels:
            i, slot = divmod(i, ARITY)
            siblings = parents[i].children
            proof.update("".join(siblings[:slot] + siblings[slot + 1:]).encode())
            found = parents[i].fold(slot, found)
        proof.update(rest)
        for before, right in upper:
            found = _resumed(before, found, right)
        proofs.append(proof.hexdigest())
        folded.append(found)
    n = leaves.num_rows
    return pa.table({"doc_id": leaves["doc_id"], "leaf": leaves["digest"], "subroot": pa.array([above["subroot"]] * n, pa.string()),
                     "root": pa.array([above["root"]] * n, pa.string()), "proof_sha256": proofs, "folded_root": folded})


def checked_documents(docs: DataFrame, found: str = "text") -> DataFrame:
    """Check every document of ``docs`` against the table's manifest.

    Column ``found`` holds the text as found in the copy under test.  Returns
    doc_id, leaf, subroot (of its source), root, proof_sha256 (digest of the
    siblings on the way from the leaf to the root), folded_root (the root that
    the found text leads to) and verified (whether that is the root).

    Columns that are missing or null count as null; the null source is a source
    and comes first.  Repeated rows are leaves of their own, next to each other.
    Other columns do not matter.  An empty table has no rows and no root.
    """
    values = [F.col(c) if c in docs.columns else F.lit(None) for c in LEAF]
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    leaves = docs.select("doc_id", source, leaf_digest(values).alias("digest"), leaf_digest([*values[:-1], F.col(found)]).alias("found"))
    leaves = global_row_number(leaves, ["tree", "doc_id", "digest"], "_row")
    sources = materialized(leaves.groupBy("tree").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("size")))
    leaves = materialized(join_spread(leaves, sources, ["tree"], F.floor(F.col("_row") / BLOCK)).select(
        "doc_id", "tree", (F.col("_row") - F.col("_first")).alias("at"), "size", "digest", "found"))

    block = F.floor(F.col("at") / BLOCK).alias("block")
    tops = materialized(leaves.select("tree", "at", "size", "digest").groupBy("tree", block).applyInArrow(_top, TREE))
    ways = materialized(_ways(tops))

    roots = global_row_number(ways.where("at = 0").select("tree", F.col("root").alias("digest")), ["tree"], "_row")
    roots = materialized(roots.select(F.col("tree").alias("source"), F.lit("").alias("tree"), (F.col("_row") - 1).alias("at"),
                                      F.lit(sources.count()).alias("size"), "digest"))
    last = (_ways(roots.drop("source")).join(roots.select("at", "source"), "at")
            .select(F.col("source").alias("tree"), F.col("root").alias("_root"), F.col("lefts").alias("_lefts"), F.col("rights").alias("_rights")))
    ways = join_spread(ways, last, ["tree"], F.col("at")).select(
        "tree", F.col("at").alias("block"), F.col("root").alias("subroot"), F.col("_root").alias("root"),
        F.concat("lefts", "_lefts").alias("lefts"), F.concat("rights", "_rights").alias("rights"))
    found = leaves.groupBy("tree", block).cogroup(ways.groupBy("tree", "block")).applyInArrow(
        _proofs, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
