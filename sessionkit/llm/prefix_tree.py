"""Prefix tree of conversations: which beginnings they share, and what sharing them saves.

Equal conversations collapse into one weighted sequence first, so copies cost
one row however many there are.  A sequence that begins another is found by an
anti-join against all proper prefixes; the others are the leaves.  Weighted
prefixes are then added up per node.

A prefix is known by its length and two 64-bit sums (exclusive or) over hashes
of its turns with their positions.  Running sums make the keys of all prefixes
without building any of them, and long conversations are summed in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.llm.common import materialized
from sessionkit.operators.lookup import join_spread
from sessionkit.operators.ordering import global_row_number

#: Turns of a conversation that are summed together, as a power of two.
BLOCK_BITS = 12
#: Conversation ids joined into one piece of text.
IDS = 500
NODE = ["depth", "a", "b"]
NOTHING = hashlib.sha256(b"").hexdigest()


def turn_marks(conversations: DataFrame) -> DataFrame:
    """Turns by position: conv_id, position (from 1), mark (a digest of role and text), chars (code points).

    Turns are ordered by ``turn``, null first; equal ones by role, then text.
    A null role or text is empty.  Repeated rows are turns of their own; other
    columns are ignored.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    mark = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    marks = conversations.select("conv_id", F.col("turn").alias("_turn"), role.alias("_role"), text.alias("_text"),
                                 mark.alias("mark"), F.char_length(text).cast("long").alias("chars"))
    marks = global_row_number(marks.select("conv_id", "mark", "chars"), ["conv_id", *(marks[c] for c in ("_turn", "_role", "_text"))], "_at")
    first = marks.groupBy("conv_id").agg(F.min("_at").alias("_first"))
    return (join_spread(marks, first, ["conv_id"], F.shiftright("_at", BLOCK_BITS))
            .select("conv_id", (F.col("_at") - F.col("_first") + 1).alias("position"), "mark", "chars"))


def _running(steps: DataFrame) -> DataFrame:
    """Sums over each conversation's turns up to and including each: a, b and chars become those of the prefix."""
    sums = {"a": F.bit_xor, "b": F.bit_xor, "chars": F.sum}
    join = {"a": lambda x, y: x.bitwiseXOR(y), "b": lambda x, y: x.bitwiseXOR(y), "chars": lambda x, y: x + y}
    steps = steps.withColumn("_block", F.shiftright("position", BLOCK_BITS))
    blocks = steps.groupBy("conv_id", "_block").agg(*(f(c).alias(c) for c, f in sums.items()))
    earlier = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "_block", *(F.coalesce(f(c).over(earlier), F.lit(0)).alias(f"_{c}") for c, f in sums.items()))
    within = Window.partitionBy("conv_id", "_block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.select("*", *(f(c).over(within).alias(f"_own_{c}") for c, f in sums.items()))
    return (steps.join(blocks, ["conv_id", "_block"])
            .select(*(c for c in steps.columns if c not in sums and not c.startswith("_")),
                    F.col("a").alias("own_a"), F.col("b").alias("own_b"), F.col("chars").alias("own_chars"),
                    *(join[c](F.col(f"_own_{c}"), F.col(f"_{c}")).alias(c) for c in sums)))


def _end_lists(whole: DataFrame) -> DataFrame:
    """SHA-256 per sequence over its conversations' ids, ascending and joined by commas.

    Ids are joined in bounded pieces everywhere; one task then reads a
    sequence's pieces in order and keeps only the hash state.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for *node, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
                if node == key:
                    state.update(b",")
                else:
                    done += [(*key, state.hexdigest())] if key else []
                    key, state = node, hashlib.sha256()
                state.update(ids.encode())
            yield _rows(done)
        if key:
            yield _rows([(*key, state.hexdigest())])

    def _rows(found: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        columns = zip(*found) if found else ((),) * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*NODE, "ends_sha256"])

    numbered = global_row_number(whole.select(*NODE, "conv_id"), [*NODE, "conv_id"], "_at")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = numbered.groupBy(*NODE, F.floor(F.col("_at") / IDS).alias("_piece")).agg(ids.alias("ids"))
    return (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "_piece").select(*NODE, "ids")
            .mapInArrow(digest, "depth long, a long, b long, ends_sha256 string"))


def prefix_tree(marks: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``marks`` (see :func:`turn_marks`).

    Returns conv_id (the smallest conversation that begins so; its first
    ``depth`` turns are the node's), depth, parent_conv_id (the parent node's
    conv_id, null for the root), n_convs, n_children, n_leaves (childless nodes
    in the subtree, the node included), saved_tokens (code points that need no
    second reading if equal beginnings in the subtree are read once) and
    ends_sha256 (digest of the ids of conversations that end here).

    ``conversations`` adds, by ``conv_id``, conversations without any turn; they
    end at the root.  Without a conversation there is no node.
    """
    everyone = marks.select("conv_id")
    if conversations is not None:
        everyone = everyone.unionByName(conversations.select("conv_id"))
    zero = F.lit(0).cast("long")
    hashed = [F.xxhash64(F.lit(n), "position", "mark").alias(name) for n, name in enumerate("ab")]
    steps = materialized(marks.select("conv_id", "position", *hashed, "chars").unionByName(
        everyone.distinct().select("conv_id", zero.alias("position"), zero.alias("a"), zero.alias("b"), zero.alias("chars"))))

    whole = materialized(steps.groupBy("conv_id").agg(
        F.max("position").alias("depth"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("chars").alias("total")))
    sequences = materialized(whole.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"), F.min("total").alias("total")))

    spread = F.shiftright("position", BLOCK_BITS)
    prefixes = materialized(_running(join_spread(steps, sequences.select("conv_id", "weight", "total"), ["conv_id"], spread)).select(
        "conv_id", "weight", "total", F.col("position").alias("depth"), "a", "b",
        F.col("a").bitwiseXOR(F.col("own_a")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("parent_b"),
        (F.col("chars") - F.col("own_chars")).alias("before")))
    # sequences through a node agree in all that lies before it, so any of them can tell it
    nodes = materialized(prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.min("before").alias("before"),
        F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"),
        F.sum(F.col("weight") * (F.col("total") - F.col("before"))).alias("read")))
    below = nodes.where("depth > 0")
    children = materialized(below.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
                            .agg(F.count(F.lit(1)).alias("n_children")))

    # a node belongs to its smallest conversation, which then owns all deeper nodes on its way: each text counts once
    owned = nodes.groupBy("conv_id").agg(F.min("before").alias("owned_from"))
    leaves = sequences.join(children, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    about = sequences.select("conv_id").join(owned, "conv_id", "left").join(leaves, "conv_id", "left")
    once = F.col("total") - F.greatest("before", "owned_from")
    sums = join_spread(prefixes, about, ["conv_id"], F.shiftright("depth", BLOCK_BITS)).groupBy(*NODE).agg(
        F.count("leaf").alias("n_leaves"), F.sum(F.when(F.col("owned_from").isNotNull(), once).otherwise(0)).alias("once"))

    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                         F.col("conv_id").alias("parent_conv_id"))
    parents = join_spread(below, above, ["depth", "parent_a", "parent_b"], F.xxhash64("a")).select(*NODE, "parent_conv_id")
    return (nodes.join(sums, NODE).join(children, NODE, "left").join(parents, NODE, "left").join(_end_lists(whole), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                    "n_leaves", (F.col("read") - F.col("once")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")))
