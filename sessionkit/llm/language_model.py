"""Hierarchical Pitman-Yor language model, trained and applied bucket by bucket.

Every context (the word before, or the beginning of a text) is a restaurant
whose parent is one shared restaurant of single words, whose own parent is
uniform over the vocabulary.

Occurrences are spread over buckets by the predicted word, those of frequent
words by word and context.  A bucket therefore holds all it needs to seat its
customers but the totals of its contexts and of frequent words.  It is merged
into distinct (word, context) pairs once, and sweeps read only these.  After each
sweep the contexts' totals are added up in shares, which are dealt by context,
and sent back to the buckets that use them, so no machine holds all contexts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionkit.llm.common import documents, materialized, slices
from sessionkit.llm.seating import draw_tables

#: Words with at least this share of the training tokens are spread over buckets; there are at most 20,000.
FREQUENT = 1 / 20_000
#: Occurrences per bucket; bounds a task's memory.
BUCKET = 2_500_000
#: Text bytes turned into occurrences at a time.
BLOCK_BYTES = 10 << 20
#: What a bucket adds to one text.
SUMS = np.dtype([("row", "<i4"), ("tokens", "<i4"), ("known", "<i4"), ("base", "<f8"), ("score", "<f4")])
END = b""  # no word is empty; also what precedes the first word of a text
#: What buckets and shares send each other: packed totals of contexts, or with share -1 what a bucket keeps.
MAIL = "bucket long, sweep int, share int, contexts binary, data binary"
SUM = "sums array<struct<i: long, value: double>>"
#: How many packed columns tell a merged bucket's pairs, at its beginning, and its occurrences, at its end.
PAIRS, OCCURRENCES = 5, 5


def split(texts: pa.Array) -> pa.ListArray:
    """Lower-cased words of each text, and empty pieces where it begins or ends with a blank."""
    return pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))


def tokens(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct tokens, token numbers laid end to end, and tokens per text (end included)."""
    words = split(texts)
    sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = words.flatten().dictionary_encode()
    order = pc.sort_indices(coded.dictionary)  # names in order pack better
    distinct = coded.dictionary.take(order).cast(pa.binary()).to_pylist() + [END]
    place, of = np.argsort(order.to_numpy())[coded.indices.to_numpy()], np.repeat(np.arange(len(sizes)), sizes)
    if b"" in distinct[:-1]:  # blanks at an edge of a text leave empty pieces
        real = place != distinct.index(b"")
        place, of = place[real], of[real]
    sizes = np.bincount(of, minlength=len(sizes))
    return distinct, np.insert(place.astype(np.int64), np.cumsum(sizes), len(distinct) - 1), sizes + 1


@dataclass
class Sweep:
    """The parent's customers and tables after one sweep, in all and those of frequent words."""

    customers: float
    tables: float
    frequent_customers: np.ndarray
    frequent_tables: np.ndarray


@dataclass
class Model:
    """What every task knows: size of the vocabulary, frequent words and the sweeps so far."""

    train_tokens: int
    vocabulary: int
    frequent: dict[bytes, int]
    frequent_counts: np.ndarray
    seed: int
    buckets: int = 1
    discount: float = 0.8
    parent_discount: float = 0.7
    strength: float = 1.0
    sweeps: list[Sweep] = field(default_factory=list)

    def parent(self, sweep: Sweep, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """The parent restaurant's probability of words with these customers and tables."""
        return ((customers - self.parent_discount * tables + self.parent_opening(sweep))
                / (self.strength + sweep.customers))

    def parent_opening(self, sweep: Sweep | None) -> float:
        return (self.strength + self.parent_discount * (sweep.tables if sweep else 0)) / (self.vocabulary + 1)


@dataclass
class Seating:
    """One sweep in one bucket: tables per pair, the words' tables in the parent, tables and customers per context."""

    tables: np.ndarray
    root: np.ndarray
    context_tables: np.ndarray
    context_counts: np.ndarray


def _pack(values: np.ndarray, kind: str = "<i8") -> bytes:
    """Whole numbers, all their lowest bytes first: the higher ones are mostly zero and pack to nothing."""
    raw = np.ascontiguousarray(values, kind).reshape(-1, 1).view(np.uint8)
    return zstandard.compress(raw.T.tobytes(), 1)


def _unpack(data: bytes, kind: str = "<i8") -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(raw.T).view(kind).ravel()


def _pack_names(names: list[bytes]) -> bytes:
    return zstandard.compress(b" ".join([*names, b""]), 1)  # a blank after each name


def _unpack_names(packed: list[bytes]) -> tuple[list[bytes], list[np.ndarray]]:
    """Distinct names of several packs, and each pack's names as numbers among them."""
    raw = [zstandard.decompress(p) for p in packed]
    text = b"".join(raw)
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 32) + 1
    names = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.insert(ends, 0, 0)), pa.py_buffer(text)])
    coded = names.dictionary_encode()
    cuts = np.searchsorted(ends, np.cumsum([len(r) for r in raw])[:-1], side="right")
    return [n[:-1] for n in coded.dictionary.to_pylist()], np.split(coded.indices.to_numpy().astype(np.int64), cuts)


def _merge(blocks: list[dict], model: Model) -> list[bytes]:
    """One bucket's blocks as numbers: its distinct (word, context) pairs, names of contexts by share, occurrences by pair.

    This is done once, so a sweep sees neither words nor single occurrences.
    """
    blocks = sorted(blocks, key=lambda b: b["first_row"])  # the same numbers whatever order blocks arrive in
    words, own_words = _unpack_names([b["words"] for b in blocks])
    known_as = np.array([model.frequent.get(w, -1) for w in words], np.int64)
    del words
    contexts, own_contexts = _unpack_names([b["contexts"] for b in blocks])
    share = np.fromiter(map(zlib.crc32, contexts), np.int64, len(contexts)) % model.buckets
    dealt, cuts = _by_share(share, model.buckets)
    names = [_pack_names([contexts[i] for i in dealt[cuts[k]:cuts[k + 1]].tolist()]) for k in np.flatnonzero(np.diff(cuts))]
    del contexts
    ends = np.cumsum([b["n"] for b in blocks])
    keys, (doc, times) = np.empty(ends[-1], np.int64), np.empty((2, ends[-1]), np.int32)
    for b, own, before, end in zip(blocks, own_words, own_contexts, ends):
        n, part = b["n"], slice(end - b["n"], end)
        per, ctx, doc[part], times[part] = np.split(_unpack(b["data"], "<i4"), np.cumsum([len(own), n, n]))
        keys[part] = (np.repeat(own, per) << 32) + before[ctx]
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    pairs = keys[first]
    del keys
    doc, times = doc[order], times[order]
    count = np.add.reduceat(times * (doc & 1), first, dtype=np.int64)
    block = np.searchsorted(ends, order, side="right").astype(np.int32)
    del order
    uses = np.diff(first, append=len(doc))
    return [_pack(known_as), _pack(share), _pack(np.bincount(pairs >> 32, minlength=len(known_as))), _pack(pairs & 0xFFFFFFFF), _pack(count),
            *names, _pack(np.array([b["first_row"] for b in blocks])), _pack(uses), _pack(block, "<i4"), _pack(doc >> 1, "<i4"), _pack(times, "<i4")]


def _by_share(share: np.ndarray, shares: int) -> tuple[np.ndarray, np.ndarray]:
    """Contexts ordered by the share that adds up their totals, and where each share begins."""
    order = np.argsort(share, kind="stable")
    return order, np.searchsorted(share[order], np.arange(shares + 1))


class Bucket:
    """The distinct (word, context) pairs of one bucket and, for scores, who uses them."""

    def __init__(self, number: int, parts: list[bytes], model: Model):
        self.number, self.model, self.parts = number, model, parts
        #: Number of the frequent word, or -1.
        self.known_as, share, per, self.context, self.count = map(_unpack, parts[:PAIRS])
        self.n_contexts, self.word, self.rare = len(share), np.repeat(np.arange(len(per)), per), self.known_as < 0
        self.dealt, self.cuts = _by_share(share, model.buckets)

    def seating(self, mail: list[dict]) -> Seating:
        """One earlier sweep, from what this bucket kept of it and the totals it got back."""
        totals = np.zeros((2, self.n_contexts))
        for m in mail:
            data = _unpack(m["data"])
            if m["share"] < 0:
                tables, root = np.split(data, [len(self.count)])
            else:
                totals[:, self.dealt[self.cuts[m["share"]]:self.cuts[m["share"] + 1]]] = data.reshape(2, -1)
        return Seating(tables, root, *totals)

    def parent(self, seating: Seating, sweep: Sweep) -> np.ndarray:
        """The parent restaurant's probability of each pair's word after a sweep."""
        customers, root = np.bincount(self.word, seating.tables, len(self.rare)), seating.root.astype(float)
        own = self.known_as[~self.rare]
        customers[~self.rare], root[~self.rare] = sweep.frequent_customers[own], sweep.frequent_tables[own]
        return self.model.parent(sweep, customers, root)[self.word]

    def sweep(self, last: Seating | None) -> pa.Table:
        """Seats all customers given the last sweep; the first one seats each dish at one table."""
        m, number = self.model, len(self.model.sweeps)
        rng, before = np.random.default_rng([m.seed, number, self.number]), m.sweeps[-1] if m.sweeps else None
        if last is None:
            tables = (self.count > 0).astype(np.int64)
        else:
            opening = (m.strength + m.discount * last.context_tables[self.context]) * self.parent(last, before)
            tables = draw_tables(self.count, opening, m.discount, rng)
        customers = np.bincount(self.word, tables, len(self.rare))
        root = draw_tables(np.where(self.rare, customers, 0).astype(np.int64),
                           np.full(len(self.rare), m.parent_opening(before)), m.parent_discount, rng)
        own = np.flatnonzero(~self.rare & (customers > 0))
        sums = [{"i": -1, "value": float(customers.sum())}, {"i": -2, "value": float(root.sum())}]
        sums += [{"i": i, "value": v} for i, v in zip(self.known_as[own].tolist(), customers[own].tolist())]
        mail = [{"share": -1, "contexts": None, "data": _pack(np.concatenate([tables, root])), "sums": sums}]
        totals = np.stack([np.bincount(self.context, x, self.n_contexts) for x in (tables, self.count)])
        for share, names in zip(np.flatnonzero(np.diff(self.cuts)).tolist(), self.parts[PAIRS:]):
            some = self.dealt[self.cuts[share]:self.cuts[share + 1]]
            mail.append({"share": share, "contexts": names, "data": _pack(totals[:, some]), "sums": []})
        return pa.Table.from_pylist([{"bucket": self.number, "sweep": number} | m for m in mail], pa.schema([
            ("bucket", pa.int64()), ("sweep", pa.int32()), ("share", pa.int32()), ("contexts", pa.binary()), ("data", pa.binary()),
            ("sums", pa.list_(pa.struct([("i", pa.int64()), ("value", pa.float64())])))]))

    def scores(self, seatings: list[Seating]) -> pa.Table:
        """Per block of texts the packed sums over this bucket's tokens, averaged over the last sweeps."""
        m, total = self.model, np.zeros(len(self.count))
        for s, sweep in zip(seatings, m.sweeps[-len(seatings):]):
            total += ((self.count - m.discount * s.tables + (m.strength + m.discount * s.context_tables[self.context]) * self.parent(s, sweep))
                      / (m.strength + s.context_counts[self.context]))
        known = np.bincount(self.word, self.count, len(self.rare))
        known[~self.rare] = m.frequent_counts[self.known_as[~self.rare]]
        known = known[self.word]
        base = np.log10((known + 1) / (m.train_tokens + m.vocabulary + 1))
        blocks, uses = map(_unpack, self.parts[-OCCURRENCES:-3])
        block, doc, times = (_unpack(p, "<i4") for p in self.parts[-3:])
        texts = (block.astype(np.int64) << 32) + doc
        del block, doc
        order = np.argsort(texts, kind="stable")
        texts, times, pair = texts[order], times[order], np.repeat(np.arange(len(uses), dtype=np.int32), uses)[order]
        del order
        first = np.flatnonzero(np.diff(texts, prepend=-1))
        texts = texts[first]
        sums = np.zeros(len(texts), SUMS)
        sums["row"] = texts & 0xFFFFFFFF
        sums["tokens"] = np.add.reduceat(times, first)
        for name, values in (("known", known > 0), ("base", base), ("score", np.log10(total / len(seatings)))):
            sums[name] = np.add.reduceat(values[pair] * times, first)
        cuts = np.searchsorted(texts, np.arange(len(blocks) + 1) << 32)
        found = []
        for row, i, j in zip(blocks.tolist(), cuts[:-1], cuts[1:]):
            # one field after another, which packs better than row by row
            packed = b"".join(np.ascontiguousarray(sums[name][i:j]).tobytes() for name in SUMS.names)
            found.append({"first_row": row, "n": int(j - i), "data": zstandard.compress(packed, 1)})
        return pa.Table.from_pylist(found, pa.schema([("first_row", pa.int64()), ("n", pa.int64()), ("data", pa.binary())]))


def _add_up(parts: pa.Table) -> pa.Table:
    """The sums of all buckets for the texts of one block."""
    found = []
    for first, n, data in zip(*(parts[c].to_pylist() for c in ("first_row", "n", "data"))):
        raw, at, sums = zstandard.decompress(data), 0, []
        for name in SUMS.names:
            sums.append(np.frombuffer(raw, SUMS[name], n, at).astype(np.float64))
            at += n * SUMS[name].itemsize
        found.append(np.stack(sums))
    row, tokens_, known, base, score = np.concatenate(found, axis=1)
    rows, of = np.unique(row.astype(np.int64), return_inverse=True)
    return pa.table({"row": rows + first, "n_tokens": np.bincount(of, tokens_).astype(np.int64),
                     "n_known": np.bincount(of, known).astype(np.int64), "base_score": np.bincount(of, base),
                     "score": np.bincount(of, score)})


def _vocabulary(rows: DataFrame, texts: int, seed: int) -> Model:
    """Counts every word of the training texts, of which there are ``texts``; only frequent ones reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK_BYTES):
            learn = batch.filter(batch["learn"])
            if learn.num_rows:
                words = split(learn["text"]).flatten().value_counts()
                real = pc.not_equal(words.field("values"), "")  # blanks at an edge of a text leave empty pieces
                word, n = (words.field(i).filter(real) for i in ("values", "counts"))
                yield pa.RecordBatch.from_pydict({"word": pa.concat_arrays([word.cast(pa.binary()), pa.array([END])]),
                                                  "n": pa.concat_arrays([n, pa.array([learn.num_rows])])})

    words = rows.select("learn", "text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # a text has one token at least, so no frequent word is among those that are only added up, without their names
    named = F.when(F.col("n") >= max(2, texts * FREQUENT), F.col("word"))
    words = materialized(words.groupBy(named.alias("word")).agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n")))
    v, n = words.agg(F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    top = sorted((bytes(r.word), r.n) for r in words.where(F.col("word").isNotNull() & (F.col("n") >= max(2, n * FREQUENT))).collect())
    return Model(n, v, {w: i for i, (w, _) in enumerate(top)}, np.array([c for _, c in top], np.int64), seed)


def deal(batch: pa.RecordBatch, model: Model) -> pa.RecordBatch:
    """The token occurrences of some texts, packed for each bucket: (word, context, text, times)."""
    frequent, buckets = model.frequent, model.buckets
    distinct, place, sizes = tokens(batch["text"])
    own = np.array([frequent.get(w, -1) for w in distinct], np.int64)
    keys = place * len(distinct)
    keys[0] += len(distinct) - 1  # a text begins after the end of another
    keys[1:] += place[:-1]
    del place
    keys *= len(sizes)
    keys += np.repeat(np.arange(len(sizes)), sizes)
    keys.sort()
    at = np.flatnonzero(np.diff(keys, prepend=-1))
    times, keys = np.diff(at, append=len(keys)).astype(np.int32), keys[at]
    keys, doc = np.divmod(keys, len(sizes))
    doc = (doc * 2 + batch["learn"].to_numpy(zero_copy_only=False)[doc]).astype(np.int32)
    word, context = (x.astype(np.int32) for x in np.divmod(keys, len(distinct)))
    del keys, at
    mark = np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct))
    to = np.where(own[word] < 0, mark[word], mark[word] + (mark[context] * 2654435761 >> 16)) % buckets
    order = np.argsort(to, kind="stable")
    cuts = np.searchsorted(to[order], np.arange(buckets + 1))
    del to
    first = batch["row"][0].as_py()  # row numbers are consecutive within a batch
    found = []
    for b in np.flatnonzero(np.diff(cuts)).tolist():
        part = order[cuts[b]:cuts[b + 1]]
        names, per = np.unique(word[part], return_counts=True)
        earlier, ctx = np.unique(context[part], return_inverse=True)
        found.append({"bucket": b, "first_row": first, "n": len(part),
                      "words": _pack_names([distinct[i] for i in names.tolist()]),
                      "contexts": _pack_names([distinct[i] for i in earlier.tolist()]),
                      "data": _pack(np.concatenate([per, ctx, doc[part], times[part]]), "<i4")})
    return pa.RecordBatch.from_pylist(found, pa.schema([
        ("bucket", pa.int64()), ("first_row", pa.int64()), ("n", pa.int64()), ("words", pa.binary()), ("contexts", pa.binary()), ("data", pa.binary())]))


def _spread(rows: DataFrame, model: Model) -> DataFrame:
    """All token occurrences, dealt by bucket and merged there: a row per bucket."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (deal(batch, model) for batch in slices(batches, "text", BLOCK_BYTES))

    @F.arrow_udf("array<binary>")
    def merge(blocks: pa.Array) -> list[bytes]:
        return _merge(blocks[0].as_py(), model)

    dealt = (rows.mapInArrow(send, "bucket long, first_row long, n long, words binary, contexts binary, data binary")
             .repartition(model.buckets, "bucket").groupBy("bucket").agg(F.collect_list(F.struct("first_row", "n", "words", "contexts", "data")).alias("blocks"))
             .select("bucket", merge("blocks").over(Window.partitionBy("bucket")).alias("parts")))
    # Spark knows how rows are dealt after a window function, but not after other Python functions or an adaptive
    # plan; each sweep would then move all occurrences again
    conf = rows.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return materialized(dealt)
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def _each_bucket(spread: DataFrame, mail: DataFrame, model: Model, use, schema: str) -> DataFrame:
    """``use`` of each bucket and its seatings in the sweeps that ``mail`` is about."""
    def run(key: tuple[pa.Scalar], merged: pa.Table, mail: pa.Table) -> pa.Table:
        bucket = Bucket(key[0].as_py(), merged["parts"][0].as_py(), model)
        sweeps: dict[int, list[dict]] = {}
        for m in mail.to_pylist():
            sweeps.setdefault(m["sweep"], []).append(m)
        return use(bucket, [bucket.seating(sweeps[i]) for i in sorted(sweeps)])

    return spread.groupBy("bucket").cogroup(mail.groupBy("bucket")).applyInArrow(run, schema)


def _add_contexts(mail: pa.Table) -> pa.Table:
    """Answers each bucket with the totals over all buckets of the contexts it named."""
    seen, places = _unpack_names(mail["contexts"].to_pylist())
    totals = np.zeros((2, len(seen)), np.int64)
    for place, data in zip(places, mail["data"].to_pylist()):
        totals[:, place] += _unpack(data).reshape(2, -1)  # a bucket names a context once
    answers = pa.array([_pack(totals[:, place]) for place in places], pa.binary())
    return mail.select(["bucket", "sweep", "share"]).append_column("contexts", pa.nulls(len(places), pa.binary())).append_column("data", answers)


def _sweep(spread: DataFrame, last: DataFrame, model: Model) -> DataFrame:
    """Seat all customers once more, record the parent's totals and return the buckets' mail."""
    pairs = spread.select("bucket", F.slice("parts", F.lit(1), F.size("parts") - OCCURRENCES).alias("parts"))
    sent = materialized(_each_bucket(pairs, last, model, lambda b, seatings: b.sweep(seatings[-1] if seatings else None), f"{MAIL}, {SUM}"))
    rows = sent.select(F.explode("sums").alias("s")).groupBy("s.i").agg(F.sum("s.value").alias("value")).collect()  # a row per frequent word
    sums = {r.i: r.value for r in rows}
    customers = np.array([sums.get(i, 0.0) for i in range(len(model.frequent))])
    rng = np.random.default_rng([model.seed, len(model.sweeps), 1 << 40])
    tables = draw_tables(customers.astype(np.int64), np.full(len(customers), model.parent_opening(model.sweeps[-1] if model.sweeps else None)),
                         model.parent_discount, rng)
    model.sweeps.append(Sweep(sums.get(-1, 0.0), sums.get(-2, 0.0) + float(tables.sum()), customers, tables.astype(float)))
    sent = sent.drop("sums")
    return materialized(sent.where("share >= 0").groupBy("share").applyInArrow(_add_contexts, MAIL).unionByName(sent.where("share < 0")))


def score_texts(docs: DataFrame, learn: Column, sweeps: int = 4, burn_in: int = 2, seed: int = 42) -> DataFrame:
    """Score every text with a model learned from the rows where ``learn`` holds.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (log10
    probability under add-one word counts) and score (log10 of the model's
    probability, averaged over the sweeps after ``burn_in``).  Perplexity is
    ``10 ** (-score / n_tokens)``.

    Tokens are the words between ASCII white space, A-Z lower-cased, and one
    end per text.  A null text is empty and has just its end.  Equal rows are
    scored each; other columns are ignored.  ``docs`` must come in the same
    partitions each time it is read, as a table or checkpoint does.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("text").cast("string").alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    size, texts = rows.agg(F.sum(F.octet_length("text")), F.count_if("learn")).first()
    model = _vocabulary(rows, texts, seed)
    model.buckets = max(1, math.ceil((size or 0) / 6 / BUCKET))
    spread, mail = _spread(rows, model), [docs.sparkSession.createDataFrame([], MAIL)]
    for _ in range(sweeps):
        mail.append(_sweep(spread, mail[-1], model))
    parts = _each_bucket(spread, reduce(DataFrame.unionByName, mail[burn_in + 1:]), model, lambda b, seatings: b.scores(seatings),
                         "first_row long, n long, data binary")
    sums = parts.groupBy("first_row").applyInArrow(
        _add_up, "row long, n_tokens long, n_known long, base_score double, score double")
    return (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id").join(sums, "row", "left")
            .select("doc_id", "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's score; a seventh of the documents, picked by their id's checksum, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(documents(spark, base_dir), ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
