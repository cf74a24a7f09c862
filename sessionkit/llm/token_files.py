"""Token ids of a corpus in binary files of patched frame-of-reference blocks."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sessionkit.llm.common import documents, materialized, slices
from sessionkit.llm.files import fresh_folder, open_file, open_new
from sessionkit.llm.packing import BLOCKS, PATCHES, pack, unpack, within

END_ID = 1
#: One entry per document in a file's footer.
DOCS = np.dtype([("id", "<i8"), ("known", "u1"), ("blocks", "<u4"), ("ids", "<u8")])
#: Words encoded at a time, and ids packed or unpacked at a time; both bound a task's memory.
WORDS, IDS = 1_000, 1 << 18
#: Text bytes encoded at a time, and bytes of words whose ids a worker remembers.
TEXT_BYTES, REMEMBERED = 8 << 20, 24 << 20


#: Splits that drop white space, and normalizers that treat the text on either side of it alone.
DROPS_BLANKS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
APART = ({"type": "NFC"}, {"type": "Lowercase"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "})


@lru_cache(maxsize=1)
def _word_by_word(tokenizer: Tokenizer) -> bool:
    """Whether the words between ASCII blanks, encoded one by one, surely give the ids of the whole text."""
    settings = json.loads(tokenizer.to_str())
    norm, split = settings["normalizer"] or {"type": "Sequence", "normalizers": []}, settings["pre_tokenizer"] or {}
    first = split["pretokenizers"][0] if split.get("pretokenizers") else split
    drops = first.get("type") in ("Whitespace", "WhitespaceSplit") or first == {
        "type": "Split", "pattern": {"Regex": DROPS_BLANKS}, "behavior": "Removed", "invert": True}
    return (drops and all(n in APART for n in norm.get("normalizers", [norm])) and not settings["truncation"] and not settings["padding"]
            and not any(t["rstrip"] or re.search(r"\s", t["content"]) for t in settings["added_tokens"]))


class WordIds:
    """The ids of single words, which it remembers.

    When they take more than ``REMEMBERED`` bytes, it keeps the words of the last call, which include the frequent ones.
    """

    def __init__(self, tokenizer: Tokenizer):
        # no word holds a line feed, so as a token of its own it shows where the ids of each word end
        self.tokenizer = Tokenizer.from_str(tokenizer.to_str())
        self.tokenizer.add_special_tokens(["\n"])
        self.end = self.tokenizer.token_to_id("\n")
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_list(pa.uint32()))

    def of(self, words: pa.Array) -> pa.Array:
        """The list of ids of each of the distinct ``words``."""
        words = words.cast(pa.large_string())
        place = pc.index_in(words, value_set=self.words)
        new = words.filter(place.is_null())
        place = pc.replace_with_mask(place, place.is_null(), pa.array(len(self.words) + np.arange(len(new)), pa.int32()))
        every = pa.concat_arrays([self.ids, *self._encoded(new)])
        ids = every.take(place)
        if self.words.nbytes + new.nbytes > REMEMBERED:
            self.words, self.ids = words, ids
        else:
            self.words, self.ids = pa.concat_arrays([self.words, new]), every
        return ids

    def _encoded(self, words: pa.Array) -> Iterator[pa.Array]:
        """The lists of ids of ``words``, many words to an array."""
        for at in range(0, len(words), WORDS):
            lines = "\n".join([*words.slice(at, WORDS).to_pylist(), ""])
            ids = np.array(self.tokenizer.encode_batch_fast([lines], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(ids == self.end)
            yield pa.LargeListArray.from_arrays(np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends))


@lru_cache(maxsize=1)
def _loaded(tokenizer_file: str) -> tuple[Tokenizer, WordIds | None]:
    """The tokenizer and, if it encodes word by word, its words, kept for the later tasks of a worker."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return tokenizer, WordIds(tokenizer) if _word_by_word(tokenizer) else None


def encode_texts(texts: pa.Array, tokenizer: Tokenizer, end_id: int = END_ID,
                 known: WordIds | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token ids of each text with ``end_id`` appended, as (ids laid end to end, ids per text) chunks.

    If the tokenizer drops white space and never joins text across it, each
    distinct word is encoded once, as written, and its ids are reused, also by
    later calls that share ``known``.  Otherwise texts are encoded whole.
    """
    texts = pc.fill_null(texts, "")
    if _word_by_word(tokenizer):
        words = pc.ascii_split_whitespace(texts)
        counts = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = words.flatten().dictionary_encode()
        found = (known or WordIds(tokenizer)).of(coded.dictionary)
    else:
        counts, coded = np.ones(len(texts), np.int64), texts.dictionary_encode()
        found = pa.array([np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
                          for text in coded.dictionary.to_pylist()], pa.large_list(pa.uint32()))
    size = np.append(pc.list_value_length(found).to_numpy(zero_copy_only=False), 1)
    ids = np.append(found.flatten().to_numpy(), np.uint32(end_id))
    first = np.cumsum(size) - size
    place = coded.indices.to_numpy()
    ends = np.cumsum(counts)
    at = 0
    while at < len(counts):
        seen = ends[at] - counts[at]
        upto = max(at + 1, int(np.searchsorted(ends, seen + IDS // 4)))
        own = np.insert(place[seen:ends[upto - 1]], ends[at:upto] - seen, len(size) - 1)
        n = size[own]
        per = np.add.reduceat(n, np.cumsum(counts[at:upto] + 1) - counts[at:upto] - 1)
        yield ids[np.repeat(first[own], n) + within(n)], per
        at = upto


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive pieces of ``data`` of the given byte sizes."""
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
    raw = pa.py_buffer(np.ascontiguousarray(data).view(np.uint8))
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), raw]).cast(pa.binary())


def packed_column(tokenizer_file: str, end_id: int, limits: np.ndarray):
    """Struct column with a text's packed ids: data, blocks, patches (see ``packing``) and their number.

    Its field ``place`` is the file of the text's doc_id: how many ``limits``
    are not above it.  It is found here because a second Python function would
    hold a second worker, and that one's memory, for every task.
    """
    kind = pa.struct([("place", pa.int32()), ("data", pa.binary()), ("blocks", pa.binary()), ("patches", pa.binary()),
                      ("ids", pa.int64())])

    def batches(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task owns one core
        tokenizer, known = _loaded(tokenizer_file)
        for doc_ids, texts in columns:
            places = np.searchsorted(limits, pc.fill_null(doc_ids, -2**63).to_numpy(zero_copy_only=False), side="right")
            parts, at = [], 0
            some = slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", TEXT_BYTES)
            for ids, per in chain.from_iterable(encode_texts(rows["text"], tokenizer, end_id, known) for rows in some):
                data, blocks, patches, counts = pack(ids, per)
                starts = np.cumsum(counts) - counts
                of_doc = [np.add.reduceat(blocks[c].astype(np.int64), starts) for c in ("size", "patches")]
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(places[at:at + len(per)], pa.int32()), _binary(data, of_doc[0]), _binary(blocks, counts * BLOCKS.itemsize),
                     _binary(patches, of_doc[1] * PATCHES.itemsize), pa.array(per)], fields=list(kind)))
                at += len(per)
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    return F.arrow_udf(batches, "place int, data binary, blocks binary, patches binary, ids long")(F.col("doc_id"), F.col("text"))


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str | None = None,
                      end_id: int = END_ID) -> DataFrame:
    """Write the token ids of every text in ascending doc_id order; returns the table of files.

    The table has ``file`` (URI), ``start`` (ids in earlier files), ``n_ids``
    and ``n_docs``.  doc_id ranges, found from the ids alone, decide a
    document's file, so texts are encoded once and only packed ids move
    between machines.  A file holds the packed blocks, then the document,
    block and exception tables that index them, then the tables' sizes.

    A null or blank text is a document of just ``end_id``.  Rows without doc_id
    come first; rows that repeat a doc_id are all written, next to each other.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = folder or fresh_folder(spark, "tokens")
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / files for i in range(1, files)]
    bounds = docs.select(F.percentile_approx("doc_id", steps, 100 * files)).first()[0] if steps else None
    limits = np.array(bounds or [], np.int64)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, out, tables = None, None, ([], [], [])
        for rows in batches:
            if not rows.num_rows:
                continue
            if out is None:
                uri, out = open_new(folder, ".ids")
            blocks = rows["blocks"].to_pylist()
            table = np.zeros(rows.num_rows, DOCS)
            table["id"] = pc.fill_null(rows["doc_id"], 0).to_numpy(zero_copy_only=False)
            table["known"] = rows["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            table["blocks"] = [len(b) // BLOCKS.itemsize for b in blocks]
            table["ids"] = rows["ids"].to_numpy()
            out.write(b"".join(rows["data"].to_pylist()))
            for kept, more in zip(tables, (table.tobytes(), b"".join(blocks), b"".join(rows["patches"].to_pylist()))):
                kept.append(more)
        if out is not None:
            footer = [b"".join(t) for t in tables]
            for part in footer:
                out.write(part)
            out.write(np.array([len(t) for t in footer], "<u8").tobytes())
            out.close()
            index = np.frombuffer(footer[0], DOCS)
            yield pa.RecordBatch.from_pydict({
                "file": [uri], "first": [int(uri.rsplit("/", 1)[1].split("-")[0])],
                "n_ids": [int(index["ids"].sum())], "n_docs": [len(index)]})

    packed = docs.select("doc_id", packed_column(tokenizer_file, end_id, limits).alias("packed"))
    written = materialized(packed.select("doc_id", "packed.*").repartitionById(files, "place")
                           .sortWithinPartitions("doc_id", "data").drop("place")
                           .mapInArrow(write, "file string, first long, n_ids long, n_docs long"))
    start, table = 0, []
    for r in sorted(written.collect(), key=lambda r: r.first):  # one row per file
        table.append((r.file, start, r.n_ids, r.n_docs))
        start += r.n_ids
    return spark.createDataFrame(table, "file string, start long, n_ids long, n_docs long")


def read_token_file(uri: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Documents of one file in order, as (document table, their ids laid end to end) chunks."""
    with open_file(uri) as f:
        sizes = np.frombuffer(f.read_at(24, f.size() - 24), "<u8").astype(np.int64)
        footer = f.read_at(int(sizes.sum()), f.size() - 24 - int(sizes.sum()))
        docs = np.frombuffer(footer, DOCS, int(sizes[0]) // DOCS.itemsize)
        blocks = np.frombuffer(footer, BLOCKS, int(sizes[1]) // BLOCKS.itemsize, int(sizes[0]))
        patches = np.frombuffer(footer, PATCHES, -1, int(sizes[0] + sizes[1])) if sizes[2] else np.empty(0, PATCHES)
        block_ends, id_ends = np.cumsum(docs["blocks"].astype(np.int64)), np.cumsum(docs["ids"].astype(np.int64))
        begins = np.concatenate(([0], np.cumsum(blocks["size"].astype(np.int64))))
        patched = np.concatenate(([0], np.cumsum(blocks["patches"].astype(np.int64))))
        at = 0
        while at < len(docs):
            upto = max(at + 1, int(np.searchsorted(id_ends, (id_ends[at - 1] if at else 0) + IDS)))
            i, j = int(block_ends[at - 1]) if at else 0, int(block_ends[upto - 1])
            data = np.frombuffer(f.read_at(int(begins[j] - begins[i]), int(begins[i])), np.uint8)
            yield docs[at:upto], unpack(data, blocks[i:j], patches[patched[i]:patched[j]])
            at = upto


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document in files that ``write_token_files`` wrote.

    Columns doc_id, start (ids of all documents before it) and ids, the binary
    form of little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for uri, start in zip(rows["file"].to_pylist(), rows["start"].to_pylist()):
                for docs, ids in read_token_file(uri):
                    per = docs["ids"].astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs["id"], mask=docs["known"] == 0), pa.array(start + np.cumsum(per) - per),
                         _binary(ids.astype("<u4"), per * 4)], ["doc_id", "start", "ids"])
                    start += int(per.sum())

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("file", "start").repartition(tasks).mapInArrow(read, "doc_id long, start long, ids binary")


def token_index(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write ``docs`` as token files, read them back and describe each document's ids.

    Columns doc_id, start, n_tokens (end id included) and ids_crc32, the
    checksum of the ids as little-endian unsigned 32-bit integers.
    """
    return read_token_files(write_token_files(docs, tokenizer_file)).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def default_tokenizer() -> str:
    """The lower-casing BPE vocabulary with word ends, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document, written to files and described from them."""
    return token_index(documents(spark, base_dir), default_tokenizer())
