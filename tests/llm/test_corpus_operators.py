"""Corpus operators against brute force and exact round trips, on small invented texts."""

from __future__ import annotations

import collections
import hashlib
import itertools
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from sessionkit.llm import (boilerplate, decontaminate, language_model, mixture, packing, quality, seating, secrets,
                            sharding, simhash, token_files, trigrams, warc)

BLANK = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, rank string, n_words string, shard string"


def _texts() -> list[str | None]:
    """Made-up texts: random words, copies, near copies, blank, null and very long ones, a credential."""
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdefgé"), rng.integers(1, 8))) for _ in range(300)]
    make = lambda n: " ".join(rng.choice(words, n))
    long = make(400)
    return [None, "", " \t\n", "One", "x y", *(make(n) for n in (3, 40, 60, 120, 200, 5000)), long, long, long + " end",
            "the same line here\n" + make(80) + "\nthe same line here", "A b c, " * 60, "%%% " * 70,
            make(60) + ' token = "0123456789abcdef0123" ' + make(5), make(20) + "\n" + make(90)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", "r", "w", "s") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").checkpoint()


def _brute_print(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(docs):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [_brute_print(t) for t in _texts()]
    assert [rows[i].fingerprint for i in range(len(prints))] == [f"{p:016x}" for p in prints]
    label = list(range(len(prints)))
    for _ in label:
        label = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert [rows[i].component_id for i in range(len(prints))] == label
    assert simhash.without_near_duplicates(docs).count() == len(set(label))


def test_trie_join_finds_all_links_split_or_whole(spark):
    rng = np.random.default_rng(1)
    keys = np.unique([int(b) ^ sum(1 << int(x) for x in rng.integers(0, 64, rng.integers(0, 4)))
                      for b in rng.integers(0, 2**63, 60, dtype=np.uint64) for _ in range(6)]).astype(np.uint64)
    near = np.bitwise_count(keys[:, None] ^ keys[None, :]) <= 2
    label = np.arange(len(keys))
    for _ in range(10):
        label = np.array([label[row].min() for row in near])
    assert (simhash.linked_sets(keys, 2, [(0, len(keys), 0, len(keys), 63, 0)]) == label).all()
    table = spark.createDataFrame([(int(k),) for k in keys.view(np.int64)], "fp long")
    links = simhash.fingerprint_links(table, 2, task_rows=32).collect()
    root = np.arange(len(keys))
    place = {int(k): i for i, k in enumerate(keys.view(np.int64))}
    simhash._union(root, np.array([place[r.a] for r in links]), np.array([place[r.b] for r in links]))
    assert (root == label).all()


def test_text_counts_match_brute_force(docs):
    for r, text in zip(quality.with_text_counts(docs).orderBy("doc_id").collect(), _texts()):
        words, lines = BLANK.findall(text or ""), [x for x in (text or "").split("\n") if BLANK.search(x)]
        seen = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_votes_separate_good_from_bad_texts(docs):
    patterns = {(1, 1, 1, 1, 1): 900, (0, 1, 1, 0, 1): 50, (1, -1, -1, 1, 1): 40, (1, 1, -1, 1, 1): 30}
    model = quality.fit_votes(patterns)
    assert [model.log_odds(v) > 0 for v in patterns] == [True, True, False, False]
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert quality.good_documents(docs.limit(0)).count() == 0


def test_contamination_matches_brute_force(spark, docs, monkeypatch):
    texts = _texts()
    items = [("a", texts[8]), ("b", "x  Y!"), ("c", None), ("d", "..."), ("e", " ".join(texts[10].split()[100:130]))]
    bench = spark.createDataFrame(items, "item_id string, text string")
    word = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for size in (decontaminate.PASS_BYTES, 300):  # one block, several blocks
        monkeypatch.setattr(decontaminate, "PASS_BYTES", size)
        for r in decontaminate.contamination(docs, bench).collect():
            words, hit, found = word(texts[r.doc_id]), set(), set()
            for name, item in items:
                own = word(item)
                n = min(13, len(own))
                for i in range(len(own) - n + 1 if own else 0):
                    for j in range(len(words) - n + 1):
                        if words[j:j + n] == own[i:i + n]:
                            hit |= set(range(j, j + n))
                            found.add(name)
            assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (
                len(words), len(hit), len(found), bool(hit) and 20 * len(hit) >= len(words))
            assert r.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def test_a_preamble_of_many_items_is_found_once_and_names_them_all(spark):
    preamble = " ".join(f"w{i}" for i in range(40))
    bench = spark.createDataFrame([(f"i{i}", f"{preamble} question {i}") for i in range(2000)], "item_id string, text string")
    passages = decontaminate.Passages([(r.item_id, r.text.encode()) for r in bench.collect()], 13)
    assert len(passages.words) == 28 + 1 + 2000  # inside the preamble, up to "question", and up to each item's number
    texts = spark.createDataFrame([(0, f"so {preamble} end"), (1, "w1 w2"), (2, f"{preamble} question 7")], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in decontaminate.contamination(texts, bench).collect()}
    assert got == {0: (42, 40, 2000), 1: (2, 0, 0), 2: (42, 42, 2000)}
    none = decontaminate.contamination(texts, bench.limit(0)).collect()
    assert {(r.n_hit, r.n_items, r.contaminated) for r in none} == {(0, 0, False)}


def test_mixture_meets_targets_and_reruns_agree(docs):
    rows = mixture.mixture(docs).collect()
    assert sorted(rows) == sorted(mixture.mixture(docs).collect()) and len(rows) == docs.count()
    taken, target = collections.Counter(), {}
    for r in rows:
        assert r.taken in {k * r["size"] for k in range(4)} and r.target <= 3 * r.source_size + 1e-6
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert mixture.mixture(docs.limit(0)).count() == 0
    assert mixture.mixed_documents(docs).columns == docs.columns


def test_sources_of_long_texts_meet_their_target(spark):
    rows = [(i, "word " * (12_000 + i), "a") for i in range(60)] + [(100 + i, "word " * (12_000 + i), "b") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3, "doc_id").checkpoint()
    mixed = mixture.mixture(docs, weights=(0.7, 1.3)).groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    whole = mixture.mixture(docs, weights=(0.7, 1.3)).where("doc_id < 100").agg(F.sum("taken"), F.max("target")).first()
    assert sum(r.taken for r in mixed) == pytest.approx(sum(12_000 + i for i in range(60)) * 2, rel=0.03)
    assert whole[0] == pytest.approx(whole[1], rel=0.03)


def test_packing_returns_every_value():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 5, 1024, 3000, 8])
    values = np.concatenate([rng.integers(0, 2**32, 1), rng.integers(0, 50, 5), rng.integers(5, 49000, 1024),
                             rng.zipf(1.3, 3000) % 2**32, np.full(8, 7)]).astype(np.uint32)
    data, blocks, patches, per = packing.pack(values, lengths)
    assert (packing.unpack(data, blocks, patches) == values).all() and per.tolist() == [1, 1, 1, 3, 1] and len(patches)


def test_token_files_return_the_tokenizers_ids(docs):
    tokenizer, start = token_files.Tokenizer.from_file(token_files.default_tokenizer()), 0
    for r, text in zip(sorted(token_files.token_index(docs, token_files.default_tokenizer()).collect()), _texts()):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_are_encoded_as_written(name):
    # made-up words with separate combining marks, and blanks that some vocabularies keep
    texts = ["T\u0308ur H\u0331a. J\u030c,x W\u030a", "Two  Blanks\n and End.Next ", None, "", " a"]
    tokenizer = token_files.Tokenizer.from_file(token_files.default_tokenizer().replace("word_bpe_49k.json", name))
    chunks = list(token_files.encode_texts(token_files.pa.array(texts), tokenizer))
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    assert np.concatenate([ids for ids, _ in chunks]).tolist() == sum(expected, [])
    assert np.concatenate([per for _, per in chunks]).tolist() == [len(e) for e in expected]


def test_words_in_use_are_encoded_once(monkeypatch):
    tokenizer, encoded = token_files.Tokenizer.from_file(token_files.default_tokenizer()), []
    known = token_files.WordIds(tokenizer)
    encode = known._encoded
    monkeypatch.setattr(known, "_encoded", lambda words: encoded.extend(words.to_pylist()) or encode(words))
    monkeypatch.setattr(token_files, "REMEMBERED", 10)
    for n in range(4):
        text = f"Often used, new{n}\n a<|endoftext|>b \u00a0 T\u0308"
        ids = [i for some, _ in token_files.encode_texts(token_files.pa.array([text]), tokenizer, known=known) for i in some.tolist()]
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [1]
    assert sorted(encoded) == sorted({*text.split(" ")[:2], "new0", "new1", "new2", "new3", "a<|endoftext|>b", "\u00a0", "T\u0308"})


def test_shards_are_exact_and_complete(docs):
    rows = sharding.shuffled_shards(docs, 4, bin_rows=2).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(_texts())))
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_every_communication_matrix_has_its_exact_chance():
    rows, room, runs = [2, 1, 0, 3], np.array([3, 1, 2]), 4_000
    begins, seen = np.cumsum([0, *rows]), collections.Counter()
    for seed in range(runs):
        matrix = np.array([sharding.matrix_row(p, begins, room, seed) for p in range(len(rows))])
        assert (matrix.sum(axis=1) == rows).all() and (matrix.sum(axis=0) == room).all()
        seen[tuple(matrix.ravel().tolist())] += 1
    bins, exact = np.repeat(np.arange(3), room).tolist(), collections.Counter()
    for order in itertools.permutations(bins):
        parts = np.split(np.array(order), begins[1:-1])
        exact[tuple(np.concatenate([np.bincount(p.astype(int), minlength=3) for p in parts]).tolist())] += 1 / 720
    assert seen.keys() == exact.keys()
    assert sum((seen[m] - runs * p) ** 2 / (runs * p) for m, p in exact.items()) < len(exact) + 5 * (2 * len(exact)) ** 0.5


@pytest.mark.parametrize("good, bad, draws", [(5, 3, 4), (40, 2000, 300), (3 * 10**9, 5 * 10**9, 10**9), (65536, 10**11, 10**10)])
def test_draws_from_any_number_follow_one_law(good, bad, draws):
    rng, total = np.random.default_rng(1), good + bad
    drawn = np.array([sharding._inverted(rng, good, bad, draws) for _ in range(4000)], float)
    mean, variance = draws * good / total, draws * good / total * bad / total * (total - draws) / (total - 1)
    assert abs(drawn.mean() - mean) < 5 * (variance / 4000) ** 0.5 and abs(drawn.var() / variance - 1) < 0.15


def test_shared_lines_go_and_others_stay(spark):
    rows = [(i, f"shared by all\nonly {i}\n few \n", f"s{i}") for i in range(6)] + [(6, None, "s1"), (7, "few", None)]
    rows[5] = (5, "shared by all\nonly 5", "s5")
    got = {r.doc_id: r.text for r in boilerplate.without_shared_lines(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=6).collect()}
    assert got[0] == "only 0\n few \n" and got[5] == "only 5" and got[6] is None and got[7] == "few"


def test_secrets_are_found_through_the_index(docs):
    # every value here is invented
    rows = secrets.find_secrets(token_files.pa.array(["my API_KEY: 'abcdefghijkl'", "token=short", None, "AKIA" + "Q" * 16, "é " + "ab12" * 4]),
                                secrets.BASE_RULES)
    assert rows == [[(3, 0, 25)], [], [], [(0, 1, 20)], [(2, 2, 18)]]
    assert trigrams.trigram_query("[0-9a-f]+") is None and trigrams.trigram_query("AKIA[A-Z]+") == ("and", (b"aki", b"kia"))
    assert docs.select(F.size(secrets.secret_spans("text")).alias("n")).where("n > 0").count() == 1


def test_archives_round_trip(spark):
    rows = [(3, "http://a/\r\nx", "same"), (1, None, "same"), (2, "u", None), (5, "u", ""), (4, "u", "é" * 5000)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 5: ("revisit", 2), 4: ("response", None)}
    assert bytes(got[4].payload).decode() == "é" * 5000 and got[3].payload_bytes == 4
    assert warc.read_records(index.where("page_id = 4")).count() == 1


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    rng = np.random.default_rng(3)  # invented texts in which each word nearly decides the next
    def text():
        words = [int(rng.integers(0, 50))]
        while len(words) < 80:
            words.append((words[-1] * 7 + 1) % 50 if rng.random() < 0.8 else int(rng.integers(0, 50)))
        return " ".join(f"w{w}" for w in words)
    rows = [(i, text()) for i in range(200)] + [(200, None), (201, "unseen")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3, "doc_id").checkpoint()
    scored = language_model.score_texts(docs, F.col("doc_id") < 150).collect()
    held = [r for r in scored if r.doc_id >= 150]
    assert len(scored) == 202 and sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert {r.doc_id: (r.n_tokens, r.n_known) for r in held if r.doc_id > 199} == {200: (1, 1), 201: (2, 1)}
    assert all(r.score < 0 and r.train_tokens == 150 * 81 for r in scored)


def test_every_preceding_word_is_a_context_of_its_own(spark):
    filler = " ".join(f"f{i % 500}" for i in range(45_000))  # made-up words; each pair below is a tiny share of all tokens
    rows = [(0, filler)] + [(1 + i, "left one right two") for i in range(2)] + [(3, "left one"), (4, "left two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2, "doc_id").checkpoint()
    pairs = [(5 + i, f"a{i} b{i} " * 2) for i in range(300)] + [(400, "a7 b7"), (401, "a7 b8")]
    docs = docs.union(spark.createDataFrame(pairs, docs.schema)).checkpoint()
    score = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") < 400).collect()}
    assert score[400] > score[401] + 1  # b7 always follows a7, and b8 never does


def test_dealing_occurrences_takes_little_memory_per_token():
    rng = np.random.default_rng(0)  # made-up texts of 500 words each
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 20_000, 500).tolist()) for _ in range(1000)]
    batch = pa.RecordBatch.from_pydict({"row": pa.array(range(1000)), "text": pa.array(texts), "learn": pa.array([True] * 1000)})
    model = language_model.Model(501_000, 20_001, {}, np.array([], np.int64), 0, buckets=4)
    tracemalloc.start()
    try:
        dealt = language_model.deal(batch, model)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert dealt.num_rows == 4 and most < 75 * 501_000


@pytest.mark.parametrize("customers, opening, discount", [(41, 30, 0.7), (200, 300, 0.8), (2000, 1, 0.8), (2000, 30, 0.8), (2000, 300, 0.8)])
def test_table_counts_have_their_exact_mean(customers, opening, discount):
    ways = np.full(customers + 1, -np.inf)
    ways[0], t = 0.0, np.arange(customers + 1)
    for c in range(customers):
        more = np.append(-np.inf, ways[:-1])
        ways = np.logaddexp(np.log(np.maximum(c - discount * t, 1e-300)) + ways, more)
    odds = ways[1:] + t[1:] * np.log(opening)
    odds = np.exp(odds - odds.max()) / np.exp(odds - odds.max()).sum()
    mean = (odds * t[1:]).sum()
    error = np.sqrt((odds * (t[1:] - mean) ** 2).sum() / 20_000)
    drawn = seating.draw_tables(np.full(20_000, customers), np.full(20_000, float(opening)), discount, np.random.default_rng(0))
    assert abs(drawn.mean() - mean) < 5 * error


def test_columns_of_any_name_come_through(spark, scratch):
    names = ["_id", "_low", "_bin", "_overlap", "overlap", "_order", "line", "_shared", "_words", "column 0"]
    rows = [(i, f"made up text {i}\nnext line", f"s{i % 9}", *(f"{n}{i}" for n in names)) for i in range(20)]
    spark.createDataFrame(rows, ", ".join(f"`{n}` {'long' if n == 'doc_id' else 'string'}" for n in ["doc_id", "text", "source", *names])).write.parquet(scratch + "/docs")
    docs, items = spark.read.parquet(scratch + "/docs"), spark.createDataFrame([("a", "other words")], "item_id string, text string")
    for out in (boilerplate.without_shared_lines(docs), quality.with_text_counts(docs), sharding.shuffled_shards(docs, 2),
                decontaminate.without_contaminated(docs, items), mixture.mixed_documents(docs)):
        found = {r.doc_id: tuple(r[n] for n in names) for r in out.collect()}
        assert found and all(found[i] == rows[i][3:] for i in found) and set(docs.columns) <= set(out.columns)


def test_small_sources_end_within_half_a_text_of_their_target(spark):
    rng = np.random.default_rng(7)  # made-up sizes: ten documents a source, some of them much longer than the rest
    rows = [(i, " ".join(["w"] * int(rng.choice([20, 50, 90, 400]))), f"s{i % 6}") for i in range(60)]
    taken = mixture.mixture(spark.createDataFrame(rows, "doc_id long, text string, source string").checkpoint()).collect()
    for source in range(6):
        own = [r for r in taken if r.doc_id % 6 == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2
