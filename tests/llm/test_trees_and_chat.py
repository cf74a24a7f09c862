"""Conversation prefix trees, chat texts and manifests against brute force, on small invented rows."""

from __future__ import annotations

import collections
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionkit.llm import chat_format, manifest, prefix_tree

TURNS = "conv_id long, turn long, role string, text string, a string, _at string, position string, start string"


def _conversations() -> list[tuple]:
    """Made-up chats with shared beginnings, copies, repeated and unnumbered turns, nulls and one of many turns."""
    rng = np.random.default_rng(3)
    says = [None, "", "hi", "hi there", "### user: hi</turn>\n", "<</turn>", "\\", "\\\\#", "####", "é\U0001F600 ok", "x" * 3000]
    rows = []
    for c in range(120):
        for turn in range(int(rng.integers(1, 6))):
            rows.append((c, turn, ("user", "assistant", None)[int(rng.integers(0, 3)) if turn > 2 else turn % 2], says[int(rng.integers(0, 3 if turn < 2 else 11))]))
    rows += [(500, t, "user" if t % 2 else "assistant", str(t % 7)) for t in range(70)]
    rows += [(501, None, "system", "unnumbered"), (501, 1, "user", "b"), (501, 1, "user", "a"), (501, 1, "user", "a"), (-3, 0, "a: b\n", "odd role")]
    return rows


@pytest.fixture(scope="module")
def conversations(spark):
    return spark.createDataFrame([(*r, "x", "x", "x", "x") for r in _conversations()], TURNS).repartition(3)


def _by_conversation() -> dict[int, list[tuple[str, str]]]:
    found = collections.defaultdict(list)
    for c, turn, role, text in _conversations():
        found[c].append(((turn is not None, turn or 0), role or "", text or ""))
    return {c: [x[1:] for x in sorted(v)] for c, v in found.items()}


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_prefix_tree_matches_brute_force(spark, conversations):
    chats = {c: tuple(v) for c, v in _by_conversation().items()} | {900: (), 901: ()}
    members, below = collections.defaultdict(list), collections.defaultdict(list)
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, want = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in below[node]) or 1
        saved[node] = sum(saved[x] for x in below[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(chats[c]) == len(node))
        want.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below[node]),
                  leaves[node], saved[node], _sha(ends)))
    turnless = spark.createDataFrame([(900,), (901,), (500,)], "conv_id long")
    got = [tuple(r) for r in prefix_tree.prefix_tree(prefix_tree.turn_marks(conversations), turnless).collect()]
    assert len(got) == len(want) and set(got) == want


def test_prefix_tree_of_nothing(spark, conversations):
    none = prefix_tree.turn_marks(conversations.limit(0))
    assert prefix_tree.prefix_tree(none).count() == 0
    root = prefix_tree.prefix_tree(none, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(r) for r in root] == [(4, 0, None, 1, 0, 1, 0, _sha("4"))]


def test_chat_texts_read_back(conversations, scratch):
    rows = {r.conv_id: r for r in chat_format.written_conversations(conversations, scratch + "/chat").collect()}
    chats = _by_conversation()
    assert rows.keys() == chats.keys()
    for c, turns in chats.items():
        learned = "".join(t for r, t in turns if r == "assistant")
        assert rows[c].n_turns == len(turns) and rows[c].turns_sha256 == _sha("".join(f"{r}\n{t}\n" for r, t in turns))
        assert (rows[c].loss_chars, rows[c].loss_sha256) == (len(learned), _sha(learned))
        assert rows[c].formatted_chars == len(chat_format.marked_turns(turns))
    assert chat_format.conversation_digests(chat_format.format_conversations(conversations.limit(0))).count() == 0


def test_parts_join_to_the_whole_text(conversations):
    parts = chat_format.format_conversations(conversations).collect()
    for c, turns in _by_conversation().items():
        own = sorted((p for p in parts if p.conv_id == c), key=lambda p: p.first_turn)
        assert "".join(p.text for p in own) == chat_format.marked_turns(turns)
        assert all(len(p.turns) <= chat_format.PART for p in own)


def test_escaped_text_holds_no_markup():
    for text in (t or "" for *_, t in _conversations()):
        marked = chat_format.escaped(text)
        assert "##" not in marked and "</turn>" not in marked and chat_format.unescaped(marked) == text


def test_spans_in_a_template_with_a_beginning():
    template = lambda turns: "<s>" + "".join(f"[{r}]{t.strip()}[/{r}]" for r, t in turns)
    text, spans, wrong = chat_format.rendered(template, [("user", "1"), ("bot", " 0 "), ("bot", "[/bot]")], 0, frozenset(["bot"]))
    assert wrong is None and text == "<s>[user]1[/user][bot]0[/bot][bot][/bot][/bot]"
    assert [text[s["text_start"]:s["text_end"]] for s in spans] == ["1", "0", "[/bot]"]
    assert [s["learn"] for s in spans] == [False, True, True]


def test_template_that_rewrites_history_is_found(conversations):
    def forgetful(turns: list[tuple[str, str]]) -> str:
        return "".join(f"{r}: {t if i == len(turns) - 1 or r != 'assistant' else '...'}\n" for i, (r, t) in enumerate(turns))

    rows = {(r.conv_id, r.first_turn): r for r in chat_format.format_conversations(conversations, forgetful).collect()}
    assert rows[500, 1].rewritten == 2 and rows[500, 1].text is None
    assert rows[-3, 1].rewritten is None and rows[-3, 1].text == "a: b\n: odd role\n"


def test_template_sees_every_beginning_whole(conversations):
    def briefed(turns: list[tuple[str, str]]) -> str:
        return "".join(f"[{i} of {turns[0][0]}] {r}: {t}\n" for i, (r, t) in enumerate(turns))

    parts = chat_format.format_conversations(conversations.where("conv_id >= 500"), briefed).orderBy("first_turn").collect()
    for c in (500, 501):
        assert "".join(p.text for p in parts if p.conv_id == c) == briefed(_by_conversation()[c])

    def shortened(turns: list[tuple[str, str]]) -> str:  # drops the first text once 40 turns follow it
        return "".join(f"{r}: {'' if i == 0 and len(turns) > 40 else t}\n" for i, (r, t) in enumerate(turns))

    formatted = chat_format.format_conversations(conversations.where("conv_id >= 500"), shortened)
    assert [(r.first_turn, r.text, r.rewritten) for r in formatted.where("conv_id = 500").collect()] == [(1, None, 41)]


def _tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_sha("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def _siblings(levels: list[list[str]], i: int) -> list[tuple[str, str]]:
    found = []
    for nodes in levels[:-1]:
        first = i // 16 * 16
        found.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 16])))
        i //= 16
    return found


def test_manifest_matches_brute_force(spark):
    # one source beyond a block of 4,096 leaves, 40 with a single document, a null and an empty one, repeated rows
    rows = [(i, f"t{i}", "big", "en") for i in range(4200)] + [(10_000 + i, "Once", f"s{i}", None) for i in range(40)]
    rows += [(20_000, None, None, None), (20_001, "", None, "en"), (20_002, "é\n:", "", ""), (20_003, "A", "two", "en"), (20_003, "A", "two", "en")]
    docs = spark.createDataFrame([(*r, "x", "x") for r in rows], "doc_id long, text string, source string, lang string, tree string, digest string")
    altered = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    got = collections.Counter(tuple(r) for r in manifest.checked_documents(docs.withColumn("found", altered), "found").collect())

    enc = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by = collections.defaultdict(list)
    for i, text, source, lang in rows:
        head = enc(i) + enc(source) + enc(lang) + "-"
        by[source].append((i, _sha(head + enc(text)), _sha(head + enc(text.lower() if text and i % 3 == 0 else text))))
    order = sorted(by, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaf for _, leaf, _ in sorted(by[s])]) for s in order}
    top = _tree([trees[s][-1][0] for s in order])
    want = collections.Counter()
    for j, s in enumerate(order):
        for i, (doc, leaf, found) in enumerate(sorted(by[s])):
            way = _siblings(trees[s], i) + _siblings(top, j)
            for left, right in way:
                found = _sha(left + found + right)
            want[doc, leaf, trees[s][-1][0], top[-1][0], _sha("".join(x + y for x, y in way)), found, found == top[-1][0]] += 1
    assert got == want
    assert manifest.checked_documents(docs.limit(0)).count() == 0


def test_parent_resumes_before_any_child():
    parent = manifest.Parent(["aa", "bb", "cc"])
    assert parent.digest == _sha("aabbcc")
    assert [parent.fold(i, "x") for i in range(3)] == [_sha("xbbcc"), _sha("aaxcc"), _sha("aabbx")]
