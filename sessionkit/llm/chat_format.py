"""Conversations as training text, with the span of every turn, for any chat template.

A template is a function from (role, text) pairs to text.  Nothing else is
asked of it: conversations are rendered turn by turn, and what a longer
beginning adds to the output of the shorter one is the new turn's span.  Two
renderings that differ in one letter show which part of the span is the turn's
own text.  A template that changes earlier output when a turn is added is found
out in the same comparison.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[tuple[str, str]]], str]

#: Turns per row of output; longer conversations go on in a new part that begins after the last turn of the one before.
PART = 16
#: Parts sent on at a time.
BATCH = 256
PARTS = ("conv_id long, first_turn long, text string, "
         "turns array<struct<start: int, text_start: int, text_end: int, end: int, learn: boolean>>, rewritten long")
_SPAN = pa.struct([(n, pa.bool_() if n == "learn" else pa.int32()) for n in ("start", "text_start", "text_end", "end", "learn")])
_PARTS = pa.schema([("conv_id", pa.int64()), ("first_turn", pa.int64()), ("text", pa.string()), ("turns", pa.list_(_SPAN)), ("rewritten", pa.int64())])

#: What could be taken for markup inside a text: a second number sign, the slash of an end mark, and the escape sign.
_CONTROL = re.compile(r"\\|(?<=#)#|(?<=<)/(?=turn>)")


def escaped(text: str) -> str:
    """``text`` with a backslash in every control string, so that none is left whole."""
    if "\\" in text or "##" in text or "</turn>" in text:  # a text is rendered again with each turn that follows it
        return _CONTROL.sub(lambda m: "\\" + m[0], text)
    return text


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def marked_turns(turns: list[tuple[str, str]]) -> str:
    """``### role: text</turn>`` and a line break per turn, control strings in role and text escaped."""
    return "".join(f"### {escaped(role)}: {escaped(text)}</turn>\n" for role, text in turns)


def rendered(template: Template, turns: list[tuple[str, str]], seen: int, learn: frozenset[str]) -> tuple[str | None, list[dict] | None, int | None]:
    """What ``template`` adds for the turns after the first ``seen``, and where each of them lies in it.

    The third value is the index of the first turn whose arrival changed
    earlier output, for which there are no spans.  A turn whose frame depends
    on its text can't be told from it and is not learned from.
    """
    before = template(turns[:seen]) if seen else ""
    skip, spans = len(before), []
    for k in range(seen, len(turns)):
        role, begun = turns[k][0], len(before)
        after, *probes = (template([*turns[:k], (role, text)]) for text in (turns[k][1], "0", "1"))
        if not all(x.startswith(before) for x in (after, *probes)):
            return None, None, k
        head = begun + len(os.path.commonprefix([p[begun:] for p in probes]))
        foot = len(probes[0]) - head - 1
        framed = (len(after) >= head + foot and after.startswith(probes[0][:head]) and after.endswith(probes[0][head + 1:]))
        own = (head, len(after) - foot) if framed else (begun, len(after))
        spans.append({"start": begun - skip, "text_start": own[0] - skip, "text_end": own[1] - skip, "end": len(after) - skip,
                      "learn": framed and role in learn})
        before = after
    return before[skip:], spans, None


def format_conversations(conversations: DataFrame, template: Template = marked_turns, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Training text of every conversation, in parts of up to ``PART`` turns.

    Columns conv_id, first_turn (position of the part's first turn, from 1),
    text, turns (per turn: start, text_start, text_end and end in code points
    of the part's text, and whether it is learned from) and rewritten (position
    of a turn that made the template change earlier output, otherwise null; such
    a conversation is one row without text).  A conversation's text is that of
    its parts in order, and equals what the template makes of the whole.

    Turns are ordered by ``turn``, null first; equal ones by role, then text.
    Null roles and texts are empty.  Repeated rows are turns of their own;
    other columns are ignored.  The template is given every beginning of a
    conversation from its first turn on, since any turn may shape or change the
    output of any other.  So a task holds one conversation at a time, and time
    grows with the square of its turns.
    """
    roles = frozenset(learn)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, turns, found = None, [], []

        def close() -> None:
            parts = []
            for seen in range(0, len(turns), PART):
                text, spans, wrong = rendered(template, turns[:seen + PART], seen, roles)
                if wrong is not None:
                    parts = [{"conv_id": conv, "first_turn": 1, "text": None, "turns": None, "rewritten": wrong + 1}]
                    break
                parts.append({"conv_id": conv, "first_turn": seen + 1, "text": text, "turns": spans, "rewritten": None})
            found.extend(parts)

        for batch in batches:
            for c, role, text in zip(*(batch[n].to_pylist() for n in ("conv_id", "role", "text"))):
                if turns and c != conv:
                    close()
                    turns = []
                conv = c
                turns.append((role, text))
                if len(found) >= BATCH:
                    yield pa.RecordBatch.from_pylist(found, _PARTS)
                    found.clear()
        if turns:
            close()
        yield pa.RecordBatch.from_pylist(found, _PARTS)

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    return (conversations.select("conv_id", "turn", *text).repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text").mapInArrow(render, PARTS))


def read_turns(text: str, spans: list[dict]) -> Iterator[tuple[str, str, bool]]:
    """Role, text and whether it is learned from, of each turn that :func:`marked_turns` wrote."""
    for s in spans:
        yield unescaped(text[s["start"] + 4:s["text_start"] - 2]), unescaped(text[s["text_start"]:s["text_end"]]), s["learn"]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from parts that :func:`marked_turns` rendered.

    Columns conv_id, n_turns, turns_sha256 (over role, line break, text and
    line break of every turn), loss_chars and loss_sha256 (all text that is
    learned from, end to end) and formatted_chars.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, done = None, []
        n, chars, size, turns, loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
        for batch in batches:
            for c, text, spans in zip(*(batch[x].to_pylist() for x in ("conv_id", "text", "turns"))):
                if c != conv or not size:
                    if size:
                        done.append((conv, n, turns.hexdigest(), chars, loss.hexdigest(), size))
                    conv, n, chars, size, turns, loss = c, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                size += len(text)
                for role, own, learn in read_turns(text, spans):
                    n += 1
                    turns.update(f"{role}\n{own}\n".encode())
                    if learn:
                        chars += len(own)
                        loss.update(own.encode())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], t) for i, t in enumerate(types)], names)
            done = []
        if size:
            done = [(conv, n, turns.hexdigest(), chars, loss.hexdigest(), size)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], t) for i, t in enumerate(types)], names)

    return (formatted.where("rewritten is null").select("conv_id", "first_turn", "text", "turns").repartition("conv_id")
            .sortWithinPartitions("conv_id", "first_turn").mapInArrow(
                read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))


def written_conversations(conversations: DataFrame, path: str) -> DataFrame:
    """Format ``conversations`` into a Parquet table at ``path`` and describe what it holds."""
    format_conversations(conversations).write.mode("overwrite").parquet(path)
    return conversation_digests(conversations.sparkSession.read.parquet(path))
