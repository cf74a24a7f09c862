"""Wu-Manber search for many strings at once, run on many places of a text together."""

from __future__ import annotations

import numpy as np

#: Length classes of the searched strings; each class has its own tables, so short strings do not
#: shorten the jumps of long ones.
CLASSES = (0, 16, 48)
BLOCK = 8


def blocks_at(buffer: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` (up to 8) bytes at each place as one number."""
    found = buffer[places]
    whole = found.astype(np.uint64)
    for i in range(1, size):
        whole |= buffer[places + i].astype(np.uint64) << np.uint64(8 * i)
    return whole


class _Tables:
    """Shift table and suffix buckets of strings given as places in ``text``."""

    def __init__(self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ids: np.ndarray):
        self.reach = int(lengths.min())
        self.block = min(BLOCK, self.reach)
        jumps = self.reach - self.block
        self.bits = min(24, 8 + int(np.ceil(np.log2(len(starts) * (jumps + 1) + 1))))
        self.shift = np.full(1 << self.bits, jumps + 1, np.int32)
        for at in range(jumps + 1):  # later places overwrite with smaller jumps
            suffix = blocks_at(text, starts + at, self.block)
            self.shift[self.slot(suffix)] = jumps - at
        order = np.argsort(suffix)
        self.suffixes, self.starts, self.lengths, self.ids = (x[order] for x in (suffix, starts, lengths, ids))

    def slot(self, blocks: np.ndarray) -> np.ndarray:
        return (blocks * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)


class MultiSearch:
    """Finds every occurrence of ``text[start:start + length]`` for the given starts and lengths."""

    def __init__(self, text: bytes, starts: np.ndarray, lengths: np.ndarray):
        self.text = text
        raw = np.frombuffer(text + bytes(BLOCK), np.uint8)
        of = np.searchsorted(CLASSES, lengths, side="right")
        self.tables = [_Tables(raw, starts[of == c], lengths[of == c], np.flatnonzero(of == c)) for c in np.unique(of)]

    def search(self, text: bytes, lane: int = 1024) -> tuple[np.ndarray, np.ndarray]:
        """(places in ``text``, string numbers) of all occurrences.

        The text is cut into lanes whose reading points advance together, each
        by the jump its own block allows; a lane may read past its end.
        """
        raw = np.frombuffer(text + bytes(BLOCK), np.uint8)
        places, strings = [], []
        for t in self.tables:
            at = np.arange(0, max(0, len(text) - t.reach + 1), lane)
            ends = np.minimum(at + lane, len(text) - t.reach + 1)
            while len(at):
                block = blocks_at(raw, at + (t.reach - t.block), t.block)
                jump = t.shift[t.slot(block)]
                hit = jump == 0
                if hit.any():
                    first = np.searchsorted(t.suffixes, block[hit], side="left")
                    count = np.searchsorted(t.suffixes, block[hit], side="right") - first
                    for place, i, n in zip(at[hit][count > 0].tolist(), first[count > 0].tolist(), count[count > 0].tolist()):
                        for k in range(i, i + n):
                            start, length = int(t.starts[k]), int(t.lengths[k])
                            if text[place:place + length] == self.text[start:start + length]:
                                places.append(place)
                                strings.append(int(t.ids[k]))
                at = at + np.maximum(jump, 1)
                going = at < ends
                at, ends = at[going], ends[going]
        return np.array(places, np.int64), np.array(strings, np.int64)
