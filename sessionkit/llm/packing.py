"""Patched frame-of-reference coding of unsigned 32-bit integers.

Sequences are cut into blocks of up to ``BLOCK`` values.  A block stores its
minimum, the differences to it in ``width`` bits each, and a list of
exceptions: the high bits of the differences that need more.  The width is
the one that holds the share ``FIT`` of the block's values.  Blocks are padded
to eight values, so each begins at a byte.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
FIT = 0.99
#: Blocks coded at a time, which bounds the memory that a very long sequence takes.
GROUP = 256
#: One entry per block: values, minimum, bits per difference, exceptions, packed bytes.
BLOCKS = np.dtype([("n", "<u2"), ("least", "<u4"), ("width", "u1"), ("patches", "<u2"), ("size", "<u4")])
#: One entry per exception: its place in the block and the bits above ``width``.
PATCHES = np.dtype([("at", "<u2"), ("high", "<u4")])


def within(lengths: np.ndarray) -> np.ndarray:
    """0..n-1 for each length n, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


def pack(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Encode sequences of the given ``lengths`` (all above zero) laid end to end.

    Returns the packed bytes, the block table, the exceptions and the number
    of blocks of each sequence.
    """
    per = -(-lengths // BLOCK)
    nth = within(per)
    sizes = np.minimum(np.repeat(lengths, per) - nth * BLOCK, BLOCK)
    ends = np.concatenate(([0], np.cumsum(sizes)))
    groups = [_pack_blocks(values[ends[i]:ends[min(i + GROUP, len(sizes))]], sizes[i:i + GROUP])
              for i in range(0, len(sizes), GROUP)]
    return *(np.concatenate(part) for part in zip(*groups)), per


def _pack_blocks(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed bytes, block table and exceptions of blocks with the given numbers of values."""
    blocks = np.zeros(len(sizes), BLOCKS)
    starts = np.cumsum(sizes) - sizes
    least = np.minimum.reduceat(values, starts)
    of = np.repeat(np.arange(len(sizes)), sizes)
    above = values - least[of]
    bits = np.frexp(above.astype(np.float64))[1]
    fitting = np.bincount(of * 33 + bits, minlength=len(sizes) * 33).reshape(-1, 33).cumsum(axis=1)
    width = np.argmax(fitting >= np.ceil(FIT * sizes)[:, None], axis=1)
    over = np.flatnonzero(bits > width[of])
    patches = np.zeros(len(over), PATCHES)
    patches["at"], patches["high"] = over - starts[of[over]], above[over] >> width[of[over]].astype(np.uint32)
    padded = -(-sizes // 8) * 8
    blocks["n"], blocks["least"], blocks["width"], blocks["size"] = sizes, least, width, padded * width // 8
    blocks["patches"] = np.bincount(of[over], minlength=len(sizes))
    room = np.zeros(padded.sum(), "<u4")
    room[np.repeat(np.cumsum(padded) - padded, sizes) + within(sizes)] = above
    out = np.empty(int(blocks["size"].sum(dtype=np.int64)), np.uint8)
    for w, places, spots in _by_width(blocks):
        low = np.unpackbits(room[places].view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :w]
        out[spots] = np.packbits(low.ravel(), bitorder="little")
    return out, blocks, patches


def unpack(packed: np.ndarray, blocks: np.ndarray, patches: np.ndarray) -> np.ndarray:
    """The values of consecutive blocks."""
    begins, firsts, patched = (np.concatenate(([0], np.cumsum(blocks[c], dtype=np.int64))) for c in ("size", "n", "patches"))
    values = np.empty(firsts[-1], np.uint32)
    for i in range(0, len(blocks), GROUP):
        j = min(i + GROUP, len(blocks))
        values[firsts[i]:firsts[j]] = _unpack_blocks(packed[begins[i]:begins[j]], blocks[i:j], patches[patched[i]:patched[j]])
    return values


def _unpack_blocks(packed: np.ndarray, blocks: np.ndarray, patches: np.ndarray) -> np.ndarray:
    """``unpack`` for a few blocks."""
    sizes = blocks["n"].astype(np.int64)
    padded = -(-sizes // 8) * 8
    room = np.zeros(padded.sum(), "<u4")
    for w, places, spots in _by_width(blocks):
        full = np.zeros((len(places), 32), np.uint8)
        full[:, :w] = np.unpackbits(packed[spots], bitorder="little").reshape(-1, w)
        room[places] = np.packbits(full, axis=1, bitorder="little").view("<u4").ravel()
    begin = np.cumsum(padded) - padded
    of = np.repeat(np.arange(len(blocks)), blocks["patches"])
    room[begin[of] + patches["at"]] |= patches["high"] << blocks["width"][of].astype(np.uint32)
    return room[np.repeat(begin, sizes) + within(sizes)] + np.repeat(blocks["least"], sizes)


def _by_width(blocks: np.ndarray):
    """For each width in use: the places of its padded values and of its packed bytes."""
    padded = -(-blocks["n"].astype(np.int64) // 8) * 8
    size = blocks["size"].astype(np.int64)
    begin, first = np.cumsum(padded) - padded, np.cumsum(size) - size
    for w in np.unique(blocks["width"]):
        if w:
            on = blocks["width"] == w
            yield (int(w), np.repeat(begin[on], padded[on]) + within(padded[on]),
                   np.repeat(first[on], size[on]) + within(size[on]))
