"""Anchored segments: a cut of texts that sends equal windows of bytes to the same place.

Among the runs of ``ANCHOR`` bytes inside a window, the one with the smallest hash is the window's anchor.
Neighbouring windows mostly share their anchor, and such a series of windows is a segment. Two equal windows
have equal anchors at the same distance, wherever they stand.
"""

from __future__ import annotations

import functools

import numpy as np

ANCHOR = 40
MULTIPLIER = 0x9E3779B97F4A7C15
#: Bytes hashed at a time; a longer text is cut into pieces that overlap.
BYTES_AT_ONCE = 125_000


@functools.cache
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)


@functools.lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    """The powers of ``base`` from 0 on, as numbers that wrap at 64 bits."""
    factors = np.full(size, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def prefix_sums(raw: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any run of bytes follows in constant time."""
    size = 1 << max(12, len(raw).bit_length())
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_byte_codes()[raw] * powers(MULTIPLIER, size)[:len(raw)], out=sums[1:])
    return sums


def run_hash(sums: np.ndarray, starts, ends) -> np.ndarray:
    """64-bit hashes of the runs [start, end); equal runs have equal hashes."""
    size = 1 << max(12, (len(sums) - 1).bit_length())
    inverse = powers(pow(MULTIPLIER, -1, 2**64), size)
    hashes = (sums[ends] - sums[starts]) * inverse[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def _smallest_in(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, by doubling."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[:len(values) - (width - have)], values[width - have:]) if width > have else values


def segments(texts: list[bytes], window: int) -> dict[str, np.ndarray]:
    """Every segment of the texts, as columns.

    ``text`` is the text's number, ``start`` the segment's first byte in it, ``windows`` how many windows start
    there and after it, ``before`` the distance from the start to the anchor, ``anchor`` the anchor's hash and
    ``content`` the hash of all bytes of the segment. Texts shorter than a window have none.
    """
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    raw = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(raw) < window:
        return {k: np.zeros(0, dtype=np.int64) for k in ("text", "start", "windows", "before", "anchor", "content")}
    sums = prefix_sums(raw)
    at = np.arange(len(raw) - ANCHOR + 1)
    hashes = run_hash(sums, at, at + ANCHOR)
    # the upper half orders by hash and the lower half by place, so that the leftmost of equal runs is the anchor
    order = hashes >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    anchors = (_smallest_in(order, window - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    first, last = text_of[:len(anchors)], text_of[window - 1:]
    new = np.ones(len(anchors), dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (first[1:] != first[:-1]) | (last[1:] != last[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(anchors)))
    whole = first[starts] == last[starts]  # a window that runs on into the next text belongs to none
    starts, counts = starts[whole], counts[whole]
    text = text_of[starts]
    return {"text": text, "start": starts - (np.cumsum(sizes) - sizes)[text], "windows": counts,
            "before": anchors[starts] - starts, "anchor": hashes[anchors[starts]].view(np.int64),
            "content": run_hash(sums, starts, starts + counts + window - 1).view(np.int64)}


def in_chunks(texts, window: int):
    """(rows, offsets, pieces) of about ``BYTES_AT_ONCE`` bytes: each piece's text and its place there.

    Pieces of one text overlap by a byte less than a window, so that every window lies in exactly one of them.
    """
    rows, offsets, pieces, size = [], [], [], 0
    for row, text in enumerate(texts):
        for offset in range(0, max(1, len(text) - window + 1), BYTES_AT_ONCE):
            rows.append(row)
            offsets.append(offset)
            pieces.append(text[offset:offset + BYTES_AT_ONCE + window - 1])
            size += len(pieces[-1])
            if size >= BYTES_AT_ONCE:
                yield np.array(rows), np.array(offsets), pieces
                rows, offsets, pieces, size = [], [], [], 0
    if pieces:
        yield np.array(rows), np.array(offsets), pieces
