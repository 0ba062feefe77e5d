"""Words of a text as 64-bit hashes, computed with numpy over its UTF-8 bytes.

A word's hash is a polynomial of its bytes, taken from running sums over the
whole text, so no Python code runs per word.  Equal words have equal hashes
in every process; different words collide with a chance near 2^-64."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

PIECE_BYTES = 1 << 20
SHINGLE_WORDS = 5
GROUP_CHARS = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def power(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return power(_BASE), power(_INVERSE)


class ByteHasher:
    """Hashes of any byte ranges of one text."""

    def __init__(self, data: np.ndarray):
        size = PIECE_BYTES
        while size <= len(data):
            size *= 2
        power, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * power[:len(data)], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def word_bounds(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes for which ``inside`` (by byte value) is true."""
    flags = np.zeros(len(data) + 2, np.int8)
    flags[1:-1] = inside[data]
    edges = np.flatnonzero(np.diff(flags))
    return edges[::2], edges[1::2]


def pieces(data: bytes) -> list[bytes]:
    """Cut long texts at blanks, so that working arrays stay small."""
    out, at = [], 0
    while len(data) - at > PIECE_BYTES:
        cut = max(data.rfind(b" ", at + 1, at + PIECE_BYTES), data.rfind(b"\n", at + 1, at + PIECE_BYTES))
        if cut < 0:
            break
        out.append(data[at:cut])
        at = cut
    return [*out, data[at:]]


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of the text, with A-Z in lower case; words are runs
    of anything but ASCII white space."""
    found = []
    for piece in pieces((text or "").encode("utf-8", "surrogatepass").lower()):
        data = np.frombuffer(piece, np.uint8)
        starts, ends = word_bounds(data, ~_SPACE)
        found.append(ByteHasher(data).ranges(starts, ends))
    return found[0] if len(found) == 1 else np.concatenate(found)


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.  A text of fewer
    words has its whole word sequence as the only one, a text without words none."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = min(width, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + words[i:len(words) - n + 1 + i]
    found = np.sort(mix(total))
    return found[np.append(True, found[1:] != found[:-1])]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``starts``, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def text_groups(texts: list[str | None], chars: int | None = None) -> Iterator[range]:
    """Ranges of texts of at most so many characters together, single long texts aside."""
    chars = chars or GROUP_CHARS
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > chars:
            yield range(start, i)
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield range(start, len(texts))
