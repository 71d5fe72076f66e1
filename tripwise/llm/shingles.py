"""Sets of word shingles as 64-bit hashes, a whole Arrow batch of texts at a time.

Words are runs of anything but space and the control characters TAB to CR,
with A-Z lower-cased.  A text's set holds the distinct hashes of its runs of
``width`` consecutive words; a text with fewer words has its whole word
sequence as one element, and a text without words has the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tripwise.session import ship_by_value

ship_by_value(__name__)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_RANDOM = np.random.Generator(np.random.PCG64(20190101))
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_STEP = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

#: Texts are hashed in runs of about so many bytes, which bounds the memory beside one long text.
CHUNK_BYTES = 2_000_000


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = down = _powers(1, 1)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts between ``bounds``, and the first word of each text."""
    space = np.ones(len(data) + 1, bool)
    space[1:] = _SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds[:-1]] = True
    inside = ~space[1:]
    starts = np.flatnonzero(inside & (space[:-1] | first[:-1]))
    last = np.append(~inside[1:], True) | first[1:]
    last[-1:] = True
    ends = np.flatnonzero(inside & last) + 1
    up, down = _Powers.of(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, bounds)


def _sets(data: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    words, firsts = _word_hashes(data, bounds)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs += words[k : k + len(runs)] * _STEP[k]
    runs = mix(runs)
    for a, b in zip(firsts[:-1], firsts[1:]):
        if b - a >= width:
            found = np.sort(runs[a : b - width + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        elif b > a:
            yield mix((words[a:b] * _STEP[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
        else:
            yield runs[:0]


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        to = min(to, len(texts))
        bounds = offsets[at : to + 1] - offsets[at]
        yield from _sets(data[offsets[at] : offsets[to]], bounds, width)
        at = to
