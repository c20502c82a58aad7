"""Words of many texts at once: byte spans and 64-bit hashes, found with numpy.

The texts of one Arrow column are laid end to end in one byte buffer, each followed by a line
break, so that no word reaches from one text into the next. UTF-8 bytes of characters outside
ASCII are all 0x80 or above, which lets every word rule below be a table over single bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one longer text is still handled whole.
SLICE_BYTES = 2 << 20
_HASH_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_class(*separators: range) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for span in separators:
        table[list(span)] = False
    return table


#: Everything but blanks and ASCII line and tab controls.
NOT_BLANK = _byte_class(range(0x20, 0x21), range(0x09, 0x0E))
#: ASCII digits, lower-case letters and every character outside ASCII. Upper-case letters count
#: as their lower-case ones.
ALPHANUMERIC = _byte_class(range(0x00, 0x30), range(0x3A, 0x41), range(0x5B, 0x61), range(0x7B, 0x80))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so that their order is a random one."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWERED_VALUES = _BYTE_VALUES[LOWER]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = [_powers(_BASE, 1), _powers(_INVERSE, 1)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < n:
        size = max(n, _HASH_BYTES + 4096)
        _POWERS[:] = _powers(_BASE, size), _powers(_INVERSE, size)
    return _POWERS[0][:n], _POWERS[1]


@dataclass
class Words:
    """Words of the texts of one slice: text ``d`` has the words ``bounds[d]`` to ``bounds[d + 1]``."""

    buffer: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word's bytes, A-Z taken as a-z if ``lower``."""
        return span_hashes(self.buffer, self.starts, self.ends, lower)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` of about ``most`` bytes each, one row at least."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield first, last
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, a line break behind each, and where each text begins (null: empty)."""
    kind = pa.large_string()
    ended = (pc.fill_null(texts, "").cast(kind), pa.scalar("\n", kind), pa.scalar("", kind))
    joined = pc.binary_join_element_wise(*ended)
    joined = joined.combine_chunks() if isinstance(joined, pa.ChunkedArray) else joined
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[joined.offset : joined.offset + len(joined) + 1]
    buffer = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return buffer[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Spans of the longest runs of ``word_bytes`` in each text."""
    buffer, offsets = text_bytes(texts)
    inside = (word_bytes[LOWER])[buffer].view(np.int8)
    edges = np.flatnonzero(np.diff(inside, prepend=np.int8(0)))
    starts, ends = edges[0::2], edges[1::2]
    return Words(buffer, offsets, starts, ends, np.searchsorted(starts, offsets))


def running_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For spans of ``values`` in order of their start, sums that depend on the order in the span.

    Each is a difference of one running polynomial, which is taken over blocks of spans so that
    its tables stay small.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + _HASH_BYTES, side="right")))
        size = int(ends[last - 1] - begin)
        powers, inverses = _power_tables(size + 1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(values[begin : begin + size] * powers[:size], out=sums[1:], dtype=np.uint64)
        a, b = starts[first:last] - begin, ends[first:last] - begin
        out[first:last] = (sums[b] - sums[a]) * inverses[a]
        first = last
    return out


def span_hashes(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hashes of byte spans in order of their start."""
    values = _LOWERED_VALUES if lower else _BYTE_VALUES
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _HASH_BYTES, side="right")))
        begin, end = starts[first], ends[last - 1]
        out[first:last] = running_hashes(values[buffer[begin:end]], starts[first:last] - begin, ends[first:last] - begin)
        first = last
    return mix(out)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` values; its position is that of its first value."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total += hashes[k : k + n] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    return mix(total)
