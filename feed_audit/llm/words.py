"""Words of whole Arrow text columns as NumPy arrays: bounds, hashes and window hashes.

A word is a run of bytes without ASCII white space (``[^\\x20\\x09-\\x0D]+``). Everything
works on the UTF-8 bytes of many texts at once, so no Python code runs per word, and the
hashes are the same on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Most text bytes that are worked on at once; one longer text is a slice of its own.
SLICE_BYTES = 4_000_000

_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets) for runs of texts of at most ``most`` bytes.

    Nulls are empty texts. ``offsets`` has one entry more than the run has rows.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, n)
        yield first, last, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def space_table() -> np.ndarray:
    """True for the six ASCII white space bytes."""
    table = np.zeros(256, bool)
    table[[9, 10, 11, 12, 13, 32]] = True
    return table


def lower_table() -> np.ndarray:
    """Byte map that turns A-Z into a-z and keeps all else."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def word_bounds(data: np.ndarray, offsets: np.ndarray, is_gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first word of each text) of the words between the bytes in ``is_gap``."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    np.logical_not(is_gap[data], out=inside[1:-1])
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, is_gap: np.ndarray, low: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All words in lower case with one space after each, and where each begins (and the last ends)."""
    at = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    out = np.full(int(at[-1]), 32, np.uint8)
    letters = np.ones(len(out), bool)
    letters[at[1:] - 1] = False
    out[letters] = low[data[~is_gap[data]]]
    return out.tobytes(), at


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    left = ends - starts
    out = mix(left.astype(np.uint64) + np.uint64(_BASES[0]))
    keep = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
    which, at = slice(None), starts
    while len(left):
        out[which] = mix(out[which] * np.uint64(_BASES[1]) ^ (eight[at] & keep[np.minimum(left, 8)]))
        more = left > 8
        if not more.any():
            break
        which = np.flatnonzero(more) if isinstance(which, slice) else which[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def powers(n: int, base: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class SpanHasher:
    """Hashes of any spans of a hash sequence in constant time each, for two independent bases."""

    def __init__(self, hashes: np.ndarray, variant: int = 0) -> None:
        base = _BASES[variant]
        n = len(hashes)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * powers(n, base)[:n], out=self.sums[1:])
        self.back = powers(n + 1, pow(base, -1, 1 << 64))

    def __call__(self, first: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Hash of elements first .. after - 1, for arrays of bounds."""
        return mix((self.sums[after] - self.sums[first]) * self.back[first] + (after - first).astype(np.uint64))
