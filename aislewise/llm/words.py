"""Word hashes of whole texts, computed on Arrow string buffers with numpy.

Operators that compare word runs (near-duplicate detection, benchmark
look-up) need a 64-bit number for every word of every text.  Splitting texts
into Python strings would dominate their cost, so the words are found and
hashed on the bytes of an Arrow column, several thousand texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000

_rng = np.random.default_rng(20_011)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[str, np.ndarray] = {}


def separators(characters) -> np.ndarray:
    """A table over byte values that is True for those that end a word."""
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


#: Words end at a space or one of the control characters 9 to 13.
BLANKS = separators([0x20, *range(0x09, 0x0E)])
#: Words hold ASCII letters and digits and every non-ASCII character.
PUNCTUATION = separators([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (the splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, name: str, size: int) -> np.ndarray:
    """Powers 0 .. size-1 of an odd base, modulo 2**64; kept between calls."""
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= BLOCK_BYTES:
            _powers[name] = table
    return table


def text_blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of at most ``most`` bytes (a
    longer text is a run of its own): first row, row after the last, the
    bytes, and the rows' offsets in them.  A null text has no bytes."""
    column = column.cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def word_hashes(data: np.ndarray, offsets: np.ndarray, ends_word: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a block of lower-case texts.

    Returns the hashes in text order and, per row boundary, the number of
    words before it, so row ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    inside = ~ends_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    kept = np.flatnonzero(inside)
    if len(kept) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts = np.flatnonzero(begins[kept])
    sums = np.empty(len(kept) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_CODES[data[kept]] * _power_table(_BASE, "up", len(kept))[:len(kept)], out=sums[1:])
    ends = np.append(starts[1:], len(kept))
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, "down", len(kept))[starts])
    return hashes, np.searchsorted(kept[starts], offsets).astype(np.int64)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words of one text; a
    shorter text has one run of all its words, an empty one has none."""
    if len(hashes) == 0:
        return hashes
    size = min(length, len(hashes))
    total = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[k:len(hashes) - size + 1 + k]
    return mix(total)
