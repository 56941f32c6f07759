"""Text kernels on Arrow string columns: byte views, words and rolling hashes.

Everything works on whole columns with numpy, so a task spends no Python time per
word.  Words are the runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return; multi-byte characters never contain those bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the column's bytes and the offset of each row in them; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_slices(lengths: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into consecutive ranges of about ``limit`` bytes, one row at least."""
    ends = np.cumsum(lengths)
    first = 0
    while first < len(lengths):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return start and end byte of every word, and each row's offset in the word list."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values.astype(np.uint64) + np.uint64((seed + 1) * _MULTIPLIER & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(name: str, base: int, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        steps = np.full(max(size, SLICE_BYTES), base & 0xFFFFFFFFFFFFFFFF, np.uint64)
        steps[0] = 1
        table = _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return table[:size]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash the values of every span; equal sequences get equal hashes wherever they start.

    A polynomial over 64-bit integers read off one prefix sum, so overlapping spans
    cost the same as disjoint ones.
    """
    base = 0xD1342543DE82EF95 + 2 * seed * 0x2545F4914F6CDD1D & 0xFFFFFFFFFFFFFFFF | 1
    size = len(values) + 1
    forward = _power_table(f"forward{seed}", base, size)
    backward = _power_table(f"backward{seed}", pow(base, -1, 1 << 64), size)
    sums = np.zeros(size, np.uint64)
    np.cumsum(values * forward[:-1], out=sums[1:], dtype=np.uint64)
    return mixed((sums[ends] - sums[starts]) * backward[starts], seed)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hash of every word."""
    letters = mixed(np.arange(256, dtype=np.uint64), seed + 7)
    return span_hashes(letters[data], starts, ends, seed)
