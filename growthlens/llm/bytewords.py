"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  No Python string is made per word, so a
task works through texts at memory speed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


class Words(NamedTuple):
    data: np.ndarray    # bytes of all texts, one after the other
    start: np.ndarray   # first byte of each word
    end: np.ndarray     # byte after each word
    hash: np.ndarray    # 64-bit hash of each word's bytes
    first: np.ndarray   # per text, the index of its first word; one more entry at the end


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, text_column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts hold about ``max_bytes`` together, so that
    working memory follows one part and not the batch; a longer text is a part
    of its own."""
    offsets = text_offsets(batch.column(text_column))
    at = 0
    while at < batch.num_rows:
        upto = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
        upto = min(max(upto, at + 1), batch.num_rows)
        yield batch.slice(at, upto - at)
        at = upto


def text_offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    buffer = column.buffers()[1]
    if buffer is None or len(column) == 0:
        return np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(buffer, dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column without nulls, and where each begins."""
    offsets = text_offsets(column)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < size:
        for name, base in (("_powers", _BASE), ("_inverse_powers", pow(_BASE, -1, 1 << 64))):
            table = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
            table[0] = 1
            globals()[name] = np.cumprod(table, out=table)
    return _powers, _inverse_powers


def words(column: pa.Array, lower: bool = True) -> Words:
    """All words of a string column without nulls; ``lower`` folds A-Z only."""
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    size = len(data)
    edge = np.zeros(size + 1, dtype=bool)
    edge[offsets] = True
    inside = ~_IS_SPACE[data]
    start, end = inside.copy(), inside.copy()
    if size:
        start[1:] &= ~inside[:-1] | edge[1:-1]
        end[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    power, inverse = _power_tables(size + 1)
    total = np.zeros(size + 1, dtype=np.uint64)
    step = data.astype(np.uint64)
    step += np.uint64(1)
    step *= power[:size]
    np.cumsum(step, out=total[1:])
    del step
    code = mix((total[end] - total[start]) * inverse[start])
    return Words(data, start, end, code, np.searchsorted(start, offsets))
