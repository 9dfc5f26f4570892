"""Vectorised hashing of the words and byte strings of Arrow text columns.

Texts are hashed as polynomials modulo 2**64 over UTF-8 bytes: with prefix sums of a whole chunk,
the hash of any span costs one subtraction and one product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time; a longer text is hashed in pieces cut at white space.
CHUNK = 1 << 19
BASE = 0x9E3779B97F4A7C15 | 1
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_random = np.random.default_rng(20240611)
#: One odd 64-bit code per byte, and the same with A-Z coded as a-z.
CODE = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_CODE = CODE.copy()
LOWER_CODE[ord("A") : ord("Z") + 1] = CODE[ord("a") : ord("z") + 1]
_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and its inverse modulo 2**64 for i from 0 to n."""
    if len(_powers.get("up", ())) <= n:
        size = max(n + 1, CHUNK + 1)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(data: np.ndarray, codes: np.ndarray = CODE) -> np.ndarray:
    up, _ = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings ``[start, end)``, equal for equal strings wherever they lie."""
    _, down = powers(len(sums) - 1)
    return mix((sums[end] - sums[start]) * down[start])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a text column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2]
    return offsets, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def row_groups(offsets: np.ndarray, size: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``size`` bytes together, or one longer row."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, min(stop, rows)
        row = stop


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; texts meet at ``bounds``, and no word crosses one."""
    inside = ~SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    start = 0
    while start < len(data):
        stop = min(start + CHUNK, len(data))
        while stop < len(data):
            space = np.flatnonzero(SPACE[data[max(start, stop - 4096) : stop]])
            if len(space):
                stop = max(start, stop - 4096) + int(space[-1]) + 1
                break
            stop = min(stop + 4096, len(data))
        yield data[start:stop]
        start = stop


def word_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For groups of rows: the first row, hashes of all their words, and each row's first word.

    Words are runs of anything but ASCII white space, with A-Z taken as a-z.
    """
    offsets, data = text_buffers(column)
    for row, stop in row_groups(offsets):
        text = data[offsets[row] : offsets[stop]]
        if len(text) <= CHUNK:
            bounds = offsets[row : stop + 1] - offsets[row]
            start, end = word_spans(text, bounds)
            yield row, span_hashes(prefix_sums(text, LOWER_CODE), start, end), np.searchsorted(start, bounds)
        else:
            parts = [span_hashes(prefix_sums(x, LOWER_CODE), *word_spans(x, np.zeros(0, np.int64))) for x in _pieces(text)]
            words = np.concatenate(parts)
            yield row, words, np.array([0, len(words)])
