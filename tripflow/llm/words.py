"""Vectorised words and hashes of Arrow text columns, for use inside Arrow functions.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are 64-bit: a polynomial over the bytes (or
over the hashes of the words) of a run, taken from prefix sums, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is worked on in slices of about this many bytes, so that the arrays of
# 8 bytes a byte stay small. Longer texts are cut between words.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.where(np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]), _LOWER, 32).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of ``base`` and of its inverse; one pair of arrays is kept for each base."""
    if base not in _POWERS or len(_POWERS[base][0]) < n:
        both = np.full((2, n), base, dtype=np.uint64)
        both[1] = pow(base, -1, 1 << 64)
        both[:, 0] = 1
        np.multiply.accumulate(both, axis=1, out=both)
        _POWERS[base] = both[0], both[1]
    return _POWERS[base]


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    power, inverse = _powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * power[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive values; windows may cross texts."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    starts = np.arange(n)
    return _spans(values, starts, starts + length, _WORD_BASE)


def whole_hash(values: np.ndarray) -> np.ndarray:
    """One hash for the whole sequence, as an array of one."""
    return _spans(values, np.array([0]), np.array([len(values)]), _WORD_BASE)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins and the last ends; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def find_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of words before each bound."""
    inside = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds)


def slices(bounds: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``most`` bytes; a longer text is alone."""
    first = 0
    while first < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1
        last = min(max(last, first + 1), len(bounds) - 1)
        yield first, last
        first = last


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """A long text cut between words into pieces of about the slice size."""
    at = 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        while end < len(data) and not _SPACE[data[end]]:
            ahead = np.flatnonzero(_SPACE[data[end:end + SLICE_BYTES]])
            end = end + int(ahead[0]) if len(ahead) else min(end + SLICE_BYTES, len(data))
        yield data[at:end]
        at = end


def word_hashes(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For ranges of texts: the first text's row, all words' hashes, and each text's bounds in them.

    ``lower`` takes A-Z as a-z.
    """
    data, bounds = text_bytes(column)
    for first, last in slices(bounds):
        part, inner = data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        if lower:
            part = _LOWER[part]
        if len(part) <= 2 * SLICE_BYTES:
            starts, ends, words = find_words(part, inner)
            yield first, _spans(part, starts, ends, _BASE), words
        else:
            found = []
            for piece in _pieces(part):
                starts, ends, _ = find_words(piece, np.array([0, len(piece)]))
                found.append(_spans(piece, starts, ends, _BASE))
            hashes = np.concatenate(found)
            yield first, hashes, np.array([0, len(hashes)])


def row_of(bounds: np.ndarray) -> np.ndarray:
    """The text that each word or byte belongs to, from the texts' bounds."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def inside_texts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Starts of the windows of ``length`` values that lie in one text."""
    rows = row_of(bounds)
    return np.flatnonzero(np.arange(len(rows)) + length <= bounds[1:][rows])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` grams, the position of its least hash (leftmost if tied).

    The choice depends on the window's grams alone, so equal windows have equal anchors.
    """
    low = np.uint64((1 << 28) - 1)
    keys = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    return (sliding_minimum(keys, width) & low).astype(np.int64)


def word_beginnings(column: pa.Array, lengths: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For ranges of texts: the first text's row, hashes of words and their beginnings, and each text's bounds in them.

    Signs separate words here, and A-Z are taken as a-z. Hashes have one row for
    whole words and one for each of ``lengths`` (bytes), 0 where a word is not
    longer. Long texts come in several ranges.
    """
    data, bounds = text_bytes(column)
    for first, last in slices(bounds):
        part, inner = _LETTER[data[bounds[first]:bounds[last]]], bounds[first:last + 1] - bounds[first]
        for piece in [part] if len(part) <= 2 * SLICE_BYTES else _pieces(part):
            starts, ends, words = find_words(piece, inner if len(piece) == len(part) else np.array([0, len(piece)]))
            rows = [_spans(piece, starts, ends, _BASE)]
            for length in lengths:
                begun = _spans(piece, starts, np.minimum(starts + length, ends), _WORD_BASE)
                rows.append(np.where(ends - starts > length, begun, np.uint64(0)))
            yield first, np.stack(rows), words
