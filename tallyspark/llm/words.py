"""Words of whole texts as flat numpy arrays.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  All of these are single bytes
in UTF-8, so words are found and hashed on the bytes of a whole Arrow batch
at once, without a Python object per word.  A NULL text is an empty text.

Word hashes are polynomial hashes modulo 2**64 (taken from prefix sums) with a
final mixing step; sequences of words are hashed from the hashes of their
words, with a seed, so two seeds give a 128-bit identity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; a single longer word is hashed in one piece.
BLOCK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
#: The same table with A-Z taken as a-z.
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for at least ``length`` places."""
    if length > BLOCK_BYTES:
        return _make_powers(length)
    if not _powers:
        _powers[0] = _make_powers(BLOCK_BYTES)
    return _powers[0]


def _make_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_BASE, _INVERSE):
        powers = np.full(length, base, np.uint64)
        powers[0] = 1
        tables.append(np.multiply.accumulate(powers))
    return tables[0], tables[1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(data, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
    return data, offsets - first


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for every text the index of its
    first word (one entry more than there are texts)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = _IS_SPACE[data]
    before = np.empty(len(data) + 1, bool)
    before[0] = True
    before[1:] = space
    after = before[1:].copy()
    # a text border parts words like white space does
    before[offsets] = True
    starts = np.flatnonzero(before[:-1] & ~space)
    border = offsets[(offsets > 0)] - 1
    ends_here = np.empty(len(data), bool)
    ends_here[:-1] = after[1:]
    ends_here[-1] = True
    ends_here[border] = True
    ends = np.flatnonzero(ends_here & ~space) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False
) -> np.ndarray:
    """A 64-bit hash of every byte span; spans are in order and do not overlap.
    With ``fold_case`` the letters A-Z count as a-z."""
    values = _FOLDED_VALUE if fold_case else _BYTE_VALUE
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, first + BLOCK_BYTES, "right")))
        last = ends[to - 1]
        powers, inverses = _power_tables(int(last - first))
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(values[data[first:last]] * powers[: last - first], out=sums[1:])
        begin, end = starts[at:to] - first, ends[at:to] - first
        hashes[at:to] = (sums[end] - sums[begin]) * inverses[np.minimum(begin, last - first - 1)]
        at = to
    return mix(hashes)


def hash_windows(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """The hash of every ``length`` consecutive word hashes, in order."""
    count = max(0, len(words) - length + 1)
    factor = mix(np.array([2 * seed + 1], np.uint64))[0] | np.uint64(1)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total *= factor
        total += words[k : k + count]
    return mix(total)


def inside_texts(first_word: np.ndarray, length: int) -> np.ndarray:
    """Which windows of ``length`` words lie within one text, given the index
    of each text's first word.  One flag for every window of the batch."""
    total = int(first_word[-1]) if len(first_word) else 0
    inside = np.ones(max(0, total - length + 1), bool)
    for back in range(1, length):
        crossing = first_word[1:-1] - back
        inside[crossing[(crossing >= 0) & (crossing < len(inside))]] = False
    return inside


def text_of_word(first_word: np.ndarray) -> np.ndarray:
    """The index of the text that each word belongs to."""
    return np.repeat(np.arange(len(first_word) - 1), np.diff(first_word))


def slices(
    batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20, max_rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Consecutive row ranges of a batch whose texts hold about ``max_bytes``
    together (a longer text stands alone), so that memory stays bounded."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        to = min(to, at + max_rows)
        yield batch.slice(at, to - at)
        at = to
