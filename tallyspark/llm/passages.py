"""Repeated passages: words that an earlier document has already said.

A window is ``length`` consecutive words of one document.  A word is removed if a
window that covers it also starts in a document with a smaller id.

Nearly all windows of a corpus occur once, so most never leave their task:

1. Documents are dealt into blocks.  Each block sketches which windows it holds: a
   count-min sketch, of which it sends the filled cells only.
2. The sketches are merged, every range of cells in its own task.  A merged cell
   counts at least the blocks that hold a window of it.  Each block learns which of
   its cells are counted more than once.
3. Windows counted more than once in every row of the sketch are sent as 96-bit
   hashes and grouped exactly.  Each block learns for which of them another block
   has a document with a smaller id.  None is lost, as the sketch never counts low.

Within a block everything is resolved on the spot, so a passage that stands in a
third of all documents sends one row per block.  All messages together grow with
the corpus; nothing is broadcast and no task holds more than a block or a range.

NULL and empty texts have no words.  Documents without an id come after all others
and do not remove one another's words; neither do documents with equal ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import words
from tallyspark.llm.tables import text_volume

#: Bytes of text per block.
BLOCK_BYTES = 8 << 20
#: Rows of the sketch, and cells per row for each word of the corpus.
SKETCH_ROWS = 2
CELLS_PER_WORD = 4

_LAST = np.iinfo(np.int64).max
_MESSAGE = "shard long, block long, content binary"


def _pack(*columns: np.ndarray) -> bytes:
    """Compress columns of one length; the first is sorted and sent as steps.
    Bytes of equal weight stand together, so that unused ones take no room."""
    steps = np.diff(columns[0], prepend=columns[0].dtype.type(0))
    planes = [c.view(np.uint8).reshape(-1, c.itemsize).T.ravel() for c in (steps, *columns[1:])]
    raw = np.concatenate(planes)
    return len(steps).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpack(content: bytes, *types: type) -> list[np.ndarray]:
    count = int.from_bytes(content[:8], "little")
    width = sum(np.dtype(t).itemsize for t in types)
    raw = np.frombuffer(pa.decompress(content[8:], count * width, "zstd", asbytes=True), np.uint8)
    columns, at = [], 0
    for t in types:
        size = np.dtype(t).itemsize
        planes = raw[at : at + count * size].reshape(size, count)
        columns.append(np.ascontiguousarray(planes.T).view(t).ravel())
        at += count * size
    columns[0] = np.cumsum(columns[0], dtype=columns[0].dtype)
    return columns


def _distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order.  ``np.unique`` hashes integers, which takes many
    times as long as sorting them when there are millions."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


class _Block:
    """The windows of a block of documents, which come in order of id."""

    def __init__(self, table: pa.Table, length: int):
        self.table = table.sort_by("doc_id")  # NULL ids last
        self.ids = self.table["doc_id"].fill_null(_LAST).to_numpy()
        hashes, first = [], [0]
        for batch in self.table.select(["text"]).to_batches():
            for part in words.slices(batch, "text"):
                data, offsets = words.text_bytes(part["text"])
                starts, ends, begin = words.find_words(data, offsets)
                hashes.append(words.hash_spans(data, starts, ends))
                first.extend((begin[1:] + first[-1]).tolist())
        self.words = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        self.first = np.array(first)
        self.length = length
        windows = words.hash_windows(self.words, length)
        self.starts = np.flatnonzero(words.inside_texts(self.first, length))
        windows = windows[self.starts]
        # stable, so the first of equal windows is that of the smallest id
        self.order = np.argsort(windows, kind="stable")
        windows = windows[self.order]
        self.new = np.ones(len(windows), bool)
        self.new[1:] = windows[1:] != windows[:-1]
        #: Each different window once, in order of hash.
        self.windows = windows[self.new]

    def documents(self) -> np.ndarray:
        """The id of the document at each window start, in order of hash."""
        text = np.searchsorted(self.first, self.starts, "right") - 1
        return self.ids[text][self.order]

    def checks(self, chosen: np.ndarray) -> np.ndarray:
        """32 more bits for the chosen ones of ``windows``."""
        at = self.starts[self.order][self.new][chosen]
        total = np.zeros(len(at), np.uint64)
        for k in range(self.length):
            total = total * np.uint64(0xA0761D6478BD642F) + self.words[at + k]
        return (words.mix(total) >> np.uint64(32)).astype(np.uint32)


def _messages(rows: list[tuple]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    types = (pa.int64(), pa.int64(), pa.binary())
    return pa.table(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
        names=["shard", "block", "content"],
    )


class _Layout:
    """Sizes of the sketch and of the ranges (shards) that hashes are dealt into,
    as powers of two.

    Every block writes to every range.  From 128 ranges on, a range serves up to eight
    blocks, so that large corpora are not cut into messages of a few windows each."""

    def __init__(self, volume: int, blocks: int):
        bits = (blocks - 1).bit_length()
        self.shard_bits = max(1, min(bits, 7), bits - 3)
        self.cell_bits = max(self.shard_bits + 1, (volume * CELLS_PER_WORD // 6 + 1).bit_length())

    def cells(self, windows: np.ndarray, row: int) -> np.ndarray:
        hashes = windows if row == 0 else words.mix(windows + np.uint64(row))
        return hashes >> np.uint64(64 - self.cell_bits)

    def ranges(self, values: np.ndarray, bits: int) -> Iterator[tuple[int, int, int]]:
        """(shard, from, to) of sorted values of so many bits."""
        shards = (values >> np.uint64(bits - self.shard_bits)).astype(np.int64)
        borders = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
        for at, to in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
            yield int(shards[at]), at, to


def _sketch(layout: _Layout, length: int) -> Callable[[pa.Table], pa.Table]:
    """The filled cells of a block; rows of the sketch follow each other in the
    numbering of shards."""

    def sketch(table: pa.Table) -> pa.Table:
        block, number = _Block(table, length), table["block"][0].as_py()
        rows = []
        for row in range(SKETCH_ROWS):
            cells = _distinct(layout.cells(block.windows, row))
            for shard, at, to in layout.ranges(cells, layout.cell_bits):
                rows.append(((row << layout.shard_bits) + shard, number, _pack(cells[at:to])))
        return _messages(rows)

    return sketch


def _merge_sketches(layout: _Layout) -> Callable[[pa.Table], pa.Table]:
    """Tell each block which of the cells that it sent are counted more than once."""
    width = 1 << (layout.cell_bits - layout.shard_bits)

    def merge(table: pa.Table) -> pa.Table:
        contents = table["content"].to_pylist()
        parts = [_unpack(content, np.uint64)[0] & np.uint64(width - 1) for content in contents]
        counts = np.zeros(width, np.uint8)
        for cells in parts:
            counts[cells] = np.minimum(counts[cells] + 1, 2)
        answers = [np.packbits(counts[cells] > 1).tobytes() for cells in parts]
        return table.set_column(2, "content", pa.array(answers, pa.binary()))

    return merge


def _send_shared(layout: _Layout, length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Send the windows that the merged sketch counts more than once."""

    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows or not answers.num_rows:
            return _messages([])
        block, number = _Block(table, length), table["block"][0].as_py()
        bits = dict(zip(answers["shard"].to_pylist(), answers["content"].to_pylist(), strict=True))
        chosen = np.arange(len(block.windows))
        for row in range(SKETCH_ROWS):
            cells = _distinct(layout.cells(block.windows, row))
            shared = np.zeros(len(cells), bool)
            for shard, at, to in layout.ranges(cells, layout.cell_bits):
                answer = np.frombuffer(bits[(row << layout.shard_bits) + shard], np.uint8)
                shared[at:to] = np.unpackbits(answer, count=to - at)
            own = layout.cells(block.windows[chosen], row)
            chosen = chosen[shared[np.searchsorted(cells, own)]]
        windows, checks = block.windows[chosen], block.checks(chosen)
        documents = block.documents()[block.new][chosen]
        return _messages(
            [
                (shard, number, _pack(windows[at:to], checks[at:to], documents[at:to]))
                for shard, at, to in layout.ranges(windows, 64)
            ]
        )

    return send


def _find_earlier(table: pa.Table) -> pa.Table:
    """Tell each block which of its windows another block has in a document with a
    smaller id."""
    parts = [_unpack(c, np.uint64, np.uint32, np.int64) for c in table["content"].to_pylist()]
    windows, checks, documents = (np.concatenate(c) for c in zip(*parts, strict=True))
    order = np.lexsort((documents, checks, windows))
    windows, checks = windows[order], checks[order]
    new = np.ones(len(order), bool)
    new[1:] = (windows[1:] != windows[:-1]) | (checks[1:] != checks[:-1])
    smallest = documents[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    earlier = np.empty(len(order), bool)
    earlier[order] = smallest < documents[order]
    answers, at = [], 0
    for part in parts:
        answers.append(_pack(part[0][earlier[at : at + len(part[0])]]))
        at += len(part[0])
    return table.set_column(2, "content", pa.array(answers, pa.binary()))


def _remove(length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, length) if table.num_rows else None
        if not block:
            return pa.table([[], [], [], []], schema=_RESULT)
        earlier = [_unpack(c, np.uint64)[0] for c in answers["content"].to_pylist()]
        known = np.sort(np.concatenate([*earlier, np.zeros(0, np.uint64)]))
        place = np.searchsorted(known, block.windows)
        elsewhere = np.zeros(len(block.windows), bool)
        inside = place < len(known)
        elsewhere[inside] = known[place[inside]] == block.windows[inside]
        documents, group = block.documents(), np.cumsum(block.new) - 1
        repeated = elsewhere[group] | (documents > documents[block.new][group])
        edges = np.zeros(len(block.words) + 1, np.int32)
        starts = block.starts[block.order[repeated]]
        edges[starts] += 1
        edges[starts + length] -= 1
        kept = np.cumsum(edges)[:-1] == 0
        texts, removed = [], []
        for text, at, to in zip(
            block.table["text"], block.first[:-1].tolist(), block.first[1:].tolist(), strict=True
        ):
            # bytes.split() parts at the six characters that part words here
            said = (text.as_py() or "").encode().split()
            staying = kept[at:to]
            removed.append(to - at - int(staying.sum()))
            texts.append(b" ".join(compress(said, staying.tolist()) if removed[-1] else said))
        return pa.table(
            [
                block.table["doc_id"],
                pa.array(texts, pa.binary()).cast(pa.string()),
                pa.array(np.diff(block.first)),
                pa.array(removed, pa.int64()),
            ],
            schema=_RESULT,
        )

    return remove


_RESULT = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]
)


def remove_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """``doc_id``, ``text`` with the remaining words joined by single spaces,
    ``n_words`` before, and ``n_removed``; one row per document."""
    volume = text_volume(docs)
    n_blocks = volume // BLOCK_BYTES + 1
    layout = _Layout(volume, n_blocks)
    # the three passes read one and the same exchange of these rows
    blocks = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).alias("block"),
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
    )
    own = blocks.groupBy("block")
    cells = own.applyInArrow(_sketch(layout, length), _MESSAGE)
    shared = cells.groupBy("shard").applyInArrow(_merge_sketches(layout), _MESSAGE)
    windows = own.cogroup(shared.groupBy("block")).applyInArrow(_send_shared(layout, length), _MESSAGE)
    earlier = windows.groupBy("shard").applyInArrow(_find_earlier, _MESSAGE)
    return own.cogroup(earlier.groupBy("block")).applyInArrow(
        _remove(length), "doc_id long, text string, n_words long, n_removed long"
    )
