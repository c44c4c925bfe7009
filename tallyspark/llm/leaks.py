"""Benchmark passages in training documents, found by spaced seeds.

A seed is a mask over consecutive words that looks at some of them and ignores the
others.  Equal hashes under a mask mean that all words looked at agree, whatever
stands between them, so a passage is found even if single words were replaced.
Every hit is verified: the benchmark item is laid along the document at that
place, and the overlap grows in both directions as long as most words agree.  Of an
item of up to 12 words, three quarters must agree, wherever the others stand.

Words are compared in lower case (A-Z) and without punctuation around them.

Benchmark items are taken in blocks of bounded size.  The hashes of a block are
sent to all tasks, which look up those of every document; more items mean more
passes over the documents.  Documents are never shuffled.

NULL or empty texts, on either side, match nothing.  Items of fewer than 7 words must
occur in full, without a replaced word.  Repeated items are reported each under its own
id.

Of a seed that an item holds several times, the first place is tried, and the others
only if nothing was found there.  So long runs of equal words, in a text and in an
item, cost no more than other words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import words

#: Words looked at (1) and ignored (0).
MASKS = ("11101100111", "11011011011", "10111010111", "1111111")
#: The same for items of ``TOLERANT_FROM`` to ``MIN_OVERLAP`` words: whichever quarter of the
#: words is replaced, one of these still fits.
SHORT_MASKS = ("111011", "11001011", "11111", "101111", "11110001", "10100111", "11010101")
TOLERANT_FROM = 7
#: Benchmark words per pass, the bound of what is sent to a task.
BLOCK_WORDS = 2_000_000
MIN_OVERLAP = 12
MIN_AGREEMENT = 0.75
#: Weight of a differing word against an agreeing one while an overlap grows.
_PENALTY = 2

LEAKS = (
    "doc_id long, item_id long, first_word long, overlap long, agreeing long, agreement double"
)

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[c for c in range(33, 127) if not chr(c).isalnum()]] = True


def _plain_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, without punctuation around them, and the index of
    each text's first word.  A word of punctuation only keeps its last sign."""
    data, offsets = words.text_bytes(column)
    starts, ends, first = words.find_words(data, offsets)
    for edge, step in ((starts, 1), (ends, -1)):
        moving = np.arange(len(starts))
        while len(moving):
            at = edge[moving] if step > 0 else edge[moving] - 1
            moving = moving[_PUNCTUATION[data[at]] & (ends[moving] - starts[moving] > 1)]
            edge[moving] += step
    return words.hash_spans(data, starts, ends, fold_case=True), first


def _seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The hash under a mask at every word where the mask fits."""
    count = max(0, len(hashes) - len(mask) + 1)
    total = np.full(count, len(mask) + mask.count("1") * 64, np.uint64)
    for at, looked_at in enumerate(mask):
        if looked_at == "1":
            total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[at : at + count]
    return words.mix(total)


def _suits(mask: str, lengths: np.ndarray) -> np.ndarray:
    """Whether items of some lengths are searched with a mask."""
    whole = (lengths < TOLERANT_FROM) & (lengths == len(mask)) & (mask.count("1") == len(mask))
    short = (lengths >= TOLERANT_FROM) & (lengths <= MIN_OVERLAP)
    return whole | short & (mask in SHORT_MASKS) | (lengths > MIN_OVERLAP) & (mask in MASKS)


def _pairs(found: np.ndarray, seeds: np.ndarray, places: np.ndarray) -> np.ndarray:
    """(index in ``found``, place) of all seeds found that are among the sorted ``seeds``."""
    low = np.searchsorted(seeds, found, "left")
    count = np.searchsorted(seeds, found, "right") - low
    steps = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.stack([np.repeat(np.arange(len(found)), count), places[np.repeat(low, count) + steps]])


class BenchmarkBlock:
    """The seeds of some benchmark items, sorted for look-up."""

    def __init__(self, item_ids: list[int], texts: list[str]):
        self.item_ids = np.array(item_ids, np.int64)
        self.words, self.first = _plain_words(pa.array(texts, pa.string()))
        lengths = np.diff(self.first)
        exact = [mask for mask in ("1" * n for n in range(1, TOLERANT_FROM)) if mask not in SHORT_MASKS]
        self.masks = [mask for mask in (*MASKS, *SHORT_MASKS, *exact) if _suits(mask, lengths).any()]
        seeds, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for mask in self.masks:
            found = _seeds(self.words, mask)
            wanted = np.repeat(_suits(mask, lengths), lengths)[: len(found)]
            inside = np.flatnonzero(words.inside_texts(self.first, len(mask)) & wanted)
            seeds.append(found[inside])
            places.append(inside)
        seeds, places = np.concatenate(seeds), np.concatenate(places)
        order = np.lexsort([places, seeds])
        seeds, places = seeds[order], places[order]
        item = np.searchsorted(self.first, places, "right") - 1
        again = np.zeros(len(seeds), bool)
        again[1:] = (seeds[1:] == seeds[:-1]) & (item[1:] == item[:-1])
        self.seeds, self.places = seeds[~again], places[~again]
        self.others = {
            i: (seeds[again][item[again] == i], places[again][item[again] == i])
            for i in np.unique(item[again]).tolist()
        }
        # most words of a document are ruled out by one look into this table
        bits = max(16, int(len(seeds)).bit_length() + 4)
        self.shift = np.uint64(64 - bits)
        self.known = np.zeros(1 << bits, bool)
        self.known[self.seeds >> self.shift] = True

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, first word, overlap, agreeing) of every verified leak,
        the largest overlap for each text and item."""
        hashes, first = _plain_words(texts)
        pairs = [np.zeros((2, 0), np.int64)]
        for mask in self.masks:
            found = _seeds(hashes, mask)
            at = np.flatnonzero(self.known[found >> self.shift])
            hit, place = _pairs(found[at], self.seeds, self.places)
            pairs.append(np.stack([at[hit], place]))
        at, place = np.concatenate(pairs, axis=1)
        text = np.searchsorted(first, at, "right") - 1
        item = np.searchsorted(self.first, place, "right") - 1
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        self._verify(hashes, first, np.stack([text, item, at - place, place]), best)
        if self.others:
            repeating = np.isin(item, list(self.others))
            for t, i in np.unique(np.stack([text, item])[:, repeating], axis=1).T.tolist():
                if (t, i) not in best:
                    self._verify_others(hashes, first, t, i, best)
        for (t, i), (overlap, agreeing, start) in best.items():
            yield t, int(self.item_ids[i]), start, overlap, agreeing

    def _verify_others(self, hashes: np.ndarray, first: np.ndarray, t: int, i: int, best: dict) -> None:
        """Try the further places of seeds that an item repeats, on a piece of the text at
        a time, until the item is found."""
        seeds, places = self.others[i]
        for mask in self.masks:
            found = _seeds(hashes[first[t] : first[t + 1]], mask)
            for since in range(0, len(found), 1000):
                at, place = _pairs(found[since : since + 1000], seeds, places)
                at = at + since + first[t]
                same = np.full(len(at), t), np.full(len(at), i)
                self._verify(hashes, first, np.stack([*same, at - place, place]), best)
                if (t, i) in best:
                    return

    def _verify(self, hashes: np.ndarray, first: np.ndarray, hits: np.ndarray, best: dict) -> None:
        """Lay items along texts at (text, item, diagonal, place) and note the best overlaps."""
        # hits on the same diagonal belong to one overlap
        done = {}
        for t, i, diagonal, p in np.unique(hits, axis=1).T.tolist():
            length = int(self.first[i + 1] - self.first[i])
            # nothing is better than the whole item
            if done.get((t, i, diagonal), -1) > p or best.get((t, i), (0, 0))[1] == length:
                continue
            begin = max(int(self.first[i]), int(first[t]) - diagonal)
            end = min(int(self.first[i + 1]), int(first[t + 1]) - diagonal)
            same = self.words[begin:end] == hashes[begin + diagonal : end + diagonal]
            if length <= MIN_OVERLAP:
                done[t, i, diagonal] = int(self.first[i + 1])
                agreeing = int(same.sum())
                if agreeing < (MIN_AGREEMENT if length >= TOLERANT_FROM else 1) * length:
                    continue
                since, to = int(same.argmax()), len(same) - int(same[::-1].argmax())
            else:
                gain = np.where(same, 1, -_PENALTY)
                right = np.cumsum(gain[p - begin :])
                left = np.cumsum(gain[: p - begin][::-1])
                to = p - begin + int(right.argmax()) + 1
                since = p - begin - (int(left.argmax()) + 1 if len(left) and left.max() > 0 else 0)
                done[t, i, diagonal] = begin + to
                agreeing = int(same[since:to].sum())
                if to - since < MIN_OVERLAP or agreeing < MIN_AGREEMENT * (to - since):
                    continue
            found = (to - since, agreeing, begin + since + diagonal - int(first[t]))
            best[t, i] = max(best.get((t, i), found), found)


def benchmark_blocks(benchmark: DataFrame) -> Iterator[BenchmarkBlock]:
    """The benchmark in blocks of at most ``BLOCK_WORDS`` words, or one item."""
    ids: list[int] = []
    texts: list[str] = []
    size = 0
    for row in benchmark.select("item_id", "text").where("text <> ''").toLocalIterator():
        length = len(row.text.split())
        if ids and size + length > BLOCK_WORDS:
            yield BenchmarkBlock(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(-1 if row.item_id is None else row.item_id)
        texts.append(row.text)
        size += length
    if ids:
        yield BenchmarkBlock(ids, texts)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains; see ``LEAKS``.
    Documents without a leak have no row."""
    context = docs.sparkSession.sparkContext
    found = docs.sparkSession.createDataFrame([], LEAKS)
    for block in benchmark_blocks(benchmark):
        shared = context.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in words.slices(batch, "text"):
                    rows = [
                        (part["doc_id"][t].as_py(), item, start, overlap, agreeing, agreeing / overlap)
                        for t, item, start, overlap, agreeing in shared.value.leaks(part["text"])
                    ]
                    if rows:
                        types = [pa.int64()] * 5 + [pa.float64()]
                        columns = zip(*rows, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                            [field.split()[0] for field in LEAKS.split(", ")],
                        )

        rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        found = found.union(rows.mapInArrow(search, LEAKS))
    return found


def remove_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that contain no benchmark item."""
    for block in benchmark_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in words.slices(batch, "text"):
                    keep = np.ones(part.num_rows, bool)
                    keep[[leak[0] for leak in shared.value.leaks(part["text"])]] = False
                    yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
