"""Document quality by pairwise ranking.

A Bradley-Terry model learns from pairs of a good and a bad document: the chance
that the first ranks higher is a logistic function of the difference of their
scores, and a score is a weighted sum of text features.  The weights minimise the
logistic loss on feature differences.  Afterwards scores are put on a scale from 0
to 1 by a logistic fit to the labels, which keeps their order.

Features describe whole texts and never look at id, language or source.  They are
computed in one pass.  The model learns from every pair of a good and a bad labelled
document: documents of nearly equal score enter a pair alike, so each step of the fit needs
only their sums, which Spark adds up over all labelled rows.  NULL and empty texts have all
features 0 and get a score like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import words
from tallyspark.llm.tables import stored

FEATURES = (
    "capitals", "digits", "signs", "word_signs", "breaks", "word_length", "length_spread",
    "repeated_next", "distinct", "short_words", "log_words", "letters_missing", "empty",
)
#: Labelled rows that ``labelled_sample`` hands out, at most.
MAX_LABELLED = 20_000
#: Documents are taken together in so many steps to one unit of their weighted sum: while
#: the model is fitted, and when the cut is chosen.
FIT_STEPS = 4
CUT_STEPS = 100

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_LETTER = _CAPITAL | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)
_SIGN = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_DIGIT & ~np.isin(_BYTES, list(b".,;:'\"?-()"))


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    data, offsets = words.text_bytes(texts)
    starts, ends, first = words.find_words(data, offsets)
    size, count = np.diff(offsets), np.diff(first)
    chars, n = np.maximum(size, 1), np.maximum(count, 1)

    def per_text(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values, dtype=float)])
        return sums[borders[1:]] - sums[borders[:-1]]

    def share(kind: np.ndarray) -> np.ndarray:
        return per_text(kind[data], offsets) / chars

    hashes = words.hash_spans(data, starts, ends)
    text = words.text_of_word(first)
    length = (ends - starts).astype(float)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    keys = np.unique((text.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    different = np.bincount((keys >> np.uint64(40)).astype(int), minlength=len(size))
    mean = per_text(length, first) / n
    columns = {
        "capitals": share(_CAPITAL),
        "digits": share(_DIGIT),
        "signs": share(_SIGN),
        "word_signs": per_text(_SIGN[data[ends - 1]], first) / n,
        "breaks": share(_BYTES == 10) * 10,
        "word_length": mean / 10,
        "length_spread": np.sqrt(np.maximum(0, per_text(length**2, first) / n - mean**2)) / 10,
        "repeated_next": per_text(same, first) / n,
        # fewer words repeat in short texts; the root evens that out
        "distinct": different / n**0.85,
        "short_words": per_text(length <= 3, first) / n,
        "log_words": np.log1p(count) / 10,
        "letters_missing": 1 - share(_LETTER),
        "empty": (count == 0).astype(float),
    }
    matrix = np.stack([columns[name] for name in FEATURES], axis=1)
    matrix[count == 0, : FEATURES.index("empty")] = 0
    return matrix


def with_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the features of every document."""
    schema = "doc_id long, " + ", ".join(f"{name} double" for name in FEATURES)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                columns = [pa.array(c) for c in text_features(part["text"]).T]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], ["doc_id", *FEATURES])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(measure, schema)


@dataclass(frozen=True)
class RankingModel:
    """Feature weights and the offset that puts scores between 0 and 1."""

    weights: tuple[float, ...]
    offset: float

    def total(self) -> Column:
        """The weighted sum of a row of features."""
        total = F.lit(self.offset)
        for name, weight in zip(FEATURES, self.weights, strict=True):
            total = total + F.col(name) * weight
        return total

    def score(self) -> Column:
        """The score of a row of features."""
        return 1 / (1 + F.exp(-self.total()))

    def scores(self, features: np.ndarray) -> np.ndarray:
        total = self.offset + features @ np.array(self.weights)
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _newton(slopes: Callable, size: int, penalty: float, close: float, steps: int = 50) -> np.ndarray:
    """The weights at which a convex loss is least; ``slopes`` gives its first and second
    derivatives."""
    weights = np.zeros(size)
    for _ in range(steps):
        slope, curve = slopes(weights)
        step = np.linalg.solve(curve + penalty * np.eye(size), slope + penalty * weights)
        # long steps overshoot where classes part cleanly
        weights = weights - step * min(1, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < close * max(1, np.abs(weights).max()):
            break
    return weights


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class _Groups:
    """Documents of one kind and nearly equal score, as sums: the number of documents,
    their features and the products of any two features.  ``key`` is odd for good ones."""

    key: np.ndarray
    rows: np.ndarray
    features: np.ndarray
    products: np.ndarray

    def merged(self) -> _Groups:
        """One group for each key."""
        order = np.argsort(self.key, kind="stable")
        key, starts = np.unique(self.key[order], return_index=True)
        if not len(key):
            return self
        sums = (np.add.reduceat(x[order], starts) for x in (self.rows, self.features, self.products))
        return _Groups(key, *sums)

    def of(self, good: bool) -> _Groups:
        at = self.key % 2 == good
        return _Groups(self.key[at], self.rows[at], self.features[at], self.products[at])


def _grouped(features: np.ndarray, good: np.ndarray, weights: np.ndarray) -> _Groups:
    key = 2 * np.floor(features @ weights * FIT_STEPS).astype(np.int64) + good
    products = features[:, :, None] * features[:, None, :]
    return _Groups(key, np.ones(len(key)), features, products).merged()


def _fit(grouped: Callable[[np.ndarray], _Groups]) -> RankingModel:
    """Fit on all pairs of the documents that ``grouped`` groups by given weights."""
    groups = grouped(np.zeros(len(FEATURES)))
    rows, n_good = groups.rows.sum(), groups.of(True).rows.sum()
    if n_good in (0, rows):
        share = (n_good + 1) / (rows + 2)
        return RankingModel((0.0,) * len(FEATURES), float(np.log(share / (1 - share))))
    mean = groups.features.sum(axis=0) / rows
    squares = np.diagonal(groups.products.sum(axis=0)) / rows
    scale = np.sqrt(np.maximum(0, squares - mean**2))
    scale[scale < 1e-6] = 1

    def slopes(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = grouped(weights / scale)
        good, bad = found.of(True), found.of(False)
        better, worse = (g.features @ (weights / scale) / g.rows for g in (good, bad))
        wrong = _chance(worse[None, :] - better[:, None])
        slope = (bad.features.T @ (good.rows @ wrong) - good.features.T @ (wrong @ bad.rows)) / scale
        doubt = wrong * (1 - wrong)
        both = good.features.T @ doubt @ bad.features
        curve = np.tensordot(doubt @ bad.rows, good.products, 1) + np.tensordot(good.rows @ doubt, bad.products, 1)
        pairs = n_good * (rows - n_good)
        return slope / pairs, (curve - both - both.T) / np.outer(scale, scale) / pairs

    weights = _newton(slopes, len(FEATURES), penalty=1e-4, close=0.01) / scale
    groups = grouped(weights)
    raw, share = groups.features @ weights / groups.rows, groups.rows / rows
    middle = share @ raw
    spread = max(np.sqrt(share @ (raw - middle) ** 2), 1e-9)
    line = np.stack([(raw - middle) / spread, np.ones(len(raw))], axis=1)

    def line_slopes(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chance = _chance(line @ ends)
        return line.T @ (share * (chance - groups.key % 2)), (line.T * share * chance * (1 - chance)) @ line

    slope, offset = _newton(line_slopes, 2, penalty=1e-5, close=1e-6)
    slope = max(slope, 1e-6) / spread
    return RankingModel(tuple(float(w) for w in weights * slope), float(offset - middle * slope))


def fit_ranking(features: np.ndarray, good: np.ndarray) -> RankingModel:
    """Fit on labelled rows at hand.  Without rows of both kinds every score is the share
    of good ones (one half without any rows)."""
    return _fit(lambda weights: _grouped(features, good, weights))


def fit_labelled(labelled: DataFrame) -> RankingModel:
    """``fit_ranking`` on all rows of ``labelled_features``."""

    def grouped(weights: np.ndarray) -> _Groups:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = None
            for batch in batches:
                rows = np.stack([batch.column(name).to_numpy(False) for name in FEATURES], axis=1)
                new = _grouped(rows, batch.column("good").to_numpy(False), weights)
                found = _joined([found, new]) if found else new
            if found:
                lists = [pa.array(x.reshape(len(x), -1).tolist(), pa.list_(pa.float64())) for x in (found.features, found.products)]
                yield pa.RecordBatch.from_arrays([pa.array(found.key), pa.array(found.rows), *lists], names)

        names = ["key", "rows", "features", "products"]
        sums = labelled.mapInArrow(add, "key long, rows double, features array<double>, products array<double>").toPandas()
        size = len(FEATURES)
        features, products = (np.array(sums[name].tolist(), float) for name in names[2:])
        key, rows = sums["key"].to_numpy(np.int64), sums["rows"].to_numpy(float)
        return _Groups(key, rows, features.reshape(-1, size), products.reshape(-1, size, size)).merged()

    return _fit(grouped)


def _joined(parts: list[_Groups]) -> _Groups:
    names = ("key", "rows", "features", "products")
    return _Groups(*[np.concatenate([getattr(part, name) for part in parts]) for name in names]).merged()


def labelled_features(features: DataFrame, labels: DataFrame) -> DataFrame:
    """The features of all documents with a ``quality`` of 0 or 1, and whether it is 1 (``good``)."""
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = features.join(known, "doc_id").select("doc_id", (F.col("quality") == 1).alias("good"), *FEATURES)
    return stored(rows, "labelled-features")


def labelled_sample(
    features: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED
) -> tuple[np.ndarray, np.ndarray]:
    """Some of ``labelled_features`` to judge a model by: at most ``max_rows`` documents,
    drawn by a hash of their ids."""
    drawn = labelled_features(features, labels).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = drawn.select("good", *FEATURES).toPandas()
    return rows[list(FEATURES)].to_numpy(float), rows["good"].to_numpy(bool)


def quantile_cut(
    scores: np.ndarray, good: np.ndarray, bad: np.ndarray | None = None, highest: np.ndarray | None = None
) -> float:
    """The score that parts good from bad labelled rows best: of all quantiles of
    the scores, the one with the smallest sum of both error rates.  It lies in the
    middle between two scores.  0 if rows of one kind are missing.

    Rows may be given in groups: by their lowest and ``highest`` score and the numbers of
    ``good`` and ``bad`` ones."""
    bad = ~good if bad is None else bad
    if not good.any() or not bad.any():
        return 0.0
    order = np.argsort(scores, kind="stable")
    low, high = scores[order], (scores if highest is None else highest)[order]
    lost = np.concatenate([[0], np.cumsum(good[order])]) / good.sum()
    left = 1 - np.concatenate([[0], np.cumsum(bad[order])]) / bad.sum()
    edges = np.concatenate([[0.0], (low[1:] + high[:-1]) / 2, [1.0]])
    return float(edges[np.argmin(lost + left)])


def best_cut(labelled: DataFrame, model: RankingModel) -> float:
    """``quantile_cut`` over all rows of ``labelled_features``."""
    score = model.score()
    groups = (
        labelled.select("good", score.alias("score"), F.floor(model.total() * CUT_STEPS).alias("step"))
        .groupBy("step")
        .agg(F.min("score").alias("low"), F.max("score").alias("high"), F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
        .toPandas()
    )
    return quantile_cut(*[groups[name].to_numpy() for name in ("low", "good", "bad", "high")])


def keep_good(docs: DataFrame, model: RankingModel, cut: float) -> DataFrame:
    """The documents, with all their columns, that score at least ``cut``."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                yield part.filter(pa.array(model.scores(text_features(part["text"])) >= cut))

    return docs.mapInArrow(select, docs.schema)
