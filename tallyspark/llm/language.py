"""The language of texts, in two steps: the family first, then the language in it.

Each decision is between two sides: two families, or two languages of one family.  A
linear support vector machine learns each of them from labelled texts.  The family that
wins most of its decisions is taken, then the language of it that wins most.

Texts are seen as the frequencies of their runs of one to four characters within and
around words, hashed to a fixed number of places.  Case, digits and signs don't count.
Whole texts are read.  The machines learn from a bounded sample of labelled texts
(``MAX_TEXTS`` a language), each decision in a task of its own.

A text that is NULL or has no letters is ``und``, undetermined, with a score of 0.  The
same goes for every text if no language was learned.  If there was only one, it is
taken with a score of 1.  Labels without a text teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.llm import words
from tallyspark.llm.tables import stored

UNDETERMINED = "und"
#: Labelled texts of one language that are learned from, at most.
MAX_TEXTS = 1000
#: Places that runs of characters are hashed to.
PLACES = 1 << 12
LONGEST_RUN = 4

#: Families of languages by ISO 639-1 code.  Any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "an ca co es fr gl it la oc pt rm ro sc",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd gv kw",
    "uralic": "et fi hu se",
    "turkic": "az ba kk ky tk tr tt ug uz",
    "indo-aryan": "as bn gu hi mr ne or pa sa sd si ur",
    "iranian": "fa ku ps tg",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt ti",
    "austronesian": "haw id jv mg mi ms sm su tl to",
    "bantu": "lg ln ny rn rw sn ss st sw tn ts xh zu",
    "sinitic": "yue zh",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def family_of(language: str) -> str:
    return _FAMILY_OF.get(language.lower().replace("_", "-").split("-")[0], language)


def _runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of run, the text that a run is from and its place."""
    data, offsets = words.text_bytes(texts)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    letter = (data >= 97) & (data <= 122) | (data >= 128)
    # one space before every word, whatever stands there
    first = np.ones(len(data), bool)
    first[1:] = ~letter[:-1] | (text[1:] != text[:-1])
    after = np.zeros(len(data), bool)
    after[1:] = letter[:-1] & (text[1:] == text[:-1])
    kept = letter | after
    data, text = np.where(letter, data, 32)[kept].astype(np.uint64), text[kept]
    starts = np.flatnonzero(first[kept] & letter[kept])
    data, text = np.insert(data, starts, 32), np.insert(text, starts, text[starts])
    code = np.zeros(len(data), np.uint64)
    for length in range(1, min(LONGEST_RUN, len(data)) + 1):
        code = code[: len(data) - length + 1] * np.uint64(257) + data[length - 1 :] + np.uint64(1)
        whole = text[: len(code)] == text[length - 1 :]
        place = words.mix(code[whole]) % np.uint64(PLACES)
        yield text[: len(code)][whole], place.astype(np.int64)


def frequencies(texts: pa.Array) -> np.ndarray:
    """Shares of all places in the runs of each text; its rows add up to 1 or 0."""
    counts = np.zeros(len(texts) * PLACES)
    for text, place in _runs(texts):
        counts += np.bincount(text * PLACES + place, minlength=len(counts))
    counts = counts.reshape(-1, PLACES)
    return counts / np.maximum(counts.sum(axis=1), 1)[:, None]


def fit_machine(x: np.ndarray, side: np.ndarray, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine with squared hinge loss,
    for sides of -1 and 1 that weigh the same.  Newton steps, each solved by conjugate
    gradients."""
    # rare runs vary less, so they are measured on a finer scale
    scale = 1 / np.sqrt(x.mean(axis=0) + 1 / PLACES)
    rows = np.hstack([x * scale, np.ones((len(x), 1))])
    share = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum()))
    weights = np.zeros(rows.shape[1])

    def loss(w: np.ndarray) -> float:
        return share @ np.maximum(0, 1 - side * (rows @ w)) ** 2 + penalty * (w @ w)

    for _ in range(30):
        missing = 1 - side * (rows @ weights)
        inside = rows[missing > 0]
        curve = share[missing > 0]
        slope = penalty * weights - inside.T @ (curve * (side * missing)[missing > 0])
        if np.linalg.norm(slope) < 1e-7:
            break
        step, rest = np.zeros_like(weights), -slope
        way, size = rest.copy(), rest @ rest
        for _ in range(50):
            bent = inside.T @ (curve * (inside @ way)) + penalty * way
            length = size / (way @ bent)
            step, rest = step + length * way, rest - length * bent
            size, before = rest @ rest, size
            if size < 1e-4 * (slope @ slope):
                break
            way = rest + size / before * way
        now, far = loss(weights), 1.0
        while loss(weights + far * step) > now and far > 1e-4:
            far /= 2
        weights = weights + far * step
    return weights[:-1] * scale, float(weights[-1])


@dataclass(frozen=True)
class LanguageModel:
    """Decisions between two sides: ``weights`` has one row for each of ``sides``."""

    languages: tuple[str, ...]
    sides: tuple[tuple[str, str], ...]
    weights: np.ndarray
    offsets: np.ndarray

    def decide(self, texts: pa.Array) -> np.ndarray:
        """For each text and decision, how clearly it is for the first side (if above 0)."""
        total = np.zeros((len(self.sides), len(texts)))
        runs = np.zeros(len(texts))
        for text, place in _runs(texts):
            runs += np.bincount(text, minlength=len(texts))
            for found, weights in zip(total, self.weights, strict=True):
                found += np.bincount(text, weights=weights[place], minlength=len(texts))
        return (total / np.maximum(runs, 1)).T + self.offsets

    def _winner(self, names: list[str], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the names wins most of its decisions against the others, and how
        likely it beats the strongest of them.  Ties go to the clearer wins."""
        wins, least = np.zeros((len(names), len(margins))), np.ones((len(names), len(margins)))
        for at, (one, other) in enumerate(self.sides):
            if one in names and other in names:
                for name, margin in ((one, margins[:, at]), (other, -margins[:, at])):
                    place = names.index(name)
                    wins[place] += (margin > 0) + 1e-3 * np.tanh(margin)
                    least[place] = np.minimum(least[place], 1 / (1 + np.exp(-np.clip(3 * margin, -50, 50))))
        best = wins.argmax(axis=0)
        return best, least[best, np.arange(len(margins))]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The language of each text, and a score between 0 and 1."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        margins = self.decide(texts)
        families: dict[str, list[str]] = {}
        for language in self.languages:
            families.setdefault(family_of(language), []).append(language)
        family, score = self._winner([f"family {name}" for name in families], margins)
        found = np.full(len(texts), UNDETERMINED, dtype=object)
        for at, members in enumerate(families.values()):
            rows = np.flatnonzero(family == at)
            language, surer = self._winner(members, margins[rows])
            found[rows] = np.array(members, dtype=object)[language]
            score[rows] *= surer
        return found, score


def _labelled(docs: DataFrame) -> DataFrame:
    """At most ``MAX_TEXTS`` texts of each language, drawn by a hash: first a share that
    suits how many there are, then the exact number."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sizes = known.groupBy("lang").count().collect()  # one row a language
    shares = [F.lit(value) for lang, n in sizes for value in (lang, min(1.0, 1.5 * MAX_TEXTS / n))]
    if not shares:
        return known
    draw = F.xxhash64("lang", "text")
    drawn = known.where(F.pmod(draw, F.lit(1 << 20)) < F.create_map(*shares)[F.col("lang")] * (1 << 20))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(draw))
    few = drawn.withColumn("place", place).where(F.col("place") <= MAX_TEXTS)
    return few.select("lang", F.lower("text").alias("text"))


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text", max_rows=256):
                shares = frequencies(part["text"]).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [part["lang"], pa.array([row.tobytes() for row in shares], pa.binary())],
                    ["lang", "shares"],
                )

    sample = stored(_labelled(docs).mapInArrow(measure, "lang string, shares binary"), "languages")
    languages = sorted(row["lang"] for row in sample.select("lang").distinct().collect())
    families = sorted({family_of(language) for language in languages})
    decisions = [(f"family {a}", f"family {b}") for a, b in combinations(families, 2)]
    decisions += [(a, b) for a, b in combinations(languages, 2) if family_of(a) == family_of(b)]
    if not decisions:
        return LanguageModel(tuple(languages), (), np.zeros((0, PLACES)), np.zeros(0))

    roles = [
        (language, at, side)
        for language in languages
        for at, pair in enumerate(decisions)
        for side, name in zip((1, -1), pair, strict=True)
        if name in (language, f"family {family_of(language)}")
    ]

    def learn(table: pa.Table) -> pa.Table:
        x = np.frombuffer(b"".join(table["shares"].to_pylist()), np.float32).reshape(-1, PLACES)
        weights, offset = fit_machine(x.astype(float), table["side"].to_numpy())
        return pa.table(
            {"decision": table["decision"][:1], "weights": pa.array([weights.tolist()]), "offset": [offset]}
        )

    taking_part = sample.sparkSession.createDataFrame(roles, "lang string, decision int, side int")
    learned = (
        sample.join(F.broadcast(taking_part), "lang")
        .groupBy("decision")
        .applyInArrow(learn, "decision int, weights array<double>, offset double")
        .orderBy("decision")
        .toPandas()
    )
    return LanguageModel(
        tuple(languages), tuple(decisions), np.stack(learned["weights"]), learned["offset"].to_numpy()
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with the new columns ``lang_pred`` and ``score``, without ``text``."""
    others = [name for name in docs.columns if name not in ("text", "lang_pred", "score")]
    letters = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text")).alias("text")
    rows = docs.select(*others, letters)
    schema = docs.select(*others, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                language, score = model.predict(part["text"])
                language[part["text"].is_null().to_numpy(zero_copy_only=False)] = UNDETERMINED
                columns = [
                    *part.columns[: len(others)],
                    pa.array(language, pa.string()),
                    pa.array(np.where(language == UNDETERMINED, 0.0, score)),
                ]
                yield pa.RecordBatch.from_arrays(columns, [*others, "lang_pred", "score"])

    return rows.mapInArrow(predict, schema)
