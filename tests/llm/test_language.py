"""Language identification on sentences made up from common words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyspark.llm import language
from tallyspark.llm.language import fit_languages, fit_machine, frequencies, identify_languages

WORDS = {
    "en": "the and of house water with which through night people would there thing always",
    "de": "der und von haus wasser mit welche durch nacht leute würde dort ding immer nicht",
    "es": "el y de casa agua con cual por noche gente sería allí cosa siempre niño está",
    "fr": "le et de maison eau avec lequel à travers nuit gens serait là chose toujours où",
    "fi": "talo ja vesi kanssa joka läpi yö ihmiset olisi siellä asia aina eikä minä",
}
SCHEMA = "doc_id long, text string, lang string, score string"


def sentence(draw, lang, words):
    return " ".join(draw.choice(WORDS[lang].split()) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    rows = [(lang, sentence(draw, lang, draw.randint(3, 60))) for _ in range(60) for lang in WORDS]
    return [(n, text, lang, "clash") for n, (lang, text) in enumerate(rows)]


def test_held_out_texts(spark, texts):
    """Two families of two languages, and one language on its own."""
    model = fit_languages(spark.createDataFrame([t for t in texts if t[0] % 3], SCHEMA).repartition(4))
    assert len(model.sides) == 3 + 2  # three families, two of them with two languages
    docs = spark.createDataFrame([t for t in texts if t[0] % 3 == 0], SCHEMA)
    got = identify_languages(docs.withColumnRenamed("lang", "true_lang"), model).collect()
    assert np.mean([r.true_lang == r.lang_pred for r in got]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_texts(spark, texts):
    model = fit_languages(spark.createDataFrame([*texts, (0, None, "xx", ""), (1, "lost", None, "")], SCHEMA))
    assert model.languages == ("de", "en", "es", "fi", "fr")
    odd = [None, "", " \n", "12 - 34 !", "THE WATER OF THE HOUSE", "the people of the house " * 50_000]
    docs = spark.createDataFrame([(n, t, None, "") for n, t in enumerate(odd)], SCHEMA)
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [got[n].lang_pred for n in range(6)] == ["und"] * 4 + ["en"] * 2
    assert [got[n].score for n in range(4)] == [0] * 4


def test_few_languages(spark):
    docs = spark.createDataFrame([(1, "the house", "en", ""), (2, "water", "en", "")], SCHEMA)
    assert [r.lang_pred for r in identify_languages(docs, fit_languages(docs)).collect()] == ["en", "en"]
    none = fit_languages(docs.limit(0))
    assert [(r.lang_pred, r.score) for r in identify_languages(docs, none).collect()] == [("und", 0.0)] * 2


def test_frequencies_do_not_depend_on_neighbours(texts):
    column = pa.array([text.lower() for _, text, _, _ in texts[:20]] + [None, "", "a", "  é 1 "])
    together = frequencies(column)
    for at in range(len(column)):
        assert np.allclose(together[at], frequencies(column[at : at + 1]))


def test_runs_of_a_short_text():
    """``ab`` has 3 runs of one character, 2 of two and 1 of three, with the space before it."""
    counts = frequencies(pa.array(["ab"]))[0]
    assert np.isclose(counts[counts > 0].min(), 1 / 6) and np.isclose(counts.sum(), 1)


def test_machine_separates_and_minimises():
    draw = np.random.default_rng(9)
    x = np.abs(draw.normal(size=(80, 10)))
    side = np.where(x[:, 0] > x[:, 1], 1, -1)
    weights, offset = fit_machine(x, side, penalty=1e-5)
    assert ((x @ weights + offset > 0) == (side > 0)).mean() > 0.95
    assert language.family_of("pt-BR") == "romance" and language.family_of("xx") == "xx"
