"""Operators on documents against brute-force versions, over small made-up texts
with NULLs, empty and repeated rows, ties and a column named like a helper."""

import itertools
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tallyspark.llm import leaks, lines, minhash, mixing, passages, pii, quality

SCHEMA = "doc_id long, text string, lang string, source string, row string"
SPACE = " \t\n\r\x0b\x0c"


def words_of(text):
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, copies with small changes, shared passages."""
    draw = random.Random(3)
    vocabulary = [f"w{n}é" if n % 7 == 0 else f"Word{n}" for n in range(400)]
    base = [[draw.choice(vocabulary) for _ in range(draw.randint(1, 120))] for _ in range(40)]
    passage = [draw.choice(vocabulary) for _ in range(30)]
    for at in range(0, 40, 4):
        base[at][1:1] = passage
    for at in range(20):
        copy = list(base[at])
        copy[len(copy) // 2] = "changed"
        base.append(copy if at % 2 else list(base[at]))
    made = [
        "".join(w + draw.choice(SPACE if at % 3 else " ") for w in line) for at, line in enumerate(base)
    ]
    return [None, "", " \n ", "one", "one", "two words", "x" * 300_000, *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, text, None, ["a", "b", None][n % 3], "clash") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages(docs, texts, empty, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_BYTES", 20_000)  # many blocks
    said = [words_of(text) for text in texts]
    first = {}
    for n, line in enumerate(said):
        for at in range(len(line) - 12):
            first.setdefault(tuple(line[at : at + 13]), n)
    got = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    assert len(got) == len(texts)
    for n, line in enumerate(said):
        starts = [at for at in range(len(line) - 12) if first[tuple(line[at : at + 13])] < n]
        covered = {at + k for at in starts for k in range(13)}
        kept = b" ".join(w for at, w in enumerate(line) if at not in covered).decode()
        assert (got[n].text, got[n].n_words, got[n].n_removed) == (kept, len(line), len(covered))
    assert passages.remove_repeated_passages(empty).count() == 0


def cpu_seconds(work):
    """The least of three runs."""
    seconds = []
    for _ in range(3):
        started = time.process_time()
        work()
        seconds.append(time.process_time() - started)
    return min(seconds)


def test_sketching_passages_costs_little_more_than_reading_them():
    """A full block of made-up texts, each a row of random numbers."""
    drawn = np.random.default_rng(5).integers(0, 100_000, (2_000, 600))
    texts = [" ".join(map(str, line)) for line in drawn.tolist()]
    table = pa.table({"block": [0] * len(texts), "doc_id": range(len(texts)), "text": texts})
    sketch = passages._sketch(passages._Layout(100 * passages.BLOCK_BYTES, 100), 13)
    assert cpu_seconds(lambda: sketch(table)) < 2.5 * cpu_seconds(lambda: passages._Block(table, 13))


@pytest.mark.parametrize("blocks", [1, 2, 100, 1_000, 6_000])
def test_messages_between_blocks_stay_large(blocks):
    layout = passages._Layout(blocks * passages.BLOCK_BYTES, blocks)
    ranges = 1 << layout.shard_bits
    assert passages.BLOCK_BYTES / ranges > 4_000  # bytes of text that a message stands for
    assert blocks / ranges <= 8  # blocks' worth of windows that a range holds


def test_near_duplicates(docs, texts, empty, monkeypatch):
    monkeypatch.setattr(minhash, "TILE", 8)  # every larger key is dealt into tiles
    sets = []
    for text in texts:
        line = [w.lower() for w in words_of(text)]
        sets.append({tuple(line[at : at + 3]) for at in range(max(1, len(line) - 2))} if line else set())
    label = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    got = {r.doc_id: r for r in minhash.group_duplicates(docs, 3, 85).collect()}
    assert [got[n].component_id for n in range(len(sets))] == label
    assert [got[n].n_shingles for n in range(len(sets))] == [len(s) for s in sets]
    assert minhash.group_duplicates(empty).count() == 0
    kept = minhash.remove_duplicates(docs, 3, 85)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label))


def test_lines(spark, empty):
    shared = "first line\n\n second line \nthird line"
    rows = [
        (1, f"intro\n{shared}\nend"),
        (2, f"{shared}\nown text"),
        (3, shared),
        (4, "first line\nsecond line"),
        (5, None),
        (6, ""),
        (None, shared),
        (7, "a\nb\nc\na\nb\nc"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS covered")
    got = {r.doc_id: r for r in lines.remove_repeated_lines(df).collect()}
    assert got[1].text == rows[0][1]
    assert got[2].text == "\nown text"
    assert got[3].text == got[None].text == ""
    assert (got[4].text, got[5].text, got[6].text) == (rows[3][1], None, "")
    assert (got[7].text, got[7].removed_lines) == ("a\nb\nc", 3)
    assert lines.remove_repeated_lines(empty).count() == 0


def test_lines_equal_brute_force(spark):
    draw = random.Random(11)
    spaces = ["", " ", "\t", "\r", " \x0b"]
    texts = ["\n".join(draw.choice("abcd") + draw.choice(spaces) for _ in range(draw.randint(0, 9))) for _ in range(80)]
    seen, expected = set(), {}
    for n, text in enumerate(texts):
        split = text.split("\n")
        filled = [at for at, line in enumerate(split) if line.strip()]
        covered = set()
        for at in range(len(filled) - 2):
            window = tuple(split[k].strip() for k in filled[at : at + 3])
            if window in seen:
                covered.update(filled[at : at + 3])
            seen.add(window)
        left = "\n".join(line for at, line in enumerate(split) if at not in covered)
        expected[n] = (left if left.strip() or not covered else "", len(covered))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.text, r.removed_lines) for r in lines.remove_repeated_lines(docs).collect()}
    assert got == expected


def test_leaks_with_replaced_words(spark, empty):
    item = [f"term{n}" for n in range(24)]
    changed = [w if n % 8 != 5 else "other" for n, w in enumerate(item)]
    filler = [f"filler{n}" for n in range(50)]
    texts = {
        1: " ".join(filler + item + filler),
        2: " ".join(filler + [f"“{changed[0]}”".strip("“”").upper() + ","] + changed[1:]),
        3: " ".join(filler),
        4: " ".join(item[:8] + filler),
        5: None,
        6: "",
    }
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "short")], "item_id long, text string")
    got = {r.doc_id: r for r in leaks.find_leaks(df, bench).collect()}
    assert set(got) == {1, 2}
    assert (got[1].item_id, got[1].first_word, got[1].overlap, got[1].agreeing) == (9, 50, 24, 24)
    # the last two words after a replaced one are too few to go on
    assert (got[2].overlap, got[2].agreeing) == (21, 19)
    assert {r.doc_id for r in leaks.remove_leaking(df, bench).collect()} == {3, 4, 5, 6}
    assert leaks.find_leaks(empty, bench).count() == 0
    assert leaks.find_leaks(df, bench.limit(0)).count() == 0


@pytest.mark.parametrize("length", range(7, 13))
def test_short_items_with_any_quarter_replaced(length):
    item = [f"term{n}" for n in range(length)]
    block = leaks.BenchmarkBlock([5, 6], [" ".join(item), "never there"])
    texts, agreeing = [], []
    for replaced in range(length // 4 + 2):
        for places in itertools.combinations(range(length), replaced):
            line = [f"other{n}" if n in places else word for n, word in enumerate(item)]
            texts.append(" ".join(["before", *line, "after too short"]))
            agreeing.append(length - replaced)
    found = {t: (i, n) for t, i, _, _, n in block.leaks(leaks.pa.array(texts))}
    assert found == {t: (5, n) for t, n in enumerate(agreeing) if n >= 0.75 * length}


def test_items_of_few_words_must_occur_in_full():
    block = leaks.BenchmarkBlock([5, 6], ["who wrote the first long novel", "yes no"])
    texts = ["Say: who wrote the first long novel?", "who wrote the first short novel", "no yes", "yes, no", ""]
    found = {(t, i, start, n) for t, i, start, _, n in block.leaks(leaks.pa.array(texts))}
    assert found == {(0, 5, 1, 6), (3, 6, 0, 2)}


def test_equal_words_stay_cheap():
    """Every word of the text fits every place of the item."""
    block = leaks.BenchmarkBlock([5], ["word " * 300])
    started = time.perf_counter()
    (leak,) = block.leaks(leaks.pa.array(["word " * 100_000]))
    assert leak[3:] == (300, 300)
    assert time.perf_counter() - started < 20


def test_items_that_repeat_themselves():
    """Only the second turn of the item's refrain is in the text, with what follows it."""
    refrain = [f"la{n}" for n in range(11)]
    item = [*refrain, *(f"verse{n}" for n in range(9)), *refrain, "end"]
    block = leaks.BenchmarkBlock([5], [" ".join(item)])
    (leak,) = block.leaks(leaks.pa.array([" ".join(["x", "y", *refrain, "end", "z"])]))
    assert leak[2:] == (2, 12, 12)


def test_personal_data(spark, empty):
    # addresses, numbers and names are made up for the test
    text = "é mail a.b@c.example, ip 10.0.0.255 or 10.0.0.256 card 4111 1111 1111 1111 call +1 (555) 555-0100."
    rows = [(n, text + f" agent Zed{n % 2}") for n in range(6)] + [(6, None), (7, ""), (8, "@" * 50_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = pii.find_personal_data(df, threshold=0.5)
    got = {r.doc_id: r for r in found.collect()}
    spans = {kind: [text[s.start : s.end] for s in got[0][kind]] for kind in pii.KINDS}
    assert spans == {
        "email": ["a.b@c.example"],
        "ip": ["10.0.0.255"],
        "card": ["4111 1111 1111 1111"],
        "phone": ["+1 (555) 555-0100"],
    }
    assert "agent" in [rows[0][1][s.start : s.end] for s in got[0].terms]
    assert all(not got[n][kind] for n in (6, 7, 8) for kind in pii.KINDS)
    clean = {r.doc_id: r.text for r in pii.sanitise(df, found).collect()}
    assert "[EMAIL]" in clean[0] and not re.search("4111|c.example|agent", clean[0])
    assert clean[7] == ""
    assert pii.find_personal_data(empty).count() == 0


def test_many_addresses_in_one_text(spark):
    """Made-up addresses; each further one must not cost more than the first."""
    address = [f"10.{n % 7}.{n // 250 % 250}.{n % 250}" for n in range(100_000)]
    docs = spark.createDataFrame([(1, "é ".join(address))], "doc_id long, text string")
    (row,) = pii.find_patterns(docs).collect()
    assert [span.value for span in row.ip] == address
    at = 0
    for span in row.ip:
        assert (span.start, span.end) == (at, at + len(span.value))
        at = span.end + 2


def test_revealing_names_are_marked_everywhere(spark):
    # names and addresses are made up for the test
    far = " ".join(["and"] * 40)
    texts = [f"Quill. writes\tfrom q@mail.example {far}\n\n{far} says Quill, Vex" for _ in range(3)]
    texts += ["only (quill) \n here", *[f"and {n} writes from says only here" for n in range(40)]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    df = df.union(df.where("doc_id = 3"))
    found = pii.find_personal_data(df)
    got = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.terms] for r in found.collect()}
    assert got.pop(0) == got.pop(1) == got.pop(2) == ["Quill.", "Quill,", "Vex"]
    assert got.pop(3) == ["(quill)"]
    assert not any(got.values())
    assert found.count() == df.count()
    assert not any("quill" in r.text.lower() for r in pii.sanitise(df, found).collect())


def test_mix_meets_targets(docs, texts, empty):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts)
    total = sum(r.size for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert target <= 2 * sum(r.size for r in own) + 1e-6
        assert sum(r.copies * r.size for r in own) == pytest.approx(target, rel=0.03)
    assert all(0 <= r.copies <= 2 for r in rows)
    again = mixing.mix_sources(docs.repartition(3)).collect()
    assert {(r.doc_id, r.copies) for r in rows} == {(r.doc_id, r.copies) for r in again}
    assert mixing.mix_sources(empty).count() == 0


def test_quality_on_held_out_labels(spark, data_dir, docs, empty):
    folder = f"{data_dir}/sf0.01"
    features = quality.with_features(spark.read.parquet(f"{folder}/documents.parquet"))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    x, good = quality.labelled_sample(features, labels.where("doc_id % 5 <> 0"))
    model = quality.fit_ranking(x, good)
    unseen, truth = quality.labelled_sample(features, labels.where("doc_id % 5 = 0"))
    cut = quality.quantile_cut(model.scores(x), good)
    assert ((model.scores(unseen) >= cut) == truth).mean() > 0.95
    assert quality.keep_good(docs, model, 0.0).count() == docs.count()
    assert quality.with_features(empty).count() == 0
    nobody = quality.fit_ranking(x[:0], good[:0])
    assert nobody.scores(x[:2]).tolist() == [0.5, 0.5]


def test_quality_learns_from_all_labels(spark):
    draw = np.random.default_rng(5)
    good = draw.random(30_000) < 0.5
    x = draw.standard_normal((len(good), len(quality.FEATURES))) + 0.4 * good[:, None]
    names = ", ".join(f"{name} double" for name in quality.FEATURES)
    rows = [(n, *values) for n, values in enumerate(x.tolist())]
    features = spark.createDataFrame(rows, f"doc_id long, {names}")
    labels = spark.createDataFrame(enumerate(good.astype(int).tolist()), "doc_id long, quality int")
    labelled = quality.labelled_features(features, labels)
    assert labelled.count() == len(good)
    model, whole = quality.fit_labelled(labelled), quality.fit_ranking(x, good)
    assert np.allclose(model.weights, whole.weights) and np.isclose(model.offset, whole.offset)
    # the best weights are known: the distance of the means, for features of variance 1
    assert np.allclose(model.weights, 0.4, atol=0.06)
    cut, scores = quality.best_cut(labelled, model), model.scores(x)
    wrong = [(scores[good] < limit).mean() + (scores[~good] >= limit).mean() for limit in (cut, quality.quantile_cut(scores, good))]
    assert abs(wrong[0] - wrong[1]) < 0.001


def test_repeated_and_missing_ids_do_not_multiply(spark):
    made = [" ".join(f"w{n}x{k}" for k in range(20 + n)) for n in range(6)]
    rows = [(1, made[0])] * 3 + [(None, made[1])] * 3 + [(None, made[0]), (None, made[2])]
    rows += [(2, made[3]), (2, made[4]), (3, made[3]), (4, None)]
    df = spark.createDataFrame([(*row, "s") for row in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, df, "")
    assert kept.columns == df.columns
    alone = [(1, made[0]), (None, made[1]), (None, made[2]), (2, made[3]), (2, made[4]), (4, None)]
    assert sorted(map(str, alone)) == sorted(str((r.doc_id, r.text)) for r in kept.collect())
    for docs in (df, kept):
        copies = sum(r.copies for r in corpus_pipeline.mixing.mix_sources(docs).collect())
        mixed = corpus_pipeline.mix_to_weights(spark, docs, "").collect()
        size = sum(len(r.text.split()) for r in docs.collect() if r.text)
        assert abs(len(mixed) - copies) <= 1
        assert abs(sum(len(r.text.split()) for r in mixed) - 1.5 * size) <= 25
