"""Archives, main text and neighbours against plain versions over small rows."""

import base64
import hashlib
import random

import numpy as np
import pytest

from tallyspark.llm import html, neighbours, warc


def test_archive_round_trip(spark, scratch_dir):
    pages = {
        1: "<p>né\r\n\r\nWARC/1.1\r\nx: 1</p>",  # a payload that looks like a record
        2: "same",
        3: "same",
        4: None,
        5: "",
        6: "same",
    }
    rows = [(n, f"http://h.example/{n}" if n != 3 else None, text) for n, text in pages.items()]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archive(df, f"{scratch_dir}/archive")
    records = warc.resolve_revisits(
        warc.read_archive(spark, f"{scratch_dir}/archive"), warc.F.col("payload").alias("content")
    )
    got = {int(r.record_id): r for r in records.collect()}
    assert {n: bytes(r.content).decode() for n, r in got.items()} == {n: t or "" for n, t in pages.items()}
    assert {n: r.refers_to for n, r in got.items() if r.record_type == "revisit"} == {3: "2", 6: "2", 5: "4"}
    for n, text in pages.items():
        digest = base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
        assert got[n].payload_digest == digest


def test_large_pages_do_not_share_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "SIZES", (100, 1000))
    monkeypatch.setattr(warc, "MOST_FILE_BYTES", 6000)
    sizes = [1, 5000, 90, 2000, 800, 900, 700, 999, 3000, 600] * 3
    rows = [(n, f"{n:03}" + "x" * size) for n, size in enumerate(sizes)]
    df = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'u' AS url").coalesce(1)
    warc.write_archive(df, f"{scratch_dir}/archive")
    files = spark.read.format("binaryFile").load(f"{scratch_dir}/archive").select("content").collect()
    held = [[len(record[-1]) for record in warc.parse_records(bytes(f.content))] for f in files]
    assert sorted(size for file in held for size in file) == sorted(size + 3 for size in sizes)
    assert all(len(file) == 1 or sum(file) <= 6000 for file in held)
    warc.write_archive(df.limit(0), f"{scratch_dir}/empty")
    assert warc.read_archive(spark, f"{scratch_dir}/empty").collect() == []


def test_small_payloads_are_never_revisits(spark):
    df = spark.createDataFrame([(1, "ab"), (2, "ab"), (3, "abcd"), (4, "abcd")], "page_id long, html string")
    assert [r.page_id for r in warc.mark_revisits(df, min_bytes=3).collect()] == [4]


def test_shared_frame_is_deleted(spark):
    frame = "<html><body><div>Top line</div>{}<div>Contact us</div></body>"
    rows = [
        (1, "http://a.example/x/1", frame.format("<p>First <b>story</b> &amp;\n more</p>")),
        (2, "http://a.example/x/2", frame.format("<p>Second</p><p>story</p>")),
        (3, "http://b.example/", "<nav>menu</nav><article><h1>T</h1>Body</article><form>f</form>"),
        (4, None, None),
        (5, "no address", "<div class='ad'>buy</div>plain"),
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html.extract_main_text(df).collect()}
    assert got == {1: "First story & more", 2: "Second\nstory", 3: "T\nBody", 4: "", 5: "plain"}
    assert html.extract_main_text(df.limit(0)).collect() == []
    one, two = html.page_lines(rows[0][2]), html.page_lines(rows[1][2])
    assert html.main_text(one, two) == "First story & more"
    assert html.main_text(two, one) == "Second\nstory"
    assert html.shared_lines(list("abcab"), list("xabyab")) == {0, 1, 3, 4}


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<div class='content has-sidebar'><p>Story</div><div class='sidebar'>x</div>", "Story"),
        ("<article class='post comments-open'>Story<div id=comments>x</div></article>", "Story"),
        ("<article>Story<section id='related-work'>Others</section></article>", "Story\nOthers"),
        ("<head><title>t</title><meta name=a><body><p>Story", "Story"),
        ("<head><title>t</title><p>Story", "Story"),
        ("<div class=promo><div class=banner><p>A long story</div></div><div class=ad>x</div>", "A long story"),
        ("<div class=ad>" * 20 + "<p>A long story", "A long story"),
        ("<div>Story</div><div class='site-footer'>x</div><div id=comments>much longer</div>", "Story"),
    ],
)
def test_markup_keeps_the_article(page, text):
    assert html.main_text(html.page_lines(page), None) == text


def test_copies_do_not_delete_the_article(spark):
    frame = "<div>Top line</div>{}<div>Contact us</div>"
    story = "".join(f"<p>Paragraph {n} of a long story</p>" for n in range(9))
    pages = {
        "/a": frame.format("<p>Something else altogether</p>"),
        "/b": frame.format(story + "<p>old end</p>"),
        "/b/2": frame.format(story + "<p>new end</p>"),
        "/b/print": story + "<p>new end</p>",
    }
    rows = [(n, f"http://a.example{path}", page) for n, (path, page) in enumerate(pages.items())]
    rows += [(n + 10, f"http://b.example/{n}", rows[n][2]) for n in (1, 2)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html.extract_main_text(df.where("page_id < 10")).collect()}
    text = "\n".join(f"Paragraph {n} of a long story" for n in range(9))
    assert got == {
        0: "Something else altogether",
        1: f"{text}\nold end",
        2: f"{text}\nnew end",
        3: f"{text}\nnew end",
    }
    alone = html.extract_main_text(df.where("page_id > 10")).collect()
    assert len(alone) == 2 and all(text in r.text for r in alone)


def test_text_does_not_depend_on_partitions(spark):
    frame = "<div>Top line of {0}</div><div>In folder {1}</div><p>Story {2} {0}</p>{3}<div>Contact us</div>"
    copied = "".join(f"<p>Paragraph {n} of a text with many copies</p>" for n in range(9))
    rows = []
    for n in range(120):
        host, folder = n % 3, n % 4
        page = frame.format(host, folder, n, copied if n % 2 else "")
        rows.append((n, f"http://h{host}.example/f{folder}/{n}", page))
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    expected = {n: f"Story {n} {n % 3}" for n in range(0, 120, 2)}
    story = "\n".join(f"Paragraph {n} of a text with many copies" for n in range(9))
    # the copies are compared with pages of another folder, which has its own line
    expected |= {n: f"In folder {n % 4}\nStory {n} {n % 3}\n{story}" for n in range(1, 120, 2)}
    for partitions in (1, 4, 50):
        found = html.extract_main_text(df.repartition(partitions)).collect()
        assert {r.page_id: r.text for r in found} == expected and len(found) == 120


def test_a_teaser_in_the_frame_is_no_article(spark):
    frame = "<div>Top line</div><p>{}</p><article>Read our <b>offers</b></article>"
    stories = ["A story about the first of two things", "Something else, told at similar length"]
    rows = [(n, f"http://a.example/{n}", frame.format(story)) for n, story in enumerate(stories)]
    rows += [(n + 2, f"http://b.example/{n}", f"<div>By {n}</div><article>Same<p>{n}</article>") for n in (0, 1)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html.extract_main_text(df).collect()}
    assert got == {0: stories[0], 1: stories[1], 2: "Same\n0", 3: "Same\n1"}


def test_nested_wrappers_change_nothing_else():
    page = "<div class=banner>" * 3000 + "<p>A long story</p><div class=ad>buy</div>" + "</div>" * 3000
    assert html.main_text(html.page_lines(page), None) == "A long story"


@pytest.mark.parametrize("dimensions", [3, 64])
def test_neighbours(spark, dimensions, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTOR_BLOCK", 150)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 20)
    points = np.random.default_rng(1).standard_normal((400, dimensions))
    points[100:160] = points[100]  # more equal vectors than are asked for
    rows = [(n, p.tolist()) for n, p in enumerate(points)]
    odd = [None, [], [0.0] * dimensions, [float("nan")] * dimensions, [None] * dimensions]
    rows += [(1000 + n, p) for n, p in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.where("vec_id % 20 = 0"), k=20).collect()
    ids = np.arange(400)
    assert {r.query_id for r in got} == set(range(0, 400, 20))
    for query in range(0, 400, 20):
        score = (points * points[query]).sum(axis=1)
        best = [n for n in np.lexsort((ids, -score)) if n != query][:20]
        own = sorted((r.rank, r.vec_id) for r in got if r.query_id == query)
        assert len(set(best) & {n for _, n in own}) >= 18
        if query == 100:
            assert own == list(enumerate(range(101, 121), 1)) or dimensions == 3
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0


@pytest.mark.parametrize("most_bits", [10, 1 << 28])
def test_alignment_is_a_longest_common_subsequence(monkeypatch, most_bits):
    monkeypatch.setattr(html, "MOST_BITS", most_bits)
    draw = random.Random(14)
    for _ in range(300):
        one, other = ([draw.choice("abc") for _ in range(draw.randint(0, 9))] for _ in range(2))
        longest = [[0] * (len(other) + 1) for _ in range(len(one) + 1)]
        for i, a in enumerate(one):
            for j, b in enumerate(other):
                longest[i + 1][j + 1] = longest[i][j] + 1 if a == b else max(longest[i][j + 1], longest[i + 1][j])
        found = [one[at] for at in sorted(html.shared_lines(one, other))]
        assert len(found) == longest[-1][-1]
        rest = iter(other)
        assert all(line in rest for line in found)
