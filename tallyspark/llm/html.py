"""Main text of web pages, by comparing each page with its nearest neighbour.

Pages of one site share their frame: menus, notices, footers.  Each page is paired
with a page of the deepest URL folder that both share on one host.  The text lines of
both are aligned by their longest common subsequence, and shared lines are deleted.
Copies of a page, such as revisions and print views, say nothing about its frame: the
nearest page that is none is taken.

Every page is compared.  Markup then corrects the outcome where it speaks: lines within
an ``article`` or ``main`` element are kept, though some stand on the neighbour too, and
lines of menus, adverts, forms, comments and the like go, though no other page has them.
An article that the neighbour has in full, such as a teaser in the frame, does not speak
for a page with more text of its own.

A line is the text of one block element, with character references decoded and
white space reduced to single spaces.  A NULL or empty page gives an empty text; a
page without a neighbour on its host is judged by its markup alone.  The neighbours
of a folder are chosen by aggregation, so a host of any size is spread over tasks,
and the texts do not depend on how pages are dealt out to them.  Of a neighbour only
the digests and lengths of its lines travel.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import stored

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*+>"
    r".*?(?:</(?P=raw)\s*+>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[/!?a-z][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
#: Elements that run on within a line of text.
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_FRAME = frozenset("nav footer aside form button dialog menu".split())
#: Names in class, id or role that mark page furniture, as a whole: an element of class
#: ``has-sidebar`` or ``comments-open`` is none.
_MARKED = re.compile(
    r"(?:ads?|adverts?|advertisements?|advertising|sponsor(?:s|ed)?|promos?|promotions?|banner|"
    r"cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|nav|navbar|navigation|menu|"
    r"breadcrumbs?|sidebar|footer|header|masthead|contentinfo|complementary|social|share|sharing|"
    r"related|comments?|disqus|replies"
    r"|(?:site|page|main|top|bottom|global|primary|secondary|mobile|left|right|sub)[-_]?"
    r"(?:nav|navbar|navigation|menu|sidebar|footer|header|banner)"
    r"|(?:nav|menu|footer|header|sidebar)[-_](?:bar|menu|nav|links?|items?|widgets?|container|wrapper)"
    r"|(?:ads?|advert|sponsor|promo|banner)[-_](?:\d+|slot|unit|box|banner|container|wrapper|top|bottom)"
    r"|(?:cookies?|consent)[-_](?:banner|notice|bar|consent|popup|modal)"
    r"|newsletter[-_](?:signup|form|box)|(?:social|share)[-_](?:links|buttons|icons|bar|media)"
    r"|related[-_](?:posts|articles|links|stories|content)"
    r"|(?:post[-_])?comments?[-_]?(?:area|list|section|thread|form|body)|post[-_]comments"
    r"|disqus[-_]thread)",
    re.IGNORECASE,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_COMMENTS = re.compile(r"comment|disqus|replies", re.IGNORECASE)

#: Folders of a URL that count when pages are paired; all below the last count as one.
FOLDERS = 8

#: Pages of other content that are kept at hand for the pages of a folder.
NEIGHBOURS = 4

#: Memory for the alignment of two pages: bits, of which a pair of lines needs one.
MOST_BITS = 1 << 28

#: Share of the shorter page's text from which two pages are copies.
COPY_SHARE = 0.8

ARTICLE, FRAME, OPEN = "article", "frame", "open"

#: Digest and length of a line.
Line = tuple[int, int]


def _is_frame(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _FRAME or tag == "header" and not in_article:
        return True
    if tag in ("body", "html", "main") or not attributes:
        return False
    names = [n for value in _NAMED.findall(attributes) for n in value.strip("\"'").split()]
    if tag == "article":  # within another one it may be a comment on it
        return in_article and any(n.lower() in ("comment", "comment-body") for n in names)
    return any(map(_MARKED.fullmatch, names))


def page_lines(page: str) -> list[tuple[str, str]]:
    """The text lines of a page, each with the part of the page that it is in.

    An element whose name marks it as furniture is none if it holds most of the text of
    a page without an article.
    """
    lines, marked = _read_lines(page, set())
    if any(part == ARTICLE for _, part in lines):
        return lines
    text = sum(marked.values()) + sum(len(t) for t, part in lines if part != FRAME)
    if 2 * max(marked.values(), default=0) > text:
        lines, _ = _read_lines(page, _wrappers(page))
    return lines


def _wrappers(page: str) -> set[int]:
    """Where the elements begin that are furniture by name, but hold most of the text
    outside comments and elements that are furniture by their tag."""
    sizes: dict[int, int] = {}
    opened: dict[str, list[tuple[int, int, int]]] = defaultdict(list)
    level: Counter[str] = Counter()
    text = at = article = depth = 0
    skipped = ""
    for token in _TOKEN.finditer(page):
        if not skipped:
            text += len("".join(page[at : token.start()].split()))
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag or tag in _VOID:
            continue
        closing = bool(token["close"])
        if skipped:
            if tag == skipped:
                depth += -1 if closing else 1
                skipped = skipped if depth else ""
            continue
        if closing:
            level[tag] -= 1
            while opened[tag] and opened[tag][-1][1] >= level[tag]:
                start, _, before = opened[tag].pop()
                sizes[start] = text - before
        elif _is_frame(tag, token["attributes"], article > 0):
            if _is_frame(tag, "", article > 0) or _COMMENTS.search(token["attributes"]):
                skipped, depth = tag, 1
                continue
            opened[tag].append((token.start(), level[tag], text))
        level[tag] += not closing
        if tag in ("article", "main"):
            article = max(0, article + (-1 if closing else 1))
    if not skipped:
        text += len("".join(page[at:].split()))
    sizes |= {start: text - before for left in opened.values() for start, _, before in left}
    return {start for start, size in sizes.items() if 2 * size > text}


def _read_lines(page: str, wrappers: set[int]) -> tuple[list[tuple[str, str]], dict[int, int]]:
    """The lines, and the characters in each element that is frame by its name only,
    comments excepted.  Elements that begin at ``wrappers`` are not judged by name."""
    lines: list[tuple[str, str]] = []
    marked: dict[int, int] = {}
    pieces: list[str] = []
    article = 0
    skipped, depth, comments, by_name = "", 0, False, -1

    def end_line() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            lines.append((text, FRAME if skipped else ARTICLE if article else OPEN))
            if skipped and by_name >= 0:
                marked[by_name] = marked.get(by_name, 0) + len(text)

    at = 0
    for token in _TOKEN.finditer(page):
        pieces.append(page[at : token.start()])
        at = token.end()
        if not (tag := token["tag"]):
            continue
        tag = tag.lower()
        closing = bool(token["close"])
        attributes = "" if token.start() in wrappers else token["attributes"]
        frame = not closing and _is_frame(tag, attributes, article > 0)
        if tag == "br":
            pieces.append(" ")
        if tag in _VOID or tag in _INLINE and not frame and tag != skipped:
            continue
        end_line()
        main = tag in ("article", "main")
        if skipped and main and not closing and not frame and not comments:
            skipped = ""  # the article has begun, so the element before it was never closed
        if skipped:
            if tag == skipped:
                depth += -1 if closing else 1
                if not depth:
                    skipped = ""
            elif main and closing and article and not comments:
                skipped, article = "", article - 1
        elif frame:
            skipped, depth, comments = tag, 1, bool(_COMMENTS.search(attributes))
            by_name = -1 if comments or _is_frame(tag, "", article > 0) else token.start()
        elif main:
            article = max(0, article + (-1 if closing else 1))
    pieces.append(page[at:])
    end_line()
    return lines, marked


def _growth(one: list[Hashable], other: list[Hashable]) -> Iterator[int]:
    """For the start of ``one``, one line longer each time, a whole number whose bits are 0
    where its common subsequence with ``other`` gets longer."""
    there: dict[Hashable, int] = {}
    for at, line in enumerate(other):
        there[line] = there.get(line, 0) | 1 << at
    full = (1 << len(other)) - 1
    grows = full
    yield grows
    for line in one:
        hit = grows & there.get(line, 0)
        grows = (grows + hit | grows - hit) & full
        yield grows


def _align(one: list[Hashable], other: list[Hashable]) -> list[int]:
    """Positions in ``one`` of a longest common subsequence."""
    if len(one) > 1 and len(one) * len(other) > MOST_BITS:
        # cut both where the halves have most in common, then align them apart
        half = len(one) // 2
        lengths = []
        for part, against in ((one[:half], other), (one[:half - 1:-1], other[::-1])):
            *_, grows = _growth(part, against)
            zeros = (bit == "0" for bit in reversed(f"{grows:0{len(other)}b}"))
            lengths.append([0, *accumulate(zeros)])
        cut = max(range(len(other) + 1), key=lambda at: lengths[0][at] + lengths[1][len(other) - at])
        return _align(one[:half], other[:cut]) + [half + at for at in _align(one[half:], other[cut:])]
    steps = list(_growth(one, other))
    row, column, shared = len(one), len(other) - 1, []
    while row and column >= 0:
        if steps[row] >> column & 1:
            column -= 1
        elif steps[row - 1] >> column & 1:
            row, column = row - 1, column - 1
            shared.append(row)
        else:
            row -= 1
    return shared


def shared_lines(one: list[Hashable], other: list[Hashable]) -> set[int]:
    """Positions in ``one`` of a longest common subsequence with ``other``.  Lines that
    only one page has can't be part of it."""
    common = set(one) & set(other)
    places = [at for at, line in enumerate(one) if line in common]
    found = _align([one[at] for at in places], [line for line in other if line in common])
    return {places[at] for at in found}


def is_copy(one: list[Line], other: list[Line]) -> bool:
    """Whether two pages share most of the text of the shorter one."""
    shared = sum(one[at][1] for at in shared_lines(one, other))
    return shared > COPY_SHARE * min(sum(size for _, size in page) for page in (one, other))


def kept_lines(lines: list[tuple[str, str]], shared: set[int]) -> list[str]:
    """The lines at other places than the ``shared`` ones, corrected by markup."""
    own = [text for at, (text, part) in enumerate(lines) if part == OPEN and at not in shared]
    article = [at for at, (_, part) in enumerate(lines) if part == ARTICLE]
    texts = [lines[at][0] for at in article]
    if article and (not shared.issuperset(article) or sum(map(len, own)) <= sum(map(len, texts))):
        return texts
    # a copy of the same page shares everything
    return own or [text for text, part in lines if part == OPEN]


def main_text(lines: list[tuple[str, str]], neighbour: list[tuple[str, str]] | None) -> str:
    """The lines that the neighbour does not share, corrected by markup."""
    shared = shared_lines([t for t, _ in lines], [t for t, _ in neighbour]) if neighbour else set()
    return "\n".join(kept_lines(lines, shared))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``html`` by ``lines``, a few pages at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            lines = [
                [{"text": text, "part": where} for text, where in page_lines(page.as_py() or "")]
                for page in part.column("html")
            ]
            names = ["page_id", "url", "lines"]
            columns = [part.column("page_id"), part.column("url"), pa.array(lines, _LINES)]
            yield pa.RecordBatch.from_arrays(columns, names)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of pages, by the first of their ``near`` pages that is no copy."""

    def digests(lines: pa.Scalar) -> list[Line]:
        return [(line["digest"], line["size"]) for line in lines.as_py()]

    for batch in batches:
        texts = []
        for lines, own, near in zip(*map(batch.column, ("lines", "digests", "near")), strict=True):
            page = digests(own)
            others = map(digests, near.values) if near.is_valid else ()
            neighbour = next((other for other in others if not is_copy(page, other)), [])
            kept = kept_lines([(line["text"], line["part"]) for line in lines.as_py()], shared_lines(page, neighbour))
            texts.append("\n".join(kept))
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])


_LINES = pa.list_(pa.struct([("text", pa.string()), ("part", pa.string())]))


def _folders(url: Column) -> Column:
    """The host of a URL and the folders of its path, each with all above it; NULL without a host."""
    address = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)"
    host = F.lower(F.regexp_extract(url, address, 1))
    names = F.split(F.regexp_extract(url, address, 2), "/")
    depth = F.least(F.greatest(F.size(names) - 1, F.lit(1)), F.lit(FOLDERS + 1))
    above = F.transform(F.sequence(F.lit(1), depth), lambda n: F.concat_ws("/", host, F.slice(names, 1, n)))
    return F.when(host != "", above)


def _first_of_each(rows: DataFrame, key: str, *nearest: Column | str) -> DataFrame:
    """At most ``NEIGHBOURS`` rows per key: the nearest of each topic, then the second of each."""
    within = Window.partitionBy(key, "topic").orderBy(*nearest, "digest")
    ranked = rows.withColumn("turn", F.row_number().over(within)).where(F.col("turn") <= NEIGHBOURS)
    place = F.row_number().over(Window.partitionBy(key).orderBy("turn", *nearest, "digest"))
    return ranked.withColumn("place", place).where(F.col("place") <= NEIGHBOURS).drop("turn")


def _near_pages(read: DataFrame) -> DataFrame:
    """(folder, near): for every folder, the lines of pages to compare its pages with,
    nearest first.

    Copies mostly agree in their longest line, the topic, so a large family of copies
    does not fill all places.
    """
    paths = read.where("folders IS NOT NULL").select("folders").distinct()
    above = paths.select(
        F.element_at("folders", -1).alias("folder"), F.posexplode("folders").alias("depth", "shared")
    )
    texts = (
        read.where("size(digests) > 0").select(F.explode("folders").alias("shared"), "topic", "digest").distinct()
    )
    candidates = _first_of_each(texts, "shared").drop("place").join(above, "shared")
    # a page also lies in the folders above its own
    nearest = candidates.groupBy("folder", "topic", "digest").agg(F.max("depth").alias("depth"))
    # written first: Spark then knows their size and need not shuffle all lines to find a few
    chosen = stored(_first_of_each(nearest, "folder", F.desc("depth")), "near-pages")
    lines = (
        read.join(chosen.select("digest").distinct(), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.first("digests").alias("digests"))
    )
    return (
        chosen.join(lines, "digest")
        .groupBy("folder")
        .agg(F.array_sort(F.collect_list(F.struct(-F.col("depth"), "place", "digests"))).alias("near"))
        .select("folder", F.col("near.digests").alias("near"))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the page's main text, one row per page."""
    lines = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        _read, "page_id long, url string, lines array<struct<text string, part string>>"
    )
    digests = F.transform(
        "lines", lambda line: F.struct(F.xxhash64(line["text"]).alias("digest"), F.length(line["text"]).alias("size"))
    )
    read = lines.withColumns({"folders": _folders(F.col("url")), "digests": digests})
    longest = F.array_max(F.transform("lines", lambda line: F.struct(F.length(line["text"]), line["text"])))
    # pages are read twice: their text would take more room than all that is compared
    compared = stored(
        read.select("folders", "digests", F.xxhash64("lines").alias("digest"), F.xxhash64(longest).alias("topic")),
        "line-digests",
    )
    near = stored(_near_pages(compared), "near-lines")
    # the frame's text is not needed any more
    text = F.transform(
        "lines", lambda line: F.struct(F.when(line["part"] != FRAME, line["text"]).alias("text"), line["part"].alias("part"))
    )
    return (
        read.withColumns({"folder": F.element_at("folders", -1), "lines": text})
        .join(near, "folder", "left")
        .select("page_id", "url", "lines", "digests", "near")
        .mapInArrow(_compare, "page_id long, url string, text string")
    )
