"""Personal data: patterns, and terms that give the persons away.

``find_personal_data`` finds e-mail addresses, IP addresses, card numbers and
phone numbers in whole texts.  It then measures over the whole corpus how much
each term that shares documents with such an entity reveals about it: with PMI the
pointwise mutual information of entity and term and IC the information content of
the entity,

    disclosure = PMI(entity, term) / IC(entity) = 1 - log P(entity | term) / log P(entity)

where probabilities are shares of documents.  It is 1 for a term that occurs in no
document without the entity.  Terms above a threshold become further spans wherever
they stand, also in documents that lack the entity.  ``sanitise`` rewrites texts.

A term is a word in lower case without the punctuation around it; its span covers
the whole word.

Everything is built from Spark's own functions.  Positions count code points,
ends are exclusive.  A NULL or empty text has no spans; rows that agree in id
and text get equal results; other columns of the input are not used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")

#: Possessive quantifiers and look-behinds change no match.  They keep the
#: search linear, and free of recursion, in texts without any white space.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Every match of a kind holds these characters; other texts are not searched.
_NEEDED = {"email": "@", "ip": ".", "phone": "+"}
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_SPANS = "array<struct<start:bigint,end:bigint,value:string>>"
_TERMS = "array<struct<start:bigint,end:bigint,disclosure:double>>"
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~“”„‘’‚«»‹›…–—¿¡"


def _entity(kind: str, span: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), span["value"].alias("value"))


def _written(kind: str, span: Column) -> Column:
    return F.concat_ws(":", F.lit(kind), span["start"], span["end"])


def _mark(mark: Column, span: Column) -> Column:
    """Sorts by start, and the longer of two first."""
    return F.struct(
        span["start"].alias("start"), (-span["end"]).alias("until"), mark.alias("mark")
    )


#: Items that one running total handles.
_CHUNK = 200


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _placed(items: str, wanted: Callable[[Column], Column], span: Callable[..., Column], spans: str) -> Column:
    """Spans of the wanted items of an array column, in order.

    An item has its ``length`` and the ``skip`` before it, so places are running totals.
    Each step of a running total copies the list so far.  Therefore the items are cut into
    chunks, whose lengths are summed first; then every chunk makes a short list.
    """
    since = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(_CHUNK)))
    chunk = lambda first: F.slice(items, first, F.lit(_CHUNK))
    sizes = F.transform(
        since,
        lambda first: F.aggregate(
            chunk(first), F.lit(0).cast("long"), lambda total, item: total + item["skip"] + item["length"]
        ),
    )
    begins = F.aggregate(
        sizes,
        F.expr("named_struct('at', 0L, 'begins', cast(array() AS array<bigint>))"),
        lambda done, size: F.struct(
            (done["at"] + size).alias("at"), F.concat(done["begins"], F.array(done["at"])).alias("begins")
        ),
        lambda done: done["begins"],
    )

    def step(done: Column, item: Column) -> Column:
        start = done["at"] + item["skip"]
        end = start + item["length"]
        found = F.concat(done["spans"], F.array(span(start, end, item)))
        return F.struct(end.alias("at"), F.when(wanted(item), found).otherwise(done["spans"]).alias("spans"))

    none = F.expr(f"cast(array() AS {spans})")
    lists = F.transform(
        F.arrays_zip(since.alias("first"), begins.alias("at")),
        lambda part: F.aggregate(
            chunk(part["first"]),
            F.struct(part["at"].alias("at"), none.alias("spans")),
            step,
            lambda done: done["spans"],
        ),
    )
    return F.coalesce(F.flatten(lists), none)


def _locate(df: DataFrame, searches: dict[str, tuple[str, str]]) -> DataFrame:
    """Add, for each name, the matches of a pattern in a text column, with
    positions.

    Spark returns matches without positions.  Those follow from the lengths of
    the pieces between the matches, summed up from the start of the text.
    """
    df = df.withColumns(
        {
            f"{name}_found": F.when(
                F.contains(column, F.lit(_NEEDED.get(name, ""))),
                F.regexp_extract_all(column, F.lit(pattern), F.lit(0)),
            )
            for name, (column, pattern) in searches.items()
        }
    ).withColumns(
        {
            f"{name}_gaps": F.when(F.size(f"{name}_found") > 0, F.split(column, pattern, -1))
            for name, (column, pattern) in searches.items()
        }
    )

    def pieces(name: str) -> Column:
        """The matches with their lengths and those of the text before them."""
        return F.zip_with(
            f"{name}_found",
            f"{name}_gaps",
            lambda value, before: F.struct(
                F.char_length(before).alias("skip"),
                F.coalesce(F.char_length(value), F.lit(0)).alias("length"),
                value.alias("value"),
            ),
        )

    def spans(name: str) -> Column:
        return _placed(
            f"{name}_pieces",
            lambda piece: piece["value"].isNotNull() & _valid(name, piece["value"]),
            lambda start, end, piece: F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value")),
            _SPANS,
        )

    df = df.withColumns({f"{name}_pieces": pieces(name) for name in searches})
    df = df.withColumns({name: spans(name) for name in searches})
    return df.drop(*[f"{name}_{part}" for name in searches for part in ("found", "gaps", "pieces")])


def find_patterns(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``row`` (a hash of id and text) and for
    every kind an array of its spans."""
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    return _locate(rows, {kind: ("text", PATTERNS[kind]) for kind in KINDS}).drop("text")


def _words(text: str) -> Column:
    """The pieces of a text between single white-space characters."""
    spaced = F.col(text)
    for space in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.split(spaced, " ")


def _term(word: Column) -> Column:
    return F.lower(F.btrim(word, F.lit(_PUNCTUATION)))


def _document_terms(rows: DataFrame) -> DataFrame:
    """Each row with every different term of its text, one at a time."""
    terms = F.explode(F.array_distinct(F.transform(_words("text"), _term)))
    return rows.select("*", terms.alias("term")).drop("text").where("term <> ''")


def disclosing_terms(
    rows: DataFrame, entities: DataFrame, documents: int, threshold: float, min_documents: int
) -> DataFrame:
    """(term, disclosure) of the terms that reveal an entity, with the most that each
    reveals.

    ``rows`` has the texts and ``entities`` the entities of each, once.
    ``min_documents`` different rows must show term and entity together, so that a
    single text proves nothing.
    """
    recurring = (
        entities.groupBy("kind", "value", "row")
        .agg(F.count("*").alias("n"))
        .groupBy("kind", "value")
        .agg(F.sum("n").alias("with_entity"), F.count("*").alias("different"))
        .where(F.col("different") >= min_documents)
        .drop("different")
    )
    shown = stored(
        entities.distinct()
        .join(recurring, ["kind", "value"])
        .groupBy("row")
        .agg(F.collect_list(F.struct("kind", "value", "with_entity")).alias("entities")),
        "recurring-entities",
    )
    together = (
        _document_terms(rows.join(shown, "row"))
        .select("row", "term", F.inline("entities"))
        .groupBy("kind", "value", "with_entity", "term", "row")
        .agg(F.count("*").alias("n"))
        .groupBy("kind", "value", "with_entity", "term")
        .agg(F.sum("n").alias("together"), F.count("*").alias("different"))
        .where(F.col("different") >= min_documents)
    )
    everywhere = _document_terms(rows).groupBy("term").agg(F.count("*").alias("with_term"))
    given_term = F.col("together") / F.col("with_term")
    entity_share = F.least(F.col("with_entity") / F.lit(max(documents, 1)), F.lit(0.999999))
    return (
        together.join(everywhere, "term")
        .groupBy("term")
        .agg(F.max(1 - F.log(given_term) / F.log(entity_share)).alias("disclosure"))
        .where(F.col("disclosure") >= threshold)
    )


def mark_terms(rows: DataFrame, revealing: DataFrame) -> DataFrame:
    """(row, terms): every place of a revealing term, for the rows that have any."""
    known = (
        _document_terms(rows)
        .join(revealing, "term")
        .groupBy("row")
        .agg(F.map_from_entries(F.collect_set(F.struct("term", "disclosure"))).alias("known"))
    )

    def look_up(word: Column, at: Column) -> Column:
        return F.struct(
            F.when(at > 0, 1).otherwise(0).alias("skip"),
            F.char_length(word).alias("length"),
            F.col("known")[_term(word)].alias("disclosure"),
        )

    marked = rows.join(known, "row").select("row", F.transform(_words("text"), look_up).alias("words"))
    places = _placed(
        "words",
        lambda word: word["disclosure"].isNotNull(),
        lambda start, end, word: F.struct(start.alias("start"), end.alias("end"), word["disclosure"]),
        _TERMS,
    )
    return marked.select("row", places.alias("terms")).dropDuplicates(["row"])


def find_personal_data(
    docs: DataFrame, threshold: float = 0.8, min_documents: int = 3
) -> DataFrame:
    """One row per document: ``doc_id``, ``row``, an array of spans per kind and
    ``terms``, the spans of disclosing terms with their ``disclosure``."""
    patterns = stored(find_patterns(docs), "personal-data")
    kinds = [
        F.transform(kind, partial(_entity, kind)) for kind in KINDS
    ]
    entities = patterns.select("row", F.inline(F.array_distinct(F.concat(*kinds))))
    rows = docs.select("text", F.xxhash64("doc_id", "text").alias("row"))
    revealing = stored(
        disclosing_terms(rows, entities, patterns.count(), threshold, min_documents),
        "disclosing-terms",
    )
    found = patterns.join(mark_terms(rows, revealing), "row", "left")
    empty = F.expr(f"cast(array() AS {_TERMS})")

    def stands_alone(term: Column) -> Column:
        """A word that is part of an entity is no term."""

        def overlaps(span: Column) -> Column:
            return (span["start"] < term["end"]) & (term["start"] < span["end"])

        return ~F.exists(F.concat(*KINDS), overlaps)

    return found.withColumn("terms", F.coalesce(F.filter("terms", stands_alone), empty))


def span_list(*kinds: str) -> Column:
    """``kind:start:end`` of all spans of the kinds, in order, comma-joined."""
    parts = [
        F.transform("terms" if kind == "term" else kind, partial(_written, kind))
        for kind in kinds
    ]
    return F.array_join(F.concat(*parts), ",")


def sanitise(docs: DataFrame, found: DataFrame, remove_at: float = 0.95) -> DataFrame:
    """``doc_id`` and the text without personal data.

    Pattern matches are generalised to their kind (``[EMAIL]``).  Disclosing
    terms become ``[TERM]``, or vanish from a disclosure of ``remove_at`` on.
    Where spans overlap, the one that starts first counts (the longer, if two
    start together) and the rest of the other goes with it.
    """
    marks = [
        F.transform(kind, partial(_mark, F.lit(f"[{kind.upper()}]"))) for kind in KINDS
    ] + [
        F.transform(
            "terms",
            lambda s: _mark(F.when(s["disclosure"] >= remove_at, "").otherwise("[TERM]"), s),
        )
    ]
    spans = found.select("row", F.array_sort(F.concat(*marks)).alias("marks")).distinct()

    def step(done: Column, span: Column) -> Column:
        start, end = span["start"], -span["until"]
        covered = start < done["at"]
        upto = F.when(covered, 0).otherwise(start - done["at"]).cast("int")
        kept = F.substr(F.col("text"), (done["at"] + 1).cast("int"), upto)
        return F.struct(
            F.greatest(done["at"], end).alias("at"),
            F.concat(done["text"], kept, F.when(covered, "").otherwise(span["mark"])).alias("text"),
        )

    clean = F.aggregate(
        "marks",
        F.expr("named_struct('at', 0L, 'text', '')"),
        step,
        lambda done: F.concat(
            done["text"], F.substr(F.col("text"), (done["at"] + 1).cast("int"))
        ),
    )
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    return rows.join(spans, "row").select("doc_id", clean.alias("text"))
