"""Repeated lines, found by windows of three.

Every three consecutive lines of a document form a window; windows overlap.  A
window that also occurs earlier in the corpus is a repetition, and the lines that
repetitions cover are removed.  Single lines that recur in other surroundings stay.

Documents are in order of id, NULL ids last; a document's windows in order of
lines.  Lines are compared without white space around them; blank lines do not
count and stay where they are, unless no other line is left.  Documents of fewer
than three lines are not changed, nor are NULL and empty texts.  Rows that agree
in id and text count as one document.

Windows travel as 128-bit hashes.  A frequent window is reduced to its first
occurrence before the shuffle, and joined back in parts of any size.  Only documents
with repeated lines, and a few that a short hash takes for them, meet their repetitions
in a shuffle; all other texts pass straight through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.tables import stored

WINDOW = 3
#: Short hashes that tell which documents may have repeated lines; all of them fit in memory.
MARKS = 1 << 20
#: White space other than line feeds.
_BLANK = " \t\r\x0b\x0c"


def _filled_lines(text: str) -> Column:
    """The lines that are not blank, each with its number ``at`` in the text."""
    return F.filter(
        F.transform(
            F.split(text, "\n"),
            lambda line, at: F.struct(at.alias("at"), F.btrim(line, F.lit(_BLANK)).alias("line")),
        ),
        lambda item: item["line"] != "",
    )


def _windows(docs: DataFrame) -> DataFrame:
    """``document`` (sorts like documents do), ``start`` (which of its filled lines
    comes first) and the hash of the window."""
    lines = docs.select(
        F.struct(F.isnull("doc_id").alias("last"), "doc_id", F.xxhash64("text").alias("row")).alias(
            "document"
        ),
        _filled_lines("text").alias("lines"),
    ).where(F.size("lines") >= WINDOW)

    def window(start: Column) -> Column:
        text = [F.get("lines", start + k)["line"] for k in range(WINDOW)]
        return F.struct(
            start.alias("start"),
            F.xxhash64(*text).alias("hash"),
            F.xxhash64(F.lit(1), *reversed(text)).alias("check"),
        )

    starts = F.sequence(F.lit(0), F.size("lines") - WINDOW)
    return lines.select("document", F.inline(F.transform(starts, window)))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, row, starts): where repetitions start, counted in filled lines."""
    windows = stored(_windows(docs), "line-windows")
    first = (
        windows.groupBy("hash", "check")
        .agg(F.min(F.struct("document", "start")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    return (
        windows.join(first, ["hash", "check"])
        .where(F.struct("document", "start") != F.col("first"))
        .groupBy("document")
        .agg(F.collect_list("start").alias("starts"))
        .select("document.doc_id", "document.row", "starts")
    )


def _mark(key: str) -> Column:
    return F.pmod(F.xxhash64(f"{key}.doc_id", f"{key}.row"), F.lit(MARKS))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, ``text`` without repeated lines, and a
    new column ``removed_lines``.  A document of repeated lines only is left empty."""
    covered = stored(repeated_lines(docs), "repeated-lines").select(
        F.struct("doc_id", "row").alias("_repeated"), "starts"
    )
    marks = covered.select(_mark("_repeated").alias("_mark")).distinct()
    keyed = docs.select(
        F.struct(*docs.columns).alias("_document"),
        F.struct("doc_id", F.xxhash64("text").alias("row")).alias("_key"),
    )

    def marked(how: str) -> DataFrame:
        return keyed.join(F.broadcast(marks), _mark("_key") == F.col("_mark"), how)

    # one plan at every size: few texts move, so sorting them is never a burden
    repeated = marked("left_semi").join(covered.hint("merge"), F.expr("_key <=> _repeated"), "left")
    return _without_repeats(repeated, docs.columns).union(
        marked("left_anti").select(
            *[F.col("_document").getField(name).alias(name) for name in docs.columns if name != "removed_lines"],
            F.lit(0).cast("long").alias("removed_lines"),
        )
    )


def _without_repeats(repeated: DataFrame, names: list[str]) -> DataFrame:
    inside = F.flatten(
        F.transform("starts", lambda start: F.sequence(start, start + F.lit(WINDOW - 1)))
    )
    filled = F.when(F.col("starts").isNotNull(), _filled_lines("_document.text")["at"])
    joined = repeated.select(
        "_document", filled.alias("filled"), F.array_distinct(inside).alias("inside")
    ).select(
        "_document",
        F.transform("inside", lambda place: F.get("filled", place)).alias("covered"),
        F.split("_document.text", "\n").alias("lines"),
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "covered")
    text = F.array_join(F.transform(kept, lambda at: F.get("lines", at)), "\n")
    cleaned = F.when(F.col("covered").isNull(), F.col("_document.text")).otherwise(
        F.when(F.btrim(text, F.lit(_BLANK + "\n")) == "", "").otherwise(text)
    )
    removed = F.coalesce(F.when(F.col("covered").isNotNull(), F.size("covered")), F.lit(0))
    columns = [
        cleaned.alias("text") if name == "text" else F.col("_document").getField(name).alias(name)
        for name in names
        if name != "removed_lines"
    ]
    return joined.select(*columns, removed.cast("long").alias("removed_lines"))
