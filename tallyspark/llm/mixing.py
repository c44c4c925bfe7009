"""Mixing sources to target weights by entropy balancing.

Every document gets a rate: how often the mix takes it.  Of all rates that make
a source's words meet its target, with no rate above ``max_copies``, those
closest to 1 in relative entropy are

    rate = min(max_copies, exp(tilt * words))

with one tilt per source, the solution of the convex dual problem.  Newton steps
find all tilts at once, each one an aggregation over a histogram of document
sizes.  Rates are then rounded into whole copies, longest documents first, each
one making up for what rounding left over before it.

Only Spark's own functions are used.  A NULL text has no words.  NULL is a source
of its own, sorted last.  Documents of no words are taken 0 times.  Rows that
agree in all columns used are interchangeable.  Results depend on nothing but
the rows, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.llm.tables import stored

#: Documents rounded together, so that no task holds a whole source.
SLICE_ROWS = 2048


def source_targets(
    sizes: DataFrame, weights: Sequence[float], volume: float, max_copies: int
) -> DataFrame:
    """One row per source: its number ``source_no`` in code-point order, its
    words, documents and ``target``.

    Sources share ``volume`` times all words by weight (``weights`` repeat along
    the sources).  A target stops at ``max_copies`` times the source's words; the
    excess is shared out again.  The windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * F.col("size").cast("double")).alias("squares"),
        F.count("*").alias("documents"),
    )
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    numbered = sources.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ).withColumn("weight", F.get(cycle, F.col("source_no") % len(weights)))
    # Sources reach their limits in the order of limit by weight.  With those up
    # to some source at their limits, the others get an equal share per weight.
    limit = F.col("source_size") * max_copies
    order = Window.orderBy(limit / F.col("weight"), "source_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * volume - F.coalesce(
        F.sum(limit).over(before), F.lit(0)
    )
    share = F.greatest(F.lit(0.0), left) / F.sum("weight").over(after)
    ranked = numbered.withColumn("share", share)
    fits = F.when(F.col("share") * F.col("weight") < limit, F.col("share"))
    level = F.max(fits).over(everything)
    return ranked.withColumn(
        "target", F.least(limit.cast("double"), F.coalesce(level * F.col("weight"), limit))
    ).select("source", "source_no", "source_size", "squares", "documents", "target")


def solve_tilts(
    histogram: DataFrame,
    sources: DataFrame,
    max_copies: int,
    tolerance: float = 1e-7,
    max_steps: int = 60,
) -> DataFrame:
    """(source_no, tilt): the dual solution per source.

    ``histogram`` has the documents of each size per source.  Each step is a
    Newton step on the words taken, kept inside the interval that earlier steps
    have left; a source whose target is its limit takes every document
    ``max_copies`` times, and its tilt is infinite.
    """
    # sizes count in units of the source's word-weighted mean, so tilts are of order 1
    state = stored(
        sources.where("source_size > 0").select(
            "source_no",
            "target",
            (F.col("squares") / F.col("source_size")).alias("unit"),
            F.when(
                F.col("target") >= F.col("source_size") * max_copies * (1 - 1e-9),
                F.lit(float("inf")),
            )
            .otherwise(0.0)
            .alias("tilt"),
            F.lit(float("-inf")).alias("low"),
            F.lit(float("inf")).alias("high"),
            F.lit(False).alias("done"),
        ),
        "tilts",
    )
    tilted = F.exp(F.col("tilt") * F.col("size") / F.col("unit"))
    words = F.col("n") * F.col("size")
    free = tilted < max_copies
    for _ in range(max_steps):
        if state.where("NOT done AND tilt < double('inf')").isEmpty():
            break
        step = (
            histogram.join(state, "source_no")
            .groupBy("source_no", "target", "unit", "tilt", "low", "high")
            .agg(
                F.sum(words * F.least(F.lit(float(max_copies)), tilted)).alias("taken"),
                F.sum(F.when(free, words * tilted * F.col("size") / F.col("unit"))).alias("slope"),
            )
            .withColumn("gap", F.col("taken") - F.col("target"))
            .withColumn("low", F.when(F.col("gap") < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("gap") > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("newton", F.col("tilt") - F.col("gap") / F.col("slope"))
        )
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        halfway = (
            F.when(F.col("low") == float("-inf"), F.col("high") * 2 - 1)
            .when(F.col("high") == float("inf"), F.col("low") * 2 + 1)
            .otherwise((F.col("low") + F.col("high")) / 2)
        )
        close = F.abs("gap") <= F.col("target") * tolerance
        state = stored(
            step.select(
                "source_no",
                "target",
                "unit",
                F.when(close | F.isnan("tilt") | (F.col("tilt") == float("inf")), F.col("tilt"))
                .when(inside, F.col("newton"))
                .otherwise(halfway)
                .alias("tilt"),
                "low",
                "high",
                (close | (F.col("tilt") == float("inf"))).alias("done"),
            ),
            "tilts",
        )
    return state.select("source_no", (F.col("tilt") / F.col("unit")).alias("tilt"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    volume: float = 1.5,
    max_copies: int = 2,
) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` in words, ``source``,
    ``source_size``, ``target`` of the source, ``rate`` and whole ``copies``."""
    sizes = stored(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
            .cast("long")
            .alias("size"),
        ),
        "sizes",
    )
    sources = stored(source_targets(sizes, weights, volume, max_copies), "sources")
    numbered = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select(
        "doc_id", sizes["source"], "size", "source_no", "source_size", "target", "documents"
    )
    histogram = stored(
        sizes.where("size > 0")
        .groupBy("source", "size")
        .agg(F.count("*").alias("n"))
        .join(sources.select(F.col("source").alias("name"), "source_no"), F.expr("source <=> name"))
        .select("source_no", "size", "n"),
        "size-histogram",
    )
    tilts = solve_tilts(histogram, sources, max_copies)
    rate = F.when(F.col("size") == 0, 0.0).otherwise(
        F.least(F.lit(float(max_copies)), F.exp(F.col("tilt") * F.col("size")))
    )
    rated = numbered.join(tilts, "source_no", "left").withColumn("rate", rate)
    return _round_into_copies(rated, max_copies)


def _round_into_copies(rated: DataFrame, max_copies: int) -> DataFrame:
    """Add ``copies``.  Within a slice of a source, documents come longest first;
    each gets the whole number of copies nearest to the words still owed."""
    slices = F.ceil(F.col("documents") / SLICE_ROWS)
    document = F.struct(
        (-F.col("size")).alias("order"), "doc_id", "size", "source_size", "target", "rate", "source"
    )

    def step(done, doc):
        owed = done["owed"] + doc["rate"] * doc["size"]
        copies = F.when(doc["size"] == 0, 0).otherwise(
            F.least(F.lit(max_copies), F.greatest(F.lit(0), F.round(owed / doc["size"]))).cast("int")
        )
        return F.struct(
            (owed - copies * doc["size"]).alias("owed"),
            F.concat(done["copies"], F.array(copies)).alias("copies"),
        )

    copies = F.aggregate(
        "documents",
        F.expr("named_struct('owed', 0D, 'copies', cast(array() AS array<int>))"),
        step,
        lambda done: done["copies"],
    )
    return (
        rated.groupBy("source_no", F.pmod(F.xxhash64("doc_id", "size"), slices).alias("slice"))
        .agg(F.array_sort(F.collect_list(document)).alias("documents"))
        .select(F.inline(F.arrays_zip("documents", copies.alias("copies"))))
        .select("documents.*", "copies")
        .drop("order")
    )
