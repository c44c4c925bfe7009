"""Deduplication: exact repeats and keep-first per key.

"First" is explicit: rows carry ``source`` (sorting in feed priority order)
and ``record_no`` (position within the feed), so the result does not depend
on how files are split or rows arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.schema import FEED_COLUMNS, FEED_SOURCES

ORDER_COLUMNS = ("source", "record_no")


def keep_first_by_key(
    df: DataFrame,
    keys: Sequence[str] = ("transaction_id",),
    order_by: Sequence[str | Column] = ORDER_COLUMNS,
) -> DataFrame:
    """Keep the first row of every key in ``order_by`` order.

    NULL is a key value of its own, so all NULL-key rows collapse to one.
    Spark plans this as a partial per-key limit before the shuffle and a
    final one after it, so a hot key is reduced on the map side.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def drop_exact_duplicates(
    df: DataFrame,
    data_columns: Sequence[str] = FEED_COLUMNS,
    group_by: Sequence[str] = ("source",),
    order_column: str = "record_no",
) -> DataFrame:
    """Remove rows that repeat an earlier row of the same source in every data
    column (NULL equal to NULL); the earliest copy survives.

    One aggregation with map-side combining: each group of copies shrinks to
    one row before the shuffle, however many copies it has.
    """
    keys = [*group_by, *data_columns]
    kept = df.groupBy(*keys).agg(F.min(order_column).alias(order_column))
    return kept.select(*[c for c in df.columns])


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join where NULL matches NULL; ``right``'s copies of ``on`` are
    dropped from the result."""
    renamed = right.select(
        *[F.col(f"`{c}`").alias(f"_r_{c}") for c in on],
        *[c for c in right.columns if c not in on],
    )
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in on]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{c}" for c in on])


def conflicting_versions(
    stacked: DataFrame,
    key: str = "transaction_id",
    data_columns: Sequence[str] = FEED_COLUMNS,
    sources: Sequence[str] = FEED_SOURCES,
) -> DataFrame:
    """Keys recorded more than once with differing content.

    For each non-NULL key with more than one distinct set of values: its row
    count, the number of distinct value sets, the number of sources, the
    data columns that take more than one value (NULL counted as a value, in
    ``data_columns`` order) and the row that keep-first keeps.

    Identical rows are first combined per value set with map-side
    aggregation; the per-key pass then needs no distinct aggregates or
    collected lists.  A column differs when its minimum and maximum differ,
    or when some value sets have a value and others NULL.  Sources are
    counted through a bit mask over the ``sources`` list.
    """
    others = [c for c in data_columns if c != key]
    bit = F.coalesce(
        *[F.when(F.col("source") == s, F.lit(1 << i)) for i, s in enumerate(sources)],
        F.lit(0),
    ).cast("bigint")
    sets = (
        stacked.filter(F.col(key).isNotNull())
        .groupBy(*data_columns)
        .agg(
            F.count("*").alias("_n"),
            F.min(F.struct("source", "record_no")).alias("_first"),
            F.bit_or(bit).alias("_mask"),
        )
    )

    def differs(c: str) -> Column:
        col = F.col(f"`{c}`")
        spread = ~F.min(col).eqNullSafe(F.max(col))
        partly_null = (F.count(col) > 0) & (F.count(col) < F.count("*"))
        return (spread | partly_null).alias(f"_d_{c}")

    agg = sets.groupBy(key).agg(
        F.sum("_n").alias("records"),
        F.count("*").alias("versions"),
        F.bit_or("_mask").alias("_mask"),
        F.min("_first").alias("_kept"),
        *[differs(c) for c in others],
    )
    differing = F.filter(
        F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in others]),
        lambda x: x.isNotNull(),
    )
    return agg.filter(F.col("versions") > 1).select(
        F.col(key),
        F.col("records").cast("bigint"),
        F.col("versions").cast("bigint"),
        F.bit_count("_mask").cast("int").alias("sources"),
        differing.alias("differing_columns"),
        F.col("_kept.source").alias("kept_source"),
        F.col("_kept.record_no").alias("kept_record_no"),
    )
