"""Exact order statistics of columns that no single task could sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import shared_dir


def values_at_ranks(
    rows: DataFrame, groups: Sequence[str], value: str, wanted: DataFrame
) -> DataFrame:
    """The values at some ranks of each group: ``(*groups, rank, value)``.

    ``wanted`` has the groups' columns and ``rank``, from 1 for the smallest
    value, each pair once.  NULL values have no rank, and a rank beyond the
    group's size gives no row.  No group column may be NULL.

    Values are counted, then dealt out in order of size.  The counts per
    partition tell which partitions hold a wanted rank, and only those are
    sorted.
    """
    shared_dir(rows.sparkSession)
    counted = (
        rows.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count("*").alias("_n"))
        .repartitionByRange(*groups, value)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    by_part = Window.partitionBy(*groups).orderBy("_part")
    parts = (
        counted.groupBy(*groups, "_part")
        .agg(F.sum("_n").alias("_size"))
        .withColumn("_before", F.sum("_size").over(by_part) - F.col("_size"))
    )
    holding = (
        parts.join(wanted.select(*groups, "rank"), list(groups))
        .where("rank > _before AND rank <= _before + _size")
        .drop("_size")
    )
    in_order = Window.partitionBy(*groups, "_part", "rank").orderBy(value)
    last = F.col("_before") + F.sum("_n").over(in_order)
    return (
        counted.join(holding, [*groups, "_part"])
        .withColumn("_last", last)
        .where("rank > _last - _n AND rank <= _last")
        .select(*groups, "rank", value)
    )
