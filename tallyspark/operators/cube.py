"""Sales figures for any period, city and category, from stored monthly figures.

Each stored row holds the orders, the revenue and a sketch of the customers of one
month, city and category.  Sketches can be united, so distinct customers of a year or
of all cities need no transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.reports import revenue_total

#: Power of two of a sketch's registers; 13 gives a standard error of about 1 %.
SKETCH_SIZE = 13
EVERYTHING = "ALL"


def monthly_cells(curated: DataFrame) -> DataFrame:
    """The figures to store: one row per month, city and category."""
    return curated.groupBy("year_month", "city", "category").agg(
        F.count("*").alias("orders"),
        revenue_total().alias("revenue"),
        F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"),
    )


def sales_cube(cells: DataFrame) -> DataFrame:
    """All levels: ``period`` is a month, quarter, year or ``ALL``; ``city`` and
    ``category`` are one value, NULL included, or ``ALL``."""
    year, month = F.substring("year_month", 1, 4), F.substring("year_month", 6, 2).cast("int")
    quarter = F.concat(year, F.lit("-Q"), F.ceil(month / 3).cast("string"))
    everything = F.lit(EVERYTHING)
    levels = (
        cells.withColumn("period", F.explode(F.array(everything, year, quarter, F.col("year_month"))))
        .withColumn("city", F.explode(F.array(everything, F.col("city"))))
        .withColumn("category", F.explode(F.array(everything, F.col("category"))))
    )
    return levels.groupBy("period", "city", "category").agg(
        F.sum("orders").alias("orders"),
        revenue_total().alias("revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
    )
