"""Months in which a category or city sold unusually much or little."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import stored

#: Months before and after a month that tell the level of sales around it.
REACH = 6
#: An unusual month differs from the expected orders by this share of them, and by
#: this many standard deviations of a count that varies by chance alone.
LEAST_CHANGE = 0.5
LEAST_DEVIATIONS = 4


def monthly_orders(curated: DataFrame) -> DataFrame:
    """Orders per month of each category and each city, from the table's first month to
    its last, 0 where there are none.  Months count from year 0."""
    named = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("name")) for d in ("category", "city")])
    )
    counts = stored(
        curated.select((F.col("year") * 12 + F.col("month") - 1).alias("month"), named.alias("series"))
        .groupBy("series.dimension", "series.name", "month")
        .agg(F.count("*").alias("orders")),
        "monthly_orders",
    )
    first, last = counts.agg(F.min("month"), F.max("month")).first()
    months = F.sequence(F.lit(first).cast("int"), F.lit(last).cast("int"))
    series = counts.where("name IS NOT NULL").select("dimension", "name").distinct()
    every = series.withColumn("month", F.explode(months))
    return every.join(counts, ["dimension", "name", "month"], "left").fillna(0, ["orders"])


def sales_anomalies(monthly: DataFrame) -> DataFrame:
    """Expected orders of each month and whether the real ones are an anomaly.

    The level around a month is the median of its neighbours, which single peaks do not
    move.  A seasonal peak or gap is what the same calendar month shows against its level
    in other years: of these, the middle one by distance from the level, the nearer of
    two, so that an odd month of one year is not expected again in the next.  Months
    without another year are expected at their level."""
    series = ["dimension", "name"]
    around = Window.partitionBy(*series).orderBy("month").rangeBetween(-REACH, REACH)
    season = Window.partitionBy(*series, F.col("month") % 12)
    level = monthly.withColumn("level", F.percentile("orders", F.lit(0.5)).over(around))
    # one order more on both sides keeps months without orders comparable
    change = F.log((F.col("orders") + 1) / (F.col("level") + 1))
    seen = F.collect_list(F.struct(F.abs("change").alias("distance"), "change", "month")).over(season)
    others = F.array_sort(F.filter("seen", lambda year: year["month"] != F.col("month")))
    middle = F.get("others", F.floor((F.size("others") - 1) / 2).cast("int"))["change"]
    expected = F.greatest(F.lit(0.0), (F.col("level") + 1) * F.exp(F.coalesce(middle, F.lit(0.0))) - 1)
    off = F.abs(F.col("orders") - F.col("expected_orders"))
    return (
        level.withColumn("change", change)
        .withColumn("seen", seen)
        .withColumn("others", others)
        .withColumn("expected_orders", expected)
        .select(
            *series,
            F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("year_month"),
            F.col("orders").cast("bigint").alias("orders"),
            "expected_orders",
            (
                (off > LEAST_CHANGE * F.col("expected_orders"))
                & (off > LEAST_DEVIATIONS * F.sqrt(F.col("expected_orders") + 1))
            ).alias("anomaly"),
        )
    )
