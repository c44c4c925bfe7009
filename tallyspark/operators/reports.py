"""Revenue reports over the curated table.

Each report is one grouped aggregation (partial aggregation on the map side,
one shuffle of partial results).  Revenue sums stay exact as
``decimal(28,2)``; "orders" counts rows, since the curated table holds one
row per transaction.  NULL keys form groups of their own, so every report
adds up to the table's total revenue and orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.numeric import exact_sum, round_half_even
from tallyspark.schema import TOTAL_TYPE
from tallyspark.session import shared_dir


def revenue_total(col: str = "revenue") -> Column:
    """Exact sum of non-NULL revenue, 0 when there is none."""
    return F.coalesce(F.sum(col).cast(TOTAL_TYPE), F.lit(0).cast(TOTAL_TYPE))


def units_total(col: str = "quantity") -> Column:
    """Sum of quantity (exact, as a double)."""
    return exact_sum(F.col(col))


def grouped_measures(
    df: DataFrame, keys: Sequence[str], units: bool = True
) -> DataFrame:
    """revenue, orders and (optionally) units_sold per group of ``keys``."""
    aggs = [revenue_total().alias("revenue"), F.count("*").alias("orders")]
    if units:
        aggs.append(units_total().alias("units_sold"))
    return df.groupBy(*keys).agg(*aggs)


def percent_of(part: Column, whole: Column, places: int = 2) -> Column:
    """(part / whole) * 100 in double precision, rounded half to even; NULL
    when the whole is 0 or NULL."""
    ratio = F.try_divide(part.cast("double"), F.nullif(whole.cast("double"), F.lit(0.0)))
    return round_half_even(ratio * F.lit(100.0), places)


def share_of_total(
    df: DataFrame, col: str, out: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``out``: each row's percentage of the column's total, over all rows
    or per group of ``within``.

    Meant for already aggregated rows (one per report group): the total is a
    window over them, so the input is not aggregated a second time."""
    whole = F.sum(col).over(Window.partitionBy(*within))
    return df.withColumn(out, percent_of(F.col(col), whole))


def sort_report(
    df: DataFrame, by: str | None, keys: Sequence[str], descending: bool = True
) -> DataFrame:
    """Order by the measure (descending) then the keys ascending, NULL last."""
    order = []
    if by is not None:
        order.append(F.col(by).desc() if descending else F.col(by).asc())
    order += [F.col(k).asc_nulls_last() for k in keys]
    return df.orderBy(*order)


def revenue_by_category(curated: DataFrame) -> DataFrame:
    """Revenue, orders, units and revenue share per category, best first."""
    g = grouped_measures(curated, ["category"])
    g = share_of_total(g, "revenue", "revenue_pct")
    return sort_report(g, "revenue", ["category"])


def revenue_by_city(curated: DataFrame) -> DataFrame:
    """Revenue, orders and units per city, best first."""
    return sort_report(grouped_measures(curated, ["city"]), "revenue", ["city"])


def revenue_by_product(curated: DataFrame) -> DataFrame:
    """Revenue, orders and units per (product id, name, category)."""
    keys = ["product_id", "product_name", "category"]
    return sort_report(grouped_measures(curated, keys), "revenue", keys)


def revenue_by_channel(curated: DataFrame) -> DataFrame:
    """Revenue and orders per sales channel, in channel order."""
    g = grouped_measures(curated, ["purchase_location"], units=False)
    return sort_report(g, None, ["purchase_location"])


def revenue_by_payment(curated: DataFrame) -> DataFrame:
    """Revenue and orders per payment method, best first."""
    g = grouped_measures(curated, ["payment_method"], units=False)
    return sort_report(g, "revenue", ["payment_method"])


def monthly_revenue(curated: DataFrame) -> DataFrame:
    """Revenue and orders per calendar month; months without sales are absent."""
    g = grouped_measures(curated, ["year_month"], units=False)
    return sort_report(g, None, ["year_month"])


def revenue_by_quarter(curated: DataFrame) -> DataFrame:
    """Revenue, orders and units per year and quarter."""
    return sort_report(grouped_measures(curated, ["year", "quarter"]), None, ["year", "quarter"])


def _column_names(categories: Sequence[str]) -> list[str]:
    """Each category as a column name; one that differs from an earlier column in
    case at most gets an addition."""
    taken, names = {"city"}, []
    for name in categories:
        while name.lower() in taken:
            name += " (category)"
        taken.add(name.lower())
        names.append(name)
    return names


def city_category_matrix(
    curated: DataFrame, categories: Sequence[str] | None = None
) -> DataFrame:
    """Revenue per city (rows) and category (columns, ascending); an empty
    cell is 0.  Rows whose category is outside ``categories`` (or NULL) are in
    no cell.

    Revenue is first summed per (city, category).  Without a category list
    that small result is checkpointed, the categories are read from it and
    the pivot runs on it, so the curated input is scanned once."""
    cells = curated.groupBy("city", "category").agg(F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"))
    if categories is None:
        shared_dir(curated.sparkSession)
        cells = cells.checkpoint(eager=True)
        found = cells.where(F.col("category").isNotNull()).select("category").distinct()
        # these become the columns of the result, so they are no more than its schema
        categories = [r[0] for r in found.collect()]
        cells = cells.where(F.col("category").isNotNull())
    else:
        cells = cells.where(F.col("category").isin(list(categories)))
    cats = sorted(categories)
    pivoted = (
        cells.groupBy("city")
        .pivot("category", cats)
        .agg(F.sum("revenue").cast(TOTAL_TYPE))
    )
    # columns are addressed by place: a category may hold any character
    placed = pivoted.toDF("city", *[f"_{at}" for at in range(len(cats))])
    filled = placed.select(
        "city",
        *[
            F.coalesce(F.col(f"_{at}"), F.lit(0).cast(TOTAL_TYPE)).alias(name)
            for at, name in enumerate(_column_names(cats))
        ],
    )
    return filled.orderBy(F.col("city").asc_nulls_last())


def revenue_stats(curated: DataFrame) -> DataFrame:
    """Total, smallest, largest and mean row revenue (non-NULL revenue only)."""
    return curated.agg(
        revenue_total().alias("total_revenue"),
        F.min("revenue").alias("min_revenue"),
        F.max("revenue").alias("max_revenue"),
        F.try_divide(F.sum("revenue").cast("double"), F.count("revenue").cast("double")).alias(
            "mean_revenue"
        ),
        F.count("revenue").cast("bigint").alias("revenue_rows"),
    )
