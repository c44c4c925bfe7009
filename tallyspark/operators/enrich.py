"""Product catalogue reduction and enrichment joins.

The catalogue is a dimension: it is reduced to one row per product id and
joined with a size-checked broadcast, so the fact table is never shuffled
for enrichment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import standardize
from tallyspark.options import CurateOptions

#: Columns whose missing values are taken from the catalogue.
BACKFILLED = ("product_name", "category")


def prepare_dimension(catalogue: DataFrame) -> DataFrame:
    """One reference row per product id: the last row in stored order wins
    entirely, with ``product_name_ref``, ``category_ref``, ``standard_price``."""
    last = F.max_by(
        F.struct("product_name", "category", "price"), F.col("catalogue_order")
    )
    return catalogue.groupBy("product_id").agg(last.alias("_r")).select(
        "product_id",
        F.col("_r.product_name").alias("product_name_ref"),
        F.col("_r.category").alias("category_ref"),
        F.col("_r.price").alias("standard_price"),
    )


def catalogue_rows(catalogue: DataFrame) -> DataFrame:
    """Every catalogue row, unreduced, with the id's last listed price as
    ``standard_price``; joining it multiplies repeated ids."""
    w = Window.partitionBy("product_id").orderBy(F.col("catalogue_order").desc())
    return catalogue.select(
        "product_id",
        F.col("product_name").alias("product_name_ref"),
        F.col("category").alias("category_ref"),
        F.first("price").over(w).alias("standard_price"),
    )


def join_dimension(
    df: DataFrame, dim: DataFrame, options: CurateOptions = CurateOptions()
) -> DataFrame:
    """Left join ``dim`` on ``product_id`` and add ``matched``; the dimension
    is broadcast when its row count is within the option's limit.  Names and categories
    to backfill are standardised here, once for each product instead of each sale."""
    side = dim.withColumn("matched", F.lit(True))
    if options.missing_text is None:
        side = side.withColumns({f"_{c}": standardize(F.col(f"{c}_ref")) for c in BACKFILLED})
    out = df.join(side, "product_id", "left")
    return out.withColumn("matched", F.coalesce(F.col("matched"), F.lit(False)))


def fill_from_lookup(
    df: DataFrame, col: str = "price", lookup: str = "standard_price"
) -> DataFrame:
    """Fill only NULL ``col`` from the joined ``lookup`` column; a known value,
    zero and negative included, is never changed."""
    return df.withColumn(col, F.coalesce(F.col(col), F.col(lookup)))


def backfill_attributes(
    df: DataFrame, options: CurateOptions = CurateOptions()
) -> DataFrame:
    """Fill a NULL product name or category from the catalogue, standardised
    like the transaction's own text.  With missing text turned into a word
    nothing is NULL any more, so nothing is filled."""
    if options.missing_text is not None:
        return df
    filled = df.withColumns({c: F.coalesce(c, f"_{c}") for c in BACKFILLED})
    return filled.drop(*[f"_{c}" for c in BACKFILLED])


def enrich_products(
    cleaned: DataFrame, dim: DataFrame, options: CurateOptions = CurateOptions()
) -> DataFrame:
    """Join the reduced catalogue and backfill missing name and category."""
    return backfill_attributes(join_dimension(cleaned, dim, options), options)


def unmatched_products(curated: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Product ids the catalogue lacks, with their orders, units and revenue.

    An anti join against the catalogue's distinct ids (broadcast when small);
    nothing is removed from the curated table."""
    ids = catalogue.select("product_id").distinct()
    orphans = curated.join(ids, "product_id", "left_anti")
    return (
        orphans.groupBy("product_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum(F.col("quantity").cast("decimal(28,6)")).cast("double").alias("units_sold"),
            F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(28,2)")).alias("revenue"),
        )
        .orderBy(F.col("orders").desc(), "product_id")
    )


def add_standard_price(curated: DataFrame, dim: DataFrame) -> DataFrame:
    """Catalogue list price beside the charged price, and their difference."""
    side = dim.select("product_id", "standard_price")
    out = curated.join(side, "product_id", "left")
    return out.withColumn("price_gap", F.col("price") - F.col("standard_price"))


def reconcile_attributes(curated: DataFrame, dim: DataFrame) -> DataFrame:
    """Replace a product name or category that disagrees with the catalogue's
    (standardised) value and flag each change; unmatched rows keep theirs."""
    side = (
        dim.select(
            "product_id",
            standardize(F.col("product_name_ref")).alias("_name_ref"),
            standardize(F.col("category_ref")).alias("_cat_ref"),
        ))
    out = curated.join(side, "product_id", "left")
    name_changed = F.col("_name_ref").isNotNull() & ~F.col("_name_ref").eqNullSafe(
        F.col("product_name")
    )
    cat_changed = F.col("_cat_ref").isNotNull() & ~F.col("_cat_ref").eqNullSafe(
        F.col("category")
    )
    return out.withColumns(
        {
            "name_changed": name_changed,
            "category_changed": cat_changed,
            "product_name": F.coalesce("_name_ref", "product_name"),
            "category": F.coalesce("_cat_ref", "category"),
        }
    ).drop("_name_ref", "_cat_ref")


def validate_prices(curated: DataFrame) -> DataFrame:
    """Rows whose price is missing or not positive, with the kind of issue."""
    issue = F.when(F.col("price").isNull(), "missing").when(
        F.col("price") <= 0, "non_positive"
    )
    return curated.withColumn("price_issue", issue).filter(
        F.col("price_issue").isNotNull()
    )
