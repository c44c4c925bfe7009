"""The curated sales as a star schema: one fact table and four dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import standardize
from tallyspark.operators.derive import add_calendar_columns
from tallyspark.operators.enrich import prepare_dimension
from tallyspark.schema import TOTAL_TYPE
from tallyspark.sources.publish import commit_run, new_run_id, table_path, write_table

#: Key of each dimension, and the expression over the facts that it matches.
KEYS = {
    "dim_product": ("product_id", "product_id"),
    "dim_customer": ("customer_id", "customer_id"),
    "dim_city": ("city", "city"),
    "dim_date": ("date", "CAST(transaction_date AS DATE)"),
}


def product_dimension(facts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every product of the catalogue or the facts.  What the catalogue doesn't say
    comes from the product's latest sale."""
    latest = F.max_by(F.struct("product_name", "category"), F.struct("transaction_date", "transaction_id"))
    sold = facts.groupBy("product_id").agg(latest.alias("sold"))
    return (
        prepare_dimension(catalogue)
        .join(sold, "product_id", "full")
        .select(
            "product_id",
            F.coalesce(standardize(F.col("product_name_ref")), "sold.product_name").alias("product_name"),
            F.coalesce(standardize(F.col("category_ref")), "sold.category").alias("category"),
            "standard_price",
        )
    )


def customer_dimension(facts: DataFrame) -> DataFrame:
    """Every customer of the facts, with first and last purchase."""
    return facts.groupBy("customer_id").agg(
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
    )


def city_dimension(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """Every city of the facts or the region map; region and state are NULL where
    the map lacks the city."""
    mapped = regions.select(standardize(F.col("city")).alias("city"), F.struct("region", "state").alias("place"))
    sold = facts.select("city", F.lit(None).cast(mapped.schema["place"].dataType).alias("place"))
    return (
        mapped.union(sold)
        .where("city IS NOT NULL")
        .groupBy("city")
        .agg(F.min("place").alias("place"))
        .select("city", "place.region", "place.state")
    )


def date_dimension(facts: DataFrame) -> DataFrame:
    """Every day of the years from the first to the last sale."""
    years = facts.agg(F.min("year").alias("first"), F.max("year").alias("last"))
    days = F.sequence(
        F.make_date("first", F.lit(1), F.lit(1)), F.make_date("last", F.lit(12), F.lit(31))
    )
    return add_calendar_columns(years.select(F.explode(days).alias("date")), "date")


def publish_star_schema(
    spark: SparkSession, curated: DataFrame, catalogue: DataFrame, regions: DataFrame, out_root: str
) -> str:
    """Write the five tables as one run and commit it.  A repeated dimension key
    raises an error, and the run before stays current."""
    run_id = new_run_id()

    def written(name: str, df: DataFrame) -> DataFrame:
        path = table_path(out_root, run_id, name)
        write_table(df, path)
        return spark.read.schema(df.schema).parquet(path)

    facts = written("fact_sales", curated)
    dimensions = {
        "dim_product": product_dimension(facts, catalogue),
        "dim_customer": customer_dimension(facts),
        "dim_city": city_dimension(facts, regions),
        "dim_date": date_dimension(facts),
    }
    for name, df in dimensions.items():
        key = KEYS[name][0]
        if not written(name, df).groupBy(key).count().where("count > 1").isEmpty():
            raise ValueError(f"{name} repeats a value of {key}")
    commit_run(spark, out_root, run_id, ["fact_sales", *dimensions])
    return run_id


def star_summary(spark: SparkSession, out_root: str, run_id: str) -> DataFrame:
    """Rows of each published table, and the orders and revenue of the facts whose
    key it holds.  Facts are summed up per key before they meet a dimension."""
    facts = spark.read.parquet(table_path(out_root, run_id, "fact_sales"))
    counted = [F.count("*").alias("orders"), F.sum("revenue").alias("revenue")]
    total = F.coalesce(F.sum("revenue").cast(TOTAL_TYPE), F.lit(0).cast(TOTAL_TYPE))
    out = facts.agg(*counted).select(
        F.lit("fact_sales").alias("table_name"),
        F.col("orders").alias("rows"),
        F.col("orders").alias("matched_orders"),
        F.coalesce(F.col("revenue").cast(TOTAL_TYPE), F.lit(0).cast(TOTAL_TYPE)).alias("matched_revenue"),
    )
    for name, (key, of_fact) in KEYS.items():
        per_key = facts.groupBy(F.expr(of_fact).alias(key)).agg(*counted)
        dimension = spark.read.parquet(table_path(out_root, run_id, name)).select(key)
        out = out.union(
            dimension.join(per_key, key, "left").agg(
                F.count("*"), F.coalesce(F.sum("orders"), F.lit(0)), total
            ).select(F.lit(name), "*")
        )
    return out
