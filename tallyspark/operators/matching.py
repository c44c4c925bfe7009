"""Matching of mistyped names by the groups of three characters they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.enrich import prepare_dimension

#: Share of common groups from which two names mean the same.
SIMILAR = 0.4


def name_groups(name: Column) -> Column:
    """The distinct runs of three characters in a name's words.  Case, signs and the
    number of spaces do not count.  A name without words has none."""
    words = F.regexp_extract_all(F.lower(name), F.lit(r"([\p{L}\p{Nd}]+)"))
    key = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    starts = F.sequence(F.lit(1), F.char_length(key) - 2)
    groups = F.array_distinct(F.transform(starts, lambda at: F.substring(key, at, F.lit(3))))
    return F.when(F.size(words) > 0, groups)


def _rare_first(names: DataFrame, frequency: DataFrame) -> DataFrame:
    """Names with their groups from the rarest to the most frequent, and the ``prefix``
    of these in which two similar names must share a group."""
    ordered = (
        names.select("name", F.explode("groups").alias("group"))
        .join(frequency, "group", "left")
        .groupBy("name")
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "group"))).alias("o"))
        .select("name", F.col("o.group").alias("groups"))
    )
    size = F.size("groups")
    return ordered.withColumn("prefix", F.slice("groups", 1, size - F.ceil(size * SIMILAR).cast("int") + 1))


def similar_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """(name, known_name, similarity) of all pairs that share at least ``SIMILAR`` of
    the groups that either has.  Both frames have distinct values of ``name``.

    Only names that share one of their rarer groups are compared.  A pair is
    compared once, at the first such group."""
    left, right = (df.withColumn("groups", name_groups(F.col("name"))).where("groups IS NOT NULL") for df in (names, known))
    frequency = right.select(F.explode("groups").alias("group")).groupBy("group").agg(F.count("*").alias("n"))
    asked = _rare_first(left, frequency).withColumn("group", F.explode("prefix"))
    listed = _rare_first(right, frequency).select(
        F.col("name").alias("known_name"),
        F.col("groups").alias("known_groups"),
        F.col("prefix").alias("known_prefix"),
        F.explode("prefix").alias("group"),
    )
    common = F.size(F.array_intersect("groups", "known_groups"))
    similarity = common / (F.size("groups") + F.size("known_groups") - common)
    return (
        asked.join(listed, "group")
        .where(F.get(F.array_intersect("prefix", "known_prefix"), F.lit(0)) == F.col("group"))
        .select("name", "known_name", similarity.alias("similarity"))
        .where(F.col("similarity") >= SIMILAR)
    )


def match_misspelt_products(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """For each sale without a ``product_id`` the catalogue product whose name is most
    similar, the smallest id on ties; NULL if none is similar enough.  Every name
    is compared once, however many sales have it."""
    products = prepare_dimension(catalogue).groupBy(F.col("product_name_ref").alias("known_name")).agg(
        F.min("product_id").alias("product_id")
    )
    unnamed = sales.where("product_id IS NULL").select("sale_id", F.col("product_name").alias("name"))
    pairs = similar_names(
        unnamed.where("name IS NOT NULL").select("name").distinct(),
        products.where("known_name IS NOT NULL").select(F.col("known_name").alias("name")),
    )
    nearest = F.max(F.struct("similarity", (-F.col("product_id")).alias("rank"), "known_name"))
    best = pairs.join(products, "known_name").groupBy("name").agg(nearest.alias("best"))
    return unnamed.join(best, "name", "left").select(
        "sale_id",
        (-F.col("best.rank")).alias("product_id"),
        F.col("best.known_name").alias("catalogue_name"),
        F.col("best.similarity").alias("similarity"),
    )
