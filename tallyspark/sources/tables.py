"""Declared-schema reads of the raw tables.

A raw table's headers are normalised (trimmed, lower-cased, spaces to ``_``)
before anything else, two headers that normalise alike are rejected, every
declared column is cast to its declared type, and missing-value tokens and
NaN become NULL.  Only the declared columns are read, so the Parquet scan
prunes everything else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.missing import missing_to_null, nan_to_null
from tallyspark.schema import (
    CATALOGUE_SCHEMA,
    CITY_REGION_SCHEMA,
    FEED_COLUMNS,
    FEED_SCHEMA,
    FEED_SOURCES,
    REQUIRED_FEED_COLUMNS,
)


class SchemaError(ValueError):
    """A raw table cannot be read with the declared schema."""


def normalize_header(name: str) -> str:
    """'  Payment Method ' -> 'payment_method'."""
    return name.strip().lower().replace(" ", "_")


def header_map(names: Sequence[str]) -> dict[str, str]:
    """Normalised name -> stored name; raises on colliding headers."""
    out: dict[str, str] = {}
    for raw in names:
        norm = normalize_header(raw)
        if norm in out:
            raise SchemaError(
                f"headers {out[norm]!r} and {raw!r} both normalise to {norm!r}"
            )
        out[norm] = raw
    return out


def _raw_reader(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return spark.read.option("header", True).option("inferSchema", False).csv(path)
    return spark.read.format(fmt).load(path)


def conform(
    raw: DataFrame,
    schema: T.StructType,
    required: Sequence[str] = (),
    extra: Sequence[str] = (),
) -> DataFrame:
    """Project ``raw`` onto ``schema``: match columns by normalised header,
    cast (unparseable values become NULL), NULL for absent optional columns,
    and the token rule for text and NaN for doubles.

    ``extra`` names raw metadata columns (for example ``_metadata``) to keep
    as they are after the declared ones."""
    names = header_map([f.name for f in raw.schema.fields if f.name not in extra])
    missing = [c for c in required if c not in names]
    if missing:
        raise SchemaError(f"required columns missing: {missing}")
    cols = []
    for field in schema.fields:
        if field.name in names:
            c = F.col(f"`{names[field.name]}`")
            src_type = raw.schema[names[field.name]].dataType
            if src_type != field.dataType:
                c = c.try_cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        if isinstance(field.dataType, T.StringType):
            c = missing_to_null(c)
        elif isinstance(field.dataType, T.DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(field.name))
    return raw.select(*cols, *[F.col(e) for e in extra])


def read_declared(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    required: Sequence[str] = (),
    fmt: str = "parquet",
) -> DataFrame:
    """Read one raw table with a declared schema (see ``conform``)."""
    return conform(_raw_reader(spark, path, fmt), schema, required)


def tag_source(df: DataFrame, source: str) -> DataFrame:
    """Add the constant lineage column ``source`` in front of the columns."""
    return df.select(F.lit(source).alias("source"), *df.columns)


def load_feed(
    spark: SparkSession, path: str, source: str, fmt: str = "parquet"
) -> DataFrame:
    """One feed tagged with its source name: ``source, record_no`` then the
    sixteen feed columns."""
    feed = read_declared(spark, path, FEED_SCHEMA, REQUIRED_FEED_COLUMNS, fmt)
    return tag_source(feed.select("record_no", *FEED_COLUMNS), source)


def stack_feeds(feeds: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column one feed lacks is NULL in its rows."""
    out = feeds[0]
    for other in feeds[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def load_sources(
    spark: SparkSession,
    paths: Sequence[str],
    sources: Sequence[str] = FEED_SOURCES,
    fmt: str = "parquet",
) -> DataFrame:
    """Read every feed with the declared schema, tag it with its source name
    and stack them.  Source names must sort in feed priority order, because
    deduplication keeps the row of the smallest ``(source, record_no)``."""
    if len(paths) != len(sources):
        raise ValueError("one source name per feed path")
    return stack_feeds([load_feed(spark, p, s, fmt) for p, s in zip(paths, sources)])


def load_catalogue(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The product catalogue with its stored row order as ``catalogue_order``.

    Later rows are re-listings that replace earlier ones, so the order is
    kept: file name, then row position within the file."""
    raw = _raw_reader(spark, path, fmt)
    if fmt == "parquet":
        raw = raw.select(
            "*",
            F.col("_metadata.file_name").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )
    else:
        raw = raw.select(
            "*",
            F.input_file_name().alias("_file"),
            F.monotonically_increasing_id().alias("_row"),
        )
    cat = conform(raw, CATALOGUE_SCHEMA, ("product_id",), extra=("_file", "_row"))
    return cat.withColumn("catalogue_order", F.struct("_file", "_row")).drop(
        "_file", "_row"
    )


def load_city_regions(
    spark: SparkSession, path: str, fmt: str = "parquet"
) -> DataFrame:
    """City to sales region map."""
    return read_declared(spark, path, CITY_REGION_SCHEMA, ("city", "region"), fmt)
