"""Row-wise cleaning steps of curation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import parse_day_first
from tallyspark.functions.text import standardize
from tallyspark.options import CurateOptions
from tallyspark.schema import ID_COLUMNS, STANDARDIZED_COLUMNS

DEFAULT_FILLS = {"discount": 0.0, "quantity": 1.0}


def drop_missing_keys(df: DataFrame, cols: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    return df.na.drop("any", subset=list(cols))


def fill_defaults(df: DataFrame, values: Mapping[str, float] = DEFAULT_FILLS) -> DataFrame:
    """Replace NULL in each named column by its default; other values stay."""
    present = {k: v for k, v in values.items() if k in df.columns}
    return df.na.fill(present)


def standardize_text(
    df: DataFrame,
    cols: Sequence[str] = STANDARDIZED_COLUMNS,
    options: CurateOptions = CurateOptions(),
) -> DataFrame:
    """Trim and title-case the named text columns, then lower-case the channel.

    With ``options.missing_text`` set, NULL becomes that word title-cased
    (``Nan``), and lower-cased for the channel (``nan``).
    """
    out = {}
    for c in cols:
        if c not in df.columns:
            continue
        value = F.col(c)
        if options.missing_text is not None:
            value = F.coalesce(value, F.lit(options.missing_text))
        out[c] = standardize(value)
    standardized = df.withColumns(out)
    if "purchase_location" in out:
        standardized = normalize_channel(standardized)
    return standardized


def normalize_channel(df: DataFrame, col: str = "purchase_location") -> DataFrame:
    """Lower-case the sales channel (``online`` / ``offline``)."""
    return df.withColumn(col, F.lower(col))


def parse_dates(
    df: DataFrame, col: str = "transaction_date", options: CurateOptions = CurateOptions()
) -> DataFrame:
    """Replace the text date by its day-first parse (NULL when it does not
    parse); a column that already holds timestamps is only converted."""
    dtype = df.schema[col].dataType.typeName()
    if dtype in ("timestamp", "timestamp_ntz", "date"):
        return df.withColumn(col, F.col(col).cast("timestamp_ntz"))
    parsed = parse_day_first(F.col(col), options.date_layouts, options.date_time)
    return df.withColumn(col, parsed)


def drop_invalid_dates(df: DataFrame, col: str = "transaction_date") -> DataFrame:
    """Drop rows whose (parsed) date is NULL."""
    return df.filter(F.col(col).isNotNull())


def filter_positive_quantity(df: DataFrame, col: str = "quantity") -> DataFrame:
    """Keep rows whose quantity is above zero."""
    return df.filter(F.col(col) > 0)
