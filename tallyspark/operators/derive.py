"""Derived columns: masks, revenue and calendar attributes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.numeric import round_half_even
from tallyspark.schema import CURATED_COLUMNS, EMAIL_MASK, PHONE_MASK, REVENUE_TYPE

DEFAULT_MASKS = {"email": EMAIL_MASK, "phone": PHONE_MASK}


def mask_pii(df: DataFrame, masks: Mapping[str, str] = DEFAULT_MASKS) -> DataFrame:
    """Replace each named column, NULL included, by its fixed mask under the
    name ``<column>_masked``; the original values are not kept."""
    out = df
    for col, mask in masks.items():
        if col in out.columns:
            out = out.withColumn(f"{col}_masked", F.lit(mask)).drop(col)
    return out


def add_revenue(df: DataFrame) -> DataFrame:
    """price * quantity * (1 - discount), left to right in double precision,
    rounded to cents half to even.  A NULL price, and a result that is infinite or
    too large for the revenue type, give NULL."""
    raw = F.col("price") * F.col("quantity") * (F.lit(1.0) - F.col("discount"))
    return df.withColumn("revenue", round_half_even(raw, 2).try_cast(REVENUE_TYPE))


def add_calendar_columns(df: DataFrame, col: str = "transaction_date") -> DataFrame:
    """year_month ('2024-09'), year, month, month_name ('Sep'), quarter ('Q3')."""
    ts = F.col(col)
    return df.withColumns(
        {
            "year_month": F.date_format(ts, "yyyy-MM"),
            "year": F.year(ts),
            "month": F.month(ts),
            "month_name": F.date_format(ts, "MMM"),
            "quarter": F.concat(F.lit("Q"), F.quarter(ts).cast("string")),
        }
    )


def select_curated(df: DataFrame, cols: Sequence[str] = CURATED_COLUMNS) -> DataFrame:
    """The curated columns in order, skipping absent ones."""
    return df.select(*[c for c in cols if c in df.columns])
