"""Rounding and exact sums that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, places: int) -> Column:
    """Round a double as NumPy does: ``rint(x * 10**places) / 10**places``.

    Spark's ``round`` rounds halves up and ``bround`` rounds the decimal value,
    and both differ from this on values such as 1.015 or 8.345.
    """
    scale = float(10**places)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)


def exact_sum(c: Column, scale: int = 6) -> Column:
    """Sum a double column exactly through a decimal of ``scale`` places, so the
    total is the same however the rows are partitioned.  Returns a double."""
    return F.sum(c.cast(f"decimal(28,{scale})")).cast("double")
