"""One kind of missing value: SQL NULL."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.schema import MISSING_TOKENS


def missing_to_null(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL when the whole text equals a missing-value token, else the text."""
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def nan_to_null(c: Column) -> Column:
    """NULL for a NaN double; Spark treats NaN as a value greater than any."""
    return F.nanvl(c, F.lit(None).cast("double"))
