"""Column expressions built from Spark's native functions (no Python UDFs)."""

from tallyspark.functions.dates import parse_day_first
from tallyspark.functions.missing import missing_to_null, nan_to_null
from tallyspark.functions.numeric import exact_sum, round_half_even
from tallyspark.functions.text import strip_whitespace, title_case

__all__ = [
    "exact_sum",
    "missing_to_null",
    "nan_to_null",
    "parse_day_first",
    "round_half_even",
    "strip_whitespace",
    "title_case",
]
