"""Strict day-first date parsing into ``timestamp_ntz``.

Each accepted layout is a whole-text pattern.  The parts of a matching text are put
in the order year, month, day, time and cast, which turns impossible dates such as
31/02/2024 into NULL instead of rolling them over.  No time zone is involved at any step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import WHITESPACE_CLASS

# English month abbreviations, January first.
MONTH_ABBREVIATIONS = (
    "Jan", "Feb", "Mar", "Apr", "May", "Jun",
    "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
)

_TIME = "( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})"
_MONTH_NAME = "(" + "|".join(MONTH_ABBREVIATIONS) + ")"

# layout -> (pattern of the date part, its year, and its month and day as groups)
LAYOUTS = {
    "d/M/yyyy": ("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "$3", "$2", "$1"),
    "d-M-yyyy": ("([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", "$3", "$2", "$1"),
    "yyyy-M-d": ("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", "$1", "$2", "$3"),
    "d MMM yyyy": ("([0-9]{1,2}) " + _MONTH_NAME + " ([0-9]{4})", "$3", "$2", "$1"),
    "M/d/yyyy": ("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "$3", "$1", "$2"),
    "d/M/yy": ("([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})", "20$3", "$2", "$1"),
}


def _layout_value(text: Column, layout: str, with_time: bool) -> Column:
    """The timestamp of ``text`` in one layout, or NULL.

    The pattern takes in the white space around the date, so a text is rewritten once
    and needs neither trimming nor splitting."""
    date_part, year, month, day = LAYOUTS[layout]
    time = _TIME + "?" if with_time else "()"
    pattern = f"^{WHITESPACE_CLASS}*{date_part}{time}{WHITESPACE_CLASS}*$"

    def rewritten(parts: str) -> Column:
        return F.regexp_replace(text, pattern, parts)

    if "MMM" in layout:
        names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
        number = F.array_position(names, rewritten(month)).cast("string")
        value = F.concat(rewritten(f"{year}-"), number, rewritten(f"-{day}$4"))
    else:
        value = rewritten(f"{year}-{month}-{day}$4")
    return F.when(text.rlike(pattern), value.try_cast("timestamp_ntz"))


def parse_day_first(
    c: Column, layouts: Sequence[str] = tuple(LAYOUTS)[:4], with_time: bool = True
) -> Column:
    """Parse text dates with the first layout that matches the whole trimmed
    text; anything else, including NULL, gives NULL."""
    return F.coalesce(*[_layout_value(c, lay, with_time) for lay in layouts])
