"""Text standardisation: Unicode-aware trimming and title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode spaces, tabs, line
# breaks and the information separators 0x1C to 0x1F.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regular-expression class.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

_BEFORE_LETTER = "(\\P{L})(?=\\p{L})"
_INSERTED_SPACE = "(?<=\\P{L}) (?=\\p{L})"

# Text that is title case already and has no white space around it, as far as one cheap
# pattern can tell.  Its possessive groups never backtrack, however long the text is.
_STANDARD = "^(?! )[ 0-9&'.,/()+%-]*+(?:[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]*+(?:[ 0-9&'.,/()+%-]++|\\z))*+(?<! )\\z"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space; inner spacing is kept."""
    return F.trim(c, F.lit(WHITESPACE_CHARS))


def title_case(c: Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter and
    lower-case all other letters ('t-shirt' -> 'T-Shirt', '4k tv' -> '4K Tv').

    ``initcap`` starts words only after spaces.  So a space is inserted in front of
    every letter that follows a non-letter, ``initcap`` runs, and the inserted spaces
    are removed again: after the insertion every space followed by a letter is an
    inserted one, so the removal is exact.
    """
    spaced = F.regexp_replace(c, _BEFORE_LETTER, "$1 ")
    return F.regexp_replace(F.initcap(spaced), _INSERTED_SPACE, "")


def standardize(c: Column) -> Column:
    """Trim, then title-case.  Text that would stay the same is passed on as it is."""
    return F.when(c.rlike(_STANDARD), c).otherwise(title_case(strip_whitespace(c)))
