"""Text clean-up: ZIP prefixes and product category names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Five consecutive decimal digits of any script (full-width digits included).
ZIP5_PATTERN = r"\p{Nd}{5}"

# Characters stripped from both ends of a category: the Unicode White_Space property
# (U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F,
# U+205F, U+3000) plus the separators U+001C-U+001F.
OUTER_SPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
OUTER_SPACE_PATTERN = rf"^{OUTER_SPACE_CLASS}+|{OUTER_SPACE_CLASS}+$"


def sanitize_zip(c: Column) -> Column:
    """The leftmost run of five digits, kept as written, or NULL. Nothing is padded."""
    return F.regexp_substr(c, F.lit(ZIP5_PATTERN))


def strip_outer_space(c: Column) -> Column:
    """The text without leading and trailing white space; inner white space stays."""
    return F.regexp_replace(c, OUTER_SPACE_PATTERN, "")


def normalize_category(c: Column) -> Column:
    """Category name trimmed of outer white space and lower-cased with Unicode rules.

    ``trim`` removes only ASCII spaces, leaving tabs and no-break spaces, hence the regex.
    """
    return F.lower(strip_outer_space(c))
