"""Text clean-up applied to every raw line before parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: tabs, line breaks, U+001C to
# U+001F, U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000. U+FEFF and U+FFFD are not white space. Built by that rule
# so the set cannot drift from the definition.
UNICODE_WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def strip_line(value: Column) -> Column:
    """The line without leading and trailing Unicode white space.

    ``btrim`` with an explicit character set is a plain scan from both ends,
    far cheaper than an anchored regular expression on long lines.
    """
    return F.btrim(value, F.lit(UNICODE_WHITESPACE))


def is_blank(stripped: Column) -> Column:
    """True for lines that are empty once stripped."""
    return F.length(stripped) == 0


def repair_utf8(value: Column) -> Column:
    """Drop bytes that are not valid UTF-8, keeping real U+FFFD characters.

    Lines read from raw files may hold broken byte sequences; they are removed
    rather than replaced, and lines that are already valid stay untouched.
    """
    return F.when(F.is_valid_utf8(value), value).otherwise(
        F.regexp_replace(F.make_valid_utf8(value), "\ufffd", "")
    )
