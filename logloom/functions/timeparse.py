"""Log timestamps to Spark instants.

Each layout is checked against a strict pattern first (the same widths and
ranges a C-library ``strptime`` accepts), then built with
``try_make_timestamp`` so impossible dates such as 30 February give NULL
instead of an error. Naive times are read as UTC; fractions of a second are
dropped.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month and weekday abbreviations, matched in any letter case.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]

# Two-digit years below this pivot belong to the 2000s, the rest to the 1900s.
CENTURY_PIVOT = 69

# Non-ASCII decimal digits (Unicode category Nd) and their values, built by
# rule. Pattern ``\\d`` matches them and integer conversion accepts them, so
# they are mapped to ASCII before every cast.
_ND = [chr(c) for c in range(0x80, sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd"]
UNICODE_DIGITS = "".join(_ND)
DIGIT_VALUES = "".join(str(unicodedata.decimal(ch)) for ch in _ND)

# Time layouts follow the C-library strptime rules: a field position takes
# any Unicode digit where that grammar says \\d, and only ASCII where it names
# a range such as [0-5].
_WS = r"[\s\x1c-\x1f]"
_D = r"\p{Nd}"
_DAY = rf"( [1-9]|3[01]|[12]{_D}|0[1-9]|[1-9])"
_HOUR = rf"(2[0-3]|[01]{_D}|{_D})"
_MINSEC = rf"([0-5]{_D}|{_D})"
_MON = r"([A-Za-z]{3})"
_YEAR = rf"({_D}{{4}})"

# d/Mon/yyyy:H:M:S then +hhmm, +hh:mm or Z.
ACCESS_TIME = (
    rf"(?U)^{_DAY}/{_MON}/{_YEAR}:{_HOUR}:{_MINSEC}:{_MINSEC}{_WS}+"
    rf"(Z|[+-]{_D}{_D}:?[0-5]{_D})$"
)
# Dow Mon d H:M:S yyyy; the weekday must be a real abbreviation.
APACHE_ERROR_TIME = (
    rf"(?U)^([A-Za-z]{{3}}){_WS}+{_MON}{_WS}+{_DAY}{_WS}+{_HOUR}:{_MINSEC}:{_MINSEC}{_WS}+{_YEAR}$"
)
# Mon d H:M:S, no year.
SYSLOG_TIME = rf"(?U)^{_MON}{_WS}+{_DAY}{_WS}+{_HOUR}:{_MINSEC}:{_MINSEC}$"

# Fixed-width layouts whose digits the line pattern already checked: which
# positions may hold non-ASCII digits.
_MONTH2 = r"(?:1[0-2]|0[1-9])"
_DAY2 = rf"(?:3[01]|[12]{_D}|0[1-9])"
_HOUR2 = rf"(?:2[0-3]|[01]{_D})"
_MINSEC2 = rf"(?:[0-5]{_D})"
ISO_FIXED = rf"^{_D}{{4}}-{_MONTH2}-{_DAY2} {_HOUR2}:{_MINSEC2}:{_MINSEC2}$"
SLASHED_FIXED = rf"^{_D}{{2}}/{_MONTH2}/{_DAY2} {_HOUR2}:{_MINSEC2}:{_MINSEC2}$"
COMPACT_FIXED = rf"^{_D}{{2}}{_MONTH2}{_DAY2}{_HOUR2}{_MINSEC2}{_MINSEC2}$"


def ascii_digits(text: Column) -> Column:
    """``text`` with every Unicode decimal digit replaced by its ASCII digit."""
    return F.translate(text, UNICODE_DIGITS, DIGIT_VALUES)


def month_number(abbrev: Column) -> Column:
    """1-12 for an English month abbreviation in any case, else NULL."""
    months = F.create_map(*[x for i, m in enumerate(MONTHS, 1) for x in (F.lit(m), F.lit(i))])
    return F.try_element_at(months, F.lower(abbrev))


def is_weekday(abbrev: Column) -> Column:
    return F.lower(abbrev).isin(*WEEKDAYS)


def make_utc(year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column) -> Column:
    """The UTC instant of a wall-clock time, or NULL if it does not exist.

    ``try_make_timestamp`` would roll second 60 into the next minute and
    accepts year 0, so both are excluded first.
    """
    ok = (
        (year >= 1)
        & (hour.between(0, 23))
        & (minute.between(0, 59))
        & (second.between(0, 59))
    )
    return F.when(
        ok, F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC"))
    )


def _int(text: Column) -> Column:
    return ascii_digits(text).try_cast("int")


def time_parts(text: Column, pattern: str, groups: int) -> Column:
    """The groups of a strict, fully anchored time pattern as an array, or NULL.

    One ``regexp_replace`` rewrites a matching text to its groups joined by
    ``|``, which none of the groups can contain.
    """
    joined = "|".join(f"${i}" for i in range(1, groups + 1))
    return F.when(text.rlike(pattern), F.split(F.regexp_replace(text, pattern, joined), r"\|"))


def _p(parts: Column, idx: int) -> Column:
    return F.try_element_at(parts, F.lit(idx))


def expand_year(two_digits: Column) -> Column:
    """Two-digit year to four: 69-99 are 19xx, 00-68 are 20xx."""
    return F.when(two_digits < CENTURY_PIVOT, two_digits + 2000).otherwise(two_digits + 1900)


def offset_seconds(zone: Column) -> Column:
    """Seconds east of UTC for ``Z``, ``+hhmm`` or ``+hh:mm``; NULL from 24 hours on."""
    digits = ascii_digits(F.translate(zone, "+:-", ""))
    magnitude = _int(F.substring(digits, 1, 2)) * 3600 + _int(F.substring(digits, 3, 2)) * 60
    hours_ok = _int(F.substring(digits, 1, 2)) < 24
    return (
        F.when(zone == "Z", F.lit(0))
        .when(~hours_ok, F.lit(None))
        .when(F.startswith(zone, F.lit("-")), -magnitude)
        .otherwise(magnitude)
    ).cast("int")


def access_time_parts(text: Column) -> Column:
    return time_parts(text, ACCESS_TIME, 7)


def access_components(parts: Column) -> dict[str, Column]:
    """Wall-clock fields and offset of an access-log time, from :func:`access_time_parts`."""
    return {
        "y": _int(_p(parts, 3)),
        "mo": month_number(_p(parts, 2)),
        "d": _int(F.ltrim(_p(parts, 1))),
        "h": _int(_p(parts, 4)),
        "mi": _int(_p(parts, 5)),
        "s": _int(_p(parts, 6)),
        "off": offset_seconds(_p(parts, 7)),
    }


def apache_error_time_parts(text: Column) -> Column:
    return time_parts(text, APACHE_ERROR_TIME, 7)


def apache_error_components(parts: Column) -> dict[str, Column]:
    """``Dow Mon d H:M:S yyyy``; ``ok`` requires a real weekday abbreviation (it need not fit the date)."""
    return {
        "y": _int(_p(parts, 7)),
        "mo": month_number(_p(parts, 2)),
        "d": _int(F.ltrim(_p(parts, 3))),
        "h": _int(_p(parts, 4)),
        "mi": _int(_p(parts, 5)),
        "s": _int(_p(parts, 6)),
        "ok": is_weekday(_p(parts, 1)),
    }


def syslog_time_parts(text: Column) -> Column:
    return time_parts(text, SYSLOG_TIME, 5)


def syslog_components(parts: Column, year: Column) -> dict[str, Column]:
    """``Mon d H:M:S`` in the given year; 29 February then needs a leap year."""
    return {
        "y": year,
        "mo": month_number(_p(parts, 1)),
        "d": _int(F.ltrim(_p(parts, 2))),
        "h": _int(_p(parts, 3)),
        "mi": _int(_p(parts, 4)),
        "s": _int(_p(parts, 5)),
        "ok": parts.isNotNull(),
    }


def iso_components(text: Column, start: int = 1) -> dict[str, Column]:
    """``yyyy-MM-dd HH:mm:ss`` at a fixed position."""
    return {
        "y": _int(F.substring(text, start, 4)),
        "mo": _int(F.substring(text, start + 5, 2)),
        "d": _int(F.substring(text, start + 8, 2)),
        "h": _int(F.substring(text, start + 11, 2)),
        "mi": _int(F.substring(text, start + 14, 2)),
        "s": _int(F.substring(text, start + 17, 2)),
        "ok": F.substring(text, start, 19).rlike(ISO_FIXED),
    }


def short_slashed_components(text: Column, start: int = 1) -> dict[str, Column]:
    """``yy/MM/dd HH:mm:ss`` at a fixed position."""
    return {
        "y": expand_year(_int(F.substring(text, start, 2))),
        "mo": _int(F.substring(text, start + 3, 2)),
        "d": _int(F.substring(text, start + 6, 2)),
        "h": _int(F.substring(text, start + 9, 2)),
        "mi": _int(F.substring(text, start + 12, 2)),
        "s": _int(F.substring(text, start + 15, 2)),
        "ok": F.substring(text, start, 17).rlike(SLASHED_FIXED),
    }


def short_compact_components(text: Column, start: int = 1) -> dict[str, Column]:
    """``yyMMddHHmmss`` at a fixed position."""
    return {
        "y": expand_year(_int(F.substring(text, start, 2))),
        "mo": _int(F.substring(text, start + 2, 2)),
        "d": _int(F.substring(text, start + 4, 2)),
        "h": _int(F.substring(text, start + 6, 2)),
        "mi": _int(F.substring(text, start + 8, 2)),
        "s": _int(F.substring(text, start + 10, 2)),
        "ok": F.substring(text, start, 12).rlike(COMPACT_FIXED),
    }


COMPONENTS = ("y", "mo", "d", "h", "mi", "s")
