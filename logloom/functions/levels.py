"""Level and source normalisation shared by the system-log formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Message words that mark a syslog event as an error, then as a warning;
# matched as case-insensitive substrings.
ERROR_WORDS = ["error", "fail", "invalid"]
WARNING_WORDS = ["warn"]


def infer_level(message: Column) -> Column:
    """Syslog carries no level: infer ``error``, ``warning`` or ``info`` from the text."""
    lowered = F.lower(message)
    is_error = None
    for word in ERROR_WORDS:
        hit = lowered.contains(word)
        is_error = hit if is_error is None else (is_error | hit)
    is_warning = None
    for word in WARNING_WORDS:
        hit = lowered.contains(word)
        is_warning = hit if is_warning is None else (is_warning | hit)
    return F.when(is_error, F.lit("error")).when(is_warning, F.lit("warning")).otherwise(F.lit("info"))


def fold_level(level: Column) -> Column:
    """Lower-case only: ``warn`` and ``warning`` stay distinct, ``fatal`` is not ``error``."""
    return F.lower(level)


def short_source(name: Column) -> Column:
    """The text after the last ``.`` of a dotted class or module name, or all of it."""
    return F.substring_index(name, ".", -1)


def before_colon(name: Column) -> Column:
    """The text before the first ``:``, or all of it."""
    return F.substring_index(name, ":", 1)
