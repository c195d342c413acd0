"""Column expressions shared by the operators.

All are built from Spark's own functions, so they stay inside whole-stage code
generation and need no Python worker.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text: a year, year-month or date (one-digit month or day
# allowed), optionally followed by a space or T and HH:MM[:SS[.fraction]], and
# an optional zone (Z, UTC/GMT, or a numeric offset).
TIME_TEXT_PATTERN = (
    r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}"
    r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{0,9})?)?"
    r" ?(Z|UTC|GMT|(UTC|GMT)?[+-][0-9]{1,2}(:?[0-9]{2})?)?)?)?)?$"
)

# Part of the day by start hour: half-open [from, to) ranges; other hours are NIGHT.
TIME_PERIODS = [(6, 12, "MORNING"), (12, 18, "AFTERNOON"), (18, 22, "EVENING")]
DEFAULT_TIME_PERIOD = "NIGHT"

# Severity number to category name; any other value is UNKNOWN.
SEVERITY_LABELS = {1: "LOW", 2: "MODERATE", 3: "HIGH", 4: "SEVERE"}
DEFAULT_SEVERITY_LABEL = "UNKNOWN"


def col_of(name: str) -> Column:
    """A column reference that tolerates dots and symbols in the name."""
    return F.col(f"`{name}`")


# White space stripped from both ends of time text.
WHITE_SPACE = " \t\n\u000b\f\r"


def time_text(c: Column) -> Column:
    """Time text with leading and trailing white space removed."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def parse_time(c: Column) -> Column:
    """Lenient text-to-timestamp conversion; unreadable text gives null.

    Text must match ``TIME_TEXT_PATTERN``; impossible dates (Feb 30, month 00)
    are then rejected by Spark's calendar check. Fractions beyond microseconds
    are cut.
    """
    text = time_text(c)
    return F.when(text.rlike(TIME_TEXT_PATTERN), F.try_to_timestamp(text))


def is_unparsable_time(c: Column) -> Column:
    """True where time text is present but does not parse."""
    return c.isNotNull() & parse_time(c).isNull()


def normalize(c: Column) -> Column:
    """Unicode upper case, then strip leading and trailing U+0020 spaces only."""
    return F.trim(F.upper(c))


def bucket(c: Column, ranges: Sequence[tuple[int, int, str]], default: str) -> Column:
    """Label a number by the first half-open range [lo, hi) containing it."""
    expr = None
    for lo, hi, label in ranges:
        cond = (c >= lo) & (c < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def label(c: Column, mapping: Mapping, default: str) -> Column:
    """Label a value by exact match against ``mapping``."""
    expr = None
    for value, name in mapping.items():
        cond = c == F.lit(value)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return F.lit(default) if expr is None else expr.otherwise(default)


def time_period(hour: Column) -> Column:
    return bucket(hour, TIME_PERIODS, DEFAULT_TIME_PERIOD)


def severity_label(severity: Column) -> Column:
    return label(severity, SEVERITY_LABELS, DEFAULT_SEVERITY_LABEL)


def minutes_between(start: Column, end: Column) -> Column:
    """end - start in minutes, as double (microsecond precision)."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / 60_000_000.0


def hours_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / 3_600_000_000.0


def id_number(id_col: Column) -> Column:
    """The digits after ``A-`` in a report id, as bigint (null if none)."""
    return F.regexp_extract(id_col, r"^A-([0-9]+)$", 1).try_cast("bigint")
