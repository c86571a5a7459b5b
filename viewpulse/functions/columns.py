"""Scalar column expressions used across the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and behave the same with ANSI mode on or off (the ``try_``
forms return NULL on bad input instead of raising).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A clean domain code: ASCII lower-case words joined by single dots. Anchored
# with \z so that a trailing line break cannot pass (Java's $ also matches just
# before a final line terminator).
DOMAIN_CODE_FULL_MATCH = r"^[a-z]+(\.[a-z]+)*\z"

# A count token: optional sign, then ASCII decimal digits only.
INTEGER_TOKEN_PATTERN = r"^[+-]?[0-9]+\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(token: str | Column) -> Column:
    """Read a text token as a 64-bit integer, or NULL.

    Only an optional sign followed by decimal digits is accepted; decimals,
    exponents, thousands separators, empty text and values that overflow 64
    bits give NULL.
    """
    t = col_of(token)
    return F.when(t.rlike(INTEGER_TOKEN_PATTERN), t.try_cast("long"))


def valid_domain(code: str | Column) -> Column:
    """True when the domain code is lower-case words joined by single dots."""
    return col_of(code).rlike(DOMAIN_CODE_FULL_MATCH)


def log_stamp(path: str | Column) -> Column:
    """The ``YYYYMMDD-HHMMSS`` stamp of a log file path, or an empty string."""
    return F.regexp_extract(col_of(path), r"projectviews-(\d{8}-\d{6})", 1)


def date_from_stamp(stamp: str | Column) -> Column:
    """UTC calendar date of a stamp; NULL when the stamp is not a real
    date-time (for example day 32 or second 60)."""
    st = col_of(stamp)
    day = F.try_to_date(F.substring(st, 1, 8), "yyyyMMdd")
    hh, mi, ss = (F.substring(st, at, 2).try_cast("int") for at in (10, 12, 14))
    ok = (F.length(st) == 15) & (hh < 24) & (mi < 60) & (ss < 60)
    return F.when(ok, day)


def timestamp_from_stamp(stamp: str | Column) -> Column:
    """Event hour of a stamp as a UTC instant.

    Built from the zone-free date and the seconds of the day, so it does
    not depend on the session time zone and needs no zone lookup per row.
    """
    st = col_of(stamp)
    secs = (
        F.unix_date(date_from_stamp(st)).cast("long") * 86400
        + F.substring(st, 10, 2).cast("long") * 3600
        + F.substring(st, 12, 2).cast("long") * 60
        + F.substring(st, 14, 2).cast("long")
    )
    return F.timestamp_seconds(secs)


def timestamp_from_path(path: str | Column) -> Column:
    """Event hour from a log file path, as a UTC timestamp.

    Takes the first ``projectviews-YYYYMMDD-HHMMSS`` in the path. The result
    is NULL when the name does not match or is not a real date-time.
    """
    return timestamp_from_stamp(log_stamp(path))


def monday_of(d: str | Column) -> Column:
    """Monday of the ISO week containing the date, as a date."""
    c = col_of(d)
    return F.date_sub(c, F.weekday(c))


def _midnight_utc(d: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(d).cast("long") * 86400)


def week_start_ts(d: str | Column) -> Column:
    """Midnight UTC of the week's Monday, in any session zone."""
    return _midnight_utc(monday_of(d))


def month_start_ts(d: str | Column) -> Column:
    """Midnight UTC of the month's first day, in any session zone."""
    return _midnight_utc(F.trunc(col_of(d), "month"))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when the denominator is 0 or NULL."""
    n, d = col_of(num), col_of(den)
    return F.try_divide(n.cast("double"), F.when(d != 0, d.cast("double")))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 (report style)."""
    return F.coalesce(ratio(num, den), F.lit(0.0))
