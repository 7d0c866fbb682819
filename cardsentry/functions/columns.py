"""Scalar column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsentry.schemas import OPEN_END_TEXT


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(*parts: str | Column) -> Column:
    """Name parts joined by one blank; null parts are skipped, all-null gives ''."""
    return F.concat_ws(" ", *[_col(p) for p in parts])


def open_end() -> Column:
    """The open-ended validity bound, 2999-12-31 23:59:59, without time zone."""
    return F.lit(OPEN_END_TEXT).cast("timestamp_ntz")


def batch_ts(day: str | dt.date | Column) -> Column:
    """Midnight of a batch day as a zone-free timestamp (the batch clock).

    The batch time comes from the file's date, never from the wall clock, so a
    rerun of a day stamps the same values.
    """
    if isinstance(day, (str, dt.date)):
        day = F.lit(str(day)).cast("date")
    return day.cast("timestamp_ntz")


def close_ts(ts: Column) -> Column:
    """One second before a batch time: where a superseded version ends."""
    return ts - F.expr("INTERVAL 1 SECOND")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Signed whole seconds from ``earlier`` to ``later``."""
    return F.timestamp_diff("SECOND", earlier, later)


def same_values(left: list[Column], right: list[Column]) -> Column:
    """Null-safe equality of two lists of columns (null equals only null)."""
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond


# An amount is an optional '-', digits, and optionally '.' or ',' with one or two digits.
AMOUNT_PATTERN = r"^-?[0-9]+([.,][0-9]{1,2})?$"


def amount_value(amount: str | Column) -> Column:
    """Amount text read as DECIMAL(18,2); text not matching the pattern gives null."""
    a = _col(amount)
    return F.when(
        a.rlike(AMOUNT_PATTERN), F.regexp_replace(a, ",", ".").try_cast("decimal(18,2)")
    )
