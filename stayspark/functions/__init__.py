"""Column expressions shared by the operators: periods, money, nights and age.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayspark.schema import MONEY

DateLike = _dt.date | str | Column


def date_lit(value: DateLike) -> Column:
    """A date literal from a ``date``, an ISO string or an existing column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def money(col: Column) -> Column:
    """Round to two decimals, half away from zero, as decimal(10,2); overflow fails."""
    return col.cast(MONEY)


def decimal_lit(value: str | int | Decimal) -> Column:
    """An exact decimal literal (never a float)."""
    return F.lit(Decimal(str(value)))


def nights(checkin: str | Column = "datecheckin", checkout: str | Column = "datecheckout") -> Column:
    """Check-out minus check-in in days; NULL if a date is NULL."""
    return F.datediff(_c(checkout), _c(checkin)).cast("int")


def overlaps(start: DateLike, end: DateLike, prefix: str = "") -> Column:
    """Stay touches the period: check-in on or before its end, check-out on or after its start."""
    return (F.col(prefix + "datecheckin") <= date_lit(end)) & (F.col(prefix + "datecheckout") >= date_lit(start))


def arrives(start: DateLike, end: DateLike, prefix: str = "") -> Column:
    """Check-in lies in the period, both ends included."""
    return F.col(prefix + "datecheckin").between(date_lit(start), date_lit(end))


def within(start: DateLike, end: DateLike, prefix: str = "") -> Column:
    """The whole stay lies in the period: check-in on or after start, check-out on or before end."""
    return (F.col(prefix + "datecheckin") >= date_lit(start)) & (F.col(prefix + "datecheckout") <= date_lit(end))


def calendar_age(birth: str | Column, as_of: DateLike) -> tuple[Column, Column, Column]:
    """Calendar age from ``birth`` to ``as_of`` as (years, months, days).

    A month is borrowed when the as-of day of month is earlier than the birth
    day; the borrowed days are the length of the birth month. Someone born on
    29 February completes a year on 1 March in common years.
    """
    a, b = date_lit(as_of), _c(birth)
    borrow = F.when(F.dayofmonth(a) < F.dayofmonth(b), F.lit(1)).otherwise(F.lit(0))
    months = (F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b) - borrow
    years = F.floor(months / 12).cast("int")
    rem = (months - years * 12).cast("int")
    days = (F.dayofmonth(a) - F.dayofmonth(b) + borrow * F.dayofmonth(F.last_day(b))).cast("int")
    return years, rem, days


def completed_years(birth: str | Column, as_of: DateLike) -> Column:
    """Whole years from ``birth`` to ``as_of``; a birthday on ``as_of`` counts."""
    return calendar_age(birth, as_of)[0]


def key_text(*cols: str) -> Column:
    """A row key: the key columns' values as text joined by ','."""
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col
