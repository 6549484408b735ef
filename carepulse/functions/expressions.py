"""Column expressions with the exact semantics the reports need.

Ratios are rounded half away from zero in exact integer arithmetic: for an
integral numerator ``a`` and denominator ``b`` the value ``a / b`` rounded to
``p`` places is ``sign(a*b) * ((2|a|*10^p + |b|) div 2|b|) / 10^p``.  Rounding
a double or a decimal quotient that was itself already rounded can land on
the wrong side of a half, so neither is used.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_SHOW = "No Show"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def standardize_city(city: str | Column = "city") -> Column:
    """One pass turning each pair of spaces into one, strip U+0020 at both ends, upper-case.

    Tabs and no-break spaces are not spaces here and stay; decomposed accents
    stay decomposed.  NULL stays NULL.
    """
    return F.upper(F.trim(F.replace(col(city), F.lit("  "), F.lit(" "))))


def is_no_show(status: str | Column = "show_status") -> Column:
    """True only for the exact status 'No Show'; NULL and other statuses are not."""
    return F.coalesce(col(status) == F.lit(NO_SHOW), F.lit(False))


def round_ratio(a: str | Column, b: str | Column, places: int) -> Column:
    """``a / b`` for integral ``a`` and ``b``, rounded half away from zero, as a double.

    NULL when ``b`` is zero or either side is NULL.  Decimal arithmetic keeps
    totals of up to 28 digits exact.
    """
    a, b = col(a).cast("decimal(28,0)"), col(b).cast("decimal(28,0)")
    scale = 10 ** places
    num = (F.abs(a) * F.lit(2 * scale).cast("decimal(8,0)") + F.abs(b)).cast("decimal(38,0)")
    den = (F.abs(b) * F.lit(2).cast("decimal(1,0)")).cast("decimal(38,0)")
    whole = F.when(b != 0, (num - num % den).cast("decimal(38,0)") / den)
    quotient = whole.cast("decimal(38,0)").cast("double")
    sign = F.signum(a) * F.signum(b)
    return F.when(b != 0, sign * quotient / F.lit(float(scale))).cast("double")


def percent(part: str | Column, whole: str | Column, places: int = 1) -> Column:
    """100 × part / whole rounded half away from zero; NULL when whole is zero."""
    return round_ratio(col(part).cast("decimal(25,0)") * F.lit(100), whole, places)


def cents(amount: str | Column) -> Column:
    """Exact unscaled value of a 2-place decimal amount, as a whole decimal."""
    return (col(amount) * F.lit(100)).cast("decimal(25,0)")


def money_per(amount: str | Column, count: str | Column, places: int) -> Column:
    """Decimal money amount divided by a count, rounded half away from zero."""
    return round_ratio(cents(amount), col(count).cast("long") * F.lit(100), places)


def money_change_percent(current: str | Column, previous: str | Column,
                         places: int = 1) -> Column:
    """100 × (current − previous) / previous for money; NULL when previous is NULL or 0."""
    return round_ratio((cents(current) - cents(previous)) * F.lit(100), cents(previous), places)


def year_range(date_col: str | Column, year: int) -> Column:
    """``date_col`` within calendar ``year``, as a range the Parquet scan can push down."""
    start = _dt.date(year, 1, 1)
    end = _dt.date(year + 1, 1, 1)
    c = col(date_col)
    return (c >= F.lit(start)) & (c < F.lit(end))


def zero_money() -> Column:
    """0.00 typed like a sum of ``decimal(10,2)`` amounts."""
    return F.lit(0).cast("decimal(20,2)")
