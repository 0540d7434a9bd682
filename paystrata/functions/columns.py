"""Column expressions shared by the HR jobs.

All of them are built from ``pyspark.sql.functions`` so they compile into the
JVM's generated code; none calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The employment types the bronze employee table accepts, exactly as written.
ALLOWED_EMPLOYMENT_TYPES = ("full_time", "part_time", "contract")

# Pay currencies accepted as correctly written.
KNOWN_CURRENCIES = ("USD", "EUR", "GBP", "INR")

# Plain decimal text: optional sign, digits with an optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(value: str | dt.date | None) -> Column:
    """A DATE literal; ``None`` means the run's current date."""
    if value is None:
        return F.current_date()
    return F.lit(dt.date.fromisoformat(str(value)))


def tenure_years(hire_date: str | Column, as_of: str | dt.date | None = None) -> Column:
    """Days from hire to ``as_of`` over 365.25, rounded half-up to one decimal.

    The value is never an exact half (1461 is odd), so rounding the double
    quotient gives the exact result. Future hires get negative tenure.
    """
    return F.round(F.datediff(date_lit(as_of), _col(hire_date)) / F.lit(365.25), 1)


def total_compensation(base: str | Column = "base_salary", bonus: str | Column = "bonus_pct") -> Column:
    """Base plus base times the bonus fraction, exact, rounded half away from zero to cents."""
    base_c, bonus_c = _col(base), _col(bonus)
    return F.round(base_c + base_c * bonus_c, 2).cast("decimal(18,2)")


def rounded_mean(total: str | Column, count: str | Column, scale: int = 2) -> Column:
    """Exact mean ``total / count`` rounded half away from zero to ``scale`` places.

    ``avg`` on decimals rounds to six places before any later ``round``, which
    double-rounds for groups of many rows. Here the quotient is taken in whole
    units of the last place with integer division and the remainder decides
    the half, so the result is exact for any group size. ``total`` is the
    exact decimal sum with at most ``scale`` places; NULL totals give NULL.
    """
    total_c, count_c = _col(total), _col(count).cast("long")
    units = (F.abs(total_c) * F.lit(10**scale)).cast("decimal(38,0)")
    q = F.call_function("div", units, count_c)
    remainder = units - q * count_c
    rounded = q + F.when(remainder * 2 >= count_c, 1).otherwise(0)
    signed = F.when(total_c < 0, -rounded).otherwise(rounded)
    return F.when(count_c > 0, (signed.cast("decimal(38,0)") / F.lit(10**scale)).cast(f"decimal(38,{scale})"))


def plain_number(text: str | Column) -> Column:
    """Text read as a plain decimal number (surrounding spaces ignored), else NULL."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.cast("double"))


def event_timestamp(text: str | Column) -> Column:
    """'YYYY-MM-DD' as midnight UTC, 'YYYY-MM-DD HH:MM:SS' as that time in UTC, other text NULL.

    The text is parsed with an explicit UTC offset, so the result does not
    depend on the session time zone; impossible dates and text with outer
    spaces become NULL.
    """
    value = _col(text)
    pattern = F.lit("yyyy-MM-dd HH:mm:ss XXX")
    return (
        F.when(value.rlike(DATE_TEXT), F.try_to_timestamp(F.concat(value, F.lit(" 00:00:00 +00:00")), pattern))
        .when(value.rlike(DATE_TIME_TEXT), F.try_to_timestamp(F.concat(value, F.lit(" +00:00")), pattern))
        .cast("timestamp")
    )


def utc_timestamp(text: str) -> Column:
    """A 'YYYY-MM-DD HH:MM:SS' literal read as UTC."""
    return F.to_timestamp(F.lit(f"{text} +00:00"), "yyyy-MM-dd HH:mm:ss XXX")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_timestamp(_col(ts)) / 86400).cast("int"))


def employment_type_ok(employment_type: str | Column = "employment_type") -> Column:
    """True only for an allowed type written exactly; NULL and other text fail."""
    return F.coalesce(_col(employment_type).isin(*ALLOWED_EMPLOYMENT_TYPES), F.lit(False))


def text_key(text: str | Column) -> Column:
    """Text with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(_col(text), r"^\s+|\s+$", ""))


def department_key(department_id: str | Column) -> Column:
    """Department id with surrounding spaces removed and letters upper-cased."""
    return F.upper(F.regexp_replace(_col(department_id), r"^\s+|\s+$", ""))
