"""Reading badly written salary change lines instead of losing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Digits with or without commas between thousands, an optional fraction and sign.
_NUMBER = r"[+-]?(?:(?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]*)?|\.[0-9]+)"
#: An amount, with or without a currency code in front; group 1 is the number.
AMOUNT = rf"^(?:[A-Za-z]{{3}} )?({_NUMBER})\z"
#: A fraction or percentage with a decimal point or comma; groups are the number and the percent sign.
FRACTION = r"^([+-]?(?:[0-9]+(?:[.,][0-9]*)?|[.,][0-9]+))(%?)\z"
_TIME = r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
ISO_DATE = rf"^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}){_TIME}\z"
DAY_FIRST_DATE = rf"^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}}){_TIME}\z"


def _stripped(name: str) -> Column:
    """Text without outer white space; NULL where nothing is left."""
    return F.nullif(F.regexp_replace(name, r"^\s+|\s+\z", ""), F.lit(""))


def amount(text: Column) -> Column:
    """'8250', '8,250.00' or 'USD 8,250.00' as an exact amount rounded half-up to cents, else NULL."""
    digits = F.replace(F.regexp_extract(text, AMOUNT, 1), F.lit(","), F.lit(""))
    return F.when(text.rlike(AMOUNT), digits).try_cast("decimal(12,2)")


def fraction(text: Column) -> Column:
    """'0.1', '0,1', '10%' or '10,0%' as an exact fraction rounded half-up to four places, else NULL."""
    digits = F.replace(F.regexp_extract(text, FRACTION, 1), F.lit(","), F.lit("."))
    # An exponent moves the point before the only rounding.
    scaled = F.when(F.regexp_extract(text, FRACTION, 2) == "%", F.concat(digits, F.lit("e-2"))).otherwise(digits)
    return F.when(text.rlike(FRACTION), scaled).try_cast("decimal(5,4)")


def day(text: Column) -> Column:
    """'2026-07-31' or '31/07/2026', a time of day after it ignored, as a date; impossible dates are NULL."""
    turned = F.regexp_replace(text, DAY_FIRST_DATE, "$3-$2-$1")
    return F.when(turned.rlike(ISO_DATE), F.regexp_extract(turned, ISO_DATE, 1)).try_cast("date")


_READERS = {"base_salary": amount, "bonus_pct": fraction, "effective_date": day}


def unreadable() -> Column:
    """The names of a line's columns that hold text which cannot be read."""
    lost = [F.when(_stripped(c).isNotNull() & read(_stripped(c)).isNull(), F.lit(c)) for c, read in _READERS.items()]
    return F.array_compact(F.array(*lost))


def repair_salary_events(events: DataFrame) -> DataFrame:
    """Every salary change line with its amount, bonus and date read from the ways people write them.

    ``unreadable`` names the columns whose text stays unreadable; those are
    NULL. One pass over the lines, without a shuffle.
    """
    return events.select(
        "landing_file", "line_no", "salary_id", "employee_id",
        *[read(_stripped(c)).alias(c) for c, read in _READERS.items()],
        F.upper(_stripped("currency")).alias("currency"),
        unreadable().alias("unreadable"),
    )


# Reference SQL over salary_events.
SALARY_EVENTS_REPAIRED_SQL = r"""
WITH trimmed AS (
  SELECT landing_file, line_no, salary_id, employee_id, nullif(trim(base_salary), '') AS b, nullif(trim(bonus_pct), '') AS p,
         nullif(trim(effective_date), '') AS d, nullif(upper(trim(currency)), '') AS currency
  FROM salary_events),
parts AS (
  SELECT *, regexp_replace(b, '^[A-Za-z]{3} ', '') AS amount, replace(rtrim(p, '%'), ',', '.') AS share,
         regexp_replace(d, ' ([01][0-9]|2[0-3])(:[0-5][0-9]){2}$', '') AS day
  FROM trimmed),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(amount, '[+-]?(([0-9]{1,3}(,[0-9]{3})+|[0-9]+)([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(round(TRY_CAST(replace(amount, ',', '') AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END AS base_salary,
    CASE WHEN regexp_full_match(p, '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)%?')
         THEN TRY_CAST(round(TRY_CAST(share AS DECIMAL(20,10)) * CASE WHEN p LIKE '%\%' ESCAPE '\' THEN 0.01 ELSE 1.00 END, 4)
                       AS DECIMAL(5,4)) END AS bonus_pct,
    CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(day AS DATE)
         WHEN regexp_full_match(day, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(day, '%d/%m/%Y') AS DATE) END AS effective_date
  FROM parts)
SELECT landing_file, line_no, salary_id, employee_id, base_salary, bonus_pct, effective_date, currency,
       list_filter([CASE WHEN b IS NOT NULL AND base_salary IS NULL THEN 'base_salary' END,
                    CASE WHEN p IS NOT NULL AND bonus_pct IS NULL THEN 'bonus_pct' END,
                    CASE WHEN d IS NOT NULL AND effective_date IS NULL THEN 'effective_date' END],
                   lambda x: x IS NOT NULL) AS unreadable
FROM typed
"""
