"""Column expressions that parse export text into typed values.

Every parser returns NULL for text it cannot read instead of failing, so the
caller can both keep the line and record which columns were unreadable.
Surrounding white space is ignored; everything else must match exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The second branch takes any other text whole and leaves the three groups empty.
_DATE_OR_ANY = r"(?s)^([0-9]{1,2})[-/.]([0-9]{1,2})[-/.]([0-9]{4})$|^.*"
_INT_SHAPE = r"^[+-]?[0-9]+$"
_AMOUNT_SHAPE = r"^([+-]?[0-9]+(?:\.[0-9]+)?)$"


# Characters counted as white space around a value.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(c, F.lit(WHITE_SPACE))


def parse_day_month_year(c: Column) -> Column:
    """Day-month-year text to a date; '/' and '.' separate like '-'.

    Day and month take one or two digits, the year four. Impossible dates
    such as 31-02-2022 and every other form give NULL.
    """
    # Casting year-month-day text is much faster than parsing by a pattern. Other text becomes "--", which is no date.
    return F.regexp_replace(strip_blanks(c), _DATE_OR_ANY, "$3-$2-$1").try_cast("date")


def parse_int(c: Column) -> Column:
    """Optional sign and digits within the int range; '3.0' gives NULL."""
    s = strip_blanks(c)
    return F.when(s.rlike(_INT_SHAPE), s.try_cast("int"))


def parse_amount(c: Column, precision: int, limit: int) -> Column:
    """Plain decimal text rounded half away from zero to two places.

    Thousands separators, percent signs, exponents and 'NaN' give NULL, and
    so does a rounded magnitude of `limit` or more.
    """
    # The cast rounds once, from all digits, and gives NULL for the empty text that other forms leave.
    rounded = F.regexp_extract(strip_blanks(c), _AMOUNT_SHAPE, 1).try_cast(f"decimal({precision},2)")
    if limit >= 10 ** (precision - 2):
        return rounded  # The type holds no larger amount. Comparing would parse the text twice.
    return F.when(F.abs(rounded) < F.lit(limit), rounded)


# How each typed staging column is parsed from its text.
STAGED_PARSERS = {
    "row_id": parse_int,
    "order_date": parse_day_month_year,
    "ship_date": parse_day_month_year,
    "sales": lambda c: parse_amount(c, 10, 100_000_000),
    "quantity": parse_int,
    "discount": lambda c: parse_amount(c, 4, 100),
    "profit": lambda c: parse_amount(c, 10, 100_000_000),
}
