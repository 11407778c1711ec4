"""Column expressions for text fields: numbers, dates, money and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field of exactly eight ASCII digits (\z: no trailing newline allowed).
EIGHT_DIGITS = r"^[0-9]{8}\z"
# A field of the form MM/dd/yyyy or dd/MM/yyyy, digits only.
SLASHED_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


# Digits with an optional sign, decimals and exponent; casts would also take a type suffix, as in 1d.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def empty_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def whole_number(c: Column) -> Column:
    """Read a text field as a whole number (``1.0`` counts); empty, fractional or non-numeric gives NULL."""
    rough = F.when(c.rlike(NUMBER), c.try_cast("double"))
    exact = c.try_cast("decimal(38,18)")  # a double rounds whole numbers from 2**53 on
    return F.when((rough == F.floor(rough)) & (exact == F.floor(exact)), exact.try_cast("long"))


def whole_number_or_zero(c: Column) -> Column:
    """As ``whole_number``, with 0 for NULL."""
    return F.coalesce(whole_number(c), F.lit(0).cast("long"))


def is_one_json_value(c: Column) -> Column:
    """Whether a text is exactly one JSON value; the JSON functions alone also accept text that follows one."""
    mark = F.xxhash64(c).cast("string")  # text that closed the list early would have to foresee this number
    listed = F.concat(F.lit("["), c, F.lit(',"'), mark, F.lit('"]'))
    return F.coalesce((F.json_array_length(listed) == 2) & (F.get_json_object(listed, "$[1]") == mark), F.lit(False))


def yyyymmdd_date(c: Column) -> Column:
    """The date of an eight-digit ``yyyyMMdd`` field; NULL for other layouts and impossible days."""
    return F.when(c.rlike(EIGHT_DIGITS), F.try_to_date(c, "yyyyMMdd"))


def slashed_date(c: Column) -> Column:
    """The date of an ``MM/dd/yyyy`` field; NULL for other layouts and impossible days."""
    return F.when(c.rlike(SLASHED_DATE), F.try_to_date(c, "MM/dd/yyyy"))


def day_first_date(c: Column) -> Column:
    """The date of a ``dd/MM/yyyy`` field; NULL for other layouts and impossible days."""
    return F.when(c.rlike(SLASHED_DATE), F.try_to_date(c, "dd/MM/yyyy"))


def ratio(num: Column, den: Column) -> Column:
    """Unrounded num / den as double; NULL when den is 0 (never raises under ANSI)."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def ratio_1dp(num: Column, den: Column) -> Column:
    """num / den rounded to one decimal, halves away from zero, computed in decimal."""
    q = num.cast("decimal(20,0)") / den.cast("decimal(20,0)")
    return F.when(den != 0, F.round(q, 1).cast("decimal(18,1)"))


def dollars(c: Column) -> Column:
    """'$' then every digit with thousands commas ('$476,090,000'); NULL stays NULL."""
    return F.concat(F.lit("$"), F.format_number(c.cast("decimal(38,0)"), 0))
