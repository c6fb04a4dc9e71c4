"""Safe casts from raw strings to the data model's types.

Invalid values become null instead of failing the job, with or without ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.model import MONEY

# Accepted boolean strings (case-insensitive).
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")

MAX_CURRENCY_LENGTH = 3

_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,3})?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MIN_BIGINT = -(2**63)


def parse_boolean(text: Column) -> Column:
    """Parse a boolean string, returning null for unrecognized values."""
    normalized = F.lower(text)
    return F.when(normalized.isin(*TRUE_WORDS), True).when(
        normalized.isin(*FALSE_WORDS), False
    )


def is_number(text: Column) -> Column:
    """Check whether text is numeric, with `.` as the decimal separator and no grouping, symbols or padding."""
    return text.rlike(_NUMBER_PATTERN)


def parse_money(text: Column) -> Column:
    """Parse a signed amount to cents, rounding half away from zero."""
    return F.when(is_number(text), text).try_cast(MONEY)


def parse_quantity(text: Column) -> Column:
    """Parse a signed integer, rounding half away from zero. Return null if its absolute value overflows a bigint."""
    rounded = F.when(is_number(text), text).try_cast("decimal(19,0)").try_cast("bigint")
    return F.nullif(rounded, F.lit(_MIN_BIGINT))


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string, returning null if it is not a valid date."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text).try_cast("date")


def parse_currency(text: Column) -> Column:
    """Return the currency code unchanged, or null if it exceeds `MAX_CURRENCY_LENGTH`."""
    return F.when(F.length(text) <= MAX_CURRENCY_LENGTH, text)
