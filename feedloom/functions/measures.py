"""Exact arithmetic on monetary amounts and timezone-naive timestamps."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.model import MONEY_SUM


def line_amount() -> Column:
    """Return quantity times unit price for a line item, or null if either is null."""
    return (F.col("quantity") * F.col("unit_price")).cast(MONEY_SUM)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Apply `sum_or_zero` to amounts, with enough precision to avoid overflow on any realistic table."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return sum_or_zero(amount.cast(MONEY_SUM))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def has_multiple_values(*columns: str) -> Column:
    """Return an aggregate that checks whether a group has multiple distinct values in `columns`, counting nulls."""
    values = F.struct(*columns)
    return F.min(values) != F.max(values)


def month_start(column_name: str) -> Column:
    """Truncate a date or timestamp column to the first day of its month."""
    return F.trunc(F.col(column_name).cast("date"), "month")


def timestamp_ntz_literal(value: datetime.date) -> Column:
    """Convert a date or naive datetime to a `timestamp_ntz` literal without time zone conversion."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval(duration: datetime.timedelta) -> Column:
    """Convert a timedelta to an interval literal."""
    return F.expr(f"INTERVAL {duration.total_seconds():.6f} SECONDS")


def interval_to_seconds(elapsed: Column) -> Column:
    """Convert a non-negative interval to whole seconds, rounding down."""
    return elapsed.cast("interval second").cast("bigint")


def as_utc_timestamp(column_name: str) -> Column:
    """Interpret a `timestamp_ntz` column as UTC, since watermarks require a timezone-aware timestamp."""
    since_epoch = F.col(column_name) - timestamp_ntz_literal(datetime.date(1970, 1, 1))
    return F.timestamp_seconds(
        since_epoch.cast("interval second").cast("decimal(18,6)")
    )
