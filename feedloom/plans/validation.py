"""Type validation for strict loads: find source values that cannot be cast to the fact table's types."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.errors import DataQualityError
from feedloom.feeds import TransactionFeed
from feedloom.functions.casts import (
    is_number,
    parse_currency,
    parse_date,
    parse_money,
    parse_quantity,
)

_PARSERS = {
    "order_date": parse_date,
    "total_amount": parse_money,
    "currency": parse_currency,
    "quantity": parse_quantity,
    "unit_price": parse_money,
}
_FIXED_REASONS = {"order_date": "bad_date", "currency": "too_long"}

TYPED_FIELDS = tuple(_PARSERS)


def find_violations(records: DataFrame, feed: TransactionFeed) -> DataFrame:
    """Return one row per non-empty value that parses to null, with its location, raw `delivered` text and `reason`.

    `item_pos` is 0 for record-level fields. Missing values and numbers that only need sign correction
    or rounding are not violations.
    """
    violations = _check_values(
        F.lit(0),
        ((name, F.col(name)) for name in TYPED_FIELDS if name in feed.layout.fields),
    )
    item_fields = [name for name in TYPED_FIELDS if name in feed.layout.item_fields]
    if item_fields:
        item_violations = F.transform(
            "items",
            lambda item, i: _check_values(
                i + 1, ((name, item[name]) for name in item_fields)
            ),
        )
        violations = F.concat(
            violations, F.coalesce(F.flatten(item_violations), F.array())
        )
    return records.where("readable").select(
        F.lit(feed.client_source).alias("client_source"),
        "file_name",
        "record_pos",
        F.inline(F.array_compact(violations)),
    )


def require_no_violations(violations: DataFrame) -> None:
    """Raise `DataQualityError` describing one violation, if there are any."""
    if violation := violations.first():
        location = f"{violation.file_name}, record {violation.record_pos}"
        raise DataQualityError(
            f"Strict load stopped: {violation.column_name} is {violation.reason} in {location}."
        )


def _check_values(item_pos: Column, values: Iterable[tuple[str, Column]]) -> Column:
    def check_value(name: str, text: Column) -> Column:
        if name in _FIXED_REASONS:
            reason = F.lit(_FIXED_REASONS[name])
        else:
            reason = F.when(is_number(text), "overflow").otherwise("not_a_number")
        location = item_pos.alias("item_pos"), F.lit(name).alias("column_name")
        violation = F.struct(*location, text.alias("delivered"), reason.alias("reason"))
        return F.when((text != "") & _PARSERS[name](text).isNull(), violation)

    return F.array(*(check_value(name, text) for name, text in values))
