"""Column expressions and naming helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def text_digest(column_name: str) -> Column:
    """Return the 32-byte SHA-256 digest of a text column, for use where the text is too large to shuffle."""
    return F.unhex(F.sha2(text_or_empty(column_name), 256))


def unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of `df`, ignoring case."""
    existing_names, prefix = {name.lower() for name in df.columns}, "_"
    while any(prefix + base_name in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]
