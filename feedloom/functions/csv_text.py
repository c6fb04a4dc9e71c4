"""Parse CSV records and fields from string columns.

`from_csv` is not used: it silently repairs malformed quoting that these loads must quarantine,
and it cannot report a row's field count. All regex quantifiers are possessive, so matching
takes linear time and constant stack space on fields of any length.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.text import NULL_TOKENS, tokens_to_null

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_STRICT_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!")[^,]*+)'
_STRICT_LINE = rf"\A{_STRICT_FIELD}(?:,{_STRICT_FIELD})*+\z"
_QUOTED_PART = rf'(?:"{_INSIDE_QUOTES}"?)?+'
_FIELD_AFTER_COMMA = rf",({_QUOTED_PART}[^,]*+)"
_FIELD_IN_FILE = rf"{_QUOTED_PART}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)(?:\r?\n|\z)"
_ENCLOSED = rf'\A"({_INSIDE_QUOTES})"?'


def is_well_quoted(line: Column) -> Column:
    """Check that every quoted field is closed immediately before a comma or the end of the line."""
    return ~line.contains('"') | line.rlike(_STRICT_LINE)


def split_records(content: Column) -> Column:
    """Split file content into non-empty records, preserving line breaks inside quoted fields."""
    return F.array_remove(F.regexp_extract_all(content, F.lit(_RECORD), 1), "")


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, _ENCLOSED, 1), F.lit('""'), F.lit('"')
        )
        unquoted = F.concat(unescaped, F.regexp_replace(field, _ENCLOSED, ""))
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def get_field_value(
    fields: Column, index: Column | int, null_tokens: Collection[str] = NULL_TOKENS
) -> Column:
    """Return the field at zero-based `index`, or null if it is missing or a null token."""
    return tokens_to_null(F.get(fields, index), null_tokens)


def parse_header(line: Column) -> Column:
    """Return a header's trimmed, lowercase column names, or an empty array if the line is null or empty."""
    names = F.transform(F.split(F.lower(line), ","), lambda name: F.trim(name))
    return F.when(line != "", names).otherwise(F.array().cast("array<string>"))
