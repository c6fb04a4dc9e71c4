"""Text cleaning functions for fields, lines and file banners.

Trimming removes only U+0020; tabs and non-breaking spaces are treated as data.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed conventions: null tokens, the inline note marker, banner prefixes and the email format.
NULL_TOKENS = ("", "NULL", "null", "UNKNOWN")
NOTE_MARKER = "<--"
BANNER_DASHES = "-----"
START_BANNER = "----- START"
END_BANNER = "----- END"
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

ASCII_WHITE_SPACE = " \t\n\r\f\v"


def blank_to_null(value: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(value, F.lit(""))


def is_non_empty(column_name: str) -> Column:
    """Check that a string column is neither null nor empty. The result is never null."""
    return F.col(column_name).isNotNull() & (F.col(column_name) != "")


def or_default(value: Column | str, default: object) -> Column:
    """Replace nulls with `default`."""
    return F.coalesce(value, F.lit(default))


def tokens_to_null(value: Column, tokens: Collection[str] = NULL_TOKENS) -> Column:
    """Replace exact matches of `tokens` with null. Matching is case-sensitive, so `Unknown` is preserved."""
    return F.when(~value.isin(*tokens), value) if tokens else value


def strip_inline_note(value: Column | str) -> Column:
    """Remove any inline note and trim the remaining value."""
    return F.trim(F.substring_index(value, NOTE_MARKER, 1))


def note_of(value: Column) -> Column:
    """Return the trimmed text after the first note marker, or null if there is no marker."""
    marker_position = F.instr(value, NOTE_MARKER)
    return F.when(
        marker_position > 0, F.trim(F.substr(value, marker_position + len(NOTE_MARKER)))
    )


def clean(value: Column | str) -> Column:
    """Strip any inline note and surrounding spaces, returning null if the result is empty."""
    return blank_to_null(strip_inline_note(value))


def word(value: Column, position: int) -> Column:
    """Split on each space and return the token at one-based `position`, or an empty string if out of range."""
    return F.split_part(value, F.lit(" "), F.lit(position))


def valid_email(value: Column) -> Column:
    """Return the email address with its case preserved, or null unless the whole value is well-formed."""
    return F.when(value.rlike(rf"\A{EMAIL_PATTERN}\z"), value)


def to_format_pattern(value: Column) -> Column:
    """Replace each run of words with `a` and each run of digits with `9`, e.g. `AC-042` becomes `a-9`."""
    return F.regexp_replace(
        F.regexp_replace(value, r"[\p{L}\p{M}]++(?: [\p{L}\p{M}]++)*+", "a"),
        "[0-9]++",
        "9",
    )


def is_banner(line: Column) -> Column:
    """Check whether a line is a file's start or end banner."""
    return line.startswith(START_BANNER) | line.startswith(END_BANNER)


def is_blank(line: Column) -> Column:
    """Check whether a line is null, empty or all spaces."""
    return line.isNull() | (F.trim(line) == "")


def is_footer(first_field: Column) -> Column:
    """Check whether a CSV row is a banner. Matching a single dash would also match negative numbers."""
    return first_field.startswith(BANNER_DASHES)


def is_usable_key(key: Column) -> Column:
    """Check whether the first field of a CSV row holds a business key."""
    return key.isNotNull() & (key != "") & ~is_footer(key)


def split_lines(content: Column) -> Column:
    """Split text into lines on LF or CRLF. A trailing newline does not add an empty line."""
    lines = _split_lines(content)
    is_unterminated = (content != "") & ~content.endswith("\n")
    return F.slice(lines, 1, F.size(lines) - 1 + is_unterminated.cast("int"))


def extract_file_body(content: Column) -> Column:
    """Remove banners and blank lines, and join the remaining lines with LF."""
    return F.array_join(
        F.filter(
            _split_lines(content), lambda line: ~(is_banner(line) | is_blank(line))
        ),
        "\n",
    )


def _split_lines(content: Column) -> Column:
    return F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n")
