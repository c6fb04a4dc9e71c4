"""Parse CSV files made up of a banner, a header, one row per line, and usually a footer banner."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.feeds import CSV_FEEDS, CSV_HEADER_LINE, CsvFeed
from feedloom.functions.csv_text import (
    get_field_value,
    parse_header,
    is_well_quoted,
    split_fields,
)
from feedloom.functions.once import built_once, with_column_once
from feedloom.functions.text import is_blank, is_footer, split_lines
from feedloom.model import ROW_LINEAGE
from feedloom.operators.joins import lookup, union_by_name

POSITIONAL_COLUMNS = [
    f"c{index + 1}" for index in range(max(len(feed.columns) for feed in CSV_FEEDS))
]


def expected_columns() -> Column:
    """Return the business column names for a file's `feed`, or null for an unknown feed."""
    return F.split(
        F.coalesce(
            *(
                F.when(F.col("feed") == feed.name, ",".join(feed.columns))
                for feed in CSV_FEEDS
            )
        ),
        ",",
    )


def delivered_columns(header_line: int = CSV_HEADER_LINE) -> Column:
    """Extract the column names from the header in a file's `content`."""
    return parse_header(
        F.regexp_extract(
            "content", rf"\A(?:[^\n]*+\n){{{header_line - 1}}}([^\n]*?)(?:\r?\n|\z)", 1
        )
    )


def is_data_line(
    line: Column, line_num: Column, header_line: int = CSV_HEADER_LINE
) -> Column:
    """Check whether a line is a data row: it follows the header and is neither blank nor a footer."""
    return (line_num > header_line) & ~is_blank(line) & ~is_footer(line)


def parse_lines(lines: DataFrame, header_line: int = CSV_HEADER_LINE) -> DataFrame:
    """Classify numbered lines and split valid rows into `fields`. `readable` is true for a valid row,
    false for malformed quoting, and null for a non-data line."""
    readable, fields = _readable_flag_and_fields(header_line)
    return with_column_once(lines.withColumn("readable", readable), "fields", fields)


def explode_lines(files: DataFrame, lines: Column) -> DataFrame:
    """Explode `lines` into numbered rows and drop `content`. A file with no lines yields one null row."""
    exploded = files.select(
        "*", F.posexplode_outer(lines).alias("line_num", "line_text")
    )
    return exploded.drop("content").withColumn(
        "line_num", F.col("line_num").cast("bigint") + 1
    )


def with_header_positions(
    files: DataFrame, column_names: Column, header_line: int = CSV_HEADER_LINE
) -> DataFrame:
    """Add `positions`: the first zero-based index of each of `column_names` in the file's header, or -1 if absent."""
    header = delivered_columns(header_line)
    positions = F.transform(
        column_names, lambda name: F.array_position(header, name).cast("int") - 1
    )
    return files.withColumn("positions", positions)


def parse_files(files: DataFrame, by_header: bool = False) -> DataFrame:
    """Parse files into one row per line. Valid rows have their values in c1, c2 and so on, and rejected
    rows have a `reason` and `raw_text`.

    A rejected file yields a single rejected row with line number 0. With `by_header`,
    the feed's columns are resolved by header name instead of by declared position.
    """
    reject_reason, line_array = _reject_reason_and_lines()
    files = (
        with_header_positions(files, expected_columns()) if by_header else files
    ).withColumn("refusal", reject_reason)
    lines = explode_lines(files, line_array).withColumn(
        "line_num", F.expr("nvl2(refusal, 0, line_num)")
    )
    return parse_lines(lines).select(*_parsed_line_columns(by_header))


def parse_bulk(lines: DataFrame, by_header: bool = False) -> DataFrame:
    """Parse files already split on LF into numbered lines, like `parse_files`. Unknown feeds are rejected per line."""
    lines = lines.withColumns(
        {
            "line_text": F.regexp_replace("line_text", r"\r\z", ""),
            "refusal": _feed_reject_reason(),
        }
    )
    if by_header:
        headers = lines.where(F.col("line_num") == CSV_HEADER_LINE).withColumnRenamed(
            "line_text", "content"
        )
        header_positions = with_header_positions(
            headers, expected_columns(), header_line=1
        )
        lines = lookup(
            lines, header_positions.select("file_name", "positions"), ["file_name"]
        )
    return parse_lines(lines).select(*_parsed_line_columns(by_header))


def select_feed_rows(parsed: DataFrame, feed: CsvFeed) -> DataFrame:
    """Select one feed's valid rows using its column names. Short rows are padded and long rows truncated."""
    aliases = (
        f"{position} AS {name}"
        for position, name in zip(POSITIONAL_COLUMNS, feed.columns)
    )
    return parsed.where(f"readable AND feed = '{feed.name}'").selectExpr(
        *aliases, *ROW_LINEAGE
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """Return the lines and files rejected by `parse_files`, to be quarantined."""
    return parsed.where(~F.col("readable")).selectExpr(
        "'csv' AS file_format",
        "file_name",
        "line_num AS reject_pos",
        "reason",
        "raw_text",
    )


def union_by_position(
    get_rows: Callable[[CsvFeed], DataFrame], feeds: Sequence[CsvFeed] = CSV_FEEDS
) -> DataFrame:
    """Union the rows of all feeds, renaming their business columns to c1, c2 and so on."""

    def select_positional(feed: CsvFeed) -> DataFrame:
        source_exprs = [
            *feed.columns,
            *["CAST(NULL AS string)"] * len(POSITIONAL_COLUMNS),
        ]
        aliases = (
            f"{source} AS {name}"
            for source, name in zip(source_exprs, POSITIONAL_COLUMNS)
        )
        return get_rows(feed).selectExpr(
            f"'{feed.name}' AS feed", *ROW_LINEAGE, *aliases
        )

    return union_by_name(map(select_positional, feeds))


def _feed_reject_reason() -> Column:
    return F.when(
        ~F.col("feed").isin([feed.name for feed in CSV_FEEDS]), "unknown_feed"
    )


@built_once
def _reject_reason_and_lines() -> tuple[Column, Column]:
    content = F.col("content")
    reject_reason = F.when(content.isNull(), "damaged_file").otherwise(
        _feed_reject_reason()
    )
    return reject_reason, F.when(F.isnull("refusal"), split_lines(content)).otherwise(
        F.array(content)
    )


@built_once
def _readable_flag_and_fields(header_line: int) -> tuple[Column, Column]:
    line = F.col("line_text")
    readable = F.when(
        is_data_line(line, F.col("line_num"), header_line), is_well_quoted(line)
    )
    return readable, F.when(F.col("readable"), split_fields(line))


@built_once
def _parsed_line_columns(by_header: bool) -> tuple[Column, ...]:
    file_rejected = F.isnotnull("refusal")
    readable = F.col("readable")
    values = (
        get_field_value(
            F.col("fields"), F.get("positions", index) if by_header else index
        ).alias(name)
        for index, name in enumerate(POSITIONAL_COLUMNS)
    )
    return (
        *map(F.col, ("feed", *ROW_LINEAGE)),
        *values,
        F.when(file_rejected, False).otherwise(readable).alias("readable"),
        F.coalesce("refusal", F.when(~readable, "bad_quote")).alias("reason"),
        F.when(file_rejected | ~readable, F.col("line_text")).alias("raw_text"),
    )
