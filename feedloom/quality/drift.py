"""Detect schema drift between the feeds and their declared layouts.

Spark's parsers need their paths in advance, so JSON is traversed level by level with variant functions. XML has no
such functions, so Spark strips or filters the records first and only the remainder is traversed in Python.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.feeds import CSV_HEADER_LINE, Layout
from feedloom.functions import xml_walks
from feedloom.functions.csv_text import parse_header, is_well_quoted, split_fields
from feedloom.functions.json_text import get_typed_value
from feedloom.functions.json_walks import flatten_descendants
from feedloom.functions.text import END_BANNER, split_lines
from feedloom.plans.transactions import FACT_FIELDS
from feedloom.sources import banner_csv
from feedloom.sources.documents import explode_json_elements


def xml_paths(records: DataFrame, layout: Layout) -> DataFrame:
    """List every element and attribute path in well-formed records, with its counts, first and last
    landing times, and whether the fact table uses it or any of its descendants."""
    path_counts = xml_walks.count_paths(records, "raw_data", ["file_name", "landed_at"])
    per_file = path_counts.groupBy("path", "file_name", "landed_at").agg(
        *(F.sum(c).alias(c) for c in ("n", "records"))
    )
    paths = per_file.groupBy("path").agg(
        F.sum("n").alias("n_occurrences"),
        F.sum("records").alias("n_records"),
        F.count("*").alias("n_files"),
        *_first_and_last_landed(),
    )
    used_paths = _with_ancestors(
        f"{layout.records}/{path}" for path in layout.only(FACT_FIELDS).xml_paths()
    )
    return paths.withColumn("used", F.col("path").isin(*used_paths))


def extract_undeclared_xml_fields(records: DataFrame, layout: Layout) -> DataFrame:
    """Extract the text of every leaf element not declared in the layout, by path and occurrence."""
    declared = _with_ancestors(layout.xml_paths())
    candidates = records.where(
        ~xml_walks.has_only_paths(F.col("raw_data"), layout.records, declared)
    )
    return candidates.select(
        "file_name",
        "record_pos",
        F.inline(xml_walks.extract_unmapped_leaves(F.col("raw_data"), declared)),
    )


def discover_json_paths(documents: DataFrame, layout: Layout) -> DataFrame:
    """List every path and value type in the records of valid documents. A path is `mixed` if it has
    more than one non-null type."""
    nodes = F.sort_array(
        F.transform(
            flatten_descendants(F.col("record")), lambda node: node.dropFields("value")
        )
    )
    records = explode_json_elements(documents, layout).select(
        "landed_at", nodes.alias("nodes")
    )
    flagged = F.transform(
        "nodes",
        lambda node, i: node.withField(
            "is_first", ~node.eqNullSafe(F.get("nodes", i - 1))
        ),
    )
    occurrences = records.select("landed_at", F.inline_outer(flagged)).where(
        "path IS NOT NULL"
    )
    path_stats = occurrences.groupBy("path", "json_type").agg(
        F.count("*").alias("n_occurrences"),
        F.count_if("is_first").alias("n_records"),
        *_first_and_last_landed(),
    )
    # Each window partition has at most six rows, one per JSON type.
    return path_stats.withColumn(
        "mixed", F.expr("count_if(json_type != 'null') OVER (PARTITION BY path) > 1")
    )


def extract_undeclared_json_fields(documents: DataFrame, layout: Layout) -> DataFrame:
    """Extract scalars not declared in the layout from the records of valid documents, by path and occurrence."""
    item_paths = (f"{layout.items}[].{path}" for path in layout.item_fields.values())
    paths = [*layout.fields.values(), layout.items, *item_paths]
    exploded = F.posexplode_outer(flatten_descendants(F.col("record"))).alias(
        "place", "node"
    )
    nodes = (
        explode_json_elements(documents, layout)
        .select("file_name", "record_pos", exploded)
        .select("*", "node.*")
    )
    is_declared = F.col("path").isin(_with_ancestors(paths, "."))
    scalars = nodes.where(~F.col("json_type").isin("object", "array") & ~is_declared)
    return scalars.select(
        *("file_name", "record_pos", "path"),
        F.row_number()
        .over(Window.partitionBy("file_name", "record_pos", "path").orderBy("place"))
        .alias("occurrence"),
        get_typed_value(F.col("value"), "", "string").alias("leaf_text"),
    )


def csv_outlines(files: DataFrame) -> DataFrame:
    """Return each file's `header`, end banner flag and row counts: total, shorter than the header, and longer."""
    header = F.col("header")
    field_counts = F.col("widths")
    rows = F.filter("lines", lambda line, index: _is_valid_row(line, index + 1))
    parsed = (
        files.withColumn("content", F.coalesce("content", F.lit("")))
        .withColumns(
            {
                "header": banner_csv.delivered_columns(),
                "lines": split_lines(F.col("content")),
            }
        )
        .withColumn(
            "widths", F.transform(rows, lambda line: F.size(split_fields(line)))
        )
    )
    return parsed.select(
        *("feed", "file_name", "header"),
        F.exists("lines", lambda line: line.startswith(END_BANNER)).alias(
            "has_end_banner"
        ),
        F.size(field_counts).cast("bigint").alias("n_rows"),
        F.size(F.filter(field_counts, lambda n_fields: n_fields < F.size(header)))
        .cast("bigint")
        .alias("n_short"),
        F.size(F.filter(field_counts, lambda n_fields: n_fields > F.size(header)))
        .cast("bigint")
        .alias("n_long"),
    )


def bulk_csv_outlines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute `csv_outlines` from numbered lines, aggregating by file and field count before adding the header."""
    line = F.col("line_text")
    n_fields = F.col("width")
    n_columns = F.size("header")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    with_width = lines.withColumn(
        "width",
        F.when(_is_valid_row(line, F.col("line_num")), F.size(split_fields(line))),
    )
    width_counts = with_width.groupBy("file_name", "width").agg(
        F.count("*").alias("n"),
        F.max(F.when(F.col("line_num") == CSV_HEADER_LINE, line)).alias("header_line"),
        F.bool_or(line.startswith(END_BANNER)).alias("ends"),
    )
    with_header = (
        files.join(width_counts, "file_name", "left")
        .withColumn(
            "header_line", F.max("header_line").over(Window.partitionBy("file_name"))
        )
        .withColumn("header", parse_header(F.col("header_line")))
    )
    return with_header.groupBy("feed", "file_name", "header").agg(
        (F.count_if("ends") > 0).alias("has_end_banner"),
        count_rows_where(n_fields.isNotNull()).alias("n_rows"),
        count_rows_where(n_fields < n_columns).alias("n_short"),
        count_rows_where(n_fields > n_columns).alias("n_long"),
    )


def compare_csv_headers(file_summaries: DataFrame) -> DataFrame:
    """Compare each header from `csv_outlines` with its feed's expected columns, skipping undeclared feeds."""
    header = F.col("header")
    expected = F.col("expected")
    declared = file_summaries.withColumn(
        "expected", banner_csv.expected_columns()
    ).where(expected.isNotNull())
    missing_columns = F.array_except(expected, header)
    verdict = (
        F.when(F.size(header) == 0, "no_header")
        .when(header == expected, "exact")
        .when(F.slice(header, 1, F.size(expected)) == expected, "extended")
        .when(F.size(missing_columns) > 0, "incomplete")
        .otherwise("reordered")
    )
    return declared.select(
        "feed",
        "file_name",
        verdict.alias("verdict"),
        F.array_join(missing_columns, ",").alias("missing_columns"),
        F.array_join(
            F.filter(header, lambda name: ~F.array_contains(expected, name)), ","
        ).alias("extra_columns"),
        *("has_end_banner", "n_rows", "n_short", "n_long"),
    )


def _is_valid_row(line: Column, line_num: Column) -> Column:
    return banner_csv.is_data_line(line, line_num) & is_well_quoted(line)


def _first_and_last_landed() -> list[Column]:
    return [
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    ]


def _with_ancestors(paths: Iterable[str], separator: str = "/") -> list[str]:
    split_paths = [path.split(separator) for path in paths]
    return sorted(
        {
            separator.join(parts[: depth + 1])
            for parts in split_paths
            for depth in range(len(parts))
        }
    )
