"""Parse records of any format into a common string-typed schema defined by a `Layout`.

The output contains the passthrough input columns, `record_pos`, `readable`, one string column per layout
field and, if the layout has item fields, `items`: an array of structs of strings, null or empty for a
record without items. `readable` is false when parsing fails, and null on the placeholder row for a file
without records. Elements and keys not defined in the layout are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.feeds import Layout
from feedloom.functions import json_text, xml_text
from feedloom.functions.csv_text import get_field_value
from feedloom.functions.once import built_once, with_column_once
from feedloom.functions.text import split_lines, tokens_to_null
from feedloom.sources import banner_csv, documents


def read_records(files: DataFrame, layout: Layout) -> DataFrame:
    """Parse landed files into records using `layout`."""
    if layout.file_format == "csv":
        return _replace_null_tokens(_extract_csv_records(files, layout), layout)
    if layout.file_format == "xml":
        return extract_records(documents.split_xml(files, layout.records), layout)
    return extract_records(
        documents.parse_json_files(files, layout.records).drop("content"), layout
    )


def extract_records(
    bronze: DataFrame, layout: Layout, json_type: str = "string"
) -> DataFrame:
    """Extract records from the XML strings or JSON documents in `raw_data`, casting JSON values to `json_type`."""
    records = (
        _extract_xml_records(bronze, layout)
        if layout.file_format == "xml"
        else _extract_json_records(bronze, layout, json_type)
    )
    return _replace_null_tokens(records, layout)


def count_records(files: DataFrame, layout: Layout) -> DataFrame:
    """Replace the `content` of XML or JSON files with `n_records` and `n_unreadable`, without a shuffle."""
    if layout.file_format == "xml":
        readable_flags = F.transform(
            documents.xml_record_texts(layout.records), xml_text.is_well_formed
        )
    else:
        readable_flags = F.flatten(
            F.transform(
                documents.json_parts(layout.records),
                lambda part: _readable_flags(part, layout),
            )
        )
    counts = {
        "n_records": F.size(F.array_remove("_verdicts", False)),
        "n_unreadable": F.size(F.array_remove("_verdicts", True)),
    }
    files_with_counts = with_column_once(
        files, "_verdicts", readable_flags
    ).withColumns(counts)
    return files_with_counts.drop("_verdicts", "content")


def count_items() -> Column:
    """Return the size of a record's `items` array, or 0 if it is null."""
    return F.coalesce(F.array_size("items"), F.lit(0))


def is_first_in_file() -> Column:
    """Return true for exactly one row per file, so that files can be counted without a distinct."""
    return F.coalesce("record_pos", F.lit(1)) == 1


def _readable_flags(part: Column, layout: Layout) -> Column:
    object_flags = F.transform(
        json_text.get_typed_value(part.raw_data, layout.records, "array<struct<>>"),
        F.isnotnull,
    )
    return F.when(part.raw_data.isNull(), F.array(F.lit(False))).otherwise(
        F.coalesce(object_flags, F.array())
    )


def _extract_xml_records(bronze: DataFrame, layout: Layout) -> DataFrame:
    parsed = bronze.select(*_passthrough_columns(bronze), _extract_xml_values(layout))
    return parsed.selectExpr(
        "* EXCEPT (well_formed)", "nvl2(record_pos, well_formed, NULL) AS readable"
    )


@built_once
def _extract_xml_values(layout: Layout) -> Column:
    values = xml_text.read_values(
        F.col("raw_data"), layout.fields, layout.items, layout.item_fields
    )
    return F.inline_outer(F.array(values))


def _extract_json_records(
    bronze: DataFrame, layout: Layout, json_type: str
) -> DataFrame:
    field_types = dict.fromkeys(layout.fields.values(), json_type)
    field_exprs = [
        f"{json_text.quote_field_path('record', path)} AS {name}"
        for name, path in layout.fields.items()
    ]
    if layout.item_fields:
        field_types[layout.items] = (
            f"array<{json_text.build_struct_type(dict.fromkeys(layout.item_fields.values(), json_type))}>"
        )
        item_sql = ", ".join(
            f"{json_text.quote_field_path('item', path)} AS {name}"
            for name, path in layout.item_fields.items()
        )
        field_exprs.append(
            f"transform({json_text.quote_field_path('record', layout.items)}, item -> struct({item_sql})) AS items"
        )
    elements = json_text.get_typed_value(
        F.col("raw_data"),
        layout.records,
        f"array<{json_text.build_struct_type(field_types)}>",
    )
    passthrough_cols = _passthrough_columns(bronze)
    # Flag invalid documents before the explode, which would otherwise copy the whole document to every record.
    flagged = bronze.withColumn("invalid", F.isnull("raw_data"))
    records = flagged.select(
        *passthrough_cols,
        "invalid",
        F.posexplode_outer(elements).alias("index", "record"),
    )
    readable_expr = "CASE WHEN invalid THEN false WHEN index IS NOT NULL THEN record IS NOT NULL END AS readable"
    numbered_records = records.where(F.expr("NOT part <=> 0")).withColumn(
        "record_pos", F.coalesce("part", F.col("index") + 1)
    )
    return numbered_records.selectExpr(
        *passthrough_cols, "record_pos", *field_exprs, readable_expr
    ).drop("part")


def _extract_csv_records(files: DataFrame, layout: Layout) -> DataFrame:
    """Parse each CSV row as a single-item record, using its line number as `record_pos`."""
    header_names = [*layout.fields.values(), *layout.item_fields.values()]
    files_with_positions = banner_csv.with_header_positions(
        files, F.lit([name.lower() for name in header_names]), layout.header_line
    )
    lines = banner_csv.explode_lines(
        files_with_positions.withColumn("damaged", F.isnull("content")),
        split_lines(F.col("content")),
    )

    def get_value(name: str) -> Column:
        return get_field_value(
            F.col("fields"),
            F.get("positions", header_names.index(name)),
            null_tokens=("",),
        )

    columns = {
        "record_pos": F.col("line_num").cast("int"),
        "readable": F.when(F.col("damaged"), False).otherwise(F.col("readable")),
        **{column: get_value(name) for column, name in layout.fields.items()},
    }
    if layout.item_fields:
        item = F.struct(
            *(
                get_value(name).alias(column)
                for column, name in layout.item_fields.items()
            )
        )
        columns["items"] = F.array(item)
    parsed_lines = banner_csv.parse_lines(lines, layout.header_line).withColumns(
        columns
    )
    records = parsed_lines.where(F.isnotnull("readable") | is_first_in_file())
    return records.drop("line_num", "line_text", "positions", "damaged", "fields")


def _replace_null_tokens(records: DataFrame, layout: Layout) -> DataFrame:
    tokens = layout.null_tokens
    if not tokens:
        return records

    def clean_item(item: Column) -> Column:
        return F.struct(
            *(
                tokens_to_null(item[name], tokens).alias(name)
                for name in layout.item_fields
            )
        )

    columns = {name: tokens_to_null(F.col(name), tokens) for name in layout.fields}
    if layout.item_fields:
        columns["items"] = F.transform("items", clean_item)
    return records.withColumns(columns)


def _passthrough_columns(bronze: DataFrame) -> list[str]:
    return [name for name in bronze.columns if name not in ("raw_data", "readable")]
