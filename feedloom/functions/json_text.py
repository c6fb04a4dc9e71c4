"""Parse JSON documents from string columns and extract values by path.

Documents are parsed as variants, which keep numbers exact and keys case-sensitive. `from_json` would
convert numbers to doubles before casting them to strings.
"""

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.once import let
from feedloom.functions.text import is_banner

# Input up to this size never exceeds the parser's size limits.
MAX_PARSE_BYTES = 16 * 1024 * 1024

_STRING = r'"(?:[^"\\]++|\\.?)*+"?'
_BRACKETED = reduce(
    lambda inner, _: rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING}|{inner})*+[\]}}]',
    range(100),
    "(?!)",
)
# Matches one array element or object member by bracket nesting, without validating it.
_ITEM = rf'(?:[^"\[\]{{}},]++|{_STRING}|{_BRACKETED})++'
_UP_TO_COMMENT = rf'(?s)\A(?:[^"/]++|{_STRING}|/(?!/))*+'
_HIGH_SURROGATE = r"\\u[dD][89abAB]\p{XDigit}{2}"
_LOW_SURROGATE = r"\\u[dD][c-fC-F]\p{XDigit}{2}"
_SURROGATE = f"(?:{_HIGH_SURROGATE}|{_LOW_SURROGATE})"
_UP_TO_LONE_SURROGATE = rf"(?s)\G((?:[^\\]++|{_HIGH_SURROGATE}{_LOW_SURROGATE}|(?!{_SURROGATE})\\.)*+){_SURROGATE}"


def strip_comment(line: Column) -> Column:
    """Strip a `//` comment from a line, ignoring `//` inside strings to preserve URLs.

    Strings honour backslash escapes, and an unterminated string runs to the end of the line.
    """
    return F.when(
        line.contains("//"), F.regexp_extract(line, _UP_TO_COMMENT, 0)
    ).otherwise(line)


def strip_banners_and_comments(content: Column) -> Column:
    """Remove banners and comments from a file. Blank lines and CRs are kept, as they are valid JSON whitespace."""
    lines = F.transform(
        F.split(content, "\n"),
        lambda line: F.when(~is_banner(line), strip_comment(line)),
    )
    return F.array_join(lines, "\n")


def parse_strict(text: Column) -> Column:
    """Parse `text` as a variant, returning null unless it is exactly one strict JSON value with no duplicate keys.

    Spark stops reading after the first JSON value and would accept `{} junk`. To detect trailing content, this
    parses `[text, checksum of text]`: the checksum is the second element only if exactly one value precedes it.
    """

    def parse(body: Column) -> Column:
        checksum = F.xxhash64(body)

        def unwrap(pair: Column) -> Column:
            return F.when(
                F.try_variant_get(pair, "$[1]", "bigint") == checksum,
                F.try_variant_get(pair, "$[0]", "variant"),
            )

        return let(
            F.try_parse_json(
                F.concat(
                    F.lit("["), body, F.lit(","), checksum.cast("string"), F.lit("]")
                )
            ),
            unwrap,
        )

    return let(let(text, _replace_lone_surrogates), parse)


def parse_in_parts(text: Column, path: str) -> Column:
    """Apply `parse_strict` to text of any size, returning an array of (`part`, `raw_data`, `oversize_text`) structs.

    The result is usually one struct with a null `part` and the document (null if invalid). Variants are limited to
    128 MiB, and their strings to 20 MB. Valid text over these limits is split on its records array, which is the
    top-level member `path`, or the root if `path` is empty. Part 0 is then the document with that array emptied, and
    part n is a document containing only the n-th record. Records that are still too large go in `oversize_text`.
    """

    preceding_members = rf'(?:(?!\s*+"{re.escape(path)}"){_ITEM},)*+'
    prefix_pattern = (
        rf"(?s)\A\s*+\{{{preceding_members}\s*+{_STRING}\s*+:\s*+\["
        if path
        else r"\A\s*+\["
    )

    def split_document(body: Column) -> Column:
        prefix_match = F.regexp_substr(body, F.lit(prefix_pattern))
        return let(
            prefix_match,
            lambda prefix: _split_into_parts(
                prefix, F.substr(body, F.length(prefix) + 1), path
            ),
        )

    def parse(body: Column) -> Column:
        def split_if_oversize(document: Column) -> Column:
            should_split = document.isNull() & (F.octet_length(body) > MAX_PARSE_BYTES)
            return F.coalesce(
                F.when(should_split, split_document(body)),
                F.array(_build_part(F.lit(None), document, F.lit(None))),
            )

        return let(parse_strict(body), split_if_oversize)

    return let(text, parse)


def rejoin_parts(part_texts: Column, path: str) -> Column:
    """Reassemble a document's JSON text from the ordered JSON strings of all its parts."""
    opening, closing = _get_array_delimiters(path)
    records = F.transform(
        F.slice(part_texts, 2, F.size(part_texts)),
        lambda text: _strip_delimiters(text, opening, closing),
    )
    if not path:
        return F.concat(F.lit(opening), F.array_join(records, ","), F.lit(closing))
    other_members = F.regexp_replace(
        part_texts[0], rf'(?s)\A\{{((?:{_ITEM},)*?)"{re.escape(path)}":\[\],?', "$1"
    )
    members = F.concat(
        F.lit(opening), F.array_join(records, ","), F.lit("],"), other_members
    )
    return F.regexp_replace(members, r",\}\z", "}")


def get_typed_value(document: Column, path: str, data_type: str) -> Column:
    """Extract the value at a dotted path as `data_type`. An empty path selects the whole document.

    Missing values, JSON nulls and type mismatches become null at any nesting level of `data_type`.
    """
    return F.try_variant_get(
        document,
        "$" + "".join(f"['{key}']" for key in path.split(".") if key),
        data_type,
    )


def get_string_value(document: Column, path: str) -> Column:
    """Return the value at a dotted path, or null if it is not a JSON string."""
    is_string = (
        F.schema_of_variant(get_typed_value(document, path, "variant")) == "STRING"
    )
    return F.when(is_string, get_typed_value(document, path, "string"))


def scalar_to_string(value: Column) -> Column:
    """Convert a JSON scalar to a string, with numbers in plain notation without trailing zeros; otherwise null."""
    plain_double = F.regexp_replace(
        get_typed_value(value, "", "decimal(38,18)").cast("string"), r"\.?0*\z", ""
    )

    def format_by_type(data_type: Column) -> Column:
        is_plain = data_type.isin("STRING", "BOOLEAN", "BIGINT") | data_type.startswith(
            "DECIMAL"
        )
        text = get_typed_value(value, "", "string")
        return F.when(is_plain, text).when(
            data_type == "DOUBLE",
            F.coalesce(F.when(text == "0.0", "0"), plain_double, text),
        )

    return let(F.schema_of_variant(value), format_by_type)


def build_struct_type(types_by_path: Mapping[str, str]) -> str:
    """Build a nested struct DDL string from a mapping of dotted paths to data types."""
    members: dict[str, dict[str, str]] = {}
    for path, data_type in types_by_path.items():
        key, _, subpath = path.partition(".")
        members.setdefault(key, {})[subpath] = data_type
    fields = (
        f"`{key}`: {children.get('') or build_struct_type(children)}"
        for key, children in members.items()
    )
    return f"struct<{', '.join(fields)}>"


def quote_field_path(struct_name: str, path: str) -> str:
    """Return the backtick-quoted reference to a dotted path in a struct typed by `build_struct_type`."""
    return struct_name + "".join(f".`{key}`" for key in path.split("."))


def _split_into_parts(prefix: Column, remainder: Column, path: str) -> Column:
    """Split a document whose records start at `remainder` into parsed parts. Return null if any part is invalid."""
    opening, closing = _get_array_delimiters(path)

    def build_part_texts(records: Column) -> Column:
        records_length = F.aggregate(
            records, F.lit(0), lambda total, record: total + F.length(record) + 1
        )
        wrapped_records = F.transform(
            records, lambda record: F.concat(F.lit(opening), record, F.lit(closing))
        )
        return F.concat(
            F.array(
                F.concat(
                    prefix, F.substr(remainder, F.greatest(records_length, F.lit(1)))
                )
            ),
            wrapped_records,
        )

    def parse_part(text: Column, index: Column) -> Column:
        oversize_text = F.when(
            (index > 0) & (F.octet_length(text) > MAX_PARSE_BYTES), text
        )
        return let(
            parse_strict(text),
            lambda document: _build_part(
                index, document, F.when(document.isNull(), oversize_text)
            ),
        )

    def null_if_invalid(parts: Column) -> Column:
        return F.when(
            F.forall(
                parts,
                lambda part: part.raw_data.isNotNull() | part.oversize_text.isNotNull(),
            ),
            parts,
        )

    records = F.regexp_extract_all(
        remainder, F.lit(rf"(?s)\G(?:\A|(?!\A),)(?!\s*+[,\]])({_ITEM})")
    )
    return let(F.transform(let(records, build_part_texts), parse_part), null_if_invalid)


def _build_part(part_number: Column, document: Column, text: Column) -> Column:
    fields = {
        "part": part_number.cast("int"),
        "raw_data": document,
        "oversize_text": text.cast("string"),
    }
    return F.named_struct(
        *(column for name, value in fields.items() for column in (F.lit(name), value))
    )


def _get_array_delimiters(path: str) -> tuple[str, str]:
    return (f'{{"{path}":[', "]}") if path else ("[", "]")


def _strip_delimiters(text: Column, opening: str, closing: str) -> Column:
    return F.substr(
        text, F.lit(len(opening) + 1), F.length(text) - len(opening + closing)
    )


def _replace_lone_surrogates(text: Column) -> Column:
    """Replace unpaired surrogate escapes with U+FFFD. Spark would store each as `?`, and any resulting
    duplicate keys would fail the whole job."""
    may_have_surrogates = text.contains(r"\ud") | text.contains(r"\uD")
    return F.when(
        may_have_surrogates, F.regexp_replace(text, _UP_TO_LONE_SURROGATE, "$1\ufffd")
    ).otherwise(text)
