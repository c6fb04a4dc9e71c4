"""Extract XML records, elements and attributes from string columns.

`read_values` wraps `from_xml` with an explicit schema: values stay strings, so `007` keeps its leading
zeros, elements are arrays, so single and repeated `Item`s share a type, and names are case-sensitive.

A path is a slash-separated list of element names, optionally ending in `@attribute`. `count(path)` returns
the number of elements at a path.
"""

import re
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.once import let
from feedloom.functions.text import ASCII_WHITE_SPACE, extract_file_body

# XML names cannot start with these characters, so they never collide with source elements.
_VALUE_TAG = "#text"
_CORRUPT_RECORD_COLUMN = "#error"
_ATTRIBUTE_PREFIX = "@"
_PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "valueTag": _VALUE_TAG,
    "attributePrefix": _ATTRIBUTE_PREFIX,
    "ignoreSurroundingSpaces": "false",
}
# The second branch preserves an unclosed comment and consumes it in one pass, avoiding a rescan from each later `<!--`.
_COMMENT = r"(?s)<!--(?:.*?-->|(?<=(<!--))(.*))"
_COUNT = re.compile(r"count\((.+)\)")

# Maps each requested member of an element (text, attribute or child element) to its own subtree.
_PathTree = dict[str, "_Wanted"]


def split_records(content: Column, tag: str) -> Column:
    """Return the raw XML of each `tag` record in a source file, ignoring banners and comments.

    Records are matched by tag alone, so a missing or malformed root does not drop any. A record with
    no end tag ends at the start of the next one, which stays intact. The scanning patterns start
    with a literal so the regex engine can skip ahead.
    """
    fragments = F.filter(
        _split_at_record_tags(content, tag), lambda _, index: index > 0
    )
    return F.transform(fragments, lambda fragment: _extract_record(fragment, tag))


def split_records_with_roots(content: Column, tag: str, root: str) -> Column:
    """Like `split_records`, but return structs of `raw_data` and `root_tag`, the nearest preceding `root` start tag.

    An extra trailing struct has a null `raw_data` and the last `root` start tag in the file.
    """
    start_tag_pattern = (
        rf"""<{re.escape(root)}(?:\s(?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+|/)?>"""
    )

    def find_last_root_tag(fragment: Column, index: Column) -> Column:
        last_match = F.try_element_at(
            F.regexp_extract_all(fragment, F.lit(start_tag_pattern), 0), F.lit(-1)
        )
        return F.named_struct(
            F.lit("at"),
            index,
            F.lit("tag"),
            F.when(fragment.contains(f"<{root}"), last_match),
        )

    def attach_root_tags(fragments: Column, roots: Column) -> Column:
        def build_record_struct(_: Column, index: Column) -> Column:
            preceding_root = F.try_element_at(
                F.filter(roots, lambda candidate: candidate.at <= index), F.lit(-1)
            )
            record = _extract_record(F.get(fragments, index + 1), tag)
            return F.named_struct(
                F.lit("raw_data"), record, F.lit("root_tag"), preceding_root.tag
            )

        return F.transform(fragments, build_record_struct)

    def build_record_array(fragments: Column) -> Column:
        roots = F.filter(
            F.transform(fragments, find_last_root_tag),
            lambda candidate: candidate.tag.isNotNull(),
        )
        return let(roots, lambda bound_roots: attach_root_tags(fragments, bound_roots))

    return let(_split_at_record_tags(content, tag), build_record_array)


def read_attributes(start_tag: Column, fields: Mapping[str, str]) -> Column:
    """Extract `@attribute` paths from a standalone start tag using `read_values`."""
    return read_values(
        F.regexp_replace(start_tag, r"(?s)\A<([^\s/>]++)(.*?)/?>\z", "<$1$2></$1>"),
        fields,
    )


def is_well_formed(text: Column) -> Column:
    """Return whether `text` is a non-null, well-formed XML element."""
    return read_values(text, {})["well_formed"]


def read_values(
    text: Column,
    fields: Mapping[str, str],
    items: str = "",
    item_fields: Mapping[str, str] | None = None,
) -> Column:
    """Parse an XML element into a struct of `well_formed` and the value at each path in `fields`. If `item_fields`
    is given, add `items`: the values of each element at the `items` path, null or empty if there are none.

    Values are decoded and trimmed, and null if missing or empty. For repeated elements, the first is used.

    `from_xml` is much faster on elements declared as strings, but then reads child elements as text.
    It also ignores case unless the session is case-sensitive. The fast path is therefore used only
    for input that is affected by neither problem.
    """
    item_fields = item_fields or {}
    path_tree = _build_path_tree(
        [
            *fields.values(),
            *(_resolve_path(items, path) for path in item_fields.values()),
        ]
    )
    # These are the only two characters that XML forbids but `from_xml` accepts.
    has_legal_characters = ~(text.contains("\ufffe") | text.contains("\uffff"))

    def read(source: Column, as_strings: bool) -> Column:
        def build_field_exprs(
            node: str, base_path: str, paths: Mapping[str, str]
        ) -> Iterator[str]:
            for name, path in paths.items():
                is_string = as_strings and _is_text_only(
                    path_tree, _resolve_path(base_path, path)
                )
                yield f"{_value_sql(node, path, is_string)} AS `{name}`"

        field_exprs = [
            f"root IS NOT NULL AND root.`{_CORRUPT_RECORD_COLUMN}` IS NULL AS well_formed",
            *build_field_exprs("root", "", fields),
        ]
        if item_fields:
            item_expr = (
                f"struct({', '.join(build_field_exprs('item', items, item_fields))})"
            )
            field_exprs.append(
                f"transform({_elements_sql('root', items)}, item -> {item_expr}) AS items"
            )
        parsed = F.from_xml(
            source,
            _build_struct_type({**path_tree, _CORRUPT_RECORD_COLUMN: {}}, as_strings),
            _PARSER_OPTIONS,
        )
        return let(
            F.when(has_legal_characters, parsed),
            f"root -> struct({', '.join(field_exprs)})",
        )

    if not path_tree:
        return read(text, as_strings=True)
    slow_path_result = read(_mask_case_variants(text, path_tree), as_strings=False)
    return F.when(
        text.rlike(_build_irregular_tag_pattern(path_tree)), slow_path_result
    ).otherwise(read(text, as_strings=True))


def _split_at_record_tags(content: Column, tag: str) -> Column:
    """Split a file into its preamble and one fragment per record, running from after the tag name to the next record."""
    return F.split(
        F.regexp_replace(extract_file_body(content), _COMMENT, "$1$2"),
        rf"<{re.escape(tag)}(?=(?:\s[^<>]*)?/?>)",
    )


def _extract_record(fragment: Column, tag: str) -> Column:
    through_end_tag = F.regexp_replace(
        fragment, rf"(?s)</{re.escape(tag)}(\s*>).*", f"</{tag}$1"
    )
    self_closing = F.when(
        ~fragment.startswith(">"), F.regexp_substr(fragment, F.lit(r"\A[^<>]*/>"))
    )
    return F.concat(F.lit(f"<{tag}"), F.coalesce(self_closing, through_end_tag))


def _resolve_path(base_path: str, path: str) -> str:
    """Resolve `path` against `base_path`, removing any `count()` wrapper."""
    return "/".join(filter(None, [base_path, _COUNT.sub(r"\1", path)]))


def _build_path_tree(paths: Iterable[str]) -> _PathTree:
    root: _PathTree = {}
    for path in paths:
        node = root
        segments = _resolve_path("", path).split("/")
        for segment in (
            segments
            if segments[-1].startswith(_ATTRIBUTE_PREFIX)
            else [*segments, _VALUE_TAG]
        ):
            node = node.setdefault(segment, {})
    return root


def _is_text_only(path_tree: _PathTree, path: str) -> bool:
    for segment in path.split("/"):
        path_tree = path_tree[segment]
    return path_tree.keys() == {_VALUE_TAG}


def _members_by_name(path_tree: _PathTree, name: str = "") -> dict[str, set[str]]:
    """Map each element name to its requested members, merged across the tree. The root's key is the empty string."""
    element_members = {name: set(path_tree)}
    for child, subtree in path_tree.items():
        for descendant, members in (
            _members_by_name(subtree, child).items() if subtree else ()
        ):
            element_members.setdefault(descendant, set()).update(members)
    return element_members


def _build_struct_type(path_tree: _PathTree, as_strings: bool) -> str:
    def get_field_type(name: str, subtree: _PathTree) -> str:
        if name == _VALUE_TAG or (as_strings and subtree.keys() == {_VALUE_TAG}):
            return "array<string>"
        return (
            f"array<{_build_struct_type(subtree, as_strings)}>" if subtree else "string"
        )

    return (
        "struct<"
        + ", ".join(
            f"`{name}`: {get_field_type(name, subtree)}"
            for name, subtree in path_tree.items()
        )
        + ">"
    )


def _value_sql(node: str, path: str, is_string: bool) -> str:
    if count_match := _COUNT.fullmatch(path):
        return f"coalesce(array_size({_elements_sql(node, count_match[1])}), 0)"
    for segment in path.split("/"):
        node = (
            f"{node}.`{segment}`"
            if segment.startswith(_ATTRIBUTE_PREFIX)
            else f"get({node}.`{segment}`, 0)"
        )
    text = (
        node
        if is_string or _ATTRIBUTE_PREFIX in path
        else f"array_join({node}.`{_VALUE_TAG}`, '')"
    )
    return f"nullif(btrim({text}, '{ASCII_WHITE_SPACE}'), '')"


def _elements_sql(node: str, path: str) -> str:
    first, *segments = path.split("/")
    elements_expr = f"{node}.`{first}`"
    for segment in segments:
        elements_expr = f"flatten(array_compact({elements_expr}.`{segment}`))"
    return elements_expr


def _build_alternation(names: Iterable[str]) -> str:
    return "|".join(map(re.escape, sorted(names))) or "(?!)"


def _get_attribute_names(members: Iterable[str]) -> set[str]:
    return {
        member.removeprefix(_ATTRIBUTE_PREFIX)
        for member in members
        if member.startswith(_ATTRIBUTE_PREFIX)
    }


def _build_irregular_tag_pattern(path_tree: _PathTree) -> str:
    """Build a regex for start tags that need the slow path: case variants of requested names, extra
    attributes alongside requested ones, or markup nested in requested text."""

    def build_regular_tag_suffix(members: set[str]) -> str:
        attribute_names = _get_attribute_names(members)
        attributes_pattern = (
            rf'(?: (?:{_build_alternation(attribute_names)})="[^"]*+")*+'
            if attribute_names
            else "(?: [^>]*+)?+"
        )
        return f"{attributes_pattern}>" + ("[^<]*+</" if _VALUE_TAG in members else "")

    element_members = _members_by_name(path_tree)
    root_members = element_members.pop("")
    regular_tags = "|".join(
        re.escape(name) + build_regular_tag_suffix(members)
        for name, members in element_members.items()
    )
    pattern = rf"<(?!/|{regular_tags})(?i:{_build_alternation(element_members)})[\s/>]"
    return (
        rf"\A(?!<\w++{build_regular_tag_suffix(root_members)})|{pattern}"
        if _get_attribute_names(root_members)
        else pattern
    )


def _mask_case_variants(text: Column, path_tree: _PathTree) -> Column:
    """Mask names that differ from a requested name only in case by repeating them: `<sku>` becomes `<skusku>`."""

    def build_case_variant_pattern(names: Iterable[str], lookahead: str) -> str:
        alternation = _build_alternation(names)
        return rf"(?!(?:{alternation}){lookahead})((?i:{alternation}))(?={lookahead})"

    element_members = _members_by_name(path_tree)
    element_pattern = build_case_variant_pattern(
        element_members.keys() - {""}, r"[\s/>]"
    )
    attribute_pattern = build_case_variant_pattern(
        _get_attribute_names(set().union(*element_members.values())), r"\s*="
    )
    preceding_attributes = (
        r"""[^\s<>/]++(?:\s++[^\s<>=]++\s*+=\s*+(?:"[^"]*+"|'[^']*+'))*?\s++"""
    )
    pattern = rf"(?s)<(?:!\[CDATA\[.*?\]\]>|/?{element_pattern}|{preceding_attributes}{attribute_pattern})"
    return F.regexp_replace(text, pattern, "$0$1$2")
