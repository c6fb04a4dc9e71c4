"""Traverse well-formed XML records with an unknown schema.

Records are validated upstream, so their tags are simply tokenized in order. Any name accepted at load time
is accepted here, and traversal never stops early.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.functions.text import ASCII_WHITE_SPACE

_QUOTED = r""""[^"]*+"|'[^']*+'"""
_NON_ELEMENT_MARKUP = r"<!\[CDATA\[(.*?)\]\]>|<!--.*?-->|<\?.*?\?>"
# Capture groups: CDATA text, end-tag slash, tag name, rest of the tag, plain text.
_TOKEN = re.compile(
    rf"""(?s){_NON_ELEMENT_MARKUP}|<(/?)([^ \t\r\n/>]++)((?:[^>"']++|{_QUOTED})*+)>|([^<]++)"""
)
_ATTRIBUTE = re.compile(rf"([^ \t\r\n=]++)\s*=\s*(?:{_QUOTED})")
_REFERENCE = re.compile(r"&(?:#x(\w+)|#(\d+)|(\w+));")
# Predefined XML entities.
_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}


def count_paths(records: DataFrame, xml_column: str, keys: Sequence[str]) -> DataFrame:
    """Return partial counts of occurrences (`n`) and `records` by `keys` and element or attribute `path`.

    Text content is stripped first, which reduces most records to a few shapes. Each shape is parsed once per batch.
    """

    def count_shape_paths(shape: str) -> Counter:
        parents, paths = [""], []
        for _, is_end, name, rest, _ in _TOKEN.findall(shape):
            if name and not is_end:
                path = parents[-1] + name
                paths.append(path)
                if rest:
                    paths += (
                        f"{path}/@{attribute}" for attribute in _ATTRIBUTE.findall(rest)
                    )
                parents.append(path + "/")
            if is_end or rest.endswith("/"):
                parents.pop()
        return Counter(paths)

    def count_batch_paths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shapes = batch["shape"].dictionary_encode()
            counts_by_shape = enumerate(
                map(count_shape_paths, shapes.dictionary.to_pylist())
            )
            rows = [
                (code, *entry)
                for code, path_counts in counts_by_shape
                for entry in path_counts.items()
            ]
            paths = pa.table(
                list(map(list, zip(*rows, strict=True))), names=["code", "path", "n"]
            )
            encoded = pa.table(batch.select(keys)).append_column(
                "code", shapes.indices.cast(pa.int64())
            )
            groups = encoded.join(paths, "code", use_threads=False).group_by(
                [*keys, "path"], use_threads=False
            )
            totals = groups.aggregate([("n", "sum"), ("n", "count")]).select(
                [*keys, "path", "n_sum", "n_count"]
            )
            yield from totals.rename_columns(
                [*keys, "path", "n", "records"]
            ).to_batches()

    record_shapes = records.select(
        *keys, F.regexp_replace(xml_column, r">[^<>]++</", "></").alias("shape")
    )
    counts_schema = StructType.fromDDL("path string, n long, records long")
    return record_shapes.mapInArrow(
        count_batch_paths,
        StructType([*record_shapes.select(*keys).schema, *counts_schema]),
    )


def has_only_paths(record: Column, tag: str, paths: Collection[str]) -> Column:
    """Return whether all of a record's descendant elements are in `paths`. Conservatively false for unusual markup."""
    children = defaultdict(list)
    for path in paths:
        parent, _, name = path.rpartition("/")
        children[parent] += [] if name.startswith("@") else [path]

    def build_element_pattern(name: str, path: str) -> str:
        child_patterns = "".join(
            f"|{build_element_pattern(child.rpartition('/')[2], child)}"
            for child in children[path]
        )
        return rf"<{re.escape(name)}(?: [^<>/]*+)?+>(?:[^<]++{child_patterns})*+</{re.escape(name)}>"

    return record.rlike(rf"\A{build_element_pattern(tag, '')}\z")


def extract_unmapped_leaves(record: Column, paths: Collection[str]) -> Column:
    """Return the `path`, `occurrence` and trimmed `leaf_text` of each leaf element not in `paths`."""
    mapped_paths = frozenset(paths)

    def decode_reference(reference: re.Match) -> str:
        hexadecimal, decimal, name = reference.groups()
        return (
            _ENTITIES[name]
            if name
            else chr(int(hexadecimal, 16) if hexadecimal else int(decimal))
        )

    def find_leaves(text: str) -> list[tuple[str, int, str | None]]:
        tag_stack = []
        text_parts = []
        occurrences = Counter()
        leaves = []
        is_leaf = False
        for cdata, is_end, name, rest, plain in _TOKEN.findall(
            re.sub(r"\r\n?", "\n", text)
        ):
            if not name:
                text_parts.append(
                    cdata
                    or (
                        _REFERENCE.sub(decode_reference, plain)
                        if "&" in plain
                        else plain
                    )
                )
            elif not is_end:
                tag_stack.append(name)
                text_parts, is_leaf = [], len(tag_stack) > 1
            if is_end or rest.endswith("/"):
                if is_leaf and (path := "/".join(tag_stack[1:])) not in mapped_paths:
                    occurrences[path] += 1
                    leaves.append(
                        (
                            path,
                            occurrences[path],
                            "".join(text_parts).strip(ASCII_WHITE_SPACE) or None,
                        )
                    )
                tag_stack.pop()
                is_leaf = False
        return leaves

    @F.arrow_udf("array<struct<path:string,occurrence:int,leaf_text:string>>")
    def find_leaves_udf(texts: pa.Array) -> pa.Array:
        leaf_type = pa.struct(
            {"path": pa.string(), "occurrence": pa.int32(), "leaf_text": pa.string()}
        )
        return pa.array(map(find_leaves, texts.to_pylist()), pa.list_(leaf_type))

    return find_leaves_udf(record)
