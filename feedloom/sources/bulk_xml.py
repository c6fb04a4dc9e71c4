"""Parse XML files that are too large for a single task.

Each file is read as numbered chunks, split before every record start tag that has no attributes.
Chunks are then parsed like small files, after accounting for comments that span chunk boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions import xml_text
from feedloom.operators.joins import lookup
from feedloom.operators.ordered import scan_in_order
from feedloom.runtime import materialize
from feedloom.sources import documents

_OPEN, _CLOSE = "<!--", "-->"
_CHUNK_KEY = ["file_name", "line_num"]


def record_separator(tag: str) -> str:
    """Return the delimiter used to split a file into chunks."""
    return f"<{tag}>"


def split_xml_chunks(chunks: DataFrame, tag: str, root: str = "") -> DataFrame:
    """Extract the same records and positions from chunks that `documents.split_xml` would from whole files."""
    chunks = materialize(chunks)
    content = F.concat_ws(
        "",
        F.when(F.col("starts_inside"), _OPEN),
        F.when(F.col("line_num") > 1, record_separator(tag)),
        "line_text",
        F.when(F.col("ends_inside"), _CLOSE),
    )
    merged = _merge_comment_splits(
        lookup(chunks, _find_chunks_in_comments(chunks), _CHUNK_KEY).withColumn(
            "content", content
        )
    )
    chunk_records = (
        documents.split_xml(merged, tag)
        .withColumnRenamed("record_pos", "in_piece")
        .dropna(subset="in_piece")
    )
    records = scan_in_order(
        chunk_records,
        ["file_name"],
        ["line_num", "in_piece"],
        running={"record_pos": F.lit(1)},
    )
    if root:
        records = _with_root_tags(records, merged, tag, root)
    return records.withColumn("record_pos", F.col("record_pos").cast("int")).drop(
        "line_num", "in_piece"
    )


def _merge_comment_splits(chunks: DataFrame) -> DataFrame:
    """Merge chunks split inside a comment, as the split may also be inside a record. Drop fully commented chunks."""
    standalone = chunks.where("chain IS NULL").drop(
        "line_text", "starts_inside", "ends_inside", "chain"
    )
    to_merge = chunks.where(
        ~F.col("starts_inside")
        | F.col("starts_inside") & F.col("line_text").contains(_CLOSE)
    )
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_num", "content")))["content"], ""
    )
    grouped = to_merge.groupBy("chain", *standalone.drop("line_num", "content").columns)
    return standalone.unionByName(
        grouped.agg(
            F.min("line_num").alias("line_num"), merged_text.alias("content")
        ).drop("chain")
    )


def _with_root_tags(
    records: DataFrame, chunks: DataFrame, tag: str, root: str
) -> DataFrame:
    """Add `root_tag`. A root applies to all following records until the next root, which may be many chunks later."""
    entries = F.posexplode(
        xml_text.split_records_with_roots(F.col("content"), tag, root)
    ).alias("index", "entry")
    roots = chunks.where(F.col("content").contains(f"<{root}")).select(
        *_CHUNK_KEY, entries
    )
    roots = roots.selectExpr(
        "file_name AS rooted_file",
        "array(line_num, index + 1) AS since",
        "entry.root_tag",
    )
    root_ranges = scan_in_order(
        roots.dropna(), ["rooted_file"], ["since"], following={"until": F.col("since")}
    )
    position = "array(line_num, in_piece)"
    join_condition = F.expr(
        f"file_name = rooted_file AND {position} >= since AND (until IS NULL OR {position} < until)"
    )
    return records.join(root_ranges, join_condition, "left").select(
        *records.columns, "root_tag"
    )


def _find_chunks_in_comments(chunks: DataFrame) -> DataFrame:
    """Find chunks that start or end inside a comment, with their group id in `chain`. Unclosed comments are ignored."""
    text = F.col("line_text")
    markers = chunks.select(
        *_CHUNK_KEY,
        text.contains(_CLOSE).alias("closes"),
        F.substring_index(text, _CLOSE, -1).contains(_OPEN).alias("opens"),
    )
    markers = materialize(markers.where("closes OR opens"))
    last_closes = (
        markers.where("closes")
        .groupBy("file_name")
        .agg(F.max("line_num").alias("last_close"))
    )
    with_next_marker = scan_in_order(
        markers, ["file_name"], ["line_num"], following={"until": F.col("line_num")}
    )
    spans = lookup(with_next_marker, last_closes, ["file_name"]).where(
        "opens AND line_num < last_close"
    )
    exploded = spans.selectExpr(
        "file_name",
        "line_num AS since",
        "until",
        "explode(sequence(line_num, until)) AS piece",
    )
    comment_flags = exploded.groupBy("file_name", F.col("piece").alias("line_num")).agg(
        F.expr("any(piece > since) AS starts_inside"),
        F.expr("any(piece < until) AS ends_inside"),
    )
    return scan_in_order(
        comment_flags,
        ["file_name"],
        ["line_num"],
        running={"chain": F.expr("int(NOT starts_inside)")},
    )
