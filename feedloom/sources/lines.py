"""Split files into numbered lines and reassemble them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.json_text import strip_comment
from feedloom.functions.text import blank_to_null, is_banner, is_blank, split_lines

_LINES_PER_CHUNK = 4096


def number_lines(files: DataFrame) -> DataFrame:
    """Explode `content` into one row per line, with a 1-based `line_num` and `line_text` (null if empty)."""
    lines = files.select(
        "*", F.posexplode(split_lines(F.col("content"))).alias("line_num", "line_text")
    )
    return lines.drop("content").withColumns(
        {
            "line_num": F.col("line_num").cast("bigint") + 1,
            "line_text": blank_to_null("line_text"),
        }
    )


def classify_line(line: Column) -> Column:
    """Classify a line as `banner`, `blank` or `text`."""
    return (
        F.when(is_banner(line), "banner")
        .when(is_blank(line), "blank")
        .otherwise("text")
    )


def reassemble(lines: DataFrame) -> DataFrame:
    """Rebuild each file's `document` from unordered lines, and count missing lines.

    Banners are dropped. `//` comments are stripped from files under `json/`, and blank lines from all
    other files. Lines are deduplicated, sorted and concatenated in chunks, so that a large file is
    distributed across tasks and only its cleaned text is merged in the final aggregation.
    """
    line = F.col("line_text")
    cleaned_text = (
        F.when(is_banner(line), None)
        .when(F.col("file_name").startswith("json/"), strip_comment(line))
        .when(~is_blank(line), line)
    )
    chunks = (
        lines.groupBy(
            "file_name", F.expr(f"line_num div {_LINES_PER_CHUNK}").alias("chunk")
        )
        .agg(
            F.sort_array(
                F.collect_set(F.struct("line_num", cleaned_text.alias("text")))
            ).alias("lines")
        )
        .selectExpr(
            "file_name",
            "chunk",
            "lines.line_num AS numbers",
            "array_compact(lines.text) AS kept",
        )
    )
    chunk_text = F.when(
        F.size("kept") > 0, F.struct("chunk", F.array_join("kept", "\n").alias("text"))
    )
    n_kept = F.sum(F.size("kept"))
    n_expected = F.greatest(F.max(F.array_max("numbers")), F.lit(0))
    return chunks.groupBy("file_name").agg(
        F.when(
            n_kept > 0,
            F.array_join(F.sort_array(F.collect_list(chunk_text))["text"], "\n"),
        ).alias("document"),
        F.sum(F.size("numbers")).alias("n_lines"),
        n_kept.alias("n_kept"),
        (
            n_expected
            - F.sum(F.size(F.filter("numbers", lambda line_num: line_num >= 1)))
        ).alias("n_missing"),
    )
