"""Compact directories of small files into a landing area of Parquet tables.

Listing and opening millions of small files costs more than parsing them. After compaction, downstream
jobs read large splits and can query by file name or time without scanning the content.
"""

from pyspark.sql.streaming import StreamingQuery

from feedloom.sources.landing import Landing, table_path
from feedloom.streaming.runner import AVAILABLE_NOW, TriggerConfig


def start_file_compaction(
    landing: Landing,
    output_dir: str,
    file_format: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Copy each non-empty file of the given format into its table under `output_dir`, exactly once."""
    return (
        landing.stream_files(file_format, **pace.source_options)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{output_dir}/_packing/{file_format}")
        .trigger(**pace.trigger)
        .start(table_path(output_dir, f"{file_format}_files"))
    )
