"""Pack document pieces into training sequences with minimal padding.

A global packing plan is computed from the length histogram, which has at most one row per possible length.
Pieces are then joined to the plan by length and rank: the n-th piece of a given length takes the n-th slot
planned for that length. Packing efficiency is therefore independent of the number of executors.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.columns import unused_column_names
from feedloom.llm.packing_plan import PackingPattern, plan_patterns
from feedloom.llm.ranking import shuffle_groups
from feedloom.runtime import materialize_to_scratch

_PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        ("length", "first_rank", "end_rank", "copies", "sequence", "offset"), pa.int64()
    )
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    keys: Sequence[Column | str] = ("doc_id", "piece"),
    seed: int = 0
) -> DataFrame:
    """Add `sequence_id` (consecutive from 0) and `offset`, the piece's start in its sequence of `capacity` tokens.

    The plan depends only on `length`. Pieces of equal length are assigned in an order determined by `keys` and
    `seed`, so the result is independent of partitioning. Null keys are allowed, duplicate rows each get their
    own slot, and empty input produces empty output. A length that is null, below 1 or above `capacity` raises
    `ValueError`; `tokenize_and_chunk` never produces such lengths.
    """
    rank_col, group_size_col, placement_col = temp_cols = unused_column_names(
        pieces, "rank", "n_alike", "place"
    )
    # Clamp invalid lengths to 0 or capacity + 1, so the histogram size is bounded by the capacity.
    length = F.least(F.greatest(F.col("length"), F.lit(0)), F.lit(capacity + 1)).cast(
        "long"
    )
    ranking = shuffle_groups(
        materialize_to_scratch(pieces), length, keys, seed, rank_col, group_size_col
    )
    histogram = dict(
        ranking.buckets.where("first_rank = 0").select("group", "group_size").collect()
    )

    table = pa.Table.from_pylist(
        list(_iter_placements(plan_patterns(histogram, capacity))), _PLACEMENT_SCHEMA
    )
    # Safe to broadcast: there are only a few rows per possible length, regardless of the number of pieces.
    placements = F.broadcast(
        pieces.sparkSession.createDataFrame(table).select(
            F.struct("*").alias(placement_col)
        )
    )
    placement = F.col(placement_col)
    slot = F.col(rank_col) - F.col(placement_col).first_rank
    joined = ranking.rows.join(
        placements,
        (length == placement.length)
        & (slot >= 0)
        & (F.col(rank_col) < placement.end_rank),
    )
    columns = {
        "sequence_id": placement.sequence
        + F.call_function("div", slot, placement.copies),
        "offset": placement.offset + slot % placement.copies * placement.length,
    }
    return joined.withColumns(columns).drop(*temp_cols)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `length`, concatenated `ids` and attention boundary `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "length",
        ids.alias("ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _iter_placements(patterns: list[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield one placement per pattern and length, with its rank range, first sequence id and starting offset."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in sorted(pattern.copies.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.n_sequences
            yield dict(
                zip(
                    _PLACEMENT_SCHEMA.names,
                    (
                        length,
                        first_rank,
                        next_rank[length],
                        copies,
                        sequence_id,
                        offset,
                    ),
                    strict=True,
                )
            )
            offset += copies * length
        sequence_id += pattern.n_sequences
