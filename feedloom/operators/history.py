"""Slowly changing dimension (SCD) Type 2 history built from repeated deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.dedupe import keep_last
from feedloom.operators.ordered import scan_in_order


def build_scd2_history(
    deliveries: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and validity interval, starting a new version when `tracked_cols` change.

    Rows with the same key and `landed_at` are deduplicated to the last by file and line. The result adds
    `version_num`, `valid_from`, an exclusive `valid_to` that is null for the current version, and
    `replaced`, a struct of the previous version's tracked columns.
    """
    state = F.struct(*tracked_cols)
    snapshots = keep_last(
        deliveries, [*keys, "landed_at"], ["file_name", "line_num"]
    ).select(*keys, *tracked_cols, F.col("landed_at").alias("valid_from"))
    with_previous = scan_in_order(
        snapshots, keys, ["valid_from"], previous={"replaced": state}
    )
    return scan_in_order(
        with_previous.where(~state.eqNullSafe(F.col("replaced"))),
        keys,
        ["valid_from"],
        following={"valid_to": F.col("valid_from")},
        running={"version_num": F.lit(1)},
    )
