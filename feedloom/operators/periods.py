"""Split deliveries into periods by arrival time."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.measures import timestamp_ntz_literal


def split_by_arrival_time(df: DataFrame, n_periods: int) -> list[Column]:
    """Return predicates on `landed_at` that split `df` into periods with similar row counts, oldest first.

    Equal timestamps stay together, so there may be fewer than `n_periods`. Null timestamps go in the
    first period. The predicates are simple comparisons that can be pushed down to skip files and row groups.
    """
    if n_periods == 0:
        return []
    landed_at = F.col("landed_at")
    quantiles = F.percentile_approx(
        landed_at, [(i + 1) / n_periods for i in range(n_periods)]
    )
    min_ts, cutoffs, max_ts = df.agg(
        F.min(landed_at), quantiles, F.max(landed_at)
    ).first()
    if min_ts is None:
        return [landed_at.isNull()]
    # Quantiles are computed as doubles and may be off by microseconds, so the outer bounds use the exact min and max.
    bounds = [
        timestamp_ntz_literal(end)
        for end in sorted(
            {max_ts, *(ts for ts in cutoffs[:-1] if min_ts <= ts < max_ts)}
        )
    ]
    later_periods = (
        (landed_at > start) & (landed_at <= end) for start, end in pairwise(bounds)
    )
    return [
        landed_at.isNull()
        | landed_at.between(timestamp_ntz_literal(min_ts), bounds[0]),
        *later_periods,
    ]
