"""Forecast daily order counts using a linear trend with multiplicative day-of-week seasonality."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HISTORY_FROM = datetime.date(2024, 1, 1)
FORECAST_FROM = datetime.date(2024, 12, 1)
FORECAST_TO = datetime.date(2024, 12, 31)

_Z_95 = 1.96


def forecast_daily_orders(
    orders: DataFrame,
    history_from: datetime.date = HISTORY_FROM,
    forecast_from: datetime.date = FORECAST_FROM,
    forecast_to: datetime.date = FORECAST_TO,
) -> DataFrame:
    """Return actual and expected order counts with a 95% prediction interval per source and forecast day.

    The model is fitted only on days before `forecast_from`. Variance is assumed proportional to the
    expected count, with dispersion estimated from that history. The first aggregation leaves one row per
    source and day, so window partition sizes are bounded by the date range.
    """
    date = F.col("order_date")
    actual = F.col("actual_orders")
    in_period = F.when(date.between(F.lit(history_from), F.lit(forecast_to)), date)
    counts = orders.groupBy("client_source", in_period.alias("order_date")).count()
    daily_orders = (
        counts.groupBy("client_source")
        .agg(
            F.map_from_entries(
                F.collect_list(F.when(date.isNotNull(), F.struct(date, "count")))
            ).alias("counts")
        )
        .withColumn(
            "order_date", F.explode(F.sequence(F.lit(history_from), F.lit(forecast_to)))
        )
        .select(
            "client_source",
            date,
            F.coalesce(F.try_element_at("counts", date), F.lit(0)).alias(
                "actual_orders"
            ),
        )
    )

    def history_only(value: Column) -> Column:
        return F.when(date < F.lit(forecast_from), value)

    def clip_at_zero(value: Column) -> Column:
        return F.greatest(value, F.lit(0.0))

    by_source = Window.partitionBy("client_source")
    by_weekday = Window.partitionBy("client_source", F.weekday(date))
    day = F.datediff(date, F.lit(forecast_from))
    trend = F.col("trend")
    expected = F.col("expected_orders")
    linear_fit = F.regr_intercept(history_only(actual), day).over(
        by_source
    ) + day * F.regr_slope(history_only(actual), day).over(by_source)
    weekday_factor = F.try_divide(
        F.sum(history_only(actual)).over(by_weekday),
        F.sum(history_only(trend)).over(by_weekday),
    )
    dispersion = F.try_divide(
        F.sum(history_only((actual - expected) ** 2)).over(by_source),
        F.sum(history_only(expected)).over(by_source),
    )
    margin = F.col("margin")
    return (
        daily_orders.withColumn("trend", clip_at_zero(linear_fit))
        .withColumn("expected_orders", clip_at_zero(trend * weekday_factor))
        .withColumn("margin", _Z_95 * F.sqrt(clip_at_zero(expected * dispersion)))
        .where(date >= F.lit(forecast_from))
        .select(
            *daily_orders.columns,
            expected,
            clip_at_zero(expected - margin).alias("lower_bound"),
            (expected + margin).alias("upper_bound"),
        )
    )
