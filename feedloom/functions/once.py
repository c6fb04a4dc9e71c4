"""Helpers to avoid re-evaluating expensive expressions within a row or rebuilding them on the driver."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(expr: Column, body: Callable[[Column], Column] | str) -> Column:
    """Evaluate `expr` once and pass it to `body`, a function or SQL lambda that may reference it repeatedly."""
    wrapped = F.array(expr)
    return (
        F.call_function("transform", wrapped, F.expr(body))
        if isinstance(body, str)
        else F.transform(wrapped, body)
    )[0]


def with_column_once(df: DataFrame, column_name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream transformations.

    Catalyst pushes filters through `withColumn` by inlining the expression, which would parse a
    document twice. It does not push them through a generator.
    """
    return df.withColumn(column_name, F.explode_outer(F.array(expr)))


def built_once(build: Callable) -> Callable:
    """Memoize an expression builder per Spark application. Its arguments must be hashable.

    Building a parser's expressions takes hundreds of JVM calls, and streams need them for every micro-batch.
    """
    cached_build = lru_cache(maxsize=256)(lambda spark_context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
