"""Broadcast an object of bounded size to all executors."""

import pickle
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


class Shared(Generic[T]):
    """A broadcast variable that serializes class definitions with its value, so workers need not import them."""

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value: T | None = None

    @property
    def value(self) -> T:
        if self._value is None:
            self._value = pickle.loads(self._pickled.value)
        return self._value
