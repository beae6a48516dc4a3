"""Broadcast objects that are expensive to initialise, so Python workers reuse them across tasks."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValueWrapper:
    """Unpickles as the wrapped object, even where this package is not installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_to_workers(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object once to each executor. The caller is responsible for checking its size.

    Read the broadcast's `value` only inside tasks, not on the driver. Each Python worker has its
    own copy, so the object can cache computed results.
    """
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))
