"""Accumulator-based work counters for measuring how effectively searches prune on a given dataset."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import Accumulator, AccumulatorParam
from pyspark.sql import SparkSession

CounterFn = Callable[..., None]
_active_accumulators: list[Accumulator] = []


class _CounterAccumulatorParam(AccumulatorParam):
    def zero(self, value: Counter) -> Counter:
        return Counter()

    def addInPlace(self, value1: Counter, value2: Counter) -> Counter:
        value1.update(value2)
        return value1


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Collect work counters for all searches planned and executed in this context. Retried tasks are counted again.

    ``moved`` counts rows sent to tiles, ``met`` counts candidate pairs that share a tile, and ``scored`` counts the
    pairs left after pruning. ``routed`` counts bound evaluations of a row against an entire block or cell.
    """
    accumulator = spark.sparkContext.accumulator(Counter(), _CounterAccumulatorParam())
    _active_accumulators.append(accumulator)
    try:
        yield accumulator.value
    finally:
        _active_accumulators.remove(accumulator)


def make_work_counter() -> CounterFn:
    """Return a function that tasks call to increment named counters. It is a no-op if created outside ``measured``."""
    accumulators = tuple(_active_accumulators)

    def increment(**amounts: int) -> None:
        for accumulator in accumulators:
            accumulator.add(
                Counter({name: int(amount) for name, amount in amounts.items()})
            )

    return increment
