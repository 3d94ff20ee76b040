"""Tests for running steps concurrently."""

import time
from functools import partial

import pytest

from gamekin.concurrency import run_concurrently, map_concurrently, once
from gamekin.sources.workspace import create_local_table, stage


def test_preserves_result_order_and_propagates_errors(spark):
    assert list(map_concurrently(spark, [3, 1, 3, 2], str).items()) == [
        (3, "3"),
        (1, "1"),
        (2, "2"),
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_steps_inherit_job_description(spark):
    sc = spark.sparkContext
    sc.setJobDescription("nightly refresh")
    try:
        assert run_concurrently(
            spark, partial(sc.getLocalProperty, "spark.job.description")
        ) == ["nightly refresh"]
    finally:
        sc.setJobDescription(None)


def test_once_memoizes_results_across_threads(spark):
    calls = []

    class SlowCalculator:
        @once
        def double(self, number: int) -> int:
            calls.append(number)
            time.sleep(0.05)
            return 2 * number

    calculator = SlowCalculator()
    assert run_concurrently(
        spark, *(partial(calculator.double, number) for number in (1, 1, 2, 1))
    ) == [2, 2, 4, 2]
    assert sorted(calls) == [1, 2]


def test_steps_can_share_local_table_with_lambda_expressions(spark):
    df = create_local_table(
        spark, (([number % 2] * 50,) for number in range(20_000)), "bits array<int>"
    )
    zeros_df = df.filter("forall(bits, bit -> bit = 0)")
    assert [
        staged.rows
        for staged in run_concurrently(spark, *[partial(stage, zeros_df)] * 6)
    ] == [10_000] * 6
