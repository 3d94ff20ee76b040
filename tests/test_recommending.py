"""Test the recommenders on a catalog small enough to verify by hand."""

import pytest

from gamekin.jobs import datasets
from tests.support import assert_close, connect_duckdb, rows_of


def items(recommendations_df) -> list[int]:
    return [item_id for _, item_id in rows_of(recommendations_df, "rank", "item_id")]


def test_description_tfidf_weights(spark, worked):
    expected = [
        *((1, "fast", 0.873439), (1, "ships", 0.344315), (1, "tracks", 0.344315)),
        *((2, "new", 0.667679), (2, "ships", 0.526405), (2, "tracks", 0.526405)),
        *((3, term, 0.577350) for term in ("crops", "grow", "moon")),
    ]
    assert_close(
        rows_of(datasets.tfidf_vectors(spark, worked)), expected, tolerance=1e-6
    )
