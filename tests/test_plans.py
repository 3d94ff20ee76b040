"""Check that physical plans for scan-heavy steps avoid unnecessary reads and computation."""

import re

import pytest

from gamekin.jobs import datasets
from gamekin.jobs.common import build_corpus
from gamekin.operators.joins import MAX_PUSHDOWN_KEYS, filter_by_keys
from gamekin.plans import ratings, tags
from gamekin.sources.tables import InputTables
from gamekin.sources.workspace import create_local_table, checkpoint_to_parquet
from tests.support import rows_of


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def tables(spark, sample) -> InputTables:
    return InputTables(spark, sample)


def test_rating_dataset_prunes_columns_and_pushes_down_filter_without_shuffle(
    spark, sample, plan
):
    physical_plan = plan(datasets.rating_dataset(spark, sample))
    assert "EqualTo(english,1)" in physical_plan
    assert "developer" not in physical_plan
    assert "Exchange" not in physical_plan


def test_metadata_jobs_do_not_shuffle_descriptions(tables, plan):
    physical_plan = plan(
        build_corpus(tables).dataset.select("appid", "recommendation_info")
    )
    assert "first(about_the_game" not in physical_plan
    assert "short_description" not in physical_plan


def test_responses_are_partially_aggregated_before_single_shuffle(tables, plan):
    physical_plan = plan(
        ratings.summarize_fetch_activity(ratings.classify_responses(tables.responses))
    )
    assert physical_plan.count("Exchange") == 1
    assert re.search(r"Exchange.*partial_max", physical_plan, re.DOTALL)


def test_top_tags_are_ranked_once_without_shuffle(tables, plan):
    physical_plan = plan(
        tags.top_tags(tables.tag_votes, tags.raw_tags(tables.tag_votes))
    )
    assert "Exchange" not in physical_plan
    assert physical_plan.count("sort_array") == 1


@pytest.mark.parametrize("count", [0, 30, MAX_PUSHDOWN_KEYS + 1])
def test_filter_by_keys_pushes_down_small_key_sets_and_joins_large_ones(
    spark, plan, count
):
    source_df = checkpoint_to_parquet(
        spark.range(-5, 3 * MAX_PUSHDOWN_KEYS).selectExpr(
            "id + 1 AS next", "id AS appid"
        )
    )
    keys = [2 * i - 4 for i in range(count)]
    filtered_df = filter_by_keys(
        source_df,
        "appid",
        create_local_table(spark, zip([*keys, *keys, None]), "asked long"),
    )
    assert ("In(appid" in plan(filtered_df)) == (count == 30)
    assert rows_of(filtered_df) == [(key + 1, key) for key in keys]
