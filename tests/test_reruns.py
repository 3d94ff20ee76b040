"""Test persisted job outputs, rerun behavior and recovery after an interruption."""

import json
from pathlib import Path

import pytest

from gamekin.jobs import catalog, datasets, end_to_end, ratings, similarity, tags
from gamekin.sources import store
from gamekin.sources.csv_files import read_csv
from tests.catalogs import day_timestamp, make_example_tables, write_tables
from tests.support import rows_of


def count_versions(folder: Path) -> dict[str, int]:
    """Count the versions written for each output under a directory."""
    output_dirs = {path.parent for path in folder.rglob("v0*")}
    return {
        str(output_dir.relative_to(folder)): len(list(output_dir.glob("v0*")))
        for output_dir in output_dirs
    }


def get_rewritten_outputs(folder: Path) -> set[str]:
    return {output for output, count in count_versions(folder).items() if count > 1}


def remove_success_marker(output_dir: Path) -> None:
    (max(output_dir.glob("v0*")) / "_SUCCESS").unlink()


def test_refresh_catalog_twice_strips_only_one_phrase(spark, worked, tmp_path):
    first_rows, second_rows = (
        rows_of(catalog.refresh_catalog(spark, worked, str(tmp_path))) for _ in range(2)
    )
    exported_rows = rows_of(
        read_csv(
            spark,
            f"{tmp_path}/catalog.csv",
            "appid long, name string, steamspy_tags string",
        )
    )
    assert first_rows == second_rows
    assert exported_rows[0] == (1, "Star Racer", "Racing;Space;2.5D ;SPACE;Board")
    assert exported_rows[4] == (5, "Tiny Quest  Tin Pack", "RPG")
    assert rows_of(store.read_table(spark, f"{tmp_path}/skipped_games"), "appid") == [
        (3,)
    ]
    for output_name in ("catalog", "catalog.csv"):
        ratings_df = datasets.rating_dataset(
            spark, worked, catalog=f"{tmp_path}/{output_name}"
        )
        assert rows_of(ratings_df)[0] == (1, "Star Racer", 1800, 200, 2000, 0.9)


def test_refresh_ratings_is_idempotent(spark, worked, tmp_path):
    first_rows = rows_of(ratings.refresh_ratings(spark, worked, str(tmp_path)))
    assert (
        rows_of(
            ratings.refresh_ratings(
                spark, worked, str(tmp_path), catalog=f"{tmp_path}/catalog"
            )
        )
        == first_rows
    )


def test_catalog_upsert_is_idempotent(spark, worked, tmp_path):
    first_df = catalog.catalog_upsert(spark, worked, str(tmp_path))
    second_df = catalog.catalog_upsert(
        spark, worked, str(tmp_path), catalog=f"{tmp_path}/catalog"
    )
    assert rows_of(first_df.filter("outcome != 'unchanged'"), "appid", "outcome") == [
        (9, "inserted")
    ]
    assert rows_of(
        second_df.filter("outcome = 'unchanged'").drop("outcome")
    ) == rows_of(first_df.drop("outcome"))
    rejected_df = store.read_table(spark, f"{tmp_path}/rejected_listings")
    assert rows_of(rejected_df, "status", "csv_text") == [
        ("bad_value", "Go,2,Zen,,1,1")
    ]


def test_strip_editions_reads_phrases_from_text_file(spark, worked, tmp_path):
    (tmp_path / "phrases.txt").write_text("Tin Pack\nGold Pack\n")
    stripped_df = catalog.strip_editions(
        spark, worked, phrases_file=f"{tmp_path}/phrases.txt"
    )
    assert rows_of(stripped_df.filter("appid = 5"), "name") == [
        ("Tiny Quest Gold Pack ",)
    ]


def test_edited_mapping_renames_columns_once_and_merges_collisions(
    spark, worked, tmp_path
):
    edited_mapping = {
        "racing": "space",
        "space": "SPACE",
        "boards": "board",
        "qqq": None,
    }
    (tmp_path / "edited.json").write_text(json.dumps(edited_mapping))
    tags.rename_tag_columns(
        spark, worked, str(tmp_path), mapping_file=f"{tmp_path}/edited.json"
    )
    lines = (
        next(tmp_path.glob("renamed_tag_votes.csv/*/*.csv")).read_text().splitlines()
    )
    assert lines == [
        "appid,space,SPACE,2.5d,a_&_b,board,qqq",
        "1,9,4,0,0,0,0",
        "4,0,0,2,1,7,0",
    ]


def test_features_are_reused_unless_incomplete_or_overwritten(spark, worked, tmp_path):
    with pytest.raises(store.NotBuiltError):
        datasets.feature_store(spark, None, str(tmp_path))
    initial_rows = rows_of(datasets.feature_store(spark, worked, str(tmp_path)))
    assert rows_of(datasets.feature_store(spark, None, str(tmp_path))) == initial_rows
    remove_success_marker(tmp_path / "features" / "text")
    assert rows_of(datasets.feature_store(spark, worked, str(tmp_path))) == initial_rows
    assert count_versions(tmp_path) == {
        "features/meta": 1,
        "features/text": 2,
        "manifest": 1,
    }
    assert (
        rows_of(datasets.feature_store(spark, worked, str(tmp_path), overwrite=True))
        == initial_rows
    )
    assert count_versions(tmp_path) == {
        "features/meta": 2,
        "features/text": 3,
        "manifest": 1,
    }


def test_index_configurations_are_built_and_overwritten_independently(
    spark, worked, tmp_path
):
    def build_index(**options) -> list[tuple]:
        return rows_of(
            similarity.similarity_index(
                spark, worked, str(tmp_path), descriptions=[False], **options
            )
        )

    initial_rows = build_index()
    remove_success_marker(tmp_path / "index" / "jaccard")
    assert build_index() == initial_rows
    assert get_rewritten_outputs(tmp_path) == {"index/jaccard"}
    build_index(metrics=["dot"], overwrite=True)
    assert get_rewritten_outputs(tmp_path) == {"index/jaccard", "index/dot"}
    build_index(metrics=["dot"], overwrite=True, overwrite_features=True)
    assert get_rewritten_outputs(tmp_path) == {
        "index/jaccard",
        "index/dot",
        "features/meta",
    }


def test_incremental_index_update_is_idempotent(spark, worked, tmp_path):
    first_df, second_df = (
        similarity.index_incremental_update(spark, worked, str(tmp_path), k=2)
        for _ in range(2)
    )
    assert rows_of(first_df.filter("appid = 1")) == [
        (1, 1, 2, 6, False),
        (1, 2, 9, 2, True),
    ]
    assert rows_of(second_df.drop("changed")) == rows_of(first_df.drop("changed"))
    assert count_versions(tmp_path) == {"index/dot": 2}


def test_restart_from_raw_files_reruns_only_incomplete_stages(spark, worked, tmp_path):
    first_rows = rows_of(
        end_to_end.recommend_from_raw_files(spark, worked, str(tmp_path))
    )
    incomplete_stages = {"content/features/text", "content/recommendations"}
    for stage in incomplete_stages:
        remove_success_marker(tmp_path / stage)
    assert (
        rows_of(end_to_end.recommend_from_raw_files(spark, worked, str(tmp_path)))
        == first_rows
    )
    assert get_rewritten_outputs(tmp_path) == incomplete_stages
    assert rows_of(store.read_table(spark, f"{tmp_path}/rating/unmatched_titles")) == [
        (2, "zzzzzz")
    ]


def test_restart_invalidates_stages_built_from_stale_catalog(spark, worked, tmp_path):
    end_to_end.recommend_from_raw_files(spark, worked, str(tmp_path))
    path = f"{tmp_path}/refreshed_catalog"
    store.write_table(
        store.read_table(spark, path).filter("appid != 2"),
        path,
        store.get_current_version(spark, path).label,
    )
    recommendations_df = end_to_end.recommend_from_raw_files(
        spark, worked, str(tmp_path)
    )
    assert {item_id for (item_id,) in rows_of(recommendations_df, "item_id")} == {
        3,
        4,
        7,
    }


def test_rerun_from_raw_files_processes_new_requests(spark, worked, tmp_path):
    updated_tables_dir = write_tables(
        tmp_path / "later",
        **make_example_tables()
        | {"title_requests": [(7, 7, day_timestamp(9), "moon farm")]},
    )
    end_to_end.recommend_from_raw_files(spark, worked, f"{tmp_path}/out")
    recommendations_df = end_to_end.recommend_from_raw_files(
        spark, updated_tables_dir, f"{tmp_path}/out"
    )
    assert set(rows_of(recommendations_df, "query_no", "query_id")) == {(7, 3)}
    assert not get_rewritten_outputs(tmp_path / "out") & {
        "refreshed_catalog",
        "content/features/text",
        "raw/games.csv",
    }


def test_replace_tags_applies_edited_mapping_to_catalog(spark, worked, tmp_path):
    (tmp_path / "edited.json").write_text(json.dumps({"racing": "Fast", "space": None}))
    retagged_df = tags.replace_tags(
        spark, worked, k=2, mapping_file=f"{tmp_path}/edited.json"
    )
    assert rows_of(retagged_df.filter("appid = 1"), "steamspy_tags") == [
        ("Fast;space",)
    ]


def test_retagging_uses_saved_mapping_before_and_after_edits(spark, worked, tmp_path):
    retagged_df = tags.retag_from_edited_mapping(spark, worked, str(tmp_path))
    assert rows_of(retagged_df.filter("appid IN (1, 2)")) == [
        (1, "Racing;Space;2.5d;a_&_b;Board", "Racing;Space;2.5D ;SPACE;Board", True),
        (2, "Racing;Space;Arcade", "Racing;Space;Arcade", False),
    ]
    generated_mapping, edited_mapping = (
        json.loads(path.read_text())
        for path in sorted(tmp_path.glob("tag_mapping.json/*/part-*"))
    )
    assert generated_mapping["2.5d"] is None and edited_mapping == generated_mapping | {
        "2.5d": "2.5D ",
        "a_&_b": "SPACE",
    }
    stored_df = store.read_table(spark, f"{tmp_path}/catalog")
    assert rows_of(stored_df, "appid", "steamspy_tags") == rows_of(
        retagged_df, "appid", "steamspy_tags"
    )
