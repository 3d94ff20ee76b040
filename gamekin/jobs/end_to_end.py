"""End-to-end pipeline from raw files to recommendations."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gamekin.concurrency import run_concurrently, map_concurrently
from gamekin.jobs.common import resolve_output_dir, refreshed_catalog
from gamekin.metrics import DOT
from gamekin.operators.stacking import union_with_label
from gamekin.plans import recommend
from gamekin.plans.datasets import content_dataset, rating_dataset
from gamekin.plans.features import Corpus
from gamekin.plans.similarity import (
    DEFAULT_NUM_NEIGHBORS,
    content_neighbors,
    rating_neighbors,
)
from gamekin.sources import store
from gamekin.sources.raw_files import export_raw_files
from gamekin.sources.tables import InputTables


def recommend_from_raw_files(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    *,
    raw_dir: str | None = None,
    k: int = DEFAULT_NUM_NEIGHBORS,
    overwrite: bool = False,
) -> DataFrame:
    """Refresh the catalog, build the datasets and features, and recommend by content and by rating for each request.

    ``raw_dir`` contains the catalog, descriptions and tag votes as CSV, the tag fixes as JSON and the phrases as text.
    If omitted, they are first exported from the tables to ``raw``. Writes ``refreshed_catalog`` and, under ``content``
    and ``rating``, each method's ``dataset``, ``matches``, ``unmatched_titles`` and ``recommendations``. A restart
    reruns only the stages that are incomplete or whose inputs have changed, unless ``overwrite`` is set.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    if not raw_dir:
        export_raw_files(
            InputTables(spark, tables_dir), f"{output_dir}/raw", overwrite=overwrite
        )
    tables = InputTables(spark, raw_dir or f"{output_dir}/raw", tables_dir)

    requests = tables.requests.select("query_no", "title")
    catalog_path = f"{output_dir}/refreshed_catalog"
    refresh_inputs = (
        tables.games,
        tables.responses,
        tables.tag_votes,
        tables.tag_fixes,
        tables.edition_phrases,
    )
    refresh_fingerprint, text_fingerprint, requests_suffix = run_concurrently(
        spark,
        lambda: store.fingerprint_tables(*refresh_inputs),
        lambda: store.fingerprint_tables(
            tables.descriptions, settings=tables.stop_words
        ),
        lambda: f"-{store.fingerprint_tables(requests)}",
    )
    catalog = store.materialize(
        spark,
        catalog_path,
        lambda: refreshed_catalog(tables)[0],
        label=refresh_fingerprint,
        overwrite=overwrite,
    )
    # Label downstream stages with the catalog version and input fingerprints, so a restart never mixes two runs.
    lineage_label = f"catalog{store.get_current_version(spark, catalog_path).number}-{text_fingerprint}"

    def materialize_stage(
        name: str, build: Callable[[], DataFrame], suffix: str = ""
    ) -> DataFrame:
        return store.materialize(
            spark, f"{output_dir}/{name}", build, label=lineage_label + suffix
        )

    names = catalog.selectExpr("appid", "nullif(name, '') AS name")

    def match_requests(method: str, dataset: DataFrame) -> DataFrame:
        matches = materialize_stage(
            f"{method}/matches",
            lambda: recommend.match_titles(
                requests, recommend.title_candidates(dataset)
            ),
            requests_suffix,
        )
        materialize_stage(
            f"{method}/unmatched_titles",
            lambda: recommend.unmatched_requests(matches),
            requests_suffix,
        )
        return matches

    def recommend_by_content() -> DataFrame:
        dataset = materialize_stage(
            "content/dataset",
            lambda: content_dataset(catalog, tables.descriptions, tables.stop_words),
        )
        corpus = Corpus(
            dataset, f"{output_dir}/content/features", identify=lambda: lineage_label
        )
        matches, _ = run_concurrently(
            spark, lambda: match_requests("content", dataset), corpus.features
        )
        neighbors = content_neighbors(
            corpus, DOT, True, k, of=recommend.matched_game_ids(matches)
        )
        return recommend.build_recommendations(matches, neighbors, names)

    def recommend_by_rating() -> DataFrame:
        dataset = materialize_stage("rating/dataset", lambda: rating_dataset(catalog))
        matches = match_requests("rating", dataset)
        return recommend.build_recommendations(
            matches,
            rating_neighbors(dataset, k, of=recommend.matched_game_ids(matches)),
            names,
        )

    methods = {"content": recommend_by_content, "rating": recommend_by_rating}
    result_suffix = f"{requests_suffix}-top{k}"
    results = map_concurrently(
        spark,
        methods,
        lambda name: materialize_stage(
            f"{name}/recommendations", methods[name], result_suffix
        ),
    )
    return union_with_label("method", results).drop("title", "matched_name")
