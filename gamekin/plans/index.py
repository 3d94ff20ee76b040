"""Precompute and store each game's nearest neighbors so that title queries are simple lookups."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamekin.concurrency import map_concurrently, once
from gamekin.metrics import Metric, get_metric
from gamekin.operators.joins import skew_aware_join, size_aware_join
from gamekin.operators.neighbors import find_nearest_neighbors, find_nearest_by_metric
from gamekin.operators.search import top_k_neighbors, digest
from gamekin.operators.stacking import union_all
from gamekin.plans.features import Corpus, get_feature_blocks
from gamekin.plans.similarity import DEFAULT_NUM_NEIGHBORS, to_neighbor_lists
from gamekin.sources import store
from gamekin.sources.workspace import Staged, checkpoint, stage

INDEX_METRICS = ("dot", "euclidean", "jaccard")
_LIST_COLUMNS = ("appid", "rank", "neighbor_id", "score")


class SimilaritySetting(NamedTuple):
    """The metric and feature set used to compare games."""

    metric: Metric
    with_description: bool

    @property
    def label(self) -> str:
        return self.metric.name + ("_description" if self.with_description else "")


def build_settings(
    metrics: Sequence[str] = INDEX_METRICS,
    description_flags: Sequence[bool] = (False, True),
) -> list[SimilaritySetting]:
    """Return every combination of the given metrics and description flags. Fails on an unknown metric name."""
    return [
        SimilaritySetting(get_metric(name), flag)
        for flag, name in product(description_flags, dict.fromkeys(metrics))
    ]


class SimilarityIndex:
    """A folder with one table of neighbor lists per setting. Each is built, replaced and read independently.

    Each list also stores a fingerprint of its game's vector, which incremental updates use to detect changes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def build(
        self,
        corpus: Corpus,
        settings: Sequence[SimilaritySetting],
        k: int = DEFAULT_NUM_NEIGHBORS,
        *,
        overwrite: bool = False,
    ) -> None:
        """Build and store a table for each setting, skipping up-to-date ones unless ``overwrite`` is set."""
        pending = [
            setting
            for setting in settings
            if overwrite or not self.holds(corpus.version, setting, k)
        ]

        def build_feature_set(with_description: bool) -> None:
            selected = [
                setting
                for setting in pending
                if setting.with_description == with_description
            ]
            vectors = corpus.vectors(get_feature_blocks(with_description))
            neighbors = dict(
                zip(
                    selected,
                    find_nearest_by_metric(
                        vectors, [metric for metric, _ in selected], k
                    ),
                    strict=True,
                )
            )
            map_concurrently(
                self.spark,
                selected,
                lambda setting: self._write(corpus, setting, neighbors[setting], k),
            )

        map_concurrently(
            self.spark,
            (setting.with_description for setting in pending),
            build_feature_set,
        )

    @once
    def names(self, corpus: Corpus) -> DataFrame:
        """Return ``(appid, name)`` for the indexed games, materialized so title matching need not read the inputs."""
        return store.materialize(
            self.spark,
            f"{self.folder}/names",
            lambda: corpus.names,
            label=corpus.version,
        )

    def depth(self, setting: SimilaritySetting) -> int:
        """Return the ``k`` that a setting was built with, or 0 if it has not been built."""
        return self._built(setting)[0]

    def holds(self, version: str, setting: SimilaritySetting, k: int) -> bool:
        """Return whether a setting was built for this corpus version and for at least ``k`` neighbors."""
        stored_k, stored_version = self._built(setting)
        return stored_k >= k and stored_version == version

    def require(
        self, version: str, settings: Sequence[SimilaritySetting], k: int
    ) -> None:
        """Raise ``NotBuiltError`` unless every setting was built for this version and at least ``k`` neighbors."""
        if missing := ", ".join(
            setting.label for setting in settings if not self.holds(version, setting, k)
        ):
            raise store.NotBuiltError(
                f"{self.folder} has no lists of {k} games of this catalog for {missing}"
            )

    def lists(
        self, setting: SimilaritySetting, k: int = DEFAULT_NUM_NEIGHBORS
    ) -> DataFrame:
        """Read one setting's ``(appid, rank, neighbor_id, score)``. Fails unless it was built for at least ``k``."""
        if self.depth(setting) < k:
            raise store.NotBuiltError(
                f"{self.folder} has no lists of {k} games for {setting.label}; build them first"
            )
        return (
            store.read_table(self.spark, self._path(setting))
            .filter(F.col("rank") <= k)
            .select(*_LIST_COLUMNS)
        )

    def read(
        self, settings: Sequence[SimilaritySetting], k: int = DEFAULT_NUM_NEIGHBORS
    ) -> DataFrame:
        """Union the neighbor lists of the given settings, prepending ``metric`` and ``with_description`` columns."""
        return union_all(
            self.lists(setting, k).select(
                F.lit(setting.metric.name).alias("metric"),
                F.lit(setting.with_description).alias("with_description"),
                "*",
            )
            for setting in settings
        )

    def update(self, corpus: Corpus, setting: SimilaritySetting) -> None:
        """Incrementally update a stored setting, producing the same result as a full rebuild on ``corpus``.

        Unchanged games are compared only with new and changed games. A full search is needed only for the new and
        changed games themselves, and for lists that lost more neighbors than they gained.
        """
        existing = store.read_table(self.spark, self._path(setting)).withColumnRenamed(
            "appid", "id"
        )
        k, metric = self.depth(setting), setting.metric
        vectors = corpus.vectors(get_feature_blocks(setting.with_description))
        old_fingerprints = existing.filter("rank = 1").select(
            "id", F.col("fingerprint").alias("before")
        )
        fingerprint_pairs = old_fingerprints.join(
            self._fingerprints(corpus, setting.with_description).frame, "id", "full"
        )
        changed_ids = stage(
            fingerprint_pairs.filter("NOT before <=> fingerprint").select("id")
        )
        if not changed_ids.rows:
            return

        stale_flags = changed_ids.derive(
            changed_ids.frame.selectExpr("id AS neighbor_id", "true AS stale")
        )
        retained_lists = size_aware_join(
            existing.drop("fingerprint"), changed_ids, "id", "left_anti"
        )
        valid_neighbors = (
            skew_aware_join(retained_lists, stale_flags, "neighbor_id", "left")
            .filter("stale IS NULL")
            .drop("stale")
        )
        unchanged_vectors, changed_vectors = (
            size_aware_join(vectors, changed_ids, "id", how)
            for how in ("left_anti", "left_semi")
        )
        candidates = find_nearest_neighbors(
            unchanged_vectors, changed_vectors, metric, k, itself="keep"
        )
        merged = top_k_neighbors(
            valid_neighbors.unionByName(candidates).drop("rank"), k, metric.sign
        )

        # Unchanged games outside an old list rank after its k-th entry, so results up to that cutoff are exact.
        sort_key = F.struct(
            (-metric.sign * F.col("score")).alias("cost"), "neighbor_id"
        )
        cutoffs = retained_lists.filter(F.col("rank") == k).select(
            "id", sort_key.alias("last_place")
        )
        exact_count = F.count_if(sort_key <= F.col("last_place")).over(
            Window.partitionBy("id")
        )
        with_cutoffs = merged.join(cutoffs, "id", "left").withColumn(
            "certain", exact_count
        )
        complete_lists = checkpoint(
            with_cutoffs.filter(f"last_place IS NULL OR certain = {k}").drop(
                "last_place", "certain"
            )
        )

        missing_ids = vectors.select("id").join(
            complete_lists.filter("rank = 1"), "id", "left_anti"
        )
        query_vectors = size_aware_join(vectors, missing_ids, "id", "left_semi")
        self._write(
            corpus,
            setting,
            complete_lists.unionByName(
                find_nearest_neighbors(query_vectors, vectors, metric, k)
            ),
            k,
        )

    def _write(
        self, corpus: Corpus, setting: SimilaritySetting, neighbors: DataFrame, k: int
    ) -> None:
        neighbor_lists = to_neighbor_lists(
            size_aware_join(
                neighbors, self._fingerprints(corpus, setting.with_description), "id"
            )
        )
        # Sort the files so that lookups of a few games can skip unrelated data pages.
        sorted_lists = neighbor_lists.select(
            *_LIST_COLUMNS, "fingerprint"
        ).sortWithinPartitions("appid", "rank")
        store.write_table(sorted_lists, self._path(setting), f"top{k}-{corpus.version}")

    @once
    def _fingerprints(self, corpus: Corpus, with_description: bool) -> Staged:
        vectors = corpus.vectors(get_feature_blocks(with_description))
        return stage(vectors.select("id", digest(vectors)["high"].alias("fingerprint")))

    def _built(self, setting: SimilaritySetting) -> tuple[int, str]:
        stored = store.get_current_version(self.spark, self._path(setting))
        stored_k, _, version = (
            (stored.label if stored else "top0").removeprefix("top").partition("-")
        )
        return int(stored_k), version

    def _path(self, setting: SimilaritySetting) -> str:
        return f"{self.folder}/{setting.label}"


def mark_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add a ``changed`` flag to ``after``, false where ``before`` has the same neighbor and score at that rank."""
    entry = F.struct("neighbor_id", "score")
    joined = after.join(
        before.select("appid", "rank", entry.alias("earlier")),
        ["appid", "rank"],
        "left",
    )
    return joined.select(
        *_LIST_COLUMNS, (~entry.eqNullSafe(F.col("earlier"))).alias("changed")
    )


def with_old_ranks(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add each neighbor's ``old_rank`` to ``after``, a ``SimilarityIndex.read`` result. Shuffles one row per list."""
    join_keys = ["metric", "with_description", "appid"]

    def group_neighbors(index: DataFrame, *fields: str) -> DataFrame:
        entries = F.collect_list(F.struct("rank", "neighbor_id", *fields))
        return index.groupBy(*join_keys).agg(entries.alias("entries"))

    joined = group_neighbors(after, "score").join(
        group_neighbors(before).toDF(*join_keys, "old"), join_keys, "left"
    )
    exploded = joined.selectExpr(
        *join_keys,
        "old.neighbor_id AS old_ids",
        "old.rank AS old_ranks",
        "inline(entries)",
    )
    return exploded.selectExpr(
        *after.columns,
        "get(old_ranks, int(array_position(old_ids, neighbor_id)) - 1) AS old_rank",
    )
