"""Build game feature vectors from metadata term counts and description TF-IDF weights."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamekin.concurrency import run_concurrently, map_concurrently, once
from gamekin.functions.text import run_lengths, terms
from gamekin.limits import Limits, parallelism
from gamekin.operators.joins import skew_aware_join, select_broadcastable_rows
from gamekin.operators.stacking import union_with_label
from gamekin.operators.vectors import pack_concatenated_vectors
from gamekin.sources import store
from gamekin.sources.workspace import Staged, checkpoint, stage

META, TEXT = "meta", "text"
BLOCKS = (META, TEXT)


def get_feature_blocks(with_description: bool) -> tuple[str, ...]:
    """Return the feature blocks to use: metadata and, optionally, description text."""
    return BLOCKS if with_description else (META,)


def feature_name(block: Column) -> Column:
    """Build the ``feature`` key as a struct of the block and the ``term`` column."""
    return F.struct(block, "term").alias("feature")


def term_bags(games: DataFrame, text_column: str) -> DataFrame:
    """Convert cleaned text to a bag of words: ``(appid, bag)``, holding each distinct term and its count."""
    sorted_terms = games.select(
        "appid", F.sort_array(terms(text_column)).alias("terms")
    )
    return sorted_terms.select("appid", run_lengths(F.col("terms")).alias("bag"))


def term_counts(bags: DataFrame) -> DataFrame:
    """Explode the output of ``term_bags`` into ``(appid, term, term_count)`` rows."""
    # With plain inline, Spark would add a non-empty filter that evaluates each bag two more times.
    return bags.select("appid", F.inline_outer("bag")).filter(F.col("term").isNotNull())


def term_frequencies(counts: DataFrame) -> DataFrame:
    """Return each term's document frequency (``game_count``) and total occurrences."""
    return counts.groupBy("term").agg(
        F.count("*").alias("game_count"), F.sum("term_count").alias("occurrences")
    )


def smoothed_idf(num_games: int) -> Column:
    """Compute the IDF from ``game_count``, smoothed so that a term found in every document has a nonzero weight."""
    return F.ln((1 + num_games) / (1 + F.col("game_count"))) + 1


def tfidf(bags: Staged, idf_table: Staged) -> DataFrame:
    """Return L2-normalized TF-IDF weights as ``(appid, term, weight)``. Out-of-vocabulary terms are dropped.

    The ``term_bags`` are shuffled before being exploded, and the IDF values of common terms are broadcast. Only the
    few occurrences of rare terms are shuffled for a join with the full vocabulary.
    """
    spark = bags.frame.sparkSession
    common_terms = select_broadcastable_rows(idf_table, "idf")
    all_bags = bags.frame.withColumn("rare_idf", F.lit(None).cast("double"))
    if common_terms.rows < idf_table.rows:
        rare_counts = checkpoint(
            term_counts(bags.frame).join(
                F.broadcast(common_terms.frame), "term", "left_anti"
            )
        )
        singleton_bag = F.array(F.struct("term", "term_count"))
        all_bags = all_bags.union(
            skew_aware_join(rare_counts, idf_table, "term").select(
                "appid", singleton_bag, "idf"
            )
        )
    # Exploding the bags increases the data size, so only let Spark coalesce partitions for small tables.
    num_tasks = bags.bytes // Limits.of(spark).block_bytes
    partition_args = (
        [max(num_tasks, parallelism(spark))]
        if num_tasks > spark.sparkContext.defaultParallelism
        else []
    )
    counts = all_bags.repartition(*partition_args, "appid").select(
        "appid", "rare_idf", F.inline_outer("bag")
    )
    raw_weight = F.col("term_count") * F.coalesce("idf", "rare_idf")
    in_vocabulary = counts.join(F.broadcast(common_terms.frame), "term", "left").filter(
        raw_weight.isNotNull()
    )
    # Sum in a fixed order so that identical texts get bit-identical weights and searches detect them as duplicates.
    game_window = (
        Window.partitionBy("appid")
        .orderBy("term")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    weight = raw_weight / F.sqrt(F.sum(raw_weight * raw_weight).over(game_window))
    return in_vocabulary.select("appid", "term", weight.alias("weight"))


def load_features(
    spark: SparkSession, folder: str, blocks: Sequence[str] = BLOCKS
) -> DataFrame:
    """Load the features that a ``Corpus`` stored in ``folder``. Fails if a block was not fully written."""
    return _union_feature_blocks(
        {block: store.read_table(spark, f"{folder}/{block}") for block in blocks}
    )


class Corpus:
    """The games of a content dataset and their features, computed lazily and cached.

    Args:
        dataset: A DataFrame, or a factory that builds it in the ``spark`` session and is only called when needed.
        folder: Where to store the feature blocks. Existing blocks are reused unless ``overwrite`` is set.
        identify: Returns a fingerprint of the dataset's inputs, which is cheaper than fingerprinting the dataset.
    """

    def __init__(
        self,
        dataset: DataFrame | Callable[[], DataFrame],
        folder: str | None = None,
        *,
        identify: Callable[[], str] | None = None,
        overwrite: bool = False,
        spark: SparkSession | None = None,
    ):
        self.spark = spark or dataset.sparkSession
        self.source = dataset
        self.folder = folder
        self.identify = identify
        self.overwrite = overwrite

    @property
    @once
    def dataset(self) -> DataFrame:
        """The content dataset."""
        return self.source if isinstance(self.source, DataFrame) else self.source()

    @property
    @once
    def version(self) -> str:
        """The version label of all tables stored for this dataset. Tables with a different label are never reused."""
        return (
            self.identify() if self.identify else store.fingerprint_tables(self.dataset)
        )

    @property
    @once
    def games(self) -> DataFrame:
        """``(appid, name, recommendation_info)``. Jobs that use only these never clean a description."""
        return checkpoint(self.dataset.select("appid", "name", "recommendation_info"))

    @property
    def names(self) -> DataFrame:
        """Game names as ``(appid, name)``."""
        return self.games.select("appid", "name")

    @property
    def ids(self) -> DataFrame:
        """Game IDs, aliased to the ``id`` column that the operators expect."""
        return self.games.select(F.col("appid").alias("id"))

    @property
    @once
    def description_bags(self) -> Staged:
        """The ``term_bags`` of all descriptions, including empty ones."""
        return stage(term_bags(self.dataset, "about_the_game"))

    def counts(self, block: str) -> DataFrame:
        """Return ``(appid, term, term_count)`` for one block."""
        bags = (
            term_bags(self.games, "recommendation_info")
            if block == META
            else self.description_bags.frame
        )
        return term_counts(bags)

    def vocabulary(self, block: str) -> DataFrame:
        """Return ``(term, game_count, occurrences, idf)`` for one block. Metadata is unweighted (null ``idf``)."""
        idf = (
            F.lit(None).cast("double")
            if block == META
            else smoothed_idf(self.description_bags.rows)
        )
        return term_frequencies(self.counts(block)).withColumn("idf", idf)

    @property
    @once
    def rarities(self) -> Staged:
        """The ``(term, idf)`` lookup table for the descriptions."""
        return stage(self.vocabulary(TEXT).select("term", "idf"))

    @once
    def weights(self, block: str) -> DataFrame:
        """Return ``(appid, term, weight)`` for one block."""

        def compute_weights() -> DataFrame:
            if block == TEXT:
                return tfidf(self.description_bags, self.rarities)
            return self.counts(META).select(
                "appid", "term", F.col("term_count").cast("double").alias("weight")
            )

        if not self.folder:
            return compute_weights()
        path = f"{self.folder}/{block}"
        return store.materialize(
            self.spark,
            path,
            compute_weights,
            label=self.version,
            overwrite=self.overwrite,
        )

    def features(self, blocks: Sequence[str] = BLOCKS) -> DataFrame:
        """Return ``(appid, block, term, weight)`` without rescaling. A term is a separate feature in each block."""
        return _union_feature_blocks(map_concurrently(self.spark, blocks, self.weights))

    @once
    def vectors(self, blocks: tuple[str, ...]) -> DataFrame:
        """Return a vector table with one row per game. Searches use the first block for routing."""
        weight_loaders = (partial(self.weights, block) for block in blocks)
        ids, *tables = run_concurrently(self.spark, lambda: self.ids, *weight_loaders)
        entries = (
            table.select(
                F.col("appid").alias("id"), feature_name(F.lit(block)), "weight"
            )
            for block, table in zip(blocks, tables, strict=True)
        )
        return pack_concatenated_vectors(ids, *entries)


def _union_feature_blocks(blocks: dict[str, DataFrame]) -> DataFrame:
    return union_with_label("block", blocks).select("appid", "block", "term", "weight")
