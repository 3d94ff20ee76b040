"""Near-duplicate document clustering with min-max hashing.

Each permutation of the shingles yields two values, the minimum and the maximum, and each collides for two sets with
probability equal to their Jaccard similarity. This needs half as many permutations as MinHash and has slightly lower
variance (Ji et al., "Min-max hash for Jaccard similarity", 2013). Documents that agree on a whole band of values share
an LSH bucket.

Buckets are never expanded into all pairs, and never truncated:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared with the pivot, the bucket's lowest ID. This connects a cluster of near duplicates
   in linear time.
3. If a bucket's other members still span several components, a prefix filter (Xiao et al., "Efficient similarity
   joins for near duplicate detection", 2008) drops those that only share boilerplate. The remaining sets are compared
   by bucket in tiles of bounded size, which return at most one link per document.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamekin.kernels.arrays import concat_ranges
from gamekin.kernels.sparse import links_in_tile
from gamekin.llm.batches import (
    Words,
    sizes_to_offsets,
    lists,
    mix64,
    sliced_udf,
    struct_array,
    window_hashes,
)
from gamekin.metrics import JACCARD
from gamekin.operators.graph import connected_components
from gamekin.operators.joins import skew_aware_join
from gamekin.operators.stacking import union_all
from gamekin.operators.tiles import Kernel, with_constant_level, compare_by_key
from gamekin.sources.workspace import Staged, checkpoint, stage, checkpoint_to_parquet

# Approximate cost of joining a text to a pair and comparing it, relative to joining one ordinary row.
TEXT_COST = 200
LINKS_PER_TASK = 1_000_000
# Multiplier on the size estimate of shingle sets, since a tile holds several copies of them.
SET_COPIES = 4


@dataclass(frozen=True)
class MinMaxHash:
    """The similarity threshold and LSH parameters used to link near duplicates.

    Attributes:
        shingle_words: Words per shingle. A document with fewer words gets a single shingle containing all of them.
        min_percent: Minimum Jaccard similarity, as a percentage, for two sets to be linked.
        bands: Number of LSH bands. A document is assigned to one bucket per band.
        band_permutations: Permutations per band. A pair of similarity ``s`` shares no bucket with a probability of
            about ``(1 - s ** (2 * band_permutations)) ** bands``: by default 5e-6 at 0.75, and 5e-8 at 0.8.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_permutations: int = 2

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_permutations) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                f"Counts must be positive and the share between 1 and 100: {self}"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = Words.of(texts, lower=True)
        lengths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        hashes = window_hashes(
            words.hashes(),
            concat_ranges(words.bounds[:-1], counts),
            np.repeat(lengths, counts),
        )
        sorted_hashes = (
            np.sort(hashes[start:stop])
            for start, stop in pairwise(sizes_to_offsets(counts).tolist())
        )
        return [
            np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
            for values in sorted_hashes
        ]

    def extremes(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum and maximum hash under each permutation. Empty sets get zeros."""
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        values = np.concatenate(sets).astype(np.uint32)
        starts = sizes_to_offsets(sizes[sizes > 0])[:-1]
        signatures = np.zeros(
            (len(sets), self.bands * self.band_permutations, 2), np.uint64
        )
        for perm_idx in range(signatures.shape[1]):
            multiplier, increment = np.frombuffer(
                xxhash.xxh3_64_digest(b"permutation", perm_idx), "<u4"
            )
            permuted = values * (multiplier | np.uint32(1)) + increment
            signatures[sizes > 0, perm_idx, 0] = np.minimum.reduceat(permuted, starts)
            signatures[sizes > 0, perm_idx, 1] = np.maximum.reduceat(permuted, starts)
        return signatures

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, a 128-bit digest of its shingle set, and its bucket in each band."""
        sets = self.sets(texts)
        buckets = mix64(np.tile(np.arange(self.bands, dtype=np.uint64), len(sets)))
        for values in self.extremes(sets).reshape(len(buckets), -1).T:
            buckets = mix64(buckets ^ values)
        return struct_array(
            n_shingles=np.array([len(shingle_set) for shingle_set in sets]),
            digest=pa.array(
                [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets],
                pa.binary(),
            ),
            buckets=lists(
                np.arange(len(sets) + 1) * self.bands, buckets.view(np.int64)
            ),
        )

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return the shingle sets of the texts as an Arrow list array."""
        sets = self.sets(texts)
        return lists(
            sizes_to_offsets([len(shingle_set) for shingle_set in sets]),
            np.concatenate(sets).view(np.int64),
        )

    def linked(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Return whether the exact Jaccard similarity of each pair of texts meets the threshold."""
        pairs = list(zip(self.sets(left_texts), self.sets(right_texts), strict=True))
        intersection_sizes = np.array(
            [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
        )
        union_sizes = np.array([len(a) + len(b) for a, b in pairs]) - intersection_sizes
        return pa.array(
            (intersection_sizes > 0)
            & (100 * intersection_sizes >= self.min_percent * union_sizes)
        )


def group_near_duplicates(
    documents_df: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for each row.

    ``component_id`` is the lowest ``doc_id`` in the component, and that document is marked ``kept``. Texts are split
    on ASCII whitespace, and only A to Z are lowercased. Every link is verified against the full shingle sets.

    Null texts and texts without words are never linked. Neither are rows with a null ``doc_id``, which are kept and
    get a null component. Rows with the same ``doc_id`` are treated as copies of one document; if their texts differ,
    the maximum text is used for comparisons. Other columns are ignored, and empty input gives empty output.
    """
    documents_df = documents_df.select(F.col("doc_id").cast("long"), "text")
    sketch = sliced_udf(
        hasher.sketch, "struct<n_shingles: long, digest: binary, buckets: array<long>>"
    )("text")
    sketches_df = checkpoint_to_parquet(
        documents_df.select("doc_id", sketch.alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    by_digest = sketches_df.filter(is_linkable).groupBy("digest")
    deduped_df = checkpoint_to_parquet(
        by_digest.agg(F.min("doc_id").alias("id"), F.first("buckets").alias("buckets"))
    )

    components_df = _with_component_labels(
        deduped_df.select("digest", "id"),
        _find_components(deduped_df, documents_df, hasher),
    )
    doc_digests_df = sketches_df.select(
        "doc_id", "n_shingles", F.when(is_linkable, F.col("digest")).alias("digest")
    )
    component = F.coalesce("component", "doc_id")
    return skew_aware_join(
        doc_digests_df, components_df.select("digest", "component"), "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _find_components(
    deduped_df: DataFrame, documents_df: DataFrame, hasher: MinMaxHash
) -> Staged:
    """Return ``(id, component)`` for each distinct shingle set with at least one link."""
    exploded_df = deduped_df.select("id", F.explode("buckets").alias("bucket"))
    bucket_stats_df = exploded_df.groupBy("bucket").agg(
        F.min("id").alias("pivot"), F.count("*").alias("size")
    )
    members_df = checkpoint(
        skew_aware_join(
            exploded_df, bucket_stats_df.filter("size > 1").drop("size"), "bucket"
        ).filter("id != pivot")
    )
    candidate_ids_df = members_df.select(
        F.explode(F.array("id", "pivot")).alias("id")
    ).distinct()
    candidate_docs_df = skew_aware_join(
        documents_df.toDF("id", "text"), candidate_ids_df, "id"
    )
    texts = stage(candidate_docs_df.groupBy("id").agg(F.max("text").alias("text")))
    labels = _compute_connected_components(
        _verify_pairs(members_df.selectExpr("pivot AS a", "id AS b"), texts, hasher)
    )

    labeled_df = _with_component_labels(members_df, labels)
    mixed_buckets_df = (
        labeled_df.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    unresolved = stage(
        skew_aware_join(labeled_df, mixed_buckets_df, "bucket").select(
            "bucket", "id", "component"
        )
    )
    if not unresolved.rows:
        return labels
    cross_links = _find_cross_component_links(unresolved.frame, texts.frame, hasher)
    return (
        _compute_connected_components(cross_links, labels)
        if cross_links.rows
        else labels
    )


def _find_cross_component_links(
    members_df: DataFrame, texts_df: DataFrame, hasher: MinMaxHash
) -> Staged:
    """Return enough links ``(a, b)`` to merge the components linked within buckets of ``(bucket, id, component)``.

    Buckets with the same lowest ID are merged, so each set is shuffled to few tiles. The largest component of each
    merged bucket is left off the probe side, so members of a large cluster are never compared with each other.
    """
    member_texts_df = skew_aware_join(
        texts_df, members_df.select("id", "component").distinct(), "id"
    ).hint("rebalance")
    shingles = sliced_udf(hasher.shingles, "array<long>")("text").alias("features")
    sets_df = checkpoint(member_texts_df.select("id", "component", shingles))
    candidates = stage(_filter_link_candidates(sets_df, hasher))
    candidate_members_df = checkpoint(skew_aware_join(members_df, candidates, "id"))
    bucket_keys_df = candidate_members_df.groupBy("bucket").agg(
        F.min("id").alias("key")
    )
    keyed_df = checkpoint(
        skew_aware_join(candidate_members_df, bucket_keys_df, "bucket")
        .select("key", "id", "component")
        .distinct()
    )
    component_sizes_df = keyed_df.groupBy("key", "component").count()
    largest_df = component_sizes_df.groupBy("key").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    probes_df = checkpoint(
        skew_aware_join(keyed_df, largest_df, "key").filter("component != largest")
    )

    def stage_sets(ids_df: DataFrame) -> Staged:
        staged = stage(
            sets_df.join(ids_df.select("id").distinct(), "id").selectExpr(
                "id", "component AS group", "features"
            )
        )
        return staged._replace(bytes=SET_COPIES * staged.bytes)

    kernel = Kernel(
        partial(links_in_tile, metric=JACCARD, threshold=hasher.min_percent / 100),
        "a long, b long",
    )
    return stage(
        compare_by_key(
            stage_sets(probes_df),
            stage_sets(candidates.frame),
            with_constant_level(probes_df),
            with_constant_level(keyed_df),
            kernel,
        )
    )


def _filter_link_candidates(sets_df: DataFrame, hasher: MinMaxHash) -> DataFrame:
    """Prefix-filter ``(id, component, features)`` rows, returning each ``id`` that may link to another component.

    Only shingles that occur in several components can support such a link. With shingles ordered from rare to common,
    a pair is found at its first shared shingle, and its intersection is at most the number either side has remaining
    from that point. This gives an upper bound, ``reach``, on the size of a matching set. Rows are joined to
    per-shingle aggregates, which avoids a self-join.
    """
    sized_df = sets_df.withColumn("size", F.size("features").cast("long"))
    exploded_df = sized_df.select(
        "id", "component", "size", F.explode_outer("features").alias("shingle")
    )
    spans_components = (F.min("component") < F.max("component")).alias("crosses")
    shared_shingles_df = (
        exploded_df.groupBy("shingle")
        .agg(F.count("*").alias("holders"), spans_components)
        .filter("crosses")
        .drop("crosses")
    )

    min_percent = hasher.min_percent
    num_remaining = (
        F.row_number()
        .over(Window.partitionBy("id").orderBy(F.desc("holders"), "shingle"))
        .cast("long")
    )
    ranked_df = skew_aware_join(exploded_df, shared_shingles_df, "shingle").withColumn(
        "left", num_remaining
    )
    size_bound_expr = f"({100 + min_percent} * left - {min_percent} * size) DIV {min_percent} AS reach"
    prefixes_df = checkpoint(
        ranked_df.filter(f"100 * left >= {min_percent} * size").selectExpr(
            *exploded_df.columns, size_bound_expr
        )
    )

    def filter_compatible(df: DataFrame, other_df: DataFrame) -> DataFrame:
        aggregates = (
            F.min("component"),
            F.max("component"),
            F.min("size"),
            F.max("reach"),
        )
        shingle_stats_df = (
            other_df.groupBy("shingle")
            .agg(*aggregates)
            .toDF("shingle", "first", "last", "least_size", "most_reach")
        )
        is_compatible = "(first != component OR last != component) AND least_size <= reach AND size <= most_reach"
        return skew_aware_join(df, shingle_stats_df, "shingle").filter(is_compatible)

    # The smaller set of a linked pair always satisfies its own size bound.
    smaller_df = prefixes_df.filter("size <= reach")
    larger_df = checkpoint(
        filter_compatible(prefixes_df, smaller_df)
        .filter("least_size <= size")
        .select(*prefixes_df.columns)
    )
    return (
        larger_df.select("id")
        .union(filter_compatible(smaller_df, larger_df).select("id"))
        .distinct()
    )


def _verify_pairs(pairs_df: DataFrame, texts: Staged, hasher: MinMaxHash) -> Staged:
    """Return the distinct pairs ``(a, b)`` whose exact Jaccard similarity meets the threshold."""
    candidates = stage(pairs_df.distinct())
    if not candidates.rows:
        return candidates
    joined_df = candidates.frame
    for side in ("b", "a"):
        side_texts = texts.derive(
            texts.frame.selectExpr(f"id AS {side}", f"text AS {side}_text")
        )
        joined_df = skew_aware_join(joined_df, side_texts, side, row_cost=TEXT_COST)
    return stage(
        joined_df.filter(
            sliced_udf(hasher.linked, "boolean")("a_text", "b_text")
        ).select("a", "b")
    )


def _compute_connected_components(*links: Staged) -> Staged:
    """Compute components on coalesced links. Larger partitions contract more links locally, saving graph passes."""
    num_partitions = sum(part.rows for part in links) // LINKS_PER_TASK + 1
    return stage(
        connected_components(
            union_all([part.frame.toDF("a", "b") for part in links]).coalesce(
                num_partitions
            )
        )
    )


def _with_component_labels(df: DataFrame, labels: Staged) -> DataFrame:
    return skew_aware_join(df, labels, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
