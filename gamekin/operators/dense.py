"""Nearest-neighbor search over dense ``(id, vector)`` tables. Only vectors of the same dimension are compared.

Vectors are partitioned into the cells of a ``PivotTree``. A query probes its own cell and then every cell that could
contain a closer item (exact), or a fixed number of the nearest cells (approximate). No pair is compared twice.

Each probe shuffles a copy of the query. Uniformly distributed vectors would probe a large fraction of the cells, so
they fall back to searching materialized blocks in waves.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamekin import effort
from gamekin.concurrency import run_concurrently
from gamekin.kernels import dense
from gamekin.limits import Limits
from gamekin.metrics import COSINE, EUCLIDEAN, get_metric
from gamekin.operators.joins import size_aware_join
from gamekin.operators.pivots import PivotTree
from gamekin.operators.search import (
    NEIGHBOR_SCHEMA,
    calibration_sample,
    top_k_neighbors,
    get_score_thresholds,
    rank_neighbors,
    recall_with_margin,
)
from gamekin.operators.tiles import (
    Kernel,
    block_rows,
    compare_directly,
    compare_in_groups,
    should_route_by_signature,
)
from gamekin.operators.waves import (
    split_into_blocks,
    block_distance_for_recall,
    search_in_waves,
)
from gamekin.sources.workspace import Staged, checkpoint, stage

METRICS = ("euclidean", "cosine")
# Approximate cost of routing one vector, measured in signatures.
SIGNATURES_PER_VECTOR = 3
# Queries are shuffled to their cells if the mean probe count is within this number or this fraction of all cells.
FEW_VISITS, VISITED_SHARE = 8, 1 / 8


def knn_join(queries: DataFrame, items: DataFrame, metric: str, k: int) -> DataFrame:
    """Return each query's exact ``k`` nearest items, excluding itself, as ``(id, rank, neighbor_id, score)``.

    The score is the Euclidean or cosine distance (1 - cosine), rounded half up to six decimals. A zero vector has
    cosine distance 1 to every vector. Null, empty and non-finite vectors are ignored.
    """
    on_sphere = get_metric(metric, METRICS) is COSINE
    vectors_df = _prepare_vectors(items, on_sphere)
    search = partial(_exact_search, on_sphere=on_sphere, are_items=queries is items)
    return rank_neighbors(
        vectors_df if queries is items else _prepare_vectors(queries, on_sphere),
        vectors_df,
        k,
        search,
        sign=-1,
    )


def approximate_knn_join(items: DataFrame, k: int, recall: float = 0.9) -> DataFrame:
    """Approximate the Euclidean ``knn_join`` of a table with itself at the target ``recall``.

    The number of cells probed per query is calibrated against the exact neighbors of a sample.
    """

    def search(queries: Staged, candidates: Staged, depth: int) -> DataFrame:
        rows_per_cell = min(
            2 * math.isqrt(candidates.rows), Limits.of(items.sparkSession).pack_rows
        )
        sample = calibration_sample(queries)
        kernel = _make_kernel(False, depth)
        tree, ground_truth_df = run_concurrently(
            items.sparkSession,
            lambda: PivotTree(candidates, rows_per_cell),
            lambda: checkpoint(
                top_k_neighbors(
                    compare_directly(sample, candidates, kernel), depth, sign=-1
                )
            ),
        )

        def find_cells_to_probe(
            query_side: Staged, beam_width: int | None
        ) -> DataFrame:
            unbounded_queries = query_side.derive(
                query_side.frame.withColumn("reach", F.lit(None).cast("double"))
            )
            return tree.cells_in_reach(unbounded_queries, depth, beam_width)

        neighbor_cells_df = tree.members.frame.selectExpr("id AS neighbor_id", "group")
        required_cells_df = neighbor_cells_df.join(
            F.broadcast(ground_truth_df.filter("id != neighbor_id")), "neighbor_id"
        )
        cell_rank = F.row_number().over(
            Window.partitionBy("id").orderBy("distance", "group")
        )
        cell_ranks_df = (
            find_cells_to_probe(sample, None)
            .withColumn("place", cell_rank)
            .join(F.broadcast(required_cells_df), ["id", "group"])
        )
        beam_width = math.ceil(
            cell_ranks_df.agg(
                F.percentile("place", recall_with_margin(recall))
            ).first()[0]
            or 1
        )
        if candidates.rows > block_rows(candidates) and _exceeds_visit_limit(
            beam_width, tree
        ):
            blocks = _assign_blocks(tree)
            return _search_in_waves(
                None,
                candidates,
                blocks,
                False,
                depth,
                block_distance_for_recall(*blocks, ground_truth_df, recall),
            )
        return compare_in_groups(
            queries,
            stage(find_cells_to_probe(queries, beam_width).select("id", "group")),
            tree.members,
            kernel,
        )

    vectors_df = _prepare_vectors(items, on_sphere=False)
    return rank_neighbors(vectors_df, vectors_df, k, search, sign=-1)


def _prepare_vectors(vectors_df: DataFrame, on_sphere: bool) -> DataFrame:
    """Cast vectors to double, drop null, empty and non-finite ones, and L2-normalize if ``on_sphere``."""
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid_df = vectors_df.select("id", F.col("vector").cast("array<double>")).filter(
        (F.size("vector") > 0) & is_finite
    )
    if not on_sphere:
        return valid_df
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    normalized = F.transform(
        "vector", lambda x: F.coalesce(F.try_divide(x, "norm"), F.lit(0.0))
    )
    return valid_df.withColumn("norm", F.explode(F.array(norm))).select(
        "id", normalized.alias("vector")
    )


def _exact_search(
    queries: Staged, items: Staged, depth: int, on_sphere: bool, are_items: bool
) -> DataFrame:
    kernel = _make_kernel(on_sphere, depth)
    if not should_route_by_signature(
        queries, items, SIGNATURES_PER_VECTOR * (queries.rows + items.rows)
    ):
        return compare_directly(queries, items, kernel)

    tree = PivotTree(items, block_rows(items))
    initial_cells = (
        tree.members.frame.join(queries.frame, "id", "left_semi")
        if are_items
        else tree.homes(queries)
    )
    initial_cells = stage(initial_cells.select("id", "group"))
    top_k_df = checkpoint(
        top_k_neighbors(
            compare_in_groups(queries, initial_cells, tree.members, kernel),
            depth,
            sign=-1,
        )
    )

    queries_with_thresholds = queries.derive(
        checkpoint(
            size_aware_join(
                queries.frame, get_score_thresholds(top_k_df, depth), "id", "left"
            )
        )
    )

    def find_cells_to_probe(query_side: Staged) -> DataFrame:
        # Unit or zero vectors at cosine distance d are within Euclidean distance sqrt(2 d).
        padded_threshold = F.col("floor") + 1e-6
        bounded_queries = query_side.derive(
            query_side.frame.withColumn(
                "reach", F.sqrt(2 * padded_threshold) if on_sphere else padded_threshold
            )
        )
        # Zero vectors rank closer by Euclidean than by cosine distance, so the radius must also cover enough nonzero ones.
        return tree.cells_in_reach(
            bounded_queries, 2 * depth if on_sphere else depth
        ).select("id", "group")

    sample = calibration_sample(queries_with_thresholds)
    if _exceeds_visit_limit(
        find_cells_to_probe(sample).count() / max(sample.rows, 1), tree
    ):
        return _search_in_waves(
            None if are_items else queries,
            items,
            _assign_blocks(tree),
            on_sphere,
            depth,
        )
    remaining_cells = stage(
        find_cells_to_probe(queries_with_thresholds).join(
            initial_cells.frame.hint("merge"), ["id", "group"], "left_anti"
        )
    )
    return top_k_df.drop("rank").unionByName(
        compare_in_groups(
            queries_with_thresholds, remaining_cells, tree.members, kernel
        )
    )


def _exceeds_visit_limit(cells_per_query: float, tree: PivotTree) -> bool:
    leaf_counts = (level.frame.filter("leaf").count() for level in tree.levels)
    return cells_per_query > FEW_VISITS and cells_per_query > VISITED_SHARE * sum(
        leaf_counts
    )


def _assign_blocks(tree: PivotTree) -> tuple[DataFrame, int]:
    """Assign items to blocks in cell order for ``search_in_waves``. Return the assignments and the block count."""
    members_df = tree.members.frame.select(
        "id", "group", F.lit(True).alias("is_item"), _block_capacity(tree.members)
    )
    assignments_df, num_blocks = split_into_blocks(
        members_df, ["group", "id"], F.col("room")
    )
    return assignments_df.drop("group"), num_blocks


def _block_capacity(side: Staged) -> Column:
    return F.lit(
        Limits.of(side.frame.sparkSession).block_bytes // block_rows(side)
    ).alias("room")


def _search_in_waves(
    queries: Staged | None,
    items: Staged,
    blocks: tuple[DataFrame, int],
    on_sphere: bool,
    depth: int,
    max_block_distance: int | None = None,
) -> DataFrame:
    assignments_df, num_blocks = blocks
    if queries:
        initial_block = F.pmod(F.xxhash64("id"), F.lit(num_blocks)).alias("block")
        assignments_df = assignments_df.unionByName(
            queries.frame.select(
                "id",
                F.lit(False).alias("is_item"),
                _block_capacity(queries),
                initial_block,
            )
        )
    ranking = dense.DenseRanking(
        (COSINE if on_sphere else EUCLIDEAN,), depth, None, effort.make_work_counter()
    )
    neighbors_df = search_in_waves(
        queries, items, assignments_df, num_blocks, ranking, max_block_distance
    )
    return neighbors_df.select(
        "id", "neighbor_id", (F.abs("closeness") / 1e6).alias("score")
    )


def _make_kernel(on_sphere: bool, depth: int) -> Kernel:
    return Kernel(
        partial(dense.nearest_in_tile, on_sphere=on_sphere, k=depth), NEIGHBOR_SCHEMA
    )
