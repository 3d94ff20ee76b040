"""A pivot tree that partitions dense vectors into leaf cells of bounded size, stored as one table per level.

Each node splits its vectors among a few dozen pivots, fitted on a sample of that node, and records their covering
radii (Ciaccia, Patella and Zezula, "M-tree", 1997). Construction and search both descend one level at a time, and a
task loads only the children of the nodes it processes, so the tree can grow to any size.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekin.kernels import dense
from gamekin.operators.joins import skew_aware_join, size_aware_join
from gamekin.operators.ranking import top_k
from gamekin.operators.stacking import union_all
from gamekin.operators.tiles import Kernel, compare_in_groups
from gamekin.sources.workspace import Staged, checkpoint, stage, checkpoint_to_parquet

MAX_CHILDREN = 48
SAMPLE_ROWS = 20 * MAX_CHILDREN

_ASSIGN_KERNEL = Kernel(
    dense.nearest_pivots, "id long, group long, distance double", "routed"
)
_DESCEND_KERNEL = Kernel(
    dense.children_in_reach,
    "id long, group long, leaf boolean, distance double, reach double",
    "routed",
)


class PivotTree:
    """An index of ``(id, vector)`` rows with at most ``cell_rows`` rows per cell and one root per vector length.

    Attributes:
        levels: Each level's nodes as ``(id, group, vector, radius, size, leaf)``, where ``group`` is the parent ID.
        members: The input rows with their cell ID as ``group``.
    """

    def __init__(self, items: Staged, cell_rows: int):
        self.levels: list[Staged] = []
        pending = _assign_to_roots(items)
        cell_assignments = []
        parents = pending.frame.groupBy("group").agg(
            F.count("*").alias("size"), F.lit(False).alias("stuck")
        )
        for depth in count():
            sampled_ids = top_k(
                pending.frame, ["group"], [F.xxhash64("id", F.lit(depth))], SAMPLE_ROWS
            )
            samples = size_aware_join(
                items.frame, sampled_ids.join(parents, "group"), "id"
            )
            selected_pivots = samples.groupBy("group").applyInArrow(
                lambda sample: dense.select_pivots(sample, cell_rows, MAX_CHILDREN),
                "group long, place long, vector array<double>, family long",
            )
            pivots = stage(
                selected_pivots.withColumn("id", F.xxhash64("group", "place"))
            )

            assignments = checkpoint_to_parquet(_assigned(items, pending, pivots))
            node_stats = (
                assignments.groupBy("group")
                .agg(F.max("distance"), F.count("*"))
                .toDF("id", "radius", "size")
            )
            nodes = pivots.frame.join(node_stats, "id").withColumn(
                "leaf", F.col("size") <= max(cell_rows, 1)
            )
            self.levels.append(stage(checkpoint_to_parquet(nodes)))
            leaf_rows, pending = _split_leaf_assignments(assignments, self.levels[-1])
            cell_assignments.append(leaf_rows)
            if not pending.rows:
                break
            parents = self.levels[-1].frame.selectExpr(
                "id AS group", "size", "size > 0.9 * family AS stuck"
            )
        self.members = items.derive(
            checkpoint(size_aware_join(items.frame, union_all(cell_assignments), "id"))
        )

    def homes(self, queries: Staged) -> DataFrame:
        """Return each query's home cell as ``(id, group)``, omitting queries whose vector length matches no item."""
        pending = _assign_to_roots(queries)
        cell_assignments = []
        for level in self.levels:
            leaf_rows, pending = _split_leaf_assignments(
                checkpoint_to_parquet(_assigned(queries, pending, level)), level
            )
            cell_assignments.append(leaf_rows)
        return union_all(cell_assignments)

    def cells_in_reach(
        self, queries: Staged, k: int, beam_width: int | None = None
    ) -> DataFrame:
        """Return ``(id, group, distance)`` for cells that may contain one of a query's ``k`` nearest neighbors.

        The ``reach`` column is the query's search radius, and null means unbounded. If ``beam_width`` is set, only
        that many nodes with the nearest pivots are followed (beam search).
        """
        frontier = _assign_to_roots(queries, "reach")
        cells = []
        vectors = queries.derive(queries.frame.select("id", "vector"))

        def prune_to_beam(nodes: DataFrame) -> DataFrame:
            return (
                top_k(nodes, ["id"], ["distance", "group"], beam_width).drop("rank")
                if beam_width
                else nodes
            )

        for level in self.levels:
            kernel = _DESCEND_KERNEL._replace(
                compare=partial(_DESCEND_KERNEL.compare, k=k)
            )
            candidates = stage(
                prune_to_beam(compare_in_groups(vectors, frontier, level, kernel))
            )
            cells.append(
                candidates.frame.filter("leaf").select("id", "group", "distance")
            )
            frontier = candidates.derive(
                candidates.frame.filter("NOT leaf").select("id", "group", "reach")
            )
        return prune_to_beam(union_all(cells))


def _assign_to_roots(vectors: Staged, *extra_cols: str) -> Staged:
    return vectors.derive(
        vectors.frame.select(
            "id", F.xxhash64(F.size("vector")).alias("group"), *extra_cols
        )
    )


def _assigned(vectors: Staged, pending: Staged, pivots: Staged) -> DataFrame:
    probes = pending.derive(pending.frame.withColumn("lot", F.xxhash64("id", "group")))
    return compare_in_groups(vectors, probes, pivots, _ASSIGN_KERNEL)


def _split_leaf_assignments(
    assignments: DataFrame, level: Staged
) -> tuple[DataFrame, Staged]:
    """Split assignments into ``(id, group)`` rows at leaf cells and those still at internal nodes."""
    flagged_df = skew_aware_join(
        assignments, level.frame.selectExpr("id AS group", "leaf"), "group"
    )
    return flagged_df.filter("leaf").select("id", "group"), stage(
        flagged_df.filter("NOT leaf").select("id", "group")
    )
