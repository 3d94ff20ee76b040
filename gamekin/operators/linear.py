"""Linear models on sparse features: principal directions, k-means centroids and ridge regression.

The input is a long-format table ``(id, feature, weight)``, and a model is a table ``(feature, loadings)`` covering
every feature. Their product, transposed or not, is a join and a sum. Only outputs-by-outputs matrices are collected.
``as_matrix`` materialises the input once, so only the much smaller models are shuffled between iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamekin.kernels.arrays import flatten_lists
from gamekin.operators.links import PART, Links
from gamekin.sources.workspace import Staged, checkpoint, stage

# Constant feature added to every row to fit the regression intercept.
INTERCEPT_FEATURE = ""


def as_matrix(entries: DataFrame) -> Links:
    """Materialise a long-format table as a sparse matrix for repeated multiplication."""
    return Links(entries, "id", "feature")


def project(matrix: Links, model: DataFrame | Staged, num_outputs: int) -> DataFrame:
    """Return ``(id, products)``: each row's dot product with each output of a ``(feature, loadings)`` model."""
    joined = matrix.joined(
        by_other=model if isinstance(model, Staged) else stage(model), how="left"
    )
    return (
        joined.groupBy(PART, "id")
        .agg(_weighted_sums(num_outputs).alias("products"))
        .drop(PART)
    )


def transpose_multiply(matrix: Links, responses: Staged, num_outputs: int) -> DataFrame:
    """Multiply the transposed matrix by the ``(id, values)`` responses, returning ``(feature, loadings)``."""
    joined = matrix.joined(
        by_own=responses.derive(responses.frame.toDF("id", "loadings")), how="left"
    )
    return joined.groupBy("feature").agg(_weighted_sums(num_outputs).alias("loadings"))


def per_output_array(template: str, num_outputs: int, *constants: np.ndarray) -> Column:
    """Build an array from a SQL template, where ``{0}`` is the output index and ``{1}``, ``{2}``, ... its constants."""
    terms = (
        template.format(index, *(f"double('{values[index]}')" for values in constants))
        for index in range(num_outputs)
    )
    return F.expr(f"CAST(array({', '.join(terms)}) AS array<double>)")


def sum_per_output(df: DataFrame, template: str, num_outputs: int) -> np.ndarray:
    """Sum a ``per_output_array`` template over all rows and collect the totals."""
    return np.array(
        df.agg(per_output_array(f"coalesce(sum({template}), 0D)", num_outputs)).first()[
            0
        ]
    )


def principal_directions(matrix: Links, count: int, iterations: int = 4) -> DataFrame:
    """Return up to ``count`` leading orthonormal principal directions of the uncentred rows, as a model table.

    Uses randomised subspace iteration (Halko, Martinsson and Tropp, "Finding structure with randomness", 2011).
    """
    sketch_size = count + max(count // 2, 8)
    projections = stage(
        matrix.frame.select("id")
        .distinct()
        .withColumn("values", _random_vector("id", sketch_size))
    )
    for _ in range(iterations):
        basis = _orthonormalize(
            stage(
                transpose_multiply(
                    matrix, _orthonormalize(projections, sketch_size), sketch_size
                )
            ),
            sketch_size,
        )
        projections = stage(project(matrix, basis, sketch_size))
    _, eigenvectors = _gram_eigenpairs(projections.frame, sketch_size)
    return _multiply_by_matrix(basis.frame, eigenvectors[:, :count])


def approximate_kmeans(matrix: Links, count: int, iterations: int = 6) -> DataFrame:
    """Return ``(id, cluster)`` after a few k-means iterations on unit-norm rows. Identical rows share a cluster.

    All but the last two iterations assign by cosine similarity, since Euclidean distance would bias sparse rows
    towards the centroid with the smallest norm.
    """

    def assign_clusters(scores_df: DataFrame) -> DataFrame:
        return scores_df.selectExpr(
            "id", "array_position(fits, array_max(fits)) - 1 AS cluster"
        )

    random_scores = per_output_array(
        "sum(weight * xxhash64(feature, {0}))", count
    ).alias("fits")
    assignments = assign_clusters(matrix.frame.groupBy(PART, "id").agg(random_scores))
    for remaining in reversed(range(iterations)):
        one_hot = stage(
            assignments.select(
                "id", per_output_array("int(cluster = {0})", count).alias("values")
            )
        )
        cluster_sums = stage(transpose_multiply(matrix, one_hot, count))
        sizes = sum_per_output(one_hot.frame, "`values`[{0}]", count)
        norms = np.sqrt(
            sum_per_output(cluster_sums.frame, "pow(loadings[{0}], 2)", count)
        )
        divisors = np.maximum(sizes, 1)
        if remaining > 1:
            scales, offsets = 1 / np.maximum(norms, 1e-12), 0
        else:
            scales = 1 / divisors
            offsets = -((norms / divisors) ** 2) / 2
        scores = per_output_array(
            "float(products[{0}] * {1} + {2})",
            count,
            scales,
            np.where(sizes > 0, offsets, -1e9),
        )
        scored = project(matrix, cluster_sums, count).select("id", scores.alias("fits"))
        assignments = assign_clusters(scored)
        if remaining > 1 and (empty_clusters := np.flatnonzero(sizes == 0).tolist()):
            assignments = _reseed_empty_clusters(assignments, scored, empty_clusters)
    return assignments


def _reseed_empty_clusters(
    assignments: DataFrame, similarities: DataFrame, empty_clusters: list[int]
) -> DataFrame:
    """Reseed each empty cluster with one of the worst-fitting rows, so that small groups can form their own cluster."""
    outliers = similarities.select("id", F.array_max("fits").alias("fit")).filter(
        "fit < 0.999"
    )
    cluster = F.col("cluster")
    for seed, cluster_id in zip(
        outliers.orderBy("fit", F.xxhash64("id")).take(len(empty_clusters)),
        empty_clusters,
        strict=False,
    ):
        cluster = F.when(F.col("id") == seed.id, cluster_id).otherwise(cluster)
    return assignments.withColumn("cluster", cluster)


def out_of_fold_ridge(
    entries: DataFrame,
    targets: DataFrame,
    folds: int = 5,
    penalty: float = 4.0,
    iterations: int = 6,
) -> DataFrame:
    """Add an out-of-fold ridge regression ``prediction`` to each ``(id, target)`` row.

    Features must be non-empty strings. Rows with a null target are scored but excluded from training. The prediction
    is null if the other folds have no targets. All folds are solved together by preconditioned conjugate gradients.
    """
    fold_expr = f"int(pmod(xxhash64(id), {folds}))"
    entries = entries.union(targets.select("id", F.lit(INTERCEPT_FEATURE), F.lit(1.0)))
    training = as_matrix(entries.join(targets.filter("target IS NOT NULL"), "id"))

    def per_fold(template: str, *constants: np.ndarray) -> Column:
        return per_output_array(template, folds, *constants)

    def mask_holdout(expr: str) -> str:
        return f"if({fold_expr} = {{0}}, 0D, {expr})"

    weight_sums, weighted_target_sums = (
        per_fold(f"sum({mask_holdout(expr)})") for expr in ("weight", "weight * target")
    )
    feature_sums = stage(
        training.frame.groupBy("feature").agg(
            weight_sums.alias("usage"), weighted_target_sums.alias("pull")
        )
    )
    intercept_sums = feature_sums.frame.filter(F.col("feature") == INTERCEPT_FEATURE)
    train_counts = sum_per_output(intercept_sums, "usage[{0}]", folds)
    target_means = sum_per_output(intercept_sums, "pull[{0}]", folds) / np.maximum(
        train_counts, 1
    )
    state = feature_sums.frame.withColumn(
        "penalty", F.when(F.col("feature") == INTERCEPT_FEATURE, 0.0).otherwise(penalty)
    ).select(
        "feature",
        "penalty",
        per_fold("1 / greatest(abs(usage[{0}]) + penalty, 1)").alias("scale"),
        per_fold(f"if(feature = '{INTERCEPT_FEATURE}', {{1}}, 0D)", target_means).alias(
            "loadings"
        ),
        per_fold("pull[{0}] - usage[{0}] * {1}", target_means).alias("residual"),
    )
    state = state.withColumn("direction", per_fold("residual[{0}] * scale[{0}]"))

    def squared_residual_norms() -> np.ndarray:
        return np.maximum(
            sum_per_output(state, "pow(residual[{0}], 2) * scale[{0}]", folds), 1e-300
        )

    sq_norms = squared_residual_norms()
    for _ in range(iterations):
        projections = project(
            training,
            feature_sums.derive(state.selectExpr("feature", "direction AS loadings")),
            folds,
        )
        gram_product = transpose_multiply(
            training,
            stage(
                projections.select(
                    "id", per_fold(mask_holdout("products[{0}]")).alias("fits")
                )
            ),
            folds,
        )
        curvature = per_fold("curvature[{0}] + penalty * direction[{0}]")
        state = state.join(gram_product.toDF("feature", "curvature"), "feature")
        state = checkpoint(state.withColumn("curvature", curvature))
        step_sizes = sq_norms / np.maximum(
            sum_per_output(state, "direction[{0}] * curvature[{0}]", folds), 1e-300
        )
        updates = {
            "loadings": "loadings[{0}] + {1} * direction[{0}]",
            "residual": "residual[{0}] - {1} * curvature[{0}]",
        }
        state = state.withColumns(
            {name: per_fold(template, step_sizes) for name, template in updates.items()}
        ).drop("curvature")
        new_sq_norms = squared_residual_norms()
        state = state.withColumn(
            "direction",
            per_fold(
                "residual[{0}] * scale[{0}] + {1} * direction[{0}]",
                new_sq_norms / sq_norms,
            ),
        )
        sq_norms = new_sq_norms

    model = feature_sums.derive(state.select("feature", "loadings"))
    predicted = targets.join(project(as_matrix(entries), model, folds), "id")
    prediction = per_fold("if({1} > 0, products[{0}], NULL)", train_counts)[
        F.expr(fold_expr)
    ]
    return predicted.select("id", "target", prediction.alias("prediction"))


def _weighted_sums(num_outputs: int) -> Column:
    return per_output_array("coalesce(sum(weight * loadings[{0}]), 0D)", num_outputs)


def _random_vector(key: str, num_outputs: int) -> Column:
    """Return pseudorandom values between -1 and 1, determined only by the key."""
    return per_output_array(f"xxhash64({key}, {{0}}) / pow(2, 63)", num_outputs)


def _orthonormalize(vectors: Staged, num_outputs: int) -> Staged:
    """Return an orthonormal basis for the column space of a keyed vector table, zero-padded beyond its rank."""
    eigenvalues, eigenvectors = _gram_eigenpairs(vectors.frame, num_outputs)
    whitening = np.pad(
        eigenvectors / np.sqrt(eigenvalues),
        ((0, 0), (0, num_outputs - len(eigenvalues))),
    )
    return vectors.derive(_multiply_by_matrix(vectors.frame, whitening))


def _gram_eigenpairs(
    vectors: DataFrame, num_outputs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues of a keyed table's Gram matrix in descending order, with their eigenvectors."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            flatten_lists(batch[0])[0].reshape(-1, num_outputs) for batch in batches
        )
        gram = sum(
            (block.T @ block for block in blocks), np.zeros((num_outputs, num_outputs))
        )
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    partial_grams = vectors.select(vectors.columns[1]).mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    indices, sums = partial_grams.groupBy("cell").sum("value").toArrow().columns
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.bincount(indices, sums, num_outputs**2).reshape(num_outputs, num_outputs)
    )
    positive_indices = np.flatnonzero(eigenvalues > 1e-10 * eigenvalues.max())[::-1]
    return eigenvalues[positive_indices], eigenvectors[:, positive_indices]


def _multiply_by_matrix(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Multiply each vector in a keyed table by a small matrix."""

    def multiply(batch: pa.Array) -> pa.Array:
        products = flatten_lists(batch)[0].reshape(-1, len(matrix)) @ matrix
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1, dtype=np.int32) * matrix.shape[1],
            products.ravel(),
        )

    vector_col = vectors.columns[1]
    return vectors.withColumn(
        vector_col, F.arrow_udf(multiply, "array<double>")(vector_col)
    )
