"""Distributed sparse ridge regression using preconditioned conjugate gradients.

Each solver vector is a column of a DataFrame with one row per feature. Only aggregates of that
DataFrame are collected to the driver, plus the search direction when it is small enough to
broadcast. A fit takes about fifteen iterations. Spark ML's solver keeps the model on the driver
and scales features by their variance, so it needs hundreds of iterations when a single example,
such as a catch-all order, is far larger than the rest.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.scaling.joins import BROADCAST_ROWS, skew_join
from tillbook.storage.scratch import materialize

# Stop when the last CONVERGENCE_STEPS iterations together reduce the loss by under this fraction.
TOLERANCE = 2e-4
CONVERGENCE_STEPS = 4
# Examples with more features than this are down-weighted in the preconditioner.
MAX_NARROW_WIDTH = 16
# Number of dense vector elements that use as much memory as one row of a broadcast table.
_VALUES_PER_ROW = 8
# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def fit_ridge(entries: DataFrame, labels: DataFrame, penalty: float) -> DataFrame:
    """Return the (feature, coefficient) rows that minimize squared error with an L2 `penalty`.

    `entries` holds the materialized non-zero (example, feature, value) rows, and `labels` holds
    (example, label) for each example. If a feature vector is small enough to broadcast, entries are
    grouped by example once and no iteration shuffles them; that vector's size also bounds the size
    of an example. With more features, examples are only processed through joins and sums.
    """
    feature_index, size = _index_features(entries)
    if size > _VALUES_PER_ROW * BROADCAST_ROWS:
        widths = entries.groupBy("example").agg(F.count("*").alias("width"))
        labelled_entries = skew_join(entries, widths.join(labels, "example"), "example")
        return _solve(labelled_entries, partial(_join_gram_product, entries), penalty)

    examples = materialize(
        skew_join(
            entries,
            F.broadcast(feature_index) if size <= BROADCAST_ROWS else feature_index,
            "feature",
        )
        .groupBy("example")
        .agg(
            F.collect_list(F.struct(F.col("slot").alias("feature"), "value")).alias(
                "terms"
            )
        )
        .join(labels, "example")
        .drop("example"),
        "examples",
    )
    labelled_entries = examples.select("label", F.size("terms").alias("width"), "terms")
    labelled_entries = labelled_entries.select("label", "width", F.inline("terms"))
    coefficients = _solve(
        labelled_entries, partial(_broadcast_gram_product, examples, size), penalty
    )
    return feature_index.join(coefficients.toDF("slot", "coefficient"), "slot").drop(
        "slot"
    )


def _index_features(entries: DataFrame) -> tuple[DataFrame, int]:
    """Return the features with a contiguous zero-based index (`slot`), and the feature count."""
    features = entries.select("feature").distinct()
    features = materialize(
        features.withColumn("id", F.monotonically_increasing_id()), "features"
    )
    partition_id = F.shiftright("id", _ROW_BITS).cast("int")
    counts = dict(features.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(counts.get(n, 0) for n in range(max(counts, default=0) + 1)),
    ]
    index = F.lit(offsets)[partition_id] + F.col("id") % 2**_ROW_BITS
    return features.select("feature", index.alias("slot")), offsets[-1]


def _solve(
    labelled_entries: DataFrame,
    gram_product: Callable[[DataFrame], DataFrame],
    penalty: float,
) -> DataFrame:
    """Solve for the coefficients with preconditioned conjugate gradients.

    `gram_product` maps (feature, direction) to (feature, product), i.e. X'X times the direction.
    """
    model = materialize(_initialize_model(labelled_entries, penalty), "ridge")
    size, loss = model.agg(F.count("*"), F.sum("loss")).first()
    residual, direction, image = map(F.col, ("residual", "direction", "image"))
    # Per iteration, the dot product of the direction and its image under (X'X + penalty * I).
    curvatures: list[float] = []
    loss_reductions: list[float] = []
    while len(loss_reductions) < size:
        product = gram_product(model.select("feature", direction))
        product = F.broadcast(product) if size <= BROADCAST_ROWS else product
        model = materialize(_with_regularized_product(model, product, penalty), "ridge")
        scaled_images = [
            F.col("images")[step] / F.col("scale")
            for step in range(len(loss_reductions) + 1)
        ]
        (residual_norm_sq, slope, curvature), residual_dots, image_dots = model.agg(
            _sum_terms(residual * residual, residual * direction, direction * image),
            _sum_terms(*(residual * scaled_image for scaled_image in scaled_images)),
            _sum_terms(*(image * scaled_image for scaled_image in scaled_images)),
        ).first()
        # The loss is never more than |residual|^2 / penalty above its minimum.
        if residual_norm_sq <= penalty * TOLERANCE * abs(loss) or not curvature:
            break
        step_size = slope / curvature
        curvatures.append(curvature)
        loss_reductions.append(step_size * slope)
        loss -= loss_reductions[-1]
        # With very large examples, rounding errors quickly break conjugacy, so reorthogonalize the
        # next direction against all previous directions rather than just the last one.
        betas = [
            (r - step_size * q) / curv
            for r, q, curv in zip(residual_dots, image_dots, curvatures)
        ]
        model = _update_model(model, step_size, betas)
        if len(loss_reductions) > 2 * CONVERGENCE_STEPS and sum(
            loss_reductions[-CONVERGENCE_STEPS:]
        ) < TOLERANCE * abs(loss):
            break
    return model.select("feature", "coefficient")


def _initialize_model(labelled_entries: DataFrame, penalty: float) -> DataFrame:
    """Return each feature's residual, preconditioner scale and loss share at zero coefficients."""
    width, label, value = map(F.col, ("width", "label", "value"))
    damping = F.greatest(width / MAX_NARROW_WIDTH, F.lit(1.0)) ** 2
    features = labelled_entries.groupBy("feature").agg(
        F.sum(value * label).alias("residual"),
        (F.sum((value / damping) ** 2) + penalty).alias("scale"),
        F.sum(label**2 / width).alias("loss"),
    )
    return features.withColumns(
        {
            "coefficient": F.lit(0.0),
            "direction": F.col("residual") / F.col("scale"),
            **dict.fromkeys(("directions", "images"), F.array().cast("array<double>")),
        }
    )


def _broadcast_gram_product(
    examples: DataFrame, size: int, vector: DataFrame
) -> DataFrame:
    """Multiply X'X by a small vector in one scan, shuffling only per-partition partial sums."""
    vector_table = vector.toArrow()
    direction = np.zeros(size)
    direction[vector_table["feature"].to_numpy()] = vector_table["direction"].to_numpy()

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            feature_indices, values = (
                column.flatten().to_numpy() for column in batch.columns
            )
            row_indices = np.repeat(
                np.arange(len(batch)), batch[0].value_lengths().to_numpy()
            )
            predictions = np.bincount(row_indices, values * direction[feature_indices])
            np.add.at(sums, feature_indices, values * predictions[row_indices])
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"feature": nonzero_indices, "product": sums[nonzero_indices]}
        )

    return (
        examples.select("terms.feature", "terms.value")
        .mapInArrow(compute_partial_sums, "feature long, product double")
        .groupBy("feature")
        .agg(F.sum("product").alias("product"))
    )


def _join_gram_product(entries: DataFrame, vector: DataFrame) -> DataFrame:
    """Multiply X'X by a vector of any size, without forming X'X or generating feature pairs."""
    value = F.col("value")
    predictions = (
        skew_join(entries, vector, "feature")
        .groupBy("example")
        .agg(F.sum(value * F.col("direction")).alias("prediction"))
    )
    return (
        skew_join(entries, predictions, "example")
        .groupBy("feature")
        .agg(F.sum(value * F.col("prediction")).alias("product"))
    )


def _with_regularized_product(
    model: DataFrame, product: DataFrame, penalty: float
) -> DataFrame:
    """Add `image`, (X'X + penalty * I) times the direction, and append both to the history."""
    direction = F.col("direction")
    image = F.coalesce("product", F.lit(0.0)) + penalty * direction
    history = {
        "directions": F.array_append("directions", direction),
        "images": F.array_append("images", image),
    }
    joined = model.join(product, "feature", "left")
    return joined.withColumns({"image": image, **history}).drop("product")


def _update_model(model: DataFrame, length: float, betas: list[float]) -> DataFrame:
    residual = F.col("residual") - length * F.col("image")
    projections = F.zip_with(
        "directions", F.lit(betas), lambda prev_direction, beta: prev_direction * beta
    )
    direction = F.aggregate(
        projections, residual / F.col("scale"), lambda acc, x: acc - x
    )
    return model.withColumns(
        {
            "coefficient": F.col("coefficient") + length * F.col("direction"),
            "residual": residual,
            "direction": direction,
        }
    )


def _sum_terms(*terms: Column) -> Column:
    return F.array(*map(F.sum, terms))
