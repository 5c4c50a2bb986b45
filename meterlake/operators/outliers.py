"""Multivariate outlier scores: robust Mahalanobis distance from what is usual in a segment."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.measures import finite, is_finite
from meterlake.operators.lookups import broadcast_if_small
from meterlake.sources.workspace import materialise

# Rows scoring above this are left out when the model is fitted again.
_TRIM_SCORE = 3.0
# Every segment is fitted as if it also had so many rows like those of all segments together.
_POOLED_ROWS = 25
# What a NaN or infinite reading adds to the score that a row's other features earn.
_NOT_FINITE_SCORE = 10.0

Gaussian = tuple[np.ndarray, np.ndarray]


def outlier_scores(
    rows: DataFrame,
    features: Sequence[str],
    segment: str,
    segments: Sequence[str],
    noise: float,
    refits: int = 1,
) -> DataFrame:
    """Add ``anomaly_score`` and the ``main_factor``, the feature that the others explain worst.

    The score is the root mean square of the decorrelated features: about 1 for an ordinary row.
    A null feature is left out of it. A NaN or infinite one is a surprise in itself: the row scores
    at least 10, and the first such feature is its main factor. ``noise`` is the least spread assumed
    of any feature, which keeps a constant one from making every deviation infinite.

    One scan counts the rows on a grid about as fine as that noise. Each of the named ``segments``,
    and the rest as one more, gets a mean and a covariance from the grid, fitted ``refits`` more
    times without the outliers found so far, so that they cannot mask one another. A second scan
    scores the rows themselves.
    """
    numbers = (
        F.when(F.col(segment) == name, number)
        for number, name in enumerate(segments, start=1)
    )
    not_finite = F.coalesce(*(F.when(~is_finite(name), name) for name in features))
    numbered = rows.withColumns(
        {"_segment": F.coalesce(*numbers, F.lit(0)), "_not_finite": not_finite}
        | {name: finite(name) for name in features}
    )
    snapped = [
        (F.rint(F.col(name) / (2 * noise)) * (2 * noise)).alias(name)
        for name in features
    ]
    grid = materialise(numbered.groupBy("_segment", *snapped).count()).read().dropna()
    models = _fit_gaussians(grid, features, len(segments) + 1, noise)
    for _ in range(refits):
        # Outliers lose their weight: a filter would have the whole score inlined into it.
        weight = F.when(
            F.col("anomaly_score") <= _TRIM_SCORE, F.col("count")
        ).otherwise(0)
        models = _fit_gaussians(
            _score_rows(grid, features, models).withColumn("count", weight),
            features,
            len(models),
            noise,
        )
    judged = {
        "anomaly_score": F.col("anomaly_score")
        + F.nvl2("_not_finite", F.lit(_NOT_FINITE_SCORE), F.lit(0.0)),
        "main_factor": F.coalesce("_not_finite", "main_factor"),
    }
    return (
        _score_rows(numbered, features, models)
        .withColumns(judged)
        .drop("_segment", "_not_finite")
    )


def _fit_gaussians(
    grid: DataFrame, features: Sequence[str], segments: int, noise: float
) -> list[Gaussian]:
    """Each segment's mean and covariance, from the weighted products of its features and a constant 1."""
    terms = ["1D", *(f"`{name}`" for name in features)]
    products = F.array(
        *(
            F.expr(f"sum(count * {a} * {b})")
            for a, b in combinations_with_replacement(terms, 2)
        )
    )
    moments = np.zeros((segments, len(terms), len(terms)))
    for number, upper_triangle in grid.groupBy("_segment").agg(products).collect():
        moments[number][np.triu_indices(len(terms))] = upper_triangle

    def gaussian(sums: np.ndarray) -> Gaussian:
        means = (sums + np.triu(sums, 1).T) / max(sums[0, 0], 1.0)
        centre = means[0, 1:]
        return centre, means[1:, 1:] - np.outer(centre, centre) + noise**2 * np.eye(
            len(features)
        )

    pooled = moments.sum(axis=0)
    return [
        gaussian(own + _POOLED_ROWS * pooled / max(pooled[0, 0], 1.0))
        for own in moments
    ]


def _score_rows(
    rows: DataFrame, features: Sequence[str], models: Sequence[Gaussian]
) -> DataFrame:
    """A feature's surprise is how many standard deviations it lies from what the other features predict."""
    places = range(len(features))
    pattern = " + ".join(
        f"IF(`{name}` IS NULL, 0, {1 << at})" for at, name in enumerate(features)
    )
    offsets = [
        f"coalesce(`{name}` - _mean{at}, 0D) AS _offset{at}"
        for at, name in enumerate(features)
    ]
    surprises = [
        " + ".join(f"_weight{of}_{at} * _offset{at}" for at in places)
        + f" AS _surprise{of}"
        for of in places
    ]
    squared_distance = " + ".join(
        f"_surprise{at} * _weight{at}_{at} * _offset{at}" for at in places
    )
    score = F.expr(f"sqrt(abs({squared_distance}) / _present)")
    worst = F.get(
        F.lit(list(features)),
        F.array_position("_sizes", F.array_max("_sizes")).cast("int") - 1,
    )
    return (
        rows.withColumn(
            "_model", F.shiftleft("_segment", len(features)) + F.expr(pattern)
        )
        .join(
            broadcast_if_small(
                rows.sparkSession.createDataFrame(
                    _build_parameter_table(models, len(features))
                )
            ),
            "_model",
        )
        .selectExpr("*", *offsets)
        .selectExpr("*", *surprises)
        .withColumn("_sizes", F.array(*(F.abs(f"_surprise{at}") for at in places)))
        .select(*rows.columns, score.alias("anomaly_score"), worst.alias("main_factor"))
    )


def _build_parameter_table(models: Sequence[Gaussian], features: int) -> pa.Table:
    """For every segment and every subset of features a row may have: the means and the surprises' weights.

    The weights are the inverse covariance of the subset, each row divided by the root of its diagonal.
    """
    entries = []
    for number, ((mean, covariance), pattern) in enumerate(
        product(models, range(1 << features))
    ):
        present = [at for at in range(features) if pattern >> at & 1]
        block, weights = np.ix_(present, present), np.zeros_like(covariance)
        precision = np.linalg.inv(covariance[block])
        weights[block] = precision / np.sqrt(precision.diagonal())[:, None]
        entries.append(
            {"_model": number, "_present": max(len(present), 1)}
            | {f"_mean{at}": value for at, value in enumerate(mean)}
            | {
                f"_weight{of}_{at}": value
                for (of, at), value in np.ndenumerate(weights)
            }
        )
    table = pa.Table.from_pylist(entries)
    # With a null check on every weight, the generated method would be too long for the JVM to compile.
    return table.cast(pa.schema(field.with_nullable(False) for field in table.schema))
