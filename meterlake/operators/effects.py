"""Additive models over categorical factors, fitted with MLlib on pre-aggregated cells.

A single scan aggregates rows with the same factor levels into one weighted cell. The solver then
iterates over the cells, whose number is bounded by factor cardinality rather than row count.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from meterlake.errors import ConvergenceError
from meterlake.sources.workspace import materialise

MOST_ITERATIONS = 1000

_TOLERANCE = 1e-7
_ALL_LEVELS = 2**31 - 1
# Ridge penalty, expressed as the number of zero-effect pseudo-observations per level.
_PRIOR_ROWS = 4.0


@dataclass(frozen=True)
class EffectsModel:
    """Coefficients of a fitted model. ``effects`` maps each factor's levels, as strings, to their effects."""

    intercept: float | None
    effects: Mapping[str, Mapping[str | None, float]] = field(default_factory=dict)
    slopes: Mapping[str, float] = field(default_factory=dict)
    logistic: bool = False

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Null is treated as its own level; unseen levels have no effect.

        The model is evaluated as a single generated expression, which is much faster than using MLlib vectors.
        """
        margin = F.lit(self.intercept).cast("double")
        for factor, levels in self.effects.items():
            effect = F.try_element_at(
                _effects_map_literal(levels, rows.select(factor).schema[0].dataType),
                factor,
            )
            margin += F.when(F.isnull(factor), levels.get(None, 0.0)).otherwise(
                F.coalesce(effect, F.lit(0.0))
            )
        for name, slope in self.slopes.items():
            margin += slope * F.col(name)
        return rows.withColumn(
            "prediction", 1 / (1 + F.exp(-margin)) if self.logistic else margin
        )


def fit_effects(
    rows: DataFrame,
    target: Column,
    factors: Sequence[str],
    slopes: Sequence[str] = (),
    logistic: bool = False,
    weight: Column | None = None,
) -> EffectsModel:
    """Fit ``target`` as the sum of one effect per factor level and a linear term per ``slopes`` column.

    With ``logistic``, the target is binary or a proportion, and the sum is its log-odds. Slope columns
    must be finite and are averaged per cell, so each should also be binned by a factor. Every level
    gets an effect, regardless of cardinality. Empty input gives a model that predicts null. Raises
    ``ConvergenceError`` if the fit does not converge.
    """
    weight = F.lit(1.0) if weight is None else weight
    mean_cols = {"_target": target, **{name: F.col(name) for name in slopes}}
    cells = rows.groupBy(*factors).agg(
        F.sum(weight).alias("_weight"),
        *(
            (F.sum(value * weight) / F.sum(weight)).alias(name)
            for name, value in mean_cols.items()
        ),
    )
    stored = materialise(
        cells.select(_levels(factors).alias("_levels"), "_weight", *mean_cols),
        F.sum("_weight").alias("weight"),
        F.min("_target").alias("low"),
        F.max("_target").alias("high"),
    )
    if stored.metrics["low"] == stored.metrics["high"]:
        return EffectsModel(intercept=stored.metrics["low"])
    stages = [
        CountVectorizer(
            inputCol="_levels", outputCol="_indicators", vocabSize=_ALL_LEVELS
        ),
        VectorAssembler(inputCols=["_indicators", *slopes], outputCol="_features"),
        _build_estimator(logistic, _PRIOR_ROWS / stored.metrics["weight"]),
    ]
    training_data = _expand_by_outcome(stored.read()) if logistic else stored.read()
    vectorizer, _, model = Pipeline(stages=stages).fit(training_data).stages
    if model.summary.totalIterations >= MOST_ITERATIONS:
        raise ConvergenceError(
            f"the effects of {list(factors)} still moved after {MOST_ITERATIONS} iterations"
        )

    vocabulary = vectorizer.vocabulary
    coefficients = model.coefficients.toArray().tolist()
    effects: dict[str, dict[str | None, float]] = {factor: {} for factor in factors}
    for term, effect in zip(vocabulary, coefficients):
        factor, has_level, level = term.partition("=")
        effects[factor][level if has_level else None] = effect
    return EffectsModel(
        model.intercept,
        effects,
        dict(zip(slopes, coefficients[len(vocabulary) :])),
        logistic,
    )


def _build_estimator(logistic: bool, penalty: float) -> Estimator:
    # A row carries at most a quarter as much information about log-odds as about a mean.
    penalty = penalty / 4 if logistic else penalty
    params = {
        "featuresCol": "_features",
        "labelCol": "_target",
        "weightCol": "_weight",
        "regParam": penalty,
    }
    params |= {"standardization": False, "tol": _TOLERANCE, "maxIter": MOST_ITERATIONS}
    return (
        LogisticRegression(**params)
        if logistic
        else LinearRegression(solver="l-bfgs", **params)
    )


def _expand_by_outcome(cells: DataFrame) -> DataFrame:
    """Split each cell into weighted positive and negative rows, since the classifier rejects fractional labels."""
    stack_expr = "stack(2, 1D, _weight * _target, 0D, _weight * (1 - _target)) AS (_target, _weight)"
    return cells.selectExpr("* EXCEPT (_target, _weight)", stack_expr).filter(
        F.col("_weight") > 0
    )


def _levels(factors: Sequence[str]) -> Column:
    """Build an array of 'factor=level' terms, using only the factor name for a null level."""
    return F.array(
        *(F.concat_ws("=", F.lit(name), F.col(name).cast("string")) for name in factors)
    )


def _effects_map_literal(
    levels: Mapping[str | None, float], level_type: DataType
) -> Column:
    """Build a map literal of non-null levels to effects. Passing JSON takes two JVM calls instead of thousands."""
    non_null_levels = [level for level in levels if level is not None]
    keys = F.from_json(F.lit(json.dumps(non_null_levels)), "array<string>").cast(
        ArrayType(level_type)
    )
    effects = F.from_json(
        F.lit(json.dumps([levels[level] for level in non_null_levels])), "array<double>"
    )
    return F.map_from_arrays(keys, effects)
