"""Tests for model and sampling accuracy against simple baselines, on realistic data at three scale factors."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from meterlake.plans.models.duration import duration_model
from meterlake.plans.models.payment import unknown_payment_model
from meterlake.plans.models.zone_demand import demand_forecast, zone_demand_clusters
from meterlake.plans.profiling.estimates import exploration_sample
from meterlake.sources.schemas import DROPOFF, PICKUP
from tests.comparison import compute_auc


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "sf0.1"])
def data_dir(request, tables_root):
    return os.path.join(tables_root, request.param)


@pytest.fixture(scope="module")
def trips(spark, data_dir):
    raw_df = spark.read.parquet(f"{data_dir}/trips.parquet")
    return raw_df.where("trip_distance > 0 AND total_amount > 0").toArrow().to_pandas()


def test_duration_model_beats_average_pace_baseline(spark, data_dir, trips):
    minutes = (trips[DROPOFF] - trips[PICKUP]).dt.total_seconds() / 60
    train_mask = (
        (trips.trip_distance <= 100)
        & minutes.between(1, 180)
        & (trips.file_month < trips.file_month.max())
    )
    avg_pace = minutes[train_mask].sum() / trips.trip_distance[train_mask].sum()

    predictions_pdf = duration_model(spark, data_dir).toPandas()
    actual = predictions_pdf.actual_minutes
    assert (predictions_pdf.predicted_minutes - actual).abs().mean() <= 0.75 * (
        avg_pace * predictions_pdf.trip_distance - actual
    ).abs().mean()


def test_payment_model_meets_auc_threshold_and_matches_cash_rate(spark, data_dir):
    validation_pdf = (
        unknown_payment_model(spark, data_dir).where("kind = 'check'").toPandas()
    )
    is_cash = validation_pdf.payment_type == 2
    assert compute_auc(validation_pdf.cash_probability, is_cash) >= 0.65
    assert validation_pdf.cash_probability.mean() == pytest.approx(
        is_cash.mean(), abs=0.05
    )


def test_demand_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    forecast_pdf = demand_forecast(spark, data_dir).toPandas()
    actual = forecast_pdf.actual_trips
    assert (forecast_pdf.forecast_trips >= 0).all()
    assert ((forecast_pdf.forecast_trips - actual) ** 2).sum() <= 0.9 * (
        (forecast_pdf.naive_trips - actual) ** 2
    ).sum()


def test_clustering_has_low_inertia_and_assigns_zones_to_nearest_centroid(
    spark, data_dir, trips
):
    clusters_pdf = (
        zone_demand_clusters(spark, data_dir).toPandas().set_index("pulocationid")
    )
    profiles = pd.crosstab(
        trips.pulocationid, trips[PICKUP].dt.hour, normalize="index"
    ).loc[clusters_pdf.index]
    centroids = profiles.groupby(clusters_pdf.cluster_id).mean().to_numpy()
    min_squared_distances = (
        ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )

    assert len(centroids) == 4 and np.allclose(
        min_squared_distances, clusters_pdf.squared_distance
    )
    assert (
        clusters_pdf.squared_distance.sum()
        <= 0.6 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_sample_preserves_file_month_distribution(spark, data_dir, trips):
    sample_pdf = exploration_sample(spark, data_dir).toPandas()
    sample_shares, population_shares = (
        pdf.file_month.value_counts(normalize=True).to_dict()
        for pdf in (sample_pdf, trips)
    )
    assert sample_shares == pytest.approx(
        population_shares, abs=2.5 / math.sqrt(len(sample_pdf))
    )
