"""Tests for the ML models, evaluated on held-out trips from a synthetic city with known patterns."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.errors import ConvergenceError
from meterlake.operators import effects, kmeans
from meterlake.operators.outliers import outlier_scores
from meterlake.plans.inputs import read_raw_trips, read_zone_lookup
from meterlake.plans.models.anomalies import score_trips, trip_anomaly_scores
from meterlake.plans.models.duration import duration_model
from meterlake.plans.models.payment import (
    fit_cash_model,
    predict_cash,
    unknown_payment_model,
)
from meterlake.plans.models.tariff import fit_tariffs
from meterlake.plans.models.zone_demand import cluster_zones_by_demand, demand_forecast
from meterlake.sources.schemas import DROPOFF, PICKUP
from meterlake.sources.workspace import session_with
from tests.builders import (
    APR,
    FEB,
    INF,
    JAN,
    MAR,
    NAN,
    read_clean_rows,
    make_trip,
    make_trips_df,
    write_trips,
    make_zones_df,
)
from tests.comparison import assert_rows, compute_auc

TRIP_WITHOUT_ZONES = make_trip(
    "2025-04-02",
    pulocationid=None,
    dolocationid=999,
    passenger_count=NAN,
    file_month=APR,
)
EDGE_CASE_TRIPS = [
    TRIP_WITHOUT_ZONES,
    make_trip(None, trip_distance=INF, payment_type=None, file_month=APR),
    make_trip(minutes=-5, trip_distance=NAN, fare_amount=None, payment_type=0),
]


def generate_city_trip(rng: random.Random) -> dict:
    """Generate a random trip with slower rush hours, lower weekend demand and mostly cash airport pickups."""
    day = 7 * rng.randrange(16) + rng.choices(range(7), [3, 3, 3, 3, 4, 1, 1])[0]
    pickup = datetime(2025, 1, 6) + timedelta(days=day, seconds=rng.randrange(86_400))
    zone = rng.randint(1, 4)
    miles = round(rng.lognormvariate(0.8, 0.6), 2) + 0.5
    minutes = min(
        miles
        * (7 if pickup.hour in (7, 8, 9, 16, 17, 18) else 3)
        * rng.lognormvariate(0, 0.1),
        180,
    )
    fare = 3 + 2.5 * miles + 0.4 * minutes + rng.gauss(0, 0.3)
    return make_trip(
        pickup,
        minutes,
        pulocationid=zone,
        trip_distance=miles,
        payment_type=2 if rng.random() < (0.7 if zone == 3 else 0.1) else 1,
        fare_amount=fare,
        total_amount=fare + 1,
        file_month=pickup.date().replace(day=1),
    )


@pytest.fixture(scope="module")
def city():
    rng = random.Random(8)
    return [generate_city_trip(rng) for _ in range(6000)]


@pytest.fixture(scope="module")
def city_dir(spark, tmp_path_factory, city):
    data_dir = tmp_path_factory.mktemp("city")
    write_trips(data_dir / "trips.parquet", city + EDGE_CASE_TRIPS)
    make_zones_df(spark).write.parquet(str(data_dir / "zones.parquet"))
    return str(data_dir)


def test_tariffs_match_least_squares_solution(spark, city):
    expected = []
    for month in (JAN, FEB, MAR, APR):
        rows = [
            row for row in [*city, TRIP_WITHOUT_ZONES] if row["file_month"] == month
        ]
        design_matrix = [
            (
                1,
                row["trip_distance"],
                (row[DROPOFF] - row[PICKUP]) / timedelta(minutes=1),
            )
            for row in rows
        ]
        coefficients, (rss,), *_ = np.linalg.lstsq(
            design_matrix, [row["fare_amount"] for row in rows]
        )
        expected.append(
            (month, len(rows), *coefficients.tolist(), math.sqrt(rss / len(rows)))
        )
    excluded_trips = [
        make_trip(ratecodeid=2),
        make_trip(fare_amount=NAN),
        make_trip(fare_amount=500.01),
        make_trip(trip_distance=100.01),
    ]
    assert_rows(
        fit_tariffs(make_trips_df(spark, city + EDGE_CASE_TRIPS + excluded_trips)),
        expected,
    )


@pytest.mark.parametrize(
    "rows",
    [
        [make_trip(), make_trip(minutes=17, trip_distance=3.3)],
        [
            make_trip(minutes=3 * n, trip_distance=n / 10, fare_amount=n)
            for n in range(1, 8)
        ],
        # In floating point, 0.9 / 7 * 7 != 0.9, so merging two partition means leaves a tiny nonzero variance.
        [make_trip(minutes=n, trip_distance=0.9, fare_amount=n) for n in range(1, 15)],
    ],
    ids=["too few trips", "one speed", "one distance"],
)
def test_underdetermined_tariff_is_null(spark, rows):
    assert_rows(
        fit_tariffs(make_trips_df(spark, rows)),
        [(JAN, len(rows), None, None, None, None)],
    )


def test_duration_model_outperforms_average_pace_baseline(spark, city, city_dir):
    predictions = duration_model(spark, city_dir).toPandas()
    assert len(predictions) == 1 + sum(row["file_month"] == APR for row in city)
    assert predictions.predicted_minutes.between(1, 180).all()
    actual = predictions.actual_minutes
    baseline = (
        predictions.trip_distance * actual.sum() / predictions.trip_distance.sum()
    )
    assert (predictions.predicted_minutes - actual).abs().mean() < 0.3 * (
        baseline - actual
    ).abs().mean()


def test_models_return_defaults_without_training_data(spark, tmp_path):
    write_trips(tmp_path / "trips.parquet", [make_trip()])
    make_zones_df(spark).write.parquet(str(tmp_path / "zones.parquet"))
    assert duration_model(spark, str(tmp_path)).first().predicted_minutes is None
    assert unknown_payment_model(spark, str(tmp_path)).first().cash_probability == 0.5


def test_cash_model_auc_and_calibration_on_holdout_month(spark, city_dir):
    predictions = unknown_payment_model(spark, city_dir).toPandas()
    assert (
        predictions.cash_probability.between(0, 1).all()
        and (predictions.kind == "unknown").sum() == 2
    )
    holdout = predictions[predictions.kind == "check"]
    is_cash = holdout.payment_type == 2
    assert (
        set(holdout.file_month) == {APR}
        and compute_auc(holdout.cash_probability, is_cash) > 0.75
    )
    assert holdout.cash_probability.mean() == pytest.approx(is_cash.mean(), abs=0.03)


def test_cash_model_avoids_target_leakage(spark, city_dir):
    trips_df = read_raw_trips(spark, city_dir).drop("tip_amount", "total_amount")
    zones_df = read_zone_lookup(spark, city_dir)
    unlabelled_df = trips_df.drop("payment_type").withColumn(
        "passenger_count", F.lit(None).cast("double")
    )
    scored_df = predict_cash(
        fit_cash_model(trips_df, zones_df),
        unlabelled_df.where("pulocationid IN (1, 3)"),
        zones_df,
    )
    means = dict(scored_df.groupBy("pulocationid").avg("cash_probability").collect())
    assert means == pytest.approx({1: 0.1, 3: 0.7}, abs=0.04)


def test_forecast_outperforms_seasonal_naive_baseline_without_leakage(
    spark, tmp_path, city, city_dir
):
    pickup_counts = Counter((row["pulocationid"], row[PICKUP].date()) for row in city)
    horizon = [
        (APR + timedelta(days=offset), APR + timedelta(days=offset % 7 - 7))
        for offset in range(28)
    ]
    forecast_df = demand_forecast(spark, city_dir)
    expected = [
        (zone, day, pickup_counts[zone, day], pickup_counts[zone, lag_day])
        for zone in (1, 2, 3, 4)
        for day, lag_day in horizon
    ]
    assert_rows(forecast_df.drop("forecast_trips"), expected)

    predictions = forecast_df.where("forecast_date < '2025-04-28'").toPandas()
    actual = predictions.actual_trips
    assert ((predictions.forecast_trips - actual) ** 2).sum() < 0.8 * (
        (predictions.naive_trips - actual) ** 2
    ).sum()
    write_trips(
        tmp_path / "trips.parquet",
        [row for row in city if row["file_month"] < APR] + EDGE_CASE_TRIPS,
    )
    assert_rows(
        demand_forecast(spark, str(tmp_path)).drop("actual_trips"),
        forecast_df.drop("actual_trips"),
    )


def test_forecast_is_robust_to_single_day_spike(spark, tmp_path, city, city_dir):
    def sum_forecast_by_zone(data_dir):
        return dict(
            demand_forecast(spark, data_dir)
            .groupBy("pulocationid")
            .sum("forecast_trips")
            .collect()
        )

    write_trips(
        tmp_path / "trips.parquet",
        city + [make_trip("2025-02-11", pulocationid=2)] * 3000,
    )
    assert sum_forecast_by_zone(str(tmp_path)) == pytest.approx(
        sum_forecast_by_zone(city_dir), rel=0.02
    )


def test_zones_cluster_by_hourly_profile_regardless_of_input_order(spark):
    rng = random.Random(9)
    hours_by_zone = {
        zone: [round(rng.gauss(6 * zone, 1.5)) % 24 for _ in range(20 + 5 * zone)]
        for zone in range(16)
    }
    rows = [
        make_trip(datetime(2025, 1, 6, hour), pulocationid=zone)
        for zone, hours in hours_by_zone.items()
        for hour in hours
    ]
    rows += [make_trip(pulocationid=99)] * 19 + [
        make_trip(pulocationid=None),
        make_trip(None, pulocationid=99),
    ] * 20

    profiles = np.array(
        [
            np.bincount(hours, minlength=24) / len(hours)
            for hours in hours_by_zone.values()
        ]
    )
    centroids = [profiles[cluster_id::4].mean(axis=0) for cluster_id in range(4)]
    expected = [
        (
            zone,
            len(hours_by_zone[zone]),
            int(profile.argmax()),
            zone % 4,
            math.dist(profile, centroids[zone % 4]) ** 2,
        )
        for zone, profile in enumerate(profiles)
    ]
    assert_rows(cluster_zones_by_demand(make_trips_df(spark, rows)), expected)
    assert_rows(
        cluster_zones_by_demand(make_trips_df(spark, reversed(rows)).repartition(3)),
        expected,
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    rows = [
        make_trip(datetime(2025, 1, 6, zone % 2), pulocationid=zone)
        for zone in range(5)
        for _ in range(20 + zone)
    ]
    result_df = cluster_zones_by_demand(make_trips_df(spark, rows)).select(
        "pulocationid", "cluster_id", "squared_distance"
    )
    assert_rows(result_df, [(zone, zone % 2, 0.0) for zone in range(5)])


def test_injected_anomalies_score_highest_with_correct_main_factor(spark, city):
    defaults = {"trip_distance": 3.0, "fare_amount": 14.5, "total_amount": 15.5}
    anomalies = {
        "duration": make_trip(minutes=-60, vendorid=11, **defaults),
        "tip": make_trip(
            vendorid=12, tip_amount=90.0, **defaults | {"total_amount": 105.5}
        ),
        "extras": make_trip(vendorid=14, **defaults | {"total_amount": 60.0}),
        "fare": make_trip(
            vendorid=15, **defaults | {"fare_amount": 1450.0, "total_amount": 1451.0}
        ),
        "distance": make_trip(vendorid=13, **defaults | {"trip_distance": 30.0}),
    }
    scored = score_trips(
        make_trips_df(spark, [*city, *anomalies.values()]), make_zones_df(spark)
    ).toPandas()
    top_scored = scored.nlargest(len(anomalies), "anomaly_score")
    assert dict(zip(top_scored.main_factor, top_scored.vendorid)) == {
        factor: row["vendorid"] for factor, row in anomalies.items()
    }
    assert scored.anomaly_score.quantile(0.99) < 3


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_case_trips_get_finite_scores_and_predictions(spark, odd_dir, ansi):
    spark = session_with(spark, {"spark.sql.ansi.enabled": ansi})
    scores = [
        row.anomaly_score
        for row in trip_anomaly_scores(spark, odd_dir).select("anomaly_score").collect()
    ]
    assert len(scores) == len(read_clean_rows(odd_dir)) and all(
        0 <= score < INF for score in scores
    )
    assert (
        duration_model(spark, odd_dir)
        .where("(predicted_minutes BETWEEN 1 AND 180) IS NOT TRUE")
        .isEmpty()
    )
    assert (
        unknown_payment_model(spark, odd_dir)
        .where("(cash_probability BETWEEN 0 AND 1) IS NOT TRUE")
        .isEmpty()
    )
    assert (
        demand_forecast(spark, odd_dir)
        .where("(forecast_trips BETWEEN 0 AND 1000) IS NOT TRUE")
        .isEmpty()
    )


@pytest.mark.parametrize("logistic", [False, True])
def test_fit_effects_handles_high_cardinality_feature(spark, logistic):
    df = spark.range(10_000).select(F.least("id", F.lit(4200)).alias("zone"))
    model = effects.fit_effects(
        df, (F.col("zone") % 2).cast("double"), ["zone"], logistic=logistic
    )
    assert len(model.effects["zone"]) == 4201
    assert all(
        (effect > 0) == (int(zone) % 2 == 1)
        for zone, effect in model.effects["zone"].items()
    )


def test_fit_raises_when_not_converged(spark, monkeypatch, city_dir, sample_dir):
    monkeypatch.setattr(effects, "MOST_ITERATIONS", 2)
    monkeypatch.setattr(kmeans, "MOST_ITERATIONS", 1)
    for query in (duration_model, unknown_payment_model):
        with pytest.raises(ConvergenceError):
            query(spark, city_dir)
    with pytest.raises(ConvergenceError):
        cluster_zones_by_demand(read_raw_trips(spark, sample_dir))


def test_outlier_scores_vary_smoothly_with_segment_size(spark):
    segment_sizes = {"a": 99, "b": 100, "c": 101}
    rows = [("rest", n % 7 / 10) for n in range(2000)]
    rows += [(name, 1.0) for name, size in segment_sizes.items() for _ in range(size)]
    points_df = spark.createDataFrame(rows, "segment string, x double")
    scored_df = outlier_scores(points_df, ["x"], "segment", list(segment_sizes), 0.05)
    scores = dict(
        scored_df.where("segment <> 'rest'")
        .select("segment", "anomaly_score")
        .collect()
    )
    assert scores["a"] > scores["b"] > scores["c"] > 0.98 * scores["a"]


def test_trips_with_non_finite_values_score_highest(spark, city):
    anomalies = [
        make_trip(vendorid=11, trip_distance=INF, total_amount=INF),
        make_trip(vendorid=12, fare_amount=NAN),
        make_trip(vendorid=13, total_amount=NAN),
        make_trip(
            None, vendorid=14, trip_distance=NAN, fare_amount=None, tip_amount=None
        ),
    ]
    top_scored = (
        score_trips(make_trips_df(spark, city + anomalies), make_zones_df(spark))
        .toPandas()
        .nlargest(4, "anomaly_score")
    )
    assert dict(zip(top_scored.vendorid, top_scored.main_factor)) == {
        11: "distance",
        12: "fare",
        13: "extras",
        14: "distance",
    }
