"""Test the models against exact solutions, held-out trips and injected anomalies."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from farelake.models.anomalies import trip_anomaly_scores
from farelake.models.durations import (
    predict_durations,
    train_duration_model,
    trip_duration_prediction,
)
from farelake.models.forecast import forecast_demand, zone_demand_forecast
from farelake.models.rate_codes import rate_code_imputation
from farelake.models.tariffs import METERED_TRIP_FILTER, fare_tariff_regression
from farelake.models.tips import generous_tip_prediction
from farelake.models.zone_clusters import zone_demand_clusters
from farelake.schema import ROUTE, TRIP_KEY
from farelake.sources.trip_data import TripData
from tests.support import (
    ZONES,
    assert_same_rows,
    query_views,
    collect_rows,
    trip,
    collect_sorted_values,
    write_tables,
)


def test_tariffs_match_least_squares_solution(spark, data_dir):
    rows_by_year, expected = defaultdict(list), []
    for row in query_views(
        data_dir, f"SELECT * FROM trips WHERE {METERED_TRIP_FILTER}"
    ):
        rows_by_year[row["pickup_year"]].append(
            (1, row["trip_distance"], row["trip_duration_minutes"], row["fare_amount"])
        )
    for year, rows in sorted(rows_by_year.items()):
        design_matrix = np.array(rows)[:, :3]
        fares = np.array(rows)[:, 3]
        coefs = np.linalg.lstsq(design_matrix, fares)[0]
        expected.append(
            pytest.approx(
                (year, len(rows), *coefs, np.std(fares - design_matrix @ coefs)),
                rel=1e-8,
            )
        )

    assert collect_sorted_values(fare_tariff_regression(spark, data_dir)) == expected


def test_tariff_regression_skips_years_with_collinear_features(spark, tmp_path):
    def make_metered_trip(year, miles, minutes):
        return trip(
            f"{year}-05-05",
            60 * minutes,
            trip_distance=miles,
            fare_amount=3 + 2.5 * miles + 0.5 * minutes,
        )

    rows = [
        *(make_metered_trip(2023, 0.1, minutes) for minutes in range(1, 8)),
        *(make_metered_trip(2024, 0.1 * step, 3 * step) for step in range(1, 8)),
        *(make_metered_trip(2025, 0.1 * step, step * step) for step in range(1, 8)),
    ]
    tariffs = fare_tariff_regression(spark, write_tables(tmp_path, landing_trips=rows))

    assert collect_sorted_values(tariffs) == [
        pytest.approx((2025, 7, 3, 2.5, 0.5, 0), abs=1e-10)
    ]


def test_duration_model_beats_median_baseline_on_held_out_trips(spark, sample_dir):
    [baseline] = query_views(
        sample_dir,
        "SELECT median(trip_duration_minutes) AS m FROM trips WHERE pickup_year < 2025",
    )
    scored = trip_duration_prediction(spark, sample_dir).toArrow().to_pandas()

    median_abs_error = (scored.predicted_minutes - scored.actual_minutes).abs().median()

    assert (
        median_abs_error <= 0.6 * (baseline["m"] - scored.actual_minutes).abs().median()
    )


def test_saved_duration_model_scores_unseen_unlabeled_trips(
    spark, awkward_dir, tmp_path
):
    trips = TripData(spark, awkward_dir).trips()
    model_path = str(tmp_path / "model")
    train_duration_model(
        trips.where("pickup_location_id = 1 AND hour(pickup_datetime) = 0"), model_path
    )

    scored = predict_durations(
        trips.select("pickup_datetime", *ROUTE, "trip_distance"), model_path
    )

    assert all(
        0 < minutes < math.inf
        for minutes in collect_sorted_values(scored, "predicted_minutes")
    )


@pytest.mark.parametrize(
    ("earlier_trips", "minutes", "code"),
    [([], None, None), ([trip("2023-05-05", rate_code_id=7)], 10, 7)],
)
def test_models_handle_empty_or_single_row_training_data(
    spark, tmp_path, earlier_trips, minutes, code
):
    unseen_trip = trip(
        "2025-05-05 23:00", vendor_id=None, pickup_location_id=-9, rate_code_id=None
    )
    data_dir = write_tables(
        tmp_path, landing_trips=[*earlier_trips, unseen_trip], zone_lookup=ZONES
    )

    assert collect_sorted_values(
        trip_duration_prediction(spark, data_dir), "predicted_minutes"
    ) == [pytest.approx(minutes)]
    assert collect_sorted_values(
        rate_code_imputation(spark, data_dir), "predicted_code", "filled_code"
    ) == [(code, code)]
    assert 0 < generous_tip_prediction(spark, data_dir).first().probability <= 0.5


def test_tip_model_meets_auc_threshold_on_held_out_trips(spark, sample_dir):
    scored = generous_tip_prediction(spark, sample_dir).toArrow().to_pandas()
    num_positives = scored.generous.sum()
    num_negatives = (~scored.generous).sum()

    auc = (
        scored.probability.rank()[scored.generous].mean() - (num_positives + 1) / 2
    ) / num_negatives

    assert scored.probability.between(0, 1).all()
    assert auc >= 0.62


def test_rate_code_model_halves_errors_of_majority_class_baseline(spark, sample_dir):
    training_sql = "SELECT rate_code_id AS code FROM trips WHERE pickup_year < 2025 AND rate_code_id IS NOT NULL"
    code_counts = Counter(row["code"] for row in query_views(sample_dir, training_sql))
    imputed = rate_code_imputation(spark, sample_dir).toArrow().to_pandas()
    labeled = imputed[imputed.rate_code_id.notna()]

    assert set(imputed.predicted_code) <= code_counts.keys()
    assert (
        imputed.filled_code == imputed.rate_code_id.fillna(imputed.predicted_code)
    ).all()
    majority_code = max(code_counts, key=code_counts.get)
    assert (labeled.predicted_code != labeled.rate_code_id).sum() <= (
        labeled.rate_code_id != majority_code
    ).sum() / 2


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    daily = zone_demand_forecast(spark, sample_dir).toArrow().to_pandas()

    assert (daily.forecast_trips >= 0).all()
    assert ((daily.forecast_trips - daily.actual_trips) ** 2).sum() <= (
        (daily.naive_trips - daily.actual_trips) ** 2
    ).sum()
    assert daily.forecast_trips.sum() == pytest.approx(
        daily.actual_trips.sum(), rel=1 / 3
    )


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    trips = TripData(spark, awkward_dir).trips()
    start = date(2025, 12, 4)
    columns = ("pickup_location_id", "pickup_date", "forecast_trips")

    history_only_forecast = forecast_demand(
        trips.where(f"pickup_date < '{start}'"), start
    )

    assert_same_rows(
        collect_rows(forecast_demand(trips, start), *columns),
        collect_rows(history_only_forecast, *columns),
    )


def check_kmeans_cost_ratio(result, data_dir):
    """Assert that k-means converged and return the ratio of its sum of squared distances to a single cluster's."""
    sql = "SELECT pickup_location_id AS id, hour(pickup_datetime) AS h FROM trips"
    pickups = pd.DataFrame(query_views(data_dir, sql))
    counts = pd.crosstab(pickups.id, pickups.h).loc[
        lambda table: table.sum(axis=1) >= 20
    ]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    zones = result.toArrow().to_pandas().set_index("pickup_location_id").sort_index()
    centroids = profiles.groupby(zones.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert zones.trips.to_dict() == counts.sum(axis=1).to_dict()
    assert len(centroids) == min(4, len(profiles.drop_duplicates()))
    assert all(
        label == members.index.min() for label, members in zones.groupby("cluster_id")
    )
    assert list(zones.centre_distance) == pytest.approx(distances.min(axis=1), abs=1e-9)
    return (zones.centre_distance**2).sum() / (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_zone_clusters_converge_with_low_cost(spark, sample_dir):
    assert (
        check_kmeans_cost_ratio(zone_demand_clusters(spark, sample_dir), sample_dir)
        <= 0.6
    )


@pytest.mark.parametrize("rhythms", [2, 4, 5])
def test_duplicate_demand_profiles_leave_no_empty_clusters(spark, tmp_path, rhythms):
    rows = [
        trip(
            datetime(2024, 1, day, min(location, rhythms - 1)),
            pickup_location_id=location,
        )
        for location in range(12)
        for day in range(1, 21)
    ]
    data_dir = write_tables(
        tmp_path, landing_trips=[*rows, trip(pickup_location_id=99)]
    )

    assert (
        check_kmeans_cost_ratio(zone_demand_clusters(spark, data_dir), data_dir) <= 0.6
    )


def test_empty_input_produces_no_clusters(spark, empty_dir):
    assert zone_demand_clusters(spark, empty_dir).collect() == []


def test_every_trip_gets_a_finite_anomaly_score(spark, data_dir):
    scored = collect_rows(trip_anomaly_scores(spark, data_dir))

    assert_same_rows(
        scored, query_views(data_dir, f"SELECT {', '.join(TRIP_KEY)} FROM trips")
    )
    assert all(0 <= row["anomaly_score"] < math.inf for row in scored)


def test_injected_anomalies_get_highest_scores(spark, tmp_path):
    rng = random.Random(5)

    def make_scaled_trip(vendor=1, miles=1, minutes=1, fare=1, surcharge=1):
        """Build a trip with typical values scaled by the given factors. The anomalies below are synthetic."""
        fare_amount = fare * rng.uniform(11, 13)
        return trip(
            datetime(2024, 3, 4, 8) + timedelta(seconds=rng.randrange(3600)),
            minutes * rng.randint(500, 700),
            vendor_id=vendor,
            trip_distance=miles * rng.uniform(1.8, 2.2),
            fare_amount=fare_amount,
            total_amount=fare_amount + surcharge * rng.uniform(2, 4),
        )

    anomalies = [
        make_scaled_trip(11, miles=100),
        make_scaled_trip(12, minutes=30),
        make_scaled_trip(13, fare=10),
        make_scaled_trip(14, surcharge=40),
    ]
    data_dir = write_tables(
        tmp_path,
        landing_trips=[make_scaled_trip() for _ in range(300)] + anomalies,
        zone_lookup=ZONES,
    )

    top_anomalies = sorted(
        trip_anomaly_scores(spark, data_dir).collect(),
        key=lambda row: -row.anomaly_score,
    )[:4]
    signal_by_vendor = {row.vendor_id: row.main_signal for row in top_anomalies}

    assert signal_by_vendor.keys() == {11, 12, 13, 14}
    assert (signal_by_vendor[11], signal_by_vendor[12], signal_by_vendor[14]) == (
        "distance",
        "duration",
        "charges",
    )
    assert signal_by_vendor[13] in ("fare", "price")
