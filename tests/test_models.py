"""Tests that validate the models against reference solutions and held-out data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockside.models import usage_types
from dockside.plans import learning, sql
from dockside.sources.store import Store
from dockside.sources.tables import read_table
from tests.support import T0, assert_same_rows, connect_database, collect_tuples

CUTOFF = learning.DEFAULT_CUTOFF


@pytest.fixture(params=["sample_dir", "larger_sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def fetch(folder, dependencies, query):
    return (
        connect_database(folder)
        .sql(sql.build_standalone_statement(f"-- uses: {dependencies}\n{query}"))
        .fetchall()
    )


def copy_with_altered_counts(spark, folder, start_time, target_dir):
    """Copy the input, altering the counts fetched at or after ``start_time`` while preserving their validity."""
    altered_columns = {
        name: F.when(
            (F.col("fetched_at") >= start_time) & (F.col(name) >= 0), F.col("pos") % 2
        ).otherwise(F.col(name))
        for name in ("num_bikes_available", "num_docks_available")
    }
    read_table(spark, folder, "status_log").withColumns(altered_columns).write.parquet(
        f"{target_dir}/status_log.parquet"
    )
    read_table(spark, folder, "stations_info").write.parquet(
        f"{target_dir}/stations_info.parquet"
    )
    return str(target_dir)


@pytest.mark.parametrize("tables", ["larger_sample_dir", "odd_dir"])
def test_ridge_regression_matches_numpy_least_squares(spark, request, tables):
    folder = request.getfixturevalue(tables)
    query = """SELECT system_id, list([1, temperature, precipitation, wind_speed, clouds, rate])
               FROM status_weather WHERE reading_id IS NOT NULL AND capacity > 0 GROUP BY 1"""
    expected = []
    for system_id, rows in fetch(folder, "status_weather", query):
        rows = np.array(rows)
        # Apply the ridge penalty by appending four rows, each shrinking one coefficient toward zero.
        augmented = np.vstack([rows, np.eye(6)[1:5]])
        coefficients = np.linalg.lstsq(augmented[:, :5], augmented[:, 5])[0]
        rmse = np.sqrt(np.mean((rows[:, :5] @ coefficients - rows[:, 5]) ** 2))
        expected.append((system_id, len(rows), *coefficients.tolist(), float(rmse)))
    assert_same_rows(learning.weather_regression(spark, folder), expected)


def expected_forecast_rows(folder, cutoff):
    query = f"""
        WITH hours AS (
            SELECT station_id, floor(fetched_at / 3600)::BIGINT * 3600 AS hour_start, avg(rate) AS actual
            FROM placed_status WHERE capacity > 0 GROUP BY ALL
        )
        SELECT *, avg(actual) FILTER (hour_start < {cutoff}) OVER (PARTITION BY station_id) AS baseline
        FROM hours QUALIFY hour_start >= {cutoff} AND baseline IS NOT NULL"""
    return fetch(folder, "placed_status", query)


def expected_labelled_hours(folder):
    query = """
        WITH hours AS (
            SELECT station_id, floor(fetched_at / 3600)::BIGINT * 3600 AS start, min(num_bikes_available) = 0 AS empty
            FROM valid_status GROUP BY ALL
        )
        SELECT now.station_id, now.start, next.empty
        FROM hours now JOIN hours next ON now.station_id = next.station_id AND next.start = now.start + 3600"""
    return fetch(folder, "valid_status", query)


def test_forecast_outperforms_station_mean_baseline(spark, folder):
    rows = collect_tuples(learning.forecast_utilization(spark, folder))
    assert_same_rows([row[:-1] for row in rows], expected_forecast_rows(folder, CUTOFF))
    actual, baseline, forecast = np.array([row[2:] for row in rows]).T
    assert np.abs(actual - forecast).mean() <= 0.8 * np.abs(actual - baseline).mean()


def test_risk_model_outperforms_base_rate(spark, folder):
    examples = expected_labelled_hours(folder)
    rows = collect_tuples(learning.predict_empty_stations(spark, folder))
    assert_same_rows(
        [row[:-1] for row in rows],
        [example for example in examples if example[1] >= CUTOFF],
    )
    base_rate = np.mean(
        [label for _, hour_start, label in examples if hour_start + 3600 < CUTOFF]
    )
    label, risk = np.array([row[2:] for row in rows], float).T
    assert np.mean((risk - label) ** 2) <= 0.7 * np.mean((base_rate - label) ** 2)


@pytest.mark.parametrize("cutoff", [0, T0 + 2 * 86400])
def test_predictions_are_finite_with_edge_case_or_missing_history(
    spark, odd_dir, cutoff
):
    forecasts = collect_tuples(
        learning.forecast_utilization(spark, odd_dir, cutoff=cutoff)
    )
    assert_same_rows(
        [row[:-1] for row in forecasts], expected_forecast_rows(odd_dir, cutoff)
    )
    assert np.isfinite([row[-1] for row in forecasts]).all()
    risks = collect_tuples(
        learning.predict_empty_stations(spark, odd_dir, cutoff=cutoff)
    )
    assert_same_rows(
        [row[:-1] for row in risks],
        [row for row in expected_labelled_hours(odd_dir) if row[1] >= cutoff],
    )
    assert all(0 <= row[-1] <= 1 for row in risks)


def test_forecast_has_no_data_leakage(spark, sample_dir, tmp_path):
    altered_dir = copy_with_altered_counts(spark, sample_dir, CUTOFF, tmp_path)
    assert_same_rows(
        *(
            learning.forecast_utilization(spark, path).drop("actual")
            for path in (sample_dir, altered_dir)
        )
    )


def test_risk_model_has_no_data_leakage(spark, sample_dir, tmp_path):
    noon = CUTOFF + 12 * 3600
    prediction_dfs = [
        learning.predict_empty_stations(spark, path)
        .where(F.col("hour_start") < noon)
        .drop("label")
        for path in (
            sample_dir,
            copy_with_altered_counts(spark, sample_dir, noon, tmp_path),
        )
    ]
    assert_same_rows(*prediction_dfs)


def check_clusters_and_get_residual_ratio(spark, folder, out):
    """Assert that the clusters converged to the stored centroids and return the fraction of unexplained variance."""
    query = """SELECT station_id, hour(local_time), count(*),
                      avg(rate) - sum(sum(rate)) OVER station / sum(count(*)) OVER station
               FROM local_status GROUP BY 1, 2 WINDOW station AS (PARTITION BY station_id)"""
    assignments = learning.station_usage_types(spark, folder, out).collect()
    station_index = {row.station_id: i for i, row in enumerate(assignments)}
    profiles = np.zeros((len(assignments), 24))
    reading_counts = np.zeros(len(assignments))
    for station_id, hour, count, value in fetch(folder, "local_status", query):
        profiles[station_index[station_id], hour] = value
        reading_counts[station_index[station_id]] += count
    labels = np.array([row.usage_type for row in assignments])
    assert (
        set(labels) == {0, 1, 2, 3}
        and [row.readings for row in assignments] == reading_counts.tolist()
    )
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    stored_centroids = (
        Store(spark, out).read("usage_type_centres").orderBy("usage_type").collect()
    )
    assert np.allclose([row.centre for row in stored_centroids], centroids)
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(assignments)), labels]
    assert np.allclose(
        [row.distance for row in assignments],
        assigned_distances,
        atol=1e-9 * np.abs(profiles).max(),
    )
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    return (assigned_distances**2).sum() / (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("tables", ["sample_dir", "larger_sample_dir", "odd_dir"])
def test_usage_clusters_converge_and_explain_profile_variance(
    spark, request, tables, out
):
    assert (
        check_clusters_and_get_residual_ratio(
            spark, request.getfixturevalue(tables), out
        )
        <= 0.6
    )


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_cluster_count_matches_distinct_profiles_up_to_four(spark, kinds):
    profile_value = F.pow(30, F.least("id", F.lit(kinds - 1)))
    profiles_df = spark.range(40).select(
        F.col("id").cast("string").alias("station_id"),
        F.lit(1).alias("readings"),
        F.array_repeat(profile_value, 24).alias("profile"),
    )
    clustered_df, _ = usage_types.fit(profiles_df)
    assert_same_rows(
        clustered_df.select("usage_type", "distance").distinct(),
        [(label, 0.0) for label in range(kinds)],
    )


def test_clusters_converge_even_if_kmeans_stops_early(spark):
    profiles_df = spark.range(600, numPartitions=1).select(
        F.col("id").cast("string").alias("station_id"),
        F.lit(1).alias("readings"),
        F.array(*(F.rand(seed=hour % 3 * 1000) for hour in range(24))).alias("profile"),
    )
    vectors = np.array(
        [row.profile for row in profiles_df.orderBy("station_id").collect()]
    )

    def max_excess_distance(clustered_df):
        labels = np.array(
            [row.usage_type for row in clustered_df.orderBy("station_id").collect()]
        )
        distances = np.linalg.norm(
            vectors[:, None] - [vectors[labels == k].mean(axis=0) for k in range(4)],
            axis=2,
        )
        return (distances[np.arange(len(labels)), labels] - distances.min(axis=1)).max()

    assert (
        max_excess_distance(
            usage_types._cluster_profiles(profiles_df, 4, attempt=0, iterations=1)
        )
        > 0.01
    )
    assert max_excess_distance(usage_types.fit(profiles_df, iterations=1)[0]) <= 0.01
