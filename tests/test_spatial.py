"""Test geospatial searches against brute-force, all-pairs reference implementations."""

import math
import random
from collections import defaultdict

import pytest
from dockside.operators.spatial.zones import assign_weather_zones
from dockside.plans import geography
from dockside.session import SITES_PER_TASK
from tests.support import (
    SMALL_TASK_SETTINGS,
    assert_same_rows,
    distance_km,
    read_distinct_records,
    make_df,
    settings,
    station,
    status,
)

POINT_CLUSTERS = [
    (48.2, 16.4, 0.02),
    (48.2, 16.4, 0.001),
    (-16.8, 180.0, 0.01),
    (89.99, 0.0, 0.01),
    (-30.0, -70.0, 20.0),
]


def make_locations(seed, size, clusters=POINT_CLUSTERS):
    """Generate points in clusters: by default a city with a dense centre, the antimeridian, the pole and a sparse region."""
    rng = random.Random(seed)
    locations = []
    for lat, lon, spread in rng.choices(clusters, k=size):
        unwrapped_lon = lon + rng.uniform(-spread, spread) / math.cos(math.radians(lat))
        locations.append(
            (lat + rng.uniform(-spread, spread), (unwrapped_lon + 180) % 360 - 180)
        )
    return locations


def make_stations_at(locations, systems=1):
    return [
        {
            "row_id": row_id,
            "system_id": min(row_id % 5, systems - 1) << 40,
            **station(f"s{row_id}", *location),
        }
        for row_id, location in enumerate(locations)
    ]


def get_coordinates(record):
    return record["lat"], record["lon"]


def reference_greedy_moves(stations, statuses):
    max_bikes, station_by_id = defaultdict(int), {}
    for report in statuses:
        max_bikes[report["station_id"]] = max(
            max_bikes[report["station_id"]], report["num_bikes_available"]
        )
    for record in sorted(stations, key=lambda record: record["row_id"]):
        if record["station_id"] in max_bikes:
            station_by_id.setdefault(record["station_id"], record)
    surplus = {
        station_id: max_bikes[station_id] - record["capacity"] // 2
        for station_id, record in station_by_id.items()
    }
    pairs = sorted(
        (
            distance_km(get_coordinates(source), get_coordinates(target)),
            source["row_id"],
            target["row_id"],
            source_id,
            target_id,
        )
        for source_id, source in station_by_id.items()
        for target_id, target in station_by_id.items()
        if surplus[source_id] > 0 > surplus[target_id]
        and source["system_id"] == target["system_id"]
    )
    moves = []
    for km, _, _, source_id, target_id in pairs:
        if km <= 2 and (num_bikes := min(surplus[source_id], -surplus[target_id])):
            surplus[source_id] -= num_bikes
            surplus[target_id] += num_bikes
            moves.append(
                (
                    source_id,
                    target_id,
                    station_by_id[source_id]["system_id"],
                    num_bikes,
                    km,
                )
            )
    return moves


def test_rebalancing_matches_greedy_reference_on_sample_data(spark, larger_sample_dir):
    tables = (
        read_distinct_records(larger_sample_dir, name)
        for name in ("stations_info", "stations_status")
    )
    assert_same_rows(
        geography.rebalancing_moves(spark, larger_sample_dir),
        reference_greedy_moves(*tables),
    )


def assert_stable_zones(assignments, stations):
    location_by_row_id = {
        record["row_id"]: get_coordinates(record) for record in stations
    }
    assert sorted(row.row_id for row in assignments) == sorted(location_by_row_id)
    for system_id in {record["system_id"] for record in stations}:
        system_rows = [row for row in assignments if row.system_id == system_id]
        centroids = {
            row.zone_id: (row.centre_lat, row.centre_lon) for row in system_rows
        }
        assert len(centroids) == math.ceil(len(system_rows) / 10)
        for zone_id, centroid in centroids.items():
            member_ids = [row.row_id for row in system_rows if row.zone_id == zone_id]
            coords_rad = [
                tuple(map(math.radians, location_by_row_id[row_id]))
                for row_id in member_ids
            ]
            x = sum(math.cos(lat) * math.cos(lon) for lat, lon in coords_rad)
            y = sum(math.cos(lat) * math.sin(lon) for lat, lon in coords_rad)
            z = sum(math.sin(lat) for lat, _ in coords_rad)
            expected_centroid = math.degrees(
                math.atan2(z, math.hypot(x, y))
            ), math.degrees(math.atan2(y, x))
            assert (
                zone_id == min(member_ids)
                and distance_km(centroid, expected_centroid) < 1e-6
            )
        for row in system_rows:
            assert row.distance_km == pytest.approx(
                distance_km(location_by_row_id[row.row_id], centroids[row.zone_id]),
                abs=1e-8,
            )
            assert (
                row.distance_km
                <= min(
                    distance_km(location_by_row_id[row.row_id], centroid)
                    for centroid in centroids.values()
                )
                + 0.001
            )


@pytest.mark.parametrize("zones_per_block", [3, 2_000])
def test_zones_converge_and_are_independent_of_row_order_and_task_limits(
    spark, zones_per_block
):
    stations = make_stations_at(make_locations(6, 55) + [(1.0, 1.0)] * 26, systems=2)
    assignments = assign_weather_zones(
        make_df(spark, "stations_info", stations), zones_per_block=zones_per_block
    ).collect()
    assert_stable_zones(assignments, stations)
    with settings(spark, SMALL_TASK_SETTINGS):
        rerun_df = assign_weather_zones(
            make_df(spark, "stations_info", stations[::-1]),
            zones_per_block=zones_per_block,
        )
        assert_same_rows(rerun_df, map(tuple, assignments))


def test_zones_converge_on_sample_data(spark, larger_sample_dir):
    assignments = geography.weather_zones(spark, larger_sample_dir).collect()
    assert_stable_zones(
        assignments, read_distinct_records(larger_sample_dir, "stations_info")
    )
