"""Edge case and boundary tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from dockside.functions import clock, geo, measures, rules, text
from tests.support import T0, make_df, collect_tuples

NAN = float("nan")


def evaluate(spark, data_type, expression, values):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


def assert_maps(spark, data_type, expression, cases):
    assert dict(zip(cases, evaluate(spark, data_type, expression, cases))) == cases


def test_decimal_string_parsing(spark):
    valid = {"40.7": 40.7, " +.5\t": 0.5, "5.": 5.0, "-4E1": -40.0, "007": 7.0}
    invalid = dict.fromkeys(
        [
            None,
            "",
            " ",
            ".",
            "1e",
            "12,75",
            "1d",
            "0x1p3",
            "1_0",
            "nan",
            "4 5",
            "4\n5",
            "40°N",
        ]
    )
    assert_maps(spark, "string", text.decimal_number, valid | invalid)


def test_coordinate_validation_returns_first_error(spark):
    cases = {
        ("", "abc"): "missing",
        ("91", "east"): "not_numeric",
        (" ", "0"): "not_numeric",
        ("91", "181"): "latitude",
        ("NaN", "0"): "latitude",
        ("0", " -inf"): "longitude",
        ("90", "-180"): None,
    }
    points_df = make_df(spark, "req_lat string, req_lon string", cases)
    assert [
        row[0]
        for row in collect_tuples(points_df, rules.first_error(rules.point_rules()))
    ] == list(cases.values())


def test_weather_url_is_form_encoded(spark):
    [url] = evaluate(
        spark, "string", lambda lat: text.weather_url(lat, F.lit("-7.5e0")), [" +1.5"]
    )
    assert url == "https://weather.example/current?lat=+%2B1.5&lon=-7.5e0&units=metric"


def test_temperature_and_precipitation_band_boundaries(spark):
    cold = measures.COLD
    mild = measures.MILD
    warm = measures.WARM
    hot = measures.HOT
    temperatures = {
        9.9: cold,
        10: mild,
        20: mild,
        20.1: warm,
        30: warm,
        30.1: hot,
        None: hot,
        NAN: hot,
    }
    assert_maps(spark, "double", measures.temperature_band, temperatures)
    dry = measures.DRY
    light = measures.LIGHT
    moderate = measures.MODERATE
    heavy = measures.HEAVY
    amounts = {
        0: dry,
        0.1: light,
        2.5: light,
        7.6: moderate,
        7.7: heavy,
        -1: heavy,
        None: heavy,
    }
    assert_maps(spark, "double", measures.precipitation_band, amounts)


def test_haversine_distance(spark):
    cases = {
        (0, 0, 0, 1): 111.194927,
        (0, 179.5, 0, -179.5): 111.194927,
        (0, 0, 0, 180): 20015.086796,
        (12.0, 33.0, -12.0, -147.0): 20015.086796,
        (90, 0, 90, 120): 0,
        (5, 180, 5, -180): 0,
        (0, None, 0, 1): None,
    }
    pairs_df = make_df(spark, "a double, b double, c double, d double", cases)
    actual = [
        row[0]
        for row in collect_tuples(pairs_df, geo.haversine_km(*map(F.col, "abcd")))
    ]
    assert actual == pytest.approx(list(cases.values()))


def test_spherical_centroid_handles_antimeridian(spark):
    points_df = make_df(spark, "lat double, lon double", [(0, 179), (0, -177)])
    assert tuple(
        points_df.agg(*geo.spherical_centroid(F.col("lat"), F.col("lon"))).first()
    ) == pytest.approx((0, -179))


def test_timestamps_are_bucketed_in_utc(spark):
    assert_maps(
        spark,
        "double",
        clock.hour_of_day,
        {T0 - 0.001: 23, T0: 0, T0 + 3599.9999998: 0, -0.5: 23},
    )
    assert_maps(
        spark,
        "double",
        clock.utc_day,
        {T0 - 0.001: date(2024, 3, 30), -0.5: date(1969, 12, 31)},
    )
    assert_maps(spark, "double", clock.weekday, {T0: 7, T0 + 86400: 1})
    assert_maps(
        spark,
        "double",
        lambda timestamp: clock.ceil_to(timestamp, 3600),
        {0: 0, 0.25: 3600, -0.25: 0},
    )


def test_local_time_handles_dst_transition(spark):
    def vienna_hour(timestamp):
        return clock.hour_of_day(
            clock.to_local_seconds(timestamp, F.lit("Europe/Vienna"))
        )

    assert_maps(spark, "double", vienna_hour, {T0 + 3599.5: 1, T0 + 3600: 3})


def test_time_zone_defaults_to_utc_unless_exact_iana_name(spark):
    invalid_zones = dict.fromkeys(
        [None, "", "+02:00", "PST", "europe/vienna", " Asia/Tokyo", "Factory"], "UTC"
    )
    assert_maps(
        spark,
        "string",
        clock.zone_or_utc,
        invalid_zones | {"Asia/Kathmandu": "Asia/Kathmandu"},
    )


def test_correlation_of_constant_column_is_null_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).select(
        F.lit(0.1).alias("flat"), F.col("id").cast("double")
    )
    nullable_col = F.when(F.col("id") > 10, -F.col("id"))
    actual = df.agg(
        measures.pearson(F.col("flat"), F.col("id")),
        measures.pearson(nullable_col, F.col("id")),
    ).first()
    assert tuple(actual) == (None, pytest.approx(-1))
