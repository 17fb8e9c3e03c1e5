"""Test that skew-resistant operators match their naive equivalents and distribute hot keys across tasks."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dockside.operators import timeline
from dockside.operators.components import label_components
from dockside.operators.skew import deduplicate_log, find_hot_keys, lookup
from dockside.operators.throttle import serve_from_cache, throttle
from dockside.operators.timeline import Timeline, as_of_join
from tests.support import (
    assert_same_rows,
    make_df,
    plans_run_by,
    settings,
    measure_shuffle_bytes,
    collect_tuples,
)

EVENT_SCHEMA = "key string, time double, id bigint, value bigint"


def make_skewed_events(seed, size=900, time_span=4000):
    """Generate events where roughly half share one hot key, and half of those share one timestamp."""
    rng = random.Random(seed)
    keys = rng.choices(["hot", "burst", None, *"abcdefgh"], [8, 8, 3, *[1] * 8], k=size)
    return [
        (
            ("hot", time_span / 2, event_id, rng.choice([None, 1, 2]))
            if key == "burst"
            else (
                key,
                rng.randrange(time_span * 4) / 4,
                event_id,
                rng.choice([None, None, rng.randrange(999)]),
            )
        )
        for event_id, key in enumerate(keys)
    ]


def largest_task_share(spark, df):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = [
            size
            for _, size in collect_tuples(df.groupBy(F.spark_partition_id()).count())
        ]
    return max(partition_sizes) / sum(partition_sizes)


def test_only_keys_above_threshold_are_hot(spark, tiny_tasks):
    df = make_df(spark, EVENT_SCHEMA, make_skewed_events(0))
    assert collect_tuples(
        df.where(find_hot_keys(df, ["key"]).matches).select("key").distinct()
    ) == [("hot",)]


def test_key_with_five_million_compressible_rows_is_hot_by_default(spark, out):
    spark.range(5_001_000).select(
        F.greatest("id", F.lit(5_000_000)).alias("key")
    ).write.parquet(out)
    df = spark.read.parquet(out)
    assert collect_tuples(df.where(find_hot_keys(df, ["key"]).matches).distinct()) == [
        (5_000_000,)
    ]


@pytest.mark.parametrize(("width", "broadcast"), [(10, True), (20_000, False)])
def test_broadcast_decision_uses_measured_size_not_estimate(spark, width, broadcast):
    lookup_df = spark.range(1_000).select(
        "id", F.lpad(F.col("id").cast("string"), width, "x").alias("text")
    )
    with plans_run_by(spark) as plans:
        assert (
            lookup(spark.range(5), lookup_df, ["id"])
            .agg(F.sum(F.length("text")))
            .first()[0]
            == 5 * width
        )
    assert any("BroadcastHashJoin" in plan for plan in plans) == broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("distinct", [False, True])
def test_salted_lookup_matches_plain_join(spark, tiny_tasks, how, distinct):
    df = make_df(
        spark, EVENT_SCHEMA, make_skewed_events(1) + make_skewed_events(1)[:50] * 3
    )
    lookup_df = make_df(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
    )
    expected_df = (df.distinct() if distinct else df).join(lookup_df, "key", how)
    assert_same_rows(lookup(df, lookup_df, ["key"], how, distinct), expected_df)


def test_salted_lookup_distributes_hot_key(spark, tiny_tasks):
    joined_df = lookup(
        make_df(spark, EVENT_SCHEMA, make_skewed_events(1)),
        make_df(spark, "key string, label int", [("hot", 1)]),
        ["key"],
    )
    assert largest_task_share(spark, joined_df) < 0.5


def test_salted_lookup_distributes_duplicate_rows(spark, tiny_tasks):
    duplicates_df = spark.range(0, 1000, numPartitions=20).select(
        F.least("id", F.lit(3)).alias("key")
    )
    assert (
        largest_task_share(
            spark, lookup(duplicates_df, spark.range(4).toDF("key"), ["key"])
        )
        < 0.5
    )


def test_timeline_matches_window_functions(spark, any_limits):
    df = make_df(
        spark, EVENT_SCHEMA, make_skewed_events(2) + make_skewed_events(2)[:9] * 40
    )
    event_timeline = Timeline.of(df, ["key"], ["time", "id"]).add(
        before=timeline.lag("id"),
        after=timeline.lead("id"),
        known=timeline.last_non_null("value"),
        peak=timeline.preceding_max("value"),
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = df.distinct().select(
        "*",
        F.lag("id").over(window),
        F.lead("id").over(window),
        F.last("value", True).over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert_same_rows(event_timeline.rows, expected_df)
    is_high_value = F.col("value") > 900
    renumbered = event_timeline.where(is_high_value).add(number=timeline.row_number())
    assert_same_rows(
        renumbered.rows,
        expected_df.where(is_high_value).select("*", F.row_number().over(window)),
    )


def test_timeline_splits_same_timestamp_burst_across_slices(spark, tiny_tasks):
    sliced_df = Timeline.of(
        make_df(spark, EVENT_SCHEMA, make_skewed_events(3)), ["key"], ["time", "id"]
    ).sliced
    slice_sizes = [
        size for _, size in collect_tuples(sliced_df.groupBy("_slice").count())
    ]
    assert max(slice_sizes) < sum(slice_sizes) / 8


def test_as_of_join_matches_brute_force_search(spark, any_limits):
    left = make_skewed_events(4, 300)
    right = make_skewed_events(5, 200)

    def find_latest_match_id(row):
        candidates = [
            (time, event_id)
            for key, time, event_id, _ in right
            if key == row[0] and time <= row[1]
        ]
        return max(candidates, default=(None, None))[1]

    order_by = ["time", "id"]
    joined_df = as_of_join(
        make_df(spark, EVENT_SCHEMA, left),
        make_df(spark, EVENT_SCHEMA, right),
        ["key"],
        order_by,
        order_by,
        "match",
    )
    assert_same_rows(
        joined_df.select("id", "match.id"),
        [(row[2], find_latest_match_id(row)) for row in left],
    )


def test_dropped_rows_do_not_extend_throttle_interval(spark):
    df = make_df(
        spark,
        "key string, time double",
        [("k", time) for time in (100, 299, 350, 400, 699, 700)],
    )
    assert_same_rows(
        throttle(df, ["key"], ["time"]), [("k", 100), ("k", 400), ("k", 700)]
    )


@pytest.mark.parametrize("lifetime", [0.5, 7, 30, 300, 9000])
def test_throttle_matches_sequential_reference(spark, any_limits, lifetime):
    rows = make_skewed_events(6, 3000)
    expected, last_emitted_at = [], {}
    for row in sorted(rows, key=lambda row: row[1:3]):
        if (
            row[0] not in last_emitted_at
            or row[1] - last_emitted_at[row[0]] >= lifetime
        ):
            last_emitted_at[row[0]] = row[1]
            expected.append(row)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 64}):
        assert_same_rows(
            throttle(
                make_df(spark, EVENT_SCHEMA, rows + rows[:99]),
                ["key"],
                ["time", "id"],
                lifetime,
            ),
            expected,
        )


@pytest.mark.parametrize("lifetime", [7, 300])
def test_serve_from_cache_matches_sequential_reference(spark, any_limits, lifetime):
    rows = make_skewed_events(8, 2000)
    cache = {}
    expected = []
    for key, time, event_id, value in sorted(rows, key=lambda row: row[1:3]):
        if key not in cache or time - cache[key][0] >= lifetime:
            cache[key] = (
                (-math.inf, None, None) if value is None else (time, event_id, value)
            )
        expected.append((event_id, *cache[key][1:]))
    df = make_df(spark, EVENT_SCHEMA, rows + rows[:99])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 16}):
        served_df = serve_from_cache(
            df, find_hot_keys(df, ["key"]), ["time", "id"], "value", lifetime
        )
        assert_same_rows(served_df.select("id", "cached.id", "cached.value"), expected)


def test_connected_components_of_chain_star_and_isolated_nodes(spark, any_limits):
    chain_nodes = random.Random(7).sample(range(150), 150)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((200, leaf) for leaf in range(201, 260)),
        (300, 300),
        (301, 302),
    ]
    nodes_df = make_df(
        spark,
        "node bigint",
        [(node,) for node in [*range(150), *range(200, 260), *range(300, 304)]],
    )
    labelled_df = label_components(
        nodes_df, "node", make_df(spark, "a bigint, b bigint", edges + edges[:20])
    )
    components_df = labelled_df.groupBy("component").agg(
        F.min("node").alias("least"), F.max("node"), F.count("*")
    )
    expected = [
        (0, 149, 150),
        (200, 259, 60),
        (300, 300, 1),
        (301, 302, 2),
        (303, 303, 1),
    ]
    assert_same_rows(components_df.drop("component"), expected)


def test_heavily_duplicated_row_is_deduplicated_before_shuffle(spark):
    def deduplicate_with_copies(num_copies):
        return deduplicate_log(
            make_df(spark, EVENT_SCHEMA, rows + rows[:1] * num_copies), ["id"]
        )

    rows = [
        *make_skewed_events(0, size=50),
        ("same id", None, 0, None),
        ("no id", None, None, None),
    ]
    with settings(spark, {"spark.dockside.hotKeyRows": 100}):
        assert_same_rows(deduplicate_with_copies(1000), rows)
        assert (
            measure_shuffle_bytes(deduplicate_with_copies(9000))
            < measure_shuffle_bytes(deduplicate_with_copies(1000)) + 500
        )
