"""Tests for physical plans: join strategies, shuffles and pushdown."""

import re

import pytest

from dockside.plans.catalog import JOBS
from dockside.sources.tables import read_table
from tests.support import plans_run_by, settings


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def untruncated_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield


@pytest.mark.parametrize(
    "name",
    [
        "nearest_station",
        "fill_station_weather",
        "attach_correlations",
        "frequent_request_points",
    ],
)
def test_jobs_avoid_cartesian_and_nested_loop_joins(spark, sample_dir, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin",
        get_physical_plan(JOBS[name](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name", ["parse_json_records", "status_weather_as_of", "outage_episodes"]
)
def test_parsing_and_history_jobs_avoid_python_udfs(spark, sample_dir, name):
    assert not re.search(
        "Python|InArrow|InPandas", get_physical_plan(JOBS[name](spark, sample_dir))
    )


def test_json_payload_is_parsed_once(spark, sample_dir):
    assert (
        get_physical_plan(
            JOBS["validate_station_information"](spark, sample_dir)
        ).count("parseJson")
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(JOBS["bike_flows"](spark, sample_dir))
    assert (
        "GreaterThanOrEqual(num_bikes_available,0)" in plan
        and "last_reported" not in plan
    )


@pytest.mark.parametrize(
    "name",
    ["bike_flows", "outage_episodes", "station_availability", "throttle_readings"],
)
def test_station_history_jobs_use_one_shuffle(spark, sample_dir, name):
    assert get_physical_plan(JOBS[name](spark, sample_dir)).count("Exchange") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_physical_plan(JOBS["top_stations"](spark, sample_dir)),
    )


def test_deduplication_reuses_join_shuffle(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(JOBS["capacity_mismatch_audit"](spark, sample_dir))
    assert plan.count("Exchange") == 2 and "Broadcast" not in plan


@pytest.fixture(scope="module")
def many_files(spark, larger_sample_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("many files")
    for table in ("feed_payloads", "weather_calls"):
        read_table(spark, larger_sample_dir, table).repartition(4).write.parquet(
            f"{folder}/{table}.parquet"
        )
    return str(folder)


def collect_all_plans(spark, job_name, folder):
    with plans_run_by(spark) as plans:
        JOBS[job_name](spark, folder).write.format("noop").mode("append").save()
    return "\n".join(plans)


@pytest.mark.parametrize(("name", "column"), [("publish_station_feeds", "_url#")])
def test_unbounded_poll_data_is_not_broadcast(spark, many_files, name, column):
    plans = collect_all_plans(spark, name, many_files)
    assert column in plans and "LeftOuter" in plans
    assert not re.search("BroadcastHashJoin.*LeftOuter", plans)


def test_only_duplicate_payloads_are_shuffled(spark, many_files):
    plan = get_physical_plan(JOBS["parse_station_status"](spark, many_files))
    unshuffled_plan, shuffled_plan = plan.split("Exchange hashpartitioning")
    assert "LeftAnti" in unshuffled_plan and "LeftSemi" in shuffled_plan


def test_weather_cache_uses_one_pass_and_one_checkpoint(spark, many_files, monkeypatch):
    df_class = type(spark.range(0))
    checkpoint_plans = []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpoint_plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    JOBS["publish_weather"](spark, many_files)
    assert [
        (plan.count("Exchange"), plan.count("MapInArrow")) for plan in checkpoint_plans
    ] == [(1, 1)]
