"""Test that merging station polls in bulk matches merging them sequentially."""

import random

import pytest

from dockside.operators import station_merge
from dockside.operators.station_merge import merge_stations
from tests.support import (
    assert_same_rows,
    make_df,
    make_poll_rows,
    settings,
    station,
    collect_tuples,
)


def reference_merge(existing_rows, polls):
    merged_rows = list(existing_rows)
    for poll in polls:
        known_ids = {row["station_id"] for row in merged_rows}
        merged_rows += [row for row in poll if row["station_id"] not in known_ids]
        merged_rows = list({row["lat"]: row for row in merged_rows}.values())
    return [
        (row["station_id"], float(row["lat"]), row.get("batch_id"), row.get("pos"))
        for row in merged_rows
    ]


def run_merge(spark, existing_rows, polls):
    log_df = make_df(spark, "station_info_log", [row for poll in polls for row in poll])
    return merge_stations(
        make_df(spark, "stations_info", existing_rows), log_df
    ).select("station_id", "lat", "batch_id", "pos")


@pytest.mark.parametrize(("count", "survivor"), [(1, "y"), (2, "x"), (41, "y")])
def test_colocated_stations_evict_each_other_on_alternate_polls(spark, count, survivor):
    polls = [
        make_poll_rows(batch_id, station("x"), station("y"))
        for batch_id in range(count)
    ]
    assert collect_tuples(run_merge(spark, [], polls), "station_id", "batch_id") == [
        (survivor, count - 1)
    ]


def test_evicted_station_is_reinserted_at_new_location_and_evicts_another(spark):
    existing_rows = [station("a", 1, system_id=1), station("b", 2, system_id=1)]
    polls = [
        make_poll_rows(1, station("a", 2), station("c", 1)),
        make_poll_rows(2, station("a", 2), station("a", 3)),
    ]
    assert_same_rows(
        run_merge(spark, existing_rows, polls),
        [("c", 1.0, 1, 1), ("a", 2.0, 2, 0), ("a", 3.0, 2, 1)],
    )


def test_many_small_conflict_groups_match_sequential_merge(spark, any_limits):
    """Each of 300 areas has two locations: five station IDs are fixed at one or the other, and a sixth moves between them."""
    rng = random.Random(3)

    def make_random_station(area):
        station_index = rng.choices(range(6), [12, 2, 2, 4, 1, 1])[0]
        return station(
            f"{area}/{station_index}",
            2 * area + (rng.randrange(2) if station_index == 5 else station_index // 3),
            system_id=1,
        )

    existing_rows = [make_random_station(area) for area in range(0, 300, 2)]
    polls = [
        make_poll_rows(
            batch_id,
            *(
                make_random_station(area)
                for area in range(300)
                for _ in range(rng.choice([0, 1, 1, 1, 6]))
            ),
        )
        for batch_id in range(12)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        assert_same_rows(
            run_merge(spark, existing_rows, polls),
            reference_merge(existing_rows, polls),
        )


def test_hot_id_and_hot_location_are_not_replayed_row_by_row(
    spark, tiny_tasks, monkeypatch
):
    polls = [
        make_poll_rows(batch_id, station("rival" if batch_id == 200 else "hub", 1))
        for batch_id in range(400)
    ]
    polls.append(
        make_poll_rows(400, *(station(f"unplaced {i}", 0) for i in range(400)))
    )
    replayed_counts = []
    original_fn = station_merge._with_rival_groups

    def spy_on_grouping(conflicts_df, edges_df):
        replayed_counts.append(conflicts_df.count())
        return original_fn(conflicts_df, edges_df)

    monkeypatch.setattr(station_merge, "_with_rival_groups", spy_on_grouping)
    assert_same_rows(run_merge(spark, [], polls), reference_merge([], polls))
    assert replayed_counts == [7]
