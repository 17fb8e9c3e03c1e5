"""Test atomic table commits."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dockside.sources.folder import Folder
from dockside.sources.store import Store, append, overwrite, overwrite_days
from tests.support import assert_same_rows, make_df, collect_tuples

DAYS = [date(2024, 3, day) for day in (1, 2, 3)]


def make_dated_df(spark, rows):
    return make_df(spark, "day string, n int", rows).withColumn("day", F.to_date("day"))


def test_failed_commit_leaves_all_tables_unchanged(spark, out):
    store = Store(spark, out)
    store.commit(
        [overwrite("a", spark.range(2)), overwrite("b", spark.range(3))], {"stream": 0}
    )
    failing_df = spark.range(9).select(
        F.when(F.col("id") < 8, F.col("id"))
        .otherwise(F.raise_error("lost"))
        .alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        store.commit(
            [overwrite("a", spark.range(5)), overwrite("b", failing_df)], {"stream": 1}
        )
    reopened = Store(spark, out)
    assert (
        reopened.read("a").count(),
        reopened.read("b").count(),
        reopened.progress,
    ) == (2, 3, {"stream": 0})


def test_table_can_be_overwritten_by_query_on_itself(spark, out):
    store = Store(spark, out)
    store.save("numbers", spark.range(3))
    for _ in range(5):
        store.save(
            "numbers", store.read("numbers").select((F.col("id") + 1).alias("id"))
        )
    assert_same_rows(Store(spark, out).read("numbers"), [(5,), (6,), (7,)])
    assert len(store.retired("numbers")) == 5
    assert all(
        Path(folder).exists()
        for folder in store.retired("numbers") + store.folders("numbers")
    )


def test_append_allows_new_columns_but_rejects_type_changes(spark, out):
    store = Store(spark, out)
    store.commit([append("t", make_df(spark, "a int, b int", [(1, 2)]))])
    store.commit([append("t", make_df(spark, "c string, a int", [("x", 3)]))])
    assert_same_rows(store.read("t"), [(1, 2, None), (3, None, "x")])
    with pytest.raises(TypeError):
        store.commit([append("t", make_df(spark, "a string", [("x",)]))])


def test_overwrite_days_leaves_other_partitions_untouched(spark, out):
    store = Store(spark, out)
    store.save(
        "t", make_dated_df(spark, [(day.isoformat(), 1) for day in DAYS]), by_day=True
    )
    untouched_folder = store.folders("t")[0]
    store.commit(
        [overwrite_days("t", make_dated_df(spark, [("2024-03-02", 7)]), DAYS[1:])]
    )
    assert store.folders("t")[0] == untouched_folder
    assert store.days("t") == DAYS[:2]
    assert_same_rows(store.read("t"), [(DAYS[0], 1), (DAYS[1], 7)])
    assert collect_tuples(store.read("t", DAYS[1:])) == [(DAYS[1], 7)]
    assert store.read("t", []).dtypes == store.read("t").dtypes


def test_stale_writer_is_rejected(spark, out):
    first_writer = Store(spark, out)
    stale_writer = Store(spark, out)
    first_writer.save("t", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.save("t", spark.range(2))
    assert Store(spark, out).read("t").count() == 1


def test_reading_unknown_table_raises(spark, out):
    with pytest.raises(LookupError):
        Store(spark, out).read("t")


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_round_trip_edge_case_values(spark, out, file_format):
    store = Store(spark, out)
    schema = "label string, rate double"
    rows = [(' a, "b"\nc ', 0.1 + 0.2), ("Cold (< 10°C)", None)]
    store.export("report", make_df(spark, schema, [("old", 1.0)]), file_format)
    assert_same_rows(
        store.export("report", make_df(spark, schema, rows), file_format), rows
    )


def test_export_is_replaced_only_on_success_and_previous_version_is_retained(
    spark, out
):
    store = Store(spark, out)
    store.export("numbers", spark.range(2), "json")
    store.export("numbers", spark.range(3), "json")
    [previous_export] = store.retired_exports()
    with pytest.raises(Exception, match="lost"):
        store.export(
            "numbers",
            spark.range(1).select(F.raise_error("lost").cast("long").alias("id")),
            "json",
        )
    assert (
        spark.read.json(f"{out}/numbers").count(),
        spark.read.json(previous_export).count(),
    ) == (3, 2)


def test_latest_manifest_is_found_with_few_existence_checks(spark, out, monkeypatch):
    for version in range(70):
        store = Store(spark, out)
        assert (store.version, store.progress.get("stream", 0)) == (version, version)
        store.commit([], {"stream": version + 1})
    exists_calls, original_exists = [], Folder.exists
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda folder, name: exists_calls.append(name) or original_exists(folder, name),
    )
    assert Store(spark, out).version == 70 and len(exists_calls) <= 14


def test_compaction_preserves_rows_in_fewer_folders(spark, out):
    store = Store(spark, out)
    for i in range(3):
        store.commit(
            [
                append(
                    "t",
                    make_dated_df(spark, [(day.isoformat(), i) for day in DAYS]),
                    by_day=True,
                )
            ]
        )
    rows_before_compaction = collect_tuples(store.read("t"))
    store.compact("t")
    assert len(store.folders("t")) == len(DAYS)
    assert_same_rows(store.read("t"), rows_before_compaction)


def test_small_write_compaction_merges_recent_writes_and_skips_large_one(
    spark, out, monkeypatch
):
    monkeypatch.setattr("dockside.sources.store._SMALL_WRITES_BYTES", 20_000)
    store = Store(spark, out)
    store.commit([append("plain", spark.range(50_000))])
    [large_folder] = store.folders("plain")
    for i in range(3):
        daily_df = make_dated_df(spark, [(day.isoformat(), i) for day in DAYS])
        store.commit(
            [append("plain", spark.range(1)), append("daily", daily_df, by_day=True)]
        )
    store.gather_small_writes()
    assert [len(store.folders(table)) for table in store.tables] == [
        3,
        2,
    ] and large_folder in store.folders("plain")
    assert (store.read("plain").count(), store.read("daily", DAYS[:1]).count()) == (
        50_003,
        3,
    )
