"""Check that jobs shuffle and write no more status data than necessary."""

import re
from contextlib import redirect_stdout
from functools import partial
from io import StringIO

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from fleetmart.catalogue import all_queries
from fleetmart.functions.expressions import aliased_columns
from fleetmart.learning.occupancy import forecast_fill, predict_emptying
from fleetmart.models.marts import system_hourly
from fleetmart.models.star import Star, read_raw
from fleetmart.models.status import status_partitioned_by_time
from fleetmart.operators import dedup, lookup, sizes
from fleetmart.operators.checks import build_report
from fleetmart.operators.merge import with_merge_action
from fleetmart.plans.build import build_models
from fleetmart.plans.warehouse import Warehouse
from fleetmart.quality.suite import checks_for
from fleetmart.session import MAX_OPEN_FILES, use_small_scan_partitions
from fleetmart.sources.locations import Location, materialize
from fleetmart.sources.tables import DailyTable
from fleetmart.streaming import live
from tests.builders import (
    at,
    make_df,
    catalog_row,
    raw_status_row,
    region,
    star,
    values,
)
from tests.comparison import assert_same_table
from tests.rough_data import write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write ten days of synthetic data for three co-located stations: nine bikes each, except one zero for "a"."""
    raw = [
        raw_status_row(station, hour, bikes=0 if (station, hour) == ("a", 24) else 9)
        for hour in range(0, 240, 12)
        for station in "abc"
    ]
    catalog = [catalog_row(station, 0) for station in "abc"]
    tables = {
        "station_status_raw": raw,
        "catalog_loads": catalog,
        "system_regions_raw": [region()],
    }
    return write_tables(tmp_path_factory.mktemp("tables"), tables)


@pytest.fixture
def writes(monkeypatch):
    """Record Parquet writes and return a function that looks up their query plans by path substring."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path, **options):
        recorded_writes.append((path, explain_plan(writer._df)))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return lambda substring: [
        plan for path, plan in recorded_writes if substring in path
    ]


def explain_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def shuffles(plan):
    """Return the input columns and partitioning of each shuffle in the plan."""
    return re.findall(
        r"^\(\d+\) Exchange\s+Input (.*)\nArguments: (.*)", plan, re.MULTILINE
    )


def is_shuffled_by(column, plan):
    assert shuffles(plan)
    return any(
        re.search(rf"\b{column}#", partitioning) for _, partitioning in shuffles(plan)
    )


def shuffled_columns(plan):
    return [set(re.findall(r"(\w+)#", columns)) for columns, _ in shuffles(plan)]


def test_rows_without_updates_are_labelled_without_a_join(awkward_spark, monkeypatch):
    target_df = awkward_spark.range(1000).selectExpr(
        "nullif(id, 0) AS key", "id % 7 AS time"
    )
    updates_df = make_df(
        awkward_spark, "key bigint, time bigint", [(None, 0), (1, 1), (1, 2)]
    )
    joined_row_counts = []
    original_join = type(target_df).join

    def join_spy(df, other, on, how):
        if how == "left":
            joined_row_counts.append(df.count())
        return original_join(df, other, on, how)

    monkeypatch.setattr(type(target_df), "join", join_spy)
    labelled_df = with_merge_action(
        target_df.union(updates_df).distinct(), target_df, updates_df, ["key", "time"]
    )
    assert joined_row_counts == [3]
    assert values(labelled_df.groupBy("merge_action").count()) == [
        ("inserted", 1),
        ("kept", 998),
        ("updated", 2),
    ]


def test_facts_are_deduplicated_joined_and_written_in_one_shuffle(
    awkward_spark, data_dir, writes
):
    assert (
        all_queries()["fct_station_availability"](awkward_spark, data_dir).count() == 60
    )
    (plan,) = writes("fleetmart-facts")
    assert len(shuffles(plan)) == 2, "one of them is the dimension's"


def test_all_rows_are_written_when_partitions_exceed_max_open_files(spark, folder):
    num_days = MAX_OPEN_FILES + 3
    df = spark.range(2 * num_days, numPartitions=1).selectExpr(
        "id", f"timestamp_seconds(id % {num_days} * 86400) AS time"
    )
    table = DailyTable(folder, "time", prearranged=True)
    assert_same_table(table.replace(df), df)
    assert len(table.current().parts) == num_days
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_presence_based_station_count_matches_distinct_count(spark):
    hours = (-500_000, -1, 0, 0.5, *range(1, 130))
    raw = [
        raw_status_row(station, hour, bikes=None if hour == 5 else 3)
        for station in ("a", None)
        for hour in hours
    ]
    catalog = [
        catalog_row("a", 0),
        catalog_row("a", 0.25, region_id="2"),
        catalog_row("b", 0.25, region_id="2"),
    ]
    facts_df = materialize(
        star(spark, [*raw, raw_status_row("b", 64)], catalog).facts, "test"
    )
    assert_same_table(
        system_hourly(facts_df, prearranged=False), system_hourly(facts_df)
    )


def test_duplicate_facts_are_detected_without_shuffling_by_capture_time(spark):
    models = star(
        spark,
        [raw_status_row(station, hour) for station in ("a", None) for hour in (0, 1)],
    ).gold_models()
    name = "fct_station_availability"
    facts_df = models["fct_station_availability"]
    report_df = build_report(
        name,
        facts_df.union(facts_df.filter("capture_hour = 1")),
        checks_for(name, models["dim_station"]),
    )
    assert not is_shuffled_by("captured_at", explain_plan(report_df))
    assert values(report_df.filter("check_type = 'unique'"), "failures") == [2]


def test_build_validates_and_aggregates_tables_without_extra_shuffles(
    spark, warehouse, writes
):
    build_models(
        star(
            spark,
            [raw_status_row("a", 0), raw_status_row("a", 1)],
            [catalog_row("a", 0)],
        ).sources,
        warehouse,
        at(1),
    )
    assert [is_shuffled_by("captured_at", plan) for plan in writes("/findings/")] == [
        False,
        False,
    ]
    assert ["count(distinct" in plan for plan in writes("agg_system_hourly")] == [False]
    assert values(warehouse.hourly.read(), "stations") == [1, 1]


@pytest.mark.parametrize(("chosen", "used"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_tables_use_zstd_unless_a_codec_is_configured(spark, tmp_path, chosen, used):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    warehouse = Warehouse(Location(session, str(tmp_path)))
    for table in (warehouse.daily_tallies, warehouse.health):
        table.replace(make_df(session, "last_seen_at timestamp", [(at(0),)]))
    footers = [pq.read_metadata(file) for file in tmp_path.rglob("*.parquet")]
    assert [
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    ] == [used] * 2


def test_latest_state_ranks_only_rows_from_latest_capture_per_station(
    spark, folder, monkeypatch
):
    ranked_row_counts = []

    def keep_greatest_spy(df, keys, order):
        ranked_row_counts.append(df.count())
        return dedup.keep_greatest(df, keys, order)

    monkeypatch.setattr(live, "keep_greatest", keep_greatest_spy)
    backlog = [raw_status_row(station, hour) for station in "ab" for hour in range(50)]
    latest_state = live.LiveLatestState(folder)
    latest_state.apply(
        make_df(
            spark,
            "station_status_raw",
            [*backlog, raw_status_row("a", 49, loaded=60, bikes=1)],
        )
    )
    assert ranked_row_counts == [3]
    assert values(latest_state.read(), "captured_at", "num_bikes_available") == [
        (at(49), 1),
        (at(49), 5),
    ]


def test_large_upsert_copies_unchanged_rows_without_shuffling_by_key(
    awkward_spark, tmp_path, writes
):
    table = DailyTable(
        Location(awkward_spark, str(tmp_path)) / "merged", "time", prearranged=True
    )
    df = awkward_spark.range(100).selectExpr(
        "nullif(id, 0) AS key", "timestamp_seconds(0) AS time"
    )
    table.replace(df)
    table.upsert(
        df.filter("key IS NULL OR key = 1").selectExpr("*", "7 AS extra"),
        ["key", "time"],
    )
    _, _, *copy_plans = writes("/merged/")
    assert [is_shuffled_by("key", plan) for plan in copy_plans] == [False, True]
    assert values(table.read(), "key", "extra") == [
        (None, 7),
        (1, 7),
        *((key, None) for key in range(2, 100)),
    ]


def test_upsert_preserves_false_positives_from_saturated_key_filter(
    awkward_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookup, "Sieve", partial(lookup.Sieve, cells=1))
    table = DailyTable(Location(awkward_spark, str(tmp_path)), "time", prearranged=True)
    df = awkward_spark.range(300).selectExpr(
        "id AS key", "timestamp_seconds(0) AS time"
    )
    table.replace(df.selectExpr("*", "false AS is_new"))
    table.upsert(
        df.filter("key < 30").selectExpr("*", "true AS is_new"), ["key", "time"]
    )
    assert values(table.read(), "key", "is_new") == [
        (key, key < 30) for key in range(300)
    ]


def test_live_occupancy_avoids_count_distinct_shuffle(spark, folder, writes):
    models = star(
        spark,
        [raw_status_row(station, hour) for station in "ab" for hour in (0, 0.5, 1)],
    )
    table = live.LiveHourlyOccupancy(folder, materialize(models.stations, "test"))
    table.apply(models.sources.raw)
    assert ["count(distinct" in plan for plan in writes("/tables/hourly")] == [False]
    assert values(table.read(), "stations", "observations") == [(2, 2), (2, 4)]


def test_nearest_bike_station_does_not_shuffle_by_capture_time(awkward_spark, data_dir):
    nearest_df = all_queries()["nearest_bike_station"](awkward_spark, data_dir)
    assert not is_shuffled_by("captured_at", explain_plan(nearest_df))
    assert values(nearest_df) == [("a", at(24), 2, "b", 0.0, 9)]


def test_fleet_snapshot_does_not_sort_input_before_shuffle(awkward_spark, data_dir):
    plan = explain_plan(all_queries()["hourly_fleet_snapshot"](awkward_spark, data_dir))
    assert "WindowGroupLimit" not in plan
    assert len(shuffles(plan)) == 3, "the rows, the dimension and the totals"


def test_only_skewed_keys_are_deduplicated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(sizes, "SMALL_INPUT_BYTES", 0)
    df = spark.range(400_000).selectExpr(
        "if(id % 2 = 0, NULL, id % 100) AS key", "id % 3 AS period", "id"
    )
    deduplicated_df = dedup.dedup_in_periods(df, ["key"], ["period"], ["id"])
    assert "WindowGroupLimit" in explain_plan(deduplicated_df)
    assert_same_table(
        deduplicated_df, df.groupBy("key", "period").agg(*aliased_columns(id="max(id)"))
    )


def test_status_rows_are_shuffled_without_their_sort_key(spark, data_dir):
    raw_df = read_raw(spark, data_dir)
    (columns,) = shuffled_columns(explain_plan(status_partitioned_by_time(raw_df)))
    assert columns - {"_range"} == set(raw_df.columns)


def test_live_status_does_not_shuffle_derived_columns(spark, data_dir, folder, writes):
    raw_df = read_raw(spark, data_dir)
    table = live.LiveStatus(folder)
    table.apply(raw_df)
    (plan,) = writes("/tables/status")
    assert shuffled_columns(plan)[0] - {"_range"} == set(raw_df.columns)
    assert_same_table(table.read(), status_partitioned_by_time(raw_df))


def test_quality_report_deduplicates_raw_rows_once(spark, data_dir, writes):
    report_df = all_queries()["quality_report"](spark, data_dir)
    shuffle_inputs = [
        columns
        for plan in [*writes(""), explain_plan(report_df)]
        for columns in shuffled_columns(plan)
    ]
    assert sum("_source_file" in columns for columns in shuffle_inputs) == 1
    assert len(report_df.collect()) == 44


def test_predict_emptying_builds_examples_in_one_shuffle(spark, data_dir, writes):
    predict_emptying(read_raw(spark, data_dir))
    assert [len(shuffles(plan)) for plan in writes("fleetmart-examples")] == [1]


def test_forecast_fill_builds_examples_in_one_shuffle(spark, data_dir, writes):
    forecast_fill(read_raw(spark, data_dir))
    assert [len(shuffles(plan)) for plan in writes("fleetmart-examples")] == [1]


@pytest.mark.parametrize(
    ("task_loads", "partitions"), [(2, 8), (32, 32), (1024, 1024), (2**40, 2000)]
)
def test_shuffle_partition_count_scales_with_input_size(
    spark, data_dir, writes, monkeypatch, task_loads, partitions
):
    raw_df = read_raw(spark, data_dir)
    monkeypatch.setattr(sizes, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(sizes, "input_bytes", lambda df: task_loads * 4 * 2**20)
    forecast_fill(raw_df)
    ((_, partitioning),) = shuffles(*writes("fleetmart-examples"))
    assert re.match(rf"hashpartitioning\(station_id#\d+, {partitions}\)", partitioning)


def test_high_shuffle_partition_count_requires_small_scan_partitions(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(sizes, "input_bytes", lambda df: 4 * 2**30)
    with use_small_scan_partitions(spark):
        assert sizes.sort_partitions(read_raw(spark, data_dir)) == 1024
    assert sizes.sort_partitions(read_raw(spark, data_dir)) == 200


def test_station_join_preserves_partition_count_of_large_input(
    awkward_spark, data_dir, monkeypatch
):
    monkeypatch.setattr(sizes, "input_bytes", lambda df: 128 * 2**20)
    plan = explain_plan(all_queries()["hourly_fleet_snapshot"](awkward_spark, data_dir))
    assert [", 32)" in partitioning for _, partitioning in shuffles(plan)] == [
        True,
        True,
        False,
    ]


@pytest.mark.parametrize("predict", [forecast_fill, predict_emptying])
def test_occupancy_models_shuffle_and_write_only_required_data(
    spark, scratch_dir, writes, predict
):
    raw = [
        raw_status_row(station, hour, bikes=hour % 7)
        for station in "ab"
        for hour in range(120)
    ]
    predictions_df = predict(make_df(spark, "station_status_raw", raw)).predictions
    (columns,) = shuffled_columns(*writes("fleetmart-examples"))
    assert not columns & {"last_reported", "_rescued_data"}
    (examples_dir,) = scratch_dir.glob("fleetmart-examples*/rows")
    examples = pq.read_table(examples_dir).flatten()
    (station_ids,) = (
        examples[name] for name in examples.column_names if name.endswith("station_id")
    )
    assert len(station_ids.drop_null()) == predictions_df.count() < examples.num_rows


def test_anomalies_compute_both_medians_in_one_shuffle_and_join_only_outliers(
    awkward_spark, data_dir, writes
):
    anomalies_df = all_queries()["occupancy_anomalies"](awkward_spark, data_dir)
    assert [len(shuffles(plan)) for plan in writes("fleetmart-odd-values")] == [1]
    assert "LeftSemi" in explain_plan(anomalies_df)
    assert values(anomalies_df) == [("a", at(24), 0, 9.0, 0.0)]


def test_hourly_mart_avoids_count_distinct_shuffle_after_large_join(
    spark, awkward_spark, data_dir
):
    hourly_df = Star.read(awkward_spark, data_dir).hourly
    assert "count(distinct" not in explain_plan(hourly_df)
    assert_same_table(hourly_df, Star.read(spark, data_dir).hourly)
