"""Test scalability: shuffle counts, scan pruning, broadcast thresholds and skew handling."""

import re

import pytest

from fleetmart.catalogue import all_queries
from fleetmart.functions.instants import DAY, HOUR, MINUTE
from fleetmart.ingest.status import RawStatusTable
from fleetmart.models.facts import (
    availability_facts,
    build_range_partitioned_facts,
    build_facts_from_raw,
)
from fleetmart.models.marts import system_hourly
from fleetmart.models.star import Star, read_raw
from fleetmart.models.status import station_status, status_partitioned_by_time
from fleetmart.operators import dedup, sequences, sizes, skew
from fleetmart.operators.latest import filter_after
from fleetmart.operators.lookup import lookup_join
from fleetmart.quality import offenders
from fleetmart.sources.documents import stream_documents
from fleetmart.sources.locations import materialize
from tests.builders import at, envelope, feed_record, values
from tests.comparison import assert_same_table

ROWS = 600_000
COALESCE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lopsided(awkward_spark):
    """Return a skewed DataFrame spanning about a month, in which a third of the rows have key 0."""
    columns = (
        "if(id % 3 = 0, 0, id % 1000) AS key",
        "timestamp_seconds(id * 4) AS time",
        "id",
    )
    return awkward_spark.range(ROWS).selectExpr(*columns)


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition, with AQE coalescing off so tiny ones are not merged."""
    df.sparkSession.conf.set(COALESCE_PARTITIONS_CONF, False)
    counts = values(
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count(), "count"
    )
    df.sparkSession.conf.unset(COALESCE_PARTITIONS_CONF)
    return max(counts) / sum(counts)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("flatten_status", 0),
        ("station_events", 0),
        ("dedup_latest", 1),
        ("state_episodes", 2),
        ("frozen_reports", 2),
        ("rush_hour_shortages", 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    spark, sample_dir, plan_of, name, shuffles
):
    plan = plan_of(all_queries()[name](spark, sample_dir))
    assert count_shuffles(plan) == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_hourly_mart_counts_distinct_stations_without_extra_shuffle(
    spark, sample_dir, plan_of
):
    star = Star.read(spark, sample_dir)
    facts = availability_facts(
        station_status(star.sources.raw, slice_width=HOUR),
        materialize(star.stations, "test"),
    )
    assert count_shuffles(plan_of(system_hourly(facts))) == 2


def test_each_document_is_parsed_once(spark, sample_dir, plan_of):
    assert (
        plan_of(all_queries()["flatten_status"](spark, sample_dir)).count("parseJson")
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(all_queries()["station_events"](spark, sample_dir))
    assert "EqualTo(is_installed,0)" in re.search("PushedFilters: .*", plan)[0]
    assert "_source_file" not in plan


def test_lookback_filter_prunes_raw_partitions(folder, tmp_path, plan_of):
    raw_table = RawStatusTable(folder / "raw")
    documents = stream_documents(folder / "inbox")
    (tmp_path / "inbox/lines.json").write_text(
        "\n".join(envelope([feed_record()], hour) for hour in (0, 48))
    )
    raw_table.ingest(documents)
    recent_df = filter_after(
        raw_table.read(), "captured_at", at(45), day="capture_date"
    )
    assert "2025-03-04" in re.search("PartitionFilters: .*", plan_of(recent_df))[0]
    assert values(recent_df, "captured_at") == [at(48)]


def test_lookup_join_above_broadcast_threshold_avoids_skew(
    awkward_spark, lopsided, plan_of
):
    joined_df = lookup_join(
        lopsided,
        awkward_spark.range(1000).selectExpr("id AS key", "-id AS label"),
        ["key"],
        "time",
    )
    assert "Broadcast" not in plan_of(joined_df)
    assert values(joined_df, "count(*)", "count_if(label = -key)") == [(ROWS, ROWS)]
    assert largest_partition_share(joined_df) < 0.3


def test_dedup_spreads_hot_key_across_partitions(lopsided):
    assert (
        largest_partition_share(
            dedup.dedup_in_slices(lopsided, ["key"], "time", ["id"])
        )
        < 0.3
    )


@pytest.mark.parametrize(
    "deduplicate", [dedup.dedup_in_slices, dedup.dedup_in_time_ranges]
)
def test_heavily_duplicated_rows_are_reduced_before_shuffle(
    lopsided, plan_of, monkeypatch, deduplicate
):
    monkeypatch.setattr(sizes, "SMALL_INPUT_BYTES", 0)
    input_df = lopsided.selectExpr(
        "key", "if(key = 0, timestamp_seconds(0), time) AS time", "id"
    )
    deduped_df = deduplicate(input_df, ["key"], "time", ["id"])
    assert ", Partial" in plan_of(deduped_df)
    assert ", Partial" not in plan_of(deduplicate(lopsided, ["key"], "time", ["id"]))
    assert values(deduped_df, "count(*)", "max(if(key = 0, id, NULL))") == [
        (input_df.where("key > 0").count() + 1, ROWS - 3)
    ]


def test_slice_width_decreases_with_input_size(spark):
    assert [
        sizes.slice_width(spark.range(num_rows)) for num_rows in (10**3, 10**13)
    ] == [DAY, MINUTE]


def test_only_hot_keys_get_narrow_slices_without_resampling_downstream(
    lopsided, plan_of, monkeypatch
):
    monkeypatch.setattr(sizes, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(
        sizes, "DAILY_SLICES_UP_TO_BYTES", sizes.input_bytes(lopsided) // 24
    )
    deduped_df = dedup.dedup_in_slices(lopsided, ["key"], "time", ["id"])
    monkeypatch.delattr(skew.Skew, "sampled")
    slice_counts = (
        deduped_df.selectExpr("key", sequences.slice_start(deduped_df, ["key"], "time"))
        .distinct()
        .groupBy("key")
        .count()
    )
    assert values(
        slice_counts, "max(if(key = 0, count, 0))", "max(if(key = 0, 0, count))"
    ) == [(667, 28)]
    assert (
        count_shuffles(
            plan_of(sequences.sessionize(deduped_df, ["key"], "time", "id % 2"))
        )
        == 2
    )


def test_salting_replicates_dimension_rows_only_for_hot_keys(awkward_spark, lopsided):
    salt_expr = skew.Skew.sampled(lopsided, ["key"]).every_salt()["_salt"]
    counts = (
        awkward_spark.range(1000)
        .selectExpr("int(id) AS key")
        .selectExpr("key", salt_expr)
        .groupBy("key")
        .count()
    )
    assert values(counts.where("count > 1"), "key") == [0]


def test_facts_with_large_dimension_shuffle_once_to_build_and_once_to_write(
    spark, awkward_spark, sample_dir, plan_of, monkeypatch
):
    expected = Star.read(spark, sample_dir).facts.toArrow()
    monkeypatch.setattr(sizes, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3_000)
    monkeypatch.setattr(skew, "SAMPLED_SHARE", 0.05)
    star = Star.read(awkward_spark, sample_dir)
    stations = materialize(star.stations, "test")
    facts = build_facts_from_raw(star.sources.raw, stations)
    assert len(skew.Skew.of(facts, ["station_id"]).pieces) == 1
    output_df = build_range_partitioned_facts(
        materialize(status_partitioned_by_time(star.sources.raw), "test"), stations
    )
    assert [count_shuffles(plan_of(df)) for df in (facts, output_df)] == [
        2,
        3,
    ], "one of them is the dimension's"
    assert_same_table(facts, expected)
    assert_same_table(output_df, expected)


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (lambda raw_df, _: status_partitioned_by_time(raw_df), 2),
        (lambda raw_df, _: offenders.find_out_of_range_values(raw_df), 2),
        (lambda raw_df, _: offenders.find_duplicate_captures(raw_df), 1),
        (lambda raw_df, root: offenders.quarantine(raw_df, root)[1], 2),
    ],
    ids=["status", "ranges", "repeats", "quarantine"],
)
def test_jobs_avoid_redundant_scans_of_large_raw_table(
    awkward_spark, sample_dir, folder, monkeypatch, job, scans
):
    monkeypatch.setattr(sizes, "SMALL_INPUT_BYTES", 0)
    raw_df = read_raw(awkward_spark, sample_dir)
    rows_scanned = awkward_spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    job(raw_df.mapInArrow(count_rows, raw_df.schema), folder).write.format("noop").mode(
        "append"
    ).save()
    assert rows_scanned.value == scans * raw_df.count()
