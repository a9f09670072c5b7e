from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from fleetmart.operators.merge import DuplicateKeyError
from fleetmart.sources.locations import CHECKPOINT_SETTING, scratch
from fleetmart.sources.tables import DailyTable, Table
from tests.builders import at, make_df, values

SCHEMA = "key string, time timestamp, value bigint"
KEY = ["key", "time"]
STORED_ROWS = [(None, at(25), 1), ("a", at(1), 1), ("a", at(25), 1), ("b", at(26), 1)]


@pytest.fixture
def daily(spark, folder):
    table = DailyTable(folder / "daily", "time")
    table.replace(make_df(spark, SCHEMA, STORED_ROWS))
    return table


def partition_files(table, day):
    return sorted(table.read_parts([day]).inputFiles())


def test_replace_overwrites_data_and_schema_without_affecting_earlier_reads(
    spark, folder
):
    table = Table(folder / "table")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    original_df = table.replace(spark.range(2))
    table.replace(table.read().selectExpr("string(id + 10) AS label"))
    assert (values(original_df, "id"), values(table.read(), "label")) == (
        [0, 1],
        ["10", "11"],
    )


def test_current_returns_latest_version(spark, folder):
    table = Table(folder / "table")
    version = table.stage(spark.range(1))
    for number in range(1, 20):
        table.publish(type(version)(number, version.schema, version.parts))
        assert table.current().number == number


def test_failed_and_unpublished_writes_leave_table_unchanged(spark, daily):
    with pytest.raises(PySparkException):
        daily.upsert(make_df(spark, SCHEMA, [("a", at(1), 2), ("a", None, 2)]), KEY)
    daily.stage(make_df(spark, SCHEMA, [("a", at(1), 3)]))
    assert values(daily.read()) == STORED_ROWS


def test_second_concurrent_writer_fails_to_publish(spark, folder):
    table = Table(folder / "table")
    first = table.stage(spark.range(1))
    second = table.stage(spark.range(2))
    table.publish(first)
    with pytest.raises(FileExistsError):
        table.publish(second)
    assert table.read().count() == 1


def test_upsert_replaces_whole_rows_and_leaves_other_partitions_unchanged(spark, daily):
    original_files = partition_files(daily, "2025-03-03")
    updates = [(None, at(25), 2), ("a", at(25), None), ("c", at(50), 2)]
    for _ in range(2):
        daily.upsert(make_df(spark, SCHEMA, updates), KEY)
        assert values(daily.read()) == [
            updates[0],
            STORED_ROWS[1],
            updates[1],
            STORED_ROWS[3],
            updates[2],
        ]
    assert partition_files(daily, "2025-03-03") == original_files
    assert daily.high_water() == at(50)
    assert values(daily.read_from(at(47)), "time") == [at(25), at(25), at(26), at(50)]


def test_upsert_rejects_duplicate_keys_type_changes_and_keys_without_time_column(
    spark, daily
):
    with pytest.raises(DuplicateKeyError):
        daily.upsert(make_df(spark, SCHEMA, [(None, at(1), 1), (None, at(1), 2)]), KEY)
    with pytest.raises(TypeError, match="stored as bigint"):
        daily.upsert(
            make_df(spark, "key string, time timestamp, value string", []), KEY
        )
    with pytest.raises(ValueError, match="must include time"):
        daily.upsert(make_df(spark, SCHEMA, []), ["key"])
    assert values(daily.read()) == STORED_ROWS


def test_added_column_is_preserved_when_later_upsert_omits_it(spark, daily):
    daily.upsert(make_df(spark, f"{SCHEMA}, extra bigint", [("a", at(25), 2, 7)]), KEY)
    daily.upsert(make_df(spark, SCHEMA, [("b", at(26), 3)]), KEY)
    assert values(daily.read(), "value", "extra") == [
        (1, None),
        (1, None),
        (2, 7),
        (3, None),
    ]


def test_derived_table_recomputes_only_changed_partitions_and_drops_deleted_ones(
    spark, folder, daily
):
    derived = DailyTable(folder / "derived", "time")

    def refresh():
        derived.derive(daily, lambda df: df.filter("value = 1"))
        return values(derived.read())

    assert refresh() == STORED_ROWS
    original_files = partition_files(derived, "2025-03-04")
    daily.upsert(make_df(spark, SCHEMA, [("a", at(1), 2)]), KEY)
    daily.upsert(make_df(spark, SCHEMA, [("c", at(50), 1)]), KEY)
    assert refresh() == [STORED_ROWS[0], *STORED_ROWS[2:], ("c", at(50), 1)]
    assert partition_files(derived, "2025-03-04") == original_files
    daily.replace(make_df(spark, SCHEMA, []))
    assert refresh() == []


def test_superseded_directories_contain_exactly_the_unreferenced_files(spark, daily):
    daily.upsert(make_df(spark, SCHEMA, [("a", at(25), 2)]), KEY)
    daily.stage(make_df(spark, SCHEMA, STORED_ROWS))
    all_files = set(Path(daily.location.path).rglob("*.parquet"))
    unreferenced_files = {
        file for path in daily.superseded() for file in Path(path).rglob("*.parquet")
    }
    assert unreferenced_files
    assert all_files - unreferenced_files == {
        Path(uri.removeprefix("file://")) for uri in daily.read().inputFiles()
    }


def test_scratch_creates_unique_directory_under_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    created_dirs = {Path(scratch(session, "test").path) for _ in range(2)}
    assert len(created_dirs) == 2
    assert created_dirs == set(tmp_path.iterdir())


@pytest.mark.parametrize(
    "master",
    [
        "yarn",
        "local-cluster[2,1,999]",
        "spark://example.org:7077",
        "k8s://https://example.org",
    ],
)
def test_scratch_requires_checkpoint_dir_on_cluster(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        scratch(cluster_session, "test")
