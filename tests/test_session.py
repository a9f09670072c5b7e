import pyarrow.parquet as pq
import pytest

from fleetmart.session import (
    apply_defaults,
    run_concurrently,
    use_microsecond_timestamps,
)
from fleetmart.sources.tables import Table

TIMESTAMP_TYPE_CONF = "spark.sql.parquet.outputTimestampType"
SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def test_explicit_session_config_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(SKEW_JOIN_CONF, "false")
    session.conf.set(TIMESTAMP_TYPE_CONF, "INT96")
    with use_microsecond_timestamps(apply_defaults(session)):
        assert session.conf.get(TIMESTAMP_TYPE_CONF) == "INT96"
    assert (
        session.conf.get(SKEW_JOIN_CONF),
        session.conf.get(TIMESTAMP_TYPE_CONF, None),
    ) == ("false", "INT96")


def test_timestamp_config_is_restored_after_outermost_context_exits(spark):
    session = spark.newSession()
    with use_microsecond_timestamps(session):
        with pytest.raises(OSError), use_microsecond_timestamps(session):
            raise OSError
        assert session.conf.get(TIMESTAMP_TYPE_CONF) == "TIMESTAMP_MICROS"
    assert session.conf.get(TIMESTAMP_TYPE_CONF, None) is None


def test_parquet_timestamps_have_min_max_statistics(spark, folder, tmp_path):
    Table(folder).replace(
        spark.range(1, numPartitions=1).selectExpr("timestamp_seconds(id) AS time")
    )
    (file,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).statistics.has_min_max


def test_run_concurrently_preserves_result_order_and_waits_before_raising(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(3).count())
        )
    assert finished == [3]
