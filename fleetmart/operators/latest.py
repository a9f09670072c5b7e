"""Helpers for reading a table's high-water mark and filtering rows by timestamp."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.expressions import quoted
from fleetmart.functions.instants import EPOCH, MICROSECOND, timestamp_literal, utc_date


def latest_capture(df: DataFrame, time_col: str) -> DataFrame:
    """Return all rows at the table-wide maximum of `time_col`, not the latest row per key."""
    return df.filter(F.col(time_col) == df.select(F.max(time_col)).scalar())


def collect_timestamps(df: DataFrame, *aggregates: str) -> list[datetime | None]:
    """Evaluate timestamp-valued SQL aggregates and return the results as UTC datetimes."""
    row = df.selectExpr(
        *(f"unix_micros({aggregate})" for aggregate in aggregates)
    ).first()
    return [None if micros is None else EPOCH + micros * MICROSECOND for micros in row]


def max_timestamp(df: DataFrame, time_col: str) -> datetime | None:
    """Return the maximum of `time_col`, or None if the input is empty."""
    return collect_timestamps(df, f"max({quoted(time_col)})")[0]


def filter_after(
    df: DataFrame, time_col: str, cutoff: datetime | None, day: str | None = None
) -> DataFrame:
    """Return rows whose `time_col` is strictly after `cutoff`, or all rows if `cutoff` is None.

    `day` names the partition column holding the UTC date of `time_col`. If present, older partitions are pruned.
    """
    if cutoff is None:
        return df
    if day in df.columns:
        df = df.filter(f"{quoted(day)} >= {utc_date(timestamp_literal(cutoff))}")
    return df.filter(f"{quoted(time_col)} > {timestamp_literal(cutoff)}")
