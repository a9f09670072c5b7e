"""Builders for small synthetic input tables, with defaults so that tests specify only the relevant values."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetmart.models.star import Sources, Star
from fleetmart.sources.inputs import SCHEMAS

START = datetime(2025, 3, 3, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(hours: float = 0, **timedelta_kwargs) -> datetime:
    """Return a timestamp offset from `START`, which is midnight UTC on a Monday."""
    return START + timedelta(hours=hours, **timedelta_kwargs)


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples. `schema` is an input table name or a DDL string."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in columns
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def records(df: DataFrame) -> list[dict]:
    """Return the rows as dicts with timezone-aware timestamps, which `collect` does not provide."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *expressions: str) -> list:
    """Collect `expressions` as sorted tuples, or as scalars for a single expression. Nulls sort first."""
    rows = [tuple(row.values()) for row in records(df.selectExpr(*expressions or "*"))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(expressions) == 1 else rows


def feed_record(
    station: str | None = "a",
    bikes: int | None = 5,
    docks: int | None = 15,
    **overrides,
) -> dict:
    """Build a status feed record for an operational station."""
    return {
        "station_id": station,
        "num_bikes_available": bikes,
        "num_ebikes_available": 0,
        "num_bikes_disabled": 0,
        "num_docks_available": docks,
        "num_docks_disabled": 0,
        "is_installed": 1,
        "is_renting": 1,
        "is_returning": 1,
        "last_reported": int(START.timestamp()),
    } | overrides


def raw_status_row(
    station: str | None, hour: float, loaded: float | None = None, **overrides
) -> dict:
    """Build a raw status row. The ingestion hour `loaded` defaults to the capture hour."""
    defaults = {
        "captured_at": at(hour),
        "last_reported": int(at(hour).timestamp()) - 60,
        "_source_file": "file",
        "_ingested_at": at(hour if loaded is None else loaded),
    }
    return feed_record(station, **defaults | overrides)


def catalog_row(station: str | None, hour: float, **overrides) -> dict:
    """Build a row for the catalog load at the given hour."""
    return {
        "captured_at": at(hour),
        "station_id": station,
        "station_name": f"Station {station}",
        "short_name": station,
        "latitude": 48.0,
        "longitude": -80.0,
        "capacity": 20,
        "region_id": "1",
        "station_type": "classic",
        "has_kiosk": True,
        "_ingested_at": at(hour),
    } | overrides


def region(region_id: str | None = "1", name: str | None = "North") -> dict:
    return {
        "captured_at": START,
        "region_id": region_id,
        "region_name": name,
        "_ingested_at": START,
    }


def star(spark: SparkSession, raw, catalog=(), regions=None) -> Star:
    """Build the star schema models from source rows. Defaults to a single region."""
    tables = {
        "station_status_raw": raw,
        "catalog_loads": catalog,
        "system_regions_raw": regions or [region()],
    }
    return Star(Sources(*(make_df(spark, name, rows) for name, rows in tables.items())))


def payload(items: list, collection: str = "stations") -> dict:
    return {"last_updated": 1, "ttl": 10, "data": {collection: items}}


def envelope(
    items: list, hour: float = 0, collection: str = "stations", **overrides
) -> str:
    fields = {
        "captured_at": at(hour).isoformat(),
        "source_url": "https://example.org/feed",
    }
    return json.dumps(fields | {"payload": payload(items, collection)} | overrides)


def poll(
    poll_id: int,
    feed: str,
    hour: float,
    response: dict | str | None,
    url: str = "https://example.org",
) -> tuple:
    return (
        poll_id,
        feed,
        at(hour),
        url,
        json.dumps(response) if isinstance(response, dict) else response,
    )
