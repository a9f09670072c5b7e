"""Load catalog documents into the station and region tables."""

from datetime import datetime

from pyspark.sql import DataFrame

from fleetmart.ingest.feeds import (
    REGION_FEED,
    STATION_FEED,
    Feed,
    load_time,
    parse_envelopes,
)
from fleetmart.operators.latest import latest_capture
from fleetmart.sources.locations import materialize
from fleetmart.sources.tables import Table

# Maps feed field names to table column names, where they differ.
_COLUMN_NAMES = {
    STATION_FEED.name: {"name": "station_name", "lat": "latitude", "lon": "longitude"},
    REGION_FEED.name: {"name": "region_name"},
}


def parse_catalog_records(
    documents: DataFrame, feed: Feed, newest_only: bool = False
) -> DataFrame:
    """Return one row per record in a catalog feed's readable documents, with its `captured_at`.

    Fields with a type mismatch become null and undeclared fields are ignored. `newest_only` keeps only
    the feed's latest capture, even if it has no records.
    """
    envelopes = parse_envelopes(documents).filter("captured_at IS NOT NULL")
    if newest_only:
        parsed = materialize(envelopes.select("captured_at", "document"), "envelopes")
        envelopes = latest_capture(parsed, "captured_at")
    return (
        feed.flatten(envelopes)
        .select("captured_at", *feed.fields)
        .withColumnsRenamed(_COLUMN_NAMES[feed.name])
    )


def replace_catalog(
    table: Table, documents: DataFrame, feed: Feed, ingested_at: datetime | None = None
) -> DataFrame:
    """Overwrite a catalog table with the feed's latest capture plus `_ingested_at`, and return the result."""
    latest_records = parse_catalog_records(documents, feed, newest_only=True)
    return table.replace(
        latest_records.selectExpr("*", f"{load_time(ingested_at)} AS _ingested_at")
    )
