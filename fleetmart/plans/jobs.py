"""Scheduled jobs that turn fetched polls into published tables.

Every stage is either atomic or writes only missing data. An interrupted job can be rerun
with the same arguments without losing or duplicating data.

The `arrivals` argument is either a DataFrame of fetched polls, which the job first writes to the landing zone,
or an `Inbox` that the poller writes to directly.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from fleetmart.ingest.catalog import replace_catalog
from fleetmart.ingest.feeds import (
    REGION_FEED,
    STATION_FEED,
    STATUS_FEED,
    Feed,
    filter_by_feeds,
)
from fleetmart.ingest.landing import Inbox
from fleetmart.models.dimensions import region_dimension, station_dimension
from fleetmart.models.events import label_events
from fleetmart.plans.build import Verdict, build_models
from fleetmart.plans.refresh import refresh_history
from fleetmart.plans.warehouse import Warehouse
from fleetmart.quality.suite import check_models
from fleetmart.session import run_concurrently
from fleetmart.sources.locations import scratch_scope


@scratch_scope()
def run_catalog_job(
    arrivals: DataFrame | Inbox, warehouse: Warehouse, clock: datetime
) -> None:
    """Run the daily job: land catalog polls, overwrite both catalog tables, and update history and dimensions."""
    landing = _ingest_arrivals(arrivals, warehouse, STATION_FEED, REGION_FEED)

    def load_stations() -> DataFrame:
        catalog = replace_catalog(
            warehouse.catalog, landing.newest_day(STATION_FEED), STATION_FEED, clock
        )
        refresh_history(warehouse, catalog)
        return warehouse.history.read()

    def load_regions() -> DataFrame:
        region_list = replace_catalog(
            warehouse.region_list, landing.newest_day(REGION_FEED), REGION_FEED, clock
        )
        return warehouse.regions.replace(region_dimension(region_list))

    history, regions = run_concurrently(warehouse.spark, load_stations, load_regions)
    warehouse.stations.replace(station_dimension(history, regions))


@scratch_scope()
def run_status_job(
    arrivals: DataFrame | Inbox,
    warehouse: Warehouse,
    clock: datetime,
    full_refresh: bool = False,
) -> dict[str, Verdict]:
    """Run the hourly job: land status polls, ingest new documents, then build and validate all models."""
    warehouse.raw.ingest(
        _ingest_arrivals(arrivals, warehouse, STATUS_FEED).stream(STATUS_FEED), clock
    )
    return build_models(warehouse.sources(), warehouse, clock, full_refresh)


def run_event_job(warehouse: Warehouse, full_refresh: bool = False) -> Verdict:
    """Append events from new raw rows to the event log and validate it. Runs on its own schedule.

    The log is append-only, so changing the event rules requires a full refresh.
    """
    warehouse.events.append(
        label_events(warehouse.raw.stream()),
        full_refresh,
        source=warehouse.raw.log.origin(),
    )
    return Verdict.of(check_models({warehouse.events.name: warehouse.events.read()}))


def _ingest_arrivals(
    arrivals: DataFrame | Inbox, warehouse: Warehouse, *feeds: Feed
) -> Inbox:
    """Land the polls for the given feeds if needed, and return the inbox that holds their documents."""
    if isinstance(arrivals, Inbox):
        return arrivals
    warehouse.landing.land(filter_by_feeds(arrivals, *feeds))
    return warehouse.landing
