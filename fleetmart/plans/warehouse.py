"""Layout of the warehouse tables under a single root directory."""

from datetime import timedelta

from fleetmart.ingest.landing import LandingZone
from fleetmart.ingest.status import RawStatusTable
from fleetmart.models.star import Sources
from fleetmart.models.status import LOOKBACK
from fleetmart.sources.inputs import empty_input
from fleetmart.sources.locations import Location
from fleetmart.sources.logs import AppendLog
from fleetmart.sources.tables import DailyTable, BaseTable, Table


class Warehouse:
    """All tables maintained by the jobs. Nothing is written until a job runs.

    `lookback` is how far before their latest capture the incremental tables scan for late-arriving rows.
    """

    def __init__(self, root: Location, lookback: timedelta = LOOKBACK):
        self.root = root
        self.lookback = lookback
        self.spark = root.spark
        self.landing = LandingZone(root / "landing")

        self.raw = RawStatusTable(root / "bronze/station_status_raw")
        self.catalog = Table(root / "bronze/station_information_raw")
        self.region_list = Table(root / "bronze/system_regions_raw")

        self.status = DailyTable(
            root / "silver/silver_station_status", "captured_at", prearranged=True
        )
        self.events = AppendLog(root / "silver/silver_station_events")
        self.history = Table(root / "silver/snap_station_information")
        self.catalog_defects = DailyTable(
            root / "silver/catalog_defects", "captured_at"
        )

        self.regions = Table(root / "gold/dim_region")
        self.stations = Table(root / "gold/dim_station")
        self.facts = DailyTable(
            root / "gold/fct_station_availability", "captured_at", prearranged=True
        )
        self.daily_tallies = DailyTable(
            root / "gold/station_daily_tallies", "last_seen_at"
        )
        self.hourly = DailyTable(root / "gold/agg_system_hourly", "hour_start")
        self.health = Table(root / "gold/mart_station_health")

        self.findings = {
            table.name: DailyTable(root / f"findings/{table.name}", "day")
            for table in (self.status, self.facts)
        }

    @property
    def models(self) -> tuple[Table, ...]:
        """The batch models in dependency order."""
        return (
            self.status,
            self.history,
            self.regions,
            self.stations,
            self.facts,
            self.hourly,
            self.health,
        )

    @property
    def tables(self) -> list[BaseTable]:
        """All stored tables."""
        named_tables = [
            table for table in vars(self).values() if isinstance(table, BaseTable)
        ]
        return [self.raw.log, *named_tables, *self.findings.values()]

    def register_views(self) -> list[str]:
        """Register the current snapshot of each published table as a temp view, and return the view names."""
        tables = (
            self.catalog,
            self.region_list,
            self.events,
            self.catalog_defects,
            *self.models,
        )
        readers = {self.raw.log: self.raw} | {table: table for table in tables}
        views = {
            table.name: reader.read()
            for table, reader in readers.items()
            if table.exists()
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return list(views)

    def sources(self) -> Sources:
        """Return the raw tables as build inputs. A catalog table that was never loaded is treated as empty."""
        catalog = (
            self.catalog.read()
            if self.catalog.exists()
            else empty_input(self.spark, "catalog_loads")
        )
        has_regions = self.region_list.exists()
        regions = (
            self.region_list.read()
            if has_regions
            else empty_input(self.spark, "system_regions_raw")
        )
        return Sources(self.raw.read(), catalog, regions)
