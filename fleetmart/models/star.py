"""The star schema, defined as DataFrames over the three source tables."""

from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetmart.functions.instants import HOUR, timestamp_literal
from fleetmart.models.dimensions import (
    STATION_VERSIONING,
    region_dimension,
    station_dimension,
)
from fleetmart.models.facts import (
    availability_facts,
    build_facts_from_raw,
    is_broadcastable,
)
from fleetmart.models.marts import station_health, system_hourly
from fleetmart.models.status import station_status, with_fill_rate
from fleetmart.operators.sizes import measured
from fleetmart.sources.inputs import read_input
from fleetmart.sources.locations import materialize


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw status rows from a data directory."""
    return read_input(spark, data_dir, "station_status_raw")


def read_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status table from a data directory without reading the catalog."""
    return station_status(read_raw(spark, data_dir))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station history from the catalog loads in a data directory."""
    return STATION_VERSIONING.build(read_input(spark, data_dir, "catalog_loads"))


def read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension from a data directory."""
    return region_dimension(read_input(spark, data_dir, "system_regions_raw"))


def filter_loaded_as_of(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the source rows ingested at or before `cutoff`."""
    return df.filter(f"_ingested_at <= {timestamp_literal(cutoff)}")


@dataclass(frozen=True)
class Sources:
    """Source tables for the models: raw status rows, catalog loads and the region list."""

    raw: DataFrame
    catalog: DataFrame
    regions: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Sources":
        """Read the source tables from a data directory."""
        return cls(
            raw=read_raw(spark, data_dir),
            catalog=read_input(spark, data_dir, "catalog_loads"),
            regions=read_input(spark, data_dir, "system_regions_raw"),
        )

    def as_of(self, cutoff: datetime) -> "Sources":
        """Return the sources as of `cutoff`. The region list has no history, so it is not filtered."""
        return replace(
            self,
            raw=filter_loaded_as_of(self.raw, cutoff),
            catalog=filter_loaded_as_of(self.catalog, cutoff),
        )


@dataclass(frozen=True)
class Star:
    """Models built in full from the sources, without persisted tables. Spark evaluates only what a query needs."""

    sources: Sources

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Create the star schema over the sources in a data directory."""
        return cls(Sources.read(spark, data_dir))

    @cached_property
    def status(self) -> DataFrame:
        """The status table, with one typed row per station and capture."""
        return station_status(self.sources.raw)

    @cached_property
    def history(self) -> DataFrame:
        """The station history, with one row per station version."""
        return STATION_VERSIONING.build(self.sources.catalog)

    @cached_property
    def regions(self) -> DataFrame:
        """The region dimension."""
        return region_dimension(self.sources.regions)

    @cached_property
    def stations(self) -> DataFrame:
        """The station dimension."""
        return measured(station_dimension(self.history, self.regions))

    @cached_property
    def facts(self) -> DataFrame:
        """The availability fact table."""
        return build_facts_from_raw(self.sources.raw, self.stations)

    @cached_property
    def hourly(self) -> DataFrame:
        """The hourly occupancy mart. Its distinct station count reuses the partitioning from deduplication."""
        facts = build_facts_from_raw(self.sources.raw, self.stations, slice_width=HOUR)
        return system_hourly(facts, prearranged=is_broadcastable(self.stations))

    @cached_property
    def health(self) -> DataFrame:
        """The station health mart. Versions built here never overlap, so the point-in-time join is skipped."""
        return station_health(with_fill_rate(self.status), self.stations)

    def gold_models(self, status: DataFrame | None = None) -> dict[str, DataFrame]:
        """Return the dimensions, facts and marts by name, for callers that read all of them.

        The station dimension and the facts feed several downstream models, so they are materialized eagerly.
        Pass already persisted `status` rows to avoid deduplicating them again.
        """
        stations = materialize(self.stations, "stations", compact=True)
        facts = (
            build_facts_from_raw(self.sources.raw, stations)
            if status is None
            else availability_facts(status, stations)
        )
        facts = materialize(facts, "facts", compact=True)
        return {
            "dim_region": self.regions,
            "dim_station": stations,
            "fct_station_availability": facts,
            "agg_system_hourly": system_hourly(facts, prearranged=False),
            "mart_station_health": station_health(facts, stations),
        }
