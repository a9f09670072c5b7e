"""Entry points that run the logistics queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetmart.logistics import neighbours, routes
from fleetmart.models.star import Star
from fleetmart.models.status import status_for_lookup, with_fill_rate


def nearest_bike_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each empty-station observation, find the nearest station with bikes within walking distance."""
    star = Star.read(spark, data_dir)
    return neighbours.nearest_alternatives(
        status_for_lookup(star.sources.raw), star.stations
    )


def problem_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unhealthy stations into connected areas, so that each area can be assigned to one crew."""
    return neighbours.cluster_unhealthy_stations(Star.read(spark, data_dir).health)


def rebalancing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match often-empty stations one-to-one with nearby often-full stations."""
    return neighbours.match_donor_stations(Star.read(spark, data_dir).health)


def truck_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stops of each redistribution tour, plus the bikes that no tour could move."""
    star = Star.read(spark, data_dir)
    return routes.plan_routes(
        routes.imbalances(with_fill_rate(star.status), star.stations)
    )
