"""Dashboard datasets served from a warehouse's materialized marts, which minimizes work at query time."""

from pyspark.sql import DataFrame

from fleetmart.plans.warehouse import Warehouse
from fleetmart.serving import dashboard

# Maps each dataset name to its source table (a Warehouse attribute) and its transform.
DATASETS = {
    "ds_kpis": ("health", dashboard.headline_figures),
    "ds_station_map": ("health", dashboard.station_map),
    "ds_health_mix": ("health", dashboard.health_mix),
    "needs_attention": ("health", dashboard.attention_lists),
    "ds_hourly": ("hourly", dashboard.hourly_series),
    "peak_hours": ("hourly", dashboard.daily_rhythm),
    "system_fill": ("hourly", dashboard.fill_across_regions),
    "ds_regions": ("regions", dashboard.region_list),
}


def read_stored_dataset(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the named dataset from `DATASETS`, as of the last build."""
    table_attr, transform = DATASETS[name]
    return transform(getattr(warehouse, table_attr).read())
