"""Schemas and readers for the input tables, each a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from fleetmart.session import apply_defaults
from fleetmart.sources.locations import Location

# Streams process a backlog in micro-batches of at most this size, checkpointing after each one.
MAX_BATCH_BYTES = 256 * 2**30

_CATALOG = """captured_at timestamp, station_id string, station_name string, short_name string,
    latitude double, longitude double, capacity bigint, region_id string, station_type string,
    has_kiosk boolean, _ingested_at timestamp"""

SCHEMAS = {
    "feed_polls": "poll_id bigint, feed string, captured_at timestamp, source_url string, payload string",
    "status_files": "file_path string, landed_at timestamp, body string",
    "catalog_files": "file_path string, feed string, landed_at timestamp, body string",
    "station_status_raw": """captured_at timestamp, station_id string, num_bikes_available bigint,
        num_ebikes_available bigint, num_bikes_disabled bigint, num_docks_available bigint,
        num_docks_disabled bigint, is_installed bigint, is_renting bigint, is_returning bigint,
        last_reported bigint, _rescued_data string, _source_file string, _ingested_at timestamp""",
    "catalog_loads": _CATALOG,
    "system_regions_raw": "captured_at timestamp, region_id string, region_name string, _ingested_at timestamp",
    "station_versions": f"{_CATALOG}, valid_from timestamp, valid_to timestamp",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids scanning Parquet footers to infer one."""
    location = Location(spark, data_dir) / f"{name}.parquet"
    return apply_defaults(spark).read.schema(SCHEMAS[name]).parquet(location.path)


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    location = Location(spark, data_dir) / f"{name}.parquet"
    if location.is_file():
        # The file source requires a directory or a glob, so match a single file with a glob pattern.
        location = Location(spark, data_dir) / f"{{{name}.parquet}}"
    reader = apply_defaults(spark).readStream.schema(SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(location.path)


def empty_input(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the schema of an input table."""
    return spark.read.schema(SCHEMAS[name]).parquet()
