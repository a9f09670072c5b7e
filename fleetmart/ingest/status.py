"""Load status documents into the append-only raw table, rescuing schema mismatches instead of failing."""

from datetime import datetime

from pyspark.sql import DataFrame

from fleetmart.functions.expressions import aliased_columns
from fleetmart.functions.instants import utc_date
from fleetmart.functions.json_values import (
    filter_drifted_fields,
    drifted_fields_at,
    members,
    build_json_object,
)
from fleetmart.ingest.feeds import (
    LEVEL_PATHS,
    STATUS_FEED,
    Feed,
    load_time,
    parse_envelopes,
)
from fleetmart.sources.locations import Location
from fleetmart.sources.logs import AppendLog


def parse_with_rescue(documents: DataFrame, feed: Feed = STATUS_FEED) -> DataFrame:
    """Return one row per record: `captured_at`, the declared fields, `_rescued_data` and `_source_file`.

    Undeclared fields and type mismatches go to `_rescued_data`, a JSON object that is null for clean
    rows. Schema drift within a record is stored on that row. Drift outside the record array is stored
    on every row of the document, under keys like `$.payload.ttl`.

    An unreadable document yields one row with only `_source_file` set, so it is not silently dropped.
    """
    outer_members = ", ".join(
        members(
            drifted_fields_at("document", LEVEL_PATHS[level], declared_fields),
            prefix=".".join(["$", *LEVEL_PATHS[level], ""]),
        )
        for level, declared_fields in feed.outer_levels.items()
    )
    outer_drift = aliased_columns(
        outer_drift=f"if(captured_at IS NULL, NULL, nullif(concat_ws(',', {outer_members}), ''))"
    )
    envelopes = parse_envelopes(documents).select("*", *outer_drift)
    records_sql = (
        f"if(captured_at IS NULL, array(CAST(NULL AS VARIANT)), {feed.records})"
    )
    # Fast path: most records are clean, so skip the per-field drift check when every field was parsed.
    parsed_field_count = " + ".join(f"int({name} IS NOT NULL)" for name in feed.fields)
    record_drift = f"""CASE
        WHEN size(record) = {parsed_field_count} OR element IS NULL OR is_variant_null(element) THEN NULL
        WHEN record IS NULL THEN concat('"$":', to_json(element))
        ELSE {members(filter_drifted_fields("record", feed.fields))}
    END"""
    return feed.flatten(envelopes, records_sql).select(
        "captured_at",
        *feed.fields,
        *aliased_columns(
            _rescued_data=build_json_object(record_drift, "outer_drift"),
            _source_file="file_path",
        ),
    )


class RawStatusTable:
    """The raw status table, partitioned by `capture_date`.

    Unreadable files go to the null date partition, so they are recorded in the same commit as
    the rest of their batch.
    """

    def __init__(self, location: Location):
        self.log = AppendLog(location, partition_by=["capture_date"])

    def ingest(
        self,
        documents: DataFrame,
        ingested_at: datetime | None = None,
        full_refresh: bool = False,
    ) -> None:
        """Append the records of all unprocessed documents in the stream, then stop."""
        metadata_columns = aliased_columns(
            _ingested_at=load_time(ingested_at), capture_date=utc_date("captured_at")
        )
        self.log.append(
            parse_with_rescue(documents).select("*", *metadata_columns), full_refresh
        )

    def read(self) -> DataFrame:
        """Read all raw status rows."""
        return self.log.read().filter("capture_date IS NOT NULL")

    def stream(self) -> DataFrame:
        """Read the raw status rows as a stream."""
        return self.log.stream().filter("capture_date IS NOT NULL")

    def unreadable_files(self) -> DataFrame:
        """Return the path and ingestion time of each file that was not a JSON object with a capture time."""
        return (
            self.log.read()
            .filter("capture_date IS NULL")
            .select("_source_file", "_ingested_at")
        )
