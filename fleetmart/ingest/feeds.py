"""Feed schemas and document parsing.

A document is an envelope of `captured_at`, `source_url` and `payload`. The payload is the raw
response, with one array of records under `data`.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from fleetmart.functions.expressions import first_matching_label, aliased_columns, text
from fleetmart.functions.instants import timestamp_literal, parse_iso
from fleetmart.functions.json_values import (
    JsonType,
    field_at,
    parse_object,
    size_at,
    strict_cast,
)
from fleetmart.models.status import COUNTERS, FLAGS
from fleetmart.session import apply_defaults

# JSON path of each object that encloses the record array.
LEVEL_PATHS = {"envelope": (), "payload": ("payload",), "data": ("payload", "data")}

# Known record array keys. If a payload has several, the first one listed here takes precedence.
COLLECTIONS = ("stations", "regions", "bikes", "alerts", "plans")


@dataclass(frozen=True)
class Feed:
    """A feed's name, record array key and record schema."""

    name: str
    collection: str
    fields: Mapping[str, JsonType]

    @property
    def outer_levels(self) -> dict[str, Mapping[str, JsonType]]:
        """The schema of each object that encloses the record array."""
        return {
            "envelope": {
                "captured_at": JsonType.TEXT,
                "source_url": JsonType.TEXT,
                "payload": JsonType.OBJECT,
            },
            "payload": {
                "last_updated": JsonType.INTEGER,
                "ttl": JsonType.INTEGER,
                "data": JsonType.OBJECT,
            },
            "data": {self.collection: JsonType.ARRAY},
        }

    @property
    def records(self) -> str:
        """SQL for the record array of a parsed envelope; null if it is missing or not an array."""
        return field_at(
            "document", [*LEVEL_PATHS["data"], self.collection], JsonType.ARRAY
        )

    @property
    def record_count(self) -> str:
        """SQL for the length of the record array; 0 if there is none."""
        return f"coalesce({size_at('document', [*LEVEL_PATHS['data'], self.collection], JsonType.ARRAY)}, 0L)"

    def flatten(
        self, envelopes: DataFrame, records_sql: str | None = None
    ) -> DataFrame:
        """Explode the record array to one row per `element`, with its fields as a `record` map and typed columns."""
        exploded = envelopes.selectExpr(
            "*", f"explode({records_sql or self.records}) AS element"
        )
        with_fields = exploded.selectExpr(
            "*", f"{strict_cast('element', JsonType.OBJECT)} AS record"
        )
        columns = {
            name: strict_cast(f"record[{text(name)}]", json_type)
            for name, json_type in self.fields.items()
        }
        return with_fields.select("*", *aliased_columns(**columns))


STATUS_FEED = Feed(
    "station_status",
    "stations",
    {
        "station_id": JsonType.TEXT,
        **dict.fromkeys(COUNTERS, JsonType.INTEGER),
        **dict.fromkeys(FLAGS, JsonType.FLAG),
        "last_reported": JsonType.INTEGER,
    },
)
STATION_FEED = Feed(
    "station_information",
    "stations",
    {
        "station_id": JsonType.TEXT,
        "name": JsonType.TEXT,
        "short_name": JsonType.TEXT,
        "lat": JsonType.NUMBER,
        "lon": JsonType.NUMBER,
        "capacity": JsonType.INTEGER,
        "region_id": JsonType.TEXT,
        "station_type": JsonType.TEXT,
        "has_kiosk": JsonType.BOOLEAN,
    },
)
REGION_FEED = Feed(
    "system_regions", "regions", {"region_id": JsonType.TEXT, "name": JsonType.TEXT}
)


def filter_by_feeds(df: DataFrame, *feeds: Feed) -> DataFrame:
    """Filter polls or documents to the given feeds."""
    return df.filter(f"feed IN ({', '.join(text(feed.name) for feed in feeds)})")


def parse_envelopes(documents: DataFrame) -> DataFrame:
    """Parse each `body` into a `document` column and extract its `captured_at` timestamp.

    `captured_at` is null if and only if the document is unreadable. Parsing runs inside a generator
    expression, because the optimizer would otherwise repeat it in every pushed-down filter.
    """
    apply_defaults(documents.sparkSession)
    captured_at = parse_iso(field_at("envelope", ["captured_at"], JsonType.TEXT))
    to_struct = (
        f"envelope -> struct(envelope AS document, {captured_at} AS captured_at)"
    )
    return documents.selectExpr(
        "*", f"inline(transform(array({parse_object('body')}), {to_struct}))"
    )


def count_records(responses: DataFrame) -> DataFrame:
    """Parse each `payload` and add `is_valid`, plus the `record_key` and `record_count` of its record array."""
    apply_defaults(responses.sparkSession)
    parsed = responses.selectExpr(
        "*", f"explode(array({parse_object('payload')})) AS _response"
    )
    sizes = {
        name: size_at("_response", ["data", name], JsonType.ARRAY)
        for name in COLLECTIONS
    }
    return parsed.select(
        *responses.columns,
        *aliased_columns(
            is_valid="_response IS NOT NULL",
            record_key=first_matching_label(
                {name: f"{size} IS NOT NULL" for name, size in sizes.items()}
            ),
            record_count=f"coalesce({', '.join(sizes.values())}, 0L)",
        ),
    )


def load_time(ingested_at: datetime | None) -> str:
    """Return SQL for the ingestion timestamp: `ingested_at` if given, otherwise the time of the write."""
    return timestamp_literal(ingested_at) if ingested_at else "current_timestamp()"
