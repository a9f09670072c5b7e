"""Landing zone that stores raw feed responses so they can be reprocessed at any time."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from fleetmart.functions.expressions import aliased_columns
from fleetmart.functions.instants import format_iso, utc_date
from fleetmart.functions.json_values import parse_object
from fleetmart.ingest.feeds import Feed
from fleetmart.operators.dedup import keep_greatest
from fleetmart.operators.merge import null_safe_equal, anti_join
from fleetmart.session import apply_defaults
from fleetmart.sources.documents import read_documents, stream_documents
from fleetmart.sources.locations import Location, materialize

_PARTITION_COLUMNS = ("outcome", "feed", "dt")
_POLL_COLUMNS = ("feed", "captured_at", "source_url", "poll_id")
_DEDUP_KEY = ("feed", "captured_at", "source_url", "failed_poll_id")
_PAYLOAD_MARKER = ',"payload":'
# Spark's placeholder in directory names for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Inbox:
    """Envelopes written directly by a poller to `<feed>/dt=<UTC date>/<name>.json`, one per file."""

    whole_files = True

    def __init__(self, location: Location):
        self.location = location

    def newest_day(self, feed: Feed) -> DataFrame:
        """Read the documents in a feed's latest date partition, which contains its latest capture."""
        feed_dir = self.folder(feed)
        partitions = [name for name in feed_dir.names() if name.startswith("dt=")]
        return read_documents(
            feed_dir / max(partitions) if partitions else feed_dir, self.whole_files
        )

    def stream(self, feed: Feed) -> DataFrame:
        """Read a feed's documents as a stream."""
        return stream_documents(self.folder(feed), self.whole_files)

    def folder(self, feed: Feed) -> Location:
        """Return the directory containing a feed's documents."""
        return self.location / feed.name


class LandingZone(Inbox):
    """Envelopes built from polls and written to `outcome=landed/feed=<feed>/dt=<UTC date>/`, one per line.

    Documents are batched into files to avoid the small files problem. A poll whose payload is not a
    JSON object goes to `outcome=rejected` instead, with its id and its payload as a quoted string.
    """

    whole_files = False

    def land(self, polls: DataFrame) -> None:
        """Append new polls, deduplicating valid ones by feed, capture time and URL to the highest `poll_id`.

        Processed poll keys are tracked in a ledger, so only the new payloads of a growing poll table are
        parsed. Writes are append-only and the ledger is written last, so retrying an interrupted call
        writes only the missing polls.
        """
        spark = apply_defaults(polls.sparkSession)
        ledger = self.location / "ledger"
        keys = polls.select(*_POLL_COLUMNS)
        if ledger.exists():
            processed_keys = _filter_from_min_id(
                spark.read.schema(keys.schema).parquet(ledger.path), keys
            )
            keys = materialize(anti_join(keys, processed_keys, _POLL_COLUMNS), "polls")
            if keys.isEmpty():
                return
            recent_polls = _filter_from_min_id(polls, keys).alias("poll")
            polls = recent_polls.join(
                keys.alias("new"),
                null_safe_equal("poll", "new", _POLL_COLUMNS),
                "left_semi",
            )
        self._file(polls, self._folders_of(keys))
        keys.hint("rebalance").write.mode("append").parquet(ledger.path)

    def landed(self) -> DataFrame:
        """Return one row per landed document: `feed`, `dt`, `captured_at`, `source_url` and the `payload` text."""
        return self._read(self.location.glob("outcome=landed/feed=*/dt=*")).drop(
            "failed_poll_id"
        )

    def rejected(self) -> DataFrame:
        """Return one row per rejected poll, with its `poll_id` and raw payload."""
        return self._read(
            self.location.glob("outcome=rejected/feed=*/dt=*")
        ).selectExpr(
            "failed_poll_id AS poll_id",
            "feed",
            "captured_at",
            "source_url",
            "string(parse_json(payload)) AS payload",
        )

    def stream(self, feed: Feed) -> DataFrame:
        """Read a feed's documents as a stream. Late polls land in new files, so old files need not be tracked."""
        return stream_documents(self.folder(feed), backdated_days=7)

    def folder(self, feed: Feed) -> Location:
        """Return the directory containing a feed's documents."""
        return self.location / "outcome=landed" / f"feed={feed.name}"

    def _folders_of(self, polls: DataFrame) -> list[str]:
        """List existing partition paths for the polls. The collect is bounded by the number of feeds and dates."""
        feed_paths = self.location.glob("outcome=*/feed=*")
        if not feed_paths:
            return []
        feed_sql = f"coalesce(nullif(feed, ''), '{_HIVE_DEFAULT_PARTITION}')"
        date_sql = (
            f"coalesce(string({utc_date('captured_at')}), '{_HIVE_DEFAULT_PARTITION}')"
        )
        partitions = [
            Location(self.location.spark, path) / f"dt={capture_date}"
            for feed_name, capture_date in polls.selectExpr(feed_sql, date_sql)
            .distinct()
            .collect()
            for path in feed_paths
            if unquote(path.rpartition("/feed=")[2]) == feed_name
        ]
        return [partition.path for partition in partitions if partition.exists()]

    def _file(self, polls: DataFrame, partition_paths: list[str]) -> None:
        """Validate and deduplicate the polls, then append those not already in `partition_paths`."""
        validated = polls.select(
            "*",
            *aliased_columns(
                failed_poll_id=f"if({parse_object('payload')} IS NULL, poll_id, NULL)"
            ),
        )
        new_polls = keep_greatest(validated, _DEDUP_KEY, ["poll_id"])
        if partition_paths:
            new_polls = anti_join(
                new_polls,
                materialize(self._read(partition_paths).select(*_DEDUP_KEY), "landed"),
                _DEDUP_KEY,
            )
        header = f"to_json(struct({format_iso('captured_at')} AS captured_at, source_url, failed_poll_id))"
        # Line breaks in valid JSON can only be whitespace, so replacing them with spaces preserves all values.
        payload = r"""if(failed_poll_id IS NULL,
            replace(replace(payload, '\n', ' '), '\r', ' '),
            coalesce(to_json(CAST(payload AS VARIANT)), 'null'))"""
        lines = new_polls.select(
            "feed",
            *aliased_columns(
                outcome="if(failed_poll_id IS NULL, 'landed', 'rejected')",
                dt=utc_date("captured_at"),
                value=f"concat(trim(TRAILING '}}' FROM {header}), '{_PAYLOAD_MARKER}', {payload}, '}}')",
            ),
        )
        lines.hint("rebalance", *_PARTITION_COLUMNS).write.mode("append").partitionBy(
            *_PARTITION_COLUMNS
        ).text(self.location.path)

    def _read(self, partition_paths: list[str]) -> DataFrame:
        """Read partitions, splitting each line into its header and the unparsed payload, which `land` writes last."""
        if partition_paths:
            reader = self.location.spark.read.schema(
                "value string, outcome string, feed string, dt date"
            )
            lines = reader.option("basePath", self.location.path).text(partition_paths)
        else:
            lines = self.location.spark.sql(
                "SELECT '' AS value, '' AS feed, date(NULL) AS dt LIMIT 0"
            )
        split_lines = lines.selectExpr(
            "*", f"substring_index(value, '{_PAYLOAD_MARKER}', 1) AS head"
        )
        header = "from_json(concat(head, '}'), 'captured_at string, source_url string, failed_poll_id bigint')"
        return split_lines.selectExpr("*", f"{header} AS header").selectExpr(
            "coalesce(feed, '') AS feed",
            "dt",
            "CAST(header.captured_at AS TIMESTAMP) AS captured_at",
            "header.source_url",
            "header.failed_poll_id",
            f"substring(left(value, length(value) - 1), length(head) + {len(_PAYLOAD_MARKER) + 1}) AS payload",
        )


def _filter_from_min_id(df: DataFrame, polls: DataFrame) -> DataFrame:
    """Drop rows below the minimum `poll_id` in `polls`. Ids usually increase, which lets the scan skip old files."""
    (min_id,) = polls.selectExpr("coalesce(min(poll_id), 0)").first()
    return df.filter(f"poll_id IS NULL OR poll_id >= {min_id}")
