"""Append-only tables written by streaming queries with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fleetmart.operators.merge import merge_schemas
from fleetmart.session import use_microsecond_timestamps
from fleetmart.sources.inputs import MAX_BATCH_BYTES
from fleetmart.sources.locations import Location, unique_name
from fleetmart.sources.tables import Snapshot, BaseTable

_PAIRING_MARKER = "_pair"
_ROWS_DIR = "rows"


class CheckpointMismatchError(RuntimeError):
    """Raised when a checkpoint does not belong to the target table."""


def append_stream(
    df: DataFrame,
    target: Location,
    checkpoint: Location,
    partition_by: Sequence[str] = (),
) -> None:
    """Append all available rows of a stream to a Parquet directory, then stop."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", target.path)
        .partitionBy(*partition_by)
    )
    _run_until_caught_up(writer, target, checkpoint)


def apply_stream(
    df: DataFrame,
    batch_fn: Callable[[DataFrame], None],
    target: Location,
    checkpoint: Location,
) -> None:
    """Call `batch_fn` on each available micro-batch of a stream, then stop.

    An interrupted batch is replayed, so `batch_fn` must be idempotent.
    """
    _run_until_caught_up(
        df.writeStream.foreachBatch(lambda batch_df, _: batch_fn(batch_df)),
        target,
        checkpoint,
    )


def _run_until_caught_up(
    writer: DataStreamWriter, target: Location, checkpoint: Location
) -> None:
    _pair(target, checkpoint)
    with use_microsecond_timestamps(target.spark):
        query = (
            writer.option("checkpointLocation", checkpoint.path)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def _pair(target: Location, checkpoint: Location) -> None:
    """Write matching marker files for a new table and checkpoint, and reject existing ones that do not match.

    With a new checkpoint, Spark's file sink treats the first batches as already committed and silently
    skips them. With a new table, all data that the checkpoint has already processed would be missing.
    """
    markers = [directory / _PAIRING_MARKER for directory in (target, checkpoint)]
    tokens = [marker.read_text() for marker in markers if marker.exists()]
    in_use = any(
        name != _PAIRING_MARKER and name[0] != "."
        for name in target.names() + checkpoint.names()
    )
    if len(set(tokens)) > 1 or (in_use and len(tokens) < len(markers)):
        raise CheckpointMismatchError(
            f"{checkpoint.path} is not the checkpoint of {target.path}; reset both together"
        )
    token = tokens[0] if tokens else unique_name("pair")
    for marker in markers:
        if not marker.exists():
            marker.create_text(token)


class AppendLog(BaseTable):
    """An append-only table that stores its checkpoint next to its data, so that both are reset together."""

    def __init__(self, location: Location, partition_by: Sequence[str] = ()):
        super().__init__(location)
        self.partition_by = partition_by

    def append(
        self, df: DataFrame, full_refresh: bool = False, source: str = ""
    ) -> None:
        """Append the unprocessed rows of the stream `df`. New columns extend the schema and are null in older rows.

        A full refresh reprocesses the entire source into a new table with a new checkpoint. Readers
        see the old table until the new one is complete. Changing `source` between runs also triggers a full
        refresh, because the old checkpoint would treat all of that source's rows as new.
        """
        snapshot = self.current()
        if snapshot.notes.get("source") == source and not full_refresh:
            schema = merge_schemas(snapshot.schema, df.schema)
            if schema != snapshot.schema:
                self.publish(
                    replace(snapshot, number=snapshot.number + 1, schema=schema)
                )
            self._fill(snapshot, df)
            return
        version = snapshot.number + 1
        partitions = {_ROWS_DIR: f"{self._new_write(version)}/{_ROWS_DIR}"}
        new_snapshot = Snapshot(
            version, df.schema.toNullable(), partitions, {"source": source}
        )
        if snapshot.number:
            self._fill(new_snapshot, df)
            self.publish(new_snapshot)
        else:
            _pair(*self._folders(new_snapshot))
            self.publish(new_snapshot)
            self._fill(new_snapshot, df)

    def origin(self) -> str:
        """Return an identifier to pass as the `source` of a downstream log. It changes only on a full refresh."""
        return self.current().parts[_ROWS_DIR]

    def stream(self) -> DataFrame:
        """Read the table as a streaming source for downstream tables."""
        snapshot = self.current()
        reader = self.spark.readStream.schema(snapshot.schema).option(
            "maxBytesPerTrigger", MAX_BATCH_BYTES
        )
        return reader.parquet(self._folders(snapshot)[0].path)

    def _fill(self, snapshot: Snapshot, df: DataFrame) -> None:
        append_stream(df, *self._folders(snapshot), self.partition_by)

    def _folders(self, snapshot: Snapshot) -> tuple[Location, Location]:
        write_dir = self.location / snapshot.parts[_ROWS_DIR].partition("/")[0]
        return write_dir / _ROWS_DIR, write_dir / "checkpoint"
