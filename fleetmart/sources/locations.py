"""Paths on Hadoop-compatible file systems, and scratch space on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetmart.session import get_compression_codec, use_microsecond_timestamps

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Directories created by `scratch` within the innermost `scratch_scope`.
_scoped_folders: ContextVar[list["Location"]] = ContextVar("scoped_folders")


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return (
            self.exists()
            and self._file_system.getFileStatus(self._hadoop_path).isFile()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match a Hadoop glob pattern."""
        entries = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return sorted(entry.getPath().toString() for entry in entries)

    def create_folder(self) -> "Location":
        """Create this directory if it does not exist."""
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, content: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        parent_dir, _, name = self.path.rpartition("/")
        temp_file = Location(self.spark, parent_dir) / f".{unique_name(name)}"
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(
            temp_file._hadoop_path, self._hadoop_path
        ):
            raise FileExistsError(self.path)

    def temporary_child(self, purpose: str) -> "Location":
        """Create a unique subdirectory. Only that subdirectory is deleted when the application exits."""
        child = (self / unique_name(purpose)).create_folder()
        child._file_system.deleteOnExit(child._hadoop_path)
        return child


def unique_name(prefix: str) -> str:
    """Append a random suffix to `prefix` to avoid collisions between runs."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def scratch(spark: SparkSession, purpose: str) -> Location:
    """Create an empty directory under `spark.checkpoint.dir`, deleted when its `scratch_scope` or the application ends.

    The setting is optional only in local mode, where the driver and executors share the system temp directory.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.gettempdir()
    scratch_dir = Location(spark, shared_dir).temporary_child(f"fleetmart-{purpose}")
    _scoped_folders.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch directories created within the block or decorated function.

    This limits an application that runs a job repeatedly to one run's worth of scratch space. DataFrames that
    read from those directories must not be used outside the scope.
    """
    scratch_dirs = []
    token = _scoped_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scratch_dirs:
            if scratch_dir._file_system.delete(scratch_dir._hadoop_path, True):
                scratch_dir._file_system.cancelDeleteOnExit(scratch_dir._hadoop_path)


def materialize(rows: DataFrame, purpose: str, compact: bool = False) -> DataFrame:
    """Write `rows` to scratch space and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size
    statistics for choosing a join strategy. Set `compact` to use the same compression codec as stored tables.
    """
    spark = rows.sparkSession
    return _write_and_read_back(
        rows, scratch(spark, purpose), get_compression_codec(spark) if compact else None
    )


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate scratch directories it created."""
    scratch_dir = scratch(spark, purpose)
    with scratch_scope():
        return _write_and_read_back(compute(), scratch_dir)


def _write_and_read_back(
    rows: DataFrame, directory: Location, codec: str | None = None
) -> DataFrame:
    path = (directory / "rows").path
    with use_microsecond_timestamps(rows.sparkSession):
        rows.write.parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
