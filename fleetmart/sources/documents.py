"""Readers for directories of JSON documents, returning `file_path`, `landed_at` and the unparsed `body`.

Use `whole_files=True` when the poller writes one (possibly multiline) document per file.
Otherwise each line is read as a separate document.
"""

from pyspark.sql import DataFrame

from fleetmart.sources.inputs import MAX_BATCH_BYTES
from fleetmart.sources.locations import Location

_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_modification_time AS landed_at",
    "value AS body",
)


def read_documents(directory: Location, whole_files: bool = False) -> DataFrame:
    """Recursively read all documents in a directory. Return an empty DataFrame if it does not exist."""
    paths = [directory.path] if directory.exists() else []
    return directory.spark.read.text(
        paths, wholetext=whole_files, recursiveFileLookup=True
    ).selectExpr(*_COLUMNS)


def read_captures(
    directory: Location, schema: str | None = None, whole_files: bool = False
) -> DataFrame:
    """Parse documents into nested columns plus `_source_file`, for exploring a feed with no declared schema.

    If `schema` is omitted it is inferred, which requires an extra scan of all files.
    """
    captures_df = directory.spark.read.json(
        directory.path, schema, multiLine=whole_files, recursiveFileLookup=True
    )
    return captures_df.selectExpr("*", "_metadata.file_path AS _source_file")


def stream_documents(
    directory: Location, whole_files: bool = False, backdated_days: int = 36_500
) -> DataFrame:
    """Recursively stream the documents in a directory, processing each file once.

    A file's modification time may be up to `backdated_days` older than the latest one seen, for example after
    a restore. The stream keeps the file names for that many days in memory.
    """
    reader = directory.spark.readStream.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge=f"{backdated_days}d"
    )
    text_df = reader.text(
        directory.create_folder().path, wholetext=whole_files, recursiveFileLookup=True
    )
    return text_df.selectExpr(*_COLUMNS)
