"""Helpers for reading a corpus, keying its documents, and joining results back to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.functions.expressions import aliased_columns, text
from fleetmart.operators.sieve import CAPACITY, Sieve
from fleetmart.operators.sizes import fits_broadcast
from fleetmart.session import apply_defaults
from fleetmart.sources.locations import Location, materialize

TEXT = "coalesce(text, '')"
# Lowercased runs of letters and digits in any script.
WORDS = f"regexp_extract_all(lower({TEXT}), {text(r'[\p{L}\p{M}\p{N}]+')}, 0)"
# Packs the input row into a struct so its column names cannot collide with an operator's own columns.
WHOLE_ROW = "struct(*)"

# IDs may be null or duplicated, so documents are keyed by ID plus a hash of their text.
DOC_KEY = ("doc_id", "text_hash")
DOC_KEY_HASH = "xxhash64(doc_id, text_hash)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet file or directory `<name>.parquet` under `data_dir`."""
    return apply_defaults(spark).read.parquet(
        (Location(spark, data_dir) / f"{name}.parquet").path
    )


def let(name: str, value: str, body: str) -> str:
    """Build a SQL expression that binds `name` to `value` within `body`, evaluating `value` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def select_with_doc_key(docs: DataFrame, **columns: str) -> DataFrame:
    """Select the `DOC_KEY` columns, followed by the given SQL expressions."""
    return docs.select(
        *aliased_columns(doc_id="doc_id", text_hash=f"xxhash64({TEXT})", **columns)
    )


def join_on_doc_key(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join two DataFrames on `DOC_KEY`, using null-safe equality for `doc_id`."""
    renamed_right = right.withColumnsRenamed(
        {"doc_id": "found_id", "text_hash": "found_hash"}
    )
    join_condition = F.expr("doc_id <=> found_id AND text_hash = found_hash")
    return left.join(renamed_right, join_condition, how).drop("found_id", "found_hash")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose `DOC_KEY` is not in `excluded`.

    If the excluded keys are too large to broadcast but fit in a `Sieve` prefilter, most of the remaining
    documents skip the shuffle.
    """
    excluded = materialize(excluded.select(*DOC_KEY), "unwanted")
    keyed_docs = select_with_doc_key(docs, document=WHOLE_ROW)
    if fits_broadcast(excluded) or excluded.count() > CAPACITY:
        return join_on_doc_key(keyed_docs, excluded, "anti").select("document.*")
    prefilter = Sieve(excluded, DOC_KEY_HASH)
    return (
        prefilter.cleared(keyed_docs)
        .union(join_on_doc_key(prefilter.suspects(keyed_docs), excluded, "anti"))
        .select("document.*")
    )
