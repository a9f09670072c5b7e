"""Building blocks for merging (upserting) by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fleetmart.functions.expressions import quoted
from fleetmart.operators.lookup import split_by_prefilter
from fleetmart.operators.sizes import measured


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicates."""


def null_safe_equal(left: str, right: str, columns: Sequence[str]) -> Column:
    """Build a null-safe equality condition on `columns` between two table aliases."""
    return F.expr(
        " AND ".join(
            f"{left}.{quoted(name)} <=> {right}.{quoted(name)}" for name in columns
        )
    )


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key is not in `other_df`. Null keys match each other."""
    return df.alias("own").join(
        other_df.select(*keys).alias("other"),
        null_safe_equal("own", "other", keys),
        "left_anti",
    )


def with_merge_action(
    merged: DataFrame, target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `merge_action` to the result of a merge: 'kept', 'inserted' or 'updated'.

    Only rows that may match an update are joined. The first prefilter uses just the last key column (the timestamp
    in a time series), which stays selective even when the updates have enough keys to saturate a Bloom filter.
    """
    key_columns = [quoted(key) for key in keys]
    key_sets = (keys[-1:], keys)
    target_candidates, _ = split_by_prefilter(target, updates, *key_sets)
    tagged_keys = target_candidates.selectExpr(
        *key_columns, "false AS is_update"
    ).union(updates.selectExpr(*key_columns, "true"))
    action_sql = "CASE WHEN every(is_update) THEN 'inserted' WHEN any(is_update) THEN 'updated' ELSE 'kept' END"
    changes = (
        tagged_keys.groupBy(*keys)
        .agg(F.expr(f"{action_sql} AS merge_action"))
        .filter("merge_action <> 'kept'")
    )
    changes = measured(changes).alias("change")
    merged_candidates, unchanged_df = split_by_prefilter(merged, updates, *key_sets)
    joined_df = merged_candidates.alias("merged").join(
        changes, null_safe_equal("merged", "change", keys), "left"
    )
    labelled_df = joined_df.selectExpr(
        "merged.*", "coalesce(merge_action, 'kept') AS merge_action"
    )
    return labelled_df.union(unchanged_df.selectExpr("*", "'kept'"))


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `DuplicateKeyError` with an example key if any key is duplicated."""
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(F.expr("count(*) AS _copies"))
        .filter("_copies > 1")
        .drop("_copies")
    )
    if example := duplicate_keys.orderBy(*keys).first():
        raise DuplicateKeyError(f"several rows have the key {example.asDict()}")


def merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Return the stored fields followed by any new ones, all nullable. Raise `TypeError` if a type changes."""
    for field in incoming:
        if field.name in stored.names:
            stored_type = stored[field.name].dataType.simpleString()
            incoming_type = field.dataType.simpleString()
            if stored_type != incoming_type:
                raise TypeError(
                    f"{field.name} is stored as {stored_type}, not {incoming_type}"
                )
    fields = [*stored, *(field for field in incoming if field.name not in stored.names)]
    return StructType([StructField(field.name, field.dataType) for field in fields])
