"""Skew-tolerant left joins from a large table to a dimension."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.expressions import column_list, aliased_columns, quoted
from fleetmart.operators.sieve import Sieve
from fleetmart.operators.sizes import fits_broadcast
from fleetmart.operators.skew import Skew
from fleetmart.sources.locations import materialize

_VERSIONS_PER_BUCKET = 32
# An open version is replicated to every later bucket, so cap the bucket count.
_MAX_BUCKETS = 4096


def lookup_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    condition: str = "true",
) -> DataFrame:
    """Left join the dimension's non-key columns onto `rows`. Null keys never match.

    A small dimension is broadcast. Otherwise, hot keys are salted using the `spread_by` column, which
    should vary within a key, and only their dimension rows are replicated. `condition` is an additional
    SQL join predicate.
    """
    dimension_columns = [
        f"dimension.{quoted(name)}" for name in dimension.columns if name not in keys
    ]
    if fits_broadcast(dimension):
        dimension = F.broadcast(dimension)
    else:
        skew = Skew.of(rows, keys)
        salt = skew.salt(spread_by)
        rows, dimension = rows.select("*", *aliased_columns(**salt)), dimension.select(
            "*", *aliased_columns(**skew.every_salt())
        )
        keys = [*keys, *salt]
    keys_match = " AND ".join(
        f"own.{quoted(key)} = dimension.{quoted(key)}" for key in keys
    )
    joined_df = rows.alias("own").join(
        dimension.alias("dimension"), F.expr(f"{keys_match} AND ({condition})"), "left"
    )
    return joined_df.selectExpr("own.*", *dimension_columns).drop("_salt")


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Use a Bloom filter to drop most rows whose key is not in `keys_df`, without shuffling `rows`.

    This is only an optimization. Matching keys keep all their rows; any other key keeps either all or none.
    """
    return Sieve(keys_df, f"xxhash64({column_list(keys)})").suspects(rows)


def split_by_prefilter(
    rows: DataFrame, keys_df: DataFrame, *key_sets: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into those that pass `prefilter_by_keys` for every key set and the rest."""
    unmatched_dfs = []
    for keys in key_sets:
        bloom_filter = Sieve(keys_df, f"xxhash64({column_list(keys)})")
        unmatched_dfs.append(bloom_filter.cleared(rows))
        rows = bloom_filter.suspects(rows)
    return rows, reduce(DataFrame.union, unmatched_dfs)


def point_in_time_join(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Left join each row to every version with `valid_from <= time < valid_to`; a null `valid_to` is open-ended.

    A row in a gap gets nulls rather than the nearest earlier version, and overlapping versions cause
    fan-out. This is an equi-join on the keys with the interval as a residual filter, so it suits keys
    with few versions.
    """
    in_interval = f"valid_from <= {quoted(time)} AND (valid_to IS NULL OR {quoted(time)} < valid_to)"
    return lookup_join(rows, versions, keys, spread_by=time, condition=in_interval)


def long_history_join(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Run `point_in_time_join` against a history with arbitrarily many versions per key.

    Keys with many versions are bucketed by time and the bucket is added to the join key, so each row
    is compared only with the versions that overlap its bucket.
    """
    bucket_aggs = aliased_columns(
        _buckets=f"count(*) div {_VERSIONS_PER_BUCKET}",
        _span="percentile_approx(unix_micros(valid_from), array(0.01, 0.99))",
    )
    bucket_specs = (
        versions.groupBy(*keys)
        .agg(*bucket_aggs)
        .filter("_buckets > 1 AND _span[0] < _span[1]")
    )
    if bucket_specs.isEmpty():
        return point_in_time_join(rows, versions, keys, time)
    bucket_specs = materialize(bucket_specs, "grids")

    def bucket_sql(time_sql: str) -> str:
        micros = f"coalesce(unix_micros({time_sql}), _span[1])"
        return f"coalesce(width_bucket({micros}, _span[0], _span[1], least(_buckets, {_MAX_BUCKETS})), 0)"

    covered_buckets = (
        f"explode(sequence({bucket_sql('valid_from')}, {bucket_sql('valid_to')}))"
    )
    bucketed_versions = lookup_join(versions, bucket_specs, keys, "valid_from").select(
        *versions.columns, *aliased_columns(_bucket=covered_buckets)
    )
    bucketed_rows = lookup_join(rows, bucket_specs, keys, time).select(
        *rows.columns, *aliased_columns(_bucket=bucket_sql(quoted(time)))
    )
    return point_in_time_join(
        bucketed_rows,
        materialize(bucketed_versions, "versions"),
        [*keys, "_bucket"],
        time,
    ).drop("_bucket")


def join_current(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join the current version onto rows already aggregated by key. Keys without one get nulls."""
    return rows.join(versions.filter("is_current"), list(keys), "left")


def with_unknown_member(dimension: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """Append the unknown member for unmatched facts. `values` maps columns to SQL expressions; the rest are null."""
    member_exprs = [
        f"CAST({values.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
        for field in dimension.schema
    ]
    return dimension.union(
        dimension.sparkSession.range(1, numPartitions=1).selectExpr(*member_exprs)
    )
