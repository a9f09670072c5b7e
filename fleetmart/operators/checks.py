"""Declarative data quality checks that can list their violations or be combined into a single report."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.expressions import column_list, aliased_columns, quoted, text
from fleetmart.operators.sequences import SLICE_COLUMN, repartition_by_slice

PASS, WARN, ERROR = "pass", "warn", "error"


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality rule for one table.

    `fails_when` is a SQL predicate on a row or, if `per` names grouping columns, on a group's aggregates.
    A null result passes. With `parent_keys`, only rows whose `column` has no matching parent are evaluated.
    For a time series, `time` names the timestamp grouping column. It is only a performance hint.
    """

    column: str
    kind: str
    fails_when: str
    per: tuple[str, ...] = ()
    severity: str = ERROR
    parent_keys: DataFrame | None = None
    time: str | None = None

    def offenders(self, df: DataFrame) -> DataFrame:
        """Return the failing rows, or the failing groups with their row count as `occurrences`."""
        if self.parent_keys is not None:
            df = df.join(self.parent_keys, self.column, "left_anti")
        if not self.per:
            return df.filter(self.fails_when)
        groups = df.groupBy(*self.per).agg(
            *aliased_columns(occurrences="count(*)", _fails=self.fails_when)
        )
        return groups.filter("_fails").drop("_fails")


def not_null(*columns: str) -> list[Check]:
    """Create a not-null check for each column."""
    return [
        Check(column, "not_null", f"{quoted(column)} IS NULL") for column in columns
    ]


def unique(column: str) -> Check:
    """Create a uniqueness check for a column. Nulls pass."""
    return Check(column, "unique", f"count({quoted(column)}) > 1", per=(column,))


def unique_combination(*columns: str) -> Check:
    """Create a uniqueness check for a composite key. Nulls are treated as equal."""
    return Check(",".join(columns), "unique", "count(*) > 1", per=columns)


def unique_in_time(key: str, time_column: str) -> Check:
    """Create a `unique_combination` check on key and timestamp, optimized for time series."""
    return replace(unique_combination(key, time_column), time=time_column)


def in_range(
    column: str,
    low: float | None = None,
    high: float | None = None,
    where: str = "true",
    severity: str = ERROR,
) -> Check:
    """Create an inclusive range check for the rows matching `where`. Nulls pass."""
    out_of_range = [
        f"{quoted(column)} {operator} {bound}"
        for operator, bound in (("<", low), (">", high))
        if bound is not None
    ]
    if not out_of_range:
        raise ValueError(f"the range of {column} needs a bound")
    return Check(
        column,
        "range",
        f"({where}) AND ({' OR '.join(out_of_range)})",
        severity=severity,
    )


def accepted_values(column: str, values: Iterable[str | int]) -> Check:
    """Create a check that a column contains only the given values. Nulls pass."""
    literals = ", ".join(
        text(value) if isinstance(value, str) else str(value) for value in values
    )
    return Check(column, "accepted_values", f"{quoted(column)} NOT IN ({literals})")


def relationship(
    column: str, parent: DataFrame, parent_column: str | None = None
) -> Check:
    """Create a referential integrity check against `parent`. Nulls pass; add `not_null` to reject them."""
    parent_keys = parent.select(
        *aliased_columns(**{column: quoted(parent_column or column)})
    ).distinct()
    return Check(
        column, "relationship", f"{quoted(column)} IS NOT NULL", parent_keys=parent_keys
    )


def any_failure_condition(checks: Iterable[Check]) -> str:
    """Return a SQL predicate matching rows that fail any of the given row-level checks."""
    return " OR ".join(f"({check.fails_when})" for check in checks)


def find_failed_values(
    df: DataFrame, keys: Sequence[str], checks: Sequence[Check]
) -> DataFrame:
    """List each row's failed row-level checks in one scan: keys, `column_name`, `bad_value`, `severity`.

    `bad_value` is the failing value cast to double, or null if the cast fails.
    """
    result_structs = ", ".join(
        f"""struct({check.fails_when} AS _fails, {text(check.column)} AS column_name,
            try_cast({quoted(check.column)} AS DOUBLE) AS bad_value, {text(check.severity)} AS severity)"""
        for check in checks
    )
    failing_rows = df.filter(any_failure_condition(checks))
    return (
        failing_rows.select(*keys, F.expr(f"inline(array({result_structs}))"))
        .filter("_fails")
        .drop("_fails")
    )


def build_report(table_name: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its `failures` count and `status`: 'pass' or the check's severity."""
    return build_report_from_findings(table_name, findings(df, checks), checks)


def findings(
    df: DataFrame, checks: Sequence[Check], per: Sequence[str] = ()
) -> DataFrame:
    """Compute the intermediate check results for a report, optionally grouped by the `per` columns.

    Each finding has a `check` index, a `failures` count and a `subject`: the failing group or the foreign
    key to look up. Findings for separate partitions of a table can be persisted and reported together,
    provided that a group fails in the full table if and only if it fails in at least one partition.

    Checks with the same grouping share a scan, and row-level checks reuse the scan of the coarsest grouping.
    """
    results = []
    by_grouping: dict[tuple[str, ...], dict[int, Check]] = defaultdict(dict)
    for index, check in enumerate(checks):
        if check.parent_keys is None:
            by_grouping[check.per][index] = check
        else:
            group_keys = aliased_columns(
                check=str(index), subject=f"string({quoted(check.column)})"
            )
            results.append(
                df.filter(check.fails_when)
                .groupBy(*per, *group_keys)
                .agg(*aliased_columns(failures="count(*)"))
            )
    if () in by_grouping and len(by_grouping) > 1:
        row_level_checks = by_grouping.pop(())
        by_grouping[min(by_grouping, key=len)] |= row_level_checks
    results += [
        _findings_for_grouping(df, per, grouping, group_checks)
        for grouping, group_checks in by_grouping.items()
    ]
    return reduce(DataFrame.union, results)


def build_report_from_findings(
    table_name: str, findings_df: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Build a table's report from its `findings`. Parent keys are looked up here, as they may have changed."""
    report_rows = []
    for index, check in enumerate(checks):
        if check.parent_keys is not None:
            parent_keys = check.parent_keys.select(
                *aliased_columns(
                    check=str(index), subject=f"string({quoted(check.column)})"
                )
            )
            findings_df = findings_df.join(
                parent_keys, ["check", "subject"], "left_anti"
            )
        failures = f"coalesce(sum(if(check = {index}, {'1L' if check.per else 'failures'}, 0)), 0)"
        report_rows.append(
            f"{text(check.column)}, {text(check.kind)}, {text(check.severity)}, {failures}"
        )
    failures_by_subject = findings_df.groupBy("check", "subject").agg(
        *aliased_columns(failures="sum(failures)")
    )
    stack_expr = f"stack({len(report_rows)}, {', '.join(report_rows)}) AS (column_name, check_type, severity, failures)"
    status_expr = f"if(failures = 0, {text(PASS)}, severity) AS status"
    return failures_by_subject.selectExpr(stack_expr).selectExpr(
        f"{text(table_name)} AS table_name", "*", status_expr
    )


def worst_status(statuses: Iterable[str]) -> str:
    """Return the most severe status, or 'pass' if there are none."""
    return max(statuses, key=(PASS, WARN, ERROR).index, default=PASS)


def _findings_for_grouping(
    df: DataFrame,
    per: Sequence[str],
    grouping: Sequence[str],
    checks: Mapping[int, Check],
) -> DataFrame:
    failure_flags = {}
    failure_counts = {}
    stack_rows = []
    for index, check in checks.items():
        flag_column = f"_fails_{index}"
        count_column = f"_failures_{index}"
        if not check.per:
            failure_flags[flag_column] = f"({check.fails_when})"
        failure_counts[count_column] = (
            f"if({check.fails_when}, 1L, 0L)"
            if check.per
            else f"count_if({flag_column})"
        )
        subject = f"to_json(struct({column_list(check.per)}), map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX'))"
        stack_rows.append(
            f"{index}, {subject if check.per else 'string(NULL)'}, {count_column}"
        )
    df = df.select("*", *aliased_columns(**failure_flags))
    if time_column := next(
        (check.time for check in checks.values() if check.time), None
    ):
        df, grouping = repartition_by_slice(
            df, [name for name in grouping if name != time_column], time_column
        ), [*grouping, SLICE_COLUMN]
    failing_groups = (
        df.groupBy(*per, *grouping)
        .agg(*aliased_columns(**failure_counts))
        .filter(f"{' + '.join(failure_counts)} > 0")
    )
    stack_expr = F.expr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (check, subject, failures)"
    )
    return failing_groups.select(*per, stack_expr).filter("failures > 0")
