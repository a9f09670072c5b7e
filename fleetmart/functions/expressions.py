"""SQL expression helpers for aliasing, quoting and labelling."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert `name="SQL expression"` pairs into aliased columns for `select`, `groupBy` or `agg`."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def text(value: str) -> str:
    """Escape and quote a string as an SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def over_clause(
    partition_keys: Iterable[str], order_by: str = "", frame: str = ""
) -> str:
    """Build an OVER clause. `partition_keys` are column names; `order_by` and `frame` are SQL fragments."""
    clauses = {"PARTITION BY": column_list(partition_keys), "ORDER BY": order_by}
    window = " ".join(f"{clause} {body}" for clause, body in clauses.items() if body)
    return f"OVER ({window} {frame})"


def first_matching_label(rules: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression returning the first matching rule's label. Null conditions do not match."""
    branches = " ".join(
        f"WHEN {condition} THEN {text(label)}" for label, condition in rules.items()
    )
    return (
        f"CASE {branches} ELSE {'NULL' if otherwise is None else text(otherwise)} END"
    )


def all_matching_labels(rules: Mapping[str, str]) -> str:
    """Return the sorted, comma-separated labels of all matching rules, or an empty string if none match."""
    labels = ", ".join(
        f"if({rules[label]}, {text(label)}, NULL)" for label in sorted(rules)
    )
    return f"concat_ws(',', {labels})"


def surrogate_key(*key_exprs: str) -> str:
    """Return the MD5 hash of the dash-joined values. Nulls are replaced by a sentinel to preserve their position."""
    string_exprs = ", ".join(
        f"coalesce(string({expr}), '<null>')" for expr in key_exprs
    )
    return f"md5(concat_ws('-', {string_exprs}))"
