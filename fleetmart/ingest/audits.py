"""Pre-load audits of feed polls and documents."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from fleetmart.functions.expressions import first_matching_label, aliased_columns, text
from fleetmart.functions.instants import seconds_between
from fleetmart.functions.json_values import (
    JsonType,
    filter_drifted_fields,
    drifted_fields_at,
    field_at,
    strict_cast,
)
from fleetmart.ingest.feeds import LEVEL_PATHS, Feed, count_records, parse_envelopes


def summarize_polls(polls: DataFrame) -> DataFrame:
    """Count total, failed and empty polls and the records delivered, per feed and capture."""
    return (
        count_records(polls)
        .groupBy("feed", "captured_at")
        .agg(
            *aliased_columns(
                polls="count(*)",
                failed_polls="count_if(NOT is_valid)",
                empty_polls="count_if(is_valid AND record_count = 0)",
                records="sum(record_count)",
                max_records="max(record_count)",
                record_keys="nullif(array_join(sort_array(collect_set(record_key)), ','), '')",
            )
        )
    )


def audit_documents(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return each document's parse status, capture time, source URL, record count and landing delay."""
    with_size = parse_envelopes(documents).select(
        "*", *aliased_columns(size=feed.record_count)
    )
    return with_size.select(
        "file_path",
        *aliased_columns(
            file_status=first_matching_label(
                {"unreadable": "captured_at IS NULL", "no_records": "size = 0"}, "ok"
            )
        ),
        "captured_at",
        *aliased_columns(
            source_url=f"if(captured_at IS NULL, NULL, {field_at('document', ['source_url'], JsonType.TEXT)})",
            record_count="if(captured_at IS NULL, NULL, size)",
            landing_delay_seconds=seconds_between("captured_at", "landed_at"),
        ),
    )


def summarize_schema_drift(documents: DataFrame, feed: Feed) -> DataFrame:
    """Report 'unexpected' and 'wrong_type' fields per nesting level, with counts and first and last seen times."""

    def findings_sql(
        level: str, drifted_fields: str, declared_fields: Iterable[str]
    ) -> str:
        drift_kind = f"if(name IN ({', '.join(map(text, declared_fields))}), 'wrong_type', 'unexpected')"
        finding = f"struct({text(level)} AS drift_level, name AS field_name, {drift_kind} AS drift_kind)"
        return f"transform(coalesce(map_keys({drifted_fields}), array()), name -> {finding})"

    outer_findings = [
        findings_sql(
            level,
            drifted_fields_at("document", LEVEL_PATHS[level], declared_fields),
            declared_fields,
        )
        for level, declared_fields in feed.outer_levels.items()
    ]
    record_findings = findings_sql(
        "record",
        filter_drifted_fields(strict_cast("element", JsonType.OBJECT), feed.fields),
        feed.fields,
    )
    all_record_findings = f"flatten(transform(coalesce({feed.records}, array()), element -> {record_findings}))"
    return (
        parse_envelopes(documents)
        .filter("captured_at IS NOT NULL")
        .selectExpr(
            "file_path",
            "captured_at",
            f"inline(concat({', '.join(outer_findings)}, {all_record_findings}))",
        )
        .groupBy("drift_level", "field_name", "drift_kind")
        .agg(
            *aliased_columns(
                occurrences="count(*)",
                file_count="count(DISTINCT file_path)",
                first_seen="min(captured_at)",
                last_seen="max(captured_at)",
            )
        )
    )
