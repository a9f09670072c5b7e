"""Predefined reports over a data directory with the tables `documents`, `benchmark` and `pages`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fleetmart.functions.expressions import aliased_columns, text
from fleetmart.llm.corpus import TEXT, read_table
from fleetmart.llm.decontamination import detect_contamination
from fleetmart.llm.languages import identify_languages, train_language_models
from fleetmart.llm.licenses import LICENSE_NAMES, scan_licenses
from fleetmart.llm.mixing import mixing_decisions
from fleetmart.llm.near_duplicates import find_duplicate_clusters
from fleetmart.llm.repeated_lines import apply_bitmaps, build_keep_bitmaps
from fleetmart.llm.secret_scan import BASE_RULES, find_secrets
from fleetmart.llm.sharding import assign_shards
from fleetmart.llm.url_filter import SITE_RULES, classify_urls

SHARDS = 24

# Hold out a quarter of the documents from training as a test set for the language model.
_IS_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document leaks a benchmark item, in which words, and from which items."""
    report = detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "contaminated",
        *aliased_columns(
            n_leaked_words="aggregate(spans, 0L, (total, span) -> total + span.end - span.start)",
            spans="array_join(transform(spans, span -> concat_ws(':', span.start, span.end)), ',')",
            items="array_join(item_ids, ',')",
        ),
    )


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampling probability and outcome for a sample balanced by source, language and topic."""
    return mixing_decisions(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster of exact and near duplicates."""
    return find_duplicate_clusters(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest for the three base kinds, and the spans of all kinds."""

    def filter_spans(kinds: Iterable[str]) -> str:
        return f"filter(spans, span -> span.kind IN {_sql_in_list(kinds)})"

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *aliased_columns(
            **{
                f"n_{kind}": f"bigint(size({filter_spans([kind])}))"
                for kind in base_kinds
            }
        ),
        *aliased_columns(
            base_sha256=f"sha2({format_spans(filter_spans(base_kinds))}, 256)",
            spans=format_spans("spans"),
        ),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's total and dropped line counts, and a digest of its deduplicated text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = apply_bitmaps(docs, build_keep_bitmaps(docs))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        *aliased_columns(kept_sha256=f"sha2({TEXT}, 256)"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot, with the size and checksum a reader needs to verify its record.

    A record is the text with an 8-byte length prefix. Shards are balanced by row count, so adding a shard
    redistributes rows across all of them and `grown_shard` is always null.
    """
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        *aliased_columns(
            size=f"octet_length({TEXT}) + 8L", text_crc32=f"crc32({TEXT})"
        ),
    )
    return assign_shards(records, SHARDS, key=("doc_id", "text_crc32")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's verdict and the site `rule` or fallback `content_rule` that produced it."""
    is_site_rule = f"rule IN {_sql_in_list(rule.name for rule in SITE_RULES)}"
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url")
    ).select(
        "page_id",
        "host",
        "path",
        *aliased_columns(
            rule=f"if({is_site_rule}, rule, NULL)",
            verdict="verdict",
            content_rule=f"if({is_site_rule}, NULL, rule)",
        ),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the documents marked `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_models(docs.filter(f"NOT ({_IS_HELD_OUT})"))
    )
    return predictions.select(
        "doc_id", *aliased_columns(held_out=_IS_HELD_OUT), "lang_pred", "score"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions one of four base licenses, all its labels, and its top containment score."""

    def format_labels(matches_col: str) -> str:
        return f"array_join(array_sort(array_distinct({matches_col}.label)), ',')"

    is_base_license = f"found.wording IN {_sql_in_list(template.wording for template in LICENSE_NAMES)}"
    report = scan_licenses(read_table(spark, data_dir, "documents"))
    return report.select(
        "*", *aliased_columns(base=f"filter(matches, found -> {is_base_license})")
    ).select(
        "doc_id",
        "n_words",
        *aliased_columns(
            n_base="bigint(size(base))",
            first_word="array_min(base.start)",
            last_word="array_max(base.start)",
        ),
        *aliased_columns(
            base_labels=format_labels("base"), labels=format_labels("matches")
        ),
        *aliased_columns(score="coalesce(array_max(matches.containment), 0D)"),
    )


def _sql_in_list(values: Iterable[str]) -> str:
    return f"({', '.join(map(text, values))})"
