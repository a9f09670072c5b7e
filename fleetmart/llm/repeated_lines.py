"""Deduplicate boilerplate lines, such as menus and footers, keeping each in only one document.

Only line hashes are shuffled. They are range-partitioned and sorted by document and position, so the document
that keeps a line is processed before the others. The result is a run-length encoded bitmap per document.
"""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.expressions import aliased_columns, over_clause, text
from fleetmart.llm.corpus import (
    DOC_KEY,
    TEXT,
    WHOLE_ROW,
    join_on_doc_key,
    select_with_doc_key,
    let,
)
from fleetmart.operators.sizes import shuffle_partitions
from fleetmart.sources.locations import materialize

MIN_LENGTH = 20
MIN_DOCUMENTS = 3

_LINES = f"split({TEXT}, '\\n')"
# A 128-bit hash makes collisions negligible for any corpus.
_LINE_KEY = ("key_high", "key_low")
_SAMPLED_PER_PARTITION = 200


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Build a keep bitmap (`DOC_KEY`, `n_dropped` and `flips`) for each document with lines to drop.

    The bitmap starts as "keep" and toggles at each zero-based line number in `flips`.

    A line's key is the line with surrounding whitespace trimmed and A-Z lowercased. A key of at least
    `min_length` code points that occurs under at least `min_documents` distinct ids is kept only under the
    largest id, which retains all its occurrences. A null id sorts lowest, and duplicate rows share one bitmap.
    A null or empty text is one empty line, long texts are not truncated, and empty input yields no bitmaps.
    """
    occurrences = materialize(_line_occurrences(docs, min_length), "lines")
    hot_keys = F.broadcast(
        materialize(_find_hot_keys(occurrences, min_documents), "hot-lines")
    )
    range_partitioned = occurrences.join(
        hot_keys, list(_LINE_KEY), "anti"
    ).repartitionByRange(*_LINE_KEY)
    ranked = range_partitioned.sortWithinPartitions(
        *_LINE_KEY, F.desc("doc_id"), "position"
    ).select(
        "*",
        *aliased_columns(
            holder=f"dense_rank() {over_clause(_LINE_KEY, 'doc_id DESC')}"
        ),
    )
    with_doc_counts = ranked.select(
        "*", *aliased_columns(holders=f"max(holder) {over_clause(_LINE_KEY)}")
    )
    duplicates = with_doc_counts.filter(
        f"holder > 1 AND holders >= {min_documents}"
    ).select(*DOC_KEY, "position")
    hot_key_duplicates = (
        occurrences.join(hot_keys, list(_LINE_KEY))
        .filter("NOT doc_id <=> first_id")
        .select(*duplicates.columns)
    )
    dropped_positions = (
        duplicates.union(hot_key_duplicates)
        .groupBy(*DOC_KEY)
        .agg(*aliased_columns(gone="collect_set(position)"))
    )
    boundaries_expr = (
        "sort_array(concat(array_except(gone, after), array_except(after, gone)))"
    )
    flips_expr = let(
        "after", "transform(gone, position -> position + 1)", boundaries_expr
    )
    return dropped_positions.select(
        *DOC_KEY, *aliased_columns(n_dropped="bigint(size(gone))", flips=flips_expr)
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines in `text` by the keep bitmaps, and add or replace `n_lines` and `n_dropped`.

    A text with no dropped lines is unchanged, even if null. A text with all lines dropped becomes empty. Every
    row is returned, with its other columns unchanged.
    """
    with_bitmaps = join_on_doc_key(
        select_with_doc_key(docs, document=WHOLE_ROW), bitmaps
    ).select("*", "document.text")
    with_lines = with_bitmaps.select("*", *aliased_columns(lines=_LINES))
    run_expr = "slice(lines, edges[2 * run] + 1, edges[2 * run + 1] - edges[2 * run])"
    runs_expr = f"transform(sequence(0, int(size(flips) / 2)), run -> {run_expr})"
    cleaned_text_expr = let(
        "edges",
        "concat(array(0), flips, array(size(lines)))",
        f"array_join(flatten({runs_expr}), '\\n')",
    )
    document = (
        F.col("document")
        .withField("text", F.expr(f"if(flips IS NULL, text, {cleaned_text_expr})"))
        .withField("n_lines", F.expr("bigint(size(lines))"))
        .withField("n_dropped", F.expr("coalesce(n_dropped, 0)"))
    )
    # Unlike star expansion, `inline` unpacks the struct without re-evaluating it for each column.
    return with_lines.select(F.inline(F.array(document)))


def _line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    lines = select_with_doc_key(docs, text="text").selectExpr(
        *DOC_KEY, f"posexplode({_LINES}) AS (position, line)"
    )
    stripped = lines.withColumn("line", F.expr(f"btrim(line, {text(whitespace)})"))
    keys = stripped.filter(f"length(line) >= {min_length}").select(
        *DOC_KEY,
        "position",
        *aliased_columns(
            key=f"translate(line, '{ascii_uppercase}', '{ascii_lowercase}')"
        ),
    )
    return keys.select(
        *DOC_KEY,
        "position",
        *aliased_columns(key_high="xxhash64(1, key)", key_low="xxhash64(2, key)"),
    )


def _find_hot_keys(occurrences: DataFrame, min_documents: int) -> DataFrame:
    """Find duplicate keys that would each fill a quarter of a range partition, with their exact `first_id`.

    Hot keys are aggregated map-side instead of sorted. They are detected by sampling, which affects only how
    a key is processed, not the result. There are at most four per shuffle partition, so they can be broadcast.
    """
    num_partitions = shuffle_partitions(occurrences)
    sample_fraction = min(
        _SAMPLED_PER_PARTITION * num_partitions / max(occurrences.count(), 1), 1.0
    )
    count_cols = aliased_columns(lines="count(*)", ids="count(DISTINCT doc_id)")
    sample_counts = (
        occurrences.sample(sample_fraction, seed=0).groupBy(*_LINE_KEY).agg(*count_cols)
    )
    frequent_keys = sample_counts.filter(
        f"lines > {_SAMPLED_PER_PARTITION / 4} AND ids >= {min_documents}"
    )
    hot_keys = (
        frequent_keys.orderBy(F.desc("lines"), *_LINE_KEY)
        .limit(4 * num_partitions)
        .select(*_LINE_KEY)
    )
    return (
        occurrences.join(F.broadcast(hot_keys), list(_LINE_KEY))
        .groupBy(*_LINE_KEY)
        .agg(*aliased_columns(first_id="max(doc_id)"))
    )
