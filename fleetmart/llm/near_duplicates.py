"""Cluster near-duplicate documents using banded DartMinHash LSH with exact similarity verification.

Document pairs are never enumerated. Instead:

1. Each signature band hashes to a bucket. Buckets with the same minimum text hash form a candidate group
   (the `circle` column), with that text as its representative.
2. Groups are split into blocks of bounded size. A task compares the texts in a block with each other and with
   the representative, which resolves a cluster of highly similar texts in linear time regardless of its size.
3. In a multi-block group, texts outside the largest cluster may still have a match in another block.
   Those that share enough shingles with other clusters are compared against every block.

Any two texts that share a bucket are therefore compared, already connected, or provably below the threshold.

Aggregates are materialized before they are joined back, because only then can adaptive query execution split
the skewed partition of a hot bucket, group, shingle or cluster.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.expressions import aliased_columns
from fleetmart.llm import darts
from fleetmart.llm.corpus import (
    DOC_KEY,
    DOC_KEY_HASH,
    TEXT,
    WHOLE_ROW,
    WORDS,
    join_on_doc_key,
    select_with_doc_key,
    let,
    exclude_documents,
)
from fleetmart.operators.graphs import connected_components
from fleetmart.operators.sieve import Sieve
from fleetmart.sources.locations import materialize

_DIGEST = f"unhex(md5({TEXT}))"
_HASHED_WORDS = f"transform({WORDS}, word -> hash(word))"
# Large enough to amortize NumPy call overhead, and small enough for a batch's darts to fit in the CPU cache.
_TEXTS_PER_BATCH = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two texts are near duplicates if either the frequency-weighted or the unweighted Jaccard similarity of their
    shingles reaches `threshold`, so repeating a passage does not hide a duplicate. With the default bands, the
    false negative rate for a pair exactly at the threshold is 1 in 17,000.
    A block holds about `block_texts` texts, or fewer if they would exceed `block_words`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    block_texts: int = 200
    block_words: int = 1_000_000


def find_duplicate_clusters(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `is_duplicate` for each document.

    A cluster is a connected component of near duplicates. Its `class_id` is its smallest non-null id, and its
    other documents are marked as duplicates; the text hash breaks ties between different texts with that id.
    Case and punctuation are ignored. A text shorter than a shingle counts as one shingle, and a text without
    words only matches identical texts, so null and empty texts form one cluster. Duplicate rows count towards
    the cluster size and get the same result.
    """
    return _build_clusters(docs, resemblance).select(
        "doc_id", "class_id", "class_size", "is_duplicate"
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by `find_duplicate_clusters`.

    If several rows share the retained document's id and text, keep the one that sorts first as JSON.
    """
    clustered_counts = (
        _build_clusters(docs, resemblance)
        .filter("class_size > 1")
        .groupBy(*DOC_KEY, "is_duplicate")
        .count()
    )
    duplicate_keys = materialize(
        clustered_counts.filter("is_duplicate OR count > 1"), "surplus"
    )
    unique_docs = exclude_documents(docs, duplicate_keys)
    repeated_canonical_keys = duplicate_keys.filter("NOT is_duplicate")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    # Aggregate before the join so each task shuffles one row per document, however many copies it has.
    candidate_rows = Sieve(repeated_canonical_keys, DOC_KEY_HASH).suspects(
        select_with_doc_key(docs, document=WHOLE_ROW)
    )
    deduplicated = candidate_rows.groupBy(*DOC_KEY).agg(
        *aliased_columns(document="min_by(document, to_json(document))")
    )
    return unique_docs.union(
        join_on_doc_key(deduplicated, repeated_canonical_keys, "semi").select(
            "document.*"
        )
    )


def _build_clusters(docs: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    sketches = materialize(_compute_sketches(docs, resemblance), "sketches")
    groups = materialize(_candidate_groups(sketches), "circles")
    texts = materialize(_candidate_texts(docs, groups), "candidates")
    members = groups.join(texts.drop("words"), "text_hash")
    members = materialize(
        _with_block_counts(members, resemblance, blocks="true"), "members"
    )
    component_mapping = materialize(
        connected_components(_links(_within_block_tiles(members), texts, resemblance)),
        "components",
    )
    assignments = _relabel_components(
        sketches.select(*DOC_KEY, *aliased_columns(component="digest")),
        component_mapping,
    )
    unresolved_groups = materialize(
        _unresolved_large_groups(members, component_mapping), "crowds"
    )
    if not unresolved_groups.isEmpty():
        cross_block_edges = _links(
            _cross_block_tiles(unresolved_groups, texts, resemblance),
            texts,
            resemblance,
        )
        assignments = _relabel_components(
            assignments, connected_components(cross_block_edges)
        )
    clusters = assignments.groupBy("component").agg(
        *aliased_columns(
            rows="count(*)",
            first="min(struct(doc_id IS NULL AS is_nameless, doc_id, text_hash))",
        )
    )
    return assignments.join(
        materialize(clusters.filter("rows > 1"), "classes"), "component", "left"
    ).select(
        *DOC_KEY,
        *aliased_columns(
            class_size="coalesce(rows, 1)",
            class_id="coalesce(first.doc_id, doc_id)",
            is_duplicate="rows IS NOT NULL AND NOT (doc_id <=> first.doc_id AND text_hash = first.text_hash)",
        ),
    )


def _compute_sketches(docs: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Compute each document's `digest`, which identical texts share, and its LSH `buckets`."""

    def compute_buckets(texts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        for batch in batched(texts, _TEXTS_PER_BATCH):
            shingle_sets = [
                darts.weighted_shingles(words, resemblance.shingle_words)
                for words in batch
            ]
            unweighted = darts.compute_signatures(
                darts.with_unit_weights(shingle_sets),
                resemblance.bands * resemblance.band_size,
            )
            weighted = darts.update_signatures(unweighted, shingle_sets, base=1)
            # Both signatures use the same darts, so the weighted one adds few buckets for a text with few repeats.
            for unweighted_buckets, weighted_buckets in zip(
                *(
                    darts.band_hashes(signatures, resemblance.bands)
                    for signatures in (unweighted, weighted)
                )
            ):
                yield np.concatenate(
                    [
                        unweighted_buckets,
                        weighted_buckets[weighted_buckets != unweighted_buckets],
                    ]
                )

    @F.arrow_udf("array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        texts = [words.values.to_numpy() for words in texts]
        buckets = compute_buckets(filter(len, texts))
        return pa.array(
            [next(buckets) if words.size else None for words in texts],
            pa.list_(pa.int64()),
        )

    hashed = select_with_doc_key(docs, digest=_DIGEST, words=_HASHED_WORDS)
    return hashed.select(*DOC_KEY, "digest", sketch("words").alias("buckets"))


def _candidate_groups(sketches: DataFrame) -> DataFrame:
    """Map texts to candidate groups (`circle`). Only distinct texts form a group; identical ones merge by digest."""
    bucket_entries = sketches.selectExpr("text_hash", "explode(buckets) AS bucket")
    bucket_bounds = bucket_entries.groupBy("bucket").agg(
        *aliased_columns(circle="min(text_hash)", greatest="max(text_hash)")
    )
    shared_buckets = materialize(
        bucket_bounds.filter("circle < greatest").drop("greatest"), "buckets"
    )
    return (
        Sieve(shared_buckets, "bucket")
        .suspects(bucket_entries)
        .join(shared_buckets, "bucket")
        .select("circle", "text_hash")
        .distinct()
    )


def _candidate_texts(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the hashed `words` of each distinct text that belongs to a candidate group."""
    candidate_rows = (
        Sieve(groups, "text_hash")
        .suspects(select_with_doc_key(docs, text="text"))
        .join(groups, "text_hash", "semi")
    )
    distinct_texts = candidate_rows.groupBy(
        "text_hash", *aliased_columns(digest=_DIGEST)
    ).agg(*aliased_columns(text="first(text)"))
    hashed = distinct_texts.select(
        "text_hash", "digest", *aliased_columns(words=_HASHED_WORDS)
    )
    return hashed.select("*", *aliased_columns(n_words="size(words)"))


def _with_block_counts(
    members: DataFrame, resemblance: SimilarityConfig, **conditions: str
) -> DataFrame:
    """Add a column per named condition with the number of blocks needed for the group's matching members."""
    count_exprs = {
        name: f"""ceil(greatest(
            count_if({condition}) / {resemblance.block_texts},
            sum(if({condition}, n_words, 0)) / {resemblance.block_words}))"""
        for name, condition in conditions.items()
    }
    return members.join(
        materialize(
            members.groupBy("circle").agg(*aliased_columns(**count_exprs)), "blocks"
        ),
        "circle",
    )


def _block(blocks: str) -> str:
    return f"pmod(xxhash64(circle, digest), {blocks})"


def _within_block_tiles(members: DataFrame) -> DataFrame:
    """Build one comparison tile per block, replicating the group's representative text to each of them."""
    block_ids_expr = f"explode(if(text_hash = circle, sequence(0, blocks - 1), array({_block('blocks')})))"
    block_members = members.select("*", *aliased_columns(visited=block_ids_expr))
    return block_members.select(
        "digest", *aliased_columns(component="digest", tile="xxhash64(circle, visited)")
    )


def _unresolved_large_groups(
    members: DataFrame, component_mapping: DataFrame
) -> DataFrame:
    """Return the members of groups with multiple blocks and clusters, merging groups with the same largest cluster."""
    multi_block_members = _relabel_components(
        members.filter("blocks > 1").select("*", *aliased_columns(component="digest")),
        component_mapping,
    )
    cluster_sizes = multi_block_members.groupBy("circle", "component").count()
    largest_cluster_expr = "max(struct(count, component)).component"
    group_stats = cluster_sizes.groupBy("circle").agg(
        *aliased_columns(core=largest_cluster_expr, classes="count(*)")
    )
    unresolved = multi_block_members.join(
        materialize(group_stats.filter("classes > 1"), "cores"), "circle"
    )
    merged_group_cols = aliased_columns(
        circle="xxhash64(core)", is_outsider="component <> core"
    )
    return unresolved.select(
        "digest", "n_words", "component", *merged_group_cols
    ).distinct()


def _cross_block_tiles(
    groups: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Build tiles pairing each block of texts outside a group's largest cluster with each block of all its members."""
    candidates = materialize(
        groups.join(
            _find_prunable_candidates(groups, texts, resemblance), "digest", "anti"
        ),
        "crowds",
    )
    with_counts = _with_block_counts(
        candidates, resemblance, columns="true", rows="is_outsider"
    ).filter("rows > 0")
    column_tiles_expr = f"transform(sequence(0, rows - 1), row -> xxhash64(circle, row, {_block('columns')}))"
    row_tiles_expr = f"transform(sequence(0, columns - 1), column -> xxhash64(circle, {_block('rows')}, column))"
    tiles_expr = (
        f"array_union({column_tiles_expr}, if(is_outsider, {row_tiles_expr}, array()))"
    )
    return with_counts.select(
        "digest", "component", *aliased_columns(tile=f"explode({tiles_expr})")
    )


def _find_prunable_candidates(
    groups: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Find texts outside their group's largest cluster whose similarity upper bound is below the threshold.

    The bound counts every shingle shared with any other cluster. Pruning avoids cross-block comparisons for a
    group that only shares boilerplate.
    """
    shingle_size = resemblance.shingle_words
    members = groups.groupBy("digest", "component").agg(
        *aliased_columns(is_outsider="bool_or(is_outsider)")
    )
    starts_expr = f"sequence(1, greatest(n_words - {shingle_size - 1}, 1))"
    hashes_expr = f"sort_array(transform({starts_expr}, start -> xxhash64(slice(words, start, {shingle_size}))))"
    flag_repeats_expr = "transform(hashes, (hash, at) -> struct(hash AS shingle, hash <=> get(hashes, at - 1) AS is_repeat))"
    shingles = members.join(texts, "digest").selectExpr(
        "digest",
        "is_outsider",
        "xxhash64(component) AS holder",
        f"inline({let('hashes', hashes_expr, flag_repeats_expr)})",
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        *aliased_columns(is_contested="min(holder) < max(holder)")
    )
    shared_shingles = materialize(shingle_flags.filter("is_contested"), "shingles")
    flagged_shingles = shingles.filter("is_outsider").join(
        shared_shingles, "shingle", "left"
    )
    upper_bound_cols = aliased_columns(
        weighted="count(is_contested) / count(*)",
        unweighted="count_if(is_contested AND NOT is_repeat) / count_if(NOT is_repeat)",
    )
    return (
        flagged_shingles.groupBy("digest")
        .agg(*upper_bound_cols)
        .filter(f"greatest(weighted, unweighted) < {resemblance.threshold}D")
    )


def _links(
    tiles: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Compute exact similarities within each `tile` and return spanning edges between the matching components."""

    def compute_tile_edges(tile: pa.Table) -> pa.Table:
        components = tile["component"].combine_chunks().dictionary_encode()
        shingle_sets = [
            darts.weighted_shingles(words.values.to_numpy(), resemblance.shingle_words)
            for words in tile["words"]
        ]
        old_labels = components.indices.to_numpy()
        new_labels = darts.merge_similar(
            shingle_sets, old_labels, resemblance.threshold
        )
        if new_labels.min() < new_labels.max() and any(
            counts.max() > 1 for _, counts in shingle_sets
        ):
            new_labels = darts.merge_similar(
                darts.with_unit_weights(shingle_sets), new_labels, resemblance.threshold
            )
        changed = old_labels != new_labels
        component_ids = components.dictionary
        return pa.table(
            {
                "node": component_ids.take(old_labels[changed]),
                "neighbour": component_ids.take(new_labels[changed]),
            }
        )

    tiles_with_words = tiles.join(texts, "digest").select("tile", "component", "words")
    return (
        tiles_with_words.groupBy("tile")
        .applyInArrow(compute_tile_edges, "node binary, neighbour binary")
        .distinct()
    )


def _relabel_components(rows: DataFrame, component_mapping: DataFrame) -> DataFrame:
    """Relabel each `component` that `connected_components` merged with others."""
    joined = rows.join(
        component_mapping.toDF("component", "united"), "component", "left"
    )
    return joined.withColumn("component", F.coalesce("united", "component")).drop(
        "united"
    )
