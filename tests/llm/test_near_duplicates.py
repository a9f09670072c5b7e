import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from fleetmart.llm import darts, near_duplicates
from fleetmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    row_multiset,
    documents,
    executed_plan,
    generate_text,
    split_words,
    words,
)


def similarity(left, right):
    """Return the maximum of the weighted and unweighted Jaccard similarities."""
    common = left.keys() & right.keys()
    if not common:
        return 0
    return max(
        (left & right).total() / (left | right).total(),
        len(common) / len(left.keys() | right.keys()),
    )


def brute_force_clusters(rows):
    """Yield the cluster assignment of each row, computed from all-pairs similarity."""
    texts = sorted({text or "" for _, text in rows})
    shingles = {
        text: Counter(
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        )
        for text in texts
        if (tokens := split_words(text))
    }
    clusters = {text: {text} for text in texts}
    for left, right in combinations(shingles, 2):
        if similarity(shingles[left], shingles[right]) >= 0.8:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    for doc_id, text in rows:
        member_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") in clusters[text or ""]
        ]
        canonical_id = min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        )
        yield doc_id, canonical_id, len(member_ids), doc_id != canonical_id


def apply_random_edits(original, rng, num_edits):
    edited = list(original)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(10**6)}"
    return edited


@pytest.fixture(scope="module")
def families():
    """Return variants above and below the similarity threshold, a transitive chain, shared boilerplate and repetitive texts."""
    rng, texts = random.Random(0), []
    for seed, size in enumerate([2, 3, 5, 60]):
        texts += [
            apply_random_edits(words(seed, 150), rng, rng.randint(0, 5))
            for _ in range(size)
        ]
    texts.append(words("chain", 150))
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], rng, 2))
    texts += [words("boilerplate", 100) + words(("own", i), 25) for i in range(30)]
    texts += [
        ["la"] * 20,
        ["la"] * 22,
        ["la"] * 60,
        ["two", "words"],
        ["Two,", "words!"],
        ["words", "two"],
    ]
    texts += [words("exactly four fifths", 104), words("exactly four fifths", 84)]
    texts += [words("just below", 104), words("just below", 83)]
    # Near-duplicates under either weighted or unweighted Jaccard, but not both: texts padded with a
    # repeated phrase, repeated in full, or dominated by the same repeated phrase.
    texts += [words(3, 150) + words(("refrain", i), 3) * 100 for i in range(4)]
    texts += [words("echo", 80), words("echo", 80) * 5]
    texts += [words(("verse", i), 20) + words("chorus", 4) * 100 for i in range(2)]
    return [
        *enumerate(map(" ".join, texts)),
        *EDGE_CASE_TEXTS,
        (9_000, EDGE_CASE_TEXTS[-1][1][:-2_000]),
    ]


def test_clusters_match_brute_force(spark, families):
    assert row_multiset(
        find_duplicate_clusters(documents(spark, families))
    ) == row_multiset(brute_force_clusters(families))


def test_clusters_match_brute_force_with_small_blocks(awkward_spark, families):
    small_block_config = SimilarityConfig(block_texts=2)
    assert row_multiset(
        find_duplicate_clusters(documents(awkward_spark, families), small_block_config)
    ) == row_multiset(brute_force_clusters(families))


def test_large_duplicate_and_boilerplate_groups_skip_blockwise_comparison(
    spark, monkeypatch
):
    rng = random.Random(1)
    tile_row_counts = []
    original_links = near_duplicates._links
    duplicate_texts = [
        " ".join(apply_random_edits(words("crowd", 200), rng, 1)) for _ in range(200)
    ]
    boilerplate_texts = [
        f"{generate_text('template', 100)} {generate_text(i, 30)}" for i in range(200)
    ]

    def links_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_links(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    clusters_df = find_duplicate_clusters(
        documents(spark, enumerate(duplicate_texts + boilerplate_texts)),
        SimilarityConfig(block_texts=10),
    )
    assert row_multiset(clusters_df.select("class_size")) == {(200,): 200, (1,): 200}
    assert tile_row_counts[1:] == [0]


def test_keeps_exactly_one_row_per_cluster(spark):
    original = words("original", 200)
    rows = [
        *EDGE_CASE_TEXTS,
        (5, " ".join(original)),
        (3, " ".join(original[1:])),
        (None, " ".join(original)),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = {
        row
        for row, (*_, is_duplicate) in zip(rows, brute_force_clusters(rows))
        if not is_duplicate
    }
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        expected
    )
    assert_preserves_extra_columns(deduplicated_df, docs_df)


def test_hot_key_is_partially_aggregated_before_shuffle(awkward_spark):
    rows = [(1, generate_text("hot", 30), None, f"source {i % 7}") for i in range(300)]
    deduplicated_df = drop_near_duplicates(
        documents(awkward_spark, [*rows, (2, generate_text("cold", 30), None, "books")])
    )
    assert "partial_min_by" in executed_plan(deduplicated_df)
    assert "Window" not in executed_plan(deduplicated_df)
    assert row_multiset(deduplicated_df.select("doc_id", "source")) == row_multiset(
        [(1, "source 0"), (2, "books")]
    )


def test_empty_input(spark):
    assert find_duplicate_clusters(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("elements", [1, 30, 3_000])
def test_signature_match_rate_approximates_weighted_jaccard(elements):
    rng = np.random.default_rng(0)
    match_rates = []
    similarities = []
    for _ in range(40):
        element_ids = rng.integers(2**63, size=elements).astype(np.uint64)
        left_weights, right_weights = rng.uniform(0.1, 4, (2, elements))
        match_rates.append(
            np.equal(
                *darts.compute_signatures(
                    [(element_ids, left_weights), (element_ids, right_weights)], 192
                )
            ).mean()
        )
        similarities.append(
            np.minimum(left_weights, right_weights).sum()
            / np.maximum(left_weights, right_weights).sum()
        )
    assert np.mean(match_rates) == pytest.approx(np.mean(similarities), abs=0.02)
    assert match_rates == pytest.approx(similarities, abs=0.15)


def test_individual_batched_and_incremental_signatures_match():
    rng = np.random.default_rng(0)
    weighted_sets = [
        (
            rng.integers(2**63, size=elements).astype(np.uint64),
            rng.integers(1, max_weight, elements, endpoint=True),
        )
        for elements, max_weight in [(1, 50_000), (1, 1), (30, 1), (30, 9), (3_000, 2)]
        * 20
    ]
    expected = [
        darts.compute_signatures([weighted_set], 192)[0].tolist()
        for weighted_set in weighted_sets
    ]
    assert darts.compute_signatures(weighted_sets, 192).tolist() == expected
    assert (
        darts.update_signatures(
            darts.compute_signatures(darts.with_unit_weights(weighted_sets), 192),
            weighted_sets,
            base=1,
        ).tolist()
        == expected
    )
