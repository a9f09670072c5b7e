import struct
from hashlib import sha256

import pytest
from xxhash import xxh64_intdigest

from fleetmart.llm.fingerprints import (
    LANES,
    as_hex,
    estimate_cosine_similarity,
    with_fingerprint,
    with_revised_fingerprint,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    executed_plan,
    generate_text,
)

PARAGRAPHS = [generate_text(seed, 12) for seed in range(40)]


def to_signed(value, bits):
    return (value + 2 ** (bits - 1)) % 2**bits - 2 ** (bits - 1)


def brute_force_fingerprint(text):
    digests = [
        sha256(line.encode()).digest() for line in (text or "").split("\n") if line
    ]
    seeds = [
        xxh64_intdigest(struct.pack("<i", lane), 42) for lane in range(1, LANES + 1)
    ]
    sums = [
        sum(
            to_signed(xxh64_intdigest(digest, seed), 64) >> 52 | 1 for digest in digests
        )
        for seed in seeds
    ]
    return [to_signed(total, 32) for total in sums]


def versions(spark, pairs):
    """Compute the original and revised fingerprints of each (text, revision) pair. The `lang` column holds the revision."""
    docs_df = documents(spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)])
    return with_revised_fingerprint(with_fingerprint(docs_df), "lang").orderBy("doc_id")


def test_fingerprint_is_sum_of_paragraph_hashes(spark):
    result_df = with_fingerprint(documents(spark, EDGE_CASE_TEXTS)).selectExpr(
        "doc_id", "fingerprint", as_hex("fingerprint")
    )
    expected = [
        (doc_id, brute_force_fingerprint(text)) for doc_id, text in EDGE_CASE_TEXTS
    ]
    assert row_multiset(result_df) == row_multiset(
        (doc_id, sums, struct.pack(f">{LANES}i", *sums).hex())
        for doc_id, sums in expected
    )


def test_revised_fingerprint_matches_full_recomputation(spark):
    full_text = "\n".join(PARAGRAPHS)
    long_text = EDGE_CASE_TEXTS[-1][1]
    pairs = [
        (full_text, full_text[:-50]),
        (full_text, f"new\n{full_text}"),
        (full_text, None),
        (None, full_text),
        ("", ""),
        (long_text, full_text),
    ]
    revised_fingerprints = [
        row.revised_fingerprint for row in versions(spark, pairs).collect()
    ]
    assert revised_fingerprints == [
        brute_force_fingerprint(revision) for _, revision in pairs
    ]


def test_cosine_similarity_ignores_order_and_reflects_paragraph_overlap(spark):
    original = "\n".join(PARAGRAPHS[:20])
    reordered = "\n\n".join(reversed(PARAGRAPHS[:20]))
    revisions = [
        reordered,
        f"{original}\n{PARAGRAPHS[0]}",
        "\n".join(PARAGRAPHS[10:30]),
        "\n".join(PARAGRAPHS[20:]),
        None,
    ]
    fingerprints_df = versions(
        spark, [*((original, revision) for revision in revisions), (None, "")]
    )
    same_paragraphs, one_duplicate, half_overlap, disjoint, one_empty, both_empty = (
        row[0]
        for row in fingerprints_df.selectExpr(
            estimate_cosine_similarity("fingerprint", "revised_fingerprint")
        ).collect()
    )
    assert (same_paragraphs, one_empty, both_empty) == (1, 0, 1)
    assert 0.9 < one_duplicate < 1
    assert half_overlap == pytest.approx(0.5, abs=0.2)
    assert 0 <= disjoint < 0.2


def test_repeated_paragraphs_do_not_cancel_out(spark):
    assert all(
        with_fingerprint(documents(spark, [(1, "a\n" * 2**16)])).first().fingerprint
    )


def test_empty_input_runs_without_shuffle_or_python_udf(spark):
    result_df = with_fingerprint(
        spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    )
    assert result_df.isEmpty()
    assert "Exchange" not in executed_plan(result_df) and "Python" not in executed_plan(
        result_df
    )
