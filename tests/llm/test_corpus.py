import pyarrow as pa
import pytest

from fleetmart.llm.batches import split_into_segments
from fleetmart.llm.corpus import select_with_doc_key, exclude_documents
from fleetmart.operators.sieve import Sieve
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    row_multiset,
    documents,
)


@pytest.mark.parametrize("session", ["spark", "awkward_spark"])
def test_exclude_documents_distinguishes_documents_with_same_id(request, session):
    spark = request.getfixturevalue(session)
    excluded_rows = [
        EDGE_CASE_TEXTS[0],
        EDGE_CASE_TEXTS[3],
        EDGE_CASE_TEXTS[8],
        EDGE_CASE_TEXTS[10],
    ]
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    filtered_df = exclude_documents(
        docs_df, select_with_doc_key(documents(spark, excluded_rows))
    )
    assert row_multiset(filtered_df.select("doc_id", "text")) == row_multiset(
        row for row in EDGE_CASE_TEXTS if row not in excluded_rows
    )
    assert_preserves_extra_columns(filtered_df, docs_df)


@pytest.mark.parametrize(("cells", "most_suspects"), [(1, 5_000), (1_024, 520)])
def test_sieve_splits_rows_without_false_negatives(spark, cells, most_suspects):
    sieve = Sieve(spark.range(500), "xxhash64(id)", cells)
    df = spark.range(5_000)
    candidate_ids, non_member_ids = (
        {row.id for row in split_df.collect()}
        for split_df in (sieve.suspects(df), sieve.cleared(df))
    )
    assert set(range(500)) <= candidate_ids and len(candidate_ids) <= most_suspects
    assert non_member_ids == set(range(5_000)) - candidate_ids


def test_segments_preserve_text_boundaries_and_order():
    segments = list(
        split_into_segments(pa.array(["ab", "", "é" * 20, "c", "d"]), size=8)
    )
    assert segments == [[b"ab", b"", "é".encode() * 20], [b"c", b"d"]]
