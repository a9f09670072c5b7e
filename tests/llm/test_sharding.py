import random
from collections import Counter
from fractions import Fraction
from itertools import groupby
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from fleetmart.llm.queries import shard_manifest
from fleetmart.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_multiset,
    write_data_folder,
    documents,
    table,
)

SOURCES = {"web": 1_500, "books": 600, None: 251, "letters": 5}


@pytest.fixture(scope="module")
def rows():
    sources = random.Random(0).sample(
        list(SOURCES), sum(SOURCES.values()), counts=SOURCES.values()
    )
    return [
        (doc_id, f"text {doc_id}", None, source)
        for doc_id, source in enumerate(sources)
    ]


def group_by_shard(sharded_df):
    sorted_rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    shards = {
        shard: list(group)
        for shard, group in groupby(sorted_rows, lambda row: row.shard)
    }
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def test_shards_are_balanced_and_stratified_by_source(spark, rows):
    shards = group_by_shard(assign_shards(documents(spark, rows), 7))
    assert list(shards) == list(range(7))
    assert {len(shard_rows) for shard_rows in shards.values()} == {336, 337}
    for shard_rows in shards.values():
        counts = Counter(row.source for row in shard_rows)
        assert all(
            abs(counts[source] - total / 7) < 2 for source, total in SOURCES.items()
        )


@pytest.mark.parametrize("partitions", [1, 37])
def test_row_order_matches_global_sort_by_fractional_rank(spark, rows, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = documents(
        session, [*rows, *((-i, "", None, f"host {i // 2}") for i in range(1, 90))]
    )
    hashed_rows = docs.selectExpr(
        "xxhash64(3, source)", "xxhash64(3, doc_id, text)", "doc_id"
    ).collect()
    fractions = {}
    for stratum, group in groupby(sorted(hashed_rows), lambda row: row[0]):
        ids = [row.doc_id for row in group]
        fractions |= {
            doc_id: (rank + Fraction(stratum % 2**20, 2**20)) / len(ids)
            for rank, doc_id in enumerate(ids)
        }
    shards = group_by_shard(assign_shards(docs, 5, seed=3))
    assert [
        row.doc_id for shard_rows in shards.values() for row in shard_rows
    ] == sorted(fractions, key=fractions.get)


def test_tied_rows_are_distributed_evenly_regardless_of_partitioning(
    awkward_spark, rows
):
    duplicates = [
        (None, "same", lang, "web") for lang in (None, "null") for _ in range(1_200)
    ]
    same_key_rows = [(None, "", f"dialect {i}", "web") for i in range(1_200)]
    docs = documents(awkward_spark, [*rows, *duplicates, *same_key_rows], extra=[])
    sharded_df = assign_shards(docs, 6)
    assert row_multiset(sharded_df.drop("shard", "slot")) == row_multiset(docs)
    assert row_multiset(sharded_df) == row_multiset(
        assign_shards(docs.repartition(5), 6)
    )
    for shard_rows in group_by_shard(sharded_df).values():
        counts = Counter(row.text for row in shard_rows)
        assert (counts["same"], counts[""]) == pytest.approx((400, 200), rel=0.2)


def test_write_shards_preserves_all_rows_in_slot_order(spark, tmp_path):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *[(1, "same", None, "web")] * 20]
    ).selectExpr("*", "map('a', 1) AS tags")
    write_shards(assign_shards(docs, 3), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    data_columns = docs.drop("shard", "slot", "tags").columns
    assert row_multiset(written_df.select(data_columns)) == row_multiset(
        docs.select(data_columns)
    )
    assert [len(shard_rows) for shard_rows in group_by_shard(written_df).values()] == [
        11,
        11,
        11,
    ]
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == [*range(11)] * 3


def test_manifest_lists_every_record_when_some_shards_are_empty(spark, tmp_path):
    manifest = shard_manifest(
        spark, write_data_folder(tmp_path, documents=table(EDGE_CASE_TEXTS))
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_TEXTS]
    expected = [
        (doc_id, len(data) + 8, crc32(data), "rows", 0, None)
        for doc_id, data in encoded
    ]
    assert row_multiset(manifest.drop("shard", "source")) == row_multiset(expected)
    assert len(group_by_shard(manifest)) == len(EDGE_CASE_TEXTS)


def test_assign_shards_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()
    with pytest.raises(ValueError, match="one shard"):
        assign_shards(documents(spark, []), 0)
