import pytest

import corpus_pipeline
from fleetmart.llm.corpus import read_table
from fleetmart.sources.locations import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    row_multiset,
    write_data_folder,
    keyed_texts,
    generate_text,
    table,
)

CLEAN = [
    (doc_id, generate_text(doc_id, 80, lang), lang if doc_id % 9 else None, source)
    for doc_id, (lang, source) in enumerate(
        zip(["north", "north", "south"] * 100, ["web", "web", "web", None] * 75)
    )
]
BENCHMARK_ITEM = generate_text("benchmark item", 25)
CONTAMINATED = [
    (500, f"{generate_text('before', 60)} {BENCHMARK_ITEM}"),
    (
        None,
        f"{BENCHMARK_ITEM.replace(BENCHMARK_ITEM.split()[12], 'sken')} {generate_text(-1, 60)}",
    ),
]
DUPLICATES = [
    (600, CLEAN[0][1]),
    (601, f"{CLEAN[1][1]} sken"),
    CLEAN[2],
    EDGE_CASE_TEXTS[8],
]
UNREADABLE = [(700, "καλή μέρα σας"), *EDGE_CASE_TEXTS[2:8]]
CLEAN_EDGE_CASES = [*EDGE_CASE_TEXTS[:2], *EDGE_CASE_TEXTS[9:]]


def text_multiset(*groups):
    return row_multiset(row[:2] for rows in groups for row in rows)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("corpus"),
        documents=table(
            [*CLEAN, *CLEAN_EDGE_CASES, *CONTAMINATED, *DUPLICATES, *UNREADABLE]
        ),
        benchmark=keyed_texts([(1, BENCHMARK_ITEM)], "item_id", "text"),
    )


@pytest.fixture(scope="module")
def outputs(spark, corpus_dir):
    stage_outputs = {"input": (docs_df := read_table(spark, corpus_dir, "documents"))}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs_df = materialize(
            stage(spark, docs_df, corpus_dir), name
        )
    return stage_outputs


@pytest.mark.parametrize(
    ("stage", "still_there"),
    [
        ("language_id", CONTAMINATED + DUPLICATES),
        ("near_dedup", CONTAMINATED),
        ("decontamination", []),
    ],
)
def test_each_filter_stage_drops_only_targeted_rows(outputs, stage, still_there):
    assert row_multiset(outputs[stage].select("doc_id", "text")) == text_multiset(
        CLEAN, CLEAN_EDGE_CASES, still_there
    )
    assert_preserves_extra_columns(outputs[stage], outputs["input"])


def test_mixing_samples_rarer_language_at_higher_rate(outputs):
    before, after = (
        row_multiset(outputs[stage].select("lang"))
        for stage in ("decontamination", "mixing")
    )
    assert 0 < after["north",] / before["north",] < after["south",] / before["south",]
    assert row_multiset(outputs["mixing"]) < row_multiset(outputs["decontamination"])


def test_sharding_assigns_unique_slot_to_each_sampled_document(outputs):
    assert row_multiset(outputs["sharding"].drop("shard", "slot")) == row_multiset(
        outputs["mixing"].drop("shard", "slot")
    )
    slot_counts = row_multiset(outputs["sharding"].select("shard", "slot"))
    assert set(slot_counts.values()) == {1} and {
        shard for shard, _ in slot_counts
    } == set(range(24))


def test_run_returns_final_stage_output_and_removes_intermediate_checkpoints(
    spark, corpus_dir, outputs, scratch_dir
):
    assert row_multiset(corpus_pipeline.run(spark, corpus_dir)) == row_multiset(
        outputs["sharding"]
    )
    assert [folder.name.split("-")[1] for folder in scratch_dir.iterdir()] == [
        "sharding"
    ]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        documents=table([], extra=[]),
        benchmark=keyed_texts([], "item_id", "text"),
    )
    result_df = corpus_pipeline.run(spark, data_dir)
    assert result_df.isEmpty()
    assert result_df.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
