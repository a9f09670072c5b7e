import random
from zlib import crc32

import pytest

from fleetmart.llm.languages import (
    identify_languages,
    keep_known_languages,
    train_language_models,
)
from fleetmart.llm.queries import predicted_languages
from fleetmart.llm.suffix_automata import PIECE_BYTES, build_automaton, count_phrases
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    row_multiset,
    write_data_folder,
    documents,
    generate_text,
    table,
)

LABELLED = [
    (doc_id, generate_text(doc_id, 30, lang), lang)
    for doc_id, lang in enumerate([*SYLLABLES] * 40)
]


def brute_force_phrases(text, sample):
    num_phrases = 0
    for chunk in (
        text[start : start + PIECE_BYTES] for start in range(0, len(text), PIECE_BYTES)
    ):
        while chunk:
            match_length = max(
                length for length in range(len(chunk) + 1) if chunk[:length] in sample
            )
            chunk, num_phrases = chunk[max(match_length, 1) :], num_phrases + 1
    return num_phrases


@pytest.fixture(scope="module")
def languages(spark):
    return train_language_models(
        documents(
            spark,
            [*LABELLED, *EDGE_CASE_TEXTS, (0, "123", "figures"), (0, None, "nothing")],
        )
    )


def test_count_phrases_matches_brute_force():
    rng = random.Random(0)
    samples = [bytes(rng.choices(b"abc", k=size)) for size in (0, 1, 9, 400)] + [
        b"a" * 300
    ]
    texts = [
        bytes(rng.choices(b"abcd", [5, 5, 5, 1], k=size))
        for size in (0, 1, 7, 255, 256, 257, 700)
    ] + samples
    phrase_counts = count_phrases(
        texts, [build_automaton(sample) for sample in samples]
    )
    assert phrase_counts.tolist() == [
        [brute_force_phrases(text, sample) for sample in samples] for text in texts
    ]


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions = (
        predicted_languages(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    held_out = [row for row in predictions if row.held_out]
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        sum(row.lang_pred == row.lang for row in held_out) >= 0.98 * len(held_out) > 0
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (doc_id, text, "hidden" if crc32(str(doc_id).encode()) % 4 == 2 else lang)
        for doc_id, text, lang in LABELLED
    ]
    predictions_df = predicted_languages(
        spark, write_data_folder(tmp_path, documents=table(rows))
    )
    assert row_multiset(predictions_df.select("doc_id", "lang_pred")) == row_multiset(
        (doc_id, lang) for doc_id, _, lang in LABELLED
    )


def test_classifies_full_text_and_marks_non_alphabetic_text_undetermined(
    spark, languages
):
    assert [model.name for model in languages] == sorted(SYLLABLES)
    rows = [
        *EDGE_CASE_TEXTS,
        (
            1,
            f"{generate_text(1, 5_000, 'south')} {generate_text(2, 9_000, 'north')}",
            "east",
        ),
        (2, "12 + 3"),
    ]
    predictions = (
        identify_languages(documents(spark, rows), languages)
        .filter("NOT doc_id <=> -5")
        .collect()
    )
    expected = [
        (doc_id, "north" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text, *_ in rows
        if doc_id != -5
    ]
    assert row_multiset(row[:2] for row in predictions) == row_multiset(expected)
    assert all(
        0 < row.score < 1 or (row.lang_pred, row.score) == ("und", 0)
        for row in predictions
    )


def test_filter_keeps_known_languages_and_drops_unrecognised_text(spark, languages):
    gibberish = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz ", k=300))
    valid_rows = [
        (doc_id, generate_text(("new", doc_id), 8, lang).title())
        for doc_id, lang in enumerate([*SYLLABLES] * 5)
    ]
    docs_df = documents(
        spark,
        [
            *valid_rows,
            *enumerate(
                [gibberish, "καλή μέρα σας", "4711 0815 " * 9 + "sken", "", None]
            ),
        ],
    )
    filtered_df = keep_known_languages(docs_df, languages)
    assert row_multiset(filtered_df.select("doc_id", "text")) == row_multiset(
        valid_rows
    )
    corpora.assert_preserves_extra_columns(filtered_df, docs_df)


def test_training_limits_are_enforced_and_ties_break_alphabetically(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, text, lang)
            for doc_id, text, _ in LABELLED
            for lang in ("b", "a", "a")
        ],
    )
    tied_models = train_language_models(docs_df, sample_texts=20, sample_bytes=1_000)
    assert [model.sample_bytes for model in tied_models] == [1_000, 1_000]
    assert set(
        row_multiset(identify_languages(docs_df, tied_models).select("lang_pred"))
    ) == {("a",)}
    with pytest.raises(ValueError, match="labels"):
        train_language_models(docs_df, max_languages=1)


def test_unlabelled_or_empty_input(spark, languages):
    docs_df = documents(spark, [(1, "words"), (2, "123")])
    assert (
        train_language_models(docs_df)
        == train_language_models(documents(spark, []))
        == []
    )
    assert row_multiset(identify_languages(docs_df, [])) == row_multiset(
        [(1, "und", 0), (2, "und", 0)]
    )
    assert [row.doc_id for row in keep_known_languages(docs_df, []).collect()] == [1]
    assert identify_languages(documents(spark, []), languages).isEmpty()
