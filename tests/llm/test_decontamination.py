import random
from collections import defaultdict
from itertools import combinations, groupby

import pytest

from fleetmart.llm import decontamination
from fleetmart.llm.decontamination import (
    OverlapConfig,
    detect_contamination,
    decontaminate,
)
from fleetmart.llm.queries import benchmark_overlaps
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_multiset,
    write_data_folder,
    documents,
    keyed_texts,
    generate_text,
    split_words,
    table,
    words,
)

BENCHMARK_ITEMS = [
    (1, generate_text("long item", 40)),
    (2, generate_text("one window", 13)),
    (2, generate_text("one window", 13)),
    (3, generate_text("short item", 7)),
    (4, generate_text("middling item", 11)),
    (5, generate_text("too short", 6)),
    (6, None),
    (7, ""),
    (None, generate_text("item without id", 20)),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(keyed_texts(items, "item_id", "text")).selectExpr(
        "*", "1 AS words", "2 AS seed"
    )


def replace_words(text, positions):
    return " ".join(
        "other" if pos in positions else word for pos, word in enumerate(text.split())
    )


def brute_force_contamination(text, items=BENCHMARK_ITEMS, config=OverlapConfig()):
    doc_words = split_words(text)
    contaminated_positions = set()
    item_ids_by_window = defaultdict(set)
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        width = min(len(item_words), config.window)
        if width < config.shortest:
            continue
        max_mismatches = config.tolerance(width)
        for window in (
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
        ):
            for start in range(len(doc_words) - width + 1):
                if (
                    sum(map(str.__ne__, window, doc_words[start : start + width]))
                    <= max_mismatches
                ):
                    contaminated_positions.update(range(start, start + width))
                    item_ids_by_window[start, width] |= {item_id} - {None}
    runs = [
        [pos for _, pos in run]
        for _, run in groupby(
            enumerate(sorted(contaminated_positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    matched_item_ids = sorted({min(ids) for ids in item_ids_by_window.values() if ids})
    return bool(runs), [(run[0], run[-1] + 1) for run in runs], matched_item_ids


@pytest.mark.parametrize("contexts_per_seed", [decontamination.CONTEXTS_PER_SEED, 0])
def test_detect_contamination_matches_brute_force(
    awkward_spark, monkeypatch, contexts_per_seed
):
    monkeypatch.setattr(decontamination, "CONTEXTS_PER_SEED", contexts_per_seed)
    rng = random.Random(0)
    rows = list(EDGE_CASE_TEXTS)
    for i in range(150):
        item_words = rng.choice([text for _, text in BENCHMARK_ITEMS if text]).split()
        excerpt = " ".join(
            item_words[
                rng.choice([0, 0, 1, 5]) : len(item_words) - rng.choice([0, 0, 1, 20])
            ]
        )
        excerpt = replace_words(excerpt, rng.sample(range(20), rng.randint(0, 6)))
        prefix, suffix = (
            generate_text((side, i), rng.choice([0, 3, 15])) for side in "ba"
        )
        rows.append(
            (
                i,
                f"{prefix} {excerpt.upper().replace(' ', ', ', 2)}.\n{suffix} {excerpt * (i % 7 == 0)}",
            )
        )
    expected = [(doc_id, *brute_force_contamination(text)) for doc_id, text in rows]
    assert 30 < sum(row[1] for row in expected) < 120
    assert row_multiset(
        detect_contamination(documents(awkward_spark, rows), benchmark(awkward_spark))
    ) == row_multiset(expected)


def test_decontaminate_detects_any_two_substitutions_but_not_three(spark):
    position_sets = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (
            len(positions),
            f"{generate_text(1, 9)} {replace_words(BENCHMARK_ITEMS[1][1], positions)} {generate_text(2, 9)}",
        )
        for positions in position_sets
    ]
    trailing_overlap_row = (0, f"{EDGE_CASE_TEXTS[-1][1]} {BENCHMARK_ITEMS[0][1]}")
    docs_df = documents(
        spark,
        [*rows, *EDGE_CASE_TEXTS, trailing_overlap_row, (None, BENCHMARK_ITEMS[0][1])],
    )
    clean_df = decontaminate(docs_df, benchmark(spark))
    assert row_multiset(clean_df.select("doc_id", "text")) == row_multiset(
        [*EDGE_CASE_TEXTS, *(row for row in rows if row[0] == 3)]
    )
    corpora.assert_preserves_extra_columns(clean_df, docs_df)


def test_shared_passage_is_attributed_to_lowest_item_id(spark, tmp_path):
    passage = words("shared", 15)
    data_dir = write_data_folder(
        tmp_path,
        documents=table(
            [(1, " ".join(["a", "b", *passage])), (2, generate_text("clean", 30))]
        ),
        benchmark=keyed_texts(
            [(item_id, " ".join(passage)) for item_id in range(5, 50)],
            "item_id",
            "text",
        ),
    )
    assert row_multiset(benchmark_overlaps(spark, data_dir)) == row_multiset(
        [(1, True, 15, "2:17", "5"), (2, False, 0, "", "")]
    )


def test_common_phrase_does_not_cause_join_fanout(spark, monkeypatch):
    common_phrase = generate_text("stock phrase", 9)
    fanout_ratios = []
    original_compare = decontamination._compared
    items = [
        (i, f"{common_phrase} {generate_text(i, 1 + i % 8)}")
        for i in range(2, 120)
        if i % 8 > 2
    ]
    rows = [
        (i, f"{generate_text(i, 3)} {common_phrase} {generate_text(('clean', i), 6)}")
        for i in range(20)
    ]
    rows += [
        (100 + item_id, replace_words(text, [item_id % 16, 10]))
        for item_id, text in items[:30]
    ]

    def compare_spy(hits_df, contexts_df, config):
        fanout_ratios.append(
            hits_df.join(contexts_df, "seed").count() / hits_df.count()
        )
        return original_compare(hits_df, contexts_df, config)

    monkeypatch.setattr(decontamination, "_compared", compare_spy)
    expected = [
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    ]
    assert sum(row[1] for row in expected) == 30
    assert row_multiset(
        detect_contamination(documents(spark, rows), benchmark(spark, items))
    ) == row_multiset(expected)
    assert fanout_ratios[0] < 1


def test_empty_tables(spark):
    assert detect_contamination(documents(spark, []), benchmark(spark)).isEmpty()
    assert decontaminate(
        documents(spark, EDGE_CASE_TEXTS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="can miss"):
        OverlapConfig(masks=("1111111", "111010111"))
