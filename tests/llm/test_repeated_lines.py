import random

import pytest

from fleetmart.llm import repeated_lines
from fleetmart.llm.queries import deduplicated_lines
from fleetmart.llm.repeated_lines import apply_bitmaps, build_keep_bitmaps
from fleetmart.llm.sql import DEDUPLICATED_LINES_SQL
from tests.comparison import assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_multiset,
    write_data_folder,
    documents,
    executed_plan,
    generate_text,
    run_sql,
    table,
)

FOOTER = "twenty code points é"


def make_messy_rows():
    """Generate rows whose lines vary in frequency, case and padding, including a footer in nearly every document."""
    rng = random.Random(0)
    rows = list(EDGE_CASE_TEXTS)
    for i in range(400):
        lines = [
            generate_text(int(rng.paretovariate(0.25)), 4)
            for _ in range(rng.randint(0, 6))
        ] + [FOOTER, "short", ""]
        padded_lines = [
            rng.choice(["{}", " \t{}\r", "\x0b{}\x0c", "\xa0{}"]).format(line)
            for line in lines
        ]
        text = "\n".join(
            rng.choice([line, line.upper()])
            for line in rng.sample(padded_lines, len(padded_lines))
        )
        rows.append((rng.choice([i, i, i // 2, None]), text))
    return [*rows, (7, "\n".join([FOOTER, "kept"] * 5_000))]


def test_duplicate_line_is_kept_only_in_last_document(spark):
    rows = [
        (1, f"{FOOTER}\nown\n{FOOTER}\n  Twenty Code Points é\t\nend"),
        (2, FOOTER),
        (3, f"{FOOTER}\n{FOOTER}"),
        *(
            (doc_id, f"{FOOTER[1:]}\n{FOOTER.upper() * (doc_id < 6)}")
            for doc_id in (4, 5, 5, 6)
        ),
        (7, None),
    ]
    docs_df = documents(spark, rows)
    bitmaps_df = build_keep_bitmaps(docs_df)
    assert row_multiset(bitmaps_df.drop("text_hash")) == row_multiset(
        [(1, 3, [0, 1, 2, 4]), (2, 1, [0, 1])]
    )
    assert "rangepartitioning" in executed_plan(
        bitmaps_df
    ) and "Python" not in executed_plan(bitmaps_df)
    deduplicated_df = apply_bitmaps(docs_df, bitmaps_df)
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        [(1, "own\nend"), (2, ""), *rows[2:]]
    )
    assert deduplicated_df.columns == [*docs_df.columns, "n_dropped"]
    assert row_multiset(deduplicated_df.select("lines", "flips")) == {
        ("lines", "flips"): len(rows)
    }


@pytest.mark.parametrize("data", ["sample", "rough", "empty"])
def test_report_matches_reference_sql(awkward_spark, sample_dir, tmp_path, data):
    rows = make_messy_rows() if data == "rough" else []
    data_dir = (
        sample_dir
        if data == "sample"
        else write_data_folder(tmp_path, documents=table(rows))
    )
    assert_same_table(
        deduplicated_lines(awkward_spark, data_dir),
        run_sql(DEDUPLICATED_LINES_SQL, data_dir, "documents"),
    )


def test_frequent_line_is_detected_as_hot_key(spark):
    docs_df = documents(
        spark,
        [(doc_id, f"{FOOTER}\n{generate_text(doc_id, 9)}") for doc_id in range(500)],
    )
    hot_keys_df = repeated_lines._find_hot_keys(
        repeated_lines._line_occurrences(docs_df, 20), 3
    )
    assert [row.first_id for row in hot_keys_df.collect()] == [499]
