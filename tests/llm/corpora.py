"""Helpers for building small synthetic corpora, including edge-case rows."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "north": ["sk", "or", "vin", "tha", "ul", "berg", "ø", "fj", "en", "st"],
    "south": ["la", "mi", "ro", "ña", "ci", "ón", "que", "do", "en", "ta"],
    "east": ["ко", "ра", "ни", "ст", "во", "ле", "жу", "ть", "ми", "да"],
}

# Column names the operators use internally, added to test inputs to catch name collisions.
COLLIDING_COLUMNS = """text_hash found_id document words seed position spans fingerprint revised_fingerprint level_0 n_tokens
    topic probability selected digest component count lines flips n_lines key row stratum draw block size rank range
    shard slot host path rule verdict page letters fit score lang_pred tokens matches _cell""".split()


def words(seed: object, num_words: int, language: str = "north") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int, language: str = "north") -> str:
    return " ".join(words(seed, num_words, language))


def split_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


# Null and duplicate IDs, duplicate rows, and texts that are null, empty, blank, non-BMP or very long.
EDGE_CASE_TEXTS = [
    (None, generate_text("no id", 30)),
    (None, generate_text("no id either", 30)),
    (None, None),
    (-1, None),
    (-2, ""),
    (-3, " \n\t\n"),
    (-4, "?!"),
    (-5, "😀 naïve İstanbul 𝒜 ß"),
    (-6, generate_text("twice", 30)),
    (-6, generate_text("twice", 30)),
    (-7, generate_text("one id", 30)),
    (-7, generate_text("two texts", 30)),
    (2**63 - 1, "\n".join(generate_text(("long", line), 40) for line in range(1_000))),
]


def table(
    rows: Iterable[Sequence], extra: Sequence[str] = COLLIDING_COLUMNS
) -> pa.Table:
    """Build an Arrow table of documents from (doc_id, text, lang, source) rows.

    Missing values are null, and each extra column is filled with its own name.
    """
    columns = {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "lang", "source", *extra], pa.string()),
    }
    records = [dict(zip(extra, extra)) | dict(zip(columns, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(columns))


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    extra: Sequence[str] = COLLIDING_COLUMNS,
) -> DataFrame:
    return spark.createDataFrame(table(rows, extra)).repartition(3)


def keyed_texts(rows: Iterable[Sequence], key_col: str, text_col: str) -> pa.Table:
    schema = pa.schema({key_col: "int64", text_col: "string"})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_data_folder(folder: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(sql: str, data_dir: str, table_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(sql).to_arrow_table()


def row_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return a multiset of rows for order-independent comparison, converting arrays and structs to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_preserves_extra_columns(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert set(row_multiset(result_df.select(*COLLIDING_COLUMNS))) == {
        tuple(COLLIDING_COLUMNS)
    }


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
