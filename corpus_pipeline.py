"""Five-stage pipeline that converts raw documents into training shards.

Each stage takes (session, documents, data directory) and processes the full output of the previous stage.
All stages except the last preserve the input schema, including extra columns. The first stage drops null and
empty texts and the second drops duplicate rows; other nulls are treated as regular values. Empty input
produces empty output.

When run as a script, reads a data directory and writes the shards.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fleetmart.llm.corpus import read_table
from fleetmart.llm.decontamination import decontaminate
from fleetmart.llm.languages import keep_known_languages, train_language_models
from fleetmart.llm.mixing import sample_mixture
from fleetmart.llm.near_duplicates import drop_near_duplicates
from fleetmart.llm.queries import SHARDS
from fleetmart.llm.sharding import assign_shards, write_shards
from fleetmart.session import start_session
from fleetmart.sources.locations import materialize_and_clean_up


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not match any of the corpus's labelled languages."""
    return keep_known_languages(docs, train_language_models(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item in the data directory's `benchmark` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def balance_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the documents so that no source, language or topic dominates."""
    return sample_mixture(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a `shard` and a `slot` so that all shards have the same source distribution."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", balance_mixture),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the data directory's `documents` table.

    Each stage's output is materialized to shared storage. Its intermediate data and the previous stage's
    output are then cleaned up, so at most two stage outputs are stored at a time.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        name, stage = STAGES[num_stages - 1]
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    options = parser.parse_args()
    write_shards(run(start_session(), options.data), options.output)


if __name__ == "__main__":
    main()
