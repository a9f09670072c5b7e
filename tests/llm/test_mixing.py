import random
from collections import Counter

import numpy as np
import pytest

from fleetmart.llm.mixing import (
    Marginal,
    lexical_topic,
    sample_mixture,
    mixing_decisions,
    rake,
)
from fleetmart.llm.queries import balanced_sample
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    row_multiset,
    documents,
    generate_text,
)


def expected_tokens(decisions, marginal, weight_fn=lambda row: row.probability):
    tokens_by_level = Counter()
    for row in decisions:
        tokens_by_level[row[marginal]] += row.n_tokens * weight_fn(row)
    return tokens_by_level


def test_rake_matches_iterative_proportional_fitting(spark):
    token_counts = np.array([[500.0, 100, 80], [90, 300, 200]])
    row_shares = [0.3, 0.7]
    column_shares = [0.2, 0.3, 0.5]
    fitted = token_counts.copy()
    for _ in range(200):
        fitted *= (row_shares / fitted.sum(axis=1))[:, None]
        fitted *= column_shares / fitted.sum(axis=0)
    cells = [
        (str(row), str(column), float(tokens))
        for (row, column), tokens in np.ndenumerate(token_counts)
    ]
    marginals = {
        "a": Marginal("a", dict(zip("01", row_shares))),
        "b": Marginal("b", dict(zip("012", column_shares))),
    }
    raked_df = rake(
        spark.createDataFrame(cells, "a string, b string, tokens double"),
        marginals,
        0.25,
    )
    probabilities = [row.probability for row in raked_df.orderBy("a", "b").collect()]
    assert probabilities == pytest.approx(
        (fitted * 0.25 * token_counts.sum() / token_counts).ravel(), rel=0.002
    )


def test_sample_meets_target_marginals_with_saturated_cells(awkward_spark):
    rng, rows = random.Random(0), []
    for doc_id in range(6_000):
        source = rng.choices(["web", "books", None, "unwanted"], [6, 2, 1, 1])[0]
        lang = rng.choices(["north", "south"], [4, 1] if source == "web" else [1, 1])[0]
        rows.append(
            (doc_id, generate_text(doc_id, rng.randint(5, 15), lang), lang, source)
        )
    targets = {
        "source": {"web": 0.45, "books": 0.37, None: 0.18},
        "lang": {"north": 0.55, "south": 0.45},
    }
    marginals = {name: Marginal(name, weights) for name, weights in targets.items()}
    decisions = mixing_decisions(
        documents(awkward_spark, rows), marginals, token_share=0.5
    ).collect()
    token_budget = sum(row.n_tokens for row in decisions) / 2
    assert max(row.probability for row in decisions) == 1
    assert not any(row.selected for row in decisions if row.source == "unwanted")
    for name, shares in targets.items():
        planned_tokens, sampled_tokens = expected_tokens(
            decisions, name
        ), expected_tokens(decisions, name, lambda row: row.selected)
        assert {
            level: planned_tokens[level] / token_budget for level in shares
        } == pytest.approx(shares, abs=0.003)
        assert {
            level: sampled_tokens[level] / token_budget for level in shares
        } == pytest.approx(shares, abs=0.03)


def test_sample_mixture_matches_mixing_decisions_on_edge_cases(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        (1, "rare words", "south", "books"),
        (2, None, "east", "blank"),
    ]
    docs_df = documents(spark, rows)
    marginals = {"source": Marginal("source", exponent=0)}
    decisions = mixing_decisions(docs_df, marginals).collect()
    sampled_df = sample_mixture(docs_df.repartition(2), marginals)
    assert row_multiset((row.doc_id,) for row in decisions) == row_multiset(
        row[:1] for row in rows
    )
    assert row_multiset(sampled_df.select("doc_id")) == row_multiset(
        (row.doc_id,) for row in decisions if row.selected
    )
    assert len({row.selected for row in decisions if row.doc_id == -6}) == 1
    assert {row.source: row.probability for row in decisions} == pytest.approx(
        {None: 0.3, "books": 1, "blank": 0.6}, abs=0.001
    )
    assert_preserves_extra_columns(sampled_df, docs_df)


def test_balanced_sample_applies_temperature_to_source_language_and_topic(
    spark, sample_dir
):
    decisions = balanced_sample(spark, sample_dir).collect()
    token_budget = 0.6 * sum(row.n_tokens for row in decisions)
    for name, exponent in {"source": 0.7, "lang": 0.8, "topic": 0.9}.items():
        weights = {
            level: n**exponent
            for level, n in expected_tokens(decisions, name, lambda _: 1).items()
        }
        target_tokens = {
            level: token_budget * weight / sum(weights.values())
            for level, weight in weights.items()
        }
        assert dict(expected_tokens(decisions, name)) == pytest.approx(
            target_tokens, abs=0.002 * token_budget
        )


def test_texts_with_same_dominant_term_share_topic(spark):
    texts = [
        "derailleur",
        "Derailleur upon derailleur beside handlebars",
        "no long word",
        None,
    ]
    docs_df = documents(spark, enumerate(texts)).orderBy("doc_id")
    single_term_topic, repeated_term_topic, short_words_topic, null_text_topic = (
        row[0] for row in docs_df.selectExpr(lexical_topic()).collect()
    )
    assert single_term_topic == repeated_term_topic and single_term_topic is not None
    assert short_words_topic is None and null_text_topic is None


def test_empty_input(spark):
    assert mixing_decisions(documents(spark, [])).isEmpty()
