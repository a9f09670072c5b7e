"""Sample a corpus to match target distributions of source, language and topic simultaneously.

Tokens are counted per cell (a combination of levels). Iterative proportional fitting (Deming and
Stephan, 1940) then scales the cells to each marginal in turn until they converge, and each document is
sampled with its cell's probability.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.expressions import aliased_columns, text
from fleetmart.llm.corpus import TEXT, WHOLE_ROW, select_with_doc_key, let
from fleetmart.operators.merge import null_safe_equal
from fleetmart.sources.locations import materialize

log = logging.getLogger(__name__)

# Tokenize by splitting on spaces and newlines.
_TOKENS = f"array_remove(split(replace(lower({TEXT}), '\\n', ' '), ' '), '')"


@dataclass(frozen=True)
class Marginal:
    """Target distribution of sampled tokens across the values of `level`, a SQL expression over a document.

    If `weights` is set, each level's share is proportional to its weight and unlisted levels are excluded.
    Otherwise, it is proportional to the level's token count raised to `exponent`: 1 preserves the original
    distribution and 0 makes it uniform. Null is treated as a regular level.
    """

    level: str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def weight(self, level: str, token_count: str) -> str:
        """Build a SQL expression for a level's weight, given its token count."""
        if self.weights is None:
            return f"pow({token_count}, {self.exponent}D)"
        cases = (
            f"if({level} <=> {'NULL' if name is None else text(name)}, {weight}D, NULL)"
            for name, weight in self.weights.items()
        )
        return f"coalesce({', '.join([*cases, '0D'])})"


def lexical_topic(num_topics: int = 8, min_length: int = 7) -> str:
    """Build a SQL expression that approximates a text's topic as the hash bucket with the most long tokens.

    Intended for corpora without topic labels. Texts dominated by the same terms tend to share a topic. Ties go
    to the lowest bucket, and a text with no token of at least `min_length` bytes has a null topic.
    """
    long_tokens = f"filter({_TOKENS}, token -> octet_length(token) >= {min_length})"
    topic_sort_keys = f"transform(sequence(0, {num_topics - 1}), topic -> array(size(array_remove(votes, topic)), topic))"
    dominant_topic = (
        f"if(size(votes) = 0, NULL, concat('topic', array_min({topic_sort_keys})[1]))"
    )
    return let(
        "votes",
        f"transform({long_tokens}, token -> pmod(hash(token), {num_topics}))",
        dominant_topic,
    )


# Downweights dominant groups without requiring more tokens than small groups have.
BALANCED_MARGINALS = {
    "source": Marginal("source", exponent=0.7),
    "lang": Marginal("lang", exponent=0.8),
    "topic": Marginal(lexical_topic(), exponent=0.9),
}
TOKEN_SHARE = 0.6


def mixing_decisions(
    docs: DataFrame,
    marginals: Mapping[str, Marginal] = BALANCED_MARGINALS,
    token_share: float = TOKEN_SHARE,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, one column per marginal, `n_tokens`, `probability` and a `selected` flag for each document.

    The sample targets `token_share` of all tokens. Sampling is without replacement, so a level that is too small
    for its target is included in full and falls short. The random draw depends only on the seed, ID and text, so
    duplicate rows get the same decision and task retries are deterministic. Null and empty texts have no tokens
    and use their cell's probability, and long texts are not truncated. Columns that no marginal references are
    ignored, and empty input produces empty output.
    """
    profiles = materialize(_profile_documents(docs, marginals), "profiles")
    level_aliases = dict(zip(marginals, _level_columns(marginals)))
    decisions = _draw_sample(profiles, marginals, token_share, seed)
    return decisions.select(
        "doc_id",
        *aliased_columns(**level_aliases),
        "n_tokens",
        "probability",
        "selected",
    )


def sample_mixture(
    docs: DataFrame,
    marginals: Mapping[str, Marginal] = BALANCED_MARGINALS,
    token_share: float = TOKEN_SHARE,
    seed: int = 0,
) -> DataFrame:
    """Return the documents selected by `mixing_decisions`, scanning once to count tokens and once to sample."""
    decisions = _draw_sample(
        _profile_documents(docs, marginals, document=WHOLE_ROW),
        marginals,
        token_share,
        seed,
    )
    return decisions.filter("selected").select("document.*")


def rake(
    cells: DataFrame,
    marginals: Mapping[str, Marginal],
    token_share: float,
    tolerance: float = 1e-3,
    max_iterations: int = 40,
) -> DataFrame:
    """Compute a sampling `probability` per cell by iterative proportional fitting (raking).

    `cells` must have a `tokens` column and a level column for each key of `marginals`. Fitting stops when an
    iteration reallocates at most `tolerance` of the token budget. If marginals conflict, the last one takes
    precedence. Cells are not collected to the driver, since there can be as many sources as web hosts.
    """
    cells = materialize(
        cells.select(*marginals, "tokens", *aliased_columns(rate=f"{token_share}D")),
        "cells",
    )
    token_budget = token_share * _total(cells, "tokens")
    quotas = {
        level_col: _compute_token_quotas(cells, level_col, marginal, token_budget)
        for level_col, marginal in marginals.items()
    }
    for _ in range(max_iterations):
        cells = cells.withColumn("earlier_rate", F.col("rate"))
        for level_col in marginals:
            cells = _fit_marginal(cells, level_col, quotas[level_col])
        cells = materialize(cells, "cells")
        if (
            _total(cells, "tokens * abs(least(rate, 1) - least(earlier_rate, 1))")
            <= tolerance * token_budget
        ):
            break
    else:
        log.warning(
            "the mixture has not settled after %d sweeps, so it may miss its targets",
            max_iterations,
        )
    return cells.select(*marginals, *aliased_columns(probability="least(rate, 1D)"))


def _compute_token_quotas(
    cells: DataFrame, level_col: str, marginal: Marginal, token_budget: float
) -> DataFrame:
    """Compute each level's token quota, capped at its available tokens."""
    level_totals = cells.groupBy(level_col).agg(*aliased_columns(supply="sum(tokens)"))
    weighted = materialize(
        level_totals.select(
            "*", *aliased_columns(weight=marginal.weight(level_col, "supply"))
        ),
        "quotas",
    )
    total_weight = _total(weighted, "if(supply > 0, weight, 0)") or 1.0
    return weighted.select(
        level_col,
        "weight",
        *aliased_columns(
            quota=f"least(weight * {token_budget / total_weight}D, supply)"
        ),
    )


def _fit_marginal(cells: DataFrame, level_col: str, quotas: DataFrame) -> DataFrame:
    """Scale each level's sampling rates to its quota. Rates above 1 add no tokens, so other cells compensate."""
    expected_tokens = cells.groupBy(level_col).agg(
        *aliased_columns(drawn="sum(tokens * least(rate, 1))")
    )
    factor = "if(weight > 0, coalesce(try_divide(quota, drawn), 1), 0)"
    factors = _join_levels(expected_tokens, quotas, [level_col]).select(
        level_col, *aliased_columns(factor=factor)
    )
    return (
        _join_levels(cells, factors, [level_col])
        .withColumn("rate", F.expr("rate * factor"))
        .drop("factor")
    )


def _draw_sample(
    profiles: DataFrame,
    marginals: Mapping[str, Marginal],
    token_share: float,
    seed: int,
) -> DataFrame:
    level_cols = _level_columns(marginals)
    cells = profiles.groupBy(*level_cols).agg(*aliased_columns(tokens="sum(n_tokens)"))
    probabilities = rake(cells, dict(zip(level_cols, marginals.values())), token_share)
    uniform_hash = (
        f"shiftrightunsigned(xxhash64('mix', {seed}, doc_id, text_hash), 11) / {2**53}"
    )
    return _join_levels(profiles, probabilities, level_cols).select(
        "*", *aliased_columns(selected=f"{uniform_hash} < probability")
    )


def _profile_documents(
    docs: DataFrame, marginals: Mapping[str, Marginal], **extra_columns: str
) -> DataFrame:
    level_exprs = [f"string({marginal.level})" for marginal in marginals.values()]
    columns = dict(zip(_level_columns(marginals), level_exprs))
    return select_with_doc_key(
        docs, n_tokens=f"bigint(size({_TOKENS}))", **columns, **extra_columns
    )


def _level_columns(marginals: Mapping[str, Marginal]) -> list[str]:
    return [f"level_{idx}" for idx in range(len(marginals))]


def _join_levels(
    left: DataFrame, right: DataFrame, level_cols: Sequence[str]
) -> DataFrame:
    joined = left.alias("own").join(
        right.alias("other"), null_safe_equal("own", "other", level_cols)
    )
    return joined.select(
        "own.*", *(f"other.{name}" for name in right.columns if name not in level_cols)
    )


def _total(df: DataFrame, expr: str) -> float:
    return df.selectExpr(f"coalesce(double(sum({expr})), 0)").first()[0]
