"""Detect benchmark passages in training documents using spaced seeds, tolerating word substitutions.

A mask such as `111010111` hashes the words at its ones and ignores those at its zeros. A family of masks
is lossless if, for any placement of substitutions in a window, some mask avoids all of them. Matching on
seed hashes then finds every overlap, and each hit is verified by comparing the surrounding words.
See Kucherov, Noé and Roytberg, "Multiseed lossless filtration" (2005).

A boilerplate phrase can prefix thousands of items and appear in a third of the corpus. Hits on such frequent
seeds are not compared with each item. Instead, their windows are looked up by hash for every placement of the
substitutions.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.expressions import aliased_columns
from fleetmart.llm.corpus import (
    DOC_KEY,
    WORDS,
    join_on_doc_key,
    select_with_doc_key,
    exclude_documents,
)
from fleetmart.operators.sieve import CELLS, Sieve
from fleetmart.sources.locations import materialize

# Seeds with more distinct benchmark contexts than this are matched by hash lookup. Does not affect results.
CONTEXTS_PER_SEED = 16

# Merges overlapping or adjacent windows into spans. The windows must be sorted by start.
_MERGED_WINDOWS = """aggregate(windows, slice(windows, 1, 1), (spans, next) -> if(
    next.start > element_at(spans, -1).end,
    concat(spans, array(next)),
    concat(slice(spans, 1, size(spans) - 1), array(named_struct(
        'start', element_at(spans, -1).start, 'end', greatest(element_at(spans, -1).end, next.end))))))"""


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination criteria: `window` aligned words, of which at most `substitutions` differ.

    Raises `ValueError` if the masks could miss such a window.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")

    def __post_init__(self) -> None:
        if not self._is_lossless(self.window, self.substitutions):
            raise ValueError(
                f"the masks can miss {self.substitutions} substitutions in {self.window} words"
            )

    @property
    def offsets(self) -> list[list[int]]:
        """The word offsets hashed by each mask."""
        return [
            [offset for offset, digit in enumerate(mask) if digit == "1"]
            for mask in self.masks
        ]

    @property
    def shortest(self) -> int:
        """The length of the shortest mask, in words."""
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """The maximum distance, in words, from the start of a window to its seed."""
        return self.window - self.shortest

    @property
    def widths(self) -> range:
        """The possible window lengths. An item shorter than `window` is treated as a single window."""
        return range(self.shortest, self.window + 1)

    def tolerance(self, width: int) -> int:
        """Return the most substitutions, up to the configured limit, for which a `width`-word match is always found."""
        return max(
            count
            for count in range(self.substitutions + 1)
            if self._is_lossless(width, count)
        )

    def _is_lossless(self, width: int, substitutions: int) -> bool:
        placements = [
            {start + offset for offset in offsets}
            for mask, offsets in zip(self.masks, self.offsets)
            for start in range(width - len(mask) + 1)
        ]
        return all(
            any(placement.isdisjoint(substituted_positions) for placement in placements)
            for substituted_positions in combinations(range(width), substitutions)
        )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    sieve_cells: int = CELLS,
) -> DataFrame:
    """Report whether each document overlaps an item (`item_id`, `text`) in `benchmark`.

    Returns `doc_id`, `contaminated`, the matching `spans` (`start`, `end`: zero-based word offsets, end
    exclusive) and `item_ids`. Case and punctuation are ignored. An item shorter than the window must appear in
    full, within `OverlapConfig.tolerance`. Items that are null or shorter than every mask never match. A window
    that matches several items is attributed to the smallest ID. An empty benchmark flags nothing.

    Each row is evaluated on its own full text, even if its ID is null or duplicated. Null or empty text is never
    flagged, other columns are ignored, and empty input produces empty output.

    For benchmarks with many millions of words, set `sieve_cells` to about half the word count.
    """
    return join_on_doc_key(
        select_with_doc_key(docs),
        _find_contaminated_docs(docs, benchmark, overlap, sieve_cells),
    ).select(
        "doc_id",
        *aliased_columns(
            contaminated="spans IS NOT NULL",
            spans="coalesce(spans, array())",
            item_ids="coalesce(item_ids, array())",
        ),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    sieve_cells: int = CELLS,
) -> DataFrame:
    """Drop the documents flagged by `detect_contamination`."""
    return exclude_documents(
        docs, _find_contaminated_docs(docs, benchmark, overlap, sieve_cells)
    )


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig, sieve_cells: int
) -> DataFrame:
    """Return one row per contaminated document. Only seeds that pass the `Sieve` prefilter are shuffled."""
    benchmark_seeds = materialize(_benchmark_seeds(benchmark, overlap), "seeds")
    candidates = Sieve(benchmark_seeds, "seed", sieve_cells).suspects(
        _extract_seeds(select_with_doc_key(docs, words=WORDS), overlap)
    )
    hits = candidates.select(
        *DOC_KEY, "position", "seed", *aliased_columns(around=_seed_context(overlap))
    )
    frequent_seeds = (
        benchmark_seeds.groupBy("seed").count().filter(f"count > {CONTEXTS_PER_SEED}")
    )
    if frequent_seeds.isEmpty():
        matches = _compared(hits, benchmark_seeds, overlap)
    else:
        hits = materialize(hits, "hits")
        rare, frequent = (
            materialize(benchmark_seeds.join(frequent_seeds, "seed", how), "seeds")
            for how in ("anti", "semi")
        )
        matches = _compared(hits, rare, overlap).union(
            _match_windows_by_lookup(hits, frequent, overlap)
        )
    deduplicated = matches.groupBy(*DOC_KEY, "start", "width").agg(
        *aliased_columns(item_id="min(item_id)")
    )
    windows_by_doc = deduplicated.groupBy(*DOC_KEY).agg(
        *aliased_columns(
            windows="sort_array(collect_list(named_struct('start', start, 'end', start + width)))",
            item_ids="sort_array(collect_set(item_id))",
        )
    )
    return windows_by_doc.select(
        *DOC_KEY, *aliased_columns(spans=_MERGED_WINDOWS), "item_ids"
    )


def _compared(hits: DataFrame, tested: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Find matching windows by comparing each hit with every benchmark context of its seed in `tested`."""
    aligned = hits.join(tested, "seed").selectExpr(
        "*", f"explode(sequence(0, {overlap.reach})) AS shift"
    )
    # An out-of-bounds word compares as null, which makes the sum null and filters out the window.
    mismatches = "zip_with(slice(around, shift + 1, width), slice(expected, shift + 1, width), (a, b) -> int(a <> b))"
    matches = aligned.filter(
        f"shift + width <= size(expected) AND aggregate({mismatches}, 0, (total, next) -> total + next) <= tolerance"
    )
    return matches.select(
        *DOC_KEY,
        *aliased_columns(start=f"position + shift - {overlap.reach}"),
        "width",
        "item_id",
    )


def _match_windows_by_lookup(
    hits: DataFrame, tested: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Find the same windows as `_compared`, at a per-hit cost independent of the seed's number of contexts."""
    item_windows = (
        _explode_windows(tested, "expected", overlap)
        .groupBy("passage", "width")
        .agg(*aliased_columns(item_id="min(item_id)"))
    )
    variant_index = materialize(
        _hash_window_variants(item_windows, overlap)
        .groupBy("variant")
        .agg(*aliased_columns(item_id="min(item_id)")),
        "variants",
    )
    hits_with_width = hits.join(tested.select("seed", "width").distinct(), "seed")
    doc_windows = _explode_windows(hits_with_width, "around", overlap).select(
        *DOC_KEY,
        *aliased_columns(start=f"position + shift - {overlap.reach}"),
        "width",
        "passage",
    )
    return (
        _hash_window_variants(doc_windows.distinct(), overlap)
        .join(variant_index, "variant")
        .select(*DOC_KEY, "start", "width", "item_id")
    )


def _explode_windows(
    seeds: DataFrame, context_col: str, overlap: OverlapConfig
) -> DataFrame:
    """Explode `context_col` into one row per complete `width`-word `passage`, with its offset as `shift`."""
    shifted = seeds.selectExpr("*", f"explode(sequence(0, {overlap.reach})) AS shift")
    in_bounds = shifted.filter(
        f"shift + width <= size({context_col}) AND get({context_col}, shift) IS NOT NULL"
    )
    return in_bounds.select(
        "*", *aliased_columns(passage=f"slice({context_col}, shift + 1, width)")
    )


def _hash_window_variants(windows: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Hash each `passage` once per combination of wildcard positions. Passages match if they share a `variant`."""
    wildcards_by_width = (
        combinations(range(width), overlap.tolerance(width)) for width in overlap.widths
    )
    wildcards_expr = f"CAST({_sql_array(_sql_array(map(_sql_array, wildcards)) for wildcards in wildcards_by_width)} AS array<array<array<int>>>)"
    exploded = windows.selectExpr(
        "*", f"explode({wildcards_expr}[width - {overlap.shortest}]) AS ignored"
    )
    masked_passage = (
        "transform(passage, (word, at) -> if(array_contains(ignored, at), '*', word))"
    )
    return exploded.select("*", *aliased_columns(variant=f"xxhash64({masked_passage})"))


def _benchmark_seeds(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return each distinct benchmark seed and context (`expected`), with the smallest `item_id` containing them."""
    seeds = _extract_seeds(
        benchmark.select("item_id", *aliased_columns(words=WORDS)), overlap
    )
    width = f"least(size(words) - {overlap.reach}, {overlap.window})"
    grouped = seeds.groupBy(
        "seed", *aliased_columns(expected=_seed_context(overlap), width=width)
    )
    tolerance = f"{_sql_array(map(overlap.tolerance, overlap.widths))}[width - {overlap.shortest}]"
    return grouped.agg(*aliased_columns(item_id="min(item_id)")).select(
        "*", *aliased_columns(tolerance=tolerance)
    )


def _extract_seeds(texts: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Emit a `seed` for every mask at every `position` in `words`, left-padding `words` for `_seed_context`."""
    padded = texts.withColumn(
        "words", F.expr(f"concat(array_repeat(string(NULL), {overlap.reach}), words)")
    )
    last_position = f"size(words) - {overlap.window}"
    positions = padded.selectExpr(
        "*",
        f"explode(if({last_position} < 0, array(), sequence(0, {last_position}))) AS position",
    )
    hash_args = (
        ", ".join(
            [
                str(mask_idx),
                *(
                    f"get(words, position + {overlap.reach + offset})"
                    for offset in offsets
                ),
            ]
        )
        for mask_idx, offsets in enumerate(overlap.offsets)
    )
    return positions.selectExpr(
        "*",
        f"explode(array({', '.join(f'xxhash64({args})' for args in hash_args)})) AS seed",
    )


def _seed_context(overlap: OverlapConfig) -> str:
    """Build a SQL expression for the words spanned by all windows that can contain the seed at `position`."""
    return f"slice(words, position + 1, {overlap.reach + overlap.window})"


def _sql_array(items: Iterable[object]) -> str:
    return f"array({', '.join(map(str, items))})"
