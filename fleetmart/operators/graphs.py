"""Iterative graph algorithms on DataFrames. Each pass is materialized to truncate its lineage."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmart.functions.expressions import aliased_columns, over_clause
from fleetmart.operators.sequences import with_rank
from fleetmart.operators.sizes import measured
from fleetmart.session import run_concurrently
from fleetmart.sources.locations import materialize

# Once at most this many edges remain, finish in a single task instead of running several more passes.
EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the undirected edges (`node`, `neighbour`) with a representative node as `component`.

    Each pass uses a new hash seed, maps every node to the lowest-hash node among itself and its neighbours,
    applies that mapping twice, and contracts nodes with the same result. This takes a logarithmic number of passes,
    even on path graphs. See Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
    """
    edges = materialize(
        edges.selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
        ),
        "edges",
    )
    mappings = []
    for seed in count():
        closed_neighbourhoods = edges.selectExpr(
            "node", "explode(array(node, neighbour)) AS candidate"
        )
        min_hash_node = f"min(struct(xxhash64({seed}, candidate), candidate)).candidate"
        one_hop = materialize(
            closed_neighbourhoods.groupBy("node").agg(
                *aliased_columns(component=min_hash_node)
            ),
            "steps",
        )
        mapping = materialize(_compose_mappings(one_hop, one_hop), "merges")
        mappings.append(mapping)
        half_contracted = edges.join(mapping, "node").selectExpr(
            "neighbour AS node", "component AS neighbour"
        )
        contracted = half_contracted.join(mapping, "node").selectExpr(
            "component AS node", "neighbour"
        )
        edges = materialize(contracted.filter("node <> neighbour").distinct(), "edges")
        if (edge_count := edges.count()) <= edges_per_task:
            mappings += (
                [materialize(_union_find_components(edges), "merges")]
                if edge_count
                else []
            )
            return reduce(
                lambda acc, mapping: _compose_mappings(mapping, acc), reversed(mappings)
            )


def _union_find_components(edges: DataFrame) -> DataFrame:
    """Run union-find on a bounded edge set in a single task, labelling each component with its smallest node."""

    def run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        parents = {}

        def find_root(node: object) -> object:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node], node = parents[parent], parent
            return node

        for endpoints in zip(*table.to_pydict().values()):
            min_root, max_root = sorted(map(find_root, endpoints))
            parents[max_root] = min_root
        yield pa.record_batch(
            [list(parents), [find_root(node) for node in parents]], table.schema
        )

    return (
        edges.coalesce(1)
        .mapInArrow(run_union_find, edges.schema)
        .toDF("node", "component")
    )


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two `node` to `component` mappings, applying `first` and then `second`."""
    joined = first.join(second.toDF("component", "final"), "component", "left")
    return joined.select(
        "node", *aliased_columns(component="coalesce(final, component)")
    )


@dataclass(frozen=True)
class Matching:
    """The matched `pairs` (`left_id`, `right_id`, `cost`) and the links with unmatched members in both pools."""

    pairs: DataFrame
    open_links: DataFrame


def greedy_matching(
    left: DataFrame, right: DataFrame, links: DataFrame, max_passes: int | None = None
) -> Matching:
    """Compute a bipartite matching equivalent to a sequential greedy scan by cost, left id and right id.

    `left` and `right` list members as (`id`, `pool`). `links` (`left_pool`, `right_pool`, `cost`) make
    every member of one pool a candidate for every member of the other, without materializing the cross
    product. Without `max_passes`, the algorithm runs until no open links remain.

    A link that is the first choice of both its pools would always be accepted by the sequential scan,
    so each pass accepts all such links at once, plus a pool's subsequent links while their acceptance is
    also guaranteed. Members of a pool are matched in id order.
    """
    left, right, links = run_concurrently(
        links.sparkSession,
        partial(_rank_pool_members, left, "left"),
        partial(_rank_pool_members, right, "right"),
        partial(materialize, links, "links"),
    )
    open_links = links.selectExpr("*", "0L AS left_turn", "0L AS right_turn")
    accepted = open_links.selectExpr("*", "0L AS pairs").limit(0)
    for _ in islice(count(), max_passes):
        if open_links.isEmpty():
            break
        candidates = open_links.join(left, ["left_pool", "left_turn"]).join(
            right, ["right_pool", "right_turn"]
        )
        allocations = materialize(_accept_mutual_choices(candidates), "links")
        start_ranks = aliased_columns(
            left_turn="left_turn + left_skipped",
            right_turn="right_turn + right_skipped",
        )
        accepted = accepted.union(
            allocations.filter("pairs > 0").select(
                *links.columns, *start_ranks, "pairs"
            )
        )
        open_links = allocations.filter(
            "left_taken < left_waiting AND right_taken < right_waiting"
        ).select(
            *links.columns,
            *aliased_columns(
                left_turn="left_turn + left_taken",
                right_turn="right_turn + right_taken",
            ),
        )
    rank_pairs = accepted.selectExpr(
        "*", "explode(sequence(0, pairs - 1)) AS step"
    ).select(
        *links.columns,
        *aliased_columns(left_turn="left_turn + step", right_turn="right_turn + step"),
    )
    matched = rank_pairs.join(left, ["left_pool", "left_turn"]).join(
        right, ["right_pool", "right_turn"]
    )
    return Matching(
        matched.select("left_id", "right_id", "cost"), open_links.select(*links.columns)
    )


def _rank_pool_members(members: DataFrame, side: str) -> DataFrame:
    """Rank members by id within each pool (`turn`) and count the members from that rank onward (`waiting`)."""
    ranked = with_rank(members, ["pool"], "id", "turn")
    pool_sizes = measured(members.groupBy("pool").count())
    with_remaining = ranked.join(pool_sizes, "pool").selectExpr(
        "id", "pool", "turn", "count - turn"
    )
    return materialize(
        with_remaining.toDF(
            *(f"{side}_{name}" for name in ("id", "pool", "turn", "waiting"))
        ),
        "queue",
    )


def _accept_mutual_choices(offers: DataFrame) -> DataFrame:
    """Add the number of `pairs` each link matches in this pass and the total members matched from each pool.

    If no other link ties on cost at either end, members are matched until one pool is exhausted. With a tie,
    only the first members are guaranteed to match, because later ids may break the tie differently. A pool that
    exhausts its partner continues with its next link, with `skipped` counting the members already allocated.
    """
    sides = (("left", "right"), ("right", "left"))
    for side, other in sides:
        preference_window = over_clause([f"{side}_pool"], f"cost, {other}_id")
        is_first = f"row_number() {preference_window} = 1"
        is_tied = f"lead(cost) {preference_window} <=> cost"
        offers = offers.selectExpr(
            "*", f"{is_first} AS {side}_first", f"{is_tied} AS {side}_tied"
        )
    for side, other in reversed(sides):
        preceding_window = over_clause(
            [f"{side}_pool"],
            f"cost, {other}_id",
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
        )
        is_strict_first_choice = f"{other}_first AND NOT {other}_tied"
        demand = f"if({side}_tied, 1, {other}_waiting)"
        is_eligible = f"every({is_strict_first_choice} AND {demand} = {other}_waiting) {preceding_window} IS NOT FALSE AND {is_strict_first_choice}"
        offset = f"if({is_eligible}, coalesce(sum({other}_waiting) {preceding_window}, 0), 0)"
        allocated = f"if({is_eligible}, least({demand}, {side}_waiting - {offset}), 0)"
        offers = offers.selectExpr(
            "*", f"{offset} AS {side}_skipped", f"{allocated} AS {side}_given"
        )
    offers = offers.selectExpr(
        "*",
        "greatest(bigint(left_first AND right_first), left_given, right_given) AS pairs",
    )
    for side, _ in sides:
        offers = offers.selectExpr(
            "*", f"sum(pairs) {over_clause([f'{side}_pool'])} AS {side}_taken"
        )
    return offers
