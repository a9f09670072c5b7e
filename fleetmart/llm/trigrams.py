"""Boolean trigram queries that every match of a regex satisfies, and an inverted index to evaluate them.

See Cox, "Regular expression matching with a trigram index" (2012). Trigrams are taken from UTF-8 bytes with A-Z
lowercased, so the same query works for both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np

# A subpattern that expands to more strings than this is treated as unknown text.
_MAX_EXPANSIONS = 32

_Expansions = set[bytes] | None


@dataclass(frozen=True)
class AllOf:
    """AND query: matches a text that satisfies every part. With no parts, it matches any text."""

    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    """OR query: matches a text that satisfies at least one part."""

    parts: frozenset


Query = bytes | AllOf | AnyOf
ANY_TEXT = AllOf(frozenset())


def trigram_query(pattern: str) -> Query:
    """Build the query a text must satisfy to match `pattern` in ASCII mode; `ANY_TEXT` if no trigram is required."""
    return _sequence_query(syntax.parse(pattern, re.ASCII))


def trigrams_of(query: Query) -> set[bytes]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, bytes)
        else set().union(*map(trigrams_of, query.parts))
    )


class TrigramIndex:
    """Inverted index from each of the given `trigrams` to the sorted indices of the texts that contain it."""

    def __init__(self, texts: Sequence[bytes], trigrams: Collection[bytes]) -> None:
        # The separator byte never occurs in UTF-8, so no indexed trigram spans two texts.
        data = np.frombuffer(b"\xff".join(texts).lower(), np.uint8).astype(np.int32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        is_indexed = np.zeros(2**24, bool)
        is_indexed[[int.from_bytes(trigram) for trigram in trigrams]] = True
        offsets = np.flatnonzero(is_indexed[codes])
        text_indices = np.cumsum([len(text) + 1 for text in texts]).searchsorted(
            offsets, side="right"
        )
        self._entries = np.unique(codes[offsets].astype(np.int64) << 32 | text_indices)
        self._everything = np.arange(len(texts))

    def postings(self, trigram: bytes) -> np.ndarray:
        """Return the indices of the texts that contain a trigram."""
        base_key = int.from_bytes(trigram) << 32
        start, end = self._entries.searchsorted([base_key, base_key + 2**32])
        return self._entries[start:end] - base_key

    def candidates(self, query: Query) -> np.ndarray:
        """Return the indices of the texts that satisfy a query."""
        if isinstance(query, bytes):
            return self.postings(query)
        posting_lists = map(self.candidates, query.parts)
        if isinstance(query, AnyOf):
            return reduce(np.union1d, posting_lists)
        return reduce(np.intersect1d, posting_lists, self._everything)


def _sequence_query(nodes: Iterable[tuple]) -> Query:
    """Expand runs of consecutive nodes up to the expansion limit, and combine their queries with AND."""
    parts, run_expansions = [], {b""}
    for node in _unroll_repeats(nodes):
        expansions = _expand_node(node)
        if extended := _concat_expansions([run_expansions, expansions]):
            run_expansions = extended
        else:
            parts += [
                _expansions_query(run_expansions),
                ANY_TEXT if expansions else _inner_query(node),
            ]
            run_expansions = expansions or {b""}
    return AllOf(frozenset([*parts, _expansions_query(run_expansions)]) - {ANY_TEXT})


def _unroll_repeats(nodes: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the nodes with up to three required copies of each repeat unrolled and the rest made optional."""
    for node in nodes:
        match node:
            case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_count, max_count, body):
                copies = min(min_count, 3)
                yield from _unroll_repeats(list(body) * copies)
                yield syntax.MAX_REPEAT, (0, max_count - copies, body)
            case _:
                yield node


def _inner_query(node: tuple) -> Query:
    match node:
        case syntax.SUBPATTERN, (_, flags, _, body) if not flags & re.UNICODE:
            return _sequence_query(body)
        case syntax.BRANCH, (_, alternatives):
            return _any_of(map(_sequence_query, alternatives))
    return ANY_TEXT


def _expand_node(node: tuple) -> _Expansions:
    """Return every string that a node can match, or None if there are too many."""
    match node:
        case syntax.LITERAL, code:
            return {chr(code).encode(errors="surrogatepass").lower()}
        case syntax.RANGE, (low, high) if high - low < _MAX_EXPANSIONS:
            return _union_expansions(
                _expand_node((syntax.LITERAL, code)) for code in range(low, high + 1)
            )
        case syntax.IN, members:
            return _union_expansions(map(_expand_node, members))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {b""}
        case syntax.SUBPATTERN, (_, flags, _, body) if not flags & re.UNICODE:
            return _concat_expansions(map(_expand_node, body))
        case syntax.BRANCH, (_, alternatives):
            return _union_expansions(
                _concat_expansions(map(_expand_node, body)) for body in alternatives
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_count, max_count, body) if (
            max_count <= 5
        ):
            return _union_expansions(
                _concat_expansions(map(_expand_node, list(body) * count))
                for count in range(min_count, max_count + 1)
            )
    return None


def _concat_expansions(parts: Iterable[_Expansions]) -> _Expansions:
    expansions = {b""}
    for part in parts:
        if part is None or len(expansions) * len(part) > _MAX_EXPANSIONS:
            return None
        expansions = {prefix + suffix for prefix in expansions for suffix in part}
    return expansions


def _union_expansions(parts: Iterable[_Expansions]) -> _Expansions:
    expansions = set()
    for part in parts:
        if part is None or len(expansions := expansions | part) > _MAX_EXPANSIONS:
            return None
    return expansions


def _expansions_query(expansions: set[bytes]) -> Query:
    return _any_of(
        AllOf(frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in expansions
    )


def _any_of(alternatives: Iterable[Query]) -> Query:
    parts = frozenset(alternatives)
    return ANY_TEXT if ANY_TEXT in parts else AnyOf(parts)
