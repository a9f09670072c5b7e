"""Task-local cross-parsing: greedily split texts into the longest phrases that occur in a sample."""

from collections.abc import Sequence

import numpy as np

# Texts are parsed in chunks of this many bytes, vectorized over thousands of chunks. Phrases never span chunks.
PIECE_BYTES = 256

# Pads the last chunk of a text. This byte never occurs in UTF-8.
_PADDING = 0xFF


def build_automaton(sample: bytes) -> np.ndarray:
    """Build the suffix automaton of `sample` and return its edges as (state, byte, next state) rows.

    Paths from state 0 correspond to the sample's substrings. There are fewer than three edges per byte. See
    Blumer et al., "The smallest automaton recognizing the subwords of a text" (1985).
    """
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        next_state = suffix_links[last] = transitions[state][byte]
        if lengths[next_state] > lengths[state] + 1:
            transitions.append(dict(transitions[next_state]))
            suffix_links.append(suffix_links[next_state])
            lengths.append(lengths[state] + 1)
            clone = suffix_links[next_state] = suffix_links[last] = last + 1
            while state >= 0 and transitions[state][byte] == next_state:
                transitions[state][byte] = clone
                state = suffix_links[state]
    edges = [
        (state, byte, target)
        for state, targets in enumerate(transitions)
        for byte, target in targets.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


def count_phrases(texts: Sequence[bytes], automata: Sequence[np.ndarray]) -> np.ndarray:
    """Count longest-match phrases for each text (row) and automaton (column). An unknown byte counts as one phrase."""
    chunk_counts = [-(-len(text) // PIECE_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(count * PIECE_BYTES, bytes([_PADDING]))
        for text, count in zip(texts, chunk_counts)
    )
    chunk_matrix = np.frombuffer(padded, np.uint8).reshape(-1, PIECE_BYTES).T.copy()
    text_indices = np.arange(len(texts)).repeat(chunk_counts)
    return np.column_stack(
        [
            np.bincount(
                text_indices, _count_piece_phrases(chunk_matrix, edges), len(texts)
            )
            for edges in automata
        ]
    )


def _count_piece_phrases(chunk_matrix: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Count the phrases in each chunk, given as a column of `chunk_matrix`."""
    byte_to_column, table = _transition_table(edges)
    entries, phrase_counts = np.zeros((2, chunk_matrix.shape[1]), np.int32)
    for current_bytes in chunk_matrix:
        entries = table.take((entries >> 1) + byte_to_column.take(current_bytes))
        phrase_counts += entries & 1
    return phrase_counts


def _transition_table(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a byte-to-column lookup and a flattened state-by-column table in which missing edges restart matching.

    An entry is twice the offset of the next state's row, plus 1 if the byte starts a new phrase.
    """
    states, symbols, targets = edges.T
    alphabet = np.flatnonzero(np.bincount(symbols))
    width = alphabet.size + 2
    byte_to_column = np.full(256, alphabet.size)
    byte_to_column[alphabet], byte_to_column[_PADDING] = (
        np.arange(alphabet.size),
        width - 1,
    )
    entries = 2 * width * targets + (states == 0)
    is_root_edge = states == 0
    restart_row = np.ones(width, np.int32)
    (
        restart_row[byte_to_column[symbols[is_root_edge]]],
        restart_row[byte_to_column[_PADDING]],
    ) = (entries[is_root_edge], 0)
    table = np.tile(restart_row, targets.max(initial=0) + 1)
    table[width * states + byte_to_column[symbols]] = entries
    return byte_to_column, table
