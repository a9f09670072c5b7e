"""Multi-pattern wildcard matching with the bit-parallel Shift-And automaton.

Each pattern uses one start bit plus one bit per character it must consume, packed into as many 64-bit
words as needed. An input character advances the active states whose next token matches it, and states
followed by a star stay active. See Navarro and Raffinot, "Flexible pattern matching in strings" (2002).
"""

import re
from collections.abc import Sequence

import numpy as np

_TOKEN = re.compile(r"\\.|\*\*|.", re.DOTALL)
# Texts are processed in batches whose state vectors total at most this many words.
_STATE_WORDS = 2**17


def escape(literal: str) -> str:
    """Escape special characters so that the resulting pattern matches `literal` exactly."""
    return re.sub(r"[*?\\]", r"\\\g<0>", literal)


class WildcardAutomaton:
    """Matches entire strings against wildcard patterns, given in order of precedence.

    `?` matches one character and `*` matches zero or more, both excluding `/`. `**` matches any sequence,
    and a backslash escapes the next character.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        tokenized = [_TOKEN.findall(pattern) for pattern in patterns]
        # The masks have one row per alphabet character, plus a final row for all other characters.
        alphabet = sorted({"/", *"".join(patterns)})
        char_to_row = {character: row for row, character in enumerate(alphabet)}
        not_slash = np.arange(len(alphabet) + 1) != char_to_row["/"]
        widths = np.array(
            [
                1 + sum(token not in ("*", "**") for token in tokens)
                for tokens in tokenized
            ],
            np.int64,
        )
        self._final_bits = widths.cumsum() - 1
        self._codes = np.array([ord(character) for character in alphabet], np.uint32)
        self._starts, self._finals = np.zeros((2, widths.sum() // 64 + 1), np.uint64)
        self._advances, self._stays = np.zeros(
            (2, not_slash.size, self._starts.size), np.uint64
        )
        for tokens, bit in zip(tokenized, (widths.cumsum() - widths).tolist()):
            _set_bit(self._starts, ..., bit)
            for token in tokens:
                if token in ("*", "**"):
                    _set_bit(self._stays, not_slash if token == "*" else ..., bit)
                else:
                    bit += 1
                    _set_bit(
                        self._advances,
                        not_slash if token == "?" else char_to_row[token[-1]],
                        bit,
                    )
            _set_bit(self._finals, ..., bit)

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        longest_first = np.argsort([-len(text) for text in texts])
        matches = np.empty(len(texts), np.int64)
        batch_size = max(_STATE_WORDS // self._starts.size, 1)
        for start in range(0, len(texts), batch_size):
            batch = longest_first[start : start + batch_size]
            matches[batch] = self._first_pattern(
                self._run([texts[index] for index in batch]) & self._finals
            )
        return matches

    def _run(self, sorted_texts: Sequence[str]) -> np.ndarray:
        """Return the final state vector of each text. Texts must be sorted by descending length."""
        lengths = np.array([len(text) for text in sorted_texts])
        codes = np.frombuffer("".join(sorted_texts).encode("utf-32-le"), "<u4")
        rows = np.where(
            np.isin(codes, self._codes),
            self._codes.searchsorted(codes),
            self._codes.size,
        )
        offsets = lengths.cumsum() - lengths
        states = np.tile(self._starts, (lengths.size, 1))
        for step, num_active in enumerate(
            (-lengths).searchsorted(-np.arange(lengths[0]))
        ):
            active = states[:num_active]
            row = rows[offsets[:num_active] + step]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            states[:num_active] = (
                shifted & self._advances[row] | active & self._stays[row]
            )
        return states

    def _first_pattern(self, accepted: np.ndarray) -> np.ndarray:
        word_index = (accepted > 0).argmax(axis=1)
        bits = accepted[np.arange(word_index.size), word_index]
        trailing_zeros = np.bitwise_count(~bits & (bits - 1))
        return np.where(
            bits > 0,
            self._final_bits.searchsorted(64 * word_index + trailing_zeros),
            -1,
        )


def _set_bit(masks: np.ndarray, rows, bit: int) -> None:
    masks[rows, bit // 64] |= np.uint64(1 << bit % 64)
