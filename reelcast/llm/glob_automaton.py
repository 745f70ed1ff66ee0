"""Match many glob patterns at once, using a Shift-And automaton that spans multiple machine words."""

import re
from collections.abc import Sequence

import numpy as np

from reelcast.llm.arrays import lengths_to_offsets

_TOKEN = re.compile(r"\\.|\*\*|.", re.DOTALL)
_SEPARATOR = "/"

# Machine words of state processed per batch, regardless of how many the patterns need per string.
_STATE_WORDS = 2**18


def escape(literal: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches only ``literal``."""
    return re.sub(r"[\\*?]", r"\\\g<0>", literal)


class GlobAutomaton:
    """Matches whole strings against a list of glob patterns.

    ``?`` matches one character and ``*`` any sequence of characters, both excluding ``/``. ``**`` matches any
    sequence, and a backslash escapes the next character.

    A pattern has one start bit and one bit for each character it consumes; a star adds a self-loop to the preceding
    bit. One transition for all patterns is therefore ``state << 1 & enter[c] | state & stay[c]``. No character
    transitions into a start bit, which prevents state from carrying over from one pattern into the next.
    """

    def __init__(self, patterns: Sequence[str]):
        parsed = [_TOKEN.findall(pattern) for pattern in patterns]
        self._first_bits = lengths_to_offsets(
            [1 + sum(token not in ("*", "**") for token in tokens) for tokens in parsed]
        )
        alphabet = sorted({_SEPARATOR, *"".join(patterns)})
        self._alphabet = np.array([ord(character) for character in alphabet])

        # One mask row per character in the patterns, plus a final row for all other characters.
        n_rows = len(alphabet) + 1
        n_words = int(self._first_bits[-1]) // 64 + 1
        self._enter, self._stay = np.zeros((2, n_rows, n_words), np.uint64)
        self._initial, self._final = np.zeros((2, 1, n_words), np.uint64)
        non_separator = np.arange(n_rows) != alphabet.index(_SEPARATOR)
        wildcard_rows = {"?": non_separator, "*": non_separator, "**": slice(None)}
        literal_rows = {character: row for row, character in enumerate(alphabet)}
        for bit, tokens in zip(self._first_bits.tolist(), parsed):
            _set_bit(self._initial, 0, bit)
            for token in tokens:
                if token in ("*", "**"):
                    _set_bit(self._stay, wildcard_rows[token], bit)
                else:
                    bit += 1
                    _set_bit(
                        self._enter,
                        wildcard_rows.get(token, literal_rows[token[-1]]),
                        bit,
                    )
            _set_bit(self._final, 0, bit)

    def first_matches(self, strings: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each string, or -1 if none matches."""
        lengths = np.array([len(string) for string in strings], np.int64)
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        rows = np.searchsorted(self._alphabet, code_points)
        rows[np.append(self._alphabet, -1)[rows] != code_points] = len(self._alphabet)

        matches = np.empty(len(strings), np.int64)
        starts = lengths_to_offsets(lengths)
        longest_first = np.argsort(-lengths)
        batch_size = max(1, _STATE_WORDS // self._enter.shape[1])
        for offset in range(0, len(strings), batch_size):
            batch = longest_first[offset : offset + batch_size]
            matches[batch] = self._first_accepted(
                self._run(rows, starts[batch], lengths[batch])
            )
        return matches

    def _run(
        self, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the final state for each string. Strings must be sorted by descending length."""
        states = np.repeat(self._initial, len(starts), axis=0)
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:n_active]
            row = rows[starts[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            states[:n_active] = shifted & self._enter[row] | state & self._stay[row]
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._final
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(word_index)), word_index]
        lowest_set_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
        return np.where(
            bits != 0,
            np.searchsorted(self._first_bits, lowest_set_bit, "right") - 1,
            -1,
        )


def _set_bit(masks: np.ndarray, rows: int | slice | np.ndarray, bit: int) -> None:
    masks[rows, bit // 64] |= np.uint64(1 << bit % 64)
