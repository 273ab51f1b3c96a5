"""Byte-pair encoding (BPE) as a deterministic finite-state transducer that counts tokens.

The tokens of a text up to any token boundary match the tokenization of that prefix alone. A new character therefore
only merges leftwards, with tokens that ended earlier prefixes, and a state only needs to track the tokens that may
still become the left operand of a merge. Each transition emits the change in token count, which is zero or negative
when the character merges with earlier tokens.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from itertools import pairwise

import numpy as np

# Symbols 0 to 4 represent input that never merges and emits that many tokens. 0 also marks the end of a text.
END, PLAIN_SYMBOLS = 0, 5
START = 0
_COUNT_BITS = 8
_COUNT_ZERO = 2 ** (_COUNT_BITS - 1)

# Fields: a token that may still merge; the characters read since; the exclusive rank limit for a merge, at which the
# token has already merged leftwards; and the number of tokens before it, minus the token count of the text so far.
Pending = tuple[str, str, float, int]
State = tuple[Pending, ...]


def merge_rules(ranks: dict[str, float]) -> dict[tuple[str, str], float]:
    """Derive the final merge that forms each token, merging the lowest rank first and the leftmost pair on ties.

    Raises ValueError if a token has a lower rank than one of its two parts, which BPE training never produces.
    """
    rules = {}
    for token, rank in ranks.items():
        parts = list(token)
        while len(parts) > 2:
            min_rank, i = min(
                (ranks.get(a + b, math.inf), i)
                for i, (a, b) in enumerate(pairwise(parts))
            )
            if min_rank == math.inf:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            if any(len(part) > 1 and ranks[part] > rank for part in parts):
                raise ValueError(
                    f"{token!r} outranks its parts; this is no byte-pair vocabulary"
                )
            rules[parts[0], parts[1]] = rank
    return rules


class Transducer:
    """A transducer whose transition table is compiled lazily and reset once it exceeds `max_states`.

    `alphabet` lists the mergeable characters, which map to symbols starting at PLAIN_SYMBOLS.
    """

    def __init__(
        self,
        rules: dict[tuple[str, str], float],
        alphabet: str,
        max_states: int = 100_000,
    ):
        self._rules = rules
        self._alphabet = alphabet
        self._max_states = max_states
        self._longest_piece = max(
            (len(left + right) for left, right in rules), default=1
        )
        candidate_ranks = defaultdict(list)
        for (left, right), rank in sorted(rules.items(), key=lambda rule: rule[1]):
            for length in range(len(right)):
                candidate_ranks[left, right[:length]].append(rank)
        self._chances = {
            key: (*ranks, math.inf) for key, ranks in candidate_ranks.items()
        }
        self._forget()

    def _forget(self) -> None:
        self._states: list[State] = [()]
        self._numbers = {(): START}
        # Each entry packs the next state (high bits) and the emitted count (low bits); 0 means not compiled yet.
        self._table = np.zeros((1024, PLAIN_SYMBOLS + len(self._alphabet)), np.int32)

    def _step(self, state: State, character: str) -> tuple[State, int]:
        advanced = [
            (token, suffix + character, rank_limit, offset)
            for token, suffix, rank_limit, offset in state
        ]
        last_token = character
        last_offset = 0
        trailing = []
        for token, suffix, rank_limit, offset in advanced:
            if (
                suffix == last_token
                and (rank := self._rules.get((token, last_token), math.inf))
                < rank_limit
            ):
                trailing.append((last_token, "", rank, last_offset))
                last_token = token + last_token
                last_offset = offset
        trailing.append((last_token, "", math.inf, last_offset))

        emitted, pending = last_offset + 1, []
        for token, suffix, rank_limit, offset in trailing + advanced:
            ranks = self._chances.get((token, suffix))
            if ranks and ranks[0] < rank_limit:
                pending.append(
                    (
                        token,
                        suffix,
                        ranks[bisect_left(ranks, rank_limit)],
                        offset - emitted,
                    )
                )
        return tuple(pending), emitted

    def _compile(self, state_id: int, symbol: int) -> None:
        if symbol < PLAIN_SYMBOLS:
            target, emitted = (), symbol
        else:
            target, emitted = self._step(
                self._states[state_id], self._alphabet[symbol - PLAIN_SYMBOLS]
            )
        target_id = self._numbers.setdefault(target, len(self._states))
        if target_id == len(self._states):
            self._states.append(target)
            if target_id == len(self._table):
                self._table.resize(
                    (target_id + 8192, self._table.shape[1]), refcheck=False
                )
        self._table[state_id, symbol] = target_id << _COUNT_BITS | emitted + _COUNT_ZERO

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all rows of `chunks` in lockstep from their start states and return the final states and token counts."""
        counts = np.zeros(len(states), np.int64)
        width = self._table.shape[1]
        for symbols in np.ascontiguousarray(chunks.T):
            cells = states * width + symbols
            entries = self._table.take(cells)
            if not entries.all():
                for cell in set(cells[entries == 0].tolist()):
                    self._compile(*divmod(cell, width))
                entries = self._table.take(cells)
            states = entries >> _COUNT_BITS
            counts += entries & (2**_COUNT_BITS - 1)
        return states, counts - _COUNT_ZERO * chunks.shape[1]

    def state_maps(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build a transition map over the possible entry states of each consecutive chunk.

        For a chunk's k-th entry state, element [chunk, k] of the results holds the index of the next chunk's entry
        state and the emitted token count. The first entry state is predicted from the end of the previous chunk.
        If a chunk can exit in a different state, as in a long run of one letter, that state is added to all chunks
        with the same prediction, until every exit state matches an entry state of the next chunk.
        """
        if len(self._states) > self._max_states:
            self._forget()
        predicted = np.full(len(chunks), START, np.int32)
        predicted[1:] = self.run(predicted[1:], chunks[:-1, -self._longest_piece :])[0]
        entries, exits, counts = [predicted], [], []
        while True:
            active = entries[-1] >= 0
            exits.append(np.full(len(chunks), -1, np.int32))
            counts.append(np.zeros(len(chunks), np.int64))
            exits[-1][active], counts[-1][active] = self.run(
                entries[-1][active], chunks[active]
            )
            exit_states = np.column_stack(exits)[:-1]
            matches = exit_states[:, :, None] == np.column_stack(entries)[1:, None, :]
            chunk_idx, exit_idx = np.nonzero((exit_states >= 0) & ~matches.any(axis=2))
            if not len(chunk_idx):
                return np.pad(
                    matches.argmax(axis=2), ((0, 1), (0, 0))
                ), np.column_stack(counts)
            extra_states = np.full(len(self._states), -1, np.int32)
            extra_states[predicted[chunk_idx + 1]] = exit_states[chunk_idx, exit_idx]
            entries.append(extra_states[predicted])


def prefix_counts(targets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the cumulative token count after each chunk, composing state maps with a Hillis-Steele scan."""
    targets = targets.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(targets):
        intermediate = targets[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], intermediate, axis=1
        )
        targets[stride:] = np.take_along_axis(targets[stride:], intermediate, axis=1)
        stride *= 2
    return counts[:, 0]
