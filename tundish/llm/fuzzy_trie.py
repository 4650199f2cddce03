"""Batch fuzzy matching by intersecting each word's Levenshtein automaton with a trie of terms."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each automaton stores one bit per character of its word in a 64-bit integer.
MAX_TERM_LETTERS = 60


@dataclass
class _Node:
    children: dict[int, _Node] = field(default_factory=dict)
    term: int | None = None
    edits: int = 0
    lengths: int = 0


class FuzzyTrie:
    """A trie for fuzzy matching, where ``edits`` sets the maximum edit distance for each term.

    An edit is an insertion, deletion or substitution; ``swaps`` also allows adjacent transpositions.
    To prune the search early, each node stores the largest edit limit in its subtree and a bitmask
    of the word lengths that could match there.
    """

    def __init__(
        self, terms: Sequence[str], edits: Sequence[int], swaps: bool = False
    ) -> None:
        self.root = _Node()
        self.terms = list(terms)
        self.edits = list(edits)
        self.swaps = swaps
        for term_id, (term, max_edits) in enumerate(zip(terms, edits)):
            if not max_edits < len(term) <= MAX_TERM_LETTERS - max_edits:
                raise ValueError(
                    f"{term!r} is too short or too long for {max_edits} edits"
                )
            path = [self.root]
            for char in term:
                path.append(path[-1].children.setdefault(ord(char), _Node()))
            path[-1].term = term_id
            for node in path:
                node.edits = max(node.edits, max_edits)
                node.lengths |= (1 << 2 * max_edits + 1) - 1 << len(term) - max_edits

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and edit distance of the nearest term for each word.

        Ties go to the lowest index. Both values are -1 if no term is within its edit limit.
        """
        lengths = np.minimum(pc.utf8_length(words).to_numpy(), 63).astype(np.uint64)
        candidates = np.flatnonzero(np.uint64(self.root.lengths) >> lengths & 1)
        accept_masks = np.uint64(1) << lengths[candidates]
        get_masks = _build_letter_mask_lookup(
            words.take(candidates), lengths[candidates].astype(np.int64)
        )
        no_match = np.iinfo(np.int64).max
        best = np.full(len(words), no_match)

        # Bit i of states[e]: the trie path matches the word's first i characters within e edits.
        # Bit i of pending_swaps[e]: one more edit would match i + 1 if character i comes next.
        initial_states = [
            np.full(len(candidates), (2 << e) - 1, np.uint64)
            for e in range(self.root.edits + 1)
        ]
        stack = [(self.root, np.arange(len(candidates)), initial_states, [])]
        while stack:
            node, active, states, pending_swaps = stack.pop()
            accept_mask = accept_masks[active]
            if node.term is not None:
                for distance in range(self.edits[node.term] + 1):
                    accepted = candidates[active[states[distance] & accept_mask != 0]]
                    best[accepted] = np.minimum(
                        best[accepted], distance << 32 | node.term
                    )
            for code_point, child in node.children.items():
                char_masks = get_masks(code_point)[active]
                next_states = _advance_states(
                    states[: child.edits + 1], pending_swaps, char_masks
                )
                viable = np.flatnonzero(
                    (next_states[-1] != 0)
                    & (accept_mask & np.uint64(child.lengths) != 0)
                )
                if len(viable):
                    swap_states = states[: child.edits] if self.swaps else []
                    next_swaps = [
                        (state[viable] << 2 & char_masks[viable]) >> 1
                        for state in swap_states
                    ]
                    stack.append(
                        (
                            child,
                            active[viable],
                            [state[viable] for state in next_states],
                            next_swaps,
                        )
                    )
        return np.where(best < no_match, best & 0xFFFFFFFF, -1), np.where(
            best < no_match, best >> 32, -1
        )


def _advance_states(
    states: list[np.ndarray], pending_swaps: list[np.ndarray], char_masks: np.ndarray
) -> list[np.ndarray]:
    """Consume one character as a match, insertion, substitution, deletion or transposition."""
    next_states = [states[0] << 1 & char_masks]
    for lower_state, state, swap in zip(
        states, states[1:], chain(pending_swaps, repeat(0))
    ):
        next_states.append(
            state << 1 & char_masks
            | lower_state
            | (lower_state | next_states[-1] | swap & char_masks) << 1
        )
    return next_states


def _build_letter_mask_lookup(words: pa.Array, lengths: np.ndarray):
    """Build a cached lookup from a code point to a bitmask of its 1-based positions per word."""
    text = "".join(words.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    word_indices = np.repeat(np.arange(len(words)), lengths)
    bits = (
        2 << np.arange(len(code_points)) - (np.cumsum(lengths) - lengths)[word_indices]
    ).astype(np.uint64)
    cache: dict[int, np.ndarray] = {}

    def get_masks(code_point: int) -> np.ndarray:
        if code_point not in cache:
            if len(cache) == 64:
                cache.popitem()
            positions = np.flatnonzero(code_points == code_point)
            cache[code_point] = np.zeros(len(words), np.uint64)
            np.add.at(cache[code_point], word_indices[positions], bits[positions])
        return cache[code_point]

    return get_masks
