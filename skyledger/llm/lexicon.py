"""Fuzzy matching of words against a lexicon.

Each word has a Levenshtein automaton that accepts strings within a maximum edit distance. Traversing
the lexicon's trie runs the automata over all terms, processing shared prefixes once and pruning a
branch as soon as no automaton is active. Each automaton is stored as a few bitmasks (Wu and Manber,
1992), so state transitions are vectorised across words with NumPy.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

MAX_TERM_LENGTH = 24
MAX_EDITS = 2
# Longer word prefixes are more than MAX_EDITS from every term, so truncating here cannot change a match.
_POSITIONS = MAX_TERM_LENGTH + MAX_EDITS + 1
_WORDS_PER_BATCH = 2**16


class Term(NamedTuple):
    """A lexicon entry. Stems match word prefixes; other terms match whole words.

    ``weights[e]`` is the weight of a match at edit distance e, up to the term's maximum allowed distance.
    """

    text: str
    is_stem: bool
    weights: tuple[float, ...]


@dataclass
class _Node:
    children: dict[str, _Node] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    max_edits: int = 0


class LexiconTrie:
    """A prefix tree of lexicon terms."""

    def __init__(self, terms: Sequence[Term]) -> None:
        self._terms = terms
        self._root = _Node()
        for term_index, term in enumerate(terms):
            if not (
                1 <= len(term.text) <= MAX_TERM_LENGTH
                and 1 <= len(term.weights) <= MAX_EDITS + 1
            ):
                raise ValueError(
                    f"A term has 1 to {MAX_TERM_LENGTH} letters and at most {MAX_EDITS} edits: {term}"
                )
            node = self._root
            for letter in term.text:
                node = node.children.setdefault(letter, _Node())
                node.max_edits = max(node.max_edits, len(term.weights) - 1)
            node.terms.append(term_index)

    def match(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index (-1 if none) and edit distance. Ties go to the earlier term."""
        no_match = (MAX_EDITS + 1) * len(self._terms)
        ranks = np.full(len(words), no_match)
        for start in range(0, len(words), _WORDS_PER_BATCH):
            self._walk(
                words[start : start + _WORDS_PER_BATCH],
                ranks[start : start + _WORDS_PER_BATCH],
            )
        edits, term_indices = np.divmod(ranks, max(len(self._terms), 1))
        return np.where(ranks < no_match, term_indices, -1), edits

    def _walk(self, words: Sequence[str], ranks: np.ndarray) -> None:
        """Traverse the trie and update ``ranks`` in place with the rank of each word's best match.

        Bit i of ``states[e]`` is set if the current trie path is within e edits of the word's first i letters.
        """
        code_points = (
            np.array(words, f"<U{_POSITIONS}")
            .view(np.uint32)
            .reshape(len(words), _POSITIONS)
        )
        word_end_mask = np.uint32(1) << np.count_nonzero(code_points, axis=1).astype(
            np.uint32
        )
        prefix_mask = 2 * word_end_mask - 1
        letter_masks = self._letter_masks(code_points)

        def visit(
            node: _Node, active_rows: np.ndarray, states: list[np.ndarray]
        ) -> None:
            for term_index in node.terms:
                term = self._terms[term_index]
                accept_mask = (prefix_mask if term.is_stem else word_end_mask)[
                    active_rows
                ]
                for edits in range(len(term.weights)):
                    matched_rows = active_rows[states[edits] & accept_mask != 0]
                    ranks[matched_rows] = np.minimum(
                        ranks[matched_rows], edits * len(self._terms) + term_index
                    )
            valid_mask = prefix_mask[active_rows]
            for letter, child in node.children.items():
                match_mask = letter_masks[letter][active_rows]
                new_states = [states[0] << 1 & match_mask]
                for edits in range(1, child.max_edits + 1):
                    deleted = states[edits - 1]
                    replaced = states[edits - 1] << 1
                    inserted = new_states[edits - 1] << 1
                    new_states.append(
                        (
                            states[edits] << 1 & match_mask
                            | deleted
                            | replaced
                            | inserted
                        )
                        & valid_mask
                    )
                still_active = np.flatnonzero(new_states[-1])
                if len(still_active) == len(active_rows):
                    visit(child, active_rows, new_states)
                elif len(still_active):
                    visit(
                        child,
                        active_rows[still_active],
                        [state[still_active] for state in new_states],
                    )

        initial_states = [
            prefix_mask & np.uint32(2 ** (edits + 1) - 1)
            for edits in range(MAX_EDITS + 1)
        ]
        visit(self._root, np.arange(len(words)), initial_states)

    def _letter_masks(self, code_points: np.ndarray) -> dict[str, np.ndarray]:
        """Map each lexicon letter to one bitmask per word, with bit i set if it is the word's i-th letter."""
        alphabet = sorted({letter for term in self._terms for letter in term.text})
        letter_to_row = np.full(0x110000, len(alphabet), np.uint16)
        letter_to_row[[ord(letter) for letter in alphabet]] = np.arange(len(alphabet))
        masks = np.zeros((len(alphabet) + 1, len(code_points)), np.uint32)
        for position, column in enumerate(code_points.T, 1):
            word_indices = np.flatnonzero(column)
            masks[letter_to_row[column[word_indices]], word_indices] |= np.uint32(
                1 << position
            )
        return dict(zip(alphabet, masks))
