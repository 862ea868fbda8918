"""Batched Viterbi segmentation of pre-tokens under a unigram model, computed over their trie.

The best segmentation of a prefix does not depend on what follows it. The trie is therefore built level by level, and
each node's forward score and token count are computed once. A pre-token's result is read from its terminal node.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from matinee.llm.kernels.pretokens import (
    PairTable,
    neighbouring_characters,
    pretokenise,
    utf8_lengths,
)
from matinee.llm.kernels.segments import segment_reduce, struct_column

# As in SentencePiece, an out-of-vocabulary character scores this much below the rarest piece.
UNKNOWN_PENALTY = 10.0
# Deeper levels would hold only one or two nodes each, so longer pre-tokens are segmented individually.
TRIE_DEPTH = 64
NO_MATCH = -1


class Level(NamedTuple):
    """One trie level: each node's parent in the previous level, character, and best score and token count so far."""

    parents: np.ndarray
    characters: np.ndarray
    scores: np.ndarray
    counts: np.ndarray


class PartialMatch(NamedTuple):
    """Per-node match state of a piece starting at a given level, with the best score and token count preceding it."""

    states: np.ndarray
    scores_before: np.ndarray
    counts_before: np.ndarray


class TokenCounter:
    """Unigram token counter that matches pieces character by character. Each match state is a prefix of a piece."""

    def __init__(self, scores: dict[str, float]):
        prefixes = list(
            dict.fromkeys(
                piece[:end] for piece in scores for end in range(1, len(piece) + 1)
            )
        )
        states = {prefix: state for state, prefix in enumerate([*prefixes, ""])}
        self._start = states[""]
        self._steps = PairTable(
            (states[prefix[:-1]], ord(prefix[-1])) for prefix in prefixes
        )
        self._by_prefix = {prefix: scores.get(prefix, -math.inf) for prefix in states}
        self._by_state = np.array(list(self._by_prefix.values()))
        self._unknown = min(scores.values()) - UNKNOWN_PENALTY
        self._neighbours = neighbouring_characters(scores)

    def count(self, texts: list[bytes]) -> pa.Array:
        """Return (n_pretokens, n_tokens, log_probability) for each text."""
        words = pretokenise(texts, self._neighbours)
        starts = words.part_offsets[:-1]
        lengths = np.diff(words.part_offsets)
        scores, counts = self._through_trie(words.characters, starts, lengths)
        for part in np.flatnonzero(lengths > TRIE_DEPTH):
            pretoken = (
                words.characters[starts[part] : starts[part] + lengths[part]]
                .tobytes()
                .decode("utf-32-le")
            )
            scores[part], counts[part] = self._along_branch(pretoken)

        def sum_by_text(values: np.ndarray) -> np.ndarray:
            word_totals = segment_reduce(
                values, np.searchsorted(words.part_offsets, words.word_offsets)
            )
            return segment_reduce(word_totals[words.uses], words.text_offsets)

        n_pretokens = np.diff(words.text_offsets)
        return struct_column(
            n_pretokens=n_pretokens,
            n_tokens=sum_by_text(counts),
            log_probability=sum_by_text(scores),
        )

    def _through_trie(
        self, characters: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the best score and its token count for each pre-token of at most `TRIE_DEPTH` characters."""
        final_scores = np.zeros(len(starts))
        final_counts = np.zeros(len(starts), np.int64)
        active = np.flatnonzero(lengths <= TRIE_DEPTH)
        nodes = np.zeros(len(active), np.int64)
        scores = np.zeros(1)
        counts = np.zeros(1, np.int64)
        shortest_first: list[PartialMatch] = []
        for depth in range(lengths[active].max(initial=0)):
            nodes, edges = pd.factorize(
                nodes << 32 | characters[starts[active] + depth]
            )
            parents = edges >> 32
            edge_chars = edges & 0xFFFFFFFF
            level = Level(
                parents,
                edge_chars,
                scores[parents] + self._unknown,
                counts[parents] + utf8_lengths(edge_chars),
            )
            new_match = PartialMatch(np.full(len(scores), self._start), scores, counts)
            shortest_first = list(
                filter(
                    None,
                    [
                        self._extend(match, level)
                        for match in [new_match, *shortest_first]
                    ],
                )
            )
            scores, counts = level.scores, level.counts

            is_terminal = lengths[active] == depth + 1
            completed = active[is_terminal]
            terminal_nodes = nodes[is_terminal]
            final_scores[completed], final_counts[completed] = (
                scores[terminal_nodes],
                counts[terminal_nodes],
            )
            active = active[~is_terminal]
            nodes = nodes[~is_terminal]
        return final_scores, final_counts

    def _extend(self, match: PartialMatch, level: Level) -> PartialMatch | None:
        """Extend a match by one character, updating `level` in place where a complete piece scores at least as well."""
        nodes = np.flatnonzero(match.states[level.parents] != NO_MATCH)
        states = self._steps.find(
            match.states[level.parents[nodes]], level.characters[nodes]
        )
        nodes = nodes[states != NO_MATCH]
        states = states[states != NO_MATCH]
        if not len(nodes):
            return None
        scores = match.scores_before[level.parents[nodes]]
        counts = match.counts_before[level.parents[nodes]]
        new_scores = scores + self._by_state[states]
        accepted = np.flatnonzero(new_scores >= level.scores[nodes])
        level.scores[nodes[accepted]], level.counts[nodes[accepted]] = (
            new_scores[accepted],
            counts[accepted] + 1,
        )

        n_nodes = len(level.parents)
        extended = PartialMatch(
            np.full(n_nodes, NO_MATCH), np.empty(n_nodes), np.empty(n_nodes, np.int64)
        )
        (
            extended.states[nodes],
            extended.scores_before[nodes],
            extended.counts_before[nodes],
        ) = (states, scores, counts)
        return extended

    def _along_branch(self, pretoken: str) -> tuple[float, int]:
        """Return the best score and token count of one long pre-token, using the same recurrence as `_through_trie`."""
        score, count, matches = 0.0, 0, []
        for character in pretoken:
            matches = [
                (prefix + character, *before)
                for prefix, *before in [("", score, count), *matches]
            ]
            matches = [match for match in matches if match[0] in self._by_prefix]
            score, count = score + self._unknown, count + len(character.encode())
            for prefix, score_before, count_before in matches:
                if score_before + self._by_prefix[prefix] >= score:
                    score, count = (
                        score_before + self._by_prefix[prefix],
                        count_before + 1,
                    )
        return score, count
