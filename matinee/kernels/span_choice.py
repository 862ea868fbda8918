"""Select the cheapest approximate nearest-neighbour parameters that meet a recall target on probe movies.

Movies are indexed by their highest-weighted terms, and the index is split into spans. Index positions alone determine
whether two movies share a span, so each configuration can be evaluated without running the search.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import unnest
from matinee.kernels.sparse import SparseRows

TERM_COUNTS = (2, 4, 6, 8, 10, 12, 16, 24, 32)
SPAN_LENGTHS = np.rint(2 ** np.arange(6, 16.1, 0.25)).astype(int)
# Cost of sending a movie to a span, measured in pairwise comparisons.
INDEXING_COST = 100
# A neighbour still counts towards recall if its cosine is within this tolerance of the lowest in the exact top N.
RECALL_SCORE_MARGIN = 1e-4


class SpanChoice(NamedTuple):
    """A search configuration (terms per movie, entries per span) with its estimated cost and recall on the probes."""

    cost: float
    n_terms: int
    span: int
    recall: float


def choose_spans(
    exact: pa.Table,
    entries: pa.Table,
    filler_ids: np.ndarray,
    n: int,
    target_recall: float,
) -> SpanChoice | None:
    """Return the cheapest configuration whose recall at `n` meets `target_recall`, or None if there is none.

    `exact` holds the probes' ground-truth neighbours, extended beyond `n` to include ties. `entries` holds (movie_id,
    rank, place) for all those movies' terms, with rank 0 the highest-weighted. `filler_ids` appear in every span.
    """
    (offsets, neighbours), scores = (
        unnest(exact["movie_ids"]),
        unnest(exact["scores"])[1],
    )
    probes = np.repeat(np.arange(len(exact)), np.diff(offsets))
    n_expected = np.minimum(np.diff(offsets), n)
    is_relevant = (
        scores >= scores[(offsets[:-1] + n_expected - 1)[probes]] - RECALL_SCORE_MARGIN
    )
    probes = probes[is_relevant]
    neighbours = neighbours[is_relevant]
    if not len(probes):
        return None

    ids, rows = np.unique(entries["movie_id"], return_inverse=True)
    index = SparseRows.from_entries(
        rows, np.asarray(entries["place"]), np.asarray(entries["rank"]), len(ids)
    )
    probe_rows = np.searchsorted(ids, exact["seed_movie_id"])
    # Rows 2i and 2i + 1 are the two movies of relevant pair i.
    paired = index.take(
        np.column_stack([probe_rows[probes], np.searchsorted(ids, neighbours)]).ravel()
    )
    entry_rows = paired.entry_rows()
    is_filler = np.isin(neighbours, filler_ids)
    choices = []
    order = np.lexsort((paired.columns, entry_rows // 2))
    for n_terms in TERM_COUNTS:
        # A span containing both movies contains two adjacent entries, one from each, so only those need checking.
        selected = order[paired.values[order] < n_terms]
        adjacent = np.flatnonzero(
            entry_rows[selected[:-1]] ^ entry_rows[selected[1:]] == 1
        )
        pairs = entry_rows[selected[adjacent]] // 2
        left_pos = paired.columns[selected[adjacent]]
        right_pos = paired.columns[selected[adjacent + 1]]
        fraction = np.mean(index.take(probe_rows).values < n_terms)
        for span in SPAN_LENGTHS.tolist():
            is_retrieved = is_filler.copy()
            is_retrieved[pairs[left_pos // span == right_pos // span]] = True
            recall = (
                np.minimum(
                    np.bincount(probes, is_retrieved, len(exact)), n_expected
                ).sum()
                / n_expected.sum()
            )
            if recall >= target_recall:
                choices.append(
                    SpanChoice(
                        fraction * (INDEXING_COST + fraction * span),
                        n_terms,
                        span,
                        recall,
                    )
                )
                break
    return min(choices, default=None)
