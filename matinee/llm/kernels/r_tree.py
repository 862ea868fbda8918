"""An R-tree over labelled integer vectors, for exact top-k inner product search within score windows."""

from typing import NamedTuple

import numpy as np

LEAF_ROWS = 128
FANOUT = 8
QUERIES_PER_STEP = 2048
# Sentinels below and above any possible score.
LOWEST, HIGHEST = -(2**63) + 1, 2**63 - 1
# Doubles represent all integers below this exactly, and are much faster to multiply.
EXACT_IN_DOUBLE = 2**53
# Above that limit, floating-point bounds are widened by this fraction of the largest possible product.
BOUND_SLACK = 1e-9


class Queries(NamedTuple):
    """A batch of queries, each matching rows with a score in [`low`, `high`], excluding the row with its own ID.

    `low` and `high` may have several columns, one per score window. A single tree traversal handles all windows.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


class MatchResults(NamedTuple):
    queries: np.ndarray
    windows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


class RTree:
    """An R-tree bulk-loaded by Sort-Tile-Recursive (Leutenegger et al., 1997), with the label as the first coordinate.

    Nodes are numbered from the leaves up to the root. Node `i` has the bounding box from `lows[i]` to `highs[i]`, and
    `contents[i]` is the slice of its rows (for a leaf) or child nodes. `n_scored` counts the inner products computed.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = _sort_tile_recursive(np.arange(len(ids)), labels, vectors)
        self.ids = ids[order]
        self.labels = labels[order]
        self.vectors = vectors[order]
        self.n_scored = 0
        points = np.column_stack([self.labels, self.vectors])
        self.contents, boxes, offset, capacity = [], [(points, points)], 0, LEAF_ROWS
        while len(boxes) == 1 or len(boxes[-1][0]) > 1:
            lows, highs = boxes[-1]
            starts = np.arange(0, len(lows), capacity)
            boxes.append(
                (np.minimum.reduceat(lows, starts), np.maximum.reduceat(highs, starts))
            )
            level = [
                slice(offset + start, offset + min(start + capacity, len(lows)))
                for start in starts
            ]
            offset, capacity, self.contents = (
                len(self.contents),
                FANOUT,
                self.contents + level,
            )
        self.n_leaves = len(boxes[1][0])
        self.lows, self.highs = map(np.concatenate, zip(*boxes[1:]))

    def best(self, queries: Queries, k: int, same_label: bool) -> MatchResults:
        """Return the top `k` rows per query and window, ordered by descending score, then ascending ID.

        Searches rows with the query's label if `same_label` is true, and rows with any other label otherwise.
        """
        results = []
        for start in range(0, len(queries.ids), QUERIES_PER_STEP):
            batch = Queries(
                *(column[start : start + QUERIES_PER_STEP] for column in queries)
            )
            matches = _BestFirstSearch(self, batch, k, same_label).run()
            results.append(matches._replace(queries=matches.queries + start))
        return MatchResults(*map(np.concatenate, zip(*results)))


class _BestFirstSearch:
    """Batched best-first search. Each query's row of `queue` holds the score upper bounds of its pending nodes.

    The number of nodes popped per query doubles each iteration, so a query finishes in a few iterations even with
    little pruning, and queries that expand the same node share one matrix product. `to_meet` is each window's pruning
    threshold for rows and nodes: initially its lower bound, then the k-th best score once there is one.
    """

    def __init__(self, tree: RTree, queries: Queries, k: int, same_label: bool):
        self.tree = tree
        self.queries = queries
        self.same_label = same_label
        self.doubles = queries.vectors.astype(float)
        max_abs_coords = np.maximum(-tree.lows[-1, 1:], tree.highs[-1, 1:])
        max_product = (np.abs(self.doubles) @ max_abs_coords).max()
        self.slack = 0 if max_product < EXACT_IN_DOUBLE else max_product * BOUND_SLACK
        self.factors = queries.vectors if self.slack else self.doubles
        self.queue = np.full((len(queries.ids), len(tree.contents)), -np.inf)
        low, self.high = (
            bound.reshape(len(queries.ids), -1) for bound in (queries.low, queries.high)
        )
        self.to_meet = np.where(low <= self.high, low, HIGHEST)
        self.ids = np.full((low.size, k), HIGHEST)
        self.scores = np.full((low.size, k), LOWEST)

    def run(self) -> MatchResults:
        n_nodes, n_to_pop = self.queue.shape[1], 1
        self._enqueue(np.arange(len(self.queue)), slice(n_nodes - 1, n_nodes))
        while len(
            active := np.flatnonzero(
                self.queue.max(axis=1) >= (min_thresholds := self.to_meet.min(axis=1))
            )
        ):
            nodes = np.argpartition(-self.queue[active], n_to_pop - 1, axis=1)[
                :, :n_to_pop
            ]
            should_visit = np.zeros(self.queue.shape, bool)
            should_visit[active[:, None], nodes] = True
            should_visit &= self.queue >= min_thresholds[:, None]
            for node in np.flatnonzero(should_visit.any(axis=0)):
                query_idx = np.flatnonzero(should_visit[:, node])
                query_idx = query_idx[
                    self.queue[query_idx, node] >= self.to_meet[query_idx].min(axis=1)
                ]
                self.queue[query_idx, node] = -np.inf
                (self._score if node < self.tree.n_leaves else self._enqueue)(
                    query_idx, self.tree.contents[node]
                )
            n_to_pop = min(2 * n_to_pop, n_nodes)
        is_filled = self.scores > LOWEST
        return MatchResults(
            *np.divmod(np.nonzero(is_filled)[0], self.high.shape[1]),
            self.ids[is_filled],
            self.scores[is_filled],
        )

    def _enqueue(self, query_idx: np.ndarray, nodes: slice) -> None:
        """Enqueue the nodes that can pass the label filter and whose score bounds overlap a window of the query."""
        lows = self.tree.lows[nodes].T
        highs = self.tree.highs[nodes].T
        vectors = self.doubles[query_idx]
        positive = np.maximum(vectors, 0)
        negative = np.minimum(vectors, 0)
        upper = positive @ highs[1:] + negative @ lows[1:] + self.slack
        lower = positive @ lows[1:] + negative @ highs[1:] - self.slack
        label = self.queries.labels[query_idx, None]
        if self.same_label:
            is_eligible = (lows[0] <= label) & (label <= highs[0])
        else:
            is_eligible = (lows[0] != label) | (label != highs[0])
        overlaps = (upper[:, None] >= self.to_meet[query_idx, :, None]) & (
            lower[:, None] <= self.high[query_idx, :, None]
        )
        self.queue[query_idx, nodes] = np.where(
            is_eligible & overlaps.any(axis=1), upper, -np.inf
        )

    def _score(self, query_idx: np.ndarray, leaf: slice) -> None:
        """Score a leaf once per query. Only the few rows in the query's overall score range are checked per window."""
        tree = self.tree
        queries = self.queries
        thresholds = self.to_meet[query_idx]
        high = self.high[query_idx]
        products = self.factors[query_idx] @ tree.vectors[leaf].T.astype(
            self.factors.dtype
        )
        tree.n_scored += products.size
        lower, upper = (
            bound.astype(products.dtype)[:, None]
            for bound in (thresholds.min(axis=1), high.max(axis=1))
        )
        local_idx, rows = np.divmod(
            np.flatnonzero((products >= lower) & (products <= upper)), products.shape[1]
        )
        scores = products[local_idx, rows].astype(np.int64)
        ids = tree.ids[leaf][rows]
        pair_queries = query_idx[local_idx]
        is_eligible = (
            (tree.labels[leaf][rows] == queries.labels[pair_queries]) == self.same_label
        ) & (ids != queries.ids[pair_queries])
        is_match = (
            is_eligible[:, None]
            & (scores[:, None] >= thresholds[local_idx])
            & (scores[:, None] <= high[local_idx])
        )
        pairs, windows = np.nonzero(is_match)
        self._merge(
            pair_queries[pairs] * high.shape[1] + windows, ids[pairs], scores[pairs]
        )

    def _merge(self, list_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge rows into their windows' top-k lists. A row that ties with the k-th score needs a lower ID."""
        k = self.ids.shape[1]
        qualifies = (scores > self.scores[list_idx, -1]) | (
            ids < self.ids[list_idx, -1]
        )
        changed = np.unique(list_idx[qualifies])
        list_idx = np.append(list_idx[qualifies], np.repeat(changed, k))
        ids = np.append(ids[qualifies], self.ids[changed])
        scores = np.append(scores[qualifies], self.scores[changed])
        order = np.lexsort((ids, -scores, list_idx))
        top_k = order[np.searchsorted(list_idx[order], changed)[:, None] + np.arange(k)]
        self.ids[changed], self.scores[changed] = ids[top_k], scores[top_k]
        self.to_meet.flat[changed] = np.maximum(
            self.to_meet.flat[changed], self.scores[changed, -1]
        )


def _sort_tile_recursive(
    rows: np.ndarray, labels: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Sort by label if mixed, else by the highest-variance coordinate, then recurse into slabs of whole leaves."""
    n_leaves = -(-len(rows) // LEAF_ROWS)
    if n_leaves == 1:
        return rows
    row_labels = labels[rows]
    row_vectors = vectors[rows]
    is_mixed = row_labels.min() < row_labels.max()
    rows = rows[
        np.argsort(
            (
                row_labels
                if is_mixed
                else row_vectors[:, row_vectors.var(axis=0).argmax()]
            ),
            kind="stable",
        )
    ]
    n_slabs = max(2, int(np.ceil(n_leaves ** (1 / vectors.shape[1]))))
    slab_rows = -(-n_leaves // n_slabs) * LEAF_ROWS
    return np.concatenate(
        [
            _sort_tile_recursive(rows[start : start + slab_rows], labels, vectors)
            for start in range(0, len(rows), slab_rows)
        ]
    )
