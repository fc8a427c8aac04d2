"""A vantage-point tree for batched nearest-neighbour search over one shard's vectors.

The tree is stored implicitly as a permutation of the vectors. Each range larger than a leaf starts with its
vantage point, followed by the half of the remaining points inside its radius, then the half outside. Distances
are chord lengths between unit vectors, which rank like cosine distance and satisfy the triangle inequality.
"""

import numpy as np

LEAF_SIZE = 128
# Tolerances that keep floating-point rounding from affecting pruning.
SCORE_MARGIN = 1e-12
DISTANCE_MARGIN = 1e-6
PRODUCTS_PER_STEP = 2**20
NO_ID = np.iinfo(np.int64).max


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector indices in tree order and the radius at each position (0 in leaves)."""
    unit_vectors = _ScaledVectors(vectors).units
    order = np.arange(len(unit_vectors))
    radii = np.zeros(len(unit_vectors))
    stack = [(0, len(unit_vectors))]
    while stack:
        low, high = stack.pop()
        if high - low <= LEAF_SIZE:
            continue
        # The last point is the farthest from the parent's vantage point, and peripheral points give the best splits.
        vantage = order[high - 1]
        others = order[low : high - 1]
        distances = _chord_distance(unit_vectors[others] @ unit_vectors[vantage])
        by_distance = np.argsort(distances, kind="stable")
        middle = _split_index(low, high)
        order[low + 1 : high], order[low] = others[by_distance], vantage
        radii[low] = distances[by_distance[middle - low - 1]]
        stack += [(low + 1, middle), (middle, high)]
    return order, radii


class TreeSearch:
    """Batched k-nearest-neighbour search over a vantage-point tree.

    After `run`, `scores` and `ids` hold the top `k` results per query, padded with -inf and `NO_ID`, and
    `comparisons` counts the candidate pairs scored.

    A subtree is pruned if its distance lower bound, times `relaxation`, exceeds the distance to the query's
    current k-th neighbour. The search is exact when `relaxation` is 1.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        vector_ids: np.ndarray,
        radii: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._points = _ScaledVectors(vectors)
        self._point_ids = vector_ids
        self._radii = radii
        self._k, self._relaxation = k, relaxation
        # Keep up to k + 1 copies of a vector, since one may be excluded as a self-match.
        self._outranked = _is_excess_duplicate(self._points.scaled, vector_ids, k + 1)
        self.comparisons = 0

    def run(self, queries: np.ndarray, query_ids: np.ndarray) -> "TreeSearch":
        self._queries, self._query_ids = _ScaledVectors(queries), query_ids
        self.scores, self.ids = np.full((len(queries), self._k), -np.inf), np.full(
            (len(queries), self._k), NO_ID
        )
        all_queries = np.arange(len(queries))
        root = (0, len(self._point_ids))
        # Search each query's own leaf first to get an initial pruning bound.
        self._home = np.zeros(len(queries), np.int64)
        self._descend(*root, all_queries)
        self._backtrack(*root, all_queries, np.zeros(len(queries)))
        return self

    def _descend(self, low: int, high: int, active: np.ndarray) -> None:
        if not len(active):
            return
        if high - low <= LEAF_SIZE:
            self._home[active] = low
            self._compare(low, high, active)
            return
        is_inside = (
            _chord_distance(self._queries.units[active] @ self._points.units[low])
            < self._radii[low]
        )
        self._descend(low + 1, _split_index(low, high), active[is_inside])
        self._descend(_split_index(low, high), high, active[~is_inside])

    def _backtrack(
        self, low: int, high: int, active: np.ndarray, lower_bounds: np.ndarray
    ) -> None:
        should_visit = (
            lower_bounds - DISTANCE_MARGIN
        ) * self._relaxation <= _chord_distance(self.scores[active, -1])
        active = active[should_visit]
        lower_bounds = lower_bounds[should_visit]
        if not len(active) or self._outranked[low:high].all():
            return
        if high - low <= LEAF_SIZE:
            self._compare(low, high, active[self._home[active] != low])
            return
        signed_distances = (
            _chord_distance(self._compare(low, low + 1, active)[:, 0])
            - self._radii[low]
        )
        self._backtrack(
            low + 1,
            _split_index(low, high),
            active,
            np.maximum(lower_bounds, signed_distances),
        )
        self._backtrack(
            _split_index(low, high),
            high,
            active,
            np.maximum(lower_bounds, -signed_distances),
        )

    def _compare(self, low: int, high: int, active: np.ndarray) -> np.ndarray:
        """Score a range of points against the active queries, update their top k, and return the cosine matrix."""
        cosines = self._queries.units[active] @ self._points.units[low:high].T
        self.comparisons += cosines.size
        is_self_match = self._query_ids[active, None] == self._point_ids[low:high]
        candidate_scores = np.where(
            is_self_match | self._outranked[low:high], -np.inf, cosines
        )
        threshold = self.scores[active, -1:]
        if high - low > self._k and np.isinf(threshold).any():
            threshold = np.maximum(
                threshold, np.partition(candidate_scores, -self._k)[:, [-self._k]]
            )
        rows, columns = np.nonzero(candidate_scores > threshold - SCORE_MARGIN)
        batch_size = max(PRODUCTS_PER_STEP // self._points.units.shape[1], 1)
        for start in range(0, len(rows), batch_size):
            self._keep_best(
                active[rows[start : start + batch_size]],
                low + columns[start : start + batch_size],
            )
        return cosines

    def _keep_best(self, queries: np.ndarray, points: np.ndarray) -> None:
        """Merge (query, point) pairs into the top k, rescoring each pair so that identical vectors tie exactly."""
        dot_products = (
            self._queries.scaled[queries] * self._points.scaled[points]
        ).sum(axis=1)
        cosines = dot_products / (
            self._queries.norms[queries] * self._points.norms[points]
        )
        unique_queries = np.unique(queries)
        query_indices = np.concatenate([queries, np.repeat(unique_queries, self._k)])
        scores = np.concatenate([cosines, self.scores[unique_queries].ravel()])
        ids = np.concatenate(
            [self._point_ids[points], self.ids[unique_queries].ravel()]
        )
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], unique_queries)[:, None]
            + np.arange(self._k)
        ]
        self.scores[unique_queries], self.ids[unique_queries] = (
            scores[top_k],
            ids[top_k],
        )


class _ScaledVectors:
    """Non-zero vectors, scaled by a power of two to avoid overflow when squaring while preserving cosines."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.scaled = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.scaled * self.scaled).sum(axis=1))
        self.units = self.scaled / self.norms[:, None]


def _is_excess_duplicate(
    vectors: np.ndarray, ids: np.ndarray, max_copies: int
) -> np.ndarray:
    """Flag vectors that have at least `max_copies` duplicates with smaller ids, which always win the tie-break."""
    rows = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    groups = np.unique(rows, return_inverse=True)[1]
    order = np.lexsort((ids, groups))
    is_excess = np.zeros(len(ids), bool)
    is_excess[order[max_copies:]] = (
        groups[order[max_copies:]] == groups[order[:-max_copies]]
    )
    return is_excess


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _split_index(low: int, high: int) -> int:
    return (low + 1 + high) // 2
