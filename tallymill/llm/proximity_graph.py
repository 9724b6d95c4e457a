"""Proximity graph construction and range search over the unit vectors of one shard.

Uses Vamana's robust pruning (Subramanya et al., 2019): a candidate is dropped if it is much closer
to an existing neighbour than to the node, which preserves short and long edges in all directions.
"""

import numpy as np

_NEAR_CANDIDATES = 48
_FAR_CANDIDATES = 16
_VALUES_PER_BATCH = 1 << 18


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors in double precision, avoiding overflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pair_dot_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, cols: np.ndarray
) -> np.ndarray:
    """Compute dot products for the given index pairs, in batches to bound memory use."""
    products = np.empty(len(rows), left.dtype)
    batch_size = max(_VALUES_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.vecdot(
            left.take(rows[batch], 0), right.take(cols[batch], 0)
        )
    return products


def build_graph(nodes: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Build a boolean adjacency matrix with at most ``degree`` outgoing edges per node.

    Prunes each node's nearest neighbours plus some random candidates, then adds reverse edges and
    prunes again.
    """
    distances = np.sqrt(np.maximum(2 - 2 * nodes @ nodes.T, 1e-12))
    ids = np.arange(len(nodes))[:, None]
    candidate_mask = np.zeros(distances.shape, bool)
    candidate_mask[ids, _nearest(distances, _NEAR_CANDIDATES)] = True
    rng = np.random.default_rng(0)
    candidate_mask[ids, rng.integers(len(ids), size=(len(ids), _FAR_CANDIDATES))] = True
    np.fill_diagonal(candidate_mask, False)
    edges = _robust_prune(distances, candidate_mask, degree, alpha)
    return _robust_prune(distances, edges | edges.T, degree, alpha)


def range_search(
    nodes: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    min_cosine: float,
    beam: int,
) -> np.ndarray:
    """Return the query-by-node cosine similarity matrix, with -inf for unvisited nodes.

    A greedy search from the medoid locates each query's neighbourhood. A breadth-first search then
    follows edges in both directions from every node with a similarity of at least ``min_cosine``.
    If ``queries`` is ``nodes``, each query is also seeded with its own node.
    """
    cosines = _greedy_search(nodes, edges, queries, beam)
    if queries is nodes:
        np.fill_diagonal(cosines, 1)
    undirected = (edges | edges.T).astype(np.float32)
    active = np.arange(len(queries))
    frontier = cosines >= min_cosine
    while len(active):
        is_new = (frontier.astype(np.float32) @ undirected > 0) & np.isneginf(
            cosines[active]
        )
        rows, cols = np.nonzero(is_new)
        cosines[active[rows], cols] = pair_dot_products(
            queries, nodes, active[rows], cols
        )
        frontier = is_new & (cosines[active] >= min_cosine)
        has_frontier = frontier.any(axis=1)
        active = active[has_frontier]
        frontier = frontier[has_frontier]
    return cosines


def _nearest(distances: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the ``k`` smallest distances per row, nearest first."""
    k = min(k, distances.shape[1])
    top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
    order = np.argsort(np.take_along_axis(distances, top_k, 1), axis=1, kind="stable")
    return np.take_along_axis(top_k, order, 1)


def _robust_prune(
    distances: np.ndarray, candidate_mask: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Select up to ``degree`` neighbours per node, vectorized across nodes.

    A candidate's occlusion factor is its distance to the node divided by its distance to the
    closest selected neighbour. Factors below 1 are selected first, then those below ``alpha``.
    """
    candidate_dists = np.where(candidate_mask, distances, np.inf)
    candidates = _nearest(candidate_dists, _NEAR_CANDIDATES + _FAR_CANDIDATES)
    candidate_dists = np.take_along_axis(candidate_dists, candidates, 1)
    occlusion = np.where(np.isinf(candidate_dists), np.inf, 0)
    edges = np.zeros(distances.shape, bool)
    for _ in range(degree):
        priority = (occlusion < 1).astype(np.int8) + (occlusion < alpha)
        active = np.flatnonzero(priority.any(axis=1))
        best_idx = priority[active].argmax(axis=1)
        selected = candidates[active, best_idx]
        edges[active, selected] = True
        ratios = (
            candidate_dists[active] / distances[selected[:, None], candidates[active]]
        )
        occlusion[active] = np.maximum(occlusion[active], ratios)
        occlusion[active, best_idx] = np.inf
    return edges


def _greedy_search(
    nodes: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Run a batched beam search, expanding the best unexpanded node in each query's beam."""
    medoid = int(np.argmax(nodes @ nodes.sum(axis=0)))
    # Pad short neighbour lists with the medoid, which every search has already visited.
    degrees = edges.sum(axis=1)
    neighbours = np.full((len(nodes), degrees.max()), medoid)
    neighbours[np.arange(degrees.max()) < degrees[:, None]] = np.nonzero(edges)[1]

    cosines = np.full((len(queries), len(nodes)), -np.inf, np.float32)
    cosines[:, medoid] = queries @ nodes[medoid]
    active = np.arange(len(queries))
    ids, scores = np.full((len(queries), 1), medoid), cosines[:, [medoid]]
    pending = np.ones(ids.shape, bool)
    while len(active):
        row_idx = np.arange(len(active))
        beam_idx = pending.argmax(axis=1)
        pending[row_idx, beam_idx] = False
        next_ids = neighbours[ids[row_idx, beam_idx]]
        is_new = np.isneginf(cosines[active[:, None], next_ids])
        rows = np.repeat(active, is_new.sum(axis=1))
        cols = next_ids[is_new]
        next_scores = np.full(next_ids.shape, -np.inf, np.float32)
        next_scores[is_new] = cosines[rows, cols] = pair_dot_products(
            queries, nodes, rows, cols
        )

        pool = [
            np.hstack(p)
            for p in ((ids, next_ids), (scores, next_scores), (pending, is_new))
        ]
        top_k = _nearest(-pool[1], beam)
        ids, scores, pending = (np.take_along_axis(values, top_k, 1) for values in pool)
        mask = pending.any(axis=1)
        active, ids, scores, pending = (
            active[mask],
            ids[mask],
            scores[mask],
            pending[mask],
        )
    return cosines
