"""Exact best-first search over a KD-tree of integer vectors."""

import heapq

import numpy as np

LEAF_SIZE = 256

# Sentinel (score, id) threshold that ranks below every real result.
NO_THRESHOLD = (-np.inf, 0)


class InnerProduct:
    """Inner product similarity metric."""

    @staticmethod
    def of_points(points: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Return the score of each point."""
        return points @ query

    @staticmethod
    def of_boxes(mins: np.ndarray, maxes: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Return the maximum score within each bounding box, which is attained at a corner."""
        return np.where(query > 0, maxes, mins) @ query


class NegativeSquaredDistance:
    """Negative squared Euclidean distance metric."""

    @staticmethod
    def of_points(points: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Return the score of each point."""
        return -np.square(points - query).sum(axis=1)

    @staticmethod
    def of_boxes(mins: np.ndarray, maxes: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Return the score of the point nearest to the query within each bounding box."""
        return -np.square(np.clip(query, mins, maxes) - query).sum(axis=1)


METRICS = {"inner_product": InnerProduct, "euclidean": NegativeSquaredDistance}


class KDTree:
    """KD-tree that splits at the median of the widest dimension, with tight node bounding boxes.

    Splits stay balanced even with duplicate points, so the depth is always logarithmic.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE):
        order = np.arange(len(ids))
        self.extents = [(0, len(ids))]
        self.first_child = []
        self.lowest_id = []
        mins, maxes = [], []
        for start, stop in self.extents:
            indices = order[start:stop]
            node_points = points[indices]
            mins.append(node_points.min(axis=0))
            maxes.append(node_points.max(axis=0))
            self.lowest_id.append(int(ids[indices].min()))
            self.first_child.append(
                len(self.extents) if stop - start > leaf_size else None
            )
            if self.first_child[-1]:
                split_dim = np.argmax(maxes[-1] - mins[-1])
                order[start:stop] = indices[
                    np.lexsort((ids[indices], node_points[:, split_dim]))
                ]
                middle = (start + stop) // 2
                self.extents += [(start, middle), (middle, stop)]
        self.ids, self.points = ids[order], points[order]
        self.lows = np.array(mins)
        self.highs = np.array(maxes)
        self.leaves_read = 0

    def search(
        self,
        query: np.ndarray,
        k: int,
        metric,
        skip_id: int | None = None,
        bar: tuple = NO_THRESHOLD,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` points above `bar`, a (score, id) threshold.

        Results are ordered by score descending, then id ascending. Nodes are visited best-first,
        and the search stops once no remaining node can outrank the current kth result.
        """
        ids = scores = np.empty(0, np.int64)
        threshold_score, threshold_id = bar
        heap = self._prospects(0, 1, query, metric)
        while heap and heap[0][:2] < (-threshold_score, threshold_id):
            node = heapq.heappop(heap)[2]
            if child := self.first_child[node]:
                for entry in self._prospects(child, child + 2, query, metric):
                    heapq.heappush(heap, entry)
                continue
            self.leaves_read += 1
            leaf = slice(*self.extents[node])
            leaf_scores = metric.of_points(self.points[leaf], query)
            leaf_ids = self.ids[leaf]
            if leaf_scores.max() < threshold_score:
                continue
            mask = (leaf_scores > threshold_score) | (
                (leaf_scores == threshold_score) & (leaf_ids < threshold_id)
            )
            mask &= leaf_ids != skip_id
            ids = np.append(ids, leaf_ids[mask])
            scores = np.append(scores, leaf_scores[mask])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(ids) == k:
                threshold_score = int(scores[-1])
                threshold_id = int(ids[-1])
        return ids, scores

    def _prospects(
        self, start: int, stop: int, query: np.ndarray, metric
    ) -> list[tuple]:
        """Return heap entries for a range of nodes, keyed by each node's best possible result."""
        bounds = metric.of_boxes(
            self.lows[start:stop], self.highs[start:stop], query
        ).tolist()
        return [
            (-bound, self.lowest_id[node], node)
            for node, bound in enumerate(bounds, start)
        ]
