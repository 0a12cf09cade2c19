"""Proximity graph for approximate nearest neighbour search within one shard of vectors.

Based on Subramanya et al., "DiskANN" (2019): a greedy search generates candidate neighbours for each vector, and
robust pruning drops those occluded by a closer neighbour. Searches run in batches as vectorised array operations.
"""

from dataclasses import dataclass

import numpy as np

from balcao.llm.arrays import mark_run_starts

_NUM_ENTRY_POINTS = 64
_MAX_GATHERED_VALUES = 2**20


@dataclass(frozen=True)
class GraphSettings:
    """Build settings: ``degree`` caps the edges pruning keeps per node, and ``build_beam`` is the beam width.

    A neighbour occludes a candidate if it is at least ``alpha`` times closer to it than the node is. Values above 1
    keep some long-range edges, which shortens search paths.
    """

    degree: int = 32
    build_beam: int = 48
    alpha: float = 1.2


class Graph:
    """A graph over distinct ``vectors``. ``edges`` holds fixed-width adjacency lists, padded with self-loops."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray):
        # Centre and scale the vectors to avoid overflow and precision loss in float32.
        self._centre = (vectors / len(vectors)).sum(axis=0)
        self._scale = np.abs(vectors - self._centre).max() or 1.0
        self._points = self._placed(vectors)
        self._batch = max(
            1,
            _MAX_GATHERED_VALUES
            // (max(edges.shape[1], _NUM_ENTRY_POINTS) * max(vectors.shape[1], 32)),
        )
        self.edges = edges

    @classmethod
    def build(cls, vectors: np.ndarray, settings: GraphSettings) -> "Graph":
        """Initialise a random graph and refine it in two passes, with strict and then relaxed pruning.

        An extra edge links each node to the next in a ring, so pruning can never make a node unreachable.
        """
        num_nodes = len(vectors)
        rng = np.random.default_rng(0)
        edges = np.repeat(np.arange(num_nodes)[:, None], settings.degree + 1, axis=1)
        offsets = rng.permutation(np.arange(2, num_nodes))[: settings.degree // 2]
        edges[:, : len(offsets)] += offsets
        edges[:, -1] += 1
        graph = cls(vectors, edges % num_nodes)
        for alpha in (1.0, settings.alpha):
            order = rng.permutation(num_nodes)
            batch_size = min(graph._batch, num_nodes // 8 + 1)
            for start in range(0, num_nodes, batch_size):
                graph._connect(
                    order[start : start + batch_size], settings.build_beam, alpha
                )
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` nearest nodes found by beam search for each query, or all nodes if there are fewer."""
        batches = np.split(
            self._placed(queries), range(self._batch, len(queries), self._batch)
        )
        return np.concatenate([self._beam(points, beam)[0] for points in batches])[
            :, : len(self.edges)
        ]

    def _placed(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip((vectors - self._centre) / self._scale, -1e15, 1e15).astype(
            np.float32
        )

    def _distances(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the squared Euclidean distance from each point to every node in its row of ``nodes``."""
        differences = self._points.take(nodes, axis=0)
        differences -= points[:, None]
        return np.einsum("ijk,ijk->ij", differences, differences)

    def _beam(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search for each point and return the final beams and the expanded nodes."""
        num_nodes = len(self.edges)
        rows = np.arange(len(points))[:, None]
        # Each beam entry packs the distance bits, node id and expanded flag into one int64 that sorts by distance.
        sentinel = np.int64(np.float32(np.inf).view(np.int32)) << 32 | 1
        beams = np.full((len(points), beam_width), sentinel)
        seen = np.zeros((len(points), num_nodes), bool)
        path = []
        nodes = np.tile(
            np.arange(0, num_nodes, -(-num_nodes // _NUM_ENTRY_POINTS)),
            (len(points), 1),
        )
        while True:
            entries = (
                self._distances(points, nodes).view(np.int32).astype(np.int64) << 32
                | nodes << 1
            )
            entries[seen[rows, nodes]] = sentinel
            seen[rows, nodes] = True
            beams = np.sort(np.hstack([beams, entries]), axis=1)[:, :beam_width]
            nearest_unexpanded = (beams & 1).argmin(axis=1)[:, None]
            selected = beams[rows, nearest_unexpanded]
            if (selected & 1).all():
                return (beams & 0xFFFFFFFF) >> 1, np.hstack(path)
            beams[rows, nearest_unexpanded] |= 1
            path.append((selected & 0xFFFFFFFF) >> 1)
            nodes = self.edges[path[-1][:, 0]]

    def _connect(self, nodes: np.ndarray, beam: int, alpha: float) -> None:
        """Recompute the edges of ``nodes`` and add reverse edges, pruning neighbours that exceed the degree limit."""
        self._prune(
            nodes,
            np.hstack([self._beam(self._points[nodes], beam)[1], self.edges[nodes]]),
            alpha,
        )
        degree = self.edges.shape[1] - 1
        sources = np.repeat(nodes, degree)
        targets = self.edges[nodes, :degree].ravel()
        is_new = (sources != targets) & ~(self.edges[targets] == sources[:, None]).any(
            axis=1
        )
        order = np.argsort(targets[is_new], kind="stable")
        sources = sources[is_new][order]
        targets = targets[is_new][order]
        if not len(targets):
            return
        is_run_start = mark_run_starts(targets)
        row = np.cumsum(is_run_start) - 1
        column = np.arange(len(row)) - np.flatnonzero(is_run_start)[row]
        targets = targets[is_run_start]
        reverse_edges = np.repeat(targets[:, None], column.max() + 1, axis=1)
        reverse_edges[row, column] = sources
        candidates = np.hstack([self.edges[targets, :degree], reverse_edges])
        is_padding = candidates == targets[:, None]
        candidates = np.take_along_axis(
            candidates, np.argsort(is_padding, axis=1, kind="stable"), axis=1
        )
        needs_pruning = (~is_padding).sum(axis=1) > degree
        self.edges[targets[~needs_pruning], :degree] = candidates[
            ~needs_pruning, :degree
        ]
        targets = targets[needs_pruning]
        candidates = candidates[needs_pruning]
        for start in range(0, len(targets), self._batch):
            self._prune(
                targets[start : start + self._batch],
                candidates[start : start + self._batch],
                alpha,
            )

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray, alpha: float) -> None:
        """Apply robust pruning: keep the nearest candidate, drop those it occludes, and repeat up to the degree limit.

        Candidates that also pass strict pruning take priority, so a dense cluster cannot use up all of a node's edges.
        """
        rows = np.arange(len(nodes))
        candidates = np.sort(candidates, axis=1)
        is_redundant = (candidates == nodes[:, None]) | (
            candidates == self.edges[nodes, -1:]
        )
        is_redundant[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
        distances = np.where(
            is_redundant, np.inf, self._distances(self._points[nodes], candidates)
        )
        order = np.argsort(distances, axis=1)[
            :, : max(1, (~is_redundant).sum(axis=1).max())
        ]
        candidates = np.take_along_axis(candidates, order, 1)
        distances = np.take_along_axis(distances, order, 1)
        relaxed_mask = np.isfinite(distances)
        strict_mask = relaxed_mask.copy()
        distances[~relaxed_mask] = 0
        offsets = self._points.take(candidates, axis=0) - self._points[nodes, None]
        dot_products = offsets @ offsets.transpose(0, 2, 1)
        for slot in range(self.edges.shape[1] - 1):
            nearest = np.where(
                strict_mask.any(axis=1),
                strict_mask.argmax(axis=1),
                relaxed_mask.argmax(axis=1),
            )
            self.edges[nodes, slot] = np.where(
                relaxed_mask[rows, nearest], candidates[rows, nearest], nodes
            )
            distances_to_nearest = (
                distances
                + distances[rows, nearest, None]
                - 2 * dot_products[rows, nearest]
            )
            relaxed_mask &= alpha**2 * distances_to_nearest > distances
            relaxed_mask[rows, nearest] = False
            strict_mask &= relaxed_mask & (distances_to_nearest > distances)
