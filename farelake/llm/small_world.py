"""Hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) for one shard of unit vectors.

Nodes arrive in random order and each layer contains the first 1 / degree of the nodes in the layer below, so a layer is
a plain matrix of neighbour ids and node 0 is the entry point. Searches run in batches so NumPy can vectorize the inner
loops. Inserts are batched for the same reason; each new node draws candidates from both its batch and the graph.

Traversal uses squared Euclidean distance in float32. For unit vectors this ranks the same as cosine similarity, and
because it sums differences it still distinguishes near duplicates, whose float32 cosines would all round to 1.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

NO_NODE = -1
BATCH = 256
# Number of vector components per chunk when computing distances, sized to fit in the CPU cache.
CACHED_COMPONENTS = 32_768

# Each candidate is packed into an int64: its distance bits, its node id, and a flag set until the node is expanded.
# Non-negative floats sort in the same order as their bit patterns, so one sort ranks candidates with no gather step.
UNEXPANDED = 1
NO_CANDIDATE = np.iinfo(np.int64).max - UNEXPANDED


@dataclass(frozen=True)
class SmallWorld:
    """An HNSW graph whose layers are concatenated in `neighbours`, bottom layer first.

    Each node has 2 * `degree` neighbour slots in the bottom layer and `degree` in the upper layers.
    """

    vectors: np.ndarray
    neighbours: np.ndarray
    degree: int

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        shapes = _layer_shapes(len(vectors), degree)
        graph = cls(
            vectors,
            np.full(
                sum(num_nodes * max_degree for num_nodes, max_degree in shapes),
                NO_NODE,
                np.int32,
            ),
            degree,
        )
        start = 1
        while start < len(vectors):
            end = min(
                2 * start,
                start + BATCH,
                *(num_nodes for num_nodes, _ in shapes if num_nodes > start),
            )
            graph._insert(np.arange(start, end), beam)
            start = end
        return graph

    def layers(self) -> list[np.ndarray]:
        """Return views of the layers, from top to bottom."""
        shapes = _layer_shapes(len(self.vectors), self.degree)
        flat_layers = np.split(
            self.neighbours,
            np.cumsum([num_nodes * max_degree for num_nodes, max_degree in shapes]),
        )
        return [layer.reshape(shape) for layer, shape in zip(flat_layers, shapes)][::-1]

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the `beam` approximate nearest neighbours of each unit query vector, padded with NO_NODE."""
        *upper_layers, bottom_layer = self.layers()
        points = queries.astype(np.float32)
        nearest = self._entry(points)
        for layer in upper_layers:
            nearest = self._explore(layer, points, nearest, 1)
        return _unpack_nodes(self._explore(bottom_layer, points, nearest, beam))

    @cached_property
    def _points(self) -> np.ndarray:
        return self.vectors.astype(np.float32)

    def _entry(self, points: np.ndarray) -> np.ndarray:
        return self._candidates(
            points, np.zeros((len(points), 1), np.int32), np.arange(len(points))
        )

    def _insert(self, new_nodes: np.ndarray, beam: int) -> None:
        points = self._points[new_nodes]
        distances = np.maximum(
            2 - 2 * self.vectors[new_nodes] @ self.vectors[new_nodes].T, 0
        )
        batch_candidates = _pack_candidates(distances.astype(np.float32), new_nodes)
        np.fill_diagonal(batch_candidates, NO_CANDIDATE)
        nearest = self._entry(points)
        for layer in self.layers():
            in_layer = new_nodes[0] < len(layer)
            nearest = self._explore(layer, points, nearest, beam if in_layer else 1)
            if in_layer:
                selected = self._diverse(
                    points,
                    _unpack_nodes(_select_nearest(beam, nearest, batch_candidates)),
                    self.degree,
                )
                layer[new_nodes, : selected.shape[1]] = selected
                self._link_back(
                    layer, np.repeat(new_nodes, selected.shape[1]), selected.ravel()
                )

    def _explore(
        self, layer: np.ndarray, points: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> np.ndarray:
        """Run a best-first search of a layer, expanding each point's nearest unexpanded candidate until none remain."""
        results = np.full((len(points), beam), NO_CANDIDATE)
        # Each point has its own slice of `visited`, where NO_NODE maps to a sentinel slot just before node 0.
        row_offsets = np.arange(len(points))[:, None] * (len(layer) + 1) + 1
        visited = np.zeros(len(points) * (len(layer) + 1), bool)
        visited[row_offsets + NO_NODE] = visited[
            row_offsets + _unpack_nodes(entry_points)
        ] = True
        active, beams = np.arange(len(points)), _select_nearest(
            beam, results, entry_points | (entry_points != NO_CANDIDATE)
        )
        while len(active):
            nearest_unexpanded = np.arange(len(active)), (
                beams.astype(np.uint8) & UNEXPANDED
            ).view(bool).argmax(axis=1)
            current = beams[nearest_unexpanded]
            beams[nearest_unexpanded] = current & ~UNEXPANDED
            if not (has_unexpanded := (current & UNEXPANDED) > 0).all():
                results[active[~has_unexpanded]] = beams[~has_unexpanded]
                active, points, beams, current = (
                    values[has_unexpanded]
                    for values in (active, points, beams, current)
                )
            neighbours = layer.take(_unpack_nodes(current), axis=0)
            visited_slots = row_offsets[active] + neighbours
            unvisited = np.flatnonzero(~visited.take(visited_slots))
            visited[visited_slots.take(unvisited)] = True
            beams = _select_nearest(
                beam, beams, self._candidates(points, neighbours, unvisited)
            )
        return results

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add the reverse of each new edge, pruning the neighbours of any node that exceeds the maximum degree."""
        missing = (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        order = np.argsort(targets[missing], kind="stable")
        sources = sources[missing][order]
        targets, first_indices, counts = np.unique(
            targets[missing][order], return_index=True, return_counts=True
        )
        max_degree = layer.shape[1]
        # Batch nodes with similar numbers of new edges to minimize padding.
        count_order = np.argsort(counts, kind="stable")
        for batch in (
            count_order[start : start + BATCH // 2]
            for start in range(0, len(targets), BATCH // 2)
        ):
            offsets = np.arange(counts[batch].max())
            points = self._points[targets[batch]]
            new_neighbours = sources.take(
                first_indices[batch, None] + offsets, mode="clip"
            )
            neighbours = np.hstack(
                [
                    layer[targets[batch]],
                    np.where(offsets < counts[batch, None], new_neighbours, NO_NODE),
                ]
            )
            neighbours = _unpack_nodes(
                _select_nearest(
                    2 * max_degree,
                    self._candidates(
                        points, neighbours, np.flatnonzero(neighbours != NO_NODE)
                    ),
                )
            )
            needs_pruning = neighbours[:, max_degree] != NO_NODE
            neighbours[needs_pruning, :max_degree] = self._diverse(
                points[needs_pruning], neighbours[needs_pruning], max_degree
            )
            layer[targets[batch]] = neighbours[:, :max_degree]

    def _diverse(
        self, points: np.ndarray, nodes: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours nearest first, skipping any node closer to an already selected one than to the point.

        This heuristic preserves edges between clusters. Skipped nodes fill any remaining slots.
        """
        diffs = self._points.take(nodes, axis=0)
        diffs -= points[:, None]
        dot_products = diffs @ diffs.transpose(0, 2, 1).copy()
        # With the point as the origin, b is no closer to a than to the point if dot(a, b) <= dot(a, a) / 2.
        compatible = (
            dot_products <= dot_products.diagonal(axis1=1, axis2=2)[:, :, None] / 2
        )
        compatible = compatible.transpose(1, 2, 0).copy()
        selected = (nodes != NO_NODE).T.copy()
        for rank in range(len(selected) - 1):
            selected[rank + 1 :] &= compatible[rank, rank + 1 :] | ~selected[rank]
        return np.take_along_axis(
            nodes,
            np.argsort(~selected.T, axis=1, kind="stable")[:, :max_neighbours],
            axis=1,
        )

    def _candidates(
        self, points: np.ndarray, nodes: np.ndarray, flat_indices: np.ndarray
    ) -> np.ndarray:
        """Pack each point's row of nodes as unexpanded candidates at `flat_indices`, with NO_CANDIDATE elsewhere."""
        rows = flat_indices // nodes.shape[1]
        node_ids = nodes.take(flat_indices)
        distances = np.empty(len(flat_indices), np.float32)
        chunk_size = CACHED_COMPONENTS // points.shape[1] + 1
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(flat_indices), chunk_size)
        ):
            diffs = self._points.take(node_ids[chunk], axis=0)
            diffs -= points.take(rows[chunk], axis=0)
            np.einsum("ij,ij->i", diffs, diffs, out=distances[chunk])
        candidates = np.full(nodes.size, NO_CANDIDATE)
        candidates[flat_indices] = _pack_candidates(distances, node_ids)
        return candidates.reshape(nodes.shape)


def _layer_shapes(num_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(num_nodes, 2 * degree)]
    while (num_nodes := num_nodes // degree) > 1:
        shapes.append((num_nodes, degree))
    return shapes


def _pack_candidates(distances: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return distances.view(np.int32).astype(np.int64) << 32 | nodes << 1 | UNEXPANDED


def _unpack_nodes(candidates: np.ndarray) -> np.ndarray:
    """Extract node ids from packed candidates. NO_CANDIDATE decodes to NO_NODE."""
    return candidates.astype(np.int32) >> 1


def _select_nearest(k: int, *candidates: np.ndarray) -> np.ndarray:
    """Merge the candidate matrices and return the `k` nearest candidates per row, sorted by distance."""
    merged = np.concatenate(candidates, axis=1)
    merged.sort(axis=1)
    return merged[:, :k]
