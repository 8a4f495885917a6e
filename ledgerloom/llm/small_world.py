"""A hierarchical navigable small-world (HNSW) index over the unit vectors of one shard.

Follows Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
Hierarchical Navigable Small World graphs" (2018), but batches inserts and searches so that they can
be vectorized with NumPy.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from ledgerloom.llm import arrays

DEGREE = 32
NO_NODE = -1

_LINKS_PER_INSERT = 16
_BUILD_BEAM_WIDTH = 48
_INSERT_BATCH_SIZE = 256
_EXPANSION_BATCH_SIZE = 4


@dataclass(frozen=True)
class SmallWorld:
    """An HNSW graph stored as one array of adjacency lists per layer.

    ``layers[0]`` covers every node, and each higher layer covers a prefix of the nodes. The vectors
    must be in random order so that each prefix is an unbiased sample. Node 0 is the entry point.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> "SmallWorld":
        """Build an index over float32 unit vectors."""
        graph = cls.restore(
            vectors, np.full(DEGREE * sum(_layer_sizes(len(vectors))), NO_NODE)
        )
        for start in range(0, len(vectors), _INSERT_BATCH_SIZE):
            graph._insert(
                np.arange(start, min(start + _INSERT_BATCH_SIZE, len(vectors)))
            )
        return graph

    @classmethod
    def restore(cls, vectors: np.ndarray, links: np.ndarray) -> "SmallWorld":
        """Restore a graph from its vectors and serialized ``links``."""
        boundaries = np.cumsum(_layer_sizes(len(vectors)))[:-1]
        return cls(
            vectors, np.split(links.astype(np.int32).reshape(-1, DEGREE), boundaries)
        )

    @property
    def links(self) -> np.ndarray:
        """The adjacency lists of all layers as one flat array."""
        return np.concatenate(self.layers).ravel()

    def within(
        self, queries: np.ndarray, min_cosine: float, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run an approximate range search for (query, node) pairs with at least ``min_cosine``.

        Matches from the beam search are expanded breadth-first along links in both directions until
        no more are found, so ``beam`` limits search effort but not the number of results. The beam
        is seeded with the first nodes, so the search is exact if it is as wide as the graph.
        """
        size = len(self.vectors)
        nodes = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            nodes, _ = self._search(layer, queries, nodes, _EXPANSION_BATCH_SIZE)
        seed_nodes = np.tile(
            np.arange(min(beam, size), dtype=np.int32), (len(queries), 1)
        )
        entry_points = np.hstack([seed_nodes, np.where(nodes < beam, NO_NODE, nodes)])
        nodes, cosines = self._search(self.layers[0], queries, entry_points, beam)

        # A match may be reachable only via nodes just below the threshold, so expand those too.
        expansion_threshold = 1 - 2 * (1 - min_cosine)
        offsets, neighbours = self._both_ways
        query, col = np.nonzero(cosines >= expansion_threshold)
        frontier = query * size + nodes[query, col]
        cosines = cosines[query, col]
        visited = np.zeros(len(queries) * size, bool)
        matches = [frontier[cosines >= min_cosine]]
        visited[frontier] = True
        while len(frontier := frontier[cosines >= expansion_threshold]):
            query, node = np.divmod(frontier, size)
            degrees = offsets[node + 1] - offsets[node]
            discovered = []
            for block in arrays.blocks(degrees, 1 << 16):
                candidates = neighbours[
                    arrays.concat_ranges(offsets[node[block]], degrees[block])
                ]
                candidates += np.repeat(query[block] * size, degrees[block])
                discovered.append(arrays.distinct(candidates[~visited[candidates]]))
                visited[discovered[-1]] = True
            frontier = np.concatenate(discovered)
            cosines = paired_inner_products(
                queries, self.vectors, *np.divmod(frontier, size)
            )
            matches.append(frontier[cosines >= min_cosine])
        return np.divmod(np.concatenate(matches), size)

    @cached_property
    def _both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """The base layer as an undirected graph in CSR form: (offsets, neighbours)."""
        size = len(self.vectors)
        source, col = np.nonzero(self.layers[0] != NO_NODE)
        target = self.layers[0][source, col].astype(np.int64)
        edges = arrays.distinct(
            np.concatenate([source * size + target, target * size + source])
        )
        return np.searchsorted(edges, size * np.arange(size + 1)), edges % size

    def _search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam`` nearest nodes and their cosines, using best-first search."""
        n_padding = max(0, beam - entry_points.shape[1])
        nodes = np.pad(entry_points, ((0, 0), (0, n_padding)), constant_values=NO_NODE)
        nodes, cosines = _select_top_k(beam, nodes, self._cosines(queries, nodes))
        pending = nodes != NO_NODE
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        np.put_along_axis(visited, nodes, True, axis=1)
        while len(active := np.flatnonzero(pending.any(axis=1))):
            rows, candidates = active[:, None], []
            for _ in range(_EXPANSION_BATCH_SIZE):
                col = pending[active].argmax(axis=1)
                pending[active, col] = False
                neighbours = layer[nodes[active, col]]
                candidates.append(
                    np.where(visited[rows, neighbours], NO_NODE, neighbours)
                )
                visited[rows, neighbours] = True
            candidates = np.hstack(candidates)
            nodes[active], cosines[active], pending[active] = _select_top_k(
                beam,
                np.hstack([nodes[active], candidates]),
                np.hstack(
                    [cosines[active], self._cosines(queries[active], candidates)]
                ),
                np.hstack([pending[active], candidates != NO_NODE]),
            )
        return nodes, cosines

    def _insert(self, new_nodes: np.ndarray) -> None:
        """Link a batch of nodes to nearby existing or same-batch nodes on each of their layers."""
        entry_points = np.full(
            (len(new_nodes), 1), NO_NODE if new_nodes[0] == 0 else 0, np.int32
        )
        for layer in self.layers[::-1]:
            layer_nodes = new_nodes[new_nodes < len(layer)]
            beam = _BUILD_BEAM_WIDTH if len(layer_nodes) else _EXPANSION_BATCH_SIZE
            entry_points, cosines = self._search(
                layer, self.vectors[new_nodes], entry_points, beam
            )
            if len(layer_nodes):
                peers = np.where(
                    np.eye(len(layer_nodes), dtype=bool), NO_NODE, layer_nodes
                )
                peer_cosines = np.where(
                    peers == NO_NODE,
                    -np.inf,
                    self.vectors[layer_nodes] @ self.vectors[layer_nodes].T,
                )
                candidates = np.hstack([entry_points[: len(layer_nodes)], peers])
                nearest = _select_top_k(
                    _BUILD_BEAM_WIDTH,
                    candidates,
                    np.hstack([cosines[: len(layer_nodes)], peer_cosines]),
                )
                self._link(
                    layer, layer_nodes, self._diverse(*nearest, _LINKS_PER_INSERT)
                )

    def _link(
        self, layer: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add bidirectional links and prune adjacency lists that exceed ``DEGREE``."""
        layer[new_nodes, : neighbours.shape[1]] = neighbours
        row, col = np.nonzero(neighbours != NO_NODE)
        target = neighbours[row, col]
        source = new_nodes[row]
        is_new = (layer[target] != source[:, None]).all(axis=1)
        order = np.argsort(target[is_new], kind="stable")
        targets, counts = np.unique(target[is_new], return_counts=True)
        incoming = np.full((len(targets), counts.max(initial=0)), NO_NODE, np.int32)
        incoming[np.arange(incoming.shape[1]) < counts[:, None]] = source[is_new][order]

        adjacency = -np.sort(-np.hstack([layer[targets], incoming]), axis=1)
        layer[targets] = adjacency[:, :DEGREE]
        overflow_rows = np.flatnonzero((adjacency != NO_NODE).sum(axis=1) > DEGREE)
        for rows in np.array_split(
            overflow_rows, 1 + len(overflow_rows) // _INSERT_BATCH_SIZE
        ):
            cosines = self._cosines(self.vectors[targets[rows]], adjacency[rows])
            selected = self._diverse(
                *_select_top_k(_BUILD_BEAM_WIDTH, adjacency[rows], cosines),
                DEGREE * 3 // 4,
            )
            layer[targets[rows]] = NO_NODE
            layer[targets[rows], : selected.shape[1]] = selected

    def _diverse(
        self, nodes: np.ndarray, cosines: np.ndarray, count: int
    ) -> np.ndarray:
        """Select ``count`` neighbours from candidates sorted nearest first (the HNSW heuristic).

        Prefers candidates closer to the base node than to any neighbour already selected. Without
        this, a cluster of near-duplicates would link only to itself and become disconnected.
        """
        vectors = self.vectors[nodes]
        occludes = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        occluded = nodes == NO_NODE
        for col in range(nodes.shape[1] - 1):
            occluded[:, col + 1 :] |= (
                occludes[:, col, col + 1 :] & ~occluded[:, col, None]
            )
        return np.take_along_axis(
            nodes, np.argsort(occluded, axis=1, kind="stable")[:, :count], 1
        )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        row, col = np.nonzero(nodes != NO_NODE)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        cosines[row, col] = paired_inner_products(
            queries, self.vectors, row, nodes[row, col]
        )
        return cosines


def paired_inner_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the row-wise inner products of ``left[left_rows]`` and ``right[right_rows]``."""
    products = np.empty(len(left_rows), left.dtype)
    step = max(1, (1 << 16) // left.shape[1])
    for block in (
        slice(start, start + step) for start in range(0, len(left_rows), step)
    ):
        pairs = left.take(left_rows[block], axis=0), right.take(
            right_rows[block], axis=0
        )
        products[block] = np.einsum("ij,ij->i", *pairs)
    return products


def _layer_sizes(size: int) -> list[int]:
    return (
        [size, *_layer_sizes(size // _LINKS_PER_INSERT)]
        if size >= 2 * _LINKS_PER_INSERT
        else [size]
    )


def _select_top_k(
    k: int, nodes: np.ndarray, cosines: np.ndarray, *extras: np.ndarray
) -> list[np.ndarray]:
    """Return the top ``k`` entries per row of each array, ordered by descending cosine."""
    order = np.argsort(-cosines, axis=1)[:, :k]
    return [
        np.take_along_axis(values, order, axis=1)
        for values in (nodes, cosines, *extras)
    ]
