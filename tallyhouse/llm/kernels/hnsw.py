"""A hierarchical navigable small-world (HNSW) index (Malkov and Yashunin, 2018) for one shard.

Inserts and searches are vectorised over batches. Vectors arrive in random order, so the first
1/DEGREE of each layer's nodes form the layer above it.

A cluster of near-duplicates would saturate any beam that reaches it. A vector close to an existing
node is therefore assigned to that node, its cluster leader, and is retrieved through it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.kernels.arrays import positions_within_rows

# Number of neighbours selected for a new node, and its maximum degree including reverse links.
DEGREE = 16
MAX_LINKS = 2 * DEGREE

_BUILD_BEAM_WIDTH = 40
_BUILD_BATCH_SIZE = 256

# Number of queries whose neighbours are fetched at once, sized so the vectors fit in CPU cache.
_LANES = 32

# Beam entries are packed into one integer so a plain sort orders the beam. From the high bits down:
# distance, node id, expanded flag. This sentinel encodes node -1 at infinite distance.
_EMPTY_SLOT = np.int64(0x7F800000_FFFFFFFF)


@dataclass(frozen=True)
class HnswIndex:
    """Unit vectors, their leaders, and adjacency lists per layer (base first, padded with -1)."""

    vectors: np.ndarray
    leaders: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, crowd_cosine: float) -> HnswIndex:
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > MAX_LINKS:
            layer_sizes.append(layer_sizes[-1] // DEGREE)
        layers = [np.full((size, MAX_LINKS), -1, np.int32) for size in layer_sizes]
        graph = cls(
            vectors.astype(np.float32), np.arange(len(vectors), dtype=np.int32), layers
        )
        for start in range(0, len(vectors), _BUILD_BATCH_SIZE):
            graph._insert(
                np.arange(start, min(start + _BUILD_BATCH_SIZE, len(vectors))),
                crowd_cosine,
            )
        return graph

    def reach(self, queries: np.ndarray, min_cosine: float, beam: int) -> np.ndarray:
        """Return a (query, vector) mask of vectors whose leader is found within ``min_cosine``.

        A query whose beam fills up with matching leaders is retried with a wider beam. Once the
        beam is as wide as the shard, every vector is returned for that query.
        """
        queries = queries.astype(np.float32)
        found = np.zeros((len(self.vectors), len(queries)), bool)
        pending = np.arange(len(queries))
        while len(pending) and beam < len(self.vectors):
            nodes = np.zeros((len(pending), 1), np.int32)
            for links in self.layers[:0:-1]:
                nodes, _ = self._walk(links, queries[pending], nodes, max(1, beam // 8))
            nodes, cosines = self._walk(self.layers[0], queries[pending], nodes, beam)
            is_match = cosines >= min_cosine
            found[nodes[is_match], np.repeat(pending, is_match.sum(axis=1))] = True
            pending, beam = pending[is_match[:, -1]], 4 * beam
        found[:, pending] = True
        return found.take(self.leaders, axis=0).T

    def _walk(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search one layer and return each query's nearest nodes and cosines, best first."""
        results = np.full((len(queries), beam), _EMPTY_SLOT)
        # Column 0 represents the padding node, which is always marked as visited.
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, 0] = True
        pending, beams, candidates = np.arange(len(queries)), results, entry_points
        while len(pending):
            flat_indices = candidates + (pending * visited.shape[1] + 1)[:, None]
            # _EMPTY_SLOT is larger than any other entry, so the maximum masks out visited nodes.
            new_entries = np.maximum(
                self._entries(queries, candidates),
                visited.take(flat_indices) * _EMPTY_SLOT,
            )
            visited.ravel()[flat_indices] = True
            beams = np.sort(np.hstack((beams, new_entries)))[:, :beam]
            first_unexpanded = np.arange(len(pending)), (beams & 1).argmin(axis=1)
            selected = beams[first_unexpanded]
            beams[first_unexpanded] = selected | 1
            if (done := selected & 1 == 1).any():
                results[pending[done]] = beams[done]
                pending, beams, queries, selected = (
                    v[~done] for v in (pending, beams, queries, selected)
                )
            candidates = links.take(selected.astype(np.int32) >> 1, axis=0)
        return results.astype(np.int32) >> 1, 2 - (results >> 32).astype(np.int32).view(
            np.float32
        )

    def _entries(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Pack nodes into unexpanded beam entries.

        The distance, 2 - cosine, is positive, so its bit pattern preserves the sort order.
        """
        cosines = np.empty((*nodes.shape, 1), np.float32)
        for start in range(0, len(nodes), _LANES):
            chunk = slice(start, start + _LANES)
            cosines[chunk] = (
                self.vectors.take(nodes[chunk], axis=0) @ queries[chunk, :, None]
            )
        distances = (2 - cosines[:, :, 0]).view(np.int32).astype(np.int64)
        return distances << 32 | nodes << 1

    def _insert(self, batch: np.ndarray, crowd_cosine: float) -> None:
        queries = self.vectors[batch]
        nodes = np.full((len(batch), 1), 0 if batch[0] else -1, np.int32)
        beams = []
        for links in reversed(self.layers):
            width = (
                _BUILD_BEAM_WIDTH if batch[0] < len(links) else _BUILD_BEAM_WIDTH // 8
            )
            nodes, cosines = self._walk(links, queries, nodes, width)
            beams.append((links, nodes, cosines))

        # The batch is not in the graph yet, so compare each vector with earlier ones in the batch.
        batch_cosines = np.where(
            np.tri(len(batch), k=-1, dtype=bool), queries @ queries.T, -np.inf
        )
        is_duplicate = cosines[:, 0] >= crowd_cosine
        self.leaders[batch[is_duplicate]] = nodes[is_duplicate, 0]
        batch_cosines[:, is_duplicate] = -np.inf
        for row in np.flatnonzero(
            ~is_duplicate & (batch_cosines.max(axis=1) >= crowd_cosine)
        ):
            if batch_cosines[row].max() >= crowd_cosine:
                self.leaders[batch[row]] = batch[batch_cosines[row].argmax()]
                is_duplicate[row], batch_cosines[:, row] = True, -np.inf

        batch_nodes = np.where(np.isfinite(batch_cosines), batch, -1)
        for links, nodes, cosines in beams:
            if (to_insert := ~is_duplicate & (batch < len(links))).any():
                candidates = (
                    np.hstack((nodes, batch_nodes))[to_insert],
                    np.hstack((cosines, batch_cosines))[to_insert],
                )
                self._connect(
                    links,
                    batch[to_insert],
                    self._diverse(*_select_top_k(*candidates, _BUILD_BEAM_WIDTH)),
                )

    def _diverse(self, nodes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Select neighbours, preferring those no closer to a selected one than to the new node."""
        vectors = self.vectors[nodes]
        occluded = vectors @ vectors.transpose(0, 2, 1) > cosines[:, :, None]
        selected = nodes >= 0
        for rank in range(1, nodes.shape[1]):
            selected[:, rank] &= ~(occluded[:, rank, :rank] & selected[:, :rank]).any(
                axis=1
            )
        return np.take_along_axis(
            nodes, np.argsort(~selected, kind="stable")[:, :DEGREE], axis=1
        )

    def _connect(
        self, links: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add bidirectional links, pruning each node to its ``MAX_LINKS`` nearest neighbours."""
        new_nodes = np.repeat(new_nodes, (neighbours >= 0).sum(axis=1))
        neighbours = neighbours[neighbours >= 0]
        affected = np.unique(neighbours)
        old_links = links[affected]
        sources = np.concatenate(
            (new_nodes, neighbours, np.repeat(affected, (old_links >= 0).sum(axis=1)))
        )
        targets = np.concatenate((neighbours, new_nodes, old_links[old_links >= 0]))
        chunks = np.array_split(
            np.stack((sources, targets)), len(sources) // 4096 + 1, axis=1
        )
        cosines = np.concatenate(
            [np.vecdot(*self.vectors[endpoints]) for endpoints in chunks]
        )
        order = np.argsort(4.0 * sources - cosines)
        ranks = positions_within_rows(np.bincount(sources))
        order = order[ranks < MAX_LINKS]
        ranks = ranks[ranks < MAX_LINKS]
        links[sources[order], ranks] = targets[order]


def _select_top_k(
    nodes: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-cosines, axis=1)[:, :k]
    order += np.arange(len(nodes))[:, None] * nodes.shape[1]
    return nodes.take(order), cosines.take(order)
