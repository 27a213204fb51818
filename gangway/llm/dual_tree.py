"""Exact top-k inner product search over sparse, non-negative integer vectors with dual trees (Ram and Gray, 2012).

Items and documents each form a tree whose nodes store the element-wise maximum of their descendants. The inner product
of two nodes is an upper bound on every score between their leaves, and is the exact score for two leaves. If the bound
is below the lowest k-th best score among the node's items, all of those pairs are pruned at once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from gangway.llm.batches import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    find_run_starts,
)

ITEM_FANOUT = 4
DOCUMENT_FANOUT = 4


@dataclass(frozen=True)
class Vectors:
    """Non-empty sparse vectors in CSR format. ``offsets`` delimits each vector's ``terms`` and ``values``."""

    terms: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The number of terms in each vector."""
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> "Vectors":
        """Return the vectors at ``indices``, in the given order."""
        sizes = self.sizes[indices]
        entries = ranges(self.offsets[indices], sizes)
        return Vectors(
            self.terms[entries], self.values[entries], sizes_to_offsets(sizes)
        )

    def clustered(self, term_rarity: np.ndarray) -> np.ndarray:
        """Return an order that keeps bounds tight: by most common term, which separates languages, then by size."""
        return np.lexsort(
            (
                self.sizes,
                np.minimum.reduceat(term_rarity[self.terms], self.offsets[:-1]),
            )
        )

    def maxima(self, fanout: int) -> "Vectors":
        """Return the element-wise maximum of each group of ``fanout`` consecutive vectors."""
        packed_keys = sizes_to_segment_ids(self.sizes) // fanout << 32 | self.terms
        order = np.argsort(packed_keys)
        starts = find_run_starts(packed_keys[order])
        packed_keys = packed_keys[order[starts]]
        values = np.maximum.reduceat(self.values[order], starts)
        return Vectors(
            packed_keys & 0xFFFFFFFF,
            values,
            np.append(find_run_starts(packed_keys >> 32), len(packed_keys)),
        )


class DocumentTree:
    """A tree over a batch of documents. Each level, leaves first, is a term-by-node matrix of the batch's terms."""

    def __init__(self, documents: Vectors, vocabulary_size: int) -> None:
        is_present = np.zeros(vocabulary_size, bool)
        is_present[documents.terms] = True
        # Terms absent from the batch all map to the first row, which stays zero.
        self.rows = np.cumsum(is_present) * is_present
        num_rows = self.rows.max() + 1
        row_ids = self.rows[documents.terms]
        node_ids = sizes_to_segment_ids(documents.sizes)
        self.levels: list[np.ndarray] = []
        while not self.levels or self.levels[-1].shape[1] > 1:
            level = np.zeros((num_rows, node_ids[-1] + 1), documents.values.dtype)
            np.maximum.at(
                level.ravel(), row_ids * level.shape[1] + node_ids, documents.values
            )
            self.levels.append(level)
            node_ids = node_ids // DOCUMENT_FANOUT

    def bounds(
        self, level: int, nodes: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the inner product of a sparse vector with each of ``nodes``."""
        matrix = self.levels[level]
        return np.einsum(
            "t,tn->n",
            weights,
            matrix.ravel().take(self.rows[terms, None] * matrix.shape[1] + nodes),
        )

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the children of ``nodes`` in the level below."""
        child_ids = (
            DOCUMENT_FANOUT * nodes[:, None] + np.arange(DOCUMENT_FANOUT)
        ).ravel()
        return child_ids[child_ids < self.levels[level - 1].shape[1]]


class ItemTree:
    """A tree over the query items. Each level, leaves first, stores its nodes as sparse vectors."""

    def __init__(self, items: Vectors) -> None:
        self.levels = [items]
        while len(self.levels[-1]) > 1:
            self.levels.append(self.levels[-1].maxima(ITEM_FANOUT))

    def search(
        self, documents: DocumentTree, thresholds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each item with all documents that score at least its floor, and their scores. Floors must be positive."""
        min_thresholds = [thresholds]
        for _ in self.levels[1:]:
            min_thresholds.append(
                np.minimum.reduceat(
                    min_thresholds[-1],
                    np.arange(0, len(min_thresholds[-1]), ITEM_FANOUT),
                )
            )
        stack = [
            (len(self.levels) - 1, 0, len(documents.levels) - 1, np.zeros(1, np.int64))
        ]
        while stack:
            item_level, item_node, doc_level, doc_nodes = stack.pop()
            vectors = self.levels[item_level]
            entries = slice(vectors.offsets[item_node], vectors.offsets[item_node + 1])
            upper_bounds = documents.bounds(
                doc_level, doc_nodes, vectors.terms[entries], vectors.values[entries]
            )
            is_candidate = upper_bounds >= min_thresholds[item_level][item_node]
            if not len(doc_nodes := doc_nodes[is_candidate]):
                continue
            # Multi-item nodes are expensive to multiply, so split them while the document groups are still large.
            if item_level and doc_level <= item_level + 2:
                children = range(
                    ITEM_FANOUT * item_node,
                    min(
                        ITEM_FANOUT * (item_node + 1), len(self.levels[item_level - 1])
                    ),
                )
                stack += [
                    (item_level - 1, child, doc_level, doc_nodes) for child in children
                ]
            elif doc_level:
                stack.append(
                    (
                        item_level,
                        item_node,
                        doc_level - 1,
                        documents.children(doc_level, doc_nodes),
                    )
                )
            else:
                yield item_node, doc_nodes, upper_bounds[is_candidate]
