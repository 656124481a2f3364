"""Similarity join over a bounded block of shingle sets, using dual signature tree traversal.

Each set has a bitmap of its shingles. A tree node stores the bitwise OR of the bitmaps in its
subtree and bounds on their set sizes. These give an upper bound on the overlap of any two sets
under a pair of nodes, and node pairs that cannot reach the similarity threshold are pruned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa

from duebook.llm.shingles import ShingleSimilarity

_MAX_LEAF_SETS = 32
# Bitmaps use one bit per distinct shingle, capped at this multiple of the mean shingle list length.
_BITS_PER_SHINGLE = 16


@dataclass(frozen=True, eq=False)
class SignatureNode:
    """A tree node covering a group of sets, identified by their indices in the block.

    Attributes:
        smallest: The minimum full set size, including omitted shingles.
        largest: The maximum number of shingles listed for a set.
        hidden: The maximum number of shingles in a set that are masked by bit collisions.
    """

    members: np.ndarray
    bitmap: np.ndarray
    smallest: int
    largest: int
    hidden: int
    children: tuple[SignatureNode, ...]


class ShingleBlock:
    """Shingle sets with their full `sizes`. `shingles` may omit shingles unique to one set."""

    def __init__(
        self, shingles: pa.ListArray, sizes: np.ndarray, similarity: ShingleSimilarity
    ) -> None:
        self._shingles = shingles
        self._sizes = sizes
        self._similarity = similarity
        self._listed = shingles.value_lengths().to_numpy().astype(np.int64)
        encoded = shingles.flatten().dictionary_encode()
        required_bits = min(
            len(encoded.dictionary), _BITS_PER_SHINGLE * len(encoded) // len(shingles)
        )
        bits = np.zeros((len(shingles), 64 * (required_bits // 64 + 1)), bool)
        set_indices = np.repeat(np.arange(len(shingles)), self._listed)
        bits[set_indices, encoded.indices.to_numpy() % bits.shape[1]] = True
        self._bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        self._hidden = self._listed - _count_bits(self._bitmaps)
        self._is_folded = len(encoded.dictionary) > bits.shape[1]

    def tree(self, members: np.ndarray) -> SignatureNode:
        """Build a tree over the given sets, sorted by bitmap to keep similar sets together."""
        sort_keys = [bitmap.tobytes() for bitmap in self._bitmaps[members]]
        return self._node(
            members[sorted(range(len(members)), key=sort_keys.__getitem__)]
        )

    def pairs(
        self, left: SignatureNode, right: SignatureNode
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each matching pair of sets once, one from each tree, with its overlap."""
        for left_leaf, right_leaf in self.leaf_pairs(left, right):
            for left_idx, right_idx, common_bits in self._candidates(
                left_leaf, right_leaf
            ):
                if overlap := self._linking_overlap(left_idx, right_idx, common_bits):
                    yield left_idx, right_idx, overlap

    def components(
        self, left: SignatureNode, right: SignatureNode, labels: np.ndarray
    ) -> np.ndarray:
        """Return the minimum label in each set's connected component.

        Sets are connected by matching `pairs` and by equal labels. Sets already in the same
        component are not compared, so a near-duplicate cluster needs far fewer comparisons than it
        has edges.
        """
        labels = labels.copy()

        def in_same_component(
            left_node: SignatureNode, right_node: SignatureNode
        ) -> bool:
            return not np.ptp(labels[np.append(left_node.members, right_node.members)])

        for left_leaf, right_leaf in self.leaf_pairs(
            left, right, skip=in_same_component
        ):
            labels_differ = (
                labels[left_leaf.members, None] != labels[right_leaf.members]
            )
            for left_idx, right_idx, common_bits in self._candidates(
                left_leaf, right_leaf, labels_differ
            ):
                min_label, max_label = sorted((labels[left_idx], labels[right_idx]))
                if min_label != max_label and self._linking_overlap(
                    left_idx, right_idx, common_bits
                ):
                    labels[labels == max_label] = min_label
        return labels

    def leaf_pairs(
        self,
        left: SignatureNode,
        right: SignatureNode,
        skip: Callable[[SignatureNode, SignatureNode], bool] | None = None,
    ) -> Iterator[tuple[SignatureNode, SignatureNode]]:
        """Yield leaf pairs that may contain a match. Pass the same tree twice for a self-join."""
        stack = [(left, right)]
        while stack:
            left_node, right_node = stack.pop()
            if not self._may_link(left_node, right_node) or (
                skip and skip(left_node, right_node)
            ):
                continue
            if not left_node.children and not right_node.children:
                yield left_node, right_node
            elif left_node is right_node:
                stack.extend(combinations_with_replacement(left_node.children, 2))
            else:
                stack.extend(
                    product(
                        left_node.children or [left_node],
                        right_node.children or [right_node],
                    )
                )

    def _node(self, members: np.ndarray) -> SignatureNode:
        halves = np.array_split(members, 2) if len(members) > _MAX_LEAF_SETS else ()
        children = tuple(map(self._node, halves))
        bitmaps = [child.bitmap for child in children] or self._bitmaps[members]
        return SignatureNode(
            members,
            np.bitwise_or.reduce(bitmaps),
            self._sizes[members].min(),
            self._listed[members].max(),
            self._hidden[members].max(),
            children,
        )

    def _may_link(self, left: SignatureNode, right: SignatureNode) -> bool:
        bitmap_bound = _count_bits(left.bitmap & right.bitmap) + min(
            left.hidden, right.hidden
        )
        max_overlap = min(bitmap_bound, left.largest, right.largest)
        sizes = (left.smallest, right.smallest)
        similarity = self._similarity
        return similarity.links(max_overlap, *sizes) and similarity.could_link(
            max_overlap, max(sizes)
        )

    def _candidates(
        self, left: SignatureNode, right: SignatureNode, mask: np.ndarray | bool = True
    ) -> Iterator[tuple[int, int, int]]:
        """Return set pairs from two leaves that pass the bitmap filter, with shared bit counts."""
        left_indices = left.members[:, None]
        right_indices = right.members
        common_bits = _count_bits(
            self._bitmaps[left_indices] & self._bitmaps[right_indices]
        )
        max_overlap = common_bits + np.minimum(
            self._hidden[left_indices], self._hidden[right_indices]
        )
        is_candidate = mask & self._similarity.links(
            max_overlap, self._sizes[left_indices], self._sizes[right_indices]
        )
        rows, columns = np.nonzero(
            np.triu(is_candidate, 1) if left is right else is_candidate
        )
        return zip(
            left.members[rows], right_indices[columns], common_bits[rows, columns]
        )

    def _linking_overlap(self, left_idx: int, right_idx: int, common_bits: int) -> int:
        """Return the exact overlap of two sets if they meet the similarity threshold, else 0."""
        overlap = common_bits
        if self._is_folded:
            sets = (
                self._shingles[idx].values.to_numpy() for idx in (left_idx, right_idx)
            )
            overlap = len(np.intersect1d(*sets, assume_unique=True))
        return overlap * self._similarity.links(
            overlap, self._sizes[left_idx], self._sizes[right_idx]
        )


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, dtype=np.int64)
