"""Find similar sets within a block using a signature tree self-join.

Each leaf holds one set's token bitmap, and leaves are ordered by set size. An internal node holds the OR of its
children's bitmaps and their size range. The overlap of two nodes' bitmaps is an upper bound on the overlap of any two
sets below them, so a pair of subtrees is pruned when that bound is too low even for their smallest sets.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(slots=True)
class _Node:
    bitmap: int
    smallest: int
    largest: int
    member: int
    children: tuple["_Node", ...] = ()
    is_connected: bool = True


class _UnionFind:
    """Union-find over set indices. Sets with the same label start in the same component."""

    def __init__(self, labels: Sequence[int]) -> None:
        root_by_label: dict[int, int] = {}
        self._parents = [
            root_by_label.setdefault(label, index) for index, label in enumerate(labels)
        ]

    def find(self, number: int) -> int:
        parents = self._parents
        while parents[number] != number:
            parents[number] = parents[parents[number]]
            number = parents[number]
        return number

    def join(self, one: int, other: int) -> None:
        self._parents[self.find(one)] = self.find(other)

    def hold_both(self, one: _Node, other: _Node) -> bool:
        """Return whether all sets in both subtrees are known to be in the same component."""
        return (
            self.find(one.member) == self.find(other.member)
            and self._holds(one)
            and self._holds(other)
        )

    def _holds(self, node: _Node) -> bool:
        node.is_connected = node.is_connected or self.hold_both(*node.children)
        return node.is_connected


def find_spanning_edges(
    tokens: np.ndarray,
    offsets: np.ndarray,
    sizes: Sequence[int],
    labels: Sequence[int],
    percent: int,
) -> Iterator[tuple[int, int]]:
    """Yield index pairs that form a spanning forest over the sets with at least ``percent`` similarity.

    Set ``i`` has ``sizes[i]`` tokens; ``tokens[offsets[i]:offsets[i + 1]]`` includes every token it may share.
    Sets with equal ``labels`` are treated as already connected. Connected node pairs are pruned along with
    dissimilar ones, so a block of near-duplicates needs one comparison per set.
    """
    leaves = [
        _Node(bitmap, sizes[i], sizes[i], i)
        for i, bitmap in enumerate(_build_bitmaps(tokens, offsets))
    ]
    most_common_label, _ = Counter(labels).most_common(1)[0]
    root = _build_tree(
        sorted(
            leaves,
            key=lambda leaf: (labels[leaf.member] == most_common_label, leaf.smallest),
        )
    )

    components = _UnionFind(labels)
    stack = [(root, root)]
    while stack:
        node_a, node_b = stack.pop()
        if components.hold_both(node_a, node_b) or not _may_link(
            node_a, node_b, percent
        ):
            continue
        if node_a is node_b:
            left, right = node_a.children
            stack += [(left, right), (right, right), (left, left)]
        elif node_a.children or node_b.children:
            stack += [
                (a, b)
                for a in node_a.children or [node_a]
                for b in node_b.children or [node_b]
            ]
        else:
            components.join(node_a.member, node_b.member)
            yield node_a.member, node_b.member


def _build_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> Iterator[int]:
    """Yield one bitmap per set. Each token shared within the block gets its own bit, so the bound is exact for leaves."""
    _, token_indices, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    bit_positions = (np.cumsum(token_counts > 1) * (token_counts > 1))[token_indices]
    for start, end in zip(offsets, offsets[1:]):
        flags = np.zeros(bit_positions[start:end].max(initial=0) + 1, bool)
        flags[bit_positions[start:end]] = True
        yield int.from_bytes(np.packbits(flags[1:]).tobytes(), "little")


def _build_tree(leaves: list[_Node]) -> _Node:
    if len(leaves) == 1:
        return leaves[0]
    left = _build_tree(leaves[: len(leaves) // 2])
    right = _build_tree(leaves[len(leaves) // 2 :])
    min_size = min(left.smallest, right.smallest)
    max_size = max(left.largest, right.largest)
    return _Node(
        left.bitmap | right.bitmap,
        min_size,
        max_size,
        left.member,
        (left, right),
        is_connected=False,
    )


def _may_link(one: _Node, other: _Node, percent: int) -> bool:
    """Check ``overlap / (a + b - overlap) >= percent / 100`` using the maximum possible overlap and minimum set sizes."""
    threshold = percent * (one.smallest + other.smallest)
    if (100 + percent) * min(one.largest, other.largest) < threshold:
        return False
    return (100 + percent) * (one.bitmap & other.bitmap).bit_count() >= threshold
