"""An adaptive radix tree over byte strings (Leis, Kemper and Neumann, 2013).

Each node branches on one byte, and its child container grows through capacities of 4, 16, 48 and 256. Paths are
compressed: a node covers all bytes up to the next branch or the end of a key, and reads them from a key that passes
through it. The tree therefore has fewer than two nodes per key, regardless of key length.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass


class Children4:
    """Parallel arrays of sorted bytes and child nodes, with linear search."""

    __slots__ = ("labels", "nodes")
    capacity = 4

    def __init__(self) -> None:
        self.labels, self.nodes = bytearray(), []

    def find(self, byte: int) -> RadixNode | None:
        index = self.labels.find(byte)
        return None if index < 0 else self.nodes[index]

    def add(self, byte: int, node: RadixNode) -> None:
        index = bisect_left(self.labels, byte)
        self.labels.insert(index, byte)
        self.nodes.insert(index, node)

    def items(self) -> list[tuple[int, RadixNode]]:
        return list(zip(self.labels, self.nodes))


class Children16(Children4):
    """Parallel arrays of sorted bytes and child nodes, with binary search."""

    __slots__ = ()
    capacity = 16

    def find(self, byte: int) -> RadixNode | None:
        index = bisect_left(self.labels, byte)
        return (
            self.nodes[index]
            if index < len(self.labels) and self.labels[index] == byte
            else None
        )


class Children48:
    """A lookup table from each byte to the 1-based index of its child."""

    __slots__ = ("nodes", "places")
    capacity = 48

    def __init__(self) -> None:
        self.places, self.nodes = bytearray(256), []

    def find(self, byte: int) -> RadixNode | None:
        return self.nodes[self.places[byte] - 1] if self.places[byte] else None

    def add(self, byte: int, node: RadixNode) -> None:
        self.nodes.append(node)
        self.places[byte] = len(self.nodes)

    def items(self) -> list[tuple[int, RadixNode]]:
        return [
            (byte, self.nodes[index - 1])
            for byte, index in enumerate(self.places)
            if index
        ]


class Children256:
    """An array of child nodes indexed directly by byte."""

    __slots__ = ("nodes",)

    def __init__(self) -> None:
        self.nodes: list[RadixNode | None] = [None] * 256

    def find(self, byte: int) -> RadixNode | None:
        return self.nodes[byte]

    def add(self, byte: int, node: RadixNode) -> None:
        self.nodes[byte] = node

    def items(self) -> list[tuple[int, RadixNode]]:
        return [(byte, node) for byte, node in enumerate(self.nodes) if node]


_LARGER = {Children4: Children16, Children16: Children48, Children48: Children256}


@dataclass(slots=True, eq=False)
class RadixNode:
    """A node for the first `end` bytes of the key at index `through`. `ending` indexes the key that ends here, if any."""

    through: int
    end: int
    ending: int | None = None
    children: Children4 | Children48 | Children256 | None = None

    def attach(self, byte: int, child: RadixNode) -> None:
        """Add a child, first growing the container to the next size if it is full."""
        children = self.children or Children4()
        if type(children) in _LARGER and len(children.nodes) == children.capacity:
            children, old_children = _LARGER[type(children)](), children
            for item in old_children.items():
                children.add(*item)
        children.add(byte, child)
        self.children = children


class RadixTree:
    """A set of keys, indexed in insertion order. One key may be a prefix of another."""

    def __init__(self) -> None:
        self.keys: list[bytes] = []
        self.root: RadixNode | None = None

    def insert(self, key: bytes) -> None:
        leaf = RadixNode(len(self.keys), len(key), ending=len(self.keys))
        self.keys.append(key)
        node, depth = self.root or leaf, 0
        self.root = node
        while node is not leaf:
            path = self.keys[node.through]
            depth = _find_first_mismatch(key, path, depth, min(node.end, len(key)))
            if depth < node.end:
                suffix_node = RadixNode(
                    node.through, node.end, node.ending, node.children
                )
                node.end, node.ending, node.children = depth, None, None
                node.attach(path[depth], suffix_node)
            if depth == len(key):
                node.ending = leaf.ending
                return
            child = node.children and node.children.find(key[depth])
            if not child:
                node.attach(key[depth], child := leaf)
            node = child

    def aligned_prefixes(self, width: int) -> Iterator[tuple[int, int, int | None]]:
        """Yield each distinct prefix whose length is a multiple of `width`, in lexicographic order (parents first).

        Each item holds the prefix length in units of `width`, the index of a key with that prefix, and the index of the
        key equal to it or None. Branches between aligned depths yield nothing, and a compressed path yields every
        aligned depth that it covers.
        """
        stack = [(self.root, 0)] if self.root else []
        while stack:
            node, start = stack.pop()
            for depth in range(start + -start % width, node.end + 1, width):
                yield depth // width, node.through, (
                    node.ending if depth == node.end else None
                )
            if node.children:
                stack += [
                    (child, node.end + 1)
                    for _, child in reversed(node.children.items())
                ]


def _find_first_mismatch(left: bytes, right: bytes, start: int, end: int) -> int:
    """Return the first index in [start, end) at which the two keys differ, or `end` if there is none."""
    differing_bits = int.from_bytes(left[start:end], "big") ^ int.from_bytes(
        right[start:end], "big"
    )
    return end - (differing_bits.bit_length() + 7) // 8
