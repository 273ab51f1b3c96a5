"""A compressed trie over the bytes of whole texts (Morrison, 1968)."""

from collections.abc import Iterator


class _Node:
    """A node for the first `depth` bytes of `text`. A terminal node stores its texts' `rows` and their smallest id."""

    __slots__ = ("children", "depth", "first_id", "rows", "text")

    def __init__(self, text: bytes, depth: int):
        self.text, self.depth = text, depth
        self.children: dict[int, _Node] = {}
        self.rows: list[int] = []
        self.first_id: int | None = None


class RadixTrie:
    """Stores each distinct text once. Edges are substrings of the texts, so there are at most two nodes per text."""

    def __init__(self) -> None:
        self._root = _Node(b"", 0)
        self.size = 0

    def insert(self, text: bytes, doc_id: int | None) -> None:
        """Insert the next row; rows are numbered from 0."""
        node = self._root
        while node.depth < len(text):
            next_byte = text[node.depth]
            child = node.children.get(next_byte)
            if child is None:
                child = node.children[next_byte] = _Node(text, len(text))
            elif not text.startswith(child.text[node.depth : child.depth], node.depth):
                split_node = _Node(
                    text,
                    _first_difference(
                        text, child.text, node.depth, min(child.depth, len(text))
                    ),
                )
                split_node.children[child.text[split_node.depth]] = child
                child = node.children[next_byte] = split_node
            node = child
        node.rows.append(self.size)
        self.size += 1
        if doc_id is not None and (node.first_id is None or doc_id < node.first_id):
            node.first_id = doc_id

    def terminals(self) -> Iterator[tuple[list[int], int | None]]:
        """Yield the row numbers and smallest id of each distinct text. The id is None if none of its rows has one."""
        stack = [self._root]
        while stack:
            node = stack.pop()
            stack.extend(node.children.values())
            if node.rows:
                yield node.rows, node.first_id


def _first_difference(a: bytes, b: bytes, start: int, end: int) -> int:
    """Return the first index from `start` where the texts differ, or `end`. Galloping search skips long equal runs."""
    stride = 1
    while start < end:
        stop = min(start + stride, end)
        if a[start:stop] == b[start:stop]:
            start, stride = stop, 2 * stride
        elif stop == start + 1:
            break
        else:
            stride = (stop - start) // 2
    return start
