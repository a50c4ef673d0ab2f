"""Constant-time longest common extension (LCE) queries using suffix trees.

Trees are built online (Ukkonen, "On-line construction of suffix trees", 1995). The longest common
prefix of two suffixes is the string depth of their lowest common ancestor (LCA), which is the
shallowest node an Euler tour visits between their leaves (Bender and Farach-Colton, "The LCA
problem revisited", 2000).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np

# Sentinel appended to every sequence. Sorts before all other symbols.
TERMINATOR = -1


class SuffixForest:
    """Suffix trees for one or more sequences of non-negative integers, sharing one Euler tour.

    Positions index into the concatenated sequences, each followed by :data:`TERMINATOR`. Internal
    nodes are numbered from 0, and node 0 is the parent of every tree's root. The leaf for the
    suffix at ``i`` is ``~i``, and ``visits[i]`` is that leaf's visit time in the tour. With
    ``in_order``, visit times follow the lexicographic order of each sequence's suffixes.
    """

    def __init__(
        self, sequences: Sequence[Sequence[int]], in_order: bool = True
    ) -> None:
        tour, self.visits = _compute_euler_tour(
            *_build_suffix_trees(sequences), in_order
        )
        max_length = max(map(len, sequences)) + 1
        self._least = _build_sparse_table(
            tour.astype(np.min_scalar_type(max_length)), 2 * max_length
        )

    def common_extension(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions in the same sequence."""
        first_time = self.visits[first]
        second_time = self.visits[second]
        start = np.minimum(first_time, second_time)
        end = np.maximum(first_time, second_time)
        level = np.frexp(end - start)[1] - 1
        depths = np.minimum(
            self._least[level, start], self._least[level, end - (1 << level)]
        )
        return depths.astype(np.int64)


def _build_suffix_trees(
    sequences: Sequence[Sequence[int]],
) -> tuple[list[dict[int, int]], list[int]]:
    """Return each internal node's children, keyed by first symbol, and its string depth.

    Edge labels are not stored. An internal node's path label is read from the text at
    ``starts[node]``, and a leaf's from the start of its suffix.
    """
    children = [{}]
    depths = [0]
    starts = [0]
    suffix_links = [0]
    text = []
    for sequence_idx, symbols in enumerate(sequences):
        root = node = children[0][sequence_idx] = len(children)
        root_edges, suffix = {}, len(text)
        for column, value in (
            (children, root_edges),
            (depths, 0),
            (starts, 0),
            (suffix_links, root),
        ):
            column.append(value)
        text += [*symbols, TERMINATOR]
        for position, symbol in enumerate(text[suffix:], suffix):
            unlinked_node = 0
            while suffix < position:
                edges = children[node]
                edge_symbol = text[suffix + depths[node]]
                child = edges.get(edge_symbol)
                if child is None:
                    edges[edge_symbol], parent = ~suffix, node
                else:
                    match_length = position - suffix
                    if child > 0 and depths[child] <= match_length:
                        node = child
                        continue
                    expected = text[
                        (starts[child] if child > 0 else ~child) + match_length
                    ]
                    if expected == symbol:
                        if unlinked_node:
                            suffix_links[unlinked_node] = node
                        break
                    edges[edge_symbol] = parent = len(children)
                    children.append({expected: child, symbol: ~suffix})
                    depths.append(match_length)
                    starts.append(suffix)
                    suffix_links.append(root)
                if unlinked_node:
                    suffix_links[unlinked_node] = parent
                unlinked_node = 0 if parent == node else parent
                suffix += 1
                node = suffix_links[node]
            else:
                # The last suffix is just the current symbol, so it attaches to the root.
                if symbol not in root_edges:
                    root_edges[symbol] = ~suffix
                    suffix += 1
    return children, depths


def _compute_euler_tour(
    children: list[dict[int, int]], depths: list[int], in_order: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent's string depth at each downward step of the tour, and leaf visit times.

    Upward steps are omitted, since the next downward step starts where they end. A node is visited
    after its parent and its preceding siblings' subtrees, so only internal nodes need a loop.
    """
    n_internal = len(children)
    n_descendants = list(map(len, children))
    string_depths = np.array(depths)
    edge_parents = np.repeat(
        np.arange(n_internal), n_children := np.array(n_descendants)
    )
    edge_children = np.fromiter(
        chain.from_iterable(map(dict.values, children)), np.int64, len(edge_parents)
    )
    if in_order:
        symbols = np.fromiter(
            chain.from_iterable(children), np.int64, len(edge_parents)
        )
        edge_children = edge_children[
            np.argsort(edge_parents * (symbols.max() + 2) + symbols, kind="stable")
        ]
    # Leaf ids are negative, so they index from the end of these arrays.
    parent_of, subtree_size, visit_time = np.ones((3, len(edge_children) + 1), np.int64)
    parent_of[edge_children] = edge_parents
    top_down_order = np.argsort(string_depths, kind="stable")[1:]
    nodes = top_down_order.tolist()
    parents = parent_of[top_down_order].tolist()
    for node, parent in zip(reversed(nodes), reversed(parents)):
        n_descendants[parent] += n_descendants[node]
    subtree_size[:n_internal] += n_descendants

    prefix_sums = np.cumsum(child_sizes := subtree_size[edge_children]) - child_sizes
    visit_time[edge_children] = relative_times = (
        1 + prefix_sums - prefix_sums[np.cumsum(n_children) - n_children][edge_parents]
    )
    internal_times = [0, *visit_time[1:n_internal].tolist()]
    for node, parent in zip(nodes, parents):
        internal_times[node] += internal_times[parent]
    visit_time[edge_children] = child_times = (
        relative_times + np.array(internal_times)[edge_parents]
    )
    tour = np.empty_like(edge_children)
    tour[child_times - 1] = string_depths[edge_parents]
    return tour, visit_time[: n_internal - 1 : -1].copy()


def _build_sparse_table(values: np.ndarray, max_width: int) -> np.ndarray:
    """Build a sparse table for range minimum queries.

    ``table[k, i]`` is the minimum of ``values[i : i + 2**k]``, and is only valid if that range is
    within bounds.
    """
    table = np.empty(
        (min(len(values), max_width).bit_length(), len(values)), values.dtype
    )
    table[0] = values
    for level, prev_row in enumerate(table[:-1]):
        half = 1 << level
        np.minimum(prev_row[:-half], prev_row[half:], out=table[level + 1, :-half])
    return table
