"""Wrapper induction: infer union-free regular expressions over the tokens of a host's pages.

Each page starts as its own wrapper. Aligning two wrappers generalises them at each mismatch
(Crescenzi, Mecca and Merialdo, "RoadRunner", 2001): differing text becomes a slot, elements with
differing counts become a repeated group, and elements missing from one side become optional. Token
streams are balanced, so an expression mirrors the element tree. It is aligned level by level,
without recursion, to support pages of any depth.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter, deque
from collections.abc import Callable, Generator, Iterable
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import groupby
from operator import add

from cohortkit.llm.html_tokens import CLOSE, OPEN, Token

SLOT, GROUP = "#text", "#group"
# On a mismatch, an element with more occurrences than this is always treated as repeated.
MANY_THRESHOLD = 16


@dataclass(eq=False)
class Node:
    """A wrapper tree node: an element with children, a text node, or a repeated group.

    A text node retains its ``text``, or a checksum of it, while it is identical on all pages;
    otherwise it becomes a slot. Counts are totals over the pages aligned so far.
    """

    label: str
    text: str | int | None = None
    n_chars: int = 0
    link_chars: int = 0
    n_pages: int = 1
    optional: bool = False
    children: list[Node] = field(default_factory=list)

    def members(self) -> list[Node]:
        """Return a group's children, or ``[self]`` for any other node."""
        return self.children if self.label == GROUP else [self]

    def by_level(self) -> list[Node]:
        """Return all nodes of this subtree in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes += node.children
        return nodes

    def __str__(self) -> str:
        inner = " ".join(map(str, self.children))
        if self.label == GROUP:
            return f"({inner}){'*' if self.optional else '+'}"
        if self.label == SLOT:
            return ("#slot" if self.text is None else "#fixed") + "?" * self.optional
        return f"<{self.label} {inner}>" + "?" * self.optional


def parse(tokens: Iterable[Token]) -> Node:
    """Parse a page's tokens into a wrapper that matches exactly that page."""
    stack = [Node("page.")]
    for kind, value, link_chars in tokens:
        if kind == OPEN:
            stack.append(Node(value))
        elif kind != CLOSE:
            stack[-1].children.append(Node(SLOT, value, len(value), link_chars))
        elif (element := stack.pop()).children:
            # Disambiguate anonymous divs by the tag of their first child.
            if element.label == "div.":
                element.label += "/" + element.children[0].label.partition(".")[0]
            stack[-1].children.append(element)
    return stack[0]


def dumps(wrapper: Node) -> str:
    """Serialize a wrapper as a breadth-first JSON list of nodes, replacing text with checksums."""

    def to_record(node: Node) -> list:
        checksum = (
            zlib.crc32(node.text.encode()) if isinstance(node.text, str) else node.text
        )
        counts = node.n_chars, node.link_chars, node.n_pages, int(node.optional)
        return [node.label, checksum, *counts, len(node.children)]

    return json.dumps(list(map(to_record, wrapper.by_level())), separators=(",", ":"))


def loads(serialized: str) -> Node:
    """Deserialize a wrapper produced by :func:`dumps`."""
    records = json.loads(serialized)
    nodes = [Node(*record[:-1]) for record in records]
    offset = 1
    for node, record in zip(nodes, records):
        node.children = nodes[offset : offset + record[-1]]
        offset += record[-1]
    return nodes[0]


def generalise(wrapper: Node, other: Node) -> Node:
    """Generalise ``wrapper`` to also match everything ``other`` matches. Mutates both inputs."""
    alignment = _Alignment()
    alignment.merge(wrapper, other, add)
    while alignment.pending:
        node, other_node, merge_counts = alignment.pending.popleft()
        node.children = alignment.align(
            node.children, other_node.children, merge_counts
        )
    return wrapper


def prune(wrapper: Node, max_nodes: int) -> Node:
    """Prune to ``max_nodes`` by dropping the nodes seen on the fewest pages, deepest first."""
    nodes = wrapper.by_level()
    if len(nodes) > max_nodes:
        ranked = sorted(nodes, key=lambda node: -max(x.n_pages for x in node.members()))
        top_nodes = set(ranked[:max_nodes])
        for node in reversed(nodes):
            node.children = [
                child
                for child in node.children
                if child in top_nodes and child.members()
            ]
    return wrapper


def match(page: Node, wrapper: Node, node_map: dict[Node, Node]) -> bool:
    """Return whether a page matches a wrapper, mapping page to wrapper nodes in ``node_map``."""
    stack = [_match_content(page, wrapper, node_map)]
    matched = None
    while stack:
        try:
            stack.append(_match_content(*stack[-1].send(matched), node_map))
            matched = None
        except StopIteration as stop:
            stack.pop()
            matched = stop.value
    return matched


def _match_content(
    page: Node, wrapper: Node, node_map: dict[Node, Node]
) -> Generator[tuple[Node, Node], bool, bool]:
    """Match one level, yielding (child, candidate) pairs and receiving whether each matched."""
    node_map[page] = wrapper
    items, position = wrapper.children, 0
    for child in page.children:
        while position < len(items):
            item = items[position]
            candidate = next(
                (node for node in item.members() if node.label == child.label), None
            )
            position += candidate is None or item.label != GROUP
            if candidate is not None and (yield child, candidate):
                break
            position += candidate is not None and item.label == GROUP
        else:
            return False
    return True


class _Alignment:
    """Merges nodes eagerly and defers aligning their children to the FIFO queue ``pending``."""

    def __init__(self) -> None:
        self.pending: deque[tuple[Node, Node, Callable]] = deque()

    def merge(
        self, node: Node, other: Node, merge_counts: Callable[[int, int], int]
    ) -> Node:
        if node.text != other.text:
            node.text = None
        node.n_chars += other.n_chars
        node.link_chars += other.link_chars
        node.n_pages = merge_counts(node.n_pages, other.n_pages)
        node.optional |= other.optional
        if node.label == GROUP:
            node.children = self._one_turn(node.children + other.children, merge_counts)
        elif node.label != SLOT:
            self.pending.append((node, other, merge_counts))
        return node

    def align(
        self, left: list[Node], right: list[Node], merge_counts: Callable
    ) -> list[Node]:
        if _outline(left) == _outline(right):
            return [self.merge(a, b, merge_counts) for a, b in zip(left, right)]
        groups = _find_repeating_labels(left, right)
        (left, left_keys), (right, right_keys) = self._fold(left, groups), self._fold(
            right, groups
        )
        aligned = []
        for opcode, i1, i2, j1, j2 in SequenceMatcher(
            None, left_keys, right_keys, False
        ).get_opcodes():
            if opcode == "equal":
                aligned += [
                    self.merge(*pair, merge_counts)
                    for pair in zip(left[i1:i2], right[j1:j2])
                ]
                continue
            for node in left[i1:i2] + right[j1:j2]:
                node.optional = True
                aligned.append(node)
        return aligned

    def _fold(
        self, nodes: list[Node], groups: dict[str, str]
    ) -> tuple[list[Node], list[str]]:
        """Collapse each group's run of nodes into a group node; return nodes and alignment keys."""
        collapsed, keys = [], []
        for group_key, run in groupby(
            nodes, lambda item: groups.get(item.members()[0].label)
        ):
            run = list(run)
            if group_key is not None:
                pattern = self._one_turn(
                    [node for item in run for node in item.members()], max
                )
                run = [
                    Node(GROUP, optional=all(x.optional for x in run), children=pattern)
                ]
            collapsed += run
            keys += [group_key or item.label for item in run]
        return collapsed, keys

    def _one_turn(self, nodes: list[Node], merge_counts: Callable) -> list[Node]:
        """Merge ``nodes`` into one repetition, marking all optional if the labels are aperiodic."""
        nodes_by_label: dict[str, Node] = {}
        for node in nodes:
            existing = nodes_by_label.get(node.label)
            nodes_by_label[node.label] = (
                self.merge(existing, node, merge_counts) if existing else node
            )
        if [node.label for node in nodes] != list(nodes_by_label) * (
            len(nodes) // len(nodes_by_label)
        ):
            for node in nodes_by_label.values():
                node.optional = True
        return list(nodes_by_label.values())


def _outline(nodes: list[Node]) -> list:
    return [
        _outline(node.children) if node.label == GROUP else node.label for node in nodes
    ]


def _find_repeating_labels(*sides: list[Node]) -> dict[str, str]:
    """Map each label in a repeated group to the label that identifies that group.

    A group is seeded by a label whose count differs between the sides, then expanded to include
    everything between its first and last occurrence on either side.
    """
    labels = [
        [[node.label for node in item.members()] for item in side] for side in sides
    ]
    left_counts, right_counts = (
        Counter(label for item in side for label in item) for side in labels
    )
    seeds = [
        item.children[0].label for side in sides for item in side if item.label == GROUP
    ]
    seeds += [
        x
        for x, n in (left_counts | right_counts).items()
        if n > MANY_THRESHOLD or n > 1 and left_counts[x] != right_counts[x]
    ]
    groups: dict[str, str] = {}
    for seed in seeds:
        if seed in groups:
            continue
        members, prev_size = {seed}, 0
        while len(members) > prev_size:
            prev_size = len(members)
            members.update(
                [x for x in groups if any(groups.get(y) == groups[x] for y in members)]
            )
            for side in labels:
                if indices := [
                    i for i, item in enumerate(side) if not members.isdisjoint(item)
                ]:
                    members.update(*side[indices[0] : indices[-1] + 1])
        groups |= dict.fromkeys(members, seed)
    return groups
