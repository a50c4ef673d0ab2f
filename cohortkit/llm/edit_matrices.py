"""Minimum-cost repair of a conversation's role order, using min-plus matrix products.

A four-state automaton accepts the role sequences ``(s?(ua)+)?``. The *transfer matrix* of a row
sequence maps each (start state, end state) pair to the minimum edit cost and the corresponding
audit (edit script), stored as a rope. Concatenating sequences multiplies their matrices, so each
grammar rule needs only one product, regardless of how often it is used.

Ties are broken by the lexicographically smallest audit. This can be decided per rule: given two
audits of the same rows, one is a prefix of the other only if it has fewer insertions, in which
case it is also cheaper.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, groupby

from cohortkit.llm.re_pair import re_pair

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
FINAL_STATES = (START, AFTER_ASSISTANT)
# Indexed by state: the initial of the expected role, and the state after that turn.
EXPECTED_ROLE = "uuau"
NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)

# A row is encoded as its role's initial, or "o" for any other role, in uppercase if truncated.
# Blank and duplicate rows have dedicated symbols, regardless of role.
ROLE_SYMBOLS = "sua"
OTHER_ROLE = "o"
BLANK = "_"
DUPLICATE = "="
SYMBOLS = "suaoSUAO_="

LEAF_LETTERS = 64
# Sequences are split into chunks; each grammar covers about GRAMMAR_SYMBOLS of distinct chunks.
PIECE_SYMBOLS = 1 << 10
GRAMMAR_SYMBOLS = 1 << 15

Rope = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Rope]]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit, plus the penalty for retaining a truncated row. Keeping a row is free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError("every edit must cost something")


def compute_transfer_matrices(
    sequences: Iterable[str], costs: EditCosts
) -> dict[str, Matrix]:
    """Compute the transfer matrix of each distinct symbol sequence, using shared grammars."""
    chunks_by_seq = {
        seq: [seq[i : i + PIECE_SYMBOLS] for i in range(0, len(seq), PIECE_SYMBOLS)]
        for seq in set(sequences)
    }
    distinct_chunks = sorted(
        {chunk for chunks in chunks_by_seq.values() for chunk in chunks}
    )
    terminals = {symbol: build_row_matrix(symbol, costs) for symbol in SYMBOLS}
    end_offsets = dict(zip(distinct_chunks, accumulate(map(len, distinct_chunks))))
    chunk_matrices = {}
    for _, group in groupby(
        distinct_chunks, lambda chunk: end_offsets[chunk] // GRAMMAR_SYMBOLS
    ):
        batch, symbol_matrices = list(group), dict(terminals)
        rules, compressed = re_pair(batch)
        for symbol, (left, right) in rules.items():
            symbol_matrices[symbol] = multiply(
                symbol_matrices[left], symbol_matrices[right]
            )
        for chunk, symbols in zip(batch, compressed):
            chunk_matrices[chunk] = _multiply_matrices(
                [symbol_matrices[symbol] for symbol in symbols]
            )
    return {
        seq: _multiply_matrices([chunk_matrices[chunk] for chunk in chunks])
        for seq, chunks in chunks_by_seq.items()
    }


def find_min_cost_repair(
    matrices: Iterable[Matrix], costs: EditCosts
) -> tuple[int, str]:
    """Return a conversation's minimum repair cost and audit, given its parts' matrices in order."""
    initial = {(START, START): (0, "")}
    final = {(state, START): (0, "") for state in FINAL_STATES}
    cost, audit = _multiply_matrices(
        [initial, *matrices, _insertion_matrix(costs), final]
    )[START, START]
    return cost, rope_to_string(audit)


def build_row_matrix(symbol: str, costs: EditCosts) -> Matrix:
    """Build the transfer matrix for one row: optional insertions followed by the row's own edit."""
    edits: Matrix = {(state, state): (costs.delete, "D") for state in STATES}
    if symbol not in (BLANK, DUPLICATE):
        role = symbol.lower()
        penalty = costs.truncated * symbol.isupper()
        keep_edit = (penalty, "K")
        rerole_edit = (penalty + costs.rerole, "R")
        for state in STATES:
            edits[state, NEXT_STATE[state]] = (
                keep_edit if role == EXPECTED_ROLE[state] else rerole_edit
            )
        if role == "s":
            edits[START, AFTER_SYSTEM] = keep_edit
    return multiply(_insertion_matrix(costs), edits)


def multiply(first: Matrix, second: Matrix) -> Matrix:
    """Return the min-plus product of two matrices. Missing entries have infinite cost."""
    product: Matrix = {}
    for (start, middle), (cost, audit) in first.items():
        for end in STATES:
            if second_entry := second.get((middle, end)):
                total = cost + second_entry[0]
                best = product.get((start, end))
                if best is None or total <= best[0]:
                    rope = _concat_ropes(audit, second_entry[1])
                    if (
                        best is None
                        or total < best[0]
                        or _rope_less_than(rope, best[1])
                    ):
                        product[start, end] = total, rope
    return product


def replay_edits(symbols: str, audit: str) -> list[str]:
    """Apply an audit and return one string per input row, with one letter per output row.

    ``K`` is an unchanged row, ``U`` and ``A`` are rows with a reassigned role, and ``u`` and ``a``
    are inserted rows. Trailing insertions are attributed to the last row.
    """
    outcomes = [""] * len(symbols)
    row_index = 0
    state = START
    for edit in audit:
        if edit != "D":
            letter = {
                "K": "K",
                "R": EXPECTED_ROLE[state].upper(),
                "I": EXPECTED_ROLE[state],
            }[edit]
            outcomes[min(row_index, len(symbols) - 1)] += letter
            state = (
                AFTER_SYSTEM
                if edit == "K" and symbols[row_index] in "sS"
                else NEXT_STATE[state]
            )
        row_index += edit != "I"
    return outcomes


def rope_to_string(rope: Rope) -> str:
    """Flatten a rope into a string."""
    return "".join(_iter_leaves(rope))


def _multiply_matrices(matrices: Sequence[Matrix]) -> Matrix:
    """Multiply by divide and conquer, which keeps ropes shallow and most comparisons short."""
    mid = len(matrices) // 2
    return (
        multiply(_multiply_matrices(matrices[:mid]), _multiply_matrices(matrices[mid:]))
        if mid
        else matrices[0]
    )


def _insertion_matrix(costs: EditCosts) -> Matrix:
    """Build the matrix for inserting up to two rows. A third reaches the same state as the first."""
    matrix: Matrix = {}
    for state in STATES:
        next_state = NEXT_STATE[state]
        for n, end in enumerate((state, next_state, NEXT_STATE[next_state])):
            matrix.setdefault((state, end), (n * costs.insert, n * "I"))
    return matrix


def _concat_ropes(left: Rope, right: Rope) -> Rope:
    if (
        isinstance(left, str)
        and isinstance(right, str)
        and len(left) + len(right) <= LEAF_LETTERS
    ):
        return left + right
    return left, right


def _iter_leaves(rope: Rope) -> Iterator[str]:
    stack = [rope]
    while stack:
        if isinstance(node := stack.pop(), str):
            yield node
        else:
            stack += reversed(node)


def _rope_less_than(left: Rope, right: Rope) -> bool:
    """Compare two equal-cost audits lexicographically, stopping at the first difference."""
    if isinstance(left, str) and isinstance(right, str):
        return left < right
    char_iters = (chain.from_iterable(_iter_leaves(rope)) for rope in (left, right))
    return next((a < b for a, b in zip(*char_iters) if a != b), False)
