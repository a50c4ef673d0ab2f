"""Grammar-based compression of multiple strings with a shared grammar.

Implements Re-Pair (Larsson and Moffat, "Off-line dictionary-based compression", 2000).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np

SEPARATOR = "\0"
FIRST_RULE_CODE_POINT = 0x10000


def re_pair(strings: Sequence[str]) -> tuple[dict[str, str], list[str]]:
    """Replace the most frequent adjacent pair with a new symbol until no pair occurs twice.

    Returns the rules in dependency order and the compressed strings. The input must not contain
    :data:`SEPARATOR` or code points at or above :data:`FIRST_RULE_CODE_POINT`.
    """
    text, rules = SEPARATOR.join(strings), {}
    for symbol in map(chr, count(FIRST_RULE_CODE_POINT)):
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        left, right = code_points[:-1], code_points[1:]
        packed_pairs = (left << 32 | right)[(left > 0) & (right > 0)]
        pairs, counts = np.unique(packed_pairs, return_counts=True)
        if counts.max(initial=0) < 2:
            break
        rules[symbol] = "".join(map(chr, divmod(int(pairs[counts.argmax()]), 1 << 32)))
        text = text.replace(rules[symbol], symbol)
    return rules, text.split(SEPARATOR)
