"""Integer flags and recoding.

Flags have three states throughout the library: 1 (match), 0 (a record exists, but no match) and
null (no record).
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, terms)


def product(factors: Iterable[Column]) -> Column:
    """Return the row-wise product of the columns."""
    return reduce(operator.mul, factors)


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN from ``(condition, value)`` pairs; ``otherwise`` can be chained onto it."""
    (condition, value), *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(condition, value))


def literal_map(mapping: Mapping[object, object]) -> Column:
    """Build a map literal from a small mapping. Looking up a missing key returns null."""
    return F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry))


def level_map(codes_by_level: Mapping[int, Iterable[object]]) -> Column:
    """Invert ``codes_by_level`` into a map literal from code to level."""
    return literal_map(
        {code: level for level, codes in codes_by_level.items() for code in codes}
    )
