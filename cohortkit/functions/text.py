"""Expressions for raw agency codes and free text, which may be padded, mixed-case or malformed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One to nine digits, so that the value always fits in an int; surrounding spaces are allowed.
INTEGER_PATTERN = r"\A *[0-9]{1,9} *\z"


def text_key(text: Column | str) -> Column:
    """Normalise text for comparison: apply Unicode lowercasing and trim trailing spaces."""
    return F.lower(F.rtrim(text))


def code_in(code: Column | str, codes: Iterable[str]) -> Column:
    """Check whether a code is in ``codes``, ignoring case and trailing spaces. Null stays null."""
    keys = [value.rstrip(" ").lower() for value in codes]
    has_letters = not all(key.isdigit() for key in keys)
    return (text_key(code) if has_letters else F.rtrim(code)).isin(keys)


def try_parse_int(col_name: str) -> Column:
    """Parse a string column as an unsigned integer, returning null for any other value."""
    text = F.col(col_name)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
