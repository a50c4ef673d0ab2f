"""Keyed permutations of numbers and strings, implemented as column expressions.

These are Feistel networks with halves of arbitrary size (Bellare, Ristenpart, Rogaway and Stegers,
"Format-preserving encryption", 2009), so they cover the domain exactly and need no cycle walking.
The round function is SHA-256 of the key, a tweak, the round number and the other half.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.llm.frames import let

N_ROUNDS = 10
# Inclusive bounds of each range within which characters are substituted: digits, Latin,
# accented Latin, Greek, Cyrillic, Hebrew, Arabic, Devanagari, Thai, kana, Han and Hangul.
ALPHABETS = (
    *("09", "AZ", "az", "ÀÖ", "ØÞ", "àö", "øþ", "ΑΡ", "ΣΩ", "αρ", "σω", "АЯ", "ая"),
    *(
        "\u05d0\u05ea",
        "\u0621\u063a",
        "\u0641\u064a",
        "अह",
        "กฮ",
        "ぁゖ",
        "ァヺ",
        "一龥",
        "가힣",
    ),
)


class FeistelCipher:
    """Format-preserving cipher that encrypts with ``key``, or decrypts if ``inverse`` is set."""

    def __init__(self, key: str, inverse: bool = False) -> None:
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key.encode()).hexdigest()
        self._rounds = list(range(N_ROUNDS))[:: -1 if inverse else 1]
        self._sign = -1 if inverse else 1

    def pair(self, halves: Column, moduli: Column, tweak: Column) -> Column:
        """Permute an array of two numbers, each below its modulus. Moduli may be up to 10^15."""

        def apply_round(state: Column, number: Column) -> Column:
            offset = self._draw(tweak, number, state[1 - number % 2])
            new_half = F.pmod(
                state[number % 2] + self._sign * offset, moduli[number % 2]
            )
            return F.when(number % 2 == 0, F.array(new_half, state[1])).otherwise(
                F.array(state[0], new_half)
            )

        return F.aggregate(F.lit(self._rounds), halves.cast("array<long>"), apply_round)

    def number(self, value: Column, high: Column, low: Column, tweak: Column) -> Column:
        """Permute an integer within the range ``[0, high * low)``."""
        halves = F.array(F.floor(value / low), value % low)
        return let(
            self.pair(halves, F.array(high, low), tweak), lambda x: x[0] * low + x[1]
        )

    def digits(self, digits: Column, tweak: Column) -> Column:
        """Permute a string of 2 to 30 decimal digits, preserving its length."""

        def permute(digits: Column) -> Column:
            left_width = (F.length(digits) / 2).cast("int")
            widths = F.array(left_width, F.length(digits) - left_width)
            halves = F.array(F.left(digits, widths[0]), F.right(digits, widths[1]))
            moduli = F.transform(
                widths, lambda width: F.pow(F.lit(10), width).cast("long")
            )
            permuted = self.pair(
                halves, moduli, F.concat_ws(":", tweak, F.length(digits))
            )
            return F.concat_ws("", F.zip_with(permuted, widths, _zero_pad))

        return let(digits, permute)

    def characters(self, text: Column, tweak: Column) -> Column:
        """Permute a string, keeping each character within its range in :data:`ALPHABETS`.

        The halves are the characters at even and odd indices. The round function ignores case.
        """

        def apply_round(chars: Column, number: Column) -> Column:
            other_half = F.concat_ws(
                "", F.filter(chars, lambda _, index: index % 2 != number % 2)
            )

            def shift_half(seed: Column) -> Column:
                def shift_char(char: Column, index: Column) -> Column:
                    rotated = _rotate(
                        char, self._sign * self._draw(tweak, number, seed, index)
                    )
                    return F.when(index % 2 == number % 2, rotated).otherwise(char)

                return F.transform(chars, shift_char)

            return let(F.sha2(F.lower(other_half), 256), shift_half)

        chars = F.split(text, "").cast("array<string>")
        return F.concat_ws("", F.aggregate(F.lit(self._rounds), chars, apply_round))

    def _draw(self, *inputs: Column) -> Column:
        """Derive a 60-bit pseudorandom integer from the key and the inputs."""
        digest = F.sha2(F.concat_ws("|", F.lit(self._key), *inputs), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _zero_pad(number: Column, width: Column) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _rotate(char: Column, offset: Column) -> Column:
    def rotate_in_range(bounds: Column) -> Column:
        code_point = (
            F.pmod(F.ascii(char) - bounds[0] + offset, bounds[1] - bounds[0] + 1)
            + bounds[0]
        )
        return F.decode(F.unhex(F.lpad(F.hex(code_point), 4, "0")), "UTF-16BE")

    ranges_sql = ", ".join(
        f"array({ord(first)}, {ord(last)})" for first, last in ALPHABETS
    )
    matching_ranges = F.filter(
        F.expr(f"array({ranges_sql})"),
        lambda bounds: F.ascii(char).between(bounds[0], bounds[1]),
    )
    return F.coalesce(F.get(F.transform(matching_ranges, rotate_in_range), 0), char)
