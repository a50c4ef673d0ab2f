"""Replace personal numbers, dates and email addresses with format-preserving pseudonyms.

Candidates are matched by regex and then validated. A keyed permutation over all valid values of the
PII type produces a pseudonym that is also valid and has the same length. Equal values therefore
stay equal across documents regardless of punctuation, distinct values stay distinct, and no lookup
table is stored or shuffled. Anyone with the key can reverse the mapping. Names, street addresses
and credentials are not covered.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.flags import case_when
from cohortkit.llm.feistel import FeistelCipher
from cohortkit.llm.frames import let
from cohortkit.operators.reshape import make_struct, stack_structs

# The range 1900 to 2099 has 73,049 days, factored here for the Feistel cipher.
MIN_DATE = date(1900, 1, 1)
DAY_FACTORS = (17, 4297)
DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "yyyy-MM-dd",
    r"\d{4}/\d\d/\d\d": "yyyy/MM/dd",
    r"\d\d\.\d\d\.\d{4}": "dd.MM.yyyy",
}
# A slash-separated date ending in the year can be parsed month-first or day-first.
SLASHED_DATE = r"\d\d/\d\d/\d{4}"
MONTH_FIRST = "MM/dd/yyyy"
DAY_FIRST = "dd/MM/yyyy"
# About 60% of days fall after the 12th, so the chance that every attempt fails is about 10^-26.
MAX_TRIES = 64
# Smallest value and number of values for IP address octets with one, two and three digits.
OCTET_RANGE_STARTS = [0, 10, 100]
OCTET_RANGE_SIZES = [10, 90, 156]

# A match must not start or end inside a word or a longer dotted number.
LEFT_BOUNDARY = r"(?=[0-9+(A-Z])(?<![0-9A-Za-z])(?<!\d\.)"
RIGHT_BOUNDARY = r"(?![0-9A-SU-Za-z]|T(?!\d)|\.\d)"
# Characters allowed in numeric PII, and a window size that exceeds the longest possible match.
NUMBER_CHAR_PATTERN = r"[0-9A-Z+()./ -]"
SCAN_WINDOW_CHARS = 48


class PiiType(NamedTuple):
    """A PII type with its regex, pseudonymisation function and validator."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]
    is_valid: Callable[[Column], Column] = F.isnotnull


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _interleave(segments: Column, replacements: Column) -> Column:
    return F.concat_ws(
        "", F.zip_with(segments, replacements, lambda a, b: F.concat_ws("", a, b))
    )


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in ``value`` with ``digits``, preserving all other characters."""
    return _interleave(F.split(value, "[0-9]"), F.split(digits, ""))


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an email address, preserving its top-level domain."""
    tld = F.substring_index(value, ".", -1)
    prefix = F.left(value, F.length(value) - F.length(tld))
    return F.concat(cipher.characters(prefix, F.lit("email")), tld)


def _is_valid_card(value: Column) -> Column:
    return _luhn_sum(_extract_digits(value)) % 10 == 0


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a card number, keeping its network prefix and recomputing the Luhn digit."""

    def append_check_digit(payload: Column) -> Column:
        return F.concat(
            payload,
            F.pmod(-_luhn_sum(F.concat(payload, F.lit("0"))), 10).cast("string"),
        )

    network, account = (
        F.regexp_extract(_extract_digits(value), "^(2?.)(.*).$", group)
        for group in (1, 2)
    )
    payload = F.concat(
        network, cipher.digits(account, F.concat(F.lit("card"), network))
    )
    return _replace_digits(value, let(payload, append_check_digit))


def _iban_check_digits(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        shifted = remainder * F.when(char <= "9", 10).otherwise(100)
        return (shifted + F.conv(char, 36, 10).cast("int")) % 97

    rotated = F.regexp_replace(F.replace(iban, F.lit(" ")), r"^(..)..(.*)$", "$2$1")
    remainder = F.aggregate(
        F.split(F.concat(rotated, F.lit("00")), ""), F.lit(0), update_remainder
    )
    return F.format_string("%02d", 98 - remainder)


def _is_valid_iban(value: Column) -> Column:
    has_valid_checksum = _iban_check_digits(value) == F.substring(value, 3, 2)
    return has_valid_checksum & F.length(_extract_digits(value)).between(4, 32)


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IBAN, keeping its country code and letters and recomputing the checksum."""

    def build_iban(account: Column) -> Column:
        provisional_iban = _replace_digits(value, F.concat(F.lit("00"), account))
        return _replace_digits(
            value, F.concat(_iban_check_digits(provisional_iban), account)
        )

    return let(
        cipher.digits(F.substr(_extract_digits(value), F.lit(3)), F.lit("iban")),
        build_iban,
    )


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Map an SSN to another valid one: area 001 to 899 except 666, non-zero group and serial."""

    def format_ssn(rank: Column) -> Column:
        area = F.floor(rank / (99 * 9999)) + 1
        parts = (
            area + (area >= 666).cast("int"),
            F.floor(rank / 9999) % 99 + 1,
            rank % 9999 + 1,
        )
        return _replace_digits(value, F.format_string("%03d%02d%04d", *parts))

    area, group, serial = (
        F.split(value, "[ -]")[index].cast("long") for index in range(3)
    )
    rank = ((area - 1 - (area > 666).cast("int")) * 99 + group - 1) * 9999 + serial - 1
    return let(
        cipher.number(rank, F.lit(898 * 99), F.lit(9999), F.lit("ssn")), format_ssn
    )


def _pseudonymise_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a phone number.

    North American (NANP) area and exchange codes in the assigned range, 200 and above, stay in that
    range. Other numbers keep their first two digits.
    """

    def permute_nanp(parts: Column) -> Column:
        cutoffs = F.lit([200, 2_000_000])
        starts = F.zip_with(
            parts, cutoffs, lambda part, cutoff: cutoff * (part >= cutoff).cast("int")
        )
        sizes = F.zip_with(starts, cutoffs, lambda start, cutoff: cutoff + 3 * start)
        permuted = cipher.pair(
            F.zip_with(parts, starts, lambda a, b: a - b), sizes, F.lit("phone")
        )
        new_parts = F.zip_with(permuted, starts, lambda a, b: a + b)
        return let(
            new_parts, lambda pair: F.format_string("%03d%07d", pair[0], pair[1])
        )

    digits = _extract_digits(value)
    parts = F.array(F.substring(digits, -10, 3), F.substring(digits, -7, 7)).cast(
        "array<int>"
    )
    nanp = F.concat(F.left(digits, F.length(digits) - 10), let(parts, permute_nanp))
    prefix = F.left(digits, F.lit(2))
    international = F.concat(prefix, cipher.digits(F.substr(digits, F.lit(3)), prefix))
    return _replace_digits(
        value, F.when(value.rlike(r"^\+[2-9]"), international).otherwise(nanp)
    )


def _pseudonymise_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""

    def permute_octets(octets: Column) -> Column:
        starts = [
            F.lit(OCTET_RANGE_STARTS)[F.length(octets[index]) - 1] for index in range(4)
        ]
        sizes = [
            F.lit(OCTET_RANGE_SIZES)[F.length(octets[index]) - 1] for index in range(4)
        ]
        ranks = [octets[index].cast("int") - starts[index] for index in range(4)]

        def format_address(halves: Column) -> Column:
            first, third = (
                F.floor(halves[half] / sizes[2 * half + 1]) for half in (0, 1)
            )
            new_ranks = (first, halves[0] % sizes[1], third, halves[1] % sizes[3])
            return F.concat_ws(
                ".", *(start + offset for start, offset in zip(starts, new_ranks))
            )

        halves = F.array(ranks[0] * sizes[1] + ranks[1], ranks[2] * sizes[3] + ranks[3])
        half_sizes = F.array(sizes[0] * sizes[1], sizes[2] * sizes[3])
        return let(
            cipher.pair(halves, half_sizes, F.regexp_replace(value, r"\d", "9")),
            format_address,
        )

    return let(F.split(value, r"\."), permute_octets)


def _build_date_pii_type(
    formats: Mapping[str, str], first_of_month: int = 1
) -> PiiType:
    """Build a PII type for dates from 1900 to 2099, given a mapping of regex to date format.

    A date maps to the same pseudonym in every format. The exception is a format that is recognised
    only for days of the month from ``first_of_month`` on, which uses cycle walking: the permutation
    is reapplied until the result falls on such a day.
    """

    def dispatch_on_format(value: Column, convert: Callable[[str], Column]) -> Column:
        return case_when(
            (value.rlike(regex), convert(fmt)) for regex, fmt in formats.items()
        )

    def to_day_offset(value: Column) -> Column:
        return F.datediff(
            dispatch_on_format(value, partial(_parse_date, value)), F.lit(MIN_DATE)
        )

    def pseudonymise_date(value: Column, cipher: FeistelCipher) -> Column:
        def cycle_walk(offset: Column, attempt: Column) -> Column:
            is_done = (attempt > 1) & (
                F.day(F.date_add(F.lit(MIN_DATE), offset)) >= first_of_month
            )
            permuted = cipher.number(
                offset, *map(F.lit, DAY_FACTORS), F.lit("date")
            ).cast("int")
            return F.when(is_done, offset).otherwise(permuted)

        def format_offset(offset: Column) -> Column:
            return dispatch_on_format(
                value, partial(_format_date, F.date_add(F.lit(MIN_DATE), offset))
            )

        attempts = F.sequence(F.lit(1), F.lit(MAX_TRIES))
        return F.aggregate(attempts, to_day_offset(value), cycle_walk, format_offset)

    def is_valid(value: Column) -> Column:
        return to_day_offset(value).between(0, DAY_FACTORS[0] * DAY_FACTORS[1] - 1)

    return PiiType("date", "|".join(formats), pseudonymise_date, is_valid)


def _parse_date(value: Column, layout: str) -> Column:
    parts = (
        F.substring(value, layout.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "dd")
    )
    return F.concat_ws("-", *parts).try_cast("date")


def _format_date(day: Column, layout: str) -> Column:
    """Format a date without ``date_format``, which casts to a session-time-zone timestamp."""
    template = (
        layout.replace("dd", "%3$02d").replace("MM", "%2$02d").replace("yyyy", "%1$04d")
    )
    return F.format_string(template, F.year(day), F.month(day), F.day(day))


OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
LOCAL_PART_CHAR_PATTERN = r"[\p{L}\p{M}0-9._%+-]"
CARD_PREFIX_PATTERN = r"(?:2[2-7]|[3-6]\d)"
EMAIL_PATTERN = rf"(?<!{LOCAL_PART_CHAR_PATTERN}){LOCAL_PART_CHAR_PATTERN}++@(?:[\p{{L}}\p{{M}}0-9-]++\.){{1,20}}\p{{L}}{{2,}}+"
IBAN_PATTERN = r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"
CARD_PATTERN = rf"{CARD_PREFIX_PATTERN}(?:\d{{11,17}}|\d\d(?:[ -]\d{{4}}){{3}})|3\d{{3}}[ -]\d{{6}}[ -]\d{{4,5}}"
SSN_PATTERN = r"(?!000|666|9)\d{3}(?:-(?!00)\d\d-| (?!00)\d\d )(?!0000)\d{4}"
PHONE_PATTERN = (
    r"(?:\+?1[ .-]?)?(?:(?:\(\d{3}\) ?|\d{3}[.-])\d{3}|[2-9]\d\d [2-9]\d\d)[ .-]\d{4}"
    r"|\+1 ?\d{3} ?\d{3}[ -]?\d{4}"
    r"|\+[2-9](?:[ ()-]{0,2}\d){7,14}"
)
PII_TYPE_NAMES = ("email", "iban", "card", "ssn", "date", "ip_address", "phone")


def build_numeric_pii_types(day_first: bool) -> list[PiiType]:
    """Return the numeric PII types in match priority order."""
    preferred, fallback = (
        (DAY_FIRST, MONTH_FIRST) if day_first else (MONTH_FIRST, DAY_FIRST)
    )
    return [
        PiiType("iban", IBAN_PATTERN, _pseudonymise_iban, _is_valid_iban),
        PiiType("card", CARD_PATTERN, _pseudonymise_card, _is_valid_card),
        PiiType("ssn", SSN_PATTERN, _pseudonymise_ssn),
        _build_date_pii_type({**DATE_FORMATS, SLASHED_DATE: preferred}),
        _build_date_pii_type({SLASHED_DATE: fallback}, first_of_month=13),
        PiiType(
            "ip_address",
            rf"{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}",
            _pseudonymise_ip_address,
        ),
        PiiType("phone", PHONE_PATTERN, _pseudonymise_phone),
    ]


def pseudonymise_text(
    text: Column,
    key: str,
    kinds: Collection[str] = PII_TYPE_NAMES,
    inverse: bool = False,
    day_first: bool = False,
) -> Column:
    """Return a struct of the pseudonymised ``text`` and the PII types replaced (``kinds``).

    The query plan contains a digest of the key, so protect plans and event logs like the key
    itself. ``inverse`` restores the original values; it can miss a pseudonym only if that forms
    another valid number with adjacent digits. ``day_first`` controls how an ambiguous date such as
    05/06/2020 is parsed. A date that is valid only in the other order is still replaced.
    """
    cipher = FeistelCipher(key, inverse)
    if unknown := set(kinds) - set(PII_TYPE_NAMES):
        raise ValueError(f"unknown kinds {sorted(unknown)}")
    numeric_types = [
        pii_type
        for pii_type in build_numeric_pii_types(day_first)
        if pii_type.name in kinds
    ]
    # Match from a candidate start through all following number characters, since candidates can
    # overlap only within such a span.
    span_pattern = (
        f"{_number_start_pattern(numeric_types)}{NUMBER_CHAR_PATTERN}++[a-z]?"
    )
    passes = (
        [("[0-9]", span_pattern, partial(_replace_numbers, numeric_types, cipher))]
        if numeric_types
        else []
    )
    passes += (
        [("@", EMAIL_PATTERN, partial(_replace_email, cipher))]
        if "email" in kinds
        else []
    )
    result = make_struct(text=text, kinds=F.array().cast("array<string>"))
    for pass_args in passes[:: -1 if inverse else 1]:
        result = let(result, partial(_replace_matches, *pass_args))
    return result


def pseudonymise(
    docs: DataFrame,
    key: str,
    kinds: Collection[str] = PII_TYPE_NAMES,
    day_first: bool = False,
) -> DataFrame:
    """Return ``doc_id``, the pseudonymised ``text`` and replacement counts for each input row.

    The counts are ``n_replaced`` and one column per PII type, such as ``n_email``. Text without
    valid PII, including null or empty text, is unchanged, and long text is scanned in full. When
    valid numbers overlap, the leftmost-longest match is used. Invalid candidates and email
    addresses do not suppress other matches. Duplicate rows and null ids get no special handling,
    and empty input produces empty output.
    """
    result = pseudonymise_text(docs["text"], key, kinds, day_first=day_first)
    n_replaced = F.size("kinds").cast("long")
    counts = [
        (n_replaced - F.size(F.array_remove("kinds", kind))).alias(f"n_{kind}")
        for kind in kinds
    ]
    pseudonymised_df = stack_structs(docs, ["doc_id"], [result])
    return pseudonymised_df.select(
        "doc_id", "text", n_replaced.alias("n_replaced"), *counts
    )


def _replace_matches(
    sign: str, pattern: str, replace: Callable[[Column], Column], old: Column
) -> Column:
    """Replace each match of ``pattern`` in ``old``, a struct of ``text`` and ``kinds``.

    ``sign`` is a cheap prefilter regex: text that does not match it is skipped.
    """

    def apply_replacements(replacements: Column) -> Column:
        text = _interleave(F.split(old["text"], pattern), replacements["text"])
        kinds = F.concat(old["kinds"], F.flatten(replacements["kinds"]))
        return F.when(
            F.array_size(replacements) > 0, make_struct(text=text, kinds=kinds)
        ).otherwise(old)

    matches = F.when(
        old["text"].rlike(sign), F.regexp_extract_all(old["text"], F.lit(pattern), 0)
    )
    return let(F.transform(matches, lambda match: replace(match)), apply_replacements)


def _replace_email(cipher: FeistelCipher, address: Column) -> Column:
    """Replace an email address. One entirely in an unsupported script is kept and not counted."""

    def build_result(pseudonym: Column) -> Column:
        return make_struct(
            text=pseudonym,
            kinds=F.array_compact(F.array(F.when(pseudonym != address, "email"))),
        )

    return let(_pseudonymise_email(address, cipher), build_result)


def _number_start_pattern(kinds: Sequence[PiiType]) -> str:
    return f"{LEFT_BOUNDARY}(?=(?:{'|'.join(pii_type.pattern for pii_type in kinds)}){RIGHT_BOUNDARY})"


def _replace_numbers(
    kinds: Sequence[PiiType], cipher: FeistelCipher, stretch: Column
) -> Column:
    """Scan the candidate start positions in ``stretch`` in order and replace each valid number."""

    def find_longest_match(window: Column) -> Column:
        def classify_prefix(length: Column) -> Column:
            value = F.left(window, length)
            conditions = (
                value.rlike(f"^(?:{x.pattern})$") & x.is_valid(value) for x in kinds
            )
            at_boundary = F.substr(window, length + 1).rlike(f"^{RIGHT_BOUNDARY}")
            return make_struct(
                kind=F.when(at_boundary, case_when(zip(conditions, count()))),
                value=value,
            )

        candidates = F.transform(
            F.sequence(F.length(window), F.lit(1)), classify_prefix
        )
        return F.get(
            F.filter(candidates, lambda candidate: candidate["kind"].isNotNull()), 0
        )

    def pseudonymise_match(match: Column) -> Column:
        return case_when(
            (
                match["kind"] == index,
                make_struct(kind=x.name, text=x.pseudonym(match["value"], cipher)),
            )
            for index, x in enumerate(kinds)
        )

    def process_segment(state: Column, segment: Column) -> Column:
        def update_state(replacement: Column) -> Column:
            n_consumed = F.coalesce(F.length(replacement["text"]), state["ahead"])
            return make_struct(
                text=F.concat_ws(
                    "",
                    state["text"],
                    replacement["text"],
                    F.substr(segment["own"], n_consumed + 1),
                ),
                kinds=F.concat(
                    state["kinds"], F.array_compact(F.array(replacement["kind"]))
                ),
                ahead=F.greatest(n_consumed - F.length(segment["own"]), F.lit(0)),
            )

        match = F.when(state["ahead"] == 0, find_longest_match(segment["window"]))
        return let(let(match, pseudonymise_match), update_state)

    # Each pseudonym is emitted whole; ``ahead`` counts the characters it covers in later segments.
    segment_pattern = F.lit(
        rf"(?=(.{{1,{SCAN_WINDOW_CHARS}}})).(?:(?!{_number_start_pattern(kinds)}).)*+"
    )
    segment_texts, windows = (
        F.regexp_extract_all(stretch, segment_pattern, group) for group in (0, 1)
    )
    segments = F.zip_with(
        segment_texts,
        windows,
        lambda text, window: make_struct(own=text, window=window),
    )
    initial_state = make_struct(text="", kinds=F.array().cast("array<string>"), ahead=0)
    return F.aggregate(
        segments,
        initial_state,
        process_segment,
        lambda state: state.dropFields("ahead"),
    )
