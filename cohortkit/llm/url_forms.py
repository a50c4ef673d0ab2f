"""Column expressions for URL normalization."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.llm.frames import let
from cohortkit.operators.reshape import make_struct

# Captures the host (group 1), path (group 2) and query (group 3). Skips scheme, userinfo and port.
URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)(?:\?([^#\s]*))?"
)
# These characters stay percent-encoded, because decoding them would change how a URL is parsed.
DELIMITERS = "%/?&# "

# Punycode alphabet and parameters (RFC 3492), and the maximum length of a hostname label.
PUNYCODE_DIGITS = ascii_lowercase + digits
BASE = 36
T_MIN = 1
T_MAX = 26
SKEW = 38
DAMP = 700
INITIAL_BIAS = 72
INITIAL_N = 128
MAX_LABEL_LENGTH = 63
# Upper bound on the digits in an encoded delta, for labels up to MAX_LABEL_LENGTH.
MAX_DIGITS = 9


def extract_host(url: Column) -> Column:
    """Return the lowercased host. The scheme is optional, and malformed URLs never raise."""
    return F.lower(F.regexp_extract(url, URL_PATTERN, 1))


def normalize_url(url: Column) -> Column:
    """Parse a URL into a struct of host ``labels``, path ``segments`` and query ``parameters``.

    Percent-escapes are decoded, labels are converted to ASCII, dot segments are resolved, and
    parameters are deduplicated and sorted. Empty elements are dropped.
    """

    def split_non_empty(text: Column, separator: str) -> Column:
        return F.array_remove(F.split(text, separator), "")

    path, query = (F.regexp_extract(url, URL_PATTERN, group) for group in (2, 3))
    return make_struct(
        labels=F.transform(
            split_non_empty(F.lower(_percent_decode(extract_host(url))), r"\."),
            _to_ascii_label,
        ),
        segments=let(
            F.transform(split_non_empty(path, "/"), _percent_decode),
            _remove_dot_segments,
        ),
        parameters=F.sort_array(
            F.array_distinct(F.transform(split_non_empty(query, "&"), _percent_decode))
        ),
    )


def _percent_decode(text: Column) -> Column:
    def escape_char(value: Column, char: str) -> Column:
        return F.replace(value, F.lit(char), F.lit(f"%{ord(char):02X}"))

    decoded = F.coalesce(F.try_url_decode(escape_char(text, "+")), text)
    return F.when(
        text.rlike(f"[{DELIMITERS}]"), reduce(escape_char, DELIMITERS, decoded)
    ).otherwise(text)


def _remove_dot_segments(segments: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(path, segment))

    filtered = F.array_remove(segments, ".")
    resolved = F.aggregate(filtered, F.array().cast("array<string>"), apply_segment)
    return F.when(F.array_contains(segments, ".."), resolved).otherwise(filtered)


def _to_ascii_label(label: Column) -> Column:
    """Punycode-encode a non-ASCII label, unless it is longer than ``MAX_LABEL_LENGTH``.

    Non-ASCII characters are encoded in code point order, each as a delta from the previous one.
    """

    def encode_punycode(code_points: Column) -> Column:
        def build_insertion(code_point: Column, position: Column) -> Column:
            preceding = F.filter(
                F.slice(code_points, 1, position), lambda x: x <= code_point
            )
            return make_struct(point=code_point, index=F.size(preceding))

        def encode_insertion(state: Column, insertion: Column) -> Column:
            size = state["size"] + 1
            delta = (
                (insertion["point"] - state["point"]) * size
                + insertion["index"]
                - state["index"]
            )
            damping = F.when(state["size"] == n_basic, DAMP).otherwise(2)
            return make_struct(
                text=F.concat(state["text"], _encode_delta(delta, state["bias"])),
                point=insertion["point"],
                index=insertion["index"] + 1,
                size=size,
                bias=_adapt_bias(_floor_divide(delta, damping), size),
            )

        basic_chars = F.regexp_replace(label, r"\P{ASCII}", "")
        n_basic = F.length(basic_chars)
        prefix = F.concat(
            F.lit("xn--"), basic_chars, F.when(basic_chars != "", "-").otherwise("")
        )
        initial_state = make_struct(
            text=prefix, point=INITIAL_N, index=0, size=n_basic, bias=INITIAL_BIAS
        )
        insertions = F.filter(
            F.transform(code_points, build_insertion), lambda x: x["point"] >= INITIAL_N
        )
        return F.aggregate(F.sort_array(insertions), initial_state, encode_insertion)[
            "text"
        ]

    needs_encoding = label.rlike(r"\P{ASCII}") & (F.length(label) <= MAX_LABEL_LENGTH)
    code_points = F.transform(F.split(label, ""), lambda char: F.ascii(char))
    return F.when(needs_encoding, let(code_points, encode_punycode)).otherwise(label)


def _encode_delta(delta: Column, bias: Column) -> Column:
    def append_digit(state: Column, position: Column) -> Column:
        remaining = state["rest"]
        threshold = F.least(
            F.greatest(BASE * position - bias, F.lit(T_MIN)), F.lit(T_MAX)
        )
        excess = F.when(remaining >= threshold, remaining - threshold)
        digit = F.coalesce(threshold + excess % (BASE - threshold), remaining)
        encoded = F.concat_ws(
            "", state["text"], F.substring(F.lit(PUNYCODE_DIGITS), digit + 1, 1)
        )
        return make_struct(text=encoded, rest=_floor_divide(excess, BASE - threshold))

    positions = F.sequence(F.lit(1), F.lit(MAX_DIGITS))
    return F.aggregate(positions, make_struct(text="", rest=delta), append_digit)[
        "text"
    ]


def _adapt_bias(delta: Column, n_points: Column) -> Column:
    def scale_down(state: Column, _: Column) -> Column:
        scaled = make_struct(
            delta=_floor_divide(state["delta"], BASE - T_MIN), bias=state["bias"] + BASE
        )
        return F.when(state["delta"] > (BASE - T_MIN) * T_MAX // 2, scaled).otherwise(
            state
        )

    def finish(state: Column) -> Column:
        return state["bias"] + _floor_divide(
            BASE * state["delta"], state["delta"] + SKEW
        )

    initial_state = make_struct(delta=delta + _floor_divide(delta, n_points), bias=0)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_DIGITS)), initial_state, scale_down, finish
    )


def _floor_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.floor(dividend / divisor).cast("int")
