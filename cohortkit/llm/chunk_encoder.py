"""Tokenize a chunk of text and report the token boundaries where chunks can be spliced.

Supported tokenizers normalize locally, pre-tokenize into words with a regex that has no lookbehind,
and run BPE within each word. This has two consequences:

1. Whitespace after other text always starts a word, so the spans between those positions encode
   independently, and each distinct span only needs to be encoded once.
2. Suppose two chunks overlap and the left one is encoded correctly. If both start a word at the
   same offset, the right chunk is tokenized exactly like the full text from that offset on. The
   offset must be stable: farther from both chunk edges than any lookahead or special token can
   reach, and not at a position where normalization merges or splits characters.
"""

from __future__ import annotations

import json
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate
from string import punctuation

from tokenizers import Tokenizer

from cohortkit.llm.arrays import BoundedCache

# Characters with the Unicode White_Space property.
WHITESPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPAN_PATTERN = re.compile(f"[{WHITESPACE}]*+[^{WHITESPACE}]+|[{WHITESPACE}]+")
# Letters followed by the end of the span or by ASCII punctuation, which also starts special tokens.
PLAIN_WORD_PATTERN = re.compile(
    rf"([ \n]?)([^\W\d_]++)(?=[{re.escape(punctuation)}]|\Z)"
)
NON_PLAIN_MARKER = "\0"
HANGUL_JAMO = range(0x1100, 0x1200)
# Length of the longest contraction, such as 'll, plus the following character.
LOOKAHEAD = 4
# Memory limit at which the token count cache is cleared, and the overhead per entry beyond its text.
REMEMBERED_BYTES, ENTRY_BYTES = 128 << 20, 100

# Tokenizer steps and regex patterns that satisfy the assumptions in the module docstring.
SUPPORTED_STEPS = {"Sequence", "NFC", "Lowercase", "Replace", "Split", "ByteLevel"}
SUPPORTED_PATTERNS = {
    r"\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
}


def validate_tokenizer_definition(definition: str) -> None:
    """Raise ``ValueError`` unless splicing is known to be exact for this tokenizer."""
    config = json.loads(definition)
    steps = [*_iter_steps(config["normalizer"]), *_iter_steps(config["pre_tokenizer"])]
    splits_words = any(
        "Split" in step["type"] or step.get("use_regex") for step in steps
    )
    unsupported = [
        step
        for step in steps
        if step["type"] not in SUPPORTED_STEPS
        or not set(step.get("pattern", {}).values()) <= SUPPORTED_PATTERNS
        or step.get("content", " ") != " "
        or (step.get("behavior", "Removed"), step.get("invert", True))
        != ("Removed", True)
        or step.get("add_prefix_space")
    ] + [
        token
        for token in config["added_tokens"]
        if any(token[option] for option in ("lstrip", "rstrip", "single_word"))
        or token["content"][0] not in punctuation
        or re.search(r"\s", token["content"])
    ]
    if unsupported or not splits_words:
        raise ValueError(
            f"chunks cannot be spliced exactly for this tokenizer: {unsupported or steps}"
        )


def _iter_steps(step: dict | None) -> Iterator[dict]:
    if step:
        yield step
        for child in step.get("normalizers", step.get("pretokenizers", [])):
            yield from _iter_steps(child)


class ChunkEncoder:
    """Tokenize text chunks without padding, truncating or adding special tokens."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        special_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.margin = LOOKAHEAD + max(
            (len(token.content) for token in special_tokens), default=0
        )
        self.merge_pairs = self.tokenizer.model.tokenize
        self.leads, self.spellings = BoundedCache(self._lead), BoundedCache(
            self._spelling
        )
        self.counts = BoundedCache(self._count)
        self.remembered_bytes = 0

    def encode(
        self, chunk: str, head_chars: int, tail_chars: int
    ) -> tuple[int, dict[int, int], dict[int, int]]:
        """Return the token count and the stable boundaries in the chunk's head and tail.

        Boundaries map a character offset in the chunk to the number of tokens before it.
        """
        spans = SPAN_PATTERN.findall(chunk)
        counts = list(map(self.counts.__getitem__, spans))
        if self.remembered_bytes > REMEMBERED_BYTES:
            self.counts.clear()
            self.remembered_bytes = 0
        if not head_chars and not tail_chars:
            return sum(counts), {}, {}
        span_starts = list(accumulate(map(len, spans), initial=0))
        tokens_before = list(accumulate(counts, initial=0))

        def find_boundaries(low: int, high: int) -> dict[int, int]:
            low, high = low + self.margin, high - self.margin
            return {
                span_starts[i] + offset: tokens_before[i] + token_index
                for i in range(
                    bisect_right(span_starts, low) - 1, bisect_left(span_starts, high)
                )
                for offset, token_index in self._word_starts(spans[i])
                if low <= span_starts[i] + offset < high
            }

        return (
            sum(counts),
            find_boundaries(0, head_chars),
            find_boundaries(len(chunk) - tail_chars, len(chunk)),
        )

    def _count(self, span: str) -> int:
        """Count the tokens in a span.

        Plain words go directly to the BPE model, because the full tokenizer is five times slower.
        """
        self.remembered_bytes += len(span) + ENTRY_BYTES
        if word_match := PLAIN_WORD_PATTERN.match(span):
            n_before, prefix = self.leads[word_match[1]]
            bpe_input = prefix + word_match[2].translate(self.spellings)
            if NON_PLAIN_MARKER not in bpe_input:
                n_after = self.counts[span[word_match.end() :]]
                return n_before + len(self.merge_pairs(bpe_input)) + n_after
        return len(self.tokenizer.encode(span, add_special_tokens=False))

    def _words(self, text: str) -> list[str]:
        """Normalize and pre-tokenize text into the words passed to the BPE model."""
        normalizer = self.tokenizer.normalizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        return [
            word
            for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _lead(self, whitespace: str) -> tuple[int, str]:
        """Return the token count of leading whitespace and the prefix it adds to the next word."""
        *leading_words, word = self._words(f"{whitespace}a")
        return (
            sum(len(self.merge_pairs(leading)) for leading in leading_words),
            word[:-1],
        )

    def _spelling(self, code_point: int) -> str:
        """Return a letter's pre-tokenized form within a word, or :data:`NON_PLAIN_MARKER`.

        The marker is used for letters that split the word and for Hangul jamo, whose normalization
        depends on the surrounding letters.
        """
        word, *extra_words = self._words(f"a{chr(code_point)}a")
        return (
            NON_PLAIN_MARKER if extra_words or code_point in HANGUL_JAMO else word[1:-1]
        )

    def _word_starts(self, span: str) -> Iterator[tuple[int, int]]:
        """Yield the offset and token index of each word start that is stable under normalization."""
        yield 0, 0
        if unicodedata.is_normalized("NFC", span) and len(span.lower()) == len(span):
            encoding = self.tokenizer.encode(span, add_special_tokens=False)
            word_ids = encoding.word_ids
            offsets = encoding.offsets
            for index in range(1, len(word_ids)):
                offset = offsets[index][0]
                is_start = (
                    word_ids[index] != word_ids[index - 1]
                    and offsets[index - 1][1] == offset
                )
                if is_start and not any(
                    map(unicodedata.combining, span[offset : offset + 1])
                ):
                    yield offset, index
