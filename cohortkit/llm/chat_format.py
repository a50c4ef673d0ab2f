r"""Format multimodal chats (text, images, audio, documents) as training text with a loss mask.

Each turn is serialized as ``<turn>role<content>...</turn>`` followed by a newline. A visitor
renders each content part by type: text is escaped, and an attachment produces a placeholder such
as ``<image>``, a reference, and the number of tokens that the placeholder expands to.

Escaping inserts a backslash after every ``<`` that could start a marker or is followed by a
backslash. This prevents marker injection, even across two parts, and ``<\`` always unescapes to
``<``. The module uses only native column expressions, so no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.flags import case_when, level_map
from cohortkit.llm.chat_turns import (
    SEGMENT_COLUMNS,
    TURNS_PER_SEGMENT_BITS,
    collect_ordered,
    assign_turn_positions,
)
from cohortkit.operators.reshape import make_struct

TURN_START = "<turn>"
CONTENT_START = "<content>"
TURN_END = "</turn>\n"
# Attachment types and the file extensions that identify them in a link.
FILE_EXTENSIONS = {
    "image": ("gif", "jpeg", "jpg", "png", "webp"),
    "audio": ("flac", "mp3", "ogg", "wav"),
    "document": ("docx", "odt", "pdf"),
}
ATTACHMENT_TYPE_PATTERN = "|".join(FILE_EXTENSIONS)
PLACEHOLDER_PATTERN = f"<(?:{ATTACHMENT_TYPE_PATTERN})>"
ESCAPE_PATTERN = rf"<(?=\\|/?(?:turn|content|{ATTACHMENT_TYPE_PATTERN})>|/?[a-z]*\z)"
EXTENSION_PATTERN = "|".join(
    ext for extensions in FILE_EXTENSIONS.values() for ext in extensions
)
MARKDOWN_EMBED_PATTERN = rf"!\[[^\[\]\n]*\]\(([^()\s]+\.((?i:{EXTENSION_PATTERN})))\)"

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "n_pages": "int",
}


@dataclass(frozen=True)
class PartVisitor:
    """Render content parts by type. Subclass this for a model that counts tokens differently.

    An image uses one token per patch after being downscaled to fit ``max_side``. An attachment
    with a missing or non-positive size uses ``unsized_tokens``.
    """

    patch_pixels: int = 28
    max_side: int = 1792
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    unsized_tokens: int = 256

    def visit(self, part: Column) -> Column:
        """Return a struct of the part's ``rendered`` text and its nullable ``attachment``.

        An unknown or null type falls back to document if the part has a ``uri``, otherwise to text.
        """
        is_known = part["type"].isin("text", *FILE_EXTENSIONS)
        fallback = F.when(part["uri"].isNull(), "text").otherwise("document")
        part_type = F.when(is_known, part["type"]).otherwise(fallback)
        handlers = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        return case_when(
            (part_type == name, handler(part)) for name, handler in handlers.items()
        )

    def visit_text(self, part: Column) -> Column:
        """Render a text part as escaped text with no attachment."""
        return make_struct(rendered=escape(part["text"]), attachment=None)

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder, counting one token per patch."""
        width, height = (
            F.when(part[side] > 0, part[side]) for side in ("width", "height")
        )
        longest_side = F.greatest(width, height, F.lit(self.max_side)).cast("long")
        n_patch_cols, n_patch_rows = (
            F.ceil(
                side.cast("long") * self.max_side / (longest_side * self.patch_pixels)
            )
            for side in (width, height)
        )
        return self._placeholder("image", part, n_patch_cols * n_patch_rows)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder, with a token count proportional to the duration."""
        n_tokens = F.ceil(part["seconds"] * self.tokens_per_second).try_cast("int")
        return self._placeholder("audio", part, n_tokens)

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder, with a token count proportional to the page count."""
        n_tokens = part["n_pages"].cast("long") * self.tokens_per_page
        return self._placeholder("document", part, n_tokens)

    def _placeholder(self, part_type: str, part: Column, n_tokens: Column) -> Column:
        n_tokens = (
            F.when(n_tokens > 0, n_tokens).otherwise(self.unsized_tokens).cast("long")
        )
        reference = make_struct(
            type=part_type, uri=part["uri"], text=part["text"], n_tokens=n_tokens
        )
        return make_struct(rendered=f"<{part_type}>", attachment=reference)


def format_chats(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Format chat messages as training text with loss spans and attachment references.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts``, an array of structs with
    :data:`PART_FIELDS`.

    Each output row holds up to 256 turns. To rebuild a conversation, concatenate its rows ordered
    by ``segment`` and ``part``. A row has the ``formatted`` text, the ``loss_spans`` (the trained
    role's text, excluding markers and placeholders), the ``attachments`` in placeholder order, and
    their total ``n_attachment_tokens``. Each ``start`` is a zero-based code point offset into the
    row's text.

    Null turn numbers sort first, and ties are broken by role and text; duplicate rows are kept.
    Null roles, texts and part arrays are treated as empty, and rows with a null id form one
    conversation. Text is never truncated. Empty input produces empty output.
    """

    def with_loss_flag(rendered_part: Column, is_trainable: Column | bool) -> Column:
        in_loss = (
            rendered_part["attachment"].isNull()
            & (rendered_part["rendered"] != "")
            & is_trainable
        )
        return rendered_part.withField("trains", in_loss)

    def make_marker(text: Column | str) -> Column:
        return F.array(make_struct(rendered=text, attachment=None, trains=False))

    parts = F.coalesce("parts", F.array())
    is_trained_role = F.col("role") == trained_role
    pieces = F.concat(
        make_marker(
            F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(CONTENT_START))
        ),
        F.transform(
            "content", lambda part: with_loss_flag(visitor.visit(part), is_trained_role)
        ),
        make_marker(TURN_END),
    )
    length = F.length("rendered").cast("long")
    running_window = Window.partitionBy(*SEGMENT_COLUMNS, "part").orderBy(
        "place", "number"
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    loss_span = F.when(
        F.col("trains"), make_struct(start=F.col("start"), length=length)
    )
    attachment = F.col("attachment").withField("start", F.col("start"))
    return (
        assign_turn_positions(messages, parts, F.concat_ws("", "content.text"))
        .select(
            *SEGMENT_COLUMNS, "place", F.posexplode(pieces).alias("number", "piece")
        )
        .select(*SEGMENT_COLUMNS, "place", "number", "piece.*")
        .withColumn("part", F.shiftright(F.col("place") - 1, TURNS_PER_SEGMENT_BITS))
        .withColumn("start", F.sum(length).over(running_window) - length)
        .groupBy(*SEGMENT_COLUMNS, "part")
        .agg(
            F.array_join(collect_ordered(F.col("rendered"), "start"), "").alias(
                "formatted"
            ),
            collect_ordered(loss_span, "start").alias("loss_spans"),
            collect_ordered(attachment, "start").alias("attachments"),
            F.zeroifnull(F.sum("attachment.n_tokens")).alias("n_attachment_tokens"),
        )
        .select("conversation.conv_id", "*")
        .drop("conversation")
    )


def parse_message_parts(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Parse each turn's plain ``text`` into typed ``parts``.

    A Markdown embed, ``![caption](uri)``, becomes an attachment with the original markup as its
    text. Turns from the trained role stay plain text, because the model must learn to generate it.
    """
    text = F.coalesce("text", F.lit(""))

    def make_part_pair(plain_text: Column, embed: Column) -> Column:
        uri, extension = (
            F.regexp_extract(embed, MARKDOWN_EMBED_PATTERN, group) for group in (1, 2)
        )
        attachment = _make_part(
            type=level_map(FILE_EXTENSIONS)[F.lower(extension)], text=embed, uri=uri
        )
        return F.array(
            _make_part(type="text", text=plain_text),
            F.when(embed.isNotNull(), attachment),
        )

    embeds = F.regexp_extract_all(text, F.lit(MARKDOWN_EMBED_PATTERN), 0)
    interleaved = F.flatten(
        F.zip_with(F.split(text, MARKDOWN_EMBED_PATTERN), embeds, make_part_pair)
    )
    is_plain = F.col("role").eqNullSafe(trained_role) | ~text.contains("![")
    parts = F.when(is_plain, F.array(_make_part(type="text", text=text))).otherwise(
        interleaved
    )
    return turns.select(
        "conv_id", "turn", "role", F.array_compact(parts).alias("parts")
    )


def escape(text: Column) -> Column:
    """Escape anything that could be parsed as a marker. Null becomes an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), ESCAPE_PATTERN, r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def parse_turns(formatted: Column, attachments: Column) -> Column:
    """Parse formatted text into ``role, text`` structs, restoring each attachment's text."""
    fragments = F.split(formatted, PLACEHOLDER_PATTERN)
    restored = F.zip_with(
        fragments, attachments, lambda a, b: F.concat(a, escape(b["text"]))
    )
    turns = F.filter(
        F.split(F.array_join(restored, ""), TURN_END), lambda turn: turn != ""
    )

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(
            F.substring_index(turn, CONTENT_START, 1), TURN_START, -1
        )
        text = F.substring_index(turn, CONTENT_START, -1)
        return make_struct(role=unescape(role), text=unescape(text))

    return F.transform(turns, parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, concatenated without separators and unescaped."""
    span_texts = F.transform(
        loss_spans, lambda span: formatted.substr(span.start + 1, span.length)
    )
    return unescape(F.array_join(span_texts, ""))


def _make_part(**values: Column | str) -> Column:
    return make_struct(
        **{
            name: F.lit(values.get(name)).cast(dtype)
            for name, dtype in PART_FIELDS.items()
        }
    )
