"""Tokenize HTML, including malformed markup, into a balanced stream of block tags and text."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Set

OPEN, CLOSE, TEXT = "open", "close", "text"
# A token is (kind, label or text, number of text characters inside links).
Token = tuple[str, str, int]
# Label suffixes for elements that the markup identifies as boilerplate or as the article.
FURNITURE_MARK, ARTICLE_MARK = "!", "*"

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])(?![^<>]*/>)
      .*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
    | <[!?][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# Tag sets for body text, boilerplate-only elements and all block-level elements.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = TEXT_TAGS.union("blockquote pre ul ol dl figure".split())
BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog button select".split())
BLOCK_TAGS = PROSE_TAGS.union(
    BOILERPLATE_TAGS,
    "article main section header hgroup div center address details summary fieldset".split(),
    "li dt dd figcaption table caption tr td th".split(),
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to paragraphs.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that indicate ads, or boilerplate in general.
ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS.union(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination masthead banner".split(),
    "footer contentinfo sidebar complementary related share social search".split(),
    "cookie cookies consent notice newsletter subscribe popup modal comment comments".split(),
)
# Generic words that only describe an element's position, scope or component type.
LAYOUT_WORDS = frozenset().union(
    "top bottom left right side inline sticky mobile main primary secondary global sub".split(),
    "site page article articles post posts entry story stories user reader content js".split(),
    "area bar block box button buttons container form icons inner item link links list".split(),
    "panel section signup slot thread tools unit widget wrap wrapper".split(),
)
CONTENT_TAGS = ("article", "main", "section")


def tokenize(page: str) -> Iterator[Token]:
    """Yield block tags and the text between them, flattening inline markup to text.

    Missing end tags are inserted and unmatched ones are dropped. Character references are decoded
    and whitespace is collapsed. Blocks may nest to any depth.
    """
    open_tags: list[str] = []
    open_counts: Counter[str] = Counter()
    text_buffer: list[str] = []
    in_link, link_chars = False, 0
    parts = MARKUP_PATTERN.split(page)
    # Append a nameless end tag as a sentinel that closes all open elements.
    parts += [None, "/", "", ""]
    for text, is_end, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            text_buffer.append(html.unescape(text))
            link_chars += in_link * len(text_buffer[-1])
        if tag is None:
            continue
        tag, depth, label = tag.lower(), len(open_tags), None
        if tag in VOID_TAGS:
            text_buffer.append(" " * (tag in ("br", "hr")))
            continue
        if tag == "a":
            in_link = not is_end
        if not is_end:
            label = _build_label(tag, attributes, open_counts)
            tags_to_close = IMPLICITLY_CLOSED_TAGS.get(tag, ())
            while (
                depth
                and tag in BLOCK_TAGS
                and open_tags[depth - 1] in ("p", *tags_to_close)
            ):
                depth -= 1
        elif open_counts.get(tag) or not tag:
            depth = next((i for i in reversed(range(depth)) if open_tags[i] == tag), 0)
        if label or depth < len(open_tags) or tag in BLOCK_TAGS or not tag:
            if block := " ".join("".join(text_buffer).split()):
                yield TEXT, block, min(link_chars, len(block))
            text_buffer, link_chars = [], 0
            while len(open_tags) > depth:
                open_counts[open_tags[-1]] -= 1
                yield CLOSE, open_tags.pop(), 0
                in_link = False
            if label:
                open_tags.append(tag)
                open_counts[tag] += 1
                yield OPEN, label, 0


def _build_label(tag: str, attributes: str, open_counts: Counter[str]) -> str | None:
    """Build a label from the tag, its first class or id (letters only) and an optional marker.

    Returns ``None`` for plain inline markup.
    """
    attrs = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Heading and paragraph ids are derived from their text, so they do not indicate purpose.
    keys = ("class", "role") if tag in TEXT_TAGS else ("class", "id", "role")
    names = " ".join(attrs.get(key, "") for key in keys).lower().split()
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    in_content = tag in CONTENT_TAGS or any(map(open_counts.get, CONTENT_TAGS))
    if tag not in BLOCK_TAGS:
        is_advert = _has_keyword(names, ADVERT_WORDS, in_content)
        return f"{tag}.{FURNITURE_MARK}" if is_hidden or is_advert else None
    label = f"{tag}.{re.sub('[^a-z]', '', names[0]) if names and tag not in PROSE_TAGS else ''}"
    is_page_header = not in_content and (
        tag == "header" or _has_keyword(names, {"header"}, False)
    )
    is_boilerplate = tag in BOILERPLATE_TAGS or _has_keyword(
        names, BOILERPLATE_WORDS, in_content
    )
    if is_hidden or is_page_header or is_boilerplate:
        return label + FURNITURE_MARK
    if (
        tag in ("article", "main")
        or "main" in names
        or attrs.get("itemprop") == "articleBody"
    ):
        return label + ARTICLE_MARK
    return label


def _has_keyword(names: list[str], keywords: Set[str], in_content: bool) -> bool:
    """Return whether any name contains one of the keywords.

    Inside content elements, names often describe the topic, as in ``social-history``, so a name
    matches there only if it consists entirely of boilerplate and layout words.
    """
    for name in names:
        words = set(re.findall("[a-z]+", name))
        if words & keywords and not (
            in_content and words - BOILERPLATE_WORDS - LAYOUT_WORDS
        ):
            return True
    return False
