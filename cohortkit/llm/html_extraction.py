"""Extract the main text of web pages using a wrapper inferred from all pages of the same host.

The wrapper provides signals that a single page cannot: which text is identical across pages, and
which slots contain most of the prose. Element names in the markup are an additional signal.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm import html_wrappers
from cohortkit.llm.arrays import Batches, BoundedCache, slice_batches
from cohortkit.llm.frames import repartition_by_keys, store
from cohortkit.llm.html_tokens import ARTICLE_MARK, FURNITURE_MARK, PROSE_TAGS, tokenize
from cohortkit.llm.html_wrappers import (
    SLOT,
    Node,
    dumps,
    generalise,
    loads,
    parse,
    prune,
)
from cohortkit.llm.url_forms import extract_host
from cohortkit.operators.skew import salted_join

WRAPPER_SCHEMA = "host string, wrapper string"
BATCH_BYTES = 1 << 20
# Maximum nodes per wrapper; those on the most pages are retained. Pages with other nodes are
# aligned with the wrapper at extraction time, so this limit does not cause any loss of text.
WRAPPER_NODES = 2000
# Weight applied to the length of text shared by all pages when scoring article candidates.
FIXED_TEXT_WEIGHT = 0.01
# Score multiplier, applied once for containing the headline and once for an article marker.
CUE_WEIGHT = 4
DOMINANT_SHARE = 0.6
MENU_LINK_SHARE = 0.8


def infer_wrappers(pages: DataFrame, n_salts: int = 256) -> DataFrame:
    """Return one row per ``host``, with a ``wrapper`` that matches its pages.

    Only page structure is shuffled, not text. Each host's pages are aligned in up to ``n_salts``
    salted groups, whose wrappers are then merged. Alignment runs in hash order, so the result
    does not depend on input partitioning.
    """

    def build_page_wrappers(batches: Batches) -> Batches:
        for batch in slice_batches(batches, BATCH_BYTES, "html"):
            serialized = [
                dumps(parse(tokenize(page))) for page in batch["html"].to_pylist()
            ]
            yield pa.record_batch({"host": batch["host"], "wrapper": serialized})

    page_wrappers = (
        _with_host(pages)
        .select("host", "html")
        .mapInArrow(build_page_wrappers, WRAPPER_SCHEMA)
    )
    return _align_by_host(_align_by_host(page_wrappers.distinct(), n_salts), 1)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the ordered article ``blocks`` for each row of ``pages``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are excluded.
    By default, wrappers are inferred from ``pages``. Null or empty pages have no blocks, long
    pages are not truncated, and tied article candidates are all included. Pages without a URL
    are treated as one host. Duplicate pages count once for inference, but each gets an output
    row. Empty input produces empty output.
    """
    if wrappers is None:
        wrappers = store(infer_wrappers(pages))

    def extract(batches: Batches) -> Batches:
        extractors = BoundedCache(_ArticleExtractor, capacity=256)
        for batch in slice_batches(batches, BATCH_BYTES, "html"):
            inputs = zip(batch["html"].to_pylist(), batch["wrapper"].to_pylist())
            blocks = [
                _read(parse(tokenize(page)), wrapper, extractors)
                for page, wrapper in inputs
            ]
            blocks = pa.array(blocks, pa.list_(pa.string()))
            yield batch.select(["page_id", "url"]).append_column("blocks", blocks)

    joined_df = salted_join(
        _with_host(pages), wrappers.select("host", "wrapper"), ["host"], "left"
    )
    return joined_df.mapInArrow(
        extract, "page_id long, url string, blocks array<string>"
    )


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce(extract_host(F.col("url")), F.lit("")).alias("host"),
        F.coalesce("html", F.lit("")).alias("html"),
    )


def _align_by_host(wrappers: DataFrame, n_salts: int) -> DataFrame:
    """Reduce each host's wrappers to at most ``n_salts``, deserializing only two at a time."""

    def align(batches: Batches) -> Batches:
        def iter_rows() -> Iterator[tuple]:
            for batch in slice_batches(batches, BATCH_BYTES, "wrapper"):
                yield from zip(
                    *batch.select(["host", "stream", "wrapper"]).to_pydict().values()
                )

        def merge_groups() -> Iterator[dict]:
            for (host, _), group in groupby(iter_rows(), lambda row: row[:2]):
                wrapper = loads(next(group)[2])
                for *_, other in group:
                    wrapper = prune(generalise(wrapper, loads(other)), WRAPPER_NODES)
                yield {"host": host, "wrapper": dumps(wrapper)}

        return (
            pa.RecordBatch.from_pylist(list(chunk))
            for chunk in batched(merge_groups(), 256)
        )

    wrapper_hash = F.xxhash64("wrapper")
    salted_df = repartition_by_keys(
        wrappers.withColumn("stream", F.pmod(wrapper_hash, F.lit(n_salts))),
        "host",
        "stream",
    )
    return salted_df.sortWithinPartitions("host", "stream", wrapper_hash).mapInArrow(
        align, WRAPPER_SCHEMA
    )


def _read(page: Node, wrapper: str | None, extractors: BoundedCache) -> list[str]:
    """Extract blocks with the host's wrapper, generalised if needed, or else the page's own."""
    blocks = extractors[wrapper].read(page) if wrapper else None
    if blocks is None and wrapper:
        blocks = _ArticleExtractor(
            dumps(generalise(loads(wrapper), loads(dumps(page))))
        ).read(page)
    return _ArticleExtractor(dumps(page)).read(page) if blocks is None else blocks


class _ContentStats(NamedTuple):
    """Non-link character counts and article cues for a wrapper subtree, across all pages."""

    varying_chars: int
    fixed_chars: int
    has_headline: bool
    has_article_mark: bool


class _ArticleExtractor:
    """Extracts article text using a wrapper and its per-node content statistics."""

    def __init__(self, serialized: str) -> None:
        self.wrapper = loads(serialized)
        self.evidence: dict[Node, _ContentStats] = {}
        self.places: dict[Node, Node] = {}
        for node in reversed(self.wrapper.by_level()):
            self.evidence[node] = self._weigh(node)

    def read(self, page: Node) -> list[str] | None:
        """Return the page's article blocks, or ``None`` if it does not match the wrapper."""
        self.places = {}
        if not html_wrappers.match(page, self.wrapper, self.places):
            return None
        return [
            block for subtree in self._article(page) for block in self._blocks(subtree)
        ]

    def _weigh(self, node: Node) -> _ContentStats:
        child_stats = [self.evidence[child] for child in node.children]
        content_stats = [
            self.evidence[x]
            for x in node.children
            if not self._is_furniture(x, child_stats)
        ]
        n_chars = node.n_chars - node.link_chars
        is_headline = node.label == "h1." and not all(
            map(_is_fixed_text, node.children)
        )
        return _ContentStats(
            sum(s.varying_chars for s in content_stats)
            + n_chars * (not _is_fixed_text(node)),
            sum(s.fixed_chars for s in content_stats) + n_chars * _is_fixed_text(node),
            is_headline or any(s.has_headline for s in content_stats),
            node.label.endswith(ARTICLE_MARK)
            or any(s.has_article_mark for s in content_stats),
        )

    def _is_furniture(self, node: Node, sibling_stats: list[_ContentStats]) -> bool:
        """Return whether a node is boilerplate.

        A boilerplate marker is trusted unless the node contains the headline and most of the
        varying text. That exception does not apply if only a sibling has an article marker.
        """
        if not node.label.endswith(FURNITURE_MARK):
            return False
        stats = self.evidence[node]
        is_dominant = stats.varying_chars > DOMINANT_SHARE * sum(
            s.varying_chars for s in sibling_stats
        )
        article_in_sibling = (
            any(s.has_article_mark for s in sibling_stats)
            and not stats.has_article_mark
        )
        return article_in_sibling or not (stats.has_headline and is_dominant)

    def _content(self, node: Node) -> list[Node]:
        sibling_stats = [
            self.evidence[wrapper_node]
            for wrapper_node in {self.places[x] for x in node.children}
        ]
        return [
            x
            for x in node.children
            if not self._is_furniture(self.places[x], sibling_stats)
        ]

    def _score(self, node: Node) -> float:
        wrapper_node = self.places[node]
        stats = self.evidence[wrapper_node]
        chars_per_page = (
            stats.varying_chars + FIXED_TEXT_WEIGHT * stats.fixed_chars
        ) / wrapper_node.n_pages
        return chars_per_page * CUE_WEIGHT ** (
            stats.has_headline + stats.has_article_mark
        )

    def _article(self, node: Node) -> list[Node]:
        """Find the article by descending into dominant containers, keeping sibling headlines."""
        before, after = [], []
        while not _is_article(node) and (
            best := self._dominant(children := self._content(node))
        ):
            headline_nodes = [
                x for x in children if self.evidence[self.places[x]].has_headline
            ]
            if best not in headline_nodes:
                before += [
                    x for x in children[: children.index(best)] if x in headline_nodes
                ]
                after[:0] = [
                    x for x in children[children.index(best) :] if x in headline_nodes
                ]
            node = best
        return [*before, node, *after]

    def _dominant(self, candidates: list[Node]) -> Node | None:
        if not candidates:
            return None
        stats = {node: self.evidence[self.places[node]] for node in candidates}
        best = max(candidates, key=self._score)
        has_prose = any(
            _is_prose(node) and stats[node].varying_chars for node in candidates
        )
        is_dominant = self._score(best) > DOMINANT_SHARE * sum(
            map(self._score, candidates)
        )
        if (
            _is_prose(best)
            or not is_dominant
            or has_prose
            and not stats[best].has_article_mark
        ):
            return None
        return best

    def _blocks(self, article: Node) -> Iterator[str]:
        """Yield the text blocks in a subtree, excluding boilerplate.

        Menus and fixed template text are also dropped, except in the article body. The body is
        everything inside an article element, plus headings, lists and tables that are siblings
        of page-specific paragraphs.
        """
        stats = self.evidence[self.places[article]]
        # If most of the article is fixed text, the pages are duplicates rather than templated.
        has_template = stats.varying_chars > stats.fixed_chars
        stack = [(article, article, False)]
        while stack:
            node, parent, in_body = stack.pop()
            if node.label != SLOT:
                children, in_body = self._content(node), in_body or _is_article(node)
                has_prose = not in_body and any(map(self._is_own_paragraph, children))
                stack += [
                    (x, node, in_body or has_prose and _is_flow_content(x))
                    for x in reversed(children)
                ]
                continue
            slot = self.places[node]
            is_menu = (
                not _is_prose(parent)
                and slot.link_chars > MENU_LINK_SHARE * slot.n_chars
            )
            if in_body or not (is_menu or has_template and _is_fixed_text(slot)):
                yield node.text

    def _is_own_paragraph(self, node: Node) -> bool:
        return node.label == "p." and self.evidence[self.places[node]].varying_chars > 0


def _is_fixed_text(node: Node) -> bool:
    return node.text is not None and node.n_pages > 1


def _is_article(node: Node) -> bool:
    return node.label.startswith("article.")


def _is_flow_content(node: Node) -> bool:
    """Return whether an element counts as body text when it has paragraph siblings."""
    return node.label.partition(".")[0] in (*PROSE_TAGS, "table", "section")


def _is_prose(node: Node) -> bool:
    return node.label == SLOT or node.label.partition(".")[0] in PROSE_TAGS
