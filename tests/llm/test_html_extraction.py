"""Wrappers and the text that they extract. All pages are made up for the tests."""

import html
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.llm import html_extraction, queries
from cohortkit.llm.html_extraction import extract_main_text, infer_wrappers
from cohortkit.llm.html_tokens import tokenize
from cohortkit.llm.html_wrappers import generalise, loads, match, parse
from tests.llm.corpora import random_text, read_sample_rows, add_conflicting_columns
from tests.support.compare import to_multiset


def induce_page_wrapper(pages):
    return reduce(generalise, (parse(tokenize(page)) for page in pages))


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def extract_page_texts(spark, rows):
    extracted = extract_main_text(make_pages_df(spark, rows)).collect()
    return to_multiset((row.page_id, " ".join(row.blocks)) for row in extracted)


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<p>same<p>a", "<p>same<p>b"], "<p. #fixed> <p. #slot>"),
        (["<h1>t</h1><p>a", "<p>a"], "<h1. #fixed>? <p. #fixed>"),
        (["<li>a", "<li>a<li>b<li>c"], "(<li. #slot>)+"),
        (["<dt>k<dd>1", "<dt>k<dd>2<dt>k<dd>3", ""], "(<dt. #fixed> <dd. #slot>)*"),
        (["<p>a<h2>t</h2><p>b<p>c", "<p>d"], "(<p. #slot>? <h2. #fixed>?)+"),
    ],
)
def test_mismatches_generalise_to_slots_optionals_and_repeats(pages, expression):
    assert str(induce_page_wrapper(pages)) == f"<page. {expression}>"


TAG_SOUP_STRATEGY = st.lists(
    st.sampled_from(
        "<p> </p> <div> </div> <li> <h2> </h2> <b> x y <pre> </pre>".split()
    )
)


@given(st.lists(TAG_SOUP_STRATEGY.map("".join), min_size=2, max_size=8))
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_wrapper_matches_all_source_pages(pages):
    wrapper = generalise(
        induce_page_wrapper(pages[::2]), induce_page_wrapper(pages[1::2])
    )
    assert all(match(parse(tokenize(page)), wrapper, {}) for page in pages)


def make_article(seed):
    return [
        random_text(5, seed),
        *(random_text(40, 10 * seed + k) for k in range(1 + seed % 4)),
    ]


def render_non_semantic_page(seed, title, *paragraphs):
    menu = "".join(
        f"<li><a href='/{k}'>{random_text(2, seed + k)}</a>"
        for k in range(3 + seed % 3)
    )
    teaser = f"<div class=z>{random_text(12, -seed)}</div>" * (seed % 2)
    return (
        f"<div><ul>{menu}</ul></div><div>{random_text(300, 0)}</div><div class=x{seed}>{teaser}<div>"
        f"<h1>{title}</h1><p>{'<p>'.join(paragraphs)}<div class=y>Tell your friends</div>"
        f"</div></div><div class=w>Printed {seed}</div>"
    )


def render_semantic_page(seed, title, *paragraphs):
    comments = f"<article class=comment><p>{random_text(200, -seed)}</article>" * (
        seed % 3
    )
    return (
        f"<form><header><h1>Site</h1></header><div class='page has-sidebar'>"
        f"<aside>{random_text(500, seed)}</aside><main>"
        f"<article><header><h1><a href=/>{title}</a></h1></header>"
        f"<div class=ad-slot>{random_text(9, seed)}</div><p>{'</p><p>'.join(paragraphs)}</p>"
        f"<form><label>Mail</label></form></article><section id=comments>{comments}</section>"
        "</main></div><footer>Imprint</footer></form>"
    )


def test_extracts_articles_across_layouts_with_skewed_hosts(shuffling_spark):
    rows = [
        (n, f"http://a.test/{n}", render_non_semantic_page(n, *make_article(n)))
        for n in range(1, 300)
    ]
    rows += [
        (n, f"http://b.test/{n}", render_semantic_page(n, *make_article(n)))
        for n in range(300, 320)
    ]
    rows += [
        (n, f"http://{n}.test/", render_semantic_page(n, *make_article(n)))
        for n in range(320, 326)
    ]
    assert extract_page_texts(shuffling_spark, rows) == to_multiset(
        (n, " ".join(make_article(n))) for n, *_ in rows
    )


def test_handles_edge_case_pages(spark):
    paragraphs = [random_text(20, n) for n in range(5000)]
    cases = [
        (None, ""),
        ("", ""),
        ("bare &amp; text", "bare & text"),
        (
            "<p>un<b>bro</b>ken<br>line\n\t two</p></div></p>a < b",
            "unbroken line two a < b",
        ),
        (
            "<p title='a>b'>&lt;p&gt;&#233;<script>'</p>'</script><!-- <p>no -->!<a href=",
            "<p>é!",
        ),
        ("<nav>only a menu</nav><p hidden>secret", ""),
        ("<section class=a>left</section><section class=b>also</section>", "left also"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<article><p>" + "<p>".join(paragraphs), " ".join(paragraphs)),
    ]
    rows = [(n, f"http://h{n}.test", page) for n, (page, _) in enumerate(cases)]
    rows += [(None, None, "<p>nameless")] + [
        (50, "http://c.test", "<h1>A</h1><p>copy")
    ] * 20
    expected = [
        *enumerate(text for _, text in cases),
        (None, "nameless"),
        *[(50, "A copy")] * 20,
    ]
    assert extract_page_texts(spark, rows) == to_multiset(expected)


def test_preserves_text_when_wrapper_reaches_node_limit(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "WRAPPER_NODES", 5)
    rows = [
        (n, "a.test", f"<nav>m</nav><div class={random_text(1, n)}><p>text {n}")
        for n in range(30)
    ]
    assert extract_page_texts(spark, rows) == to_multiset(
        (n, f"text {n}") for n in range(30)
    )


def test_article_content_is_not_classified_as_boilerplate(spark):
    links = "<ul><li><a href=x>One</a></ul><table><tr><td><a href=y>Paris</a><td>2 million</table>"
    cases = [
        (
            "<article><p>A</p><section id=social-history>B</section><div id=binary-search>C",
            "A B C",
        ),
        (
            "<h1>Title</h1><article class='post tag-social'><p>The body</article>",
            "Title The body",
        ),
        (f"<article><p>See</p>{links}</article>", "See One Paris 2 million"),
        (
            f"<div><h1>Cities</h1><p>See these</p>{links}",
            "Cities See these One Paris 2 million",
        ),
        (
            "<header>Site</header><main><header><h1>Title</h1></header><p>Body",
            "Title Body",
        ),
        (
            "<article><h2 id=comments>Comments</h2><p>In C<div class=share-bar>Like",
            "Comments In C",
        ),
    ]
    page = "<nav>MENU</nav><article><p>Body</p></article><footer>FOOT</footer>"
    cases += [("<div>" * depth + page, "Body") for depth in (90, 101, 20_000)]
    cases.append(("<article>" + "<div>x" * 3000 + "<aside>no", " ".join("x" * 3000)))
    rows = [(n, f"http://h{n}.test", page) for n, (page, _) in enumerate(cases)]
    assert extract_page_texts(spark, rows) == to_multiset(
        enumerate(text for _, text in cases)
    )


def test_preserves_repeated_subheading_regardless_of_page_count(spark):
    def make_recipe(n):
        return [
            random_text(3, n),
            random_text(30, 100 + n),
            "Ingredients",
            random_text(30, 200 + n),
        ]

    template = "<nav>Menu</nav><{0}><h1>{1}</h1><p>{2}</p><h2>{3}</h2><p>{4}</p></{0}>"
    rows = [
        (n, f"http://{tag}{n_pages}.test", template.format(tag, *make_recipe(n)))
        for tag in ("article", "div")
        for n_pages in (1, 2, 7, 8, 40)
        for n in range(n_pages)
    ]
    assert extract_page_texts(spark, rows) == to_multiset(
        (n, " ".join(make_recipe(n))) for n, *_ in rows
    )


def test_wrapper_at_node_limit_still_learns_from_every_page(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "WRAPPER_NODES", 40)
    oversized_page = "".join(
        f"<div class={random_text(1, k)}>{k}</div>" for k in range(200)
    )
    pages = [render_non_semantic_page(n, *make_article(n)) for n in range(1, 31)]
    rows = [(n, "a.test", page) for n, page in enumerate(pages, start=1)]
    wrappers_df = infer_wrappers(
        make_pages_df(spark, [*rows, (0, "a.test", oversized_page)]), n_salts=1
    )
    wrapper = loads(wrappers_df.first().wrapper)
    assert wrapper.n_pages == 31 and len(wrapper.by_level()) <= 40
    extracted = extract_main_text(make_pages_df(spark, rows), wrappers_df).collect()
    assert all(row.blocks == make_article(row.page_id) for row in extracted)


def test_wrappers_do_not_depend_on_partitioning(spark):
    pages_df = make_pages_df(
        spark,
        [
            (n, "a.test", render_non_semantic_page(n, *make_article(n)))
            for n in range(40)
        ],
    )
    assert to_multiset(infer_wrappers(pages_df.coalesce(1))) == to_multiset(
        infer_wrappers(pages_df.repartition(5))
    )


def test_sample_main_text_matches_article_element(spark, sample_dir):
    def extract_with_regex(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (n, url, extract_with_regex(page), len(extract_with_regex(page)))
        for n, url, page in pages
    ]
    assert to_multiset(queries.main_texts(spark, sample_dir)) == to_multiset(expected)


def test_handles_empty_input(spark):
    assert not extract_page_texts(spark, [])
