"""Tests for site wrapper induction and article extraction from synthetic pages."""

import random
import re
from functools import reduce
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from giftwright.llm.html_extraction import (
    MAX_WRAPPER_TERMS,
    extract_articles,
    infer_wrappers,
)
from giftwright.llm.html_tokens import tokenize
from giftwright.llm.main_text import extract_main_text
from giftwright.llm.queries import page_articles
from giftwright.llm.wrappers import (
    SLOT,
    generalize,
    build_page_expression,
    prune_wrapper,
)
from tests.comparing import assert_rows, assert_same_rows, records
from tests.llm.corpora import make_prose

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = "<div> </div> <p> </p> <li> <td> <h1> <nav> <article> <svg> <!-- --> < & x y".split()
LAYOUTS = {
    "semantic": """<!DOCTYPE html><head><title>{title}</title>
        <script>a = "</p>" < 1</script></head><body class="has-sidebar">
        <header><h1><a href="/">The site</a></h1><nav>{menu}</nav></header>
        {notice}<main><article><header><h1>{title}</h1></header>{body}<div class="ad">{advert}</div>
        <footer>Filed under things</footer></article><section id="comments">{comments}</section>
        </main><aside><p>{advert}</p></aside><form><button>Go</button></form>
        <footer>© Us</footer>""",
    "named": """<div class="topBar">{menu}</div>{notice}<div class="page sidebar-left">
        <div class="post"><h1>{title}</h1><div class="entry-content">{body}</div></div>
        <div id="sidebar"><p>{advert}</p></div><div class="comment-list">{comments}</div></div>""",
    "obscure": """<div class="qa">{menu}</div>{notice}<div class="qb">{advert}</div>
        <div class="qc"><h1>{title}</h1>{body}<div class="qd">Thanks for reading us.</div></div>
        <div class="qe">{comments}</div><div class="qf"><p>{imprint}</p></div>""",
    "nameless": """<div>{menu}</div>{notice}<div><h2>{title}</h2>{body}</div>
        <div>{comments}</div><div><p>{imprint}</p></div>""",
    "numbered": """<div class="c1">{menu}</div><div class="c2"><p>{advert}</p></div>
        <div class="c3"><h1>{title}</h1><div class="c4">{lines}</div></div>
        <div class="c5">{comments}</div><div class="c6"><p>{imprint}</p></div>""",
    "rows": """<table><tr><td>{menu}<tr><td><h1>{title}</h1>{lines}<tr><td>{advert}
        <tr><td>{imprint}</table>""",
    "pieces": """<div class="row">{menu}</div><div class="row"><div class="story">
        <div class="story-header"><h1>{title}</h1>By us</div>{pieces}</div></div>
        <div class="row">{comments}</div><div class="row"><p>{imprint}</p></div>""",
    "tables": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}</table>
        <table><tr><td>{imprint}</table></form>""",
    "headed": """<main><div><h1>{title}</h1>{body}</div><div><h2>7 Comments</h2>{comments}</div>
        <div><h2>Related articles</h2><p>{advert}</p></div></main>""",
    "nested": """<article><header><h1>{title}</h1></header>{body}<section>{replies}</section>
        <span class="ad-slot"><span>Buy</span> {advert}</span></article>""",
    "framed": """<div class="layout sidebar-left"><div class="post comments-open"><h1>{title}</h1>
        {body}</div></div><div id="comments">{comments}{comments}{comments}</div>""",
    "crowded": """<main><div class="a"><h1>{title}</h1>{body}</div><div class="b">{comments}</div>
        <div class="c"><p>{advert}</p></div></main>""",
    "overtitled": """<main><h1>{title}</h1><div class="a">{body}</div>
        <div class="b">{comments}</div><div class="c">{menu}</div></main>""",
    "threaded": """<article><h1>{title}</h1>{body}<div class="zz">{comments}</div></article>""",
    "advertising": """<article><h1>{title}</h1><div><small>Advertisement</small><p>{advert}</div>
        {body}<ins class="adsbygoogle">{advert}</ins><div aria-label="Sponsored">{advert}</div>
        <div aria-hidden="true">{advert}</div></article>""",
    "subtitled": """<article><header><h2>{title}</h2>By us</header>{body}</article>""",
    "widgets": """<div class="widget"><div class="post"><h3>{title}</h3>
        <div class="post-body">{body}</div></div></div><div class="widget"><p>{advert}</p></div>""",
    "form": """<form><div>{menu}</div><div id="content"><h2>{title}</h2>{body}</div>
        <div>{imprint}</div></form>""",
}


def make_synthetic_page(layout, seed):
    """Return the HTML of a synthetic page and its expected article text."""
    rng = random.Random(f"{layout} {seed}")
    title = make_prose(5, rng.random())
    blocks = [
        make_prose(rng.randint(20, 60), rng.random()) for _ in range(rng.randint(2, 6))
    ]
    templates = [
        "<p>{}</p>",
        "<p><b>{}<br>",
        "<ul><li>{}</ul>",
        "<blockquote>{}</blockquote>",
    ]
    comments = (
        make_prose(rng.randint(5, 70), rng.random()) for _ in range(rng.randint(0, 7))
    )
    replies = (make_prose(rng.randint(5, 300), rng.random()) for _ in range(seed % 5))
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(rng.choice(templates).format(block) for block in blocks),
        lines="<br> <br>".join(blocks),
        pieces="<div class='ad'>Buy</div>".join(
            f"<div class=x><p>{b}</p></div>" for b in blocks
        ),
        menu="".join(
            f"<a href='/{n}'>{make_prose(2, n)}</a> " for n in range(rng.randint(3, 9))
        ),
        notice=rng.choice(["", "<div><h4>Cookies</h4>We use them.</div>"]),
        advert=make_prose(12, rng.random()),
        comments="".join(
            f"<div><h5>A reader</h5><p>{text}</p></div>" for text in comments
        ),
        replies="".join(
            f"<article><h5>A reader</h5><p>{text}</p></article>" for text in replies
        ),
        imprint=make_prose(300, "imprint"),
    )
    return html, "\n\n".join([title, *blocks])


def induce_wrapper(*pages):
    return reduce(
        generalize, (build_page_expression(tokenize(page))[0] for page in pages)
    )


def extracted(wrapper, html):
    def clear_blocks(term):
        return term._replace(blocks=None, body=tuple(map(clear_blocks, term.body)))

    page, texts = build_page_expression(tokenize(html))
    return extract_main_text(generalize(clear_blocks(wrapper), page), texts)


def test_mismatches_generalize_to_slots_optionals_and_repeats():
    def make_table(*cells):
        return (
            "<table>"
            + "".join(f"<th>Name</th><td>{cell}</td>" for cell in cells)
            + "</table>"
        )

    wrapper = induce_wrapper(
        "<h1>One</h1>" + make_table("a"),
        "<h1>Two</h1><nav><h1>Sale</h1></nav>" + make_table("b", "c", "d"),
        "<h1>Three</h1>" + make_table("e", "f"),
    )
    assert wrapper.pattern() == (
        "<body><h1>#text</h1> (<nav><h1>#fixed</h1></nav>)? "
        "<table>(<th>(#fixed?)+</th> <td>(#text?)+</td>)+</table></body>"
    )
    assert "nav" not in prune_wrapper(wrapper, 11).pattern()


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_generalize_preserves_text_for_arbitrary_markup(pages):
    texts = [
        text for page in pages for text in build_page_expression(tokenize(page))[1]
    ]
    slots = [term for _, term in induce_wrapper(*pages).walk() if term.label == SLOT]
    assert sum(slot.chars for slot in slots) == sum(len(text.content) for text in texts)
    assert sum(slot.seen for slot in slots) == len(texts)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a &amp; b&nbsp;&#233;&#x1F600; &lt;p&gt;\n\t c<br>d</p>",
            "a & b é😀 <p> c d",
        ),
        (
            "<p>un<b>cut</b> <a href='x>y'>link</a><p>1 < 2<!-- <p>no -->",
            "uncut link\n\n1 < 2",
        ),
        (
            "<article>0<p>1</p><hr>2<table><tr><td>3<td>4</table>",
            "0\n\n1\n\n2\n\n3\n\n4",
        ),
        (
            "<article><p>same<p>same<p>same<p hidden>no<style>p{}",
            "same\n\nsame\n\nsame",
        ),
        ("<nav><a href=/>Home</a></nav><footer>Only furniture here</footer>", ""),
        ("no markup at all", "no markup at all"),
        ("<div>" * 5000 + "deep" + "&#" + "1" * 5000 + ";", "deep�"),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e<i style='display:none'>f<p>g",
            "ae\n\ng",
        ),
        (
            "<p>a <img hidden>b <span class=comment># c</span> <b class=lead>d",
            "a b # c d",
        ),
        (
            "<div><h1>Comments</h1><p>On writing them.</p></div>",
            "Comments\n\nOn writing them.",
        ),
        (
            "<article><h1>Title</h1><article><p>Body</p></article></article>",
            "Title\n\nBody",
        ),
    ],
    ids=range(11),
)
def test_extracts_main_text_without_site_wrapper(html, expected):
    assert extract_main_text(*build_page_expression(tokenize(html))) == expected


@pytest.mark.parametrize("depth", [70, 5000])
@pytest.mark.parametrize("start", ["<div>", "<div class=post>"])
def test_deeply_nested_elements_keep_their_roles(start, depth):
    boilerplate = (
        "<nav>Menu</nav><form>Sign up</form><div class=comments><p>A comment</div>"
    )
    html = f"<article><h1>Title</h1>{start * depth}<p>First</p>{boilerplate}<p>Last</p>"
    assert extracted(induce_wrapper(html), html) == "Title\n\nFirst\n\nLast"


@pytest.mark.parametrize("depth", [70, 5000])
def test_deeply_nested_end_tags_close_matching_elements(depth):
    nested_html = "<div>" * depth + "Deep" + "</div>" * depth
    html = f"<div><article><p>First</p>{nested_html}<p>Last</p></article></div>"
    assert (
        extract_main_text(*build_page_expression(tokenize(html)))
        == "First\n\nDeep\n\nLast"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_generalizes_to_unseen_pages(layout):
    wrapper = induce_wrapper(
        *(make_synthetic_page(layout, seed)[0] for seed in range(100, 120))
    )
    for html, article in (make_synthetic_page(layout, seed) for seed in range(10)):
        assert extracted(wrapper, html) == article


@pytest.mark.parametrize(
    "template",
    [
        "<article><h1>{title}</h1><p>{long}</p>{steps}</article>",
        "<main><h1>{title}</h1><div class=a>{short}</div><div class=b><p>{long}</p></div></main>",
        "<main><section><h1>{title}</h1><p>{long}</section><section><p>{short}</section></main>",
        "<main><div class=a><h1>{title}</h1><p>{middling}</div><div class=b><p>{long}</div></main>",
    ],
    ids=["subsections", "lead", "sections", "titled lead"],
)
def test_extracts_all_sections_of_multipart_article(template):
    def make_page(seed):
        steps = (
            f"<div><h2>{make_prose(2, n)}</h2><p>{make_prose(30, n + seed)}</div>"
            for n in range(seed)
        )
        sizes = {"title": 4, "short": 20, "middling": 80, "long": 200}
        texts = {
            name: make_prose(size, f"{name} {seed}") for name, size in sizes.items()
        }
        return template.format(steps="".join(steps), **texts)

    pages = [make_page(seed) for seed in range(6)]
    for html in pages:
        assert extracted(induce_wrapper(*pages), html) == "\n\n".join(
            re.findall(">([^<]+)", html)
        )


def test_extracts_expected_articles_and_handles_edge_cases(spark, no_broadcast):
    cases = [
        (f"https://{layout}.example/{seed}", *make_synthetic_page(layout, seed))
        for layout in LAYOUTS
        for seed in range(25)
    ]
    paragraphs = [make_prose(5, n) for n in range(20_000)]
    cases += [
        *[("https://copies.example/", *make_synthetic_page("semantic", 0))] * 4,
        (None, *make_synthetic_page("named", 0)),
        ("not a url", *make_synthetic_page("semantic", 1)),
        ("https://named.example/null", None, ""),
        ("https://named.example/empty", "", ""),
        (
            "https://long.example/",
            "<p>" + "<p>".join(paragraphs),
            "\n\n".join(paragraphs),
        ),
    ]
    keyed = [*enumerate(cases), (None, cases[0]), (0, cases[0])]
    pages = spark.createDataFrame(
        [(key, url, html) for key, (url, html, _) in keyed], PAGES_SCHEMA
    )
    pages = pages.withColumns(
        {name: lit("extra") for name in ("host", "wrapper", "text")}
    )
    expected = [(key, url, text, len(text)) for key, (url, _, text) in keyed]
    assert_rows(extract_articles(pages), *expected)
    assert_same_rows(infer_wrappers(pages), infer_wrappers(pages.repartition(3)))


def test_template_over_term_limit_is_fully_aligned(spark):
    padding = "".join(
        f"<div class=box{n}x><p>Standing text {n}</p></div>" for n in range(200)
    )
    assert len(list(induce_wrapper(padding).walk())) > MAX_WRAPPER_TERMS
    rows, expected = [], []
    for layout in ("nameless", "threaded"):
        for seed in range(25):
            url, (html, article) = (
                f"https://{layout}.example/{seed}",
                make_synthetic_page(layout, seed),
            )
            rows.append((seed, url, html + padding))
            expected.append((seed, url, article, len(article)))
    assert_rows(extract_articles(spark.createDataFrame(rows, PAGES_SCHEMA)), *expected)


def test_pruning_removes_only_rare_terms():
    base_html = "<h1>Title</h1><div><p>Text</p></div>"
    wrapper = induce_wrapper(base_html, base_html, base_html + "<nav>Once</nav>")
    assert prune_wrapper(wrapper, 1).pattern() == induce_wrapper(base_html).pattern()
    assert prune_wrapper(wrapper, 1, rare_below=1) == wrapper


def test_empty_input_returns_no_articles(spark):
    assert_rows(extract_articles(spark.createDataFrame([], PAGES_SCHEMA)))


def test_page_articles_matches_article_elements_in_sample_data(spark, sample_data):
    expected = []
    for page in records(spark.read.parquet(str(sample_data / "sf0.01/pages.parquet"))):
        parts = re.split(
            "<.*?>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(page_articles(spark, str(sample_data / "sf0.01")), *expected)
