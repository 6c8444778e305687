"""Tests for main text extraction. All pages are synthetic."""

import html
import math
import random
import re
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from tests.builders import table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns
from wattloom.llm import dom, extraction, jobs
from wattloom.llm.extraction import composite_density, extract_main_text, main_text

PARAGRAPHS = [
    f"Paragraph {n} tells at some length what happened, and why it mattered to all there."
    for n in range(5)
]
ARTICLE_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
EXPECTED_TEXT = " ".join(["The title", *PARAGRAPHS])
TITLE_HTML = "<h1>The title</h1>"
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(12))
COMMENTS_HTML = "".join(
    f"<div><b>Reader {n}</b><p>{'I have a great deal to say here. ' * 9}</p></div>"
    for n in range(9)
)
COMMENT_THREAD_HTML = "".join(
    f'<div class="c7"><a href="/u/{n}">Reader {n}</a> today<p>{"So I say. " * 20 * n}Yes.<p><a href="#">Reply</a></div>'
    for n in range(9)
)
TEASERS_HTML = "".join(
    f'<div><h3><a href="/{n}">Story {n}</a></h3><p>A little about it.</p></div>'
    for n in range(5)
)
ADVERT_HTML = (
    '<div class="x4"><a href="/shoes">Buy the best shoes now at half price</a></div>'
)
COOKIE_NOTICE_HTML = "<div><p>We use cookies to improve this site. By continuing you agree to this.</p></div>"
OPENING = ARTICLE_HTML[: ARTICLE_HTML.rindex("<p>")]
ENDING = ARTICLE_HTML[ARTICLE_HTML.rindex("<p>") :]

LAYOUTS = {
    "thread beside the text": f"<div>{TITLE_HTML}<div>{ARTICLE_HTML}</div><div>{COMMENT_THREAD_HTML}</div></div>",
    "thread after the paragraphs": f"<article>{TITLE_HTML}{ARTICLE_HTML}<h3>Your turn</h3>{COMMENT_THREAD_HTML}</article>",
    "thread and no main heading": f"<div><div><h2>The title</h2>{ARTICLE_HTML}</div><div>{COMMENT_THREAD_HTML}</div></div>",
    "comments known by their heading": f"<article>{TITLE_HTML}{ARTICLE_HTML}<div><h3>9 Comments</h3>{COMMENTS_HTML}</div></article>",
    "nested articles": f"<article>{TITLE_HTML}{ARTICLE_HTML}<section>{'<article><p>I agree.</article>' * 3}</section></article>",
    "teasers inside": f"<div>{TITLE_HTML}{ARTICLE_HTML}<div><h3>More</h3>{TEASERS_HTML}</div></div>",
    "unnamed advert": f"<div>{TITLE_HTML}{OPENING}{ADVERT_HTML}{ENDING}</div>",
    "text in two boxes": f"<div>{TITLE_HTML}<div>{OPENING}</div>{ADVERT_HTML}<div>{ENDING}</div></div>",
    "nothing around the text": f"{COOKIE_NOTICE_HTML}<ul>{NAV_LINKS_HTML}</ul>{TITLE_HTML}{ARTICLE_HTML}<div>All rights are reserved by us.</div>",
    "wrapper named for its layout": f'<div class="content sidebar-right"><h2>The title</h2>{ARTICLE_HTML}</div><p>Ours',
    "semantic": f"<header><h1>Site</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><main><article>{TITLE_HTML}{ARTICLE_HTML}"
    f"<footer>Filed under news</footer></article><aside><p>{PARAGRAPHS[0]}</p></aside></main><footer>Ours</footer>",
    "named divisions": f'<div id="header">A site</div><div class="cookieBanner">We use cookies here.</div>'
    f'<div class="page has-sidebar"><div class="post">{TITLE_HTML}{ARTICLE_HTML}</div><div class="left-sidebar">About</div></div>',
    "unnamed divisions": f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>We use cookies, to which you agree by staying here.</div>"
    f"<div><div>{TITLE_HTML}{ARTICLE_HTML}</div><div><ul>{NAV_LINKS_HTML}</ul></div></div><div>All rights are reserved by us.</div>",
    "title beside the text": f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>{TITLE_HTML}<div>{ARTICLE_HTML}</div></div><div>Imprint</div>",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{TITLE_HTML}{ARTICLE_HTML}<tr><td>Printed on recycled pixels</table>",
    "longer comments": f'<div>{TITLE_HTML}{ARTICLE_HTML}</div><section id="comments"><h2>Comments</h2>{COMMENTS_HTML}</section>',
    "unnamed comments": f"<div><div>{TITLE_HTML}{ARTICLE_HTML}</div><div><h3>What you said</h3>{COMMENTS_HTML}</div></div>",
    "lesser heading": f"<div><h1>A site</h1>Its motto</div><div><div><h2>The title</h2>{ARTICLE_HTML}</div>"
    f"<div><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}<p>{PARAGRAPHS[2]}</div></div>",
    "comments inside": f'<article>{TITLE_HTML}{ARTICLE_HTML}<div class="comment-list">{COMMENTS_HTML}</div></article>',
    "form around all": f"<form><ul>{NAV_LINKS_HTML}</ul><div>{TITLE_HTML}{ARTICLE_HTML}<form><label>Mail</label><input></form></div></form>",
    "sections": f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>{TITLE_HTML}<section><p>{PARAGRAPHS[0]}</section>"
    f"<section>{ARTICLE_HTML[ARTICLE_HTML.index('<p>', 1) :]}</section></div>",
    "lines without paragraphs": f"<ul>{NAV_LINKS_HTML}</ul><div>The title<br>{'<br><br>'.join(PARAGRAPHS)}</div>",
    "things in between": f'<article>{TITLE_HTML}<div class="ad-slot">Buy</div><script>"<p>no</p>"</script><!-- <p>no -->'
    f'<p hidden>no</p><span class="sponsored">no</span>{ARTICLE_HTML}<ul>{NAV_LINKS_HTML}</ul><button>Like</button></article>',
}


def article_element(page):
    element = re.search("<article>.*</article>", page, re.S)[0]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", element)).split())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<head><title>Not this</title><style>p {}</style></head>"
    assert (
        main_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>")
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("just  text", "just text"),
        (
            "<p>a &amp;lt; b&#x21;&nbsp; caf&eacute;\n\t<b>un</b>broken<br>next",
            "a &lt; b! café unbroken next",
        ),
        (
            '<article><p>See <a href="x">this</a>.<p><a href="y">One</a> <a href="z">two</a>',
            "See this. One two",
        ),
        (
            "<article><ul><li>x<li hidden>no<li>y</ul><div><button>never closed</div><p hidden>no<p>z",
            "x y z",
        ),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        ("</div></p><![bogus[x]]><p>1 < 2</span></article>", "1 < 2"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<article>" + "<div>" * 20000 + "deep", "deep"),
        (f'<p title="&#{"1" * 5000};">a&#{"9" * 5000};b', "a\ufffdb"),
        (f"<p>&#{'0' * 5000}65;&#{'0' * 5000};&#000128512;", "A\ufffd\U0001f600"),
    ],
    ids=range(11),
)
def test_handles_edge_case_pages(page, text):
    assert main_text(page) == text


def test_prefers_short_article_over_longer_cookie_notice():
    page = f"{COOKIE_NOTICE_HTML}<div><div>{TITLE_HTML}<p>Just a few words.</p></div><div>{TEASERS_HTML}</div></div>"
    assert main_text(page) == "The title Just a few words."


@pytest.mark.parametrize(
    "part",
    [
        '<section><h2><a href="#{n}">Step {n}</a></h2><p>Do this next.</p></section>',
        '<section><h2><a href="/{n}">Shoe {n}</a></h2>' + ARTICLE_HTML + "</section>",
        "<section><h2>Comments</h2><p>They start with a hash in listing {n}.</p></section>",
        '<div><p>See <a href="/{n}">the report</a>.</p><p>It says more.</p></div>',
        '<table><tr><td><a href="/{n}">Town</a><td>It lies by a river'
        '<tr><td><a href="/">City</a><td>By the sea</table>',
    ],
    ids=[
        "anchored headings",
        "linked chapters",
        "chapter on comments",
        "linked sentences",
        "linked rows",
    ],
)
def test_repeated_article_sections_are_not_treated_as_a_listing(part):
    article = f"<article>{TITLE_HTML}{ARTICLE_HTML}{''.join(part.format(n=n) for n in range(3))}</article>"
    assert main_text(article).replace(" ", "") == re.sub("<[^>]*>| ", "", article)


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize(
    "part",
    [
        '<section id="related-work"><h2>Related work</h2><p>Others have tried.</p></section>',
        '<section id="social-impact" class="social-impact"><p>It changed the town.</p></section>',
        '<section id="discussion"><h2>Discussion</h2><p>We may be wrong.</p></section>',
        '<h2 id="binary-search">Binary search</h2><p>Halve it.</p><h2 id="cookies">Cookies</h2><p>Bake them.</p>',
        "<ul>" + '<li><a href="/x">A tool</a> for cutting wood</li>' * 3 + "</ul>",
        "<ol>"
        + '<li><h3><a href="/x">A tool</a></h3><p>It cuts wood.</p></li>' * 3
        + "</ol>",
        f"<p>We drew on these:</p><ul>{NAV_LINKS_HTML}</ul>",
        *(
            f'<{tag}><h2><a href="/x">A chapter</a></h2><p>{"So it went. " * num_sentences}</p></{tag}>'
            * 2
            for tag in ("section", "div")
            for num_sentences in (2, 26, 45)
        ),
    ],
    ids=range(13),
)
def test_keeps_article_sections_regardless_of_anchor_links_or_length(wrapper, part):
    article = f"<{wrapper}>{TITLE_HTML}{ARTICLE_HTML}{part}</{wrapper}>"
    page = f"<div><ul>{NAV_LINKS_HTML}</ul></div>{article}<div>All rights are reserved by us.</div>"
    assert main_text(page).replace(" ", "") == re.sub("<[^>]*>| ", "", article)


@pytest.mark.parametrize(
    "intruder",
    [
        '<div>We use cookies, to which you agree by staying here. <a href="/ok">Accept</a></div>',
        "<div><p>We use cookies, to which you agree by staying here.</p><button>Accept</button></div>",
        "<div><p>Get our letter every week.</p><input name=mail></div>",
        COMMENTS_HTML,
        f"<div><h3>What you said</h3>{COMMENTS_HTML}</div>",
    ],
    ids=range(5),
)
def test_removes_unlabelled_notices_and_comments_inside_article(intruder):
    assert (
        main_text(f"<article>{TITLE_HTML}{ARTICLE_HTML}{intruder}</article>")
        == EXPECTED_TEXT
    )


def random_nested_divs(rng, depth):
    """Generate nested divs with no ids, classes or headings, so only text density distinguishes them."""
    words = " ".join(f"w{rng.randrange(1000)}" for _ in range(rng.choice([2, 5, 40])))
    link_divs = [
        f'<div><a href="/">{words}</a></div>',
        f'<div>{words}. <a href="/">On</a></div>',
    ]
    leaves = [f"<p>{words}.</p>"] * 4 + link_divs
    if depth == 0 or rng.random() < 0.3:
        return rng.choice(leaves)
    return (
        "<div>"
        + "".join(random_nested_divs(rng, depth - 1) for _ in range(rng.randint(2, 5)))
        + "</div>"
    )


def reference_main_text(page):
    body = ElementTree.fromstring(page)

    def get_text(element):
        return "".join(element.itertext())

    def count_link_chars(element):
        return sum(len(get_text(link)) for link in element.iter("a"))

    def get_child_blocks(element):
        return [child for child in element if child.tag != "a"]

    def compute_density(element):
        chars = len(get_text(element))
        link_chars = count_link_chars(element)
        tags = max(len(list(element.iter())) - 1, 1)
        link_tags = max(len(list(element.iter("a"))), 1)
        link_ratio = max(
            count_link_chars(body) / len(get_text(body)), extraction.LEAST_LINK_SHARE
        )
        base = math.log(
            chars / max(chars - link_chars, 1) * link_chars
            + link_ratio * chars
            + math.e
        )
        return (
            chars
            / tags
            * math.log(chars / max(link_chars, 1) * tags / link_tags)
            / math.log(base)
        )

    def extract_content(element):
        if element.find(".//a") is not None and not 0 < compute_density(
            element
        ) >= compute_density(content_root):
            return []
        return (
            [
                block
                for child in get_child_blocks(element)
                for block in extract_content(child)
            ]
            if get_child_blocks(element)
            else [get_text(element)]
        )

    content_root = max(
        filter(get_child_blocks, body.iter()),
        key=lambda element: sum(map(compute_density, get_child_blocks(element))),
    )
    return " ".join(
        block
        for child in get_child_blocks(content_root)
        for block in extract_content(child)
    )


def test_pages_without_markup_hints_match_reference_implementation():
    rng = random.Random(1)
    for _ in range(200):
        page = f"<body>{''.join(random_nested_divs(rng, 3) for _ in range(3))}</body>"
        assert main_text(page) == reference_main_text(page)


def test_sample_pages_require_density_but_not_semantic_markup(data_root, monkeypatch):
    pages = pq.read_table(data_root / "sf0.1/pages.parquet")["html"].to_pylist()
    non_semantic_pages = [
        re.sub(r"<(/?)(?:article|footer|nav|div)\b[^>]*>", r"<\1div>", page)
        for page in pages
    ]
    assert (
        list(map(main_text, pages))
        == list(map(main_text, non_semantic_pages))
        == list(map(article_element, pages))
    )
    monkeypatch.setattr(extraction, "composite_density", lambda node, link_ratio: 1.0)
    assert (
        sum(main_text(layout) == EXPECTED_TEXT for layout in LAYOUTS.values())
        < len(LAYOUTS) * 2 / 3
    )
    monkeypatch.setattr(extraction, "composite_density", lambda node, link_ratio: 0.0)
    assert not any(main_text(page) == article_element(page) for page in pages)


def test_keeps_posts_when_page_contains_only_posts():
    posts = "".join(
        f'<div class="c7"><a href="/u/{n}">Reader {n}</a><p>{PARAGRAPHS[n]}</p></div>'
        for n in range(5)
    )
    assert main_text(f"<div>{posts}</div>") == " ".join(
        f"Reader {n} {PARAGRAPHS[n]}" for n in range(5)
    )


def test_density_matches_published_formula():
    node = dom.parse(
        '<div><p>twelve chars</p><p>and <a href="x">link</a></p></div>'
    ).children[0]
    assert (node.chars, node.tags, node.link_chars, node.link_tags) == (20, 3, 4, 1)
    base = math.log(20 / 16 * 4 + 0.25 * 20 + math.e)
    assert composite_density(node, 0.25) == pytest.approx(
        20 / 3 * math.log(20 / 4 * 3 / 1, base)
    )


def test_handles_null_duplicate_and_long_pages_and_preserves_columns(spark):
    rows = [
        (1, None, "old"),
        (2, "<p>a", None),
        (2, "<p>a", None),
        (None, f"<article>{ARTICLE_HTML * 3000}</article>", None),
    ]
    pages_df = with_conflicting_columns(
        table(spark, rows, "page_id long, html string, text string")
    )
    result_df = extract_main_text(pages_df, "\n")
    assert result_df.columns == pages_df.columns
    expected = [(1, ""), (2, "a"), (2, "a"), (None, "\n".join(PARAGRAPHS * 3000))]
    assert_same_rows(result_df.select("page_id", "text"), expected)
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_sample_page_texts_match_article_elements(spark, data_root):
    pages = collect_rows(
        jobs.table(spark, data_root / "sf0.01", "pages").select(
            "page_id", "url", "html"
        )
    )
    expected = [
        (page_id, url, article_element(page), len(article_element(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(jobs.page_texts(spark, data_root / "sf0.01"), expected)
