"""Tests for main-text extraction on synthetic websites."""

import html
import math
import re

import pytest

from cellfade.llm.joins import MAX_BROADCAST_BYTES_KEY
from cellfade.llm.queries import page_texts
from cellfade.llm.style_tree import extract_main_text, build_site_style_tree
from tests.llm import corpus
from tests.llm.corpus import generate_text, table
from tests.support.compare import assert_rows
from tests.support.sessions import settings

PAGES_SCHEMA = "url string, html string, expected string"


def unlabelled_page(number: int) -> tuple[str, str, str]:
    """Return (url, html, expected text) for a page whose markup does not distinguish boilerplate from content."""
    blocks = [generate_text(number * 10 + k, 12) for k in range(2 + number % 4)]
    article = f"<h2>{blocks[0]}</h2>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    links = "".join(
        f"<div><a href='/{k}'>{generate_text(number + k, 3)}</a></div>"
        for k in range(4)
    )
    page_html = (
        f"<div><p>{generate_text(-1, 150)}</p></div><div>{links}</div>"
        f"<div><div>{article}<div>Tell a friend about this story</div></div><div><p>{generate_text(-2, 90)}</p></div></div>"
        f"<p>Page made in {number} ms</p>"
    )
    return f"https://User@NEWS.example.org:{number}/story", page_html, " ".join(blocks)


SINGLE_PAGES = [
    (None, ""),
    ("", ""),
    ("just 1 < 2 &amp; text", "just 1 < 2 & text"),
    ("<nav>Home</nav><footer>Imprint</footer>", ""),
    (
        "<P>a<B>b</B>\n c<BR>d<P>e&nbsp;&#233;&#x1F50B;&lt;i&gt;</p></div>f<!-- <p>no",
        "ab c d e é🔋<i> f",
    ),
    (
        "<script>a='</p>'</script><style>p{}</style><title>t</title><p title='a>b'>kept<img src=x><script>lost",
        "kept",
    ),
    ("<table><tr><td>a<td>b<tr><td>c<td>d</table><ul><li>e<li>f</ul>", "a b c d e f"),
    (
        "<header><h1>Site</h1></header><div class='cookie-notice'>We use cookies</div><div class='has-sidebar'><main>"
        "<article><header><h1>Title</h1></header><p>One <a href=x>link</a>.<div class=ad>Buy</div><p hidden>No</p>"
        "<ul><li>Two</ul><form><label>Mail</label></form><pre><span class=comment># three</span></pre></article>"
        f"<section id=comments><article><p>{generate_text(1, 200)}</p></article></section></main><aside>More</aside></div>",
        "Title One link. Two # three",
    ),
    (
        f"<form><div id=menu>Home</div><div><h1>Title</h1><p>{generate_text(1, 50)}</p></div></form>",
        f"Title {generate_text(1, 50)}",
    ),
    ("<div>" * 20_000 + "deep" + "</span>" * 20_000 + "<a " + "b='c " * 20_000, "deep"),
    ("<div><h1>x" * 20_000, " ".join("x" * 20_000)),
    (f"&#{'9' * 5000};", "\ufffd"),
    (f"<article><p>{generate_text(2, 100_000)}", generate_text(2, 100_000)),
]


def assert_extracted_text(pages):
    rows = pages.select("text", "expected").collect()
    assert [row.text for row in rows] == [row.expected for row in rows]


def test_extracts_articles_from_sample_pages(spark, sample):
    expected = []
    for page_id, url, page_html in sample.table("pages").itertuples(index=False):
        article = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(page_texts(spark, str(sample)), expected)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_style_tree_removes_boilerplate_without_markup_hints(spark, broadcast_bytes):
    rows = [
        *map(unlabelled_page, [*range(20), *[0] * 10]),
        (None, None, ""),
        ("other.example.org", "<p>a", "a"),
    ]
    with settings(spark, {MAX_BROADCAST_BYTES_KEY: broadcast_bytes}):
        pages = extract_main_text(
            corpus.with_clashing_columns(
                table(spark, rows, PAGES_SCHEMA), "text", "node"
            )
        )
        assert_extracted_text(pages)
        assert pages.count() == len(rows) and corpus.keeps_clashing_columns(pages)


def test_excludes_unlabelled_comments_that_vary_by_page(spark):
    rows = []
    for k in range(6):
        comments = "".join(
            f"<div><div>{generate_text(k + n, 2)}</div><p>{generate_text(-k - n, 70)}</p></div>"
            for n in range(k)
        )
        article = f"<div><h1>{generate_text(k, 5)}</h1></div><div><p>{generate_text(k + 20, 40)}</p><p>{generate_text(k + 40, 3)}</p></div>"
        page_html = f"<div class=site-header>{generate_text(k, 9)}</div><div>{article}</div><div>{comments}</div><p>{generate_text(k, 8)}"
        rows.append(
            (
                "//example.org",
                page_html,
                f"{generate_text(k, 5)} {generate_text(k + 20, 40)} {generate_text(k + 40, 3)}",
            )
        )
    assert_extracted_text(extract_main_text(table(spark, rows, PAGES_SCHEMA)))


def test_removes_boilerplate_containing_page_specific_text(spark):
    rows = []
    for k in range(20):
        title, blocks = generate_text(k, 3), [
            generate_text(100 + 10 * k + n, 12) for n in range(2 + k % 3)
        ]
        article = f"<h2>{title}</h2>" + "".join(f"<p>{block}</p>" for block in blocks)
        header, footer = (
            f"<div>{generate_text(seed, 40)} {title} {generate_text(seed + 1, 40)}</div>"
            for seed in (1000, 2000)
        )
        rows.append(
            (
                "//example.org",
                f"{header}<div>{article}</div>{footer}",
                " ".join([title, *blocks]),
            )
        )
    assert_extracted_text(extract_main_text(table(spark, rows, PAGES_SCHEMA)))


def test_preserves_articles_when_host_has_only_near_duplicates(spark):
    bodies = [f"{generate_text(1, 300)} {generate_text(k, 1)}" for k in range(4)]
    template = (
        "<nav>Home</nav><div><h1>Title</h1><div class=lead>{}</div><p>{}</p></div>"
    )
    rows = [
        (
            "//example.org",
            template.format(generate_text(2, 30), body),
            f"Title {generate_text(2, 30)} {body}",
        )
        for body in bodies
    ]
    assert_extracted_text(extract_main_text(table(spark, rows, PAGES_SCHEMA)))


def test_detects_boilerplate_independently_per_host(spark):
    rows = [
        (f"https://host{k}.example.org/", *unlabelled_page(k)[1:]) for k in range(5)
    ]
    assert all(
        generate_text(-1, 150) in row.text
        for row in extract_main_text(table(spark, rows, PAGES_SCHEMA)).collect()
    )


def test_standalone_pages_fall_back_to_markup_heuristics(spark):
    assert_extracted_text(
        extract_main_text(
            table(spark, [(None, *page) for page in SINGLE_PAGES], PAGES_SCHEMA)
        )
    )


def test_preserves_article_when_host_has_only_exact_duplicates(spark):
    assert_extracted_text(
        extract_main_text(
            table(spark, [("//example.org", *SINGLE_PAGES[7])] * 4, PAGES_SCHEMA)
        )
    )


def test_node_importance_equals_entropy_across_pages(spark):
    rows = [
        ("//example.org", page_html, None)
        for page_html in ("<p>a", "<p>a", "<p>b", "<p>c<div></div>")
    ]
    body_entropy = -(0.75 * math.log(0.75, 4) + 0.25 * math.log(0.25, 4))
    assert_rows(
        build_site_style_tree(table(spark, rows, PAGES_SCHEMA)).drop("node"),
        [(4, 2, body_entropy, 1), (4, 1, 0, 0.75)],
        1e-6,
    )


def test_empty_input(spark):
    assert_rows(extract_main_text(table(spark, [], PAGES_SCHEMA)), [])
