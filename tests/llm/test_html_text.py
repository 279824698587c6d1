"""Tests for HTML main text extraction. All pages are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter
from html import unescape

import pytest

from orderloom.llm.html_text import build_style_trees, extract_main_text
from orderloom.llm.runtime import read_table
from tests.llm.corpus import count_value_combinations, create_dataframe, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"

SINGLE_PAGE_CASES = [
    (None, ""),
    ("", ""),
    ("just  text, 1 < 2", "just text, 1 < 2"),
    ("<nav>Home</nav><footer>Legal</footer>", ""),
    (
        """<!DOCTYPE html><HTML><head><title>Tab</title><style>p{}</style>
        <script>var end = "</p>";</script></head><body class="has-sidebar">
        <header><h1>Site</h1></header><div id="cookieNotice">We use cookies</div>
        <main><article><header><h1>Title</h1></header><!-- <p>hidden</p> -->
        <p title="a > b">Fish &amp; ch<b>ips</b>&nbsp;&#8364;5<br>a day<p>Unclosed
        <div class="ad-slot">Buy</div><ul><li>One<li><a href="/x">Two</a></ul>
        <h2 id="comments">On comments</h2><p hidden>No</p><p>&lt;p&gt; &amp;amp;</article>
        <section class="comments"><article>A far longer comment than the article itself, which
        goes on and on and on and on and on and on.</article></section>
        <form><label>Mail</label><input></form></main><aside>More</aside>""",
        "Title Fish & chips €5 a day Unclosed One Two On comments <p> &amp;",
    ),
    (
        "<div><a href=/>Home</a> | <a href=b>News</a></div><div><p>Plain <a href=/c>story</a> here",
        "Plain story here",
    ),
    (
        "<form><div class=menu>Menu</div><div><h1>All</h1><p>in a form</div></form>",
        "All in a form",
    ),
    (
        '<article class="post tag-social"><h1>Tagged</h1><p>post</article>',
        "Tagged post",
    ),
    ("<table><tr><td>a<td>b<tr><td>c</table></div></p>", "a b c"),
    ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ("text" + '<a href="x" ' * 50_000, "text"),
    (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;", "\N{REPLACEMENT CHARACTER} A"),
    ("<article>" + "<p>long</p>" * 30_000, " ".join(["long"] * 30_000)),
]


def generate_single_line_text(seed, n_words):
    return " ".join(generate_text(seed, n_words).split())


def render_templated_page(article, visitor_number=0):
    """Wrap the article in a template with no semantic markup to identify the main content."""
    return (
        f"<div><div>{generate_single_line_text(1, 90)}</div><div>{article}<div class=x7>{generate_single_line_text(2, 12)}</div></div>"
        f"<div><p>{generate_single_line_text(3, 30)}</p><p>Visitor {visitor_number}</p></div></div>"
    )


def texts(spark, rows):
    return dict(
        count_value_combinations(
            extract_main_text(create_dataframe(spark, rows, PAGE_SCHEMA)),
            "page_id",
            "text",
        ).keys()
    )


def test_single_page_extraction_uses_markup_heuristics(spark):
    rows = [
        (i, f"http://host{i}.example/", html)
        for i, (html, _) in enumerate(SINGLE_PAGE_CASES)
    ]
    assert texts(spark, rows) == {
        i: text for i, (_, text) in enumerate(SINGLE_PAGE_CASES)
    }


def test_style_tree_removes_boilerplate_without_semantic_markup(spark):
    articles = {
        i: [generate_single_line_text(100 + 9 * i + k, 15) for k in range(1 + i % 4)]
        for i in range(13)
    }
    urls = ["https://Site.example:8080/a", "http://site.example?b"] * 6 + [
        "http://other.example"
    ]
    rows = [
        (
            i,
            urls[i],
            render_templated_page(
                "".join(f"<p>{text}</p>" for text in [*paragraphs, "The end."]), i
            ),
        )
        for i, paragraphs in articles.items()
    ]
    actual = texts(spark, rows)
    assert generate_single_line_text(1, 90) in actual.pop(12)
    assert actual == {i: " ".join([*articles[i], "The end."]) for i in range(12)}


def make_templated_site(url, first_id=0):
    """Return 12 page rows that share a template, and their article text keyed by page ID."""
    rows, articles = [], {}
    for i in range(first_id, first_id + 12):
        paragraphs = [
            generate_single_line_text(100 + 9 * i + k, 15) for k in range(1 + i % 4)
        ]
        rows.append(
            (
                i,
                url,
                render_templated_page(
                    "".join(f"<p>{text}</p>" for text in paragraphs), i
                ),
            )
        )
        articles[i] = " ".join(paragraphs)
    return rows, articles


def make_plain_pages(url, page_ids):
    return [
        (i, url, f"<article><p>{generate_single_line_text(i, 8)}</p></article>")
        for i in page_ids
    ]


def test_removes_template_from_small_and_large_hosts(spark):
    rows, articles = make_templated_site("http://site.example")
    assert texts(spark, rows) == articles
    plain_page_ids = range(12, 3000)
    actual = texts(
        spark, rows + make_plain_pages("http://site.example", plain_page_ids)
    )
    assert actual == articles | {
        i: generate_single_line_text(i, 8) for i in plain_page_ids
    }


def test_rare_nodes_are_scoped_to_host_regardless_of_page_id(spark):
    rows, articles = make_templated_site("http://site.example")
    rows = [(None, url, html) for _, url, html in [*rows, rows[0]]]
    other_host_row = (None, "http://other.example", rows[0][2])
    rows += [other_host_row, (None, "http://site.example", None)]
    rows += make_plain_pages("http://site.example", range(3000))
    extracted_df = extract_main_text(create_dataframe(spark, rows, PAGE_SCHEMA)).where(
        "page_id IS NULL"
    )
    expected = [
        *articles.values(),
        articles[0],
        texts(spark, [other_host_row])[None],
        "",
    ]
    assert count_value_combinations(extracted_df, "text") == Counter(
        (text,) for text in expected
    )


def test_saved_trees_store_rare_nodes_separately_and_apply_to_new_pages(
    spark, tmp_path
):
    url = "http://site.example"
    trees_path = str(tmp_path / "trees")
    training_rows = make_templated_site(url)[0] + make_plain_pages(url, range(12, 3000))
    build_style_trees(
        create_dataframe(spark, training_rows, PAGE_SCHEMA)
    ).write.parquet(trees_path)
    trees_df = spark.read.parquet(trees_path)
    rows, articles = make_templated_site(url, first_id=5000)
    extracted_df = extract_main_text(
        create_dataframe(spark, rows, PAGE_SCHEMA), trees_df
    )
    assert count_value_combinations(extracted_df, "page_id", "text") == Counter(
        articles.items()
    )
    assert count_value_combinations(trees_df, "is_common", "size(tree)") == {
        (True, 2): 1,
        (False, 1): 5,
    }


@pytest.mark.parametrize("hide_roles", [False, True])
def test_sample_articles_are_extracted_exactly(spark, sample_tables, hide_roles):
    pages = read_table(
        spark, sample_tables, "pages", "page_id", "url", "html"
    ).collect()
    pages_per_host = Counter(page.url.split("/")[2] for page in pages)
    rows, expected = [], {}
    for page_id, url, html in pages:
        article = re.search("(?s)<article>(.*)</article>", html)[1]
        if hide_roles:
            html = re.sub(r"(</?)(nav|article|footer|div)\b[^>]*>", r"\1div>", html)
        if not hide_roles or pages_per_host[url.split("/")[2]] >= 5:
            rows.append((page_id, url, html))
            expected[page_id] = " ".join(
                unescape(re.sub("<[^>]*>", " ", article)).split()
            )
    assert len(expected) > 100
    assert texts(spark, rows) == expected


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    html = f"<nav>Menu</nav><article><h1>Same</h1><div>{generate_single_line_text(5, 40)}</div></article>"
    rows = [(i, f"http://site.example/{i}", html) for i in range(9)]
    assert set(texts(spark, rows).values()) == {
        f"Same {generate_single_line_text(5, 40)}"
    }


def test_importance_scores_match_smoothed_entropy(spark):
    bodies = ["<p>same</p>", "<p>same</p>", "<p>else</p>", "<h2>more</h2>"]
    pages_df = create_dataframe(
        spark, [(1, "http://site.example", body) for body in bodies], PAGE_SCHEMA
    )
    (root,) = build_style_trees(pages_df).first().tree
    layout_entropy = -(0.75 * math.log(0.75, 4) + 0.25 * math.log(0.25, 4))
    assert root.layouts == 2
    assert root.presentation == pytest.approx((4 * layout_entropy + 1) / 5, abs=1e-6)
    assert root.content == pytest.approx(
        (4 * (1 - math.log(2, 4) / 2) + 1) / 5, abs=1e-6
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(None, None, "<p>é😀"), (1, "no url", "<p>a"), (1, "no url", "<p>a")]
    rows += [(2, "http://site.example", None)] * 3
    pages_df = create_dataframe(spark, rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS site", "2 AS text", "3 AS tree"
    )
    assert count_value_combinations(
        extract_main_text(pages_df), "page_id", "text", "n_chars"
    ) == Counter({(None, "é😀", 2): 1, (1, "a", 1): 2, (2, "", 0): 3})
    assert texts(spark, []) == {}
