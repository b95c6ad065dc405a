"""Test main text extraction on pages with known articles. The sites and their malformed markup are synthetic."""

from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadledger.llm import queries
from loadledger.llm.alignment import lcs_positions
from loadledger.llm.extraction import extract_main_text
from loadledger.llm.html_lines import extract_text_lines
from tests.llm.corpora import as_on_a_cluster, sort_rows, table

PAGE_SCHEMA = "page_id long, url string, html string"
SEQUENCES = st.lists(st.integers(0, 4), max_size=14)


def make_non_semantic_page(*paragraphs, site="Gazette"):
    """Build a page whose markup does not distinguish boilerplate from content."""
    body = "<div>Tell a friend</div>".join(
        f"<div>{paragraph}</div>" for paragraph in paragraphs
    )
    return f"<div>The {site}</div><div>News | Sport</div>{body}<div>(c) {site}</div>"


def texts(spark, rows):
    return dict(
        extract_main_text(table(spark, rows, PAGE_SCHEMA))
        .select("page_id", "text")
        .collect()
    )


@given(SEQUENCES, SEQUENCES)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    positions = sorted(lcs_positions(left, right))
    right_iter = iter(right)
    assert len(positions) == lcs_length(0, 0) and all(
        left[position] in right_iter for position in positions
    )


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<title>t</title><script>a='</p>x'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        (
            "<p> a\n\t<b>b</b>c<br>d&nbsp;&amp;lt; &#x1F4E6;<p><i>e",
            ["a bc d &lt; 📦", "e"],
        ),
        ("<ul><li>a<li>b</ul></div></b>1 < 2 &amp", ["a", "b", "1 < 2 &"]),
        (
            '<p hidden>a<p>b<span style="display: none">c</span><![odd]>d<a href="cut',
            ["bd"],
        ),
        ("<div>" * 5_000 + "deep", ["deep"]),
    ],
    ids=["unseen", "white space", "unclosed", "hidden and cut off", "deep"],
)
def test_extracts_visible_text_lines(html, lines):
    assert [line.text for line in extract_text_lines(html)] == lines


def test_diffing_alone_removes_boilerplate_from_large_host_with_multiple_templates(
    spark,
):
    sites = ("Gazette", "Courier", "Herald")
    rows = [
        (
            n,
            f"http://e.example/{n * 7 % 900}",
            make_non_semantic_page(f"a{n}", f"b{n}", site=sites[n % 3]),
        )
        for n in range(900)
    ]
    with as_on_a_cluster(spark):
        assert texts(spark, rows) == {n: f"a{n}\n\nb{n}" for n in range(900)}


def test_diffs_only_against_other_articles_on_same_host(spark):
    rows = [
        (1, "http://a.example/x", make_non_semantic_page("one", "quoted")),
        (
            2,
            "HTTPS://user@A.example/x?utm=1#top",
            make_non_semantic_page("one", "quoted"),
        ),
        (3, "http://a.example/y", make_non_semantic_page("two", "quoted")),
        (4, "http://a.example/x2", make_non_semantic_page("three", "four")),
        (5, "http://b.example/x", make_non_semantic_page("alone")),
    ]
    actual = texts(spark, rows)
    assert (actual[1], actual[2], actual[3], actual[4]) == (
        "one\n\nquoted",
        actual[1],
        "two\n\nquoted",
        "three\n\nfour",
    )
    assert actual[5] == "The Gazette\n\nNews | Sport\n\nalone\n\n(c) Gazette"


def test_markup_rules_remove_varying_boilerplate_and_preserve_repeated_prose(spark):
    def make_page(n):
        return (
            f'<body class="sidebar"><header>Issue {n}</header><nav>menu {n}</nav><div class="top-ad">buy {n}</div>'
            f'<form><article class="has-comments"><header><h1>Title {n}</h1></header><p>Same sentence.</p>'
            f'<div>Print this</div><aside>see {n}</aside><form>vote {n}</form><div id="comments">'
            f"<article><p>reply {n}</p></article></div></article></form><div>{n}</div><footer>page {n}</footer>"
        )

    rows = [(n, f"http://c.example/{n}", make_page(n)) for n in range(3)]
    assert texts(spark, rows) == {n: f"Title {n}\n\nSame sentence." for n in range(3)}


def test_handles_edge_case_rows(spark):
    long_page_lines = [f"line {n}" for n in range(30_000)]
    rows = [
        (1, None, "<p>a"),
        (1, None, "<p>a"),
        (2, None, "<p>a<p>b"),
        (None, "", None),
        (3, "no url", ""),
    ]
    rows += [
        (4, "http://d.example", "<p>".join(long_page_lines)),
        (5, "http://d.example", '<a href="/">home</a>'),
    ]
    actual = (
        extract_main_text(table(spark, rows, PAGE_SCHEMA))
        .select("page_id", "url", "text")
        .collect()
    )
    expected = ["a", "a", "a\n\nb", "", "", "\n\n".join(long_page_lines), ""]
    assert sort_rows(actual) == sort_rows(
        (*row[:2], text) for row, text in zip(rows, expected)
    )
    assert texts(spark, []) == {}


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    rows = (
        queries.page_main_texts(spark, sample_dir)
        .join(pages_df, ["page_id", "url"])
        .collect()
    )
    assert len(rows) == pages_df.count()
    for row in rows:
        article = row.html[row.html.index("<article>") : row.html.index("</article>")]
        assert (row.text, row.n_chars) == (
            "\n\n".join(line.text for line in extract_text_lines(article)),
            len(row.text),
        )
