"""Tests for HTML main text extraction. All pages, notices and reader comments are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from creaseline.llm.html_page import parse_page
from creaseline.llm.html_slots import Template, extract_article_blocks
from creaseline.llm.html_templates import infer_templates, extract_main_text
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, collect_and_check_rows, words

COPYRIGHT_NOTICE = "All rights to this text are reserved. " * 30


def create_pages_df(spark, rows):
    columns = {
        name: pa.array([row[i] for row in rows], pa.string())
        for i, name in enumerate(["url", "html"])
    }
    conflicting_cols = {
        name: pa.array([name] * len(rows), pa.string())
        for name in [*CONFLICTING_COLUMN_NAMES, "text"]
    }
    return spark.createDataFrame(pa.table(columns | conflicting_cols))


def random_sentence(rng, length=25):
    return " ".join(words(rng, length))


def make_page_with_opaque_classes(rng, page_id):
    """Build a page with non-semantic class names, so its article can only be identified by comparing pages."""
    blocks = [
        random_sentence(rng, 5),
        *(random_sentence(rng) for _ in range(1 + page_id % 6)),
    ]
    blocks += ["A line that many articles quote."] * (page_id % 3 == 0)
    comments = "".join(
        f"<div class=q><div class=w>Reader</div><p>{random_sentence(rng, 40)}</div>"
        for _ in range(page_id % 5)
    )
    html = (
        f"<div class=x><a href=/>Home</a> <a href=/{page_id}>{random_sentence(rng, 3)}</a></div><div class=y><p>{COPYRIGHT_NOTICE}</div>"
        f"<div id=z{page_id}><h1>{blocks[0]}</h1><div class=v>Offer {page_id % 4}</div>"
        + "".join(f"<p>{block}</p>" for block in blocks[1:])
        + f"<p>Thank you for reading.</p></div><div class=k>{comments}</div><div class=j>{random_sentence(rng, 30)}</div>"
    )
    return f"https://Plain.example/{page_id}", html, "\n".join(blocks)


def test_templates_separate_articles_from_static_and_dynamic_boilerplate(spark):
    rng = random.Random(1)
    rows = [make_page_with_opaque_classes(rng, page_id) for page_id in range(40)]
    article = random_sentence(rng)
    rows += [
        (
            f"http://copies.example/{n}",
            f"<div class=ad>{n}</div><article><p>{article}",
            article,
        )
        for n in range(10)
    ]
    rows += [
        rows[0],
        (None, "<p>No address", "No address"),
        (rows[1][0], None, ""),
        (None, None, ""),
        ("", "", ""),
    ]
    pages_df = create_pages_df(spark, rows)
    templates_df = infer_templates(pages_df)
    actual = collect_and_check_rows(extract_main_text(pages_df, templates_df))
    assert {row.key for row in templates_df.collect()} == {
        "plain.example",
        "copies.example",
    }
    assert Counter((row["url"], row["html"], row["text"]) for row in actual) == Counter(
        rows
    )
    assert extract_without_template(rows[0][1]) != rows[0][2]


def test_handles_empty_input(spark):
    assert (
        extract_main_text(
            create_pages_df(spark, []), infer_templates(create_pages_df(spark, []))
        ).collect()
        == []
    )


def extract_without_template(html):
    return "\n".join(
        block.text
        for block in extract_article_blocks(
            *parse_page(html), Template({}, frozenset())
        )
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain  text\nonly", "plain text only"),
        (
            "<p>a &amp;lt; b&nbsp;&#x263A; 1 < 2 un<b>bro</b>ken",
            "a &lt; b ☺ 1 < 2 unbroken",
        ),
        (
            '<title>T</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>no --><P title="a>b">yes',
            "yes",
        ),
        (
            "<article><h1>Head</h1><p><b>one<br><p>two<ul><li>x<li><a href=y>y</a></ul>",
            "Head\none\ntwo\nx\ny",
        ),
        (
            "<header>h</header><nav>n</nav><aside>a</aside><form>f</form><footer>f</footer>",
            "",
        ),
        (
            "<main><p>text <button>Buy <b>now</b></button>goes <span hidden><span>x</span>y</span>on",
            "text goes on",
        ),
        (
            "<div class='page has-sidebar'><p>kept</p><div class=cookie-notice>a longer notice</div></div>",
            "kept",
        ),
        (
            "<form><article><p>inside a page-wide form</article></form>",
            "inside a page-wide form",
        ),
        (
            "<article><p>story</p><section id=comments><article><p>a longer comment</article></section>",
            "story",
        ),
        (
            "<table><tr><td><a href=a>Start here</a><td><p>first one<p>second one<td>side",
            "first one\nsecond one",
        ),
        (
            "<h1>Head</h1><div class=t><div class=p>one</div><h2>Sub</h2><div class=p>two</div>",
            "Head\none\nSub\ntwo",
        ),
        ("</div></p><p>cut off <a href='x", "cut off"),
        ("<p>before<script>never closed", "before"),
    ],
)
def test_extracts_text_without_template(html, text):
    assert extract_without_template(html) == text


def test_long_and_deeply_nested_pages_are_not_truncated():
    lines = [f"line {i}" for i in range(50_000)]
    assert extract_without_template("<article><p>" + "<p>".join(lines)) == "\n".join(
        lines
    )
    assert extract_without_template("<div>" * 50_000 + "deep") == "deep"
