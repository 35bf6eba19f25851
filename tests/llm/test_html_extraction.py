"""Test wrapper induction and main text extraction. All page content is synthetic."""

from __future__ import annotations

import html
import re
from functools import reduce
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chattermap.llm import queries, wrappers
from chattermap.llm.html_extraction import extract_main_text, infer_wrappers, main_text
from chattermap.llm.html_tokens import TextBlock, StartTag, tokenize
from tests.llm.examples import (
    LONG_TEXT,
    PAGES_SCHEMA,
    prose,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, frame

MENU = "<ul>" + '<li><a href="/x">Section</a>' * 4 + "</ul>"
TEMPLATES = {
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header>"
    "<h1>{title}</h1></header>{body}<aside>{other}</aside><div class='ad-slot'>{other}</div>"
    "<footer>Tags</footer></article><section id=comments>{comments}</section></main>"
    "<form><p>{other}<input></form><footer>{other}</footer>",
    "classes": "<div class='page has-sidebar'><div class=cookieNotice>{other}</div><div class=post>"
    "<h1>{title}</h1><div class=text>{body}</div></div><div id=sidebar><p>{other}</div></div>"
    "<div class=comment-list>{comments}</div>",
    "nameless": "<div class=a>{menu}</div><div class=b><h1>{title}</h1>{body}<div class=n>We use "
    "biscuits.</div>{menu}</div><div class=c>{comments}</div><div class=d>"
    + "Legal. " * 400,
    "table": "<table><tr><td class=l>{menu}<td class=m><div class=t><h1>{title}</h1></div>"
    "<div class=u>{body}</div><td class=r>{other}</table>",
    "bare": "<body><div>{menu}</div><h1>{title}</h1>{body}<div class=z>All rights reserved</div>",
}


def generate_page(template: str, seed: int) -> tuple[str, str]:
    """Return a generated HTML page and its expected main text."""
    title = prose(seed, 5)
    lines = prose(seed + 100, 30 * (1 + seed % 4)).split("\n")
    comment_texts = [prose(seed - i, 25) for i in range(seed % 4)]
    comments = [
        f"<div class=k><b>reader{i}</b><p>{text}</div>"
        for i, text in enumerate(comment_texts)
    ]
    page = template.format(
        title=title,
        body="".join(f"<p>{line}</p>" for line in lines),
        menu=MENU,
        other=prose(seed + 200, 12),
        comments="".join(comments),
    )
    return page, "\n".join([title, *lines])


def induce_wrapper(*pages: str) -> wrappers.Term:
    page_wrappers = (
        wrappers.detached(wrappers.page_wrapper(tokenize(page))[0]) for page in pages
    )
    return reduce(wrappers.generalise, page_wrappers)


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        (["<ul><li>a</ul>", "<ul><li>b<li>c</ul>"], "<ul>(<li>#text</li>)+</ul>"),
        (["<h1>a</h1><p>b", "<p>c"], "(<h1>#text</h1>)?<p>#text</p>"),
        (["<h1>a</h1>", "<h1>b</h1><p>c<p>d"], "<h1>#text</h1>(<p>#text</p>)*"),
        (
            ["<dt>a<dd>b", "<dt>c<dd>d<dd>e<dt>f<dd>g"],
            "(<dt>#text</dt>(<dd>#text</dd>)+)+",
        ),
        (["<p id=post-1>a", "<p id=post-22>b<br>c"], "<p.post>(#text)+</p.post>"),
    ],
)
def test_mismatches_become_optional_and_repeated_groups(pages, expected):
    assert (
        str(induce_wrapper(*pages))
        == str(induce_wrapper(*pages[::-1]))
        == f"<page>{expected}</page>"
    )


def serialize_page_tokens(page: str) -> str:
    """Serialize a page's tokens in wrapper notation, omitting elements that contain no text."""
    open_labels, parts = [], []
    for token in tokenize(page):
        if isinstance(token, StartTag):
            open_labels.append(token.label)
            parts.append(f"<{token.label}>")
        elif isinstance(token, TextBlock):
            parts.append("#text")
        elif parts[-1] == f"<{(label := open_labels.pop())}>":
            parts.pop()
        else:
            parts.append(f"</{label}>")
    return f"<page>{''.join(parts)}</page>"


HTML_FRAGMENT_LISTS = st.lists(
    st.sampled_from("<p>x <h2>x</h2> <div> </div> <li>x <ul> </ul> x <br>".split())
)


@settings(deadline=None, max_examples=300)
@given(st.lists(HTML_FRAGMENT_LISTS.map("".join), min_size=1, max_size=4))
def test_wrapper_matches_all_training_pages(pages):
    wrapper = induce_wrapper(*pages)
    assert all(
        re.fullmatch(str(wrapper), serialize_page_tokens(page)) for page in pages
    )
    assert wrappers.from_json(wrappers.to_json(wrapper)) == wrapper


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p> a &amp;amp;\n&#x1F600; <b>bo</b>ld&nbsp;&lt;i&gt; </p>",
            "a &amp; 😀 bold <i>",
        ),
        ("<P>one<p>two<BR/>three</div></p>1 < 2", "one\ntwo\nthree\n1 < 2"),
        ('<p>a<script>"</p><p>no"</script>b<!-- <p>no -->c<style>p{}</STYLE>', "abc"),
        ("<title>no</title><p title='>'>a<button>no</button><p hidden>no", "a"),
        (
            "<article><h1><a href=/>T</a></h1><ul><li>x<li>y</ul><table><tr><td>z",
            "T\nx\ny\nz",
        ),
        ("<p>cut <a href='", "cut"),
        ("<p>a<script>never closed", "a"),
        ("plain text", "plain text"),
        ("<nav>only a menu</nav>", ""),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param("<p>x" * 20_000, "\n".join("x" * 20_000), id="wide"),
    ],
)
def test_extracts_main_text_from_single_page(page, expected):
    assert main_text(page) == expected


def test_separates_article_text_from_host_template(spark, either_scale):
    pages_by_url = {
        f"https://{host}.example/{seed}": generate_page(template, seed)
        for host, template in TEMPLATES.items()
        for seed in range(8)
    }
    pages_by_url |= {
        f"https://copies.example/{i}": generate_page(TEMPLATES["semantic"], 1)
        for i in range(3)
    }
    pages_df = frame(
        spark, [(0, url, page) for url, (page, _) in pages_by_url.items()], PAGES_SCHEMA
    )
    assert_rows_equal(
        extract_main_text(pages_df),
        [(0, url, text) for url, (_, text) in pages_by_url.items()],
    )


def test_wrappers_are_independent_of_partitioning_and_apply_to_new_pages(spark):
    rows = [
        (i, f"//Host.example:80/{i}", generate_page(TEMPLATES["nameless"], i)[0])
        for i in range(30)
    ]
    pages_df = frame(spark, rows, PAGES_SCHEMA)
    wrappers_df = infer_wrappers(pages_df.coalesce(1))
    assert_rows_equal(infer_wrappers(pages_df.repartition(7)), wrappers_df.collect())

    page, text = generate_page(TEMPLATES["nameless"], 99)
    new_pages_df = frame(
        spark,
        [(1, "http://host.example", page), (2, "http://new.example", "<p>a")],
        PAGES_SCHEMA,
    )
    assert_rows_equal(
        extract_main_text(new_pages_df, wrappers_df).select("text"), [(text,), ("a",)]
    )
    assert "biscuits" in main_text(page)


def test_pruned_wrapper_extracts_text_from_pages_with_pruned_terms():
    pages = [
        f"<article><p class={'x' * i}>text {i}</p></article>" for i in range(1, 40)
    ]
    pruned_wrapper = wrappers.prune_wrapper(induce_wrapper(*pages), max_terms=10)
    assert str(pruned_wrapper) == "<page><article></article></page>"
    assert main_text(pages[4], pruned_wrapper) == "text 5"


def test_rare_layout_yields_same_text_on_small_and_large_hosts(spark, either_scale):
    class_names = ["".join(letters) for letters in product("bcdfghjklmn", repeat=3)]
    # The common layout has 1,999 terms, so the rare layout pushes its host above 2,000.
    class_names = class_names[:999]
    wide_page = "".join(f"<p class={name}>{name}</p>" for name in class_names)
    pages_by_url = {
        f"https://large.example/wide/{i}": (wide_page, "\n".join(class_names))
        for i in range(5)
    }
    for host, seed in product(("small", "large"), range(3)):
        pages_by_url[f"https://{host}.example/{seed}"] = generate_page(
            TEMPLATES["nameless"], seed
        )
    pages_df = frame(
        spark,
        [(0, url, page) for url, (page, _) in pages_by_url.items()] * 2,
        PAGES_SCHEMA,
    )
    assert_rows_equal(
        extract_main_text(pages_df),
        [(0, url, text) for url, (_, text) in pages_by_url.items()] * 2,
    )

    page, text = generate_page(TEMPLATES["nameless"], 99)
    new_pages_df = frame(
        spark,
        [(1, "//large.example", page), (2, "//large.example", None)],
        PAGES_SCHEMA,
    )
    assert_rows_equal(
        extract_main_text(new_pages_df, infer_wrappers(pages_df)).select("text"),
        [(text,), ("",)],
    )


def test_removes_trailing_notice_regardless_of_section_count(spark):
    rows, expected = [], []
    for n in range(5):
        lines = [prose(10 * n + i, 8) for i in range(2 + 2 * n)]
        sections = "<h1>{}</h1><p>{}</p>" + "<h2>{}</h2><p>{}</p>" * n
        page = (
            f"<article>{sections.format(*lines)}<aside>More</aside><p>We use biscuits."
        )
        rows.append((n, "//host.example", page))
        expected.append((n, "\n".join(lines)))
    assert_rows_equal(
        extract_main_text(frame(spark, rows, PAGES_SCHEMA)).drop("url"), expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_page = "<article><p>" + LONG_TEXT.replace("\n", "<p>")
    cases = {
        (None, None, None): "",
        (1, "", ""): "",
        (1, "no url", long_page): LONG_TEXT,
    }
    cases[None, "http://a.example", "<p>x"] = "x"
    pages_df = add_conflicting_columns(frame(spark, [*cases, *cases], PAGES_SCHEMA))
    assert_rows_equal(
        extract_main_text(pages_df),
        [(*row[:2], text) for row, text in cases.items()] * 2,
    )
    assert_rows_equal(extract_main_text(frame(spark, [], PAGES_SCHEMA)), [])


def test_page_texts_query_extracts_article_content(spark, small_data):
    expected = []
    for page_id, url, page in read_table_rows(
        small_data, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, small_data), expected)
