import re
from functools import reduce
from html import unescape
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourbook.llm.article_slots import extract_article_text
from hourbook.llm.main_text import extract_main_text, infer_wrappers
from hourbook.llm.queries import page_texts
from hourbook.llm.wrappers import Wrapper
from tests.llm.support import by_id, generate_text, read_table_rows

MENU_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a></ul>"
LEGAL_BOILERPLATE = (
    "All rights reserved by the makers of this site, who accept no liability at all. "
    * 9
)

# Each layout surrounds an article's {title} and {body} with boilerplate; {other} varies per page.
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article><header>
        <h1>{{title}}</h1></header>{{body}}<footer>{{other}}</footer></article><section id=comments>
        <article><p>{{other}}</article></section></main><aside><p>{{other}}</aside>""",
    "named": f"""<div class="page has-sidebar"><div class=cookieNotice>{{other}}</div>{MENU_HTML}
        <div class=post-17><h1>{{title}}</h1><div class=entry>{{body}}<div class="ad top">{{other}}
        </div><form><p>{{other}}</form></div></div><div id=sidebar><p>{{other}}</div></div>""",
    "nameless": f"""<div>{MENU_HTML}</div><div><h1>{{title}}</h1>{{body}}<div>Share this story</div>
        </div><div><h3>Readers say</h3><div><p>{{other}}</div><div><p>{{other}}</div></div>
        <div><p>{LEGAL_BOILERPLATE}</p></div>""",
    "meaningless": f"""<div class=xq><div class=kz>{{other}}</div><div class=mw><h1>{{title}}</h1>
        <div class=tt>{{body}}</div></div><div class=vb><a href=/x>{{other}}</a></div>
        <div class=rr><div class=c><p>{{other}}</div><div class=c><p>{{other}}</div></div></div>
        <div class=zz>{LEGAL_BOILERPLATE}</div>""",
    "remarks inside": f"""<div class=a>{MENU_HTML}</div><div class=b><h1>{{title}}</h1>{{body}}
        <div class=c><h3>Readers say</h3><div class=d><b>Ann</b><p>{{other}}</div>
        <div class=d><b>Bo</b><p>{{other}}</div></div></div><div class=e>{LEGAL_BOILERPLATE}</div>""",
    "numbered": f"""<div class=c1>{MENU_HTML}</div><div class="c2 post-1234"><h1>{{title}}</h1>{{body}}
        <p>Sign up for more of this.</p></div><div class=c3><p>{{other}}</div>""",
    "table": f"""<table><tr><td>{MENU_HTML}<td><h1>{{title}}</h1>{{body}}<td>{{other}}
        <tr><td>{LEGAL_BOILERPLATE}</table>""",
    "in a form": f"""<form id=page><div class=menu>{MENU_HTML}</div><div><h1>{{title}}</h1>{{body}}</div>
        <button>Send</button></form>""",
}


def make_page(layout, seed):
    """Return a synthetic page's HTML and its expected article text."""
    title, *paragraphs = (
        generate_text(10 * seed + n, 5 + 25 * bool(n)) for n in range(3 + seed % 3)
    )
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    html = LAYOUTS[layout].format(
        title=title, body=body, other=generate_text(seed + 7000, 15)
    )
    return html, " ".join([title, *paragraphs])


def induce_wrapper(*pages):
    return reduce(Wrapper.aligned, (Wrapper.of_page(html)[0] for html in pages))


def extract_article(html, *site_pages):
    page, blocks = Wrapper.of_page(html)
    return extract_article_text(
        page.aligned(induce_wrapper(html, *site_pages), grow=False), blocks
    )


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    return pages_df.selectExpr("*", "1 AS host", "2 AS wrapper", "3 AS text")


def test_mismatches_become_slots_optional_elements_and_repeated_groups():
    wrapper = induce_wrapper(
        "<h1>Books</h1><h2>Ann</h2><dl><dt>Title<dd>First</dl>",
        "<h1>Books</h1><h2>Bo</h2><p class=new>!<dl><dt>Title<dd>Second<dt>Title<dd>Third</dl>",
    )
    assert Wrapper.from_json(wrapper.to_json()).expression() == (
        "<h1>#fixed</h1><h2>#slot</h2>(<p.new>#fixed</p>)?<dl>(<dt>#fixed</dt><dd>#slot</dd>)+</dl>"
    )


@settings(deadline=None)
@given(st.lists(st.text("12345", max_size=7), min_size=1, max_size=4))
def test_wrapper_matches_every_aligned_page(heading_levels):
    pages = [
        "".join(f"<h{level}></h{level}>" for level in page_levels)
        for page_levels in heading_levels
    ]
    expression = induce_wrapper(*pages).expression()
    assert "|" not in expression and all(
        re.fullmatch(expression, page) for page in pages
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    pages = dict(make_page(layout, seed) for seed in range(8))
    assert {html: extract_article(html, *pages) for html in pages} == pages


@pytest.mark.parametrize("layout", ["semantic", "named", "in a form"])
def test_semantic_names_identify_article_on_single_or_duplicated_page(layout):
    html, article = make_page(layout, 1)
    assert extract_article(html) == extract_article(html, html, html) == article


@pytest.mark.parametrize(
    "html, text",
    [
        ("just text", "just text"),
        (
            "<P>in<B>li</b>ne\n\t &amp;amp; &#233;&euro;<br>1 < 2",
            "inline &amp; é€ 1 < 2",
        ),
        (
            '<p title="a>b">seen<script>"</p>"</script><!-- <p>no --><style>p{}</style>',
            "seen",
        ),
        ("<p>seen<p hidden>no<p style='display: none'>no<p>too<a href=", "seen too"),
        (
            "<article>a<ul><li>b<li>c</ul><p>d<table><tr><td>e<td>f</table>g",
            "a b c d e f g",
        ),
        (
            "<main><section><p>one two</section><section><h2>x</h2><p>y</section>",
            "one two x y",
        ),
        ("<nav>only a menu</nav>", ""),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_handles_malformed_html(html, text):
    assert extract_article(html) == text


@pytest.mark.parametrize("depth", [60, 119, 3000])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_nested_in_unclosed_elements(layout, depth):
    pages = {
        "<div>" * depth + html: text
        for html, text in (make_page(layout, n) for n in range(8))
    }
    assert {html: extract_article(html, *pages) for html in pages} == pages


def test_removes_deeply_nested_boilerplate_up_to_matching_end_tag(spark):
    start_tags = "<div>" * 200
    end_tags = "</div>" * 200
    html = f"{start_tags}<p>before</p><div class=ad>{start_tags}buy{end_tags}now</div><p>after</p>"
    result_df = extract_main_text(
        make_pages_df(spark, [(n, "//a.example", html) for n in range(2)])
    )
    assert by_id(result_df, "text") == {n: ("before after",) for n in range(2)}


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(re.findall("<[^>]*>|x", "".join(LAYOUTS.values()) + "x" * 50))
    )
)
def test_arbitrary_tag_soup_does_not_raise(fragments):
    assert set(extract_article("".join(fragments), "".join(fragments[::2]))) <= {
        "x",
        " ",
    }


def test_uses_one_wrapper_per_host_and_handles_edge_case_pages(spark, as_if_large):
    pages = [
        (f"https://U@{layout[-3:]}.Example:80/{n}", *make_page(layout, n))
        for layout in LAYOUTS
        for n in range(8)
    ]
    pages += [(f"//ess.example/{n}", *make_page("nameless", n)) for n in range(8, 80)]
    long_text = generate_text(1, 60_000)
    pages += [
        (None, "<p>no address", "no address"),
        ("?", f"<p>{long_text}", long_text),
    ]
    pages += [("//ess.example", None, ""), ("//ess.example", "", "")]
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(pages)]
    result_df = extract_main_text(
        make_pages_df(spark, [*rows, rows[0], (None, "//a", "<p>no id")])
    )
    assert by_id(result_df, "url", "text") == {
        n: (url, text) for n, (url, _, text) in enumerate(pages)
    }


def test_wrapper_size_stays_bounded_while_covering_every_page(spark):
    rows = [
        (n, "//a.example", f"<div class='{generate_text(n, 3)}'><p>{n}")
        for n in range(99)
    ]
    wrappers_df = infer_wrappers(make_pages_df(spark, rows))
    assert len(list(Wrapper.from_json(wrappers_df.first().wrapper).walk())) < 30
    result_df = extract_main_text(make_pages_df(spark, rows), wrappers_df)
    assert by_id(result_df, "text") == {n: (str(n),) for n in range(99)}


@pytest.mark.parametrize("layout, pages_each", [("nameless", 2), ("numbered", 8)])
def test_removes_static_boilerplate_on_host_with_thousands_of_elements(
    spark, layout, pages_each
):
    rows, expected = [], {}
    for n in range(150 * pages_each):
        html, article = make_page(layout, n)
        rows.append(
            (
                n,
                "//a.example",
                f"<div class=s{n % 150}>{html}</div><div class=u{n}></div>",
            )
        )
        expected[n] = (article,)
    pages_df = make_pages_df(spark, rows)
    assert by_id(extract_main_text(pages_df), "text") == expected
    wrappers_df = infer_wrappers(pages_df)
    assert len(list(Wrapper.from_json(wrappers_df.first().wrapper).walk())) > 1500
    assert by_id(extract_main_text(pages_df, wrappers_df), "text") == expected


def test_extraction_from_per_page_paths_matches_full_wrapper(spark, as_if_large):
    rng = Random(1)
    fragments = "<div> <div> </div> <p> <h1> <section> <ul><li> one two three".split()
    pages = ["".join(rng.choices(fragments, k=14)) for _ in range(400)]
    full_wrapper = induce_wrapper(*pages)
    expected = {
        n: (extract_article_text(page.aligned(full_wrapper, grow=False), blocks),)
        for n, (page, blocks) in enumerate(map(Wrapper.of_page, pages))
    }
    rows = [(n, "//a.example", html) for n, html in enumerate(pages)]
    assert by_id(extract_main_text(make_pages_df(spark, rows)), "text") == expected


def test_sample_extraction_matches_article_element_text(spark, sample_dir):
    expected = {}
    for page_id, html in read_table_rows(sample_dir, "pages", "page_id", "html"):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id] = text, len(text)
    assert by_id(page_texts(spark, sample_dir), "text", "n_chars") == expected


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()
