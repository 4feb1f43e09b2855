from functools import reduce

import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm.html_extraction import extract_main_text, learn_wrappers, main_text
from forecourt.llm.html_tokens import parse
from forecourt.llm.wrappers import Term, generalise, induce
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    with_extra_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
TOKENS = ["<div>", "</div>", "<p>", "<h2>", "</h2>", "<ul>", "<li>", "<br>", "w "]

# Synthetic page layouts. Only the first uses semantic markup.
LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><div class='ad'>{advert}</div><article><h1>{title}</h1>"
    "{body}<form>Sign up</form><section id='comments'>{comments}</section></article><aside>{advert}</aside><footer>c",
    "cryptic": "<div class='x1'>Our site</div><div class='k'><div class='m'>{menu}</div><div class='q'><h1>{title}</h1>"
    "{body}<div class='z'>Tell your friends about this</div></div><div class='w'>{advert}</div>"
    "<div class='v'>{comments}</div></div><div class='y'>All rights reserved</div>",
    "nameless": "<div>We use cookies</div><div>{menu}</div><h1>{title}</h1><div>{body}</div><div>{advert}</div>"
    "<div>{comments}</div><div>Imprint</div>",
    "chatty": "<div class='a'>{menu}</div><div class='b'><h1>{title}</h1>{body}</div><div class='c'>{chatter}</div>",
    "split": "<div class='t'><h1>{title}</h1></div><div class='b'>{body}</div><div class='c'>{advert}</div>",
    "tabular": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}</table><center>Since 1998</center>",
}


def site(layout, num_pages):
    for n in range(num_pages):
        title, paragraphs = generate_text(f"title {n}", 5), [
            generate_text(f"{n} {k}", 50) for k in range(1 + n % 4)
        ]
        html = LAYOUTS[layout].format(
            menu=f"<ul>{''.join(f'<li><a href=/{k}>{generate_text(n + k, 2)}</a>' for k in range(3 + n % 3))}</ul>",
            advert=generate_text(f"advert {n}", 12),
            title=title,
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            chatter="".join(
                f"<div class='u'>{generate_text(n * k, 60)}</div>" for k in range(12)
            ),
            comments="".join(
                f"<div class='u'><h4>Guest {k}</h4><p>{generate_text(n - k, 25)}</p></div>"
                for k in range(n % 9)
            ),
        )
        yield f"https://{layout}.example.com/{n}", html, " ".join([title, *paragraphs])


def induce_wrapper_from_pages(*pages):
    return reduce(generalise, (induce(parse(page)) for page in pages))


def test_mismatches_generalise_to_slots_optionals_and_repeats():
    wrapper = induce_wrapper_from_pages(
        "<h1>Books by</h1><h2>Ann</h2><dl><dt>A<dd>1</dl><p>End",
        "<h1>Books by</h1><h2>Bob</h2><blockquote>New</blockquote><dl><dt>B<dd>2<dt>C<dd>3</dl><p>End",
        "<h1>Books by</h1><h2>Cy</h2><p>End",
    )
    assert (
        str(wrapper)
        == "body[h1[TEXT] h2[SLOT] blockquote[TEXT]? dl[(dt[SLOT] dd[SLOT])+]? p[TEXT]]"
    )
    assert str(Term.from_bytes(wrapper.to_bytes())) == str(wrapper)


def test_wrappers_extract_articles_where_single_page_extraction_fails(spark):
    pages = [page for layout in LAYOUTS for page in site(layout, 24)]
    pages_df = make_df(
        spark, PAGE_SCHEMA, [(n, url, html) for n, (url, html, _) in enumerate(pages)]
    )
    wrappers_df = learn_wrappers(pages_df.repartition(5))
    result_df = extract_main_text(pages_df, wrappers=wrappers_df).select(
        "page_id", "text"
    )
    assert [text for _, text in collect_sorted_tuples(result_df)] == [
        text for _, _, text in pages
    ]
    assert sum(main_text(html) != text for _, html, text in pages) >= 24
    assert collect_sorted_tuples(
        learn_wrappers(pages_df.coalesce(1))
    ) == collect_sorted_tuples(wrappers_df)


def slug(n):
    return generate_text(f"slug {n}", 4).replace(" ", "")


def extract_texts_from_single_host(spark, html_pages):
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(n, f"https://example.com/{n}", html) for n, html in enumerate(html_pages)],
    )
    return [
        text
        for _, text in collect_sorted_tuples(
            extract_main_text(pages_df.repartition(4)).select("page_id", "text")
        )
    ]


def test_extraction_is_unaffected_by_many_unique_layouts_on_same_host(spark):
    pages = [page[1:] for layout in LAYOUTS for page in site(layout, 24)]
    pages += [
        (f"<div class={slug(n)}><p>{generate_text(n, 9)}</div>", generate_text(n, 9))
        for n in range(3000)
    ]
    assert extract_texts_from_single_host(spark, [html for html, _ in pages]) == [
        text for _, text in pages
    ]


def test_extraction_is_unaffected_by_many_unique_heading_ids(spark):
    pages = list(site("cryptic", 2500))
    html_pages = [
        html.replace("<h1>", f"<h1 id={slug(n)}>")
        for n, (_, html, _) in enumerate(pages)
    ]
    assert extract_texts_from_single_host(spark, html_pages) == [
        text for _, _, text in pages
    ]


@pytest.mark.parametrize(
    "max_terms", [1, 10**6], ids=["as a large host", "as a small host"]
)
def test_multi_layout_extraction_is_independent_of_host_size(spark, max_terms):
    pages = [page[1:] for layout in LAYOUTS for page in site(layout, 24)]
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(n, f"https://example.com/{n}", html) for n, (html, _) in enumerate(pages)],
    )
    result_df = extract_main_text(
        pages_df, wrappers=learn_wrappers(pages_df, max_terms=max_terms)
    )
    assert collect_sorted_tuples(result_df.select("page_id", "text")) == [
        (n, text) for n, (_, text) in enumerate(pages)
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp; b&#33; &lt;i&gt; &eacute;\n\t c<p>un<b>broken<br>next",
            "a & b! <i> é c unbroken next",
        ),
        (
            '<SCRIPT>"</p><p>no"</SCRIPT><style>p{}</style><!-- <p>no --><P title="a>b">yes 1 < 2',
            "yes 1 < 2",
        ),
        (
            "<form><article><header><h1>Title</h1></header><p>Body<span class=ad><span>x</span>y</span>",
            "Title Body",
        ),
        (
            "<article><p hidden>no</p><pre><span class=comment># kept</span></pre></div></article>after",
            "# kept",
        ),
        (
            "<article><p><a href=x>A linked sentence.</a><ul><li><a href=y>Menu</a></ul><p>End",
            "A linked sentence. End",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        (f"<p>&#{'9' * 5000};", "�"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=range(8),
)
def test_extracts_main_text_from_single_page(html, text):
    assert main_text(html) == text


@given(st.lists(st.lists(st.sampled_from(TOKENS)), min_size=1))
def test_preserves_article_words_and_order_for_any_structure(pages):
    numbered_pages = [
        [f"w{n}.{i} " if t == "w " else t for i, t in enumerate(page)]
        for n, page in enumerate(pages)
    ]
    wrapper = induce_wrapper_from_pages(
        *("".join(["<article>", *page]) for page in numbered_pages)
    )
    for page in numbered_pages:
        assert (
            main_text("".join(["<article>", *page]), wrapper)
            == "".join(t for t in page if t[0] == "w").strip()
        )


def test_handles_edge_case_rows_duplicates_and_wrapper_size_limit(spark):
    duplicate_page = "<h1>Same</h1><p>one<p>two"
    long_texts = [generate_text(n, 8) for n in range(20_000)]
    long_page = "".join(
        f"<h{1 + n * n % 7}>{text}</h{1 + n * n % 7}>"
        for n, text in enumerate(long_texts)
    )
    cases = [
        (1, None, "<p>no host", "no host"),
        (None, "http://a.test/", None, ""),
        (2, "not a url", "", ""),
        *[(3, "http://copies.test/", duplicate_page, "Same one two")] * 4,
        (4, "http://a.test/long", long_page, " ".join(long_texts)),
    ]
    pages_df = with_extra_columns(
        make_df(spark, f"{PAGE_SCHEMA}, expected string", cases).repartition(2),
        "site",
        "host",
        "text",
    )
    extracted_df = extract_main_text(
        pages_df, wrappers=learn_wrappers(pages_df, max_terms=20)
    )
    assert [row.text == row.expected for row in extracted_df.collect()] == [True] * len(
        cases
    )
    assert_extra_columns_preserved(extracted_df.drop("text"), "site", "host")


def test_handles_empty_input(spark):
    assert extract_main_text(make_df(spark, PAGE_SCHEMA, [])).collect() == []
