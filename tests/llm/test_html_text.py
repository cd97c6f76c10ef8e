"""Tests for main text extraction from HTML. All pages are synthetic."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docferry.llm import extract_main_text
from docferry.llm.html_text import extract_article_text
from docferry.runtime import create_local_dataframe
from tests.llm import corpus

A, B, C = (f"{name} paragraph, with commas, goes on{' and on' * 12}." for name in "ABC")
LINK_ITEMS_HTML = "".join(
    f'<li><a href="/{n}">Some other story, number {n}, here</a>' for n in range(30)
)
COMMENT_PARAGRAPHS_HTML = f"<p>{'I disagree, strongly, at length. ' * 30}</p>" * 5
COMMENT_HTML = f"<div><b>A reader</b> on 3 May</div><p>{C}</p>"
TAG_TEMPLATES = [
    "<%s>",
    "</%s>",
    "<%s/>",
    "<%s hidden>",
    '<%s class="ad">',
    "<!%s",
    "%s",
]

PAGE_TEMPLATES = [
    "<body>%s</body>",
    "<main>%s</main>",
    '<div id="content"><div>%s</div></div>',
]
ARTICLE_TEMPLATES = [
    "<article>%s%s</article>",
    '<div class="x1">%s%s</div>',
    '<div class="post">%s<div class="entry">%s</div></div>',
    "<div><div>%s</div><div>%s</div></div>",
    "<table><tr><td>%s%s</table>",
]
BOILERPLATE_BLOCKS = [
    "",
    f"<div><h3>Most read</h3><ul>{LINK_ITEMS_HTML}</ul></div>",
    f'<div class="sidebar">{COMMENT_PARAGRAPHS_HTML}</div>',
    f'<div role="dialog"><p>{C}</p></div>',
    f"<div><p>{C}</p><form><input><button>Sign up</button></form></div>",
    f"<div><p>{C}</p><button>Accept</button></div>",
    "<div>"
    + f'<div><h4><a href="/x">Another story</a></h4><p>{C}</p></div>' * 8
    + "</div>",
]
COMMENT_THREADS = [
    f"<div>{f'<div>{COMMENT_HTML}</div>' * 20}</div>",
    f"<ol>{f'<li>{COMMENT_HTML}' * 3}</ol>",
]

PAGES = {
    "semantic": (
        f"""<head><title>Site</title><script>var t = "</p>";</script><style>p {{}}</style></head>
        <header><h2>Site</h2></header><nav><ul>{LINK_ITEMS_HTML}</ul></nav><div class="ad">{C}</div>
        <main><article><header><h1>Title</h1><p>By someone</p></header><p>{A}<aside>{C}</aside>
        <form><label>Email</label></form><p>{B}</p><footer>Tags</footer></article>
        <section id="comments"><article>{COMMENT_PARAGRAPHS_HTML}</article></section></main><footer>{C}</footer>""",
        ["Title", A, B],
    ),
    "unnamed divisions": (
        f"<div><ul>{LINK_ITEMS_HTML}</ul></div><div><h2>Title</h2><p>{A}</p><p>Short.</p><p>{B}</p></div>"
        "<div>Imprint</div>",
        ["Title", A, "Short.", B],
    ),
    "siblings": (
        f'<h1>Title</h1><div><p>{A}</p><p>{B}</p></div><div class="adSlot">{C}</div><div><p>{C}</p>'
        f"<p>{A}</p></div><p>{B}</p><div><ul>{LINK_ITEMS_HTML}</ul></div><p>Imprint</p>",
        ["Title", A, B, C, A, B],
    ),
    "uneven sections": (
        f"<div><h1>Title</h1></div><p>A lead.</p><section>{f'<p>{A}' * 9}</section><h2>More</h2>"
        "<ul><li>one</ul><section><p>Brief</section><div>Imprint</div>",
        ["Title", "A lead.", *[A] * 9, "More", "one", "Brief"],
    ),
    "unnamed comments": (
        f"<div><h1>Title</h1><p>{A}</p><p>{B}</p></div><div>{f'<div><p>{C}</p></div>' * 7}</div>",
        ["Title", A, B],
    ),
    "a long unnamed thread": (
        f"<main><div><h1>Title</h1><p>{A}</p></div><div><h3>Your views</h3>"
        f"{f'<div>{COMMENT_HTML}</div>' * 40}</div></main>",
        ["Title", A],
    ),
    "a thread in a twin section": (
        f"<section><h1>Title</h1><p>{A}<p>{B}</section><section><ol>{f'<li>{COMMENT_HTML}' * 9}</section>",
        ["Title", A, B],
    ),
    "an announced thread within the article": (
        f"<article><h1>Title</h1><p>{A}</p><h3>1 Comment</h3><div>{COMMENT_HTML}</div></article>",
        ["Title", A],
    ),
    "comments as nested articles": (
        f"<article><h1>Title</h1><p>{A}</p><div>{f'<article>{COMMENT_HTML}</article>' * 2}</div></article>",
        ["Title", A],
    ),
    "labelled items within the text": (
        f"<div><h1>Title</h1><p>{A}</p><ol>{f'<li><p>Step<p>{B}' * 2}</ol></div>",
        ["Title", A, "Step", B, "Step", B],
    ),
    "a listing with a button": (
        f"<div><h1>Title</h1><p>{A}</p><div><pre>x = 1</pre><button>Copy</button></div></div>",
        ["Title", A, "x = 1"],
    ),
    "columns that only look like posts": (
        f"<div>Welcome!</div><div><div><div>News</div><h1>Title</h1><p>{A}<p>{B}</div>"
        "<div><div>Contact</div><div>Imprint</div></div></div>",
        ["News", "Title", A, B],
    ),
    "nothing but posts": (
        f"<div>{f'<div class=row>{COMMENT_HTML}</div>' * 3}</div>",
        ["A reader on 3 May", C] * 3,
    ),
    "headings and table heads named like noise": (
        f'<article><h2 id="related-work">Related work</h2><p>{A}<h2 class="section-header">Sums'
        '</h2><table><tr class="header"><th>Year<tr><td>2020</table></article>',
        ["Related work", A, "Sums", "Year", "2020"],
    ),
    "names that only describe the layout": (
        '<header><h1>Site</h1></header><div class="content-sidebar-wrap"><div class="post tag-ads">'
        f'<h1>Title</h1><p>{A}</p></div></div><div class="comment-content">{COMMENT_PARAGRAPHS_HTML}</div>',
        ["Title", A],
    ),
    "a layout name and no headline": (
        f'<form><div class="content-sidebar-wrap"><article><h2>Title</h2><p>{A}<p>{B}</article>'
        f'<div class="sidebar">{C}</div></div></form>',
        ["Title", A, B],
    ),
    "a comment and no article": (
        f'<div class="comments"><article>{COMMENT_PARAGRAPHS_HTML}</article></div>',
        [],
    ),
    "a header within the text": (
        f"<header><h2>Site</h2></header><div><header><h1>Title</h1>By someone</header><p>{A}</div>",
        ["Title", A],
    ),
    "a stray end tag": (
        f"<b><article><p>{A}</b> More.<p>{B}</article>{C}",
        [f"{A} More.", B],
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINK_ITEMS_HTML}</ul><td>{A}<br><br>{B}<tr><td>Imprint</table>",
        [A, B],
    ),
    "page inside a form": (
        f'<body class="has-sidebar"><form><div class="cookie-notice">{C}</div><div><h1>Title</h1>'
        f"<p>{A}</p><p>{B}</p></div></form>",
        ["Title", A, B],
    ),
    "lists, quotes and links in the text": (
        f'<article><p><a href="/x">A linked paragraph</a></p><ul><li>one<li>two</ul><blockquote>'
        f"<p>{A}</p></blockquote><ul>{LINK_ITEMS_HTML[:140]}</a></ul><section><h2>More</h2>{B}</section>",
        ["A linked paragraph", "one", "two", A, "More", B],
    ),
    "markup within a block": (
        "<article><p> caf&eacute; &amp;lt; &#x41;&#66;\n\t<b>bo<i>ld</b></i> 1 < 2<!-- no --> "
        '<span hidden>no</span><span style="display: none">no</span><button>no</button></article>',
        ["café &lt; AB bold 1 < 2"],
    ),
    "a short article": (
        f'<div class="sidebar">{COMMENT_PARAGRAPHS_HTML}</div><article><p><b>Hi<br>',
        ["Hi"],
    ),
    "cut off": (f"<article><p>{A}</p><p>{B}<a hre", [A, B]),
    "no article": (f"<nav><ul>{LINK_ITEMS_HTML}</ul></nav><footer>{A}</footer>", []),
    "plain text": ("just  text", ["just text"]),
    "equal containers": ("<article>first</article><article>other</article>", ["first"]),
    "deep": ("<div>" * 20_000 + A + "</span>" * 20_000, [A]),
    "long": ("<article>" + f"<p>{A}" * 20_000, [A] * 20_000),
    "hostile": (f"<![x]><p>a&#{'9' * 5000};b", ["a\ufffdb"]),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(name):
    html, expected_blocks = PAGES[name]
    assert extract_article_text(html) == "\n".join(expected_blocks)


@pytest.mark.parametrize("paragraphs", [1, 2, 12])
@pytest.mark.parametrize("article", ARTICLE_TEMPLATES)
def test_extracts_article_regardless_of_layout_and_boilerplate(article, paragraphs):
    article_html = article % ("<h1>Title</h1>", f"<p>{A}</p>" * paragraphs)
    for page_template, before, after in itertools.product(
        PAGE_TEMPLATES, BOILERPLATE_BLOCKS, BOILERPLATE_BLOCKS + COMMENT_THREADS
    ):
        page = page_template % (before + article_html + after)
        assert extract_article_text(page) == "\n".join(
            ["Title", *[A] * paragraphs]
        ), page


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(TAG_TEMPLATES),
            st.sampled_from(
                "p div li td tr a b br article header main h1 svg script html".split()
            ),
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_blocks(fragments):
    text = extract_article_text("".join(template % tag for template, tag in fragments))
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


def test_handles_nulls_duplicates_extra_columns_and_empty_input(spark):
    rows = [
        (1, None, "old"),
        (None, "", "old"),
        (3, "<p>Hi", "old"),
        (3, "<p>Hi", None),
    ]
    pages = create_local_dataframe(
        spark, rows, "page_id long, html string, text string"
    )
    pages = corpus.with_conflicting_columns(pages)
    extracted_df = extract_main_text(pages)
    corpus.assert_columns_preserved(pages, extracted_df)
    assert [row.text for row in extracted_df.collect()] == ["", "", "Hi", "Hi"]
    assert extract_main_text(pages.limit(0)).collect() == []
