"""Tests for article extraction, using synthetic pages with known content in several layouts."""

from __future__ import annotations

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farepick.llm.html_extraction import extract_main_text, extract_page_text
from farepick.llm.queries import page_articles, read_table
from tests.llm.corpora import by_id, random_words, table, with_conflicting_columns


def random_prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return (
        " ".join(
            word + rng.choice(["", "", "", "", "", ",", "."])
            for word in random_words(seed, n_words)
        )
        + "."
    )


BLOCKS = [
    random_prose(1, 80),
    "A subheading",
    random_prose(2, 120),
    "Yes.",
    "first item",
    "second item",
    random_prose(3, 15),
    random_prose(4, 60),
]
BODY = (
    "<p>{}</p><h2>{}</h2><p>{}<p>{}<ul><li>{}<li>{}</ul><blockquote><p>{}</p></blockquote><p class=last>{}</p>"
).format(*BLOCKS)
PAGE_PARTS = {
    "title": "<h1>The headline</h1>",
    "body": BODY,
    "menu": "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(30))
    + "</ul>",
    "teaser": f"<h3>About us</h3><p>{random_prose(5, 25)}</p>",
    "notice": "We use cookies. By going on, you agree.",
    "chatter": "".join(
        f"<div><b>Reader {n}</b><p>{random_prose(10 + n, 200)}</p></div>"
        for n in range(12)
    ),
}
LAYOUTS = {
    "semantic": """<header><h1>The site</h1><nav>{menu}</nav></header><main><article><header>{title}<p>By nobody</p>
        </header>{body}<aside>{teaser}</aside><footer>Filed under x.</footer></article><section id=comments>{chatter}
        </section></main><form><label>Mail</label><p>{notice}</p></form><footer>{notice}</footer>""",
    "named": """<body class="has-sidebar"><div id=top class=site-header>{menu}</div><div class="cookieBar">{notice}
        </div><div class="wrap sidebar-right"><div class=post>{title}<div class=text>{body}<div class=ad-slot>{teaser}
        </div></div></div><div class=sidebar>{teaser}</div></div><div class=footer>{notice}</div>""",
    "nameless": """<div class=x1>{menu}</div><div class=q>{notice}</div><div class=r><div class=s>{title}{body}</div>
        <div class=t>{teaser}</div><div class=u>{chatter}</div></div><div>{notice}</div>""",
    "numbered": """<div class=c1>{menu}</div><div class=c2>{title}</div><div class=c3>{body}</div><div class=c4>{teaser}
        </div><div class=c5><p>{notice}</div>""",
    "bare": """<div><div>{menu}</div><div>{title}{body}</div><div>{teaser}</div><div>{chatter}</div><div><p>{notice}""",
    "table": """<table><tr><td>{menu}<td>{title}{body}<td>{teaser}</table><center>{notice}</center>""",
    "one form": """<form action=/><div>{menu}</div><div id=a>{title}{body}</div><div id=b>{notice}</div></form>""",
    "nested": """<a name=top><b><article>{title}</b>{body}<section><article>{chatter}</article></section></article>""",
    "flat": """{menu}{title}{body}<div>{notice}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout].format(**PAGE_PARTS)).split("\n") == [
        "The headline",
        *BLOCKS,
    ]


def test_falls_back_to_ratios_for_unlabelled_markup():
    labels = "".join(f"<div>label number {n}</div>" for n in range(150))
    page = f"<div class=a>{labels}</div><div class=b>{BODY}</div><div class=c>{PAGE_PARTS['teaser']}</div>"
    assert extract_page_text(page).split("\n") == BLOCKS
    assert "About us" in extract_page_text(page, threshold=0.1)


def test_prefers_long_paragraph_under_headline_to_comment_thread():
    page = f"<div class=a>{PAGE_PARTS['title']}<p>{random_prose(7, 160)}</p></div><div class=b>{PAGE_PARTS['chatter']}</div>"
    assert extract_page_text(page).split("\n") == ["The headline", random_prose(7, 160)]


def test_drops_site_header_and_keeps_short_sections():
    header = f"<div><h1>The site</h1><p>News, daily.</p>{PAGE_PARTS['menu']}</div>"
    assert extract_page_text(f"{header}<div class=x>{BODY}</div>").split("\n") == BLOCKS
    sections = (
        f"<section id=one>{BODY}</section><section id=two><p>The end.<button>Next"
    )
    assert extract_page_text(f"<div>{PAGE_PARTS['title']}{sections}").split("\n") == [
        "The headline",
        *BLOCKS,
        "The end.",
    ]


def test_strips_markup_and_decodes_entities():
    page = """<title>a <b></title><style>p{}</style><script>x = "</p><p>no"</script><!-- <p>no</p> -->
        <P title="a > b">One&nbsp;&amp;\t<b>t</b>w<i>o</i>,<span hidden>no</span> &#x1F600; &lt;p&gt; 1 < 2
        <a href=x>link</a><svg><text>no</text></svg>.<br>Next.</P><p style="display: none">no</p><p>&amp;amp;"""
    assert extract_page_text(page) == "One & two, 😀 <p> 1 < 2 link.\nNext.\n&amp;"


def test_job_extracts_article_elements_from_sample_pages(spark, data_dir):
    pages = by_id(read_table(spark, data_dir, "pages"), "page_id")
    for row, page in zip(
        by_id(page_articles(spark, data_dir), "page_id"), pages, strict=True
    ):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert row["text"] == "\n".join(filter(None, blocks))
        assert (row["url"], row["n_chars"]) == (page["url"], len(row["text"]))


TAGS = [
    "p",
    "div",
    "li",
    "td",
    "tr",
    "a href",
    "b",
    "h1",
    "h2",
    "nav",
    "svg",
    "p hidden",
    "table",
    "br",
    "script",
]
HTML_FRAGMENT_STRATEGY = st.sampled_from(
    [
        *(f"<{tag}>" for tag in TAGS),
        *(f"</{tag}>" for tag in TAGS),
        "word. ",
        "<",
        '="',
        "&#",
        "<!",
    ]
)


@given(st.lists(HTML_FRAGMENT_STRATEGY, max_size=60))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line == " ".join(line.split()) != ""
        for line in extract_page_text("".join(fragments)).splitlines()
    )


def test_handles_edge_cases(spark):
    cases = {
        None: "",
        "": "",
        "<nav>Only a menu.</nav>": "",
        "No markup at all": "No markup at all",
        "<div>" * 50_000 + "Deep." + "</span>" * 50_000: "Deep.",
        "<p>Word." * 100_000: "\n".join(["Word."] * 100_000),
        "Cut off." + '<a href="' * 50_000: "Cut off.",
        "&#" + "9" * 5_000 + ";": "�",
        "<div class=a>Tied.</div><div class=b>Tied.</div>": "Tied.\nTied.",
    }
    pages_df = table(
        spark, [*enumerate(cases), *enumerate(cases)], "page_id long, html string"
    )
    actual = by_id(
        extract_main_text(with_conflicting_columns(pages_df, "text")), "page_id"
    )
    assert [row["text"] for row in actual] == [
        text for text in cases.values() for _ in range(2)
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
