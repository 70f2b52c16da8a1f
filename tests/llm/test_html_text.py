"""Pages of many layouts give their article and nothing else. All pages are made up for the tests."""

import re
import time

import pytest

from staylens.llm.html_text import extract_text, main_text

FIRST = "The river rose again last night, and the lower town, once more, had to be cleared."
SECOND = "Nobody was hurt, the mayor said, but two bridges stay closed until the water falls."
MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li><li><a href='/c'>Sport</a></li></ul>"
ARTICLE = f"High water {FIRST} {SECOND}"

PAGES = {
    "plain article": (f"<body><nav>{MENU}</nav><article><h1>High water</h1><p>{FIRST}</p><p>{SECOND}</p></article><footer>&copy; Us</footer></body>", ARTICLE),
    "containers without meaning": (f"<body><div id='top'>{MENU}</div><div><h1>High water</h1><div><p>{FIRST}</p><p>{SECOND}</p></div></div></body>", ARTICLE),
    "named containers": (
        f"""<body class="has-sidebar"><div class="site-header"><p>The Daily River, your paper, every day</p></div><div class="cookie-notice"><p>We use cookies, as all do, to know you.</p></div>
        <div id="content"><h1>High water</h1><p>{FIRST}</p><div class="top-ad"><p>Buy boats, oars, and more!</p></div><p>{SECOND}</p></div>
        <div class="sideBar"><p>Read on: the ten best bridges, ranked, with pictures.</p></div><div id="comments"><p>First! I saw it all, and it was wet, very wet.</p></div></body>""",
        ARTICLE,
    ),
    "header within the article": (f"<main><article><header><h1>High water</h1></header><section><p>{FIRST}</p></section><section><p>{SECOND}</p></section><footer>Filed under rain</footer></article></main>", ARTICLE),
    "page within a form": (f"<form action='/'><div><h1>High water</h1><p>{FIRST}</p><p>{SECOND}</p></div></form>", ARTICLE),
    "form beside the text": (f"<body><div><h1>High water</h1><p>{FIRST}</p><p>{SECOND}</p></div><form><p>Your e-mail, please, to get our letter</p><input></form></body>", ARTICLE),
    "paragraphs right in the body": (f"<div>{MENU}</div><h1>High water</h1><p>{FIRST}<p>{SECOND}", ARTICLE),
    "unclosed elements": (f"<article><h1>High water</h1><p><b>{FIRST}<br><p>{SECOND}</article><footer>Us", ARTICLE),
    "text without paragraphs": (f"<body><div class='menu'>{MENU}</div><div>High water<br><br>{FIRST}<br/>{SECOND}</div></body>", ARTICLE),
    "links in the text": (f"<article><h1>High water</h1><p>The <a href='/r'>river</a> rose.</p><p><a href='/m'>See the map</a></p></article>", "High water The river rose. See the map"),
    "references and spaces": ("<article><p>a &amp; b&#44;\n\t <i>c</i>d &lt;p&gt; caf&eacute;</p></article>", "a & b, cd <p> café"),
    "scripts with tags": ("<script>var t = '</p><article>no</article>';</script><style>p{}</style><!-- <p>no</p> --><article><p>yes, this</p></article>", "yes, this"),
    "quoted angle bracket": ("<article><p title='a > b'>x, y</p></article>", "x, y"),
    "hidden element": ("<article><p>shown, all</p><div style='display: none'><p>not shown</p></div><p hidden>nor this</p></article>", "shown, all"),
    "reader comments as articles": (f"<article><p>{FIRST}</p><section class='comments'><article class='comment'><p>Well, well, well, who would have thought it.</p></article></section></article>", FIRST),
    "cut off in a tag": ("<article><p>whole text, here</p><p cla", "whole text, here"),
    "no markup": ("just text, no tags", "just text, no tags"),
    "only a menu": (f"<nav>{MENU}</nav>", ""),
    "less-than signs": ("<article><p>1 < 2, and 3 > 2</p></article>", "1 < 2, and 3 > 2"),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_layout(name):
    page, text = PAGES[name]
    assert main_text(page) == text


def test_pages_table_with_odd_rows(spark):
    long = "<article>" + "".join(f"<p>Paragraph {i}, of many.</p>" for i in range(50_000)) + "</article>"
    rows = [(1, "<p>one</p>", "x"), (1, "<p>one</p>", "x"), (2, None, None), (3, "", None), (None, "<p>two</p>", None), (4, long, None)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).select("page_id", "text").collect()
    texts = sorted(((r["page_id"] or 0, r["text"]) for r in found))
    assert texts == [(0, "two"), (1, "one"), (1, "one"), (2, ""), (3, ""), (4, " ".join(f"Paragraph {i}, of many." for i in range(50_000)))]
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


@pytest.mark.parametrize("part", ["<div>", "<div", "<a '", '<p "', "<!--", "<script>", "</div>", "<li><div>", "<p><table>", "&", "<"])
def test_odd_markup_takes_no_longer_than_its_length(part):
    """A thousand kilobytes of one odd piece are read in seconds."""
    start = time.process_time()
    main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 30


def test_every_article_of_simple_pages_is_whole(spark):
    page = "<nav>{m}</nav><article><h1>{t}</h1>{p}</article><footer>x</footer>"
    for n in range(1, 30):
        paragraphs = [f"Sentence {i}, with words." for i in range(n)]
        text = main_text(page.format(m=MENU, t="A title", p="".join(f"<p>{p}</p>" for p in paragraphs)))
        assert text == re.sub(r"\s+", " ", " ".join(["A title", *paragraphs]))
