"""Main text of made-up pages."""

import random
import re

from cinelake.llm.html_text import main_text, with_main_text

LONG = "A sentence that is long enough to be part of an article, with a clause or two. " * 3
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="ad">Buy &amp; save</div>
{article}
<aside>About us</aside><section id="comments"><p>{long}</p></section><form><p>Name</p></form>
<footer>&copy; x</footer></body></html>"""


def page(article):
    return PAGE.format(article=article, long=LONG)


def test_an_article_is_taken_whole():
    html = page(f"<article><header><h1>Title</h1></header><p>{LONG}<p><b>Of.</b></p><p>a&nbsp;&eacute; <a href='x'>link</a>,\n"
                f" b<br>c</p><ul><li>one<li>two</ul><!-- no --><pre>x  &lt;y&gt;</pre></article>")
    assert main_text(html).split("\n\n") == ["Title", LONG.strip(), "Of.", "a é link, b c", "one", "two", "x <y>"]


def test_the_densest_part_is_found_without_an_article_element():
    links = "<div>" + "<a href='#'>other pages</a> " * 30 + "</div>"
    text = main_text(page(f"{links}<div id='x'><p>{LONG}</p><p>{LONG}</p><p>Short.</p></div>{links}"))
    assert text.split("\n\n") == [LONG.strip(), LONG.strip(), "Short."]


def test_unclosed_tags_and_odd_pages():
    assert main_text(f"<body><article><h1>T</h1><p><b>{LONG}<br><p>Of.</article><footer>x") == f"T\n\n{LONG.strip()}\n\nOf."
    assert main_text("just text") == "just text"
    assert main_text("<p>a < b") == "a < b"
    assert main_text(None) == main_text("") == main_text("<html></html>") == main_text("<script>x") == ""
    assert main_text("<div>" * 5000 + "deep") == "deep"


def test_a_row_for_every_row(spark):
    rows = [(1, "<p>a</p>", "x"), (1, "<p>a</p>", "x"), (None, None, None)]
    out = with_main_text(spark.createDataFrame(rows, "page_id long, html string, url string"))
    assert sorted((r["text"] for r in out.collect())) == ["", "a", "a"]
    assert with_main_text(spark.createDataFrame([], "html string")).count() == 0


def test_dropped_parts_end_where_html_ends_them():
    text = LONG.strip()
    assert main_text(f"<html><head><title>T</title><body><p>{LONG}</p></body>") == text
    assert main_text(f"<head><title>T</title><p>{LONG}") == text
    assert main_text(f"<body><div><p class='notice'>Sale<p>{LONG}<p>{LONG}</div>") == f"{text}\n\n{text}"
    assert main_text(f"<body><ul><li class='ad'>Sale<li>{LONG}</ul>") == text
    assert main_text(f"<body><div><div><span class='ad'>Sale</div><p>{LONG}</p></div>") == text


def test_a_wrapper_around_the_article_stays():
    text = LONG.strip()
    for start, end in (("<div class='content no-sidebar'>", "</div>"), ("<form>", "</form>"), ("<div class='page share'>", "</div>")):
        assert main_text(f"<body>{start}<div class='ad'>Sale</div><article><p>{LONG}</p></article>{end}</body>") == text
        assert main_text(f"<body><div>Site</div>{start}<nav>Home</nav><div><p>{LONG}</p><p>{LONG}</p></div>{end}") == f"{text}\n\n{text}"


def test_short_parts_beside_the_densest_one_stay():
    text, links = LONG.strip(), "<ul>" + "<li><a href='#'>other pages</a>" * 9 + "</ul>"
    for before, after in (("<h1>Title</h1>", ""), ("", "<p>The end.</p>"), ("<h2>One</h2>", "<section><p>Two.</p></section>")):
        for start, end in (("", ""), ("<div class='page'>", "</div>")):
            html = f"<body><nav>Home</nav>{start}{before}<div><p>{LONG}</p><p>{LONG}</p></div>{after}{links}{end}</body>"
            assert main_text(html) == "\n\n".join(filter(None, (re.sub("<.*?>", "", before), text, text, re.sub("<.*?>", "", after))))
    assert main_text(f"<body><section><p>{LONG}</p></section><section><p>Short.</p></section></body>") == f"{text}\n\nShort."


def test_names_that_only_look_like_side_parts():
    text, link = LONG.strip(), "<a href='#'>more of the same</a>"
    for name, kept in (("related-work", True), ("share-holders", True), ("ad-slot", False), ("comments", False)):
        assert main_text(f"<article><p>{LONG}</p><div class='{name}'><p>Some text.</p></div></article>") == (
            f"{text}\n\nSome text." if kept else text)
    assert main_text(f"<article><p>{LONG}</p><div class='related-stories'>{link}</div></article>") == text


def test_generated_articles_come_out_as_they_went_in():
    rng = random.Random(4)

    def sentence(n):
        return " ".join(rng.choice("time year people way day thing world life hand part child eye".split()) for _ in range(n)) + "."

    for _ in range(200):
        blocks = [(rng.choice(("p", "p", "p", "h2", "blockquote", "li")), sentence(rng.choice((3, 12, 40, 80)))) for _ in range(rng.randrange(3, 12))]
        html = "".join(f"<ul><li>{t}</li></ul>" if tag == "li" else f"<{tag}>{t}</{tag}>" for tag, t in blocks)
        article = rng.choice(("<article>{}</article>", "<main><div>{}</div></main>", "<div><article class='post'>{}</article></div>")).format(html)
        assert main_text(page(article)) == "\n\n".join(t for _, t in blocks)
