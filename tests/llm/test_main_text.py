"""Main text of made-up web pages."""

import time

import pytest

from streamtally.llm import main_text

MENU = '<nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul></nav>'
BODY = "<h1>A title</h1><p>First   <b>bold</b>\n words &amp; more.</p><!-- <p>no</p> --><script>var t='</p>';</script><p>Second line<br>goes on with enough words to count.<p>Last one"
WANT = "A title\nFirst bold words & more.\nSecond line goes on with enough words to count.\nLast one"


def page(inner):
    return f"<html><head><title>A title</title><style>p{{}}</style></head><body>{MENU}<div class='ad'>Buy this now please, all of you</div>{inner}<footer>&copy; us</footer></body></html>"


def test_articles_are_found_with_and_without_learned_weights(spark):
    comments = '<section id="comments"><p>I like this very much indeed, thank you all</p></section>'
    html = [page(f"<article>{BODY}{comments}</article>"), page(f"<div class='content'>{BODY}</div>{comments}"), None, "", "<p></p>", "Just a few plain words"]
    pages = spark.createDataFrame([(i, h, "old") for i, h in enumerate(html)], "page_id long, html string, text string")
    for weights in ({}, main_text.learn_weights(pages)):
        rows = {r["page_id"]: r for r in main_text.extract_main_text(pages, weights).collect()}
        assert [rows[i]["text"] for i in range(6)] == [WANT, WANT, "", "", "", "Just a few plain words"]
        assert all(r["n_chars"] == len(r["text"]) for r in rows.values())
    assert main_text.learn_weights(pages.where("false")) == {}


def test_lists_in_an_article_are_kept_though_menus_are_lists(spark):
    items = [f"Point {i} of the list has eight words" for i in range(10)]
    listed = "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"
    first, last = "A short introduction to the list", "And a short ending " * 3
    bodies = [([first, *items, last.strip()], f"<p>{first}</p>{listed}<p>{last}</p>"), ([first, *items], f"<p>{first}</p>{listed}")]
    plain = page("<article>" + "<p>An article of words without any list</p>" * 5 + "</article>")
    weights = main_text.learn_weights(spark.createDataFrame([(f"{plain}<!-- {i} -->",) for i in range(50)], "html string"))
    assert not {"ul", "<ul", "<li", "<div"} & weights.keys()
    for lines, body in bodies:
        for html in (page(f"<article>{body}</article>"), page(f"<div class='content'>{body}</div>")):
            assert main_text.extract(html, weights) == "\n".join(lines)


LEARNED = [{}, {"much": 4.0, "little": -4.0, "heading": 4.0, "link": -4.0, "tag": -0.5}]
ODD_MENU = '<div class="qa"><a href="/a">Home page</a> <a href="/b">All our news</a> <a href="/c">Contact</a></div>'
ODD_ADVERT = '<div class="qb"><p>Buy this fine thing now, while it lasts</p></div>'
LONG = BODY.replace("goes on", "goes on and on, since an article has more words than a menu or an advert, and")
LONG_WANT = WANT.replace("goes on", "goes on and on, since an article has more words than a menu or an advert, and")


@pytest.mark.parametrize("weights", LEARNED)
@pytest.mark.parametrize(
    "html",
    [
        f"<html><head><title>T</title><meta charset=x><body>{MENU}<article>{LONG}</article>",  # head never ends
        f"<body><div class='layout has-sidebar'>{MENU}<article>{LONG}</article><div class='sidebar'><p>More here</p></div></div>",
        f"<body><div class='layout has-sidebar'>{MENU}<div class='text'>{LONG}</div><div class='sidebar'><p>More here</p></div></div>",
        f"<body><form action='/'>{MENU}<article>{LONG}</article><input type=submit></form>",
        f"<body><form action='/'>{MENU}<div>{LONG}</div><input type=submit></form>",
        f"<body>{ODD_MENU}{ODD_ADVERT}<article>{LONG}</article>{ODD_ADVERT}",
        f"<body>{ODD_MENU}{ODD_ADVERT}<div class='qc'>{LONG}</div>{ODD_ADVERT.replace('qb', 'qd')}{ODD_MENU}",
        f"<body>{MENU}<article><p class=it's title=\"a > b\" '>{LONG}</article><p x='>never ends",
    ],
)
def test_pages_of_other_layouts_give_the_article_alone(html, weights):
    assert main_text.extract(html, weights) == LONG_WANT


@pytest.mark.parametrize("part", ["<a ", "<a>", '<a b="', "<div>", "</div>", "<!--", "<", "<title>", "<p x='", "<div><b></section>"])
def test_broken_pages_take_time_in_proportion(part):
    began = time.process_time()
    main_text.extract(part * (500_000 // len(part)), {})
    assert time.process_time() - began < 3
