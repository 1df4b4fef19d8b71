"""Main text: held-out made-up pages, odd markup, and the least cut by trial of all cuts."""

from itertools import product
from random import Random

import numpy as np
import pytest

from fleetwise.llm import html_text


def test_held_out_pages():
    random, weights, right = Random(77), html_text.trained(), 0
    for _ in range(200):
        page = html_text.training_page(random)
        wanted = " ".join(t for b in html_text.blocks(page) if (t := b.text()) and html_text.OTHER_MARK not in t)
        right += html_text.main_text(page.replace(html_text.OTHER_MARK, ""), weights) == wanted
    assert right >= 190


def unnamed_page(random):
    """A made-up page of bare elements, unlike the training pages: tables, quotes, verse, wrapped paragraphs.  Text outside the article is marked."""
    say = lambda low, high: " ".join("".join(random.choices(("ba", "no", "rel", "ti"), k=random.randint(1, 3))) for _ in range(random.randint(low, high)))
    mark = html_text.OTHER_MARK
    menu = lambda tag: "".join(f"<{tag}><a href='?a>b'>{mark}{say(1, 3)}</a></{tag}>" for _ in range(random.randint(4, 9)))
    around = [lambda: f"<table><tr>{menu('td')}</tr></table>", lambda: f"<div>{menu('span')}</div>", lambda: f"<div>{menu('div')}<div>{mark}{say(2, 6)}.</div>{menu('div')}</div>"]
    parts = [
        lambda: f"<p>{say(15, 70)}.</p>",
        lambda: f"<blockquote><p>{say(8, 20)}.</p><p>{say(1, 3)}</p></blockquote>",
        lambda: "<p>" + "<br>".join(say(3, 7) for _ in range(4)) + "</p>",
        lambda: f"<figure><img><figcaption>{say(1, 5)}</figcaption></figure>",
        lambda: f"<p><a href='/'>{say(1, 4)}</a></p>",
        lambda: f"<dl><dt>{say(1, 2)}</dt><dd>{say(5, 12)}.</dd></dl>",
    ]
    body = "".join(random.choices(parts, (6, 1, 1, 1, 1, 1))[0]() for _ in range(random.randint(5, 12)))
    return f"<html><body>{random.choice(around)()}<div><h2>{say(2, 6)}</h2>{parts[0]()}{body}{parts[0]()}</div>{random.choice(around)()}</body></html>"


def blocks_right(page, **edges):
    """Share of a page's blocks that are rightly taken or left."""
    marked = html_text.texts_of(page)[1]
    scores = np.clip(np.array(html_text.texts_of(page.replace(html_text.OTHER_MARK, ""))[2], float) @ html_text.trained(), -html_text.SURE, html_text.SURE)
    found = html_text.texts_of(page)[0]
    taken = html_text.source_side(scores.tolist(), html_text.smoothness(found, **edges))
    return sum(main == (html_text.OTHER_MARK not in text) for main, text in zip(taken, marked)) / len(marked)


def test_the_cut_improves_unseen_layouts():
    random = Random(9)
    pages = [unnamed_page(random) for _ in range(150)]
    alone = [blocks_right(p, adjacent=0, related=0) for p in pages]
    cut = [blocks_right(p, adjacent=1, related=2) for p in pages]
    assert np.mean(cut) > 0.98 > np.mean(alone)
    assert cut.count(1) > 2 * alone.count(1)


def test_least_cut():
    random = Random(3)
    for _ in range(200):
        n = random.randint(1, 7)
        scores = [random.choice((-2, -1, -0.5, 0.5, 1, 2)) + random.random() / 100 for _ in range(n)]
        edges = [(a, b, random.random() * 2) for a in range(n) for b in range(a) if random.random() < 0.6]
        cost = lambda side: sum(-s if main else 0 for s, main in zip(scores, side)) + sum(c for a, b, c in edges if side[a] != side[b])
        assert cost(html_text.source_side(scores, edges)) == pytest.approx(min(map(cost, product((False, True), repeat=n))))


PAGE = """<!DOCTYPE html><html><head><title>Site</title><script>if (a<b) document.write("</p>")</script></head><body>
<div class='cookie-notice'>We use cookies here.</div><header><a href=/>Home</a></header>
<ARTICLE id=post data-x="a>b"><h1>A &amp; B</h1><p>First<b>ly</b>,&nbsp;a \t\n sentence of some words.<p>x &lt; y, 3 < 4.<br>Done.<!-- > note --></p>
<aside>See also this other thing.</aside></ARTICLE>
<section class="comments"><p>A reader wrote a long and thoughtful sentence here.</p></section>
<form><label>Mail</label><textarea>text</textarea></form><footer>&copy; Site</footer>"""


SENTENCE = "The committee met on Tuesday to discuss the new harbour plan."


@pytest.mark.parametrize(
    "page, text",
    [
        (f'<body class="home has-sidebar no-ads"><nav><a>Home</a></nav><article class="post tags-news"><h1>Plan</h1><p>{SENTENCE}</p></article>', f"Plan {SENTENCE}"),
        (f'<div class="with-sidebar"><div class="post"><div class="post-header"><h1>Plan</h1></div><p>{SENTENCE}</p></div></div>', f"Plan {SENTENCE}"),
        (f'<article><p>{SENTENCE}</p></article><article class="comment"><p>{SENTENCE}</p></article>', SENTENCE),
        (f"<article><p>{SENTENCE}</p><p>Photo &copy; Harbour Office</p></article>", f"{SENTENCE} Photo © Harbour Office"),
        (f"<div><h1>Plan</h1><div>{SENTENCE}</div></div><div>&copy; Harbour News. All rights reserved.</div>", f"Plan {SENTENCE}"),
        ("<p>Hello</p>", "Hello"),
        (f"<article><p>{SENTENCE}</p><ul><li><a href=/a>Harbour plan</a></li><li><a href=/b>Budget</a></li></ul></article>", f"{SENTENCE} Harbour plan Budget"),
        (f"<article><p>{SENTENCE}</p></article><div><div><p>I do not agree with any of this.</p></div><div><p>{SENTENCE}</p></div></div>", SENTENCE),
        (f"<main><article><p>{SENTENCE}</p></article><div><p>A reader thinks that this is fine.</p></div></main>", SENTENCE),
        (f"<article><p title='a > b' data-x=\"c > 'd\">{SENTENCE}</p><p title=it's>{SENTENCE}</p></article>", f"{SENTENCE} {SENTENCE}"),
        (f'<article><p title="never closed>{SENTENCE}</p><p>{SENTENCE}</p></article>', f"{SENTENCE} {SENTENCE}"),
    ],
)
def test_layouts(page, text):
    assert html_text.main_text(page, html_text.trained()) == text


def test_odd_markup(spark):
    text = "A & B Firstly, a sentence of some words. x < y, 3 < 4. Done."
    deep = "<div>" * 20_000 + "<p>A sentence that stands deep in the page.</p>"
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (None, "v", ""), (3, "w", "<p>Cut off sentence of a page.</p><p"), (4, "x", "<!-- open <p>Text.</p>"),
            (5, "y", deep), (6, "z", '<p title="open>Text of a sentence.</p>' * 3_000), (7, "q", "</p></div><nav><a>Menu</a></nav>")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, text int")
    found = html_text.extract_text(pages).collect()
    assert [(r.page_id, r.url) for r in found] == [(r[0], r[1]) for r in rows]
    assert [r.text for r in found[:7]] == [text, text, "", "", "Cut off sentence of a page.", "", "A sentence that stands deep in the page."]
    assert found[8].text == "" and all(r.n_chars == len(r.text) for r in found)
    assert html_text.extract_text(pages.limit(0)).count() == 0
