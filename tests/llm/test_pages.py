"""URL rules, web archives and main text on small made-up pages."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from larder.llm import main_text, url_rules, warc
from larder.session import new_run_dir

PAGES = "page_id long, url string, html string, text string"


def test_globs_equal_plain_expressions():
    rng = random.Random(1)
    draw = lambda letters, n: "".join(rng.choice(letters) for _ in range(rng.randrange(n)))
    rules = [draw(["a", "b", "/", "*", "**"], 9) for _ in range(60)]
    texts = ["", *(draw("ab/", 12) for _ in range(400))]
    fits = url_rules.GlobSet(rules).fits(pa.array(texts))
    for k, rule in enumerate(rules):
        plain = "".join({"**": ".*", "*": "[^/]*"}.get(p, p) for p in re.findall(r"\*\*|.", rule))
        assert [bool(re.fullmatch(plain, t)) for t in texts] == fits[:, k].tolist(), rule


def test_verdicts_of_odd_urls(table):
    urls = {
        "https://WWW.Example.NET/en/1?x=/de/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://badexample.com/de/x": ("badexample.com", "/de/x", None, "allow"),
        "http://a.org/x.net/": ("a.org", "/x.net/", None, "allow"),
        "http://my-casino.org/en/": ("my-casino.org", "/en/", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u, "", "") for i, u in enumerate(urls)]
    got = url_rules.judge_urls(table(rows, PAGES)).collect()
    assert {r.page_id: tuple(r)[1:] for r in got} == dict(enumerate(urls.values()))


def test_archives_give_back_every_page(spark, table):
    rows = [(i, f"http://x/{i} é\r\n", html, "") for i, html in enumerate(["same", "same", None, "", "é\r\n\r\n" * 9000, "same"])]
    rows.append((None, None, "alone", ""))
    folder = new_run_dir(spark, "archive")
    got = warc.read_archives(warc.write_archives(warc.mark_revisits(table(rows, PAGES)), folder), folder, with_payload=True).collect()
    assert len(got) == len(rows) and all(r.verified for r in got)
    found = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes) for r in got}
    assert found["0"] == ("response", None, 4) and found["1"] == found["5"] == ("revisit", "0", 4)
    assert found["2"] == ("response", None, 0) and found["3"] == ("revisit", "2", 0)
    assert next(r.payload for r in got if r.record_id == "4").decode() == rows[4][2]


def test_main_text_leaves_out_everything_around_the_article(table):
    around = '<nav><a href="/">Home</a></nav><div class="ad">Buy many many cheap things today</div>{}<footer>Imprint and more</footer>'
    body = '<h1>A &amp; B</h1><p>First <b>bold</b>\n words<br>here.</p><aside>not this</aside><div id="comments"><p>Nice!</p></div><p>Last.</p>'
    page = "<html><head><title>T</title><script>var a='<p>x</p>';</script></head><body>" + around.format(f"<article>{body}</article>") + "</body></html>"
    rows = [(1, "u", page, ""), (2, None, None, ""), (3, "u", "", ""), (3, "u", "just text", ""), (None, "u", "<p title='x", "")]
    pages = table(rows, PAGES)
    got = main_text.extract_main_text(pages, main_text.learn_costs(pages)).collect()
    assert sorted((str(r.page_id), r.text) for r in got if r.page_id) == [
        ("1", "A & B\nFirst bold words here.\nLast."), ("2", ""), ("3", ""), ("3", "just text")
    ]
    assert main_text.learn_costs(pages.limit(0)) == {}


def test_main_text_survives_marked_wrappers_and_missing_closing_tags():
    costs = dict.fromkeys(["p", "/p", "li", "/li", "ul", "/ul", "div", "/div", "article", "/article"], 0.1)
    article = "<article><p>One two three.</p><p>Four five six.</p></article>"
    whole = "One two three.\nFour five six."
    for attributes in ("class='layout has-sidebar'", 'class="content no-comments"', "class=sidebar", "id='menu'"):
        assert main_text.article_text(f"<div {attributes}>{article}</div>", costs) == whole, attributes
    assert main_text.article_text(f"<form>{article}</form>", costs) == whole
    pages = {
        "<div><p>One two three.<p class=ad>Buy <b>now<p>Four five six.</div>": whole,
        "<div><p>One two three.</p><div><p class='ad'>Buy now</div>Four five six.</div>": whole,
        "<ul><li>One two three.<li class='promo'>Buy <ul><li>this<li>that</ul> now<li>Four five six.</ul>": whole,
        "<div><div class='ad-banner'>Buy now<div>or later</div></div><p>One two three.</p></div>": "One two three.",
    }
    for page, text in pages.items():
        assert main_text.article_text(page, costs) == text, page


def test_main_text_of_ordinary_pages(table):
    """Costs come from pages that hold only headings and paragraphs."""
    page = "<html><body><div class='top'>Log in</div><article><h1>News</h1><p>" + "word " * 30 + "</p></article><div>Imprint</div></body></html>"
    costs = main_text.learn_costs(table([(i, "u", page, "") for i in range(40)], PAGES))
    first, last = "One two three four five six.", "And so it ends here at last."
    inside = {
        "<ul><li>Tea</li><li>Milk</li><li>Salt</li></ul>": "Tea\nMilk\nSalt\n",
        "<h2>More</h2><p>See <a href='/a'>this</a> or <a href='/b'>that</a>.</p>": "More\nSee this or that.\n",
        "<table><tr><th>Year</th><th>Sales</th></tr><tr><td>2020</td><td>5</td></tr></table>": "Year\nSales\n2020\n5\n",
        '<div class="comment-list"><p>I liked this a lot, really.</p></div>': "",
        '<section id="user-comments"><p>I liked this a lot, really.</p></section>': "",
        '<div class="site-footer">All rights reserved by us.</div>': "",
        '<ul class="main-menu"><li>Home</li></ul><div class="related-posts">Read this too, please.</div>': "",
        '<p class="has-sidebar social-studies">Kept.</p>': "Kept.\n",
    }
    for mark in ("article", "div"):
        for html, text in inside.items():
            whole = f"<html><body><nav>Home</nav><{mark}><p>{first}</p>{html}<p>{last}</p></{mark}></body></html>"
            assert main_text.article_text(whole, costs if mark == "article" else {}) == f"{first}\n{text}{last}", (mark, html)
