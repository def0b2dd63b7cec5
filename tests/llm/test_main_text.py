import random
from itertools import product

from slotwise.llm.main_text import extract_main_texts, main_text, minimum_cut


def test_minimum_cut_equals_the_best_of_all_labels():
    rng = random.Random(6)
    for _ in range(150):
        n = rng.randint(1, 7)
        excess = [rng.choice([-3, -1, -0.5, 0.25, 0.5, 1, 4]) for _ in range(n)]
        edges = [(a, b, rng.choice([0.2, 0.6, 1.5])) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(labels, excess=excess, edges=edges):
            ends = sum(-x if x < 0 and s else x if x > 0 and not s else 0 for x, s in zip(excess, labels, strict=True))
            return ends + sum(c for a, b, c in edges if labels[a] != labels[b])

        best = min(map(cost, product([True, False], repeat=n)))
        assert abs(cost(minimum_cut(excess, edges)) - best) < 1e-6


def test_articles_without_what_surrounds_them(spark):
    # Made-up pages.
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/a">One</a></li></ul></nav><!-- <p>no</p> -->
    <div class="ad">Buy this long and lovely thing today, it is cheap and it is good for you and all.</div>
    <article><h1>A &amp; B</h1><p><b>First  line<br>goes\non &lt;here&gt;.<br><p>Short.</p><div class='cookie-notice'>We use cookies</div>
    <p>See <a href="x">links</a> 3 < 4.</article><section id="comments"><p>Nice post, I liked it very much indeed.</p></section>
    <footer>&copy; Site</footer></body></html>"""
    want = "A & B\n\nFirst line goes on <here>.\n\nShort.\n\nSee links 3 < 4."
    cut_off = "<nav>Menu</nav><article><p>Some words that were cut o"
    plain = "<div><p>" + "Only paragraphs tell a story here. " * 8 + "</p></div><ul><li><a href=x>Home</a></ul>"
    rows = [(1, "u", page, 1), (2, None, None, 1), (3, "u", "", 1), (4, "u", cut_off, 1), (5, "u", "<" * 50_000, 1), (6, "u", plain, 1)]
    got = {r.page_id: r for r in extract_main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()}
    assert got[1].text == want and got[1].n_chars == len(want)
    assert got[2].text == got[3].text == "" and got[4].text == "Some words that were cut o"
    assert got[6].text == ("Only paragraphs tell a story here. " * 8).strip()
    assert main_text("<a title='" + "x" * 50_000) == ""


def test_articles_in_elements_named_after_other_things():
    # Made-up pages.
    text = "<p>The ferry leaves at noon.</p><p>Bring a coat.</p>"
    want = "The ferry leaves at noon.\n\nBring a coat."
    menu = "<div class='site-nav'><p>All the pages of this site in one long list of names</p></div>"
    for page in (
        f'<div class="layout has-sidebar"><article>{text}</article></div>',
        f'<main class="no-sidebar">{text}</main>',
        f'<article class="post category-social">{text}</article>',
        f'<article class="social">{text}</article>',
        f'<main><div class="widget"><div id="search"><article>{text}</article></div></div></main>',
        f'<div class="related"><article>{text}</article></div>',
        f'<form id="page"><main>{text}</main></form>',
    ):
        assert main_text(menu + page + menu) == want, page
    long = "Only paragraphs tell a story here. " * 8
    assert main_text(f'<div class="content with-sidebar"><p>{long}</p></div>') == long.strip()


def test_comments_and_teasers_that_are_articles():
    # Made-up page.
    comment = '<li class="comment"><article class="comment-body"><p>Nice post, I liked it very much.</p></article></li>'
    page = f"""<div class="widget"><article><p>The ferry leaves at noon.</p></article><ol class="comment-list">{comment * 3}</ol>
    <div class="related"><article><p>Ten more ferries that you will love</p></article></div></div>"""
    assert main_text(page) == "The ferry leaves at noon."
    assert main_text("<div class=ad>" * 50_000 + "text") == ""


def test_short_pages_without_an_article_keep_their_text():
    # Made-up pages.
    menu = "<ul class=menu><li><a href=/a>Home</a></li><li><a href=/b>All ferries</a></li></ul>"
    links = "<div><a href=/a>Home</a> <a href=/b>All ferries</a></div>"
    around = "<nav><p>Find your way</p></nav>" + menu + links, "<div class=footer><p>All rights reserved.</p></div>" + links
    long = "The ferry leaves at noon and comes back in the evening when the tide allows it, so bring a coat and some bread along."
    pages = {
        "<h1>Ferry news</h1><p>The ferry leaves at noon.</p><p>Bring a coat.</p>": "Ferry news\n\nThe ferry leaves at noon.\n\nBring a coat.",
        '<div role="main"><p>Short text.</p></div>': "Short text.",
        "<div class='no-sidebar' role = main><p>Short text.</p></div><p>Not this.</p>": "Short text.",
        f"<div><p>{long}</p><p>Bring a coat.</p></div>": f"{long}\n\nBring a coat.",
    }
    for page, want in pages.items():
        assert main_text(f"<html><body>{page}</body></html>") == want
        assert main_text(f"<body>{around[0]}{page}{around[1]}</body>") == want, page
