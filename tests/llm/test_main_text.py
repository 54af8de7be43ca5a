"""Main text of pages that the tests build around known articles."""

from __future__ import annotations

import random
import time

from propspark.llm.main_text import extract_main_text, main_text, read_page

AROUND = """<html><head><title>T</title><style>p {{}}</style></head><body>
<nav><ul><li><a href="/">Home</a></li><li>About</li></ul></nav><header><h1>Site</h1></header>{}
<aside>More to read</aside><form>Your mail <input></form><div class="comments"><p>{}</p></div><footer>(c) 2020</footer>
<script>var x = "<p>no</p>";</script></body></html>"""


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(2)


def test_articles_are_extracted_whole(spark, prose):
    texts, rows = prose(60, (40, 200), seed=31), []
    for i, text in enumerate(texts):
        words = text.split()
        blocks = "".join(f"<p>{' '.join(words[k : k + 30])}</p>\n" for k in range(0, len(words), 30))
        tag = ("article", "main", "div")[i % 3]
        rows.append((i, f"u{i}", AROUND.format(f"<{tag}>{blocks}</{tag}>", "first! " * 60), "old"))
    found = {r.page_id: r for r in extract_main_text(pages(spark, rows)).collect()}
    for i, text in enumerate(texts):
        assert found[i][:] == (i, f"u{i}", text, len(text))


def test_references_spaces_and_inline_tags():
    page = "<article><p>Fish &amp; <b>ch</b>ips&nbsp;\n cost &#8364;5</p><p>two  <i>words</i></p></article>"
    assert main_text(page, {}) == "Fish & chips cost €5 two words"


def test_names_and_forms_that_enclose_the_article_do_not_hide_it():
    article = "<h2 id='social-impact'>Impact</h2><p>It was large.</p><section id='related-work'><p>Others agree.</p></section>"
    whole = "Impact It was large. Others agree."
    for page in (
        f"<body class='single has-sidebar'><article>{article}</article></body>",
        f"<body class='sidebar'><main class='widget'>{article}</main></body>",
        f"<body><form id='all'><div>{article}</div></form></body>",
        f"<body><form id='all'><nav>Home</nav><article>{article}</article></form><p>(c)</p></body>",
    ):
        assert main_text(page, {}).startswith(whole), page
    around = "<div class='big comment-list'>First!</div><form>Your mail <input></form><div id='sidebar'>More</div>"
    assert main_text(f"<body><article>{article}{around}</article></body>", {}) == whole


def test_omitted_end_tags_end_hidden_elements():
    for page, text in {
        "<p>One.<p class='promo'>Buy!<p>Two.<p class='promo'>Buy!<h2>Three</h2>Four.": "One. Two. Three Four.",
        "<ul><li>One<li class='ad'>Buy <div>now<ul><li>here</ul><li>Two</ul>": "One Two",
        "<dl><dt>One<dd class='ad'>Buy<dt>Two<dd>Three</dl>": "One Two Three",
        "<table><tr><td>One<td class='ad'>Buy<table><tr><td>now</table>!<th>Two<tr class='ad'><td>Buy<tr><td>Three</table>":
            "One Two Three",
        "<datalist><option class='ad'>Buy<option>One</datalist>": "One",
        "<div class='ad'><p>Buy<p>now<ul><li>here</ul></div>One": "One",
    }.items():
        assert main_text(f"<article>{page}</article>", {"": 3.0}) == text, page


def test_icons_custom_elements_and_wrappers_hide_no_text():
    for page, text in {
        "<p>One <svg/> two.</p><p>Three <svg viewBox='0'><path d=''/><text>x</text></svg>four.</p>": "One two. Three four.",
        "<select-box><p>One</p></select-box><p>Two</p><titled>Three</titled>": "One Two Three",
        "<p>One <span class='ad'>Buy <b>now</b></span> two</p>": "One two",
    }.items():
        assert main_text(f"<article>{page}</article>", {}) == text, page
    for wrapper in ("div class='widget'", "div class='modal'", "aside"):
        page = f"<{wrapper}><nav>Home</nav><article><p>One</p></article></{wrapper.split()[0]}><footer>(c)</footer>"
        assert main_text(page, {}) == "One"
    comments = "<div class='comments'><article><p>First!</p></article></div>"
    assert main_text(f"<article><p>One</p></article>{comments}", {}) == "One"


def test_region_is_the_best_of_all():
    draw = random.Random(7)
    weights = {"": 0.7, "p": -1.0, "div": -1.6, "td": -0.4}
    for _ in range(200):
        page = "".join(draw.choice(["<p>", "</p>", "<div>", "<td>", "one two ", "x ", "a b c d "]) for _ in range(14))
        parts = [(value, weights[value] if kind == "tag" else 0.7 * len(value.split()), kind) for kind, value, _ in read_page(page)]
        sums = {(a, b): sum(w for _, w, _ in parts[a:b]) for a in range(len(parts)) for b in range(a + 1, len(parts) + 1)}
        best = max(sums.values(), default=0)
        regions = {" ".join(v for v, _, k in parts[a:b] if k == "block") for (a, b), w in sums.items() if abs(w - best) < 1e-9}
        assert main_text(page, weights) in (regions if best > 1e-9 else {""}), page


def test_deeply_nested_and_long_pages_take_seconds():
    start = time.monotonic()
    assert main_text("<td><p><button>" + "<div>" * 100_000 + "<article>" + "word " * 100_000 + "</b></i></li>" * 50_000, {})
    assert time.monotonic() - start < 20


def test_odd_pages(spark):
    odd = [None, "", "plain words only", "<p>open <div>never closed", "<", "a < b and c > d", "<!-- <p>x</p>", "</p></div>x"]
    found = extract_main_text(pages(spark, [(i, None, h, None) for i, h in enumerate(odd)])).orderBy("page_id").collect()
    assert [r.text for r in found][:4] == ["", "", "plain words only", "open never closed"]
    assert len(found) == len(odd)
    assert extract_main_text(pages(spark, [(1, "u", "x", "")]).where("false")).count() == 0
