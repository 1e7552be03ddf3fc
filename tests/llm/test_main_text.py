"""Main text of pages that are made up for the test."""

from __future__ import annotations

from sensorlake.llm.main_text import best_run, extract_main_text, learn_weights, main_text

ARTICLE = "A title &amp; more\nFirst words of the text , bold and linked.\nshort\nLine one line two\n1 < 2\nLast words of the text"


def page(i, main="article"):
    return f"""<!DOCTYPE html><html class="ads"><head><title>Head {i}</title><style>p {{}}</style><script>var a = "<p>no</p>";</script></head>
    <body><nav><ul><li><a href="/x">Home</a><li><a href="/y">News</a></ul></nav><!-- <p>gone</p> -->
    <div class="cookie-notice">We use cookies on this site number {i}</div><div class="ad">Buy this thing today or tomorrow</div>
    <{main}><h1>A title &amp;amp; more</h1><p>First   words of the text
    , <b>bold</b> and <a href='>'>linked</a>.<p>short</p><div class=advert>Buy more</div><p>Line one<br>line two</p><p>1 &lt; 2</p>
    <p>Last words of the text</p><section class="comments"><p>I liked this text a lot</p></section><form><p>Your name<input></p></form></{main}>
    <aside><p>Other texts</p></aside><footer>&copy; site {i}</footer></body></html>"""


def test_article_without_its_surroundings(spark):
    rows = [(i, page(i), "x") for i in range(20)] + [(50, page(50, "div"), "x"), (60, None, "x"), (61, "", "x"), (62, "plain words &eacute;", "x"), (63, "<p>cut of", "x"), (64, "<nav><a href='x", "x")]
    rows += [(65, page(65).split("short")[0], "x"), (66, "<p>" + "word " * 100_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert all(found[i] == ARTICLE for i in [*range(20), 50])
    assert (found[60], found[61], found[62], found[63], found[64]) == ("", "", "plain words é", "cut of", "")
    assert found[65] == "\n".join(ARTICLE.split("\n")[:2]) and found[66].count("word") == 100_000
    assert extract_main_text(pages.where("false")).count() == 0


def test_weights_follow_the_labels(spark):
    weights = learn_weights(spark.createDataFrame([(page(i),) for i in range(5)], "html string"))
    assert weights["word p open"] > 0 > weights["nav side"] and weights["footer side"] < weights["p open"] < 0
    assert main_text("<p>a b</p>", {}) == "a b"


def test_long_side_blocks_do_not_split_an_article(spark):
    """Side blocks stand outside the labelled articles, but inside this one."""
    weights = learn_weights(spark.createDataFrame([(page(i),) for i in range(50)], "html string"))
    links = "<aside><ul>" + "<li><a href='/z'>Some other text to read</a></li>" * 30 + "</ul></aside>"
    before, after = "first part " * 10, "second part " * 10
    found = main_text(f"<body><article><p>{before}</p>{links}<p>{after}</p></article></body>", weights)
    assert found == f"{before.strip()}\n{after.strip()}"


def test_headings_in_an_article_stay(spark):
    weights = learn_weights(spark.createDataFrame([(page(i),) for i in range(20)], "html string"))
    markup = "<div class='site-header'>Site</div><article><div class='entry-header'><h1>The title</h1></div><p>Some text to read</p><div class='comments'>No</div></article>"
    assert main_text(markup, weights) == "The title\nSome text to read"


def test_best_run_is_the_maximum():
    scores = [1.0, -3.0, 2.0, -1.0, 2.5, -0.5, 0.5, -9.0, 3.0]
    start, end = best_run(scores)
    assert sum(scores[start:end]) == max(sum(scores[a:b]) for a in range(9) for b in range(a + 1, 10)) and (start, end) == (2, 7)
    assert best_run([-1.0, -2.0]) == (0, 0)
