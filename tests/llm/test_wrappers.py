"""Main texts of made-up pages, and the wrappers behind them."""

from hourlake.llm.wrappers import align, blocks_of, extract_articles, fold

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/a">One</a></li><li><a>Two</a></li></ul></nav><!-- ad > -->
<div class="ad">Buy</div><article class="post"><h1>Head &amp;amp; <i>line</i></h1><p><b>First
  part<br>{0}<p>Second &lt;b&gt;</p><aside>More</aside><form>Send</form><div class="comments"><p>I agree</p></div></article>
<footer>&copy; Site</footer></body></html>"""
PLAIN = """<html><body><div id="menu"><p>Menu</p></div><div class="cookie-notice">We use cookies</div><div class="box">{0}</div>
<p>stray</p><div class="sidebar"><p>Links</p></div></body></html>"""


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as host", "2 as text")
    return {r.page_id: r.text for r in extract_articles(pages).collect()}


def test_articles(spark):
    long = "<p>" + "A long paragraph of the article. " * 9 + "</p>"
    found = texts(
        spark,
        [
            (1, "http://a.example/1", PAGE.format("here")), (2, "http://a.example/2", PAGE.format("é&eacute;")),
            (3, "http://b.example/", PLAIN.format(long)), (4, None, None), (5, "http://a.example/3", ""),
            (6, "nonsense", "just text & more"), (7, "http://a.example/1", "<p>unclosed <b"),
        ],
    )
    assert found[1] == "Head &amp; line\nFirst part here\nSecond <b>"
    assert found[2] == "Head &amp; line\nFirst part éé\nSecond <b>"
    assert found[3] == ("A long paragraph of the article. " * 9).strip()
    assert found[4] == found[5] == ""
    assert found[6] == "just text & more"
    assert found[7] == "unclosed <b"


def test_headers_and_headings_of_an_article_stay():
    page = """<header>Site</header><div class="page-header">Top</div><article><header class="entry"><p>Kicker</p></header>
    <div class="post-header"><h1>Title</h1></div><h2 id="related-work">Related work</h2><p>Text</p>
    <div class="related"><h2>Read on</h2></div><div class="header-ad">Buy</div></article>"""
    assert [b.text() for b in blocks_of(page)[1] if not b.boilerplate] == ["Kicker", "Title", "Related work", "Text"]


def test_texts_of_the_template_go(spark):
    framed = """<div class="top"><b>All the news</b></div><article><h1>Title {0}</h1><p>Text {0}</p><p>Shared by two</p>
    <p>Subscribe now to our letters!</p></article>"""
    plain = "<div><p>A slogan</p></div><div class='text'><p>Words {0} " + "and more " * 20 + "</p></div><p>All rights reserved</p>"
    rows = [(i, f"http://framed.example/{i}", framed.format(i).replace("Shared by two", f"Part {i // 2}")) for i in range(30)]
    rows += [(100 + i, f"http://plain.example/{i}", plain.format(i)) for i in range(30)]
    # Copies of one page say nothing about the template.
    rows += [(200 + i, "http://copies.example/", "<article><p>Always the same</p></article>") for i in range(30)]
    found = texts(spark, rows)
    for i in range(30):
        assert found[i] == f"Title {i}\nText {i}\nPart {i // 2}"
        assert found[100 + i] == f"Words {i} " + ("and more " * 20).strip()
        assert found[200 + i] == "Always the same"


def test_every_structure_shapes_the_wrapper(spark):
    """Long articles differ in structure from each other; short lists are all alike."""
    article = "<div class='story'>{0}</div><div class='teaser'><p>Read {1}</p></div>"
    rows = [
        (i, f"http://a.example/{i}", article.format("".join(f"<div class='{'abcdefgh'[j % 8]}{'x' * (i >> j & 1)}'>Part {i} {j} of a long story</div>" for j in range(9)), i))
        for i in range(300)
    ]
    rows += [(1000 + i, f"http://a.example/l{i}", f"<div class='teaser'><p>List {i}</p></div>") for i in range(50)]
    found = texts(spark, rows)
    for i in range(300):
        assert found[i] == "\n".join(f"Part {i} {j} of a long story" for j in range(9))
    assert found[1007] == "List 7"


def test_empty_table(spark):
    assert texts(spark, []) == {}


def test_repeats_fold_into_groups():
    stream, _ = blocks_of("<ul><li>a</li><li>b</li><li>c</li></ul><p>x</p>")
    assert fold(stream) == ["ul", "(", "li", "#", "/li", ")+", "/ul", "p", "#", "/p"]


def test_what_some_pages_lack_is_optional():
    wrapper = [(t, False) for t in ["h1", "#", "/h1", "p", "#", "/p"]]
    merged = align(wrapper, [(t, False) for t in ["h1", "#", "/h1", "hr", "p", "#", "/p"]])
    assert merged == [("h1", False), ("#", False), ("/h1", False), ("hr", True), ("p", False), ("#", False), ("/p", False)]
