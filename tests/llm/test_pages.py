import time

import pytest

from channelhouse.llm.extraction import extract_pages, main_text, parse

# Pages made up for the test: one site with a marked container, one page per oddity.
PAGE = ("<html><head><title>T</title><style>p{}</style><script>var a='<p>no</p>'</script></head><body>"
        "<div class='menu'><a href='/'>Home</a><p>Menu text that is long enough to count</p></div>"
        "<div id=wrap><div class='post-%d entry'><h2>Title &amp; more</h2><p>First <b>part<br>of %s</p>"
        "<p>Second&nbsp;one<p>third<ul><li>a<li>b</ul><aside>Advert</aside><form>Sign up</form></div>"
        "<div class='comments'><p>%s</p></div></div><footer>Bottom</footer></body></html>")


def test_main_text_by_host_path(spark):
    rows = [(i, f"https://Site.example/{i}", PAGE % (i, "text " * (i + 5), "reader says " * 40)) for i in range(6)]
    rows += [(10, None, None), (11, "nonsense", ""), (12, "https://other.example", "<p>Only &lt;this&gt;"),
             (13, "https://site.example/x", "<article><p>Another kind of page</article>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in extract_pages(pages).collect()}
    for i in range(6):
        assert got[i] == "\n\n".join(["Title & more", "First part of " + " ".join(["text"] * (i + 5)),
                                      "Second one", "third", "a", "b"])
    assert (got[10], got[11]) == ("", "")
    assert got[12] == "Only <this>"
    assert got[13] == "Another kind of page"
    assert extract_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("start, end", [
    ("<div class='content has-sidebar'>", "</div>"), ("<main class='no-comments'>", "</main>"),
    ("<div id='page-with-header'>", "</div>"), ("<div class='layout sidebar-right'><article>", "</article></div>"),
    ("<div class='content sidebar'>", "</div>"), ("<form id=f><main class=social>", "</main></form>")])
def test_layout_names_do_not_set_the_article_aside(start, end):
    html = (f"<body><nav><a href=/>Home</a></nav>{start}<h1>Title</h1><p>{'Some text. ' * 20}</p>"
            f"<div class='sidebar'><p>Elsewhere</p></div>{end}<footer>Bottom</footer></body>")
    assert main_text(*parse(html), None) == "Title\n\n" + " ".join(["Some text."] * 20)


def test_long_comments_stay_aside():
    html = ("<body><div class=post><h1>Title</h1><p>Short text</p></div><div id=comments class='comments-area'>"
            f"<h2>Two replies</h2><article class='comment-body'><p>{'I say. ' * 90}</p></article></div></body>")
    assert main_text(*parse(html), None) == "Title\n\nShort text"


def test_headings_stay_whatever_the_length_of_the_article(spark):
    page = ("<body><div id=wrap><article><h1>A heading of the page</h1><div class=body><p>%s</p></div></article>"
            "</div></body>")
    rows = [(n, f"https://site{n}.example/", page % ("word " * n).strip()) for n in (10, 1_000, 100_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    for row in extract_pages(pages).collect():
        assert row.text == "A heading of the page\n\n" + ("word " * row.page_id).strip()
        assert row.path == "/body/div/article"


@pytest.mark.parametrize("inner, text", [
    ("<p>Use <code><span class='hljs-comment'># note</span> x</code></p>", "Use # note x"),
    ("<p>See <a class=share-link href=/>this</a> and <i class='search-term'>that</i></p>", "See this and that"),
    ("<div class=section-header><h2>Part</h2></div><p>Text</p>", "Part\n\nText"),
    ("<header class='entry-header'><h1>Own</h1></header><p>Text</p>", "Own\n\nText"),
    ("<header><h1>Own</h1></header><p>Text</p>", "Own\n\nText"),
    ("<p title=it's>One</p><p title='a > b'>Two</p><p data-x = \"'\">Three</p>", "One\n\nTwo\n\nThree"),
    ("<p>One</p><div class=share>Share</div><span hidden>no</span>", "One")])
def test_nothing_of_the_article_is_lost(inner, text):
    html = f"<body><header><h1>Site</h1></header><article>{inner}</article><div class=site-header>Site</div></body>"
    assert main_text(*parse(html), None) == text


@pytest.mark.parametrize("piece", ["<a ", "<a b='", "<div>", "<b>", "<!-", "</a ", "<p title=\"x>", "<title "])
def test_long_broken_pages_take_seconds(piece):
    start = time.process_time()
    parse("<p>Text</p>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 30


def test_a_tag_without_end_is_no_text():
    assert main_text(*parse("<p>1 < 2 and <b>more</b> text <a href='x"), None) == "1 < 2 and more text"
