import time

import pytest

from courtside.llm.main_text import Page, extract, fit

ARTICLE = "<article><h1>Title {0}</h1><p>Main text of page {0}. It goes on &amp; on<br>here.<p>Second &lt;part&gt;.</article>"
PAGE = "<!DOCTYPE html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href=/>Home</a><li>News</ul></nav>{1}<div class='ad'>Buy {0} now.</div><footer>&copy; me</footer></body>"
OTHER = """<body><header>Site</header><div id=wrap><div class=post><h2>Other</h2><p>Body text, long enough to matter.</p><form><label>Mail</label></form></div>
<aside>Side</aside><div class="cookie-notice">We use cookies.</div></div><section id="comments"><p>I agree.</p></section></body>"""


def test_main_text_of_marked_and_unmarked_pages(spark):
    rows = [(i, "u", PAGE.format(i, ARTICLE.format(i)), "x") for i in range(50)]
    odd = [(100, None, None, None), (101, "u", "", "x"), (102, "u", OTHER, "x"), (103, "u", "<article><p>cut off <b>he", "x"), (104, "u", "no markup", "x"), (0, "u", rows[0][2], "y")]
    pages = spark.createDataFrame(rows + odd, "page_id long, url string, html string, text string")
    got = extract(pages, fit(pages)).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows + odd)
    assert all(texts[i] == f"Title {i}\n\nMain text of page {i}. It goes on & on here.\n\nSecond <part>." for i in range(50))
    assert [texts[i] for i in range(100, 105)] == ["", "", "Other\n\nBody text, long enough to matter.", "cut off he", "no markup"]


def test_empty_table_and_pages_without_marks(spark):
    pages = spark.createDataFrame([(1, "<div class=menu>Menu</div><p>Text</p>")], "page_id long, html string")
    assert fit(pages) is None
    assert extract(pages, None).collect()[0].text == "Text"
    assert extract(pages.limit(0), fit(pages.limit(0))).count() == 0


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p class=o'neil>Hello world. It's fine and more.</p>", "Hello world. It's fine and more."),
        ("<p class=o'neil>Hello world.</p><p>More.</p>", "Hello world.|More."),
        ("<p title='a > b' data-x=\"c > d\">In</p>", "In"),
        ("<p title = 'a>b'id=x>In</p>", "In"),
        ("<p title=\"never closed>In</p><p>More</p>", "In|More"),
        ("<p 'odd\" name>In</p>", "In"),
        ("<p>1 < 2 and 3<4 > 0</p>", "1 < 2 and 3<4 > 0"),
        ("<p>a<br/>b<img src=x/>c<span/>d</p>", "a bcd"),
        ("<p>cut <a href='x", "cut"),
    ],
)
def test_tags_end_where_html_ends_them(html, text):
    """Made-up tags with stray, missing and nested quotes."""
    assert "|".join(t for _, t in Page(html).texts) == text


def test_only_class_id_and_role_name_a_part():
    page = Page("<div data-id=menu title='class=ad'>a</div><div CLASS=menu>b</div><div id='nav bar' role=\"banner\">c</div>")
    assert page.side == [0, 0, 1, 2]


def test_long_runs_of_odd_markup_take_linear_time():
    began = time.monotonic()
    for odd in ("<p a='", "<p =", "<a b=c ", "<p a=\"x' ", "</", "<p/ "):
        Page(odd * 50_000)
    assert time.monotonic() - began < 20
