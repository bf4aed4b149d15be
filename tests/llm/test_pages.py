"""Main text of made-up pages, and of the whole table against its plain markup."""

import html
import re
from functools import lru_cache

from hypothesis import given
from hypothesis import strategies as st

from stockflow.llm.pages import blocks, main_text, page_texts, shared_lines


@given(st.lists(st.sampled_from("abcd"), max_size=12), st.lists(st.sampled_from("abcd"), max_size=12))
def test_shared_lines_are_a_longest_common_subsequence(a, b):
    @lru_cache(None)
    def longest(i, j):
        if i == len(a) or j == len(b):
            return 0
        return 1 + longest(i + 1, j + 1) if a[i] == b[j] else max(longest(i + 1, j), longest(i, j + 1))

    found = sorted(shared_lines(a, b))
    rest = iter(b)
    assert len(found) == longest(0, 0) and all(a[i] in rest for i in found)


def test_parts_beside_the_article_are_left_out():
    page = """<!DOCTYPE html><html><head><title>T</title><script>if (a<b) "</p>"</script></head><body class="menu-open"><header>Site</header>
    <nav><a href=/>Home</a></nav><div class="cookie-notice">We use <div>cookies</div> here</div><article><header><h1>Big&nbsp;news</h1></header>
    <p title="a > b">One &amp; two<br>three<p>A <b>bold</b>\n line &lt;p&gt;<!-- no <p> --><aside>Ad</aside><form>Mail</form><div id=comments>First!</div>
    <table><tr><td>x</td><td>y</td></tr></table></article><footer>&copy;</footer></body></html>"""
    assert blocks(page) == (True, ["Big news", "One & two three", "A bold line <p>", "x", "y"])
    assert blocks("") == (False, []) and blocks("a < b <p") == (False, ["a < b <p"])


def test_skipped_parts_end_where_html_ends_them():
    article = lambda inner: blocks(f"<article>{inner}</article>tail")[1]
    assert article('<p class="ad">Buy<p>Story') == ["Story"]
    assert article('<ul><li class="ad">Buy<li>One</ul><p>Two') == ["One", "Two"]
    assert article('<section><div class="ad">Buy <b>now</section>Story') == ["Story"]
    assert article('<table><tr><td class="ad">Buy<td>x<tr class="ad"><td>Buy<tr><td>y</table>') == ["x", "y"]
    assert article('<ul><li class="ad">Buy<ul><li>this<li>that</ul>today<li>One</ul>') == ["One"]
    assert article('<div class="ad">Buy<div>this</div></b></p>today</div>Story') == ["Story"]
    assert blocks('<p class="ad">Buy<article>Story</article>') == (True, ["Story"])


def test_names_in_an_article_are_taken_whole():
    page = """<article><section id="side-effects">Rash</section><h2 id="search">Search</h2><p id=comments>Notes<div class="related-work">Others</div>
    <div class="box related">More</div><div role="navigation">Next</div></article>"""
    assert blocks(page) == (True, ["Rash", "Search", "Notes", "Others"])


def test_whole_table(spark, sf01):
    rows = {r.page_id: r for r in page_texts(spark, sf01).collect()}
    pages = spark.read.parquet(f"{sf01}/pages.parquet").collect()
    assert len(rows) == len(pages)
    for page in pages:
        article = re.search(r"<article>(.*?)</article>", page.html, re.S)[1]
        parts = [" ".join(html.unescape(re.sub("<[^>]*>", "", p)).split()) for p in re.split("</?(?:p|h1|div)[^>]*>", article)]
        assert rows[page.page_id].text == "\n".join(filter(None, parts)) and rows[page.page_id].n_chars == len(rows[page.page_id].text)


def test_lines_of_the_site_are_deleted_where_no_article_is_marked(spark, monkeypatch):
    page = "<div>Welcome to the site</div><p>{}</p><p>Call us today</p>"
    rows = [(i, f"http://h.example/{i:03}", page.format(f"Story {i}")) for i in range(40)]
    rows += [(100, "http://alone.example/", page.format("Only")), (101, None, "<p>x</p>"), (102, "u", None), (102, "u", None), (None, "u", ""), (103, "u", "long " * 90_000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    for size in (512, 7):
        monkeypatch.setattr("stockflow.llm.pages.COMPARED", size)
        got = main_text(pages).collect()
        assert len(got) == len(rows)
        texts = {r.page_id: r.text for r in got}
        assert all(texts[i] == f"Story {i}" for i in range(40))
        assert texts[100] == "Welcome to the site\nOnly\nCall us today"
        assert (texts[101], texts[102], texts[None], len(texts[103])) == ("x", "", "", 449_999)
    assert main_text(pages.limit(0)).count() == 0


def test_copies_and_print_views_keep_their_text(spark):
    page = "<div>Welcome to the site</div><p>{0} has a first paragraph</p><p>{0} has a second one</p><p>Call us today</p>"
    rows = [(i, f"http://h.example/{i:03}", page.format(f"Story {i}")) for i in range(30)]
    rows += [(100 + i, "http://h.example/007", page.format("Story 7")) for i in range(3)]
    rows += [(200 + i, f"http://h.example/009?view={i}", page.format("Story 9") + f"<p>View {i}</p>") for i in range(3)]
    texts = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    story = "Story {0} has a first paragraph\nStory {0} has a second one"
    assert all(texts[i] == story.format(i) for i in range(30))
    assert all(texts[100 + i] == story.format(7) and texts[200 + i] == f"{story.format(9)}\nView {i}" for i in range(3))
