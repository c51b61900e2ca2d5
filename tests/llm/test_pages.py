import random
import time

from threadlens.llm import pages

PAGE = """<!DOCTYPE html><html class="ads"><head><title>no</title><style>p{}</style><script>var a="</p><p>no";</script>
</head><body><header><h1>Site</h1></header><nav><ul><li><a href=/a>Home</a><li>News</ul></nav>
<div class="cookie-notice">We use cookies</div><article><header><h1>A &amp; B</h1></header>
<p>First<b>ly</b>&nbsp; one<br>two <i class=x>three</i>.<p>Second < third.</p><div class="ad">Buy</div>
<form>Name <input name=a></form><section class="comments"><p>Nice!</p></section></article>
<aside>More</aside><footer>&copy; me</footer></body></html>"""


def extract(spark, rows):
    frame = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return {r.page_id: r.text for r in pages.extract_pages(frame).collect()}


def test_article_without_its_surroundings(spark):
    assert extract(spark, [(1, "http://a.example/x", PAGE)]) == {1: "A & B Firstly one two three. Second < third."}


def test_plain_elements_are_told_apart_by_their_names():
    page = """<body class="has-ads"><div class="site-header">Daily Web</div><div id=topbar>Log in</div>
    <div class="layout with-sidebar" style="overflow: hidden"><div class="entry-header"><h1>Title</h1></div>
    <div class="post-body no-comments"><p>One.<p title="hidden gem">Two.</div><p hidden>Gone</p><p class="hidden">Gone</p>
    <ol class="commentlist"><li>Nice!</ol></div><div class="copyright">2024</div></body>"""
    assert [line for line, part in pages.page_lines(page) if part != pages.ASIDE] == ["Title", "One.", "Two."]


def test_quotes_and_names_that_only_look_like_others():
    def shown(page):
        return [line for line, part in pages.page_lines(page) if part != pages.ASIDE]

    assert shown("<p title=don't>One.</p><p>Two isn't.</p><p>Three.</p>") == ["One.", "Two isn't.", "Three."]
    assert shown("<p title='a>b' data-x=\"c='>\">One.</p><p class=\"open>Two.</p>") == ["One.", "Two."]
    for name in ("search-rescue", "social-history", "menuEngineering", "ad-free", "related-content-loaded"):
        assert shown(f"<p class='{name}'>One.</p><article class='{name}'>Two.</article>") == ["One.", "Two."]
    for name in ("search-box", "socialLinks", "main-menu", "AD", "related-posts", "site-header", "comment-list"):
        assert shown(f"<div class='x {name}'>Gone.</div>Kept.") == ["Kept."]
    assert shown("<svg><text>no</text></svg><p><select><option>no</p><p>Kept.") == ["Kept."]


def test_time_grows_with_the_length_of_a_broken_page():
    for broken in ("<p title='x>y ", "<p title=\"x> <b c='", "<a x=\">\" ", "<a ", "<!-", "<script", "</"):
        times = []
        for size in (4_000, 64_000):
            start = time.process_time()
            pages.page_lines(broken * size + "'")
            times.append(time.process_time() - start)
        assert times[1] < 60 * times[0] + 0.5, broken


def test_copies_next_door_keep_their_text(spark):
    rows = [(n, f"http://a.example/x/{n}", PAGE) for n in range(30)]
    assert set(extract(spark, rows).values()) == {"A & B Firstly one two three. Second < third."}


def test_shared_lines_go_where_nothing_marks_the_article(spark):
    shell = "<div>Our shop</div><div>{}</div><div>Open daily</div>"
    rows = [(n, f"http://b.example/{n}", shell.format(f"Story number {n} is a long one, longer than the rest.")) for n in range(40)]
    assert extract(spark, rows) == {n: f"Story number {n} is a long one, longer than the rest." for n in range(40)}


def test_story_beside_teaser_cards_is_kept(spark):
    page = ("<div>{}</div><article>Cheap flights this week</article><article>Ten soups for winter</article>"
            "<article>Read more about card {}</article>")
    story = "Story number {} is told in a plain element, and no card is as long."
    rows = [(n, f"http://c.example/{n}", page.format(story.format(n), n)) for n in range(40)]
    for n, text in extract(spark, rows).items():
        assert story.format(n) in text


def test_shared_notices_in_the_main_element_go(spark):
    page = "<div>Page {0}</div><main><div>Prices include tax</div><p>Story number {0} is longer than any notice.</p></main>"
    rows = [(n, f"http://d.example/{n}", page.format(n)) for n in range(40)]
    assert extract(spark, rows) == {n: f"Story number {n} is longer than any notice." for n in range(40)}


def test_short_article_under_a_long_shared_text():
    notice = "A long notice that all pages of the site have in common"
    assert pages.main_text([notice, "Brief news"], [pages.TEXT, pages.TEXT - 1], [notice, "Other news"]) == "Brief news"


def test_common_lines_are_a_longest_common_subsequence():
    draw = random.Random(2)
    for _ in range(200):
        a, b = ([draw.choice("abcde") for _ in range(draw.randint(0, 12))] for _ in range(2))
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
        found = [a[n] for n in sorted(pages.common_lines(a, b))]
        rest = iter(b)
        assert len(found) == longest[-1][-1] and all(x in rest for x in found)


def test_odd_rows_and_empty_table(spark):
    rows = [(1, None, None), (2, "", ""), (None, "not a url", "plain text"), (3, "http://a.example", "<p>" * 3000 + "deep"),
            (4, "http://a.example", "<article>open"), (4, "http://a.example", "<article>open"), (5, "http://a.example", "<<<>&#xZ;")]
    frame = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = sorted((r.page_id or 0, r.text) for r in pages.extract_pages(frame).collect())
    assert [i for i, _ in got] == [0, 1, 2, 3, 4, 4, 5]
    assert dict(got)[0] == "plain text" and dict(got)[1] == "" and dict(got)[3] == "deep" and dict(got)[4] == "open"
    assert pages.extract_pages(frame.limit(0)).count() == 0
