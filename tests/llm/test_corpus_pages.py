"""Operators over web pages.  All pages are made up."""

from __future__ import annotations

import hashlib
import tempfile

from ratelake.llm import archives, extraction

PAGE = """<html class="has-sidebar"><head><title>T</title><style>p{}</style></head><body><header><h2>Site</h2></header>
<div class="cookie-notice">We use cookies, and ask you to accept all of them at once.</div><div class="layout has-sidebar"><main><article>
<header><h1>Head &amp; tail</h1></header><p>One&nbsp; two <a href=x>link</a>.<div class="ad">Buy!</div><p class="promo">Promo<p>Short.</p>
<form>Email <input></form><ul><li>a<li>b</ul></article><section id="comments"><p>A reader's comment that is much longer than the article itself,
and goes on for a while.</p></section></main><aside>Side</aside></div><footer>foot</footer></body></html>"""


def test_article_text_only():
    assert extraction.main_text(PAGE) == "Head & tail\nOne two link.\nShort.\na\nb"


def test_skipped_parts_do_not_split_the_text():
    assert extraction.main_text("<div><p>First half.</p><div class=ad>Buy!</div><p>Second half.</p></div>") == "First half.\nSecond half."
    page = "<div class='layout has-sidebar'><p>The first part of it.</p><aside>Side</aside><p>And the rest.</p></div><div class=sidebar>Other</div>"
    assert extraction.main_text(page) == "The first part of it.\nAnd the rest."
    assert extraction.main_text(f"<form>{page}<select><option>{'A long list. ' * 50}</select></form>") == "The first part of it.\nAnd the rest."


def test_names_of_anchors_are_no_parts_of_the_page():
    page = ("<article><h1>Title</h1><svg class=icon /><p>First.</p><h2 id='related-work'>Related work</h2><p>Second.</p><h2 id=search>Search</h2>"
            "<section id='login'><h2>Login</h2><p>How users log in.</p></section><p>See <a id='comments-1' href=x>this</a>.</p>{}</article>")
    want = "Title\nFirst.\nRelated work\nSecond.\nSearch\nLogin\nHow users log in.\nSee this."
    for other in ("", "<ol class='commentlist'><li>Nice!</ol>", "<section id=comments><p>Nice!</section>", "<div id=related><a href=y>More</a></div>",
                  "<svg><text>Label</text></svg>", "<h2 class=hidden hidden>Unseen</h2>"):
        assert extraction.main_text(page.format(other)) == want
    plain = "<div><p>The first part.</p><h2 id=search data-id=ad>Search</h2><p>The second part.</p></div>"
    assert extraction.main_text(plain) == "The first part.\nSearch\nThe second part."


def test_teasers_of_other_articles_are_left_out():
    article = "<article><h1>Title</h1><p>A text that is longer than what leads to the other pages.</p></article>"
    teaser = "<article><h3><a href=/2>Another title</a></h3><p>Read on.</p></article>"
    want = "Title\nA text that is longer than what leads to the other pages."
    assert extraction.main_text(f"<main>{article}{teaser}{teaser}</main>") == want
    assert extraction.main_text(f"<main><p>Intro.</p>{article}</main>{teaser}") == f"Intro.\n{want}"
    assert extraction.main_text(teaser * 3) == "\n".join(["Another title\nRead on."] * 3)


def test_text_surges_and_dives():
    """No tag or class name tells the article from the rest."""
    body = ["A paragraph that is long enough to be the body of a page. " * 2, "Short.", "Another paragraph, which has as much to say as the first. " * 2, "The end."]
    text = "".join(f"<p>{x}</p>" for x in body)
    links = "".join(f"<div><a href=/{i}>A link to page {i} of this site</a></div>" for i in range(9))
    want = "\n".join(x.strip() for x in body)
    for top, bottom in ((links, "<p>Example Inc.</p><p>All rights reserved</p>"), (f"<p>Example</p>{links}", links)):
        page = f"<body><div class=top>{top}</div><div class=text>{text}</div><div class=bottom>{bottom}</div></body>"
        assert extraction.main_text(page) == want
        parted = page.replace("<p>Short.</p>", f"</div><div class=links>{links}</div><div class=text><p>Short.</p>")
        assert extraction.main_text(parted).replace("\n".join(f"A link to page {i} of this site" for i in range(9)) + "\n", "") == want
    titled = f"<div class=top>{links}</div><div><h1>Title</h1><div>3 May</div><div class=text>{text}</div></div>"
    assert extraction.main_text(titled) == f"Title\n3 May\n{want}"


def test_pages_without_markup_or_text():
    assert [extraction.main_text(x) for x in (None, "", "<p></p>", "plain < text &amp; more", '<p>open "quote <b>x')] == [
        "", "", "", "plain < text & more", 'open "quote x']


def test_archive_round_trip(spark):
    rows = [(1, "http://a.com/x", "p" * 1200), (2, "http://a.com/x", "p" * 1200), (3, "https://b.a.com:80/\n é", None), (4, None, "é"),
            (5, "http://a.com/x", "é"), (None, "http://[bad", "p" * 1200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = tempfile.mkdtemp() + "/archive"
    directory = archives.write_archive(archives.with_originals(pages), folder)
    got = {r["page_id"]: r for r in archives.read_archive(directory, folder).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (got[page_id]["payload_bytes"], got[page_id]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert got[page_id]["refers_to"] == (2 if page_id in (1, None) else None)
        assert got[page_id]["payload"] == (None if page_id in (1, None) else payload)
    assert [r["page_id"] for r in archives.lookup(directory, folder, "http://a.com/x")] == [1, 2, 5]
    assert archives.lookup(directory, folder, "http://a.com/y") == []
    empty = archives.write_archive(archives.with_originals(pages.limit(0)), folder + "-empty")
    assert archives.read_archive(empty, folder + "-empty").count() == 0
