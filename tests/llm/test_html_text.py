"""Main texts of made-up pages, with and without a main element."""

import os
import re

from reelstream.llm.html_text import extract_main_text, host_of

# Made-up pages; None stands for a page without content.
ARTICLES = [
    ("<article><h1>A &amp; B</h1><p>One\n two<br>three<p><b>four</article>", "A & B\n\nOne two three\n\nfour"),
    ("<article><header><h2>Title</h2></header><p>x</p><div class='share-box'>Share</div><aside>Side</aside></article>", "Title\n\nx"),
    ("<main><p>a &lt; b, 3 < 4</p><form><p>Mail</p></form><ul><li>i<li>ii</ul></main>", "a < b, 3 < 4\n\ni\n\nii"),
    ("<article>Text<section id='comments'><article><p>A comment</p></article></section></article>", "Text"),
    ("<article title='>'>kept<script>'</article>'</script><style>p{}</style><!-- <p>no</p> --></article>", "kept"),
    ("<p>No article, but text.</p>", "No article, but text."), ("", ""), (None, ""),
    ("<article>" + "<p>word</p>" * 20_000 + "</article>", "\n\n".join(["word"] * 20_000)),
]


def wrapped(body):
    return None if body is None else (
        "<!DOCTYPE html><html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav>"
        f"{body}<footer>&copy; us</footer></body></html>")


def test_main_texts(spark):
    rows = [(i, f"https://www.example.org/{i}", wrapped(body), "x") for i, (body, _) in enumerate(ARTICLES)]
    rows += [(100, None, wrapped("<article>no url</article>"), "x"), (101, "", "<article><p>unfinished <b", "x")]
    df = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string, text string")
    got = sorted((r.page_id, r.text) for r in extract_main_text(df).collect())
    assert got == sorted([(i, text) for i, (_, text) in enumerate(ARTICLES)] + [(100, "no url"), (101, "unfinished"), (0, ARTICLES[0][1])])
    assert extract_main_text(df.where("false")).count() == 0


def test_templates_tell_texts_of_pages_without_a_main_element(spark):
    # Made-up pages of one host: a notice that repeats, a list of links, and text of each page's own.
    rows = [(i, f"http://Example.org:80/{i}", f"<body><div>Welcome to our site</div><div><a href='/{i}'>Other {i}</a> <a href='/'>Home {i}</a></div>"
             f"<div><p>Own text {i}.</p><p>More with <a href='#'>a link</a> {i}.</p></div></body>") for i in range(6)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(df).collect()} == {
        i: f"Own text {i}.\n\nMore with a link {i}." for i in range(6)}
    urls = spark.createDataFrame([("HTTPS://u:p@A.b:1/c",), ("//x.y",), ("a/b",), (None,)], "url string")
    assert [r.host for r in urls.select(host_of(urls.url).alias("host")).collect()] == ["a.b", "x.y", "", ""]


def test_pages_of_all_hosts_give_their_article(spark, odd_dir):
    pages = spark.read.parquet(os.path.join(odd_dir, "pages.parquet"))
    html = {r.page_id: r.html or "" for r in pages.collect()}
    for r in extract_main_text(pages).collect():
        paragraphs = re.split("<p>|</p>|</?h1>", "".join(re.findall("<article>(.*)</article>", html[r.page_id], re.S)))
        assert len(r.text.split("\n\n")) == max(1, sum(bool(re.sub("<[^>]*>", "", p).strip()) for p in paragraphs))
