"""Operators on web pages, on small tables with odd rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
import time

from perivox.llm import main_text, warc

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body>
<nav><ul><li><a href="/x">Menu</a></li></ul></nav><div class="ad">Buy now and save much money today</div>
<article><h1>Big  news</h1><p>First &amp; <b>bold</b>
text<br><p>Second paragraph here<div class="comments"><p>I disagree with all of this</div></article>
<footer>&copy; Somebody</footer></body></html>"""
PAGES = [(1, "http://a", PAGE), (2, None, PAGE), (3, "http://b", None), (4, "http://c", ""),
         (5, "http://d\r\nX: y", "WARC/1.1\r\nWARC-Type: response\r\n\r\n<p>text</p>\r\n\r\n"),
         (6, "http://e", "<p>cut off <b>here &am"), (7, "http://f", "no markup, 1 < 2")]


def table(spark, rows=PAGES):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_archives_round_trip(spark, tmp_path):
    archive = warc.write_archives(table(spark), f"{tmp_path}/a")
    found = {int(r.record): r for r in warc.read_archives(spark, f"{tmp_path}/a", archive).collect()}
    assert len(found) == len(PAGES)
    for page, _, html in PAGES:
        digest = base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
        first = {2: 1, 4: 3}.get(page)
        assert found[page].payload_digest == digest
        assert found[page].payload_bytes == len((html or "").encode())
        assert found[page].refers_to == (str(first) if first else None)
        assert found[page].record_type == ("revisit" if first else "response")
        assert found[page].payload == ("" if first else html or "")
    archive = warc.write_archives(table(spark, []), f"{tmp_path}/b")
    assert warc.read_archives(spark, f"{tmp_path}/b", archive).count() == 0


def test_main_text(spark):
    found = {r.page_id: r.html for r in main_text.extract(table(spark)).collect()}
    assert found[1] == found[2] == "Big news\nFirst & bold text\nSecond paragraph here"
    assert found[3] == found[4] == ""
    assert found[6].startswith("cut off here") and found[7] == "no markup, 1 < 2"
    assert main_text.extract(table(spark, [])).count() == 0


def test_a_linked_list_does_not_cut_an_article(spark):
    words = "the river rose again after a week of rain and many roads were closed "
    menu = "<div>" + "<li><a href='/x'>Menu</a></li>" * 40 + "</div>"
    plain = f"<body>{menu}<article><p>{words * 5}</p></article></body>"
    links = "<ul>" + "<li><a href='/r'>Closed road</a></li>" * 6 + "</ul>"
    listed = f"<body>{menu}<article><p>{words * 2}</p>{links}<p>{words * 2}</p></article></body>"
    pages = table(spark, [(n, "http://hot", plain) for n in range(200)] + [(200, "http://other", listed)])
    text = main_text.extract(pages).where("page_id = 200").first().html
    paragraph = (words * 2).strip()
    assert text.split("\n") == [paragraph, *["Closed road"] * 6, paragraph]


def test_weights_are_counted_on_pages_from_the_whole_table(spark):
    first, other = "<article><p>one two</p></article>", "<article><h2>one</h2><p>two</p></article>"
    pages = table(spark, [(n, None, first if n < 100 else other) for n in range(200)]).coalesce(1)
    assert "h2" in main_text.fit_weights(pages, sample_pages=20)


WEIGHTS = {main_text.WORD: 1.0} | dict.fromkeys("p div a li ul b aside h2 article body".split(), -0.5)
STORY = "the river rose again after a week of rain"


def test_names_that_state_how_a_page_is_built_keep_its_text():
    for page in (f'<body class="single no-sidebar"><p>{STORY}</p></body>',
                 f'<body><div class="post comments-open"><p>{STORY}</p></div></body>',
                 f'<form id="form"><div class="ad-free widget"><article><p>{STORY}</p></article></div></form>'):
        assert main_text.best_text(page, WEIGHTS) == STORY
    comments = '<div id="comments"><article class="comment-body"><p>I disagree with all this</p></article></div>'
    for page in (f"<div><p>{STORY}</p>{comments}</div>", f"<article><p>{STORY}</p></article>{comments}",
                 f"<div class='cookie-notice'>We use cookies</div><p>{STORY}</p>"):
        assert main_text.best_text(page, WEIGHTS) == STORY


def test_parts_that_are_left_out_cost_nothing():
    aside = "<aside>" + "<a href='/x'>More</a>" * 200 + "</aside>"
    assert main_text.best_text(f"<p>{STORY}</p>{aside}<p>{STORY}</p>", WEIGHTS) == f"{STORY}\n{STORY}"


def test_quoted_values_and_open_paragraphs():
    page = f'<p>{STORY} <a title="x > y" href="u">here</a><p class="notice">n<h2>Rain</h2><p>{STORY}'
    assert main_text.best_text(page, WEIGHTS) == f"{STORY} here\nRain\n{STORY}"
    items = f"<ul><li class=ad><p>Buy<li>{STORY}</ul>"
    assert main_text.best_text(items, WEIGHTS) == STORY


def test_unmatched_tags_take_linear_time():
    started = time.perf_counter()
    main_text.best_text("<b>" * 50_000 + "</i><hr></p>" * 50_000 + STORY, WEIGHTS)
    assert time.perf_counter() - started < 10


def test_the_scan_finds_the_best_run():
    draw = random.Random(4)
    for _ in range(300):
        scores = [float(draw.randint(-4, 4)) for _ in range(draw.randint(0, 14))]
        start, end = main_text.best_run(scores)
        best = max((sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1)), default=0)
        assert sum(scores[start:end]) == best
