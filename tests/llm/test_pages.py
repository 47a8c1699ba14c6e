"""Web pages: main text and archives; the pages are made up for the tests."""

from __future__ import annotations

from base64 import b32encode
from collections import defaultdict
from hashlib import sha1
import gzip
import re
from pathlib import Path
from time import perf_counter

import pytest

from palestra.llm.archives import read_archive, write_archive
from palestra.llm.main_text import common_lines, extract_text, page_lines

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t = "</p>" < 3;</script></head><body>
<header><h1>Site</h1></header><nav><ul><li>Menu<li>More</ul></nav><article class="post"><header><h1>A&amp;B &copy;</h1></header>
<p>One <b>bo</b>ld&nbsp;word<br>and 1 < 2.<div class='ad big'>Buy<div>now</div></div><!-- <p>no</p> --><p title="a > b">Two<aside>Side</aside></p>
<section id="comments"><p>I agree.</p></section></article><div>Outside</div><form>Ask</form><footer>End</footer></body></html>"""


def plain(*blocks: str) -> str:
    return "<html><body>" + "".join(f"<div>{b}</div>" for b in blocks) + "</body></html>"


ROWS = [
    (1, "http://a.example/x/1", PAGE), (2, "http://a.example/x/2", None), (3, None, ""), (4, "http://b.example/n/1", plain("Welcome", "First story", "Contact us")),
    (5, "http://b.example/n/2?q=1", plain("Welcome", "Second story", "of two", "Contact us")), (6, "http://c.example/", plain("Welcome", "Alone")),
    (None, "http://a.example/x/1", PAGE), (8, "http://a.example/a b\r\nX: y", "\r\n\r\nWARC/1.1\r\n\r\n"), (9, "http://d.example", PAGE), (9, "http://d.example", PAGE), (10, "u", None), (11, "v", "ñ" * 100_000),
]


def pages(spark, rows):
    return spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, text string")


def test_main_text(spark):
    found = defaultdict(set)
    for r in extract_text(pages(spark, ROWS)).collect():
        found[r.page_id].add(r.text)
    article = {"A&B © One bold word and 1 < 2. Two"}
    assert found[1] == found[None] == found[9] == article
    assert found[2] == found[3] == found[10] == {""}
    assert (found[4], found[5], found[6]) == ({"First story"}, {"Second story of two"}, {"Welcome Alone"})
    assert extract_text(pages(spark, [])).count() == 0


@pytest.mark.parametrize("html, text", [
    ('<form id="aspnetForm"><nav>Menu</nav><article>Story</article>Ask</form>', "Story"),
    ('<div class="layout has-sidebar"><main>Story</main><div class="sidebar">Side</div></div>', "Story"),
    ('<div class="sidebar"><main>Story</main>Side</div>', "Story"),
    ('<article>Story<div class="share-price">Up</div><section class="notice-period">Soon</section><div class="big related-posts">More</div><div id="ad-12">Buy</div></article>', "Story Up Soon"),
    ('<article><p class="ad">Buy<p>Story <span class="advert">Buy <span>now</span></span>goes on</p><ul><li class="comment">I agree<li>Point</ul><div class="cookie-consent">Yes</div></article>', "Story goes on Point"),
    ('<main><p>One<span class="ad">Buy</p><p>Two</p><ul class="user-comments"><li>Me<ul><li>too</ul></ul><p id="notice">Closed</p>Three</main>', "One Two Three"),
    ('<main>Story<aside><article>Teaser</article></aside><div class="site-footer">End</div><ol class="comment-list"><article>I agree</article></ol></main>', "Story"),
])
def test_content_inside_wrappers(html, text):
    assert " ".join(line for line, kind in page_lines(html) if kind) == text


def test_copies_of_a_page_keep_their_text(spark):
    same = plain("Welcome", "Only story", "Contact us")
    rows = [(1, "http://a.example/x/1", same), (2, "http://a.example/x/1", same), (3, "http://a.example/x/2", same), (4, "http://b.example/1", same), (5, "http://b.example/2", plain("Welcome", "Other", "Contact us")), (6, None, same), (7, None, plain("Welcome", "Lone"))]
    found = {r.page_id: r.text for r in extract_text(pages(spark, rows)).collect()}
    whole = "Welcome Only story Contact us"
    assert found == {1: whole, 2: whole, 3: whole, 4: "Only story", 5: "Other", 6: whole, 7: "Welcome Lone"}


@pytest.mark.parametrize("part", ["<a ", "</ ", "<script ", "<a '", "<div>", "</section><div>", "<li><div>", "<span class=ad>", "<p><b>"])
def test_time_grows_with_the_length_of_a_page(part):
    """The pages are made up of one damaged part, very often repeated."""
    start = perf_counter()
    page_lines(part * 60_000)
    assert perf_counter() - start < 5


def test_common_lines_are_a_longest_common_subsequence():
    a, b = list("abcabba"), list("cbabac")
    assert len(common_lines(a, b)) == 4
    assert common_lines(a, []) == common_lines([], b) == set()


def test_archive_round_trip(spark, tmp_path):
    path = write_archive(pages(spark, ROWS), str(tmp_path))
    rows = read_archive(spark, path).collect()
    same = defaultdict(list)
    for i, _, h in ROWS:
        same[h or ""].append(i)
    want = []
    for i, _, h in ROWS:
        data, first = (h or "").encode(), max(x for x in same[h or ""] if x is not None)
        again = i != first
        want.append((i, "revisit" if again else "response", None if again else h or "", len(data), b32encode(sha1(data).digest()).decode(), first if again else None))
    found = [(r.page_id, r.record_type, r.payload, r.payload_bytes, r.payload_digest, r.refers_to) for r in rows]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert read_archive(spark, write_archive(pages(spark, []), str(tmp_path))).count() == 0


def test_small_payloads_are_never_revisited(spark, tmp_path):
    rows = read_archive(spark, write_archive(pages(spark, ROWS), str(tmp_path), least_bytes=1)).collect()
    assert {r.record_type for r in rows if r.payload_bytes == 0} == {"response"}


def test_records_follow_the_format(spark, tmp_path):
    """Read record by record, by the lengths that the headers give."""
    seen = 0
    for file in Path(write_archive(pages(spark, ROWS), str(tmp_path))).glob("*.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\n") and b"X: y" not in head.split(b"\r\n")
            size = int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])
            assert rest[size : size + 4] == b"\r\n\r\n"
            data, seen = rest[size + 4 :], seen + 1
    assert seen == len(ROWS)
