"""Web pages, archives and binary codes against plain versions."""

from __future__ import annotations

import hashlib
import io
import time

import numpy as np
import pytest

from quarry.llm import archives, binary_search, templates

#: A made-up page: main text between a menu, an advert, a notice that the whole site has, and comments.
PAGE = """<html><head><title>no</title><style>p{}</style></head><body><nav><ul><li>menu</li></ul></nav>
<div class="ad">buy</div><article><h1>Head&amp;line %d</h1><p><b>first
 part %d<br><p>second &lt;part&gt; %d</p><div><p>Told on every page.</p></div><section class="comments"><p>me too</p></section></article>
<footer>end</footer><script>var x = "<p>no</p>";</script></body></html>"""


def test_main_text_leaves_out_template_and_furniture(spark):
    rows = [(i, f"https://site.example/{i}", PAGE % (i, i, i)) for i in range(12)]
    rows += [(20, "https://small.example/", PAGE % (1, 2, 2)), (21, None, None), (22, "nowhere", ""), (23, "https://site.example/x", "plain & simple")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in templates.main_text(pages).collect()}
    assert got[3] == "Head&line 3\n\nfirst part 3\n\nsecond <part> 3"
    assert got[20] == "Head&line 1\n\nfirst part 2\n\nsecond <part> 2\n\nTold on every page."
    assert got[21] == got[22] == "" and got[23] == "plain & simple" and len(got) == 16
    assert templates.main_text(pages.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_article(spark):
    rows = [(i, f"https://site.example/{i}", PAGE % ((max(i, 20),) * 3)) for i in range(32)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in templates.main_text(pages).collect()}
    assert got == {i: "Head&line {0}\n\nfirst part {0}\n\nsecond <part> {0}".format(max(i, 20)) for i in range(32)}


def test_odd_markup_is_read():
    for page, text in {"<p>a<p>b</div>c": "a\n\nbc", "<ul><li>a<li>b</ul>": "a\n\nb", "<p>a<!-- <p>b --> c": "a c", "<div hidden>a</div>b": "b",
                       "<table><tr><td>a<td>b<tr><td>c</table>": "a b\n\nc", "a < b": "a < b", "<div>" * 5000 + "x": "x", "<header>h</header><p>x": "x"}.items():
        assert templates.read_page(page)[0] == text, page


def test_names_and_attributes_of_articles_do_no_harm():
    for tag in ('<div class="content no-sidebar">', '<div class="post has-comments">', '<div title="a hidden gem">', "<p data-x='class=ad'>", '<div id="menus" lang=en>'):
        assert templates.read_page(f"{tag}kept</div>")[0] == "kept", tag
    for tag in ('<div class="x site-footer">', "<div id=cookie_notice>", "<div hidden>", '<div style="Display : none">', '<div role="navigation">'):
        assert templates.read_page(f"{tag}gone</div>kept")[0] == "kept", tag


def test_long_broken_markup_is_read_once():
    for part in ("<a ", "<!", "<p x='", '<p x="\'', "<script", "</a ", "<!--", "<b>", "<b></i>", "<p><b>", "<li>", "<tr><p>", "< <"):
        started = time.process_time()
        templates.read_page(part * 50_000)
        assert time.process_time() - started < 10, part


def test_templates_go_from_pages_without_articles(spark):
    page = "<body><div><b>Site name</b> since 1999</div><div><h2>Title {0}</h2><p>Text {0}</div><div><p>All rights kept.</div></body>"
    pages = spark.createDataFrame([(i, "http://site.example/", page.format(i)) for i in range(20)], "page_id long, url string, html string")
    assert {r.text for r in templates.main_text(pages).collect()} == {f"Title {i}\n\nText {i}" for i in range(20)}


def test_archives_return_every_page(spark):
    body = "made-up page " * 20
    rows = [(5, "u", body), (3, "u\r\nv", body), (9, None, body), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "u", ""), (7, "é", "é" * 300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = {r.page_id: r for r in archives.archive_index(archives.write_archives(pages)).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        data, row = (html or "").encode(), got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if page_id in (5, 9) else ("response", None))
    assert archives.archive_index(archives.write_archives(pages.limit(0))).count() == 0


def test_archive_with_dictionary_and_damage():
    numbers = np.random.default_rng(1)
    words = ["<p>", "</p>", "<div class='x'>", "lorem", "ipsum", "dolor", "sit", "amet"]
    pages = [" ".join(numbers.choice(words, 400)).encode() for _ in range(400)]
    records = [archives.record(i, "u", x, hashlib.sha256(x).hexdigest(), None, "2024-01-01T00:00:00Z") for i, x in enumerate(pages)]
    frame, dictionary = archives.dictionary_frame(records)
    assert dictionary is not None
    compress = archives.zstandard.ZstdCompressor(dict_data=dictionary).compress
    whole = frame + b"".join(map(compress, records))
    assert [x for _, x in archives.read_archive(io.BytesIO(whole))] == pages
    with pytest.raises(ValueError):
        list(archives.read_archive(io.BytesIO(whole[:-5])))
    with pytest.raises(ValueError):
        archives.parse_record(records[0].replace(b"lorem", b"merol"))
    with pytest.raises(ValueError):
        archives.parse_record(records[0][:-6] + b"\r\n\r\n")


def test_nearest_codes_equal_brute_force(spark):
    numbers = np.random.default_rng(2)
    bits = numbers.random((500, 32)) < 0.5
    bits[100:200] = bits[7]  # many copies
    bits[200:260] = bits[8] ^ (numbers.random((60, 32)) < 0.05)
    rows = [(i, [1.0 if x else -1.0 for x in row]) for i, row in enumerate(bits)] + [(900, None), (901, [])]
    codes = binary_search.sign_codes(spark.createDataFrame(rows, "v long, e array<double>"), "v", "e")
    assert codes.count() == 500
    asked = codes.filter("id % 25 = 0")
    for options in ({}, {"least_shards": 3, "shard_codes": 90, "block_queries": 7}):
        got = binary_search.nearest_codes(asked, codes.union(codes.limit(5)), 10, **options).toPandas().sort_values(["query_id", "rank"])
        for i in range(0, 500, 25):
            distance = (bits != bits[i]).sum(axis=1)
            best = np.lexsort((np.arange(500), distance))[:10]
            own = got[got.query_id == i]
            assert own.id.tolist() == best.tolist() and own.distance.tolist() == distance[best].tolist()
    assert binary_search.nearest_codes(asked.limit(1), codes.filter("id < 4"), 10).count() == 4
    assert binary_search.nearest_codes(asked.limit(0), codes).count() == 0 == binary_search.nearest_codes(asked, codes.limit(0)).count()
