"""Page text, web archives and vector search on small made-up rows."""

import gzip
import hashlib
import time

import numpy as np
import pytest

from chamberflow.llm import maintext, neighbours, warc
from chamberflow.llm.dom import joined_text, read_page
from chamberflow.llm.layouts import labelled_pages
from chamberflow.llm.storage import new_folder, read_chunks

PAGES = "page_id long, url string, html string, text string"

#: A made-up page with parts that don't belong to the article inside and outside of it.
PAGE = """<!doctype html><html><head><title>No</title><style>p{}</style></head><body><header class=site-header>Site
<a href=/>Home</a></header><nav><ul><li><a href=/a>Menu</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A &amp; B</h1><p>First <b>bold</b>&nbsp;text
 goes on.<p>Second.<script>if (a < b) "</p>"</script><ul><li>One<li>Two</ul><div class="ad">Buy this now.</div></article>
<section id="comments"><p>I like this article very much, thank you for it.</p></section>
<aside class=sidebar><p>More to read</p></aside><form>Your mail <input><button>Go</button></form><footer>&copy; us</footer>"""


def test_main_text_of_a_page(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (3, "u", "", "x"),
                                   (None, "u", "plain <b>text", "x"), (5, "u", "<" * 50_000 + "<p>a<p", "x")], PAGES)
    found = {r.page_id: r for r in maintext.extract_text(pages).collect()}
    assert found[1].text == "A & B\nFirst bold text goes on.\nSecond.\nOne\nTwo"
    assert found[1].n_chars == len(found[1].text)
    assert found[2].text == found[3].text == "" and found[None].text == "plain text"
    assert maintext.extract_text(pages.limit(0)).count() == 0


def test_main_text_of_pages_never_learned_from():
    trees, right = maintext.fit_trees(), 0
    pages = labelled_pages(150, seed=5)
    for html, labels in pages:
        elements, text = read_page(html)
        right += maintext.main_texts([html], trees) == [joined_text(text, [True, *labels])]
    assert right >= 140


def test_main_text_of_a_very_long_page():
    lines = [f"Paragraph {i} of a long article, with some words to read." for i in range(30_000)]
    page = f"<html><body><nav><a href=/>Menu</a></nav><article>{''.join(f'<p>{x}</p>' for x in lines)}</article></body></html>"
    assert maintext.main_texts([page], maintext.fit_trees()) == ["\n".join(lines)]


@pytest.mark.parametrize("tag", ["<b>x", "<b><i>x</b>", "<p><span>x</p></u>", "<div>x</i>", "<li>x", "<td>x</div>", '<a href="x>y', "<a 'x"])
def test_broken_markup_takes_time_in_proportion(tag):
    def seconds(n):
        start = time.process_time()
        read_page(tag * n)
        return time.process_time() - start

    assert seconds(160_000) < 30 * max(seconds(16_000), 0.05)


def test_archives_give_back_all_pages(spark):
    long, other = "é" * 600, "<p>" + "x" * 2000
    rows = [(1, "http://a", long), (7, "http://b", long), (3, None, long), (4, "c d\r\nX: y", "short"), (5, "e", "short"),
            (6, "f", None), (8, "g", other), (None, "h", other), (9, "i", "\r\n\r\nWARC/1.1\r\n"), (7, "http://b", long)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], PAGES).repartition(3)
    whole = warc.write_archives(pages, new_folder(spark, "test-whole"))
    index = warc.normalise_archives(whole, new_folder(spark, "test-warc"))
    found = warc.read_archives(index).collect()
    best = {long: 7, other: 8}
    want = []
    for page_id, _, html in rows:
        raw = (html or "").encode()
        refers = best.get(html) if best.get(html) != page_id else None
        want.append((page_id, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if refers else "response", refers,
                     None if refers else raw))
    assert sorted(map(repr, want)) == sorted(repr(tuple(bytes(x) if isinstance(x, bytearray) else x for x in r)) for r in found)
    for r in index.select("archive").distinct().collect():  # every member by itself, and all as one file
        lines = b"".join(read_chunks(f"{r.archive}.index")).split(b"\n")[:-1]
        raw = b"".join(read_chunks(r.archive))
        parts = [gzip.decompress(raw[int(a):int(a) + int(n)]) for a, n, *_ in map(bytes.split, lines)]
        assert b"".join(parts) == gzip.decompress(raw) and all(p.startswith(b"WARC/1.1") for p in parts)
    none = warc.write_archives(pages.limit(0), new_folder(spark, "test-whole"))
    assert warc.read_archives(warc.normalise_archives(none, new_folder(spark, "test-warc"))).count() == 0


@pytest.mark.parametrize("block", [8192, 60])
def test_nearest_vectors_against_all(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 16)) * rng.uniform(0.5, 2, (600, 1))
    x[300:420] = x[300]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [None] + [1.0] * 15), (1060, [float("nan")] * 16), (1080, [1.0]),
           (None, x[0].tolist()), (5, rows[5][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    monkeypatch.setattr(neighbours.MultiIndex.place, "__defaults__", (block,))
    found = neighbours.search(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    hits = 0
    for q in range(0, 600, 20):
        scores = (x * x[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:20]
        mine = [r for r in found if r.query_id == q]
        assert [r["rank"] for r in mine] == list(range(1, 21)) and q not in [r.vec_id for r in mine]
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-scores[r.vec_id], r.vec_id) for r in mine)
        hits += len(set(best) & {r.vec_id for r in mine})
    assert hits >= 0.9 * 20 * 30 and len(found) == 600
    few = neighbours.search(table.where("vec_id < 5"), table.where("vec_id = 0"))
    assert few.count() == 4
    assert neighbours.search(table.limit(0), table.limit(0)).count() == 0
