"""Pages written to archives and read back."""

import hashlib
import random

from ampgrid.llm import web_archive


def test_round_trip(spark, scratch):
    rng = random.Random(6)
    words = ["<p>", "</p>", "the", "é𝄞", "\r\n\r\n", "WARC/1.1", "page"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(400))) for _ in range(300)]
    texts += [None, "", "x" * 999, "x" * 999, "y" * 1000, "y" * 1000, "y" * 1000, *texts[:40]]
    rows = [(i, None if i % 7 == 0 else f"http://a.example/{i}?q=ü\r\nX: 1", t, "x") for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    files = web_archive.write_archives(pages, f"{scratch}/warc")
    got = {r.page_id: r for r in web_archive.read_archives(files).collect()}
    assert len(got) == len(rows)
    last = {}
    for i, text in enumerate(texts):
        payload = (text or "").encode()
        last[payload] = i if len(payload) >= 1000 else None
    for i, text in enumerate(texts):
        payload, r = (text or "").encode(), got[i]
        refers_to = last[payload] if last[payload] != i else None
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(payload), hashlib.sha1(payload).hexdigest(), refers_to)
        assert (r.record_type, r.payload) == (("response", payload) if refers_to is None else ("revisit", None))


def test_archive_starts_with_its_dictionary():
    rng = random.Random(7)
    records = [" ".join(rng.choices(["alpha", "beta", "gamma", str(i)], k=300)).encode() for i in range(500)]
    assert web_archive.compressed(records)[:4] == b"\x5d\x2a\x4d\x18"


def test_no_pages(spark, scratch):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archive.read_archives(web_archive.write_archives(empty, f"{scratch}/none")).count() == 0
