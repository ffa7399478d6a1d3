"""Vector search, URL verdicts, archives and filters on small hand-made rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelscope.llm import topk, url_filter, warc
from panelscope.llm.fuse_filter import build_filter
from panelscope.llm.jobs import URL_RULES


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 60_000])
def test_fuse_filter_finds_all_keys_and_few_others(n):
    draw = np.random.default_rng(n)
    keys, others = draw.integers(-2**63, 2**63 - 1, n), draw.integers(-2**63, 2**63 - 1, 20_000)
    built = build_filter(np.r_[keys, keys[:5]])
    assert built.contains(keys).all()
    assert built.contains(others).mean() < 0.02


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 150)
    monkeypatch.setattr(topk, "LEAF_ROWS", 8)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 20)
    draw = np.random.default_rng(1)
    rows = [(i, draw.integers(-3, 4, 5).astype(float).tolist()) for i in range(600)]
    odd = [(700, None), (701, [1.0, None, 0.0, 0.0, 0.0]), (702, [float("nan")] * 5), (703, [float("inf")] * 5), (None, [1.0] * 5)]
    vectors = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    got = topk.top_k(vectors.select("vec_id", topk.scaled(F.col("embedding"), 1.0).alias("vector")), F.col("vec_id") % 10 == 0)
    want = []
    for q, v in rows[::10]:
        scores = sorted(((-int(np.dot(v, w)), i) for i, w in rows if i != q))[:10]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, got.collect())) == want


def test_url_rules_and_classifier(spark):
    urls = {
        1: ("http://A.Example.NET/en/1?x", "a.example.net", "/en/1", "example.net/en/", "allow"),
        2: ("https://b.net/q#f", "b.net", "/q", "net/", "block"),
        3: ("https://b.net", "b.net", "", None, None),
        4: (None, "", "", None, None),
        5: ("no scheme", "", "", None, None),
        6: ("http://notexample.com/de/", "notexample.com", "/de/", None, None),
    }
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in urls.items()], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge(pages, URL_RULES).collect()}
    for i, (_, host, path, rule, verdict) in urls.items():
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    assert url_filter.judge(pages.limit(0), URL_RULES).count() == 0
    shops = [(f"{w}{i}.example.org", "/", w == "pills") for i in range(60) for w in ("pills", "garden")]
    model = url_filter.train(spark.createDataFrame(shops, "host string, path string, blocked boolean"))
    new = spark.createDataFrame([("pills99.example.com", "/"), ("garden99.example.com", "/")], "host string, path string")
    assert [r["_blocked"] for r in model.transform(url_filter._grams(new)).orderBy("host").collect()] == [0.0, 1.0]


def test_archives_restore_pages(spark):
    html = {1: "same", 2: "é WARC/1.1\r\n\r\nx\r\n\r\n", 3: None, 4: "same", 5: "", 6: "z" * 300_000}
    rows = [(i, f"http://h/{i}\r\nX: y" if i == 1 else None, h, "x") for i, h in html.items()]
    pages = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string, sha string")
    path = os.path.join(tempfile.mkdtemp(prefix="warc-"), "new")
    warc.write_archives(pages, path)
    got = {int(r.metadata[0].fields.split(":")[1]): r for r in warc.captures(warc.read_records(spark, path)).collect()}
    assert sorted(got) == sorted(html)
    for i, text in html.items():
        data, response = (text or "").encode(), got[i].response
        assert response.http_length == len(data)
        assert response.digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert response.type == ("revisit" if i in (1, 3) else "response")
        assert i in (1, 3) or bytes(response.payload) == data
        assert got[i].request.id
    assert got[1].response.refers_to == got[4].response.id


def test_a_page_at_two_addresses_is_captured_twice(spark):
    rows = [(1, "http://a/", "text"), (1, "http://b/", "text"), (1, "http://b/", "text"), (None, "http://c/", "text")]
    path = os.path.join(tempfile.mkdtemp(prefix="warc-"), "new")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = warc.captures(warc.read_records(spark, path)).collect()
    assert sorted(r.uri for r in got) == ["http://a/", "http://b/", "http://c/"]
    [whole] = [r.response.id for r in got if r.response.type == "response"]
    assert {r.response.refers_to for r in got} == {None, whole}


def test_damaged_payloads_are_noticed(spark):
    """The archives are damaged on purpose: in one the payload is changed, in the other its length header."""
    folder = tempfile.mkdtemp(prefix="warc-")
    warc.write_archives(spark.createDataFrame([(1, "u", "some page")], "page_id long, url string, html string"), f"{folder}/new")
    [archive] = [r.content for r in spark.read.format("binaryFile").load(f"{folder}/new/*.gz").collect()]
    content = gzip.decompress(archive)
    for nth, (old, new) in enumerate([(b"some page", b"same page"), (b"Content-Length: 9\r", b"Content-Length: 8\r")]):
        os.mkdir(f"{folder}/{nth}")
        with open(f"{folder}/{nth}/a.gz", "wb") as file:
            file.write(gzip.compress(content.replace(old, new)))
        with pytest.raises(Exception, match="not what its headers say"):
            warc.captures(warc.read_records(spark, f"{folder}/{nth}")).collect()


def test_transactions_of_other_crawlers(spark):
    """The archive is made up for the test: records name each other in every direction."""
    def record(kind, name, block, *concurrent):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"WARC-Target-URI: http://{name[-1]}/",
                 *(f"WARC-Concurrent-To: <{c}>" for c in concurrent), f"Content-Length: {len(block)}"]
        return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    page = b"HTTP/1.1 200 OK\r\n\r\npage"
    archive = b"".join([
        record("warcinfo", "info", b"software: x"),
        record("response", "response-1", page, "request-1", "more-1"), record("request", "request-1", b"GET /"),
        record("metadata", "more-1", b"a: 1"), record("metadata", "other-1", b"b: 2", "request-1"),
        record("request", "request-2", b"GET /", "response-2"), record("response", "response-2", page),
        record("response", "response-3", page), record("metadata", "lost", b"c: 3", "nothing")])
    folder = tempfile.mkdtemp(prefix="warc-")
    with open(f"{folder}/a.warc.gz", "wb") as file:
        file.write(archive)
    got = {r.response.id: r for r in warc.captures(warc.read_records(spark, folder)).collect()}
    assert {i: (r.request and r.request.id, r.metadata and [m.fields for m in r.metadata]) for i, r in got.items()} == {
        "<response-1>": ("<request-1>", ["a: 1", "b: 2"]), "<response-2>": ("<request-2>", None), "<response-3>": (None, None)}
    assert {bytes(r.response.payload) for r in got.values()} == {b"page"}
    with open(f"{folder}/a.warc.gz", "wb") as file:
        file.write(gzip.compress(gzip.decompress(archive)[:-10]))
    with pytest.raises(Exception, match="ends within"):
        warc.read_records(spark, folder).collect()


def test_empty_pages_and_vectors(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="warc-"), "new")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.captures(warc.read_records(spark, path)).count() == 0
    assert topk.top_k(spark.createDataFrame([], "vec_id long, vector array<long>"), F.col("vec_id") % 10 == 0).count() == 0
