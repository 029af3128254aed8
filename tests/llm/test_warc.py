"""Derived records link to their response, keep its headers and digests, and read back from files."""

from __future__ import annotations

import gzip
import os
import time
import zlib
from html.parser import HTMLParser

import pytest

from tillroll.llm.warc import derive_records, digest, html_text, write_warc

SCHEMA = "record_id string, target_uri string, date string, payload_digest string, block binary, type string"
PAGE = "<title>A &amp; B</title><script>var t='</p>';</script><p>one\n two<br>thr<b>ee</b></p><!-- x --> &#233;&nbsp;!"


def made_up_response(kind: str, payload: bytes) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: {kind}\r\nX-Own: 7\r\n\r\n".encode() + payload


def test_html_text():
    assert html_text(PAGE) == "A & B\none two\nthree\né !"
    assert html_text("a < b <style>unclosed") == "a < b"


class PlainReader(HTMLParser):
    """The same text by Python's own HTML parser, tag by tag."""

    inline, hidden = {"a", "b", "i", "em", "span", "strong", "html", "head", "body", "meta", "link", "img"}, {"script", "style", "noscript", "template"}

    def __init__(self, page):
        super().__init__()
        self.parts, self.depth = [], 0
        self.feed(page)
        self.close()
        lines = (" ".join(line.split()) for line in "".join(self.parts).split("\0"))
        self.text = "\n".join(line for line in lines if line)

    def handle_starttag(self, tag, attrs):
        self.depth += tag in self.hidden
        self.parts += [] if tag in self.inline | self.hidden else ["\0"]

    def handle_endtag(self, tag):
        self.depth -= tag in self.hidden
        self.parts += [] if tag in self.inline | self.hidden else ["\0"]

    def handle_data(self, data):
        self.parts += [] if self.depth else [data]


def test_stored_pages_give_what_a_parser_reads(spark):
    pages = [r.html for r in spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/pages.parquet").select("html").collect() if r.html]
    assert pages and [html_text(p) for p in pages] == [PlainReader(p).text for p in pages]


@pytest.mark.parametrize("piece", ["<p", "<x ", "</", "<!--", "<script ", "&#1"])
def test_long_broken_pages_take_one_pass(piece):
    started = time.monotonic()
    html_text("a>" + piece * (1_000_000 // len(piece)))
    assert time.monotonic() - started < 5  # a pass takes well under a second, a rescan at every tag minutes


def test_endless_character_number():
    assert html_text("a&#" + "1" * 5000 + ";b") == "a\ufffdb"


def test_records_and_files(spark, scratch):
    rows = [
        ("<urn:uuid:1>", "http://a", "2025-01-01T00:00:00Z", "sha1:GIVEN", made_up_response("text/html", PAGE.encode()), "x"),
        ("<urn:uuid:2>", "http://b", None, None, made_up_response("image/png", b"\x00\xff"), "x"),
        ("<urn:uuid:3>", None, None, None, made_up_response("text/plain; charset=latin-1", b"caf\xe9\r\n\r\nend"), "x"),
        (None, None, None, None, None, None), ("<urn:uuid:5>", "u", None, None, b"no status line", None),
    ]
    derived = derive_records(spark.createDataFrame(rows, SCHEMA))
    got = {(r.refers_to, r.type): r for r in derived.collect()}
    assert len(got) == 9 and ("<urn:uuid:2>", "conversion") not in got
    meta = got["<urn:uuid:1>", "metadata"].block
    assert "source-payload-digest: sha1:GIVEN" in meta and "http-header: X-Own: 7" in meta
    assert got["<urn:uuid:3>", "conversion"].block == "café\r\n\r\nend"
    assert got[None, "conversion"].block == ""

    path = os.path.join(scratch, "warc")
    write_warc(derived, path)
    data = b"".join(gzip.open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".gz"))
    read = 0
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        named = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block, data = rest[: int(named["Content-Length"])], rest[int(named["Content-Length"]) :]
        assert digest(block) == named["WARC-Block-Digest"] and data.startswith(b"\r\n\r\n")
        data, read = data[4:], read + 1
    assert read == 9


def test_encoded_payloads_give_their_text(spark):
    page = PAGE.encode()
    chunked = lambda b: b"%x;own=1\r\n%s\r\n%X\r\n%s\r\n0\r\n\r\n" % (9, b[:9], len(b) - 9, b[9:])
    zipped, raw = gzip.compress(page), zlib.compressobj(wbits=-15)
    sent = [  # made-up responses, each coded as its headers say; the last four were stored decoded
        ("Transfer-Encoding: chunked", chunked(page)), ("Content-Encoding: gzip", zipped),
        ("Content-Encoding: deflate", zlib.compress(page)), ("Content-Encoding: deflate", raw.compress(page) + raw.flush()),
        ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunked(zipped)),
        ("Content-Encoding: gzip", page), ("Transfer-Encoding: chunked", page),
        ("Content-Encoding: deflate", page), ("Content-Encoding: br", page),
    ]
    rows = [(str(i), "u", None, None, f"HTTP/1.1 200 OK\r\n{h}\r\n\r\n".encode() + b, None) for i, (h, b) in enumerate(sent)]
    rows.append(("br", "u", None, None, b"HTTP/1.1 200 OK\r\nContent-Encoding: br\r\n\r\n\x0b\x02", None))
    got = {(r.refers_to, r.type): r.block for r in derive_records(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: v for k, v in got.items() if k[1] == "conversion"} == {
        (str(i), "conversion"): html_text(PAGE) for i in range(len(sent))
    }
    assert all(f"source-payload-digest: {digest(b)}" in got[str(i), "metadata"] for i, (_, b) in enumerate(sent))


def test_empty_table(spark):
    assert derive_records(spark.createDataFrame([], SCHEMA)).count() == 0
