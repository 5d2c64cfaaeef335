import gzip
import zlib

from ordermart.llm.warc_derivatives import derive, derived_records, digest, plain_text

#: A page made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>A &amp; B</title><style>p{}</style><script>var t="</p>";</script></head>
<body><!-- <p>no</p> --><p>One <b>bo</b>ld&nbsp;line<br>two</p><div>  &lt;three&gt; </div><script>open"""


def test_text_of_a_page():
    assert plain_text(PAGE) == "A & B\nOne bold line\ntwo\n<three>"
    assert plain_text("") == plain_text("<p></p>") == ""
    assert plain_text("a < b <i") == "a < b"


def test_elements_that_close_themselves_hide_nothing():
    assert plain_text("<p>a<svg class='x'/>b</p><svg/>c<svg><path/>no</svg>d") == "ab\ncd"
    assert plain_text("a<svg width=5/>no</svg>b") == "ab"
    script = "a<script src='a.js'/><p>b</p><script>no</script>c"
    assert plain_text(script) == "ac"
    assert plain_text(script, xhtml=True) == "a\nb\nc"
    message = b"HTTP/1.1 200 OK\r\nContent-Type: application/xhtml+xml\r\n\r\n" + script.encode()
    assert [row[-1].partition(b"\r\n\r\n")[2] for row in derive({}, message)][1] == b"a\nb\nc\r\n\r\n"


def test_packed_bodies_are_read():
    page, raw = "<p>héllo</p>" * 50, zlib.compressobj(wbits=-15)
    body = page.encode()
    chunks = b"".join(b"%x;x=y\r\n%s\r\n" % (len(body[at : at + 100]), body[at : at + 100]) for at in range(0, len(body), 100)) + b"0\r\n\r\n"
    packed = {
        "Content-Encoding: gzip": gzip.compress(body), "Content-Encoding: deflate": zlib.compress(body), "content-encoding: Deflate": raw.compress(body) + raw.flush(),
        "Transfer-Encoding: chunked": chunks, "X: y": body,
    }
    for header, sent in packed.items():
        rows = list(derive({}, f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n{header}\r\n\r\n".encode() + sent))
        assert rows[1][-1].partition(b"\r\n\r\n")[2].decode() == "\n".join(["héllo"] * 50) + "\r\n\r\n"
        assert f"source-payload-digest: {digest(sent)}".encode() in rows[0][-1]
    for header, sent in (("Content-Encoding: br", body), ("Content-Encoding: gzip", body), ("Transfer-Encoding: chunked", body)):
        assert [row[1] for row in derive({}, f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n{header}\r\n\r\n".encode() + sent)] == ["metadata"]
    assert list(derive({"WARC-Type": "request"}, b"GET / HTTP/1.1\r\n\r\n")) == []


def parsed(record):
    """Headers and block of a WARC record."""
    head, _, rest = bytes(record).partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.0" and rest.endswith(b"\r\n\r\n")
    return headers, rest[:-4]


def test_records_are_linked_and_complete(spark):
    source = {"WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a/", "WARC-Date": "2026-01-01T00:00:00Z", "WARC-Payload-Digest": "sha1:X"}
    html = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-A: b: c\r\n\r\n" + "<p>é</p>".encode("latin-1")
    rows = [(1, source, html, "x"), (2, source, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x00", "x"), (3, None, None, "x"), (None, {}, b"junk", "x")]
    table = spark.createDataFrame(rows, "page_id long, headers map<string,string>, block binary, record_id string")
    found = derived_records(table, key_column="page_id").collect()
    assert sorted((r.page_id or 0, r.warc_type) for r in found) == [(0, "metadata"), (1, "conversion"), (1, "metadata"), (2, "metadata"), (3, "metadata")]
    metadata, conversion = sorted((r for r in found if r.page_id == 1), key=lambda r: r.warc_type, reverse=True)
    for row in (metadata, conversion):
        headers, block = parsed(row.record)
        assert headers["WARC-Refers-To"] == row.refers_to == "<urn:uuid:1>"
        assert headers["WARC-Target-URI"] == "http://a/" and headers["WARC-Date"] == source["WARC-Date"]
        assert headers["WARC-Block-Digest"] == row.block_digest == digest(block)
        assert int(headers["Content-Length"]) == row.content_length == len(block)
    fields = parsed(metadata.record)[1].decode()
    assert parsed(conversion.record)[1].decode() == "é"
    assert "http-header-x-a: b: c\r\n" in fields and "source-payload-digest: sha1:X\r\n" in fields
    assert f"conversion: {conversion.record_id}\r\n" in fields
    assert derived_records(table.limit(0), key_column="page_id").count() == 0
