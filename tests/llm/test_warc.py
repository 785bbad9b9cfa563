import gzip
import hashlib
import os

import pytest

from adloom.llm.warc import DamagedArchiveError, page_record, read_archives, read_page, read_records, write_archives


def made_up_pages():
    big, other = "<p>é page</p>\r\n\r\n" * 100, "x" * 1000
    texts = [big, "short", big, None, "", "short", other, big, "y" * 999, "y" * 999, "\x00\r\n" * 5000, other, "z" * 3_000_000]
    return [(i * 3, None if i == 4 else f"http://example.com/ {i}", t) for i, t in enumerate(texts)] + [(None, "u", big)]


def test_archives_round_trip(spark, tmp_path):
    pages = made_up_pages()
    folder = str(tmp_path / "warc")
    rows = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, payload int").repartition(3)
    write_archives(rows, folder)
    text = {i: (t or "").encode() for i, _, t in pages}
    got = {r.page_id: r for r in read_archives(spark, folder).collect()}
    assert set(got) == set(text)
    for i, payload in text.items():
        same = [j for j, p in text.items() if p == payload and j is not None]
        first = max(same) if len(payload) >= 1000 and i is not None else i
        r = got[i]
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.payload == (payload if first == i else None)
    for name in os.listdir(folder):  # any gzip reader takes the files
        if name.startswith("part"):
            with gzip.open(os.path.join(folder, name)) as archive:
                assert archive.read().startswith(b"WARC/1.1\r\n")


def test_no_pages(spark, tmp_path):
    folder = str(tmp_path / "warc")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archives(spark, folder).count() == 0


def test_damaged_archives_are_refused():
    # Bytes that are deliberately corrupted for the test.
    record = page_record(1, "u", b"payload" * 100, None, "2026-01-01T00:00:00Z")
    assert len(list(read_records(record * 3))) == 3
    plain = gzip.decompress(record)
    for bad in (record[:-9], record + b"??", gzip.compress(plain.replace(b"payloadpayload", b"payloadPayload", 1)), gzip.compress(plain[:-5])):
        with pytest.raises(DamagedArchiveError):
            list(read_records(bad))


def test_records_of_other_tools_are_read():
    # Records made up for the test: a uuid as name, other cases of names, no length or digest of the payload, folded lines.
    def record(http, payload, **headers):
        block = http + b"\r\n\r\n" + payload
        lines = {"warc-type": "response", "WARC-record-id": "<urn:uuid:12>", "content-length": str(len(block))} | {k.replace("_", "-"): v for k, v in headers.items()}
        return gzip.compress(b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()).encode() + b"\r\n" + block + b"\r\n\r\n")

    sha1 = hashlib.sha1(b"abc").hexdigest()
    plain = record(b"HTTP/1.1 200 OK\r\nServer: a\r\n b", b"abc")
    pages = [read_page(r) for r in read_records(plain + record(b"HTTP/1.1 200 OK\r\ncontent-length:3", b"abc", WARC_Payload_Digest="SHA1:" + sha1.upper(), WARC_Target_URI="u"))]
    for page, url in zip(pages, (None, "u"), strict=True):
        assert page == {"page_id": None, "url": url, "record_type": "response", "refers_to": None, "payload_bytes": 3, "payload_digest": sha1, "payload": b"abc", "record_id": "<urn:uuid:12>"}
    chunked = record(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked", b"3\r\nabc\r\n0", WARC_Payload_Digest="sha1:" + sha1)
    revisit = record(b"HTTP/1.1 304 Not Modified", b"", warc_type="revisit", WARC_Refers_To="<urn:uuid:9>")
    assert [read_page(r)["payload_bytes"] for r in read_records(chunked + revisit)] == [9, None]
    with pytest.raises(DamagedArchiveError):
        read_page(next(read_records(record(b"HTTP/1.1 200 OK\r\nContent-Length: 4", b"abc"))))
