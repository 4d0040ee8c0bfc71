"""Archives of made-up pages read back as they were written."""
import gzip
import hashlib
import os

from planscope.llm.warc import archive_pages, assemble_captures, read_records, write_archives

PAGES = [
    (1, "http://a/ b\r\nX: y", "x" * 1000), (2, None, "x" * 1000), (3, "http://c", "x" * 999), (4, "http://d", "x" * 999), (5, "http://e", None), (6, "http://f", ""),
    (7, "http://g", "ends with breaks\r\n"), (8, "http://h", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\n"), (9, "http://i", "a\r\n\r\r\n\r\nb\r\n\r\n\r"),
    (10, "http://j", "ü€" * 200_000), (11, "http://k", "ü€" * 200_000), (12, "http://l", "\r\n"), (None, "http://m", "null id"), (2, None, "x" * 1000), (13, "http://n", "\r\n\r\n" * 3000),
]


def pages(spark):
    return spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, type string").coalesce(2)


def test_round_trip(spark, scratch_dir):
    rows = archive_pages(pages(spark), os.path.join(scratch_dir, "out")).collect()
    expected = []
    for i, (id_, _, html) in enumerate(PAGES):
        data, original = (html or "").encode(), None
        if len(data) >= 1000:
            original = max((p[0], j) for j, p in enumerate(PAGES) if p[2] == html)
        revisit = original is not None and original[1] != i
        expected.append((id_, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", original[0] if revisit else None))
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def test_payloads_and_captures(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "out")
    write_archives(pages(spark), folder)
    records = read_records(spark, folder)
    payloads = sorted(r.payload for r in records.where("type = 'response'").collect())
    copies = {"x" * 1000: 2, "ü€" * 200_000: 1}
    expected = sorted((p[2] or "").encode() for p in PAGES)
    for html, n in copies.items():
        for _ in range(n):
            expected.remove(html.encode())
    assert payloads == expected
    captures = assemble_captures(records).collect()
    assert len(captures) == len(PAGES) and all(len(c.requests) == len(c.metadata) == 1 and c.response for c in captures)


def test_foreign_archive(spark, scratch_dir):
    """Records that name each other in the other direction, one of them without a response."""
    def record(kind, id_, block, *more):
        return "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: {id_}", *more, f"content-length: {len(block)}", "", block, "", ""]).encode()

    with gzip.open(os.path.join(scratch_dir, "a.warc.gz"), "wb") as f:
        f.write(record("warcinfo", "<0>", "software: test") + record("response", "<1>", "body", "WARC-Concurrent-To: <2>", "WARC-Concurrent-To: <3>"))
    with gzip.open(os.path.join(scratch_dir, "b.warc.gz"), "wb") as f:
        f.write(record("request", "<2>", "GET") + record("metadata", "<3>", "via: x") + record("request", "<4>", "GET", "WARC-Concurrent-To: <9>"))
    found = {c.capture_id: c for c in assemble_captures(read_records(spark, scratch_dir)).collect()}
    assert sorted(found) == ["<1>", "<9>"]
    assert found["<1>"].requests[0].record_id == "<2>" and found["<1>"].metadata[0].record_id == "<3>"
    assert found["<9>"].response is None and len(found["<9>"].requests) == 1


def test_empty(spark, scratch_dir):
    assert archive_pages(pages(spark).limit(0), os.path.join(scratch_dir, "out")).count() == 0
