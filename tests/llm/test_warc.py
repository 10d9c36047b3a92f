"""Archives give back what was written, also where payloads look like archives."""

import hashlib

from xmlflux.llm.warc import page_of, read_warc, write_warc

# made up for the test: a payload that holds whole records, and one that only starts like them
INNER = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
PAGES = [
    (1, "http://a.example/", "short"),
    (2, "http://a.example/2", "short"),
    (3, "http://b.example/", "x" * 1200),
    (9, "http://b.example/9", "x" * 1200),
    (4, None, "x" * 1200),
    (5, "http://c.example/\r\nWARC-Type: fake", "é\r\n\r\n" + INNER * 3 + "tail"),
    (6, "http://c.example/6", "\r\n\r\n" + INNER * 2 + "WARC/1.1\r\nContent-Length: 99999\r\n\r\n"),
    (7, "http://c.example/7", "\r\n\r\nWARC/"),
    (8, "http://c.example/8", None),
    (10, "http://d.example/", "\r\n\r\nWARC/1.1\r\n\r\n" * 500),
    (11, "http://d.example/11", ""),
]


def _expected(pages):
    found = set()
    for page, _, html in pages:
        payload = (html or "").encode()
        last = max(p for p, _, h in pages if (h or "").encode() == payload)
        again = len(payload) >= 1000 and last != page
        found.add((page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response",
                   last if again else None, None if again else payload))
    return found


def _read(spark, path):
    rows = read_warc(spark, path).select(
        page_of("record_id").alias("page"), "payload_bytes", "payload_digest", "record_type", page_of("refers_to").alias("to"), "payload")
    return [tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in rows.collect()]


def test_pages_survive_a_round_trip(spark, tmp_dir):
    pages = spark.createDataFrame([(*p, "other") for p in PAGES], "page_id long, url string, html string, digest string")
    path = write_warc(pages.coalesce(1), f"{tmp_dir}/warc")
    found = _read(spark, path)
    assert len(found) == len(PAGES)
    assert set(found) == _expected(PAGES)


def test_chain_crosses_small_stretches(spark, tmp_dir):
    pages = PAGES + [(100 + i, f"http://e.example/{i}", ("\r\n\r\n" + INNER) * (i % 4) + "y" * i) for i in range(300)]
    path = write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{tmp_dir}/warc")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = _read(spark, path)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(found) == len(pages)
    assert set(found) == _expected(pages)


def test_equal_rows_and_missing_ids(spark, tmp_dir):
    rows = [(1, "u", "z" * 2000)] * 2 + [(None, "u", "z" * 2000), (None, None, None)]
    path = write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_dir}/warc")
    assert sorted((r[0] or 0, r[1], r[3]) for r in _read(spark, path)) == [
        (0, 0, "response"), (0, 2000, "response"), (1, 2000, "response"), (1, 2000, "response")]


def test_no_pages(spark, tmp_dir):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert _read(spark, write_warc(none, f"{tmp_dir}/warc")) == []


def test_archives_of_others(spark, tmp_dir):
    # made up for the test: an information record, a response and a record that was cut off
    records = [b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 3\r\n\r\na\xff\n\r\n\r\n",
               b"WARC/1.0\r\nContent-Length: 22\r\nContent-Type: application/http\r\nWARC-Type: response\r\n\r\n"
               b"HTTP/1.0 200 OK\r\n\r\nabc\r\n\r\n",
               b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 50\r\n\r\ncut"]
    # a wrong length breaks the chain, and nothing behind it is taken for a record or a payload
    broken = b"WARC/1.0\r\nWARC-Type: broken\r\nContent-Length: 1\r\n\r\n12345\r\n\r\n" + records[0] * 3
    warc = f"{tmp_dir}/other"
    with open(warc, "wb") as out:
        out.write(b"".join(records))
    with open(f"{tmp_dir}/broken", "wb") as out:
        out.write(broken)
    assert [(r.record_type, bytes(r.payload)) for r in read_warc(spark, f"{tmp_dir}/broken").collect()] == [("broken", b"1")]
    found = {r.record_type: bytes(r.payload) for r in read_warc(spark, warc).collect()}
    assert found == {"warcinfo": b"a\xff\n", "response": b"abc", "resource": b"cut"}
