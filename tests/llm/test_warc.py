import base64
import gzip
import hashlib
import os

from eventide.llm.warc import archive_pages, read_warc, register_warc

PAGES = [(3, "http://a/\r\nx", "<p>hä</p>"), (1, "http://b", "<p>hä</p>"), (7, None, None), (8, "http://c", ""),
         (9, "http://d", "WARC/1.1\r\n\r\n" * 50), (2, "http://e", "x" * 300_000), (5, "http://b", "<p>hä</p>"), (None, "http://f", "n")]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trip(spark, tmp_path):
    path = str(tmp_path / "archive")
    register_warc(spark)
    archive_pages(spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3), path)
    got = {r.record_id: r for r in read_warc(spark, path).collect()}
    assert len(got) == len(PAGES)
    for page, url, html in PAGES:
        row = got[f"urn:page:{'' if page is None else page}"]
        same = [p for p, _, h in PAGES if p is not None and (h or "") == (html or "")]
        revisit = page is not None and page != min(same)
        assert row.record_type == ("revisit" if revisit else "response")
        assert row.refers_to == (f"urn:page:{min(same)}" if revisit else None)
        assert row.payload == (None if revisit else (html or "").encode())
        assert row.payload_bytes == len((html or "").encode())
        assert row.payload_digest == "sha1:" + digest(html)
        assert row.target_uri == (None if url is None else " ".join(url.splitlines()))


def test_predicates_and_columns(spark, tmp_path):
    path = str(tmp_path / "archive")
    register_warc(spark)
    archive_pages(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path)
    heads = read_warc(spark, path, ["record_id", "payload_bytes"], record_type="revisit")
    assert sorted(r.record_id for r in heads.collect()) == ["urn:page:3", "urn:page:5", "urn:page:8"]
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        found = read_warc(spark, path).where("target_uri = 'http://b' and record_type = 'response'")
        assert [r.record_id for r in found.collect()] == ["urn:page:1"]
    finally:
        spark.conf.unset("spark.sql.python.filterPushdown.enabled")


def test_unpublished_files_are_not_read_and_foreign_archives_are(spark, tmp_path):
    path = str(tmp_path / "archive")
    register_warc(spark)
    archive_pages(spark.createDataFrame(PAGES[:2], "page_id long, url string, html string"), path)
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    with open(os.path.join(path, "left-over.warc.gz"), "wb") as out:
        out.write(gzip.compress(record)[:-9])          # a task that was lost while writing
    assert read_warc(spark, path).count() == 2
    other = tmp_path / "other"
    other.mkdir()
    (other / "a.warc").write_bytes(record * 2)
    assert [bytes(r.payload) for r in read_warc(spark, str(other)).collect()] == [b"abc", b"abc"]


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "archive")
    register_warc(spark)
    archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_warc(spark, path).count() == 0
