import hashlib

from tidewater.llm.archives import CHUNK, archive_chunks, archive_round_trip, read_archives, write_archives
from tidewater.llm.shared import new_folder

BIG = "<p>é</p>" * (CHUNK // 4)
PAGES = [(5, "http://a\r\nb", BIG), (6, None, BIG), (3, "u", "x" * 100), (2, "u", "x" * 100), (1, "u", "y" * 99), (4, "u", "y" * 99),
         (7, "u", None), (8, "u", ""), (9, "u", "WARC/1.1\r\n\r\nHTTP/1.1 200 OK\r\n\r\n" * 5), (None, "u", "x" * 100), (2, "u", "x" * 100)]


def pages(spark, rows):
    return spark.createDataFrame([(*r, "extra", 1) for r in rows], "page_id long, url string, html string, digest string, chunk int")


def test_archives_give_back_all_payloads_and_types(spark):
    got = sorted(map(tuple, archive_round_trip(spark, pages(spark, PAGES)).collect()), key=str)
    want = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first = min(p for p, _, h in PAGES if h == html and p is not None) if len(payload) >= 100 else page_id
        want.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(),
                     *(("response", None) if first == page_id else ("revisit", first))))
    assert got == sorted(want, key=str)


def test_large_payloads_travel_in_bounded_chunks(spark):
    paths = write_archives(archive_chunks(pages(spark, PAGES)), new_folder(spark, "archives"))
    rows = read_archives(spark, paths).filter("page_id = 5").orderBy("chunk").collect()
    assert len(rows) > 2 and max(len(r.data) for r in rows) <= CHUNK
    assert b"".join(r.data for r in rows).decode() == BIG
    assert [r.last for r in rows] == [False] * (len(rows) - 1) + [True]


def test_no_pages_give_no_records(spark):
    assert archive_round_trip(spark, pages(spark, [])).count() == 0
