"""Archives keep every byte, and the audit finds exactly the damaged records."""

import gzip
import re
from pathlib import Path

from pyspark.sql import functions as F

from stockflow.llm.warc import audit_archives, read_records, write_archive

DATE = "2026-01-31T00:00:00Z"
ODD = [(1, "http://a.example/1", "<p>é\r\n\r\nx</p>"), (2, None, None), (None, "http://b.example\r\nX: y", ""), (4, "u", "WARC/1.1\r\ninside"),
       (4, "u", "WARC/1.1\r\ninside"), (5, "v", "long " * 100_000)]


def parse(path):
    """Records by their declared lengths, as any reader of the format would see them."""
    data, at = gzip.decompress(path.read_bytes()), 0
    while at < len(data):
        head = data[at:data.index(b"\r\n\r\n", at) + 4]
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        yield at, head, data[at + len(head):at + len(head) + size]
        at += len(head) + size + 4


def test_files_hold_whole_pages_at_their_offsets(spark, tmp_path):
    pages = spark.createDataFrame([(*r, 1) for r in ODD], "page_id long, url string, html string, record int")
    write_archive(pages, f"{tmp_path}/a", DATE, per_file=2)
    records = [r for f in sorted(Path(f"{tmp_path}/a").glob("*.gz")) for r in parse(f)]
    assert sorted(payload.decode() for *_, payload in records) == sorted(h or "" for *_, h in ODD)
    starts = sorted(r.offset for r in read_records(spark, f"{tmp_path}/a").where("url != ''").collect())
    assert starts == sorted(at for at, head, _ in records if b"URI: \r" not in head)
    assert audit_archives(spark, f"{tmp_path}/a", f"{tmp_path}/a").count() == 0


def test_damage_is_located(spark, sf01, tmp_path):
    pages = spark.read.parquet(f"{sf01}/pages.parquet").coalesce(1).orderBy("page_id")
    write_archive(pages, f"{tmp_path}/a", DATE)
    bad = F.col("page_id") % 40 == 7
    write_archive(pages.withColumn("html", F.when(bad, F.translate("html", "t", "7")).otherwise(F.col("html"))), f"{tmp_path}/b", DATE)
    got = audit_archives(spark, f"{tmp_path}/a", f"{tmp_path}/b").collect()
    assert sorted(r.page_id for r in got) == [r.page_id for r in pages.where(bad).collect()] and {r.state for r in got} == {"changed"}
    last = pages.agg(F.max("page_id")).first()[0]
    write_archive(pages.where(F.col("page_id") != last), f"{tmp_path}/c", DATE)
    assert [(r.page_id, r.state) for r in audit_archives(spark, f"{tmp_path}/a", f"{tmp_path}/c").collect()] == [(last, "missing")]
    assert [(r.page_id, r.state) for r in audit_archives(spark, f"{tmp_path}/c", f"{tmp_path}/a").collect()] == [(last, "extra")]
    write_archive(pages.limit(0), f"{tmp_path}/d", DATE)
    assert audit_archives(spark, f"{tmp_path}/d", f"{tmp_path}/d").count() == 0


def test_records_that_only_moved_are_sound(spark, tmp_path):
    rows = [(i, f"http://a.example/{i}", f"<p>{'text ' * (i % 7 + 1)}{i}</p>") for i in range(3000)]
    rows[2000:2000] = [(500, "http://a.example/500", rows[500][2])] * 2
    # Deliberately damaged: cut short, lost, one copy of a repeated page lost, and a record whose id is overwritten.
    damaged = [(i, u, h[:9]) if i == 40 else (9999, u, h) if i == 1700 else (i, u, h) for i, u, h in rows]
    del damaged[2001], damaged[900]
    for name, held in (("a", rows), ("b", damaged)):
        write_archive(spark.createDataFrame(held, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/{name}", DATE)
    found = lambda x, y: sorted((r.page_id, r.state) for r in audit_archives(spark, f"{tmp_path}/{x}", f"{tmp_path}/{y}").collect())
    assert found("a", "b") == [(40, "changed"), (500, "missing"), (900, "missing"), (1700, "changed")]
    assert found("b", "a") == [(40, "changed"), (500, "extra"), (900, "extra"), (9999, "changed")]
