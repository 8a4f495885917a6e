"""Tests for reading WARC archives whole and in splits. All pages and corruption are synthetic."""

import gzip
from datetime import datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerloom.plans.pages import extract_eps
from ledgerloom.schemas import INPUT_SCHEMAS
from ledgerloom.sources import warc, warc_records
from tests.builders import JUNE, make_table_html, page
from tests.comparison import rows


def stored(seq: int, html: bytes, kind: str = "home") -> bytes:
    null_row = dict.fromkeys(INPUT_SCHEMAS["landed_pages"].names)
    return warc_records.build_response_record(null_row | page(seq, kind, html))


def make_external_warc_record(
    warc_type: str,
    block: bytes,
    content_type: str = "application/http; msgtype=response",
) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: {warc_type}\r\nWARC-Target-URI:\r\n <https://other.example/>\r\n"
        f"WARC-Date: 2013-11-08T10:30:00+01:00\r\nContent-Type: {content_type}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


BODY_WITH_EMBEDDED_RECORDS = (
    "\r\n\r\n" + (stored(99, b"not a page of this archive") * 8).decode()
)
PAGES = [
    page(1, "home", None),
    page(2, "", "", url=" https://x.example/%41 é\r\n", stock_symbol="", duration=-1),
    page(3, "eps", "﻿a\r\nb\rc\n\0語😀 ", stock_symbol=" X:A&B\t", page=0),
    page(
        4,
        "sector",
        BODY_WITH_EMBEDDED_RECORDS,
        fetched_at=datetime(2013, 3, 10, 2, 30, 0, 1),
    ),
    page(5, "sector", BODY_WITH_EMBEDDED_RECORDS[:-4]),
    page(6, "statement", "x" * 5000, doc_type=3),
    page(7, "home", "\r\n\r\nWARC/1.1\r\nContent-Length: 99999999999\r\n\r\n" * 20),
]


@pytest.mark.parametrize("part_bytes", [warc.DEFAULT_SPLIT_BYTES, 2500, 333])
def test_pages_are_read_exactly_once_for_any_split_size(
    spark, table, tmp_path, part_bytes
):
    pages_df = table("landed_pages", PAGES)
    warc.append_pages(pages_df.coalesce(1), tmp_path)
    (archive,) = tmp_path.iterdir()
    assert archive.read_bytes().startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    result_df = warc.read_pages(spark, tmp_path, part_bytes)
    actual = rows(result_df.withColumn("task", F.spark_partition_id()))
    assert result_df.schema == pages_df.schema and [row[:-1] for row in actual] == rows(
        pages_df
    )
    assert (len({row[-1] for row in actual}) >= 3) == (
        part_bytes < warc.DEFAULT_SPLIT_BYTES
    )


def test_compressed_file_is_split_across_tasks(spark, table, tmp_path):
    pages_df = table("landed_pages", PAGES)
    warc.append_pages(pages_df.coalesce(1), tmp_path, compress=True)
    (archive,) = tmp_path.glob("*.warc.gz")
    assert gzip.decompress(archive.read_bytes()).startswith(b"WARC/1.1\r\n")
    actual = rows(
        warc.read_pages(spark, tmp_path, 600).withColumn("task", F.spark_partition_id())
    )
    assert [row[:-1] for row in actual] == rows(pages_df) and len(
        {row[-1] for row in actual}
    ) >= 3


def test_pages_are_read_exactly_once_for_any_gzip_member_layout(spark, tmp_path):
    # At compression level 0, gzip members embedded in page bodies appear verbatim in the file.
    embedded_members = gzip.compress(stored(99, b"not a page of this archive")) * 6
    records = [stored(seq, embedded_members) for seq in range(4)]
    data = b"".join(records)
    layouts = [
        records,
        [data],
        [data[offset : offset + 777] for offset in range(0, len(data), 777)],
    ]
    for index, members in enumerate(layouts):
        compressed = b"".join(gzip.compress(member, 0) for member in [*members, b""])
        (tmp_path / f"{index}.warc.gz").write_bytes(compressed + bytes(9))
    actual = rows(
        warc.read_pages(spark, tmp_path, 1500).select("seq", F.octet_length("html"))
    )
    assert actual == [(seq, len(embedded_members)) for seq in range(4) for _ in layouts]


def test_large_gzip_member_is_read_in_full_and_truncated_member_raises(spark, tmp_path):
    compressed = gzip.compress(stored(1, b"long " * 100_000)) * 2
    (tmp_path / "whole.warc.gz").write_bytes(compressed)
    assert (
        rows(warc.read_pages(spark, tmp_path, 900).select(F.length("html")))
        == [(500_000,)] * 2
    )
    (tmp_path / "cut.warc.gz").write_bytes(compressed[:-3])
    with pytest.raises(warc_records.CorruptArchiveError, match="cut.warc.gz"):
        warc.read_pages(spark, tmp_path, 900)


def test_task_retry_does_not_write_duplicate_pages(spark, table, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    pages_df = table("landed_pages", PAGES).repartition(2)
    warc.append_pages(
        pages_df.mapInArrow(fail_on_first_attempt, pages_df.schema), tmp_path
    )
    warc.append_pages(pages_df.limit(0), tmp_path)
    assert rows(warc.read_pages(spark, tmp_path)) == rows(pages_df)


def test_reads_compressed_archive_from_external_crawler(spark, tmp_path):
    compressed = gzip.compress("café".encode("latin-1"))
    http_response = (
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n"
        b"Content-Type: text/html; charset=ISO-8859-1\r\n\r\n"
        b"4\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n"
        % (compressed[:4], len(compressed) - 4, compressed[4:])
    )
    records = [
        make_external_warc_record("request", b"GET / HTTP/1.1\r\n\r\n"),
        make_external_warc_record("response", b"192.0.2.1", "text/dns"),
        make_external_warc_record("response", http_response),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    assert rows(
        warc.read_pages(spark, tmp_path, 100), "seq", "url", "html", "fetched_at"
    ) == [(None, "https://other.example/", "café", datetime(2013, 11, 8, 9, 30))]


def test_reader_filters_by_kind_and_scans_do_not_share_filters(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        b"".join(stored(n, b"a", "ab"[n % 2]) for n in range(6))
    )
    assert rows(warc.read_pages(spark, tmp_path, kinds=["b", "c"]), "seq") == [
        (1,),
        (3,),
        (5,),
    ]
    pages_df = spark.read.format("warc").load(str(tmp_path))
    assert rows(
        pages_df.filter("seq = 0").union(pages_df.filter("seq > 4")), "seq"
    ) == [(0,), (5,)]


def test_corrupt_archive_raises_and_empty_folder_returns_no_rows(spark, tmp_path):
    assert rows(warc.read_pages(spark, tmp_path)) == []
    (tmp_path / "cut.warc").write_bytes((stored(1, b"whole") * 4)[:-9])
    with pytest.raises(warc_records.CorruptArchiveError, match="cut.warc"):
        warc.read_pages(spark, tmp_path, 700)
    with pytest.raises(PySparkException, match="does not end where it says"):
        warc.read_pages(spark, tmp_path).count()


def test_plans_read_archive_in_place_of_input_table(spark, tmp_path):
    html = make_table_html(["EPS", "0.5&nbsp;(6/30/2013)"]).encode()
    (tmp_path / "landed_pages.warc").write_bytes(
        stored(1, html, "eps") + stored(2, html)
    )
    assert rows(extract_eps(spark, tmp_path), "seq", "period_ending", "eps") == [
        (1, JUNE, 0.5)
    ]
