"""Tests for the size of Arrow batches sent to Python workers, using synthetic HTML pages."""

import pytest
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.functions import markup
from ledgerloom.jobs.refresh import refresh
from tests.builders import make_table_html, page

MEGABYTE = 1024 * 1024
PADDING = f"<!--{'x' * (MEGABYTE // 4)}-->"


def test_refresh_parses_pages_in_small_batches(inputs, warehouse, monkeypatch):
    scrape_batch = markup._scrape_batch

    def scrape_with_size_check(pages, selectors, kind):
        if (size := pages.get_total_buffer_size()) > 4 * MEGABYTE:
            raise ValueError(f"The worker holds {size} bytes of pages.")
        return scrape_batch(pages, selectors, kind)

    monkeypatch.setattr(markup, "_scrape_batch", scrape_with_size_check)
    listing = f"<title>Mills - Site</title>{PADDING}"
    landed_pages = [
        page(n, "sector", listing, f"https://x.example/?catid=us-K{n}")
        for n in range(40)
    ]
    request = {"stock_symbol": "X:A", "duration": 1, "doc_type": 1}
    for seq in range(40, 80):
        padding = PADDING * (
            10 if seq == 40 else 1
        )  # One page exceeds the batch size limit
        landed_pages.append(
            page(
                seq,
                "statement",
                padding + make_table_html(["Sales", f"{seq}"]),
                **request,
            )
        )

    refresh(inputs(landed_pages=landed_pages), warehouse, ["directory", "statements"])

    assert [row.name for row in warehouse.read(tables.SECTORS).collect()] == [
        "Mills"
    ] * 40
    data_by_seq = {
        row.seq: row.data for row in warehouse.read(tables.PAGE_DOCUMENTS).collect()
    }
    assert data_by_seq == {seq: {"Sales": [f"{seq}"]} for seq in range(40, 80)}


def test_batch_size_is_restored_after_failed_load(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.transaction():
        raise ZeroDivisionError

    def count_batch_rows(batches):
        for batch in batches:
            yield batch.from_pydict({"n": [len(batch)]})

    pages_df = spark.range(40, numPartitions=1).select(F.lit(PADDING).alias("html"))
    assert [
        row.n for row in pages_df.mapInArrow(count_batch_rows, "n long").collect()
    ] == [40]
