"""Tests for file archives and the JDBC source. Edge-case strings and the password are synthetic."""

from datetime import datetime
from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameReader

from ledgerloom import tables
from ledgerloom.jobs.relational import export_published
from ledgerloom.schemas import INPUT_SCHEMAS
from ledgerloom.sources import archives
from ledgerloom.sources.database import Database
from ledgerloom.sources.inputs import Inputs
from tests.builders import JUNE, document, page
from tests.comparison import rows


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_pages_round_trip_through_archive(spark, table, tmp_path, file_format):
    html_values = [None, "", 'a\r\n"b"\\ \x00 é😀', "long " * 100_000]
    overrides = {"fetched_at": datetime(2013, 3, 10, 2, 30, 0, 123456)}
    pages_df = table(
        "landed_pages",
        [page(seq, "eps", html) | overrides for seq, html in enumerate(html_values)],
    )
    archives.append_documents(pages_df, str(tmp_path), file_format)
    assert rows(archives.read_pages(spark, str(tmp_path), file_format)) == rows(
        pages_df
    )


def test_heterogeneous_documents_round_trip_across_appends(spark, table, tmp_path):
    statements_df = table(
        "raw_statements",
        [document(1, {"A": ["1", None], "a": None, "a.b": []}), document(2, {})],
    )
    sparse_df = table(
        "raw_statements", [{"seq": 3, "period_ending": JUNE, "eps": 0.1}, {"seq": 4}]
    )
    for documents_df in (statements_df, sparse_df):
        archives.append_documents(documents_df, str(tmp_path))
    assert rows(archives.read_raw_statements(spark, str(tmp_path))) == rows(
        statements_df.union(sparse_df)
    )


def test_reading_corrupt_archive_raises(spark, tmp_path):
    (tmp_path / "pages.json").write_text('{"seq": 1}\n{"seq": 2, "ht')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        archives.read_pages(spark, str(tmp_path)).collect()


def test_read_price_csv_keeps_only_six_field_lines(spark, tmp_path):
    lines = [
        "\N{BOM}Date,Open,High,Low,Close,Volume",
        '#1, 2 ,"3,4",\N{BOM},5\N{BOM}5\\',
        ",,,,,",
        "1,2,3,4,5",
        "1,2,3,4,5,6,",
        "," * 30_000,
        "",
    ]
    partition_dir = tmp_path / "stock_symbol=007%3Aa&B" / "seq=12"
    partition_dir.mkdir(parents=True)
    (partition_dir / "prices.csv").write_text("\n".join(lines), encoding="utf-8")
    result_df = archives.read_price_csv(spark, str(tmp_path))
    assert rows(result_df.drop("stock_symbol", "seq")) == [
        (None,) * 6,
        ("#1", " 2 ", '"3', '4"', None, "55\\"),
        ("Date", "Open", "High", "Low", "Close", "Volume"),
    ]
    assert rows(result_df, "stock_symbol", "seq") == [("007:a&B", 12)] * 3
    assert result_df.count() == 3


def test_read_price_csv_returns_no_rows_without_data_files(spark, tmp_path):
    (tmp_path / "_SUCCESS").touch()
    assert rows(archives.read_price_csv(spark, str(tmp_path))) == []


DATABASE = Database(
    "jdbc:example://host/finance",
    tables={"full_financials": "wide"},
    properties={"password": "made-up"},
    id_column="id",
    connections=4,
)


def test_jdbc_read_is_partitioned_by_id_range(spark, table, monkeypatch):
    legacy_df = table(
        "full_financials", [{"row_id": 3, "capital_surplus": 1.5}]
    ).withColumnsRenamed({"row_id": "id", "capital_surplus": "capital_surpolus"})
    mock_jdbc = MagicMock(side_effect=[spark.sql("SELECT 3, 90"), legacy_df])
    monkeypatch.setattr(DataFrameReader, "jdbc", mock_jdbc)
    result_df = Inputs(spark, "no-such-folder", DATABASE)["full_financials"]
    assert result_df.columns == INPUT_SCHEMAS["full_financials"].names
    assert rows(result_df, "row_id", "capital_surplus") == [(3, 1.5)]
    partition_options = {
        "column": "id",
        "lowerBound": 3,
        "upperBound": 91,
        "numPartitions": 4,
    }
    assert partition_options.items() <= mock_jdbc.call_args.kwargs.items()


def test_jdbc_write_never_overwrites_and_repr_hides_password():
    mock_df = MagicMock()
    DATABASE.write_table(mock_df, "companies")
    assert (
        mock_df.write.options.return_value.jdbc.call_args.kwargs["mode"]
        == "errorifexists"
    )
    assert "made-up" not in repr(DATABASE)


def test_export_includes_only_published_tables_mapped_in_database(table, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace(
            tables.PUBLISHED_COMPANIES, table("companies", [{"company_id": 7}])
        )
    database = MagicMock(tables={"companies": "firms", "sectors": "trades"})
    export_published(warehouse.snapshot(), database, "_next")
    exported = [
        (call.args[1], call.args[0].count()) for call in database.write_table.mock_calls
    ]
    assert exported == [("firms_next", 1)]
