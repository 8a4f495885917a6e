"""Tests for dumps with malformed lines and schema drift. All corrupt records are synthetic."""

import json

from ledgerloom import tables
from ledgerloom.jobs.dumps import load_dump
from ledgerloom.jobs.statements import process_documents
from ledgerloom.operators import dumps
from ledgerloom.sources import archives
from ledgerloom.sources.inputs import Inputs
from tests.builders import JUNE, document, run
from tests.comparison import rows

MALFORMED_LINES = [
    b"",
    b"null",
    b'[{"seq":1}]',
    b'"{}"',
    b'{"seq":1',
    b'{"seq":1} and more',
    b'{"seq":1}]',
    b'{"seq":1},{"seq":2}',
    b'{"seq":1,"seq":2}',
    b"{'seq':1}",
    b'{"stock_symbol":"\xff"}',
    b'{"data":' + b"[" * 5000,
]
BAD_FIELDS = [
    ("seq", '"1"'),
    ("seq", "9" * 30),
    ("stock_symbol", "7"),
    ("duration", "1.5"),
    ("duration", "3000000000"),
    ("doc_type", "true"),
    ("mult", '"1000"'),
    ("mult", "1e999"),
    ("period_ending", '"2013-02-30"'),
    ("period_ending", '"2013"'),
    ("data", "[]"),
    ("data", '{"a":"$1"}'),
    ("data", '{"a":["$1",2]}'),
]


def validate_dump_lines(spark, dump_dir, lines: list[bytes]):
    (dump_dir / "dump.json").write_bytes(b"\n".join(lines) + b"\n")
    return dumps.validate_lines(archives.read_lines(spark, dump_dir))


def test_line_must_be_single_valid_json_object(spark, tmp_path):
    result_df = validate_dump_lines(
        spark, tmp_path, [*MALFORMED_LINES, b' {"seq":\r3}\r']
    )
    assert rows(result_df, "seq", "status") == [
        *[(None, "malformed")] * len(MALFORMED_LINES),
        (3, "ok"),
    ]


def test_invalid_values_are_rejected_without_type_coercion(spark, tmp_path):
    lines = [f'{{"eps":1,"{name}":{value}}}'.encode() for name, value in BAD_FIELDS]
    result_df = validate_dump_lines(
        spark, tmp_path, [*lines, b'{"seq":4,"eps":"x","mult":[],"more":1}']
    )
    assert rows(result_df, "seq", "status", "bad_fields", "unknown_fields", "eps") == [
        *sorted((None, "bad_field", [name], None, None) for name, _ in BAD_FIELDS),
        (4, "bad_field", ["mult", "eps"], None, None),
    ]


def test_accepts_nulls_integers_as_doubles_and_unknown_fields(spark, tmp_path):
    line = b"""{"seq":null,"mult":1000,"period_ending":"2013-06-30","EPS":"x","_id":{},"":null,
        "data":{"a":["$1",null],"A":[],"b":null}}""".replace(
        b"\n", b""
    )
    (row,) = validate_dump_lines(spark, tmp_path, [line]).collect()
    assert (row.status, row.unknown_fields) == ("ok", ["", "EPS", "_id"])
    assert (row.seq, row.mult, row.period_ending, row.eps) == (None, 1000.0, JUNE, None)
    assert row.data == {"a": ["$1", None], "A": [], "b": None}


def test_valid_dump_round_trips(spark, data_dir, tmp_path):
    raw_df = Inputs(spark, data_dir)["raw_statements"]
    archives.append_documents(raw_df, str(tmp_path / "dump"))
    loaded_df = dumps.validate_lines(
        archives.read_lines(spark, tmp_path / "dump")
    ).select(raw_df.columns)
    assert loaded_df.orderBy("seq").collect() == raw_df.orderBy("seq").collect()


def test_incremental_load_is_idempotent_and_documents_are_processed(
    inputs, warehouse, tmp_path
):
    dump_dir = tmp_path / "dump"
    dump_dir.mkdir()
    for seq, bad_line in ((1, '{"seq":8'), (2, '{"seq":9,"mult":"n/a"}')):
        valid_line = json.dumps(
            document(seq, {"Goodwill": [f"${seq}"]}, currency="USD")
        )
        (dump_dir / f"{seq}.json").write_text(f"{bad_line}\n{valid_line}\n")
        run(load_dump, dump_dir, warehouse)
    run(load_dump, dump_dir, warehouse)
    assert rows(warehouse.read(tables.DUMPED_DOCUMENTS), "seq") == [(1,), (2,)]
    assert rows(warehouse.read(tables.UNKNOWN_FIELDS)) == [("currency", 2, 1)]
    assert (
        rows(warehouse.read(tables.DUMP_FILES), "n_lines", "n_bad_lines")
        == [(2, 1)] * 2
    )
    assert rows(warehouse.read(tables.QUARANTINE), "seq", "reason", "detail") == [
        (None, "malformed", '{"seq":8'),
        (9, "bad_field", '{"seq":9,"mult":"n/a"}'),
    ]

    run(
        process_documents,
        inputs(raw_statements=[document(2, {"Goodwill": ["$5"]})]),
        warehouse,
    )
    stored_df = warehouse.read(tables.STATEMENTS).selectExpr("seq", "amounts.Goodwill")
    assert rows(stored_df) == [(1, 1000.0), (2, 5000.0)]
