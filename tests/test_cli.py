"""Tests for the CLI, run in the shared test Spark session."""

import json

import pytest

from ledgerloom import tables
from ledgerloom.cli import PLANS, main
from tests.builders import document, write_inputs
from tests.comparison import rows


def test_list_prints_every_plan_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(PLANS)
    assert all(line.endswith(".") for line in lines)


def test_run_writes_to_specified_warehouse_and_output(
    spark, small_dir, warehouse, tmp_path
):
    output = str(tmp_path / "result")
    path_args = [
        "--data",
        small_dir,
        "--warehouse",
        warehouse.root.path(""),
        "--output",
        output,
    ]
    main(["run", "register_stock_symbols", *path_args])
    assert (
        rows(spark.read.parquet(output))
        == rows(warehouse.read(tables.STOCK_SYMBOLS))
        != []
    )


def test_run_rejects_options_unsupported_by_plan(small_dir):
    with pytest.raises(SystemExit, match="takes no --warehouse"):
        main(["run", "field_catalog", "--data", small_dir, "--warehouse", "anywhere"])
    with pytest.raises(SystemExit, match="takes no --budget"):
        main(["run", "field_catalog", "--data", small_dir, "--budget", "60"])


def test_loads_dump_and_processes_only_selected_symbol(spark, warehouse, tmp_path):
    lines = (
        json.dumps(document(n, {"Goodwill": ["$1"]}, stock_symbol=f"X:{n}"))
        for n in (1, 2)
    )
    (tmp_path / "dump.json").write_text("\n".join(lines))
    warehouse_args = ["--warehouse", warehouse.root.path("")]
    main(["load-dump", str(tmp_path / "dump.json"), *warehouse_args])
    selection_args = [
        "--data",
        write_inputs(tmp_path),
        "--where",
        "stock_symbol = 'X:2'",
    ]
    main(["run", "process_selected_documents", *selection_args, *warehouse_args])
    assert rows(warehouse.read(tables.STATEMENTS), "seq") == [(2,)]
