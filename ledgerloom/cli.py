"""Command-line interface to list and run plans, refresh a warehouse, or run a streaming job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ledgerloom.jobs.arrivals import load_incremental
from ledgerloom.jobs.dumps import load_dump
from ledgerloom.jobs.refresh import STAGES, refresh
from ledgerloom.plans import (
    companies,
    consolidation,
    feed,
    fundamentals,
    models,
    pages,
    prices,
    quality,
    statements,
    warehouse,
)
from ledgerloom.session import build_session
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.catalog import STREAMS

_LOAD_MODULES = (pages, statements, prices, feed, warehouse, consolidation)
_PLAN_MODULES = (*_LOAD_MODULES, companies, fundamentals, quality, models)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in _PLAN_MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the plans").set_defaults(
        command=_list_plans
    )

    def add_command(
        name: str, handler: Callable, needs_warehouse: bool
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--warehouse", required=needs_warehouse, help="warehouse folder"
        )
        return subparser

    run = add_command("run", _run_plan, needs_warehouse=False)
    run.add_argument("plan", choices=PLANS, metavar="PLAN")
    run.add_argument(
        "--output", help="new folder for the result; without it, some rows are shown"
    )
    run.add_argument(
        "--no-refresh", action="store_true", help="use the warehouse as it is"
    )
    run.add_argument(
        "--where", action="append", help="SQL condition on the documents to process"
    )
    run.add_argument("--budget", type=int, help="seconds of refetching per host")

    load = add_command("refresh", _refresh, needs_warehouse=True)
    load.add_argument(
        "--stage", action="append", choices=STAGES, help="default: all stages"
    )
    add_command("deliver", _deliver, needs_warehouse=True)

    dump = subparsers.add_parser("load-dump", help=_load_dump.__doc__)
    dump.set_defaults(command=_load_dump)
    dump.add_argument("dump", help="file or folder of JSON lines")
    dump.add_argument("--warehouse", required=True, help="warehouse folder")

    stream = add_command("stream", _follow_stream, needs_warehouse=True)
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which Parquet files land"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument("--max-files", type=int, help="most files per batch")
    return parser


def _list_plans(_: argparse.Namespace) -> None:
    for name, plan in PLANS.items():
        print(f"{name:29} {inspect.getdoc(plan).splitlines()[0]}")


def _run_plan(options: argparse.Namespace) -> None:
    """run one plan"""
    plan = PLANS[options.plan]
    parameters = inspect.signature(plan).parameters
    if options.warehouse and "warehouse_dir" not in parameters:
        raise SystemExit(
            f"{options.plan} reads only its input, so it takes no --warehouse."
        )
    cli_kwargs = {
        "warehouse_dir": options.warehouse,
        "refresh_first": not options.no_refresh,
    }
    plan_kwargs = {
        name: value for name, value in cli_kwargs.items() if name in parameters
    }
    for option, name in (("where", "conditions"), ("budget", "budget_seconds")):
        if (value := getattr(options, option)) is not None:
            if name not in parameters:
                raise SystemExit(f"{options.plan} takes no --{option}.")
            plan_kwargs[name] = value
    result = plan(build_session(), options.data, **plan_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _refresh(options: argparse.Namespace) -> None:
    """run or resume the directory, statement and price loads"""
    spark = build_session()
    inputs = Inputs(spark, options.data)
    target = Warehouse(spark, options.warehouse)
    refresh(inputs, target, options.stage or STAGES)


def _deliver(options: argparse.Namespace) -> None:
    """incrementally load new pages and price lines, and log the changes"""
    spark = build_session()
    load_incremental(Inputs(spark, options.data), Warehouse(spark, options.warehouse))


def _load_dump(options: argparse.Namespace) -> None:
    """load a dump's documents into the collection, and quarantine malformed lines"""
    with Warehouse(build_session(), options.warehouse).transaction() as transaction:
        load_dump(options.dump, transaction)


def _follow_stream(options: argparse.Namespace) -> None:
    """stream files from a landing directory into the warehouse"""
    spark = build_session()
    inputs = Inputs(spark, options.data)
    target = Warehouse(spark, options.warehouse)
    STREAMS[options.stream].run(
        options.inbox, inputs, target, options.every, options.max_files
    )
