"""End-to-end warehouse refresh: directory, then statements, then prices."""

import logging
from collections.abc import Iterable
from itertools import dropwhile

from ledgerloom.jobs.common import Job
from ledgerloom.jobs.financials import build_page_financials
from ledgerloom.jobs.listings import load_listings
from ledgerloom.jobs.prices import load_price_lines
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

STAGES: dict[str, Job] = {
    "directory": load_listings,
    "statements": build_page_financials,
    "prices": load_price_lines,
}


def refresh(
    inputs: Inputs, warehouse: Warehouse, stages: Iterable[str] = STAGES
) -> list[str]:
    """Run the requested stages in pipeline order, and return the names of those that ran.

    Each stage commits its tables together with the run number and the stages scheduled for that
    run. If the previous run stopped before completing a scheduled stage that is requested again,
    that run is resumed. Otherwise a new run starts and processes any newly arrived data.
    """
    requested = set(stages)
    if unknown := requested - STAGES.keys():
        raise ValueError(
            f"Unknown stages {sorted(unknown)}; choose from {list(STAGES)}."
        )
    progress = warehouse.snapshot().progress
    last_run_by_stage = {name: progress.get(f"refresh/{name}", 0) for name in STAGES}
    ordered_stages, run_id = [name for name in STAGES if name in requested], max(
        last_run_by_stage.values()
    )
    if any(
        last_run_by_stage[name] < run_id == progress.get(f"refresh/{name}/asked")
        for name in ordered_stages
    ):
        pending = list(
            dropwhile(lambda name: last_run_by_stage[name] == run_id, ordered_stages)
        )
    else:
        pending, run_id = ordered_stages, run_id + 1
    for name in pending:
        with warehouse.transaction() as transaction:
            STAGES[name](inputs, transaction)
            transaction.progress[f"refresh/{name}"] = run_id
            transaction.progress |= {
                f"refresh/{stage}/asked": run_id for stage in pending
            }
        logger.info("Finished stage %s of run %d.", name, run_id)
    return pending
