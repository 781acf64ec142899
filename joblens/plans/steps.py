"""Step execution for runs that can be interrupted at any point and resumed."""

import logging
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from joblens.sources.warehouse import PartitionUpdate, Warehouse

log = logging.getLogger(__name__)

MAX_CONCURRENT_STEPS = 8


@dataclass(frozen=True)
class Step:
    """One atomic write. ``rows`` is called when the step runs, so it sees earlier steps' writes.

    A step with nothing to write is not recorded as complete, so a restart can re-evaluate it.
    """

    name: str
    table: str
    rows: Callable[[], DataFrame | PartitionUpdate | None]
    append: bool = False

    def label(self, run_id: str) -> str:
        """Return the label of the written version, which is also the step's completion marker."""
        return f"{run_id}.{self.name}"


class RunFailedError(RuntimeError):
    """Raised when steps fail, leaving their tables unchanged; ``errors`` maps table to exception."""

    def __init__(self, errors: dict[str, BaseException]):
        super().__init__(
            f"could not write {', '.join(errors)}; start the run again to finish it"
        )
        self.errors = errors


def _get_pending_phases(
    warehouse: Warehouse, phases: Sequence[Sequence[Step]], run_id: str
) -> list[list[Step]]:
    # A completed step implies all earlier phases completed, even if their versions were vacuumed.
    pending = []
    for phase in reversed(phases):
        pending.insert(
            0, [s for s in phase if not warehouse.has(s.table, s.label(run_id))]
        )
        if len(pending[0]) < len(phase):
            log.info(
                "resuming run %s with %d steps left", run_id, sum(map(len, pending))
            )
            break
    return pending


def _run_step(warehouse: Warehouse, step: Step, run_id: str) -> None:
    warehouse.spark.sparkContext.setJobDescription(f"{step.name} {step.table}")
    if (output := step.rows()) is not None:
        warehouse.write(step.table, output, step.label(run_id), append=step.append)
    log.info("%s %s: done", step.name, step.table)


def run_steps(
    warehouse: Warehouse, *phases: Sequence[Step], run_id: str | None = None
) -> None:
    """Run the phases sequentially, and the steps within each phase concurrently.

    Steps completed by an earlier attempt with the same ``run_id`` are skipped. When a step fails,
    the rest of its phase still runs; later phases, which may depend on it, do not.
    """
    run_id = run_id or uuid.uuid4().hex

    def submit_step(step: Step) -> Future:
        # Tasks get the session config from thread-local properties, which a query resets when it
        # ends. Each wrapper has its own copy of the properties, so steps must not share a wrapper.
        thread_wrapper = inheritable_thread_target(warehouse.spark)
        return pool.submit(thread_wrapper(_run_step), warehouse, step, run_id)

    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        for phase in _get_pending_phases(warehouse, phases, run_id):
            futures = {step.table: submit_step(step) for step in phase}
            errors = {
                table: future.exception()
                for table, future in futures.items()
                if future.exception()
            }
            for table, error in errors.items():
                log.error("writing %s failed", table, exc_info=error)
            if errors:
                raise RunFailedError(errors) from next(iter(errors.values()))


def run_without_resume(warehouse: Warehouse, job: str, *phases: Sequence[Step]) -> str:
    """Run the phases as a new ledger run and return its id. A retry starts from scratch."""
    run = warehouse.ledger.begin(job)
    run_steps(warehouse, *phases, run_id=run.id)
    return warehouse.ledger.finish(run).id
