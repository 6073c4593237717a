"""Shared job lifecycle: each run publishes atomically, at most once, and is always logged."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from sessionbook.clock import RunClock
from sessionbook.errors import RunFailedError, SessionbookError
from sessionbook.plans.run_log import LoggedStart, Start
from sessionbook.plans.writes import LIMIT_VIOLATIONS
from sessionbook.sources.warehouse import DraftVersion, Version, Warehouse

# Metadata key for the run that last published the register.
LAST_RUN = "last_run"


class StepMetrics(NamedTuple):
    """Row counts for one step of a run; ``rows_after`` is the target table's final row count."""

    step_name: str
    source_rows: int
    matched_rows: int
    inserted_rows: int
    rows_after: int


class RunResult(NamedTuple):
    """The result of a published run."""

    job: str
    run_time: datetime
    steps: list[StepMetrics]


def last_run(version: Version) -> RunResult | None:
    """Return the run that last published the register, if any."""
    if LAST_RUN not in version.notes:
        return None
    job, run_time, steps = version.notes[LAST_RUN]
    return RunResult(
        job, datetime.fromisoformat(run_time), [StepMetrics(*step) for step in steps]
    )


def is_last_run(version: Version, job: str, clock: RunClock) -> bool:
    """Return whether the register was last published by this job with this run time."""
    run = last_run(version)
    return run is not None and (run.job, run.run_time) == (job, clock.run_time)


def stage_run(
    draft: DraftVersion,
    job: str,
    clock: RunClock,
    stage_fn: Callable[[DraftVersion], list[StepMetrics]],
) -> RunResult:
    """Write a run's tables with ``stage_fn`` and record the run. Rejects out-of-order run times."""
    previous_run = last_run(draft)
    if previous_run and previous_run.run_time > clock.run_time:
        raise SessionbookError(
            f"the later run of {previous_run.run_time} is already published"
        )
    draft.notes[LIMIT_VIOLATIONS] = {}
    steps = stage_fn(draft)
    draft.notes[LAST_RUN] = [job, clock.run_time.isoformat(), steps]
    return RunResult(job, clock.run_time, steps)


def run_job(
    warehouse: Warehouse,
    job: str,
    clock: RunClock,
    stage_fn: Callable[[DraftVersion], list[StepMetrics]],
    start: Start = Start(),
) -> RunResult:
    """Stage, publish and log a run, or log its failure and raise ``RunFailedError``.

    A run is identified by its job and run time. Rerunning the latest published run is idempotent
    and returns its recorded metrics, so a scheduler can retry safely.
    """
    attempt = LoggedStart(warehouse, job, "batch", clock, start)
    try:
        with attempt:
            draft = warehouse.draft()
            if is_last_run(draft, job, clock):
                run, attempt.status = last_run(draft), "SKIPPED"
            else:
                with attempt.usage.measuring(warehouse.spark):
                    run = stage_run(draft, job, clock, stage_fn)
                draft.publish()
            steps = enumerate(run.steps, 1)
            attempt.facts["steps"] = [
                {"step_no": n, **step._asdict()} for n, step in steps
            ]
    except Exception as error:
        raise RunFailedError(f"{job} of {clock.run_time} failed: {error}") from error
    return run
