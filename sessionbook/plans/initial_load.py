"""Initial load of an empty register."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bit_or, lit

from sessionbook.clock import RunClock
from sessionbook.errors import SessionbookError
from sessionbook.functions.validity import SIZE_CHECKS
from sessionbook.operators.observed import write_with_counts
from sessionbook.plans.id_counters import issue_ids, last_id
from sessionbook.plans.intake import PendingInput, IngestionBatch
from sessionbook.plans.runs import RunResult, StepMetrics, run_job
from sessionbook.plans.strict import refuse_faulty_source
from sessionbook.plans.tables import stage_empty_tables
from sessionbook.plans.writes import write_register
from sessionbook.quality.keys import find_initial_load_violations
from sessionbook.register.bounds import decode_feed_bits
from sessionbook.register.layout import get_layout
from sessionbook.runtime import run_concurrently
from sessionbook.schemas import REGISTER, SESSION_KEY, AUDIT_COLUMNS
from sessionbook.sources.scratch import Scratch
from sessionbook.sources.tables import Tables
from sessionbook.sources.warehouse import DraftVersion, Warehouse

INITIAL_LOAD = "initial_load"
QUARANTINED_KEYS = "quarantined_keys"
_MULTIPLE_FEEDS = "several_feeds"


def run_initial_load(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    clock: RunClock,
    *,
    incremental: bool = False,
    strict: bool = False,
) -> RunResult:
    """Load an empty register from the feeds and listings, reporting row counts as a single step.

    The initial load treats each feed separately, so a session present in multiple feeds would be
    duplicated. Such keys are quarantined, like invalid rows, and deferred to the daily run, which
    combines the feeds. With ``strict`` they fail the run, as do ties, duplicate listings and
    invalid values on a first day; invalid rows from later days are then processed like valid ones.
    See ``IngestionBatch`` for ``incremental``.
    """
    inputs = Tables(spark, input_folder)
    stage_fn = partial(
        stage_fill, inputs=inputs, clock=clock, incremental=incremental, strict=strict
    )
    return run_job(Warehouse(spark, warehouse_folder), INITIAL_LOAD, clock, stage_fn)


def stage_fill(
    draft: DraftVersion,
    inputs: Tables,
    clock: RunClock,
    incremental: bool = False,
    strict: bool = False,
    arrivals: PendingInput | None = None,
) -> list[StepMetrics]:
    """Write and validate all tables of an initial load without publishing them."""
    if REGISTER not in draft.tables:
        stage_empty_tables(draft)
    elif not draft.read(REGISTER).isEmpty():
        raise SessionbookError("the register already has rows; empty it first")
    batch = IngestionBatch(draft, inputs, clock, incremental, arrivals)
    if strict:
        refuse_faulty_source(
            draft, find_initial_load_violations(batch.visible_rows, batch.listings)
        )
    metrics, _ = run_concurrently(
        draft.spark,
        lambda: _stage_initial_load(draft, batch.sessions(cleaned=not strict), clock),
        batch.quarantine,
    )
    return [metrics]


def _stage_initial_load(
    draft: DraftVersion, sessions: DataFrame, clock: RunClock
) -> StepMetrics:
    # Each key has one row per asset class here, so window partitions stay small.
    combined_feed_bits = bit_or("feed_bits").over(Window.partitionBy(*SESSION_KEY))
    with Scratch(draft.spark) as scratch:
        sessions = scratch.store(sessions.withColumn("feed_bits", combined_feed_bits))
        inserted_count, quarantined_count = run_concurrently(
            draft.spark,
            partial(
                _insert_sessions,
                draft,
                sessions.filter("bit_count(feed_bits) = 1"),
                clock,
            ),
            partial(
                _quarantine_keys, draft, sessions.filter("bit_count(feed_bits) > 1")
            ),
        )
    return StepMetrics(
        "first_fill",
        inserted_count + quarantined_count,
        0,
        inserted_count,
        inserted_count,
    )


def _insert_sessions(draft: DraftVersion, sessions: DataFrame, clock: RunClock) -> int:
    previous_last_id = last_id(draft, REGISTER)
    register_df = sessions.withColumns(
        dict.fromkeys(AUDIT_COLUMNS, lit(clock.run_time))
    )
    register_df = issue_ids(draft, REGISTER, register_df, SESSION_KEY)
    # The id sequence continues after a rebuild, so enforce the id range only for a new warehouse.
    enforced_checks = [*SIZE_CHECKS] if previous_last_id else [*SIZE_CHECKS, "id_range"]
    write_register(draft, get_layout(draft).place(register_df), enforced_checks)
    return last_id(draft, REGISTER) - previous_last_id


def _quarantine_keys(draft: DraftVersion, sessions: DataFrame) -> int:
    keys_df = sessions.select(
        *SESSION_KEY, decode_feed_bits("feed_bits").alias("feeds")
    ).distinct()
    keys_df = keys_df.withColumn("reasons", lit(_MULTIPLE_FEEDS))
    _, counts = write_with_counts(
        keys_df, {"keys": "true"}, partial(draft.replace, QUARANTINED_KEYS)
    )
    return counts["keys"]
