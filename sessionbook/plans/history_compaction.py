"""Compact the history to one folder per day, so that a daily report reads only a few files.

Two things degrade that layout. An imported history is not partitioned by day, so a report on any of
its days scans all of it. A streaming run adds a folder to its day's partition with every batch.
"""

from collections import Counter
from typing import NamedTuple

from sessionbook.operators.observed import write_with_counts
from sessionbook.plans.writes import partition_by_archive_day, write_archive_days
from sessionbook.schemas import HISTORY
from sessionbook.sources.skipping import ADOPTED_HISTORY_END, ARCHIVE_DAY
from sessionbook.sources.warehouse import Warehouse


class CompactionResult(NamedTuple):
    """History folder counts before and after compaction, and the number of rows rewritten."""

    folders_before: int
    folders_after: int
    rewritten_rows: int


def compact_history(warehouse: Warehouse) -> CompactionResult:
    """Rewrite unpartitioned rows and day partitions that span multiple folders.

    Row values are unchanged, and other partitions keep their files. The last day of an imported
    history can overlap with a partition written by the jobs; the next compaction merges the two.
    No files are deleted, so earlier versions stay readable. Run this between jobs, because it also
    publishes a version unless there is nothing to compact.
    """
    draft = warehouse.draft()
    schema, folders = draft.table(HISTORY)
    basenames = {folder: folder.rpartition("/")[2] for folder in folders}
    folders_per_day = Counter(
        name for name in basenames.values() if name.startswith(f"{ARCHIVE_DAY}=")
    )
    folders_to_compact = [
        folder for folder in folders if folders_per_day[basenames[folder]] != 1
    ]
    if not folders_to_compact:
        return CompactionResult(len(folders), len(folders), 0)
    partitioned_df = partition_by_archive_day(
        draft.spark.read.schema(schema).parquet(*folders_to_compact)
    )
    draft.link(
        HISTORY,
        schema,
        [folder for folder in folders if folders_per_day[basenames[folder]] == 1],
    )
    _, counts = write_with_counts(
        partitioned_df, {"rows": "true"}, lambda df: write_archive_days(draft, df)
    )
    draft.notes.pop(ADOPTED_HISTORY_END, None)
    return CompactionResult(
        len(folders), len(draft.publish().table(HISTORY).folders), counts["rows"]
    )
