"""Best-fit packing: pack document pieces into as few fixed-size sequences as possible."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from sessionbook.llm.arrays import counts_to_offsets
from sessionbook.llm.packing_plan import Configuration, plan_packing
from sessionbook.sources.scratch import materialize_for_session

# Row numbers are assigned within blocks of at most 2 ** _BLOCK_BITS rows.
_BLOCK_BITS = 16


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows whose ``length`` is between 1 and ``capacity``.

    Only the length histogram is collected to the driver. The resulting plan reserves a slot for the
    n-th piece of each length, so a piece only needs its rank among pieces of the same length.
    Sequences are numbered from 0 and filled contiguously from offset 0.

    Every row gets its own slot, including duplicates. A null or out-of-range length raises
    ``ValueError``. The pieces are materialized once to shared storage so that ranks stay
    deterministic across task retries.
    """
    row_struct = struct(pieces.drop("sequence_id", "offset")["*"]).alias("row")
    materialized = materialize_for_session(
        pieces.select(
            row_struct, "length", monotonically_increasing_id().alias("serial")
        )
    ).withColumn("block", shiftright("serial", _BLOCK_BITS))

    histogram = np.zeros(capacity + 1, np.int64)
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    for length, count in materialized.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length of 1 to {capacity}"
        )

    block_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("block")
    ) - col("count")
    blocks = (
        materialized.groupBy("length", "block")
        .count()
        .withColumn("earlier", block_offset)
    )
    rank_in_block = (
        row_number().over(Window.partitionBy("length", "block").orderBy("serial")) - 1
    )
    return (
        materialized.join(blocks, ["length", "block"])
        .withColumn("number", col("earlier") + rank_in_block)
        .select(
            "row",
            _assign_sequence_slot(plan_packing(histogram), histogram).alias("seat"),
        )
        .select("row.*", "seat.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed token pieces into one row per sequence, with ``ids`` and ``pieces``."""
    token_ids = aggregate("members.ids", lit(b""), lambda acc, x: concat(acc, x))
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            transform("members", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def _assign_sequence_slot(
    plan: Counter[Configuration], histogram: np.ndarray
) -> Column:
    """Map each piece's ``length`` and rank (``number``) to its sequence id and offset.

    Sequences with the same configuration have consecutive ids, so each position in a configuration
    corresponds to a contiguous run of slots.
    """
    runs, first_sequence_id = [], 0
    for configuration, count in plan.items():
        offsets = counts_to_offsets(np.array(configuration))
        runs += [
            (length, count, first_sequence_id, offset)
            for length, offset in zip(configuration, offsets)
        ]
        first_sequence_id += count
    _, counts, sequence_ids, offsets = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    run_starts = counts_to_offsets(counts)
    first_slot_by_length = counts_to_offsets(histogram)

    @arrow_udf("sequence_id long, offset long")
    def lookup_slot(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        slots = first_slot_by_length[lengths.to_numpy()] + ranks.to_numpy()
        run_indices = np.searchsorted(run_starts, slots, side="right") - 1
        fields = [
            sequence_ids[run_indices] + slots - run_starts[run_indices],
            offsets[run_indices],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return lookup_slot("length", "number")
