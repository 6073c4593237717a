"""The DataFrame steps that the operators share."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from math import isqrt
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sessionbook.llm.words import iter_chunk_slices
from sessionbook.runtime import shuffle_partitions

# Ids may repeat or be null, so a text is found again by its id together with its hash.
TEXT_KEY = ["doc_id", "text_hash"]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"
_SLICE_SIZE = 1 << 14

Columns = Mapping[str, Any]
Batches = Iterator[pa.RecordBatch]


def valid_utf8_text() -> Column:
    """Return ``text`` with any bytes that are not UTF-8 replaced, as Arrow requires."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``TEXT_KEY`` and ``text`` of every row."""
    return docs.select(
        col("doc_id").cast("long"), _text_hash().alias("text_hash"), valid_utf8_text()
    )


def join_text_results(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Add the columns of ``findings``, which has at most one row per ``TEXT_KEY``, or nulls."""
    name = unique_column_prefix(docs)
    # Hashing before the join lets Spark leave the text out of the shuffle if nothing else needs it.
    hashed = docs.withColumn(f"{name}_hash", _text_hash())
    same_text = expr(f"doc_id <=> {name}.doc_id and {name}_hash = {name}.text_hash")
    joined = hashed.join(findings.select(F.struct("*").alias(name)), same_text, "left")
    return _flatten_struct(
        joined.drop(f"{name}_hash"), name, findings.drop(*TEXT_KEY).columns
    )


def with_computed_columns(
    docs: DataFrame,
    compute: Callable[..., Columns],
    schema: str | StructType,
    *others: Column,
) -> DataFrame:
    """Add the columns that ``compute`` returns for Arrow arrays of the texts and of ``others``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def in_chunks(texts: pa.Array, *more: pa.Array) -> pa.Array:
        parts = (
            compute(*(array[rows] for array in (texts, *more)))
            for rows in iter_chunk_slices(texts)
        )
        batches = [pa.RecordBatch.from_pydict(part, arrow_schema) for part in parts]
        return pa.concat_batches(batches).to_struct_array()

    in_chunks.__name__ = getattr(compute, "func", compute).__name__
    limit_arrow_batch_size(docs.sparkSession)
    name = unique_column_prefix(docs)
    result = arrow_udf(in_chunks, schema)(valid_utf8_text(), *others)
    return _flatten_struct(docs.withColumn(name, result), name, schema.names)


def map_chunks(
    rows: DataFrame, emit: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Return the rows that ``emit`` makes of each cache-sized chunk of rows with a ``text``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def in_chunks(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            yield pa.RecordBatch.from_pydict(emit(chunk), arrow_schema)

    in_chunks.__name__ = getattr(emit, "func", emit).__name__
    return map_batches(rows, in_chunks, schema)


def map_batches(
    rows: DataFrame, transform: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Transform each partition's Arrow batches, which are kept small."""
    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(transform, schema)


def iter_text_chunks(batches: Batches) -> Batches:
    """Cut batches with a ``text`` column into cache-sized ones."""
    return (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    )


def sum_over_texts(
    docs: DataFrame, add_to: Callable[[np.ndarray, pa.Array], None], zero: np.ndarray
) -> np.ndarray:
    """Let ``add_to(total, texts)`` add all texts to an array shaped like ``zero``.

    Each task keeps its own total. Those are summed slab by slab in two levels, so that only one
    array is collected.
    """
    shape, dtype = zero.shape, zero.dtype
    schema = "slab int, part binary"

    def task_totals(batches: Batches) -> Batches:
        total = np.zeros(shape, dtype)
        for chunk in iter_text_chunks(batches):
            add_to(total, chunk["text"])
        for start in range(0, total.size, _SLICE_SIZE):
            part = total.ravel()[start : start + _SLICE_SIZE]
            if part.any():
                yield _serialize_slice(start, part)

    def added(key: tuple, batches: Batches) -> Batches:
        parts = (part.as_py() for batch in batches for part in batch["part"])
        yield _serialize_slice(
            key[0].as_py(), sum(np.frombuffer(part, dtype) for part in parts)
        )

    lanes = isqrt(shuffle_partitions(docs.sparkSession))
    slabs = (
        map_batches(docs.select(valid_utf8_text()), task_totals, schema)
        .withColumn("lane", spark_partition_id() % lanes)
        .groupBy("slab", "lane")
        .applyInArrow(added, schema)
        .groupBy("slab")
        .applyInArrow(added, schema)
    )
    total = np.zeros(zero.size, dtype)
    for start, part in slabs.collect():
        total[start : start + _SLICE_SIZE] = np.frombuffer(part, dtype)
    return total.reshape(shape)


def unique_column_prefix(rows: DataFrame) -> str:
    """Return a name for passing columns with which none of the rows' own begins."""
    name = "_result"
    while any(column.lower().startswith(name) for column in rows.columns):
        name += "_"
    return name


def repeated(batch: pa.RecordBatch, names: Sequence[str], rows: np.ndarray) -> Columns:
    """Return the named columns at the given row numbers."""
    return {name: batch[name].take(rows) for name in names}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Unless the session has chosen a size, spare the executors Spark's 64 MB batches of text."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _text_hash() -> Column:
    return xxhash64("text")


def _flatten_struct(rows: DataFrame, struct: str, fields: Sequence[str]) -> DataFrame:
    return rows.withColumns({field: col(struct)[field] for field in fields}).drop(
        struct
    )


def _serialize_slice(start: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"slab": pa.array([start], pa.int32()), "part": [values.tobytes()]}
    )
