"""Pipeline that turns raw documents into packed training sequences.

Every stage takes a Spark session, the output of the previous stage, and the directory of the corpus
tables. All but the last return only the columns of ``documents``. Handling of nulls, ties and
duplicate rows is documented on each stage's operator, or else below.

Line deduplication removes exactly the text that a near duplicate shares with its original, and can
fragment a quotation. The two stages after it therefore check both the remaining text and the
original text of each document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, length, octet_length, when, xxhash64

from sessionbook.llm.decontamination import find_contamination
from sessionbook.llm.line_dedup import remove_repeated_lines
from sessionbook.llm.near_dedup import drop_near_duplicates
from sessionbook.llm.packing import pack_pieces
from sessionbook.llm.settings import (
    DOCUMENT_COLUMNS,
    SEQUENCE_TOKENS,
    judge_toxicity,
    read_table,
    tokenize,
)
from sessionbook.llm.words import WORD_PATTERN
from sessionbook.operators.joins import join_on
from sessionbook.sources.scratch import Scratch, materialize_for_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier chain rejects."""
    return judge_toxicity(docs, sf_dir).filter("kept").select(*DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line sequences, and drop documents that lose all words."""
    has_removed_lines = col("n_removed_lines") > 0
    return (
        remove_repeated_lines(docs)
        .filter(~has_removed_lines | col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars", when(has_removed_lines, length("text")).otherwise(col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    with Scratch(spark) as scratch:
        originals = scratch.store(_load_original_texts(docs, sf_dir))
        return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), versions=originals)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that quote or paraphrase a benchmark item."""
    # Rows with the same doc_id are dropped together; a null doc_id falls back to a hash of the text.
    fallback_key = when(isnull("doc_id"), xxhash64("text")).alias("nameless")
    with Scratch(spark) as scratch:
        versions = docs.select("doc_id", "text").union(
            scratch.store(_load_original_texts(docs, sf_dir))
        )
        checked = find_contamination(versions, read_table(spark, sf_dir, "benchmark"))
        contaminated = materialize_for_session(
            checked.filter("contaminated").select("doc_id", fallback_key).distinct()
        )
    keyed_docs = docs.select(*DOCUMENT_COLUMNS, fallback_key)
    return join_on(keyed_docs, contaminated, contaminated.columns, "left_anti").drop(
        "nameless"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a packed sequence."""
    return pack_pieces(tokenize(docs), SEQUENCE_TOKENS)


def _load_original_texts(docs: DataFrame, folder: str) -> DataFrame:
    """Return ``doc_id`` and the original ``text`` of the documents that have been shortened."""
    text_bytes = octet_length("text")
    current_sizes = docs.groupBy("doc_id").agg(F.max(text_bytes).alias("bytes_left"))
    raw_docs = read_table(docs.sparkSession, folder, "documents")
    return (
        raw_docs.join(current_sizes, "doc_id")
        .filter(text_bytes > col("bytes_left"))
        .select("doc_id", "text")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize_for_session(final_stage(spark, docs, sf_dir))
