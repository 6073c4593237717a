"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The folder contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    sha2,
)

from sessionbook.llm.decontamination import find_contamination
from sessionbook.llm.divergence import audit_sources
from sessionbook.llm.language import identify_language, train_language_model
from sessionbook.llm.licenses import scan_licenses
from sessionbook.llm.line_dedup import remove_repeated_lines
from sessionbook.llm.near_dedup import find_near_duplicates
from sessionbook.llm.packing import pack_pieces
from sessionbook.llm.quality import BASE_RULES, check_quality
from sessionbook.llm.settings import (
    SEQUENCE_TOKENS,
    judge_toxicity,
    read_table,
    tokenize,
)
from sessionbook.llm.simhash import find_simhash_duplicates
from sessionbook.llm.substring_dedup import remove_repeated_passages
from sessionbook.llm.vector_codes import encode_vectors, train_codebooks
from sessionbook.llm.warc import read_pages, write_pages
from sessionbook.llm.words import WORD_PATTERN
from sessionbook.operators.joins import small_lookup_join
from sessionbook.sources.files import ManagedFolder
from sessionbook.sources.scratch import materialize_for_session, get_shared_folder


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document."""
    deduped = remove_repeated_lines(read_table(spark, folder, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_removed_lines", "removed_runs", "text"
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on two thirds and holding out the rest."""
    fold = crc32(col("doc_id").cast("string")) % 3
    docs = read_table(spark, folder, "documents")
    predictions = identify_language(docs, train_language_model(docs.filter(fold != 1)))
    held_out = fold.eqNullSafe(1).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "accepted")


def warc_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC with payload deduplication, and read back the record metadata."""
    if output is None:
        archive = ManagedFolder(spark, get_shared_folder(spark), "archive")
        archive.remove_on_exit()
        output = archive.uri
    write_pages(read_table(spark, folder, "pages"), output)
    return read_pages(spark, output).drop("payload")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    clustered = find_near_duplicates(read_table(spark, folder, "documents"))
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities, and whether it is kept."""
    scored = judge_toxicity(read_table(spark, folder, "documents"), folder)
    return scored.select("doc_id", "toxic_score", "kept", "junk_score")


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in a training sequence and its token id checksum."""
    pieces = tokenize(read_table(spark, folder, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses named or quoted in each document."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    return scanned.select("doc_id", "license", "category", "coverage", "matches")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and its failed quality rules."""
    base_rules = lit([rule.name for rule in BASE_RULES])
    return check_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and the kept words' digest."""
    kept_words = regexp_extract_all(coalesce("text", lit("")), lit(WORD_PATTERN), 0)
    digest = sha2(array_join(kept_words, " "), 256).alias("kept_sha256")
    deduped = remove_repeated_passages(read_table(spark, folder, "documents"))
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that quote or paraphrase benchmark items, and list the matching items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select("doc_id", "contaminated", "leaks")


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    clustered = find_simhash_duplicates(read_table(spark, folder, "documents"))
    return clustered.select("doc_id", fingerprint, "component_id", "kept")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's 16-byte code and quantization error, and its label's total error."""
    vectors = read_table(spark, folder, "embeddings")
    codebooks = train_codebooks(vectors)
    encoded = materialize_for_session(
        encode_vectors(vectors, codebooks).drop("embedding")
    ).filter("code is not null")
    label_errors = encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return small_lookup_join(encoded, label_errors, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the term distribution divergence between sources, and their overrepresented terms."""
    return audit_sources(read_table(spark, folder, "documents"))
