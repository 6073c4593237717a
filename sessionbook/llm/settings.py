"""Corpus table schemas and production settings shared by the queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from sessionbook.llm.tokens import BytePairs, tokenize_into_pieces
from sessionbook.llm.toxicity import score_toxicity, train_chain

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string, answer string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SEQUENCE_TOKENS = 1_024
EOD_TOKEN_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema; missing columns are null and extra ones are ignored."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def judge_toxicity(docs: DataFrame, folder: str) -> DataFrame:
    """Score documents with a classifier chain (junk, then toxic) trained on the folder's labels.

    Documents are rejected only for toxicity. Junk, the negation of the quality label, is an input
    to the toxicity classifier.
    """
    train_docs, labels = (
        read_table(docs.sparkSession, folder, t) for t in ("documents", "labels")
    )
    chain = train_chain(
        train_docs, labels.withColumn("junk", col("quality") == 0), ["junk", "toxic"]
    )
    return score_toxicity(docs, chain, rejected_for=["toxic"])


def tokenize(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize documents into pieces and add an ``ids_crc32`` checksum of each piece's token ids."""
    vocabulary = BytePairs.from_file(tokenizer_path)
    pieces = tokenize_into_pieces(docs, vocabulary, SEQUENCE_TOKENS, EOD_TOKEN_ID)
    return pieces.withColumn("ids_crc32", crc32("ids"))
