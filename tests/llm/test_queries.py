"""Test the queries against their reference SQL and on empty tables."""

from random import Random

import pytest

from sessionbook.llm import plain_sql, queries
from sessionbook.llm.__main__ import QUERIES, main
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, run_sql, write_corpus
from tests.support.compare import assert_same_rows

REFERENCE_SQL = {
    queries.warc_round_trip: plain_sql.ARCHIVED_PAGES,
    queries.near_duplicates: plain_sql.NEAR_DUPLICATE_GROUPS,
    queries.quality_rules: plain_sql.QUALITY_VERDICTS,
    queries.substring_dedup: plain_sql.WORDS_LEFT_AFTER_PASSAGE_REMOVAL,
    queries.vector_codes: plain_sql.PRODUCT_CODES,
    queries.source_divergence: plain_sql.SOURCE_DIVERGENCES,
}


@pytest.fixture(scope="module")
def sample_with_odd_rows(spark, medium_folder, tmp_path_factory):
    texts = list(enumerate([*EDGE_CASE_TEXTS, random_text(Random(0), 60)] * 2, -30))
    tables = ("documents", "pages", "embeddings")
    docs, pages, vectors = (
        run_sql(medium_folder, f"from {t}").to_pylist() for t in tables
    )
    edge_case_vectors = [
        None,
        *([0.5] * 63 + [x] for x in (None, float("nan"), -float("inf"), 1, 1)),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=docs + [{"doc_id": n, "text": text} for n, text in texts],
        pages=pages + [{"page_id": n, "html": text} for n, text in texts],
        embeddings=vectors
        + [{"vec_id": n, "embedding": v} for n, v in enumerate(edge_case_vectors, -9)],
    )


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_with_odd_rows, query):
    expected = run_sql(sample_with_odd_rows, REFERENCE_SQL[query])
    assert_same_rows(query(spark, sample_with_odd_rows), expected)


@pytest.mark.parametrize("query", QUERIES.values())
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_cli_writes_result_as_parquet(spark, tmp_path):
    folder = write_corpus(
        tmp_path, documents=[{"doc_id": 1, "text": "All rights reserved."}]
    )
    main(["license_scan", folder, str(tmp_path / "saved")])
    assert spark.read.parquet(str(tmp_path / "saved")).first().category == "restricted"
