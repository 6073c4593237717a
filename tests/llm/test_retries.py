"""Test that operators that write or number rows return the same result after task retries."""

from collections import Counter
from random import Random

import pytest
from pyspark import TaskContext

from sessionbook.llm import warc
from sessionbook.llm.line_dedup import remove_repeated_lines
from sessionbook.llm.near_dedup import find_near_duplicates
from sessionbook.llm.packing import pack_pieces
from sessionbook.llm.settings import tokenize
from sessionbook.llm.simhash import find_simhash_duplicates
from sessionbook.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import documents, random_text


@pytest.fixture
def docs(spark):
    rng = Random(0)
    texts = [random_text(rng, 60) for _ in range(12)] * 3
    return (
        documents(spark, enumerate(texts))
        .select("doc_id", "text")
        .repartition(3, "doc_id")
    )


def fail_first_attempt(df):
    """Make each task that reads `df` fail on its first attempt, after yielding all its rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("stopped by the test")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def packed(docs):
    return pack_pieces(tokenize(docs), 1_024)


@pytest.mark.parametrize(
    "operator",
    [
        remove_repeated_lines,
        remove_repeated_passages,
        find_near_duplicates,
        find_simhash_duplicates,
        packed,
    ],
)
def test_task_retries_do_not_change_results(docs, operator):
    actual, expected = (
        operator(df).collect() for df in (fail_first_attempt(docs), docs)
    )
    assert len(actual) == 36 and sorted(actual) == sorted(expected)


def test_task_failure_after_write_does_not_duplicate_records(
    spark, docs, tmp_path, monkeypatch
):
    original_write_file = warc._write_file

    def write_and_fail_once(*args):
        name = original_write_file(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("stopped by the test")
        return name

    monkeypatch.setattr(warc, "_write_file", write_and_fail_once)
    pages = docs.selectExpr(
        "doc_id as page_id", "'http://example.com' as url", "text as html"
    )

    warc.write_pages(pages, str(tmp_path))

    assert list(tmp_path.glob("_*.warc.gz"))
    id_counts = Counter(
        row.page_id for row in warc.read_pages(spark, str(tmp_path)).collect()
    )
    assert id_counts == Counter(range(36))
