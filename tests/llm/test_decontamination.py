"""Test contamination detection on injected quotes and paraphrases, and against brute force."""

from itertools import product
from random import Random

import pyarrow as pa
import pytest

from sessionbook.llm import queries
from sessionbook.llm.cells import ProbeConfig
from sessionbook.llm.decontamination import (
    BenchmarkItems,
    ContaminationCriteria,
    find_contamination,
)
from sessionbook.llm.latent import MAX_TERMS, lookup_term_ids
from sessionbook.plans.usage import Usage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_order,
    run_sql,
    words,
)

VOCABULARY = words(Random(0), 5_000)
BENCHMARK_SCHEMA = "item_id long, text string, answer string"


def random_phrase(random, count):
    """Sample words from a Zipf-like distribution to mimic natural language."""
    return [
        VOCABULARY[int(len(VOCABULARY) ** random.random()) - 1] for _ in range(count)
    ]


def replace_random_words(random, item, fraction):
    positions = set(random.sample(range(len(item)), round(fraction * len(item))))
    return [
        random.choice(VOCABULARY) if i in positions else word
        for i, word in enumerate(item)
    ]


def embed_in_random_text(random, item, max_prefix_words=90):
    return " ".join(
        random_phrase(random, random.randrange(max_prefix_words))
        + item
        + random_phrase(random, 30)
    )


@pytest.mark.parametrize("max_shard_bytes", [500_000, 35_000])
def test_retrieval_has_high_recall_against_all_pairs_check(spark, max_shard_bytes):
    random = Random(1)
    items = [random_phrase(random, random.randint(12, 70)) for _ in range(150)]
    edit_rates = [0, 0.1, 0.2, 0.3, 0.4, 1] * 25
    texts = [
        embed_in_random_text(random, replace_random_words(random, item, rate))
        for item, rate in zip(items, edit_rates)
    ]
    texts += [embed_in_random_text(random, items[0]) for _ in range(75)]
    rows = [(n, " ".join(item), None) for n, item in enumerate(items)]
    docs = documents(spark, enumerate(texts))
    benchmark = spark.createDataFrame(rows, BENCHMARK_SCHEMA)

    result = find_contamination(docs, benchmark, max_shard_bytes=max_shard_bytes)

    actual = {
        (row.doc_id, leak.item_id) for row in result.collect() for leak in row.leaks
    }
    checker = BenchmarkItems(benchmark.toArrow(), ContaminationCriteria())
    expected = set()
    for doc_id, text in enumerate(texts):
        term_ids, _ = lookup_term_ids(pa.array([text]), checker.vocabulary)
        expected |= {
            (doc_id, n)
            for n in range(len(items))
            if checker.check(n, term_ids, 0, len(term_ids))
        }
    assert (
        {(n, n) for n in range(0, 150, 6)} | {(n, 0) for n in range(150, 225)}
        <= actual
        <= expected
    )
    assert len(actual) >= 0.95 * len(expected) > 150


def test_loose_paraphrases_require_answer_and_edge_cases_are_not_flagged(spark):
    random = Random(2)
    question = words(random, 30)
    answer = ["forty", "two"]
    paraphrase = replace_random_words(random, question, 0.4)
    essay = words(random, 300)
    cases = [
        (
            embed_in_random_text(random, question, 60_000).upper().replace(" ", ", "),
            [(7, 1.0, False)],
        ),
        (embed_in_random_text(random, paraphrase + answer), [(7, 0.6, True)]),
        (embed_in_random_text(random, paraphrase), []),
        (embed_in_random_text(random, essay[100:130]), [(6, 0.1, False)]),
        (embed_in_random_text(random, question[::-1] + answer), []),
        ("much too short", []),
        *((text, []) for text in EDGE_CASE_TEXTS),
    ]
    item = (7, " ".join(question), " ".join(answer))
    rows = [item, item, (8, "much too short", None), (None, None, None), (9, "", "")]
    rows.append((6, " ".join(essay), None))
    docs = documents(
        spark, [(doc_id, text) for doc_id in (None, 1, 1) for text, _ in cases]
    )

    result = find_contamination(docs, spark.createDataFrame(rows, BENCHMARK_SCHEMA))

    assert [
        (
            contaminated,
            [(leak.item_id, leak.overlap, leak.answer_found) for leak in leaks],
        )
        for contaminated, leaks in collect_in_order(result, "contaminated", "leaks")
    ] == [(bool(leaks), leaks) for _, leaks in cases] * 3


def test_flags_verbatim_quotes_in_sample_corpus(spark, medium_folder):
    sql = "select doc_id from documents d, benchmark b where contains(d.text, b.text)"
    expected_ids = set(run_sql(medium_folder, sql)["doc_id"].to_pylist())
    flagged = (
        queries.benchmark_contamination(spark, medium_folder)
        .filter("contaminated")
        .collect()
    )
    assert expected_ids and expected_ids == {row.doc_id for row in flagged}


def test_detects_13_gram_overlap_at_any_offset(spark):
    random = Random(3)
    items = [words(random, count) for count in (32, 64, 96)]
    cases = [
        (
            embed_in_random_text(random, item[offset : offset + length]),
            [n] if length == 13 else [],
        )
        for n, item in enumerate(items)
        for length in (12, 13)
        for offset in range(len(item) - length + 1)
    ]
    spans = ((25, 38, [1]), (25, 32, []), (32, 38, []))
    cases += [
        (" ".join(items[1][start:end]), expected_ids)
        for start, end, expected_ids in spans
    ]
    rows = [(n, " ".join(item), None) for n, item in enumerate(items)]
    docs = documents(spark, enumerate(text for text, _ in cases))

    result = find_contamination(docs, spark.createDataFrame(rows, BENCHMARK_SCHEMA))

    actual = [
        [leak.item_id for leak in leaks]
        for (leaks,) in collect_in_order(result, "leaks")
    ]
    assert actual == [expected_ids for _, expected_ids in cases]


@pytest.mark.parametrize("n_long_items", [0, 2])
def test_short_items_require_exact_match_with_nearby_answer(
    spark, caplog, n_long_items
):
    random = Random(4)
    # These questions and answers are synthetic.
    question = "Which river runs through old Zarnow town?"
    filler = " ".join(random_phrase(random, 40))
    rows = [(1, question, "the Velm"), (2, "Gorp or blick?", "blick")]
    rows += [
        (3, "Zarnow lies north of Quell", None),
        (4, "far too short", None),
        (5, "?", "yes"),
    ]
    rows += [(10 + n, " ".join(words(random, 20)), None) for n in range(n_long_items)]
    cases = [
        (f"{filler} {question} It is the Velm. {filler}", [1]),
        (f"The Velm. {question.upper()}", [1]),
        (f"{question} {filler} {question} The Velm.", [1]),
        (question, []),
        (f"{question} {filler} the Velm", []),
        (f"{question.replace('old', 'new')} The Velm.", []),
        ("Gorp or blick? Blick.", [2]),
        ("Gorp or blick?", []),
        (f"{filler} Zarnow lies north of Quell.", [3]),
        ("far too short? yes", []),
        *((text, [item_id]) for item_id, text, _ in rows[5:]),
    ]
    docs = documents(spark, enumerate(text for text, _ in cases))

    result = find_contamination(docs, spark.createDataFrame(rows, BENCHMARK_SCHEMA))

    actual = [
        [leak.item_id for leak in leaks]
        for (leaks,) in collect_in_order(result, "leaks")
    ]
    assert actual == [expected_ids for _, expected_ids in cases]
    assert "2 benchmark items have too few words to be checked" in caplog.messages


def test_logs_skipped_items_when_benchmark_has_no_usable_items(spark, caplog):
    benchmark = spark.createDataFrame(
        [(1, None, None), (2, "one", None)], BENCHMARK_SCHEMA
    )
    result = find_contamination(documents(spark, [(1, "one")]), benchmark)
    assert collect_in_order(result, "contaminated") == [(False,)]
    assert "2 benchmark items have too few words to be checked" in caplog.messages


def test_leaks_agree_with_brute_force_sliding_window_search(spark):
    def lcs_length(item, window):
        row = [0] * (len(window) + 1)
        for word in item:
            prev_row, row = row, [0]
            for i, other in enumerate(window):
                row.append(
                    prev_row[i] + 1 if word == other else max(prev_row[i + 1], row[-1])
                )
        return row[-1]

    def is_leaked(item, tokens):
        def contains_ngram(ngram):
            return f" {' '.join(ngram)} " in f" {' '.join(tokens)} "

        min_overlap = (0.5 if contains_ngram(item[-4:]) else 0.7) * len(item)
        windows = (tokens[i : i + 3 * len(item) // 2] for i in range(len(tokens)))
        return any(contains_ngram(item[i : i + 13]) for i in range(len(item) - 12)) or (
            lcs_length(item, tokens) >= min_overlap
            and any(lcs_length(item, window) >= min_overlap for window in windows)
        )

    random = Random(5)
    items = [random_phrase(random, random.randint(12, 30)) for _ in range(20)]
    edit_rates = (0, 0.2, 0.35, 0.45, 0.7)
    texts = [
        embed_in_random_text(random, replace_random_words(random, item, rate), 20)
        for item in items
        for rate in edit_rates
    ]
    rows = [(n, " ".join(item), None) for n, item in enumerate(items)]
    docs = documents(spark, enumerate(texts))
    benchmark = spark.createDataFrame(rows, BENCHMARK_SCHEMA)

    result = find_contamination(docs, benchmark).collect()

    actual = {(row.doc_id, leak.item_id) for row in result for leak in row.leaks}
    pairs = product(enumerate(texts), enumerate(items))
    expected = {
        (doc_id, n)
        for (doc_id, text), (n, item) in pairs
        if is_leaked(item, text.split())
    }
    assert actual <= expected and len(actual) >= 0.95 * len(expected) >= 38


def test_index_finds_paraphrased_items_in_5mb_benchmark(spark):
    random = Random(6)
    vocabulary = words(Random(6), 80_000)

    def sample_words(count):
        return [
            vocabulary[int(len(vocabulary) ** random.random()) - 1]
            for _ in range(count)
        ]

    items = [sample_words(random.randint(15, 60)) for _ in range(24_000)]
    rows = [(n, " ".join(item), None) for n, item in enumerate(items)]
    assert sum(len(text) for _, text, _ in rows) > 5_000_000
    assert len({word for item in items for word in item}) > MAX_TERMS
    # Replace every fourth word so each item is still a leak but has no exact n-gram match.
    paraphrases = [
        [sample_words(1)[0] if i % 4 == 3 else word for i, word in enumerate(item)]
        for item in items[:400]
    ]
    texts = [
        " ".join(sample_words(random.randrange(90)) + item + sample_words(30))
        for item in paraphrases
    ]
    docs = documents(
        spark, enumerate(texts + [" ".join(sample_words(150)) for _ in range(100)])
    )

    result = find_contamination(
        docs, spark.createDataFrame(rows, BENCHMARK_SCHEMA)
    ).collect()

    actual = {(row.doc_id, leak.item_id) for row in result for leak in row.leaks}
    assert actual <= {(n, n) for n in range(400)} and len(actual) >= 0.9 * 400


def test_extra_shard_adds_one_scan_without_changing_results(spark, tmp_path):
    random, n_docs = Random(7), 20_000
    items = [random_phrase(random, 40) for _ in range(100)]
    texts = [
        embed_in_random_text(random, replace_random_words(random, item, n % 5 / 10))
        for n, item in enumerate(items)
    ]
    rows = [(n, " ".join(item), None) for n, item in enumerate(items)]
    documents(spark, enumerate(texts + [""] * (n_docs - 100))).write.parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    benchmark_bytes = sum(len(row[1]) for row in rows)

    def run(max_shard_bytes):
        benchmark = spark.createDataFrame(rows, BENCHMARK_SCHEMA)
        with Usage().measuring(spark) as usage:
            result = find_contamination(
                docs, benchmark, max_shard_bytes=max_shard_bytes
            )
        leaks = dict(result.filter("contaminated").select("doc_id", "leaks").collect())
        return usage.rows_read // n_docs, leaks

    (unsharded_scans, unsharded_leaks), (sharded_scans, sharded_leaks) = run(
        2 * benchmark_bytes
    ), run(3 * benchmark_bytes // 4)

    assert (unsharded_scans, sharded_scans) == (3, 4)
    assert sharded_leaks == unsharded_leaks and len(unsharded_leaks) >= 80


def test_finds_leaks_outside_nearest_index_cell(spark):
    random = Random(8)
    items = [random_phrase(random, random.randint(12, 30)) for _ in range(1_500)]
    texts = [
        embed_in_random_text(random, replace_random_words(random, item, 0.25))
        for item in items[:200]
    ]
    rows = [(n, " ".join(item), None) for n, item in enumerate(items)]
    docs = documents(spark, enumerate(texts))
    benchmark = spark.createDataFrame(rows, BENCHMARK_SCHEMA)
    multi_cell_config = ProbeConfig(homes=1, probes=1)
    single_cell_config = ProbeConfig()
    assert (
        multi_cell_config.n_cells(len(items)) > 40
        and single_cell_config.n_cells(len(items)) == 1
    )

    def find_leaks(probe_config):
        result = find_contamination(docs, benchmark, probing=probe_config).collect()
        return {
            (row.doc_id, leak.item_id, leak.overlap)
            for row in result
            for leak in row.leaks
        }

    expected = find_leaks(single_cell_config)
    assert find_leaks(multi_cell_config) == expected and len(expected) > 190
