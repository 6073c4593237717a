"""Test substring deduplication against brute force, and check the sketch's false positive rate."""

from random import Random

import pytest

from sessionbook.llm.frames import select_keyed_texts
from sessionbook.llm.substring_dedup import (
    estimate_repeated_windows,
    find_anchors,
    remove_repeated_passages,
)
from sessionbook.sources.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_order,
    random_text,
    split,
    words,
)


def brute_force_substring_dedup(rows, width):
    def iter_windows(text):
        tokens = split(text)
        return enumerate(zip(*(tokens[shift:] for shift in range(width))))

    min_doc_ids = {}
    rows_with_ids = [row for row in rows if row[0] is not None]
    for doc_id, text in sorted(rows_with_ids, key=lambda row: -row[0]):
        min_doc_ids.update((window, doc_id) for _, window in iter_windows(text))
    for doc_id, text in rows:
        duplicate_starts = (
            i
            for i, window in iter_windows(text)
            if doc_id is not None and min_doc_ids[window] < doc_id
        )
        removed_positions = {
            i + shift for i in duplicate_starts for shift in range(width)
        }
        remaining_words = [
            word for i, word in enumerate(split(text)) if i not in removed_positions
        ]
        yield remaining_words, len(split(text)), len(removed_positions)


@pytest.mark.usefixtures("hostile_settings")
@pytest.mark.parametrize("width", [3, 50])
def test_passage_removal_matches_brute_force(spark, width):
    rng = Random(width)
    passage = words(rng, 4 * width)
    texts = [*EDGE_CASE_TEXTS, "same " * 20_000, "same " * width, "same " * (width - 1)]
    texts += [" ".join(words(rng, width + 5) * 2)]
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(3 * width)
            parts += passage[start : start + width + rng.randint(-1, 9)]
            parts += words(rng, rng.choice([0, 1, 30]))
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in parts)
        )
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    rows += [rows[-1], (None, texts[-2]), (rows[-3][0], texts[-3] + " more")]

    cleaned_df = remove_repeated_passages(documents(spark, rows), width)

    actual = collect_in_order(cleaned_df, "text", "n_words", "n_removed")
    assert [(split(text), *counts) for text, *counts in actual] == list(
        brute_force_substring_dedup(rows, width)
    )
    assert [row[0] for row in actual[: len(EDGE_CASE_TEXTS)]] == EDGE_CASE_TEXTS


@pytest.mark.usefixtures("hostile_settings")
def test_window_shared_by_all_documents_is_flagged_hot_and_kept_once(spark):
    rng = Random(0)
    passage = random_text(rng, 50)
    ids = rng.sample(range(1_000), 200)
    docs = documents(spark, ((n, f"own{n} {passage}") for n in ids)).repartition(24)
    with Scratch(spark) as scratch:
        candidates_df = estimate_repeated_windows(
            scratch.store(find_anchors(select_keyed_texts(docs), 50)), scratch
        )
        assert candidates_df.filter("array_contains(runs.hot, true)").count() == len(
            ids
        )
    removed_counts = collect_in_order(remove_repeated_passages(docs), "n_removed")
    assert removed_counts == [(0 if n == min(ids) else 50,) for n in ids]


def test_preserves_remaining_whitespace_and_reports_removed_spans(spark):
    docs = documents(spark, [(1, "a b c d"), (2, " x\ty\na b c d\nz  b c")])
    cleaned = collect_in_order(
        remove_repeated_passages(docs, 2), "text", "removed_spans"
    )
    assert cleaned == [("a b c d", []), (" x\ty\nz  ", [(2, 6), (7, 9)])]


def test_sketch_has_low_false_positive_rate(spark):
    rng = Random(0)
    docs = documents(spark, ((n, random_text(rng, 1_049)) for n in range(100)))
    with Scratch(spark) as scratch:
        candidates_df = estimate_repeated_windows(
            scratch.store(find_anchors(select_keyed_texts(docs), 50)), scratch
        )
        n_false_positives = sum(
            run["count"] for row in candidates_df.collect() for run in row.runs
        )
    assert n_false_positives < 0.02 * 100_000
