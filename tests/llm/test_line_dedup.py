"""Test the suffix array and line deduplication against brute-force references."""

from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import takewhile
from os.path import commonprefix
from random import Random

import pytest

from sessionbook.llm import queries, suffix_array
from sessionbook.llm.line_dedup import fingerprint_lines, remove_repeated_lines
from sessionbook.sources.scratch import Scratch
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_in_order, run_sql

LONG = "A made-up footer that is long enough to count on its own."
OTHER_LONG = "y" * 50


@pytest.mark.usefixtures("hostile_settings")
def test_suffix_ranks_and_longest_previous_factors_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_array, "_MIN_HOT_GROUP", 30)
    random = Random(0)
    texts = [
        random.choices(["a", "a", "b", "c", "", f"once {n}"], k=n % 14 + 1)
        for n in range(45)
    ]
    texts += [["a"] * 15, texts[13], texts[12][3:] + texts[11]]
    with Scratch(spark) as scratch:
        symbols = fingerprint_lines(documents(spark, enumerate(map("\n".join, texts))))
        array = suffix_array.build_suffix_array(scratch.store(symbols), scratch)
        ranks = {
            (row.doc_id, row.position): row["rank"] for row in array.suffixes.collect()
        }
        factors = suffix_array.find_longest_previous_factors(
            array, scratch, block_bits=3
        ).collect()

    counts = Counter(line for lines in texts for line in lines)
    line_ranks = {texts[doc_id][pos]: rank for (doc_id, pos), rank in ranks.items()}
    suffixes = {
        (doc_id, pos): [
            line_ranks[line]
            for line in takewhile(lambda line: counts[line] > 1, lines[pos:])
        ]
        for doc_id, lines in enumerate(texts)
        for pos in range(len(lines))
        if counts[lines[pos]] > 1
    }
    sorted_suffixes = sorted(suffixes.values())
    assert ranks == {
        key: bisect_left(sorted_suffixes, suffix) for key, suffix in suffixes.items()
    }
    expected_lengths = {
        key: max(
            len(commonprefix([suffix, suffixes[other_key]])) * (other_key < key)
            for other_key in suffixes
        )
        for key, suffix in suffixes.items()
    }
    actual_lengths = {(row.doc_id, row.position): row.length for row in factors}
    assert actual_lengths == {
        key: length for key, length in expected_lengths.items() if length
    }


def test_removes_duplicate_runs_of_min_length_and_preserves_edge_cases(spark):
    block = "the first half of a repeated block\nand the second half of it"
    cases = [
        (1, f"Hello.\n{LONG}\nBye.\n{block}", None),
        (2, f"Mine.\n{LONG}\nBye.\nMine too.\nHello.", "Mine.\nMine too.\nHello."),
        (
            3,
            f"{block}\nEnd.\nand the second half of it",
            "End.\nand the second half of it",
        ),
        (4, LONG, ""),
        (4, LONG, ""),
        (5, f"{OTHER_LONG}\n{OTHER_LONG}\n{OTHER_LONG}", OTHER_LONG),
        (6, "z" * 49, None),
        (7, "z" * 49, None),
        (8, "w" * 60, None),
        (8, "w" * 60, None),
        (None, LONG, None),
        *((20 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    deduplicated = remove_repeated_lines(docs, frequent_from=10)
    rows = collect_in_order(
        deduplicated, "text", "n_lines", "n_removed_lines", "removed_runs"
    )
    assert [row[0] for row in rows] == [
        text if expected is None else expected for _, text, expected in cases
    ]
    assert rows[1][1:] == (5, 2, [(1, 3)])
    assert rows[11][1:] == (0, 0, [])


def test_removes_duplicates_of_frequent_lines_regardless_of_length(spark):
    footer = "Follow us for made-up stories."
    block = f"{LONG}\nShare\nBye."
    cases = [(f"{footer}\nRare.\nFirst.\n{block}", None)]
    for n in range(12):
        body = f"Own {n}.\n\n}}\nMore {n}."
        cases.append((f"{body}\n{footer}\nEnd {n}.\nShare", f"{body}\nEnd {n}."))
    cases += [(f"{footer}\nRare.", "Rare."), (f"{block}\nMine.", "Mine.")]
    cases += [(f"Nine {n}.\nSeen nine times.", None) for n in range(9)]
    cases += [
        (f"Ten {n}.\nSeen ten times.", f"Ten {n}." if n else None) for n in range(10)
    ]
    docs = documents(spark, enumerate(text for text, _ in cases))
    deduplicated = remove_repeated_lines(docs, frequent_from=10)
    assert collect_in_order(deduplicated, "text") == [
        (expected or text,) for text, expected in cases
    ]


def test_line_dedup_matches_brute_force_on_sample_corpus(spark, medium_folder):
    docs = run_sql(
        medium_folder, "select doc_id, text from documents order by doc_id"
    ).to_pylist()
    seen_suffixes, expected = defaultdict(list), {}
    for doc in docs:
        lines, removed = doc["text"].split("\n"), set()
        for pos, line in enumerate(lines):
            run = max(
                (commonprefix([lines[pos:], suffix]) for suffix in seen_suffixes[line]),
                default=[],
            )
            if sum(len(run_line.strip()) for run_line in run) >= 50:
                removed.update(range(pos, pos + len(run)))
            elif run and any(map(str.isalnum, line)):
                removed.add(pos)
            seen_suffixes[line].append(lines[pos:])
        expected[doc["doc_id"]] = [
            line for pos, line in enumerate(lines) if pos not in removed
        ]

    actual = dict(
        queries.line_dedup(spark, medium_folder).select("doc_id", "text").collect()
    )

    assert actual == {doc_id: "\n".join(lines) for doc_id, lines in expected.items()}
    remaining_lines = [
        line
        for lines in expected.values()
        for line in lines
        if any(map(str.isalnum, line))
    ]
    assert len(set(remaining_lines)) == len(remaining_lines)
