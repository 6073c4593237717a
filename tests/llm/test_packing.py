"""Test tokenization against the tokenizers library, and packing against brute force and bounds."""

import os
import zlib
from collections import Counter
from functools import cache
from itertools import product
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sessionbook.llm import packing_plan
from sessionbook.llm.packing import assemble_sequences, pack_pieces
from sessionbook.llm.packing_plan import (
    find_best_configurations,
    pack_best_fit_decreasing,
    plan_packing,
    solve_configuration_program,
)
from sessionbook.llm.settings import tokenize
from sessionbook.llm.tokens import BytePairs
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_in_order, random_text


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def covered(plan, capacity):
    return sum(
        count * np.bincount(sizes, minlength=capacity + 1)
        for sizes, count in plan.items()
    )


def test_token_ids_match_tokenizers_library(ids_of):
    rng = Random(0)
    encoding = BytePairs.from_file().encoding()
    fragments = [
        *"ab AB  \n\t\r'sldmt09².,é漢  \x85\x1ć\U0001f600",
        "'re",
        "<|endoftext|>",
    ]
    for _ in range(3_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 20)))
        assert encoding.encode(text, allowed_special="all") == ids_of(text)
    for text in (
        *("\n" * n + "a" + "\n" * n for n in range(254, 261)),
        " " * 1_100_000 + "a",
    ):
        assert encoding.encode(text) == ids_of(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BytePairs.from_file(tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("seed", range(10))
def test_knapsack_finds_highest_value_configuration(seed):
    rng = np.random.default_rng(seed)
    prices = rng.random(8) * np.arange(8)
    supply = np.append(0, rng.integers(0, 4, 7))
    candidates = np.array(list(product(*(range(count + 1) for count in supply))))
    best = np.bincount(find_best_configurations(prices, supply)[0], minlength=8)
    assert (best <= supply).all() and best @ np.arange(8) <= 7
    assert best @ prices == pytest.approx(
        (candidates[candidates @ np.arange(8) <= 7] @ prices).max()
    )


@pytest.mark.parametrize("pieces", [30, 3_000, 10**11])
def test_plan_covers_all_pieces_and_is_near_lower_bound(pieces):
    weights = np.append(0, np.arange(1, 129) * np.exp(-np.arange(128) / 20))
    histogram = np.random.default_rng(0).multinomial(pieces, weights / weights.sum())
    amounts, lower_bound = solve_configuration_program(histogram)
    assert (covered(amounts, 128) >= histogram * (1 - 1e-9)).all()
    assert lower_bound - 1e-3 <= amounts.total() <= 1.001 * lower_bound + 1
    plan = plan_packing(histogram)
    assert (covered(plan, 128) == histogram).all() and max(map(sum, plan)) <= 128
    assert plan.total() <= 1.002 * (histogram @ np.arange(129)) / 128 + 1


def test_linear_program_beats_best_fit_on_adversarial_input():
    histogram = np.bincount([51, 27, 26, 23, 23] * 6_000, minlength=101)
    assert pack_best_fit_decreasing(Counter(), histogram).total() == 11_000
    assert plan_packing(histogram).total() == 9_000


@pytest.mark.parametrize(
    ("counts", "optimum"),
    [
        ({600: 1_000, 340: 1_000}, 1_000),
        ({196: 10, 325: 70, 374: 50, 468: 30, 554: 90, 652: 70}, 160),
    ],
)
def test_solver_needs_price_updates_when_fullest_sequences_are_suboptimal(
    counts, optimum, monkeypatch
):
    histogram = np.bincount(list(Counter(counts).elements()), minlength=1_025)
    assert plan_packing(histogram).total() == optimum
    assert solve_configuration_program(histogram).amounts.total() == pytest.approx(
        optimum, abs=0.2
    )
    monkeypatch.setattr(packing_plan, "_PRICE_RATE", 0)
    assert solve_configuration_program(histogram).amounts.total() > 1.05 * optimum


def test_plans_with_few_lengths_are_near_lower_bound_and_no_worse_than_best_fit():
    rng, savings = np.random.default_rng(0), []
    for _ in range(30):
        histogram = np.zeros(1_025, int)
        lengths = rng.integers(150, 700, rng.integers(4, 12))
        histogram[lengths] = rng.integers(10, 1_000, len(lengths))
        plan = plan_packing(histogram)
        assert (covered(plan, 1_024) == histogram).all() and max(
            map(sum, plan)
        ) <= 1_024
        assert plan.total() < solve_configuration_program(histogram).lower_bound + 2
        savings.append(
            pack_best_fit_decreasing(Counter(), histogram).total() - plan.total()
        )
    assert 0 <= min(savings) < max(savings)


@pytest.mark.parametrize("seed", range(20))
def test_small_plans_match_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.choice(np.arange(15, 60), 5, False)
    counts = rng.integers(1, 6, 5)
    candidates = (
        np.array(config) for config in product(*(range(n + 1) for n in counts))
    )
    feasible = np.array(
        [config for config in candidates if 0 < config @ lengths <= 100]
    )

    @cache
    def min_sequences(*remaining):
        next_states = [
            state for state in (remaining - feasible).tolist() if min(state) >= 0
        ]
        return min((1 + min_sequences(*state) for state in next_states), default=0)

    histogram = np.bincount(np.repeat(lengths, counts), minlength=101)
    assert plan_packing(histogram).total() == min_sequences(*counts.tolist())


def test_sequences_are_contiguous_and_documents_round_trip(spark, ids_of):
    rng = Random(1)
    texts = [random_text(rng, rng.randint(1, 500)) for _ in range(60)]
    texts += [*EDGE_CASE_TEXTS, " a" * 1_023, " a" * 1_024, *["copy"] * 40]
    packed_df = pack_pieces(tokenize(documents(spark, enumerate(texts))), 1_024)

    restored = {}
    for row in sorted(packed_df.collect(), key=lambda row: row.piece):
        ids = restored.setdefault(row.doc_id, [])
        assert row.start == len(ids) and row.ids_crc32 == zlib.crc32(row.ids)
        assert row.length == len(row.ids) // 4 and (
            row.length == 1_024 or row.piece == 0
        )
        ids += np.frombuffer(row.ids, "<u4").tolist()
    assert restored == {doc_id: [*ids_of(text), 2] for doc_id, text in enumerate(texts)}

    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) <= sum(map(len, restored.values())) / 1_024 + 3
    for sequence in sequences:
        ends = np.cumsum([piece.length for piece in sequence.pieces]).tolist()
        assert [piece.offset for piece in sequence.pieces] == [0, *ends[:-1]]
        assert len(sequence.ids) == 4 * ends[-1] <= 4 * 1_024


def test_duplicate_rows_get_distinct_slots_and_oversized_pieces_are_rejected(spark):
    pieces_df = documents(spark, [(None, "four")] * 5).selectExpr(
        "*", "length(text) as length"
    )
    slots = collect_in_order(pack_pieces(pieces_df, 8), "sequence_id", "offset")
    assert len(set(slots)) == 5 and {sequence_id for sequence_id, _ in slots} == {
        0,
        1,
        2,
    }
    with pytest.raises(ValueError, match="5 pieces"):
        pack_pieces(pieces_df, 3)
