"""Test the source audit against a pure-Python reference, and the perfect hash it uses."""

import re
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from sessionbook.llm import divergence, perfect_hash, term_counts
from sessionbook.llm.divergence import audit_sources
from sessionbook.llm.perfect_hash import PerfectHash
from sessionbook.llm.term_counts import TERM_PATTERN, ShardSizes
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, words


def reference_audit(rows, top_terms):
    counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    results = []
    for lang, source, text in ((value or "" for value in row) for row in rows):
        terms = re.findall(TERM_PATTERN, text.encode().lower().decode())
        counts[lang, source].update(terms)
        doc_freqs[lang].update(set(terms))

    def smoothed_distribution(lang, term_freqs):
        vocabulary = [
            term for term, doc_freq in doc_freqs[lang].items() if doc_freq >= 3
        ]
        total = sum(term_freqs[term] + 1 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_freqs[term] + 1) // total for term in vocabulary
        }

    for (lang, source), term_freqs in counts.items():
        sources = {
            name: freqs
            for (source_lang, name), freqs in counts.items()
            if source_lang == lang
        }
        p, baseline = smoothed_distribution(lang, term_freqs), smoothed_distribution(
            lang, sum(sources.values(), Counter())
        )
        others = {
            name: smoothed_distribution(lang, freqs)
            for name, freqs in sources.items()
            if name != source
        }
        pair_scores = {
            name: sum((p[t] - q[t]) ** 2 // q[t] for t in p)
            for name, q in others.items()
        }
        term_scores = {
            t: (p[t] - q) ** 2 // q
            for t, q in baseline.items()
            if term_freqs[t] and p[t] > q
        }
        for part, scores, limit in (
            ("pair", pair_scores, None),
            ("term", term_scores, top_terms),
        ):
            items = sorted(scores, key=lambda item: (-scores[item], item.encode()))[
                :limit
            ]
            results += [
                (lang, source, part, item, scores[item], rank)
                for rank, item in enumerate(items, 1)
            ]
    return sorted(results)


def corpus():
    random = Random(0)
    vocabulary = [
        *words(random, 600),
        "ÉCOLE",
        "École",
        "漢字",
        "\U0001f600",
        "￮",
        "a_b",
        "x1y",
    ]
    weights = [1 / rank for rank in range(len(vocabulary), 0, -1)]
    rows = [
        (
            random.choice(["en", "en", "de", None, ""]),
            random.choice(["hot"] * 5 + [*"abcdefg", "É", None]),
            " ".join(random.choices(vocabulary, weights, k=random.randint(0, 60))),
        )
        for _ in range(400)
    ]
    rows += [
        ("odd", source, text) for source in "xyz" for text in EDGE_CASE_TEXTS
    ] + rows[:20]
    rows += [
        ("en", "mute", None),
        ("en", "long", "very long " * 300_000),
        ("solo", "a", "one"),
    ]
    return rows + [("rare", "a", "once once once"), ("rare", "b", "twice")]


@pytest.mark.usefixtures("hostile_settings")
@pytest.mark.parametrize(
    ("sizes", "block_sources"),
    [(ShardSizes(), 32), (ShardSizes(500, 3_000), 3), (ShardSizes(2_000, 0), 5)],
    ids=["all broadcast", "frequent terms broadcast", "nothing broadcast"],
)
def test_audit_matches_reference_and_respects_broadcast_limit(
    spark, monkeypatch, sizes, block_sources
):
    rows = corpus()
    original_collect = term_counts._collected
    broadcast_terms = []

    def collect_spy(shards):
        broadcast_terms.extend(term for row in shards.collect() for term in row.terms)
        return original_collect(shards)

    monkeypatch.setattr(term_counts, "_collected", collect_spy)
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    docs = docs.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "count", "term", "shard"], lit("mine"))
    )

    result = audit_sources(docs, top_terms=25, sizes=sizes, block_sources=block_sources)

    assert sorted(result.collect()) == reference_audit(rows, 25)
    broadcast_bytes = sum(len(term.encode()) + 12 for term in broadcast_terms)
    assert (
        min(sizes.max_broadcast_bytes, 1)
        <= broadcast_bytes
        <= sizes.max_broadcast_bytes
    )


def test_fixed_point_ratio_is_exact_for_large_counts(spark):
    count, total = 3 * 10**13 + 7, 10**15 + 3
    df = spark.createDataFrame([(count, total)], "times long, total long")
    ratio = df.select(divergence._fixed_point_ratio(col("times"), "total")).first()[0]
    assert ratio == 1 + 10**9 * count // total


@settings(deadline=None)
@given(st.sets(st.text(), min_size=1), st.sets(st.text()))
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(keys, other_keys):
    table = PerfectHash.build(pa.array(keys, pa.string()))
    assert table.slots(table.keys).tolist() == list(range(len(keys)))
    assert set(table.keys.to_pylist()) == keys
    assert set(table.slots(pa.array(other_keys - keys, pa.string())).tolist()) <= {-1}


def test_large_perfect_hash_is_independent_of_key_order():
    keys = [f"term{i}" for i in range(100_000)]
    forward, backward = (
        PerfectHash.build(pa.array(order)) for order in (keys, keys[::-1])
    )
    assert forward.keys == backward.keys
    assert sorted(forward.slots(pa.array(keys))) == list(range(len(keys)))


def test_perfect_hash_retries_with_new_seed_on_collision(monkeypatch):
    original_hashes = perfect_hash.string_hashes
    monkeypatch.setattr(
        perfect_hash,
        "string_hashes",
        lambda keys, seed: original_hashes(keys, seed) * seed,
    )
    table = PerfectHash.build(pa.array(["a", "b", "c"]))
    assert table.seed == 1 and table.slots(
        table.keys, original_hashes(table.keys)
    ).tolist() == [0, 1, 2]
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(pa.array(["a", "a"]))
