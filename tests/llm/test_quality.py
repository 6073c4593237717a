"""Test the quality rules at their thresholds, and check their physical plan."""

import re
from collections import Counter
from random import Random

from sessionbook.llm import queries
from sessionbook.llm.quality import QualityRule, check_quality
from sessionbook.llm.settings import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_order,
    random_text,
    split,
    words,
)


def test_counts_for_handwritten_texts(spark):
    eight_words = "a b c d e f g h"
    cases = {
        None: (0, 0, 0, 0, 0),
        " \n\n \n": (0, 0, 0, 0, 0),
        "#a b <\U0001f600>\n\nx\nx \nx\n\n": (5, 10, 3, 1, 0),
        f"{eight_words} x {eight_words} y": (18, 18, 0, 0, 16),
        f"{eight_words} i\n{eight_words} i": (18, 18, 0, 1, 18),
        "a " * 8: (8, 8, 0, 0, 0),
        "a " * 9: (9, 9, 0, 0, 9),
        "a b " * 50_000: (100_000, 100_000, 0, 0, 100_000),
    }
    checked_df = check_quality(documents(spark, [(None, text) for text in cases]))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert collect_in_order(checked_df, *count_columns) == list(cases.values())


def test_counts_for_random_texts_match_python_reference(spark):
    def reference_counts(text):
        tokens = split(text)
        lines = [line for line in (text or "").split("\n") if split(line)]
        ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
        ngram_counts = Counter(ngrams)
        covered = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
        chars = "".join(tokens)
        n_symbols = sum(char in "#*$%&|<>" for char in chars)
        return (
            len(tokens),
            len(chars),
            n_symbols,
            len(lines) - len(set(lines)),
            len(covered),
        )

    rng, fragments = Random(1), [*["a "] * 12, "b ", *"#é\U0001f600\n\n\r\xa0"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n)) for n in range(200)),
    ]
    checked_df = check_quality(documents(spark, enumerate(texts)))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert collect_in_order(checked_df, *count_columns) == list(
        map(reference_counts, texts)
    )


def test_each_rule_flags_only_its_target_defect(spark):
    rng = Random(0)

    def make_lines(pattern):
        return "\n".join(pattern.format(f"the {random_text(rng, 7)}") for _ in range(8))

    valid_text = make_lines("{}")
    cases = {
        valid_text: [],
        random_text(rng, 19): ["too_short"],
        f"{valid_text} {valid_text}".replace("\n", " "): ["repetitive"],
        f"{valid_text} {'x' * 900}": ["word_length"],
        make_lines("{}###"): ["symbols"],
        make_lines("1 2 3 4 {}"): ["letterless_words"],
        valid_text.upper(): ["capitals"],
        random_text(rng, 50): ["stop_words"],
        "\nagain\nand\n".join(words(rng, 20)): ["duplicate_lines"],
        make_lines("- {}"): ["bullet_lines"],
        make_lines("{}..."): ["ellipsis_lines"],
    }
    actual = collect_in_order(
        check_quality(documents(spark, enumerate(cases))), "failed_rules", "kept"
    )
    assert actual == [
        (failed_rules, not failed_rules) for failed_rules in cases.values()
    ]


def test_custom_rule_bounds_are_inclusive(spark):
    rules = [QualityRule("half", "n_symbols", "word_chars", at_least=50, at_most=50)]
    docs = documents(spark, enumerate(["#ab", "#a", "##a"]))
    assert collect_in_order(check_quality(docs, rules), "kept") == [
        (False,),
        (True,),
        (False,),
    ]


def test_results_match_labels_and_plan_has_no_shuffle_or_python_udf(
    spark, medium_folder, capsys
):
    checked_df = queries.quality_rules(spark, medium_folder)
    checked_df.where("kept").explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
    assert plan.count("regexp_extract_all(coalesce(text") <= 3

    labels = read_table(spark, medium_folder, "labels")
    labelled_df = checked_df.where("n_words >= 20").join(labels, "doc_id")
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.98
