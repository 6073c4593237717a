"""Threshold-based text quality rules, compiled into one projection of built-in Spark functions."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sessionbook.llm.words import WORD_PATTERN


class QualityRule(NamedTuple):
    """Thresholds on a text statistic, either absolute or as a percentage of the statistic ``per``.

    The rule is skipped for texts with fewer than ``min_words`` words, which are too short to assess.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    min_words: int = 0


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=20),
    QualityRule("repetitive", "n_repeat_words", "n_words", at_most=30),
)

RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", at_least=300, at_most=1200),
    QualityRule("symbols", "n_symbols", "n_words", at_most=10),
    QualityRule("letterless_words", "n_letter_words", "n_words", at_least=70),
    QualityRule("capitals", "n_capitals", "word_chars", at_most=50),
    QualityRule("stop_words", "n_stop_words", "n_words", at_least=6, min_words=50),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", at_most=50),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=90),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=30),
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this are from
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par sur au avec
    el y los del se las por con no una su para es al lo
""".split()

REPEAT_WINDOW = 8
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_PATTERN = r"^[ \t]*+[-*•‣◦]"
_ELLIPSIS_PATTERN = r"(\.\.\.|…)[ \t\r]*+$"


def check_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add text statistics, the ``failed_rules`` names, and ``kept`` (true if no rule failed).

    Rules can reference these statistics:

    - ``n_words``, ``word_chars`` (code points in words), ``n_letter_words`` and ``n_stop_words``;
    - ``n_symbols`` (characters in ``#*$%&|<>``) and ``n_capitals``;
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text;
    - ``n_lines`` (lines containing a word), and among those ``n_dup_lines`` (duplicates of an
      earlier line), ``n_bullet_lines`` and ``n_ellipsis_lines``.

    Rows are evaluated independently, without a shuffle, so ids and duplicate rows have no effect.
    All statistics are zero for null or empty text. Thresholds are inclusive.
    """

    def apply_rules(stats: Column) -> Column:
        violations = [when(_violates_rule(rule, stats), rule.name) for rule in rules]
        failed_rules = array_compact(array(*violations).cast("array<string>"))
        return stats.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    text = coalesce(col("text").cast("string"), lit(""))
    # Use a generator so predicate pushdown cannot duplicate the expression into downstream filters.
    quality_cols = inline(
        array(_let(_compute_text_stats(text, stop_words), apply_rules))
    )
    added_names = docs.select(quality_cols).columns
    return docs.select(docs.drop(*added_names)["*"], quality_cols)


def spellings(words: Sequence[str]) -> list[str]:
    """Return each word's lowercase, capitalised and uppercase forms, to avoid lowercasing texts."""
    case_funcs = (str.lower, str.capitalize, str.upper)
    return sorted({to_case(word) for word in words for to_case in case_funcs})


def _violates_rule(rule: QualityRule, stats: Column) -> Column:
    numerator = 100 * stats[rule.count]
    denominator = stats[rule.per] if rule.per else 100
    below_min = (
        lit(False) if rule.at_least is None else numerator < rule.at_least * denominator
    )
    above_max = (
        lit(False) if rule.at_most is None else numerator > rule.at_most * denominator
    )
    return (stats["n_words"] >= rule.min_words) & (below_min | above_max)


def _compute_text_stats(text: Column, stop_words: Sequence[str]) -> Column:
    def build_stats(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        stats = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_letter_words": _count_matching(words, _has_letter),
            "n_stop_words": _count_matching(
                words, lambda word: word.isin(spellings(stop_words))
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_bullet_lines": _count_matching(
                lines, lambda line: line.rlike(_BULLET_PATTERN)
            ),
            "n_ellipsis_lines": _count_matching(
                lines, lambda line: line.rlike(_ELLIPSIS_PATTERN)
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(struct(words.alias("words"), lines.alias("lines")), build_stats)


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Hashes are only used to skip texts with no repeats."""
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def hash_ngrams(word_hashes: Column) -> Column:
        return transform(
            starts,
            lambda start: xxhash64(
                *(word_hashes[start + i] for i in range(REPEAT_WINDOW))
            ),
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            neighbours = (get(sorted_ngrams, i + offset)["words"] for offset in (-1, 1))
            return ngram["words"].isin(*neighbours)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(positions: Column) -> Column:
        ngram_size = lit(REPEAT_WINDOW)
        increments = transform(
            positions, lambda start, i: least(start - get(positions, i - 1), ngram_size)
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def build_ngram(start: Column) -> Column:
        ngram_text = array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return struct(ngram_text.alias("words"), start.alias("start"))

    ngram_hashes = _let(transform(words, lambda word: xxhash64(word)), hash_ngrams)
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(ngram_hashes)) > size(words) - REPEAT_WINDOW, 0)
        .otherwise(
            _let(
                _let(sort_array(transform(starts, build_ngram)), find_repeat_starts),
                count_covered,
            )
        )
    )


def _has_letter(word: Column) -> Column:
    """Check for a letter. Most words short-circuit on the first byte, far cheaper than the regex."""
    return word.between("a", "z") | word.rlike(r"\p{L}")


def _count_matching(values: Column, predicate: Callable[[Column], Column]) -> Column:
    return size(F.filter(values, predicate))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; Spark does no subexpression elimination in lambdas."""
    return transform(array(value), body)[0]
