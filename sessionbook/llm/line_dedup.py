"""Line deduplication: remove all but the first occurrence of maximal repeated runs of lines."""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from sessionbook.llm.frames import (
    TEXT_KEY,
    Columns,
    select_keyed_texts,
    with_computed_columns,
    join_text_results,
)
from sessionbook.llm.suffix_array import (
    build_suffix_array,
    find_longest_previous_factors,
)
from sessionbook.sources.scratch import Scratch, materialize_for_session


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = 50, min_lines: int = 1, frequent_from: int = 2
) -> DataFrame:
    """Remove from ``text`` every maximal run of lines that also starts earlier in the corpus.

    Occurrences are ordered by id and then line number, so the first occurrence of each line is
    kept. A run is removed if it has at least ``min_lines`` lines and ``min_chars`` characters,
    excluding each line's leading and trailing whitespace. Regardless of these limits, a line that
    occurs at least ``frequent_from`` times in the corpus is deduplicated unless it has no
    alphanumeric characters. By default only such formatting lines can remain duplicated; a higher
    value preserves short lines that repeat by chance.
    Lines are split on line feeds and compared by 128-bit fingerprint, without normalization.

    Adds ``n_lines`` (before removal), ``n_removed_lines`` and ``removed_runs``, whose ``start`` and
    ``end`` are line indices. A null text stays null and has zero lines; a text with every line
    removed becomes empty. Rows with the same id and text count as one document, different texts
    with the same id are ordered by hash, and rows with a null id are excluded from comparison.
    """
    with Scratch(docs.sparkSession) as scratch:
        lines = scratch.store(fingerprint_lines(docs))
        copies = find_longest_previous_factors(
            build_suffix_array(lines, scratch), scratch
        )
        # Alias the duplicate runs as "removed_runs" so the output column of that name replaces them.
        sorted_runs = sort_array(
            collect_list(struct("position", "length", "occurrences"))
        )
        runs_by_doc = materialize_for_session(
            copies.groupBy(*TEXT_KEY).agg(sorted_runs.alias("removed_runs"))
        )
    schema = """text string, n_lines long, n_removed_lines long,
                removed_runs array<struct<start int, end int>>"""
    remove_runs = partial(
        _remove_duplicate_line_runs, min_chars, min_lines, frequent_from
    )
    return with_computed_columns(
        join_text_results(docs, runs_by_doc), remove_runs, schema, col("removed_runs")
    )


def fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Return the position and fingerprint of each line in each distinct row with a non-null id."""
    fingerprints = transform(
        split("text", "\n"),
        lambda line: struct(
            xxhash64(line).alias("high"), xxhash64(lit(1), line).alias("low")
        ),
    )
    return (
        select_keyed_texts(docs)
        .filter("doc_id is not null")
        .select(*TEXT_KEY, fingerprints.alias("lines"))
        .dropDuplicates(TEXT_KEY)
        .select(*TEXT_KEY, posexplode("lines").alias("position", "line"))
        .select(*TEXT_KEY, "position", "line.*")
    )


def _remove_duplicate_line_runs(
    min_chars: int,
    min_lines: int,
    frequent_from: int,
    texts: pa.Array,
    copies: pa.Array,
) -> Columns:
    deduped_texts = texts.to_pylist()
    removed_runs = [[] for _ in range(len(texts))]
    for row, duplicates in enumerate(copies.to_pylist()):
        if not duplicates:
            continue
        lines, runs = deduped_texts[row].split("\n"), removed_runs[row]
        cumulative_chars = list(
            accumulate((len(line.strip()) for line in lines), initial=0)
        )
        for duplicate in duplicates:
            start, end = (
                duplicate["position"],
                duplicate["position"] + duplicate["length"],
            )
            if (
                end - start < min_lines
                or cumulative_chars[end] - cumulative_chars[start] < min_chars
            ):
                if duplicate["occurrences"] < frequent_from or not any(
                    map(str.isalnum, lines[start])
                ):
                    continue
                end = start + 1
            if runs and start <= runs[-1][1]:
                start, prev_end = runs.pop()
                end = max(end, prev_end)
            runs.append((start, end))
        for start, end in reversed(runs):
            del lines[start:end]
        deduped_texts[row] = "\n".join(lines)
    return {
        "text": deduped_texts,
        "n_lines": pc.count_substring(texts, "\n")
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
        + 1,
        "n_removed_lines": [
            sum(end - start for start, end in runs) for runs in removed_runs
        ],
        "removed_runs": removed_runs,
    }
