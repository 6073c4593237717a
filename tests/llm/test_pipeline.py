"""Test the pipeline end to end with one injected case per stage. The toxic words are made up."""

from random import Random

import corpus_pipeline
from sessionbook.llm.settings import DOCUMENT_COLUMNS
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    random_text,
    write_corpus,
)


def test_each_stage_drops_expected_documents_and_remainder_is_packed(
    spark, tmp_path, monkeypatch
):
    rng = Random(0)
    question = random_text(rng, 25)
    unique_line = random_text(Random(9), 40)
    texts = {n: random_text(rng, 80) for n in range(60)}
    texts |= {100 + n: f"{random_text(rng, 40)} zorks vrutz" for n in range(12)}
    texts |= {
        200: texts[1],
        201: f"{unique_line}\n{texts[2]}",
        301: f"Its own line.\n{texts[4]}",
    }
    texts |= {300: f"{texts[3]} more", 400: f"{random_text(rng, 50)} {question}"}
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 500))
    rows = [*texts.items(), (5, texts[5]), (None, "no id"), (None, question)]
    folder = write_corpus(
        tmp_path,
        documents=[{"doc_id": n, "text": text, "n_chars": -1} for n, text in rows],
        labels=[
            {"doc_id": n, "quality": 1, "toxic": int(n >= 100)} for n in range(20, 110)
        ],
        benchmark=[{"item_id": 1, "text": question}],
    )
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run_with_conflicting_columns(spark, docs, folder):
            assert docs.columns == list(DOCUMENT_COLUMNS)
            stage_inputs[name] = {row.doc_id: row for row in docs.collect()}
            return stage(
                spark,
                docs.selectExpr("*", *(f"0 as {c}" for c in CONFLICTING_COLUMNS)),
                folder,
            )

        return name, run_with_conflicting_columns

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )

    packed = corpus_pipeline.run(spark, folder).filter("piece = 0").collect()

    snapshots = list(stage_inputs.values())
    dropped = [
        before.keys() - after.keys() for before, after in zip(snapshots, snapshots[1:])
    ]
    assert dropped == [set(range(100, 112)), {200}, {300, 301}, {400}]
    assert (snapshots[-1][201].text, snapshots[-1][201].n_chars) == (
        unique_line,
        len(unique_line),
    )
    assert (
        len(packed) == len(snapshots[-1])
        and {row.doc_id for row in packed} == snapshots[-1].keys()
    )


def test_line_dedup_does_not_mask_near_duplicates_or_contamination(spark, tmp_path):
    rng = Random(1)
    lines = [random_text(rng, 30) for _ in range(20)]
    item_lines = [random_text(rng, 9) for _ in range(3)]
    texts = {
        1: lines,
        2: [f"{line} edited" if n % 3 == 0 else line for n, line in enumerate(lines)],
        3: [random_text(rng, 40), item_lines[0]],
        4: [random_text(rng, 40), item_lines[1]],
        5: [random_text(rng, 40), *item_lines],
        6: [*lines[:5], random_text(rng, 300)],
    }
    folder = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": n, "text": "\n".join(parts)} for n, parts in texts.items()
        ],
        benchmark=[{"item_id": 1, "text": " ".join(item_lines)}],
    )
    assert {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()} == {
        1,
        3,
        4,
        6,
    }


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
