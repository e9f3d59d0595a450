"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.llm.test_packing import count_gapless_sequences, expected_pieces
from tests.support import assert_rows_equal, save_table
from tierwise.runtime.workspace import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {n: generate_text(n, 120) for n in range(100, 140)}
    passage = " ".join(clean_texts[102].split()[:60])
    dirty_texts = {
        200: f"Sign in\n{clean_texts[100]}\nAll rights reserved.",
        201: apply_random_edits(clean_texts[101], 1, 2),
        202: f"{generate_text(202, 60)} {passage}",
        203: passage,
        204: " | ".join(generate_text(204, 80).split()),
    }
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        *clean_texts.items(),
        *dirty_texts.items(),
        (103, clean_texts[103]),
    ]
    texts.append((None, generate_text("no id", 60)))
    rows = [
        (n, text, None, "a" if n in (100, 101) else None, None) for n, text in texts
    ]
    docs = documents(spark, rows, SCHEMA).withColumnsRenamed(
        {"key": "kept", "row": "epoch"}
    )

    columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, ""))
        results.append(docs.collect())
    cleaned, doc_deduped, passage_deduped, mixed, packed = results

    null_id_texts = {None: generate_text("no id", 60)}
    del dirty_texts[204]
    assert dict(
        row[:2] for row in cleaned
    ) == clean_texts | null_id_texts | dirty_texts | {200: clean_texts[100]}
    assert Counter(row.doc_id for row in doc_deduped) == Counter(
        [*clean_texts, 202, 203, None]
    )
    assert dict(row[:2] for row in passage_deduped) == clean_texts | null_id_texts | {
        202: generate_text(202, 60) + " "
    }
    copy_counts = Counter(row.doc_id for row in mixed)
    assert (copy_counts.pop(100), copy_counts.pop(101), set(copy_counts.values())) == (
        3,
        3,
        {1},
    )
    assert len(copy_counts) < len(passage_deduped) - 2
    assert all(row[4:] == (len(row.text), *["extra"] * (len(row) - 5)) for row in mixed)
    assert_rows_equal(
        [row[:5] for row in packed], expected_pieces([row[:2] for row in mixed], 4096)
    )
    assert count_gapless_sequences(packed, 4096) < len(packed) / 3


def test_empty_input_produces_no_pieces(spark, tmp_path):
    save_table(tmp_path, "documents", SCHEMA, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
