"""Tests for line-level quality rules, base metrics and document filtering."""

from tests.llm import brute_force
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
)
from tests.support import evaluate_on_texts, assert_rows_equal, read_table_rows
from tierwise.llm import queries
from tierwise.llm.quality import assess_quality, first_failed_rule

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_line_rules_flag_violations_and_accept_prose(spark):
    expected = {
        "The ferry leaves at noon.": None,
        'She asked: "Really?!"': None,
        "It works. Write to someone@example.test": None,
        "In the shell, a | passes one command's output on to the next.": None,
        "今日は晴れです。": None,
        " \t": None,
        f"{generate_text(0, 40)} The privacy policy was debated.": None,
        "Home | News | Sport | About us.": "navigation",
        "Shop > Garden > Tools": "navigation",
        "Read more...\r": "navigation",
        "All rights reserved.": "boilerplate",
        "This site uses cookies.": "boilerplate",
        "a heading without an end": "punctuation",
        "BUY!! NOW!! CHEAP$$$ deals.": "punctuation",
    }
    assert (
        dict(zip(expected, evaluate_on_texts(spark, first_failed_rule, expected)))
        == expected
    )


def test_filters_lines_then_rejects_heavily_filtered_documents(spark):
    body = generate_text(1, 60)
    menu = " | ".join(generate_text(2, 40).split())
    texts = [
        body,
        f"Home\n{body}\n\nAll rights reserved.",
        f"{body}\n{menu}",
        generate_text(3, 49),
    ]
    quality_df = assess_quality(documents(spark, enumerate(texts)))
    assert_rows_equal(
        quality_df.select(
            "doc_id", "clean_text", "n_removed_lines", "failed_rules", "kept"
        ),
        [
            (0, body, 0, [], True),
            (1, f"{body}\n", 2, ["boilerplate", "navigation"], True),
            (2, body, 1, ["navigation"], False),
            (3, texts[3], 0, [], False),
        ],
    )


def test_computes_per_row_metrics_for_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "a a a a", "a b c", "a b c 1 a b c", "x\n\nx\n \n \nx"]
    rows = [
        *enumerate(texts),
        (None, "a b"),
        (3, "one"),
        (-1, generate_text(4, 30_000, vocabulary=20)),
    ]
    quality_df = assess_quality(
        documents(spark, rows).withColumnRenamed("key", "N_Words")
    )
    assert_rows_equal(
        quality_df.select("doc_id", *BASE_METRIC_COLUMNS, "rest"),
        [(doc_id, *brute_force.base_metrics(text), "extra") for doc_id, text in rows],
    )
    assert assess_quality(documents(spark, [])).collect() == []


def test_keeps_high_quality_and_drops_low_quality_sample_documents(spark, medium_dir):
    quality_df = queries.quality_verdicts(spark, medium_dir)
    rows_by_id = {row.doc_id: row for row in quality_df.collect()}
    assert_rows_equal(
        [row[:7] for row in rows_by_id.values()],
        [
            (doc_id, *brute_force.base_metrics(text))
            for doc_id, text in load_sample_texts(medium_dir).items()
        ],
    )
    labeled_rows = [
        (rows_by_id[label["doc_id"]], label["quality"])
        for label in read_table_rows(medium_dir, "labels")
    ]
    high_quality_kept = [
        row.kept for row, quality in labeled_rows if quality and not row.base_failed
    ]
    low_quality_kept = [row.kept for row, quality in labeled_rows if not quality]
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.1 * len(low_quality_kept)


def test_query_plan_has_no_python_udfs_or_shuffles(spark, small_dir, capsys):
    queries.quality_verdicts(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )
