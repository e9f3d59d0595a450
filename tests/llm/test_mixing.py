"""Tests for source mixing with weighted fair queueing."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tests.llm import brute_force
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
)
from tests.support import assert_rows_equal
from tierwise.llm import queries
from tierwise.llm.mixing import plan_mix, allocate_budget

SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_budget_within_limits():
    assert allocate_budget(80, [5, 2, 1], [99, 99, 99]) == [50, 20, 10]
    assert allocate_budget(80, [5, 2, 1, 0], [5, 30, 99, 99]) == [5, 30, 45, 0]
    assert allocate_budget(80, [1, 1], [10, 0]) == [10, 0]


def test_every_stream_prefix_matches_target_weights(spark):
    rows = [(n, generate_text(n, 10), "abb"[n % 3]) for n in range(300)] + [
        (300, "left out", "c")
    ]
    docs = documents(spark, rows, SCHEMA)

    def collect_mixed_rows(df):
        mixed_df = plan_mix(df, {"a": 3, "b": 1}, budget=3200).apply(df)
        return sorted(
            mixed_df.select("mix_offset", "doc_id", "source", "epoch", "size").collect()
        )

    mixed_rows = collect_mixed_rows(docs)
    assert [row.mix_offset for row in mixed_rows] == list(range(0, 3200, 10))
    cumulative_a_counts = accumulate(row.source == "a" for row in mixed_rows)
    assert all(
        abs(count - 0.75 * prefix_len) <= 1
        for prefix_len, count in enumerate(cumulative_a_counts, 1)
    )
    source_a_rows = [row for row in mixed_rows if row.source == "a"]
    assert [row.epoch for row in source_a_rows] == [0] * 100 + [1] * 100 + [2] * 40
    assert [row.doc_id for row in source_a_rows[:100]] != [
        row.doc_id for row in source_a_rows[100:200]
    ]
    assert {row.size for row in mixed_rows} == {"extra"}
    assert collect_mixed_rows(docs.repartition(7)) == mixed_rows


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (n, text, "b")
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 500)])
    ]
    rows += [(None, "no id", "B"), (50, "twice here", None), (50, "twice here", None)]
    report = plan_mix(documents(spark, rows, SCHEMA), (5, 2, 1)).report().collect()
    sizes = [(doc_id, len(brute_force.split_words(text))) for doc_id, text, _ in rows]
    assert_rows_equal([row[:2] for row in report], sizes)
    total = sum(size for _, size in sizes)
    assert {(row.source, row.target) for row in report} == {
        ("B", 6),
        (None, 12),
        ("b", total - 18),
    }
    assert {row.taken for row in report if row.source != "b"} == {6}
    assert {row.copies for row in report if row.size == 0} == {0}
    assert plan_mix(documents(spark, [], SCHEMA), (1,)).report().collect() == []


def test_sample_data_mix_is_within_one_document_of_each_target(spark, medium_dir):
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, medium_dir).collect():
        rows_by_source[row.source].append(row)
    budget = sum(
        len(brute_force.split_words(text))
        for text in load_sample_texts(medium_dir).values()
    )
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        budget
    )
    sampled_sizes = Counter()
    for source, rows in rows_by_source.items():
        sampled_sizes[source] = sum(row.taken for row in rows)
        assert rows[0].source_size == sum(row.size for row in rows)
        assert all(row.taken <= 3 * row.size for row in rows)
        shortfall = rows[0].target - sampled_sizes[source]
        assert -0.1 * rows[0].target < shortfall < max(row.size for row in rows)
    assert 0.98 * budget < sampled_sizes.total() <= budget
