"""Tests for the Jaccard similarity join and connected components."""

import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    load_sample_texts,
)
from tests.support import assert_rows_equal, run_sql
from tierwise.llm import queries, queries_sql
from tierwise.llm.components import connected_components
from tierwise.llm.jaccard import answers, index, join
from tierwise.llm.jaccard.join import drop_near_duplicates, jaccard_groups
from tierwise.llm.jaccard.sets import Similarity
from tierwise.runtime.sizing import create_local_dataframe
from tierwise.runtime.workspace import ScratchSpace


def make_near_duplicate_texts():
    """Build near-threshold clusters, edit chains, prefixes, duplicates and shared boilerplate."""
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Éa",
        "éa",
        "one two",
        "two one",
    ]
    for cluster, n_words in enumerate([6, 8, 9, 12, 20, 40, 60, 60, 120, 200, 400]):
        base = generate_text(cluster, n_words)
        texts += [
            apply_random_edits(base, rng.random(), rng.randrange(3 + n_words // 15))
            for _ in range(25)
        ]
        for _ in range(12):
            texts.append(apply_random_edits(texts[-1], rng.random(), 1 + n_words // 40))
    prefix_words = generate_text("nested", 90).split()
    texts += [" ".join(prefix_words[:length]) for length in range(1, 90, 3)]
    texts += [
        f"{generate_text('notice', 70)} {generate_text(f'own {n}', n)}"
        for n in range(40)
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -20))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(answers, "BLOCK_MEMBERS", 6)
    monkeypatch.setattr(index, "BLOCK_ENTRIES", 3)


def test_computes_intersection_sizes_from_bases_and_deltas():
    rng = np.random.default_rng(0)
    bases = rng.random((2, 6000)) < 0.5
    members = bases[:, None] ^ (rng.random((2, 9, 6000)) < 0.2)

    def make_block(base_mask, member_masks):
        member_indices, shingles = np.nonzero(base_mask ^ member_masks)
        return answers.MemberBlock(
            np.flatnonzero(base_mask),
            np.arange(9),
            np.ones(9),
            shingles,
            member_indices,
        )

    actual = answers.intersection_sizes(*map(make_block, bases, members))
    np.testing.assert_array_equal(actual, members[0].astype(int) @ members[1].T)


def test_groups_and_link_counts_match_brute_force(spark, small_blocks):
    texts = make_near_duplicate_texts()
    assert_rows_equal(
        jaccard_groups(documents(spark, texts.items())),
        brute_force.jaccard_groups(texts),
    )


def test_custom_similarity_without_link_counts(spark, small_blocks):
    texts = make_near_duplicate_texts()
    groups = jaccard_groups(
        documents(spark, texts.items()), Similarity(3, 0.9), count_links=False
    )
    assert_rows_equal(
        groups,
        [row[:3] for row in brute_force.jaccard_groups(texts, 3, Fraction(9, 10))],
    )


def test_index_finds_all_links_without_proposed_bases(spark, monkeypatch):
    original_propose = join.propose_bases
    monkeypatch.setattr(
        join, "propose_bases", lambda *args: original_propose(*args).limit(0)
    )
    texts = make_near_duplicate_texts()
    assert_rows_equal(
        jaccard_groups(documents(spark, texts.items())),
        brute_force.jaccard_groups(texts),
    )


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(0, 80)
    other_text = generate_text(1, 80)
    rows = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (None, text),
        (5, None),
        (6, None),
    ]
    docs = documents(
        spark, [*rows, (7, other_text), (7, other_text.upper()), (8, other_text)]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        [
            (row.doc_id, row.text and row.text.lower(), row.rank)
            for row in deduped_df.collect()
        ],
        [
            (*row, "extra")
            for row in [(3, text), (None, text), (5, None), (6, None), (7, other_text)]
        ],
    )


def test_sample_data_matches_brute_force_and_sql(spark, medium_dir):
    expected = brute_force.jaccard_groups(load_sample_texts(medium_dir))
    assert_rows_equal(queries.near_duplicate_groups(spark, medium_dir), expected)
    assert_rows_equal(run_sql(queries_sql.JACCARD_GROUPS, medium_dir)[1], expected)


def test_connected_components_of_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
    ]
    roots = brute_force.smallest_reachable(
        {endpoint for edge in edges for endpoint in edge}, edges
    )
    with ScratchSpace(spark) as scratch:
        components_df = connected_components(
            create_local_dataframe(spark, edges, "a long, b long"), scratch
        )
        assert_rows_equal(
            components_df,
            [(node, root) for node, root in roots.items() if node != root],
        )


def test_counts_highly_similar_duplicates_without_pairwise_comparison(
    spark, monkeypatch
):
    original_compare = join.compare_families

    def compare_and_assert_empty(*args):
        result_df = original_compare(*args)
        assert result_df.isEmpty()
        return result_df

    monkeypatch.setattr(join, "compare_families", compare_and_assert_empty)
    texts = [f"{generate_text(0, 300)} copy{i // 2}" for i in range(2000)]
    groups = jaccard_groups(documents(spark, enumerate(texts)))
    assert_rows_equal(groups.drop("doc_id").distinct(), [(297, 0, 1999)])
