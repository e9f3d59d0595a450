"""Tests for best-fit bin packing and its bounds."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, documents, load_sample_texts
from tests.llm.test_tokens import encode
from tests.support import assert_rows_equal
from tierwise.errors import InvalidInputError
from tierwise.llm import queries
from tierwise.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    tokenize_into_pieces,
    bin_count_lower_bound,
    pack_pieces,
)


def expected_pieces(rows, capacity):
    for (doc_id, _), ids in zip(
        rows, encode(queries.tokenizer_path(), [row[1] for row in rows])
    ):
        for piece_index, start in enumerate(range(0, len(ids) + 1, capacity)):
            piece_tokens = np.array([*ids, 1][start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def count_gapless_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return len(sequences)


def test_assigns_item_to_fullest_bin_that_fits():
    assert best_fit_decreasing(np.array([1, 8, 5, 4]), 10).tolist() == [1, 0, 1, 1]


def test_lower_bound_is_valid_and_tighter_than_volume_bound():
    rng = random.Random(0)
    for _ in range(300):
        capacity = rng.randrange(1, 25)
        lengths = np.array([rng.randint(1, capacity) for _ in range(rng.randint(1, 8))])
        optimum = brute_force.optimal_bin_count(lengths.tolist(), capacity)
        assert (
            lengths.sum() / capacity
            <= bin_count_lower_bound(lengths, capacity)
            <= optimum
        )
        assert optimum <= best_fit_decreasing(lengths, capacity).max() + 1
    assert bin_count_lower_bound(np.array([34] * 10), 100) == 5
    assert bin_count_lower_bound(np.array([70] * 4 + [31] * 3), 100) == 5


def test_exchanges_reduce_sequence_count(spark):
    rng = random.Random(0)
    rows = [(n, rng.randint(10, 75)) for n in range(1500)]
    pieces = documents(spark, rows, "doc_id long, length long")
    sequence_counts = []
    for max_exchanges in (0, 3):
        packed_rows = pack_pieces(pieces, 100, 50, max_exchanges).collect()
        assert_rows_equal(
            [(*row[:2], row.key) for row in packed_rows],
            [(*row, "extra") for row in rows],
        )
        assert min(row.partition_gap for row in packed_rows) == 0
        sequence_counts.append(count_gapless_sequences(packed_rows, 100))
    assert sequence_counts[1] < sequence_counts[0]


def test_packs_and_assembles_edge_cases_without_token_loss(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a " * 63), (3, "one"), (20, "a " * 64)]
    pieces = tokenize_into_pieces(
        documents(spark, rows), queries.tokenizer_path(), 64, end_id=1
    )
    packed_df = pack_pieces(pieces, 64)
    packed_rows = packed_df.collect()
    assert_rows_equal([row[:5] for row in packed_rows], expected_pieces(rows, 64))
    ids_by_sequence = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(ids_by_sequence) == count_gapless_sequences(packed_rows, 64)
    assert all(
        ids_by_sequence[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(InvalidInputError, match="between 1 and 8"):
        pack_pieces(documents(spark, [(9,)], "length long"), 8)


def test_sample_data_packing_is_near_optimal(spark, small_dir):
    packed_rows = queries.packed_pieces(spark, small_dir).collect()
    pieces = list(expected_pieces(list(load_sample_texts(small_dir).items()), 4096))
    assert_rows_equal(
        [row[:5] for row in packed_rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    assert (
        count_gapless_sequences(packed_rows, 4096)
        < sum(piece[3] for piece in pieces) / 4096 + 2
    )
