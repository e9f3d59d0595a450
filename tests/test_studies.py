"""Tests for class weighting and data leakage studies, and for model inspection."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.support import assert_rows_equal
from tierwise.operators.split import split_by_ticket
from tierwise.queries import inputs


def test_split_by_ticket_keeps_ticket_rows_together_regardless_of_partitioning(
    spark, odd_dir
):
    tickets_df = inputs.tickets(spark, odd_dir).select("row_id", "ticket_id")
    rows = split_by_ticket(tickets_df).collect()
    assert_rows_equal(
        split_by_ticket(tickets_df.orderBy(F.desc("row_id")).repartition(5)), rows
    )
    ticket_split_counts = Counter(row[1:] for row in rows if row.ticket_id is not None)
    assert len(ticket_split_counts) == len(dict(ticket_split_counts.keys()))
    n_test = sum(row.side == "test" for row in rows)
    assert abs(n_test + len(rows) // -5) <= max(ticket_split_counts.values()) / 2
