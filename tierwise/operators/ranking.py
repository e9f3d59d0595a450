"""Ranking and ordering operations that avoid shuffling an entire group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions.arrays import literal_array
from tierwise.runtime.workspace import checkpoint

# Number of low bits in which monotonically_increasing_id stores a row's offset in its partition.
ROW_OFFSET_BITS = 33


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    value_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    aggregated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *value_columns)).alias("picked")
    )
    return aggregated.select(*keys, "picked.*").select(*df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _pick_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _pick_per_key(df, keys, order_by, F.max)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_column`.

    Spark also applies a row number limit before the shuffle, so each task emits
    at most `limit` rows per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= limit)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], rank_column: str
) -> DataFrame:
    """Add a global row number, starting at 1, in the given total order.

    The sort range-partitions the rows, and each partition is offset by the preceding row count.
    The checkpoint fixes the sampled partition bounds, which could otherwise differ between jobs.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(rank_column, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(rank_column, ROW_OFFSET_BITS).cast("int")
    row_offset = F.col(rank_column).bitwiseAND(2**ROW_OFFSET_BITS - 1)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    starts = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    return sorted_df.withColumn(
        rank_column,
        F.get(literal_array(list(starts), "long"), partition_id) + row_offset,
    )


def split_by_id_range(
    df: DataFrame, id_column: str, n_ranges: int
) -> dict[str, DataFrame]:
    """Split rows into ascending ID ranges of roughly equal row count, keyed by range name."""
    probabilities = [i / n_ranges for i in range(1, n_ranges + 1)]
    min_id, quantiles, max_id = df.agg(
        F.min(id_column),
        F.percentile_approx(id_column, probabilities),
        F.max(id_column),
    ).first()
    if min_id is None:
        return {}
    ends = sorted({end for end in quantiles[:-1] if min_id <= end < max_id} | {max_id})
    starts = [min_id, *(end + 1 for end in ends[:-1])]
    return {
        f"{start}_to_{end}": df.filter(F.col(id_column).between(start, end))
        for start, end in zip(starts, ends)
    }
