"""Exact, deterministic stratified splits and cross-validation folds.

Rows are ordered by a hash of the seed and `row_id`, so the result does not depend on
partitioning or task retries.
"""

import logging
import math
from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.config import ROOT_LEVEL, SplitSettings
from tierwise.errors import InvalidInputError
from tierwise.operators.ranking import with_global_row_number
from tierwise.runtime.sizing import (
    MAX_BROADCAST_ROWS,
    collect_bounded,
    create_local_dataframe,
)

log = logging.getLogger(__name__)

RARE_STRATUM = "__rare__"
SINGLE_STRATUM = "__all__"
QUOTA_SCHEMA = "stratum string, n_rows bigint, n_train bigint, n_test bigint"

# By Hoeffding's inequality, the probability that a quantile of n uniform hashes deviates from
# its expected value by more than QUANTILE_MARGIN / sqrt(n) is below 1e-20.
QUANTILE_MARGIN = 6
HASH_BUCKET_BITS = 12


class StratumQuota(NamedTuple):
    """Train and test row counts allocated to a stratum."""

    stratum: str
    n_rows: int
    n_train: int
    n_test: int


def _hash_sort_key(seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed).cast("long"), "row_id").alias("hash"), "row_id"
    )


def _count_stratum_rows(df: DataFrame, min_class_rows: int) -> dict[str, int]:
    stratum = F.when(F.col("count") < min_class_rows, RARE_STRATUM).otherwise(
        F.col(ROOT_LEVEL)
    )
    strata = df.groupBy(ROOT_LEVEL).count().groupBy(stratum).sum("count")
    sizes = dict(
        collect_bounded(strata, MAX_BROADCAST_ROWS, "root classes that are not rare")
    )
    if 1 in sizes.values():
        log.warning("A stratum has a single row, so all rows are split as one stratum")
        return {SINGLE_STRATUM: sum(sizes.values())}
    return sizes


def _allocate_quotas(df: DataFrame, settings: SplitSettings) -> list[StratumQuota]:
    sizes = _count_stratum_rows(df, settings.min_class_rows)
    n_rows = sum(sizes.values())
    n_train = n_rows - math.ceil(n_rows * Fraction(str(settings.test_share)))
    train_sizes = {stratum: size * n_train // n_rows for stratum, size in sizes.items()}
    remainders = {stratum: size * n_train % n_rows for stratum, size in sizes.items()}
    by_remainder = sorted(sizes, key=lambda stratum: (-remainders[stratum], stratum))
    for stratum in by_remainder[: n_train - sum(train_sizes.values())]:
        train_sizes[stratum] += 1
    return [
        StratumQuota(name, size, train_sizes[name], size - train_sizes[name])
        for name, size in sizes.items()
    ]


def compute_split_quotas(
    df: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Compute train and test row counts per stratum using the largest remainder method.

    Each root class is a stratum, except that classes too small to split are pooled into one.
    """
    return create_local_dataframe(
        df.sparkSession, _allocate_quotas(df, settings), QUOTA_SCHEMA
    )


def _find_train_cutoffs(sort_keys: DataFrame, quotas: list[StratumQuota]) -> DataFrame:
    """Find the sort key of the last training row in each stratum that has training rows.

    Ranking a whole stratum would shuffle all its rows to one task. Since hashes are uniform, the
    cutoff lies in a narrow range: rows below that range are only counted, and just the
    roughly 12 * sqrt(n) rows within it are ranked.
    """
    spark = sort_keys.sparkSession
    offset = F.col("draw.hash") / 2.0**64 + 0.5 - F.col("n_train") / F.col("n_rows")
    margin = QUANTILE_MARGIN / F.sqrt("n_rows")
    rank_window = Window.partitionBy("stratum").orderBy(F.asc_nulls_first("last_draw"))
    cutoffs = (
        sort_keys.join(
            F.broadcast(create_local_dataframe(spark, quotas, QUOTA_SCHEMA)), "stratum"
        )
        .filter(offset <= margin)
        .groupBy(
            "stratum",
            "n_train",
            F.when(offset >= -margin, F.col("draw")).alias("last_draw"),
        )
        .count()
        .withColumn("rank", F.sum("count").over(rank_window))
        .filter((F.col("rank") == F.col("n_train")) & F.isnotnull("last_draw"))
        .select("stratum", "last_draw")
    )
    cutoffs_arrow = cutoffs.toArrow()
    if len(cutoffs_arrow) != sum(quota.n_train > 0 for quota in quotas):
        raise InvalidInputError(
            "The rows cannot be split exactly, as their row_id is not unique"
        )
    return spark.createDataFrame(cutoffs_arrow, cutoffs.schema)


def plan_split(
    df: DataFrame, settings: SplitSettings = SplitSettings()
) -> Callable[[DataFrame], DataFrame]:
    """Plan a stratified split using only `row_id` and the root label.

    The returned transformation adds `stratum` and `side` to any DataFrame with the same rows,
    regardless of its other columns, without a shuffle.
    """
    quotas = _allocate_quotas(df, settings)
    stratum_names = [quota.stratum for quota in quotas]
    fallback_stratum = (
        SINGLE_STRATUM if stratum_names == [SINGLE_STRATUM] else RARE_STRATUM
    )
    stratum = F.when(
        F.col(ROOT_LEVEL).isin(stratum_names), F.col(ROOT_LEVEL)
    ).otherwise(fallback_stratum)
    sort_key = _hash_sort_key(settings.seed)
    cutoffs = _find_train_cutoffs(
        df.select(stratum.alias("stratum"), sort_key.alias("draw")), quotas
    )
    side = F.when(sort_key <= F.col("last_draw"), "train").otherwise("test")

    def apply_split(target_df: DataFrame) -> DataFrame:
        joined = target_df.withColumn("stratum", stratum).join(
            F.broadcast(cutoffs), "stratum", "left"
        )
        return joined.select(*target_df.columns, "stratum", side.alias("side"))

    return apply_split


def stratified_split(
    df: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Add `stratum` and `side`, exactly matching the counts from `compute_split_quotas`."""
    return df.transform(plan_split(df, settings))


def assign_stratified_folds(df: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Assign a zero-based `fold` round-robin, so fold sizes per root class differ by at most one."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, got {n_folds}")
    numbered = with_global_row_number(
        df.select("row_id", ROOT_LEVEL), [ROOT_LEVEL, _hash_sort_key(seed)], "turn"
    )
    folds = numbered.select(
        "row_id", (F.col("turn") % n_folds).cast("int").alias("fold")
    )
    return df.join(folds, "row_id")


def split_by_ticket(
    df: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Add a train/test `side` grouped by ticket. Each row without a ticket is its own group.

    Tickets are ordered by hash and assigned to the test set while their midpoint falls within the
    test quota, so the test size is off by at most half a ticket. The hash range is bucketed, and
    only the tickets in the bucket containing the cutoff are ranked.
    """
    fallback_key = F.when(F.isnull("ticket_id"), F.col("row_id"))
    group_hash = F.xxhash64(
        F.lit(settings.seed), F.isnull("ticket_id"), "ticket_id", fallback_key
    )
    bucket = F.shiftright(group_hash, 64 - HASH_BUCKET_BITS)
    bucket_sizes = sorted(df.groupBy(bucket).count().collect())
    remaining_quota = math.ceil(
        sum(size for _, size in bucket_sizes) * Fraction(str(settings.test_share))
    )
    cutoff_bucket = None
    for cutoff_bucket, size in bucket_sizes:
        if size >= remaining_quota:
            break
        remaining_quota -= size

    tickets = df.filter(bucket == cutoff_bucket).groupBy(
        bucket.alias("bucket"), group_hash.alias("draw")
    )
    running_total = F.sum("count").over(Window.partitionBy("bucket").orderBy("draw"))
    ranked = tickets.count().withColumn("middle", running_total - F.col("count") / 2)
    (cutoff_hash,) = (
        ranked.filter(F.col("middle") <= remaining_quota).agg(F.max("draw")).first()
    )
    is_test = (bucket < cutoff_bucket) | (group_hash <= cutoff_hash)
    return df.withColumn("side", F.when(is_test, "test").otherwise("train"))
