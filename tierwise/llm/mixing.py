"""Mix data sources to target weights using weighted fair queueing.

Each source queues its documents in shuffled order, one epoch after another. A document's virtual
finish time is its source's cumulative word count up to and including that document, divided by the
source's target. Sorting by finish time interleaves the sources proportionally throughout the
stream, and the mix is the prefix of the stream that fits the budget.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.llm.frames import columns_except
from tierwise.llm.words import split_words
from tierwise.runtime.sizing import (
    MAX_BROADCAST_ROWS,
    collect_bounded,
    create_local_dataframe,
)
from tierwise.runtime.workspace import checkpoint, materialize

SourceWeights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix. It holds only metadata, so planning never shuffles text."""

    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Report each input row's `size`, `source_size`, `target` and words sampled (`taken`)."""
        copy_counts = self.schedule.groupBy("row_key").agg(F.count("*").alias("copies"))
        rows = _join_sources(self.sizes, self.sources).join(
            copy_counts, "row_key", "left"
        )
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        return rows.fillna({"copies": 0}).select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents, with one row per scheduled occurrence.

        `epoch` numbers a document's occurrences from 0. `mix_offset` is the number of preceding
        words in the stream, which defines the training order.
        """
        schedule = self.schedule
        new_columns = ("epoch", "mix_offset")
        joined = docs.join(schedule, _row_key(docs) == schedule["row_key"])
        return joined.select(
            *columns_except(docs, without=new_columns),
            *(schedule[name] for name in new_columns)
        )


def allocate_budget(
    budget: int, weights: Sequence[float], limits: Sequence[int]
) -> list[float]:
    """Split `budget` in proportion to `weights`, redistributing any excess over `limits`."""
    shares = [0.0] * len(weights)
    active_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight > 0
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(active_weights.values())
    for index in sorted(
        active_weights, key=lambda index: limits[index] / active_weights[index]
    ):
        share = min(
            limits[index], remaining_budget * active_weights[index] / remaining_weight
        )
        shares[index] = float(share)
        remaining_budget -= share
        remaining_weight -= active_weights[index]
    return shares


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive running total of `value_col`. `order_by` must define a total order.

    Rows are range-partitioned, and each partition's sums are offset by the total of all earlier
    partitions. Checkpointing fixes the sampled range boundaries, which could otherwise differ
    between jobs.
    """
    partition_id = F.spark_partition_id().cast("long")
    ordered = checkpoint(df.orderBy(*order_by).withColumn(output_col, partition_id))
    partition_totals = dict(
        sorted(ordered.groupBy(output_col).agg(F.sum(value_col)).collect())
    )
    partition_offsets = dict(
        zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    )

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            sums = running_total + np.cumsum(batch[value_col].to_numpy())
            running_total = sums[-1]
            column = pa.array(sums + partition_offsets[batch[output_col][0].as_py()])
            yield batch.set_column(
                batch.schema.get_field_index(output_col), output_col, column
            )

    return ordered.mapInArrow(accumulate_partition, ordered.schema.toNullable())


def _row_key(docs: DataFrame) -> Column:
    content_hash = F.xxhash64(docs["source"].isNull(), docs["source"], docs["text"])
    return F.struct(docs["doc_id"].alias("doc_id"), content_hash.alias("content"))


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    return df.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))


def _plan_sources(
    sizes: DataFrame, weights: SourceWeights, budget: int | None, max_epochs: int
) -> tuple[DataFrame, int]:
    """Return each source's size, target and queue offset, along with the sum of all targets."""
    totals = collect_bounded(
        sizes.groupBy("source").sum("size"), MAX_BROADCAST_ROWS, "sources"
    )
    source_sizes = dict(
        sorted(totals, key=lambda row: (row.source is None, row.source))
    )
    source_weights = (
        weights
        if isinstance(weights, Mapping)
        else dict(zip(source_sizes, cycle(weights)))
    )
    queue_sizes = [max_epochs * size for size in source_sizes.values()]
    targets = allocate_budget(
        sum(source_sizes.values()) if budget is None else budget,
        [source_weights.get(name, 0) for name in source_sizes],
        queue_sizes,
    )
    rows = zip(
        source_sizes, source_sizes.values(), targets, accumulate(queue_sizes, initial=0)
    )
    schema = "name string, source_size long, target double, queue_start long"
    return create_local_dataframe(sizes.sparkSession, rows, schema), round(sum(targets))


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 42,
) -> MixPlan:
    """Plan a stream of at most `budget` words, defaulting to the total word count of `docs`.

    `weights` is either a mapping from `source` to weight, where missing sources get 0, or a
    sequence assigned round-robin to the sorted sources, nulls last. Each document is sampled at
    most `max_epochs` times, and any budget a source cannot fill is redistributed to the others by
    weight. A source falls short of its target by less than one document.

    The plan depends only on the rows and the seed, not on partitioning. Documents with no words
    are never sampled. Rows with the same `doc_id`, `source` and `text` are sampled together, with
    null-safe comparison on `doc_id` and `source`. More than 100,000 sources raises an error.
    """
    sizes = materialize(
        docs.select(
            "doc_id",
            F.col("source").cast("string"),
            _row_key(docs).alias("row_key"),
            F.size(split_words("text")).cast("long").alias("size"),
        )
    )
    sources, total_target = _plan_sources(sizes, weights, budget, max_epochs)

    by_row_key = sizes.filter(F.col("size") > 0).groupBy("row_key", "source")
    doc_epochs = (
        _join_sources(by_row_key.agg(F.sum("size").alias("size")), sources)
        .withColumn("epoch", F.explode(F.lit(list(range(max_epochs)))))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "row_key"))
        .select("queue_start", "epoch", "draw", "row_key", "size", "target")
    )
    # Concatenate all queues in one global sort so that a large source is spread across many tasks.
    queued = with_running_total(
        doc_epochs, ["queue_start", "epoch", "draw", "row_key"], "size", "queued"
    )
    finish_time = (F.col("queued") - F.col("queue_start")) / F.col("target")
    with_finish_time = queued.filter(F.col("target") > 0).select(
        finish_time.alias("finish_time"), "queue_start", "row_key", "epoch", "size"
    )
    stream = with_running_total(
        with_finish_time, ["finish_time", "queue_start"], "size", "served"
    )
    schedule = stream.filter(F.col("served") <= total_target).select(
        "row_key", "epoch", (F.col("served") - F.col("size")).alias("mix_offset")
    )
    return MixPlan(sizes, sources, materialize(schedule))
