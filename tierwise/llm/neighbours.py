"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table. A query probes its most promising buckets, is
cogrouped with their vectors in a shuffle, and reranks them by exact inner product. The number of
buckets scales with the data, and the number of probes is tuned on recall against brute force.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tierwise.llm.arrays import list_array, flatten_lists
from tierwise.llm.cross_polytope import CrossPolytopeHash
from tierwise.llm.frames import hash_bucket, materialize
from tierwise.operators.ranking import first_per_key, top_n_per_key
from tierwise.runtime.shipping import ship_library
from tierwise.runtime.sizing import broadcast_if_small
from tierwise.runtime.workspace import ScratchSpace

# Average vectors per bucket, once there are enough to fill every bucket of one polytope.
BUCKET_VECTORS = 512
# Skewed buckets are split into tiles of roughly TILE_SIZE vectors by TILE_SIZE queries.
TILE_SIZE = 1024
# Maximum number of array elements used to rank buckets for one batch of vectors.
MAX_PROBE_CELLS = 2**18

MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchResult:
    """The `neighbours` found, the `probes` per table, and the `recall` on sampled queries."""

    neighbours: DataFrame
    probes: int
    recall: float


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one finite, non-zero `embedding` per `vec_id`, keeping the one that sorts first."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    vectors = (
        df.select(F.col("vec_id").cast("long"), "embedding").dropna().filter(is_valid)
    )
    return first_per_key(vectors, ["vec_id"], ["embedding"])


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep only the k + 1 smallest ids for each distinct embedding.

    Identical vectors tie on score, so results are unchanged. This avoids comparing queries with
    every vector in a large group of duplicates.
    """
    return top_n_per_key(vectors, ["embedding"], ["vec_id"], k + 1, "copy").drop("copy")


def _to_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    values, offsets = flatten_lists(embeddings)
    matrix = np.zeros((len(embeddings), dimension))
    matrix[np.arange(dimension) < np.diff(offsets)[:, None]] = values
    return matrix


def _top_k_matches(
    queries: pa.Table, vectors: pa.Table, k: int, dimension: int
) -> pa.Table:
    """Return each query's top `k` vectors, excluding self-matches. Ties go to the smaller id."""
    vectors = vectors.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    vector_ids = vectors["vec_id"].to_numpy()
    matrices = (
        _to_matrix(table["embedding"].combine_chunks(), dimension)
        for table in (queries, vectors)
    )
    # Unlike matmul, einsum uses the same summation order for a pair regardless of its position.
    scores = np.einsum("qd,vd->qv", *matrices)
    is_match = query_ids[:, None] != vector_ids
    if len(vector_ids) > k:
        scores[~is_match] = -np.inf
        kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
        is_above = scores > kth_score
        is_tied = scores == kth_score
        n_remaining = k - is_above.sum(axis=1, keepdims=True)
        is_match &= is_above | (
            is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= n_remaining)
        )
    query_idx, vector_idx = np.nonzero(is_match)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": vector_ids[vector_idx],
            "score": scores[is_match],
        }
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Rank and deduplicate matches, keeping the top `k` per query.

    A pair found in several hash tables gets a single rank. The limit is also applied before the
    shuffle.
    """
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.dense_rank().over(rank_window))
    return (
        ranked.filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
        .distinct()
    )


def _brute_force_search(
    vectors: DataFrame, queries: pa.Table, k: int, dimension: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_matches(
                queries, pa.table(batch), k, dimension
            ).to_batches()

    return _rank_matches(vectors.mapInArrow(search_partition, MATCH_SCHEMA), k)


def _probe_buckets(
    lsh: CrossPolytopeHash, embeddings: pa.Array, probes: int
) -> Iterator[np.ndarray]:
    """Yield the buckets to probe for each embedding, in batches to bound memory use."""
    batch_size = max(1, MAX_PROBE_CELLS // (2 * lsh.dimension * probes))
    for start in range(0, len(embeddings), batch_size):
        yield lsh.buckets(
            _to_matrix(embeddings[start : start + batch_size], lsh.dimension), probes
        )


def _calibrate_probes(
    vectors: DataFrame,
    sample: pa.Table,
    lsh: CrossPolytopeHash,
    k: int,
    target_recall: float,
) -> tuple[int, float]:
    """Return the minimum probe count that reaches `target_recall` on the sample, and its recall."""
    ground_truth = F.broadcast(_brute_force_search(vectors, sample, k, lsh.dimension))
    pairs = vectors.join(ground_truth, "vec_id").toArrow()
    if not len(pairs):
        return 1, 1.0
    neighbour_buckets = np.concatenate(
        list(_probe_buckets(lsh, pairs["embedding"].combine_chunks(), 1))
    )
    query_indices = np.searchsorted(
        sample["vec_id"].to_numpy(), pairs["query_id"].to_numpy()
    )
    query_embeddings = sample["embedding"].combine_chunks()
    for max_probes in (2**bits for bits in range(lsh.bits + 1)):
        first_hit_counts = np.zeros(max_probes)
        probe_sequences = (
            seq
            for batch in _probe_buckets(lsh, query_embeddings, max_probes)
            for seq in batch
        )
        for query_idx, probed_buckets in enumerate(probe_sequences):
            is_hit = (
                neighbour_buckets[query_indices == query_idx] == probed_buckets
            ).any(axis=1)
            first_hit_counts += np.bincount(
                is_hit.argmax(axis=1), is_hit.any(axis=1), max_probes
            )
        recalls = np.cumsum(first_hit_counts) / len(pairs)
        if recalls[-1] >= target_recall:
            break
    probes = min(int(np.searchsorted(recalls, target_recall)) + 1, max_probes)
    return probes, float(recalls[probes - 1])


def _assign_buckets(
    df: DataFrame, lsh: CrossPolytopeHash, probes: int, scratch: ScratchSpace
) -> DataFrame:
    @F.arrow_udf("array<long>")
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        bucket_ids = np.concatenate(list(_probe_buckets(lsh, embeddings, probes)))
        return list_array(
            bucket_ids.ravel(), np.arange(len(bucket_ids) + 1) * bucket_ids[0].size
        )

    hashed = scratch.table(df.withColumn("bucket", compute_buckets("embedding")))
    return hashed.withColumn("bucket", F.explode("bucket"))


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    lsh: CrossPolytopeHash,
    probes: int,
    k: int,
    scratch: ScratchSpace,
) -> DataFrame:
    def find_skewed_buckets(df: DataFrame, count_col: str) -> DataFrame:
        split_counts = df.groupBy("bucket").agg(
            F.ceil(F.count("*") / TILE_SIZE).alias(count_col)
        )
        return split_counts.filter(F.col(count_col) > 1)

    vector_buckets = _assign_buckets(vectors, lsh, 1, scratch)
    query_buckets = _assign_buckets(queries, lsh, probes, scratch)
    tile_counts = broadcast_if_small(
        find_skewed_buckets(vector_buckets, "shards").join(
            find_skewed_buckets(query_buckets, "blocks"), "bucket", "full"
        )
    )

    def group_by_tile(df: DataFrame, shard: Column, block: Column) -> GroupedData:
        with_counts = df.join(tile_counts, "bucket", "left").fillna(
            1, ["shards", "blocks"]
        )
        salted = with_counts.select(
            *df.columns, shard.alias("shard"), block.alias("block")
        )
        return salted.groupBy("bucket", "shard", "block")

    def explode_salts(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def rerank(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        return _top_k_matches(tile_queries, tile_vectors, k, lsh.dimension)

    cogrouped = group_by_tile(
        query_buckets, explode_salts("shards"), hash_bucket("vec_id", "blocks")
    ).cogroup(
        group_by_tile(
            vector_buckets, hash_bucket("vec_id", "shards"), explode_salts("blocks")
        )
    )
    return materialize(
        _rank_matches(cogrouped.applyInArrow(rerank, MATCH_SCHEMA), k), scratch
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.95,
    tables: int = 8,
    sample_queries: int = 256,
    seed: int = 42,
) -> SearchResult:
    """Find each query's top `k` vectors by inner product. Inputs need `vec_id` and `embedding`.

    Each result row has `query_id`, a 1-based `rank`, `vec_id` and `score`, the double-precision
    inner product of the original vectors. Ties go to the smaller id, and a query never matches its
    own id. Recall is measured on `sample_queries` sampled queries against all vectors. Queries with
    fewer than `k` results fall back to an exhaustive search, which returns `k` neighbours or all
    that are available.

    Both inputs are filtered with `select_valid_vectors`. Shorter vectors are zero-padded.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    with ScratchSpace(spark) as scratch:
        vectors = materialize(
            _limit_duplicate_vectors(select_valid_vectors(vectors), k), scratch
        )
        queries = materialize(select_valid_vectors(queries), scratch)
        max_length = (
            vectors.union(queries).agg(F.max(F.size("embedding"))).first()[0] or 1
        )
        dimension = 2 ** (max_length - 1).bit_length()
        bits = max(
            dimension.bit_length(), (vectors.count() // BUCKET_VECTORS).bit_length()
        )
        lsh = CrossPolytopeHash(dimension, bits, tables, seed)

        sample = (
            queries.orderBy(F.xxhash64(F.lit(seed), "vec_id"))
            .limit(sample_queries)
            .toArrow()
        )
        probes, recall = _calibrate_probes(
            vectors, sample.sort_by("vec_id"), lsh, k, target_recall
        )
        neighbours = _search(vectors, queries, lsh, probes, k, scratch)

        complete_ids = neighbours.filter(F.col("rank") == k).select("query_id")
        incomplete_queries = queries.join(
            complete_ids, F.col("vec_id") == F.col("query_id"), "left_anti"
        )
        if incomplete_queries.count():
            fallback_matches = _search(
                vectors, incomplete_queries, replace(lsh, tables=1), 2**bits, k, scratch
            )
            neighbours = neighbours.join(
                complete_ids, "query_id", "left_semi"
            ).unionByName(fallback_matches)
        return SearchResult(
            materialize(neighbours, ScratchSpace(spark)), probes, recall
        )
