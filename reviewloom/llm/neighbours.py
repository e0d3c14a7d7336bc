"""Approximate nearest neighbour search by inner product, using a forest of random-projection trees.

Only the forest, which is small, is broadcast; the rows stay distributed. Each row is assigned to one leaf per tree, and
a priority queue shared across trees selects the leaves each query probes. Rows and queries are cogrouped by subtree, in
tiles of bounded size, so a query is shuffled once for all its leaves in a subtree and yields one list of exactly scored
matches. The number of candidates a query needs depends on the data, so it is calibrated: brute-force search provides
ground truth for a sample of queries, and the candidate count is increased until the target recall is reached.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from reviewloom.llm.arrays import find_run_boundaries
from reviewloom.llm.projection_forest import ProjectionForest
from reviewloom.llm.reranking import as_matrix, top_k_matches, rerank
from reviewloom.llm.tables import stored
from reviewloom.operators.layout import shuffle_partitions, ensure_min_partitions
from reviewloom.operators.ranking import top_k
from reviewloom.session import literal_array

MAX_LEAVES = 1 << 21

_MAX_MATRIX_VALUES = 1 << 22
_MATCHES_PER_MERGE = 1 << 19
_CANDIDATE_GROWTH_FACTOR = 1.1

_MATCHES_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
_RANKED_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching the forest.

    Splits are fitted on at most `sample_rows` rows, and a tile holds about `tile_rows` rows and as many queries. Both
    limits are capped at about four million matrix values. Recall is measured on at most `sample_queries` queries.
    """

    trees: int = 8
    leaf_rows: int = 256
    recall: float = 0.94
    sample_rows: int = 1 << 15
    sample_queries: int = 256
    tile_rows: int = 1 << 14
    seed: int = 0


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The ranked `matches`, the number of `candidates` per query, and the `recall` measured on the sampled queries."""

    matches: DataFrame
    candidates: int
    recall: float


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return (
        vectors.where(is_valid)
        .select(F.col("vec_id").cast("long"), "embedding")
        .distinct()
    )


def _search_tile(queries: pa.Table, rows: pa.Table, dim: int, k: int) -> pa.Table:
    """Return each query's top `k` matches among the rows whose `leaf` is in its `leaves`."""
    rows = rows.sort_by("leaf")
    probe_lists = queries["leaves"].combine_chunks()
    row_leaves, probe_leaves = rows["leaf"].to_numpy(), probe_lists.flatten().to_numpy()
    order = np.argsort(probe_leaves)
    query_indices, probe_leaves = (
        np.repeat(np.arange(len(queries)), probe_lists.value_lengths())[order],
        probe_leaves[order],
    )
    candidate_blocks = (
        (
            query_indices[
                slice(
                    *np.searchsorted(
                        probe_leaves, (row_leaves[start], row_leaves[start] + 1)
                    )
                )
            ],
            np.arange(start, stop),
        )
        for start, stop in pairwise(find_run_boundaries(row_leaves))
    )
    return rerank(queries, rows, candidate_blocks, dim, k)


def _merge_top_k(matches: DataFrame, num_lists: int, k: int) -> DataFrame:
    """Merge partial match lists into each query's top `k`. `num_lists` is the estimated total number of lists."""

    def merge_batch(batch: pa.Table) -> pa.Table:
        vec_ids = batch["vec_ids"].combine_chunks()
        scores = batch["scores"].combine_chunks()
        query_ids = np.repeat(batch["query_id"].to_numpy(), vec_ids.value_lengths())
        return top_k_matches(
            query_ids, vec_ids.flatten().to_numpy(), scores.flatten().to_numpy(), k
        )

    num_batches = max(shuffle_partitions(matches), num_lists * k // _MATCHES_PER_MERGE)
    batched_matches = matches.withColumn(
        "batch", F.pmod(F.xxhash64("query_id"), num_batches)
    )
    return batched_matches.groupBy("batch").applyInArrow(merge_batch, _RANKED_SCHEMA)


def _brute_force_search(
    queries: pa.Table, rows: DataFrame, dim: int, k: int
) -> DataFrame:
    """Find the exact nearest neighbours of a small set of queries in one batched scan of all rows."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from rerank(
                queries,
                batch,
                [(np.arange(len(queries)), np.arange(len(batch)))],
                dim,
                k,
            ).to_batches()

    matches = rows.mapInArrow(scan, _MATCHES_SCHEMA).select(
        "query_id", F.inline(F.arrays_zip("vec_ids", "scores"))
    )
    return top_k(
        matches.toDF("query_id", "vec_id", "score"),
        [F.desc("score"), "vec_id"],
        k,
        ["query_id"],
    )


def _route_vectors(
    dim: int, assign_buckets: Callable[[np.ndarray], Iterable], bucket_type: pa.DataType
) -> Column:
    """Return a column that applies `assign_buckets` to the embedding matrix and explodes each vector's buckets."""

    @F.arrow_udf(from_arrow_type(pa.list_(bucket_type)))
    def route(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            list(assign_buckets(as_matrix(pa.table({"embedding": embeddings}), dim))),
            pa.list_(bucket_type),
        )

    return F.explode_outer(route("embedding"))


def _count_rows_per_bucket(
    df: DataFrame, bucket_column: str, num_buckets: int
) -> np.ndarray:
    counts = np.zeros(num_buckets, np.int64)
    count_table = df.groupBy(bucket_column).count().toArrow()
    counts[count_table[bucket_column].to_numpy()] = count_table["count"].to_numpy()
    return counts


def _leaves_to_search(
    forest: ProjectionForest,
    leaf_sizes: np.ndarray,
    query: np.ndarray,
    num_candidates: int,
) -> list[int]:
    leaves = []
    for leaf in forest.visit(query):
        if size := leaf_sizes.item(leaf):
            leaves.append(leaf)
            if (num_candidates := num_candidates - size) <= 0:
                break
    return leaves


def _calibrate_candidate_count(
    forest: ProjectionForest,
    leaf_sizes: np.ndarray,
    queries: pa.Table,
    ground_truth: pa.Table,
    min_candidates: int,
    target_recall: float,
) -> tuple[int, float]:
    """Return a candidate count of at least `min_candidates` that meets `target_recall`, and the measured recall."""
    dim = forest.directions.shape[2] - 1
    neighbour_leaves = forest.leaves_of(as_matrix(ground_truth, dim))
    query_ids = ground_truth["query_id"].to_numpy()
    query_targets = list(
        zip(
            as_matrix(queries, dim),
            (
                neighbour_leaves[query_ids == query_id]
                for query_id in queries["vec_id"].to_numpy()
            ),
        )
    )
    num_candidates = min_candidates
    while True:
        hits = sum(
            np.isin(
                target_leaves,
                _leaves_to_search(forest, leaf_sizes, query, num_candidates),
            )
            .any(axis=1)
            .sum()
            for query, target_leaves in query_targets
        )
        if hits >= target_recall * len(ground_truth):
            return num_candidates, (
                float(hits / len(ground_truth)) if len(ground_truth) else 1.0
            )
        num_candidates = math.ceil(
            num_candidates
            * min(
                max(
                    target_recall * len(ground_truth) / max(hits, 1),
                    _CANDIDATE_GROWTH_FACTOR,
                ),
                4,
            )
        )


def _compute_partition_counts(row_counts: np.ndarray, tile_rows: int) -> np.ndarray:
    """Return the number of partitions for each subtree.

    Rounds to nearest rather than up, because each partition replicates the other side of the cogroup and subtree sizes
    vary slightly around the target.
    """
    return np.maximum((row_counts + tile_rows // 2) // tile_rows, 1)


def _group_into_tiles(
    df: DataFrame,
    salt_column: str,
    other_salt_column: str,
    partition_counts: Mapping[str, np.ndarray],
) -> GroupedData:
    """Salt one side of the cogroup within each subtree, and replicate it for every salt value of the other side."""
    num_salts, num_other_salts = (
        F.get(literal_array(partition_counts[name].tolist(), "int"), "subtree")
        for name in (salt_column, other_salt_column)
    )
    salted_df = df.withColumn(
        salt_column, F.pmod(F.hash("vec_id", "embedding"), num_salts)
    )
    return salted_df.withColumn(
        other_salt_column, F.explode(F.sequence(F.lit(0), num_other_salts - 1))
    ).groupBy("subtree", *partition_counts)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> NeighbourSearchResult:
    """Find approximate nearest neighbours of `queries` in `vectors`; both need an integer `vec_id` and an `embedding`.

    Matches have `query_id`, `rank` (1-based), `vec_id` and `score`, the exact inner product in double precision. Each
    query gets up to `k` of the best matches found, with ties broken by smaller id. A query never matches its own id.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain null or non-finite values.
    Shorter vectors are zero-padded. Rows are deduplicated, and an id with several vectors is ranked once, by its best
    score. For identical vectors, only the `k` + 1 smallest ids are indexed, since no others can be returned. Other
    columns are ignored. If either input is empty, there are no matches.
    """
    if k < 1 or not 0 < settings.recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    spark = vectors.sparkSession
    rows = stored(
        top_k(_filter_valid_vectors(vectors), ["vec_id"], k + 1, ["embedding"]).drop(
            "rank"
        )
    )
    queries = stored(_filter_valid_vectors(queries))
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, value: F.hypot(acc, value))
    row_count, row_dim, max_norm = rows.agg(
        F.count("*"), F.max(F.size("embedding")), F.max(norm)
    ).first()
    query_dim = queries.agg(F.max(F.size("embedding"))).first()[0]
    if not (row_count and query_dim):
        return NeighbourSearchResult(spark.createDataFrame([], _RANKED_SCHEMA), 0, 1.0)
    dim = max(row_dim, query_dim)
    max_matrix_rows = _MAX_MATRIX_VALUES // dim + 1
    tile_rows = min(settings.tile_rows, max_matrix_rows)

    sample_key = F.xxhash64(F.lit(settings.seed), "vec_id", "embedding")
    sample = (
        rows.orderBy(sample_key)
        .limit(min(settings.sample_rows, max_matrix_rows))
        .toArrow()
    )
    depth = min(
        ((row_count - 1) // settings.leaf_rows).bit_length(),
        (MAX_LEAVES // settings.trees).bit_length() - 1,
    )
    forest = ProjectionForest.fit(
        as_matrix(sample, dim), max_norm, settings.trees, depth, settings.seed
    )
    broadcast_forest = spark.sparkContext.broadcast(forest)
    row_leaves = _route_vectors(
        dim, lambda matrix: broadcast_forest.value.leaves_of(matrix), pa.int32()
    )
    indexed_rows = ensure_min_partitions(rows, "vec_id").withColumn("leaf", row_leaves)
    leaf_sizes = _count_rows_per_bucket(indexed_rows, "leaf", forest.thresholds.size)

    # Deduplicate by embedding so that copies of one easy query cannot bias the recall estimate.
    query_sample = queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    query_sample = (
        query_sample.orderBy(sample_key).limit(settings.sample_queries).toArrow()
    )
    query_sample = query_sample.take(
        np.unique(query_sample["vec_id"].to_numpy(), return_index=True)[1]
    )
    ground_truth = rows.join(
        F.broadcast(_brute_force_search(query_sample, rows, dim, k)), "vec_id"
    )
    ground_truth = (
        ground_truth.groupBy("query_id", "vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .toArrow()
    )
    num_candidates, recall = _calibrate_candidate_count(
        forest,
        leaf_sizes,
        query_sample,
        ground_truth,
        settings.trees * (k + 1),
        settings.recall,
    )

    broadcast_leaf_sizes = spark.sparkContext.broadcast(leaf_sizes)
    subtree_height = max(depth - ((row_count - 1) // tile_rows).bit_length(), 0)

    def select_leaves_by_subtree(query: np.ndarray) -> list[list[int]]:
        leaves = _leaves_to_search(
            broadcast_forest.value, broadcast_leaf_sizes.value, query, num_candidates
        )
        return [
            list(group)
            for _, group in groupby(sorted(leaves), lambda leaf: leaf >> subtree_height)
        ]

    probe_leaves = _route_vectors(
        dim, lambda matrix: map(select_leaves_by_subtree, matrix), pa.list_(pa.int32())
    )
    probes = ensure_min_partitions(queries, "vec_id").withColumn("leaves", probe_leaves)
    probes = stored(
        probes.withColumn("subtree", F.shiftright(F.get("leaves", 0), subtree_height))
    )
    rows_per_subtree = leaf_sizes.reshape(-1, 1 << subtree_height).sum(axis=1)
    queries_per_subtree = _count_rows_per_bucket(
        probes, "subtree", len(rows_per_subtree)
    )
    partition_counts = {
        "row_part": _compute_partition_counts(rows_per_subtree, tile_rows),
        "query_part": _compute_partition_counts(queries_per_subtree, tile_rows),
    }
    query_tiles = _group_into_tiles(probes, "query_part", "row_part", partition_counts)
    row_tiles = _group_into_tiles(
        indexed_rows.withColumn("subtree", F.shiftright("leaf", subtree_height)),
        "row_part",
        "query_part",
        partition_counts,
    )
    partial_matches = query_tiles.cogroup(row_tiles).applyInArrow(
        lambda query_tile, row_tile: _search_tile(query_tile, row_tile, dim, k),
        _MATCHES_SCHEMA,
    )
    return NeighbourSearchResult(
        _merge_top_k(
            partial_matches, int(queries_per_subtree @ partition_counts["row_part"]), k
        ),
        num_candidates,
        recall,
    )
