"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated first, so any number of exact copies takes a single row. The bits are then split into
`radius + 1` bands. Two fingerprints within the Hamming radius match on at least one band and therefore share a bucket.
Oversized buckets are split recursively on the bits that vary among their members, which keeps buckets small without
losing matches. Each bucket is compared using bit slices and emits a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reviewloom.llm.arrays import find_run_boundaries
from reviewloom.llm.bit_slices import link_within_buckets
from reviewloom.llm.tables import (
    unused_column_name,
    stored,
    limit_arrow_batch_size,
    with_lookup_columns,
)
from reviewloom.llm.texts import as_bytes
from reviewloom.operators.components import connected_components
from reviewloom.operators.joins import lookup_join, checkpoint_and_measure
from reviewloom.operators.layout import shuffle_partitions

SHINGLE_WORDS = 3
RADIUS = 3
MAX_RADIUS = 10
SEED = 42
BUCKET_ROWS = 2048
ROWS_PER_TASK = 1 << 17

_SHINGLES_PER_BATCH = 255


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    # Unpack each bit into a byte so one 64-bit addition updates eight counters, provided no byte overflows.
    bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    bit_counts = np.add.reduceat(
        bits, np.arange(0, len(bits), _SHINGLES_PER_BATCH)
    ).view(np.uint8)
    return np.packbits(2 * bit_counts.sum(axis=0) > len(hashes)).view(np.int64).item()


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of the full text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates. A shingle is a
    space-joined word n-gram with ASCII letters lowercased. A text with fewer than `shingle_words` words forms a single
    shingle, and a text with no words hashes to 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in as_bytes(texts)],
            pa.int64(),
        )

    return simhash(text)


def _refine_masks(varying_mask: Column, num_bands: int) -> Column:
    """Split the varying bits into bands and return one mask per band, each including all non-varying bits."""
    all_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    varying_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(varying_mask) != 0)

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(varying_bits, lambda _, idx: idx % num_bands == band)
        return F.aggregate(
            band_bits, F.bitwise_not(varying_mask), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_bands - 1)), build_mask)


def _bucket_fingerprints(
    fingerprints_df: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Assign fingerprints to small (`mask`, `masked`) buckets so that any two within `radius` share a bucket."""
    bucket_keys = ["mask", "masked"]
    num_bands = radius + 1
    initial_masks = np.array(
        [
            sum(1 << bit for bit in range(band, 64, num_bands))
            for band in range(num_bands)
        ],
        np.uint64,
    )
    pending_df = fingerprints_df.withColumn(
        "masks", F.lit(initial_masks.view(np.int64).tolist()).cast("array<long>")
    )
    completed_dfs = []
    while True:
        members_df = pending_df.select("fingerprint", F.explode("masks").alias("mask"))
        members_df = members_df.withColumn("masked", F.expr("fingerprint & mask"))
        if completed_dfs:
            members_df = stored(members_df.distinct())
        agg_exprs = [
            "count(*) AS size",
            "bit_or(fingerprint) ^ bit_and(fingerprint) AS varying",
        ]
        oversized_buckets = members_df.groupBy(*bucket_keys).agg(
            *map(F.expr, agg_exprs)
        )
        oversized_buckets = oversized_buckets.where(
            (F.col("size") > bucket_rows) & (F.bit_count("varying") > radius)
        )
        oversized_buckets = checkpoint_and_measure(
            oversized_buckets.select(
                *bucket_keys, _refine_masks(F.col("varying"), num_bands).alias("masks")
            )
        )
        if not oversized_buckets.row_count:
            return reduce(DataFrame.unionByName, completed_dfs, members_df)
        completed_dfs.append(
            lookup_join(members_df, oversized_buckets, bucket_keys, "anti")
        )
        pending_df = lookup_join(members_df, oversized_buckets, bucket_keys)


def link_fingerprints(
    fingerprints_df: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return edges (`fingerprint`, `leader`) with the same connected components as all pairs within `radius` bits.

    `fingerprints_df` must be materialized and deduplicated. `bucket_rows` only affects how the work is partitioned.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be between 0 and {MAX_RADIUS}")

    def build_edges(members: pa.Table) -> pa.Table:
        members = members.sort_by(
            [
                ("mask", "ascending"),
                ("masked", "ascending"),
                ("fingerprint", "ascending"),
            ]
        )
        fingerprints = members["fingerprint"].to_numpy()
        bounds = find_run_boundaries(
            members["mask"].to_numpy(), members["masked"].to_numpy()
        )
        leaders = fingerprints[
            link_within_buckets(fingerprints.view(np.uint64), bounds, radius)
        ]
        return pa.table({"fingerprint": fingerprints, "leader": leaders}).filter(
            fingerprints != leaders
        )

    num_tasks = max(
        shuffle_partitions(fingerprints_df),
        fingerprints_df.count() * (radius + 1) ** 2 // ROWS_PER_TASK,
    )
    members = _bucket_fingerprints(fingerprints_df, radius, bucket_rows).withColumn(
        "task", F.pmod(F.xxhash64("mask", "masked"), num_tasks)
    )
    return (
        members.groupBy("task")
        .applyInArrow(build_edges, "fingerprint long, leader long")
        .distinct()
    )


def _find_connected_components(
    docs: DataFrame, shingle_words: int, radius: int, *extra_cols: Column
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    limit_arrow_batch_size(docs.sparkSession)
    hashed_df = stored(
        docs.select(
            "doc_id",
            fingerprint("text", shingle_words).alias("fingerprint"),
            *extra_cols,
        )
    )
    fingerprints_df = stored(
        hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots_df = connected_components(
        link_fingerprints(fingerprints_df.select("fingerprint"), radius)
    ).toDF("fingerprint", "root")
    members_df = fingerprints_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    component_ids_df = members_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(
        hashed_df,
        lookup_join(members_df.drop("first_id"), component_ids_df, ["root"]),
        ["fingerprint"],
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Documents are linked if their fingerprints differ in at most `radius` bits. `component_id` is the minimum id in the
    resulting connected component.

    Null and empty texts have fingerprint 0 and are linked like any other text. Rows with duplicate ids are each
    fingerprinted from their own text. Rows with null ids are linked too, but `component_id` is null only if every id
    in the component is null. Other columns are ignored. Empty input returns no rows.
    """
    return _find_connected_components(docs, shingle_words, radius).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component: the one with the minimum id, with all its columns.

    If several rows have that id, or all ids are null, the text hash breaks the tie. Remaining ties are broken
    arbitrarily.
    """
    join_keys = {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}
    members_df = _find_connected_components(
        docs, shingle_words, radius, join_keys["text_hash"].alias("text_hash")
    )
    candidates_df = members_df.where("doc_id <=> component_id")
    canonical_df = stored(
        candidates_df.groupBy("root", "doc_id").agg(
            F.min("text_hash").alias("text_hash")
        )
    )
    root_col = unused_column_name(docs, "root")
    joined_df = with_lookup_columns(
        docs, canonical_df, join_keys, lambda row: {root_col: row["root"]}, once=True
    )
    return joined_df.where(F.col(root_col).isNotNull()).drop(root_col)
