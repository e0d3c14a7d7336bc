"""Balance shards by byte size using histogram sort (Kalé and Krishnan, 1993).

Rows are ordered by a hexadecimal sort key. Each pass over the keys builds an exact 256-bucket byte histogram for every
range whose boundaries are still too far from a target split point, until all split points are within tolerance. The
full rows are then shuffled once. Each shard is split into partitions so that no task handles a whole shard, and the
histogram row counts are reused to number the rows without another pass.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from itertools import accumulate
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.llm.tables import unused_column_name, stored
from reviewloom.operators.layout import shuffle_partitions
from reviewloom.operators.numbering import binary_search_floor
from reviewloom.session import literal_array

ROW_OVERHEAD_BYTES = 16
TOLERANCE = 0.001

_DIGITS_PER_PASS = 2
_PIECE_TOLERANCE = 0.25
_MAX_KEY_SENTINEL = "~"


class _KeyRange(NamedTuple):
    """A histogram bucket with its minimum key, maximum key, row count and size in bytes."""

    low: str
    high: str
    rows: int
    bytes: int


def _build_key_histogram(keys_df: DataFrame, prefixes: list[str]) -> list[_KeyRange]:
    """Bucket the keys that match one of `prefixes` by the digits following the prefix."""
    prefixes_by_length = defaultdict(list)
    for prefix in prefixes:
        prefixes_by_length[len(prefix)].append(prefix)
    bucket_exprs = [
        F.when(
            F.substring("key", 1, length).isin(prefix_group),
            F.substring("key", 1, length + _DIGITS_PER_PASS),
        )
        for length, prefix_group in prefixes_by_length.items()
    ]
    grouped = (
        keys_df.withColumn("cell", F.coalesce(*bucket_exprs)).dropna().groupBy("cell")
    )
    return [
        _KeyRange(*row[1:])
        for row in grouped.agg(
            F.min("key"), F.max("key"), F.count("*"), F.sum("size")
        ).collect()
    ]


def _compute_split_points(
    keys_df: DataFrame, shards: int, partitions_per_shard: int, tolerance: float
) -> tuple[list[str], list[int]]:
    """Return the minimum key and global row offset of every partition of every shard."""
    ranges = sorted(_build_key_histogram(keys_df, [""])) or [_KeyRange("", "", 0, 0)]
    partition_bytes = sum(bucket.bytes for bucket in ranges) / (
        shards * partitions_per_shard
    )
    while True:
        byte_offsets = list(accumulate((bucket.bytes for bucket in ranges), initial=0))
        boundaries, ranges_to_refine = [0], set()
        for partition_id in range(1, shards * partitions_per_shard):
            target = partition_id * partition_bytes
            idx = bisect_right(byte_offsets, target, hi=len(ranges)) - 1
            boundaries.append(
                min(
                    idx,
                    idx + 1,
                    key=lambda boundary: abs(byte_offsets[boundary] - target),
                )
            )
            max_error = partition_bytes * (
                _PIECE_TOLERANCE
                if partition_id % partitions_per_shard
                else partitions_per_shard * tolerance / 2
            )
            if (
                abs(byte_offsets[boundaries[-1]] - target) > max_error
                and ranges[idx].low < ranges[idx].high
            ):
                ranges_to_refine.add(ranges[idx])
        if not ranges_to_refine:
            min_keys = [*(bucket.low for bucket in ranges), _MAX_KEY_SENTINEL]
            row_offsets = list(
                accumulate((bucket.rows for bucket in ranges), initial=0)
            )
            return [min_keys[boundary] for boundary in boundaries], [
                row_offsets[boundary] for boundary in boundaries
            ]
        refined_ranges = _build_key_histogram(
            keys_df,
            [commonprefix([bucket.low, bucket.high]) for bucket in ranges_to_refine],
        )
        ranges = sorted([*set(ranges) - ranges_to_refine, *refined_ranges])


def assign_shards(
    docs: DataFrame, shards: int, tolerance: float = TOLERANCE, seed: int = 0
) -> DataFrame:
    """Add `size` (UTF-8 text bytes plus 16), `shard` (0-based) and `slot` (0-based, consecutive within each shard).

    Rows are ordered by a seeded hash of the text, then of the id, giving a pseudorandom order in which identical texts
    are adjacent. Identical texts share a shard unless that would exceed the tolerance. Each shard's byte size is within
    a relative `tolerance` of the mean, or as close as row boundaries allow.

    A null text has size 16, and a text larger than a shard leaves other shards empty. Ids may be null. Rows with the
    same id and text share a shard but get distinct slots. Empty input returns no rows.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError("shards must be positive, and tolerance cannot be negative")
    size = F.zeroifnull(F.octet_length("text")).cast("long") + ROW_OVERHEAD_BYTES
    sort_key = F.concat(
        *(
            F.lpad(F.hex(F.xxhash64(F.lit(seed), name)), 16, "0")
            for name in ("text", "doc_id")
        )
    )
    partitions_per_shard = -(-shuffle_partitions(docs) // shards)
    keys_df = stored(docs.select(sort_key.alias("key"), size.alias("size")))
    split_points, row_offsets = _compute_split_points(
        keys_df, shards, partitions_per_shard, tolerance
    )
    slot_offsets = [
        offset - row_offsets[idx - idx % partitions_per_shard]
        for idx, offset in enumerate(row_offsets)
    ]

    key_col = unused_column_name(docs, "key")
    partition_col = unused_column_name(docs, "piece")
    keyed_df = docs.withColumns({"size": size, key_col: sort_key})
    keyed_df = keyed_df.withColumn(
        partition_col,
        binary_search_floor(
            literal_array(split_points, "string"), F.col(key_col), len(split_points)
        ),
    )
    row_index = (
        F.row_number().over(Window.partitionBy(partition_col).orderBy(key_col)) - 1
    )
    slot = F.get(literal_array(slot_offsets, "long"), partition_col) + row_index
    repartitioned_df = keyed_df.repartitionById(
        shards * partitions_per_shard, partition_col
    )
    return repartitioned_df.withColumns(
        {
            "shard": (F.col(partition_col) / partitions_per_shard).cast("int"),
            "slot": slot,
        }
    ).drop(key_col, partition_col)


def write_shards(
    docs: DataFrame,
    output_dir: str,
    shards: int,
    tolerance: float = TOLERANCE,
    seed: int = 0,
) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by shard (`shard=N`)."""
    sharded_df = assign_shards(docs, shards, tolerance, seed)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
