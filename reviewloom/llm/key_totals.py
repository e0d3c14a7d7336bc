"""Compute corpus-wide counts of hashed keys and return them to every chunk that contains those keys.

Each chunk sends its distinct keys and their counts, as packed binary blocks, to the shards that own them. With a single
set of shards, blocks would shrink to single keys as the corpus grew, and a hot key's shard would receive a block from
every chunk. Tree aggregation avoids this: chunks are grouped into regions of about `fan_in`, each with its own shards.
These send partial sums to the shards of a parent region `fan_in` times larger, until one region covers the corpus. The
totals are then propagated back down the tree. At any scale, a shard receives about `fan_in` blocks, and a key appears
at most once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextvars import copy_context
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.llm.arrays import (
    combine_hashes,
    group_hashes,
    offsets,
    find_run_boundaries,
)
from reviewloom.llm.tables import stored
from reviewloom.scratch import short_lived_tables

FAN_IN = 8192

_REQUEST_SCHEMA = "sender long, shard long, keys binary, counts binary"
_REPLY_SCHEMA = "sender long, shard long, totals binary, distinct_keys long"


def _pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice of `values` between consecutive `bounds` into one binary value."""
    buffers = [
        None,
        pa.py_buffer((bounds * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _unpack(blocks: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(blocks.to_pylist()), dtype)


def read_totals(replies: pa.Table, count_type: np.dtype) -> np.ndarray:
    """Unpack the totals from one sender's replies, in ascending key order."""
    return _unpack(replies.sort_by("shard")["totals"], count_type)


def _build_replies(
    requests: pa.Table, totals: np.ndarray, num_distinct_keys: int
) -> pa.Table:
    bounds = offsets(pc.binary_length(requests["keys"]).to_numpy() // 8)
    distinct_counts = np.zeros(len(requests), np.int64)
    distinct_counts[0] = num_distinct_keys
    replies = requests.select(["sender", "shard"]).append_column(
        "totals", _pack(totals, bounds)
    )
    return replies.append_column("distinct_keys", pa.array(distinct_counts))


@dataclass(frozen=True)
class _AggregationLevel:
    """A tree level with about `shards` shards split across `regions`. Keys are range-partitioned within a region."""

    regions: int
    shards: int
    fan_in: int
    count_type: np.dtype

    @property
    def _per_region(self) -> int:
        return -(-self.shards // self.regions)

    @property
    def _wider(self) -> _AggregationLevel:
        return replace(self, regions=-(-self.regions // self.fan_in))

    def ask(
        self, sender: int, region: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build a request for each shard in the region that owns any of `keys`, which must be sorted ascending."""
        shard_indices = ((keys >> 32) * np.uint64(self._per_region) >> 32).view(
            np.int64
        )
        bounds = find_run_boundaries(shard_indices)
        return pa.table(
            {
                "sender": np.full(len(bounds) - 1, sender),
                "shard": region * self._per_region + shard_indices[bounds[:-1]],
                "keys": _pack(keys, bounds),
                "counts": _pack(counts.astype(self.count_type), bounds),
            }
        )

    def _answer(self, requests: pa.Table) -> pa.Table:
        groups = group_hashes(combine_hashes(_unpack(requests["keys"], np.uint64), 0))
        totals = groups.sum(_unpack(requests["counts"], self.count_type)).astype(
            self.count_type
        )
        return _build_replies(requests, groups.spread(totals), np.count_nonzero(totals))

    def _pass_up(self, requests: pa.Table) -> pa.Table:
        shard = requests["shard"][0].as_py()
        groups = group_hashes(_unpack(requests["keys"], np.uint64))
        counts = groups.sum(_unpack(requests["counts"], self.count_type))
        return self._wider.ask(
            shard, shard // self._per_region // self.fan_in, groups.keys, counts
        )

    def _pass_down(self, requests: pa.Table, replies: pa.Table) -> pa.Table:
        totals = group_hashes(_unpack(requests["keys"], np.uint64)).spread(
            read_totals(replies, self.count_type)
        )
        return _build_replies(
            requests, totals, pc.sum(replies["distinct_keys"]).as_py()
        )

    def replies(self, requests: DataFrame) -> DataFrame:
        """Compute and materialize one reply per request."""
        if self.regions == 1:
            return stored(
                requests.groupBy("shard").applyInArrow(
                    lambda group: self._answer(group), _REPLY_SCHEMA
                )
            )
        # Materialize the replies in the caller's context so that they outlive the larger intermediate tables.
        caller_context = copy_context()
        with short_lived_tables():
            by_shard = stored(requests).groupBy("shard")
            parent_replies = self._wider.replies(
                by_shard.applyInArrow(
                    lambda group: self._pass_up(group), _REQUEST_SCHEMA
                )
            )
            cogrouped = by_shard.cogroup(parent_replies.groupBy("sender"))
            return caller_context.run(
                stored,
                cogrouped.applyInArrow(
                    lambda group, replies: self._pass_down(group, replies),
                    _REPLY_SCHEMA,
                ),
            )


def aggregate_key_counts(
    chunks: DataFrame,
    count_keys: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    num_shards: int,
    count_type: np.dtype,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Sum key counts across all rows of a materialized table in which each row has a unique `chunk` id.

    `count_keys` returns a row's distinct uint64 keys, ascending, and their counts; `count_type` must fit any total.
    Returns replies for `read_totals`, with the chunk id as `sender`. Their `distinct_keys` column sums to the number
    of keys with a positive total. `num_shards` and `fan_in` affect only how the work is partitioned.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    level = _AggregationLevel(
        max(-(-chunks.count() // fan_in), 1), num_shards, fan_in, count_type
    )

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            yield from level.ask(
                row["chunk"][0].as_py(), row["region"][0].as_py(), *count_keys(row)
            ).to_batches()

    chunks_with_region = chunks.withColumn(
        "region", F.pmod(F.xxhash64("chunk"), level.regions)
    )
    return level.replies(chunks_with_region.mapInArrow(build_requests, _REQUEST_SCHEMA))
