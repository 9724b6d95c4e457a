"""Shuffle large numbers of small records as packed arrays into buckets of bounded size.

A task writes one row per bucket, so with millions of buckets each row would hold a single record.
Each task therefore writes to at most ``FAN_OUT`` buckets. If there are more, records are shuffled
in several stages, each of which resolves more digits of the bucket id.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from tallymill.llm.arrays import to_binary_array, from_binary_array, mix64, run_offsets

FAN_OUT = 4_096
PACKED_SCHEMA = "bucket BIGINT, docs BINARY, values BINARY, levels BINARY"

_CODEC = pa.Codec("zstd", 1)


class Postings(NamedTuple):
    """Columnar records, each with a document key, a 64-bit value and an 8-bit level."""

    docs: np.ndarray
    values: np.ndarray
    levels: np.ndarray

    @classmethod
    def unpack(cls, rows: pa.Table) -> "Postings":
        """Decode the records from ``PACKED_SCHEMA`` rows."""
        sizes = pc.binary_length(rows["values"]).to_pylist()
        doc_deltas = map(_CODEC.decompress, rows["docs"].to_pylist(), sizes)
        return cls(
            np.concatenate(
                [np.frombuffer(deltas, np.int64).cumsum() for deltas in doc_deltas]
            ),
            from_binary_array(rows["values"], np.int64),
            from_binary_array(rows["levels"], np.int8),
        )

    def take(self, selector: np.ndarray) -> "Postings":
        """Select records by index array or boolean mask."""
        return Postings(*(array[selector] for array in self))


@dataclass(frozen=True)
class Route:
    """Hash-partitions records into buckets by their ``address``.

    The next stage sends a record to the correct range of ``span`` buckets. Its offset in that range
    depends on its source partition or bucket, so routing is deterministic across task retries.
    """

    address: Callable[[Postings], np.ndarray]
    buckets: int
    span: int

    @classmethod
    def to(cls, address: Callable[[Postings], np.ndarray], min_buckets: int) -> "Route":
        """Create a route from any source partition to at least ``min_buckets`` buckets."""
        span = 1 << ((min_buckets - 1) // FAN_OUT).bit_length()
        return cls(address, -(-min_buckets // span) * span, span)

    def pack(self, postings: Postings, origin: int) -> pa.RecordBatch:
        """Build ``PACKED_SCHEMA`` rows for the next stage, with compressed, delta-encoded keys."""
        final_buckets = mix64(self.address(postings).view(np.uint64)) % self.buckets
        next_buckets = final_buckets - final_buckets % self.span + origin % self.span
        order = np.argsort(
            (next_buckets // self.span % FAN_OUT).astype(np.uint16), kind="stable"
        )
        offsets = run_offsets(next_buckets[order])
        docs, values, levels = postings.take(order)
        doc_deltas = (
            np.diff(docs[start:end], prepend=0) for start, end in pairwise(offsets)
        )
        return pa.record_batch(
            {
                "bucket": next_buckets[order[offsets[:-1]]].astype(np.int64),
                "docs": pa.array(
                    [_CODEC.compress(deltas, True) for deltas in doc_deltas],
                    pa.binary(),
                ),
                "values": to_binary_array(values, offsets),
                "levels": to_binary_array(levels, offsets),
            }
        )

    def deliver(self, packed: DataFrame) -> GroupedData:
        """Run rows from ``pack`` through the remaining shuffle stages and group them by bucket."""
        if self.span == 1:
            return packed.groupBy("bucket")
        next_route = replace(self, span=max(self.span // FAN_OUT, 1))

        def repack(bucket: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
            return pa.table(next_route.pack(Postings.unpack(rows), bucket[0].as_py()))

        return next_route.deliver(
            packed.groupBy("bucket").applyInArrow(repack, PACKED_SCHEMA)
        )
