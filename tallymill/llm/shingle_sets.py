"""Build per-document word shingle sets, keeping only shingles shared with another document.

A shingle unique to one document can never be in an intersection, so a similarity join only needs
the count of such shingles. Finding the shared ones requires counting every shingle: postings are
shuffled as packed arrays into buckets by shingle, and the shared ones are then shuffled into
buckets by document. Hot shingles, which are frequent enough to skew a bucket, are detected up
front and their postings are partitioned by document instead.

Shingles are compared by a 64-bit hash.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.llm.arrays import (
    distinct_per_list,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from tallymill.llm.postings import PACKED_SCHEMA, Postings, Route
from tallymill.llm.tasks import BATCH_BYTES, SLICE_BYTES, prepare_tasks, slice_batches
from tallymill.llm.words import SPLIT_ON_WHITESPACE, Words
from tallymill.session import get_shuffle_partitions
from tallymill.storage import materialize

_POSTINGS_PER_BUCKET = 1_000_000
# A batch can exceed BATCH_BYTES by its last row, so add headroom to keep it in a single slice.
_SLICE_LIMITS = {"max_bytes": BATCH_BYTES + SLICE_BYTES, "max_rows": 10_000}
_MAX_HOT_SHINGLES = 500_000
_HOT_SLICE_THRESHOLD = 4
_HOT_GLOBAL_THRESHOLD = 256

# A posting's level is its shingle's log-scale frequency. These sentinels mark postings without one.
_UNCOUNTED = 0
_SET_SIZE_MARKER = -1

_SETS_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "size": pa.int64(),
        "n_shared": pa.int64(),
        "fingerprint": pa.binary(),
        "typicality": pa.float64(),
        "prefix": pa.list_(pa.int64()),
        "shingles": pa.binary(),
        "levels": pa.binary(),
    }
)


class Threshold(NamedTuple):
    """A minimum Jaccard similarity as an exact fraction. Methods accept numbers or columns."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Create a threshold from a similarity in the range (0, 1]."""
        if not 0 < similarity <= 1:
            raise ValueError(
                f"A similarity lies above 0 and up to 1, not at {similarity}."
            )
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def is_met(self, overlap, size, other_size):
        """Return whether two sets with the given sizes and overlap meet the threshold."""
        return (self.numerator + self.denominator) * overlap >= self.numerator * (
            size + other_size
        )

    def prefix_length(self, size: int, n_shared: int) -> int:
        """Return the number of shared elements needed for prefix filtering, in any global order."""
        return n_shared - -(-size * self.numerator // self.denominator) + 1


def build_shingle_sets(docs: DataFrame, width: int, threshold: Threshold) -> DataFrame:
    """Materialize one shingle set per ``doc`` from a DataFrame with ``doc`` and ``text`` columns.

    ``size`` is the number of distinct shingles in the document. The remaining columns are null
    unless it shares enough shingles to possibly meet the threshold with another document:

    * ``shingles``, ``levels``, ``n_shared``: hashes, frequency levels and count of shared shingles.
    * ``prefix``: the rarest shared shingles. The prefixes of similar sets always overlap.
    * ``fingerprint``: equal for documents that match each other and have the same other matches.
    * ``typicality``: high if the document has most of its near-duplicates' shingles and few others.
    """
    prepare_tasks(docs.sparkSession)
    n_postings, hot_shingles = _find_hot_shingles(docs, width)
    hot_broadcast = docs.sparkSession.sparkContext.broadcast(hot_shingles)
    n_buckets = max(
        math.ceil(n_postings / _POSTINGS_PER_BUCKET),
        get_shuffle_partitions(docs.sparkSession),
    )
    shingle_route = Route.to(_posting_partition_key, n_buckets)
    doc_route = Route.to(attrgetter("docs"), n_buckets)

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", **_SLICE_LIMITS):
            postings = _build_postings(batch, width, *hot_broadcast.value)
            yield shingle_route.pack(postings, TaskContext.get().partitionId())

    def count_shingles(bucket_key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        return pa.table(
            doc_route.pack(
                _drop_singleton_shingles(Postings.unpack(table)), bucket_key[0].as_py()
            )
        )

    def build_sets(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_sets(Postings.unpack(table), threshold)), _SETS_SCHEMA
        )

    shared_df = shingle_route.deliver(
        docs.mapInArrow(emit_postings, PACKED_SCHEMA)
    ).applyInArrow(count_shingles, PACKED_SCHEMA)
    return materialize(
        doc_route.deliver(shared_df).applyInArrow(
            build_sets, from_arrow_schema(_SETS_SCHEMA)
        )
    )


def _extract_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array with offsets."""
    words = Words.of(texts, SPLIT_ON_WHITESPACE)
    word_hashes, starts = words.padded_hashes(width - 1)
    shingle_hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for i in range(width):
        shingle_hashes = mix64(
            shingle_hashes + word_hashes[i : i + len(shingle_hashes)]
        )
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return distinct_per_list(
        shingle_hashes[concat_ranges(starts, counts)].view(np.int64),
        lengths_to_offsets(counts),
    )


def _frequency_level(frequencies: np.ndarray) -> np.ndarray:
    """Bin frequencies into two levels per doubling. A frequency of 1 maps to ``_UNCOUNTED``."""
    return np.frexp(np.square(frequencies, dtype=np.float64))[1].astype(np.int8) - 1


def _find_hot_shingles(
    docs: DataFrame, width: int
) -> tuple[int, tuple[np.ndarray, np.ndarray]]:
    """Return the total posting count and the sorted hot shingles with their frequency levels.

    The cutoff scales with the posting count, so at most ``_MAX_HOT_SHINGLES`` are returned.
    """

    def count_hot_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", **_SLICE_LIMITS):
            shingles, counts = np.unique(
                _extract_shingles(batch["text"], width)[0], return_counts=True
            )
            is_candidate = counts >= _HOT_SLICE_THRESHOLD
            yield pa.record_batch(
                {"shingle": shingles[is_candidate], "n": counts[is_candidate]}
            )
            # The row with a null shingle holds the total posting count.
            n_postings = len(batch) + counts.sum()
            yield pa.record_batch(
                {"shingle": pa.nulls(1, pa.int64()), "n": [n_postings]}
            )

    partial_counts_df = docs.select("text").mapInArrow(
        count_hot_candidates, "shingle BIGINT, n BIGINT"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("shingle").agg(F.sum("n").alias("n"))
    )
    n_postings = counts_df.agg(F.max("n")).first()[0] or 0
    min_count = max(_HOT_GLOBAL_THRESHOLD, n_postings / _MAX_HOT_SHINGLES)
    hot_table = (
        counts_df.dropna().where(F.col("n") >= min_count).toArrow().sort_by("shingle")
    )
    return n_postings, (
        hot_table["shingle"].to_numpy(),
        _frequency_level(hot_table["n"].to_numpy()),
    )


def _build_postings(
    batch: pa.RecordBatch, width: int, hot_shingles: np.ndarray, hot_levels: np.ndarray
) -> Postings:
    """Build one posting per distinct shingle in each row, plus a set-size marker per row."""
    shingles, offsets = _extract_shingles(batch["text"], width)
    doc_ids = batch["doc"].to_numpy()
    sizes = np.diff(offsets)
    levels = np.full(len(shingles), _UNCOUNTED, np.int8)
    if len(hot_shingles):
        indices = np.searchsorted(hot_shingles[:-1], shingles)
        levels = np.where(
            hot_shingles[indices] == shingles, hot_levels[indices], levels
        )
    return Postings(
        np.concatenate([np.repeat(doc_ids, sizes), doc_ids]),
        np.concatenate([shingles, sizes]),
        np.concatenate([levels, np.full(len(doc_ids), _SET_SIZE_MARKER, np.int8)]),
    )


def _posting_partition_key(postings: Postings) -> np.ndarray:
    return np.where(postings.levels == _UNCOUNTED, postings.values, postings.docs)


def _drop_singleton_shingles(postings: Postings) -> Postings:
    """Count a bucket's shingles, assign frequency levels, and drop shingles that occur once."""
    uncounted = np.flatnonzero(postings.levels == _UNCOUNTED)
    uncounted = uncounted[np.argsort(postings.values[uncounted])]
    frequencies = np.diff(run_offsets(postings.values[uncounted]))
    levels = postings.levels.copy()
    levels[uncounted] = np.repeat(_frequency_level(frequencies), frequencies)
    return postings._replace(levels=levels).take(levels != _UNCOUNTED)


def _sets(postings: Postings, threshold: Threshold) -> Iterator[dict]:
    postings = postings.take(np.argsort(postings.docs, kind="stable"))
    for start, end in pairwise(run_offsets(postings.docs).tolist()):
        values = postings.values[start:end]
        levels = postings.levels[start:end]
        is_shingle = levels != _SET_SIZE_MARKER
        shingles, first_indices = np.unique(values[is_shingle], return_index=True)
        # A shingle in several rows of a document has one posting per row; count it only once.
        size = int(values[~is_shingle].sum() - is_shingle.sum()) + len(shingles)
        row = {"doc": int(postings.docs[start]), "size": size}
        if size and threshold.prefix_length(size, len(shingles)) > 0:
            row |= _summarise_shingle_set(
                row["doc"], size, shingles, levels[is_shingle][first_indices], threshold
            )
        yield row


def _summarise_shingle_set(
    doc_id: int,
    size: int,
    shingles: np.ndarray,
    levels: np.ndarray,
    threshold: Threshold,
) -> dict:
    frequency_order = np.argsort(levels, kind="stable")
    fingerprint_salt = (
        f"{size}:" if threshold.is_met(len(shingles), size, size) else f"only {doc_id}:"
    )
    return {
        "n_shared": len(shingles),
        "fingerprint": xxhash.xxh3_128_digest(
            fingerprint_salt.encode() + shingles.tobytes()
        ),
        "typicality": int(levels.sum())
        - size * int(levels[frequency_order[len(levels) // 2]]) / 2,
        "prefix": shingles[
            frequency_order[: threshold.prefix_length(size, len(shingles))]
        ],
        "shingles": shingles.tobytes(),
        "levels": levels.tobytes(),
    }
