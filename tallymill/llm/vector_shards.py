"""Partition vectors into overlapping clusters that each fit in one task.

An oversized cell is split by k-means fitted on a bounded sample. Each vector is assigned to its
nearest clusters, with the overlap growing with the cluster count. Very large cells are split over
several levels. Centroids are joined to the vectors in chunks, never collected or broadcast.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import to_matrix, from_binary_array
from tallymill.llm.proximity_graph import normalize_rows
from tallymill.llm.sampling import draw
from tallymill.operators.joins import lookup_join
from tallymill.storage import materialize

CELL_KEYS = ["space", "cell"]
MAX_CLUSTERS = 1_024
SAMPLE_VECTORS = 8_192

_CHUNK_VECTORS = 8_192
_ITERATIONS = 6
# Cluster sizes vary, so allow up to this multiple of the target shard size in one task.
_BLOCK_SHARDS = 3
# Above this cluster count, the overlap grows logarithmically with the number of clusters.
_FEW_CLUSTERS = 16


def assign_overlapping_shards(
    points: DataFrame, shard_size: int, overlap: int, threshold: float
) -> DataFrame:
    """Return each (``id``, ``space``, ``vector``) row once per assigned ``cell``.

    A cell that clustering cannot shrink, such as a large group of near-duplicates, is
    hash-partitioned into ``blocks`` blocks, indexed by ``block``. Centroids whose cosine similarity
    reaches ``threshold`` are deduplicated so that such a group stays in the same cell.
    """
    assignments = points.withColumn("cell", F.lit(0).cast("long"))
    oversized_cells = _find_oversized_cells(assignments, shard_size)
    expected_size = oversized_cells.agg(F.max("n")).first()[0] or 0
    while expected_size > shard_size:
        assignments = materialize(
            _split(
                lookup_join(assignments, oversized_cells, CELL_KEYS),
                shard_size,
                overlap,
                threshold,
            )
        )
        oversized_cells = _find_oversized_cells(assignments, _BLOCK_SHARDS * shard_size)
        expected_size *= min(
            _overlap_for_size(expected_size, shard_size, overlap) / MAX_CLUSTERS, 0.5
        )
    num_blocks = F.coalesce(F.ceil(F.col("n") / (_BLOCK_SHARDS * shard_size)), F.lit(1))
    return (
        lookup_join(assignments, oversized_cells, CELL_KEYS)
        .withColumns(
            {"blocks": num_blocks, "block": F.pmod(F.xxhash64("id"), num_blocks)}
        )
        .drop("n")
    )


def _overlap_for_size(cell_size: float, shard_size: int, overlap: int) -> int:
    """Return the number of clusters per vector, which grows as finer splits separate more neighbors."""
    num_clusters = min(overlap * cell_size / shard_size, MAX_CLUSTERS)
    return max(overlap, round(overlap * math.log(num_clusters, _FEW_CLUSTERS)))


def _find_oversized_cells(assignments: DataFrame, max_size: int) -> DataFrame:
    return materialize(
        assignments.groupBy(*CELL_KEYS)
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > max_size)
    )


def _split(
    assignments: DataFrame, shard_size: int, overlap: int, threshold: float
) -> DataFrame:
    """Split oversized cells (non-null ``n``) by reassigning vectors to their nearest clusters."""

    def fit_cell(sample: pa.Table) -> pa.Table:
        cell_size = sample["n"][0].as_py()
        num_assignments = _overlap_for_size(cell_size, shard_size, overlap) * cell_size
        num_clusters = min(math.ceil(num_assignments / shard_size), MAX_CLUSTERS)
        vectors = normalize_rows(to_matrix(sample.sort_by("id")["vector"])).astype(
            np.float32
        )
        centroids = _fit_centroids(vectors, num_clusters, threshold)
        return sample.select([*CELL_KEYS, "n"])[:1].append_column(
            "centroids", [[centroids.tobytes()]]
        )

    def assign_clusters(chunk: pa.Table, model: pa.Table) -> pa.Table:
        cell_sizes = chunk["n"]
        chunk = chunk.drop_columns(["n", "chunk"])
        if not len(chunk):
            return chunk
        vectors = normalize_rows(to_matrix(chunk["vector"])).astype(np.float32)
        centroids = from_binary_array(model["centroids"], np.float32).reshape(
            -1, vectors.shape[1]
        )
        top_k = min(
            _overlap_for_size(cell_sizes[0].as_py(), shard_size, overlap),
            len(centroids),
        )
        nearest = np.argpartition(-vectors @ centroids.T, top_k - 1, axis=1)[:, :top_k]
        cell_ids = chunk["cell"][0].as_py() * MAX_CLUSTERS + 1 + nearest.ravel()
        chunk = chunk.take(np.repeat(np.arange(len(chunk)), top_k))
        return chunk.drop_columns("cell").append_column("cell", [cell_ids])

    within_limit, oversized = (
        assignments.filter(F.col("n").isNull() == is_null) for is_null in (True, False)
    )
    num_chunks = F.ceil(F.col("n") / _CHUNK_VECTORS)
    models = materialize(
        oversized.filter(draw("id") * F.col("n") <= SAMPLE_VECTORS)
        .groupBy(*CELL_KEYS)
        .applyInArrow(fit_cell, "space STRING, cell BIGINT, n BIGINT, centroids BINARY")
    ).withColumn("chunk", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
    reassigned = (
        oversized.withColumn("chunk", F.pmod(F.xxhash64("id"), num_chunks))
        .groupBy(*CELL_KEYS, "chunk")
        .cogroup(models.groupBy(*CELL_KEYS, "chunk"))
        .applyInArrow(assign_clusters, within_limit.drop("n").schema)
    )
    return within_limit.drop("n").unionByName(reassigned)


def _fit_centroids(
    vectors: np.ndarray, num_clusters: int, threshold: float
) -> np.ndarray:
    """Run spherical k-means with a fixed seed and drop near-duplicates of earlier centroids."""
    centroids = np.random.default_rng(0).permutation(vectors)[:num_clusters]
    for _ in range(_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, np.argmax(vectors @ centroids.T, axis=1), vectors)
        non_empty = sums.any(axis=1)
        centroids[non_empty] = normalize_rows(sums[non_empty])
    return centroids[~np.tril(centroids @ centroids.T >= threshold, -1).any(axis=1)]
