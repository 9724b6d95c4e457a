"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.tasks import prepare_tasks
from tallymill.operators.joins import lookup_join
from tallymill.storage import materialize

_LINKS_AT_ONCE = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable id. Root nodes are omitted.

    ``links`` must have two non-null integer columns. Each iteration contracts the edges within a
    task into stars and then applies pointer jumping, which halves the length of chains. Every
    iteration is materialized, and a high-degree node's edges are never shuffled into a single task.
    """
    prepare_tasks(links.sparkSession)
    # Processing more edges per task reduces the number of iterations.
    edges_df = materialize(links.toDF("node", "component"))
    stars_df = _contract_to_stars(
        edges_df.coalesce(1 + edges_df.count() // _LINKS_AT_ONCE)
    )
    while True:
        endpoints_df = stars_df.unionByName(
            stars_df.select(F.col("component").alias("node")), allowMissingColumns=True
        )
        unconverged_df = materialize(
            endpoints_df.groupBy("node")
            .agg(F.min("component").alias("lowest"), F.count("*").alias("uses"))
            .filter(F.col("lowest").isNotNull() & (F.col("uses") > 1))
            .select(F.col("node").alias("component"), "lowest")
        )
        if unconverged_df.isEmpty():
            return stars_df
        relabelled_df = lookup_join(stars_df, unconverged_df, ["component"])
        relabelled_df = relabelled_df.select(
            "node", F.coalesce("lowest", "component").alias("component")
        )
        stars_df = _contract_to_stars(
            relabelled_df.repartition("node").sortWithinPartitions("node")
        )


def find_component_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``count - 1``."""
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _contract_to_stars(links: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_edges(batches):
            endpoints = [column.to_numpy().astype(np.int64) for column in chunk.columns]
            ids, node_indices = np.unique(
                np.concatenate(endpoints), return_inverse=True
            )
            roots = ids[find_component_roots(len(ids), *np.split(node_indices, 2))]
            yield pa.record_batch(
                {"node": ids[ids != roots], "component": roots[ids != roots]}
            )

    return materialize(
        links.mapInArrow(contract_partition, "node BIGINT, component BIGINT")
    )


def _chunk_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield edges in bounded chunks, keeping a node's rows together where the size limit allows."""
    buffered, count = [], 0
    for batch in filter(len, batches):
        if count >= _LINKS_AT_ONCE and (
            batch["node"][0] != buffered[-1]["node"][-1] or count >= 2 * _LINKS_AT_ONCE
        ):
            yield pa.Table.from_batches(buffered)
            buffered, count = [], 0
        buffered.append(batch)
        count += len(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)
