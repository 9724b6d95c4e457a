"""Cluster near-duplicate embeddings using a flat proximity graph.

1. Deduplicate identical vectors and partition the result into overlapping cluster shards.
2. Build a robust-pruned graph per shard and merge each vector's neighbour lists.
3. For each vector, search the merged graph within each of its shards, starting from the shard's
   medoid and expanding until no more neighbours are found within range.
4. Verify candidates in double precision. Tasks emit only link counts and a spanning forest, so a
   group of near duplicates is never materialized as pairs.
5. Estimate recall by brute force on random vectors, until enough low-degree vectors have been
   sampled or none remain. If recall is too low, retry with more overlap and a wider beam.
"""

import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import to_list_array, to_matrix, lengths_to_offsets
from tallymill.llm.components import connected_components, find_component_roots
from tallymill.llm.proximity_graph import (
    build_graph,
    pair_dot_products,
    range_search,
    normalize_rows,
)
from tallymill.llm.sampling import draw
from tallymill.llm.tasks import prepare_tasks, slice_batches
from tallymill.llm.vector_shards import CELL_KEYS, assign_overlapping_shards
from tallymill.operators.columns import named
from tallymill.operators.joins import lookup_join
from tallymill.storage import materialize, stored_result

_FINGERPRINT_COLUMNS = ["print_a", "print_b"]
# The search also expands through vectors up to this far below the similarity threshold.
_RANGE_MARGIN = 0.03
# Upper bound on the single-precision rounding error of a cosine similarity.
_ROUNDING_MARGIN = 1e-3
# A vector with more distinct neighbours than this is in a dense group, where links are easy to find.
_SPARSE_NEIGHBOUR_LIMIT = 8
# Vector elements broadcast per recall audit pass, and probe vectors per matrix multiplication.
_PROBE_VALUES = 1 << 21
_PROBE_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class GraphSearchConfig:
    """Tuning parameters for the graph search and its recall audit.

    Attributes:
        shard_size: target number of vectors per cluster.
        overlap: base number of clusters per vector; grows with the total number of clusters.
        degree, alpha: maximum neighbours per node within a shard, and the pruning relaxation factor.
        beam: number of candidates kept by the greedy search.
        audit_vectors: initial sample size for the brute-force recall audit.
        min_recall, attempts: below this recall, overlap and beam are doubled for another attempt.
        audit_linked: number of linked vectors outside dense groups that the audit must sample. If
            the table has fewer, the audit compares all pairs within each label.
    """

    shard_size: int = 512
    overlap: int = 2
    degree: int = 16
    alpha: float = 1.2
    beam: int = 8
    audit_vectors: int = 1_000
    min_recall: float = 0.95
    attempts: int = 3
    audit_linked: int = 200


@stored_result
def embedding_classes(
    embeddings: DataFrame,
    threshold: float = 0.93,
    search: GraphSearchConfig = GraphSearchConfig(),
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Return each row's integer key, ``n_links``, ``component_id``, ``kept`` and ``audit_recall``.

    Vectors with the same label and dimension are linked if their cosine similarity is at least
    ``threshold``. There are no false positives, but links may be missed: ``audit_recall`` is the
    mean recall of the audited vectors. It is null only if all pairs were compared and no two
    distinct vectors are linked. ``component_id`` is the smallest key in the connected component,
    and the row with that key is marked ``kept``.

    A row has no links if its key, label or vector is null, or if the vector is empty, all zeros or
    contains a null or non-finite element. Rows with the same key are treated as one record, using
    one of their valid vectors, and all receive the same result. Other columns are ignored.
    """
    prepare_tasks(embeddings.sparkSession)
    ids_df = embeddings.select(named(key).cast("long").alias("id"))
    vectors_df = materialize(_prepare_embeddings(embeddings, key, vector, label))
    points_df = materialize(
        vectors_df.groupBy(*_FINGERPRINT_COLUMNS).agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("space", "vector")),
        )
    )
    for _ in range(search.attempts):
        matches_df = _search_similar_vectors(
            points_df.drop(*_FINGERPRINT_COLUMNS), threshold, search
        )
        link_counts_df = matches_df.groupBy("id").agg(F.sum("links").alias("links"))
        points_with_counts_df = points_df.join(link_counts_df, "id", "left").fillna(
            0, "links"
        )
        recall, worst_recall = _estimate_recall(
            points_df, link_counts_df, threshold, search
        )
        if worst_recall >= search.min_recall:
            break
        search = replace(search, overlap=2 * search.overlap, beam=2 * search.beam)
    else:
        warnings.warn(
            f"The search reached a recall of only {worst_recall:.3f}.", stacklevel=3
        )

    components_df = connected_components(matches_df.select("id", "root")).toDF(
        "id", "component"
    )
    per_point_df = points_with_counts_df.join(components_df, "id", "left").select(
        *_FINGERPRINT_COLUMNS,
        (F.col("links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
    linked_df = materialize(per_point_df.filter(F.col("n_links") > 0))
    per_id_df = lookup_join(
        vectors_df.select("id", *_FINGERPRINT_COLUMNS),
        linked_df,
        _FINGERPRINT_COLUMNS,
        "inner",
    )
    component_id = F.coalesce("component", "id")
    return lookup_join(ids_df, per_id_df, ["id"]).select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
        F.lit(recall).cast("double").alias("audit_recall"),
    )


def _prepare_embeddings(
    embeddings: DataFrame, key: str, vector: str, label: str
) -> DataFrame:
    """Keep one valid vector per ``id``; add ``space`` (dimension, label) and a 128-bit fingerprint."""
    is_float32 = embeddings.select(named(vector)).dtypes[0][1] == "array<float>"
    values = named(vector).cast("array<float>" if is_float32 else "array<double>")
    space = F.concat(
        F.array_size(values).cast("string"), F.lit(":"), named(label).cast("string")
    )

    def is_finite(element: Column) -> Column:
        return F.coalesce(F.abs(element) < float("inf"), F.lit(False))

    fingerprints = {
        name: F.xxhash64(F.lit(name), "space", "vector")
        for name in _FINGERPRINT_COLUMNS
    }
    return (
        embeddings.select(named(key).cast("long"), space, values)
        .toDF("id", "space", "vector")
        .dropna()
        .filter(
            F.forall("vector", is_finite)
            & F.exists("vector", lambda element: element != 0)
        )
        .groupBy("id")
        .agg(F.min(F.struct("space", "vector")).alias("chosen"))
        .select("id", "chosen.*")
        .withColumns(fingerprints)
    )


def _search_similar_vectors(
    points_df: DataFrame, threshold: float, search: GraphSearchConfig
) -> DataFrame:
    """Return materialized rows of ``id``, a partial ``links`` count and a local component ``root``."""
    sharded_df = assign_overlapping_shards(
        points_df, search.shard_size, search.overlap, threshold
    )

    def build_block_graph(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        nodes = normalize_rows(to_matrix(table["vector"])).astype(np.float32)
        adjacency = build_graph(nodes, search.degree, search.alpha)
        neighbour_ids = table["id"].to_numpy()[np.nonzero(adjacency)[1]]
        neighbours = to_list_array(
            neighbour_ids, lengths_to_offsets(adjacency.sum(axis=1))
        )
        return table.select(["id", "cell"]).append_column("neighbours", neighbours)

    graph_df = (
        sharded_df.groupBy(*CELL_KEYS, "block")
        .applyInArrow(
            build_block_graph, "id BIGINT, cell BIGINT, neighbours ARRAY<BIGINT>"
        )
        .groupBy("id")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
                "neighbours"
            ),
            F.collect_list("cell").alias("cells"),
        )
    )
    # Within a cell, query each block against itself and every later block.
    return materialize(
        sharded_df.join(graph_df, "id")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {
                "asks": F.least("block", "partner"),
                "asked": F.greatest("block", "partner"),
            }
        )
        .groupBy(*CELL_KEYS, "asks", "asked")
        .applyInArrow(
            lambda table: _search_block(table.sort_by("id"), threshold, search.beam),
            "id BIGINT, links BIGINT, root BIGINT",
        )
    )


def _search_block(table: pa.Table, threshold: float, beam_width: int) -> pa.Table:
    """Query a block's graph with vectors from the same or another block and verify the candidates."""
    ids, copies, block_ids = (
        table[name].to_numpy() for name in ("id", "copies", "block")
    )
    query_rows, target_rows = (
        np.flatnonzero(block_ids == table[name][0].as_py())
        for name in ("asks", "asked")
    )
    unit_vectors = normalize_rows(to_matrix(table["vector"]))
    left = right = np.empty(0, np.int64)
    if len(query_rows) and len(target_rows):
        nodes = unit_vectors[target_rows].astype(np.float32)
        queries = (
            nodes
            if np.array_equal(query_rows, target_rows)
            else unit_vectors[query_rows].astype(np.float32)
        )
        adjacency = _membership_matrix(
            table["neighbours"].take(target_rows), ids[target_rows]
        )
        similarities = range_search(
            nodes, adjacency, queries, threshold - _RANGE_MARGIN, beam_width
        )
        is_candidate = similarities >= threshold - _ROUNDING_MARGIN
        if queries is nodes:
            is_candidate = np.triu(is_candidate | is_candidate.T, 1)
        # Count a pair only in its first shared cell to avoid double counting.
        cells = np.unique(pc.list_flatten(table["cells"]))
        in_earlier_cell = _membership_matrix(
            table["cells"], cells[cells < table["cell"][0].as_py()]
        ).astype("f4")
        query_hits, target_hits = np.nonzero(
            is_candidate
            & (in_earlier_cell[query_rows] @ in_earlier_cell[target_rows].T == 0)
        )
        left = query_rows[query_hits]
        right = target_rows[target_hits]
        is_match = (
            pair_dot_products(unit_vectors, unit_vectors, left, right) >= threshold
        )
        left, right = left[is_match], right[is_match]

    link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    roots = ids[find_component_roots(len(ids), left, right)]
    return pa.table(
        {"id": ids, "links": link_counts.astype(np.int64), "root": roots}
    ).filter(link_counts > 0)


def _membership_matrix(
    lists: pa.ChunkedArray, sorted_targets: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix indicating which of ``sorted_targets`` each list contains."""
    lists = lists.combine_chunks()
    values = lists.flatten().to_numpy()
    parent_indices = pc.list_parent_indices(lists).to_numpy()
    is_target = np.isin(values, sorted_targets)
    membership = np.zeros((len(lists), len(sorted_targets)), bool)
    membership[
        parent_indices[is_target], np.searchsorted(sorted_targets, values[is_target])
    ] = True
    return membership


def _estimate_recall(
    points_df: DataFrame,
    link_counts_df: DataFrame,
    threshold: float,
    search: GraphSearchConfig,
) -> tuple[float | None, float]:
    """Estimate recall from a random sample of linked vectors.

    Returns the overall mean recall, and the minimum of that and the mean outside dense groups.

    A sample without links says nothing about recall, so progressively larger samples are drawn. The
    mean is None only if every vector was probed and none has links, in which case none were missed.
    """
    n_points, max_dim = points_df.agg(
        F.count("*"), F.max(F.array_size("vector"))
    ).first()
    recall = F.coalesce("links", F.lit(0)) / F.col("due")
    is_sparse = F.col("n") <= _SPARSE_NEIGHBOUR_LIMIT
    agg_exprs = [
        agg_fn(expr)
        for expr in (recall, F.when(is_sparse, recall))
        for agg_fn in (F.sum, F.count)
    ]
    overall_totals, sparse_totals = totals = np.zeros((2, 2))
    position = draw("id") * n_points
    start = 0
    sample_size = max(search.audit_vectors, 1)
    while start < n_points and sparse_totals[1] < max(search.audit_linked, 1):
        sample_df = points_df.filter(
            (position >= start) & (position < start + sample_size)
        )
        ground_truth_df = _compute_ground_truth(
            points_df, sample_df.select("id", "space", "vector").toArrow(), threshold
        )
        sample_totals = (
            ground_truth_df.join(link_counts_df, "id", "left").agg(*agg_exprs).first()
        )
        totals += np.reshape([value or 0 for value in sample_totals], (2, 2))
        start = start + sample_size
        sample_size = max(sample_size, min(8 * sample_size, _PROBE_VALUES // max_dim))
    mean_recalls = [
        float(recall_sum / n_linked)
        for recall_sum, n_linked in (overall_totals, sparse_totals)
        if n_linked
    ]
    return (mean_recalls[0], min(mean_recalls)) if mean_recalls else (None, 1.0)


def _compute_ground_truth(
    points_df: DataFrame, sample: pa.Table, threshold: float
) -> DataFrame:
    """Count the true links (``due``) and distinct neighbours (``n``) per linked ``id`` in the sample."""
    probes_broadcast = points_df.sparkSession.sparkContext.broadcast(
        {
            space: (rows["id"].to_numpy(), vectors)
            for space, rows, vectors in _group_by_space(sample)
        }
    )

    def count_true_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "vector"):
            for space, rows, vectors in _group_by_space(batch):
                probe_ids, probe_vectors = probes_broadcast.value.get(space, ((), ()))
                for start in range(0, len(probe_ids), _PROBE_BATCH_SIZE):
                    ids = probe_ids[start : start + _PROBE_BATCH_SIZE]
                    is_linked = (
                        probe_vectors[start : start + _PROBE_BATCH_SIZE] @ vectors.T
                        >= threshold
                    )
                    is_linked &= ids[:, None] != rows["id"].to_numpy()
                    expected_links = is_linked @ rows["copies"].to_numpy()
                    n_neighbours = is_linked.sum(axis=1)
                    yield pa.record_batch(
                        {"id": ids, "due": expected_links, "n": n_neighbours}
                    ).filter(n_neighbours > 0)

    partial_counts_df = points_df.mapInArrow(
        count_true_links, "id BIGINT, due BIGINT, n BIGINT"
    )
    return partial_counts_df.groupBy("id").agg(
        F.sum("due").alias("due"), F.sum("n").alias("n")
    )


def _group_by_space(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, pa.Table, np.ndarray]]:
    for space in pc.unique(rows["space"]):
        space_rows = rows.filter(pc.equal(rows["space"], space))
        yield space.as_py(), space_rows, normalize_rows(to_matrix(space_rows["vector"]))
