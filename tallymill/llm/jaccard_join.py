"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

Under any global shingle ordering, the prefixes of two similar sets overlap. The join applies this
prefix filter with several orderings (Rong et al., 2013). An inverted index over the prefixes of the
first ordering, by ascending frequency, generates candidate pairs. Their full sets are intersected
only if their prefixes also overlap under every additional ordering.

A large cluster of near-duplicates would generate quadratically many candidates, although a few
edges suffice to connect it. Each document is therefore first compared with a single pivot, in
rounds that continue while they are effective. All candidates still in different components are then
compared in blocks. Only pairs that are already connected are skipped, so the clusters are exact.
"""

import math
from functools import cache, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import mix64
from tallymill.llm.components import connected_components
from tallymill.llm.shingle_sets import Threshold, build_shingle_sets
from tallymill.operators.columns import named, unique_column_name
from tallymill.operators.joins import join_in_blocks, lookup_join
from tallymill.storage import materialize, stored_result

# Another pivot round is only worthwhile above this many candidate pairs per index entry.
_MAX_PAIRS_PER_ENTRY = 32
_SHINGLES_PER_TILE = 2_000_000
_MIN_BLOCKS = 8


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.75,
    width: int = 5,
    orders: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return only the integer key, ``n_shingles`` and ``component_id`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct
    sequences of ``width`` words; a shorter document is a single shingle. Documents are connected if
    they reach the Jaccard ``similarity``, and ``component_id`` is their component's smallest key.

    A text that is null or has no words has an empty set and matches nothing. Rows sharing a key
    form one document with the union of their sets. A null key yields null in both result columns.
    """
    components = _assign_components(
        _select_keyed_docs(docs, key, text), Threshold.of(similarity), width, orders
    )
    doc_keys = docs.select(named(key).cast("long").alias("doc"))
    return lookup_join(doc_keys, components, ["doc"]).toDF(
        key, "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.75,
    width: int = 5,
    orders: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest key in each cluster from ``cluster_near_duplicates``.

    That document's rows are deduplicated on key and text. All rows with a null key are kept.
    """
    keyed_docs = _select_keyed_docs(docs, key, text)
    components = _assign_components(keyed_docs, Threshold.of(similarity), width, orders)
    doc_col = unique_column_name("doc", docs)
    dropped_col = unique_column_name("dropped", docs)
    duplicate_flags = materialize(
        components.join(keyed_docs.groupBy("doc").count(), "doc")
        .withColumn(dropped_col, F.col("component") != F.col("doc"))
        .filter(F.col(dropped_col) | (F.col("count") > 1))
        .select(F.col("doc").alias(doc_col), dropped_col)
    )
    flagged = lookup_join(
        docs.withColumn(doc_col, named(key).cast("long")), duplicate_flags, [doc_col]
    )
    deduped = flagged.filter(F.col(dropped_col).isNull())
    if not duplicate_flags.filter(~F.col(dropped_col)).isEmpty():
        deduped = deduped.union(
            flagged.filter(~F.col(dropped_col)).dropDuplicates([doc_col, text])
        )
    return deduped.drop(doc_col, dropped_col)


def _select_keyed_docs(docs: DataFrame, key: str, text: str) -> DataFrame:
    selected = docs.select(
        named(key).cast("long").alias("doc"), named(text).cast("string").alias("text")
    )
    return selected.filter(F.col("doc").isNotNull())


@stored_result
def _assign_components(
    docs: DataFrame, threshold: Threshold, width: int, orders: int
) -> DataFrame:
    shingle_sets = build_shingle_sets(docs, width, threshold)
    candidate_sets = shingle_sets.filter(F.col("n_shared").isNotNull())
    distinct_sets = materialize(
        candidate_sets.groupBy("fingerprint").agg(
            F.min("doc").alias("doc"),
            F.count("*").alias("n"),
            *(
                F.first(name).alias(name)
                for name in ("size", "n_shared", "typicality", "prefix")
            ),
        )
    )
    canonical_docs = distinct_sets.filter(F.col("n") > 1).select(
        "fingerprint", F.col("doc").alias("original")
    )
    duplicates = lookup_join(
        candidate_sets.select("doc", "fingerprint"),
        canonical_docs,
        ["fingerprint"],
        "inner",
    )
    verifier = _Verifier(candidate_sets, threshold, orders)
    edges = [
        duplicates.select("doc", "original"),
        *_find_similarity_edges(_index(distinct_sets), verifier),
    ]
    components = connected_components(reduce(DataFrame.union, edges)).toDF(
        "doc", "component"
    )
    return (
        shingle_sets.select("doc", "size")
        .join(components, "doc", "left")
        .withColumn("component", F.coalesce("component", "doc"))
    )


def _index(shingle_sets: DataFrame) -> DataFrame:
    """Index each prefix shingle with its predecessor and the shared shingle count from it on."""
    shifted = F.slice(
        F.array_prepend("prefix", F.lit(None).cast("long")), 1, F.size("prefix")
    )
    pairs = F.arrays_zip(F.col("prefix").alias("shingle"), shifted.alias("previous"))
    return shingle_sets.select(
        "doc", "size", "n_shared", "typicality", F.posexplode(pairs)
    ).select(
        "col.shingle",
        "col.previous",
        "doc",
        "size",
        "typicality",
        (F.col("n_shared") - F.col("pos")).alias("ahead"),
        F.col("doc").alias("component"),
    )


def _find_similarity_edges(
    entries: DataFrame, verifier: "_Verifier"
) -> list[DataFrame]:
    """Return edge DataFrames whose union has the same components as the full similarity graph."""
    edges, prev_n_pairs = [], math.inf
    for iteration in count():
        entries, n_entries, n_pairs = _find_unresolved_entries(
            entries, verifier.threshold
        )
        if not n_entries:
            return edges
        should_use_pivots = (
            _MAX_PAIRS_PER_ENTRY * n_entries < n_pairs <= prev_n_pairs / 2
        )
        if iteration and not should_use_pivots:
            return [
                *edges,
                verifier.links(_remaining_pairs(entries, verifier.threshold)),
            ]
        # Pivot on the most typical document first, then on random ones outside the main component.
        random_rank = F.xxhash64("doc", F.lit(iteration))
        priority = F.struct("stray", random_rank) if iteration else F.col("typicality")
        merged = connected_components(verifier.links(_pivot_pairs(entries, priority)))
        entries = (
            lookup_join(entries, merged.toDF("component", "merged"), ["component"])
            .withColumn("component", F.coalesce("merged", "component"))
            .drop("merged", "stray")
        )
        edges.append(merged)
        prev_n_pairs = n_pairs


def _find_unresolved_entries(
    entries: DataFrame, threshold: Threshold
) -> tuple[DataFrame, int, float]:
    """Return the entries that could still merge components, with estimated entry and pair counts.

    An entry is flagged ``stray`` if it is outside the most common component for its shingle.
    """
    shingle_stats = materialize(
        entries.groupBy("shingle", "component")
        .agg(F.count("*").alias("n"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.max_by("component", "n").alias("main"),
            (F.sum("n") - F.max("n")).alias("strays"),
            F.sum("n").alias("n"),
            F.min("size").alias("smallest"),
        )
        .filter(F.col("strays") > 0)
    )
    n_entries, n_pairs = shingle_stats.agg(
        F.sum("n"), F.sum(F.col("strays") * 1.0 * F.col("n"))
    ).first()
    if not n_entries:
        return entries, 0, 0
    unresolved = (
        lookup_join(
            entries,
            shingle_stats.select("shingle", "main", "smallest"),
            ["shingle"],
            "inner",
        )
        .filter(threshold.is_met(F.col("ahead"), F.col("size"), F.col("smallest")))
        .withColumn("stray", F.col("component") != F.col("main"))
        .drop("main", "smallest")
    )
    return materialize(unresolved), n_entries, n_pairs


def _member_struct() -> Column:
    return F.struct("doc", "size", "component")


def _pivot_pairs(entries: DataFrame, priority: Column) -> DataFrame:
    """Pair each document with the top-priority pivot of its shingles from another component."""
    candidate = F.struct(priority.alias("merit"), _member_struct().alias("member"))
    pivots = entries.groupBy("shingle").agg(F.max(candidate).alias("pivot"))
    return (
        lookup_join(entries, pivots, ["shingle"], "inner")
        .filter(F.col("component") != F.col("pivot.member.component"))
        .groupBy(_member_struct().alias("one"))
        .agg(F.max("pivot").member.alias("other"))
    )


def _remaining_pairs(entries: DataFrame, threshold: Threshold) -> DataFrame:
    """Return all cross-component pairs that pass the positional filter at their first match."""
    entry = F.struct(_member_struct().alias("member"), "previous", "ahead", "stray")
    minority_entries = entries.filter("stray").select("shingle", entry.alias("one"))
    joined = join_in_blocks(
        minority_entries, entries.select("shingle", entry.alias("other")), ["shingle"]
    )
    left, right = F.col("one"), F.col("other")
    max_overlap = F.least(left.ahead, right.ahead)
    return (
        joined.filter(left.member.component != right.member.component)
        .filter(~right.stray | (left.member.doc < right.member.doc))
        .filter(F.coalesce(left.previous != right.previous, F.lit(True)))
        .filter(threshold.is_met(max_overlap, left.member.size, right.member.size))
        .select(
            F.least(left.member, right.member).alias("one"),
            F.greatest(left.member, right.member).alias("other"),
        )
        .distinct()
    )


class _Verifier:
    """Verifies candidate pairs with the additional prefix filters, then by set intersection."""

    def __init__(self, shingle_sets: DataFrame, threshold: Threshold, orders: int):
        self.threshold, self._orders = threshold, orders
        self._sets = shingle_sets.select("doc", "size", "shingles", "levels")
        self._volume = shingle_sets.agg(F.sum("size")).first()[0] or 0

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return edges between the components of pairs that meet the similarity threshold."""
        pairs = materialize(pairs)
        pairs = pairs.withColumn("tile", self._tile(pairs))
        tile_docs = pairs.select(
            F.col("tile").alias("at"), F.explode(F.array("one.doc", "other.doc"))
        )
        shingle_sets = self._sets.join(tile_docs.toDF("at", "doc").distinct(), "doc")
        threshold, orders = self.threshold, self._orders
        return (
            pairs.groupBy("tile")
            .cogroup(shingle_sets.groupBy("at"))
            .applyInArrow(
                lambda tile_pairs, tile_sets: _verify_pairs(
                    tile_pairs, tile_sets, threshold, orders
                ),
                "one BIGINT, other BIGINT",
            )
        )

    def _tile(self, pairs: DataFrame) -> Column:
        """Assign pairs from the same two document blocks to one tile, so they share shingle sets.

        The number of shingles per tile is bounded, even if one document appears in every pair.
        """
        n_shingles = (
            pairs.agg(F.sum(F.col("one.size") + F.col("other.size"))).first()[0] or 0
        )
        n_blocks = max(
            math.ceil(min(n_shingles, self._volume) / _SHINGLES_PER_TILE), _MIN_BLOCKS
        )
        n_tiles = max(math.ceil(n_shingles / _SHINGLES_PER_TILE), _MIN_BLOCKS)
        block_ids = (
            F.pmod(F.xxhash64(doc_col), F.lit(n_blocks))
            for doc_col in ("one.doc", "other.doc")
        )
        return F.pmod(F.xxhash64(*block_ids), F.lit(n_tiles))


def _verify_pairs(
    pairs: pa.Table, shingle_sets: pa.Table, threshold: Threshold, orders: int
) -> pa.Table:
    """Return the component edges for one tile, skipping pairs that are already connected."""
    rows_by_doc = {row["doc"]: row for row in shingle_sets.to_pylist()}
    parents: dict[int, int] = {}

    def find_root(component: int) -> int:
        while (parent := parents.get(component)) is not None:
            parents[component] = component = parents.get(parent, parent)
        return component

    def get_shingles(doc: int) -> np.ndarray:
        return np.frombuffer(rows_by_doc[doc]["shingles"], np.int64)

    @cache
    def get_prefix(doc: int, order: int) -> np.ndarray:
        """Return the prefix for an ordering; each has coarser frequency bins and its own hash."""
        shingles = get_shingles(doc)
        frequency_bins = np.frombuffer(rows_by_doc[doc]["levels"], np.int8) >> min(
            2 * order, 7
        )
        ranking = np.lexsort(
            [mix64(shingles.view(np.uint64) + np.uint64(order)), frequency_bins]
        )
        return np.sort(
            shingles[
                ranking[
                    : threshold.prefix_length(rows_by_doc[doc]["size"], len(shingles))
                ]
            ]
        )

    flat_pairs = pairs.flatten()
    extra_orders = range(1, orders)
    columns = ("one.doc", "other.doc", "one.component", "other.component")
    for left, right, *components in zip(
        *(flat_pairs[name].to_pylist() for name in columns)
    ):
        low_root, high_root = sorted(map(find_root, components))
        if (
            low_root != high_root
            and all(
                _intersection_size(get_prefix(left, order), get_prefix(right, order))
                for order in extra_orders
            )
            and threshold.is_met(
                _intersection_size(get_shingles(left), get_shingles(right)),
                rows_by_doc[left]["size"],
                rows_by_doc[right]["size"],
            )
        ):
            parents[high_root] = low_root
    return pa.table(
        [pa.array(list(side), pa.int64()) for side in (parents, parents.values())],
        ["one", "other"],
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the values common to two sorted, non-empty sets."""
    return np.count_nonzero(left[left[:-1].searchsorted(right)] == right)
