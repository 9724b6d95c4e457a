"""Traverse parent-child hierarchies of any depth, including those with cycles.

The input has one row per ``node`` with its ``parent``; a node with a null or unknown parent is a
root. Both traversals use pointer doubling: each iteration replaces a node's pointer with its
target's pointer, so depth d takes about log2(d) iterations. Only unfinished internal nodes are
processed, so a few deep chains do not cause the whole table to be reprocessed. Each iteration is
materialized in scratch space, and the transitive closure is never built.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numeric import null_to_zero
from tallymill.operators.joins import lookup_join
from tallymill.storage import materialize


def find_roots(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root`` and ``depth``; both are null in or below a cycle."""
    pointers = _init_pointers(links)
    resolved_dfs: list[DataFrame] = []

    def build_target_lookup() -> DataFrame:
        return _as_targets(reduce(DataFrame.unionByName, [*resolved_dfs, pointers]))

    # Depths are contiguous, so if an iteration resolves no nodes, no later iteration will.
    while _evaluate_condition(pointers, F.bool_or("arrived") & ~F.bool_and("arrived")):
        next_pointers = lookup_join(
            pointers.filter(~F.col("arrived")),
            build_target_lookup(),
            ["target"],
            "inner",
        ).select(
            "node",
            F.col("next_target").alias("target"),
            (F.col("steps") + F.col("next_steps")).alias("steps"),
            F.col("next_arrived").alias("arrived"),
        )
        resolved_dfs.append(pointers.filter("arrived"))
        pointers = materialize(next_pointers)

    is_root = F.col("next_arrived").isNull()
    reaches_root = F.col("next_arrived")
    return lookup_join(
        links.withColumnRenamed("parent", "target"), build_target_lookup(), ["target"]
    ).select(
        "node",
        F.when(is_root, F.col("node"))
        .when(reaches_root, F.col("next_target"))
        .alias("root"),
        F.when(is_root, 0).when(reaches_root, F.col("next_steps") + 1).alias("depth"),
    )


def count_descendants(links: DataFrame) -> DataFrame:
    """Count the ``children`` and ``descendants`` of each ``node``, excluding the node itself.

    For a node in a cycle, all other nodes in or below that cycle count as descendants.
    """
    is_finished = F.col("target").isNull() & ~F.col("targeted")
    active = _init_counts(links)
    finished_dfs = []
    should_continue = True
    while should_continue:
        state = materialize(_propagate_counts_up(active))
        finished_dfs.append(state.filter(is_finished))
        active = state.filter(~is_finished)
        should_continue = _evaluate_condition(
            state, F.bool_or("changed") & ~F.bool_and(is_finished)
        )

    # Only cycle nodes are still targeted, and ``lowest`` has converged to one ID per cycle.
    cycle_nodes = active.filter("targeted").select("node", "lowest", "children")
    incoming_counts = active.groupBy(F.col("target").alias("node")).agg(
        F.sum("links_in").alias("nodes")
    )
    cycle_counts = (
        cycle_nodes.join(incoming_counts, "node")
        .groupBy("lowest")
        .agg((F.sum("nodes") - 1).alias("below"))
    )
    count_dfs = [
        *finished_dfs,
        active.filter(~F.col("targeted")),
        lookup_join(cycle_nodes, cycle_counts, ["lowest"]),
    ]
    counts = reduce(
        DataFrame.union, (df.select("node", "children", "below") for df in count_dfs)
    )
    return links.join(counts, "node", "left").select(
        "node",
        null_to_zero("children").alias("children"),
        null_to_zero("below").alias("descendants"),
    )


def _init_pointers(links: DataFrame) -> DataFrame:
    """Point each internal node at its parent. Roots point at themselves and start as resolved."""
    parents = links.select(F.col("parent").alias("node")).distinct()
    internal_nodes = materialize(links.join(parents, "node", "left_semi"))
    known_parents = internal_nodes.select(
        F.col("node").alias("parent"), F.lit(True).alias("known")
    )
    is_root = F.col("known").isNull()
    return materialize(
        lookup_join(internal_nodes, known_parents, ["parent"]).select(
            "node",
            F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("target"),
            F.when(is_root, 0).otherwise(1).cast("bigint").alias("steps"),
            is_root.alias("arrived"),
        )
    )


def _init_counts(links: DataFrame) -> DataFrame:
    """Initialize the state of each internal node, with ``below`` counting the first level."""
    child_counts = links.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("links_in"),
        F.count_if(F.col("node") != F.col("parent")).alias("children"),
    )
    return materialize(
        links.join(child_counts, "node").select(
            "node",
            "links_in",
            "children",
            F.col("parent").alias("target"),
            F.col("links_in").alias("below"),
            F.col("node").alias("lowest"),
            F.lit(True).alias("targeted"),
        )
    )


def _propagate_counts_up(state: DataFrame) -> DataFrame:
    """Double the levels covered by ``below`` (descendant count) and ``lowest`` (minimum node ID).

    When both cover k levels, ``target`` is the ancestor k levels up, so the nodes pointing at a
    node cover exactly its next k levels. A node with no incoming pointers never gains new ones.
    """
    incoming = state.groupBy(F.col("target").alias("node")).agg(
        F.sum("below").alias("further_below"), F.min("lowest").alias("further_lowest")
    )
    with_next_target = lookup_join(
        state, _as_targets(state.select("node", "target")), ["target"]
    )
    is_targeted = F.col("further_below").isNotNull()
    min_id = F.least("lowest", "further_lowest")
    return with_next_target.join(incoming, "node", "left").select(
        "node",
        "links_in",
        "children",
        F.col("next_target").alias("target"),
        (F.col("below") + null_to_zero("further_below")).alias("below"),
        min_id.alias("lowest"),
        is_targeted.alias("targeted"),
        ((is_targeted != F.col("targeted")) | (min_id != F.col("lowest"))).alias(
            "changed"
        ),
    )


def _as_targets(state: DataFrame) -> DataFrame:
    return state.select(
        F.col("node").alias("target"),
        *(
            F.col(name).alias(f"next_{name}")
            for name in state.columns
            if name != "node"
        ),
    )


def _evaluate_condition(state: DataFrame, agg_expr: Column) -> bool:
    return bool(state.agg(agg_expr).first()[0])
