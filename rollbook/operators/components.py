"""Connected components by iterative graph contraction."""

from collections.abc import Callable, Iterator, Sequence
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import join_groups
from rollbook.workspace import materialize, materialize_measuring

# Approximate number of edges a task processes at a time, which bounds its memory use.
EDGES_PER_STEP = 500_000


def build_star_edges(
    members_df: DataFrame,
    group_cols: Sequence[str],
    node_col: str,
    join_fn: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame] = join_groups,
) -> DataFrame:
    """Build one ``a``-``b`` edge per member, connecting each group through its smallest node."""
    hubs_df = members_df.groupBy(*group_cols).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("_largest")
    )
    multi_node_df = hubs_df.where(F.col("a") != F.col("_largest"))
    return join_fn(members_df, multi_node_df, group_cols).select(
        "a", F.col(node_col).alias("b")
    )


def connected_components(
    edges_df: DataFrame, edges_per_step: int = EDGES_PER_STEP
) -> DataFrame:
    """Return the ``component`` (smallest node id) and its ``size`` for each connected ``node``.

    Each iteration hashes the nodes with a new seed, merges each node into the lowest-hash node
    that a task finds connected to it, and relabels the edges. A task always sees both endpoints of
    an edge, so the node count shrinks by a steady fraction regardless of topology, and even a long
    chain needs only O(log n) iterations. A high-degree node's edges stay distributed across tasks.
    """
    mappings = []
    remaining_df, _ = _deduplicate_edges(edges_df)
    for seed in count():
        mapping_df = _choose_leaders(remaining_df, seed, edges_per_step)
        mappings.append(mapping_df)
        remaining_df, edge_count = _deduplicate_edges(
            _relabel_nodes(
                _relabel_nodes(remaining_df, "a", mapping_df), "b", mapping_df
            )
        )
        if not edge_count:
            break

    # Compose the mappings in reverse so each join is no larger than that iteration's mapping.
    leaders_df = mappings.pop()
    for mapping_df in reversed(mappings):
        leaders_df = materialize(_relabel_nodes(mapping_df, "leader", leaders_df))
    components_df = leaders_df.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_groups(leaders_df, components_df, ["leader"]).select(
        "node", "component", "size"
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph indexed from 0."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        lower, higher = np.sort([root[src], root[dst]], axis=0)
        np.minimum.at(root, higher, lower)
        while (root != root[root]).any():
            root = root[root]
    return root


def _deduplicate_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    normalized_df = edges_df.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).where("a <> b")
    stored_df, metrics = materialize_measuring(
        normalized_df.distinct(), links=F.count("*")
    )
    return stored_df, metrics["links"] or 0


def _choose_leaders(edges_df: DataFrame, seed: int, edges_per_step: int) -> DataFrame:
    """Map each ``node`` to its ``leader``, the lowest-hash candidate across all tasks."""

    def find_leader_candidates(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for first_batch in batches:
            chunk = pd.concat(
                [
                    first_batch,
                    *islice(batches, edges_per_step // max(len(first_batch), 1)),
                ]
            )
            endpoints = np.concatenate([chunk["a"], chunk["b"]])
            hashes = np.concatenate([chunk["draw_a"], chunk["draw_b"]])
            # The hash is one-to-one on 64-bit ids, so nodes can be indexed by their hashes.
            hashes, first_seen, node_indices = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            root = local_connected_components(*node_indices.reshape(2, -1), len(hashes))
            nodes = endpoints[first_seen]
            yield pd.DataFrame(
                {"node": nodes, "leader": nodes[root], "draw": hashes[root]}
            )

    candidates_df = edges_df.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS draw_a", f"xxhash64({seed}, b) AS draw_b"
    ).mapInPandas(find_leader_candidates, "node bigint, leader bigint, draw bigint")
    return materialize(
        candidates_df.groupBy("node").agg(F.min_by("leader", "draw").alias("leader"))
    )


def _relabel_nodes(df: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their leaders, leaving unmapped nodes unchanged."""
    lookup_df = mapping_df.select(
        F.col("node").alias(node_col), F.col("leader").alias("_moved")
    )
    return (
        df.join(lookup_df, node_col, "left")
        .withColumn(node_col, F.coalesce("_moved", node_col))
        .drop("_moved")
    )
