"""Connected components of an undirected graph by randomised contraction.

Each iteration ranks the nodes in a new pseudo-random order. Every node selects the lowest-ranked
of itself and its neighbours, then merges into that node's own selection. The graph never grows
and is fully contracted in O(log n) iterations regardless of its diameter (Bögeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020).
"""

from collections.abc import Hashable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_lookup
from tillroll.scratch import Workspace, materialize


def connected_components(edges: DataFrame, edges_per_task: int = 200_000) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to a representative node, its ``component``.

    The final iterations would each run a dozen stages on very few rows. Once at most
    ``edges_per_task`` edges remain, a single task finishes with union-find instead, which yields
    the same components.
    """
    with Workspace() as workspace:
        edges = workspace.materialize(edges.select("a", "b"), "edges")
        merge_history = []
        while edges.count() > edges_per_task:
            merges = workspace.materialize(
                _select_merges(edges, seed=len(merge_history)), "merges"
            )
            edges = workspace.replace(edges, _contract_edges(edges, merges), "edges")
            merge_history.append(merges)
        # Later iterations are smaller, so applying the merges in reverse joins the least data.
        labels = _run_union_find(edges)
        for merges in reversed(merge_history):
            labels = join_lookup(
                merges, labels.toDF("component", "final"), "component"
            ).select("node", F.coalesce("final", "component").alias("component"))
        return materialize(labels, "components")


def _select_merges(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("node")
        )

    min_endpoint = F.least(rank_node("a"), rank_node("b")).alias("first_end")
    parents = (
        edges.select(F.explode(F.array("a", "b")).alias("node"), min_endpoint)
        .groupBy("node")
        .agg(F.min("first_end")["node"].alias("pick"))
    )
    return join_lookup(parents, parents.toDF("pick", "component"), "pick").drop("pick")


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        merged = join_lookup(
            edges, merges.withColumnRenamed("node", endpoint), endpoint
        )
        edges = merged.drop(endpoint).withColumnRenamed("component", endpoint)
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _run_union_find(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parents = {}

        def find_root(node: Hashable) -> Hashable:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node], node = parents[parent], parent
            return node

        for batch in batches:
            for a, b in zip(batch["a"], batch["b"]):
                smaller, larger = sorted([find_root(a), find_root(b)])
                parents[larger] = smaller
        if nodes := list(parents):
            yield pd.DataFrame(
                {"node": nodes, "component": [find_root(node) for node in nodes]}
            )

    return edges.coalesce(1).mapInPandas(
        union_find, edges.toDF("node", "component").schema
    )
