"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never grows, and both steps use salted joins to handle skew from high-degree
nodes. Before each iteration, every task contracts its partition's edges into stars, which
eliminates most iterations.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    stack,
    when,
)

from finishline.llm.frames import materialize
from finishline.operators.joins import with_group_aggregates


def connected_components(
    input_edges: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` must have two columns of the same orderable type. Root nodes have no output
    row of their own. Each task holds about ``edges_per_task`` edges in memory at a time.
    """
    edges = materialize(input_edges.toDF("node", "root"), "links")
    while True:
        coalesced = edges.coalesce(1 + edges.count() // edges_per_task)
        contracted = coalesced.mapInArrow(
            lambda batches: _contract_edges(batches, edges_per_task), edges.schema
        )
        edges = materialize(contracted, "stars")
        if _is_star_forest(edges):
            return edges
        edges = materialize(_small_star(_large_star(edges)), "links")


def join_component_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each row's component ``root`` by joining on ``node``. Isolated nodes are their own root."""
    return df.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars using union-find, preserving connectivity."""
    parents = {}

    def find_root(node):
        path = []
        while node in parents:
            path.append(node)
            node = parents[node]
        parents.update(dict.fromkeys(path, node))
        return node

    def flush_stars(schema: pa.Schema) -> pa.RecordBatch:
        nodes = list(parents)
        star_edges = pa.record_batch(
            [nodes, list(map(find_root, nodes))], schema=schema
        )
        parents.clear()
        return star_edges

    for batch in batches:
        for edge in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted(map(find_root, edge))
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= max_edges:
            yield flush_stars(batch.schema)
    if parents:
        yield flush_stars(batch.schema)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = stack(lit(2), "node", "root", "root", "node")
    return edges.select(both_directions.alias("node", "neighbour"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    num_smaller = count_if(col("neighbour") < col("node"))
    is_inner = ((num_smaller > 0) & (count("*") > 1)).alias("is_inner")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_inner)
        .filter("is_inner")
        .count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    df = with_group_aggregates(
        _symmetrize_edges(edges),
        ["node"],
        "neighbour",
        [F.min("neighbour").alias("low")],
    )
    larger = df.filter(col("neighbour") > col("node"))
    rewired = larger.select(
        col("neighbour").alias("node"), least("low", "node").alias("root")
    )
    return rewired.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node among them."""
    df = with_group_aggregates(edges, ["node"], "root", [F.min("root").alias("low")])
    node = when(col("root") == col("low"), col("node")).otherwise(col("root"))
    return df.select(node.alias("node"), col("low").alias("root")).distinct()
