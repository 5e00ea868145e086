"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tierflow.operators.joins import join_lookup
from tierflow.sources.workspace import MaterializedTable, materialize_as_table, measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph (columns `a`, `b`) with a representative node of its `component`.

    Each iteration merges every node into a neighbour chosen by hash, which removes a constant fraction of the
    nodes on average. Even long chains therefore need only a logarithmic number of iterations, each on a smaller
    graph than the last. Nodes that have only self-loops are omitted.
    """
    graph = _simplify_graph(edges)
    merges = []
    while graph.row_count:
        targets = measure(_merge_targets(graph.rows, step=len(merges)))
        merges.append(targets)
        graph = _simplify_graph(
            _relabel_nodes(_relabel_nodes(graph.rows, "a", targets), "b", targets)
        )

    if not merges:
        return graph.rows.toDF("node", "component")
    labels = merges[0].rows.toDF("node", "component")
    for targets in merges[1:]:
        labels = _relabel_nodes(labels, "component", targets)
    return labels


def _simplify_graph(edges: DataFrame) -> MaterializedTable:
    """Remove self-loops and duplicate edges."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    distinct_edges = (
        non_loop_edges.select(least("a", "b"), greatest("a", "b"))
        .toDF("a", "b")
        .distinct()
    )
    return measure(distinct_edges, materialize_as_table)


def _merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the node with the smallest sort key among itself and its neighbours.

    The first step orders by node id instead of by hash, so a star centred on its smallest node collapses at once.
    """

    def sort_key(node_col: str) -> Column:
        node_hash = xxhash64(lit(step), node_col) if step else lit(0)
        return struct(node_hash.alias("draw"), col(node_col).alias("node"))

    endpoints = edges.select(
        explode(array("a", "b")).alias("_source"),
        least(sort_key("a"), sort_key("b")).alias("_ticket"),
    )
    return endpoints.groupBy("_source").agg(F.min("_ticket")["node"].alias("_target"))


def _relabel_nodes(
    rows: DataFrame, node_col: str, targets: MaterializedTable
) -> DataFrame:
    """Replace the nodes in `node_col` with their merge targets."""
    joined = join_lookup(
        rows.withColumn("_source", col(node_col)), targets, ["_source"]
    )
    return joined.withColumn(node_col, coalesce("_target", node_col)).drop(
        "_source", "_target"
    )
