"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected components in MapReduce and beyond" (2014). Each node's minimum
neighbour is aggregated and joined back, so no task has to collect a full neighbourhood.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from hazeline.llm.frames import Store, skew_aware_join, materialize


def connected_components(
    input_edges: DataFrame, store: Store = materialize
) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest id in its component.

    Roots have no row of their own. Self-loops, null endpoints and duplicate edges are ignored.
    """
    a, b = col("a"), col("b")
    valid_edges = input_edges.toDF("a", "b").filter(a != b)
    edges = store(
        valid_edges.select(greatest(a, b), least(a, b)).toDF("node", "root").distinct()
    )
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = skew_aware_join(edges, min_neighbours_df, "root", "left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = skew_aware_join(edges, _min_neighbours(edges), "node")
    return joined_df.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, points)"
    )
    is_unconverged = bool_or("points") & (count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
