"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected components in MapReduce and beyond" (2014). The number of iterations
is polylogarithmic in the component size, and the edge count never grows. Each step needs only a min
aggregate per node, so adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.staging import stage
from viewtrail.operators.skew import detect_hot_keys, lookup_join
from viewtrail.sources.store import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Rewire edges from a ``node`` to a smaller ``parent`` until each component is a star.

    Returns one row per node, with its component's minimum node as the parent. The minimum node
    itself has no row. Each iteration is materialized in ``store``.
    """
    edges = stage(edges.select("node", "parent").distinct(), store)
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges), store)), store)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's lowest parent, if there is one."""
    joined = _with_lowest_parent(edges, of="parent")
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node, and its other parents, to its lowest parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = _with_lowest_parent(edges, of="node")
    return joined.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _with_lowest_parent(edges: DataFrame, of: str) -> DataFrame:
    min_parents = (
        edges.groupBy("node").agg(F.min("parent").alias("lowest")).toDF(of, "lowest")
    )
    return lookup_join(edges, min_parents, [of], detect_hot_keys(edges, [of]), "left")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "id")
    )
    nodes = endpoints.groupBy("id").agg(
        F.max("has_parent").alias("has_parent"), F.count("*").alias("n")
    )
    return nodes.where("has_parent = 1 AND n > 1").count() == 0
