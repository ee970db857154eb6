"""Connected components of an edge list, by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feverline.llm.frames import with_group_totals
from feverline.llm.storage import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each node to the smallest node in its component, given edges between ``node`` and ``root``.

    The smallest node of each component has no row of its own in the result.
    """
    edges = scratch.stage(_orient_edges(edges), "links")
    while not _is_star_forest(edges):
        edges = scratch.stage(
            _small_star(scratch.stage(_large_star(edges), "links")), "links"
        )
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    return edges.filter(F.col("node") != F.col("root")).select(*endpoints).distinct()


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    degrees = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("root").alias("least"))
    )
    return (
        degrees.filter((F.col("degree") > 1) & (F.col("least") < F.col("node"))).count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    neighbours = with_group_totals(
        _symmetrise_edges(edges), "node", ["root"], least=F.min("root")
    )
    larger_neighbours = neighbours.filter(F.col("root") > F.col("node"))
    return larger_neighbours.select(
        F.col("root").alias("node"), F.least("node", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    neighbours = with_group_totals(edges, "node", ["root"], least=F.min("root"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return _orient_edges(
        neighbours.select(source_node.alias("node"), F.col("least").alias("root"))
    )
