"""Distributed connected components for graphs with any orderable node type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from chargesift.operators.skew import attach
from chargesift.scratch import materialize_and_count, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with the lowest node in its connected ``component``.

    Edges point from a ``high`` node to a ``low`` one and are redirected to lower nodes until each
    component is a star. This is the alternating algorithm of Kiveris et al., "Connected Components
    in MapReduce and Beyond"; the number of iterations is logarithmic in the length of a chain.
    """
    edges, num_moved = materialize_and_count(edges)
    while num_moved:
        previous = edges
        edges, num_moved = materialize_and_count(
            _small_star(_large_star(previous)), "moved"
        )
        release(previous)
    roots = edges.selectExpr("low AS node", "low AS component").distinct()
    return edges.selectExpr("high AS node", "low AS component").unionByName(roots)


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to its lowest neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return attach(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    return (
        attach(edges, _find_min_neighbours(edges), ["high"])
        .selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low <> lowest AS moved",
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )
