"""Distributed connected components for graphs that do not fit on a single machine."""

from itertools import cycle

from pyspark.sql import DataFrame

from riskloom.functions.sql import aggregate
from riskloom.llm.tables import scratch, stored
from riskloom.operators.lookup import lookup_join_materialized

# Each step is (endpoint to look up the minimum neighbour for, expressions for the replacement edge).
_LARGE_STAR = ("low", ("high", "coalesce(least, low)"))
_SMALL_STAR = ("high", ("IF(low = least, high, low)", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, omitting the minimum nodes themselves.

    ``edges`` has endpoint columns ``a`` and ``b``. Large-star and small-star steps (Kiveris et al.
    2014) alternate until every component is a star, which takes a polylogarithmic number of
    steps. Neighbours are aggregated rather than collected, so node degree is unbounded.
    """
    with scratch(edges.sparkSession) as materialize:
        oriented = edges.filter("a != b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
        edges = materialize(oriented.distinct())
        for key, exprs in cycle((_LARGE_STAR, _SMALL_STAR)):
            adjacency = edges.selectExpr(
                "stack(2, high, low, low, high) AS (node, other)"
            )
            bounds = aggregate(
                adjacency, ["node"], {"least": "min(other)", "most": "max(other)"}
            )
            non_roots = materialize(bounds.filter("least < node"))
            if non_roots.filter("least != most").isEmpty():
                return stored(non_roots.selectExpr("node", "least AS component"))
            minima = non_roots.selectExpr(f"node AS {key}", "least")
            edges = materialize(
                lookup_join_materialized(edges, minima, [key])
                .selectExpr(*exprs)
                .toDF("high", "low")
            )
