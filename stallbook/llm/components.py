"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from stallbook.functions.sql import exprs
from stallbook.llm.groups import with_group_aggregates
from stallbook.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (`node`, `root`) edges, map each `node` to its component's minimum as `root`, omitting the roots.

    The iteration count grows with the logarithm of component size rather than with diameter. Each iteration is
    materialized to shared storage, and a node's neighbours are never collected in one place.
    """
    directed_edges = edges.where("node <> root").select(
        exprs(node="greatest(node, root)", root="least(node, root)")
    )
    while True:
        directed_edges = materialize(directed_edges.distinct(), "edges")
        symmetric_edges = directed_edges.selectExpr(
            "stack(2, node, root, root, node) AS (centre, other)"
        )
        degrees = symmetric_edges.groupBy("centre").agg(
            *exprs(degree="count(*)", lowest="min(other)")
        )
        if degrees.where("lowest < centre AND degree > 1").isEmpty():
            return directed_edges
        large_star = _with_min_neighbour(symmetric_edges).where("other > centre")
        small_star = _with_min_neighbour(
            large_star.select(
                exprs(centre="other", other="least(centre, lowest)")
            ).distinct()
        )
        directed_edges = small_star.select(
            exprs(node="IF(other = lowest, centre, other)", root="lowest")
        )


def _with_min_neighbour(neighbours: DataFrame) -> DataFrame:
    return with_group_aggregates(neighbours, "centre", "other", lowest="min(other)")
