"""Connected components of a graph of any size and shape."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from starplate.operators.joins import skew_join
from starplate.session import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` to rows with a unique ``node``, given undirected edges from ``a`` to ``b``.

    Each component is labelled with one of its nodes. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): in each iteration, every node picks the lowest-hash node among itself and its neighbours,
    then merges into that node's own representative. The graph shrinks by a constant factor in expectation,
    so even a long chain needs only a logarithmic number of iterations. No step collects adjacency lists,
    and every iteration is materialized.
    """
    active_edges = materialize(_simplify_edges(edges))
    mappings = []
    while not active_edges.isEmpty():
        representatives = _find_representatives(active_edges, seed=len(mappings))
        mappings.append(
            materialize(_relabel(representatives, "component", representatives))
        )
        active_edges = materialize(
            _simplify_edges(
                _relabel(_relabel(active_edges, "a", mappings[-1]), "b", mappings[-1])
            )
        )

    # Compose the mappings in reverse order to keep all joins but the final one small.
    while len(mappings) > 1:
        later_mapping = mappings.pop()
        mappings[-1] = materialize(_relabel(mappings[-1], "component", later_mapping))
    singletons = nodes.withColumn("component", col("node"))
    return _relabel(singletons, "component", mappings[0]) if mappings else singletons


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` in ``edges`` to a ``component``: the lowest-hash node among itself and its neighbours."""
    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    node_rank, neighbour_rank = (
        f"struct(xxhash64({seed}, {name}) AS rank, {name} AS node)"
        for name in ("node", "neighbour")
    )
    return adjacency.groupBy("node").agg(
        expr(f"least({node_rank}, min({neighbour_rank})).node AS component")
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping``, leaving unmapped nodes unchanged."""
    joined = skew_join(
        df,
        mapping.selectExpr(f"node AS {column}", "component AS merged_into"),
        [column],
        "left",
    )
    return joined.withColumn(column, coalesce("merged_into", column)).drop(
        "merged_into"
    )
