"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration uses a new pseudo-random ordering and merges every node into the minimum of itself
and its neighbours. The graph shrinks by a constant factor per iteration, so even a long chain needs
only a logarithmic number of iterations, and the total work is linear in the number of edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.operators.joins import fits_broadcast, skew_aware_join
from hourbook.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in an (``a``, ``b``) edge list with its connected ``component``.

    The label is a deterministically chosen node of the component. Nodes that only have self-loops
    are omitted.
    """
    edges_df = _simplify_edges(edges_df)
    labels_df = None
    seed = 0
    while not edges_df.isEmpty():
        merges_df = _compute_merges(edges_df, seed)
        edges_df = _simplify_edges(
            _relabel_nodes(
                _relabel_nodes(edges_df, "a", merges_df, "b"), "b", merges_df, "a"
            )
        )
        labels_df = (
            merges_df
            if labels_df is None
            else _relabel_nodes(labels_df, "component", merges_df, "node")
        )
        if not fits_broadcast(merges_df):
            labels_df = materialize(labels_df)
        seed += 1
    return edges_df.toDF("node", "component") if labels_df is None else labels_df


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    normalized_df = edges_df.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(normalized_df.distinct())


def _compute_merges(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``component`` it merges into in this iteration."""
    candidates_df = edges_df.selectExpr(
        "stack(4, a, a, a, b, b, b, b, a) AS (node, choice)"
    )
    representative = F.expr(f"min_by(choice, xxhash64({seed}, choice)) AS component")
    return materialize(candidates_df.groupBy("node").agg(representative))


def _relabel_nodes(
    df: DataFrame, node_col: str, merges_df: DataFrame, other_col: str
) -> DataFrame:
    """Replace each node in ``node_col`` with its merge target, leaving unmatched nodes as is."""
    mapping_df = merges_df.selectExpr(f"node AS {node_col}", "component AS _merged")
    joined_df = skew_aware_join(df, mapping_df, node_col, "left", spread_by=other_col)
    return joined_df.selectExpr(
        other_col, f"coalesce(_merged, {node_col}) AS {node_col}"
    )
