"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame

from ironferry.llm.frames import narrow_side, materialise_with_metric
from ironferry.sql import sql


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for edges ``(a, b)``, labelling each component with its smallest node.

    The smallest node itself is not returned. A node's parent is the minimum of its smaller neighbours. Each iteration
    redirects parent edges to the grandparent (pointer jumping) and all other edges to the parents of their endpoints,
    until only star graphs remain. Path lengths halve per iteration, and adjacency lists are never materialised.
    """
    edges = pairs.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS neighbour"
    )
    changed = True
    while changed:
        parents = narrow_side(
            sql(
                "SELECT node, min(neighbour) AS parent FROM edges GROUP BY node",
                edges=edges,
            )
        )
        updated_edges = sql(
            """
            WITH ends AS (
                SELECT e.node, e.neighbour, IF(e.neighbour = own.parent, e.node, own.parent) AS a,
                       coalesce(other.parent, e.neighbour) AS b
                FROM edges e JOIN parents own ON own.node = e.node LEFT JOIN parents other ON other.node = e.neighbour)
            SELECT greatest(a, b) AS node, least(a, b) AS neighbour, max(a != node OR b != neighbour) AS moved
            FROM ends WHERE a != b GROUP BY 1, 2""",
            edges=edges,
            parents=parents,
        )
        edges, changed = materialise_with_metric(updated_edges, "count_if(moved)")
    return edges.selectExpr("node", "neighbour AS component")
