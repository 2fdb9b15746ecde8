"""Compute shortest paths within many independent graphs."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame

from ironferry.sql import sql
from ironferry.workspace import (
    lookup_side,
    materialize,
    materialize_measuring,
    prevent_broadcast,
)

# Graphs with at most this many edges are searched within a single task; larger ones use iterative joins.
SMALL_GRAPH_EDGES = 1_000
# The equivalent threshold for searches from given start nodes, which take only linear time per start node.
MAX_IN_MEMORY_EDGES = 100_000
PATHS_PER_BATCH = 100_000

PATH_SCHEMA = "graph bigint, source string, target string, distance int"


def _breadth_first_search(
    edges: Iterable[tuple[str, str]], starts: Iterable[str]
) -> Iterator[tuple[str, str, int]]:
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
    for source in starts:
        frontier, visited, distance = neighbours[source], set(), 1
        while frontier:
            yield from ((source, target, distance) for target in frontier)
            visited |= frontier
            frontier = {
                neighbour
                for node in frontier
                for neighbour in neighbours.get(node, ())
                if neighbour not in visited
            }
            distance += 1


def _search_graphs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    paths = (
        (graph, *path)
        for batch in batches
        for graph, sources, targets, starts in batch.itertuples(index=False)
        for path in _breadth_first_search(zip(sources, targets), starts)
    )
    return map(pd.DataFrame, batched(paths, PATHS_PER_BATCH))


def _search_in_tasks(edges: DataFrame) -> DataFrame:
    return sql(
        """SELECT graph, edges.source, edges.target, starts
           FROM (SELECT graph, collect_list(struct(source, target)) AS edges,
                        collect_set(IF(is_start, source, NULL)) AS starts
                 FROM small GROUP BY graph)""",
        small=edges,
    ).mapInPandas(_search_graphs, PATH_SCHEMA)


def _search_by_path_doubling(edges: DataFrame) -> DataFrame:
    """Iteratively extend the shortest paths of exactly ``span`` hops by all known paths, doubling ``span``."""
    paths = edges.selectExpr("graph", "source", "target", "1 AS distance")
    span = max_distance = 1
    while max_distance == span:
        extended = sql(
            f"""
            SELECT graph, source, target, min(distance) AS distance
            FROM (SELECT * FROM paths
                  UNION ALL
                  SELECT /*+ MERGE(head) */ head.graph, head.source, tail.target, head.distance + tail.distance
                  FROM paths head JOIN paths tail ON head.graph = tail.graph AND head.target = tail.source
                  WHERE head.distance = {span})
            GROUP BY ALL""",
            paths=paths,
        )
        paths, max_distance = materialize_measuring(extended, "max(distance)")
        span *= 2
    return paths


def _initial_shortcuts(edges: DataFrame) -> DataFrame:
    """Select one edge per node whose target has an outgoing edge, excluding self-loops."""
    return sql(
        """SELECT /*+ MERGE(later) */ graph, source, min(target) AS target, 1 AS distance
           FROM edges first SEMI JOIN edges later ON first.graph = later.graph AND first.target = later.source
           WHERE source != target GROUP BY graph, source""",
        edges=edges,
    )


def _extend_paths(paths: DataFrame, steps: DataFrame) -> DataFrame:
    """Extend each path by every edge in ``steps`` that starts at the path's target."""
    return sql(
        """SELECT /*+ MERGE(path) */ path.graph, path.source, step.target, path.distance + step.distance AS distance
           FROM paths path JOIN steps step ON path.graph = step.graph AND path.target = step.source""",
        paths=paths,
        steps=steps,
    )


def _expand_frontier(edges: DataFrame, most_edges: int) -> DataFrame:
    """Search from the start nodes only, extending new or shortened paths by one edge per iteration.

    A long chain would need one iteration per hop, so each iteration also adds one shortcut per node along a chosen
    chain, twice as long as the last (pointer jumping). This adds O(log n) edges per node rather than all pairs.
    """
    steps = edges.selectExpr("graph", "source", "target", "1 AS distance")
    paths = edges.where("is_start").selectExpr(
        "graph", "source", "target", "1 AS distance", "true AS is_new"
    )
    shortcuts = _initial_shortcuts(steps)
    span = 1
    frontier_size = True
    while frontier_size:
        if shortcuts is not None:
            doubled = (
                _extend_paths(shortcuts, shortcuts)
                .where("source != target")
                .drop("distance")
            )
            (materialized, shortcut_count), span = (
                materialize_measuring(doubled, "count(*)"),
                2 * span,
            )
            steps = steps.union(
                shortcuts := materialized.selectExpr("*", f"{span} AS distance")
            )
            shortcuts = shortcuts if shortcut_count and span < most_edges else None
        updated_paths = sql(
            """SELECT graph, source, target, min(distance) AS distance,
                      NOT min(distance) <=> min(IF(is_known, distance, NULL)) AS is_new
               FROM (SELECT * EXCEPT (is_new), true AS is_known FROM paths UNION ALL SELECT *, false FROM found)
               GROUP BY graph, source, target""",
            paths=paths,
            found=_extend_paths(paths.where("is_new"), steps),
        )
        paths, frontier_size = materialize_measuring(updated_paths, "count_if(is_new)")
    return paths.drop("is_new")


def _find_shortest_paths(
    edges: DataFrame,
    small_graph_edges: int,
    search_large: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Find the shortest paths that begin with an edge flagged ``is_start``."""
    edges, edge_count = materialize_measuring(
        edges.select("graph", "source", "target", "is_start").distinct(), "count(*)"
    )
    if edge_count <= small_graph_edges:
        return _search_in_tasks(edges)
    graph_sizes = edges.groupBy("graph").count().where(f"count > {small_graph_edges}")
    large_graphs, max_edges = materialize_measuring(graph_sizes, "max(count)")
    if not max_edges:
        return _search_in_tasks(edges)
    large_graphs = lookup_side(large_graphs)
    small_graph_paths = _search_in_tasks(edges.join(large_graphs, "graph", "anti"))
    return small_graph_paths.union(
        search_large(materialize(edges.join(large_graphs, "graph", "semi")), max_edges)
    )


def shortest_paths(
    edges: DataFrame, small_graph_edges: int = SMALL_GRAPH_EDGES
) -> DataFrame:
    """Return the minimum ``distance`` for each node pair connected by one or more ``(graph, source, target)`` edges.

    Handles cycles and chains of any length. The in-memory and distributed searches return the same rows.
    """
    return _find_shortest_paths(
        edges.selectExpr("*", "true AS is_start"),
        small_graph_edges,
        lambda df, _: _search_by_path_doubling(df),
    )


def shortest_paths_from(
    starts: DataFrame, edges: DataFrame, small_graph_edges: int = MAX_IN_MEMORY_EDGES
) -> DataFrame:
    """Return the ``shortest_paths`` from each ``(graph, source)`` in ``starts``; other graphs are not searched."""
    flagged_edges = sql(
        """SELECT graph, source, target, is_start IS TRUE AS is_start
           FROM edges SEMI JOIN starts USING (graph)
           LEFT JOIN (SELECT DISTINCT graph, source, true AS is_start FROM starts) USING (graph, source)""",
        edges=edges,
        starts=prevent_broadcast(starts),
    )
    return _find_shortest_paths(flagged_edges, small_graph_edges, _expand_frontier)
