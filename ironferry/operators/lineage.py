"""Trace field-level lineage through the assignments and procedure calls of each program.

``scoped_statements`` is always the output of ``programs.with_procedures``, and ``requests`` lists the
files to trace as distinct ``(program_id, owner)`` rows.
"""

from pyspark.sql import DataFrame

from ironferry.operators import programs
from ironferry.operators.graph import shortest_paths_from, shortest_paths
from ironferry.sql import sql
from ironferry.workspace import prevent_broadcast

NO_LOGIC_MESSAGE = "No logic found for this field"


def transitive_dependencies(
    parsed: DataFrame, start_fields: DataFrame | None = None
) -> DataFrame:
    """Return each ``field`` with every field it transitively ``depends_on`` and the shortest ``distance``.

    If ``start_fields`` is given, only those fields are traced.
    """
    edges = programs.setters(parsed).where("source_field IS NOT NULL")
    edges = edges.selectExpr(
        "program_id AS graph", "field AS source", "source_field AS target"
    )
    if start_fields is None:
        paths = shortest_paths(edges)
    else:
        paths = shortest_paths_from(
            start_fields.selectExpr("program_id AS graph", "field AS source"), edges
        )
    return paths.toDF("program_id", "field", "depends_on", "distance")


def call_paths(calls: DataFrame) -> DataFrame:
    """Return each ``caller`` with every reachable ``callee`` procedure and the shortest call distance."""
    edges = calls.where("caller IS NOT NULL AND callee_first IS NOT NULL")
    paths = shortest_paths(
        edges.selectExpr("program_id AS graph", "caller AS source", "callee AS target")
    )
    return paths.toDF("program_id", "caller", "callee", "distance")


def procedure_reachability(scoped_statements: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each procedure's transitive caller and callee counts, recursion flag and minimum depth from the job."""
    return sql(
        """
        WITH entered AS (
            SELECT DISTINCT program_id, callee AS caller, 1 AS entry_depth
            FROM calls WHERE caller IS NULL AND callee_first IS NOT NULL),
        facts AS (
            SELECT program_id, name, 0 AS callers, 0 AS callees, false AS is_recursive, int(NULL) AS depth FROM routines
            UNION ALL
            SELECT program_id, caller, 0, 0, false, entry_depth FROM entered
            UNION ALL
            SELECT program_id, stack(2, callee, 1, 0, caller = callee, entry_depth + distance,
                                        caller, 0, 1, false, NULL)
            FROM paths LEFT JOIN entered USING (program_id, caller))
        SELECT program_id, name AS procedure_name, int(sum(callers)) AS callers, int(sum(callees)) AS callees,
               bool_or(is_recursive) AS is_recursive, min(depth) AS call_depth
        FROM facts GROUP BY program_id, name""",
        calls=calls,
        paths=prevent_broadcast(call_paths(calls)),
        routines=programs.procedures(scoped_statements),
    )


def _upstream_fields(outputs: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Pair each output field with itself and each of its upstream fields, in the ``feeder`` column."""
    return sql(
        """
        SELECT program_id, owner, field, field AS feeder, 0 AS distance FROM outputs
        UNION ALL
        SELECT program_id, owner, field, depends_on, distance
        FROM outputs JOIN depends USING (program_id, field) WHERE depends_on != field""",
        outputs=outputs,
        depends=prevent_broadcast(dependencies),
    )


def requested_fields(fields: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter ``fields`` to the files being traced."""
    return fields.join(requests, ["program_id", "owner"], "semi")


def input_impact(
    fields: DataFrame, requests: DataFrame, dependencies: DataFrame
) -> DataFrame:
    """Count the downstream outputs of each field that is not in an output file, a report or working storage."""
    return sql(
        """
        WITH fed AS (
            SELECT program_id, feeder AS field, int(count(*)) AS output_fields,
                   size(collect_set(owner)) AS output_owners, min(distance) AS min_distance
            FROM feeders GROUP BY program_id, feeder)
        SELECT program_id, owner, field, coalesce(output_fields, 0) AS output_fields,
               coalesce(output_owners, 0) AS output_owners, min_distance
        FROM fields ANTI JOIN requests USING (program_id, owner) LEFT JOIN fed USING (program_id, field)
        WHERE owner != 'WORKING' AND report_name IS NULL""",
        fields=fields,
        requests=requests,
        feeders=_upstream_fields(requested_fields(fields, requests), dependencies),
    )


def procedure_context(scoped_statements: DataFrame, calls: DataFrame) -> DataFrame:
    """Collect the statements on the call paths to each procedure (``host``).

    These are its call sites, plus the call sites and the first and last statements of its transitive callers.
    """
    return sql(
        """
        WITH mentions AS (
            SELECT program_id, callee AS name, stmt_no, true AS is_call FROM calls WHERE callee_first IS NOT NULL
            UNION ALL
            SELECT program_id, name, explode(array(first_stmt, last_stmt)), false FROM routines)
        SELECT program_id, host, collect_set(stmt_no) AS approach
        FROM (SELECT program_id, name AS host, stmt_no FROM mentions WHERE is_call
              UNION ALL
              SELECT program_id, callee, stmt_no
              FROM (SELECT *, caller AS name FROM paths) JOIN mentions USING (program_id, name))
        GROUP BY ALL""",
        calls=calls,
        paths=prevent_broadcast(call_paths(calls)),
        routines=programs.procedures(scoped_statements),
    )


def block_context(scoped_statements: DataFrame) -> DataFrame:
    """Collect the opening, branch and closing statements of each statement's enclosing blocks as ``framing``."""
    return sql(
        """
        SELECT program_id, stmt_no, flatten(collect_list(frame)) AS framing
        FROM (SELECT program_id, array_compact(concat(array(open_stmt), branch_stmts, array(close_stmt))) AS frame
              FROM blocks)
        LATERAL VIEW explode(sequence(frame[0], array_max(frame))) AS stmt_no
        GROUP BY ALL""",
        blocks=programs.blocks(scoped_statements),
    )


def widen(
    seeds: DataFrame,
    scoped_statements: DataFrame,
    procedure_ctx: DataFrame,
    block_ctx: DataFrame,
) -> DataFrame:
    """Expand each ``topic``'s seed statements with their procedure context, then add the block context of both.

    ``seeds`` has columns ``(program_id, owner, topic, stmt_no, host)``. The result includes the statement text.
    """
    return sql(
        """
        WITH reached AS (
            SELECT DISTINCT program_id, owner, topic, stmt_no
            FROM (SELECT program_id, owner, topic, host, collect_set(stmt_no) AS own FROM seeds GROUP BY ALL)
            LEFT JOIN by_procedure USING (program_id, host)
            LATERAL VIEW explode(concat(own, coalesce(approach, array()))) AS stmt_no),
        framed AS (
            SELECT DISTINCT program_id, owner, topic, kept AS stmt_no
            FROM reached LEFT JOIN by_block USING (program_id, stmt_no)
            LATERAL VIEW explode(concat(array(stmt_no), coalesce(framing, array()))) AS kept)
        SELECT program_id, owner, topic, stmt_no, array_join(words, ' ') AS statement
        FROM framed JOIN statements USING (program_id, stmt_no)""",
        seeds=seeds,
        statements=prevent_broadcast(scoped_statements),
        by_procedure=procedure_ctx,
        by_block=prevent_broadcast(block_ctx),
    )


def setter_seeds(
    scoped_statements: DataFrame, outputs: DataFrame, dependencies: DataFrame
) -> DataFrame:
    """Return the statements that assign each output field (``topic``) or any of its upstream fields."""
    return sql(
        """SELECT program_id, owner, field AS topic, stmt_no, host
           FROM feeders JOIN (SELECT program_id, field AS feeder, stmt_no, routine.name AS host FROM setters)
           USING (program_id, feeder)""",
        feeders=_upstream_fields(outputs, dependencies),
        setters=programs.setters(scoped_statements),
    )


def selection_seeds(
    scoped_statements: DataFrame, outputs: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return, for each output file, the statements that skip a record (``filter``) or print its ``report``."""
    return sql(
        """
        WITH files AS (SELECT program_id, owner, report_name AS callee FROM outputs WHERE position = 1)
        SELECT program_id, owner, 'filter' AS topic, stmt_no, routine.name AS host
        FROM files JOIN statements USING (program_id)
        WHERE in_job AND array_contains(words, 'GO')
              AND array_contains(transform(words, (word, at) -> slice(words, at + 1, 3)), array('GO', 'TO', 'JOB'))
        UNION ALL
        SELECT program_id, owner, 'report',
               explode(array_compact(array(stmt_no, routine.first_stmt, routine.last_stmt))), routine.name
        FROM files JOIN calls USING (program_id, callee) JOIN statements USING (program_id, stmt_no)""",
        outputs=outputs,
        statements=scoped_statements,
        calls=calls,
    )


def field_explanations(outputs: DataFrame, expanded_statements: DataFrame) -> DataFrame:
    """Join each output field to its lineage statements, using statement number 0 if it is never assigned."""
    return sql(
        """SELECT program_id, owner AS output_file, field, position, coalesce(stmt_no, 0) AS stmt_no, statement
           FROM outputs LEFT JOIN (SELECT *, topic AS field FROM widened) USING (program_id, owner, field)""",
        outputs=outputs,
        widened=expanded_statements,
    )


def report_lines(explanations: DataFrame, program_names: DataFrame) -> DataFrame:
    """Format one report per program and output file, as lines to write in ``position`` and ``stmt_no`` order."""
    return sql(
        rf"""
        SELECT concat_ws('-', regexp_replace(program_name, r'\.[^.]*\z', ''), program_id, output_file || '.txt')
                   AS path,
               position, stmt_no,
               concat_ws('\n', IF(row_number() OVER (PARTITION BY program_id, output_file, field ORDER BY stmt_no) = 1,
                                  concat_ws(' ', repeat('-', 20), field, repeat('-', 20)), NULL),
                         coalesce(statement, '{NO_LOGIC_MESSAGE}')) AS line
        FROM explanations JOIN names USING (program_id)""",
        explanations=explanations,
        names=program_names,
    )
