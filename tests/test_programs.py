"""Tests for statement, block, call and lineage analysis of report-writer programs."""

import random

import pytest

from ironferry.operators import graph as graph_search
from ironferry.operators.graph import shortest_paths_from, shortest_paths
from ironferry.plans import programs
from tests.models.programs import shortest_distances
from tests.support import (
    assert_matches_model,
    assert_same_rows,
    read_visible_files,
    job_name,
    collect_rows,
    write_tables,
)

DECLARATIONS = """STRAY 1 2 A
FILE IN
  A 1 2 A
  UNUSED 3 2 A
FILE OUT
  TOTAL 1 2 P
  NEVER 3 2 P
  A 5 2 A
B W 2 P
C W 2 P
"""
EXAMPLE_PROGRAM = f"""{DECLARATIONS}JOB INPUT IN START SETUP
IF A = 'GO TO JOB'
  GO TO JOB
ELSE
  PERFORM SUM
END-IF
DISPLAY 'IT''S   A = +
* a comment inside a literal
   LONG' 'TE
   XT'
SETUP. PROC
  MOVE A TO B{" " * 58}00000170
END-PROC.
SUM. PROC
  TOTAL = B + C
END-PROC
DISPLAY 'never closed
"""
STATEMENTS = [
    *(
        f"{target} = {source}"
        for target in ("TOTAL", "B", "C")
        for source in ("A", "B + 1", "C", "-1")
    ),
    *(
        f"{verb} {name}"
        for verb in ("PERFORM", "PERFORM", "PRINT")
        for name in ("P", "Q", "R", "LIST")
    ),
    *(f"{name}. PROC" for name in "PQR"),
    *[
        "IF A = B",
        "ELSE",
        "ELSE-IF C = 1",
        "END-IF",
        "END-IF END-IF END-DO",
        "DO WHILE A",
        "END-DO",
        "END-PROC",
    ]
    * 2,
    "IF A DO END-IF",
    "S PROC. END-PROC",
    "CALL X USING B, 'L', C,",
    "MOVE 'X' TO TOTAL TO",
    "B = C = 1 END-IF",
    "GO TO JOB",
    "PERFORM",
    "JOB START P",
    "REPORT LIST PRINTER PAPER",
    "REPORT OTHER",
    "LINE 1 A, +2 , 'X' C",
    "C = A +",
]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    rng = random.Random(2)
    rows = [
        (
            -1,
            "worked.txt",
            ["OUT", "OUT", "MISSING", None],
            EXAMPLE_PROGRAM.replace("\n", "\r\n"),
        ),
        (0, "null.txt", None, None),
        (
            1,
            "nojob.txt",
            ["OUT", "WORKING"],
            DECLARATIONS + "TOTAL = A\nFILE\nLOST 1 2 A",
        ),
        (2, "../unasked", [], EXAMPLE_PROGRAM),
    ]
    for program_id in range(3, 60):
        job_body = "\n".join(rng.choices(STATEMENTS, k=2 * program_id))
        rows.append(
            (
                program_id,
                "random.txt",
                ["OUT", "PAPER"],
                f"{DECLARATIONS}JOB START P FINISH Q\n{job_body}",
            )
        )
    return write_tables(tmp_path_factory.mktemp("programs"), source_programs=rows)


@pytest.mark.parametrize(
    "job",
    [
        programs.program_statements,
        programs.program_fields,
        programs.program_blocks,
        programs.field_setters,
        programs.procedure_calls,
        programs.field_dependency_closure,
        programs.procedure_call_closure,
        programs.input_field_impact,
        programs.source_lineage,
        programs.record_selection_logic,
    ],
    ids=job_name,
)
def test_job_matches_model(spark, data_dir, job):
    assert_matches_model(spark, job, data_dir)


def test_report_has_a_section_per_field_in_source_order(spark, odd_dir, tmp_path):
    programs.source_lineage(spark, odd_dir, str(tmp_path))
    assert [
        line.strip("- ")
        for line in read_visible_files(tmp_path / "lineage")[
            "worked--1-OUT.txt"
        ].splitlines()
    ] == [
        "TOTAL",
        "JOB INPUT IN START SETUP",
        "IF A = 'GO TO JOB'",
        "ELSE",
        "PERFORM SUM",
        "END-IF",
        "MOVE A TO B",
        "TOTAL = B + C",
        "NEVER",
        "No logic found for this field",
        "A",
        "No logic found for this field",
    ]


@pytest.mark.parametrize("small_graph_edges", [0, 40, 1000])
def test_join_based_and_in_memory_searches_find_same_paths(spark, small_graph_edges):
    rng = random.Random(4)
    graphs = {
        1: {str(node): {str(node + 1)} for node in range(70)},
        2: {str(node): {str((node + 1) % 16)} for node in range(16)},
        3: {
            str(node): {str(rng.randrange(30)) for _ in range(2)} for node in range(30)
        },
        4: {"self": {"self"}},
    }
    edges = [
        (graph_id, src, dst)
        for graph_id, adjacency in graphs.items()
        for src in adjacency
        for dst in adjacency[src]
    ]
    edges_df = spark.createDataFrame(
        edges * 2, "graph bigint, source string, target string"
    )
    expected = [
        (graph_id, src, *path)
        for graph_id, adjacency in graphs.items()
        for src in adjacency
        for path in shortest_distances(adjacency, src).items()
    ]
    assert_same_rows(
        collect_rows(shortest_paths(edges_df, small_graph_edges)), expected
    )
    sources = [(1, "60"), (3, "0"), (3, "0"), (3, "nowhere")]
    paths_df = shortest_paths_from(
        spark.createDataFrame(sources, "graph bigint, source string"),
        edges_df,
        small_graph_edges,
    )
    assert_same_rows(
        collect_rows(paths_df), [path for path in expected if path[:2] in sources]
    )


def test_large_graph_search_converges_quickly_without_computing_all_pairs(
    spark, monkeypatch
):
    row_counts = []
    original_materialize = graph_search.materialize_measuring

    def materialize_and_record_count(df, aggregate):
        materialized_df, metric = original_materialize(df, aggregate)
        row_counts.append(materialized_df.count())
        return materialized_df, metric

    monkeypatch.setattr(
        graph_search, "materialize_measuring", materialize_and_record_count
    )
    adjacency = {str(node): {str(node + 1), f"-{node}"} for node in range(2_000)}
    adjacency["10"].add("500")
    edges = [(1, src, dst) for src in adjacency for dst in adjacency[src]]
    edges_df = spark.createDataFrame(
        edges, "graph bigint, source string, target string"
    )
    paths_df = shortest_paths_from(
        spark.sql("SELECT 1L AS graph, '3' AS source"), edges_df, small_graph_edges=100
    )
    assert_same_rows(
        collect_rows(paths_df),
        [(1, "3", *path) for path in shortest_distances(adjacency, "3").items()],
    )
    assert max(row_counts) <= len(edges) and len(row_counts) < 40
