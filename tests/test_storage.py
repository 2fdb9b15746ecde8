"""Tests for sinks, directory sources, the shared working directory and the CLI."""

import re
from types import SimpleNamespace

import pytest

from ironferry import cli, workspace
from ironferry.sinks import stored
from ironferry.sinks.files import write_documents, write_ordered
from ironferry.sinks.tables import write_table
from ironferry.sources.folders import list_files, read_documents
from tests.support import assert_same_rows, read_visible_files, collect_rows

EDGE_CASE_PATHS = [
    "../../escape.txt",
    "/rooted",
    "a//b",
    "_hidden/.dot",
    "c:d e+f%41",
    "g[1]{2}*?\\",
    "k=v/語.txt",
]


def test_edge_case_paths_stay_within_output_directory_and_round_trip(spark, tmp_path):
    output_dir = tmp_path / "deep" / "er" / "docs 100%"
    documents = [(path, f"{index}\r\né") for index, path in enumerate(EDGE_CASE_PATHS)]
    write_documents(
        spark.createDataFrame(documents, "path string, content string"), str(output_dir)
    )
    assert all(
        output_dir in path.parents for path in tmp_path.rglob("*") if path.is_file()
    )
    assert_same_rows(collect_rows(read_documents(spark, str(output_dir))), documents)
    assert_same_rows(
        collect_rows(list_files(spark, str(output_dir)).drop("landed_at")),
        [(path, 5) for path in EDGE_CASE_PATHS],
    )


def test_multi_batch_file_is_ordered_with_single_header(spark, tmp_path):
    ids_df = spark.range(50_000)
    lines_df = ids_df.selectExpr(
        "concat(id % 2, '.txt') AS path", "'n' AS header", "string(id) AS line", "id"
    )
    write_ordered(lines_df, str(tmp_path / "out"), order=["id"])
    assert read_visible_files(tmp_path / "out")["1.txt"].split() == [
        "n",
        *map(str, range(1, 50_000, 2)),
    ]


def test_overwrite_backs_up_existing_output(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "precious.txt").write_text("kept")
    assert write_table(spark.range(3), str(tmp_path / "table")).count() == 3
    assert [
        path.read_text() for path in tmp_path.glob("_runs/*/replaced/precious.txt")
    ] == ["kept"]


def test_failed_write_preserves_existing_output(spark, tmp_path):
    existing_df = write_table(spark.range(3), str(tmp_path / "table"))
    failing_df = spark.range(9).selectExpr(
        "IF(id = 8, raise_error('on purpose'), id) AS id"
    )
    with pytest.raises(Exception, match="on purpose"):
        write_table(failing_df, str(tmp_path / "table"))
    assert existing_df.count() == 3


def test_upserts_write_only_deltas_between_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "COMPACTION_INTERVAL", 3)
    table = stored.UpsertTable(
        spark, str(tmp_path), "key int, age int", "key", "age DESC"
    )
    batches = [[(1, 5), (2, 1), (2, 2)], [(1, 4)], [(3, 1)], [(2, 9)], [(4, 1)]]
    for batch_id in (0, 1, 2, 2, 3, 3, 4):
        table.upsert(spark.createDataFrame(batches[batch_id], table.schema), batch_id)
        expected_by_key = dict(
            sorted(row for batch in batches[: batch_id + 1] for row in batch)
        )
        assert_same_rows(collect_rows(table.read()), expected_by_key.items())
    assert [
        spark.read.parquet(version_dir).count()
        for version_dir in table.versions().values()
    ] == [2, 1, 1, 3, 1]
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 2


def test_cluster_requires_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_intermediate_data_is_stored_under_checkpoint_directory(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.new_folder(
        spark, "anything"
    )


def test_collect_bounded_enforces_configurable_row_limit(spark):
    with pytest.raises(
        ValueError, match="more than 5 test rows: raise spark.ironferry.max.test_rows"
    ):
        workspace.collect_bounded(spark.range(6), 5, "test rows")
    spark.conf.set("spark.ironferry.max.test_rows", 6)
    assert len(workspace.collect_bounded(spark.range(6), 5, "test rows")) == 6


def test_cli_runs_job_with_options(spark, tiny_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    result_dir = str(tmp_path / "result")
    cli.main(
        [
            "snapshot_rotation",
            tiny_dir,
            "--cycle",
            "2024-01-12",
            "--out-dir",
            output_dir,
            "--result",
            result_dir,
        ]
    )
    assert [
        str(row.cycle_date) for row in spark.read.parquet(result_dir).collect()
    ] == ["2024-01-12"]
    assert (tmp_path / "out" / "run_log" / "2024-01-12.json").exists()


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.jobs())
