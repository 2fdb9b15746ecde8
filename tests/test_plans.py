"""Tests for physical plan properties that affect scalability, and for jobs with empty input."""

import re

import pytest

from ironferry import workspace
from ironferry.cli import jobs
from ironferry.plans import lake, landing, records, snapshots
from ironferry.sources.tables import SCHEMAS
from tests.models import Tables
from tests.support import assert_matches_model, collect_rows, write_tables


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def empty_dir(spark, tiny_dir, tmp_path_factory):
    """Create a dataset with the sample's configuration tables and empty data tables."""
    tables = dict.fromkeys(SCHEMAS, ())
    for name in ("live_feeds", "lake_settings"):
        tables[name] = [
            tuple(vars(row).values()) for row in getattr(Tables(tiny_dir), name)
        ]
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Simulate large-cluster planning: disable small-table repartitioning and size-based broadcasts."""
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(workspace, "TASK_INPUT_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "name",
    [
        "cdc_delta_tables",
        "lake_key_checks",
        "pipe_export",
        "delimited_load",
        "load_audit",
    ],
)
def test_results_do_not_depend_on_broadcasts(spark, tiny_dir, nothing_is_small, name):
    assert_matches_model(spark, jobs()[name], tiny_dir)


def test_headers_are_broadcast_only_below_size_threshold(
    spark, tiny_dir, nothing_is_small, monkeypatch
):
    assert "Broadcast" not in get_physical_plan(
        lake.approx_column_cardinality(spark, tiny_dir)
    )
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", 1_000_000)
    assert "BroadcastHashJoin" in get_physical_plan(
        lake.approx_column_cardinality(spark, tiny_dir)
    )


def test_decoding_scans_once_without_shuffle_or_python_udfs(
    spark, tiny_dir, nothing_is_small
):
    plan = get_physical_plan(records.decode_records(spark, tiny_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange hashpartitioning|Python|Arrow", plan)


@pytest.mark.parametrize(
    "name",
    ["item_positions", "duplicate_item_names", "program_blocks", "program_fields"],
)
def test_documents_are_shuffled_once_before_exploding_into_lines(spark, tiny_dir, name):
    plan = get_physical_plan(jobs()[name](spark, tiny_dir))
    assert plan.count("Exchange") == 1
    assert "Generate" not in plan[plan.index("Exchange") :]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    assert "EqualTo(feed,LIFEBOOK)" in get_physical_plan(
        records.decode_master_table(spark, tiny_dir)
    )
    assert "ReadSchema: struct<file_path:string>" in get_physical_plan(
        landing.missing_chunks(spark, tiny_dir)
    )


def test_corrections_are_deduplicated_before_shuffle(spark, tiny_dir):
    plan = get_physical_plan(snapshots.version_history(spark, tiny_dir))
    assert re.search(
        r"Exchange hashpartitioning[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial", plan
    )


def test_landing_directory_is_listed_instead_of_reading_table(spark, tmp_path):
    (tmp_path / "landed_files" / "processed").mkdir(parents=True)
    (
        tmp_path / "landed_files" / "processed" / "A_B_C_20240101-000000-3.tab"
    ).write_text("row")
    missing_chunks_df = landing.missing_chunks(spark, str(tmp_path))
    assert collect_rows(missing_chunks_df) == [
        ("processed", "A_B_C_20240101-000000", 1, 3, [1, 2])
    ]
