"""Tests for config-driven change data capture, table roll-forward and nested record reconstruction."""

import json
from decimal import Decimal

import pytest

from ironferry.operators.capture import apply_delta
from ironferry.plans import capture
from ironferry.sinks.bucketed import BucketedTable
from tests.builders import binary_feed, element
from tests.support import (
    assert_matches_model,
    assert_same_rows,
    job_name,
    read_visible_lines,
    collect_rows,
    write_tables,
)

FOLDER = "raw/aa-host/book"
CURRENT = "dl_aa_host_book.curr_book_P"
PREVIOUS = "dl_aa_host_book.prev_book_P"
DELTA_TABLE = "dl_aa_host_book.delta_book_P"
QUARTERS = [element("UNITS", "scomp3", 6, 9), {"times": 2}]
LAYOUT = [
    element("N"),
    [element("FUND"), QUARTERS, {"times": 11, "dependingOn": "N"}],
    element("FEE", "numeric", 5, 2),
]
PARENT = "MRID_NO SeqNum N FEE RecNum"
FUND = "MRID_NO SeqNum subIndex_1 FUND"
QUARTER = "MRID_NO SeqNum subIndex_1"

# File lines keyed by (variant, table). Spaces represent tab delimiters.
FILES = {
    ("current", "P"): [
        PARENT,
        "a 001 01 +1.5 8",
        "b 1 0 x 2",
        "c 1 x -0.001 3",
        "d 1 12 1 4",
        "d 1 2 1 5",
        " 1 0 9 6",
    ],
    ("previous", "P"): [
        PARENT,
        "a +1 01 1.504 1",
        "b 1 0 2 2",
        "b 1 0 2 2",
        "e 1 0  3",
        "f x 0 1 4",
    ],
    ("current", "P-1"): [FUND, "a 1 1 one", "d 1 10 ten", "d 1 2 two", "z 1 1 orphan"],
    ("current", "P-1-1"): [
        f"{QUARTER} subIndex_2 UNITS",
        "a 1 1 2 0",
        "a 1 1 1 1.25",
        "a 1 2 1 7",
        "z 1 1 1 7",
    ],
    ("previous", "Q"): ["MRID_NO SeqNum NOTE", "q 1 gone"],
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    lines = [
        (
            f"{FOLDER}/{variant}/book-{table}/rows.tab",
            line_no,
            "unused",
            line.replace(" ", "\t"),
        )
        for (variant, table), file_lines in FILES.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    lines += [
        ("other/current/t/1.tab", line_no, "unused", line)
        for line_no, line in enumerate(["B|A", "07|x\ty"], 1)
    ]
    feeds = [
        binary_feed("BOOK", {"P ": LAYOUT, "Q": [element("NOTE"), element("NOTE")]})
    ]
    return write_tables(
        tmp_path_factory.mktemp("capture"),
        lake_lines=lines,
        lake_settings=[],
        live_feeds=feeds,
    )


@pytest.mark.parametrize(
    "job",
    [capture.cdc_from_config, capture.lake_roll_forward, capture.nested_record_rebuild],
    ids=job_name,
)
def test_job_matches_model_on_sample_data(spark, sample_dir, job):
    assert_matches_model(spark, job, sample_dir)


def rolled_bucket_paths(spark, out_dir) -> set[str]:
    table = BucketedTable(
        spark, f"{out_dir}/rolled/{FOLDER}/previous/book-P", "unused int", []
    )
    return {
        f"{table.folder}/{bucket.folder}"
        for bucket in table.manifest().buckets.values()
        if bucket.folder
    }


@pytest.fixture
def roll(spark, tmp_path):
    """Provide a function that runs a cycle on key-to-fee mappings, checks its verdict and returns the bucket paths."""

    def run_cycle(
        name: str, previous: dict[int, int], current: dict[int, int]
    ) -> set[str]:
        lines = [
            (
                f"{FOLDER}/{variant}/book-P/rows.tab",
                line_no,
                "unused",
                line.replace(" ", "\t"),
            )
            for variant, fees in (("previous", previous), ("current", current))
            for line_no, line in enumerate(
                [
                    PARENT,
                    *(f"{key} 1 0 {fee} {len(name)}" for key, fee in fees.items()),
                ],
                1,
            )
        ]
        data_dir = write_tables(
            tmp_path / name,
            lake_lines=lines,
            live_feeds=[binary_feed("BOOK", {"P": LAYOUT[::2]})],
        )
        verdicts_df = capture.lake_roll_forward(spark, data_dir, str(tmp_path)).where(
            "stage = 'after'"
        )
        assert collect_rows(verdicts_df.select("prev_rows", "verdict")) == [
            (len(current), "Matching")
        ]
        return rolled_bucket_paths(spark, tmp_path)

    return run_cycle


def test_sparse_changes_are_patched_without_rewriting_buckets(roll, early_patches):
    day1_fees = dict.fromkeys(range(2_000), 1)
    day2_fees = dict.fromkeys(range(20, 2_020), 1) | dict.fromkeys(range(50, 70), 2)
    day3_fees = day1_fees | dict.fromkeys(range(60, 80), 3)
    assert (
        roll("first", day1_fees, day1_fees)
        == roll("second", day1_fees, day2_fees)
        == roll("third", day2_fees, day3_fees)
    )


def test_single_change_rewrites_only_affected_bucket(roll):
    day1_fees = dict.fromkeys(range(100), 1)
    day2_fees = day1_fees | {100: 2}
    first_paths = roll("first", day1_fees, day2_fees)
    second_paths = roll("second", day2_fees, day2_fees | {7: 3})
    assert len(first_paths) == 8 and len(second_paths - first_paths) == 1
    assert roll("the same again", day2_fees, day2_fees | {7: 3}) == second_paths
    assert roll("after a missed cycle", {1: 4}, {1: 4, 2: 5}).isdisjoint(second_paths)


def test_roll_forward_writes_tables_and_reports_failure_reasons(
    spark, odd_dir, tmp_path
):
    assert_matches_model(
        spark, capture.lake_roll_forward, odd_dir, out_dir=str(tmp_path)
    )
    rolled_df = spark.read.parquet(*rolled_bucket_paths(spark, tmp_path)).select(
        "MRID_NO", "RecNum"
    )
    assert_same_rows(collect_rows(rolled_df), [("a", 1), ("b", 2), ("c", 3), ("d", 5)])
    failure_line = f"{CURRENT}_1\t{PREVIOUS}_1\t0\tNA\tNA\tFailed\t{PREVIOUS}_1 has no tab file with a header"
    assert failure_line in read_visible_lines(tmp_path / "diff_before")


def test_pair_file_is_read_up_to_first_empty_line(spark, odd_dir, tmp_path):
    (tmp_path / "pairs.txt").write_text(
        f"no.such\tnor.this\r\n{CURRENT}\t{PREVIOUS}\r\n\r\n{CURRENT}_1\t{PREVIOUS}_1"
    )
    verdicts_df = capture.lake_roll_forward(
        spark, odd_dir, pair_file=str(tmp_path / "pairs.txt")
    ).where("stage = 'after'")
    assert_same_rows(
        collect_rows(verdicts_df.drop("stage", "prev_table")),
        [("no.such", 0, None, None, "Failed"), (CURRENT, 4, 2, 0, "Not-Matching")],
    )


def test_apply_delta_is_idempotent(spark):
    target_df = spark.sql(
        "SELECT 0 AS table_no, explode(map(1, 'same', 2, 'old', 3, 'gone')) AS (key, cells)"
    )
    delta_df = spark.sql(
        "VALUES (0, 2, 'new', 'U'), (0, 3, 'gone', 'D'), (0, 4, 'added', 'I')"
    )
    delta_df = delta_df.toDF(*target_df.columns, "datalake_operation")
    for merged_df in (
        apply_delta(target_df, delta_df),
        apply_delta(apply_delta(target_df, delta_df), delta_df),
    ):
        assert_same_rows(
            collect_rows(merged_df), [(0, 1, "same"), (0, 2, "new"), (0, 4, "added")]
        )


def test_rebuild_nests_records_and_quarantines_orphans_at_every_depth(
    spark, odd_dir, tmp_path
):
    assert_matches_model(
        spark, capture.nested_record_rebuild, odd_dir, out_dir=str(tmp_path)
    )
    [fund] = (
        spark.read.parquet(f"{tmp_path}/records/BOOK/P")
        .where("MRID_NO = 'a'")
        .first()
        .group_1
    )
    assert [(quarter.subIndex_2, quarter.UNITS) for quarter in fund.group_1] == [
        (1, Decimal("1.25")),
        (2, 0),
    ]
    orphans = spark.read.parquet(f"{tmp_path}/orphans").collect()
    assert sorted("".join(row.key) for row in orphans) == ["a121", "z11", "z111"]
