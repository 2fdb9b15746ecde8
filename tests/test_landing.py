"""Tests for the load audit, end-of-day routing and landing zone streaming jobs."""

import json
import random
from bisect import bisect_left, bisect_right
from datetime import UTC, datetime, timedelta
from statistics import mean, median

import pytest

from ironferry.plans import landing
from ironferry.settings import Settings
from ironferry.streaming.landing import (
    stream_landing_windows,
    stream_load_audit,
    verdict_table,
)
from tests.models import Tables
from tests.models import landing as model
from tests.models.common import group_by
from tests.support import (
    assert_matches_model,
    assert_same_rows,
    read_visible_files,
    job_name,
    collect_rows,
    write_tables,
)

FOLDER = "landing/aa/processed"
LANDED_AT = datetime(2024, 1, 2, 23, 59, 59, tzinfo=UTC)

FILE_SIZES = {
    "AA_BOOK_01_20240101-010000.tab": 110,
    "AA_BOOK_01_20240102-010000.tab": 100,
    "AA_BOOK_01_20240103-010000.tab": 90,
    "AA_BOOK_01_20240103-020000.tab": 95,
    "AA_BOOK_01_20240103-030000.tab": 10,
    "AA_BOOK_01_20240106-010000.tab": 0,
    "AA_BOOK_01_20240110-010000.tab": 1,
    "AA_BOOK_01_1_20240107-010000-2.tab": 5,
    "AA_BOOK_01_1_20240107-010000-10.tab": 5,
    "AA_BOOK_01_1_20240107-010000-02.tab": 5,
    "AA_BOOK_01_1_20240107-010000.tab": 5,
    "AA_BOOK_01_1_20240113-999999-0.tab": 5,
    "BB_$ (x)_é_20240229-010000.tab": 2**40,
    "AA_BOOK_01_20230229-010000.tab": 7,
    "AA_BOOK_01_00000101-010000.tab": 7,
    "AA_BOOK_20240101-010000.tab": 7,
    "AA_BOOK_01_20240101-010000-1234567.tab": 7,
    "AA_BOOK_01_20240101-010000.TAB": 7,
    "AA_BOOK_01_20240101-010000.tab\n": 7,
    "a\tb%09\n/processed/A\tA_BOOK_01_20240101-010000.tab": 7,
    "held/AA_BOOK_01_20240101-010000.tab": 7,
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    rng = random.Random(7)
    listing = [
        (f"{FOLDER}/{name}", size, LANDED_AT) for name, size in FILE_SIZES.items()
    ] * 2
    for index in range(900):
        name = f"CC_BUSY_{index % 3}_202402{rng.choice([1, 1, 1, 1, *range(2, 9)]):02d}-{index:06d}.tab"
        size = (
            rng.choice([0, -40, -50])
            if index % 3 == 0 and rng.random() < 0.1
            else rng.randint(70, 130)
        )
        listing.append(
            (
                f"processed/{name}",
                size,
                LANDED_AT + timedelta(hours=rng.randint(0, 2000)),
            )
        )
    settings = [
        ("cutoff", "AA", "", "1/3/2024"),
        ("reprocess", "AA_BOOK", "01_1", "true"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("landing"), landed_files=listing, lake_settings=settings
    )


@pytest.mark.parametrize(
    "job",
    [
        landing.load_audit,
        landing.eod_routing,
        landing.eod_file_sets,
        landing.eod_count_reconciliation,
        landing.missing_chunks,
        landing.load_gaps,
        landing.numbered_file_list,
        stream_load_audit,
        stream_landing_windows,
    ],
    ids=job_name,
)
def test_job_matches_model(spark, data_dir, job):
    assert_matches_model(spark, job, data_dir)


def test_partial_load_is_never_used_as_baseline(spark, odd_dir):
    audit_df = (
        landing.load_audit(spark, odd_dir)
        .where("company = 'AA' AND trailer_id = '01'")
        .orderBy("file_path")
    )
    assert collect_rows(
        audit_df.select("total_size", "partial_load", "duplicate_flag", "include_flag")
    ) == [
        (110, False, False, True),
        (100, False, False, True),
        (90, True, False, False),
        (95, False, False, False),
        (10, True, True, False),
        (0, False, False, False),
        (1, False, False, False),
    ]


def test_routing_writes_inventories_and_skips_empty_lists(spark, odd_dir, tmp_path):
    landing.eod_routing(spark, odd_dir, str(tmp_path))
    inventories, lists = (
        {
            name.rpartition("-")[0]: text.splitlines()
            for name, text in read_visible_files(tmp_path / folder).items()
        }
        for folder in ("inventory", "lists")
    )
    assert inventories.keys() == {"A%09A_BOOK", "AA_BOOK", "BB_$ (x)", "CC_BUSY"}
    assert inventories["AA_BOOK"][0].startswith(
        "Company\tFileName\tTabFile\tTrailer_ID\tChunkFlag"
    )
    assert lists.keys() == {
        "AA_BOOK_PartialFiles",
        "AA_BOOK_01_1_ProcessFiles",
        "CC_BUSY_PartialFiles",
    }
    assert lists["AA_BOOK_PartialFiles"] == [
        "AA_BOOK_01_1_20240113-999999-0.tab",
        "AA_BOOK_01_20240103-010000.tab",
    ]
    assert (
        lists["AA_BOOK_01_1_ProcessFiles"][0] == "AA_BOOK_01_1_20240107-010000-02.bin"
    )


def test_inventory_is_read_by_header_name_with_case_insensitive_flags(spark, tmp_path):
    (tmp_path / "inventory").mkdir()
    (tmp_path / "inventory" / "edited.txt").write_text(
        "DuplicateFlag\tTabFile\tPartialLoad\tTrailer_ID\tFileName\tCompany\n"
        "tRuE\ta.tab\tTRUE\t01\tF\tC\nFALSE\tb.tab\ttrue\t01\tF\tC\n\tc.tab\tno\t01\tF\tC\n"
    )
    (tmp_path / "inventory" / "other_order.txt").write_text(
        "TabFile\tPartialLoad\tCompany\nd.tab\tTrue\tC\n"
    )
    routed_df = landing.route_inventory(
        spark, str(tmp_path / "inventory"), Settings(), str(tmp_path)
    )
    routes = dict(collect_rows(routed_df.select("file_path", "route")))
    assert routes == {
        "a.tab": "Duplicate",
        "b.tab": "Partial",
        "c.tab": "EOD",
        "d.tab": "Partial",
    }


def test_file_sets_group_chunks_by_load(spark, odd_dir, tmp_path):
    landing.eod_file_sets(spark, odd_dir, str(tmp_path))
    documents = {
        name: json.loads(text)
        for name, text in read_visible_files(tmp_path / "file_sets").items()
    }
    chunks = [
        f"AA_BOOK_01_1_20240107-010000{suffix}.tab"
        for suffix in ("-02", "-10", "-2", "")
    ]
    assert documents["AA_BOOK_01_1_EODFiles.json"] == {"BOOK": [chunks]}
    assert [name[15:22] for name in documents["AA_BOOK_01_EODFiles.json"]["BOOK"]] == [
        "0101-01",
        "0102-01",
        "0103-02",
        "0106-01",
        "0110-01",
    ]


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    groups = group_by(
        model.load_files(Tables(data_dir)),
        lambda file: (file.series[1], file.chunk is not None),
    )
    rows = collect_rows(landing.approx_file_size_quantiles(spark, data_dir))
    assert {row[:2] for row in rows} == groups.keys()
    for company, is_chunked, file_count, *estimates, max_size in rows:
        sizes = sorted(file.size_bytes for file in groups[company, is_chunked])
        assert (file_count, max_size) == (len(sizes), sizes[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in sizes
            assert bisect_left(sizes, estimate) / file_count - 0.005 <= quantile
            assert quantile <= bisect_right(sizes, estimate) / file_count + 0.005


def test_forecast_outperforms_mean_on_holdout_and_is_deterministic(spark, sample_dir):
    loads = list(model.evaluate_loads(Tables(sample_dir)))
    holdout_start = max(load.day for load in loads) - timedelta(6)
    valid_loads = [load for load in loads if load.total and not load.partial]
    history = group_by(
        (load for load in valid_loads if load.day < holdout_start),
        lambda load: load.series,
    )
    holdout_loads = [
        load
        for load in loads
        if load.day >= holdout_start and len(history[load.series]) >= 5
    ]

    rows = collect_rows(landing.load_size_forecast(spark, sample_dir))
    expected = [
        (load.series[0], load.name, len(history[load.series]), load.total)
        for load in holdout_loads
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert sorted(rows) == sorted(
        collect_rows(landing.load_size_forecast(spark, sample_dir))
    )

    forecasts = {row[:2]: row[4] for row in rows}
    eval_loads = [load for load in holdout_loads if load.total and not load.partial]
    forecast_error = median(
        abs(forecasts[load.series[0], load.name] / load.total - 1)
        for load in eval_loads
    )
    baseline_error = median(
        abs(mean(prior.total for prior in history[load.series]) / load.total - 1)
        for load in eval_loads
    )
    assert forecast_error < 0.6 * baseline_error


@pytest.mark.parametrize(
    "job", [stream_load_audit, stream_landing_windows], ids=job_name
)
def test_replayed_batch_is_not_double_counted(
    spark, odd_dir, tmp_path, job, stop_after_commit
):
    with stop_after_commit(2):
        job(spark, odd_dir, str(tmp_path), arrivals=4)
    assert_matches_model(spark, job, odd_dir, out_dir=str(tmp_path), arrivals=4)


def test_resumed_stream_processes_new_rows(spark, tmp_path):
    files = [
        (f"{FOLDER}/AA_BOOK_01_2024010{day}-010000.tab", 5, LANDED_AT + timedelta(day))
        for day in (1, 2)
    ]
    stream_landing_windows(
        spark,
        write_tables(tmp_path / "first", landed_files=files[:1]),
        str(tmp_path / "out"),
    )
    updated_dir = write_tables(tmp_path / "later", landed_files=files)
    assert_matches_model(
        spark, stream_landing_windows, updated_dir, out_dir=str(tmp_path / "out")
    )


def test_late_chunk_rewrites_only_verdicts_from_its_load_date_onward(spark, tmp_path):
    day1_load, day2_load, day3_load = (
        f"AA_BOOK_01_2024010{day}-010000" for day in (1, 2, 3)
    )
    initial_files = [
        (f"{FOLDER}/{name}.tab", 50, LANDED_AT)
        for name in (day1_load, f"{day2_load}-1", day3_load)
    ]
    late_arrival = LANDED_AT + timedelta(days=9)
    late_files = [
        (f"{FOLDER}/{day2_load}-2.tab", 50, late_arrival),
        (f"{FOLDER}/{day2_load}-3.tab", None, late_arrival),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        landed_files=[
            *initial_files,
            *initial_files,
            *late_files,
            (None, 1, LANDED_AT),
        ],
    )
    out_dir = str(tmp_path / "out")

    audit_df = stream_load_audit(spark, data_dir, out_dir, arrivals=2)

    expected_verdicts = [
        (day1_load, 1, 50, False),
        (day2_load, 3, 100, False),
        (day3_load, 1, 50, True),
    ]
    assert_same_rows(
        collect_rows(audit_df),
        [(FOLDER, *verdict, False) for verdict in expected_verdicts],
    )
    rewritten_df = spark.read.parquet(verdict_table(spark, out_dir).versions()[1])
    assert_same_rows(
        collect_rows(rewritten_df.select("load_name")), [(day2_load,), (day3_load,)]
    )
