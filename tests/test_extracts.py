"""Tests for splitting extracts into records, lineage and the end-to-end load."""

import random
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

import pytest

from ironferry.operators.extracts import check_file_integrity
from ironferry.operators.masters import with_lineage
from ironferry.plans import extracts
from ironferry.sources.config import read_feeds
from ironferry.sources.extracts import open_extracts
from ironferry.sources.file_sets import TASK_BYTES
from ironferry.sources.inputs import resolve_extract_folder, read_input
from ironferry.streaming.extracts import stream_extract_ingest
from ironferry.workspace import task_count
from tests.builders import CATCH_ALL, binary_feed, encode_ebcdic, element, frame_records
from tests.models import Tables
from tests.models import records as model
from tests.support import (
    assert_matches_model,
    assert_same_rows,
    read_visible_files,
    job_name,
    read_visible_lines,
    collect_rows,
    write_tables,
)

HEAD = [element("KEY", length=9), element("TYPE", length=4)]
UNITS = [element("UNITS", "sbinary"), {"times": 2, "dependingOn": "N"}]
LAYOUTS = {
    "MAST": [
        *HEAD,
        element("NOTE", length=4),
        element("AMOUNT", "scomp3", 2, 2),
        CATCH_ALL,
    ],
    "T   ": [*HEAD, element("N", "ubinary", 1), UNITS, CATCH_ALL],
}


def master(key, note="ok", amount="005D"):
    return encode_ebcdic(f"{key:9}MAST{note:4}") + bytes.fromhex(amount)


def trailer(payload_hex="02FFFF0003", name="T"):
    return encode_ebcdic(f"{'':9}{name:4}") + bytes.fromhex(payload_hex)


def generate_long_extract(rng, num_records):
    """Generate an extract with few master records and random trailing bytes that can resemble record descriptors."""
    bodies = [
        master(f"K{n}") if rng.random() < 0.02 else trailer(name=rng.choice("TTU"))
        for n in range(num_records)
    ]
    return frame_records(
        *(body + rng.randbytes(rng.choice([0, 0, 7, 300])) for body in bodies)
    )


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    rng = random.Random(3)
    valid_extract = frame_records(
        trailer(),
        master("K1", "a\tb\n"),
        trailer(),
        trailer("00"),
        master("K1"),
        trailer("0100011234"),
    )
    large_extract = generate_long_extract(rng, 1500)
    # The corruption in these files is synthetic.
    contents = [
        valid_extract,
        None,
        b"",
        bytes(9),
        frame_records(
            master("K2", amount="1234"),
            trailer("03"),
            trailer("02FF"),
            b"",
            b"abc",
            trailer(name="??"),
        )
        + b"\x01",
        frame_records(master("K3")) + b"\x80\x10\0\0" + frame_records(master("lost")),
        frame_records(master("K4"), trailer())[:-2],
        frame_records(master("K5") + bytes(32_744)) + bytes(3),
        large_extract,
        large_extract[:-1] + bytes([large_extract[-1] ^ 1]),
        generate_long_extract(rng, 300)
        + b"\0\x02\0\0"
        + generate_long_extract(rng, 300),
        valid_extract,
        large_extract,
    ]
    arrived_at = datetime(2024, 1, 6, tzinfo=UTC)
    files = [
        (n, "BOOK", date(2024, 1, 5), arrived_at + timedelta(n), content)
        for n, content in enumerate(contents, -1)
    ]
    files.append((99, "BOOK", date(2024, 1, 12), arrived_at, valid_extract))
    folder = tmp_path_factory.mktemp("extracts")
    return write_tables(
        folder, extract_files=files, live_feeds=[binary_feed("BOOK", LAYOUTS)]
    )


@pytest.mark.parametrize(
    "job",
    [
        extracts.rdw_records,
        extracts.rdw_type_scan,
        extracts.rdw_file_integrity,
        extracts.byte_dump,
        extracts.split_extracts,
        extracts.trailer_key_checks,
        extracts.extract_to_lake,
        stream_extract_ingest,
    ],
    ids=job_name,
)
def test_job_matches_model(spark, data_dir, job):
    assert_matches_model(spark, job, data_dir)


@pytest.mark.parametrize("block_bytes", [211, 4096, 50_000])
def test_records_and_lineage_are_independent_of_block_size(spark, odd_dir, block_bytes):
    files = open_extracts(spark, resolve_extract_folder(spark, odd_dir), block_bytes)
    assert_same_rows(
        collect_rows(files.records().drop("feed", "cycle_date")),
        model.rdw_records(Tables(odd_dir)),
    )
    records_df = with_lineage(files, read_feeds(spark, odd_dir, "binary")).select(
        "file_id",
        "rec_num",
        "cycle_date",
        "record_type",
        "mrid",
        "mr_rec_num",
        "seq_num",
        "start_byte",
    )
    assert_same_rows(collect_rows(records_df), model.split_extracts(Tables(odd_dir)))


def test_detects_duplicate_files_spanning_multiple_blocks(spark, odd_dir, tmp_path):
    files = open_extracts(
        spark, resolve_extract_folder(spark, odd_dir), block_bytes=10_000
    )
    totals_df = extracts.load_extracts(
        files, read_feeds(spark, odd_dir, "binary"), str(tmp_path)
    ).totals
    assert_same_rows(collect_rows(totals_df), model.extract_to_lake(Tables(odd_dir)))
    integrity_df = check_file_integrity(
        read_input(spark, odd_dir, "extract_files").drop("content"), files
    )
    assert_same_rows(
        collect_rows(integrity_df), model.rdw_file_integrity(Tables(odd_dir))
    )


def test_lineage_does_not_shuffle_or_materialise_record_bodies(spark, odd_dir):
    files = open_extracts(
        spark, resolve_extract_folder(spark, odd_dir), block_bytes=4096
    )
    plan = (
        with_lineage(files, read_feeds(spark, odd_dir, "binary"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    plan_after_split = plan[: plan.index("ArrowEvalPython")]
    assert "Exchange" not in plan_after_split and "Scan" not in plan_after_split


def test_large_file_blocks_are_distributed_evenly_across_tasks(
    spark, odd_dir, tmp_path
):
    total_bytes = int(spark.conf.get("spark.sql.shuffle.partitions")) * TASK_BYTES
    num_tasks = task_count(spark, total_bytes, TASK_BYTES)
    block = frame_records(master("K"), trailer()) * 10
    (tmp_path / "BOOK" / "2024-01-05").mkdir(parents=True)
    (tmp_path / "BOOK" / "2024-01-05" / "7.bin").write_bytes(block * 3 * num_tasks)
    files = replace(
        open_extracts(spark, str(tmp_path), len(block)), total_bytes=total_bytes
    ).without_copies()
    task_ids_df = with_lineage(files, read_feeds(spark, odd_dir, "binary")).selectExpr(
        "spark_partition_id() AS task"
    )
    assert_same_rows(
        collect_rows(task_ids_df.groupBy("task").count()),
        [(task, 60) for task in range(num_tasks)],
    )


def test_reads_extracts_from_directory_instead_of_table(spark, tmp_path):
    (tmp_path / "extract_files" / "A B" / "2024-01-05").mkdir(parents=True)
    (tmp_path / "extract_files" / "A B" / "2024-01-05" / "7.bin").write_bytes(
        frame_records(master("K"))
    )
    assert collect_rows(extracts.rdw_type_scan(spark, str(tmp_path))) == [
        (7, "MAST", 0, 1, 1)
    ]


def test_rerun_completes_interrupted_load(spark, odd_dir, tmp_path, stop_after_move):
    with stop_after_move(2):
        extracts.extract_to_lake(spark, odd_dir, str(tmp_path))
    assert_matches_model(
        spark, extracts.extract_to_lake, odd_dir, out_dir=str(tmp_path)
    )

    current_dir = tmp_path / "raw/aa-host/book/current"
    assert (
        "20240112\tMAST\tK1\t2\t2\t1\t22\tK1\tMAST\ta␉b␊\t-0.05\t"
        in read_visible_lines(current_dir / "book-MAST")
    )
    assert "20240112\tT\tK1\t2\t3\t1\t45\t1\t-1" in read_visible_lines(
        current_dir / "book-T-1"
    )
    header = "CycleDate\tRecType\tMRID_NO\tMRRecNum\tRecNum\tSeqNum\tStartBytePos\tsubIndex_1\tUNITS\n"
    assert all(
        text.rfind(header) == 0
        for text in read_visible_files(current_dir / "book-T-1").values()
    )
    reasons = {
        line.split("\t")[5] for line in read_visible_lines(tmp_path / "quarantine")
    }
    assert reasons == {
        "Reason",
        "truncated",
        "no_master",
        "unknown_type",
        "count",
        "short",
        "invalid",
    }


def test_split_preserves_bodies_and_partitions_unknown_types_separately(
    spark, odd_dir, tmp_path
):
    extracts.split_extracts(spark, odd_dir, str(tmp_path))
    feed_dir = tmp_path / "records" / "feed=BOOK"
    assert {path.name for path in feed_dir.iterdir()} == {
        "output=MAST",
        "output=T",
        "output=_unknown",
    }
    masters_df = (
        spark.read.parquet(str(feed_dir / "output=MAST"))
        .where("file_id = 99")
        .select("body")
    )
    assert_same_rows(
        collect_rows(masters_df), [(master("K1", "a\tb\n"),), (master("K1"),)]
    )


def test_dump_lines_are_in_byte_order_with_control_characters_escaped(
    spark, odd_dir, tmp_path
):
    extracts.byte_dump(spark, odd_dir, str(tmp_path))
    lines = read_visible_files(tmp_path / "dumps")["99.txt"].splitlines()
    assert (lines[0], lines[13], lines[42]) == ("1~00~\\x00", "14~e3~T", "43~25~\\n")


def test_ingest_is_idempotent_on_batch_replay(
    spark, odd_dir, tmp_path, stop_after_commit
):
    with stop_after_commit(2):
        stream_extract_ingest(spark, odd_dir, str(tmp_path), arrivals=4)
    assert_matches_model(
        spark, stream_extract_ingest, odd_dir, out_dir=str(tmp_path), arrivals=4
    )


def test_resumed_ingest_processes_new_extracts(spark, tmp_path):
    files = [
        (
            n,
            "BOOK",
            date(2024, 1, 5),
            datetime(2024, 1, 6, tzinfo=UTC),
            frame_records(master(f"K{n}")),
        )
        for n in (1, 2)
    ]
    stream_extract_ingest(
        spark,
        write_tables(tmp_path / "first", extract_files=files[:1]),
        str(tmp_path / "out"),
    )
    updated_dir = write_tables(tmp_path / "later", extract_files=files)
    assert_matches_model(
        spark, stream_extract_ingest, updated_dir, out_dir=str(tmp_path / "out")
    )
