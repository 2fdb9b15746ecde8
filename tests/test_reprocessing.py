"""Tests for archiving raw records and reprocessing them when layout changes are rolled out."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from ironferry.plans.reprocessing import reprocess_record_types
from ironferry.sinks.record_archive import read_archive, write_archive
from ironferry.sources.folders import list_files_recursive
from ironferry.sources.tables import read_table
from tests.builders import CATCH_ALL, binary_feed, element
from tests.models.publishing import rollout_totals
from tests.support import (
    assert_matches_model,
    assert_same_rows,
    read_visible_lines,
    collect_rows,
    write_tables,
)

DATABASE = "dl_aa_host_book"
COUNT = element("N", "ubinary", 1)
UNITS = [element("UNITS", "scomp3", 1), {"times": 2, "dependingOn": "N"}]
OLD_LAYOUTS = {
    "FEE ": [element("FEE", "scomp3"), CATCH_ALL],
    "GRP ": [COUNT, CATCH_ALL],
    "SAME": [COUNT],
    "GONE": [COUNT],
}
NEW = {
    "FEE ": [element("FEE", "scomp3", 2, 2), CATCH_ALL],
    "GRP ": [COUNT, UNITS],
    "SAME": [COUNT],
    "$   ": [COUNT],
}

# (record type, hex-encoded body) pairs; some bodies contain synthetic corruption.
BODIES = [
    *(("FEE ", body) for body in ("150C", "150C", "025D0A09FF", "1A1C", None, "")),
    *(("GRP ", body) for body in ("021C2D", "00", "01FF", "031C1C1C")),
    *((rec_type, "07") for rec_type in ("SAME", "GONE", "$   ", "fee ", "\t\n-")),
    ("SAME", ""),
]
RECORDS = [
    (
        n,
        "BOOK",
        date(2024, 1, 5 + n % 2),
        rec_type,
        [None, "", "k\t語"][n % 3],
        n % 4 or None,
        body,
    )
    for n, (rec_type, body_hex) in enumerate(BODIES, -1)
    for body in [None if body_hex is None else bytes.fromhex(body_hex)]
]

pytestmark = pytest.mark.usefixtures("own_catalog")


def run(spark, base_dir: Path, layouts, records=(), **options) -> list[tuple]:
    input_dir = write_tables(
        base_dir / "data",
        split_records=records,
        live_feeds=[binary_feed("BOOK", layouts)],
    )
    return collect_rows(
        reprocess_record_types(
            spark, input_dir, str(base_dir / "out"), database=DATABASE, **options
        )
    )


def expected_totals(old_layouts, new_layouts) -> list[tuple]:
    records = [
        SimpleNamespace(feed=row[1], cycle_date=row[2], rec_type=row[3], body=row[6])
        for row in RECORDS
    ]
    return list(
        rollout_totals(
            records,
            *(
                {("BOOK", rec_type): layout for rec_type, layout in layouts.items()}
                for layouts in (old_layouts, new_layouts)
            ),
        )
    )


def test_job_matches_model_on_the_sample(spark, sample_dir):
    assert_matches_model(spark, reprocess_record_types, sample_dir)


def test_archive_round_trip_is_lossless(spark, tmp_path):
    records = [
        *RECORDS,
        (99, "", date(1, 1, 1), "", "-", -1, bytes(range(256)) * 40_000),
    ]
    records_df = read_table(
        spark, write_tables(tmp_path, split_records=records), "split_records"
    )
    write_archive(records_df, f"{tmp_path}/archive", "string(record_id % 2)")
    assert_same_rows(
        collect_rows(
            read_archive(list_files_recursive(spark, f"{tmp_path}/archive")).drop(
                "shelf"
            )
        ),
        records,
    )

    archive_file = next((tmp_path / "archive").rglob("*.bin"))
    archive_file.write_bytes(archive_file.read_bytes()[:-1])
    with pytest.raises(Exception, match="ends within a record"):
        read_archive(list_files_recursive(spark, f"{tmp_path}/archive")).count()


def test_only_changed_added_and_removed_types_are_reprocessed_from_archive(
    spark, tmp_path
):
    run(spark, tmp_path, OLD_LAYOUTS, RECORDS)
    original_files = sorted((tmp_path / "out/tables/book_same").iterdir())
    for archive_file in (tmp_path / "out/archive/book_same").iterdir():
        archive_file.write_text("made up: a damaged file, which must not be read")

    assert_same_rows(run(spark, tmp_path, NEW), expected_totals(OLD_LAYOUTS, NEW))
    reprocessed_dirs = {
        line.split("/")[0] for line in read_visible_lines(tmp_path / "out/reprocess")
    }
    assert reprocessed_dirs == {"book_fee", "book_grp", "book_gone", "unknown"}
    assert sorted((tmp_path / "out/tables/book_same").iterdir()) == original_files
    table_names = {
        table.name.removeprefix("book_") for table in spark.catalog.listTables(DATABASE)
    }
    assert table_names == {"fee", "grp", "grp_1", "same", "x24"}
    assert dict(spark.table(f"{DATABASE}.book_fee").dtypes)["FEE"] == "decimal(4,2)"

    assert_same_rows(
        run(spark, tmp_path, NEW, record_types="BOOK/GONE"), expected_totals(NEW, NEW)
    )
    assert_same_rows(
        run(spark, tmp_path, OLD_LAYOUTS), expected_totals(NEW, OLD_LAYOUTS)
    )


def test_rollout_applies_only_to_selected_record_types(spark, tmp_path):
    run(spark, tmp_path, OLD_LAYOUTS, RECORDS)
    assert_same_rows(
        run(spark, tmp_path, NEW, record_types="BOOK/GRP"),
        expected_totals(OLD_LAYOUTS, OLD_LAYOUTS | {"GRP ": NEW["GRP "]}),
    )
    with pytest.raises(ValueError, match="no layout defines book_typo"):
        run(spark, tmp_path, NEW, record_types="BOOK/TYPO")


@pytest.mark.parametrize(
    ("moves", "final"), [(4, NEW), (9, OLD_LAYOUTS)], ids=["resumed", "taken_back"]
)
def test_interrupted_rollout_resumes_or_rolls_back_in_new_session(
    spark, tmp_path, stop_after_move, moves, final
):
    run(spark, tmp_path, OLD_LAYOUTS, RECORDS)
    with stop_after_move(moves):
        run(spark, tmp_path, NEW)
    spark.sql(f"DROP DATABASE {DATABASE} CASCADE")
    totals_after = [
        row[1:-1] for row in run(spark, tmp_path, final) if row[0] == "after"
    ]
    assert_same_rows(
        totals_after,
        [row[1:-1] for row in expected_totals(final, final) if row[0] == "after"],
    )
