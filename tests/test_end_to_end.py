"""End-to-end feed tests on real files, where each job reads the previous job's output."""

from ironferry.plans import catalog
from ironferry.sources.lines import read_lines
from tests.builders import copybook, encode_ebcdic, template
from tests.support import assert_same_rows, write_file, collect_rows

LAYOUT = copybook(
    "01 ACCOUNT.",
    "02 TRLRACCT-MASTER.",
    "05 ACCOUNT-KEY PIC X(9).",
    "05 KIND PIC X(4).",
    "05 FEE-COUNT PIC 9.",
    "05 FEES OCCURS 3 TIMES DEPENDING ON FEE-COUNT.",
    "10 FEE PIC S9V99 COMP-3.",
    "05 BALANCE PIC S9(4) COMP.",
)


def account(key, fees, balance):
    return (
        encode_ebcdic(f"{key}ACCT{len(fees)}")
        + bytes.fromhex("".join(fees))
        + balance.to_bytes(2, signed=True)
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    files = {"a b/large.txt": ["", *map(str, range(3000))], "small.txt": ["only"]}
    for name, lines in files.items():
        write_file(tmp_path / name, "\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        actual = collect_rows(read_lines(spark, str(tmp_path)).drop("modified_at"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(
        actual,
        [
            (name, *numbered)
            for name, lines in files.items()
            for numbered in enumerate(lines, 1)
        ],
    )
