"""Tests for copybook parsing, validation and onboarding."""

import json
import random

import pytest

from ironferry.plans import copybooks
from tests.builders import copybook, splitting_document, template
from tests.models import onboarding as model
from tests.support import assert_matches_model, write_tables

HEADER_LINES = ("01 REC.", "02 TRLR01-MAIN.")

RICH = copybook(
    "* A comment. With periods.",
    *HEADER_LINES,
    "05 ITEM-COUNT PICTURE S9(4) USAGE COMPUTATIONAL.".ljust(65) + "TAG00001",
    "05 LINES OCCURS 1 TO 3 TIMES DEPENDING ON",
    "* inside a statement",
    "   ITEM-COUNT.",
    "10 PRICE PIC S9(5)V99 COMP-3 VALUE 1.5.",
    "88 IS-FREE VALUE ZERO.",
    "10 MARKS PIC A(2) OCCURS 2 TIMES.",
    "10 HOLLOW OCCURS 2 TIMES.",
    "05 BOX.",
    "10 RATE PIC SV999 SIGN IS LEADING.",
    "05 BOX-A REDEFINES BOX.",
    "10 BIG PIC X(9).",
    "05 BOX-B REDEFINES BOX OCCURS 2 TIMES.",
    "10 SMALL PIC X.",
    "05 straße PIC 9(10) COMP.",
    "02 TRLR$-NOTE.",
    "05 NOTE PIC XXX.",
    "05 UNFINISHED PIC X",
).replace("\n", "\r\n")

RULE_VIOLATIONS = {
    0: ["EJECT PIC X PIC X."],
    1: ["05 A PIC X VALUE 'A PICTURE B'."],
    2: ["88 A PIC X."],
    3: ["05 A PIC X.", "88 C VALUE 1.", "10 B PIC X."],
    4: ["05 A 10 PIC X."],
    5: ["05 A PIC X OCCURS 3."],
    6: ["05 A PIC X DEPENDING ON B."],
    7: ["02 OTHER."],
    8: ["05 A X(3)."],
    9: ["05 A X(3) OCCURS 2 TIMES."],
    10: ["05 A REDEFINES B X(3) OCCURS 2 TIMES."],
    11: ["05 A REDEFINES B X(3)."],
    12: ["01 NEXT.", "05 A PIC X."],
}


def random_copybook(rng, num_items):
    """Generate a copybook with no rule violations and many OCCURS and chained or dangling REDEFINES clauses."""
    lines = list(HEADER_LINES)
    prev_level = 2
    prev_has_picture = False
    for index in range(num_items):
        level = rng.choice([3, 5, 7, 10, 15])
        has_picture = rng.random() < 0.6 and not (
            prev_has_picture and level > prev_level
        )
        clauses = [f"REDEFINES N{rng.randrange(index + 1)}"] * (rng.random() < 0.25)
        clauses += [f"PIC X({rng.randint(1, 9)})"] * has_picture
        clauses += [f"OCCURS {rng.randint(0, 3)} TIMES"] * (rng.random() < 0.3)
        lines.append(" ".join([f"{level:02d} N{index}", *clauses]) + ".")
        prev_level, prev_has_picture = level, has_picture
    return copybook(*lines)


def extraction_document(**ids):
    return json.dumps(
        {
            "Company": "AA",
            "FileName": "F",
            "DataExtractionInfo": {k: {"TrailerID": ids[k]} for k in ids},
        }
    )


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    rng = random.Random(11)
    simple_body = copybook(
        *HEADER_LINES,
        "05 A PIC X.",
        "05 B PIC 99V9.",
        "05 C REDEFINES B PIC A OCCURS 3 TIMES.",
    )
    key = ("KEY-NO", 6, "text", None)
    bodies = {
        "RICH": RICH,
        "NULL": None,
        "EMPTY": "",
        "DOTS": copybook(".", "VALUE 1."),
        "TWICE": copybook(
            *HEADER_LINES,
            "05 A PIC X.",
            "01 AGAIN.",
            "02 TRLR01-B.",
            "05 B PIC 9.",
            "02 TRLRSC-OWN PIC X.",
        ),
        "USAGE": copybook(
            *HEADER_LINES, "05 A OCCURS 2 TIMES COMPUTATIONAL-3.", "10 B PIC 9."
        ),
        "CLASH": copybook(
            *HEADER_LINES,
            "05 A-B PIC X.",
            "05 A_B PIC X.",
            "05 G OCCURS 2 TIMES.",
            "10 A-B PIC X.",
        ),
        "NAMELESS": copybook("01 REC.", "02 TRLR01.", "05 A PIC X."),
        "FLOAT": copybook(*HEADER_LINES, "05 A PIC 9 COMP-2."),
        "CSV_Layout": copybook(
            "05 A PIC S9(3)V99 COMP-3.",
            "05 B PIC 9(18) COMP.",
            "05 C PIC 999.",
            "05 D PIC X.",
        ),
        **dict.fromkeys(
            [
                "CSVOCCURS",
                "SPACED",
                "ONLYSPECIAL",
                "CUTSPLIT",
                "NOSPLIT",
                "_hidden 100%+",
            ],
            simple_body,
        ),
        **dict.fromkeys(
            ["FIXED", "FIXEDTWICE", "FIXEDDOT", "FIXEDOTHER", "FIXEDLOST"], simple_body
        ),
        **{
            f"RULE{rule}": copybook(*HEADER_LINES, *lines)
            for rule, lines in RULE_VIOLATIONS.items()
        },
        **{
            f"RANDOM{size}": random_copybook(rng, size)
            for size in (*range(1, 30), 62, 63, 64, 126, 400)
        },
    }
    files = [(f"new/aa/{name}.txt", body) for name, body in bodies.items()]
    files += [
        (
            "old/aa/RICH.txt",
            RICH.replace("S9(4)", "S9(5)").replace("NOTE PIC", "MEMO PIC"),
        )
    ]
    files += [
        ("old/aa/RANDOM29.txt", bodies["RANDOM28"]),
        ("old/aa/RULE3.txt", simple_body),
        ("old/x/y/RICH.cpy", RICH),
    ]
    splitting_configs = {
        "RICH": splitting_document(
            "RICH", {"MasterRecord": template("01", key), "X": {"ID": "SN"}, "Y": None}
        ),
        "TWICE": splitting_document("TWICE", {"DefaultRecord": template("SC", key)}),
        "SPACED": splitting_document(
            "SPACED", {"MasterRecord": template("01", ("KEY NO", 6, "text", None))}
        ),
        "ONLYSPECIAL": splitting_document(
            "ONLY", {"HeaderRecord": template("01", key), "Z": template("01", key)}
        ),
        "CUTSPLIT": '{"Company": "AA", "made up": "and cut off',
    }
    extraction_configs = {
        "FIXED": extraction_document(K="01"),
        "FIXEDTWICE": extraction_document(K="01", L="01"),
        "FIXEDDOT": extraction_document(**{"K.": "01"}),
        "FIXEDOTHER": extraction_document(K="b", L="B"),
    }
    paths = {
        name: f"config/splitting_params_{name}.json"
        for name in (*splitting_configs, "NOSPLIT", "ABSENT")
    }
    paths |= {
        name: f"config/extraction_params_{name}.json"
        for name in (*extraction_configs, "FIXEDLOST", "FLOAT")
    }
    registry = [
        (
            name,
            "fixed" if "extraction" in path else "binary",
            "AA",
            "aa-host",
            name.lower(),
            path,
            None,
            None,
        )
        for name, path in paths.items()
    ]
    for name in ("CSV_Layout", "CSVOCCURS"):
        registry.append(
            (name, "delimited", "aa", "aa-desk", "csv", None, "dl_desk", None)
        )
    return write_tables(
        tmp_path_factory.mktemp("copybooks"),
        copybooks=files,
        feed_registry=registry,
        config_files=[
            (paths[name], body)
            for name, body in (splitting_configs | extraction_configs).items()
        ],
        lake_settings=[
            ("trailer_symbol", "default", "$", "dollar"),
            ("field_width", "aa-host/rich", "NOTE", "99"),
        ],
    )


def test_each_rule_flags_only_its_own_example(spark, odd_dir):
    violations = (
        copybooks.layout_violations(spark, odd_dir)
        .where("file_path != 'new/aa/DOTS.txt'")
        .collect()
    )
    assert sorted((row.rule, row.file_path) for row in violations) == [
        (rule, f"new/aa/RULE{rule}.txt") for rule in RULE_VIOLATIONS
    ]


def test_item_positions_match_hand_computed_values(spark, odd_dir):
    items = (
        copybooks.item_positions(spark, odd_dir)
        .where("file_path = 'new/aa/RICH.txt'")
        .collect()
    )
    positions = {
        row.name: (row.start_pos, row.unit_len, row.total_len, row.base_len)
        for row in items
    }
    assert positions["TRLR01_MAIN"] == (0, 37, 37, 19)
    assert positions["LINES"] == (2, 8, 24, 6)
    assert positions["MARKS"] == (6, 2, 4, 2)
    assert positions["BOX_B"] == (26, 3, 6, 3)
    assert positions["NOTE"] == (37, 3, 3, 3)


def test_64_bit_length_overflow_does_not_fail_job(spark, tmp_path):
    groups = [f"{level:02d} G{level} OCCURS 999999999 TIMES." for level in (3, 4, 5)]
    body = copybook(
        *HEADER_LINES,
        *groups,
        "06 A PIC X(999999999).",
        "03 B PIC X.",
        "03 C PIC X(99999999999).",
    )
    items_df = copybooks.item_positions(
        spark, write_tables(tmp_path, copybooks=[("a.txt", body)])
    )
    assert items_df.toArrow().num_rows == 8


def test_overlong_file_name_preserves_rows_and_path(spark, tmp_path):
    files = [
        (f"new/{'N' * length}.txt", copybook("01 REC.")) for length in (236, 241, 400)
    ]
    assert_matches_model(
        spark, copybooks.copybook_statements, write_tables(tmp_path, copybooks=files)
    )
