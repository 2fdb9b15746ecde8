"""Tests for layout-based record decoding and for inferring record types and layouts from raw bytes."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import accumulate

import pytest

from ironferry.plans import records
from tests.builders import CATCH_ALL, binary_feed, encode_ebcdic, element
from tests.models import Tables
from tests.models import records as model
from tests.models.common import group_by
from tests.support import (
    assert_matches_model,
    assert_same_rows,
    job_name,
    collect_rows,
    write_tables,
)

NUMERIC_LAYOUT = [
    element("ZONED", "numeric", 2, 1),
    element("TRAILING", "stnumeric", 2),
    element("LEADING", "slnumeric", 2, 4),
    element("PACKED", "scomp3", 12, 3),
    element("SIGNED", "sbinary", 8),
    element("UNSIGNED", "ubinary", 8, 2),
    element("WORDS", "text", 3),
    CATCH_ALL,
]
NUMERIC_BODY = bytes.fromhex(
    "F0F5 F1D2 D0F0 99999999999999999999999B 8000000000000000 FFFFFFFFFFFFFFFF 150040"
)

# INNER_N is inside a repeating group, so occurrences vary in size. OUTER_N controls two groups.
NESTED_LAYOUT = [
    element("OUTER_N", "ubinary", 1),
    element("GAP", "hex", 1),
    [
        element("INNER_N", "sbinary", 1),
        [element("LEAF", "ubinary", 1), {"times": 2, "dependingOn": "INNER_N"}],
        element("AFTER", "hex", 1),
        {"times": 3, "dependingOn": "OUTER_N"},
    ],
    [
        [element("CELL", "ucomp3", 1), {"times": 3, "dependingOn": "OUTER_N"}],
        {"times": 2},
    ],
    CATCH_ALL,
]


@pytest.fixture(scope="module")
def odd_dir(spark, sample_dir, tmp_path_factory):
    rng, sample = random.Random(5), Tables(sample_dir)
    bodies = [
        ("ODD", "NUMS", NUMERIC_BODY),
        ("ODD", "NUMS", None),
        ("ODD", "nums", b"x"),
        ("GONE", "NUMS", None),
    ]
    bodies += [
        ("ODD", "NEST", bytes(rng.choices([0, 1, 1, 2, 2, 3, 0x1C, 0xFF], k=n % 24)))
        for n in range(400)
    ]
    bodies += [("ODD", "TEXT", bytes(range(256)) + bytes(1001))]
    # Corrupt sample records by truncating at every offset and replacing each byte in turn.
    for (feed, rec_type), group in group_by(
        sample.split_records, lambda row: (row.feed, row.rec_type)
    ).items():
        body = max(
            (row.body for row in group if row.body and len(row.body) < 110),
            key=len,
            default=b"",
        )
        bodies += [(feed, rec_type, body[:offset]) for offset in range(len(body))]
        bodies += [
            (feed, rec_type, body[:offset] + rng.randbytes(1) + body[offset + 1 :])
            for offset in range(len(body))
        ]
    rows = [
        (n, feed, date(2024, 1, 5), rec_type, None, n % 2 or None, body)
        for n, (feed, rec_type, body) in enumerate(bodies)
    ]
    feeds = [tuple(vars(row).values()) for row in sample.live_feeds]
    feeds.append(
        binary_feed(
            "ODD",
            {
                "NUMS": NUMERIC_LAYOUT,
                "NEST": NESTED_LAYOUT,
                "TEXT": [element("ALL", length=256), CATCH_ALL],
            },
        )
    )
    return write_tables(
        tmp_path_factory.mktemp("records"), split_records=rows, live_feeds=feeds
    )


@pytest.mark.parametrize(
    "job",
    [
        records.decode_records,
        records.decode_master_table,
        records.occurs_child_table,
        records.nested_occurs_table,
        records.decode_error_report,
        records.unmapped_bytes_report,
        records.control_totals,
    ],
    ids=job_name,
)
def test_job_matches_model(spark, data_dir, job):
    assert_matches_model(spark, job, data_dir)


def test_written_tables_are_typed_and_errors_include_unknown_types(
    spark, odd_dir, tmp_path
):
    records.decode_records(spark, odd_dir, str(tmp_path))
    numeric_df = spark.read.parquet(str(tmp_path / "tables/ODD/NUMS")).drop(
        "record_id", "cycle_date", "mrid", "seq_num"
    )
    packed = Decimal("-99999999999999999999.999")
    unsigned = Decimal("184467440737095516.15")
    assert collect_rows(numeric_df) == [
        (Decimal("0.5"), -12, 0, packed, -(2**63), unsigned, "\x85\0", "")
    ]

    leaf_df = spark.read.parquet(str(tmp_path / "tables/ODD/NEST_1_1"))
    decoded_records = model.iter_decoded_records(Tables(odd_dir), "ODD", "NEST")
    leaf_values = [
        (record.record_id, value)
        for record, decoded in decoded_records
        for value in decoded.values
        if value.name == "LEAF"
    ]
    expected = [
        (record_id, *value.indexes, value.number)
        for record_id, value in leaf_values
        if not value.error
    ]
    assert_same_rows(
        collect_rows(leaf_df.select("record_id", "subIndex_1", "subIndex_2", "LEAF")),
        expected,
    )

    errors_df = (
        spark.read.parquet(str(tmp_path / "errors"))
        .where("record_id < 4")
        .select("record_id", "error")
    )
    assert_same_rows(
        collect_rows(errors_df),
        [(1, "no_body"), (2, "unknown_type"), (3, "unknown_type")],
    )


def test_wide_binaries_decode_and_invalid_layout_affects_only_its_record_type(
    spark, tmp_path
):
    wide_layout = [
        element("UNSIGNED", "ubinary", 9),
        element("SIGNED", "sbinary", 12, 2),
        element("HUGE", "ubinary", 20),
    ]
    invalid_layout = [
        [element("A"), {"times": 2, "dependingOn": "LATER"}],
        element("LATER", "ubinary"),
    ]
    body = b"\xff" * 9 + (-(2**90)).to_bytes(12, signed=True) + b"\xff" * 20
    rows = [
        (n, "ODD", date(2024, 1, 5), rec_type, None, None, body)
        for n, rec_type in enumerate(["WIDE", "BAD"])
    ]
    input_dir = write_tables(
        tmp_path,
        split_records=rows,
        live_feeds=[binary_feed("ODD", {"BAD": invalid_layout, "WIDE": wide_layout})],
    )
    decoded_df = records.decode_records(spark, input_dir, f"{tmp_path}/out").select(
        "element", "number_value", "error"
    )
    signed = Decimal(f"-{2**90}E-2")
    expected = [
        ("UNSIGNED", 2**72 - 1, None),
        ("SIGNED", signed, None),
        ("HUGE", None, "invalid"),
    ]
    assert_same_rows(collect_rows(decoded_df), expected)
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out/tables/ODD/WIDE"))[0][
        4:
    ] == (2**72 - 1, signed, None)
    errors_df = spark.read.parquet(f"{tmp_path}/out/errors").select(
        "record_id", "error"
    )
    assert_same_rows(collect_rows(errors_df), [(0, "invalid"), (1, "unknown_type")])


def test_truncated_fund_record_retains_complete_quarters(spark, sample_dir, tmp_path):
    prefix = encode_ebcdic("100000001FV03") + (1).to_bytes(2) + encode_ebcdic("FUND")
    row = (
        1,
        "LIFEBOOK",
        date(2024, 1, 5),
        "FV03",
        None,
        None,
        prefix + bytes.fromhex("0001250C 0000500D 0000"),
    )
    feeds = [tuple(vars(feed).values()) for feed in Tables(sample_dir).live_feeds]
    quarters_df = records.nested_occurs_table(
        spark, write_tables(tmp_path, split_records=[row], live_feeds=feeds)
    )
    expected = [(1, Decimal("1.25")), (2, Decimal("-0.5"))]
    assert_same_rows(
        collect_rows(quarters_df.select("sub_index_2", "quarter_units")), expected
    )


def test_recovery_distinguishes_types_that_differ_only_at_large_offsets(
    spark, tmp_path
):
    bodies = {
        "A": bytes(300) + encode_ebcdic("1234WXYZ"),
        "B": bytes(300) + encode_ebcdic("WXYZ1234"),
    }
    cases = [(date(2024, 1, day), rec_type) for day in (5, 12) for rec_type in bodies]
    rows = [
        (n, "ODD", cycle_date, rec_type, None, None, bodies[rec_type])
        for n, (cycle_date, rec_type) in enumerate(cases)
    ]
    feeds = [binary_feed("ODD", dict.fromkeys(bodies, [CATCH_ALL]))]
    predictions_df = records.record_type_recovery(
        spark, write_tables(tmp_path, split_records=rows, live_feeds=feeds)
    )
    assert_same_rows(
        collect_rows(predictions_df.select("rec_type", "guessed_type")),
        [("A", "A"), ("B", "B")],
    )


def test_inferred_field_confidence_increases_with_record_count(spark, tmp_path):
    rows = [
        (
            n,
            "ODD",
            date(2024, 1, 5),
            "MANY" if n > 1 else "FEW",
            None,
            None,
            encode_ebcdic("TEXT"),
        )
        for n in range(502)
    ]
    fields_df = records.layout_inference(
        spark, write_tables(tmp_path, split_records=rows)
    )
    confidence = dict(collect_rows(fields_df.select("rec_type", "confidence")))
    assert confidence["FEW"] < 0.5 and confidence["MANY"] > 0.99


def test_fields_after_variable_length_group_are_inferred_from_record_end(
    spark, tmp_path
):
    rng = random.Random(6)
    bodies = [
        encode_ebcdic("HEAD")
        + rng.randbytes(3 * (n % 5))
        + bytes.fromhex(f"{rng.randrange(900):05d}C")
        + encode_ebcdic("END")
        for n in range(300)
    ]
    rows = [
        (n, "ODD", date(2024, 1, 5), "T", None, None, body)
        for n, body in enumerate(bodies)
    ]
    fields_df = records.layout_inference(
        spark, write_tables(tmp_path, split_records=rows)
    )
    end_anchored_df = fields_df.where("anchor = 'end' AND confidence > 0.9").select(
        "start_pos", "byte_length", "encoding"
    )
    assert_same_rows(
        collect_rows(end_anchored_df), [(-6, 3, "packed"), (-3, 3, "text")]
    )


def test_types_are_recovered_on_the_held_out_cycle(spark, sample_dir):
    tables = Tables(sample_dir)
    layouts = model.load_layouts(tables)
    latest_cycle = max(row.cycle_date for row in tables.split_records)
    rows = [row for row in tables.split_records if row.body is not None]
    training_counts = Counter(
        (r.feed, r.rec_type)
        for r in rows
        if r.cycle_date < latest_cycle and (r.feed, r.rec_type) in layouts
    )
    majority_type_by_feed = {
        feed: rec_type
        for (feed, rec_type), _ in reversed(training_counts.most_common())
    }

    predictions = records.record_type_recovery(spark, sample_dir).collect()
    expected_ids = [
        row.record_id
        for row in rows
        if row.cycle_date == latest_cycle or (row.feed, row.rec_type) not in layouts
    ]
    assert sorted(pred.record_id for pred in predictions) == sorted(expected_ids)
    assert all(
        (pred.feed, pred.guessed_type) in training_counts and 0 <= pred.confidence <= 1
        for pred in predictions
    )
    labelled_predictions = [pred for pred in predictions if pred.known_type]
    error_count = sum(
        pred.guessed_type != pred.rec_type for pred in labelled_predictions
    )
    assert (
        error_count
        <= sum(
            majority_type_by_feed[pred.feed] != pred.rec_type
            for pred in labelled_predictions
        )
        / 10
    )


def test_recovery_ignores_type_bytes_and_returns_null_without_training_data(
    spark, tmp_path
):
    def build_body(type_code, filler):
        return bytes(9) + type_code + filler * 5

    january = date(2024, 1, 5)
    february = date(2024, 2, 2)
    rows = [
        (1, "ODD", january, "A", None, None, build_body(b"\xf1" * 4, b"\x40")),
        (2, "ODD", january, "B", None, None, build_body(b"\xc1" * 4, b"\xf0")),
        (3, "ODD", january, "?", None, None, build_body(b"\xf1" * 4, b"\xf7")),
        (4, "ODD", february, "A", None, None, build_body(b"\xc1" * 4, b"\xf7")),
        (5, "NEW", february, "A", None, None, b""),
        (6, "ODD", february, "A", None, None, None),
    ]
    feeds = [binary_feed("ODD", {"A": [CATCH_ALL], "B": [CATCH_ALL]})]
    predictions_df = records.record_type_recovery(
        spark, write_tables(tmp_path, split_records=rows, live_feeds=feeds)
    )
    predictions_by_id = {row[0]: row[4:] for row in collect_rows(predictions_df)}
    assert predictions_by_id.keys() == {3, 4, 5}
    assert (
        predictions_by_id[3] == predictions_by_id[4] and predictions_by_id[3][0] == "B"
    )
    assert predictions_by_id[5] == (None, None)


def test_inferred_layouts_agree_with_unseen_ground_truth(spark, sample_dir):
    start_anchored_df = records.layout_inference(spark, sample_dir).where(
        "anchor = 'start'"
    )
    inferred_layouts = group_by(
        start_anchored_df.collect(), lambda row: (row.feed, row.rec_type)
    )
    encodings_by_suffix = {
        "comp3": {"packed"},
        "binary": {"binary"},
        "numeric": {"zoned"},
        "text": {"text", "zoned"},
    }
    true_offsets = set()
    inferred_offsets = set()
    encoding_matches = []
    for key, elements in model.load_layouts(Tables(sample_dir)).items():
        fields = sorted(inferred_layouts[key], key=lambda row: row.field_no)
        assert [row.start_pos for row in fields] == [
            0,
            *accumulate(row.byte_length for row in fields),
        ][:-1]
        if any(isinstance(elem, list) for elem in elements):
            continue
        offsets = [0, *accumulate(elem["ByteLength"] for elem in elements[:-1])]
        true_offsets |= {(key, offset) for offset in offsets[:-1]}
        inferred_offsets |= {
            (key, row.start_pos) for row in fields if row.start_pos < offsets[-1]
        }
        inferred_encodings = [
            row.encoding for row in fields for _ in range(row.byte_length)
        ]
        for elem, offset in zip(elements[:-1], offsets):
            allowed = next(
                (
                    encodings_by_suffix[suffix]
                    for suffix in encodings_by_suffix
                    if elem["DataType"].endswith(suffix)
                ),
                {"binary"},
            )
            encoding_matches += [
                encoding in allowed
                for encoding in inferred_encodings[offset : offset + elem["ByteLength"]]
            ]
    assert sum(encoding_matches) / len(encoding_matches) > 0.9
    assert len(true_offsets & inferred_offsets) / len(true_offsets) > 0.75
    assert len(true_offsets & inferred_offsets) / len(inferred_offsets) > 0.75
