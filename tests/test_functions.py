"""Tests that compare the SQL expression builders with pure Python reference results."""

import random
from decimal import Decimal
from itertools import accumulate, product

import pytest

from ironferry.functions import arrays, casts, documents, ebcdic, paths
from ironferry.sql import collection_literal, quote
from tests.models.common import try_cast, real_date
from tests.models.records import integer


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate ``expression`` over ``values`` loaded as column ``x`` and return the results."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_literals_escape_quotes_backslashes_and_variable_substitution(spark):
    text = 'it\'s \\n ${env:HOME} "é" \0 \\u0041 --'
    assert evaluate(
        spark,
        f"array({quote(text)}, {collection_literal([text], 'array<string>')}[0])",
        [""],
    ) == [[text, text]]


def test_scan_returns_all_states_around_stride_boundaries(spark):
    inputs = [
        list(range(size))
        for size in (0, 1, 7, 8, 9, 63, 64, 65, 127, 128, 129, 999, 1000, 1001)
    ]
    expected = [
        list(
            accumulate(items, lambda state, item: (3 * state + item) % 1009, initial=7)
        )
        for items in inputs
    ]
    assert (
        evaluate(
            spark,
            arrays.scan("x", "7", "(3 * state + item) % 1009"),
            inputs,
            "array<int>",
        )
        == expected
    )


def test_resolve_chains_sums_weights_for_any_chain_length(spark):
    chains = [
        [(index - 1 if index else None, 1) for index in range(size)]
        for size in (0, 1, 2, 8, 9, 300)
    ]
    sums = evaluate(
        spark,
        arrays.resolve_chains("x"),
        chains,
        "array<struct<next int, weight bigint>>",
    )
    assert sums == [list(range(1, len(chain) + 1)) for chain in chains]


@pytest.mark.parametrize("data_type", ebcdic.NUMBER_TYPES)
def test_decodes_all_one_and_two_byte_numbers(spark, data_type):
    fields = [
        bytes(byte_values)
        for size in (1, 2)
        for byte_values in product(range(256), repeat=size)
    ]
    decoded = evaluate(
        spark, f"int({ebcdic.decode_integer('hex(x)', data_type)})", fields, "binary"
    )
    assert decoded == [integer(field, data_type) for field in fields]


@pytest.mark.parametrize("scale", [0, 1, 3])
def test_implied_decimals_are_exact(spark, scale):
    unscaled_values = ["0", "-000", "7", "-007", "1200", "-123456"]
    expected = [f"{Decimal(int(value)).scaleb(-scale):f}" for value in unscaled_values]
    scaled_expr = ebcdic.apply_implied_scale("x", str(scale), f"decimal(9,{scale})")
    assert evaluate(spark, f"string({scaled_expr})", [*unscaled_values, None]) == [
        *expected,
        None,
    ]


@pytest.mark.parametrize(("precision", "scale"), [(3, 1), (2, 2), (2, 0), (38, 4)])
def test_decimal_checks_match_exact_arithmetic(spark, precision, scale):
    rng = random.Random(1)
    target_type = f"decimal({precision},{scale})"
    texts = [
        "".join(rng.choices("999999540..- +e", k=rng.randint(0, 7)))
        for _ in range(3000)
    ]
    texts += ["9" * 34 + suffix for suffix in ("", "9", ".99994999", ".99995")] + [
        "0" * 50 + ".1",
        "٣",
    ]
    expected = [try_cast(text, target_type) for text in texts]
    assert evaluate(spark, casts.number("x", target_type), texts) == expected
    assert evaluate(spark, casts.fits_decimal("x", precision, scale), texts) == [
        value is not None for value in expected
    ]


def test_parse_yyyymmdd_accepts_only_valid_dates(spark):
    texts = [
        "20240229",
        "20230229",
        "20241301",
        "00000101",
        "15821010",
        "2024011",
        "2024-1-1",
        "20240101\n",
        "",
    ]
    assert evaluate(spark, f"string({casts.parse_yyyymmdd('x')})", texts) == [
        str(day) if day else None for day in map(real_date, texts)
    ]


def test_parse_json_strict_requires_single_value_matching_schema(spark):
    bodies = [
        ' {"a": 1, "b": []}\n',
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},{"a": 2}',
        '{"a": "x"}',
        "[]",
        "",
        None,
    ]
    assert (
        evaluate(
            spark, f"{documents.parse_json_strict('x', 'struct<a int>')}.a", bodies
        )
        == [1] + [None] * 7
    )


def test_name_patterns_treat_only_asterisk_as_wildcard(spark):
    names = ["d/a_%1.json", "d/ab%1.json", "a_x1.json", "a_%1.json/other", "a_%.json"]
    assert evaluate(spark, paths.name_matches("x", "a_%*.json"), names) == [
        True,
        False,
        False,
        False,
        True,
    ]
