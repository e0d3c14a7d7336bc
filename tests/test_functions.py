"""Tests for column functions: parsing of dirty values, predicates and label formatting."""

from __future__ import annotations

import sys
from datetime import date

import pytest
from pyspark.sql import functions as F

from reviewloom.functions import parsing
from reviewloom.functions.predicates import fingerprint, in_range
from reviewloom.functions.scores import percent_label
from reviewloom.functions.text import keyword_value
from tests.helpers import rows, table

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
INVALID_NUMBER_CASES = dict.fromkeys(
    [
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "inf",
        "4,0",
        "1d",
        "0x1p3",
        "1_0",
        "٤",
        "4\n",
        "\t4",
        ".",
        "1e",
        "1e999",
    ]
)

CASES = {
    parsing.blank_to_null: {
        " a  b ": "a  b",
        "  ": None,
        "": None,
        None: None,
        "\t": "\t",
        NO_BREAK_SPACE: NO_BREAK_SPACE,
    },
    parsing.normalize_category: {
        " Dry ": "dry",
        "TRÈS": "très",
        " ": "unknown",
        None: "unknown",
    },
    parsing.sanitize_text: {
        f"a\t\tb{NO_BREAK_SPACE}": "a  b",
        "\r\na\r\nb": "a  b",
        None: "",
        "\\N": "\\N",
    },
    parsing.lenient_double: {" 4.5 ": 4.5, "+.5": 0.5, "5.": 5.0, "-1E2": -100.0}
    | INVALID_NUMBER_CASES,
    parsing.lenient_int: {
        "4.0": 4,
        "4.9": 4,
        "-4.9": -4,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
    }
    | INVALID_NUMBER_CASES,
    parsing.lenient_long: {
        "-1.5": -1,
        "1e12": 10**12,
        " 9007199254740993.7 ": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1e-999999999": 0,
    }
    | INVALID_NUMBER_CASES,
    parsing.strict_date: {
        "2024-02-29": date(2024, 2, 29),
        "1500-01-01": date(1500, 1, 1),
    }
    | dict.fromkeys(
        [
            "2023-02-30",
            "2023-2-3",
            "2023-02-03 08:15",
            " 2023-02-03",
            "2023",
            "0000-01-01",
            None,
        ]
    ),
    keyword_value: {"😀" * 256: "😀" * 256, "x" * 257: None, None: None},
}


def evaluate(spark, function, values, data_type="string"):
    input_df = table(spark, f"value {data_type}", [(value,) for value in values])
    return dict(input_df.select("value", function(F.col("value"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_returns_expected_values_regardless_of_ansi_mode(
    spark, configure, function, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    assert evaluate(spark, function, CASES[function]) == CASES[function]


def test_lenient_int_matches_lenient_long_on_short_inputs(spark):
    input_df = table(
        spark,
        "value string",
        [
            (chr(code_point) + suffix,)
            for code_point in range(256)
            for suffix in ("", ".0")
        ],
    )
    value = F.col("value")
    assert (
        rows(
            input_df.where(
                ~parsing.lenient_int(value).eqNullSafe(parsing.lenient_long(value))
            )
        )
        == []
    )


def test_whitespace_matches_python_isspace():
    assert parsing.WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


def test_percent_label_matches_python_formatting_including_rounding_ties(spark):
    rates = [step / 10_000 for step in range(10_001)] + [-0.25, 12345.6789]
    expected = {rate: f"{rate * 100:.1f}%" for rate in rates} | {None: "N/A"}
    assert evaluate(spark, percent_label, expected, "double") == expected


@pytest.mark.parametrize(
    ("low", "high", "inside"),
    [
        (None, None, {None, 1, 3, 5}),
        (3, None, {3, 5}),
        (None, 3, {1, 3}),
        (3, 3, {3}),
        (5, 1, set()),
    ],
)
def test_bounds_are_inclusive_and_exclude_nulls(spark, low, high, inside):
    results = evaluate(
        spark, lambda value: in_range(value, low, high), [None, 1, 3, 5], "int"
    )
    assert {value for value, is_in_range in results.items() if is_in_range} == inside


def test_fingerprint_distinguishes_nulls_and_field_boundaries(spark):
    pairs = [
        ("ab", ""),
        ("a", "b"),
        (None, "ab"),
        ("ab", None),
        ("null", "ab"),
        (None, None),
        ("a", "b"),
    ]
    assert (
        table(spark, "a string, b string", pairs)
        .select(fingerprint("a", "b"))
        .distinct()
        .count()
        == 6
    )
