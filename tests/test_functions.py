"""Boundary-value tests for the SQL expression helpers."""

import random

import pytest

from pulseward.functions import clinical, json_text, numbers, row_keys, times
from pulseward.functions.sql import literal
from pulseward.vocabulary import SCORE_TERMS
from tests.support import column


def evaluate(spark, expression, data_type, values):
    df = spark.createDataFrame(list(enumerate(values)), f"place int, x {data_type}")
    return column(df, expression, by="place")


def assert_evaluates_to(spark, expression, data_type, expected):
    assert (
        dict(zip(expected, evaluate(spark, expression, data_type, expected)))
        == expected
    )


@pytest.mark.parametrize(
    ("term", "points"),
    list(
        zip(
            SCORE_TERMS,
            [
                {
                    40.0: 3,
                    40.1: 2,
                    50.0: 2,
                    50.1: 0,
                    100.0: 0,
                    100.1: 1,
                    110.0: 1,
                    110.1: 2,
                    129.0: 2,
                    129.1: 3,
                },
                {
                    70.0: 3,
                    70.1: 2,
                    80.0: 2,
                    80.1: 1,
                    100.0: 1,
                    100.1: 0,
                    199.0: 0,
                    199.1: 2,
                },
                {
                    8.0: 3,
                    8.1: 1,
                    11.0: 1,
                    11.1: 0,
                    20.0: 0,
                    20.1: 1,
                    25.0: 1,
                    25.1: 2,
                    35.0: 2,
                    35.1: 3,
                },
                {
                    35.0: 2,
                    35.1: 1,
                    36.0: 1,
                    36.1: 0,
                    38.0: 0,
                    38.1: 1,
                    38.5: 1,
                    38.6: 2,
                },
            ],
        )
    ),
)
def test_score_range_upper_bounds_are_inclusive(spark, term, points):
    assert_evaluates_to(spark, clinical.score_component(term, "x"), "double", points)


def test_risk_levels_display_bands_and_escalation(spark):
    expected_levels = {
        4: "STABLE",
        5: "WARNING",
        6: "WARNING",
        7: "CRITICAL",
        8: "CRITICAL",
        9: "EMERGENCY",
    }
    assert_evaluates_to(
        spark, clinical.classify_risk_level("x"), "int", expected_levels
    )
    assert_evaluates_to(
        spark,
        clinical.display_band("x"),
        "int",
        {3: "safe", 4: "warn", 5: "warn", 6: "danger"},
    )
    assert_evaluates_to(
        spark,
        clinical.escalate_risk_level("x"),
        "string",
        {"STABLE": "WARNING", "EMERGENCY": "EMERGENCY"},
    )


def test_trend_thresholds_are_exclusive(spark):
    expected_trends = {
        5.0: "stable",
        5.1: "rising",
        15.0: "rising",
        15.1: "rapid_change",
        -5.1: "falling",
        -15.1: "rapid_change",
    }
    assert_evaluates_to(
        spark, clinical.classify_trend("x"), "double", expected_trends | {None: None}
    )


def test_percent_change_requires_three_values_and_positive_start(spark):
    histories = [
        [100.0],
        [100.0, 200.0],
        [100.0, 100.0, 120.0],
        [0.0, 0.0, 50.0],
        [-1.0, -1.0, 50.0],
    ]
    assert evaluate(
        spark, clinical.history_percent_change("x"), "array<double>", histories
    ) == [0, 0, 10, 0, 0]


def test_ties_round_toward_positive_infinity(spark):
    assert_evaluates_to(
        spark,
        numbers.round_to_tenth("x"),
        "double",
        {2.25: 2.3, -2.25: -2.2, 15.04: 15.0, 1e30: 1e30},
    )


def test_parse_decimal_accepts_only_plain_decimal_notation(spark):
    invalid_cases = dict.fromkeys(
        ["", "+3", ".5", "5.", "1e2", " 7", "7\n", "7,5", "NaN", "٣", "7d"]
    )
    assert_evaluates_to(
        spark,
        numbers.parse_decimal("x"),
        "string",
        {"-3": -3.0, "072.50": 72.5} | invalid_cases,
    )


def test_format_decimal_returns_shortest_round_trip_string(spark):
    rng = random.Random(0)
    values = [
        round(rng.uniform(0.001, 10**digits), rng.randrange(3, 17))
        for digits in range(7)
        for _ in range(200)
    ]
    edge_cases = {1e7: "10000000.0", 0.0001: "0.0001", 0.0: "0.0", 1e300: "1.0E300"}
    assert_evaluates_to(
        spark,
        numbers.format_decimal("x"),
        "double",
        {value: repr(value) for value in values} | edge_cases,
    )


def test_iso_timestamps_are_parsed_strictly_and_formatted_in_utc(spark):
    valid_cases = {
        "2026-07-21T18:00:00+08:00": "2026-07-21T10:00:00.000Z",
        "2026-03-08T02:30:00.1": "2026-03-08T02:30:00.100Z",
        "1969-12-31T23:59:59.999999Z": "1969-12-31T23:59:59.999Z",
        "2024-02-29T23:59:59-00:30": "2024-03-01T00:29:59.000Z",
    }
    invalid_inputs = [
        "2026-02-29T00:00:00Z",
        "2026-04-10T24:00:00Z",
        "2026-04-10 10:00:00",
        "2026-04-10T10:00Z",
        "2026-04-10T10:00:00z",
        "2026-04-10T10:00:00Z\n",
        "2026-04-10T10:00:00+0800",
        "1775779200",
        "now",
    ]
    assert_evaluates_to(
        spark,
        times.format_iso_timestamp(times.parse_iso_timestamp("x")),
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_timestamps_are_floored_before_and_after_epoch(spark):
    assert_evaluates_to(
        spark,
        f"string({times.to_utc_date('timestamp_micros(x)')})",
        "long",
        {-1: "1969-12-31", 0: "1970-01-01"},
    )
    assert_evaluates_to(
        spark,
        f"unix_micros({times.floor_timestamp('timestamp_micros(x)', 1000)})",
        "long",
        {-1: -1000, 1999: 1000},
    )


def test_row_key_encoding_and_parsing(spark):
    expected_keys = {
        999: "P1_09223372036854775807",
        1000: "P1_09223372036854774807",
        -1: "P1_09223372036854776807",
    }
    assert_evaluates_to(
        spark, row_keys.row_key("'P1'", "timestamp_millis(x)"), "long", expected_keys
    )
    malformed_keys = [
        "9223372036854775807",
        "P_9223372036854775808",
        "P_1111111111111111111",
        "P_latest",
        "P_",
        "",
    ]
    valid_cases = {"ER_1_9223372036854775806": 1, "_09223372036854775807": 0}
    assert_evaluates_to(
        spark,
        f"unix_millis({row_keys.parse_key_timestamp('x')})",
        "string",
        valid_cases | dict.fromkeys(malformed_keys),
    )
    assert evaluate(
        spark, row_keys.parse_key_patient_id("x"), "string", valid_cases
    ) == ["ER_1", ""]


def test_parse_json_object_accepts_only_a_single_well_formed_object(spark):
    # Synthetic inputs that are deliberately malformed or are not a single JSON object.
    invalid_inputs = [
        "",
        " ",
        "null",
        "7",
        '"text"',
        '""',
        '[{"a": "x"}]',
        "{'a': 'x'}",
        '{a: "x"}',
        '{"a": "x",}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "x"} y',
        '{"a": "x"}{}',
        '{"a": "x"},{}',
        '{"a": "x"}]}',
        '{"a": "x"}],"b":[{}',
        '{"a": "x\ty"}',
        '{"a": "x", "other": [1,]}',
        '{"a": "x" /* c */}',
        '{"a": "x"',
        None,
    ]
    valid_cases = {
        ' {"a": "\\u00e9"}\n': "é",
        '{"A": "x"}': "-",
        '{"a": "x", "a": "y"}': "y",
        '{"a": 17}': "17",
    }
    parsed_expr = json_text.parse_json_object("x", "a string")
    assert_evaluates_to(
        spark,
        f"IF({parsed_expr} IS NULL, NULL, coalesce({parsed_expr}.a, '-'))",
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_literal_preserves_quotes_and_backslashes(spark):
    text = "O'Neil \\ \n 立即"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
