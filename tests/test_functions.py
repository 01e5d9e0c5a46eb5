from __future__ import annotations

import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col

from platemart.functions.digests import fingerprint
from platemart.functions.listing import is_phone_missing
from platemart.functions.numbers import parse_decimal, parse_integer, rounded_mean
from platemart.functions.text import normalised, split_list, token_list, token_set
from platemart.operators.columns import cast_all_to_string
from tests.support import make_df, settings, collect_tuples

DECIMAL_CONTEXT = Context(prec=100, rounding=ROUND_HALF_UP)


def evaluate(spark, expression, values, schema="value string"):
    return [
        result
        for (result,) in collect_tuples(
            make_df(spark, schema, [(value,) for value in values]).select(expression)
        )
    ]


def reference_parse_number(text: str, scale: int) -> Decimal | None:
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return None
    number = Decimal(text)
    if number.copy_abs() > 10**20:
        return None
    number = number.quantize(Decimal(10) ** -scale, context=DECIMAL_CONTEXT)
    return number if -(2**63) <= number < 2**63 else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_integer_edge_cases(spark, ansi):
    cases = {
        "4.5": 5,
        "-4.5": -5,
        " 12.0 ": 12,
        "+.5": 1,
        "5.": 5,
        "1.5E2": 150,
        "0.4" + "9" * 60: 0,
        "0" * 60 + "7": 7,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "0e50": 0,
        "0e99999999999": 0,
        "1e-99999999999": 0,
        **dict.fromkeys(
            [
                "9223372036854775808",
                "1e19",
                "1e2147483647",
                "1,200",
                "1_000",
                "NaN",
                "Infinity",
            ]
        ),
        **dict.fromkeys(
            [
                "\t4",
                "4\n",
                "\u00a04",
                "٤",
                "4d",
                "0x10",
                "4 5",
                ".",
                "-",
                "e5",
                "1e",
                "",
                None,
            ]
        ),
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(zip(cases, evaluate(spark, parse_integer(col("value")), cases)))
            == cases
        )


def test_number_parsing_matches_decimal_reference(spark):
    rng = random.Random(1)
    inputs = [
        "".join(rng.choices("001459955..-+e ,", k=rng.randint(1, 7)))
        for _ in range(20_000)
    ]
    assert evaluate(spark, parse_integer(col("value")), inputs) == [
        reference_parse_number(text, 0) for text in inputs
    ]
    assert evaluate(spark, parse_decimal(col("value"), 1), inputs) == [
        reference_parse_number(text, 1) for text in inputs
    ]


def test_rounded_mean_rounds_once_half_away_from_zero(spark):
    groups = {
        "just under half a cent": [100] + [0] * 20_000,
        "half a cent": [1] + [0] * 199,
        "minus half a cent": [-1] + [0] * 199,
        "not exact in binary": [201] + [0] * 199,
        "sum beyond bigint": [2**63 - 1, 2**63 - 2],
        "with nulls": [1, None, 2],
        "only nulls": [None],
    }
    df = make_df(
        spark,
        "label string, n bigint",
        [(label, n) for label, values in groups.items() for n in values],
    )
    assert dict(
        collect_tuples(
            cast_all_to_string(
                df.groupBy("label").agg(rounded_mean(col("n")).alias("mean"))
            )
        )
    ) == {
        "just under half a cent": "0.00",
        "half a cent": "0.01",
        "minus half a cent": "-0.01",
        "not exact in binary": "1.01",
        "sum beyond bigint": "9223372036854775806.50",
        "with nulls": "1.50",
        "only nulls": None,
    }


def test_doubles_are_formatted_without_exponent_or_trailing_zeros(spark):
    cases = [
        (4.0, "4"),
        (40.0, "40"),
        (4.5, "4.5"),
        (-0.25, "-0.25"),
        (-0.0, "0"),
        (1e7, "10000000"),
        (-12345678.5, "-12345678.5"),
        (1.25e-5, "0.0000125"),
        (float("nan"), "NaN"),
        (None, None),
    ]
    df = make_df(spark, "value double, text string", cases)
    assert collect_tuples(cast_all_to_string(df)) == [(text, text) for _, text in cases]


def test_timestamps_are_truncated_to_milliseconds_regardless_of_session_time_zone(
    spark,
):
    timestamps = [
        (datetime(2024, 3, 1, 9, 5),),
        (datetime(2024, 3, 10, 2, 30, 0, 999_999),),
        (None,),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        formatted = collect_tuples(
            cast_all_to_string(make_df(spark, "stamp timestamp_ntz", timestamps))
        )
    assert formatted == [
        ("2024-03-01 09:05:00.000",),
        ("2024-03-10 02:30:00.999",),
        (None,),
    ]


def test_only_spaces_are_trimmed(spark):
    assert evaluate(spark, normalised("value"), ["  ÖL ", "\tA\u00a0", None]) == [
        "öl",
        "\ta\u00a0",
        None,
    ]


def test_delimited_strings_are_split_and_tokenized(spark):
    inputs = ["B, a,,b ,", "", None]
    assert evaluate(spark, split_list("value"), inputs) == [
        ["B", " a", "", "b ", ""],
        [""],
        None,
    ]
    assert evaluate(spark, token_list("value"), inputs) == [["b", "a", "b"], [], None]
    assert evaluate(spark, token_set("value"), inputs) == [["b", "a"], [], None]
    assert evaluate(spark, split_list("value", "|"), ["a|b"]) == [["a", "b"]]


def test_detects_missing_phone_numbers(spark):
    cases = {
        None: True,
        "": True,
        "  ": True,
        "NOT\nyet Available!": True,
        "N/A": False,
        "\t": False,
        "555": False,
    }
    assert evaluate(spark, is_phone_missing(), cases, "phone string") == list(
        cases.values()
    )


def test_string_does_not_collide_with_its_own_fingerprint(spark):
    (digest,) = evaluate(spark, fingerprint(col("value")), ["x" * 500])
    fingerprints = evaluate(
        spark, fingerprint(col("value")), ["x" * 500, "x" * 499 + "y", digest, "x"]
    )
    assert len(set(fingerprints)) == 4
