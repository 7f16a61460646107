"""Tests for column expressions on edge cases that Spark built-ins alone mishandle. Contact details are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starloom.functions import dates, keys, measures, text
from starloom.functions.columns import snake_case
from tests.comparing import assert_rows


@pytest.fixture
def check(frame):
    """Return a helper asserting that an expression over column ``x`` maps each key of ``cases`` to its value."""

    def assert_expression(sql_type, expression, cases):
        assert_rows(
            frame(f"x {sql_type}", [(x,) for x in cases]).select("x", expression),
            cases.items(),
        )

    return assert_expression


def test_is_blank_matches_python_strip(frame):
    characters = [chr(code_point) for code_point in range(1, 0x3100)]
    blank_df = frame("x string", [(c,) for c in characters]).filter(text.is_blank("x"))
    assert_rows(blank_df, [(c,) for c in characters if not c.strip()])


def test_parse_number_accepts_only_decimal_literals(check):
    valid_cases = {" 12\t": 12.0, "-7": -7.0, "+.5": 0.5, "5.": 5.0, "1e3": 1000.0}
    check(
        "string",
        text.parse_number("x"),
        valid_cases | dict.fromkeys([None, "", "x12", "NaN", "inf", "1d", "١٢", "1e"]),
    )


def test_split_name_splits_on_first_space(check):
    cases = {
        "Ana de la Cruz": "Ana|de la Cruz",
        "Solo": "Solo|?",
        None: "?|?",
        "a ": "a|",
        " a": "|a",
        "a  b": "a| b",
    }
    check("string", F.concat_ws("|", *text.split_name("x", missing="?")), cases)


def test_full_name_skips_null_parts(frame):
    names_df = frame(
        "first string, last string",
        [("Ana", "Li"), (None, "Li"), ("Ana\t", None), (None, None)],
    )
    assert_rows(
        names_df.select(text.full_name("first", "last")),
        [("Ana Li",), ("Li",), ("Ana\t",), ("",)],
    )


def test_match_keys_normalize_formatting_and_map_placeholders_to_null(check):
    check(
        "string",
        text.phone_key("x"),
        {"+999 (555) 0100": "9995550100", "000-000-0000": None, "555-01": None},
    )
    check(
        "string",
        text.email_key("x"),
        {" Éa@X.example ": "Éa@x.example", "nobody": None, None: None},
    )
    check(
        "string",
        text.normalize_text("x"),
        {"  ANA   Éli ": "ana Éli", "   ": None, "a\tb": "a\tb"},
    )


def test_numeric_foreign_key_casts_float_ids_to_integers(check):
    check(
        "double",
        keys.numeric_foreign_key("CH_", "x", "N/A"),
        {3.0: "CH_3", None: "N/A", float("nan"): "N/A"},
    )


def test_padded_key_does_not_truncate(check):
    check(
        "bigint",
        keys.padded_key("C", "x"),
        {7: "C0007", 0: "C0000", 12345: "C12345", -3: "N/A", None: "N/A"},
    )


def test_hash_key_distinguishes_column_boundaries_and_nulls(frame):
    key_parts_df = frame(
        "a string, b string",
        [("x", "yz"), ("xy", "z"), ("x", None), (None, "x"), ("x", ""), (None, None)],
    )
    hashes = [row[0] for row in key_parts_df.select(keys.hash_key("a", "b")).collect()]
    assert len(set(hashes)) == 6 and min(hashes) >= 0


def test_parse_date_accepts_only_valid_iso_dates(check):
    valid_cases = dict.fromkeys(
        ["2020-02-29", " 2020-02-29 ", "2020-02-29T23:15:00", "2020-02-29 9:30"],
        date(2020, 2, 29),
    )
    invalid_cases = dict.fromkeys(
        [
            "2021-02-29",
            "2020",
            "2020-2-9",
            "2020-02-29 junk",
            "2020-02-29\n",
            "0000-01-01",
            "",
            None,
        ]
    )
    check("string", dates.parse_date("x"), valid_cases | invalid_cases)


def test_date_functions_ignore_session_time_zone(frame, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    dst_gap_df = frame("x timestamp_ntz", [(datetime(2024, 3, 10, 2, 30),)])
    seconds_since_midnight = dates.seconds_between(
        dates.midnight(date(2024, 3, 10)), "x"
    ).cast("int")
    result_df = dst_gap_df.select(dates.date_key("x"), seconds_since_midnight)
    assert_rows(result_df, [(20240310, 9000)])


def test_percent_text_matches_python_formatting(frame):
    fractions = [
        (count, total)
        for total in (8, 800, 4000, 7919)
        for count in range(0, total + 1)
    ]
    fractions_df = frame("count bigint, whole bigint", [*fractions, (0, 0)])
    formatted_df = fractions_df.select("*", measures.percent_text("count", "whole"))
    assert_rows(
        formatted_df,
        [
            *(
                (count, total, f"{count / total * 100:.2f}%")
                for count, total in fractions
            ),
            (0, 0, "N/A"),
        ],
    )


def test_sales_amount_applies_discount_to_gross_amount(frame):
    lines_df = frame(
        "unit_price double, quantity int, discount double",
        [(10.0, 3, 0.25), (10.0, 3, None)],
    )
    assert_rows(
        lines_df.select(measures.gross_amount(), measures.sales_amount()),
        [(30.0, 22.5), (30.0, None)],
    )


def test_source_column_names_become_snake_case():
    names = ["SupportRepId", "CustomerID", "Order Date", "unit_price"]
    assert list(map(snake_case, names)) == [
        "support_rep_id",
        "customer_id",
        "order_date",
        "unit_price",
    ]
