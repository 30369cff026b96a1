"""Tests for date, CRM list and export field parsing against known cases and Python references."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from resow import DEFAULTS, Settings
from resow.functions.dates import days_into_season, parse_date, season_of
from resow.functions.fields import split_fields
from resow.functions.sql import text_literal
from resow.functions.text import activity_tokens, strip_whitespace
from resow.sources.tables import create_local_df


def evaluate(
    spark, expression: Column, values: list, data_type: str = "string"
) -> list:
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_parse_date_accepts_only_valid_dates_in_export_format(spark):
    valid_dates = {
        "01.09.2018": date(2018, 9, 1),
        "1.9.2018": date(2018, 9, 1),
        "29.02.2016": date(2016, 2, 29),
        "10.10.1582": date(1582, 10, 10),
        "31.12.9999": date(9999, 12, 31),
    }
    invalid_dates = [
        "29.02.2017",
        "31.04.2017",
        "00.00.0000",
        "1.1.0000",
        "2017-03-04",
        "04.03.17",
    ]
    invalid_dates += [
        "001.1.2017",
        " 1.1.2017",
        "1.1.2017\n",
        "1.1.2017 9:00",
        "١.١.٢٠١٧",
        "",
        None,
    ]
    parsed = evaluate(spark, parse_date(F.col("value")), [*valid_dates, *invalid_dates])
    assert parsed == [*valid_dates.values(), *[None] * len(invalid_dates)]


@pytest.mark.parametrize(
    ("start_month", "seasons"),
    [(9, [2018, 2018, 2019, 2019]), (1, [2018] * 4), (12, [2018, 2018, 2018, 2019])],
)
def test_season_of_returns_season_end_year(spark, start_month, seasons):
    dates = [date(2018, 1, 1), date(2018, 8, 31), date(2018, 9, 1), date(2018, 12, 31)]
    season_expr = season_of("value", Settings(season_start_month=start_month))
    assert evaluate(spark, season_expr, dates, "date") == seasons


def test_days_into_season_is_not_clamped(spark):
    days_expr = days_into_season("DATE '2018-09-01'", "value", DEFAULTS)
    seasons = [2019, 2018, 2020, None, -(2**31)]
    assert evaluate(spark, days_expr, seasons, "int") == [0, 365, -365, None, None]


def test_activity_tokens_cleans_and_splits_lists(spark):
    cases = {
        "Farm Visit; Guided Planting": ["Farm_Visit", "Guided_Planting"],
        "A,B": ["A", "B"],
        "A, B": ["A", "_B"],
        "A;B": ["A;B"],
        "A; A; a": ["A", "a"],
        "Sales Calll": ["Sales_Call"],
        "nulll": [],
        "--none--; ? Keine ?; None": ["None"],
        "": [],
        None: [],
    }
    assert evaluate(spark, activity_tokens(["value"]), list(cases)) == list(
        cases.values()
    )


CELLS = st.none() | st.lists(st.sampled_from([*"lA,;_ ", "nu", "null", "none"])).map(
    "".join
)


@given(st.lists(st.tuples(CELLS, CELLS), min_size=40, max_size=40))
def test_activity_tokens_returns_union_of_per_column_tokens(spark, contacts):
    def tokenize(cell: str | None) -> set[str]:
        text = (cell or "").replace(",", "; ").replace("lll", "ll").replace("null", "")
        return {
            token for token in text.replace(" ", "_").split(";_") if "none" not in token
        } - {""}

    df = create_local_df(spark, contacts, "visit string, phone string")
    actual = df.select(activity_tokens(["visit", "phone"])).collect()
    assert [set(row[0]) for row in actual] == [
        tokenize(a) | tokenize(b) for a, b in contacts
    ]


@given(
    st.lists(
        st.lists(st.text('a ;"\\ü'), min_size=2, max_size=6), min_size=30, max_size=30
    )
)
def test_split_fields_round_trips_csv_records(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows(records)
    lines = buffer.getvalue().splitlines()
    assert evaluate(spark, split_fields(F.col("value")), lines) == records


def test_split_fields_returns_null_for_unclosed_quote_and_preserves_long_fields(spark):
    long_field = 'say "hi"; ' * 20_000
    lines = ['a;"b;c', 'a;"' + long_field.replace('"', '""') + '"']
    assert evaluate(spark, split_fields(F.col("value")), lines) == [
        None,
        ["a", long_field],
    ]


def test_strips_ascii_and_unicode_whitespace(spark):
    padded = ["\t N 1\xa0 \n", " ", None]
    assert evaluate(spark, strip_whitespace("value"), padded) == ["N 1", "", None]


def test_text_literal_escapes_quotes_and_backslashes(spark):
    text = "it's a \\ 'test'"
    assert spark.sql(f"SELECT {text_literal(text)}").first()[0] == text
