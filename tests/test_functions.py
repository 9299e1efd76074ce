from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from footfall.functions import times, urls
from footfall.functions.numbers import checked_cast, to_money, rounded_ratio
from footfall.functions.params import INT_VALUE_FIELD, event_param
from footfall.functions.text import normal_term
from footfall.operators.flatten import flatten
from footfall.schemas import RAW_SCHEMA
from tests.builders import make_df, param, raw_event, collect_records


def assert_maps(spark, column_fn, expected, data_type="string"):
    df = make_df(spark, [{"x": value} for value in expected], f"x {data_type}")
    actual = collect_records(df.select("x", column_fn(F.col("x")).alias("y")))
    assert {row["x"]: row["y"] for row in actual} == expected


def test_parse_compact_date_accepts_only_valid_yyyymmdd(spark):
    invalid = [
        "20250229",
        "20241340",
        "2025011",
        "202501011",
        "2025-01-01",
        "20250101\n",
        "",
    ]
    expected = {
        "20240229": date(2024, 2, 29),
        **dict.fromkeys([*invalid, "00000101", None]),
    }
    assert_maps(spark, times.parse_compact_date, expected)


def test_timestamps_are_truncated_toward_zero(spark):
    expected = {
        1704067207999999: datetime(2024, 1, 1, 0, 0, 7, tzinfo=timezone.utc),
        -1_500_000: datetime(1969, 12, 31, 23, 59, 59, tzinfo=timezone.utc),
        None: None,
    }
    assert_maps(spark, times.whole_second_timestamp, expected, "bigint")


def test_period_number_uses_floor_division(spark):
    expected = {-11: -2, -10: -1, -1: -1, 0: 0, 9: 0, 2**62 + 9: (2**62 + 9) // 10}
    assert_maps(spark, lambda col: times.period_number(col, 10), expected, "bigint")


def test_money_is_rounded_half_away_from_zero(spark):
    expected = {5e-7: Decimal("0.000001"), -5e-7: Decimal("-0.000001"), 4e-7: 0}
    assert_maps(spark, lambda _: to_money("x"), expected, "double")


def test_ratio_just_below_midpoint_rounds_down(spark):
    expected = {
        Decimal("5000000"): Decimal("0.01"),
        Decimal("-5000000"): Decimal("-0.01"),
        Decimal("4999999.999999"): 0,
    }
    assert_maps(
        spark, lambda col: rounded_ratio(col, lit(10**9), 2), expected, "decimal(24,6)"
    )


def test_checked_cast_raises_on_overflow_with_ansi_disabled(spark):
    non_ansi_spark = spark.newSession()
    non_ansi_spark.conf.set("spark.sql.ansi.enabled", "false")
    with pytest.raises(PySparkException, match="id is too large"):
        non_ansi_spark.range(2**31, 2**31 + 1).select(
            checked_cast("id", "int")
        ).collect()


def test_event_param_returns_first_exact_key_match(spark):
    cases = [
        ([param("k", number=1), param("k", number=2)], 1),
        ([param("k", text="1"), param("k", number=2)], None),
        ([{"key": "k"}, param("k", number=2)], None),
        ([None, param(None, number=1), param("K", number=2), param("k", number=3)], 3),
        ([], None),
        (None, None),
    ]
    raw_df = make_df(
        spark, [{"event_params": params} for params, _ in cases], RAW_SCHEMA
    )
    actual = collect_records(
        raw_df.select(event_param("k", INT_VALUE_FIELD).alias("k"))
    )
    assert actual == [{"k": value} for _, value in cases]


def test_flatten_supports_custom_session_param(spark):
    raw_df = make_df(
        spark, [raw_event(event_params=[param("ga_session_id", number=7)])], RAW_SCHEMA
    )
    assert flatten(raw_df).first().session_id is None
    assert flatten(raw_df, session_param="ga_session_id").first().session_id == 7


def test_percent_decode_decodes_once_and_preserves_malformed_input(spark):
    # Synthetic malformed escapes and invalid UTF-8 sequences.
    malformed = [
        "100%+off",
        "a+%2",
        "%+1",
        "a+%E9",
        "%C0%AF",
        "%ED%A0%80",
        "%E2%EF%BF%BD",
    ]
    expected = {
        "a+b%26%c3%B1": "a b&ñ",
        "%2541%2B": "%41+",
        "%EF%BF%BD+x": "\N{REPLACEMENT CHARACTER} x",
        "": "",
        None: None,
        **{value: value for value in malformed},
    }
    assert_maps(spark, urls.percent_decode, expected)


def test_url_host_extracts_normalized_host(spark):
    expected = {
        "http://WWW.Shop.Example:80/a": "shop.example",
        "app://www.www.x?next=http://y": "www.x",
        "https://É.example#a": "É.example",
        **dict.fromkeys(["shop.example", "https:///path", "https://www.", None]),
    }
    assert_maps(spark, urls.url_host, expected)


def test_search_term_normalization_preserves_accents_tabs_and_nbsp(spark):
    assert_maps(
        spark, normal_term, {"  Red   JARRÓN ": "red jarrón", "\ta\xa0": "\ta\xa0"}
    )
