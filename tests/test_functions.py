"""Test column functions against known cases and Python reference implementations. All identifiers are synthetic."""

import re
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatehouse.functions.dates import date_text, lenient_date, strict_date
from gatehouse.functions.durations import duration_nanos, duration_text
from gatehouse.functions.json_values import is_json, get_top_level_string
from gatehouse.functions.nino import NINO_PATTERN, count_matches, mask, person_key
from gatehouse.functions.numbers import shortest_text
from gatehouse.functions.text import clean, compact, country_code, sort_code
from gatehouse.functions.times import utc_day
from tests.builders import evaluate_column_function

CASES = {
    clean: {
        "\n\t\rname\t": "name",
        "   Ann\t\n\r   Lee\t ": "Ann Lee",
        "  ab\tcd\re f\ng  ": "ab cd e f g",
        "\f a\fb\x01": "a\fb",
        "\xa0a\x0b\x0cb": "\xa0a b",
        " \t ": "",
        None: None,
    },
    compact: {
        "ZZ1 1ZZ": "ZZ11ZZ",
        "  12\t34\r5\n678  ": "12345678",
        "a\fb \fc": "a\fbc",
        None: None,
    },
    country_code: {
        "GB  \n": "GB",
        "OTHER": None,
        "other-x": None,
        "GB-ENG": "GB",
        "GB-SCT-N": "GB-SCT",
        "FR-75": "FR-75",
        None: None,
    },
    sort_code: {
        "1234-56": "12-34-56",
        " 00_12 34\n": "00-12-34",
        "00123": "00-12-3",
        "-": "",
        None: None,
    },
    lenient_date: {
        "12340506": date(1234, 5, 6),
        "15821010": date(1582, 10, 10),
        "19900231": date(1990, 2, 28),
        "20000230": date(2000, 2, 29),
        **dict.fromkeys(
            [
                "19900132",
                "19901301",
                "00000101",
                "19900101\n",
                " 19900101",
                "１９９００１０１",
                None,
            ]
        ),
    },
    strict_date: {"20000229": date(2000, 2, 29), "19000229": None, "soon": None},
    mask: {
        "holders/AB123456C)": "holders/<NINO>)",
        "xxab123456cAB123456Cyy": "xx<NINO><NINO>yy",
        "AB 12 34 56 C ABCDEF123456": "AB 12 34 56 C ABCDEF123456",
        None: None,
    },
    count_matches: {"AB123456CD123456E": 1, "ab123456c AB123456C": 2, "": 0, None: 0},
    person_key: {" ab 12\x0134 56 c\n": "AB123456C", "ſé": "ſé"},
    is_json: {
        "null": True,
        "[1]": True,
        "{'a': 1}": False,
        '{"a": 1,}': False,
        " ": False,
        None: False,
    },
}

DURATIONS = {
    0: "0ns",
    2: "2ns",
    3_000: "3μs",
    2_000_000_040: "2s 40ns",
    61_000_000_000: "1m 1s",
    8 * 86_400_000_000_000 + 1_000_000: "8d 1ms",
}

bulk_settings = settings(max_examples=8, deadline=None, database=None)
whitespace_heavy_texts = st.lists(
    st.text(" \t\n\r\x0b\x0c\x01\xa0\x85ab", max_size=12), min_size=100, max_size=100
)


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_known_cases(spark, function):
    assert evaluate_column_function(spark, function, list(CASES[function])) == list(
        CASES[function].values()
    )


def reference_clean(text: str) -> str:
    stripped = re.sub("[\t\n\r]", " ", text).strip("".join(map(chr, range(33))))
    return re.sub("[ \x0b\x0c]{2,}", " ", stripped)


@bulk_settings
@given(texts=whitespace_heavy_texts)
def test_clean_matches_reference_and_is_idempotent(spark, texts):
    expected = [reference_clean(text) for text in texts]
    assert evaluate_column_function(spark, clean, texts) == expected
    assert evaluate_column_function(spark, clean, expected) == expected
    assert evaluate_column_function(spark, compact, texts) == [
        text.replace(" ", "") for text in expected
    ]


def test_clean_handles_long_control_character_run_in_linear_time(spark):
    text = "a" + "\x01" * 1_000_000 + "b"
    assert evaluate_column_function(spark, clean, [f" {text} "]) == [text]


@bulk_settings
@given(
    texts=st.lists(
        st.lists(st.sampled_from(["A", "bc", "123456", "7", " "])).map("".join),
        min_size=50,
    )
)
def test_mask_redacts_all_ninos(spark, texts):
    assert not any(
        re.search(NINO_PATTERN, text)
        for text in evaluate_column_function(spark, mask, texts)
    )


def test_mask_token_is_literal(spark):
    assert evaluate_column_function(
        spark, lambda text: mask(text, token=r"$0\1"), ["AB123456C"]
    ) == [r"$0\1"]


def test_durations_round_trip(spark):
    assert evaluate_column_function(
        spark, duration_text, list(DURATIONS), "bigint"
    ) == list(DURATIONS.values())
    assert evaluate_column_function(
        spark, duration_nanos, list(DURATIONS.values())
    ) == list(DURATIONS)


def test_durations_are_truncated(spark):
    assert evaluate_column_function(
        spark, duration_text, [1_234_999_999, None], "bigint"
    ) == ["1s 234ms", None]


def test_number_formatting(spark):
    texts = [
        "650.0",
        "604.17",
        "-0.0",
        "1.0E7",
        "5.0E-4",
        "2.0E23",
        "1.0E23",
        "NaN",
        "-Infinity",
    ]
    assert (
        evaluate_column_function(
            spark, shortest_text, [float(text) for text in texts], "double"
        )
        == texts
    )


@bulk_settings
@given(
    numbers=st.lists(
        st.floats(allow_nan=False, allow_infinity=False, allow_subnormal=False),
        min_size=100,
    )
)
def test_formatted_numbers_round_trip_with_fewest_digits(spark, numbers):
    for number, text in zip(
        numbers,
        evaluate_column_function(spark, shortest_text, numbers, "double"),
        strict=True,
    ):
        actual_digits, expected_digits = (
            Decimal(literal).normalize().as_tuple().digits
            for literal in (text, repr(number))
        )
        assert float(text) == number
        assert len(actual_digits) == len(expected_digits)


def test_dates_are_formatted_with_four_digit_years(spark):
    assert evaluate_column_function(
        spark, date_text, [date(1, 1, 1), date(1990, 2, 28)], "date"
    ) == ["00010101", "19900228"]


@pytest.mark.usefixtures("far_from_utc")
def test_utc_day_ignores_session_time_zone(spark):
    year_end_timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, timezone.utc)
        for year in (1969, 2024)
    ]
    assert evaluate_column_function(
        spark, utc_day, year_end_timestamps, "timestamp"
    ) == [date(1969, 12, 31), date(2024, 12, 31)]


def test_get_top_level_string_returns_only_string_values(spark):
    texts = [
        '{"k": "12"}',
        '{"k": 12}',
        '{"K": "12"}',
        '[{"k": "12"}]',
        '{"k": null}',
        "{",
    ]
    assert evaluate_column_function(
        spark, lambda text: get_top_level_string(text, "k"), texts
    ) == ["12", None, None, None, None, None]
