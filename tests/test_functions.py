import sys
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from shopstream.functions import clock, fields, text
from tests.tables import DAY, at, make_df


def evaluate(spark, column, values, schema="value string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return make_df(spark, rows, schema).select(column).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_event_time_preserves_precision_and_returns_null_for_invalid_input(
    spark, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    expected = {
        "1607000000.0": datetime(2020, 12, 3, 12, 53, 20, tzinfo=UTC),
        "1607000059.75": datetime(2020, 12, 3, 12, 54, 19, 750_000, tzinfo=UTC),
        "9999999999.999999": datetime(2286, 11, 20, 17, 46, 39, 999_999, tzinfo=UTC),
        "0": datetime(1970, 1, 1, tzinfo=UTC),
    } | dict.fromkeys(
        [
            None,
            "",
            "NaN",
            "-1.0",
            "1e9",
            "1,5",
            "1.",
            "1\n",
            " 1",
            "1607000000000",
            "1.1234567",
        ]
    )
    assert evaluate(
        spark, clock.event_time(), expected, "date_timestamp string"
    ) == list(expected.values())


def test_date_functions_use_utc_regardless_of_session_time_zone(spark):
    hours = [
        datetime(2020, 12, 3, 9, tzinfo=UTC),
        datetime(2020, 10, 3, 23, tzinfo=UTC),
        None,
    ]
    timestamps = [
        hours[0].replace(minute=53),
        hours[1].replace(minute=59, second=59, microsecond=999_999),
        None,
    ]

    def evaluate_on_timestamps(column):
        return evaluate(spark, column, timestamps, "value timestamp")

    assert evaluate_on_timestamps(clock.utc_date("value")) == [
        date(2020, 12, 3),
        date(2020, 10, 3),
        None,
    ]
    assert evaluate_on_timestamps(clock.utc_hour("value")) == hours
    assert evaluate_on_timestamps(clock.legacy_bucket_key("value")) == [
        "03/12/2020 09:12:00",
        "03/10/2020 23:10:00",
        None,
    ]


def test_is_on_time_accepts_delays_from_zero_to_one_day_inclusive(spark):
    rows = [(at(0), at(delay)) for delay in (-0.000001, 0, DAY, DAY + 0.000001)] + [
        (None, at(0))
    ]
    actual = evaluate(
        spark, clock.is_on_time("value"), rows, "value timestamp, arrived_at timestamp"
    )
    assert actual == [False, True, True, False, False]


def test_item_id_and_rating_parsers_accept_only_ascii_digits(spark):
    values = ["0017", "7", "9" * 18, "1" * 19, "+7", "7\n", "٧", "", None]
    assert evaluate(spark, fields.parse_item_id("value"), values) == [
        17,
        7,
        int("9" * 18),
        *[None] * 6,
    ]
    assert evaluate(spark, fields.parse_rating("value"), values) == [
        None,
        7,
        *[None] * 7,
    ]


def test_is_ipv4_rejects_padding_and_out_of_range_octets(spark):
    values = [
        "0.0.0.0",
        "255.249.199.10",
        "192.0.2.256",
        "192.0.2.01",
        "192.0.2.1 ",
        "192.0.2",
        "2001:db8::1",
    ]
    assert evaluate(spark, fields.is_ipv4("value"), values) == [
        True,
        True,
        *[False] * 5,
    ]


def test_is_blank_matches_spaces_but_not_other_whitespace(spark):
    assert evaluate(
        spark, text.is_blank("value"), [None, "", "  ", "\t", "\n", " "]
    ) == [*[True] * 3, *[False] * 3]


def test_fingerprint_ignores_only_case_and_surrounding_spaces(spark):
    long_text = "word " * 10_000
    original, case_variant, spacing_variant, long_a, long_b = evaluate(
        spark,
        text.fingerprint("value"),
        ["Été chaud", " ÉTÉ CHAUD ", "Été  chaud", long_text + "a", long_text + "b"],
    )
    assert original == case_variant != spacing_variant
    assert long_a != long_b


def test_ascii_words_does_not_lowercase_non_ascii_characters_to_ascii(spark):
    non_ascii_chars = "".join(
        chr(code)
        for code in range(128, sys.maxunicode + 1)
        if not 0xD800 <= code <= 0xDFFF
    )
    assert evaluate(
        spark, text.ascii_words("value"), [f"Plain{non_ascii_chars}TEXT"]
    ) == [["plain", "text"]]


def test_word_bigrams_span_any_separator(spark):
    bigrams = text.word_bigrams(text.ascii_words(col("value")))
    actual = evaluate(spark, bigrams, ["Buy, NOW: cafés K2", "one", "", "!?"])
    assert actual == [["buy now", "now caf", "caf s", "s 2"], [], [], []]
