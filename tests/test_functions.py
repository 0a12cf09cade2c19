import hashlib
import math
import random
import sys
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import concat_ws, lit

from balcao.functions import dates
from balcao.functions.keys import surrogate_key
from balcao.functions.numeric import AMOUNT_TYPE, percent, ratio
from balcao.functions.periods import Period, get_flag_periods, window_start
from balcao.functions.text import (
    WHITESPACE,
    ascii_lower,
    tokenize_for_search,
    trim_whitespace,
)
from tests.support import make_df, settings, collect_sorted_rows


def evaluate_expression(spark, expression, data_type, values):
    df = make_df(
        spark,
        [{"n": n, "x": value} for n, value in enumerate(values)],
        {"n": "int", "x": data_type},
    )
    return [result for _, result in collect_sorted_rows(df.select("n", expression))]


def test_whitespace_matches_unicode_property():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(WHITESPACE)
        == {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
        - separators
    )


def test_trim_removes_only_leading_and_trailing_whitespace(spark):
    zero_width = "\N{ZERO WIDTH SPACE}a"
    texts = [f"{WHITESPACE}a\tb{WHITESPACE}", WHITESPACE, "", None, zero_width, "à"]
    assert evaluate_expression(spark, trim_whitespace("x"), "string", texts) == [
        "a\tb",
        "",
        "",
        None,
        zero_width,
        "à",
    ]


def test_ascii_lower_preserves_non_ascii_letters(spark):
    assert evaluate_expression(
        spark, ascii_lower("x"), "string", ["AbÇ\N{KELVIN SIGN}"]
    ) == ["abÇ\N{KELVIN SIGN}"]


def test_search_tokens_ignore_case_accents_and_punctuation(spark):
    names = ["LOÇÃO  Névoa-50ml", "Ne\N{COMBINING ACUTE ACCENT}voa", "--", None]
    assert evaluate_expression(spark, tokenize_for_search("x"), "string", names) == [
        ["locao", "nevoa", "50ml"],
        ["nevoa"],
        [],
        None,
    ]


def test_large_ratio_does_not_overflow(spark):
    assert evaluate_expression(
        spark, percent("x", lit(Decimal("0.01"))), AMOUNT_TYPE, [10**12, -(10**15)]
    ) == [1e16, -1e19]


def test_ratios_round_exactly_even_near_ties(spark):
    rng = random.Random(1)
    cents = [
        (201, 200),
        (-535, 200),
        (535, -200),
        (1, 0),
        (0, -5),
        (10**15 - 1, 2 * 10**17),
        (10**15, 2 * 10**17),
    ]
    cents += [
        (rng.randint(-(10**9), 10**9), rng.randint(-4000, 4000)) for _ in range(2000)
    ]
    rows = [
        {"n": n, "a": Decimal(a) / 100, "b": Decimal(b) / 100}
        for n, (a, b) in enumerate(cents)
    ]
    result_df = make_df(
        spark, rows, {"n": "int", "a": AMOUNT_TYPE, "b": AMOUNT_TYPE}
    ).select("n", ratio("a", "b"), percent("a", "b"))

    def divide_half_up(a: int, b: int) -> float | None:
        return (
            math.copysign(
                math.floor(abs(Fraction(a, b)) * 100 + Fraction(1, 2)) / 100, a * b
            )
            if b
            else None
        )

    assert collect_sorted_rows(result_df) == [
        (n, divide_half_up(a, b), divide_half_up(100 * a, b))
        for n, (a, b) in enumerate(cents)
    ]


def test_iso_weeks_at_year_boundaries(spark):
    days = [
        date(year, 12, 26) + timedelta(days=offset)
        for year in range(2019, 2027)
        for offset in range(12)
    ]
    assert evaluate_expression(spark, dates.iso_week("x"), "date", days) == [
        day.strftime("%G-W%V") for day in days
    ]


def test_calendar_names_and_date_key(spark):
    expression = concat_ws(
        " ", dates.weekday_name("x"), dates.month_name("x"), dates.date_key("x")
    )
    actual = evaluate_expression(
        spark, expression, "date", ["2023-12-31", "2024-03-02"]
    )
    assert actual == ["Domingo Dezembro 20231231", "Sábado Março 20240302"]


def test_timestamps_stay_utc_across_session_timezone_dst_transitions(spark):
    times = [
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 11, 5, 6, 30),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    instant = dates.from_utc_ntz("x")
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate_expression(spark, instant, "timestamp_ntz", times) == times
        assert evaluate_expression(
            spark, dates.utc_date(instant), "timestamp_ntz", times
        ) == [time.date() for time in times]
        hours = evaluate_expression(
            spark, dates.utc_hour(instant), "timestamp_ntz", times
        )
    assert hours == [time.replace(minute=0, second=0, microsecond=0) for time in times]


@pytest.mark.parametrize(
    ("run_date", "name", "first", "last"),
    [
        ("2024-02-29", "flg_ly_hoje", "2023-02-28", "2023-02-28"),
        ("2024-03-01", "flg_ly_ontem", "2023-02-28", "2023-02-28"),
        ("2025-03-01", "flg_ly_ontem", "2024-02-28", "2024-02-28"),
        ("2025-02-10", "flg_ly_mes", "2024-02-01", "2024-02-29"),
        ("2023-03-31", "flg_ultimo_mes", "2023-02-01", "2023-02-28"),
        ("2024-01-01", "flg_ultimo_mes", "2023-12-01", "2023-12-31"),
        ("2024-01-01", "flg_ly_ano", "2023-01-01", "2023-12-31"),
    ],
)
def test_periods_around_leap_days_and_year_ends(run_date, name, first, last):
    assert get_flag_periods(date.fromisoformat(run_date))[name] == Period(
        *map(date.fromisoformat, (first, last))
    )


def test_window_start():
    assert window_start(date(2024, 1, 1), 14) == date(2023, 12, 18)
    with pytest.raises(ValueError, match="negative"):
        window_start(date(2024, 1, 1), -1)


def test_surrogate_key_null_handling(spark):
    full_hash, suffix_hash = (
        hashlib.md5(text.encode()).hexdigest() for text in ("éx", "x")
    )
    assert evaluate_expression(
        spark, surrogate_key("x", lit("x")), "string", ["é", None]
    ) == [full_hash, None]
    assert evaluate_expression(
        spark, surrogate_key("x", lit("x"), null_as_empty=True), "string", ["é", None]
    ) == [full_hash, suffix_hash]
