import json
import math
from datetime import date, datetime
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from opstally.functions import dates, labels
from opstally.functions.distributions import (
    normal_two_sided_p_value,
    student_t_two_sided_p_value,
)
from opstally.functions.json_text import parse_string_list
from opstally.functions.numbers import round_half_even
from tests.support import assert_rows_equal, make_df


def test_rounding_matches_numpy_and_never_returns_negative_zero(spark):
    values = [1.015, 0.125, 0.135, 2.675, -0.001, -2.5, 1e15 + 0.5]
    df = make_df(spark, "x double", [(value,) for value in values])
    rounded = [row[0] for row in df.select(round_half_even(col("x"), 2)).collect()]
    assert list(map(repr, rounded)) == [
        repr(float(np.round(value, 2)) + 0.0) for value in values
    ]


def test_formats_signed_and_million_labels(spark):
    cases = [
        (40.9, "+ 40", "0.0"),
        (0.99, "- 0", "0.0"),
        (-3.9, "- 3", "0.0"),
        (250_000.0, "+ 250000", "0.2"),
        (-12_350_001.0, "- 12350001", "-12.4"),
        (None, None, None),
    ]
    x = col("x")
    df = make_df(spark, "x double", cases)
    assert_rows_equal(
        df.select(x, labels.format_signed(x), labels.format_millions(x)), cases
    )


def test_percent_labels_round_exact_fraction_half_to_even(spark):
    denominators = (1, 21, 32, 800, 20_000)
    pairs = [(num, denom) for denom in denominators for num in range(min(denom, 9) + 1)]
    pairs.append((10**18 // 20_000 + 1, 10**18))
    df = make_df(spark, "part bigint, whole bigint", [*pairs, (0, 0)])
    assert_rows_equal(
        df.withColumn("label", labels.format_percent(col("part"), col("whole"))),
        [(*pair, f"{round(Fraction(*pair) * 10_000) / 100:.2f}%") for pair in pairs]
        + [(0, 0, None)],
    )


def test_ntz_timestamps_are_unaffected_by_session_time_zone_dst_gap(spark):
    start = datetime(2024, 3, 10, 2, 30)
    end = datetime(2024, 3, 10, 3, 30, 0, 500_000)
    df = make_df(spark, "start timestamp_ntz, end timestamp_ntz", [(start, end)])
    assert_rows_equal(
        df.select(dates.hour_of("start"), dates.seconds_between("end", "start")),
        [(datetime(2024, 3, 10, 2), -3600.5)],
    )


def test_lookback_ends_on_previous_day_and_rejects_empty_range():
    lookback = dates.DayRange.before(date(2024, 3, 1), 2)
    assert lookback.as_list() == [date(2024, 2, 28), date(2024, 2, 29)]
    with pytest.raises(ValueError):
        dates.DayRange.before(date(2024, 3, 1), 0)


def test_p_values_match_closed_forms(spark):
    values = [0.0, 1e-8, -0.3, 0.999, 1.0, 2.5, -6.0]
    x = col("x")
    t_p_values = [student_t_two_sided_p_value(x, lit(dof)) for dof in (1, 2, 10**9)]
    normal_p_values = [math.erfc(abs(t) / math.sqrt(2)) for t in values]
    assert_rows_equal(
        make_df(spark, "x double", [(t,) for t in values]).select(
            x, *t_p_values, normal_two_sided_p_value(x)
        ),
        [
            (
                t,
                1 - 2 * math.atan(abs(t)) / math.pi,
                1 - abs(t) / math.sqrt(2 + t * t),
                p,
                p,
            )
            for t, p in zip(values, normal_p_values)
        ],
        tolerance=1e-6,
    )


JSON_LISTS = st.builds(
    json.dumps,
    st.lists(st.none() | st.text() | st.sampled_from([1, True, [], {}]), max_size=3),
    ensure_ascii=st.booleans(),
    indent=st.sampled_from([None, 1]),
)
CORRUPTED_JSON_LISTS = st.builds(
    lambda text, idx: text[:idx] + text[idx + 1 :], JSON_LISTS, st.integers(0, 3)
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(JSON_LISTS | CORRUPTED_JSON_LISTS, min_size=40, max_size=40))
@example([r'["\ud83d\ude00"]', r'["\ud83d"]', r'["\ude00\ud83d"]'])
def test_parse_string_list_matches_python_json_parser(spark, texts):
    def reference_parse(text):
        try:
            value = json.loads(text)
            # Python accepts unpaired surrogates, which a UTF-8 column cannot store.
            json.dumps(value, ensure_ascii=False).encode()
        except ValueError:
            return None
        is_string_list = isinstance(value, list) and all(
            isinstance(item, str | None) for item in value
        )
        return value if is_string_list else None

    df = make_df(spark, "text string", [(text,) for text in texts])
    assert_rows_equal(
        df.withColumn("items", parse_string_list(col("text"))),
        [(text, reference_parse(text)) for text in texts],
    )
