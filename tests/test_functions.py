"""Tests for column expressions against known results."""

import math
from datetime import date, datetime
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, create_map, struct

from millwright.functions import (
    conditional,
    dates,
    distributions,
    nested,
    numbers,
    strings,
    text,
    vectors,
)
from tests import brute_force
from tests.support import assert_same_rows


@pytest.fixture
def check(spark, settings):
    """Return a function that checks (expression, expected value) pairs in a time zone with daylight saving time."""
    settings({"spark.sql.session.timeZone": "America/New_York"})

    def assert_cases(*cases: tuple, rel: float = 1e-9) -> None:
        row = (
            spark.range(1)
            .select(*[column.alias(f"case_{i}") for i, (column, _) in enumerate(cases)])
            .first()
        )
        assert_same_rows(
            enumerate(row),
            enumerate(expected for _, expected in cases),
            rel,
            ordered=True,
        )

    return assert_cases


def _at(timestamp: str):
    return F.lit(timestamp).cast("timestamp_ntz")


def test_conditional_functions(check):
    five = F.lit(5)
    check(
        (
            conditional.case_when(
                [(five > 9, "big"), (five > 1, "middling"), (five > 0, "small")]
            ),
            "middling",
        ),
        (conditional.map_values(five, {4: "four"}), None),
        (conditional.category_index(F.lit("high"), ["low", "high"]), 1),
        (conditional.bin_fixed(five, [0, 5, 10]), 0),
        (conditional.bin_fixed(five, [0, 5, 10], ["a", "b"], right=False), "b"),
        (conditional.bin_fixed(five, [5, 10]), None),
    )


def test_string_functions(check):
    check(
        (strings.str_basic(F.lit("\t a  b\xa0\n"), "strip"), "a  b"),
        (strings.str_basic(F.lit("abcdef"), "slice", 1, -2), "bcd"),
        (strings.str_slice(F.lit("abc"), -9), "abc"),
        (
            array(*strings.str_split(F.lit("a.b"), ".", ["x", "y", "z"])),
            ["a", "b", None],
        ),
        (strings.str_replace_count(F.lit("a1b22"), r"\d+", "#"), ("a#b#", 2)),
        (
            array(strings.zero_pad(F.lit(7), 3), strings.zero_pad(F.lit(1234), 3)),
            ["007", "1234"],
        ),
        (
            array(*strings.regex_extract(F.lit("ab-12"), r"(\w+)-(\d+)", ["x", "y"])),
            ["ab", "12"],
        ),
        (strings.regex_group(F.lit("ab"), r"(\d)"), None),
        (strings.file_stem(F.lit("a.tar.gz")), "a.tar"),
    )


def test_numeric_functions(check):
    inputs_by_format = {
        "currency": "-$1,030.06",
        "percent": "12.5%",
        "ratio": "3/4",
        "range": "10-20",
    }
    check(
        (
            array(
                *[
                    numbers.parse_number(F.lit(value), fmt)
                    for fmt, value in inputs_by_format.items()
                ]
            ),
            [-1030.06, 0.125, 0.75, 15.0],
        ),
        (
            array(
                *[
                    numbers.parse_decimal(F.lit(value))
                    for value in ("NaN", "1d", "", "-", " .5")
                ]
            ),
            [None, None, None, None, 0.5],
        ),
        (
            array(
                *[
                    numbers.parse_integer(F.lit(value), "int")
                    for value in ("1.0", "2147483648", "-07")
                ]
            ),
            [None, None, -7],
        ),
        (numbers.parse_number(F.lit("1/0"), "ratio"), None),
        (numbers.math(F.lit(2.5), "round"), 2.0),
        (numbers.math(F.lit(None).cast("int"), "clip", 0, 1), None),
        (numbers.math(F.lit(0), "polar", F.lit(2)), (2.0, math.pi / 2)),
    )


def test_exact_sum_avoids_rounding_error_and_falls_back_for_large_values(frame):
    df = frame(
        "g int, v double",
        [(1, 0.1), (1, 0.2), (1, -0.3), (2, 1e30), (2, 1.0), (3, None)],
    )
    assert dict(df.groupBy("g").agg(numbers.exact_sum("v")).collect()) == {
        1: 0.0,
        2: 1e30,
        3: None,
    }


def test_date_functions(check):
    dst_gap_ts = _at("2023-03-12 02:30:00")
    check(
        (dates.date_round(dst_gap_ts, "hour"), datetime(2023, 3, 12, 2)),
        (dates.date_round(dst_gap_ts, "hour", "nearest"), datetime(2023, 3, 12, 2)),
        (
            dates.date_round(_at("1969-12-31 23:30:00"), "hour", "nearest"),
            datetime(1970, 1, 1),
        ),
        (
            dates.date_round(_at("2023-01-01 00:00:00.000001"), "15 minutes", "ceil"),
            datetime(2023, 1, 1, 0, 15),
        ),
        (dates.parse_date(F.lit("02/30/2016"), "MM/dd/yyyy"), None),
        (dates.parse_date(F.lit("201602"), ["yyyy-MM", "yyyyMM"]), date(2016, 2, 1)),
        (
            dates.parse_datetime(
                F.lit("12.03.2023 02:30"), ["yyyyMM", "dd.MM.yyyy HH:mm"]
            ),
            datetime(2023, 3, 12, 2, 30),
        ),
        (dates.parse_datetime(F.lit(1.5), unit="day"), datetime(1970, 1, 2, 12)),
        (dates.from_epoch(F.lit(10**17), "second"), None),
        (dates.format_datetime(dst_gap_ts, "quarter"), "2023Q1"),
        (
            struct(
                *dates.date_parts(
                    _at("2023-12-31 23:00:00"),
                    ["weekday", "iso_week", "day_name", "is_year_end"],
                )
            ),
            (6, 52, "Sunday", True),
        ),
        (
            dates.date_arithmetic(_at("2024-01-31 12:00:00"), months=1, hours=13),
            datetime(2024, 3, 1, 1),
        ),
        (
            dates.time_between(_at("2023-03-11 00:00:00"), _at("2023-03-12 03:04:05")),
            (97_445.0, 1, 3, 4, 5),
        ),
        (
            array(
                dates.parse_duration(F.lit("01:02:03.9")),
                dates.parse_duration(F.lit("1:02:03")),
            ),
            [3_723, None],
        ),
        (dates.parse_duration(F.lit(945), "HHMM"), 35_100),
        (
            dates.convert_timezone(_at("2023-07-01 12:00:00"), "UTC", "Europe/Paris"),
            datetime(2023, 7, 1, 14),
        ),
    )


def test_nested_type_functions(check):
    map_col = create_map(F.lit("a"), F.lit(1))
    json_col = F.lit('{"user": {"age": 7}, "tags": [1, "x"]}')
    check(
        (
            array(*[nested.array_access(F.lit([1, 2]), index) for index in (0, -1, 5)]),
            [1, 2, None],
        ),
        (nested.array_access(array(struct(F.lit(4).alias("n"))), "n"), [4]),
        (nested.map_access(map_col, "b"), None),
        (nested.map_access(map_col, "a", F.lit(2)), {"a": 2}),
        (
            array(
                nested.json_path(json_col, "$.user.age", "int"),
                nested.json_path(json_col, "$.tags", "size"),
            ),
            [7, 2],
        ),
        (
            nested.parse_json_object(F.lit('{"a": "x", "b": 2}'), "a int, b int"),
            (None, 2),
        ),
        (
            nested.parse_json_object(F.lit('{"a": 1, "c": {"d": 2}'), "a int, b int"),
            None,
        ),
        (
            array(
                *[
                    vectors.is_finite_vector(F.lit([1.0, v]), 2)
                    for v in (2.0, None, math.nan, -math.inf)
                ]
            ),
            [True, False, False, False],
        ),
    )


def test_text_functions(check):
    check(
        (text.tokenize(F.lit("Ça a_b, É 42!"), "term"), ["ça", "a_b", "42"]),
        (
            text.tokenize(F.lit("It is 3.5 m. Really?\nYes "), "sentence", lower=False),
            ["It is 3.5 m.", "Really?", "Yes"],
        ),
        (
            text.remove_stopwords(
                F.lit(["not", "the", "car", "car", "x"]),
                text.get_stop_words(add=["x"], keep=["not"]),
            ),
            ["not", "car", "car"],
        ),
        (text.ngrams(F.lit(["a"]), 3), []),
        (text.token_counts(F.lit(["b", "a", "b"])), [("a", 1), ("b", 2)]),
        (
            text.strip_punctuation(F.lit("a/c won't-go"), keep="/", delete="'"),
            "a/c wont go",
        ),
        (text.fold_accents(F.lit("pâté ﬁn €")), "pate fin "),
        (
            text.expand_contractions(
                F.lit("Can't, ISN'T"), {"can't": "cannot", "n't": " not"}
            ),
            "Cannot, IS not",
        ),
        (
            text.expand_contractions(F.lit("Jo's can't"), {"can't": "cannot"}),
            "Jos cannot",
        ),
    )


def test_distributions_match_numerical_integration(check):
    lit = F.lit
    check(
        *[
            (
                distributions.t_p_value(lit(t), lit(dof)),
                brute_force.t_two_sided_p_value(t, dof),
            )
            for t, dof in [(0.0, 3), (-2.1, 1), (0.3, 7.5), (4.0, 900)]
        ],
        (distributions.t_p_value(lit(1.5), lit(1e10)), math.erfc(1.5 / math.sqrt(2))),
        (distributions.t_p_value(lit(None), lit(4)), None),
        (distributions.t_critical(0.95, lit(1)), math.tan(0.475 * math.pi)),
        (distributions.t_critical(0.95, lit(0)), None),
        *[
            (
                distributions.chi_square_p_value(lit(x), lit(k)),
                brute_force.gamma_tail(x / 2, k / 2),
            )
            for x, k in [(0.2, 1), (9.0, 4), (400.0, 380)]
        ],
        (distributions.chi_square_p_value(lit(0.0), lit(0)), 1.0),
        (
            distributions.binomial_p_value(lit(330), lit(4_000), lit(0.07)),
            brute_force.binomial_tail(330, 4_000, 0.07),
        ),
        (distributions.binomial_p_value(lit(5), lit(5), lit(1.0)), 1.0),
        *[
            (distributions.normal_quantile(lit(p)), NormalDist().inv_cdf(p))
            for p in (0.001, 0.5, 0.8)
        ],
        rel=1e-6,
    )
