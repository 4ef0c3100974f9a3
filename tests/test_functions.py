from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskledger import LabelRules, Period, Settings, SizingPolicy
from deskledger.functions import dates, numbers
from deskledger.functions.literals import create_literal_df


def evaluate(spark, schema, rows, column):
    return [
        row[0]
        for row in create_literal_df(spark, rows, schema).select(column).collect()
    ]


def test_iso_year_week_uses_week_based_year(spark):
    days = [[date(2024, 12, 30)], [date(2021, 1, 3)], [date(2025, 6, 2)]]
    weeks = evaluate(spark, "day date", days, dates.iso_year_week("day"))
    assert weeks == ["2025-W01", "2020-W53", "2025-W23"]


def test_parse_weekdays_drops_invalid_and_duplicate_tokens(spark):
    cases = {
        "0, 2 ,4,": [0, 2, 4],
        "6,6,7,1": [6, 1],
        "": [],
        "tbd": [],
        "12,01,-1,1 2,3.0": [],
        "\t1,2\n,٣,4\n": [],
    }
    parsed = evaluate(spark, "text string", zip(cases), dates.parse_weekdays("text"))
    assert parsed == list(cases.values())


def test_ratio_rounds_half_to_even_and_is_null_on_zero_denominator(spark):
    rows = [(1, 32), (3, 32), (17, 800), (-1, 32), (5, 0)]
    rates = evaluate(spark, "a bigint, b bigint", rows, numbers.ratio("a", "b", 4))
    assert rates == [0.0312, 0.0938, 0.0212, -0.0312, None]


def test_sum_money_avoids_floating_point_error(spark):
    assert evaluate(spark, "x double", [[0.1]] * 10, numbers.sum_money("x")) == [1.0]
    assert evaluate(spark, "x double", [], numbers.sum_money("x")) == [0.0]


def test_quantile_interpolation_is_exact_for_integer_results(spark):
    rng = np.random.default_rng(1)
    samples = [
        sorted((10 * rng.integers(0, 9, size)).tolist()) for size in range(1, 30)
    ]
    column = numbers.quantile_of_sorted(F.col("values"), F.lit(9), F.lit(10))
    quantiles = evaluate(spark, "values array<bigint>", zip(samples), column)
    assert quantiles == [round(np.quantile(sample, 0.9)) for sample in samples]


def test_period_counts_partial_weeks():
    period = Period(date(2025, 12, 28), date(2026, 1, 5))
    assert (len(period), len(period.mondays())) == (9, 3)
    assert period.tail(2).dates() == [date(2026, 1, 4), date(2026, 1, 5)]
    assert not Period() and Period().tail(7).dates() == []


def test_settings_are_read_from_toml():
    settings = Settings.from_toml(
        "enforce_checks = true\n"
        "[rules]\nshort_visit_hours = 3.0\n"
        "[sizing]\nestimator = 'empirical'\n"
        "[period]\nfirst = 2025-06-02\nlast = 2025-06-08\n"
    )
    assert settings == Settings(
        LabelRules(short_visit_hours=3.0),
        SizingPolicy(estimator="empirical"),
        Period(date(2025, 6, 2), date(2025, 6, 8)),
        enforce_checks=True,
    )


@pytest.mark.parametrize(
    "text",
    [
        "[sizing]\nestimator = 'median'",
        "[sizing]\npercentile = 1.0",
        "[sizing]\nbuffer = -0.1",
        "[rules]\nwindow_days = 0",
        "[period]\nfirst = 2025-06-08\nlast = 2025-06-02",
    ],
)
def test_invalid_settings_are_rejected(text):
    with pytest.raises(ValueError):
        Settings.from_toml(text)
