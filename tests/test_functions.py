"""Column helpers against plain Python and pandas."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chainring.functions import medians
from chainring.functions.columns import (
    days_between, full_name, growth_pct, rolling_mean, shift_months, tenure_bucket,
)


def test_growth_and_rolling_mean_follow_the_previous_row(spark):
    df = spark.createDataFrame([(1, 100.0), (2, 0.0), (3, 50.0), (4, 100.0)], "m int, v double")
    w = Window.orderBy("m")
    rows = df.select(growth_pct("v", w).alias("g"), rolling_mean("v", w).alias("r")).collect()
    assert [r.g for r in rows] == [None, -100.0, None, 100.0]
    assert [r.r for r in rows] == [None, None, 50.0, 50.0]


def test_rolling_mean_matches_pandas(spark):
    values = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    df = spark.createDataFrame(list(enumerate(values)), "i int, v double")
    got = [r[0] for r in df.select(rolling_mean("v", Window.orderBy("i"))).collect()]
    want = pd.Series(values).rolling(3).mean().tolist()
    assert [None if pd.isna(x) else round(x, 9) for x in want] == [
        None if x is None else round(x, 9) for x in got]


def test_shift_months_clamps_the_day():
    assert shift_months("2024-03-31 10:00:00", -1) == dt.datetime(2024, 2, 29, 10)
    assert shift_months("2026-01-01 00:00:00", -12) == dt.datetime(2025, 1, 1)
    assert shift_months(dt.datetime(2025, 1, 31), 13) == dt.datetime(2026, 2, 28)


def test_tenure_bands_truncate_years(spark):
    as_of = dt.datetime(2026, 1, 1)
    days = [365, 366, 3652, 3653]
    df = spark.createDataFrame([(as_of - dt.timedelta(days=d),) for d in days], "h timestamp_ntz")
    years = (days_between(F.lit(as_of).cast("timestamp_ntz"), "h") / 365.25).cast("long")
    got = [r[0] for r in df.select(tenure_bucket(years)).collect()]
    assert got == ["0-1 years", "1-3 years", "5-10 years", "10+ years"]


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([(" Ana", "Ruiz "), (None, "X"), ("Y", None)], "first_name string, last_name string")
    assert [r[0] for r in df.select(full_name()).collect()] == [" Ana Ruiz ", None, None]


@pytest.mark.parametrize("values", [
    "rand(3)", "exp(40 * randn(3))", "id % 2", "cast(id < 2500 as int)", "if(id < 2500, 1, 2 + rand(3))", "7", "id",
    "if(id % 3 = 0, null, -id)", "if(id < 2499, rand(3), if(id < 2502, 5, 6 + rand(4)))"])
def test_exact_median_in_passes(spark, monkeypatch, values):
    monkeypatch.setattr(medians, "FEW", 3)
    for rows in (5000, 4999):
        frame = spark.range(rows).selectExpr(f"{values} as v").cache()
        assert medians.exact_median(frame, "v") == frame.agg(F.median("v")).first()[0]
    assert medians.exact_median(frame.filter("false"), "v") is None
