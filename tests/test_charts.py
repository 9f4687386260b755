"""Chart shaping against pandas and the figure catalogue on made-up figures."""

from __future__ import annotations

import datetime as dt
import json

from chainring.operators import charts


def test_category_totals_counts_bad_numbers_as_zero(spark):
    df = spark.createDataFrame([("a", "1.5"), ("a", "oops"), ("b", "2"), (None, "9")],
                               "label string, v string")
    got = {r.label: r.value for r in charts.category_totals_of(df, "label", "v").collect()}
    assert got == {"a": 1.5, "b": 2.0}


def test_top_n_with_others(spark):
    rows = [(f"label number {i:02d} is long", float(i)) for i in range(10)]
    totals = spark.createDataFrame(rows, "label string, value double")
    got = sorted((r.label, r.value) for r in charts.top_n_with_others_of(totals).collect())
    kept = sorted(rows, key=lambda x: -x[1])[:7]
    want = sorted([(lab[:20] + "...", v) for lab, v in kept] + [("Others", 0.0 + 1.0 + 2.0)])
    assert got == want
    few = spark.createDataFrame(rows[:8], "label string, value double")
    assert charts.top_n_with_others_of(few).count() == 8


def test_monthly_resample_fills_empty_months(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 5), 1.0), (dt.datetime(2024, 3, 9), 2.0),
                                (None, 5.0)], "t timestamp_ntz, v double")
    got = [(r.month_end.isoformat(), r.value) for r in
           charts.resample_monthly_of(df, "t", "v").orderBy("month_end").collect()]
    assert got == [("2024-01-31", 1.0), ("2024-02-29", 0.0), ("2024-03-31", 2.0)]


def test_chart_catalog_rules(spark):
    # Made-up figure JSON documents.
    figs = [
        {"data": [{"type": "scatter", "mode": "lines+markers", "x": [1, 2, 3]}, {"type": "bar", "y": [1]}],
         "layout": {"title": {"text": "T"}, "xaxis": {"title": {"text": "X"}}}},
        {"data": [{"mode": "lines", "x": [1, 2]}, {"type": "scatter", "y": [1, 2, 3]}]},
        {"data": [{"x": [1]}], "layout": {"title": {"text": ""}}},
        {"data": [{"type": "histogram", "x": "not a list", "y": [4, 5]}]},
        {"data": []},
        {"layout": {}},
    ]
    df = spark.createDataFrame([(str(i), json.dumps(f)) for i, f in enumerate(figs)],
                               "doc_id string, response_json string")
    got = {r.doc_id: (r.chart_type, r.data_points, r.traces_count, r.has_title, r.x_title)
           for r in charts.catalog_figures(df).collect()}
    assert got == {"0": ("bar_chart", 4, 2, True, "X"), "1": ("line_chart", 5, 2, False, None),
                   "2": ("scatter_plot", 1, 1, False, None), "3": ("histogram", 2, 1, False, None),
                   "4": ("unknown", 0, 0, False, None)}
