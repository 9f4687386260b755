"""Chart data: the tables charts are drawn from, and a catalogue of stored figures.

Drawing is left to the client; these jobs shape the data. Each shaping step is
a function of any DataFrame, with a registered example over the views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.functions.columns import col
from chainring.operators.sessions import once_per_document
from chainring.plans.views import views
from chainring.session import checkpoint_dir
from chainring.sources.tables import Tables

LABEL_WIDTH = 20


def as_number(value: str | Column) -> Column:
    """A value read as a number; text that is not a number counts as 0."""
    return F.coalesce(col(value).cast("string").try_cast("double"), F.lit(0.0))


def category_totals_of(df: DataFrame, label: str, value: str, n: int | None = None) -> DataFrame:
    """Sum of a value per label (null labels dropped), optionally the n largest."""
    out = (df.filter(F.col(label).isNotNull())
           .groupBy(F.col(label).cast("string").alias("label"))
           .agg(F.sum(as_number(value)).alias("value")))
    if n is not None:
        out = out.orderBy(F.desc("value"), "label").limit(n)
    return out


def category_totals(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Line revenue per product category, for bar and pie charts."""
    return category_totals_of(views(spark, root).sales_order_detail(), "product_category",
                              "line_total", n)


def shorten(label: Column, width: int = LABEL_WIDTH) -> Column:
    return F.when(F.length(label) > width, F.concat(F.substring(label, 1, width), F.lit("...")))\
        .otherwise(label)


def top_n_with_others_of(totals: DataFrame, keep: int = 7, trigger: int = 8) -> DataFrame:
    """Keep the `keep` largest labels and fold the rest into 'Others' when
    there are more than `trigger` labels; then shorten long labels.

    The top rows come from a distributed ordered limit; being at most `keep`
    rows, they are broadcast to relabel every other row.
    """
    # The totals (one row per label) are written once to the shared checkpoint
    # folder; the label count, the top rows and the relabelling all read them.
    checkpoint_dir(totals.sparkSession)
    totals = totals.checkpoint()
    labels = totals.agg(F.count(F.lit(1))).scalar()
    top = F.broadcast(totals.orderBy(F.desc("value"), "label").limit(keep)
                      .select("label", F.lit(True).alias("_top")))
    marked = totals.join(top, "label", "left")
    other = (labels > trigger) & F.col("_top").isNull()
    grouped = marked.groupBy(other.alias("_other"),
                             F.when(~other, F.col("label")).alias("_label")).agg(
        F.sum("value").alias("value"))
    label = F.when(F.col("_other"), F.lit("Others")).otherwise(shorten(F.col("_label")))
    return grouped.select(label.alias("label"), "value")


def top_n_with_others(spark: SparkSession, root: str, keep: int = 7, trigger: int = 8) -> DataFrame:
    """Product revenue limited to the largest products plus one 'Others' slice."""
    totals = category_totals_of(views(spark, root).sales_order_detail(), "product_name",
                                "line_total")
    return top_n_with_others_of(totals, keep, trigger)


def series_by_group_of(df: DataFrame, series: str, x: str, y: str) -> DataFrame:
    """One x-ordered list of (x, y) points per group (null group included)."""
    return df.groupBy(F.col(series).alias("series")).agg(
        F.array_sort(F.collect_list(F.struct(F.col(x).alias("x"), F.col(y).alias("y"))))
        .alias("points"))


def series_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue series per territory, the data of a multi-line chart."""
    return series_by_group_of(views(spark, root).sales_by_territory_month(), "territory_name",
                              "order_month", "total_revenue")


def resample_monthly_of(df: DataFrame, ts: str, value: str) -> DataFrame:
    """Monthly sums labelled by month end, every month from first to last present.

    Months without rows are filled with 0 from a calendar built from the data's
    first and last month (one row per month, not per input row).
    """
    rows = df.filter(F.col(ts).isNotNull())
    monthly = rows.groupBy(F.last_day(F.col(ts)).alias("month_end")).agg(
        F.sum(value).alias("value"))
    span = rows.agg(F.min(F.col(ts)).alias("lo"), F.max(F.col(ts)).alias("hi"))
    calendar = span.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence(
        F.trunc(F.col("lo").cast("date"), "month"), F.trunc(F.col("hi").cast("date"), "month"),
        F.expr("INTERVAL 1 MONTH"))).alias("m")).select(F.last_day("m").alias("month_end"))
    out = calendar.join(monthly, "month_end", "left")
    vtype = monthly.schema["value"].dataType
    return out.select("month_end", F.coalesce("value", F.lit(0).cast(vtype)).alias("value"))


def monthly_resample(spark: SparkSession, root: str) -> DataFrame:
    """Monthly order revenue by month end, empty months as zero."""
    out = resample_monthly_of(Tables(spark, root).sales_order_header, "order_date", "total_due")
    return out.select("month_end", F.col("value").cast("decimal(38,4)").alias("value"))


def _trace_type(t: Column) -> Column:
    return F.coalesce(F.get_json_object(t, "$.type"), F.lit("scatter"))


def catalog_figures(responses: DataFrame, text: str = "response_json") -> DataFrame:
    """Chart type, data points, traces and titles of figure JSON texts."""
    data = F.get_json_object(F.col(text), "$.data")
    figs = responses.filter(F.json_array_length(data).isNotNull())
    figs = figs.withColumn("_traces", F.from_json(data, "array<string>"))
    types = F.transform("_traces", _trace_type)

    def any_type(name):
        return F.exists(types, lambda x: x == name)

    lines = F.exists("_traces", lambda t: (_trace_type(t) == "scatter") & F.coalesce(
        F.get_json_object(t, "$.mode").contains("lines"), F.lit(False)))
    chart = (F.when(F.size("_traces") == 0, "unknown").when(any_type("bar"), "bar_chart")
             .when(any_type("pie"), "pie_chart")
             .when(any_type("scatter"), F.when(lines, "line_chart").otherwise("scatter_plot"))
             .when(any_type("histogram"), "histogram").when(any_type("box"), "box_plot")
             .otherwise(F.element_at(types, 1)))
    points = F.aggregate("_traces", F.lit(0).cast("bigint"), lambda acc, t: acc + F.coalesce(
        F.json_array_length(F.get_json_object(t, "$.x")),
        F.json_array_length(F.get_json_object(t, "$.y")), F.lit(0)).cast("bigint"))
    title = F.get_json_object(F.col(text), "$.layout.title.text")
    return figs.select(
        "*", chart.alias("chart_type"), points.alias("data_points"),
        F.size("_traces").cast("int").alias("traces_count"),
        F.coalesce(F.length(title) > 0, F.lit(False)).alias("has_title"),
        F.get_json_object(F.col(text), "$.layout.xaxis.title.text").alias("x_title"),
        F.get_json_object(F.col(text), "$.layout.yaxis.title.text").alias("y_title"),
    ).drop("_traces")


def chart_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every chart figure returned by analysis tools in the session log."""
    log = once_per_document(Tables(spark, root).session_log, "doc_id", "content")
    resp = log.select("doc_id", F.explode("content.parts").alias("p")).select(
        "doc_id", F.col("p.function_response.response_json").alias("response_json")).filter(
        F.col("response_json").isNotNull())
    return catalog_figures(resp).select("doc_id", "chart_type", "data_points", "traces_count", "has_title",
                                        "x_title", "y_title")
