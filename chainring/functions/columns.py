"""Column expressions used across the views and analyses.

All helpers build built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First + space + last, null when either is null, spelling kept as stored."""
    return F.concat(col(first), F.lit(" "), col(last))


def month_key(ts: str | Column) -> Column:
    """Calendar month of a timestamp as 'yyyy-MM'."""
    return F.date_format(col(ts), "yyyy-MM")


def ntz(value: str | _dt.datetime) -> Column:
    """A wall-clock timestamp literal (TIMESTAMP_NTZ), foldable for scan pushdown."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    _dt.datetime.fromisoformat(str(value))
    return F.to_timestamp_ntz(F.lit(str(value)))


def utc(value: str | _dt.datetime) -> Column:
    """A UTC instant literal (TIMESTAMP)."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat()
    return F.to_timestamp(F.lit(str(value).replace("Z", "+00:00")))


def month_start(month: str) -> Column:
    """First instant of a 'yyyy-MM' month, to filter raw timestamps so the
    predicate reaches the Parquet scan (a filter on the month string cannot)."""
    _dt.datetime.strptime(month, "%Y-%m")
    return ntz(f"{month}-01 00:00:00")


def next_month_start(month: str) -> Column:
    d = _dt.datetime.strptime(month, "%Y-%m")
    nxt = _dt.datetime(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return ntz(nxt)


def days_between(end: str | Column, start: str | Column) -> Column:
    """end - start in fractional days (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(MICROS_PER_DAY)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; null when den is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct(num: str | Column, den: str | Column) -> Column:
    """num / den x 100 as double; null when den is 0 or null."""
    return ratio(num, den) * F.lit(100.0)


def growth_pct(value: str | Column, window) -> Column:
    """(value / previous row's value - 1) x 100; null on the first row or a zero previous."""
    prev = F.lag(col(value)).over(window)
    return (ratio(value, prev) - F.lit(1.0)) * F.lit(100.0)


def rolling_mean(value: str | Column, window, rows: int = 3) -> Column:
    """Mean of this row and the rows-1 before it; null until `rows` values exist."""
    frame = window.rowsBetween(-(rows - 1), Window.currentRow)
    v = col(value).cast("double")
    return F.when(F.count(v).over(frame) == rows, F.avg(v).over(frame))


def status_label(c: str | Column, labels: dict[int, str], other: str = "Unknown") -> Column:
    """Map integer codes to labels; anything else gets `other`."""
    expr = None
    for code, label in labels.items():
        expr = (F.when(col(c) == code, F.lit(label)) if expr is None
                else expr.when(col(c) == code, F.lit(label)))
    return expr.otherwise(F.lit(other))


def total_of(df: DataFrame, c: str | Column) -> Column:
    """Grand total of a column as a scalar subquery (evaluated once, no join)."""
    return df.agg(F.sum(col(c))).scalar()


def share_pct(c: str | Column) -> Column:
    """A row's share of the column total, x 100.

    For results already aggregated to a dimension (territories, categories,
    departments, vendors): the total is a window over that small result, so
    the input is not scanned a second time.
    """
    return pct(c, F.sum(col(c)).over(Window.partitionBy()))


def argmax(label: str | Column, value: str | Column, tiebreak: str | Column | None = None) -> Column:
    """Label of the labelled row with the largest value; ties go to the smallest tiebreak."""
    return argmin(label, F.negative(col(value).cast("double")), tiebreak)


def argmin(label: str | Column, value: str | Column, tiebreak: str | Column | None = None) -> Column:
    """Label of the labelled row with the smallest value; ties go to the smallest tiebreak."""
    tb = col(tiebreak) if tiebreak is not None else col(label)
    v = col(value).cast("double")
    return F.min_by(col(label), F.when(v.isNotNull() & col(label).isNotNull(), F.struct(v, tb)))


def shift_months(value: str | _dt.datetime, months: int) -> _dt.datetime:
    """Calendar-month arithmetic on a wall-clock time, clamping the day."""
    d = value if isinstance(value, _dt.datetime) else _dt.datetime.fromisoformat(str(value))
    total = d.year * 12 + (d.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    days_in = [31, 29 if (year % 4 == 0 and year % 100 != 0) or year % 400 == 0 else 28,
               31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month - 1]
    return d.replace(year=year, month=month, day=min(d.day, days_in))


def tenure_bucket(years: str | Column) -> Column:
    """Tenure band of a truncated number of years of service."""
    y = col(years)
    return (F.when(y < 1, "0-1 years").when(y < 3, "1-3 years").when(y < 5, "3-5 years")
            .when(y < 10, "5-10 years").otherwise("10+ years"))
