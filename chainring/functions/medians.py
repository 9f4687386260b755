"""The exact median of a whole table, selected in passes.

Spark's exact percentile gathers every distinct value in one task. Here each
pass estimates two bounds close to the middle, counts the rows below and between
them, and goes on with the rows between, which are a small share of those
before. No task or pass holds more than a summary or the last few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that are few enough to sort them at once, and the accuracy of the estimated bounds.
FEW, ACCURACY = 10_000, 1000


def exact_median(frame: DataFrame, column: str) -> float | None:
    """The median of a numeric column, the mean of the middle two for an even count; nulls don't count."""
    inside = frame.select(F.col(column).cast("double").alias("x")).filter("x is not null")
    count = inside.count()
    # Places of the middle two among the rows that are left.
    first, second, margin = (count - 1) // 2, count // 2, 2 / ACCURACY
    while count > FEW:
        shares = [max(0.0, first / count - margin), min(1.0, second / count + margin)]
        low, high = inside.agg(F.percentile_approx("x", shares, ACCURACY)).first()[0]
        x = F.col("x")
        between = (x > low) & (x < high)
        r = inside.agg(F.count_if(x < low).alias("below"), F.count_if(x == low).alias("low"),
                       F.count_if(between).alias("between"), F.count_if((x == high) & (x > low)).alias("high"),
                       F.min(F.when(between, x)).alias("least"), F.max(F.when(between, x)).alias("most")).first()
        opens, closes = r.below + r.low, r.below + r.low + r.between
        if first < r.below or second >= closes + r.high:
            margin *= 2
        elif opens <= first and second < closes:
            inside = inside.filter(between)
            first, second, count = first - opens, second - opens, r.between
        else:
            # At least one of them is a bound, and the other one the next value.
            one = low if first < opens else high if first >= closes else r.most
            other = high if second >= closes else low if second < opens else r.least
            return (one + other) / 2
    middle = sorted(r.x for r in inside.collect())
    return (middle[first] + middle[second]) / 2 if middle else None
