"""Human-resources analyses: headcount, pay, transfers, tenure and retention.

Employee histories are nested arrays in the employee row, so most per-employee
logic runs inside the row with higher-order functions and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainring.functions.columns import (
    argmax, argmin, days_between, full_name, ntz, pct, ratio, share_pct, shift_months,
    tenure_bucket,
)
from chainring.functions.medians import exact_median
from chainring.plans.views import views

# Job-title words that mark a management role (matched ignoring case).
MANAGEMENT_WORDS = ("manager", "director", "president")
DAYS_PER_YEAR = 365.25


def department_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Employees per current department with its group and share of all rows."""
    v = views(spark, root)
    agg = v.employees_master().groupBy("department_name").agg(
        F.count(F.lit(1)).alias("headcount"))
    groups = v.departments_master().groupBy("department_name").agg(
        F.max("group_name").alias("group_name"))
    return agg.join(groups, "department_name", "left").select(
        "department_name", "group_name", "headcount",
        share_pct("headcount").alias("share_pct"))


def department_headcount_summary(spark: SparkSession, root: str) -> DataFrame:
    rows = department_headcount(spark, root)
    # Employees without a department count as employees only.
    size = F.when(F.col("department_name").isNotNull(), F.col("headcount"))
    return rows.agg(F.sum("headcount").alias("employees"),
                    F.count("department_name").alias("departments"),
                    argmax("department_name", size).alias("largest_department"),
                    argmin("department_name", size).alias("smallest_department"),
                    F.avg(size).alias("mean_size"))


def compensation_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of latest pay rates per current department and pay frequency."""
    v = views(spark, root)
    j = v.latest_pay().join(v.employees_master().select("employee_id", "department_name"),
                            "employee_id", "inner")
    agg = j.groupBy("department_name", "pay_frequency").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.avg(F.col("rate").cast("double")).alias("avg_rate"),
        F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"),
        F.stddev_samp(F.col("rate").cast("double")).alias("stddev_rate"))
    return agg.withColumn("rate_range",
                          (F.col("max_rate") - F.col("min_rate")).cast("decimal(19,4)"))


def compensation_by_department_summary(spark: SparkSession, root: str) -> DataFrame:
    rows = compensation_by_department(spark, root)
    return rows.agg(
        F.count_distinct("department_name").alias("departments"),
        (F.sum(F.col("avg_rate") * F.col("employee_count")) / F.sum("employee_count"))
        .alias("overall_mean_rate"),
        argmax("department_name", "avg_rate").alias("best_paid_department"),
        argmin("department_name", "avg_rate").alias("worst_paid_department"),
        (F.max("max_rate") - F.min("min_rate")).alias("company_rate_range"))


def _assignments(as_of: str):
    return F.transform("department_history", lambda d: days_between(
        F.coalesce(d["end_date"], ntz(as_of)), d["start_date"]))


def employee_transfers(spark: SparkSession, root: str,
                       as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Employees with more than one assignment: transfers and days in assignments."""
    e = views(spark, root).t.employee_master.select(
        "employee_id", full_name().alias("employee_name"),
        F.coalesce(F.size("department_history"), F.lit(0)).cast("bigint").alias("assignments"),
        F.aggregate(_assignments(as_of), F.lit(0.0), lambda acc, x: acc + x).alias("total_days"))
    return e.filter(F.col("assignments") >= 2).select(
        "employee_id", "employee_name", "assignments",
        (F.col("assignments") - 1).alias("transfers"), "total_days",
        ratio("total_days", "assignments").alias("avg_days_per_assignment"))


def employee_transfers_summary(spark: SparkSession, root: str,
                               as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    movers = employee_transfers(spark, root, as_of)
    tracked = views(spark, root).t.employee_master.agg(F.count(F.lit(1))).scalar()
    return movers.agg(F.count(F.lit(1)).alias("movers"),
                      F.avg("transfers").alias("mean_transfers_per_mover"),
                      argmax("employee_name", "transfers", "employee_id").alias("top_mover"),
                      F.avg("avg_days_per_assignment").alias("mean_days")
                      ).select(tracked.alias("employees_tracked"), "*")


def _role(title: str = "job_title"):
    lowered = F.lower(F.col(title))
    is_mgmt = None
    for word in MANAGEMENT_WORDS:
        hit = lowered.contains(word)
        is_mgmt = hit if is_mgmt is None else (is_mgmt | hit)
    return F.when(is_mgmt, "Management").otherwise("Individual Contributor")


def management_vs_ic(spark: SparkSession, root: str) -> DataFrame:
    """Headcount, mean latest pay and departments of management against others."""
    v = views(spark, root)
    e = v.employees_master().withColumn("role_category", _role())
    counts = e.groupBy("role_category").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.count_distinct("department_name").alias("depts_represented"))
    pay = (e.select("employee_id", "role_category").join(v.latest_pay(), "employee_id")
           .groupBy("role_category").agg(F.avg(F.col("rate").cast("double"))
                                         .alias("avg_latest_rate")))
    return counts.join(pay, "role_category", "left").select(
        "role_category", "employee_count", "avg_latest_rate", "depts_represented")


def management_vs_ic_summary(spark: SparkSession, root: str) -> DataFrame:
    rows = management_vs_ic(spark, root)
    mgmt = F.col("role_category") == "Management"
    total = F.sum("employee_count")
    managers = F.coalesce(F.sum(F.when(mgmt, F.col("employee_count"))), F.lit(0))
    others = F.coalesce(F.sum(F.when(~mgmt, F.col("employee_count"))), F.lit(0))
    m_pay = F.max(F.when(mgmt, F.col("avg_latest_rate")))
    o_pay = F.max(F.when(~mgmt, F.col("avg_latest_rate")))
    return rows.agg(managers.alias("managers"), others.alias("contributors"),
                    pct(managers, total).alias("management_share_pct"),
                    pct(others, total).alias("contributor_share_pct"),
                    m_pay.alias("management_mean_rate"), o_pay.alias("contributor_mean_rate"),
                    ((ratio(m_pay, o_pay) - 1) * 100).alias("pay_differential_pct"))


def _years(as_of: str):
    return days_between(ntz(as_of), "hire_date") / F.lit(DAYS_PER_YEAR)


def tenure_distribution(spark: SparkSession, root: str,
                        as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Employees per department and tenure band, with the band's share of the department."""
    e = views(spark, root).employees_master().withColumn(
        "tenure_bucket", tenure_bucket(_trunc(_years(as_of))))
    agg = e.groupBy("department_name", "tenure_bucket").agg(
        F.count(F.lit(1)).alias("employee_count"))
    w = Window.partitionBy("department_name")
    return agg.withColumn("dept_pct", pct("employee_count", F.sum("employee_count").over(w)))


def _trunc(x):
    # Truncate toward zero (a cast to integer), as the banding rule requires.
    return x.cast("long")


def tenure_distribution_summary(spark: SparkSession, root: str,
                                as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    e = views(spark, root).employees_master().withColumn("years", _years(as_of))
    by_dept = e.groupBy("department_name").agg(F.avg("years").alias("mean_years"))
    hi = by_dept.agg(argmax("department_name", "mean_years")).scalar()
    lo = by_dept.agg(argmin("department_name", "mean_years")).scalar()
    return e.agg(F.avg("years").alias("mean_years"),
                 F.lit(exact_median(e, "years")).cast("double").alias("median_years"),
                 F.min("years").alias("min_years"), F.max("years").alias("max_years"),
                 pct(F.count_if(_trunc(F.col("years")) < 1), F.count(F.lit(1)))
                 .alias("under_one_year_pct")).select(
        "*", hi.alias("highest_tenure_department"), lo.alias("lowest_tenure_department"))


def department_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Share of department assignments that have ended, per department."""
    agg = views(spark, root).employee_dept_history().groupBy("department_id").agg(
        F.max("department_name").alias("department_name"),
        F.count(F.lit(1)).alias("assignments"),
        F.count_if(F.col("end_date").isNotNull()).alias("ended_assignments"))
    return agg.withColumn("turnover_pct", pct("ended_assignments", "assignments"))


def salary_distribution(spark: SparkSession, root: str,
                        as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Mean and exact quartiles of latest pay by job title and tenure band.

    The exact percentile aggregate keeps a count per distinct rate, merged
    map-side, so its state grows with distinct rates rather than rows.
    """
    v = views(spark, root)
    e = v.t.employee_master.select("employee_id", "job_title",
                                   tenure_bucket(_trunc(_years(as_of))).alias("tenure_bucket"))
    j = e.join(v.latest_pay(), "employee_id")
    r = F.col("rate").cast("double")
    return j.groupBy("job_title", "tenure_bucket").agg(
        F.count(F.lit(1)).alias("employee_count"), F.avg(r).alias("avg_rate"),
        F.percentile(r, 0.25).alias("p25_rate"), F.percentile(r, 0.5).alias("median_rate"),
        F.percentile(r, 0.75).alias("p75_rate"))


def recent_hires(spark: SparkSession, root: str, as_of: str = "2026-01-01 00:00:00",
                 months: int = 12) -> DataFrame:
    """Employees hired in the trailing calendar months up to `as_of`."""
    start = shift_months(as_of, -months)
    e = views(spark, root).t.employee_master.filter(
        (F.col("hire_date") >= ntz(start)) & (F.col("hire_date") <= ntz(as_of)))
    return e.select("employee_id", full_name().alias("employee_name"), "job_title", "hire_date")


def transfer_matrix(spark: SparkSession, root: str, since: str | None = None) -> DataFrame:
    """Moves between consecutive assignments of different departments, counted per pair.

    Consecutive pairs are built inside each employee's row from the sorted
    history, so only the final count shuffles.
    """
    e = views(spark, root).t.employee_master.select(F.array_sort(F.transform(
        "department_history", lambda d: F.struct(
            d["start_date"].alias("s"), d["department_id"].alias("id"),
            d["department_name"].alias("name")))).alias("h"))
    pairs = e.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("h") - 1, F.lit(1))),
        lambda i: F.struct(F.try_element_at("h", i).alias("a"),
                           F.try_element_at("h", i + 1).alias("b")))).alias("p")).filter(
        F.col("p.b").isNotNull())
    moves = pairs.filter(F.col("p.a.id") != F.col("p.b.id"))
    if since is not None:
        moves = moves.filter(F.col("p.b.s") >= ntz(since))
    return moves.groupBy(F.col("p.a.id").alias("from_department_id"),
                         F.col("p.b.id").alias("to_department_id")).agg(
        F.max("p.a.name").alias("from_department"), F.max("p.b.name").alias("to_department"),
        F.count(F.lit(1)).alias("moves"))


def retention_by_department(spark: SparkSession, root: str,
                            as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Mean tenure and share still assigned, per employee's latest department."""
    e = views(spark, root).t.employee_master.select(
        F.array_max(F.transform("department_history", lambda d: F.struct(
            d["start_date"].alias("s"), d["department_id"].alias("id"),
            d["department_name"].alias("name")))).alias("latest"),
        F.exists("department_history", lambda d: d["end_date"].isNull()).alias("retained"),
        _years(as_of).alias("tenure_years"))
    return e.groupBy(F.col("latest.name").alias("department_name")).agg(
        F.count(F.lit(1)).alias("employees"),
        F.avg("tenure_years").alias("avg_tenure_years"),
        pct(F.count_if(F.coalesce("retained", F.lit(False))), F.count(F.lit(1)))
        .alias("retained_pct"))
