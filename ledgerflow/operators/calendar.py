"""Calendar dimension and time comparisons.

The calendar spans the first to the last valid invoice date. Its bounds are
a one-row global aggregate and the days come from ``explode(sequence(...))``
inside the plan, so nothing passes through the driver. The number of rows
is bounded by the calendar span, not by the number of invoices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import MONEY_SUM, money_sum
from .measures import attach_scalar


def invoice_date_range(inv: DataFrame) -> DataFrame:
    """One row: first_date and last_date of valid invoice dates (nulls ignored)."""
    return inv.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def date_spine(inv: DataFrame) -> DataFrame:
    """One row per day from the first to the last valid date; none when no date is valid."""
    rng = invoice_date_range(inv).where(F.col("first_date").isNotNull())
    return rng.select(F.explode(F.sequence("first_date", "last_date")).alias("date_key"))


def calendar_attributes(d) -> list:
    """Calendar attribute columns of a date column (everything but the key)."""
    return [
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string"))
        .alias("quarter_label"),
        F.concat(F.date_format(d, "MMM"), F.lit(" "), F.year(d).cast("string")).alias("month_label"),
    ]


def gold_dim_date(spine: DataFrame) -> DataFrame:
    """Calendar attributes: ISO week, full English month and day names, labels."""
    d = F.col("date_key")
    return spine.select(d, *calendar_attributes(d))


def calendar_month_order(dim_date: DataFrame) -> DataFrame:
    """Months of the calendar in year-then-month order with a 1-based sort_order.

    The window runs over distinct months (bounded by the calendar span).
    """
    months = dim_date.groupBy("year", "month_number").agg(
        F.first("month_name").alias("month_name"), F.first("month_label").alias("month_label"))
    w = Window.orderBy("year", "month_number")
    return months.withColumn("sort_order", F.row_number().over(w).cast("int"))


def _months_of(daily: DataFrame) -> DataFrame:
    """Month grid spanning the days of ``daily`` (gaps included)."""
    rng = daily.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi")).where(F.col("lo").isNotNull())
    months = F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("interval 1 month"))
    return (rng.select(F.explode(months).alias("month_start"))
            .select(F.year("month_start").alias("year"), F.month("month_start").alias("month"), "month_start"))


def _days_of(daily: DataFrame) -> DataFrame:
    """Every day from the first to the last day of ``daily``."""
    rng = daily.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi")).where(F.col("lo").isNotNull())
    return rng.select(F.explode(F.sequence("lo", "hi")).alias("date_key"))


def spend_mom_change(inv: DataFrame) -> DataFrame:
    """Monthly spend, the previous month's spend and the relative change.

    The change is (coalesce(spend, 0) - prev) / prev, null when prev is null
    or zero; a month without spend after one with spend gives -1.0. Every
    month of the span is on the grid, so the previous row is the previous
    calendar month.
    """
    # Both the grid and the monthly sums come from the daily sums, so the
    # invoices are aggregated once and Spark reuses that exchange for both.
    daily = daily_spend(inv)
    monthly = (daily.groupBy(F.year("date_key").alias("year"), F.month("date_key").alias("month"))
               .agg(F.sum("spend").cast(MONEY_SUM).alias("spend")))
    grid = _months_of(daily).join(monthly, ["year", "month"], "left")
    w = Window.orderBy("month_start")
    prev = F.lag("spend").over(w)
    out = grid.withColumn("prev_spend", prev)
    change = F.try_divide(
        (F.coalesce(F.col("spend"), F.lit(0)) - F.col("prev_spend")).cast("double"),
        F.col("prev_spend").cast("double"))
    return out.select("year", "month", "spend", "prev_spend",
                      F.when(F.col("prev_spend") != 0, change).alias("mom_change"))


def daily_spend(inv: DataFrame) -> DataFrame:
    return (inv.where(F.col("date").isNotNull())
            .groupBy(F.col("date").alias("date_key"))
            .agg(money_sum(F.col("total_amount")).alias("spend")))


def spend_month_to_date(inv: DataFrame) -> DataFrame:
    """For each calendar day, spend from the first of its month through that day."""
    daily = daily_spend(inv)
    days = _days_of(daily).join(daily, "date_key", "left")
    w = (Window.partitionBy(F.trunc("date_key", "month")).orderBy("date_key")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.select("date_key", F.sum("spend").over(w).cast(MONEY_SUM).alias("spend_mtd"))


def spend_previous_month(inv: DataFrame) -> DataFrame:
    """For each calendar day, spend on the same day one month earlier.

    ``add_months`` keeps the day number and falls back to the last day of a
    shorter month (31 March gives 28 or 29 February).
    """
    daily = daily_spend(inv)
    days = _days_of(daily).select("date_key", F.add_months("date_key", -1).alias("prev_day"))
    prev = daily.select(F.col("date_key").alias("prev_day"), F.col("spend").alias("prev_day_spend"))
    return days.join(prev, "prev_day", "left").select("date_key", "prev_day", "prev_day_spend")


def date_selections(days: DataFrame) -> DataFrame:
    """(grain, period_start, period_end): each day, each week from Monday, and the year up to each day.

    Only days of the calendar in ``days`` are selected.
    """
    day = F.col("date_key")
    span = days.agg(F.min("date_key").alias("first"))
    single = days.select(F.lit("day").alias("grain"), day.alias("period_start"), day.alias("period_end"))
    weeks = (days.groupBy(F.trunc("date_key", "week").alias("week"))
             .agg(F.min("date_key").alias("period_start"), F.max("date_key").alias("period_end"))
             .select(F.lit("week").alias("grain"), "period_start", "period_end"))
    years = attach_scalar(days, span).select(F.lit("year_to_date").alias("grain"),
                                             F.greatest(F.trunc("date_key", "year"), "first").alias("period_start"),
                                             day.alias("period_end"))
    return single.unionByName(weeks).unionByName(years)


def spend_change_of_selections(inv: DataFrame) -> DataFrame:
    """Month-over-month spend change of every day, week and year to date.

    Spend from the start of the last selected day's month is compared with
    the selected days moved back by one month. If several days are selected
    and the last of them ends its month, the days moved back end theirs.

    Sums up to each day are worked out once; the spend of any range is the
    difference of two of them, so wide ranges cost no more than single days.
    """
    daily = (inv.where(F.col("date").isNotNull()).groupBy(F.col("date").alias("date_key"))
             .agg(F.coalesce(money_sum(F.col("total_amount")), F.lit(0)).alias("spend"),
                  F.count("total_amount").alias("totals")))
    upto = Window.orderBy("date_key").rowsBetween(Window.unboundedPreceding, 0)  # one row for each day
    days = _days_of(daily)
    sums = (days.join(daily, "date_key", "left")
            .select("date_key", F.coalesce(F.sum("spend").over(upto), F.lit(0)).alias("spend"),
                    F.coalesce(F.sum("totals").over(upto), F.lit(0)).alias("totals")))
    start, end = F.col("period_start"), F.col("period_end")
    back = F.add_months(end, -1)
    selected = date_selections(days).withColumns({
        "now_0": F.date_sub(F.trunc(end, "month"), 1), "now_1": end,
        "before_0": F.date_sub(F.add_months(start, -1), 1),
        "before_1": F.when((end == F.last_day(end)) & (start < end), F.last_day(back)).otherwise(back)})
    for at in ("now_0", "now_1", "before_0", "before_1"):  # days before the calendar have no sums
        selected = selected.join(sums.select(F.col("date_key").alias(at), F.struct("spend", "totals").alias(f"sum_{at}")), at, "left")

    def spend(name):
        part = lambda at, field: F.coalesce(F.col(f"sum_{name}_{at}")[field], F.lit(0))
        return F.when(part(1, "totals") > part(0, "totals"), part(1, "spend") - part(0, "spend")).cast(MONEY_SUM)

    current, previous = F.col("current_spend"), F.col("previous_spend")
    change = F.try_divide((F.coalesce(current, F.lit(0)) - previous).cast("double"), previous.cast("double"))
    return (selected.select("grain", "period_start", "period_end", spend("now").alias("current_spend"),
                            spend("before").alias("previous_spend"))
            .where(current.isNotNull() | previous.isNotNull())
            .withColumn("change", F.when(previous != 0, change)))
