"""Spend against earlier periods and against what was known when a month's books closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import money_sum, to_money, utc_date, valid_date
from ..operators import calendar as D
from ..operators import measures as M
from . import common

# Months in a period of each grain; 'all' is the whole calendar.
GRAINS = {"month": 1, "quarter": 3, "year": 12, "all": None}


def spend_change(inv: DataFrame) -> DataFrame:
    """Spend of each period's last month against its months moved back by one.

    Rows are reduced to vendors and months first. A month's sum then goes to
    the periods it closes and to those that hold the month after it, so no
    grid of vendors and periods is built.
    """
    monthly = (inv.where(F.col("date").isNotNull())
               .groupBy("vendor_name", F.trunc("date", "month").alias("month"))
               .agg(money_sum(F.col("total_amount")).alias("spend")))
    span = inv.agg(F.trunc(F.min("date"), "month").alias("first_month"), F.trunc(F.max("date"), "month").alias("last_month"))
    month, first, last = F.col("month"), F.col("first_month"), F.col("last_month")

    def start(grain, of):
        return first if grain == "all" else F.greatest(F.trunc(of, grain), first)

    uses = []
    following = F.add_months(month, 1)
    for grain, months in GRAINS.items():
        end = last if months is None else F.least(F.add_months(F.trunc(month, grain), months - 1), last)
        uses.append(F.when(month == end, F.struct(F.lit(grain).alias("grain"), start(grain, month).alias("period_start"),
                                                  F.lit(True).alias("is_current"))))
        uses.append(F.when(following <= last, F.struct(F.lit(grain).alias("grain"), start(grain, following).alias("period_start"),
                                                       F.lit(False).alias("is_current"))))
    scopes = F.array(F.struct(F.lit("vendor").alias("scope"), F.col("vendor_name")),
                     F.struct(F.lit("total").alias("scope"), F.lit(None).cast("string").alias("vendor_name")))
    used = (M.attach_scalar(monthly, span)
            .select("spend", F.explode(F.array_compact(F.array(*uses))).alias("period"), scopes.alias("scopes"))
            .select("spend", "period.*", F.inline("scopes")))
    current, previous = F.col("current_spend"), F.col("previous_spend")
    change = F.try_divide((F.coalesce(current, F.lit(0)) - previous).cast("double"), previous.cast("double"))
    return (used.groupBy("scope", "vendor_name", "grain", "period_start")
            .agg(money_sum(F.when(F.col("is_current"), F.col("spend"))).alias("current_spend"),
                 money_sum(F.when(~F.col("is_current"), F.col("spend"))).alias("previous_spend"))
            .where(current.isNotNull() | previous.isNotNull())
            .withColumn("change", F.when(previous != 0, change)))


def spend_change_by_vendor_and_period(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month spend change by month, quarter, year and overall, per vendor and in total."""
    return spend_change(common.invoices(spark, root))


SPEND_CHANGE_BY_VENDOR_AND_PERIOD_SQL = "with " + common.INVOICES_CTE + """,
dated as (select vendor_name, date_trunc('month', date)::date as month, total_amount from inv where date is not null),
calendar as (select unnest(generate_series(min(month), max(month), interval 1 month))::date as month from dated),
grains as (select unnest(['month', 'quarter', 'year', 'all']) as grain),
periods as (
  select grain, month, min(month) over p as period_start, max(month) over p as period_end
  from calendar, grains
  window p as (partition by grain, case grain when 'month' then month when 'quarter' then date_trunc('quarter', month)
                                             when 'year' then date_trunc('year', month) end)),
scoped as (select 'vendor' as scope, * from dated union all select 'total', null, month, total_amount from dated),
amounts as (
  select scope, vendor_name, grain, period_start, total_amount as now, null as before
  from scoped join periods using (month) where month = period_end
  union all
  select scope, vendor_name, grain, period_start, null, total_amount
  from scoped s join periods p on s.month = p.month - interval 1 month),
sums as (
  select scope, vendor_name, grain, period_start, sum(now)::decimal(28,2) as current_spend,
    sum(before)::decimal(28,2) as previous_spend
  from amounts group by all)
select *, case when previous_spend <> 0
  then (coalesce(current_spend, 0) - previous_spend)::double / previous_spend::double end as change
from sums where current_spend is not null or previous_spend is not null"""


def spend_change_for_date_selections(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month spend change when a day, a week or the year up to a day is selected."""
    return D.spend_change_of_selections(common.invoices(spark, root))


SPEND_CHANGE_FOR_DATE_SELECTIONS_SQL = "with " + common.INVOICES_CTE + """,
daily as (select date, sum(total_amount) as spend from inv where date is not null group by date),
days as (select unnest(generate_series(min(date), max(date), interval 1 day))::date as day from daily),
selections as (
  select 'day' as grain, day as period_start, day as period_end from days
  union all select 'week', min(day), max(day) from days group by date_trunc('week', day)
  union all select 'year_to_date', greatest(date_trunc('year', day)::date, (select min(day) from days)), day from days),
ranges as (
  select *, (period_start - interval 1 month)::date as back_start,
    case when period_end = last_day(period_end) and period_start < period_end
      then last_day((period_end - interval 1 month)::date) else (period_end - interval 1 month)::date end as back_end
  from selections),
sums as (
  select grain, period_start, period_end,
    sum(spend) filter (date between date_trunc('month', period_end) and period_end)::decimal(28,2) as current_spend,
    sum(spend) filter (date between back_start and back_end)::decimal(28,2) as previous_spend
  from ranges join daily on date between least(back_start, date_trunc('month', period_end)::date) and period_end
  group by all)
select *, case when previous_spend <> 0
  then (coalesce(current_spend, 0) - previous_spend)::double / previous_spend::double end as change
from sums where current_spend is not null or previous_spend is not null"""


def restated_months(header_log: DataFrame, close_after_days: int = 10) -> DataFrame:
    """Spend of each invoice month at its close, now, and what late files and corrections changed.

    A header row is its file's state from its own extraction until the next
    one. It belongs to its month's closed books if the close falls into that
    time, so one ordering of each file's extractions answers every month.
    """
    reads = (header_log.groupBy("file_name", "extracted_at")
             .agg(F.max(F.struct("run_id", "invoice_date", "total")).alias("header")))
    by_time = Window.partitionBy("file_name").orderBy("extracted_at")
    states = reads.select(
        F.trunc(valid_date(F.col("header.invoice_date")), "month").alias("month"),
        F.coalesce(to_money(F.col("header.total")), F.lit(0)).alias("amount"),
        utc_date(F.col("extracted_at")).alias("read_on"),
        utc_date(F.lead("extracted_at").over(by_time)).alias("replaced_on"),
        utc_date(F.first("extracted_at").over(by_time)).alias("first_read_on"))
    close = F.date_add(F.add_months("month", 1), close_after_days)
    is_current = F.col("replaced_on").isNull()
    # The close is at midnight, so an instant lies before it if its day does.
    was_closed = (F.col("read_on") < close) & (is_current | (F.col("replaced_on") >= close))

    def spend(of):
        return money_sum(F.when(of, F.col("amount")).otherwise(0))

    months = (states.where(F.col("month").isNotNull() & (is_current | was_closed)).groupBy("month")
              .agg(spend(was_closed).alias("closed_spend"), spend(is_current).alias("current_spend"),
                   spend(is_current & (F.col("first_read_on") >= close)).alias("late_spend")))
    corrected = F.col("current_spend") - F.col("closed_spend") - F.col("late_spend")
    return months.withColumn("corrected_spend", corrected.cast("decimal(28,2)"))


def restate_closed_months(spark: SparkSession, root: str, d: int = 10) -> DataFrame:
    """How far each month's spend has moved since its books closed, ``d`` days after the next month began."""
    return restated_months(common.header_log(spark, root), d)


RESTATE_CLOSED_MONTHS_SQL = """
with headers as (
  select distinct file_name, extracted_at, run_id,
    date_trunc('month', case when regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      then try_cast(invoice_date as date) end)::date as month,
    coalesce(try_cast(try_cast(total as varchar) as decimal(18,2)), 0) as amount
  from extracted_headers),
closes as (
  select distinct month, (month + interval 1 month + interval 10 day)::timestamp at time zone 'UTC' as close
  from headers where month is not null),
closed as (
  select c.month as closing, h.* from closes c join headers h on h.extracted_at < c.close
  qualify row_number() over (partition by c.month, h.file_name order by h.extracted_at desc, h.run_id desc) = 1),
now as (
  select *, min(extracted_at) over (partition by file_name) as first_at from headers
  qualify row_number() over (partition by file_name order by extracted_at desc, run_id desc) = 1),
parts as (
  select month, amount as closed, 0 as current, 0 as late from closed where month = closing
  union all
  select month, 0, amount, case when first_at >= close then amount else 0 end from now join closes using (month))
select month, sum(closed)::decimal(28,2) as closed_spend, sum(current)::decimal(28,2) as current_spend,
  sum(late)::decimal(28,2) as late_spend, (sum(current) - sum(closed) - sum(late))::decimal(28,2) as corrected_spend
from parts group by month"""
