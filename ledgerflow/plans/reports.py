"""Dashboard and report queries over the current extraction state.

Each function takes a session and a table root and returns a lazy DataFrame.
Each ``*_SQL`` constant states the same result in DuckDB over the input
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import calendar as cal
from ..operators import measures as M
from . import common
from .common import INVOICES_CTE, LATEST_ITEMS_CTE

_WITH_INV = "with " + INVOICES_CTE + "\n"
_WITH_ITEMS = "with " + LATEST_ITEMS_CTE + "\n"
_WITH_INV_ITEMS = "with " + INVOICES_CTE + ",\n" + LATEST_ITEMS_CTE + "\n"


# ---- dashboard visuals -------------------------------------------------

def spend_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Flagship chart: total spend per exact vendor name."""
    return M.spend_by_vendor(common.invoices(spark, root))


SPEND_BY_VENDOR_SQL = _WITH_INV + """
select vendor_name, cast(sum(total_amount) as decimal(28,2)) as total_spend
from inv group by vendor_name having count(total_amount) > 0"""


def invoices_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard chart: invoices per customer name."""
    return M.invoices_by_customer(common.invoices(spark, root))


INVOICES_BY_CUSTOMER_SQL = _WITH_INV + """
select customer_name, count(*) as invoice_count from inv group by customer_name"""


def kpi_total_spend(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard card: total spend, tax included."""
    return M.kpi_total_spend(common.invoices(spark, root))


KPI_TOTAL_SPEND_SQL = _WITH_INV + """
select cast(sum(total_amount) as decimal(28,2)) as total_spend from inv"""


def kpi_invoice_count(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard card: number of invoices, partial and failed ones included."""
    return M.kpi_invoice_count(common.invoices(spark, root))


KPI_INVOICE_COUNT_SQL = _WITH_INV + """
select cast(nullif(count(*), 0) as bigint) as invoice_count from inv"""


def kpi_avg_invoice(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard card: mean of the invoice totals that are present."""
    return M.kpi_avg_invoice(common.invoices(spark, root))


KPI_AVG_INVOICE_SQL = _WITH_INV + """
select cast(round(avg(total_amount), 4) as decimal(22,4)) as avg_invoice_amount from inv"""


def kpi_issue_rate(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard card: share of invoices with a missing total or a failed extraction."""
    return M.kpi_issue_rate(common.invoices(spark, root))


KPI_ISSUE_RATE_SQL = _WITH_INV + """
select case when count(*) = 0 then 0.0
            else cast(nullif(count(*) filter (where has_issues), 0) as double) / count(*) end as issue_rate
from inv"""


def extraction_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per-status count, spend and mean confidence, with a total row."""
    return M.extraction_quality(common.invoices(spark, root))


EXTRACTION_QUALITY_SQL = _WITH_INV + """
select extraction_status, false as is_total, count(*) as invoice_count,
       cast(sum(total_amount) as decimal(28,2)) as total_spend,
       avg(extraction_confidence) as avg_extraction_confidence
from inv group by extraction_status
union all
select null, true, count(*), cast(sum(total_amount) as decimal(28,2)), avg(extraction_confidence) from inv"""


def refresh_invoice_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """All seven visuals as one long table (visual, label, measure, value)."""
    return M.dashboard_visuals(common.invoices(spark, root))


# ---- measures by model columns ------------------------------------------

def invoice_measures_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Every invoice measure per calendar month of the invoice date."""
    return M.invoice_measures_by_month(common.invoices(spark, root))


INVOICE_MEASURES_BY_MONTH_SQL = _WITH_INV + """
select cast(year(date) as integer) as year, cast(month(date) as integer) as month,
  cast(sum(total_amount) as decimal(28,2)) as total_spend,
  count(*) as invoice_count,
  cast(round(avg(total_amount), 4) as decimal(22,4)) as avg_invoice_amount,
  cast(nullif(count(*) filter (where has_issues), 0) as bigint) as invoices_with_issues,
  cast(nullif(count(*) filter (where has_issues), 0) as double) / count(*) as issue_rate,
  avg(extraction_confidence) as avg_extraction_confidence,
  cast(nullif(count(*) filter (where extraction_status = 'FAILED'), 0) as bigint) as failed_extractions,
  cast(sum(tax_money) as decimal(28,2)) as total_tax
from inv group by 1, 2"""


def issues_by_quality_status(spark: SparkSession, root: str) -> DataFrame:
    """Invoices per quality status, beside the issues measure that ignores that grouping."""
    return M.issues_by_quality_status(common.invoices(spark, root))


ISSUES_BY_QUALITY_STATUS_SQL = _WITH_INV + """
select case when has_issues then 'Has Issues' else 'Clean' end as data_quality_status,
  count(*) as invoice_count,
  (select cast(nullif(count(*) filter (where has_issues), 0) as bigint) from inv) as invoices_with_issues
from inv group by 1"""


def failed_by_extraction_status(spark: SparkSession, root: str) -> DataFrame:
    """Invoices per extraction status, beside the failures measure that ignores that grouping."""
    return M.failed_by_extraction_status(common.invoices(spark, root))


FAILED_BY_EXTRACTION_STATUS_SQL = _WITH_INV + """
select extraction_status, count(*) as invoice_count,
  (select cast(nullif(count(*) filter (where extraction_status = 'FAILED'), 0) as bigint) from inv)
    as failed_extractions
from inv group by 1"""


def line_measures_by_description(spark: SparkSession, root: str) -> DataFrame:
    """Item count and spend per description, beside invoice spend (items never filter invoices)."""
    return M.line_measures_by_description(common.latest_items(spark, root),
                                          common.invoices(spark, root))


LINE_MEASURES_BY_DESCRIPTION_SQL = _WITH_INV_ITEMS + """
select description, count(*) as line_item_count,
  cast(sum(line_total_money) as decimal(28,2)) as total_line_item_spend,
  (select cast(sum(total_amount) as decimal(28,2)) from inv) as total_spend
from items group by description"""


def invoice_column_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The invoice fact's default column totals."""
    return M.invoice_column_summaries(common.invoices(spark, root))


INVOICE_COLUMN_SUMMARIES_SQL = _WITH_INV + """
select cast(sum(subtotal_money) as decimal(28,2)) as sum_subtotal,
  cast(sum(tax_money) as decimal(28,2)) as sum_tax,
  cast(sum(total_amount) as decimal(28,2)) as sum_total,
  avg(extraction_confidence) as avg_confidence
from inv"""


def line_column_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The line-item fact's default column totals."""
    return M.line_column_summaries(common.latest_items(spark, root))


LINE_COLUMN_SUMMARIES_SQL = _WITH_ITEMS + """
select cast(sum(quantity_money) as decimal(28,2)) as sum_quantity,
  cast(sum(line_total_money) as decimal(28,2)) as sum_line_total,
  cast(round(avg(unit_price_money), 4) as decimal(22,4)) as avg_unit_price
from items"""


def spend_by_vendor_month(spark: SparkSession, root: str) -> DataFrame:
    """Invoices and spend per vendor and calendar month."""
    return M.spend_by_vendor_month(common.invoices(spark, root))


SPEND_BY_VENDOR_MONTH_SQL = _WITH_INV + """
select vendor_name, cast(year(date) as integer) as year, cast(month(date) as integer) as month,
  count(*) as invoice_count, cast(sum(total_amount) as decimal(28,2)) as total_spend
from inv group by 1, 2, 3"""


def spend_by_currency_month(spark: SparkSession, root: str) -> DataFrame:
    """Invoices, spend and tax per currency and month (currencies are never mixed)."""
    return M.spend_by_currency_month(common.invoices(spark, root))


SPEND_BY_CURRENCY_MONTH_SQL = _WITH_INV + """
select coalesce(currency, 'USD') as currency, cast(year(date) as integer) as year,
  cast(month(date) as integer) as month, count(*) as invoice_count,
  cast(sum(total_amount) as decimal(28,2)) as total_spend,
  cast(sum(tax_money) as decimal(28,2)) as total_tax
from inv group by 1, 2, 3"""


def total_tax_by_rate(spark: SparkSession, root: str) -> DataFrame:
    """Invoices, subtotal and tax per tax rate."""
    return M.total_tax_by_rate(common.invoices(spark, root))


TOTAL_TAX_BY_RATE_SQL = _WITH_INV + """
select tax_rate_pct, count(*) as invoice_count,
  cast(sum(subtotal_money) as decimal(28,2)) as total_subtotal,
  cast(sum(tax_money) as decimal(28,2)) as total_tax
from inv group by 1"""


def top_vendors_by_spend(spark: SparkSession, root: str) -> DataFrame:
    """The ten vendor names with the highest spend."""
    return M.top_vendors_by_spend(common.invoices(spark, root))


TOP_VENDORS_BY_SPEND_SQL = _WITH_INV + """,
s as (select vendor_name, cast(sum(total_amount) as decimal(28,2)) as total_spend
      from inv where vendor_name is not null group by 1 having count(total_amount) > 0)
select cast(row_number() over (order by total_spend desc, vendor_name) as integer) as rank,
  vendor_name, total_spend
from s order by total_spend desc, vendor_name limit 10"""


def top_descriptions_by_spend(spark: SparkSession, root: str) -> DataFrame:
    """The ten item descriptions with the highest line-item spend."""
    return M.top_descriptions_by_spend(common.latest_items(spark, root))


TOP_DESCRIPTIONS_BY_SPEND_SQL = _WITH_ITEMS + """,
s as (select description, cast(sum(line_total_money) as decimal(28,2)) as line_item_spend,
        count(*) as line_item_count from items group by 1)
select cast(row_number() over (order by line_item_spend desc nulls last, description) as integer) as rank,
  description, line_item_spend, line_item_count
from s order by line_item_spend desc nulls last, description limit 10"""


def spend_by_vendor_and_customer(spark: SparkSession, root: str) -> DataFrame:
    """Invoices and spend for every vendor and customer pair that trade."""
    return M.spend_by_vendor_and_customer(common.invoices(spark, root))


SPEND_BY_VENDOR_AND_CUSTOMER_SQL = _WITH_INV + """
select vendor_name, customer_name, count(*) as invoice_count,
  cast(sum(total_amount) as decimal(28,2)) as total_spend
from inv group by 1, 2"""


def running_spend_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Daily and cumulative spend per vendor."""
    return M.running_spend_by_vendor(common.invoices(spark, root))


RUNNING_SPEND_BY_VENDOR_SQL = _WITH_INV + """,
d as (select vendor_name, date as date_key,
        coalesce(cast(sum(total_amount) as decimal(28,2)), 0) as day_spend
      from inv where date is not null and vendor_name is not null group by 1, 2)
select vendor_name, date_key, cast(day_spend as decimal(28,2)) as day_spend,
  cast(sum(day_spend) over (partition by vendor_name order by date_key
       rows between unbounded preceding and current row) as decimal(28,2)) as cumulative_spend
from d"""


# ---- calendar and time comparisons ---------------------------------------

def invoice_date_range(spark: SparkSession, root: str) -> DataFrame:
    """First and last valid invoice date."""
    return cal.invoice_date_range(common.invoices(spark, root))


INVOICE_DATE_RANGE_SQL = _WITH_INV + """
select min(date) as first_date, max(date) as last_date from inv"""


def gold_dim_date(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stores the calendar dimension: every day from the first to the last valid invoice date."""
    return common.stored(cal.gold_dim_date(cal.date_spine(common.invoices(spark, root))), "gold_dim_date", out)


GOLD_DIM_DATE_SQL = _WITH_INV + """,
r as (select min(date) as lo, max(date) as hi from inv where date is not null),
d as (select cast(unnest(generate_series(lo, hi, interval 1 day)) as date) as date_key
      from r where lo is not null)
select date_key, cast(year(date_key) as integer) as year, cast(quarter(date_key) as integer) as quarter,
  cast(month(date_key) as integer) as month_number, strftime(date_key, '%B') as month_name,
  cast(weekofyear(date_key) as integer) as week_of_year, cast(day(date_key) as integer) as day_of_month,
  strftime(date_key, '%A') as day_name,
  'Q' || quarter(date_key) || ' ' || year(date_key) as quarter_label,
  strftime(date_key, '%b') || ' ' || year(date_key) as month_label
from d"""


def calendar_month_order(spark: SparkSession, root: str) -> DataFrame:
    """The calendar's months in chronological order with their labels."""
    return cal.calendar_month_order(gold_dim_date(spark, root)).select(
        "year", "month_number", "month_name", "month_label", "sort_order")


CALENDAR_MONTH_ORDER_SQL = _WITH_INV + """,
r as (select min(date) as lo, max(date) as hi from inv where date is not null),
m as (select distinct cast(year(d) as integer) as year, cast(month(d) as integer) as month_number,
        strftime(d, '%B') as month_name, strftime(d, '%b') || ' ' || year(d) as month_label
      from (select cast(unnest(generate_series(lo, hi, interval 1 day)) as date) as d
            from r where lo is not null))
select year, month_number, month_name, month_label,
  cast(row_number() over (order by year, month_number) as integer) as sort_order
from m"""


def spend_mom_change(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change in spend for every month of the calendar."""
    return cal.spend_mom_change(common.invoices(spark, root))


SPEND_MOM_CHANGE_SQL = _WITH_INV + """,
r as (select date_trunc('month', min(date)) as lo, date_trunc('month', max(date)) as hi
      from inv where date is not null),
g as (select cast(unnest(generate_series(lo, hi, interval 1 month)) as date) as ms
      from r where lo is not null),
s as (select date_trunc('month', date) as ms, cast(sum(total_amount) as decimal(28,2)) as spend
      from inv where date is not null group by 1),
j as (select g.ms, s.spend, lag(s.spend) over (order by g.ms) as prev_spend
      from g left join s on g.ms = s.ms)
select cast(year(ms) as integer) as year, cast(month(ms) as integer) as month, spend, prev_spend,
  case when prev_spend is null or prev_spend = 0 then null
       else cast(coalesce(spend, 0) - prev_spend as double) / cast(prev_spend as double) end as mom_change
from j"""


def spend_month_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Spend from the first of the month up to each calendar day."""
    return cal.spend_month_to_date(common.invoices(spark, root))


SPEND_MONTH_TO_DATE_SQL = _WITH_INV + """,
r as (select min(date) as lo, max(date) as hi from inv where date is not null),
d as (select cast(unnest(generate_series(lo, hi, interval 1 day)) as date) as date_key
      from r where lo is not null),
s as (select date as date_key, sum(total_amount) as spend from inv where date is not null group by 1)
select d.date_key, cast(sum(s.spend) over (partition by date_trunc('month', d.date_key)
       order by d.date_key rows between unbounded preceding and current row) as decimal(28,2)) as spend_mtd
from d left join s on d.date_key = s.date_key"""


def spend_previous_month(spark: SparkSession, root: str) -> DataFrame:
    """For each calendar day, spend on the same day a month earlier."""
    return cal.spend_previous_month(common.invoices(spark, root))


SPEND_PREVIOUS_MONTH_SQL = _WITH_INV + """,
r as (select min(date) as lo, max(date) as hi from inv where date is not null),
d as (select cast(unnest(generate_series(lo, hi, interval 1 day)) as date) as date_key
      from r where lo is not null),
s as (select date as date_key, cast(sum(total_amount) as decimal(28,2)) as spend
      from inv where date is not null group by 1)
select d.date_key, cast(d.date_key - interval 1 month as date) as prev_day, s.spend as prev_day_spend
from d left join s on s.date_key = cast(d.date_key - interval 1 month as date)"""


# ---- display and quick looks ---------------------------------------------------

def format_measures(spark: SparkSession, root: str) -> DataFrame:
    """Headline measures as display strings ($1,234.50, 5.3%, 93.12%, yyyy-MM-dd)."""
    return M.format_measures(common.invoices(spark, root))


FORMAT_MEASURES_SQL = _WITH_INV + """,
a as (select sum(total_amount) as ts, round(avg(total_amount), 4) as av,
        count(*) filter (where has_issues) as iss, count(*) as n,
        avg(extraction_confidence) as conf, min(date) as fd from inv),
b as (select *, case when n = 0 then 0.0 when iss = 0 then null else iss / n end as rate from a)
select
  case when ts is null then null
       else (case when round(ts, 2) < 0 then '-' else '' end) || '$' || format('{:,.2f}', abs(round(ts, 2))) end
    as total_spend_text,
  case when av is null then null
       else (case when round(av, 2) < 0 then '-' else '' end) || '$' || format('{:,.2f}', abs(round(av, 2))) end
    as avg_invoice_text,
  case when rate is null then null
       else format('{:.1f}', round(try_cast(try_cast(rate as varchar) as decimal(38,18)) * 100, 1)) || '%' end
    as issue_rate_text,
  case when conf is null then null
       else format('{:.2f}', round(try_cast(try_cast(conf as varchar) as decimal(38,18)) * 100, 2)) || '%' end
    as avg_confidence_text,
  strftime(fd, '%Y-%m-%d') as first_date_text
from b"""


PREVIEW_COLUMNS = ["file_name", "invoice_number", "extraction_status", "total", "extracted_at"]


def preview_table(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """A few stored rows of the header log for a quick look (which rows is not fixed)."""
    return common.header_log(spark, root).select(*PREVIEW_COLUMNS).limit(n)


def summarize_measures(spark: SparkSession, root: str, measures=None, by=("vendor_name", "year", "month_number"),
                       filters=None) -> DataFrame:
    """The general report query; by default all eleven measures by vendor and calendar month."""
    from ..operators.silver import silver_line_items
    from ..operators.summarize import ALL_MEASURES, invoice_rows, summarize
    measures = measures or ALL_MEASURES + ["spend_mom_change"]
    return summarize(invoice_rows(common.current_headers(spark, root)),
                     silver_line_items(common.latest_items(spark, root)), measures=measures, by=list(by), filters=filters)


# ---- added reports ------------------------------------------------------------

def vendor_spend_share_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor's share of spend within its currency."""
    return M.vendor_spend_share_by_currency(common.invoices(spark, root))


VENDOR_SPEND_SHARE_BY_CURRENCY_SQL = _WITH_INV + """,
p as (select coalesce(currency, 'USD') as currency, vendor_name,
        cast(sum(total_amount) as decimal(28,2)) as total_spend
      from inv group by 1, 2 having count(total_amount) > 0),
t as (select currency, cast(sum(total_spend) as decimal(28,2)) as currency_spend from p group by 1)
select p.currency, p.vendor_name, p.total_spend, t.currency_spend,
  case when t.currency_spend <> 0 then cast(p.total_spend as double) / cast(t.currency_spend as double) end
    as share
from p join t on p.currency = t.currency"""


def description_price_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Median unit price per description and month, with its change from the previous month."""
    return M.description_price_by_month(common.latest_items(spark, root), common.invoices(spark, root))
