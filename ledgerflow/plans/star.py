"""Silver tables, the gold star and its slices, from the extraction log.

The star's relationships are many-to-one and filter one way:

    Vendors ---vendor_id----+
    Customers -customer_id--+--> Invoices --invoice_number--> Line Items
    Date -------date_key----+

Joins are left joins from the fact side. The dimension sides grow with the
data, so no broadcast is forced: adaptive execution turns a join into a
broadcast join only when the dimension's measured shuffle output is under
its threshold, and splits the skewed partition of the hot vendor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import blank_count, money_sum, valid_date
from ..operators import calendar as cal
from ..operators import current as C
from ..operators import gold as G
from ..operators import measures as M
from ..operators import silver as S
from ..session import checkpoint_root
from . import common
from .common import CURRENT_HEADERS_CTE, INVOICES_CTE, LATEST_ITEMS_CTE


@dataclass
class Star:
    dim_date: DataFrame
    dim_vendor: DataFrame
    dim_customer: DataFrame
    fact_invoices: DataFrame
    fact_line_items: DataFrame


@dataclass
class Silver:
    vendors: DataFrame
    customers: DataFrame
    invoices: DataFrame
    line_items: DataFrame
    current: DataFrame | None = None  # the current headers the tables were built from


def build_silver(header_log: DataFrame, item_log: DataFrame, match: str = "name") -> Silver:
    """Silver tables from the extraction log (current state selected here)."""
    return silver_from_current(C.current_headers(header_log), C.latest_items(item_log), match)


def silver_from_current(cur: DataFrame, cur_items: DataFrame, match: str = "name") -> Silver:
    """Silver tables from an already selected current state (one header per file)."""
    vendors = S.silver_vendors(cur)
    customers = S.silver_customers(cur)
    return Silver(vendors, customers, S.silver_invoices(cur, vendors, customers, match),
                  S.silver_line_items(cur_items), cur)


def build_star(silver: Silver) -> Star:
    # The calendar's bounds do not depend on the party joins (which may repeat
    # rows), so they are taken from the current headers when those are at hand.
    """The gold star (dimensions and facts) from silver tables."""
    if silver.current is not None:
        dates = silver.current.select(valid_date(F.col("invoice_date")).alias("date"))
    else:
        dates = silver.invoices.select(F.col("invoice_date").alias("date"))
    spine = cal.date_spine(dates)
    return Star(
        dim_date=cal.gold_dim_date(spine),
        dim_vendor=G.gold_dim_vendor(silver.vendors),
        dim_customer=G.gold_dim_customer(silver.customers),
        fact_invoices=G.gold_fact_invoices(silver.invoices),
        fact_line_items=G.gold_fact_line_items(silver.line_items),
    )


def load_silver(spark: SparkSession, root: str, match: str = "name", items: bool = True) -> Silver:
    """Silver tables from a table root.

    The current state of the log (one header per file, its items) is
    selected once and checkpointed in the session's shared checkpoint
    folder; the dimensions and facts all start from it, so the log is
    shuffled once instead of once per table. Callers that need no items
    leave out ``items``; the item log is then not read.
    """
    checkpoint_root(spark)
    cur = C.current_headers(common.header_log(spark, root)).checkpoint()
    latest = C.latest_items(common.item_log(spark, root))
    return silver_from_current(cur, latest.checkpoint() if items else latest, match)


def load_star(spark: SparkSession, root: str, match: str = "name", items: bool = True) -> Star:
    """The gold star built from a table root."""
    return build_star(load_silver(spark, root, match, items))


# ---- silver ----------------------------------------------------------------

_VENDOR_KEY = ("('0x' || substr(md5(vendor_name || chr(31) || coalesce(vendor_address, chr(30))), 1, 15))"
               "::bigint + 1")
_CUSTOMER_KEY = _VENDOR_KEY.replace("vendor_", "customer_")

_PARTIES_CTE = CURRENT_HEADERS_CTE + f""",
sv as (select vendor_name, vendor_address, {_VENDOR_KEY} as vendor_id
       from (select distinct vendor_name, vendor_address from cur where vendor_name is not null)),
sc as (select customer_name, customer_address, {_CUSTOMER_KEY} as customer_id
       from (select distinct customer_name, customer_address from cur where customer_name is not null))"""

_SILVER_INVOICES_CTE = _PARTIES_CTE + """,
si as (
  select c.invoice_number,
    case when regexp_full_match(c.invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         then try_cast(c.invoice_date as date) end as invoice_date,
    v.vendor_id, c.vendor_name, k.customer_id, c.customer_name,
    try_cast(try_cast(c.subtotal as varchar) as decimal(18,2)) as subtotal,
    try_cast(try_cast(c.tax_amount as varchar) as decimal(18,2)) as tax_amount,
    try_cast(try_cast(c.total as varchar) as decimal(18,2)) as total_amount,
    coalesce(c.currency, 'USD') as currency, c.extraction_confidence, c.extraction_status,
    c.total is null as is_total_missing,
    coalesce(c.extraction_status = 'FAILED', false) as is_extraction_failed,
    c.extracted_at as processed_at
  from cur c left join sv v on c.vendor_name = v.vendor_name
             left join sc k on c.customer_name = k.customer_name)"""

_FACT_CTE = _SILVER_INVOICES_CTE + """,
fi as (
  select invoice_number, invoice_date as date_key, vendor_id, customer_id, subtotal, tax_amount,
    total_amount, currency, extraction_confidence, extraction_status, is_total_missing,
    is_extraction_failed,
    case when is_total_missing or is_extraction_failed then 'Has Issues' else 'Clean' end
      as data_quality_status
  from si)"""

_SILVER_ITEMS_CTE = LATEST_ITEMS_CTE + """,
sli as (
  select file_name, invoice_number, line_number, description,
    quantity_money as quantity, unit_price_money as unit_price, line_total_money as line_total,
    coalesce(abs(quantity * unit_price - line_total) > 0.01, false) as has_calculation_mismatch,
    extracted_at as processed_at
  from items)"""

_DIM_DATE_CTE = """
dr as (select min(invoice_date) as lo, max(invoice_date) as hi from si),
dd as (select cast(unnest(generate_series(lo, hi, interval 1 day)) as date) as date_key
       from dr where lo is not null)"""


# Every silver and gold table of the star, for row audits.
AUDIT_CTE = _FACT_CTE + "," + _SILVER_ITEMS_CTE + "," + _DIM_DATE_CTE


def silver_vendors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stores the vendor dimension: distinct exact name and address pairs with stable keys."""
    return common.stored(S.silver_vendors(common.current_headers(spark, root)), "silver_vendors", out)


SILVER_VENDORS_SQL = "with " + _PARTIES_CTE + "\nselect * from sv"


def silver_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stores the customer dimension: distinct exact name and address pairs with stable keys."""
    return common.stored(S.silver_customers(common.current_headers(spark, root)), "silver_customers", out)


SILVER_CUSTOMERS_SQL = "with " + _PARTIES_CTE + "\nselect * from sc"


def silver_invoices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stores the typed current invoices with party keys and quality flags."""
    return common.stored(load_silver(spark, root, items=False).invoices, "silver_invoices", out)


SILVER_INVOICES_SQL = "with " + _SILVER_INVOICES_CTE + "\nselect * from si"


def silver_line_items(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stores the typed current item lines with the calculation-mismatch flag."""
    return common.stored(S.silver_line_items(C.latest_items(common.item_log(spark, root))), "silver_line_items", out)


SILVER_LINE_ITEMS_SQL = "with " + _SILVER_ITEMS_CTE + "\nselect * from sli"


def calculation_mismatch_items(spark: SparkSession, root: str) -> DataFrame:
    """Current item lines whose total differs from quantity times price by more than a cent."""
    return S.calculation_mismatch_items(C.latest_items(common.item_log(spark, root)))


CALCULATION_MISMATCH_ITEMS_SQL = "with " + LATEST_ITEMS_CTE + """
select file_name, line_number, invoice_number, description, quantity, unit_price, line_total,
  round(line_total - quantity * unit_price, 2) as difference
from items
where quantity is not null and unit_price is not null and line_total is not null
  and abs(quantity * unit_price - line_total) > 0.01"""


# ---- gold --------------------------------------------------------------------

def gold_fact_invoices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stores the invoice fact, keyed by date, vendor and customer, with quality status."""
    return common.stored(G.gold_fact_invoices(load_silver(spark, root, items=False).invoices), "gold_fact_invoices", out)


GOLD_FACT_INVOICES_SQL = "with " + _FACT_CTE + "\nselect * from fi"


def gold_fact_line_items(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stores the line-item fact."""
    items = S.silver_line_items(C.latest_items(common.item_log(spark, root)))
    return common.stored(G.gold_fact_line_items(items), "gold_fact_line_items", out)


GOLD_FACT_LINE_ITEMS_SQL = "with " + _SILVER_ITEMS_CTE + """
select file_name, invoice_number, line_number, description, quantity, unit_price, line_total,
  has_calculation_mismatch from sli"""


def quality_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Invoice fact rows per data quality status."""
    return M.quality_status_counts(G.gold_fact_invoices(load_silver(spark, root, items=False).invoices))


QUALITY_STATUS_COUNTS_SQL = "with " + _FACT_CTE + """
select data_quality_status, count(*) as invoices from fi group by 1"""


# ---- star views -------------------------------------------------------------

def star_invoices(star: Star) -> DataFrame:
    """Invoice fact with vendor and customer attributes (left joins) and date attributes.

    The date dimension spans every day from the first to the last fact date
    and its attributes are functions of the date, so they are computed on
    the fact row instead of joined (a null date gets null attributes, as an
    unmatched join would give).
    """
    d = F.col("date_key")
    return (star.fact_invoices
            .join(star.dim_vendor, "vendor_id", "left")
            .join(star.dim_customer, "customer_id", "left")
            .select("*", *cal.calendar_attributes(d)))


SLICE_ITEMS = 1000


def star_line_items(star: Star, invoices: DataFrame | None = None) -> DataFrame:
    """Items with their invoice's attributes; null or unmatched numbers keep one row.

    Items without a number cannot match, so they bypass the join instead of
    piling up in the one shuffle partition that null keys hash to.

    A number that many items and many invoices share, such as an empty one,
    gives a row for every pair. Its items are dealt to slices of about
    ``SLICE_ITEMS``, each of which meets all invoices of the number in a task
    of its own.
    """
    inv = invoices if invoices is not None else star_invoices(star)
    items = star.fact_line_items
    attrs = [c for c in inv.columns if c != "invoice_number"]
    numbered = items.where(F.col("invoice_number").isNotNull())
    # At most one row for every SLICE_ITEMS items, so it is small enough to send to all tasks.
    shared = F.broadcast(numbered.groupBy("invoice_number").agg(F.count(F.lit(1)).alias("_items"))
                         .where(F.col("_items") > SLICE_ITEMS)
                         .select("invoice_number", F.ceil(F.col("_items") / SLICE_ITEMS).alias("_slices")))
    slices = F.coalesce("_slices", F.lit(1))
    dealt = numbered.join(shared, "invoice_number", "left").withColumn(
        "_slice", F.pmod(F.xxhash64("file_name", "line_number"), slices)).drop("_slices")
    met = inv.join(shared, "invoice_number", "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0).cast("bigint"), slices - 1))).drop("_slices")
    numbered = dealt.join(met, ["invoice_number", "_slice"], "left").drop("_slice")
    unnumbered = items.where(F.col("invoice_number").isNull()).select(
        "*", *[F.lit(None).cast(inv.schema[c].dataType).alias(c) for c in attrs])
    return numbered.unionByName(unnumbered)


INVOICE_VIEW_COLUMNS = ["invoice_number", "date_key", "year", "month_number", "vendor_id",
                        "vendor_name", "vendor_address", "customer_id", "customer_name",
                        "total_amount", "tax_amount", "extraction_status", "data_quality_status"]
LINE_VIEW_COLUMNS = ["file_name", "line_number", "invoice_number", "description", "line_total",
                     "vendor_name", "customer_name", "date_key"]


def invoice_star_view(spark: SparkSession, root: str) -> DataFrame:
    """The invoice fact with its vendor, customer and date attributes."""
    return star_invoices(load_star(spark, root, items=False)).select(*INVOICE_VIEW_COLUMNS)


_INVOICE_VIEW_CTE = _FACT_CTE + "," + _DIM_DATE_CTE + """,
iv as (
  select f.invoice_number, f.date_key, cast(year(d.date_key) as integer) as year,
    cast(month(d.date_key) as integer) as month_number, f.vendor_id, v.vendor_name, v.vendor_address,
    f.customer_id, k.customer_name, f.total_amount, f.tax_amount, f.extraction_status,
    f.data_quality_status
  from fi f left join sv v on f.vendor_id = v.vendor_id
            left join sc k on f.customer_id = k.customer_id
            left join dd d on f.date_key = d.date_key)"""

INVOICE_STAR_VIEW_SQL = "with " + _INVOICE_VIEW_CTE + "\nselect * from iv"


def line_item_star_view(spark: SparkSession, root: str) -> DataFrame:
    """Each item line with its invoice and, through it, vendor, customer and date."""
    star = load_star(spark, root)
    inv = star_invoices(star).select(*INVOICE_VIEW_COLUMNS)
    return star_line_items(star, inv).select(*LINE_VIEW_COLUMNS)


LINE_ITEM_STAR_VIEW_SQL = "with " + _INVOICE_VIEW_CTE + "," + _SILVER_ITEMS_CTE + """
select l.file_name, l.line_number, l.invoice_number, l.description, l.line_total,
  iv.vendor_name, iv.customer_name, iv.date_key
from sli l left join iv on l.invoice_number = iv.invoice_number"""


# ---- cross-filtering -------------------------------------------------------------

def filter_star(inv: DataFrame, items: DataFrame, where) -> tuple[DataFrame, DataFrame]:
    """Restricts invoices by a condition, then items to the selected invoices' numbers.

    Filters flow from invoices down to items, never back up.
    """
    selected = inv.where(where)
    numbers = selected.where(F.col("invoice_number").isNotNull()).select("invoice_number")
    return selected, items.join(numbers, "invoice_number", "left_semi")


DEFAULT_VENDOR = "Kestrel Ridge Office Supply"


def filter_star_by_vendor(spark: SparkSession, root: str, v: str = DEFAULT_VENDOR) -> DataFrame:
    """Headline measures of one vendor's invoices and their line items."""
    inv = common.invoices(spark, root)
    items = common.latest_items(spark, root)
    sel_inv, sel_items = filter_star(inv, items, F.col("vendor_name") == F.lit(v))
    a = sel_inv.agg(blank_count().alias("invoice_count"), M.total_spend())
    b = sel_items.agg(blank_count().alias("line_item_count"),
                      money_sum(F.col("line_total_money")).alias("line_item_spend"))
    return M.attach_scalar(a, b)


FILTER_STAR_BY_VENDOR_SQL = "with " + INVOICES_CTE + "," + LATEST_ITEMS_CTE + f""",
si as (select * from inv where vendor_name = '{DEFAULT_VENDOR}'),
sl as (select * from items where invoice_number in
       (select invoice_number from si where invoice_number is not null))
select (select cast(nullif(count(*), 0) as bigint) from si) as invoice_count,
  (select cast(sum(total_amount) as decimal(28,2)) from si) as total_spend,
  (select cast(nullif(count(*), 0) as bigint) from sl) as line_item_count,
  (select cast(sum(line_total_money) as decimal(28,2)) from sl) as line_item_spend"""

