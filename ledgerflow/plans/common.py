"""Loading the current extraction state from a table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import current as C
from ..session import scratch_path
from ..sources.tables import read_input, read_table, write_table

# Columns of the extraction log tables.
HEADER_LOG_COLUMNS = [
    "file_name", "invoice_number", "invoice_date", "currency", "vendor_name", "vendor_address",
    "customer_name", "customer_address", "subtotal", "tax_rate_pct", "tax_amount", "total",
    "extraction_status", "extraction_confidence", "extracted_at", "run_id",
]
ITEM_LOG_COLUMNS = [
    "file_name", "invoice_number", "description", "quantity", "unit_price", "line_total",
    "line_number", "extracted_at", "run_id",
]


def stored(df: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Writes a table, replacing it, and returns what was stored; without ``out`` under the shared scratch folder."""
    spark = df.sparkSession
    out = out or scratch_path(spark, name)
    write_table(df, out, name)
    return read_table(spark, out, name)


def header_log(spark: SparkSession, root: str) -> DataFrame:
    """The extraction log of header rows."""
    return read_input(spark, root, "extracted_headers")


def item_log(spark: SparkSession, root: str) -> DataFrame:
    """The extraction log of item rows."""
    return read_input(spark, root, "extracted_items")


def current_headers(spark: SparkSession, root: str) -> DataFrame:
    """One header per file: its latest extraction."""
    return C.current_headers(header_log(spark, root))


def invoices(spark: SparkSession, root: str) -> DataFrame:
    """Current headers with typed money, date and quality columns."""
    return C.typed_invoices(current_headers(spark, root))


def latest_items(spark: SparkSession, root: str) -> DataFrame:
    """Items of each file's latest run seen in the item log, typed."""
    return C.typed_items(C.latest_items(item_log(spark, root)))


def run_items(spark: SparkSession, root: str, cur_headers: DataFrame | None = None) -> DataFrame:
    """Items of each file's current run as given by its current header, typed."""
    cur = cur_headers if cur_headers is not None else current_headers(spark, root)
    return C.typed_items(C.items_of_run(item_log(spark, root), cur))


# ---- DuckDB statements of the same selections, used to check the jobs ----
# Views: extracted_headers, extracted_items, invoice_files, invoice_truth.

CURRENT_HEADERS_CTE = """
cur as (
  select * exclude (rn) from (
    select *, row_number() over (partition by file_name order by extracted_at desc, run_id desc) as rn
    from extracted_headers) where rn = 1)"""

INVOICES_CTE = CURRENT_HEADERS_CTE + """,
inv as (
  select *,
    try_cast(try_cast(total as varchar) as decimal(18,2)) as total_amount,
    try_cast(try_cast(tax_amount as varchar) as decimal(18,2)) as tax_money,
    try_cast(try_cast(subtotal as varchar) as decimal(18,2)) as subtotal_money,
    case when regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         then try_cast(invoice_date as date) end as date,
    (total is null or extraction_status is not distinct from 'FAILED') as has_issues
  from cur)"""

LATEST_ITEMS_CTE = """
lmark as (select file_name, max(extracted_at) as mx_at from extracted_items group by file_name),
lrun as (
  select i.file_name, max(i.run_id) as mx_run
  from extracted_items i join lmark m on i.file_name = m.file_name and i.extracted_at = m.mx_at
  group by i.file_name),
litems as (
  select * exclude (rn) from (
    select i.*, row_number() over (partition by i.file_name, i.line_number order by i.run_id) as rn
    from extracted_items i
    join lmark m on i.file_name = m.file_name and i.extracted_at = m.mx_at
    join lrun r on i.file_name = r.file_name and i.run_id = r.mx_run)
  where rn = 1),
items as (
  select *,
    try_cast(try_cast(quantity as varchar) as decimal(18,2)) as quantity_money,
    try_cast(try_cast(unit_price as varchar) as decimal(18,2)) as unit_price_money,
    try_cast(try_cast(line_total as varchar) as decimal(18,2)) as line_total_money
  from litems)"""

RUN_ITEMS_CTE = """
ritems as (
  select * exclude (rn) from (
    select i.*, row_number() over (partition by i.file_name, i.line_number order by i.run_id) as rn
    from extracted_items i join cur c on i.file_name = c.file_name and i.run_id = c.run_id)
  where rn = 1)"""
