"""Silver and gold tables under catalog names, with a data dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import money_sum
from ..session import scratch_path
from ..sources.tables import bucketed_table, table_of_name
from . import common
from .publish import publish_star
from .star import _FACT_CTE, _SILVER_ITEMS_CTE, load_star


PUBLISHED_TABLES = ("silver_vendors", "silver_customers", "silver_invoices", "silver_line_items", "gold_dim_date",
                    "gold_dim_vendor", "gold_dim_customer", "gold_fact_invoices", "gold_fact_line_items")


def data_dictionary(table: DataFrame, name: str) -> DataFrame:
    """One row per column of a table: its place, type, nulls and different values."""
    columns = F.array(*[
        F.struct(F.lit(column).alias("column_name"), F.lit(place).alias("position"), F.lit(kind).alias("data_type"),
                 F.count_if(F.col(column).isNull()).alias("null_count"),
                 F.count_distinct(column).alias("distinct_values"))
        for place, (column, kind) in enumerate(table.dtypes, start=1)])
    return (table.agg(F.count(F.lit(1)).alias("row_count"), columns.alias("columns"))
            .select(F.lit(name).alias("table_name"), "row_count", F.inline("columns"))
            .select("table_name", "column_name", "position", "data_type", "row_count", "null_count", "distinct_values"))


def publish_catalog_tables(spark: SparkSession, root: str, out: str | None = None,
                           database: str | None = None) -> DataFrame:
    """Publishes the silver and gold tables by name and describes what the names hold.

    The files go to ``out`` (a new shared folder by default) and the names to
    ``database`` (by default the session's current one). A name moves to its
    new files only after all tables are written.
    """
    out = out or scratch_path(spark, "catalog")
    publish_star(spark, common.header_log(spark, root), common.item_log(spark, root), out)
    described = None
    for name in PUBLISHED_TABLES:
        table = table_of_name(spark, out, name, database)
        rows = data_dictionary(table, name)
        described = rows if described is None else described.unionByName(rows)
    return described


def billed_items(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Per invoice number: its vendor, and the item lines of one of its files.

    Re-sent copies repeat all items, so only the file whose name comes first
    counts. The vendor is null if the copies name different ones. Numbers
    without items or without an invoice give no row. On tables in buckets of
    the invoice number none of this needs a shuffle.
    """
    numbered = F.col("invoice_number") != ""
    files = items.where(numbered).groupBy("invoice_number", "file_name").agg(
        F.count(F.lit(1)).alias("line_items"), money_sum(F.col("line_total")).alias("spend"))
    first = files.groupBy("invoice_number").agg(F.min_by(F.struct("line_items", "spend"), "file_name").alias("billed"))
    vendors = invoices.where(numbered).groupBy("invoice_number").agg(
        F.when(F.min("vendor_id") == F.max("vendor_id"), F.min("vendor_id")).alias("vendor_id"))
    return first.join(vendors, "invoice_number").select("invoice_number", "vendor_id", "billed.*")


def item_spend_without_copies(spark: SparkSession, root: str, out: str | None = None, buckets: int = 32,
                              database: str | None = None) -> DataFrame:
    """What each vendor billed in item lines, with every invoice number counted once.

    Both facts are stored in buckets of the invoice number, as
    ``invoices_by_number`` and ``items_by_number``, so that this and other
    reports join them without a shuffle. The files go to ``out``, by default
    a new shared folder.
    """
    out = out or scratch_path(spark, "star-by-number")
    star = load_star(spark, root)
    invoices = bucketed_table(star.fact_invoices, out, "invoices_by_number", "invoice_number", buckets, database)
    items = bucketed_table(star.fact_line_items, out, "items_by_number", "invoice_number", buckets, database)
    spend = billed_items(invoices, items).groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("line_items").alias("line_items"), money_sum(F.col("spend")).alias("item_spend"))
    return spend.join(star.dim_vendor, "vendor_id", "left").select(
        "vendor_name", "vendor_address", "invoices", "line_items", "item_spend")


ITEM_SPEND_WITHOUT_COPIES_SQL = "with " + _FACT_CTE + "," + _SILVER_ITEMS_CTE + """,
files as (select invoice_number, file_name, count(*) as line_items, sum(line_total) as spend
          from sli where invoice_number <> '' group by all),
billed as (select * from files qualify row_number() over (partition by invoice_number order by file_name) = 1),
vendors as (select invoice_number, case when min(vendor_id) = max(vendor_id) then min(vendor_id) end as vendor_id
            from fi where invoice_number <> '' group by 1),
spend as (select vendor_id, count(*) as invoices, cast(sum(line_items) as bigint) as line_items,
            cast(sum(spend) as decimal(28,2)) as item_spend
          from billed join vendors using (invoice_number) group by 1)
select vendor_name, vendor_address, invoices, line_items, item_spend from spend left join sv using (vendor_id)"""
