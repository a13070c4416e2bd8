"""Gold layer: the star schema the reports read.

  gold_dim_date        calendar from the first to the last valid invoice date
  gold_dim_vendor      silver vendors unchanged
  gold_dim_customer    silver customers unchanged
  gold_fact_invoices   silver invoices keyed by date, vendor and customer, with quality status
  gold_fact_line_items silver items without the processing time
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .current import CLEAN, HAS_ISSUES

FACT_INVOICE_COLUMNS = [
    "invoice_number", "date_key", "vendor_id", "customer_id", "subtotal", "tax_amount",
    "total_amount", "currency", "extraction_confidence", "extraction_status",
    "is_total_missing", "is_extraction_failed", "data_quality_status",
]
FACT_LINE_COLUMNS = [
    "file_name", "invoice_number", "line_number", "description", "quantity", "unit_price",
    "line_total", "has_calculation_mismatch",
]


def data_quality_status(df: DataFrame) -> DataFrame:
    """'Has Issues' if the total is missing or extraction failed, else 'Clean'."""
    flag = F.col("is_total_missing") | F.col("is_extraction_failed")
    return df.withColumn("data_quality_status",
                         F.when(flag, F.lit(HAS_ISSUES)).otherwise(F.lit(CLEAN)))


def gold_fact_invoices(silver_invoices: DataFrame) -> DataFrame:
    return data_quality_status(silver_invoices.withColumnRenamed("invoice_date", "date_key")) \
        .select(*FACT_INVOICE_COLUMNS)


def gold_fact_line_items(silver_items: DataFrame) -> DataFrame:
    return silver_items.select(*FACT_LINE_COLUMNS)


def gold_dim_vendor(silver_vendors: DataFrame) -> DataFrame:
    return silver_vendors.select("vendor_name", "vendor_address", "vendor_id")


def gold_dim_customer(silver_customers: DataFrame) -> DataFrame:
    return silver_customers.select("customer_name", "customer_address", "customer_id")
