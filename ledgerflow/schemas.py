"""Declared schemas of the input tables (all columns nullable)."""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


INVOICE_FILES = _schema(
    ("path", StringType()), ("modified_at", TimestampType()), ("size", LongType()), ("content", BinaryType()))

INVOICE_TRUTH = _schema(
    ("invoice_number", StringType()), ("invoice_date", StringType()), ("vendor_name", StringType()),
    ("customer_name", StringType()), ("num_line_items", IntegerType()), ("subtotal", DoubleType()),
    ("tax_amount", DoubleType()), ("total", DoubleType()), ("currency", StringType()),
    ("has_issue", BooleanType()))

EXTRACTED_HEADERS = _schema(
    ("file_name", StringType()), ("invoice_number", StringType()), ("invoice_date", StringType()),
    ("currency", StringType()), ("vendor_name", StringType()), ("vendor_address", StringType()),
    ("customer_name", StringType()), ("customer_address", StringType()), ("subtotal", DoubleType()),
    ("tax_rate_pct", IntegerType()), ("tax_amount", DoubleType()), ("total", DoubleType()),
    ("extraction_status", StringType()), ("extraction_confidence", DoubleType()),
    ("extracted_at", TimestampType()), ("run_id", LongType()))

EXTRACTED_ITEMS = _schema(
    ("file_name", StringType()), ("invoice_number", StringType()), ("description", StringType()),
    ("quantity", DoubleType()), ("unit_price", DoubleType()), ("line_total", DoubleType()),
    ("line_number", LongType()), ("extracted_at", TimestampType()), ("run_id", LongType()))

INPUT_SCHEMAS = {
    "invoice_files": INVOICE_FILES,
    "invoice_truth": INVOICE_TRUTH,
    "extracted_headers": EXTRACTED_HEADERS,
    "extracted_items": EXTRACTED_ITEMS,
}

# The raw header table an extraction run writes (the log's columns without run_id).
BRONZE_EXTRACTED_INVOICES = StructType(
    [f for f in EXTRACTED_HEADERS.fields if f.name != "run_id"])

# The same with the file version that was read, as both kinds of extraction run store it.
BRONZE_RUN = StructType([*BRONZE_EXTRACTED_INVOICES.fields, StructField("path", StringType()),
                         StructField("modified_at", TimestampType())])
