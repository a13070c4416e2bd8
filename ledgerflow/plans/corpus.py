"""A corpus of invoice PDFs with known truth, and what extraction makes of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import pdf
from ..operators import extract as X
from ..operators import generate as G
from ..operators.render import invoice_lines, write_documents
from ..session import scratch_path
from ..sources.tables import read_input, read_table, write_table

TRUTH_TABLE = "generated_invoices"


def generate_invoice_corpus(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Draws an invoice PDF for each truth row, extracts it again and compares both.

    Writes under ``out`` (a new shared folder by default): the PDFs as single
    files in ``documents``, and the invoices with their documents as a table
    that replaces the earlier one. Extraction reads that table, row by row,
    so nothing is shuffled.
    """
    out = out or scratch_path(spark, "corpus")
    invoices = G.generate_invoices(read_input(spark, root, "invoice_truth"))
    drawn = invoices.withColumn("content", pdf.render_pdf(invoice_lines(F.col("items")))["content"])
    write_table(drawn, out, TRUTH_TABLE)
    stored = read_table(spark, out, TRUTH_TABLE)
    write_documents(stored, f"{out}/documents")
    lines = stored.select(F.struct(*G.TEXT_FIELDS, *G.AMOUNT_FIELDS, "num_line_items").alias("truth"),
                          pdf.document_lines(F.col("content")).alias("lines"))
    read = X.parse_lines(lines).withColumn("items_found", F.size("items").cast("bigint"))
    extracted = F.struct(*G.TEXT_FIELDS, *G.AMOUNT_FIELDS)
    return read.select(F.col("truth.invoice_number").alias("invoice_number"), "extraction_status",
                       F.col("total").alias("extracted_total"), "items_found",
                       G.lost_fields(F.col("truth"), extracted, F.col("items_found")).alias("lost_fields"))


# A page holds 51 lines: 13 above the items and five below, of which the total comes last.
GENERATE_INVOICE_CORPUS_SQL = """
select invoice_number,
  case when total is null and num_line_items <= 33 then 'PARTIAL' else 'SUCCESS' end as extraction_status,
  case when num_line_items <= 33 then total end as extracted_total,
  least(num_line_items, 38)::bigint as items_found,
  list_filter([
    case when currency <> trim(currency) then 'currency' end,
    case when customer_name <> trim(customer_name) then 'customer_name' end,
    case when invoice_date <> trim(invoice_date) then 'invoice_date' end,
    case when invoice_number <> trim(invoice_number) then 'invoice_number' end,
    case when num_line_items > 38 then 'num_line_items' end,
    case when num_line_items > 36 then 'subtotal' end,
    case when num_line_items > 34 then 'tax_amount' end,
    case when num_line_items > 33 and total is not null then 'total' end,
    case when vendor_name <> trim(vendor_name) then 'vendor_name' end], lambda f: f is not null) as lost_fields
from invoice_truth"""
