"""Laying out invoice records as document text and one-page PDF files.

The layout is one labelled line per field, a marked item section and the
amounts block; see ``invoice_lines``. Rendering to PDF is a column
expression (``functions.pdf.render_pdf``), so both steps run in the tasks
that hold the rows.
"""

from __future__ import annotations

import os
import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import pdf
from ..functions.money import MONEY


def money_text(x: Column) -> Column:
    """Exactly two decimals, no separators, '-' when negative; '' when null."""
    as_dec = x.try_cast(MONEY).cast("string")
    return F.when(x.isNull(), F.lit("")).otherwise(F.coalesce(as_dec, F.format_string("%.2f", x)))


def quantity_text(q: Column) -> Column:
    """Whole quantities without decimals, others as their shortest exact decimal."""
    whole = (q == F.floor(q)) & (F.abs(q) < F.lit(1e15))
    frac = F.regexp_replace(F.regexp_replace(q.try_cast("decimal(38,16)").cast("string"), "0+$", ""),
                            r"\.$", "")
    return F.coalesce(F.when(whole, q.cast("bigint").cast("string")).otherwise(frac),
                      q.cast("string"), F.lit(""))


def _t(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def item_text(it: Column) -> Column:
    return F.concat(
        F.coalesce(it["description"], F.lit("")),
        F.lit(" | Qty: "), quantity_text(it["quantity"]),
        F.lit(" | Unit Price: "), money_text(it["unit_price"]),
        F.lit(" | Total: "), money_text(it["line_total"]),
    )


def invoice_lines(items: Column) -> Column:
    """array<string> of the document for the header columns in scope and ``items``
    (an array of item structs in line order)."""
    head = F.array(
        F.lit("INVOICE"), F.lit(""),
        F.concat(F.lit("Invoice Number: "), _t("invoice_number")),
        F.concat(F.lit("Invoice Date: "), _t("invoice_date")),
        F.concat(F.lit("Currency: "), _t("currency")),
        F.lit(""),
        F.concat(F.lit("Vendor: "), _t("vendor_name")),
        F.concat(F.lit("Vendor Address: "), _t("vendor_address")),
        F.lit(""),
        F.concat(F.lit("Customer: "), _t("customer_name")),
        F.concat(F.lit("Customer Address: "), _t("customer_address")),
        F.lit(""),
        F.lit("--- Line Items ---"),
    )
    tail = F.array(
        F.lit(""),
        F.concat(F.lit("Subtotal: "), money_text(F.col("subtotal"))),
        F.concat(F.lit("Tax Rate: "), F.coalesce(F.col("tax_rate_pct").cast("string"), F.lit("")), F.lit("%")),
        F.concat(F.lit("Tax Amount: "), money_text(F.col("tax_amount"))),
        F.concat(F.lit("Total Amount: "),
                 F.when(F.col("total").isNull(), F.lit("MISSING")).otherwise(money_text(F.col("total")))),
    )
    body = F.coalesce(F.transform(items, item_text), F.array().cast("array<string>"))
    return F.concat(head, body, tail)


def render_invoice_text(cur_headers: DataFrame, run_items: DataFrame) -> DataFrame:
    """One row per current header: (file_name, lines).

    A file's items are gathered into one array (a document's own lines,
    bounded by the document) and joined on file_name, the key both sides
    are already partitioned by.
    """
    per_file = (run_items.groupBy("file_name")
                .agg(F.sort_array(F.collect_list(F.struct(
                    "line_number", "description", "quantity", "unit_price", "line_total"))).alias("items")))
    j = cur_headers.join(per_file, "file_name", "left")
    return j.select("file_name", invoice_lines(F.col("items")).alias("lines"))


def render_invoice_documents(texts: DataFrame) -> DataFrame:
    """(file_name, lines) to (file_name, content, truncated)."""
    r = pdf.render_pdf(F.col("lines"))
    return texts.select("file_name", r["content"].alias("content"), r["truncated"].alias("truncated"))


def write_documents(documents: DataFrame, folder: str) -> None:
    """Writes one file per row, named ``file_name``, replacing files of the same name.

    The tasks write the files themselves, as Spark has no writer of single
    binary files. ``folder`` is a path or URI that all executors share, of
    any file system that Arrow knows. Each file is written to a folder that
    its task made and then moved, so a reader never sees half a file and a
    repeated task simply writes it again. Tasks that create their files in
    one folder would wait for each other.
    """

    def write_partition(rows):
        system, path = FileSystem.from_uri(folder)
        own = f"{path}/_unfinished-{uuid.uuid4().hex}"
        system.create_dir(own)
        for row in rows:
            name = os.path.basename(row["file_name"])
            with system.open_output_stream(f"{own}/{name}") as file:
                file.write(row["content"])
            system.move(f"{own}/{name}", f"{path}/{name}")
        system.delete_dir(own)

    documents.select("file_name", "content").foreachPartition(write_partition)
