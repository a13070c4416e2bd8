"""Extracted invoices against the invoices that were issued: what spend is missing, and which fields can be repaired."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import MONEY_SUM, to_money, valid_date
from ..operators import extract as X
from ..session import scratch_path
from ..sources.tables import read_input, read_table, write_table
from . import common
from .documents import extracted_headers_from_files, landed_files


def issued_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoices as issued, with their ``worth``: subtotal and tax."""
    worth = to_money(F.col("subtotal")) + to_money(F.col("tax_amount"))
    return read_input(spark, root, "invoice_truth").withColumn("worth", worth.cast(MONEY_SUM))


# ---- spend ---------------------------------------------------------------------

GAP_PARTS = ("issued_spend", "lost", "repeated", "unread", "misread", "unknown")


def month_of(date: Column) -> Column:
    return F.trunc(valid_date(date), "month")


def spend_gap(headers: DataFrame, issued: DataFrame) -> DataFrame:
    """Per month, the steps that lead from issued to extracted spend.

    Headers are summed by invoice number and month first, so a number on very
    many files meets its invoice as a few rows. They are stored, since both
    the known and the unknown numbers are looked up.
    """
    headers = common.stored(
        headers.groupBy("invoice_number", month_of(F.col("invoice_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("headers"), F.count("total").alias("readable"),
             F.sum(to_money(F.col("total"))).alias("totals")), "header_totals")
    found = headers.groupBy("invoice_number").agg(*[F.sum(c).alias(c) for c in ("headers", "readable", "totals")])
    count, readable = (F.coalesce(c, F.lit(0)) for c in ("headers", "readable"))
    worth, totals = F.col("worth"), F.coalesce("totals", F.lit(0))
    known = issued.join(found, "invoice_number", "left").select(
        month_of(F.col("invoice_date")).alias("month"), worth.alias("issued_spend"),
        F.when(count == 0, -worth).alias("lost"), F.when(count > 1, worth * (count - 1)).alias("repeated"),
        (worth * (readable - count)).alias("unread"), (totals - worth * readable).alias("misread"),
        F.lit(None).cast(MONEY_SUM).alias("unknown"), totals.alias("extracted_spend"))
    unknown = headers.join(issued, "invoice_number", "left_anti").select(
        "month", F.col("totals").alias("unknown"), F.col("totals").alias("extracted_spend"))
    return known.unionByName(unknown, allowMissingColumns=True).groupBy("month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c) for c in (*GAP_PARTS, "extracted_spend")])


def explain_spend_gap(spark: SparkSession, root: str) -> DataFrame:
    """Why spend read from the documents differs from what was issued, month by month.

    Issued spend, less invoices that no document shows (``lost``), plus those
    shown again (``repeated``), less totals that can't be read (``unread``),
    plus errors of the others (``misread``) and documents of no issued invoice
    (``unknown``), gives the extracted spend.
    """
    return spend_gap(extracted_headers_from_files(spark, root), issued_invoices(spark, root))


# ---- repairs -------------------------------------------------------------------

#: Of these, two must agree besides the subtotal for a document to show an invoice.
CONTENT = ("invoice_date", "vendor_name", "customer_name")


def content_keys(*keep: str) -> list[Column]:
    """One row for each pair of ``CONTENT``: the subtotal and both values, as columns to join on; nulls stay null."""
    pairs = F.array(*[F.struct(F.lit(f"{a} {b}").alias("compared"), to_money(F.col("subtotal")).alias("amount"),
                               F.col(a).alias("first"), F.col(b).alias("second")) for a, b in combinations(CONTENT, 2)])
    return [*map(F.col, keep), F.inline(pairs)]


def find_invoices(headers: DataFrame, issued: DataFrame) -> DataFrame:
    """Headers with ``matched_by`` and the number and worth of the issued invoice that they show.

    Invoices that agree in the same values are reduced to the first and the
    last before they meet a header, so common values never multiply rows. A
    header shows one invoice if all that it meets are the same.
    """
    invoice = F.struct(F.col("invoice_number").alias("number"), "worth")
    by_number = issued.where(F.col("invoice_number") != "").select("invoice_number", invoice.alias("numbered"))
    headers = headers.join(by_number, "invoice_number", "left")

    key = ["compared", "amount", "first", "second"]
    alike = (issued.withColumn("invoice", invoice).select(content_keys("invoice")).dropna(subset=key)
             .groupBy(*key).agg(F.min("invoice").alias("least"), F.max("invoice").alias("most")))
    shown = (headers.where(F.col("numbered").isNull()).select(content_keys("path")).dropna(subset=key)
             .join(alike, key).groupBy("path").agg(F.min("least").alias("least"), F.max("most").alias("most"))
             .where(F.col("least.number") == F.col("most.number")).select("path", F.col("least").alias("alike")))
    found = F.coalesce("numbered", "alike")
    return headers.join(shown, "path", "left").select(
        *[c for c in headers.columns if c != "numbered"],
        F.when(F.col("numbered").isNotNull(), "number").when(F.col("alike").isNotNull(), "content").alias("matched_by"),
        found["number"].alias("issued_number"), found["worth"].alias("worth"))


def repair_headers(headers: DataFrame, issued: DataFrame) -> DataFrame:
    """All headers with missing totals and unknown numbers taken from the invoices they show.

    ``read_number`` and ``read_total`` keep what the document gave,
    ``matched_by`` says how its invoice was found (null: not at all). A
    number that belongs to no issued invoice stays if no invoice was found.
    """
    found = find_invoices(headers, issued)
    repaired = {"invoice_number": F.coalesce("issued_number", "invoice_number"),
                "total": F.coalesce(to_money(F.col("total")).cast(MONEY_SUM), "worth")}
    return found.select(*[repaired.get(c, F.col(c)).alias(c) for c in headers.columns],
                        F.col("invoice_number").alias("read_number"), F.col("total").alias("read_total"),
                        "matched_by", "issued_number")


def repair_defective_invoices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the extracted headers with repairs applied; returns those that lacked a total or a known number.

    The table ``repaired_headers`` goes to ``out``, by default a new shared folder.
    """
    out = out or scratch_path(spark, "repairs")
    parsed = X.parsed_current_documents(landed_files(spark, root), items=False)
    headers = common.stored(parsed.select("path", "file_name", *X.HEADER_COLUMNS), "read_headers")
    write_table(repair_headers(headers, issued_invoices(spark, root)), out, "repaired_headers")
    defective = F.col("read_total").isNull() | ~F.col("matched_by").eqNullSafe("number")
    return read_table(spark, out, "repaired_headers").where(defective).select(
        "path", F.col("read_number").alias("invoice_number"), "matched_by",
        F.col("issued_number").alias("repaired_number"), F.col("total").alias("repaired_total"))
