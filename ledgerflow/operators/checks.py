"""Data-quality checks on the extraction log and the current state.

Each check is a grouped aggregation or a semi/anti join; per-key state is
reduced map-side by partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import utc_date, valid_date
from ..functions.text import WS


def extraction_status_counts(cur_headers: DataFrame) -> DataFrame:
    return cur_headers.groupBy("extraction_status").agg(F.count(F.lit(1)).alias("files"))


def generated_issue_count(truth: DataFrame) -> DataFrame:
    return truth.agg(F.count(F.lit(1)).alias("invoices"),
                     F.count_if(F.col("has_issue")).cast("bigint").alias("issues"),
                     F.count_if(F.col("total").isNull()).cast("bigint").alias("missing_totals"))


def duplicate_invoice_numbers(cur_headers: DataFrame) -> DataFrame:
    """Numbers (non-null, not '') on the current headers of two or more files.

    Most numbers are on one file, where the first name is the last. File names
    are only gathered for the others.
    """
    numbered = (cur_headers.where(F.col("invoice_number").isNotNull() & (F.col("invoice_number") != ""))
                .select("invoice_number", "file_name"))
    repeated = (numbered.groupBy("invoice_number").agg(F.min("file_name").alias("first"), F.max("file_name").alias("last"))
                .where(F.col("first") < F.col("last")).select("invoice_number"))
    names = F.sort_array(F.collect_set("file_name"))
    return (numbered.join(repeated, "invoice_number", "left_semi").groupBy("invoice_number").agg(names.alias("file_names"))
            .select("invoice_number", F.size("file_names").cast("bigint").alias("files"), "file_names"))


def vendor_address_conflicts(cur_headers: DataFrame) -> DataFrame:
    """Vendor names with two or more distinct addresses (null counting as one)."""
    g = cur_headers.where(F.col("vendor_name").isNotNull()).groupBy("vendor_name").agg(
        (F.count_distinct("vendor_address")
         + F.max(F.col("vendor_address").isNull().cast("int"))).alias("addresses"),
        F.count(F.lit(1)).alias("invoices"))
    return g.where(F.col("addresses") >= 2).select(
        "vendor_name", F.col("addresses").cast("bigint"), "invoices")


def repeated_extraction_rows(header_log: DataFrame) -> DataFrame:
    g = header_log.groupBy("file_name", "run_id").agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2)


def header_item_subtotal_check(cur_headers: DataFrame, run_items: DataFrame) -> DataFrame:
    per_file = run_items.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum("line_total").alias("_sum"))
    h = cur_headers.where(F.col("subtotal").isNotNull()).select("file_name", "subtotal")
    j = h.join(per_file, "file_name", "left")
    item_sum = F.coalesce(F.round(F.col("_sum"), 2), F.lit(0.0))
    return j.select(
        "file_name", "subtotal",
        F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint").alias("item_count"),
        item_sum.alias("item_sum"),
        (F.abs(F.col("subtotal") - item_sum) <= F.lit(0.005)).alias("agrees"))


def tax_consistency_check(cur_headers: DataFrame) -> DataFrame:
    """Tax against subtotal x rate (in decimals, half up to cents) and total against subtotal + tax."""
    h = cur_headers.where(F.col("subtotal").isNotNull() & F.col("tax_rate_pct").isNotNull()
                          & F.col("tax_amount").isNotNull())
    exact = F.col("subtotal").try_cast("decimal(24,8)") * F.col("tax_rate_pct").cast("decimal(10,0)")
    expected = F.round(exact / F.lit(100).cast("decimal(3,0)"), 2).cast("double")
    total_ok = F.when(F.col("total").isNotNull(),
                      F.abs(F.col("total") - (F.col("subtotal") + F.col("tax_amount"))) <= F.lit(0.005))
    return h.select("file_name", expected.alias("expected_tax"), "tax_amount",
                    (F.abs(F.col("tax_amount") - expected) <= F.lit(0.005)).alias("tax_ok"),
                    total_ok.alias("total_ok"))


def orphan_line_items(cur_headers: DataFrame, run_items: DataFrame) -> DataFrame:
    """Current items whose number is missing ('no_number') or on no current header ('no_header')."""
    num = F.col("invoice_number")
    no_number = (run_items.where(num.isNull() | (num == ""))
                 .select("file_name", "line_number", "invoice_number",
                         F.lit("no_number").alias("reason")))
    known = cur_headers.where(num.isNotNull()).select("invoice_number").distinct()
    no_header = (run_items.where(num.isNotNull() & (num != ""))
                 .join(known, "invoice_number", "left_anti")
                 .select("file_name", "line_number", "invoice_number",
                         F.lit("no_header").alias("reason")))
    return no_number.unionByName(no_header)


def late_arriving_documents(header_log: DataFrame, days: int = 45) -> DataFrame:
    """Files first extracted more than ``days`` after their (current) invoice date.

    One aggregation per file gives both the current header's date and the
    first extraction time.
    """
    order = F.struct("extracted_at", "run_id")
    g = header_log.groupBy("file_name").agg(
        F.max_by("invoice_date", order).alias("_date"),
        F.min("extracted_at").alias("first_extracted_at"))
    d = valid_date(F.col("_date"))
    late = F.datediff(utc_date(F.col("first_extracted_at")), d)
    return (g.select("file_name", d.alias("invoice_date"), "first_extracted_at", late.alias("days_late"))
            .where(F.col("invoice_date").isNotNull() & (F.col("days_late") > days)))


def extraction_run_summary(header_log: DataFrame, item_log: DataFrame) -> DataFrame:
    """Per run: rows, files, outcomes and item rows.

    Files are first reduced to one row per (run, file), so a run holding a
    large share of the log still aggregates in parallel.
    """
    per_file = header_log.groupBy("run_id", "file_name").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("extracted_at").alias("_at"),
        F.max("extraction_status").alias("_st"))
    runs = per_file.groupBy("run_id").agg(
        F.max("_at").alias("extracted_at"),
        F.sum("_rows").cast("bigint").alias("header_rows"),
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("_st") == "SUCCESS").cast("bigint").alias("succeeded"),
        F.count_if(F.col("_st") == "PARTIAL").cast("bigint").alias("partial"),
        F.count_if(F.col("_st") == "FAILED").cast("bigint").alias("failed"))
    items = item_log.groupBy("run_id").agg(F.count(F.lit(1)).alias("item_rows"))
    return (runs.join(items, "run_id", "left")
            .select("run_id", "extracted_at", "header_rows", "files", "succeeded", "partial", "failed",
                    F.coalesce(F.col("item_rows"), F.lit(0)).cast("bigint").alias("item_rows")))


def status_changes_between_runs(header_log: DataFrame) -> DataFrame:
    order = F.struct("extracted_at", "run_id")
    val = F.struct(F.col("extraction_status").alias("st"), F.col("total").alias("total"))
    g = header_log.groupBy("file_name").agg(
        F.min_by(val, order).alias("_first"), F.max_by(val, order).alias("_last"),
        F.count_distinct("run_id").alias("runs"))
    changed = (~F.col("_first.st").eqNullSafe(F.col("_last.st"))) | (
        ~F.col("_first.total").eqNullSafe(F.col("_last.total")))
    return (g.where((F.col("runs") >= 2) & changed)
            .select("file_name", F.col("_first.st").alias("first_status"),
                    F.col("_last.st").alias("latest_status"), "runs"))


def normalize_name(name) -> F.Column:
    """Lower-cased, trimmed, runs of white space collapsed to one space; accents kept."""
    collapsed = F.regexp_replace(F.lower(name), f"{WS}+", " ")
    return F.regexp_replace(collapsed, r"^ | \z", "")


def vendor_name_variants(cur_headers: DataFrame) -> DataFrame:
    g = (cur_headers.where(F.col("vendor_name").isNotNull())
         .groupBy(normalize_name(F.col("vendor_name")).alias("normalized_name"))
         .agg(F.count_distinct("vendor_name").alias("variants"), F.count(F.lit(1)).alias("invoices")))
    return g.where(F.col("variants") >= 2)
