"""Jobs over the landed invoice files: listing, text, parsed fields and items.

Parsing runs in the scan tasks (see ``operators.extract``); only parsed rows
are shuffled when the current version of each path is chosen. The document
bytes are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import current as C
from ..operators import extract as X
from ..operators import render as R
from ..session import scratch_path
from ..sources import landing
from ..sources.tables import read_input
from . import common


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file version written to the landing folder."""
    return read_input(spark, root, "invoice_files")


def scan_invoice_files(spark: SparkSession, root: str) -> DataFrame:
    """Current version of each '.pdf' path with file name, time and size."""
    return landing.scan_invoice_files(landed_files(spark, root))


SCAN_INVOICE_FILES_SQL = """
select path, regexp_extract(path, '([^/]*)$', 1) as file_name, modified_at, size from (
  select *, row_number() over (partition by path order by modified_at desc) as rn
  from invoice_files where suffix(path, '.pdf')) where rn = 1"""


def extract_document_text(spark: SparkSession, root: str) -> DataFrame:
    """Shown text of each current '.pdf' file, lines joined with LF ('' when none).

    A blank line is drawn as an empty string, which shows nothing and gives no line.
    """
    lines = X.current_versions(X.with_lines(landed_files(spark, root)))
    return lines.select("path", "file_name", F.array_join("lines", "\n").alias("text"))


def parse_header_fields(spark: SparkSession, root: str) -> DataFrame:
    """The seven labelled text fields of each current invoice document."""
    parsed = X.parsed_current_documents(landed_files(spark, root), items=False)
    return parsed.select("path", "file_name", *X.HEADER_TEXT_COLUMNS)


def parse_invoice_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Subtotal, tax rate, tax amount, total and extraction status of each current document."""
    parsed = X.parsed_current_documents(landed_files(spark, root), items=False)
    return parsed.select("path", *X.HEADER_AMOUNT_COLUMNS, *X.STATUS_COLUMNS)


def parse_invoice_line_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per accepted item of each current file, numbered within the file."""
    parsed = X.parsed_current_documents(landed_files(spark, root), items=True)
    return X.explode_items(parsed, ["path", "file_name"])


def extract_headers_and_items(files: DataFrame, at=None) -> tuple[DataFrame, DataFrame]:
    """Raw extraction tables from landed files: one header per current file, its items.

    Both outputs come from the same parsed rows; a caller writing both
    should persist ``parsed`` (see ``plans.publish``).
    """
    parsed = X.stamp_extraction(X.parsed_current_documents(files, items=True), at)
    headers = parsed.select("file_name", *X.HEADER_COLUMNS, "extracted_at")
    items = X.explode_items(parsed, ["file_name", "extracted_at"]).select(
        "file_name", *X.ITEM_COLUMNS, "extracted_at")
    return headers, items


def extracted_headers_from_files(spark: SparkSession, root: str) -> DataFrame:
    """One extracted header per current landed PDF, as an extraction run produces it."""
    return extract_headers_and_items(landed_files(spark, root))[0]


def quarantine_unreadable_files(spark: SparkSession, root: str) -> DataFrame:
    """Lists every landed file version that extraction does not or cannot read, with the reason, and stores the list."""
    return common.stored(quarantine(landed_files(spark, root)), "quarantined_files")


def quarantine(files: DataFrame, textless: DataFrame | None = None) -> DataFrame:
    """File versions set aside, with the first reason that applies:
    not_pdf, superseded, empty, no_text.

    ``textless`` lists the (path, modified_at) of current versions that an
    extraction found to show no text; without it the documents are read here.
    """
    is_pdf = landing.is_pdf_path(F.col("path"))
    slim = files.select("path", "modified_at", "size", is_pdf.alias("is_pdf"))
    if textless is None:
        slim = files.select("path", "modified_at", "size", is_pdf.alias("is_pdf"),
                            F.when(is_pdf & (F.col("size") > 0), F.size(X.pdf.shown_strings(F.col("content"))))
                            .otherwise(F.lit(0)).alias("shown"))
    versions = slim.dropDuplicates(["path", "modified_at"])
    if textless is not None:
        found = textless.distinct().withColumn("shown", F.lit(0))
        versions = versions.join(found, ["path", "modified_at"], "left")
    latest = F.max("modified_at").over(Window.partitionBy("path"))
    v = versions.withColumn("_latest", latest)
    reason = (F.when(~F.col("is_pdf"), F.lit("not_pdf"))
              .when(F.col("modified_at") < F.col("_latest"), F.lit("superseded"))
              .when(F.col("size") == 0, F.lit("empty"))
              .when(F.col("shown") == 0, F.lit("no_text")))
    return v.select("path", "modified_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def utc_timestamp(mark) -> "F.Column":
    """A timestamp literal; text without a zone is read as UTC, whatever the session zone."""
    if isinstance(mark, str):
        has_zone = mark.endswith("Z") or "+" in mark[10:] or mark[10:].count("-") > 0
        return F.lit(mark if has_zone else mark + "+00:00").cast("timestamp")
    return F.lit(mark).cast("timestamp")


def incremental_new_versions(files: DataFrame, mark) -> DataFrame:
    """Distinct '.pdf' file versions landed after ``mark``, parsed."""
    new = files.where((F.col("modified_at") > utc_timestamp(mark))
                      & landing.is_pdf_path(F.col("path")))
    return X.distinct_versions(X.parse_lines(X.with_lines(new), items=True))


def render_invoice_text(spark: SparkSession, root: str) -> DataFrame:
    """Each current extracted invoice laid out as document lines."""
    cur = common.current_headers(spark, root)
    return R.render_invoice_text(cur, C.items_of_run(common.item_log(spark, root), cur))


def render_invoice_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes each current extracted invoice as a one-page PDF file; returns (file_name, content, truncated).

    The files go to ``out``, by default a new folder under the shared scratch folder.
    The documents are rendered once and stored; the files and the result come from there.
    """
    documents = common.stored(R.render_invoice_documents(render_invoice_text(spark, root)), "rendered_documents")
    R.write_documents(documents, out or scratch_path(spark, "documents"))
    return documents


def reconcile_extraction_with_truth(spark: SparkSession, root: str) -> DataFrame:
    """Round trip: each generated invoice against the headers extracted from its files."""
    headers = extracted_headers_from_files(spark, root)
    truth = read_input(spark, root, "invoice_truth")
    h = headers.where(F.col("invoice_number").isNotNull()).select(
        "invoice_number", F.col("extraction_status").alias("_st"),
        F.col("total").alias("_total"), F.col("vendor_name").alias("_vendor"))
    j = truth.select("invoice_number", "has_issue", "total", "vendor_name").join(h, "invoice_number", "left")
    matched = F.col("_st").isNotNull()
    total_ok = (F.col("_total").isNull() & F.col("total").isNull()) | (
        F.abs(F.col("_total") - F.col("total")) <= F.lit(0.005))
    agg = j.groupBy("invoice_number", "has_issue").agg(
        F.count_if(matched).alias("matched_files"),
        F.max(F.when(matched, F.col("_st") == "PARTIAL")).alias("any_partial"),
        F.min(F.when(matched, F.coalesce(total_ok, F.lit(False)))).alias("total_agrees"),
        F.min(F.when(matched, F.coalesce(F.col("_vendor") == F.col("vendor_name"), F.lit(False))))
        .alias("vendor_agrees"),
    )
    return agg.select("invoice_number", "has_issue", F.col("matched_files").cast("bigint"),
                      "any_partial", "total_agrees", "vendor_agrees")
