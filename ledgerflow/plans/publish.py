"""Publishing jobs: raw extraction tables, silver tables and the gold star.

Every table is written in full (overwrite), so a rerun adds no rows. Jobs
take an output root; when none is given they write under a fresh folder in
the session's shared checkpoint directory. After writing, a job reads its
tables back, so what it returns is what was stored and later steps start
from stored data instead of recomputing the lineage.
"""

from __future__ import annotations

import datetime as dt
import logging
import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import checks as K
from ..operators import current as C
from ..operators import extract as X
from ..operators import measures as M
from ..operators import silver as S
from ..session import scratch_path
from ..schemas import BRONZE_EXTRACTED_INVOICES, BRONZE_RUN
from ..sources.tables import INPUT_TABLES, apply_schema, read_input, read_table, write_table, write_tables
from . import common
from .documents import quarantine
from .star import _FACT_CTE, _SILVER_INVOICES_CTE
from .star import AUDIT_CTE as _AUDIT_CTE
from .star import build_star, load_silver

log = logging.getLogger(__name__)

BRONZE_HEADERS, BRONZE_ITEMS = "bronze_extracted_invoices", "bronze_extracted_line_items"
SILVER_TABLES = ("silver_vendors", "silver_customers", "silver_invoices", "silver_line_items")
GOLD_TABLES = ("gold_dim_date", "gold_dim_vendor", "gold_dim_customer", "gold_fact_invoices",
               "gold_fact_line_items")


class DuplicateInvoiceNumbers(RuntimeError):
    """Raised before publishing gold when an invoice number is on several current files."""


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out if out else scratch_path(spark, name)


def extract_to_tables(spark: SparkSession, files: DataFrame, out: str, at: dt.datetime | None = None,
                      fmt: str = "parquet", counts: dict | None = None,
                      textless: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parses the current '.pdf' files once and writes the header and item tables.

    ``textless`` names a table for the versions that show no text, if wanted.
    The parsed rows are persisted (memory and disk) for the writes; a
    lost executor's blocks are recomputed from the scan. ``extracted_at`` is
    the run's start, one value for both tables.
    """
    written = _write_run(X.parsed_current_documents(files, items=True), out, "full", at, fmt, textless)
    if counts is not None:
        counts.update(written)
    return (read_table(spark, out, f"{BRONZE_HEADERS}/run=full", fmt).select(BRONZE_EXTRACTED_INVOICES.names),
            read_table(spark, out, f"{BRONZE_ITEMS}/run=full", fmt))


def _write_run(parsed: DataFrame, out: str, run: str, at: dt.datetime | None = None,
               fmt: str = "parquet", textless: str | None = None) -> dict[str, int]:
    """Writes one extraction run to the raw tables and returns the rows of each.

    Every run, full or incremental, is a ``run=`` partition of both tables. A
    run that is repeated replaces its partition.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    parsed = parsed.withColumn("shows_text", F.size("lines") > 0).drop("lines")
    parsed = X.stamp_extraction(parsed, at).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stamped = apply_schema(parsed.select("file_name", *X.HEADER_COLUMNS, "extracted_at", "path", "modified_at"),
                               BRONZE_RUN)
        items = X.explode_items(parsed, ["path", "modified_at", "file_name", "extracted_at"]).select(
            "path", "modified_at", "file_name", *X.ITEM_COLUMNS, "extracted_at")
        written = write_tables({f"{BRONZE_HEADERS}/run={run}": stamped, f"{BRONZE_ITEMS}/run={run}": items}, out, fmt)
        if textless:
            write_table(parsed.where(~F.col("shows_text")).select("path", "modified_at"), out, textless, fmt)
    finally:
        parsed.unpersist()
    return {name.partition("/")[0]: rows for name, rows in written.items()}


def extract_invoice_documents(spark: SparkSession, root: str, out: str | None = None,
                              at: dt.datetime | None = None) -> DataFrame:
    """Extraction run over the landed files: writes both raw tables, returns the headers.

    Files it does not or cannot read are written to ``quarantined_files``
    with the reason, and files per extraction status are logged as the
    run's report. Which files show no text is known from the extraction, so
    the documents are read once.
    """
    out = _out(spark, out, "extraction")
    files = read_input(spark, root, "invoice_files")
    headers, _ = extract_to_tables(spark, files, out, at, textless="textless_files")
    write_table(quarantine(files, read_table(spark, out, "textless_files")), out, "quarantined_files")
    for row in K.extraction_status_counts(headers).collect():
        log.info("extraction status %s: %d files", row["extraction_status"], row["files"])
    return headers


def write_current_state(spark: SparkSession, header_log: DataFrame, item_log: DataFrame, out: str,
                        fmt: str = "parquet", counts: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Writes the current header per file and its items once; every silver table starts from them."""
    written = write_tables({"current_headers": C.current_headers(header_log),
                            "current_items": C.latest_items(item_log)}, out, fmt)
    if counts is not None:
        counts.update(written)
    return read_table(spark, out, "current_headers", fmt), read_table(spark, out, "current_items", fmt)


def write_silver(spark: SparkSession, header_log: DataFrame, item_log: DataFrame, out: str,
                 match: str = "name", fmt: str = "parquet", counts: dict | None = None) -> dict[str, DataFrame]:
    """Silver tables from the extraction log, via the stored current state, so the
    log is shuffled once rather than once per silver table."""
    cur, cur_items = write_current_state(spark, header_log, item_log, out, fmt, counts)
    return write_silver_of(spark, cur, cur_items, out, match, fmt, counts)


def write_silver_of(spark: SparkSession, cur: DataFrame, cur_items: DataFrame, out: str,
                    match: str = "name", fmt: str = "parquet", counts: dict | None = None) -> dict[str, DataFrame]:
    """Silver tables from an already selected current state; invoices get their party keys from the stored parties."""
    written = write_tables({"silver_vendors": S.silver_vendors(cur), "silver_customers": S.silver_customers(cur),
                            "silver_line_items": S.silver_line_items(cur_items)}, out, fmt)
    vendors, customers = (S.lookup_table(read_table(spark, out, f"silver_{role}s", fmt), role) for role in ("vendor", "customer"))
    written |= write_tables({"silver_invoices": S.silver_invoices(cur, vendors, customers, match)}, out, fmt)
    if counts is not None:
        counts.update(written)
    return {name: read_table(spark, out, name, fmt) for name in SILVER_TABLES}


def publish_silver_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the four silver tables from the current extraction; returns silver invoices."""
    out = _out(spark, out, "silver")
    tables = write_silver(spark, common.header_log(spark, root), common.item_log(spark, root), out)
    return tables["silver_invoices"]


def write_gold(spark: SparkSession, silver: dict[str, DataFrame], out: str,
               duplicates: DataFrame | None = None, on_duplicates: str = "stop",
               fmt: str = "parquet", counts: dict | None = None) -> dict[str, DataFrame]:
    """Writes the gold star from stored silver tables.

    ``duplicates`` lists invoice numbers carried by several current files
    (they would double count spend through the item relationship). With
    ``on_duplicates="stop"`` publishing stops with ``DuplicateInvoiceNumbers``
    when there are any; with ``"report"`` they are written to
    ``gold_duplicate_invoice_numbers`` and publishing goes on. Afterwards
    every fact key is checked against its dimension.
    """
    from .star import Silver
    if duplicates is not None and duplicates.limit(1).count() > 0:
        if on_duplicates == "stop":
            raise DuplicateInvoiceNumbers("invoice numbers carried by more than one file")
        write_table(duplicates, out, "gold_duplicate_invoice_numbers", fmt)
    s = Silver(silver["silver_vendors"], silver["silver_customers"], silver["silver_invoices"],
               silver["silver_line_items"])
    star = build_star(s)
    frames = {"gold_dim_date": star.dim_date, "gold_dim_vendor": star.dim_vendor,
              "gold_dim_customer": star.dim_customer, "gold_fact_invoices": star.fact_invoices,
              "gold_fact_line_items": star.fact_line_items}
    written = write_tables(frames, out, fmt)
    if counts is not None:
        counts.update(written)
    stored = {name: read_table(spark, out, name, fmt) for name in frames}
    _check_keys(stored)
    return stored


def _check_keys(g: dict[str, DataFrame]) -> None:
    """Every non-null fact key must be found in its dimension (one job for all three)."""
    fact = g["gold_fact_invoices"]
    lost = [
        fact.where(F.col(key).isNotNull()).join(g[dim], key, "left_anti").select(F.lit(key).alias("key"))
        for key, dim in (("vendor_id", "gold_dim_vendor"), ("customer_id", "gold_dim_customer"),
                         ("date_key", "gold_dim_date"))
    ]
    if lost[0].unionByName(lost[1]).unionByName(lost[2]).limit(1).count():
        raise RuntimeError("gold fact keys missing from their dimensions")


def publish_gold_star(spark: SparkSession, root: str, out: str | None = None,
                      on_duplicates: str = "report") -> DataFrame:
    """Writes silver and gold from the current extraction; returns the invoice fact.

    Logs invoices per data quality status.
    """
    out = _out(spark, out, "star")
    gold = publish_star(spark, common.header_log(spark, root), common.item_log(spark, root), out, on_duplicates)
    for row in M.quality_status_counts(gold["gold_fact_invoices"]).collect():
        log.info("data quality %s: %d invoices", row["data_quality_status"], row["invoices"])
    return gold["gold_fact_invoices"]


def publish_star(spark: SparkSession, header_log: DataFrame, item_log: DataFrame, out: str,
                 on_duplicates: str = "report") -> dict[str, DataFrame]:
    """Writes the current state, silver and gold of an extraction log; returns the gold tables."""
    silver = write_silver(spark, header_log, item_log, out)
    dups = K.duplicate_invoice_numbers(read_table(spark, out, "current_headers"))
    return write_gold(spark, silver, out, dups, on_duplicates)


def documents_to_gold_star(spark: SparkSession, root: str, out: str | None = None,
                           on_duplicates: str = "report") -> DataFrame:
    """Whole chain: landed PDFs, raw extraction tables, silver, gold.

    Returns the row count of every table written.
    """
    out = _out(spark, out, "chain")
    at = dt.datetime.now(dt.timezone.utc)
    counts: dict[str, int] = {}
    headers, items = extract_to_tables(spark, read_input(spark, root, "invoice_files"), out, at,
                                       counts=counts)
    # One extraction run: give it a run id so the log-based silver step applies.
    header_log = headers.withColumn("run_id", F.lit(1).cast("bigint"))
    item_log = items.withColumn("run_id", F.lit(1).cast("bigint"))
    silver = write_silver(spark, header_log, item_log, out, counts=counts)
    write_gold(spark, silver, out, K.duplicate_invoice_numbers(headers), on_duplicates, counts=counts)
    return spark.createDataFrame(sorted(counts.items()), "table_name string, row_count bigint")


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each input table and of each silver and gold table built from them."""
    inputs = {name: read_input(spark, root, name) for name in INPUT_TABLES}
    silver = load_silver(spark, root)
    star = build_star(silver)
    tables = {**inputs,
              "silver_vendors": silver.vendors, "silver_customers": silver.customers,
              "silver_invoices": silver.invoices, "silver_line_items": silver.line_items,
              "gold_dim_date": star.dim_date, "gold_dim_vendor": star.dim_vendor,
              "gold_dim_customer": star.dim_customer, "gold_fact_invoices": star.fact_invoices,
              "gold_fact_line_items": star.fact_line_items}
    return _row_counts(tables)


# ---- current-state table maintained from the extraction log --------------------

def merge_latest(state: DataFrame | None, batch: DataFrame, within: str | None = None) -> DataFrame:
    """Upsert of header rows by file_name: the row with the greatest extracted_at wins.

    Union then per-file latest, so applying batches in any order, or the
    same batch twice, gives the same rows. ``within`` is that of ``current_headers``.
    """
    rows = batch if state is None else state.unionByName(batch)
    return C.current_headers(rows, within)


def merge_latest_items(state_items: DataFrame | None, item_batch: DataFrame,
                       merged_headers: DataFrame) -> DataFrame:
    """Items follow their header: each file keeps the items of its current run, one per line."""
    rows = item_batch if state_items is None else state_items.unionByName(item_batch)
    return C.items_of_run(rows, merged_headers)


def merge_into_state(spark: SparkSession, state_root: str, header_batch: DataFrame,
                     item_batch: DataFrame, version: int, fmt: str = "parquet") -> tuple[str, str]:
    """Applies one batch of log rows to the stored current state and writes version ``version``.

    Each version is a new pair of folders (``current_headers/v<n>``,
    ``current_items/v<n>``); the previous version is only read, so a failed
    merge leaves it intact and a rerun of the same batch is harmless.
    """
    prev_h = prev_i = None
    if version > 0:
        prev_h = read_table(spark, state_root, f"current_headers/v{version - 1}", fmt)
        prev_i = read_table(spark, state_root, f"current_items/v{version - 1}", fmt)
    merged = merge_latest(prev_h, header_batch)
    write_table(merged, state_root, f"current_headers/v{version}", fmt)
    stored = read_table(spark, state_root, f"current_headers/v{version}", fmt)
    write_table(merge_latest_items(prev_i, item_batch, stored), state_root, f"current_items/v{version}", fmt)
    return f"current_headers/v{version}", f"current_items/v{version}"


def merge_latest_extractions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merges the extraction log into the stored current state: one header per file, with its items."""
    out = _out(spark, out, "current")
    headers, _ = merge_into_state(spark, out, common.header_log(spark, root), common.item_log(spark, root), 0)
    return read_table(spark, out, headers).select(*common.HEADER_LOG_COLUMNS)


MERGE_LATEST_EXTRACTIONS_SQL = "with " + common.CURRENT_HEADERS_CTE + "\nselect * from cur"

AUDIT_TABLE_ROW_COUNTS_SQL = "with " + _AUDIT_CTE + """
select 'invoice_files' as table_name, count(*) as row_count from invoice_files
union all select 'invoice_truth', count(*) from invoice_truth
union all select 'extracted_headers', count(*) from extracted_headers
union all select 'extracted_items', count(*) from extracted_items
union all select 'silver_vendors', count(*) from sv
union all select 'silver_customers', count(*) from sc
union all select 'silver_invoices', count(*) from si
union all select 'silver_line_items', count(*) from sli
union all select 'gold_dim_date', count(*) from dd
union all select 'gold_dim_vendor', count(*) from sv
union all select 'gold_dim_customer', count(*) from sc
union all select 'gold_fact_invoices', count(*) from fi
union all select 'gold_fact_line_items', count(*) from sli"""

# The rows the publishing jobs return, stated over the input tables.
PUBLISH_SILVER_TABLES_SQL = "with " + _SILVER_INVOICES_CTE + "\nselect * from si"
PUBLISH_GOLD_STAR_SQL = "with " + _FACT_CTE + "\nselect * from fi"


# ---- incremental extraction ------------------------------------------------------

MARK_TABLE = "extraction_mark"
DEFAULT_MARK = "2025-07-01 00:00:00"


def read_mark(spark: SparkSession, out: str, default: str = DEFAULT_MARK):
    """The stored high-water mark, or ``default`` before the first run."""
    try:
        row = read_table(spark, out, MARK_TABLE).agg(F.max("mark")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        row = None
    return row[0] if row and row[0] is not None else default


def incremental_extract(spark: SparkSession, root: str, out: str, mark=None) -> DataFrame | None:
    """Extracts the file versions landed after the stored mark (or ``mark``) and appends them.

    Headers and items become the partition of the raw tables that is named
    after the old mark. The new mark is stored only after both writes
    succeeded, so a retry replaces the same partition, also when more files
    have landed since. Returns the new headers, or None when nothing new has
    landed.
    """
    from .documents import incremental_new_versions, utc_timestamp
    mark = mark or read_mark(spark, out)
    since = spark.range(1).select(F.date_format(F.to_utc_timestamp(
        utc_timestamp(mark), spark.conf.get("spark.sql.session.timeZone")), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    run = "after-" + re.sub(r"\D", "", since)
    parsed = incremental_new_versions(read_input(spark, root, "invoice_files"), mark)
    if not _write_run(parsed, out, run)[BRONZE_HEADERS]:
        return None
    headers = read_table(spark, out, f"{BRONZE_HEADERS}/run={run}")
    write_table(headers.agg(F.max("modified_at").alias("mark")), out, MARK_TABLE, mode="append")
    return headers


def incremental_extract_new_files(spark: SparkSession, root: str, w=DEFAULT_MARK, out: str | None = None) -> DataFrame:
    """Appends the files landed after the mark ``w`` to the raw tables; their headers, with the new mark."""
    out = _out(spark, out, "incremental")
    headers = incremental_extract(spark, root, out, w)
    if headers is None:
        headers = spark.createDataFrame([], BRONZE_RUN)
    rows = headers.select("path", "modified_at", "invoice_number", "total", "extraction_status")
    return M.attach_scalar(rows, headers.agg(F.max("modified_at").alias("new_mark")))
