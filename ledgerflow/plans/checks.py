"""Data-quality check jobs over the extraction log and the generated truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import WS
from ..operators import checks as K
from ..operators import current as C
from ..sources.tables import read_input
from . import common
from .common import CURRENT_HEADERS_CTE, RUN_ITEMS_CTE

_WITH_CUR = "with " + CURRENT_HEADERS_CTE + "\n"


def extraction_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files per extraction status in the current extraction state."""
    return K.extraction_status_counts(common.current_headers(spark, root))


EXTRACTION_STATUS_COUNTS_SQL = _WITH_CUR + """
select extraction_status, count(*) as files from cur group by 1"""


def generated_issue_count(spark: SparkSession, root: str) -> DataFrame:
    """Generated invoices, those marked with an issue, and those whose total was left out."""
    return K.generated_issue_count(read_input(spark, root, "invoice_truth"))


GENERATED_ISSUE_COUNT_SQL = """
select count(*) as invoices, count(*) filter (where has_issue) as issues,
  count(*) filter (where total is null) as missing_totals
from invoice_truth"""


def duplicate_invoice_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Invoice numbers carried by more than one current file, which would double count spend."""
    return K.duplicate_invoice_numbers(common.current_headers(spark, root))


DUPLICATE_INVOICE_NUMBERS_SQL = _WITH_CUR + """
select invoice_number, count(distinct file_name) as files, list_sort(list(distinct file_name)) as file_names
from cur where invoice_number is not null and invoice_number <> ''
group by 1 having count(distinct file_name) >= 2"""


def vendor_address_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Vendor names seen with more than one address, where a name-only join duplicates invoices."""
    return K.vendor_address_conflicts(common.current_headers(spark, root))


VENDOR_ADDRESS_CONFLICTS_SQL = _WITH_CUR + """
select vendor_name,
  cast(count(distinct vendor_address) + max(case when vendor_address is null then 1 else 0 end) as bigint)
    as addresses,
  count(*) as invoices
from cur where vendor_name is not null group by 1
having count(distinct vendor_address) + max(case when vendor_address is null then 1 else 0 end) >= 2"""


def repeated_extraction_rows(spark: SparkSession, root: str) -> DataFrame:
    """Header rows that a retried run appended more than once."""
    return K.repeated_extraction_rows(common.header_log(spark, root))


REPEATED_EXTRACTION_ROWS_SQL = """
select file_name, run_id, count(*) as copies from extracted_headers group by 1, 2 having count(*) >= 2"""


def header_item_subtotal_check(spark: SparkSession, root: str) -> DataFrame:
    """Each current invoice's subtotal against the sum of its extracted item lines."""
    cur = common.current_headers(spark, root)
    return K.header_item_subtotal_check(cur, C.items_of_run(common.item_log(spark, root), cur))


HEADER_ITEM_SUBTOTAL_CHECK_SQL = "with " + CURRENT_HEADERS_CTE + "," + RUN_ITEMS_CTE + """,
pf as (select file_name, count(*) as item_count, sum(line_total) as s from ritems group by 1)
select c.file_name, c.subtotal, coalesce(pf.item_count, 0) as item_count,
  coalesce(round(pf.s, 2), 0.0) as item_sum,
  abs(c.subtotal - coalesce(round(pf.s, 2), 0.0)) <= 0.005 as agrees
from cur c left join pf on c.file_name = pf.file_name where c.subtotal is not null"""


def tax_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Each current invoice's tax and total against its subtotal and tax rate."""
    return K.tax_consistency_check(common.current_headers(spark, root))


TAX_CONSISTENCY_CHECK_SQL = _WITH_CUR + """,
e as (select *, cast(round(try_cast(try_cast(subtotal as varchar) as decimal(24,8)) * tax_rate_pct * 0.01, 2)
                     as double) as expected_tax
      from cur where subtotal is not null and tax_rate_pct is not null and tax_amount is not null)
select file_name, expected_tax, tax_amount, abs(tax_amount - expected_tax) <= 0.005 as tax_ok,
  case when total is not null then abs(total - (subtotal + tax_amount)) <= 0.005 end as total_ok
from e"""


def orphan_line_items(spark: SparkSession, root: str) -> DataFrame:
    """Current item lines without an invoice number or whose number is on no current header."""
    cur = common.current_headers(spark, root)
    return K.orphan_line_items(cur, C.items_of_run(common.item_log(spark, root), cur))


ORPHAN_LINE_ITEMS_SQL = "with " + CURRENT_HEADERS_CTE + "," + RUN_ITEMS_CTE + """
select file_name, line_number, invoice_number,
  case when invoice_number is null or invoice_number = '' then 'no_number' else 'no_header' end as reason
from ritems
where invoice_number is null or invoice_number = ''
   or invoice_number not in (select invoice_number from cur where invoice_number is not null)"""


def late_arriving_documents(spark: SparkSession, root: str) -> DataFrame:
    """Files first extracted more than 45 days after their invoice date (already reported months)."""
    return K.late_arriving_documents(common.header_log(spark, root))


LATE_ARRIVING_DOCUMENTS_SQL = _WITH_CUR + """,
f as (select file_name, min(extracted_at) as first_extracted_at from extracted_headers group by 1),
d as (select c.file_name,
        case when regexp_full_match(c.invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             then try_cast(c.invoice_date as date) end as invoice_date,
        f.first_extracted_at
      from cur c join f on c.file_name = f.file_name)
select file_name, invoice_date, first_extracted_at,
  cast((date '1970-01-01' + cast(floor(epoch(first_extracted_at) / 86400) as integer)) - invoice_date
       as integer) as days_late
from d where invoice_date is not null
  and (date '1970-01-01' + cast(floor(epoch(first_extracted_at) / 86400) as integer)) - invoice_date > 45"""


def extraction_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per extraction run: header rows, files, outcomes and item rows."""
    return K.extraction_run_summary(common.header_log(spark, root), common.item_log(spark, root))


EXTRACTION_RUN_SUMMARY_SQL = """
with r as (
  select run_id, max(extracted_at) as extracted_at, count(*) as header_rows,
    count(distinct file_name) as files,
    count(distinct file_name) filter (where extraction_status = 'SUCCESS') as succeeded,
    count(distinct file_name) filter (where extraction_status = 'PARTIAL') as partial,
    count(distinct file_name) filter (where extraction_status = 'FAILED') as failed
  from extracted_headers group by 1),
i as (select run_id, count(*) as item_rows from extracted_items group by 1)
select r.*, coalesce(i.item_rows, 0) as item_rows from r left join i on r.run_id = i.run_id"""


def status_changes_between_runs(spark: SparkSession, root: str) -> DataFrame:
    """Files whose outcome or total changed when a later run read them again."""
    return K.status_changes_between_runs(common.header_log(spark, root))


STATUS_CHANGES_BETWEEN_RUNS_SQL = """
with o as (
  select file_name, extraction_status, total,
    row_number() over (partition by file_name order by extracted_at, run_id) as a,
    row_number() over (partition by file_name order by extracted_at desc, run_id desc) as z
  from extracted_headers),
f as (select file_name, extraction_status as st, total from o where a = 1),
l as (select file_name, extraction_status as st, total from o where z = 1),
n as (select file_name, count(distinct run_id) as runs from extracted_headers group by 1)
select f.file_name, f.st as first_status, l.st as latest_status, n.runs
from f join l on f.file_name = l.file_name join n on f.file_name = n.file_name
where n.runs >= 2 and (f.st is distinct from l.st or f.total is distinct from l.total)"""


def vendor_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Vendor names that differ only in case or spacing, grouped."""
    return K.vendor_name_variants(common.current_headers(spark, root))


VENDOR_NAME_VARIANTS_SQL = _WITH_CUR + f""",
n as (select vendor_name,
        regexp_replace(regexp_replace(lower(vendor_name), '{WS}+', ' ', 'g'), '^ | $', '', 'g')
          as normalized_name
      from cur where vendor_name is not null)
select normalized_name, count(distinct vendor_name) as variants, count(*) as invoices
from n group by 1 having count(distinct vendor_name) >= 2"""


def ranked_waits(waits: DataFrame) -> DataFrame:
    """(run_id, median_days, p90_days) from ``waits(run_id, wait, files)``, where ``wait`` is in microseconds.

    Files are counted by minute of waiting first. Only the minutes that hold
    a wanted rank are then sorted, each on its own, so a run over very many
    files is spread over all tasks.
    """
    run = Window.partitionBy("run_id")
    minute = F.floor(F.col("wait") / F.lit(60_000_000)).alias("minute")
    waits = waits.where(F.col("wait").isNotNull()).select("*", minute)
    timed, upto = F.col("timed"), F.col("upto")
    ranks = {"low": F.floor((timed + 1) / 2), "high": F.floor(timed / 2) + 1, "p90": F.ceil(timed * 9 / 10)}
    minutes = (waits.groupBy("run_id", "minute").agg(F.sum("files").alias("here"))
               .withColumn("timed", F.sum("here").over(run))
               .withColumn("upto", F.sum("here").over(run.orderBy("minute")))
               .select("run_id", "minute", (upto - F.col("here")).alias("before"), "upto", *[r.alias(c) for c, r in ranks.items()])
               .where(" or ".join(f"({c} > before and {c} <= upto)" for c in ranks)))
    place = F.col("before") + F.sum("files").over(Window.partitionBy("run_id", "minute").orderBy("wait"))
    found = waits.join(minutes, ["run_id", "minute"]).withColumn("place", place)
    days = {c: F.max(F.when((F.col(c) <= F.col("place")) & (F.col(c) > F.col("place") - F.col("files")), F.col("wait")))
            / F.lit(86_400_000_000.0) for c in ranks}
    return found.groupBy("run_id").agg(((days["low"] + days["high"]) / 2).alias("median_days"), days["p90"].alias("p90_days"))


def extraction_latency_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Days that the files of each extraction run had waited since they landed."""
    files = (common.header_log(spark, root).groupBy("run_id", "file_name")
             .agg(F.max("extracted_at").alias("extracted_at")))
    landed = (read_input(spark, root, "extraction_reads").groupBy("run_id", "file_name")
              .agg(F.max("landed_at").alias("landed_at")))
    wait = F.unix_micros("extracted_at") - F.unix_micros("landed_at")
    waits = common.stored(files.join(landed, ["run_id", "file_name"], "left").groupBy("run_id", wait.alias("wait"))
                          .agg(F.max("extracted_at").alias("extracted_at"), F.count(F.lit(1)).alias("files")), "waits")
    day = F.lit(86_400_000_000.0)
    runs = waits.groupBy("run_id").agg(
        F.max("extracted_at").alias("extracted_at"), F.sum("files").alias("files"),
        F.coalesce(F.sum(F.when(F.col("wait").isNotNull(), F.col("files"))), F.lit(0)).alias("timed_files"),
        (F.min("wait") / day).alias("min_days"), (F.max("wait") / day).alias("max_days"))
    return runs.join(ranked_waits(waits), "run_id", "left").select(
        "run_id", "extracted_at", "files", "timed_files", "min_days", "median_days", "p90_days", "max_days")


EXTRACTION_LATENCY_BY_RUN_SQL = """
with files as (select run_id, file_name, max(extracted_at) as extracted_at from extracted_headers group by all),
landed as (select run_id, file_name, max(landed_at) as landed_at from extraction_reads group by all),
waits as (select run_id, extracted_at,
            (epoch_us(extracted_at) - epoch_us(landed_at)) / 86400000000.0 as wait
          from files left join landed using (run_id, file_name))
select run_id, max(extracted_at) as extracted_at, count(*) as files, count(wait) as timed_files,
  min(wait) as min_days, median(wait) as median_days, quantile_disc(wait, 0.9) as p90_days, max(wait) as max_days
from waits group by run_id"""
