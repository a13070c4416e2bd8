"""Dashboard figures that are kept up to date from new extraction runs alone.

The stored state has two tables. ``dashboard_files`` holds what each file
counts for at present; ``dashboard_totals`` the sums behind all seven
visuals. When a run reads a file again, the file's old figures are taken out
of the sums and its new ones put in, so the older log is never read again.
``dashboard_runs`` keeps the headline cards as they stood after each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import MEAN_4, MONEY_SUM
from ..operators import measures as M
from ..operators.current import typed_invoices
from ..session import scratch_path
from ..sources.tables import read_table, write_tables
from ..sources.versions import new_version, version_folder
from . import common

GROUPS = ["vendor_name", "customer_name", "extraction_status"]
#: Sums over invoices that can be taken back. Confidence is summed as a decimal, which leaves no rounding behind.
SUMS = {"n": "bigint", "n_totals": "bigint", "issues": "bigint", "spend": MONEY_SUM, "confidence": "decimal(38,15)"}

FILES = ("file_name string, extracted_at timestamp, figures struct<" + ", ".join(f"{c}: string" for c in GROUPS)
         + ", total_amount: decimal(18,2), has_issues: boolean, confidence: decimal(20,15)>")
TOTALS = ", ".join(["gid bigint", *(f"{c} string" for c in GROUPS), *(f"{c} {kind}" for c, kind in SUMS.items())])
RUNS = ("run_at timestamp, new_files bigint, reread_files bigint, invoice_count bigint, "
        f"total_spend {MONEY_SUM}, avg_invoice_amount {MEAN_4}, issue_rate double")


def _changes(files: DataFrame, headers: DataFrame) -> DataFrame:
    """Each reading that replaces a file's figures, with the figures it replaces (null for a new file).

    Readings no newer than the stored ones change nothing.
    """
    figures = F.struct(*GROUPS, "total_amount", "has_issues",
                       F.col("extraction_confidence").cast("decimal(20,15)").alias("confidence"))
    readings = (typed_invoices(headers).select("file_name", "extracted_at", figures.alias("figures"))
                .dropDuplicates(["file_name", "extracted_at"]))
    stored = files.select("file_name", F.col("extracted_at").alias("stored_at"), F.col("figures").alias("stored"))
    by_time = Window.partitionBy("file_name").orderBy("extracted_at")
    return (readings.join(stored, "file_name", "left")
            .where(F.col("stored_at").isNull() | (F.col("extracted_at") > F.col("stored_at")))
            .withColumns({"old": F.coalesce(F.lag("figures").over(by_time), F.col("stored")),
                          "is_last": F.lead("extracted_at").over(by_time).isNull()})
            .select("file_name", "extracted_at", "figures", "old", "is_last"))


def _signed(changes: DataFrame) -> DataFrame:
    """Two rows for each change: new figures to add and old ones to take out."""
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("figures").alias("f")),
                    F.struct(F.lit(-1).alias("sign"), F.col("old").alias("f")))
    return (changes.select("extracted_at", F.explode(sides).alias("side")).where("side.f is not null")
            .select("extracted_at", "side.sign", "side.f.*"))


def _sums() -> list:
    sign = F.col("sign")
    parts = {"n": sign, "n_totals": F.when(F.col("total_amount").isNotNull(), sign),
             "issues": F.when(F.col("has_issues"), sign), "spend": sign * F.col("total_amount"),
             "confidence": sign * F.col("confidence")}
    return [F.coalesce(F.sum(parts[c]), F.lit(0)).cast(kind).alias(c) for c, kind in SUMS.items()]


def _cards(changes: DataFrame, totals: DataFrame) -> DataFrame:
    """The headline cards after each run: the stored totals and all changes up to that run."""
    files = changes.groupBy("extracted_at").agg(F.count_if(F.col("old").isNull()).alias("new_files"),
                                                F.count_if(F.col("old").isNotNull()).alias("reread_files"))
    by_run = _signed(changes).groupBy("extracted_at").agg(*_sums()).join(files, "extracted_at")
    before = totals.where(F.col("gid") == 7).agg(*[F.coalesce(F.max(c), F.lit(0)).alias(f"{c}_before") for c in SUMS])
    upto = Window.orderBy("extracted_at").rowsBetween(Window.unboundedPreceding, 0)  # one row for each run
    after = M.attach_scalar(by_run, before).withColumns(
        {c: (F.col(f"{c}_before") + F.sum(c).over(upto)).cast(kind) for c, kind in SUMS.items()})
    return after.select(F.col("extracted_at").alias("run_at"), "new_files", "reread_files",
                        F.col("n").alias("invoice_count"), *_spend(),
                        M.issue_rate(F.nullif("issues", F.lit(0)), F.col("n")).alias("issue_rate"))


def _spend() -> list:
    has_totals = F.col("n_totals") > 0
    return [F.when(has_totals, F.col("spend")).alias("total_spend"),
            F.when(has_totals, F.try_divide("spend", "n_totals")).cast(MEAN_4).alias("avg_invoice_amount")]


def apply_runs(spark: SparkSession, out: str, headers: DataFrame) -> str:
    """Bring the figures stored under ``out`` up to date with new runs; returns the folder of the new state.

    ``headers`` holds the log rows of any number of whole runs. They are
    compared with the stored figures of their files. A run applied before
    changes nothing, and a failed update leaves the old state in place.
    """
    stored = version_folder(spark, out)
    state = {name: read_table(spark, stored, name) if stored else spark.createDataFrame([], schema)
             for name, schema in (("dashboard_files", FILES), ("dashboard_totals", TOTALS), ("dashboard_runs", RUNS))}
    changes = common.stored(_changes(state["dashboard_files"], headers), "dashboard_changes")
    moved = (_signed(changes).groupingSets([[], *([F.col(c)] for c in GROUPS)], *GROUPS)
             .agg(*_sums(), F.grouping_id().alias("gid")).select("gid", *GROUPS, *SUMS))
    totals = (state["dashboard_totals"].unionByName(moved).groupBy("gid", *GROUPS)
              .agg(*[F.sum(c).cast(kind).alias(c) for c, kind in SUMS.items()]).where("n > 0"))
    kept = state["dashboard_files"].join(changes.select("file_name").distinct(), "file_name", "left_anti")
    with new_version(spark, out) as folder:
        write_tables({
            "dashboard_files": kept.unionByName(changes.where("is_last").select("file_name", "extracted_at", "figures")),
            "dashboard_totals": totals,
            "dashboard_runs": state["dashboard_runs"].unionByName(_cards(changes, state["dashboard_totals"])),
        }, folder)
    return folder


def stored_visuals(spark: SparkSession, out: str) -> DataFrame:
    """All seven dashboard visuals as (visual, label, measure, value), from the stored totals alone."""
    totals = read_table(spark, version_folder(spark, out), "dashboard_totals")
    return M.unfold_visuals(totals.select(
        "gid", *GROUPS, "n", "n_totals", "issues", *_spend(),
        (F.col("confidence").cast("double") / F.col("n")).alias("avg_extraction_confidence")))


def update_dashboard_by_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the runs of the log that are not in the stored figures yet; returns the cards after each run.

    ``new_files`` were read for the first time in a run, ``reread_files``
    before it as well.
    """
    out = out or scratch_path(spark, "dashboard")
    headers, stored = common.header_log(spark, root), version_folder(spark, out)
    if stored:
        known = read_table(spark, stored, "dashboard_runs").select(F.col("run_at").alias("extracted_at"))
        headers = headers.join(known, "extracted_at", "left_anti")
    return read_table(spark, apply_runs(spark, out, headers), "dashboard_runs")


UPDATE_DASHBOARD_BY_RUN_SQL = """
with runs as (select distinct extracted_at as run_at from extracted_headers),
read as (select distinct file_name, extracted_at from extracted_headers),
firsts as (select file_name, min(extracted_at) as first_at from read group by file_name),
files as (
  select extracted_at as run_at, count_if(extracted_at = first_at) as new_files, count_if(extracted_at > first_at) as reread_files
  from read join firsts using (file_name) group by extracted_at),
state as (
  select run_at, try_cast(try_cast(total as varchar) as decimal(18,2)) as amount,
    total is null or extraction_status = 'FAILED' as has_issues
  from runs join extracted_headers on extracted_at <= run_at
  qualify row_number() over (partition by run_at, file_name order by extracted_at desc) = 1)
select run_at, new_files, reread_files, count(*) as invoice_count, sum(amount) as total_spend,
  ((sum(amount) * 20000)::hugeint + count(amount)) // (2 * count(amount)) / 10000 as avg_invoice_amount,
  nullif(count_if(has_issues), 0) / count(*) as issue_rate
from state join files using (run_at) group by run_at, new_files, reread_files"""
