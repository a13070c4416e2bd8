"""Current extraction state from the append-only extraction log.

``extracted_headers`` gets one row per file per run (a retried run may append
a row twice); ``extracted_items`` one row per accepted item line per run. The
current state of a file is its latest run: the header row with the greatest
``extracted_at`` and the items of that run, one per line number.

Each selection is a single shuffle on ``file_name``. The ``row_number() = 1``
pattern lets Spark insert a partial per-group limit before the exchange, so
older runs are mostly dropped map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import to_money, valid_date

HAS_ISSUES, CLEAN = "Has Issues", "Clean"


def _latest() -> list[Column]:
    return [F.col("extracted_at").desc(), F.col("run_id").desc()]


def _dealt(df: DataFrame, within: str | None) -> tuple[DataFrame, list[str]]:
    """Rows shuffled by ``within``, a column that follows from the file name, if any; and the columns that tell files apart."""
    return (df.repartition(within), [within, "file_name"]) if within else (df, ["file_name"])


def _first(df: DataFrame, keys: list[str], order) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_headers(headers: DataFrame, within: str | None = None) -> DataFrame:
    """One row per file_name: its header with the greatest extracted_at (then run_id).

    With ``within``, a column that follows from the file name, the rows of
    each of its values end in one task, ready to be stored by it.
    """
    headers, file = _dealt(headers, within)
    return _first(headers, file, _latest())


def latest_items(items: DataFrame, within: str | None = None) -> DataFrame:
    """Items of each file's latest extracted_at among its item rows, one per line_number.

    Each task first drops all but the latest run it holds of a file, so a
    file re-read in many runs does not land in one task, and the items are
    shuffled once. ``within`` is that of ``current_headers``.
    """
    items, file = _dealt(items, within)
    of_file = Window.partitionBy(*file).orderBy(*_latest())
    cur = items.withColumn("_rank", F.rank().over(of_file)).where(F.col("_rank") == 1).drop("_rank")
    known = F.col("file_name").isNotNull() & F.col("extracted_at").isNotNull() & F.col("run_id").isNotNull()
    return _first(cur.where(known), [*file, "line_number"], [F.col("run_id")])


def items_of_run(items: DataFrame, cur_headers: DataFrame) -> DataFrame:
    """Items of each file's current run (as given by its current header), one per line_number.

    The lines are told apart within file and run, by which the join has
    partitioned them, so the items are shuffled once.
    """
    runs = cur_headers.select("file_name", F.col("run_id").alias("_cur_run"))
    joined = (items.join(runs, "file_name", "inner")
              .where(F.col("run_id") == F.col("_cur_run")).drop("_cur_run"))
    return _first(joined, ["file_name", "run_id", "line_number"], [F.col("run_id")])


def typed_invoices(cur_headers: DataFrame) -> DataFrame:
    """Current headers with the typed columns the measures use.

    Adds total_amount, tax_amount and subtotal_amount (decimal(18,2), half
    up), ``date`` (a valid yyyy-MM-dd date, else null), ``has_issues`` (total
    missing or extraction failed) and ``data_quality_status``.
    """
    has_issues = F.col("total").isNull() | F.col("extraction_status").eqNullSafe("FAILED")
    return cur_headers.select(
        "*",
        to_money(F.col("total")).alias("total_amount"),
        to_money(F.col("tax_amount")).alias("tax_money"),
        to_money(F.col("subtotal")).alias("subtotal_money"),
        valid_date(F.col("invoice_date")).alias("date"),
        has_issues.alias("has_issues"),
        F.when(has_issues, F.lit(HAS_ISSUES)).otherwise(F.lit(CLEAN)).alias("data_quality_status"),
    )


def typed_items(items: DataFrame) -> DataFrame:
    """Items with decimal(18,2) quantity, unit price and line total (half up)."""
    return items.select(
        "*",
        to_money(F.col("quantity")).alias("quantity_money"),
        to_money(F.col("unit_price")).alias("unit_price_money"),
        to_money(F.col("line_total")).alias("line_total_money"),
    )
