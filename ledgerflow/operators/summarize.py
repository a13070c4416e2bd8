"""General report query: measures by any model columns under dimension filters.

The rules of the model:
  1. an empty count is blank (null), and groups whose measures are all
     blank are left out;
  2. a measure with its own filter replaces the caller's filter and
     grouping on that column: ``invoices_with_issues`` ignores
     data_quality_status, ``failed_extractions`` ignores extraction_status;
  3. filters flow from vendors, customers and dates to invoices and from
     invoices to items, never back: grouped by an item column, invoice
     measures repeat the same value on every row.

Each fact is aggregated by the keys that reach it and the results are joined
on the shared keys (null-safe), so invoice amounts are never summed after
the item join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import MEAN_4, blank_count, money_sum, to_money, valid_date
from .calendar import calendar_attributes
from .gold import data_quality_status
from .measures import attach_scalar
from .silver import default_currency, invoice_flags, surrogate_key

INVOICE_MEASURES = ["total_spend", "invoice_count", "avg_invoice_amount", "invoices_with_issues",
                    "issue_rate", "avg_extraction_confidence", "failed_extractions", "total_tax"]
ITEM_MEASURES = ["line_item_count", "total_line_item_spend"]
TIME_MEASURES = ["spend_mom_change"]
ALL_MEASURES = INVOICE_MEASURES + ITEM_MEASURES
# Columns of the date dimension (filters on them do not restrict a time comparison's spend).
DATE_COLUMNS = ["date_key", "year", "quarter", "month_number", "month_name", "week_of_year",
                "day_of_month", "day_name", "quarter_label", "month_label"]
MONTH_COLUMNS = ["year", "quarter", "month_number", "month_name", "quarter_label", "month_label"]

# Measures whose own filter replaces the caller's on one column (rule 2).
OWN_FILTER = {
    "invoices_with_issues": ("data_quality_status", lambda: F.col("data_quality_status") == "Has Issues"),
    "failed_extractions": ("extraction_status", lambda: F.col("extraction_status") == "FAILED"),
}


def _invoice_aggs() -> dict[str, Column]:
    return {
        "total_spend": money_sum(F.col("total_amount")),
        "invoice_count": blank_count(),
        "avg_invoice_amount": F.avg("total_amount").cast(MEAN_4),
        "invoices_with_issues": blank_count(OWN_FILTER["invoices_with_issues"][1]()),
        "avg_extraction_confidence": F.avg("extraction_confidence"),
        "failed_extractions": blank_count(OWN_FILTER["failed_extractions"][1]()),
        "total_tax": money_sum(F.col("tax_amount")),
    }


def apply_filters(df: DataFrame, filters: dict) -> DataFrame:
    """Each filter is a value (null-safe equality) or a list of values."""
    for col, value in filters.items():
        if isinstance(value, (list, tuple, set)):
            df = df.where(F.col(col).isin(list(value)))
        else:
            df = df.where(F.col(col).eqNullSafe(F.lit(value)))
    return df


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` treating nulls as equal; a full join coalesces the keys."""
    if not keys:
        return attach_scalar(left, right)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    j = left.join(r, cond, how)
    if how == "full":
        j = j.select(*[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys],
                     *[c for c in j.columns if c not in keys and not c.startswith("_r_")])
    return j.drop(*[f"_r_{k}" for k in keys])


def invoice_rows(cur_headers: DataFrame) -> DataFrame:
    """One row per current header with its own parties, typed amounts, quality status and date attributes."""
    key = lambda role: F.when(F.col(f"{role}_name").isNotNull(), surrogate_key(
        F.col(f"{role}_name"), F.col(f"{role}_address"))).alias(f"{role}_id")
    typed = cur_headers.select(
        "file_name", "invoice_number", valid_date(F.col("invoice_date")).alias("date_key"),
        "vendor_name", "vendor_address", key("vendor"), "customer_name", "customer_address", key("customer"),
        to_money(F.col("subtotal")).alias("subtotal"), to_money(F.col("tax_amount")).alias("tax_amount"),
        to_money(F.col("total")).alias("total_amount"), default_currency(F.col("currency")).alias("currency"),
        "extraction_confidence", "extraction_status", *invoice_flags(F.col("total"), F.col("extraction_status")))
    return data_quality_status(typed).select("*", *calendar_attributes(F.col("date_key")))


def summarize(invoices: DataFrame, items: DataFrame, measures=None, by=(), filters=None,
              materialize: bool = True) -> DataFrame:
    """Measures grouped by model columns, under dimension and item filters.

    ``invoices`` holds one row per current header (``invoice_rows``) and
    ``items`` the typed current items; they meet on the file they were read
    from, so each counts once whatever its number or its vendor's addresses.

    With ``materialize`` the invoice view (fact with its attributes, one row
    per invoice) is checkpointed once in the shared checkpoint folder, since
    every measure family reads it.
    """
    from ..session import checkpoint_root

    measures = list(measures or ALL_MEASURES)
    filters = dict(filters or {})
    inv = invoices
    if materialize:
        checkpoint_root(inv.sparkSession)
        inv = inv.checkpoint()
    inv_cols = set(inv.columns)
    by_inv = [c for c in by if c in inv_cols]
    by_item = [c for c in by if c not in inv_cols]
    f_inv = {k: v for k, v in filters.items() if k in inv_cols}
    f_item = {k: v for k, v in filters.items() if k not in inv_cols}
    selected = apply_filters(inv, f_inv)

    result = None
    inv_wanted = [m for m in measures if m in INVOICE_MEASURES]
    if inv_wanted:
        aggs = _invoice_aggs()
        plain = [m for m in aggs if not (m in OWN_FILTER and (OWN_FILTER[m][0] in by_inv
                                                               or OWN_FILTER[m][0] in f_inv))]
        base = selected.groupBy(*by_inv).agg(*[aggs[m].alias(m) for m in plain],
                                              F.count(F.lit(1)).alias("_rows"))
        for m, (col, cond) in OWN_FILTER.items():
            if m in plain:
                continue
            keys = [c for c in by_inv if c != col]
            scope = apply_filters(inv, {k: v for k, v in f_inv.items() if k != col})
            alt = scope.groupBy(*keys).agg(blank_count(cond()).alias(m))
            # A measure with its own filter may reach groups that the caller's filter leaves empty.
            base = join_on_keys(base, alt, keys, "left" if col in by_inv else "full")
        rate = F.when(F.col("_rows") == 0, F.lit(0.0)).when(F.col("invoices_with_issues").isNotNull(),
                      F.col("invoices_with_issues").cast("double") / F.col("_rows").cast("double"))
        result = base.withColumn("issue_rate", rate).drop("_rows")
        result = result.select(*by_inv, *inv_wanted)

    item_wanted = [m for m in measures if m in ITEM_MEASURES]
    if item_wanted or by_item:
        # Only items of the selected invoices pass an invoice-side filter.
        lines = items.drop("invoice_number").join(selected, "file_name", "inner" if f_inv else "left")
        lines = apply_filters(lines, f_item)
        item_agg = lines.groupBy(*by_inv, *by_item).agg(
            blank_count().alias("line_item_count"),
            money_sum(F.col("line_total")).alias("total_line_item_spend"))
        item_agg = item_agg.select(*by_inv, *by_item, *item_wanted)
        if result is None:
            result = item_agg
        elif by_item:
            result = join_on_keys(item_agg, result, by_inv, "left")
        else:
            result = join_on_keys(result, item_agg, by_inv, "full")

    if "spend_mom_change" in measures:
        mom = _mom_by(inv, by_inv, f_inv)
        keys = [c for c in by_inv]
        result = mom if result is None else join_on_keys(result, mom, keys, "full")

    out_measures = [m for m in measures if m in result.columns]
    any_value = reduce(lambda a, b: a | b, [F.col(m).isNotNull() for m in out_measures])
    return result.where(any_value).select(*by_inv, *by_item, *out_measures)


def _days_compared(days: DataFrame, periods: list[str]) -> DataFrame:
    """For the selected days of each period, the days to compare: (periods, day, is_now).

    The spend of a period is that of its last selected day's month up to that
    day. It is compared with the selected days moved back by one month. A run
    of days that ends its month ends the month before as well.
    """
    own = Window.partitionBy(*periods)
    day, last = F.col("_day"), F.col("_last")
    marked = days.withColumns({"_last": F.max("_day").over(own), "_prior": F.lag("_day").over(own.orderBy("_day"))})
    now = (marked.where(day == last)
           .select(*periods, F.explode(F.sequence(F.trunc(last, "month"), last)).alias("day"), F.lit(True).alias("is_now")))
    back = F.add_months(day, -1)
    ends = (day == F.last_day(day)) & (F.col("_prior") == F.date_sub(day, 1))
    before = marked.select(*periods, F.explode(F.sequence(back, F.when(ends, F.last_day(back)).otherwise(back))).alias("day"),
                           F.lit(False).alias("is_now")).distinct()
    return now.unionByName(before)


def _mom_by(inv: DataFrame, by: list[str], filters: dict) -> DataFrame:
    """Month-over-month change of spend for every group of ``by``, with the model's time-comparison rules.

    The date columns among ``by`` and ``filters`` select days: single ones,
    weeks, whole months or the whole calendar. ``_days_compared`` says which
    days each selection is measured by and against. A group without spend
    now but with earlier spend gives -1.0. Other filters hold for both sides.
    """
    periods = [c for c in by if c in DATE_COLUMNS]
    other = [c for c in by if c not in DATE_COLUMNS]
    chosen = {k: v for k, v in filters.items() if k in DATE_COLUMNS}
    scope = apply_filters(inv, {k: v for k, v in filters.items() if k not in DATE_COLUMNS})
    daily = (scope.where(F.col("date_key").isNotNull()).groupBy(*other, F.col("date_key").alias("day"))
             .agg(money_sum(F.col("total_amount")).alias("_spend")))
    first, last = F.min("date_key"), F.max("date_key")
    if {*periods, *chosen} <= set(MONTH_COLUMNS):  # the first and the last month count in full
        first, last = F.trunc(first, "month"), F.last_day(last)
    days = (inv.agg(first.alias("lo"), last.alias("hi")).where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi")).alias("date_key"))
            .select("date_key", *calendar_attributes(F.col("date_key"))))
    days = apply_filters(days, chosen).select(F.col("date_key").alias("_day"), *periods)
    spend = lambda of: money_sum(F.when(of, F.col("_spend")))
    both = (daily.join(_days_compared(days, periods), "day").groupBy(*by)
            .agg(spend(F.col("is_now")).alias("_now"), spend(~F.col("is_now")).alias("_before")))
    change = (F.coalesce(F.col("_now"), F.lit(0)) - F.col("_before")).cast("double")
    return both.select(*by, F.when(F.col("_before") != 0, F.try_divide(change, F.col("_before").cast("double")))
                       .alias("spend_mom_change"))
