"""Report measures over current invoices and items.

Invoice measures (over ``typed_invoices`` rows):
  total_spend               sum of total_amount (tax included; missing totals add nothing)
  invoice_count             rows, partial and failed ones included
  avg_invoice_amount        mean of non-null total_amount, half up to 4 decimals
  invoices_with_issues      rows with a missing total or a failed extraction; blank (null) when 0
  issue_rate                invoices_with_issues / invoice_count
  avg_extraction_confidence mean confidence, failed rows counting 0.0
  failed_extractions        rows with status FAILED; blank when 0
  total_tax                 sum of tax_amount, invoices without total included
Item measures: line_item_count and total_line_item_spend (sum of line_total).

Every grouped measure is one ``groupBy().agg()``: partial aggregation runs
before the shuffle, so a hot vendor or description costs one partial row
per map task, not a skewed reduce task. Whole-table values shown beside
grouped rows (a measure whose own filter replaces the grouping, or invoice
spend beside item groups) come from a global aggregate of exactly one row,
attached as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import MONEY_SUM, blank_count, mean_4, money_sum


def total_spend() -> Column:
    return money_sum(F.col("total_amount")).alias("total_spend")


def invoice_count() -> Column:
    return F.count(F.lit(1)).alias("invoice_count")


def avg_invoice_amount() -> Column:
    return mean_4(F.col("total_amount")).alias("avg_invoice_amount")


def invoices_with_issues() -> Column:
    return blank_count(F.col("has_issues")).alias("invoices_with_issues")


def failed_extractions() -> Column:
    return blank_count(F.col("extraction_status") == "FAILED").alias("failed_extractions")


def avg_extraction_confidence() -> Column:
    return F.avg("extraction_confidence").alias("avg_extraction_confidence")


def total_tax() -> Column:
    return money_sum(F.col("tax_money")).alias("total_tax")


def issue_rate(issues: Column, count: Column) -> Column:
    """Issues over invoices: 0.0 with no invoices, null when the issue count is blank."""
    return (F.when(count.isNull() | (count == 0), F.lit(0.0))
            .otherwise(issues.cast("double") / count.cast("double")))


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds the columns of a one-row global aggregate to every row of ``df``.

    ``one_row`` must be an aggregate without grouping keys (exactly one row).
    Each column becomes a scalar subquery: Spark computes the aggregate once
    (merging subqueries over the same input) and uses the value as a
    constant, so there is no join at all.
    """
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])


# ---- dashboard visuals -------------------------------------------------

def spend_by_vendor(inv: DataFrame) -> DataFrame:
    """Spend per exact vendor_name (null its own group), names with a total only."""
    return (inv.groupBy("vendor_name")
            .agg(total_spend(), F.count("total_amount").alias("_n"))
            .where(F.col("_n") > 0).drop("_n"))


def invoices_by_customer(inv: DataFrame) -> DataFrame:
    return inv.groupBy("customer_name").agg(invoice_count())


def kpi_total_spend(inv: DataFrame) -> DataFrame:
    return inv.agg(total_spend())


def kpi_invoice_count(inv: DataFrame) -> DataFrame:
    return inv.agg(blank_count().alias("invoice_count"))


def kpi_avg_invoice(inv: DataFrame) -> DataFrame:
    return inv.agg(avg_invoice_amount())


def kpi_issue_rate(inv: DataFrame) -> DataFrame:
    agg = inv.agg(invoices_with_issues(), F.count(F.lit(1)).alias("_n"))
    return agg.select(issue_rate(F.col("invoices_with_issues"), F.col("_n")).alias("issue_rate"))


def kpi_cards(inv: DataFrame) -> DataFrame:
    """The four headline cards from one scan."""
    agg = inv.agg(total_spend(), blank_count().alias("invoice_count"), avg_invoice_amount(),
                  invoices_with_issues(), F.count(F.lit(1)).alias("_n"))
    return agg.select("total_spend", "invoice_count", "avg_invoice_amount",
                      issue_rate(F.col("invoices_with_issues"), F.col("_n")).alias("issue_rate"))


def dashboard_visuals(inv: DataFrame) -> DataFrame:
    """The seven dashboard visuals from one grouped aggregation.

    Grouping sets (), (vendor_name), (customer_name) and (extraction_status)
    give the four cards, the two charts and the quality table (with its
    total row) in one pass: one shuffle of the invoices, partial aggregation
    before it. Each grouped row is then unfolded into (visual, label,
    measure, value) rows; values are strings so the visuals share a column.
    """
    g = inv.groupingSets(
        [[], [F.col("vendor_name")], [F.col("customer_name")], [F.col("extraction_status")]],
        "vendor_name", "customer_name", "extraction_status",
    ).agg(total_spend(), F.count(F.lit(1)).alias("n"), F.count("total_amount").alias("n_totals"),
          avg_invoice_amount(), F.count_if("has_issues").alias("issues"), avg_extraction_confidence(),
          F.grouping_id().alias("gid"))
    return unfold_visuals(g)


def unfold_visuals(g: DataFrame) -> DataFrame:
    """(visual, label, measure, value) rows of the measures in the groups of ``dashboard_visuals``."""
    # grouping_id bits follow the grouping columns: vendor (4), customer (2), status (1).
    overall, by_vendor, by_customer, by_status = 7, 3, 5, 6

    def row(visual, label, measure, value, when):
        return F.when(when, F.struct(F.lit(visual).alias("visual"), label.cast("string").alias("label"),
                                     F.lit(measure).alias("measure"), value.cast("string").alias("value")))

    gid = F.col("gid")
    none = F.lit(None)
    rate = issue_rate(F.nullif(F.col("issues"), F.lit(0)), F.col("n"))
    quality = (gid == by_status) | (gid == overall)
    status_label = F.when(gid == overall, F.lit("Total")).otherwise(F.col("extraction_status"))
    rows = F.array(
        row("cards", none, "total_spend", F.col("total_spend"), gid == overall),
        row("cards", none, "invoice_count", F.col("n"), gid == overall),
        row("cards", none, "avg_invoice_amount", F.col("avg_invoice_amount"), gid == overall),
        row("cards", none, "issue_rate", rate, gid == overall),
        row("spend_by_vendor", F.col("vendor_name"), "total_spend", F.col("total_spend"),
            (gid == by_vendor) & (F.col("n_totals") > 0)),
        row("invoices_by_customer", F.col("customer_name"), "invoice_count", F.col("n"), gid == by_customer),
        row("extraction_quality", status_label, "invoice_count", F.col("n"), quality),
        row("extraction_quality", status_label, "total_spend", F.col("total_spend"), quality),
        row("extraction_quality", status_label, "avg_extraction_confidence",
            F.col("avg_extraction_confidence"), quality),
    )
    return (g.select(F.explode(rows).alias("r")).where(F.col("r").isNotNull()).select("r.*"))


def extraction_quality(inv: DataFrame, totals: bool = True) -> DataFrame:
    """Count, spend and mean confidence per extraction status, plus a total row."""
    measures = [invoice_count(), total_spend(), avg_extraction_confidence()]
    if not totals:
        return inv.groupBy("extraction_status").agg(*measures).withColumn("is_total", F.lit(False))
    out = inv.rollup("extraction_status").agg(*measures, F.grouping("extraction_status").alias("_g"))
    return out.select("extraction_status", (F.col("_g") == 1).alias("is_total"),
                      "invoice_count", "total_spend", "avg_extraction_confidence")


# ---- measures by model columns ------------------------------------------

def all_invoice_measures() -> list[Column]:
    return [total_spend(), invoice_count(), avg_invoice_amount(), invoices_with_issues(),
            avg_extraction_confidence(), failed_extractions(), total_tax()]


def invoice_measures_by_month(inv: DataFrame) -> DataFrame:
    g = (inv.withColumn("year", F.year("date")).withColumn("month", F.month("date"))
         .groupBy("year", "month").agg(*all_invoice_measures()))
    return g.select(
        "year", "month", "total_spend", "invoice_count", "avg_invoice_amount",
        "invoices_with_issues",
        F.when(F.col("invoices_with_issues").isNotNull(),
               issue_rate(F.col("invoices_with_issues"), F.col("invoice_count"))).alias("issue_rate"),
        "avg_extraction_confidence", "failed_extractions", "total_tax")


def _with_group_total(grouped: DataFrame, col: str, out: str) -> DataFrame:
    # ``grouped`` has one row per status (a handful), so one window partition is fine.
    total = F.sum(col).over(Window.partitionBy())
    return grouped.withColumn(out, F.nullif(total, F.lit(0)).cast("bigint")).drop(col)


def issues_by_quality_status(inv: DataFrame) -> DataFrame:
    g = inv.groupBy("data_quality_status").agg(invoice_count(), F.count_if("has_issues").alias("_i"))
    return _with_group_total(g, "_i", "invoices_with_issues")


def failed_by_extraction_status(inv: DataFrame) -> DataFrame:
    g = inv.groupBy("extraction_status").agg(
        invoice_count(), F.count_if(F.col("extraction_status") == "FAILED").alias("_f"))
    return _with_group_total(g, "_f", "failed_extractions")


def quality_status_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy("data_quality_status").agg(F.count(F.lit(1)).alias("invoices"))


def line_measures_by_description(items: DataFrame, inv: DataFrame) -> DataFrame:
    per_desc = items.groupBy("description").agg(
        F.count(F.lit(1)).alias("line_item_count"),
        money_sum(F.col("line_total_money")).alias("total_line_item_spend"))
    return attach_scalar(per_desc, inv.agg(total_spend()))


def invoice_column_summaries(inv: DataFrame) -> DataFrame:
    return inv.agg(money_sum(F.col("subtotal_money")).alias("sum_subtotal"),
                   money_sum(F.col("tax_money")).alias("sum_tax"),
                   money_sum(F.col("total_amount")).alias("sum_total"),
                   F.avg("extraction_confidence").alias("avg_confidence"))


def line_column_summaries(items: DataFrame) -> DataFrame:
    return items.agg(money_sum(F.col("quantity_money")).alias("sum_quantity"),
                     money_sum(F.col("line_total_money")).alias("sum_line_total"),
                     mean_4(F.col("unit_price_money")).alias("avg_unit_price"))


def spend_by_vendor_month(inv: DataFrame) -> DataFrame:
    return (inv.groupBy("vendor_name", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(invoice_count(), total_spend()))


def spend_by_currency_month(inv: DataFrame) -> DataFrame:
    return (inv.groupBy(F.coalesce("currency", F.lit("USD")).alias("currency"),
                        F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(invoice_count(), total_spend(), total_tax()))


def total_tax_by_rate(inv: DataFrame) -> DataFrame:
    return inv.groupBy("tax_rate_pct").agg(
        invoice_count(), money_sum(F.col("subtotal_money")).alias("total_subtotal"), total_tax())


def spend_by_vendor_and_customer(inv: DataFrame) -> DataFrame:
    return inv.groupBy("vendor_name", "customer_name").agg(invoice_count(), total_spend())


def top_k(df: DataFrame, value: str, name: str, k: int = 10) -> DataFrame:
    """Rows ranked by ``value`` descending, ties by ``name`` ascending; ranks 1..k.

    ``orderBy().limit(k)`` plans as a distributed take-ordered: each task
    keeps its own k best rows, so only k rows per task reach the final merge.
    """
    order = [F.col(value).desc_nulls_last(), F.col(name).asc()]
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_vendors_by_spend(inv: DataFrame, k: int = 10) -> DataFrame:
    spend = spend_by_vendor(inv.where(F.col("vendor_name").isNotNull()))
    return top_k(spend, "total_spend", "vendor_name", k).select("rank", "vendor_name", "total_spend")


def top_descriptions_by_spend(items: DataFrame, k: int = 10) -> DataFrame:
    per = items.groupBy("description").agg(
        money_sum(F.col("line_total_money")).alias("line_item_spend"),
        F.count(F.lit(1)).alias("line_item_count"))
    return top_k(per, "line_item_spend", "description", k).select(
        "rank", "description", "line_item_spend", "line_item_count")


def running_spend_by_vendor(inv: DataFrame) -> DataFrame:
    """Daily spend per vendor and its running total over that vendor's dates.

    The window runs over daily rows (one per vendor and day), so a vendor's
    partition is bounded by the calendar, not by its invoice count.
    """
    daily = (inv.where(F.col("date").isNotNull() & F.col("vendor_name").isNotNull())
             .groupBy("vendor_name", F.col("date").alias("date_key"))
             .agg(F.coalesce(money_sum(F.col("total_amount")), F.lit(0).cast(MONEY_SUM)).alias("day_spend")))
    w = (Window.partitionBy("vendor_name").orderBy("date_key")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("cumulative_spend", F.sum("day_spend").over(w).cast(MONEY_SUM))


# ---- display formats ------------------------------------------------------

def currency_text(x: Column) -> Column:
    """'$1,234.50' (half up to cents, comma thousands); '-$1,234.50' when negative."""
    r = F.round(x.cast("decimal(38,4)"), 2)
    body = F.format_number(F.abs(r), 2)
    return F.when(x.isNull(), F.lit(None)).otherwise(
        F.concat(F.when(r < 0, F.lit("-")).otherwise(F.lit("")), F.lit("$"), body))


def percent_text(x: Column, decimals: int) -> Column:
    """Share as a percent, half up to ``decimals`` places: 0.05312 -> '5.3%'."""
    r = F.round(x.cast("decimal(38,18)") * F.lit(100), decimals).cast(f"decimal(38,{decimals})")
    return F.when(x.isNull(), F.lit(None)).otherwise(F.concat(r.cast("string"), F.lit("%")))


def format_measures(inv: DataFrame) -> DataFrame:
    """Headline measures as display strings, from one aggregation."""
    agg = inv.agg(total_spend(), avg_invoice_amount(), invoices_with_issues(),
                  F.count(F.lit(1)).alias("_n"), avg_extraction_confidence(),
                  F.min("date").alias("first_date"))
    rate = issue_rate(F.col("invoices_with_issues"), F.col("_n"))
    return agg.select(
        currency_text(F.col("total_spend")).alias("total_spend_text"),
        currency_text(F.col("avg_invoice_amount")).alias("avg_invoice_text"),
        percent_text(rate, 1).alias("issue_rate_text"),
        percent_text(F.col("avg_extraction_confidence"), 2).alias("avg_confidence_text"),
        F.date_format("first_date", "yyyy-MM-dd").alias("first_date_text"),
    )


# ---- added reports ------------------------------------------------------------

def vendor_spend_share_by_currency(inv: DataFrame) -> DataFrame:
    """Each vendor's spend and its share of all spend in the same currency.

    Amounts in different currencies are never added: the share's
    denominator is the currency's own total. Vendor spend is one grouped
    aggregation; currency totals are a second, much smaller one joined back.
    """
    cur = inv.withColumn("currency", F.coalesce("currency", F.lit("USD")))
    per = (cur.groupBy("currency", "vendor_name")
           .agg(total_spend(), F.count("total_amount").alias("_n"))
           .where(F.col("_n") > 0).drop("_n"))
    totals = per.groupBy("currency").agg(F.sum("total_spend").cast(MONEY_SUM).alias("currency_spend"))
    share = F.when(F.col("currency_spend") != 0,
                   F.col("total_spend").cast("double") / F.col("currency_spend").cast("double"))
    return per.join(totals, "currency", "left").select(
        "currency", "vendor_name", "total_spend", "currency_spend", share.alias("share"))


def description_price_by_month(items: DataFrame, inv: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median unit price per description and invoice month, with the
    change from the description's previous month with items.

    Items take the month of their file's current invoice date. The median is
    ``percentile_approx`` (rank error at most n / accuracy), merged map-side;
    the window runs over one description's months, bounded by the calendar.
    """
    dated = items.select("file_name", "description", "unit_price").join(
        inv.where(F.col("date").isNotNull()).select("file_name", "date"), "file_name", "inner")
    g = dated.groupBy("description", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("unit_price", 0.5, accuracy).alias("median_unit_price"))
    w = Window.partitionBy("description").orderBy("year", "month")
    prev = F.lag("median_unit_price").over(w)
    return g.select("description", "year", "month", "lines", "median_unit_price",
                    F.when(prev.isNotNull() & (prev != 0),
                           (F.col("median_unit_price") - prev) / prev).alias("change_from_previous"))
