"""Silver layer: party dimensions with surrogate keys, typed invoices and items.

Party keys are derived from the party's text, not from row order, so they
are the same on every rerun and under any partitioning:
1 + the first 15 hex digits of md5(name, US, address or RS) as a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import to_money, valid_date

UNIT_SEP, RECORD_SEP = "\u001f", "\u001e"  # separators that cannot appear in printed text


def surrogate_key(name: Column, address: Column) -> Column:
    """Positive bigint from the (name, address) pair; a null address is its own value."""
    text = F.concat(name, F.lit(UNIT_SEP), F.coalesce(address, F.lit(RECORD_SEP)))
    return (F.conv(F.substr(F.md5(text), F.lit(1), F.lit(15)), 16, 10).cast("bigint") + F.lit(1))


def _party(cur: DataFrame, role: str) -> DataFrame:
    name, address = f"{role}_name", f"{role}_address"
    pairs = cur.select(name, address).where(F.col(name).isNotNull()).distinct()
    return pairs.withColumn(f"{role}_id", surrogate_key(F.col(name), F.col(address)))


def silver_vendors(cur_headers: DataFrame) -> DataFrame:
    """Distinct exact (vendor_name, vendor_address) pairs with a non-null name, keyed."""
    return _party(cur_headers, "vendor")


def silver_customers(cur_headers: DataFrame) -> DataFrame:
    return _party(cur_headers, "customer")


LOOKUP_BYTES = 64 << 20


def lookup_table(parties: DataFrame, role: str) -> DataFrame:
    """Stored parties, to be sent to every task of a lookup when their text is measured to be small.

    Otherwise both sides of the lookup are shuffled, as all invoices would be
    for each role.
    """
    text = F.octet_length(f"{role}_name") + F.coalesce(F.octet_length(f"{role}_address"), F.lit(0)) + F.lit(8)
    size = parties.agg(F.sum(text)).first()[0] or 0
    return F.broadcast(parties) if size <= LOOKUP_BYTES else parties


def lookup_party(df: DataFrame, parties: DataFrame, role: str, match: str = "name") -> DataFrame:
    """Adds ``<role>_id`` by a left join on the party name.

    ``match="name"`` joins every party row with the same name, so a name
    printed with two addresses yields two rows (the default);
    ``match="name_address"`` also requires a null-safe equal address.
    A null name matches nothing and keeps one row with a null id.
    """
    name, address, key = f"{role}_name", f"{role}_address", f"{role}_id"
    p = parties.select(F.col(name).alias("_pn"), F.col(address).alias("_pa"), key)
    cond = F.col(name) == F.col("_pn")
    if match == "name_address":
        cond = cond & F.col(address).eqNullSafe(F.col("_pa"))
    return df.join(p, cond, "left").drop("_pn", "_pa")


def default_currency(col: Column, default: str = "USD") -> Column:
    """A missing currency line means the default currency; an empty value stays ''."""
    return F.coalesce(col, F.lit(default))


def invoice_flags(total: Column, status: Column) -> list[Column]:
    """is_total_missing and is_extraction_failed; never null."""
    return [total.isNull().alias("is_total_missing"),
            status.eqNullSafe("FAILED").alias("is_extraction_failed")]


def silver_invoices(cur_headers: DataFrame, vendors: DataFrame, customers: DataFrame,
                    match: str = "name", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed invoices with party keys, quality flags and the header columns to ``keep``; no header is dropped."""
    j = lookup_party(cur_headers, vendors, "vendor", match)
    j = lookup_party(j, customers, "customer", match)
    return j.select(
        *keep, "invoice_number",
        valid_date(F.col("invoice_date")).alias("invoice_date"),
        "vendor_id", "vendor_name", "customer_id", "customer_name",
        to_money(F.col("subtotal")).alias("subtotal"),
        to_money(F.col("tax_amount")).alias("tax_amount"),
        to_money(F.col("total")).alias("total_amount"),
        default_currency(F.col("currency")).alias("currency"),
        "extraction_confidence", "extraction_status",
        *invoice_flags(F.col("total"), F.col("extraction_status")),
        F.col("extracted_at").alias("processed_at"),
    )


def calculation_mismatch(q: Column, p: Column, t: Column, tol: float = 0.01) -> Column:
    """|q * p - t| > tol on the doubles; false when any input is null."""
    return F.coalesce(F.abs(q * p - t) > F.lit(tol), F.lit(False))


def silver_line_items(cur_items: DataFrame) -> DataFrame:
    return cur_items.select(
        "file_name", "invoice_number", "line_number", "description",
        to_money(F.col("quantity")).alias("quantity"),
        to_money(F.col("unit_price")).alias("unit_price"),
        to_money(F.col("line_total")).alias("line_total"),
        calculation_mismatch(F.col("quantity"), F.col("unit_price"), F.col("line_total"))
        .alias("has_calculation_mismatch"),
        F.col("extracted_at").alias("processed_at"),
    )


def calculation_mismatch_items(cur_items: DataFrame, tol: float = 0.01) -> DataFrame:
    q, p, t = F.col("quantity"), F.col("unit_price"), F.col("line_total")
    return (cur_items.where(q.isNotNull() & p.isNotNull() & t.isNotNull()
                            & (F.abs(q * p - t) > F.lit(tol)))
            .select("file_name", "line_number", "invoice_number", "description",
                    "quantity", "unit_price", "line_total",
                    F.round(t - q * p, 2).alias("difference")))
