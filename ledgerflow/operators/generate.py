"""Full invoices made from their known key figures, to test extraction against a known truth.

The truth of an invoice holds its parties, amounts and number of items. What
an invoice also needs, such as goods, addresses and a tax rate, is stood in
here by rules on the row itself, so the same truth always gives the same
documents and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import MONEY, to_money

# Invented goods and streets.
DESCRIPTIONS = [
    "Copier paper (A4, 5 reams)", "Toner cartridge", "Desk chair", "Standing desk", "Laptop",
    "Monitor 27in", "Network switch", "Cleaning service (monthly)", "Window cleaning",
    "Catering lunch (per head)", "Coffee beans 1kg", "Security patrol (night)", "CCTV camera",
    "Electrical inspection", "Light fittings", "Delivery charge", "Courier same-day",
    "Printing flyers (1000)", "Business cards (500)", "Consulting (hourly)",
]
STREETS = ["Mill Lane", "Canal Walk", "Depot Road", "Pier Street", "Forge Way", "Orchard Close"]

# Fields of the truth that a document shows, beside its number of items.
TEXT_FIELDS = ["invoice_number", "invoice_date", "currency", "vendor_name", "customer_name"]
AMOUNT_FIELDS = ["subtotal", "tax_amount", "total"]


def _pick(values: list[str], place: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(place, F.lit(len(values))) + 1).cast("int"))


def address_of(name: Column) -> Column:
    """A stand-in address, the same for every invoice of a party."""
    key = F.xxhash64(name)
    return F.concat((F.pmod(key, F.lit(200)) + 1).cast("string"), F.lit(" "), _pick(STREETS, F.shiftright(key, 8)))


def line_items(subtotal: Column, count: Column, key: Column) -> Column:
    """``count`` items whose totals add up to ``subtotal`` to the cent."""
    cents = F.coalesce(to_money(subtotal) * 100, F.lit(0)).cast("decimal(20,0)")

    def up_to(k):
        return F.floor(cents * k / count).cast("decimal(20,0)")

    def item(k):
        amount = ((up_to(k) - up_to(k - 1)) / 100).cast(MONEY).cast("double")
        return F.struct(_pick(DESCRIPTIONS, key + k).alias("description"), F.lit(1.0).alias("quantity"),
                        amount.alias("unit_price"), amount.alias("line_total"))

    return F.when(count > 0, F.transform(F.sequence(F.lit(1), count), item))


def generate_invoices(truth: DataFrame) -> DataFrame:
    """One full invoice per truth row, in the columns that ``render.invoice_lines`` lays out, and its items.

    A null total stays out of the document. File names are the invoice
    numbers, with characters that a file name can't hold escaped.
    """
    rate = F.coalesce(F.round(F.try_divide(F.col("tax_amount"), F.col("subtotal")) * 100).cast("int"), F.lit(0))
    return truth.select(
        *TEXT_FIELDS, *AMOUNT_FIELDS, "num_line_items", "has_issue",
        F.concat(F.url_encode(F.coalesce("invoice_number", F.lit(""))), F.lit(".pdf")).alias("file_name"),
        address_of(F.col("vendor_name")).alias("vendor_address"),
        address_of(F.col("customer_name")).alias("customer_address"),
        rate.alias("tax_rate_pct"),
        line_items(F.col("subtotal"), F.col("num_line_items"), F.xxhash64("invoice_number")).alias("items"))


def lost_fields(truth: Column, read: Column, items_found: Column) -> Column:
    """Names of the truth's fields, in order, that extraction did not give back.

    Texts must be equal and amounts within half a cent; two nulls agree.
    """
    lost = {c: ~truth[c].eqNullSafe(read[c]) for c in TEXT_FIELDS}
    lost |= {c: ~(truth[c].eqNullSafe(read[c]) | F.coalesce(F.abs(truth[c] - read[c]) <= 0.005, F.lit(False)))
             for c in AMOUNT_FIELDS}
    lost["num_line_items"] = ~truth["num_line_items"].cast("bigint").eqNullSafe(items_found)
    return F.array_compact(F.array(*[F.when(lost[c], F.lit(c)) for c in sorted(lost)]))
