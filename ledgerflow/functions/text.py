"""Column expressions for the labelled text of invoice documents.

Everything here builds JVM-side Catalyst expressions, so parsing stays inside
the scan stage with no Python evaluation and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it within Latin-1: tab, LF, VT, FF,
# CR, the four separators 0x1C-0x1F, space, NEL (0x85) and no-break space (0xA0).
WS = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0]"

# Header labels of an invoice document, in layout order.
TEXT_LABELS = {
    "invoice_number": "Invoice Number:",
    "invoice_date": "Invoice Date:",
    "currency": "Currency:",
    "vendor_name": "Vendor:",
    "vendor_address": "Vendor Address:",
    "customer_name": "Customer:",
    "customer_address": "Customer Address:",
}
AMOUNT_LABELS = {
    "subtotal": "Subtotal:",
    "tax_rate_pct": "Tax Rate:",
    "tax_amount": "Tax Amount:",
    "total": "Total Amount:",
}
HEADER_LABELS = list(TEXT_LABELS.values()) + list(AMOUNT_LABELS.values())
ITEMS_MARKER = "--- Line Items ---"

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A whole number with an optional sign.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space (see ``WS``)."""
    return F.regexp_replace(col, rf"^{WS}+|{WS}+\z", "")


def value_after_colon(line: Column) -> Column:
    """Stripped text after the first colon of a line."""
    return strip(F.substr(line, F.instr(line, ":") + 1))


def parse_decimal(text: Column) -> Column:
    """Double value of a plain decimal (surrounding white space allowed), else null."""
    t = strip(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def parse_amount(text: Column) -> Column:
    """Money as printed: commas dropped, then a plain decimal, else null."""
    return parse_decimal(F.replace(text, F.lit(","), F.lit("")))


def parse_percent(text: Column) -> Column:
    """Whole percent: every '%' dropped, then a whole number, else null."""
    v = strip(F.replace(text, F.lit("%"), F.lit("")))
    return F.when(v.rlike(PLAIN_INTEGER), v.try_cast("int"))


def starts_with_label(line: Column, labels=HEADER_LABELS) -> Column:
    cond = F.lit(False)
    for label in labels:
        cond = cond | line.startswith(label)
    return cond
