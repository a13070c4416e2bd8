"""Document extraction: PDF bytes to one header and zero or more item lines.

All parsing is expressed with built-in array functions over the document's
lines, so it runs inside the scan stage: no Python worker, no shuffle between
reading a file and producing its header and items. Order-dependent rules
("last line wins", "number seen so far") use line positions instead of a loop.

Rules, per document:
  * lines are the shown strings of the first content stream, stripped;
  * a line starting with a label (case-sensitive) sets that field to the
    stripped text after its first colon; for text fields the last line wins
    and an empty value is '' (not null);
  * subtotal and tax amount: the last value that is a plain decimal once
    commas are dropped; tax rate: the last whole number once '%' is dropped;
  * total: the last total line wins even when unreadable, and any unreadable
    total line makes the extraction PARTIAL;
  * no 'Invoice Number:' line at all: FAILED with confidence 0.0;
  * items follow the first '--- Line Items ---' line; each later line that
    is not a header line and has four or more '|'-separated fields is an item
    when its quantity, unit price and total are plain decimals (commas are
    dropped from price and total, not from quantity). An item carries the
    invoice number of the last number line above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import pdf
from ..functions.text import (AMOUNT_LABELS, HEADER_LABELS, ITEMS_MARKER, TEXT_LABELS,
                              parse_amount, parse_decimal, parse_percent, starts_with_label,
                              strip, value_after_colon)
from ..sources.landing import file_name, is_pdf_path

SUCCESS, PARTIAL, FAILED = "SUCCESS", "PARTIAL", "FAILED"
CONFIDENCE = 0.95  # fixed confidence of a readable extraction

HEADER_TEXT_COLUMNS = list(TEXT_LABELS)
HEADER_AMOUNT_COLUMNS = ["subtotal", "tax_rate_pct", "tax_amount", "total"]
STATUS_COLUMNS = ["extraction_status", "extraction_confidence"]
HEADER_COLUMNS = HEADER_TEXT_COLUMNS + HEADER_AMOUNT_COLUMNS + STATUS_COLUMNS
ITEM_COLUMNS = ["invoice_number", "description", "quantity", "unit_price", "line_total", "line_number"]


def _last(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(-1))


def _label_lines(lines: Column, label: str) -> Column:
    return F.filter(lines, lambda l: l.startswith(label))


def text_field(lines: Column, label: str) -> Column:
    """Value of the last line with ``label``; null when there is none."""
    return value_after_colon(_last(_label_lines(lines, label)))


def last_parsed(lines: Column, label: str, parse) -> Column:
    """Last value under ``label`` that ``parse`` accepts (bad ones skipped)."""
    values = F.transform(_label_lines(lines, label), lambda l: parse(value_after_colon(l)))
    return _last(F.filter(values, lambda v: v.isNotNull()))


def header_fields(lines: Column) -> dict[str, Column]:
    """Header columns of one document from its stripped lines."""
    out = {name: text_field(lines, label) for name, label in TEXT_LABELS.items()}
    out["subtotal"] = last_parsed(lines, AMOUNT_LABELS["subtotal"], parse_amount)
    out["tax_rate_pct"] = last_parsed(lines, AMOUNT_LABELS["tax_rate_pct"], parse_percent)
    out["tax_amount"] = last_parsed(lines, AMOUNT_LABELS["tax_amount"], parse_amount)
    totals = _label_lines(lines, AMOUNT_LABELS["total"])
    out["total"] = parse_amount(value_after_colon(_last(totals)))
    unreadable_total = F.exists(totals, lambda l: parse_amount(value_after_colon(l)).isNull())
    has_number = F.exists(lines, lambda l: l.startswith(TEXT_LABELS["invoice_number"]))
    out["extraction_status"] = (F.when(~has_number, F.lit(FAILED))
                                .when(unreadable_total, F.lit(PARTIAL))
                                .otherwise(F.lit(SUCCESS)))
    out["extraction_confidence"] = F.when(~has_number, F.lit(0.0)).otherwise(F.lit(CONFIDENCE))
    return out


def _field(parts: Column, i: int, label: str, drop_commas: bool) -> Column:
    v = F.replace(F.get(parts, i), F.lit(label), F.lit(""))
    v = strip(v)
    if drop_commas:
        return parse_amount(v)
    return parse_decimal(v)


def item_lines(lines: Column, marker: Column | None = None, number_lines: Column | None = None) -> Column:
    """array<struct<invoice_number, description, quantity, unit_price, line_total, line_number>>.

    ``marker`` and ``number_lines`` may be given as columns computed once per
    document (see ``parse_lines``) so they are not re-evaluated per line.
    """
    indexed = F.transform(lines, lambda s, i: F.struct(i.alias("i"), s.alias("s")))
    if marker is None:
        marker = items_marker(lines)
    if number_lines is None:
        number_lines = invoice_number_lines(lines)
    candidates = F.filter(
        indexed,
        lambda e: (marker > 0) & (e["i"] >= marker)
        & ~starts_with_label(e["s"], HEADER_LABELS + [ITEMS_MARKER])
        & e["s"].contains("|"),
    )
    parsed = F.transform(
        candidates,
        lambda e: F.struct(
            e["i"].alias("i"),
            F.transform(F.split(e["s"], r"\|", -1), lambda p: strip(p)).alias("parts"),
        ),
    )
    typed = F.transform(
        parsed,
        lambda e: F.struct(
            value_after_colon(_last(F.filter(number_lines, lambda n: n["i"] < e["i"]))["s"])
            .alias("invoice_number"),
            F.get(e["parts"], 0).alias("description"),
            _field(e["parts"], 1, "Qty: ", False).alias("quantity"),
            _field(e["parts"], 2, "Unit Price: ", True).alias("unit_price"),
            _field(e["parts"], 3, "Total: ", True).alias("line_total"),
            (F.size(e["parts"]) >= 4).alias("ok"),
        ),
    )
    accepted = F.filter(
        typed,
        lambda t: t["ok"] & t["quantity"].isNotNull() & t["unit_price"].isNotNull()
        & t["line_total"].isNotNull(),
    )
    return F.transform(
        accepted,
        lambda t, k: F.struct(
            t["invoice_number"].alias("invoice_number"),
            t["description"].alias("description"),
            t["quantity"].alias("quantity"),
            t["unit_price"].alias("unit_price"),
            t["line_total"].alias("line_total"),
            (k + 1).cast("bigint").alias("line_number"),
        ),
    )


def items_marker(lines: Column) -> Column:
    """1-based position of the first item-section marker line, 0 when there is none."""
    return F.array_position(F.transform(lines, lambda s: s.startswith(ITEMS_MARKER)), True)


def invoice_number_lines(lines: Column) -> Column:
    """array<struct<i, s>> of the 'Invoice Number:' lines with their 0-based positions."""
    indexed = F.transform(lines, lambda s, i: F.struct(i.alias("i"), s.alias("s")))
    return F.filter(indexed, lambda e: e["s"].startswith(TEXT_LABELS["invoice_number"]))


def with_lines(files: DataFrame, *keep: str) -> DataFrame:
    """Landing rows of '.pdf' paths with ``file_name``, ``lines`` and the columns to ``keep``; content is dropped here.

    Documents are parsed by the tasks that read them, so their bytes never cross the network.
    """
    return (files.where(is_pdf_path(F.col("path")))
            .select("path", "modified_at", *keep, file_name(F.col("path")).alias("file_name"),
                    pdf.document_lines(F.col("content")).alias("lines")))


def parse_lines(df: DataFrame, items: bool = True) -> DataFrame:
    """Adds the header columns (and an ``items`` array) parsed from ``lines``."""
    cols = [F.col(c) for c in df.columns]
    fields = header_fields(F.col("lines"))
    cols += [fields[c].alias(c) for c in HEADER_COLUMNS]
    if not items:
        return df.select(*cols)
    # Per-document helpers first, so the item expression reads them instead of recomputing.
    helpers = df.select("*", items_marker(F.col("lines")).alias("_marker"),
                        invoice_number_lines(F.col("lines")).alias("_numbers"))
    cols.append(item_lines(F.col("lines"), F.col("_marker"), F.col("_numbers")).alias("items"))
    return helpers.select(*cols)


def current_versions(df: DataFrame) -> DataFrame:
    """Keeps each path's latest version (exact copies count once).

    Applied after parsing, so only the parsed rows are shuffled by path; the
    document bytes stay where they were read.
    """
    w = Window.partitionBy("path").orderBy(F.col("modified_at").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def distinct_versions(df: DataFrame) -> DataFrame:
    """One row per (path, modified_at): exact repeated listings count once."""
    w = Window.partitionBy("path", "modified_at").orderBy(F.col("file_name"))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def parsed_current_documents(files: DataFrame, items: bool = True) -> DataFrame:
    """Current '.pdf' files with lines, header columns and (optionally) items."""
    return current_versions(parse_lines(with_lines(files), items=items))


def explode_items(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """One row per accepted item, keeping ``keys`` of its document."""
    return (parsed.select(*keys, F.explode("items").alias("it"))
            .select(*keys, *[F.col("it")[c].alias(c) for c in ITEM_COLUMNS]))


def stamp_extraction(df: DataFrame, at=None) -> DataFrame:
    """Adds ``extracted_at``: the run's start (one value for all rows)."""
    ts = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn("extracted_at", ts)
