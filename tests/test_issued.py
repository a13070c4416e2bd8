"""Extracted against issued invoices, the history of corrections and the word index, each against a plain loop."""

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.plans import common, corrections, documents, issued, words
from ledgerflow.schemas import INPUT_SCHEMAS
from ledgerflow.sources.tables import read_input, read_table


def money(value):
    return None if value is None else Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def month(date):
    try:
        return dt.datetime.strptime(date, "%Y-%m-%d").date().replace(day=1)
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("which", ["small", "odd"])
def test_spend_gap(spark, request, which):
    root = request.getfixturevalue(which)
    by_number, wanted = defaultdict(list), defaultdict(Counter)
    truth = {r["invoice_number"]: r for r in read_input(spark, root, "invoice_truth").collect()}
    for h in documents.extracted_headers_from_files(spark, root).collect():
        total = money(h["total"])
        by_number[h["invoice_number"]].append(total)
        if h["invoice_number"] not in truth:
            wanted[month(h["invoice_date"])].update(unknown=total or 0, extracted_spend=total or 0)
    for number, t in truth.items():
        worth, totals = money(t["subtotal"]) + money(t["tax_amount"]), by_number[number]
        read = [x for x in totals if x is not None]
        wanted[month(t["invoice_date"])].update(
            issued_spend=worth, lost=0 if totals else -worth, repeated=worth * max(len(totals) - 1, 0),
            unread=-worth * (len(totals) - len(read)), misread=sum(x - worth for x in read), extracted_spend=sum(read))
    found = {r["month"]: r for r in issued.explain_spend_gap(spark, root).collect()}
    assert found.keys() == wanted.keys()
    for m, row in found.items():
        assert all(row[c] == wanted[m][c] for c in (*issued.GAP_PARTS, "extracted_spend")), m
        assert sum(row[c] for c in issued.GAP_PARTS) == row["extracted_spend"]


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_repairs(spark, request, scratch, which):
    root = request.getfixturevalue(which)
    truth = {r["invoice_number"]: r for r in read_input(spark, root, "invoice_truth").collect()}
    headers = documents.parse_header_fields(spark, root).join(documents.parse_invoice_amounts(spark, root), "path").collect()
    wanted = {}
    for h in headers:
        by, invoice = "number", truth.get(h["invoice_number"])
        if invoice and h["total"] is not None:
            continue
        if invoice is None:
            fits = [t for t in truth.values() if h["subtotal"] is not None and money(t["subtotal"]) == money(h["subtotal"])
                    and sum(h[c] is not None and h[c] == t[c] for c in issued.CONTENT) >= 2]
            by, invoice = ("content", fits[0]) if len(fits) == 1 else (None, None)
        total = money(h["total"])
        if total is None and invoice:
            total = money(invoice["subtotal"]) + money(invoice["tax_amount"])
        wanted[h["path"]] = (h["invoice_number"], by, invoice and invoice["invoice_number"], total)
    found = {r["path"]: tuple(r)[1:] for r in issued.repair_defective_invoices(spark, root, scratch).collect()}
    assert found == wanted and {by for _, by, _, _ in found.values()} >= {"number", "content"}
    stored = {r["path"]: r for r in read_table(spark, scratch, "repaired_headers").collect()}
    assert stored.keys() == {h["path"] for h in headers}
    assert all(stored[p]["total"] == w[3] and stored[p]["invoice_number"] == (w[2] or w[0]) for p, w in wanted.items())


def test_invoices_that_look_alike_are_not_guessed(spark):
    """Made-up invoices: two agree with the header in different fields, so neither is taken."""
    columns = "invoice_number string, invoice_date string, vendor_name string, customer_name string, subtotal double, worth decimal(28,2)"
    truth = spark.createDataFrame([("A", "2024-01-01", "v", "x", 5.0, Decimal(6)), ("B", "2024-01-02", "v", "c", 5.0, Decimal(7)),
                                   ("C", "2024-01-01", "w", "c", 9.0, Decimal(10))], columns)
    headers = spark.createDataFrame(
        [("both", None, "2024-01-01", "v", "c", 5.0), ("one", "", "2024-01-01", "v", None, 5.0),
         ("amount", "Z", "2024-01-01", "w", "c", 5.0), ("nulls", None, None, None, None, 5.0)],
        "path string, invoice_number string, invoice_date string, vendor_name string, customer_name string, subtotal double")
    found = {r["path"]: r["issued_number"] for r in issued.find_invoices(headers, truth).collect()}
    assert found == {"both": None, "one": "A", "amount": None, "nulls": None}


def test_history_in_any_order(spark, odd, scratch):
    log = common.header_log(spark, odd)
    rows = lambda df: sorted(map(str, df.collect()))
    whole = rows(corrections.invoice_versions(log))
    late = F.pmod(F.col("run_id"), F.lit(2)) == 0  # every other run comes late
    corrections.apply_readings(spark, scratch, log.where(~late), buckets=4)
    history = corrections.apply_readings(spark, scratch, log.where(late))
    assert rows(history) == whole
    assert rows(corrections.apply_readings(spark, scratch, log.where(late))) == whole
    last = history.where("valid_to is null").select("file_name", "total", "extraction_status")
    current = common.current_headers(spark, odd).select("file_name", "total", "extraction_status")
    assert last.exceptAll(current).isEmpty() and current.exceptAll(last).isEmpty()


def test_a_value_that_comes_back_opens_a_version(spark):
    names = common.HEADER_LOG_COLUMNS
    day = lambda d: dt.datetime(2024, 1, d)
    row = lambda run, total, vendor="v": tuple({"file_name": "f", "run_id": run, "extracted_at": day(run), "total": total,
                                                "vendor_name": vendor}.get(c) for c in names)
    log = spark.createDataFrame([row(4, 1.0), row(1, 1.0), row(2, 1.0), row(2, 1.0), row(3, None, "w")],
                                StructType([INPUT_SCHEMAS["extracted_headers"][c] for c in names]))
    found = [(r["version"], r["readings"], r["changed_fields"], r["total"]) for r in
             corrections.invoice_versions(log).orderBy("version").collect()]
    assert found == [(1, 2, [], 1.0), (2, 1, ["total", "vendor_name"], None), (3, 1, ["total", "vendor_name"], 1.0)]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_word_index(spark, request, scratch, which):
    root = request.getfixturevalue(which)
    texts = {r["path"]: Counter(re.findall(r"[^\W_]+", r["text"].lower()))
             for r in documents.extract_document_text(spark, root).collect()}
    files = Counter(word for counts in texts.values() for word in counts)
    index = words.index_invoice_words(spark, root, scratch)
    assert {(r["word"], r["path"]): (r["occurrences"], r["files"]) for r in index.collect()} == {
        (word, path): (n, files[word]) for path, counts in texts.items() for word, n in counts.items()}
    found = {r["path"] for r in words.find_documents(index, "USD, Consulting (HOURLY) usd").collect()}
    assert found and found == {p for p, counts in texts.items() if counts.keys() >= {"usd", "consulting", "hourly"}}
    assert words.find_documents(index, " -- ").isEmpty()
