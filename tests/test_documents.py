"""Document rules on small hand-built invoices, and the render/extract round trip.

All party names, numbers and amounts below are made up for the tests.
"""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import pdf
from ledgerflow.operators import extract as X
from ledgerflow.plans import documents as D

BASE = [
    "INVOICE", "",
    "Invoice Number: INV-00001", "Invoice Date: 2025-03-14", "Currency: EUR", "",
    "Vendor: Harbor Supply", "Vendor Address: 1 Quay St", "",
    "Customer: Maple School", "Customer Address: 2 Hill Rd", "",
    "--- Line Items ---",
    "Paper (A4) | Qty: 2 | Unit Price: 50.00 | Total: 100.00",
    "Toner | Qty: 3 | Unit Price: 25.50 | Total: 76.50",
    "",
    "Subtotal: 176.50", "Tax Rate: 8%", "Tax Amount: 14.12", "Total Amount: 190.62",
]


def _replace(lines, old, new):
    return [new if l == old else l for l in lines]


def _drop(lines, prefix):
    return [l for l in lines if not l.startswith(prefix)]


def _items(n):
    return [f"Item {k} | Qty: 1 | Unit Price: 1.00 | Total: 1.00" for k in range(n)]


def _with_items(items):
    head = BASE[:13]
    tail = BASE[15:]
    return head + items + tail


CASES = {
    "base": BASE,
    "missing_total": _replace(BASE, "Total Amount: 190.62", "Total Amount: MISSING"),
    "dollar_total": _replace(BASE, "Total Amount: 190.62", "Total Amount: $190.62"),
    "no_total_line": _drop(BASE, "Total Amount:"),
    "missing_then_valid": BASE[:-1] + ["Total Amount: MISSING", "Total Amount: 190.62"],
    "no_number": _drop(BASE, "Invoice Number:"),
    "empty_number": _replace(BASE, "Invoice Number: INV-00001", "Invoice Number:"),
    "number_below_items": _drop(BASE, "Invoice Number:") + ["Invoice Number: INV-00001"],
    "second_vendor": BASE + ["Vendor: A: B"],
    "subtotal_then_na": BASE + ["Subtotal: 1,176.50", "Subtotal: n/a"],
    "fractional_rate": _replace(BASE, "Tax Rate: 8%", "Tax Rate: 7.5%"),
    "no_currency": _drop(BASE, "Currency:"),
    "item_above_marker": BASE[:12] + ["Stray | Qty: 1 | Unit Price: 1.00 | Total: 1.00"] + BASE[12:],
    "item_below_totals": BASE + ["Late | Qty: 1 | Unit Price: 1.00 | Total: 1.00"],
    "bad_items": _with_items(["Bolts | Qty: 1,000 | Unit Price: 1.00 | Total: 1000.00",
                              "Nuts | Qty: 1 | Unit Price: 1.00",
                              "A|B | Qty: 2 | Unit Price: 50.00 | Total: 100.00",
                              "Pens | 1 | 2 | 2 | note"]),
    "customer_item": _with_items(["Customer: Other | Qty: 1 | Unit Price: 1.00 | Total: 1.00"]),
    "items_33": _with_items(_items(33)),
    "items_34": _with_items(_items(34)),
    "escapes": _with_items(["Back\\slash (x) | Qty: 1 | Unit Price: 1.00 | Total: 1.00"]),
}


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(f"/landing/invoices/2025/03/{name}.pdf", dt.datetime(2025, 3, 15), lines)
            for name, lines in CASES.items()]
    df = spark.createDataFrame(rows, "path string, modified_at timestamp, lines array<string>")
    docs = df.select("path", "modified_at", pdf.render_pdf(F.col("lines"))["content"].alias("content"))
    # Two unreadable files: no content stream at all, and CRLF line ends around it.
    extra = spark.createDataFrame(
        [("/landing/invoices/2025/03/no_stream.pdf", dt.datetime(2025, 3, 15), b"%PDF-1.4\n%%EOF\n"),
         ("/landing/invoices/2025/03/crlf.pdf", dt.datetime(2025, 3, 15),
          b"stream\r\n(Invoice Number: INV-9) Tj\r\nendstream\r\n")],
        "path string, modified_at timestamp, content binary")
    out = X.parsed_current_documents(docs.unionByName(extra)).collect()
    return {r["file_name"][:-4]: r for r in out}


def test_base_document(parsed):
    r = parsed["base"]
    assert r["extraction_status"] == "SUCCESS" and r["extraction_confidence"] == 0.95
    assert r["total"] == 190.62 and r["subtotal"] == 176.5 and r["tax_rate_pct"] == 8
    assert [i["description"] for i in r["items"]] == ["Paper (A4)", "Toner"]
    assert [i["line_number"] for i in r["items"]] == [1, 2]


@pytest.mark.parametrize("case", ["missing_total", "dollar_total"])
def test_unreadable_total_is_partial(parsed, case):
    assert parsed[case]["total"] is None and parsed[case]["extraction_status"] == "PARTIAL"


def test_total_rules(parsed):
    assert parsed["no_total_line"]["total"] is None
    assert parsed["no_total_line"]["extraction_status"] == "SUCCESS"
    assert parsed["missing_then_valid"]["total"] == 190.62
    assert parsed["missing_then_valid"]["extraction_status"] == "PARTIAL"


def test_invoice_number_rules(parsed):
    r = parsed["no_number"]
    assert r["extraction_status"] == "FAILED" and r["extraction_confidence"] == 0.0
    assert len(r["items"]) == 2 and all(i["invoice_number"] is None for i in r["items"])
    assert parsed["empty_number"]["invoice_number"] == ""
    assert parsed["empty_number"]["extraction_status"] == "SUCCESS"
    below = parsed["number_below_items"]
    assert below["extraction_status"] == "SUCCESS" and below["invoice_number"] == "INV-00001"
    assert all(i["invoice_number"] is None for i in below["items"])


def test_text_and_amount_rules(parsed):
    assert parsed["second_vendor"]["vendor_name"] == "A: B"
    assert parsed["subtotal_then_na"]["subtotal"] == 1176.5
    assert parsed["fractional_rate"]["tax_rate_pct"] is None
    assert parsed["fractional_rate"]["extraction_status"] == "SUCCESS"
    assert parsed["no_currency"]["currency"] is None


def test_item_rules(parsed):
    assert [i["description"] for i in parsed["item_above_marker"]["items"]] == ["Paper (A4)", "Toner"]
    assert [i["description"] for i in parsed["item_below_totals"]["items"]][-1] == "Late"
    bad = parsed["bad_items"]["items"]
    assert [i["description"] for i in bad] == ["Pens"]
    assert (bad[0]["quantity"], bad[0]["unit_price"], bad[0]["line_total"]) == (1.0, 2.0, 2.0)
    cust = parsed["customer_item"]
    assert cust["items"] == [] and cust["customer_name"] == "Other | Qty: 1 | Unit Price: 1.00 | Total: 1.00"
    assert parsed["escapes"]["items"][0]["description"] == "Back\\slash (x)"


def test_page_holds_51_lines(parsed):
    assert len(parsed["items_33"]["items"]) == 33 and parsed["items_33"]["total"] == 190.62
    r = parsed["items_34"]
    assert len(r["items"]) == 34 and r["total"] is None and r["extraction_status"] == "SUCCESS"


def test_unreadable_files_fail(parsed):
    for case in ("no_stream", "crlf"):
        r = parsed[case]
        assert list(r["lines"]) == [] and r["extraction_status"] == "FAILED" and r["items"] == []


def test_rendered_documents_round_trip(spark, medium):
    """Rendering then extracting gives back the kept lines, blank ones dropped."""
    texts = {r["file_name"]: list(r["lines"]) for r in D.render_invoice_text(spark, medium).collect()}
    docs = D.render_invoice_documents(spark, medium).withColumn(
        "read", pdf.document_lines(F.col("content"))).collect()
    assert len(docs) == len(texts)
    for d in docs:
        content = bytes(d["content"])
        lines = texts[d["file_name"]]
        kept = [l.strip() for l in lines[: pdf.MAX_LINES] if l.strip()]
        assert [l for l in d["read"] if l] == kept
        assert d["truncated"] == (len(lines) > pdf.MAX_LINES)
        text = content.decode("latin-1")
        offsets = [int(x) for x in re.findall(r"(\d{10}) 00000 n", text)]
        for n, off in enumerate(offsets, start=1):
            assert text[off:].startswith(f"{n} 0 obj")
        xref = int(re.search(r"startxref\n(\d+)", text).group(1))
        assert text[xref:].startswith("xref")
        body = re.search(r"stream\n(.*)\nendstream", text, re.S).group(1)
        assert f"/Length {len(body)} " in text


@pytest.fixture()
def landed(spark, scratch):
    """A table root with made-up files: a document and its correction, a resent copy, and unreadable ones."""
    def document(lines):
        shown = "\n".join(f"({line.replace('(', chr(92) + '(').replace(')', chr(92) + ')')}) Tj" for line in lines)
        return f"%PDF-1.4\nstream\nBT\n{shown}\nET\nendstream\n%%EOF".encode("latin-1")

    late = _replace(BASE, "Total Amount: 190.62", "Total Amount: MISSING")
    files = [("/in/a.pdf", "2025-07-02 10:00:00", document(_drop(BASE, "Invoice Number"))),
             ("/in/a.pdf", "2025-07-03 10:00:00", document(BASE)),
             ("/in/b.pdf", "2025-06-01 00:00:00", document(late)),
             ("/in/empty.pdf", "2025-07-01 10:00:00", b""), ("/in/cut.pdf", "2025-07-01 11:00:00", b"%PDF-1.4"),
             ("/in/a.xml", "2025-07-01 12:00:00", document(BASE))]
    rows = [(p, dt.datetime.fromisoformat(t + "+00:00"), len(c), bytearray(c)) for p, t, c in files]
    spark.createDataFrame(rows, "path string, modified_at timestamp, size bigint, content binary") \
        .write.parquet(f"{scratch}/invoice_files.parquet")
    return scratch


def test_jobs_read_the_current_version_of_each_document(spark, landed):
    text = {r["path"]: r["text"] for r in D.extract_document_text(spark, landed).collect()}
    shown = "\n".join(line for line in BASE if line)
    assert text == {"/in/a.pdf": shown, "/in/empty.pdf": "", "/in/cut.pdf": "",
                    "/in/b.pdf": shown.replace("Total Amount: 190.62", "Total Amount: MISSING")}
    head = {r["path"]: r for r in D.parse_header_fields(spark, landed).collect()}["/in/a.pdf"]
    assert (head["invoice_number"], head["invoice_date"], head["currency"]) == ("INV-00001", "2025-03-14", "EUR")
    assert (head["vendor_name"], head["customer_address"]) == ("Harbor Supply", "2 Hill Rd")
    amounts = {r["path"]: r for r in D.parse_invoice_amounts(spark, landed).collect()}
    a, b = amounts["/in/a.pdf"], amounts["/in/b.pdf"]
    assert (a["subtotal"], a["tax_rate_pct"], a["tax_amount"], a["total"]) == (176.5, 8, 14.12, 190.62)
    assert a["extraction_status"] == "SUCCESS" and b["total"] is None
    assert amounts["/in/cut.pdf"]["extraction_status"] == "FAILED"
    items = [(r["description"], r["quantity"], r["unit_price"], r["line_total"], r["line_number"])
             for r in D.parse_invoice_line_items(spark, landed).where("path = '/in/a.pdf'").collect()]
    assert sorted(items) == [("Paper (A4)", 2.0, 50.0, 100.0, 1), ("Toner", 3.0, 25.5, 76.5, 2)]


def test_escapes_are_read_from_the_left(spark):
    """An escaped backslash before a bracket leaves that bracket as it is."""
    from ledgerflow.functions.pdf import unescape
    written = {r"a\\(b": r"a\(b", r"\(A4\)": "(A4)", r"\\\)": "\\)", r"c:\\x\y": r"c:\x\y", r"\\\\(": r"\\("}
    rows = spark.createDataFrame([(k,) for k in written], "s string").select("s", unescape(F.col("s")).alias("u")).collect()
    assert {r["s"]: r["u"] for r in rows} == written


def test_files_set_aside(spark, landed):
    got = {(r["path"], r["modified_at"].day, r["reason"]) for r in D.quarantine_unreadable_files(spark, landed).collect()}
    assert got == {("/in/a.pdf", 2, "superseded"), ("/in/empty.pdf", 1, "empty"), ("/in/cut.pdf", 1, "no_text"),
                   ("/in/a.xml", 1, "not_pdf")}


def test_null_amounts_are_printed_as_nothing(spark):
    from ledgerflow.operators.render import money_text
    row = spark.sql("select cast(null as double) as a, 12.5D as b, -3D as c").select(*map(money_text, map(F.col, "abc"))).first()
    assert tuple(row) == ("", "12.50", "-3.00")
