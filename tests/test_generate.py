"""Invoices made from their truth, and the files written for them."""

from pyspark.sql import functions as F

from ledgerflow.operators import extract as X
from ledgerflow.operators import generate as G
from ledgerflow.plans.corpus import generate_invoice_corpus
from ledgerflow.plans.documents import render_invoice_documents
from ledgerflow.sources.landing import read_document_folder

TRUTH = "invoice_number string, invoice_date string, vendor_name string, customer_name string, num_line_items int, " \
        "subtotal double, tax_amount double, total double, currency string, has_issue boolean"


def test_item_totals_add_up(spark):
    truth = spark.createDataFrame([(f"N/{n}", "2025-01-31", "A", "B", n, s, 1.0, None, "USD", True)
                                   for n, s in [(1, 0.01), (3, 100.0), (7, 99.99), (60, 0.5), (0, 5.0), (None, 5.0)]], TRUTH)
    for r in G.generate_invoices(truth).collect():
        assert r["file_name"] == r["invoice_number"].replace("/", "%2F") + ".pdf"
        if r["num_line_items"]:
            assert len(r["items"]) == r["num_line_items"]
            assert round(sum(i["line_total"] for i in r["items"]), 2) == r["subtotal"]


def test_written_files_hold_the_invoices(spark, small, scratch):
    for _ in range(2):  # the second run replaces the files of the first
        numbers = generate_invoice_corpus(spark, small, scratch).select("invoice_number")
    parsed = X.parsed_current_documents(read_document_folder(spark, f"{scratch}/documents"))
    assert parsed.count() == numbers.count() > 0
    assert parsed.select("invoice_number").exceptAll(numbers).isEmpty()


def test_rendered_documents_are_stored_as_files(spark, small, scratch):
    documents = render_invoice_documents(spark, small, f"{scratch}/out").select("file_name", "content")
    files = read_document_folder(spark, f"file:{scratch}/out").select(
        F.url_decode(F.regexp_extract("path", "[^/]*$", 0)).alias("file_name"), "content")
    assert files.count() == documents.count() and files.exceptAll(documents).isEmpty()


def test_documents_are_rendered_once(spark, small, scratch):
    """The result reads the stored documents instead of the extraction log."""
    read = render_invoice_documents(spark, small, f"{scratch}/out").inputFiles()
    assert read and not any("extracted_headers" in path for path in read)
