"""Extraction of the landed documents against what their issuers meant to print."""

from ledgerflow.plans import documents


def test_most_documents_agree_with_the_issued_invoices(spark, medium):
    rows = [r for r in documents.reconcile_extraction_with_truth(spark, medium).collect() if r["matched_files"]]
    assert len(rows) > 800
    share = lambda name: sum(bool(r[name]) for r in rows) / len(rows)
    assert share("vendor_agrees") > 0.9 and share("total_agrees") > 0.85
