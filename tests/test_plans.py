"""Plan checks: parsing stays in the scan stage, scans read only needed columns,
and the current-state selection reduces rows before its shuffle."""

import re

from ledgerflow.plans import documents, reports, star
from ledgerflow.plans.words import counted_words


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_extraction_has_no_python_and_no_bytes_in_shuffles(spark, medium):
    plan = _plan(documents.parse_invoice_line_items(spark, medium))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # Details of each operator follow the tree: what an exchange takes in must be parsed rows.
    df = documents.parse_invoice_line_items(spark, medium)
    details = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    exchanges = [part for part in details.split("\n\n") if re.match(r"\(\d+\) Exchange", part)]
    assert exchanges and not any("content" in part for part in exchanges)


def test_header_queries_read_no_items(spark, medium):
    for job in (star.quality_status_counts, star.invoice_star_view):
        assert "line_total" not in _plan(job(spark, medium))


def test_scan_prunes_columns_and_pushes_filters(spark, medium):
    df = reports.spend_by_vendor(spark, medium)
    plan = _plan(df)
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l][0]
    assert "customer_address" not in scan and "vendor_name" in scan
    files = documents.scan_invoice_files(spark, medium)
    scan = [l for l in _plan(files).splitlines() if "FileScan parquet" in l][0]
    assert "StringEndsWith(path,.pdf)" in scan and "content" not in scan


def test_current_state_reduces_before_shuffle(spark, medium):
    plan = _plan(reports.kpi_invoice_count(spark, medium))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_words_are_counted_within_their_document(spark):
    """No task keeps the words of several documents in memory to count them."""
    documents = spark.createDataFrame([("/a", ["b A b", "é2 a-B"]), ("/b", ["b"]), ("/c", []), ("/d", ["--"])],
                                      "path string, lines array<string>")
    counted = counted_words(documents)
    assert "Aggregate" not in counted._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, counted.collect())) == [("/a", "a", 2), ("/a", "b", 3), ("/a", "é2", 1), ("/b", "b", 1)]
