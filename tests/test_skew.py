"""Skewed inputs: one vendor with a third of the invoices and one file re-read in many runs.

The rows are made up for the test.
"""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.operators import current as C
from ledgerflow.operators import measures as M
from ledgerflow.plans import star as T
from ledgerflow.plans.common import HEADER_LOG_COLUMNS

SCHEMA = ("file_name string, invoice_number string, invoice_date string, currency string, "
          "vendor_name string, vendor_address string, customer_name string, customer_address string, "
          "subtotal double, tax_rate_pct int, tax_amount double, total double, extraction_status string, "
          "extraction_confidence double, extracted_at timestamp, run_id bigint")


def test_hot_vendor_and_hot_file(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = []
    for k in range(3000):
        vendor = "Hot Vendor" if k % 3 == 0 else f"Vendor {k % 50}"
        rows.append((f"f{k}.pdf", f"N{k}", "2025-01-01", "USD", vendor, "1 Road", "C", "2 Road",
                     10.0, 0, 0.0, float(k % 7), "SUCCESS", 0.95, t0, 1))
    # One file read again in 500 later runs; only the last run counts.
    for r in range(2, 502):
        rows.append(("f0.pdf", "N0", "2025-01-01", "USD", "Hot Vendor", "1 Road", "C", "2 Road",
                     10.0, 0, 0.0, float(r), "SUCCESS", 0.95, t0 + dt.timedelta(hours=r), r))
    df = spark.createDataFrame(rows, SCHEMA).repartition(8)
    assert df.columns == HEADER_LOG_COLUMNS
    got = {r["vendor_name"]: r["total_spend"] for r in M.spend_by_vendor(C.typed_invoices(C.current_headers(df))).collect()}
    latest = {}
    for row in rows:
        if row[0] not in latest or (row[14], row[15]) > (latest[row[0]][14], latest[row[0]][15]):
            latest[row[0]] = row
    expected = defaultdict(Decimal)
    for row in latest.values():
        expected[row[4]] += Decimal(str(row[11])).quantize(Decimal("0.01"))
    assert got == dict(expected)


def test_a_number_on_many_items_and_invoices_is_joined_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(T, "SLICE_ITEMS", 10)
    numbers = [""] * 95 + ["A", "B", "B", "lost", None]
    items = spark.createDataFrame([(f"f{k}.pdf", k, n) for k, n in enumerate(numbers)],
                                  "file_name string, line_number bigint, invoice_number string")
    invoices = [("", k) for k in range(40)] + [("A", 40), ("B", 41), ("B", 42), ("unused", 43), (None, 44)]
    joined = T.star_line_items(T.Star(None, None, None, None, items),
                               spark.createDataFrame(invoices, "invoice_number string, vendor_id bigint"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = [(k, n, v) for k, n in enumerate(numbers)
                for v in [v for m, v in invoices if n is not None and m == n] or [None]]
    assert sorted(map(str, [(r["line_number"], r["invoice_number"], r["vendor_id"]) for r in rows])) == sorted(map(str, expected))
    assert len({r["task"] for r in rows if r["invoice_number"] == ""}) > 2
