"""Publishing jobs: written tables, reruns, stable keys, the duplicate stop and the merge."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import current as C
from ledgerflow.plans import common, publish
from ledgerflow.sources.tables import read_input, read_table


def test_publish_gold_writes_star_and_reruns_cleanly(spark, small, scratch):
    fact_rows = publish.publish_gold_star(spark, small, out=scratch).count()
    first = {t: read_table(spark, scratch, t).count() for t in publish.SILVER_TABLES + publish.GOLD_TABLES}
    ids = read_table(spark, scratch, "silver_vendors").collect()
    publish.publish_gold_star(spark, small, out=scratch)
    again = {t: read_table(spark, scratch, t).count() for t in publish.SILVER_TABLES + publish.GOLD_TABLES}
    assert first == again and fact_rows == first["gold_fact_invoices"]
    assert sorted(ids, key=str) == sorted(read_table(spark, scratch, "silver_vendors").collect(), key=str)
    v = read_table(spark, scratch, "silver_vendors")
    assert v.select("vendor_id").distinct().count() == v.count() and v.where("vendor_id <= 0").count() == 0


def test_duplicates_stop_gold_publish(spark, small, scratch):
    dups = publish.K.duplicate_invoice_numbers(common.current_headers(spark, small))
    assert dups.count() > 0
    with pytest.raises(publish.DuplicateInvoiceNumbers):
        publish.publish_gold_star(spark, small, out=scratch, on_duplicates="stop")


def test_extraction_writes_both_tables(spark, small, scratch):
    headers = publish.extract_invoice_documents(spark, small, out=scratch)
    items = read_table(spark, scratch, publish.BRONZE_ITEMS)
    assert headers.count() == headers.select("file_name").distinct().count() > 0
    assert items.count() > 0 and headers.select("extracted_at").distinct().count() == 1


def test_quarantine_list_needs_no_second_reading(spark, odd, scratch):
    publish.extract_invoice_documents(spark, odd, out=scratch)
    files = read_input(spark, odd, "invoice_files")
    stored, expected = read_table(spark, scratch, "quarantined_files"), publish.quarantine(files)
    assert sorted(stored.collect()) == sorted(expected.collect()) and stored.where("reason = 'no_text'").count() > 0
    listed = publish.quarantine(files, read_table(spark, scratch, "textless_files"))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (expected, listed)]
    assert ["content#" in plan for plan in plans] == [True, False]


def test_merge_is_order_independent_and_idempotent(spark, medium, scratch):
    log = common.header_log(spark, medium)
    items = common.item_log(spark, medium)
    runs = sorted(r[0] for r in log.select("run_id").distinct().collect())
    cut = runs[len(runs) // 2]
    early, late = log.where(F.col("run_id") <= cut), log.where(F.col("run_id") > cut)
    a = publish.merge_latest(publish.merge_latest(None, early), late)
    b = publish.merge_latest(publish.merge_latest(None, late), early)
    c = publish.merge_latest(a, late)
    expected = C.current_headers(log)
    for df in (a, b, c):
        assert df.exceptAll(expected).count() == 0 and expected.exceptAll(df).count() == 0
    state = scratch
    publish.merge_into_state(spark, state, early, items.where(F.col("run_id") <= cut), 0)
    publish.merge_into_state(spark, state, late, items.where(F.col("run_id") > cut), 1)
    merged = read_table(spark, state, "current_headers/v1")
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0
    merged_items = read_table(spark, state, "current_items/v1")
    expected_items = C.items_of_run(items, expected)
    assert merged_items.exceptAll(expected_items).count() == 0
    assert expected_items.exceptAll(merged_items).count() == 0


def test_incremental_extract_appends_once(spark, medium, scratch):
    full = publish.extract_invoice_documents(spark, medium, out=scratch).count()
    first = publish.incremental_extract(spark, medium, scratch)
    new = read_input(spark, medium, "invoice_files").where(
        "modified_at > timestamp'2025-07-01 00:00:00+00:00' and path like '%.pdf'").select("path", "modified_at").distinct()
    assert first.count() == new.count() > 0
    mark = publish.read_mark(spark, scratch)
    assert publish.incremental_extract(spark, medium, scratch) is None
    assert publish.read_mark(spark, scratch) == mark
    assert read_table(spark, scratch, publish.BRONZE_HEADERS).count() == full + new.count()


def test_retried_incremental_run_finds_each_version_once(spark, medium, scratch, monkeypatch):
    files = read_input(spark, medium, "invoice_files")
    files.where("modified_at < timestamp'2025-10-01 00:00:00+00:00'").write.parquet(f"{scratch}/in/invoice_files.parquet")

    def half(frames, out, fmt):
        for name, df in frames.items():
            if publish.BRONZE_ITEMS in name:
                raise OSError("the item write fails")
            publish.write_table(df, out, name, fmt)

    with monkeypatch.context() as patched:
        patched.setattr(publish, "write_tables", half)
        with pytest.raises(OSError):
            publish.incremental_extract(spark, f"{scratch}/in", scratch)
    assert publish.read_mark(spark, scratch) == publish.DEFAULT_MARK
    publish.incremental_extract(spark, medium, scratch)  # more files have landed
    stored = read_table(spark, scratch, publish.BRONZE_HEADERS)
    assert stored.count() == stored.select("path", "modified_at").distinct().count() > 0


def test_run_time_does_not_depend_on_the_zone_of_the_machine(spark, small, scratch):
    at = dt.datetime(2025, 5, 1, 12, tzinfo=dt.timezone.utc)
    zone = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "America/New_York"
        time.tzset()
        stored = publish.extract_invoice_documents(spark, small, out=scratch, at=at)
        assert {r[0] for r in stored.select(F.unix_seconds("extracted_at")).distinct().collect()} == {int(at.timestamp())}
    finally:
        os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
        time.tzset()


def test_chain_counts_match_written_tables(spark, small, scratch):
    counts = {r["table_name"]: r["row_count"] for r in publish.documents_to_gold_star(spark, small, out=scratch).collect()}
    assert set(publish.SILVER_TABLES + publish.GOLD_TABLES) <= set(counts)
    for name, n in counts.items():
        assert read_table(spark, scratch, name).count() == n, name
