"""The current state of the log and the party keys of invoices take no more shuffles than they need."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import current as C
from ledgerflow.operators import silver as S
from ledgerflow.plans import common, publish


@pytest.fixture()
def large(spark):
    """Joins are planned as for tables that are too large to broadcast."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def plan_of(df):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def test_items_are_shuffled_once(spark, small, large):
    items = common.item_log(spark, small)
    assert plan_of(C.latest_items(items)).count("Exchange") == 1
    of_run = C.items_of_run(items, common.header_log(spark, small))
    assert plan_of(of_run).count("Exchange") == 2  # items and headers


def test_state_merged_in_buckets_is_shuffled_once(spark, small, large):
    placed = lambda df: df.withColumn("bucket", F.pmod(F.xxhash64("file_name"), F.lit(5)))
    headers, items = placed(common.header_log(spark, small)), placed(common.item_log(spark, small))
    early = F.col("run_id") < 500
    for merged, expected in (
            (publish.merge_latest(headers.where(early), headers.where(~early), "bucket"), C.current_headers(headers)),
            (C.latest_items(items, "bucket"), C.latest_items(items))):
        plan = plan_of(merged)
        assert plan.count("Exchange") == plan.count("Exchange hashpartitioning(bucket") == 1
        assert merged.exceptAll(expected).isEmpty() and expected.exceptAll(merged).isEmpty()


def test_latest_items_of_odd_rows(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    rows = [("a", 1, day(1), 1), ("a", 2, day(1), 1), ("a", 1, day(2), 2), ("a", 1, day(2), 2), ("a", 3, day(2), 2), ("a", 9, day(2), 1),
            ("b", 1, day(1), 1), ("b", 2, None, 5), ("b", None, day(1), 1), ("c", 1, None, 1), ("d", 1, day(3), None), ("d", 1, day(2), 1),
            (None, 1, day(1), 1), ("e", 1, day(3), None), ("e", 2, day(3), 1)]
    items = spark.createDataFrame(rows, "file_name string, line_number long, extracted_at timestamp, run_id long")
    found = {tuple(r) for r in C.latest_items(items).select("file_name", "line_number").collect()}
    assert found == {("a", 1), ("a", 3), ("b", 1), ("b", None), ("e", 2)} and C.latest_items(items).count() == 5


def test_invoices_are_not_shuffled_to_look_up_few_parties(spark, small, large, monkeypatch):
    headers = common.header_log(spark, small)
    parties = S.silver_vendors(headers), S.silver_customers(headers)
    keyed = lambda: S.silver_invoices(headers, *(S.lookup_table(p, role) for p, role in zip(parties, ("vendor", "customer"))))
    few = keyed()
    assert "SortMergeJoin" not in plan_of(few)
    monkeypatch.setattr(S, "LOOKUP_BYTES", 1000)
    many = keyed()
    assert "BroadcastHashJoin" not in plan_of(many)
    assert few.exceptAll(many).isEmpty() and many.exceptAll(few).isEmpty()
