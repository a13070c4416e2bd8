"""Refreshing a published star, and tables published by name."""

import contextlib
import io

from pyspark.sql import functions as F

from ledgerflow.operators import current as C
from ledgerflow.plans import catalog, common, publish, refresh
from ledgerflow.plans.documents import utc_timestamp
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.versions import BucketedTables


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_refreshed_star_equals_a_full_publish(spark, small, scratch):
    full, grown = f"{scratch}/full", f"{scratch}/grown"
    publish.publish_gold_star(spark, small, out=full)
    headers, items = common.header_log(spark, small), common.item_log(spark, small)
    early = F.col("extracted_at") < utc_timestamp(refresh.DEFAULT_SINCE)
    refresh.refresh_star(spark, grown, headers.where(early), items.where(early))
    assert not same_rows(read_table(spark, full, "gold_fact_invoices"), refresh.read_star(spark, grown)["gold_fact_invoices"])
    for applied in range(2):
        changes = refresh.refresh_gold_star_incrementally(spark, small, out=grown)
        star = refresh.read_star(spark, grown)
        for name in publish.GOLD_TABLES:
            assert same_rows(read_table(spark, full, name), star[name]), name
        kinds = {r["change"] for r in changes.select("change").distinct().collect()}
        assert "added" in kinds if applied == 0 else kinds == {"unchanged"}


def test_a_refresh_only_writes_buckets_that_changed(spark, small, scratch):
    """One file is read again without items; then a vendor's second address changes other invoices of that vendor."""
    headers, items = common.header_log(spark, small), common.item_log(spark, small)
    refresh.refresh_star(spark, scratch, headers, items, buckets=60)
    before = BucketedTables(spark, scratch, 60)
    of_vendor = headers.groupBy("vendor_name").agg(F.count_distinct("file_name").alias("n")).where("n > 2 and vendor_name is not null")
    vendor = of_vendor.orderBy("n").first()["vendor_name"]
    again = C.current_headers(headers).where(F.col("vendor_name") == vendor).orderBy("file_name").limit(1)
    for years, column, value in ((9, "total", F.lit(1.0)), (10, "vendor_address", F.lit("9 New Road"))):
        batch = again.withColumns({column: value, "extracted_at": F.col("extracted_at") + F.make_interval(years=F.lit(years))})
        refresh.refresh_star(spark, scratch, batch, items.limit(0))  # goes on with 60 buckets
        headers = headers.unionByName(batch)
        after = BucketedTables(spark, scratch)
        moved = {name: {b for (table, b), folder in after.parts.items() if table == name and before.parts.get((name, b)) != folder}
                 for name in ("current_headers", "gold_fact_invoices", "gold_fact_line_items")}
        assert len(moved["current_headers"]) == 1 and moved["gold_fact_line_items"] <= moved["current_headers"] <= moved["gold_fact_invoices"]
        before = after
    assert 1 < len(moved["gold_fact_invoices"]) < 50
    whole = publish.publish_star(spark, headers, items, f"{scratch}/whole")
    star = refresh.read_star(spark, scratch)
    for name in publish.GOLD_TABLES:
        assert same_rows(whole[name], star[name]), name


def test_tables_are_published_by_name(spark, small, medium):
    first = catalog.publish_catalog_tables(spark, medium).collect()
    second = catalog.publish_catalog_tables(spark, small)
    rows = second.collect()
    assert {r["table_name"] for r in rows} == set(catalog.PUBLISHED_TABLES) and rows != first
    for name in ("silver_vendors", "gold_fact_invoices"):
        held = spark.table(name).toPandas()
        for r in (r for r in rows if r["table_name"] == name):
            column = held[r["column_name"]]
            assert held.columns[r["position"] - 1] == r["column_name"]
            assert (r["row_count"], r["null_count"], r["distinct_values"]) == (len(held), column.isna().sum(), column.nunique())
    assert sorted(catalog.publish_catalog_tables(spark, small).collect()) == sorted(rows)


def test_bucketed_facts_are_joined_where_they_lie(spark, small, scratch):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of real size
    try:
        for _ in range(2):  # the second run moves the names to new tables
            catalog.item_spend_without_copies(spark, small, scratch, buckets=5).collect()
        joined = catalog.billed_items(spark.table("invoices_by_number"), spark.table("items_by_number"))
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            joined.explain()
        assert "SortMergeJoin" in plan.getvalue() and "Exchange" not in plan.getvalue()
        assert joined.count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
