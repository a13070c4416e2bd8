"""Bringing a published gold star up to date with newly appended extraction runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import calendar as D
from ..operators import checks as K
from ..operators import current as C
from ..operators import gold as G
from ..operators import silver as S
from ..session import scratch_path
from ..sources.tables import read_table, write_tables
from ..sources.versions import BucketedTables, new_version, published_versions
from . import common
from .documents import utc_timestamp
from .publish import GOLD_TABLES, merge_latest, publish_star

DEFAULT_SINCE = "2025-07-01 00:00:00"


def header_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per new header: whether its file was added or changed, both totals and its quality."""
    compared = [c for c in common.HEADER_LOG_COLUMNS if c not in ("file_name", "extracted_at", "run_id")]
    before = old.select("file_name", F.struct(*compared).alias("before"), C.to_money(F.col("total")).alias("old_total"))
    after = C.typed_invoices(new).select("file_name", F.struct(*compared).alias("after"),
                                         F.col("total_amount").alias("new_total"), "data_quality_status")
    change = (F.when(F.col("before").isNull(), "added")
              .when(F.col("before").eqNullSafe(F.col("after")), "unchanged").otherwise("changed"))
    return after.join(before, "file_name", "left").select(
        "file_name", change.alias("change"), "old_total", "new_total", "data_quality_status")


def refresh_star(spark: SparkSession, out: str, header_batch: DataFrame, item_batch: DataFrame, buckets: int = 32) -> DataFrame:
    """Applies new log rows to the star kept in buckets under ``out``; returns what changed per file.

    Headers, items and both facts are dealt to buckets by file. Only buckets
    with a file in the batch are merged and written, never the older log. A
    party that appears or disappears can change the keys of other invoices
    that print its name, so their buckets are written as well. Dimensions
    are small and written whole.

    Everything becomes visible at once, as the next version. So a refresh
    that fails changes nothing, and the same rows applied twice change nothing
    either. Without a star under ``out`` the batch makes the first one.
    """
    tables = BucketedTables(spark, out, buckets)
    touched = tables.buckets_of(header_batch.select("file_name").union(item_batch.select("file_name")), "file_name")
    old = tables.read("current_headers", header_batch, touched)
    old_items = tables.read("current_items", item_batch, touched)
    others = tables.read("current_headers", header_batch, other_than=touched)
    placed = lambda rows: rows.withColumn("bucket", tables.bucket("file_name"))
    with new_version(spark, out) as folder:
        # Merged in the buckets they are stored in, the rows are shuffled once.
        headers = tables.write(folder, "current_headers", merge_latest(placed(old), placed(header_batch), "bucket"), touched)
        items = tables.write(folder, "current_items", C.latest_items(placed(old_items.unionByName(item_batch)), "bucket"), touched)
        new = headers.join(header_batch.select("file_name").distinct(), "file_name", "left_semi")
        changes = common.stored(header_changes(old, new), "star_changes")
        everything = others.unionByName(headers.drop("bucket"))
        write_tables({"gold_dim_vendor": S.silver_vendors(everything), "gold_dim_customer": S.silver_customers(everything),
                      "gold_dim_date": D.gold_dim_date(D.date_spine(C.typed_invoices(everything))),
                      "gold_duplicate_invoice_numbers": K.duplicate_invoice_numbers(everything)}, folder)
        parties = {role: read_table(spark, folder, f"gold_dim_{role}") for role in ("vendor", "customer")}
        rewritten = set(touched)
        for role, now in parties.items():
            before = read_table(spark, tables.folder, f"gold_dim_{role}") if tables.folder else now.limit(0)
            moved = now.exceptAll(before).union(before.exceptAll(now)).select(f"{role}_name").distinct()
            rewritten |= tables.buckets_of(everything.join(moved, f"{role}_name", "left_semi"), "file_name")
        invoices = placed(everything).where(F.col("bucket").isin(rewritten))
        vendors, customers = (S.lookup_table(now, role) for role, now in parties.items())
        facts = G.data_quality_status(S.silver_invoices(invoices, vendors, customers, keep=("bucket",))
                                      .withColumnRenamed("invoice_date", "date_key"))
        tables.write(folder, "gold_fact_invoices", facts.select(*G.FACT_INVOICE_COLUMNS, "bucket").repartition("bucket"), rewritten)
        tables.write(folder, "gold_fact_line_items", placed(G.gold_fact_line_items(S.silver_line_items(items))), touched)
        tables.write_parts(folder)
    return changes


def read_star(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The five gold tables of the latest version that ``refresh_star`` completed."""
    tables = BucketedTables(spark, out)
    star = {name: read_table(spark, tables.folder, name) for name in GOLD_TABLES if name.startswith("gold_dim")}
    for name in ("gold_fact_invoices", "gold_fact_line_items"):
        paths = {folder for (table, _), folder in tables.parts.items() if table == name}
        like = read_table(spark, f"{out}/{min(paths)}", name).drop("bucket") if paths else read_table(spark, tables.folder, name)
        star[name] = tables.read(name, like)
    return star


def refresh_gold_star_incrementally(spark: SparkSession, root: str, t: str = DEFAULT_SINCE,
                                    out: str | None = None) -> DataFrame:
    """Applies the runs extracted from ``t`` on to the star in ``out``.

    Without ``out`` there is no star yet: one is first published from the
    runs before ``t``, in a new folder.
    """
    headers, items = common.header_log(spark, root), common.item_log(spark, root)
    is_new = F.col("extracted_at") >= utc_timestamp(t)
    if out is None:
        out = scratch_path(spark, "star")
        refresh_star(spark, out, headers.where(~is_new), items.where(~is_new))
    return refresh_star(spark, out, headers.where(is_new), items.where(is_new))


REFRESH_GOLD_STAR_INCREMENTALLY_SQL = f"""
with ranked as (
  select *, extracted_at >= timestamptz '{DEFAULT_SINCE}+00' as is_new,
    row_number() over (partition by file_name, extracted_at >= timestamptz '{DEFAULT_SINCE}+00'
                       order by extracted_at desc, run_id desc) as place
  from extracted_headers),
old as (select * from ranked where place = 1 and not is_new),
new as (select * from ranked where place = 1 and is_new)
select n.file_name,
  case when o.file_name is null then 'added'
       when (select count(*) from (
         select o.invoice_number, o.invoice_date, o.currency, o.vendor_name, o.vendor_address, o.customer_name,
           o.customer_address, o.subtotal, o.tax_rate_pct, o.tax_amount, o.total, o.extraction_status, o.extraction_confidence
         intersect
         select n.invoice_number, n.invoice_date, n.currency, n.vendor_name, n.vendor_address, n.customer_name,
           n.customer_address, n.subtotal, n.tax_rate_pct, n.tax_amount, n.total, n.extraction_status, n.extraction_confidence)) = 1
       then 'unchanged' else 'changed' end as change,
  try_cast(try_cast(o.total as varchar) as decimal(18,2)) as old_total,
  try_cast(try_cast(n.total as varchar) as decimal(18,2)) as new_total,
  case when n.total is null or n.extraction_status = 'FAILED' then 'Has Issues' else 'Clean' end as data_quality_status
from new n left join old o on n.file_name = o.file_name"""


YEAR_STARTS = ("2024-01-01 00:00:00", "2025-01-01 00:00:00", "2026-01-01 00:00:00")


def publish_star_version(spark: SparkSession, out: str, header_log: DataFrame, item_log: DataFrame) -> str:
    """Publish the star of a log as the next version under ``out``; returns the version's folder."""
    with new_version(spark, out) as folder:
        publish_star(spark, header_log, item_log, folder)
    return folder


def publish_star_versions(spark: SparkSession, root: str, limits: tuple[str, ...] = YEAR_STARTS,
                          out: str | None = None) -> DataFrame:
    """Publish the star as it stood at each time limit and as it is now; rows and money of every table in each version.

    All of them are read back after the last publish.
    """
    out = out or scratch_path(spark, "star-versions")
    headers, items = common.header_log(spark, root), common.item_log(spark, root)
    as_of = {}
    for limit in (*limits, None):
        seen = F.lit(True) if limit is None else F.col("extracted_at") < utc_timestamp(limit)
        as_of[publish_star_version(spark, out, headers.where(seen), items.where(seen))] = limit
    amounts = {"gold_fact_invoices": "total_amount", "gold_fact_line_items": "line_total"}
    found = None
    for version, folder in published_versions(spark, out).orderBy("version").select("version", "folder").collect():
        path = f"{out}/{folder}"
        for name in GOLD_TABLES if path in as_of else ():
            limit = F.lit(None).cast("timestamp") if as_of[path] is None else utc_timestamp(as_of[path])
            amount = F.sum(amounts[name]) if name in amounts else F.lit(None)
            rows = read_table(spark, path, name).agg(F.count(F.lit(1)).alias("row_count"), amount.cast("decimal(28,2)").alias("amount"))
            rows = rows.select(F.lit(version).alias("version"), F.lit(name).alias("table_name"), limit.alias("as_of"), "row_count", "amount")
            found = rows if found is None else found.unionByName(rows)
    return found
