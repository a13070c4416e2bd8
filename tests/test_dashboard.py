"""Dashboard figures kept from run to run, and tables published as versions."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import measures as M
from ledgerflow.plans import common, dashboard
from ledgerflow.plans.documents import utc_timestamp
from ledgerflow.sources.tables import read_table, write_table
from ledgerflow.sources.versions import new_version, published_versions, version_folder


def values(visuals):
    """Visuals as a dictionary; numbers are compared as numbers."""
    number = lambda v: v if v is None else pytest.approx(float(v), rel=1e-12)
    return {(r["visual"], r["label"], r["measure"]): number(r["value"]) for r in visuals.collect()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stored_figures_equal_a_recomputation_after_each_batch_of_runs(spark, request, scratch, which):
    log = common.header_log(spark, request.getfixturevalue(which))
    limits = ["2023-09-01", "2024-10-01", "2025-07-15", "2027-01-01"]
    for start, end in zip(["2000-01-01", *limits], limits):
        batch = log.where((F.col("extracted_at") >= utc_timestamp(f"{start} 00:00:00"))
                          & (F.col("extracted_at") < utc_timestamp(f"{end} 00:00:00")))
        so_far = log.where(F.col("extracted_at") < utc_timestamp(f"{end} 00:00:00"))
        for _ in range(2):  # applying the same runs again changes nothing
            dashboard.apply_runs(spark, scratch, batch)
            wanted = M.dashboard_visuals(common.C.typed_invoices(common.C.current_headers(so_far)))
            assert values(dashboard.stored_visuals(spark, scratch)) == values(wanted)
    runs = read_table(spark, version_folder(spark, scratch), "dashboard_runs")
    assert runs.count() == log.select("extracted_at").distinct().count()


def test_runs_in_parts_give_the_same_cards(spark, small, scratch):
    whole = sorted(dashboard.update_dashboard_by_run(spark, small).collect())
    log = common.header_log(spark, small)
    dashboard.apply_runs(spark, scratch, log.where(F.col("extracted_at") < utc_timestamp("2025-01-01 00:00:00")))
    assert sorted(dashboard.update_dashboard_by_run(spark, small, scratch).collect()) == whole
    assert sorted(dashboard.update_dashboard_by_run(spark, small, scratch).collect()) == whole


def test_a_failing_write_leaves_readers_on_the_old_version(spark, scratch):
    numbers = spark.range(5)
    assert version_folder(spark, scratch) is None
    with new_version(spark, scratch) as folder:
        write_table(numbers, folder, "a")
        write_table(numbers, folder, "b")
    fails = numbers.select(F.when(F.col("id") > 3, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        with new_version(spark, scratch) as broken:
            write_table(numbers.limit(1), broken, "a")
            write_table(fails, broken, "b")
    current = version_folder(spark, scratch)
    assert current == folder and read_table(spark, current, "a").count() == read_table(spark, current, "b").count() == 5
    with new_version(spark, scratch) as newer:
        write_table(numbers.limit(2), newer, "a")
    assert version_folder(spark, scratch) == newer and version_folder(spark, scratch, 1) == folder
    assert read_table(spark, folder, "a").count() == 5
    assert [r["version"] for r in published_versions(spark, scratch).orderBy("version").collect()] == [1, 2]
