"""Measure rules on four hand-built invoices (made up for the tests).

| number | date       | total  | tax   | status  | confidence |
| A      | 2025-01-10 | 100.00 | 5.00  | SUCCESS | 0.95 |
| B      | 2025-02-10 | 150.00 | 10.00 | SUCCESS | 0.95 |
| C      | 2025-02-20 | null   | 7.00  | PARTIAL | 0.95 |
| null   | 2025-04-30 | 50.00  | 0.00  | FAILED  | 0.0  |
"""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow.operators import calendar as cal
from ledgerflow.operators import current as C
from ledgerflow.operators import measures as M
from ledgerflow.plans import common, history, reports
from ledgerflow.operators.silver import silver_line_items
from ledgerflow.operators.summarize import invoice_rows, summarize
from ledgerflow.plans.common import HEADER_LOG_COLUMNS

SCHEMA = ("file_name string, invoice_number string, invoice_date string, currency string, "
          "vendor_name string, vendor_address string, customer_name string, customer_address string, "
          "subtotal double, tax_rate_pct int, tax_amount double, total double, extraction_status string, "
          "extraction_confidence double, extracted_at timestamp, run_id bigint")
T0 = dt.datetime(2025, 5, 1)


def _row(f, num, date, total, tax, status, conf, vendor="V1", at=T0, run=1):
    return (f, num, date, "USD", vendor, "1 Road", "C1", "2 Road", total, 5, tax, total, status, conf, at, run)


ROWS = [
    _row("a.pdf", "A", "2025-01-10", 100.0, 5.0, "SUCCESS", 0.95),
    _row("b.pdf", "B", "2025-02-10", 150.0, 10.0, "SUCCESS", 0.95, vendor="V2"),
    _row("c.pdf", "C", "2025-02-20", None, 7.0, "PARTIAL", 0.95),
    _row("d.pdf", None, "2025-04-30", 50.0, 0.0, "FAILED", 0.0),
    # An older run of a.pdf and a repeated row: neither may count.
    _row("a.pdf", "A", "2025-01-10", 999.0, 5.0, "SUCCESS", 0.95, at=dt.datetime(2025, 4, 1), run=0),
    _row("b.pdf", "B", "2025-02-10", 150.0, 10.0, "SUCCESS", 0.95, vendor="V2"),
]


@pytest.fixture(scope="module")
def log(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert df.columns == HEADER_LOG_COLUMNS
    return df


@pytest.fixture(scope="module")
def inv(log):
    return C.typed_invoices(C.current_headers(log))


def test_overall(inv):
    r = M.kpi_cards(inv).first()
    assert r["total_spend"] == Decimal("300.00") and r["invoice_count"] == 4
    assert r["avg_invoice_amount"] == Decimal("100.0000") and r["issue_rate"] == 0.5
    s = M.invoice_column_summaries(inv).first()
    assert s["sum_tax"] == Decimal("22.00") and abs(s["avg_confidence"] - 0.7125) < 1e-12
    q = {r["extraction_status"]: r for r in M.failed_by_extraction_status(inv).collect()}
    assert all(r["failed_extractions"] == 1 for r in q.values())


def test_month_over_month(inv):
    got = {(r["year"], r["month"]): r["mom_change"] for r in cal.spend_mom_change(inv).collect()}
    assert got == {(2025, 1): None, (2025, 2): 0.5, (2025, 3): -1.0, (2025, 4): None}


def test_blank_counts(inv):
    jan = {(r["year"], r["month"]): r for r in M.invoice_measures_by_month(inv).collect()}[(2025, 1)]
    assert jan["invoices_with_issues"] is None and jan["issue_rate"] is None
    by = {r["data_quality_status"]: r["invoices_with_issues"] for r in M.issues_by_quality_status(inv).collect()}
    assert by == {"Clean": 2, "Has Issues": 2}


def test_issue_rate_edges(spark, inv):
    empty = inv.limit(0)
    assert M.kpi_issue_rate(empty).first()["issue_rate"] == 0.0
    clean = inv.where("not has_issues")
    assert M.kpi_issue_rate(clean).first()["issue_rate"] is None


def test_previous_month_and_month_to_date(inv):
    prev = {r["date_key"]: r for r in cal.spend_previous_month(inv).collect()}
    assert prev[dt.date(2025, 3, 31)]["prev_day"] == dt.date(2025, 2, 28)
    assert prev[dt.date(2025, 3, 10)]["prev_day_spend"] == Decimal("150.00")
    mtd = {r["date_key"]: r["spend_mtd"] for r in cal.spend_month_to_date(inv).collect()}
    assert mtd[dt.date(2025, 2, 27)] == Decimal("150.00") and mtd[dt.date(2025, 3, 1)] is None


def test_summarize_rules(spark, log):
    items = spark.createDataFrame(
        [("a.pdf", "A", "Paper", 1.0, 60.0, 60.0, 1, T0, 1), ("a.pdf", "A", "Ink", 1.0, 40.0, 40.0, 2, T0, 1),
         ("b.pdf", "B", "Paper", 1.0, 150.0, 150.0, 1, T0, 1)],
        "file_name string, invoice_number string, description string, quantity double, unit_price double, "
        "line_total double, line_number bigint, extracted_at timestamp, run_id bigint")
    star = invoice_rows(C.current_headers(log)), silver_line_items(C.latest_items(items))
    # Rule 2: grouped by quality status, the issues measure ignores the grouping.
    by_q = {r["data_quality_status"]: r for r in
            summarize(*star, ["invoice_count", "invoices_with_issues"], by=["data_quality_status"]).collect()}
    assert by_q["Clean"]["invoices_with_issues"] == 2 and by_q["Has Issues"]["invoices_with_issues"] == 2
    # Rule 3: grouped by an item column, invoice spend repeats on every row.
    by_d = {r["description"]: r for r in
            summarize(*star, ["total_spend", "line_item_count"], by=["description"]).collect()}
    assert {r["total_spend"] for r in by_d.values()} == {Decimal("300.00")}
    assert by_d["Paper"]["line_item_count"] == 2
    # A vendor filter restricts invoices, then their items.
    v1 = summarize(*star, ["invoice_count", "total_line_item_spend"], filters={"vendor_name": "V1"}).first()
    assert v1["invoice_count"] == 3 and v1["total_line_item_spend"] == Decimal("100.00")
    nothing = summarize(*star, ["invoice_count", "issue_rate"], filters={"vendor_name": "nobody"}).first()
    assert nothing["invoice_count"] is None and nothing["issue_rate"] == 0.0


def test_summarize_month_over_month(spark, log):
    items = spark.createDataFrame([], "file_name string, invoice_number string, description string, "
                                      "quantity double, unit_price double, line_total double, "
                                      "line_number bigint, extracted_at timestamp, run_id bigint")
    star = invoice_rows(C.current_headers(log)), silver_line_items(C.latest_items(items))
    got = {(r["year"], r["month_number"]): r["spend_mom_change"] for r in
           summarize(*star, ["spend_mom_change"], by=["year", "month_number"]).collect()}
    assert got == {(2025, 2): 0.5, (2025, 3): -1.0}
    v1 = {(r["vendor_name"], r["month_number"]): r["spend_mom_change"] for r in
          summarize(*star, ["total_spend", "spend_mom_change"], by=["vendor_name", "year", "month_number"])
          .collect()}
    # V1: 100 in January, nothing in February (C has no total) -> -1.0; V2: 150 in February.
    assert v1[("V1", 2)] == -1.0 and v1[("V2", 3)] == -1.0 and v1[("V1", 1)] is None


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_summaries_count_every_invoice_and_item_once(spark, request, which):
    root = request.getfixturevalue(which)
    total = reports.summarize_measures(spark, root, ["total_spend", "invoice_count", "line_item_count"], by=[]).first()
    assert total["total_spend"] == reports.kpi_total_spend(spark, root).first()[0]
    assert total["invoice_count"] == reports.kpi_invoice_count(spark, root).first()[0]
    assert total["line_item_count"] == common.latest_items(spark, root).count()
    vendors = reports.summarize_measures(spark, root, ["total_spend", "invoice_count", "line_item_count"],
                                         by=["vendor_name"]).collect()
    for measure in ("total_spend", "invoice_count", "line_item_count"):
        assert sum(row[measure] or 0 for row in vendors) == total[measure]


@pytest.mark.parametrize("grain,by", [("all", []), ("year", ["year"]), ("quarter", ["year", "quarter"]), ("month", ["year", "month_number"])])
def test_change_is_the_same_as_in_the_period_report(spark, small, grain, by):
    got = reports.summarize_measures(spark, small, ["spend_mom_change"], by=["vendor_name", *by])
    expected = history.spend_change_by_vendor_and_period(spark, small).where(
        f"scope = 'vendor' and grain = '{grain}' and change is not null")
    assert sorted((str(r[0]), round(r[-1], 9)) for r in got.collect()) == sorted(
        (str(r["vendor_name"]), round(r["change"], 9)) for r in expected.collect())


def test_change_for_days_and_ranges_of_days(spark, small):
    """Grouped by day, or with a week chosen by its dates, the change is that of the selection."""
    selections = {(r["grain"], r["period_end"]): r for r in history.spend_change_for_date_selections(spark, small).collect()}
    days = reports.summarize_measures(spark, small, ["spend_mom_change"], by=["date_key"]).collect()
    assert {r["date_key"]: pytest.approx(r["spend_mom_change"]) for r in days} == {
        end: r["change"] for (grain, end), r in selections.items() if grain == "day" and r["change"] is not None}
    # One week in the middle of a month, one that ends with its month.
    for end in (dt.date(2025, 5, 18), dt.date(2025, 8, 31)):
        week = [end - dt.timedelta(n) for n in range(7)]
        row = reports.summarize_measures(spark, small, ["spend_mom_change"], by=[], filters={"date_key": week}).first()
        assert row["spend_mom_change"] == pytest.approx(selections["week", end]["change"])


def test_written_out_change_of_selections(spark):
    """100 on 10 March, 50 on 31 March, 30 on 30 April: made-up spend with known changes."""
    inv = spark.createDataFrame([(dt.date(2025, 3, 10), Decimal(100)), (dt.date(2025, 3, 31), Decimal(50)),
                                 (dt.date(2025, 4, 30), Decimal(30)), (None, Decimal(7))], "date date, total_amount decimal(18,2)")
    got = {(r["grain"], r["period_end"].isoformat()): tuple(r)[3:] for r in cal.spend_change_of_selections(inv).collect()}
    assert got["day", "2025-04-10"] == (None, Decimal(100), -1.0)
    assert got["day", "2025-04-30"] == (Decimal(30), None, None)  # one day, so only 30 March is compared
    assert got["week", "2025-04-30"] == (Decimal(30), Decimal(50), -0.4)  # 28 to 30 April against 28 to 31 March
    assert got["year_to_date", "2025-04-30"] == (Decimal(30), Decimal(150), -0.8)
    assert ("day", "2025-03-09") not in got
