"""The combined dashboard equals its seven visuals computed one by one."""

from ledgerflow.plans import reports as R


def _s(v):
    return None if v is None else str(v)


def test_dashboard_matches_visuals(spark, medium):
    got = [(r["visual"], _s(r["label"]), r["measure"], r["value"])
           for r in R.refresh_invoice_dashboard(spark, medium).collect()]
    exp = []
    for name, col in (("total_spend", "total_spend"), ("invoice_count", "invoice_count"),
                      ("avg_invoice_amount", "avg_invoice_amount"), ("issue_rate", "issue_rate")):
        job = {"total_spend": R.kpi_total_spend, "invoice_count": R.kpi_invoice_count,
               "avg_invoice_amount": R.kpi_avg_invoice, "issue_rate": R.kpi_issue_rate}[name]
        exp.append(("cards", None, name, _s(job(spark, medium).first()[col])))
    exp += [("spend_by_vendor", r["vendor_name"], "total_spend", _s(r["total_spend"]))
            for r in R.spend_by_vendor(spark, medium).collect()]
    exp += [("invoices_by_customer", r["customer_name"], "invoice_count", _s(r["invoice_count"]))
            for r in R.invoices_by_customer(spark, medium).collect()]
    for r in R.extraction_quality(spark, medium).collect():
        label = "Total" if r["is_total"] else r["extraction_status"]
        for m in ("invoice_count", "total_spend", "avg_extraction_confidence"):
            exp.append(("extraction_quality", label, m, _s(r[m])))
    def key(t):
        return tuple((x is None, x or "") for x in t)

    assert sorted(got, key=key) == sorted(exp, key=key)


def test_description_price_by_month_medians(spark, medium):
    import math
    from collections import defaultdict

    from oracle import duck
    from ledgerflow.plans.common import INVOICES_CTE, LATEST_ITEMS_CTE
    rows = duck(medium).execute("with " + INVOICES_CTE + "," + LATEST_ITEMS_CTE + """
        select i.description, year(c.date), month(c.date), i.unit_price
        from items i join inv c on i.file_name = c.file_name where c.date is not null""").fetchall()
    groups = defaultdict(list)
    for d, y, m, p in rows:
        groups[(d, y, m)].append(p)
    got = {(r["description"], r["year"], r["month"]): r for r in R.description_price_by_month(spark, medium).collect()}
    assert set(got) == set(groups)
    for k, ps in groups.items():
        ps.sort()
        n = len(ps)
        rank = math.ceil(0.5 * n)
        lo, hi = ps[max(0, int(rank - 0.01 * n) - 1)], ps[min(n - 1, int(rank + 0.01 * n))]
        assert got[k]["lines"] == n and lo <= got[k]["median_unit_price"] <= hi
