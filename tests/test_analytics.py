"""Estimates against exact answers, iterative jobs against brute-force Python,
and the learned job against held-out accuracy."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from ledgerflow.operators import current as C
from ledgerflow.operators import learn
from ledgerflow.plans import common
from oracle import duck
from ledgerflow.plans.common import CURRENT_HEADERS_CTE


@pytest.fixture(scope="module")
def con(medium):
    return duck(medium)


def test_classifier_learns_which_invoices_lack_their_total(spark):
    """Made-up invoices: one vendor leaves the total out of long invoices, the others never do."""
    rng = random.Random(5)
    rows = []
    for k in range(3000):
        vendor, lines = rng.choice(["Acme", "Birch", "Cobalt"]), rng.choice([1, 2, 3, 12, 13, 14])
        rows.append((f"N{k}", vendor == "Acme" and lines > 10, "USD", vendor, lines, 100.0 * lines, 8.0 * lines, "2025-03-04"))
    truth = spark.createDataFrame(rows, "invoice_number string, has_issue boolean, currency string, vendor_name string, "
                                        "num_line_items int, subtotal double, tax_amount double, invoice_date string")
    held = learn.predict_missing_total(truth).where("split = 'test'").collect()
    assert len(held) > 400
    for issue in (True, False):  # a constant answer is wrong for all of one kind
        own = [r for r in held if r["has_issue"] == issue]
        assert sum(r["predicted_issue"] == issue for r in own) > 0.9 * len(own)


def test_current_items_agree(spark, medium):
    log = common.header_log(spark, medium)
    items = common.item_log(spark, medium)
    by_run = C.items_of_run(items, C.current_headers(log)).select("file_name", "line_number", "run_id")
    latest = C.latest_items(items).select("file_name", "line_number", "run_id")
    assert by_run.exceptAll(latest).count() == 0 and latest.exceptAll(by_run).count() == 0
