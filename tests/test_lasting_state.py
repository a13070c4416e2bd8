"""Jobs that keep state between runs: party keys, the record of read files, versions of the star."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import common, parties, publish, refresh
from ledgerflow.plans.documents import utc_timestamp
from ledgerflow.sources.tables import read_input, read_table
from ledgerflow.sources.versions import version_folder


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_party_keys_last(spark, request, scratch, which):
    root = request.getfixturevalue(which)
    rows = parties.maintain_party_keys(spark, root, out=scratch).collect()
    keys = lambda: {tuple(r)[:3]: r["party_id"] for r in read_table(spark, version_folder(spark, scratch), "party_keys").collect()}
    log = read_input(spark, root, "extracted_headers").toPandas()
    first = read_table(spark, version_folder(spark, scratch, 1), "party_keys")
    wanted = {}
    latest = log.groupby("file_name")["extracted_at"].max()
    for role in ("vendor", "customer"):
        for h in log.itertuples():
            name, address = getattr(h, f"{role}_name"), getattr(h, f"{role}_address")
            if isinstance(name, str):
                seen = wanted.setdefault((role, name, address if isinstance(address, str) else None), [])
                seen.append((h.extracted_at, h.extracted_at == latest[h.file_name]))
    limit = utc_timestamp(parties.DEFAULT_SINCE)
    limit = spark.range(1).select(limit.alias("t")).toPandas()["t"][0]
    assert {tuple(r)[:3]: (r["is_old"], r["is_current"]) for r in rows} == {
        party: (min(seen)[0] < limit, any(now for _, now in seen)) for party, seen in wanted.items()}
    before = keys()
    assert {tuple(r)[:3]: r["party_id"] for r in rows} == before
    assert {tuple(r)[:3]: r["party_id"] for r in first.collect()}.items() <= before.items()
    assert len({(party[0], key) for party, key in before.items()}) == len(before) and min(before.values()) > 0
    parties.update_keys(spark, scratch, common.header_log(spark, root))
    assert keys() == before


def test_clashing_keys_are_settled_for_good(spark, scratch):
    """With three keys for each attempt most made-up parties clash."""
    header = "vendor_name string, vendor_address string, customer_name string, customer_address string"
    batch = lambda names: spark.createDataFrame([(n, None, n, "1 Hill Rd") for n in names], header)
    narrow = lambda attempt: F.pmod(parties.hashed_key(attempt), F.lit(3)) + 1 + 3 * attempt
    parties.update_keys(spark, scratch, batch("abcde"), narrow)
    old = {tuple(r)[:3]: r[3] for r in read_table(spark, version_folder(spark, scratch), "party_keys").collect()}
    new = {tuple(r)[:3]: r[3] for r in parties.update_keys(spark, scratch, batch("zyxabcde"), narrow).collect()}
    assert len(old) == 10 and len(new) == 16 and old.items() <= new.items()
    assert len({(party[0], key) for party, key in new.items()}) == 16


def test_versions_of_the_star(spark, small, scratch):
    out, limits = f"{scratch}/versions", ("2020-01-01 00:00:00", "2025-01-01 00:00:00")
    found = {(r["version"], r["table_name"]): r for r in refresh.publish_star_versions(spark, small, limits, out).collect()}
    assert len(found) == 15 and {r["row_count"] for (v, _), r in found.items() if v == 1} == {0}
    headers, items = common.header_log(spark, small), common.item_log(spark, small)
    early = F.col("extracted_at") < utc_timestamp(limits[1])
    publish.publish_star(spark, headers.where(early), items.where(early), f"{scratch}/early")
    publish.publish_star(spark, headers, items, f"{scratch}/full")
    for version, whole in ((2, "early"), (3, "full"), (None, "full")):
        for name in publish.GOLD_TABLES:
            stored = read_table(spark, version_folder(spark, out, version), name)
            assert same_rows(stored, read_table(spark, f"{scratch}/{whole}", name)), (version, name)
            assert found[version or 3, name]["row_count"] == stored.count()
