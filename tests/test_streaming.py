"""Streaming jobs: equal to their batch counterparts, and a stop and restart neither
loses nor repeats rows."""

import os
from decimal import Decimal

import duckdb
import pyarrow.parquet as pq
import pytest
from ledgerflow.plans import documents
from ledgerflow.sources import landing
from ledgerflow.sources.tables import read_input, table_path


def _split(root, name, folder, parts):
    """Writes the table as ``parts`` files in modified order, to land one by one."""
    t = pq.read_table(table_path(root, name))
    order = "modified_at" if "modified_at" in t.column_names else "extracted_at"
    t = t.sort_by(order)
    os.makedirs(folder, exist_ok=True)
    step = -(-t.num_rows // parts)
    paths = []
    for k in range(parts):
        p = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(t.slice(k * step, step), p)
        paths.append(p)
    return paths


def _land(paths, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


@pytest.fixture()
def dirs(tmp_path):
    return {k: str(tmp_path / k) for k in ("staged", "landing", "out", "ckpt")}


@pytest.fixture()
def in_folders(spark, small, scratch):
    """The small tables, each stored as a folder of several files."""
    for name in ("invoice_files", "extracted_headers"):
        read_input(spark, small, name).repartition(3).write.parquet(table_path(scratch, name))
    return scratch


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"create view invoice_files as select * from '{table_path(root, 'invoice_files')}'")
    con.execute(f"create view extracted_headers as select * from '{table_path(root, 'extracted_headers')}'")
    return con


def test_files_of_a_live_folder_are_looked_up_in_few_tasks(spark, scratch):
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    own = landing.document_folder_stream(spark, scratch).sparkSession.conf
    assert int(own.get(key)) == 4 * spark.sparkContext.defaultParallelism < int(before) == int(spark.conf.get(key))
    assert own.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
