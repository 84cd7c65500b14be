"""Erasing personal data, against SQL over whole tables and by what the next tables hold."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from leadflow.operators.erasure import NEVER_NULL, PERSONAL, named, record_id, requests
from leadflow.plans import crm
from leadflow.sources.tables import read_table
from tests.oracle import assert_same


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def run(spark, request, data_root, odd_dir, tmp_path_factory):
    tables = odd_dir if request.param == "odd" else os.path.join(data_root, request.param)
    out = str(tmp_path_factory.mktemp("erasure") / "run")
    return tables, out, crm.erasure_run(spark, tables, out_dir=out)


def test_erased_records_match_sql(run):
    tables, _, erased = run
    assert_same(erased, tables, crm.ERASURE_RUN_SQL)
    assert {r.table_name for r in erased.select("table_name").distinct().collect()} >= {"contractor_leads", "customer_leads", "outreach_logs"}


def test_next_tables_lose_personal_data_and_nothing_else(spark, run):
    tables, out, erased = run
    for table, personal in PERSONAL.items():
        before, after = read_table(spark, tables, table), spark.read.parquet(f"{out}/next/{table}.parquet")
        gone = [r.record_id for r in erased.where(F.col("table_name") == table).collect()]
        hit = record_id(before, table).isin(gone)
        assert after.columns == before.columns
        assert after.where(~hit).exceptAll(before.where(~hit)).isEmpty() and before.where(~hit).exceptAll(after.where(~hit)).isEmpty()
        changed = [*personal, "contact_status"]
        assert after.where(hit).drop(*changed).exceptAll(before.where(hit).drop(*changed)).isEmpty()
        assert after.where(hit).count() == before.where(hit).count()
        left = [F.col(c) != "" if c in NEVER_NULL.get(table, ()) else F.col(c).isNotNull() for c in personal]
        for column in left:
            assert after.where(hit & F.coalesce(column, F.lit(True))).isEmpty()


def test_shared_phones_name_nobody(spark):
    """A phone of 51 leads is no one's own; that of 50 is."""
    leads = spark.createDataFrame([(str(i), "07700 900001" if i < 51 else "+44 7700 900002", None) for i in range(101)], "id string, phone string, email string")
    asked = spark.createDataFrame([("07700900001", " ", "Asked to be removed"), ("07700900002", None, "Asked to be removed"),
                                   (None, "a@x.example", "Manual add")], "phone string, email string, reason string")
    assert sorted(int(r.id) for r in named(leads, requests(leads, asked)).collect()) == list(range(51, 101))
