"""Streams equal the batch jobs on the same input, across a stop and restart."""

from __future__ import annotations

import os
import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest

from leadflow.operators import feed, ingest
from leadflow.sources.tables import read_table
from leadflow.streaming import jobs, pages
from leadflow.streaming.common import latest_per_key, read_epochs, run_until_done
from tests.oracle import assert_same, duck_rows


def _split_table(src_dir, dst_dir, name, order_col):
    """Copy a table into a folder of two Parquet files, split in ``order_col`` order."""
    df = pd.read_parquet(f"{src_dir}/{name}.parquet").sort_values(order_col)
    half = len(df) // 2
    os.makedirs(f"{dst_dir}/{name}.parquet", exist_ok=True)
    df.iloc[:half].to_parquet(f"{dst_dir}/{name}.parquet/part-0.parquet", index=False)
    return df.iloc[half:]


def _add_rest(rest, dst_dir, name):
    rest.to_parquet(f"{dst_dir}/{name}.parquet/part-1.parquet", index=False)


def _copy(src_dir, dst_dir, name):
    shutil.copyfile(f"{src_dir}/{name}.parquet", f"{dst_dir}/{name}.parquet")


@pytest.fixture()
def tables(tmp_path):
    d = tmp_path / "tables"
    d.mkdir()
    return str(d)


def test_staged_stream_equals_batch_across_restart(spark, sf001, tables, tmp_path):
    _copy(sf001, tables, "customer_leads")
    rest = _split_table(sf001, tables, "staged_leads", ["staged_at", "batch_id", "batch_pos"])
    out = str(tmp_path / "out")
    run_until_done(jobs.staged_lead_stream(spark, tables, out))
    _add_rest(rest, tables, "staged_leads")
    run_until_done(jobs.staged_lead_stream(spark, tables, out))
    got = read_epochs(spark, f"{out}/added")
    assert got.select("epoch").distinct().count() == 2
    urls = [r.source_url for r in got.collect()]
    assert len(urls) == len(set(urls))
    batch = ingest.load_staged_customers(read_table(spark, sf001, "staged_leads"),
                                         read_table(spark, sf001, "customer_leads"))["added"]
    assert set(urls) == {r.source_url for r in batch.collect()}


def _in_files(src_dir, dst_dir, name, parts, order_cols=()):
    """Copy a table into ``parts`` files, in stored order or that of ``order_cols``; returns how to add all but the first."""
    df = pq.read_table(f"{src_dir}/{name}.parquet")
    df = df.sort_by([(c, "ascending") for c in order_cols]) if order_cols else df
    folder = f"{dst_dir}/{name}.parquet"
    os.makedirs(folder)
    cuts = [len(df) * i // parts for i in range(parts + 1)]
    pieces = [df.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]

    def add(some):
        for i in some:
            pq.write_table(pieces[i], f"{folder}/part-{i}.parquet")
            os.utime(f"{folder}/part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))

    add([0])
    return lambda: add(range(1, parts))


def _twice(start, add_rest):
    """Run a stream to the end of its input, add the other files and start it again."""
    run_until_done(start())
    add_rest()
    run_until_done(start())


def test_live_counts_count_every_change_once(spark, odd_dir, tables, tmp_path):
    """Copies and late changes lie in other files, days apart from their neighbours."""
    add_rest = _in_files(odd_dir, tables, "lead_changes", 3)
    out = str(tmp_path / "out")
    _twice(lambda: jobs.live_counts_stream(spark, tables, out, trigger=None, max_files_per_trigger=1), add_rest)
    counts = read_epochs(spark, f"{out}/counts")
    last = counts.orderBy(counts.epoch.desc()).first()
    from leadflow.plans.streams import LIVE_COUNTS_STREAM_SQL
    _, expected = duck_rows(odd_dir, LIVE_COUNTS_STREAM_SQL)
    assert (last.net_contractors, last.net_customers, last.net_queued, last.net_sent) == expected[0]


@pytest.mark.parametrize("first", ["late", "early"])
def test_send_volume_counts_messages_of_any_time(spark, tables, tmp_path, first):
    """Made-up messages a year apart, the newest read first or last."""
    at = pd.to_datetime(["2024-03-31 00:30", "2025-03-30 01:30", "2026-01-01 23:59", "2025-03-30 02:00", "2025-03-30 01:00"]).astype("datetime64[us]")
    messages = pd.DataFrame({"id": list("abcde"), "sent_at": at, "created_at": at, "delivery_status": ["sent", "queued", "sent", "failed", "bounced"]})
    messages.to_parquet(f"{tables}/all.parquet", index=False)
    os.makedirs(f"{tables}/source")
    os.rename(f"{tables}/all.parquet", f"{tables}/source/outreach_logs.parquet")
    add_rest = _in_files(f"{tables}/source", tables, "outreach_logs", 5, ["sent_at" if first == "early" else "id"])
    out = str(tmp_path / "out")
    _twice(lambda: jobs.send_volume_stream(spark, tables, out, max_files_per_trigger=1), add_rest)
    got = jobs.trailing_volume(latest_per_key(read_epochs(spark, f"{out}/hours"), ["hour"]), cap=2).collect()
    want = {}
    for when, status in zip(at, messages["delivery_status"]):
        for back in range(24) if status != "failed" else ():
            start = (when.floor("h") - pd.Timedelta(hours=back)).to_pydatetime()
            want[start] = want.get(start, 0) + 1
    assert {r.window_start: r.messages for r in got} == want
    assert all(r.cap_reached == (r.messages >= 2) for r in got)


@pytest.mark.parametrize("files", [1, 4])
def test_rescoring_is_the_same_for_any_batches(spark, odd_dir, tables, tmp_path, files):
    for name in ("contractor_leads", "customer_leads"):
        _copy(odd_dir, tables, name)
    add_rest = _in_files(odd_dir, tables, "contact_changes", files)
    out = str(tmp_path / "out")
    run_until_done(jobs.rescore_stream(spark, tables, out, max_files_per_trigger=1))
    add_rest()
    got = jobs.run_rescore_stream(spark, tables, out)
    from leadflow.plans.streams import RESCORE_STREAM_SQL
    assert_same(got, odd_dir, RESCORE_STREAM_SQL)
    scores = {(r.lead_type, r.id): r for r in got.collect()}
    for kind in ("contractor", "customer"):
        stored = {r.id: r for r in read_table(spark, odd_dir, f"{kind}_leads").collect()}
        after = spark.read.parquet(f"{out}/next/{kind}_leads.parquet").collect()
        assert len(after) == len(stored)
        for r in after:
            new = scores.get((kind, r.id))
            assert r.lead_score == (new.lead_score if new else stored[r.id].lead_score)
            assert new is None or r.updated_at >= new.last_changed_at


def test_optout_stream_adds_no_lead_twice(spark, sf001, tables, tmp_path):
    _copy(sf001, tables, "outreach_logs")
    rest = _split_table(sf001, tables, "reply_inbox", ["received_at", "reply_id"])
    out = str(tmp_path / "out")
    run_until_done(jobs.optout_stream(spark, tables, out))
    _add_rest(rest, tables, "reply_inbox")
    run_until_done(jobs.optout_stream(spark, tables, out))
    got = latest_per_key(read_epochs(spark, f"{out}/leads"), ["lead_type", "lead_id"])
    from leadflow.plans.streams import OPTOUT_STREAM_SQL
    _, expected = duck_rows(sf001, OPTOUT_STREAM_SQL)
    assert {(r.lead_type, r.lead_id, r.first_optout_at, r.optout_replies) for r in got.collect()} == set(expected)


def test_current_status_ignores_redelivery(spark):
    from datetime import datetime
    rows = [(1, "outreach_logs", "insert", "m", None, "queued", datetime(2025, 1, 1), datetime(2025, 1, 1)),
            (2, "outreach_logs", "update", "m", "queued", "sent", datetime(2025, 1, 3), datetime(2025, 1, 2)),
            (2, "outreach_logs", "update", "m", "queued", "sent", datetime(2025, 1, 3), datetime(2025, 1, 2)),
            (3, "outreach_logs", "update", "m", "sent", "failed", datetime(2025, 1, 2), datetime(2025, 1, 5))]
    df = spark.createDataFrame(rows, "change_id bigint, lead_table string, op string, row_id string, "
                                     "old_status string, new_status string, changed_at timestamp_ntz, "
                                     "delivered_at timestamp_ntz")
    r = feed.current_status(df).first()
    assert (r.status, r.deleted, r.changes) == ("sent", False, 3)


def test_page_stream_corrects_and_withdraws(spark, tables, tmp_path):
    """Made-up pages: a newer capture changes one contractor's name and leaves another without one."""
    columns = ["capture_id", "url", "profile", "page_kind", "page_seq", "status", "html", "fetched_at"]
    site = "https://www.checkatrade.example"

    def save(name, rows):
        frame = pd.DataFrame(rows, columns=columns)
        frame["fetched_at"] = pd.to_datetime(frame["fetched_at"]).astype("datetime64[us]")
        os.makedirs(f"{tables}/page_captures.parquet", exist_ok=True)
        frame["status"] = frame["status"].astype("int32")
        frame.to_parquet(f"{tables}/page_captures.parquet/{name}.parquet", index=False)

    def page(number, who, heading, day):
        return (number, f"{site}/trades/{who}", "checkatrade", "detail", number, 200, f"<h1>{heading}</h1>", f"2025-05-{day:02}")

    for table in ("customer_leads", "contractor_leads"):
        read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.01", table).limit(0).write.parquet(f"{tables}/{table}.parquet")
    links = "".join(f'<a href="{site}/trades/{w}">' for w in ("ann", "bob"))
    save("a", [(1, f"{site}/search", "checkatrade", "search", 1, 200, links, "2025-05-01"), page(2, "ann", "Ann Ltd", 1), page(3, "bob", "Bob Ltd", 1)])
    out = str(tmp_path / "out")
    names = lambda: {r.source_url[-3:]: r.company_name for r in read_table(spark, f"{out}/live", "contractor_leads").collect()}
    run_until_done(pages.page_ingest_stream(spark, tables, out))
    assert names() == {"ann": "Ann Ltd", "bob": "Bob Ltd"}
    save("b", [page(4, "ann", "Ann and Sons", 3), page(5, "bob", "", 2), page(6, "ann", "Too late", 2)])
    run_until_done(pages.page_ingest_stream(spark, tables, out))
    assert names() == {"ann": "Ann and Sons"}
    last = read_epochs(spark, f"{out}/summary").where("epoch = 1 and lead_table = 'contractor_leads'").first()
    assert (last.saved, last.corrected, last.withdrawn) == (0, 1, 1)
