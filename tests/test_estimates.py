"""Approximate and learnt results against exact computations."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from leadflow.operators import analytics, propensity
from leadflow.sources.tables import read_table


def test_reach_within_five_percent(spark, sf001):
    o = read_table(spark, sf001, "outreach_logs")
    est = {(r.lead_type, r.channel): r.leads_est for r in analytics.approx_reach(o).collect()}
    exact = pd.read_parquet(f"{sf001}/outreach_logs.parquet").groupby(["lead_type", "channel"])["lead_id"].nunique()
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n, (key, est[key], n)


def test_quantiles_within_one_percent_rank(spark, sf001):
    o = read_table(spark, sf001, "outreach_logs")
    r = read_table(spark, sf001, "reply_inbox")
    got = {x.channel: x for x in analytics.reply_delay_quantiles(o, r).collect()}
    delays = analytics.reply_delays(o, r).toPandas()
    for channel, g in delays.groupby("channel"):
        values = sorted(g["delay"])
        n = len(values)
        assert got[channel].replies == n
        for q, v in [(0.5, got[channel].p50_hours), (0.9, got[channel].p90_hours)]:
            ranks = [i for i, x in enumerate(values, start=1) if abs(x - v) < 1e-9]
            assert ranks, (channel, q, v)
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1), (channel, q)


def test_reply_model_beats_chance_on_held_out_rows(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    o, c, u = (read_table(spark, d, n) for n in ("outreach_logs", "contractor_leads", "customer_leads"))
    scored = propensity.reply_propensity(o, c, u)
    labels = o.select("id", F.col("reply_received").cast("double").alias("label"))
    joined = scored.join(labels, "id")
    assert joined.count() >= 2000
    assert joined.where((F.col("reply_probability") < 0) | (F.col("reply_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="reply_probability", labelCol="label").evaluate(joined)
    assert auc >= 0.62, auc


def test_reply_model_joins_messages_to_leads_once(spark):
    # Messages and leads are made up for this test.
    rows = [(str(i), f"2025-{9 + i % 2:02d}-0{1 + i % 7} 10:00:00", "contractor", str(i % 5), i % 3 == 0, "email", None, "sent", "Hello") for i in range(40)]
    o = spark.createDataFrame(rows, "id string, created_at string, lead_type string, lead_id string, reply_received boolean, "
                              "channel string, message_template string, delivery_status string, message_body string") \
        .withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    leads = spark.createDataFrame([(str(i), "yell", 50 + i, "", None) for i in range(4)],
                                  "id string, source_platform string, lead_score int, phone string, email string")
    scored = propensity.reply_propensity(o, leads, leads)
    assert sorted(r.id for r in scored.collect()) == sorted(str(i) for i in range(1, 40, 2))
    assert "Join" not in scored._jdf.queryExecution().optimizedPlan().toString()
