"""Reply propensity: who replies to outreach.

A logistic regression trained with Spark ML on messages before a cut-off
date, scoring messages on or after it.  Features describe the message
(channel, template, delivery status, lead type, timing, body length) and
its lead (platform, score, which contacts it has); a message whose lead
does not exist gets an "orphan" flag.  The lead's own reply and contact
status are left out: they are updated by replies, including replies to
the messages being scored, so they would leak the outcome.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import has_text
from leadflow.functions.timeutil import ts_ntz
from leadflow.session import store_table

CATEGORICAL = ["channel", "lead_type", "template", "status", "platform", "weekday"]
NUMERIC = ["score", "unscored", "has_phone", "has_email", "orphan", "hour", "body_len"]
DEFAULT_SPLIT = "2025-10-01 00:00:00"


def reply_features(o: DataFrame, c: DataFrame, u: DataFrame) -> DataFrame:
    """One feature row per message, with its label where known."""
    # Texts are reduced to what the features need before they are shuffled.
    lead = lambda table, kind: table.select(
        F.lit(kind).alias("lead_type"), F.col("id").alias("lead_id"), F.col("source_platform").alias("_platform"), "lead_score",
        has_text(F.col("phone")).alias("_phone"), has_text(F.col("email")).alias("_email"), F.lit(True).alias("_found"))
    messages = o.select(
        "id", "created_at", "lead_type", "lead_id", F.col("reply_received").cast("double").alias("label"),
        "channel", "message_template", "delivery_status",
        F.log1p(F.coalesce(F.length("message_body"), F.lit(0))).cast("double").alias("body_len"))
    j = messages.join(lead(c, "contractor").unionByName(lead(u, "customer")), ["lead_type", "lead_id"], "left")
    return j.select(
        "id", "created_at", "label",
        F.coalesce(F.col("channel"), F.lit("none")).alias("channel"),
        F.coalesce(F.col("lead_type"), F.lit("none")).alias("lead_type"),
        F.coalesce(F.col("message_template"), F.lit("none")).alias("template"),
        F.coalesce(F.col("delivery_status"), F.lit("none")).alias("status"),
        F.coalesce(F.col("_platform"), F.lit("none")).alias("platform"),
        F.dayofweek("created_at").cast("string").alias("weekday"),
        F.coalesce(F.col("lead_score"), F.lit(0)).cast("double").alias("score"),
        F.col("lead_score").isNull().cast("double").alias("unscored"),
        F.coalesce(F.col("_phone"), F.lit(False)).cast("double").alias("has_phone"),
        F.coalesce(F.col("_email"), F.lit(False)).cast("double").alias("has_email"),
        F.col("_found").isNull().cast("double").alias("orphan"),
        F.hour("created_at").cast("double").alias("hour"), "body_len")


def reply_model_pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[idx, enc, vec, lr])


def split_rows(features: DataFrame, split=DEFAULT_SPLIT) -> tuple[DataFrame, DataFrame]:
    cut = ts_ntz(split)
    labelled = features.where(F.col("label").isNotNull())
    return labelled.where(F.col("created_at") < cut), labelled.where(F.col("created_at") >= cut)


def train_reply_model(train: DataFrame) -> PipelineModel:
    return reply_model_pipeline().fit(train)


def score_messages(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select("id", vector_to_array("probability")[1].alias("reply_probability"))


def reply_propensity(o: DataFrame, c: DataFrame, u: DataFrame, split=DEFAULT_SPLIT) -> DataFrame:
    """Reply probability of every held-out message, from a model fit on earlier ones."""
    # Training reads its rows several times; stored, they are joined only once.
    features = store_table(reply_features(o, c, u).where("label is not null"), "reply-features")
    train, test = split_rows(features, split)
    model = train_reply_model(train.drop("id", "created_at"))
    return score_messages(model, test)
