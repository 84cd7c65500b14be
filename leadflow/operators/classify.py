"""Classification and enrichment jobs: phrase flags, bands, display
columns, match keys and lead scores.  Each adds columns to whole tables
with built-in expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions import phrases as P
from leadflow.functions.keys import email_key, name_key, phone_key, postcode_key
from leadflow.functions.text import contains_any, is_present, lower_text
from leadflow.functions.timeutil import DEFAULT_AS_OF, ts_ntz


def customer_intent_posts(u: DataFrame, intent=P.INTENT, trade=P.TRADE) -> DataFrame:
    """Adverts that show buying intent and carry no trade wording."""
    t = lower_text(F.col("post_title"), F.col("post_description"))
    return u.filter(contains_any(t, intent) & ~contains_any(t, trade)).select("id", "post_title")


def trade_advert_filter(u: DataFrame, title_phrases=P.ADS_TITLE, text_phrases=P.ADS_TEXT) -> DataFrame:
    """Flag trade adverts by title phrases and by title-plus-description phrases."""
    return u.select(
        "id",
        contains_any(lower_text(F.col("post_title")), title_phrases).alias("trade_by_title"),
        contains_any(lower_text(F.col("post_title"), F.col("post_description")), text_phrases).alias("trade_by_text"),
    )


def opted_out(text_col) -> "F.Column":
    """True when the reply text asks to stop contact; null or empty is false."""
    return contains_any(F.lower(text_col), P.OPT_OUT)


def reply_optout_flags(replies: DataFrame) -> DataFrame:
    return replies.select("reply_id", opted_out(F.col("text")).alias("opted_out"))


def urgency(text, phrases) -> "F.Column":
    return F.when(contains_any(text, phrases), F.lit("high")).otherwise(F.lit("normal"))


def urgency_flags(u: DataFrame) -> DataFrame:
    """Urgency of every advert under each of the four phrase lists."""
    t = lower_text(F.col("post_title"), F.col("post_description"))
    return u.select("id", urgency(t, P.URGENCY_A).alias("urg_a"), urgency(t, P.URGENCY_B).alias("urg_b"),
                    urgency(t, P.URGENCY_C).alias("urg_c"), urgency(t, P.URGENCY_D).alias("urg_d"))


def score_band(score, null_band):
    band = (F.when(score >= 7, F.lit("high")).when(score >= 5, F.lit("mid")).otherwise(F.lit("low")))
    return F.when(score.isNull(), F.lit(null_band).cast("string")).otherwise(band)


def score_bands(c: DataFrame, u: DataFrame) -> DataFrame:
    """Dashboard colour band of every lead's score."""
    cc = c.select(F.lit("contractor").alias("lead_type"), "id", "lead_score",
                  score_band(F.col("lead_score"), "low").alias("band"))
    uu = u.select(F.lit("customer").alias("lead_type"), "id", "lead_score",
                  score_band(F.col("lead_score"), None).alias("band"))
    return cc.unionByName(uu)


def report_columns(c: DataFrame) -> DataFrame:
    """Display columns of the contractor pages."""
    return c.select(
        "id",
        F.substring_index(F.col("location"), ",", 1).alias("short_location"),
        F.replace(F.col("company_name"), F.lit("&amp;"), F.lit("&")).alias("display_name"),
        F.concat(F.left(F.col("services_offered"), F.lit(80)), F.lit("...")).alias("services_preview"),
        F.to_date(F.col("created_at")).alias("created_date"),
    )


def contact_keys(c: DataFrame, u: DataFrame) -> DataFrame:
    """Normalised match keys of every lead."""
    cc = c.select(F.lit("contractor").alias("lead_type"), "id", phone_key(F.col("phone")).alias("phone_key"),
                  email_key(F.col("email")).alias("email_key"), name_key(F.col("company_name")).alias("name_key"),
                  F.lit(None).cast("string").alias("postcode_key"))
    uu = u.select(F.lit("customer").alias("lead_type"), "id", phone_key(F.col("phone")).alias("phone_key"),
                  email_key(F.col("email")).alias("email_key"), name_key(F.col("customer_name")).alias("name_key"),
                  postcode_key(F.col("postcode")).alias("postcode_key"))
    return cc.unionByName(uu)


def _bounded(score):
    return F.least(F.greatest(score, F.lit(1)), F.lit(10)).cast("int")


def contractor_score(c: DataFrame):
    """Contact-completeness score of a contractor row (our rules)."""
    pts = (F.lit(1)
           + F.when(is_present(F.col("phone")), 3).otherwise(0)
           + F.when(F.coalesce(F.col("licence_mentioned"), F.lit(False)), 2).otherwise(0)
           + F.when(is_present(F.col("email")), 1).otherwise(0)
           + F.when(is_present(F.col("website")), 1).otherwise(0)
           + F.when(is_present(F.col("services_offered")), 1).otherwise(0)
           + F.when(F.coalesce(F.lower(F.col("location")).contains("london"), F.lit(False)), 1).otherwise(0))
    return _bounded(pts)


def customer_score(u: DataFrame):
    """Contact-completeness score of a customer row (our rules)."""
    pts = (F.lit(1)
           + F.when(is_present(F.col("phone")), 3).otherwise(0)
           + F.when(F.coalesce(F.col("urgency") == "high", F.lit(False)), 2).otherwise(0)
           + F.when(is_present(F.col("email")), 2).otherwise(0)
           + F.when(is_present(F.col("postcode")), 1).otherwise(0)
           + F.when(is_present(F.col("post_description")), 1).otherwise(0))
    return _bounded(pts)


def _scorable():
    return F.col("lead_score").isNull() & ~F.col("contact_status").eqNullSafe("invalid")


def score_contractors(c: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fill null scores of non-invalid contractors, updated at ``as_of``; other rows stay as they are."""
    new = {"lead_score": contractor_score(c), "updated_at": ts_ntz(as_of)}
    return c.select(*[F.when(_scorable(), new[n]).otherwise(F.col(n)).alias(n) if n in new else F.col(n) for n in c.columns])


def lead_scoring(c: DataFrame, u: DataFrame) -> DataFrame:
    """Scores of the unscored, non-invalid leads of both tables."""
    cc = c.filter(_scorable()).select(F.lit("contractor").alias("lead_type"), "id",
                                      contractor_score(c).alias("lead_score"))
    uu = u.filter(_scorable()).select(F.lit("customer").alias("lead_type"), "id",
                                      customer_score(u).alias("lead_score"))
    return cc.unionByName(uu)
