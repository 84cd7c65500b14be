"""Hand-curated lead sheets mapped to staged leads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions import patterns as R
from leadflow.functions.text import collapse_space, cut, extract, ustrip


def curated_sheet_to_staged(sheet: DataFrame) -> DataFrame:
    """One staged lead per sheet row.

    The platform is the lower-cased Source, the phone is the first UK
    number in the free-text Contact column, and Lead ID gives the order.
    """
    def text(name):
        return F.coalesce(F.col(f"`{name}`"), F.lit(""))

    phone = cut(collapse_space(ustrip(extract(text("Contact"), R.PH_ANY, 0))), 20)
    return sheet.select(
        F.col("`Lead ID`").cast("bigint").alias("lead_id"), F.lower(text("Source")).alias("source_platform"),
        text("URL").alias("source_url"), text("Name").alias("customer_name"), text("Location").alias("location"),
        text("Post Title").alias("post_title"), text("Description").alias("post_description"), phone.alias("phone"),
        text("Notes").alias("notes"))
