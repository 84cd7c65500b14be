"""Lead extraction from captured detail pages.

Each site profile is a set of field rules over the page HTML: the leftmost
match of a pattern wins, a rule may fall back to a second pattern, and
values are stripped and cut to their column widths.  All rules are built-in
regex expressions evaluated inside Spark tasks; HTML never leaves the
executors, and it is dropped right after the fields are extracted.

Only the latest capture of each URL is read (by ``fetched_at``, then
``capture_id``), and it is chosen before any pattern runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions import patterns as R
from leadflow.functions import phrases as P
from leadflow.functions.text import (clean_markup, collapse_space, contains_any, cut, extract, first_nonempty,
                                     lower_text, ustrip)

CUSTOMER_COLUMNS = ["source_url", "source_platform", "post_title", "post_description", "location", "phone",
                    "email", "postcode", "urgency"]
CONTRACTOR_COLUMNS = ["source_url", "company_name", "phone", "location", "website", "postcode", "rating",
                      "review_count", "services_offered", "notes"]




def profile_captures(pages: DataFrame, profile: str, status: int | None = None) -> DataFrame:
    """Detail captures with HTML of one profile (pushed down to the scan)."""
    cond = (F.col("profile") == profile) & (F.col("page_kind") == "detail") & F.col("html").isNotNull()
    if status is not None:
        cond = cond & (F.col("status") == status)
    return pages.filter(cond).select(F.col("url").alias("source_url"), "capture_id", "fetched_at", "html")


def _postcode(ignore_case: bool = True) -> Column:
    return F.upper(extract(F.col("html"), R.POSTCODE, 1, ignore_case=ignore_case))


def _email() -> Column:
    return extract(F.col("html"), R.EMAIL, 0)


def _strip_or(raw: Column, default: str, width: int) -> Column:
    """Strip and cut a fallback-chosen value; ``default`` when nothing matched."""
    return F.when(raw.isNull(), F.lit(default)).otherwise(cut(ustrip(raw), width))


STAGED_EXTRA = ["capture_id", "customer_name", "date_posted", "job_type", "notes"]


def _finish(df: DataFrame, platform: str, note: str, extra: dict | None = None) -> DataFrame:
    cols = {"source_platform": F.lit(platform), "job_type": F.lit("rubbish_removal"), "notes": F.lit(note)}
    cols.update(extra or {})
    for name, value in cols.items():
        df = df.withColumn(name, value)
    for name in ["customer_name", "date_posted"]:
        if name not in df.columns:
            df = df.withColumn(name, F.lit("") if name == "customer_name" else F.lit(None).cast("string"))
    return df.select(*CUSTOMER_COLUMNS, *STAGED_EXTRA)


CUSTOMER_PROFILE_NAMES = ["gumtree", "gumtree_wanted", "freeads_services", "friday_ad", "gumtree_intent", "lovejunk",
                          "trashnothing", "gumtree_free", "freeads_wanted"]

# Raw matches the customer profiles read: name -> (pattern, group, ignore case, profiles that read it).
RAW_MATCHES = {
    "h1": (R.H1, 1, False, CUSTOMER_PROFILE_NAMES),
    "key_desc": (R.key("description", "{20,}"), 1, False,
                 ["gumtree", "gumtree_wanted", "gumtree_intent", "lovejunk", "trashnothing", "gumtree_free"]),
    "class_desc": (R.css_class("description", "{20,}"), 1, False, ["gumtree", "freeads_services"]),
    "class_desc_short": (R.css_class("desc", "{20,}"), 1, False, ["friday_ad"]),
    "prop_desc": (R.PROP_DESC, 1, False, ["gumtree_intent"]),
    "post_body": (R.POST_BODY, 1, False, ["trashnothing"]),
    "key_loc": (R.key("location"), 1, False, ["gumtree", "gumtree_wanted", "gumtree_intent", "gumtree_free"]),
    "class_loc": (R.css_class("location"), 1, False, ["gumtree"]),
    "ph_any": (R.PH_ANY, 0, False, ["gumtree"]),
    "ph_uk": (R.PH_UK, 1, False, ["freeads_services"]),
    "ph_mob": (R.PH_MOB, 1, False, ["friday_ad", "lovejunk", "freeads_wanted"]),
    "ph_mob3": (R.PH_MOB3, 0, False, ["gumtree_intent", "gumtree_free"]),
    "email": (R.EMAIL, 0, False, ["gumtree", "gumtree_intent"]),
    "postcode": (R.POSTCODE, 1, True, CUSTOMER_PROFILE_NAMES),
    "key_seller": (R.key("seller_name"), 1, False, ["gumtree"]),
    "class_seller": (R.SELLER_NAME_CLASS, 1, False, ["gumtree"]),
    "key_date": (R.key("date_posted"), 1, False, ["gumtree"]),
    "datetime": (R.DATETIME_ATTR, 1, False, ["gumtree"]),
}


def latest_capture(fields: DataFrame, keys=("profile", "source_url")) -> DataFrame:
    """Keep the columns of each key's latest capture (by fetched_at, capture_id)."""
    rest = [c for c in fields.columns if c not in (*keys, "fetched_at", "capture_id")]
    agg = fields.groupBy(*keys).agg(F.max(F.struct("fetched_at", "capture_id", *rest)).alias("_c"))
    return agg.select(*keys, F.col("_c.capture_id").alias("capture_id"), *[F.col(f"_c.{c}").alias(c) for c in rest])


def customer_capture_matches(pages: DataFrame, profiles=CUSTOMER_PROFILE_NAMES) -> DataFrame:
    """Raw matches of every detail capture of ``profiles``, one row per capture.

    Each capture is matched only against the patterns its own profile
    reads, so one pass over the HTML serves every profile.
    """
    cond = F.col("profile").isin(*profiles) & (F.col("page_kind") == "detail") & F.col("html").isNotNull()
    d = pages.filter(cond)
    cols = [F.when(F.col("profile").isin(*users), extract(F.col("html"), pat, grp, ignore_case=ic)).alias(name)
            for name, (pat, grp, ic, users) in RAW_MATCHES.items() if set(users) & set(profiles)]
    return d.select("profile", F.col("url").alias("source_url"), "capture_id", "fetched_at", *cols)


def customer_matches(pages: DataFrame, profiles=CUSTOMER_PROFILE_NAMES) -> DataFrame:
    """Raw matches of each URL's latest capture; only the small matches are
    shuffled, never the HTML."""
    return latest_capture(customer_capture_matches(pages, profiles))


def _urgency(text, phrases):
    return F.when(contains_any(text, phrases), "high").otherwise("normal")


def finish_gumtree_listings(m: DataFrame) -> DataFrame:
    desc = F.coalesce(cut(ustrip(first_nonempty(F.col("key_desc"), F.col("class_desc"))), 1000), F.lit(""))
    out = m.select(
        "source_url", "capture_id", ustrip(F.col("h1")).alias("post_title"), desc.alias("post_description"),
        _strip_or(first_nonempty(F.col("key_loc"), F.col("class_loc")), "London", 255).alias("location"),
        cut(collapse_space(ustrip(F.col("ph_any"))), 20).alias("phone"), F.col("email"),
        F.upper(F.col("postcode")).alias("postcode"),
        F.coalesce(ustrip(first_nonempty(F.col("key_seller"), F.col("class_seller"))), F.lit("")).alias("customer_name"),
        first_nonempty(F.col("key_date"), F.col("datetime")).alias("date_posted"))
    urg = _urgency(lower_text(F.col("post_title"), F.col("post_description")), P.URGENCY_A)
    return _finish(out, "gumtree", "Captured gumtree listing", {"urgency": urg})


def finish_gumtree_wanted(m: DataFrame) -> DataFrame:
    loc = first_nonempty(F.col("key_loc"))
    out = m.select("source_url", "capture_id", F.col("h1").alias("_title"),
                   F.coalesce(cut(first_nonempty(F.col("key_desc")), 1000), F.lit("")).alias("post_description"),
                   F.when(loc.isNull(), F.lit("London")).otherwise(cut(loc, 255)).alias("location"),
                   F.upper(F.col("postcode")).alias("postcode"))
    out = out.filter(~contains_any(F.lower(F.col("_title")), P.ADS_TITLE))
    out = out.withColumn("post_title", cut(ustrip(F.col("_title")), 500))
    return _finish(out, "gumtree_wanted", "Captured gumtree wanted advert",
                   {"phone": F.lit(""), "email": F.lit(""), "urgency": F.lit("normal")})


def finish_freeads_services(m: DataFrame) -> DataFrame:
    out = m.select("source_url", "capture_id", ustrip(F.col("h1")).alias("post_title"),
                   cut(F.col("class_desc"), 1000).alias("post_description"), cut(F.col("ph_uk"), 20).alias("phone"),
                   F.upper(F.col("postcode")).alias("postcode"))
    return _finish(out, "freeads", "Captured freeads service advert",
                   {"location": F.lit("London"), "email": F.lit(""), "urgency": F.lit("normal")})


def finish_friday_ad(m: DataFrame) -> DataFrame:
    out = m.select("source_url", "capture_id", ustrip(F.col("h1")).alias("post_title"),
                   cut(F.col("class_desc_short"), 1000).alias("post_description"),
                   cut(F.col("ph_mob"), 20).alias("phone"), F.upper(F.col("postcode")).alias("postcode"))
    return _finish(out, "friday-ad", "Captured friday-ad advert",
                   {"location": F.lit("London"), "email": F.lit(""), "urgency": F.lit("normal")})


def finish_gumtree_intent(m: DataFrame) -> DataFrame:
    desc = F.coalesce(cut(ustrip(first_nonempty(F.col("key_desc"), F.col("prop_desc"))), 1000), F.lit(""))
    out = m.select("source_url", "capture_id", ustrip(F.col("h1")).alias("_title"), desc.alias("post_description"),
                   _strip_or(first_nonempty(F.col("key_loc")), "London", 255).alias("location"),
                   cut(F.replace(F.col("ph_mob3"), F.lit(" "), F.lit("")), 20).alias("phone"), F.col("email"),
                   F.upper(F.col("postcode")).alias("postcode"))
    t = lower_text(F.col("_title"), F.col("post_description"))
    out = out.filter(contains_any(t, P.INTENT) & ~contains_any(t, P.TRADE))
    out = out.withColumn("urgency", _urgency(t, P.URGENCY_B)).withColumn("post_title", cut(F.col("_title"), 500))
    return _finish(out, "gumtree", "Captured gumtree wanted advert")


def finish_lovejunk(m: DataFrame) -> DataFrame:
    out = m.select("source_url", "capture_id", clean_markup(F.col("h1")).alias("_title"),
                   F.col("key_desc").alias("_raw_desc"), cut(F.col("ph_mob"), 20).alias("phone"),
                   F.upper(F.col("postcode")).alias("postcode"))
    out = out.filter(F.col("_title") != "")
    out = out.select("*", _urgency(lower_text(F.col("_title"), F.col("_raw_desc")), P.URGENCY_C).alias("urgency"),
                     cut(F.col("_title"), 500).alias("post_title"),
                     cut(clean_markup(F.col("_raw_desc")), 1000).alias("post_description"))
    return _finish(out, "lovejunk", "Captured lovejunk collection request",
                   {"location": F.lit("London"), "email": F.lit("")})


def finish_trashnothing(m: DataFrame) -> DataFrame:
    body = F.coalesce(first_nonempty(F.col("post_body"), F.col("key_desc")), F.lit(""))
    out = m.select("source_url", "capture_id", clean_markup(F.col("h1")).alias("_title"),
                   cut(clean_markup(body), 1000).alias("post_description"), F.upper(F.col("postcode")).alias("postcode"))
    out = out.filter(F.col("_title") != "").withColumn("post_title", cut(F.col("_title"), 500))
    return _finish(out, "trashnothing", "Captured trashnothing group post",
                   {"location": F.lit("London"), "phone": F.lit(""), "email": F.lit(""), "urgency": F.lit("normal")})


def finish_gumtree_free(m: DataFrame) -> DataFrame:
    loc = first_nonempty(F.col("key_loc"))
    out = m.select("source_url", "capture_id", ustrip(F.col("h1")).alias("_title"),
                   ustrip(F.col("key_desc")).alias("_desc"),
                   F.when(loc.isNull(), F.lit("London")).otherwise(cut(loc, 255)).alias("location"),
                   cut(F.col("ph_mob3"), 20).alias("phone"), F.upper(F.col("postcode")).alias("postcode"))
    t = lower_text(F.col("_title"), F.col("_desc"))
    out = out.filter((F.col("_title") != "") & ~contains_any(t, P.ADS_TEXT))
    out = out.select("*", _urgency(t, P.URGENCY_D).alias("urgency"), cut(F.col("_title"), 500).alias("post_title"),
                     cut(F.col("_desc"), 1000).alias("post_description"))
    return _finish(out, "gumtree", "Captured gumtree free or wanted advert", {"email": F.lit("")})


def finish_freeads_wanted(m: DataFrame) -> DataFrame:
    out = m.select("source_url", "capture_id", clean_markup(F.col("h1")).alias("_title"),
                   cut(F.col("ph_mob"), 20).alias("phone"), F.upper(F.col("postcode")).alias("postcode"))
    out = out.filter(F.col("_title") != "").withColumn("post_title", cut(F.col("_title"), 500))
    return _finish(out, "freeads", "Captured freeads wanted advert",
                   {"post_description": F.lit(""), "location": F.lit("London"), "email": F.lit(""),
                    "urgency": F.lit("normal")})


# Customer-advert profiles in priority order: when two yield the same URL,
# the earlier one wins.
CUSTOMER_PROFILES = [
    ("gumtree", finish_gumtree_listings),
    ("gumtree_wanted", finish_gumtree_wanted),
    ("freeads_services", finish_freeads_services),
    ("friday_ad", finish_friday_ad),
    ("gumtree_intent", finish_gumtree_intent),
    ("lovejunk", finish_lovejunk),
    ("trashnothing", finish_trashnothing),
    ("gumtree_free", finish_gumtree_free),
    ("freeads_wanted", finish_freeads_wanted),
]


def _single(profile: str, finish):
    def job(pages: DataFrame) -> DataFrame:
        return finish(customer_matches(pages, [profile]))
    job.__name__ = finish.__name__.replace("finish_", "")
    job.__doc__ = f"Customer adverts of the {profile} profile (latest capture per URL)."
    return job


gumtree_listings = _single("gumtree", finish_gumtree_listings)
gumtree_wanted = _single("gumtree_wanted", finish_gumtree_wanted)
freeads_services = _single("freeads_services", finish_freeads_services)
friday_ad = _single("friday_ad", finish_friday_ad)
gumtree_intent = _single("gumtree_intent", finish_gumtree_intent)
lovejunk = _single("lovejunk", finish_lovejunk)
trashnothing = _single("trashnothing", finish_trashnothing)
gumtree_free = _single("gumtree_free", finish_gumtree_free)
freeads_wanted = _single("freeads_wanted", finish_freeads_wanted)


def _rating_fields(df: DataFrame) -> DataFrame:
    """Rating and review count, 0 when absent; a malformed rating is flagged.

    ``rating_error`` marks a rating such as ``4.5.1`` that is not a number;
    such pages are set aside instead of failing the job.
    """
    raw_rating = extract(F.col("html"), R.RATING)
    raw_reviews = extract(F.col("html"), R.REVIEWS)
    df = df.withColumn("_raw_rating", raw_rating).withColumn("_raw_reviews", raw_reviews)
    parsed = F.col("_raw_rating").try_cast("double")
    df = df.withColumn("rating_error", (F.col("_raw_rating") != "") & parsed.isNull())
    df = df.withColumn("rating", F.when(F.col("_raw_rating") == "", F.lit(0.0)).otherwise(parsed))
    df = df.withColumn("review_count", F.when(F.col("_raw_reviews") == "", F.lit(0))
                       .otherwise(F.col("_raw_reviews").try_cast("int")))
    rtext = F.when(F.col("_raw_rating") == "", F.lit("0")).otherwise(F.col("rating").cast("string"))
    return df.withColumn("_r", rtext).drop("_raw_rating", "_raw_reviews")


def checkatrade_capture_fields(pages: DataFrame) -> DataFrame:
    """Checkatrade fields of every capture, including pages in error."""
    p = profile_captures(pages, "checkatrade")
    company = cut(ustrip(first_nonempty(extract(F.col("html"), R.H1_NAME), extract(F.col("html"), R.key("tradingName", "{3,100}")))), 255)
    loc = _strip_or(first_nonempty(extract(F.col("html"), R.key("(?:area|location|town|city)", "{3,60}")),
                                   extract(F.col("html"), R.BASED_IN)), "London", 255)
    out = p.select("source_url", "capture_id", "fetched_at", "html", F.coalesce(company, F.lit("")).alias("company_name"),
                   cut(ustrip(extract(F.col("html"), R.PH_TRADE, 0)), 20).alias("phone"), loc.alias("location"),
                   F.nullif(extract(F.col("html"), R.SITE), F.lit("")).alias("website"),
                   _postcode(ignore_case=False).alias("postcode"))
    out = _rating_fields(out)
    n = F.col("review_count").cast("string")
    out = out.withColumn("services_offered", cut(F.concat(F.lit("Rubbish/Waste Clearance. Checkatrade verified. "
                                                                "Reviews: "), n, F.lit(". Score: "), F.col("_r")), 1000))
    out = out.withColumn("notes", F.concat(F.lit("Checkatrade verified. "), n, F.lit(" reviews. Score: "), F.col("_r")))
    return out.drop("html", "_r").withColumn("source_platform", F.lit("checkatrade"))


def yell_capture_fields(pages: DataFrame) -> DataFrame:
    """Yell fields of every capture fetched with status 200, including pages in error."""
    p = profile_captures(pages, "yell", status=200)
    company = cut(ustrip(first_nonempty(extract(F.col("html"), R.H1_NAME), extract(F.col("html"), R.key("name", "{5,80}")))), 255)
    phone = cut(ustrip(first_nonempty(extract(F.col("html"), R.PH_TEL), extract(F.col("html"), R.PH_TEL_LOOSE))), 20)
    loc = _strip_or(first_nonempty(extract(F.col("html"), R.PROP_ADDR), extract(F.col("html"), R.key("addressLocality"))), "London", 255)
    out = p.select("source_url", "capture_id", "fetched_at", "html", F.coalesce(company, F.lit("")).alias("company_name"),
                   F.coalesce(phone, F.lit("")).alias("phone"), loc.alias("location"),
                   cut(F.nullif(extract(F.col("html"), R.OFF_SITE), F.lit("")), 500).alias("website"),
                   _postcode(ignore_case=False).alias("postcode"))
    out = _rating_fields(out)
    n = F.col("review_count").cast("string")
    out = out.withColumn("services_offered", cut(F.concat(F.lit("Rubbish/Waste Removal. Yell.com listed. Rating: "),
                                                          F.col("_r"), F.lit(". Reviews: "), n), 1000))
    out = out.withColumn("notes", cut(F.concat(F.lit("Yell.com. Postcode: "), F.col("postcode"), F.lit(". Rating: "),
                                               F.col("_r"), F.lit("/5 ("), n, F.lit(" reviews)")), 500))
    return out.drop("html", "_r").withColumn("source_platform", F.lit("yell"))


def contractor_capture_fields(pages: DataFrame) -> DataFrame:
    """Fields of every directory capture, tagged with its profile."""
    return checkatrade_capture_fields(pages).withColumn("profile", F.lit("checkatrade")).unionByName(
        yell_capture_fields(pages).withColumn("profile", F.lit("yell")))


def checkatrade_pages(pages: DataFrame) -> DataFrame:
    """Each Checkatrade URL's latest capture, with every field."""
    return latest_capture(checkatrade_capture_fields(pages), keys=("source_url",))


def yell_pages(pages: DataFrame) -> DataFrame:
    """Each Yell URL's latest status-200 capture, with every field."""
    return latest_capture(yell_capture_fields(pages), keys=("source_url",))


def accepted_contractors(extracted: DataFrame) -> DataFrame:
    """Pages with a company name and a well-formed rating."""
    return extracted.filter((F.col("company_name") != "") & ~F.col("rating_error"))


def extract_checkatrade(pages: DataFrame) -> DataFrame:
    return accepted_contractors(checkatrade_pages(pages)).select(*CONTRACTOR_COLUMNS)


def extract_yell(pages: DataFrame) -> DataFrame:
    return accepted_contractors(yell_pages(pages)).select(*CONTRACTOR_COLUMNS)


def page_contacts(pages: DataFrame) -> DataFrame:
    """First postcode, e-mail address and phone number of every detail page."""
    d = pages.filter((F.col("page_kind") == "detail") & F.col("html").isNotNull())
    return d.select("capture_id", _postcode().alias("postcode"), _email().alias("email"),
                    cut(collapse_space(ustrip(extract(F.col("html"), R.PH_ANY, 0))), 20).alias("phone"))
