"""Schemas of the stored tables and of the inputs the jobs read.

Timestamps carry no zone (``timestamp_ntz``).  Every lead and message id is
a string; the input tables use 64-bit integer ids.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

_TYPES = {"string": StringType(), "int": IntegerType(), "bigint": LongType(), "boolean": BooleanType(),
          "date": DateType(), "timestamp_ntz": TimestampNTZType()}


def _struct(columns: str) -> StructType:
    """A StructType from "name type, name type, ..." using the simple types above."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

SOURCES = _struct(
    "id string, source_name string, source_type string, source_url string, status string, "
    "notes string, created_at timestamp_ntz"
)

SOURCE_PROPOSALS = _struct(
    "proposal_id bigint, name string, type string, url string, notes string, proposed_at timestamp_ntz"
)

CONTRACTOR_LEADS = _struct(
    "id string, source_platform string, source_url string, company_name string, contact_name string, "
    "phone string, email string, website string, profile_url string, location string, area_covered string, "
    "services_offered string, licence_mentioned boolean, date_found timestamp_ntz, lead_score int, "
    "contact_status string, message_sent string, message_channel string, last_contacted_at timestamp_ntz, "
    "reply_status string, registration_status string, notes string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz"
)

CUSTOMER_LEADS = _struct(
    "id string, source_platform string, source_url string, customer_name string, phone string, email string, "
    "location string, postcode string, post_title string, post_description string, job_type string, "
    "urgency string, date_posted timestamp_ntz, date_found timestamp_ntz, lead_score int, "
    "contact_status string, message_sent string, message_channel string, last_contacted_at timestamp_ntz, "
    "reply_status string, notes string, created_at timestamp_ntz, updated_at timestamp_ntz"
)

OUTREACH_LOGS = _struct(
    "id string, lead_type string, lead_id string, channel string, message_template string, "
    "message_body string, sent_at timestamp_ntz, delivery_status string, reply_received boolean, "
    "reply_text string, next_follow_up_date date, created_at timestamp_ntz"
)

DO_NOT_CONTACT = _struct(
    "id string, phone string, email string, name string, reason string, date_added timestamp_ntz, source string"
)

STATUS_CHANGES = _struct(
    "seq bigint, id string, contact_status string, reply_status string, registration_status string, "
    "changed_at timestamp_ntz"
)

REPLY_INBOX = _struct(
    "reply_id bigint, outreach_id string, received_at timestamp_ntz, channel string, text string"
)

LEAD_CHANGES = _struct(
    "change_id bigint, lead_table string, op string, row_id string, old_status string, new_status string, "
    "changed_at timestamp_ntz, delivered_at timestamp_ntz"
)

CONTACT_CHANGES = _struct(
    "change_id bigint, lead_table string, row_id string, field string, new_value string, changed_at timestamp_ntz, "
    "delivered_at timestamp_ntz"
)

STAGED_LEADS = _struct(
    "batch_id bigint, batch_pos int, source_platform string, source_url string, customer_name string, "
    "phone string, email string, location string, postcode string, post_title string, "
    "post_description string, job_type string, urgency string, date_posted string, notes string, "
    "staged_at timestamp_ntz"
)

REGISTER_RESPONSES = _struct(
    "response_id bigint, request_url string, page_no int, http_status int, body string, fetched_at timestamp_ntz"
)

PAGE_CAPTURES = _struct(
    "capture_id bigint, url string, profile string, page_kind string, page_seq bigint, status int, "
    "html string, fetched_at timestamp_ntz"
)

# The thirteen text fields of a staged lead, as scrapers back them up.
STAGED_LEAD_FIELDS = [
    "source_platform", "source_url", "customer_name", "phone", "email", "location", "postcode",
    "post_title", "post_description", "job_type", "urgency", "date_posted", "notes",
]
STAGED_LEAD_JSON = _struct(", ".join(f"{f} string" for f in STAGED_LEAD_FIELDS))

# Columns of the hand-curated lead sheet, in header order.
CURATED_SHEET_COLUMNS = [
    "Lead ID", "Name", "Source", "Location", "Post Title", "Description", "Contact", "URL", "Notes",
]

TABLES = {
    "lead_sources": SOURCES,
    "source_proposals": SOURCE_PROPOSALS,
    "contractor_leads": CONTRACTOR_LEADS,
    "customer_leads": CUSTOMER_LEADS,
    "outreach_logs": OUTREACH_LOGS,
    "do_not_contact": DO_NOT_CONTACT,
    "status_changes": STATUS_CHANGES,
    "reply_inbox": REPLY_INBOX,
    "lead_changes": LEAD_CHANGES,
    "contact_changes": CONTACT_CHANGES,
    "staged_leads": STAGED_LEADS,
    "register_responses": REGISTER_RESPONSES,
    "page_captures": PAGE_CAPTURES,
}

# Width limits of the stored columns (characters).
CUSTOMER_WIDTHS = {
    "source_platform": 100, "customer_name": 255, "phone": 50, "email": 255, "location": 255,
    "postcode": 20, "job_type": 100, "urgency": 50,
}
CONTRACTOR_WIDTHS = {
    "source_platform": 100, "company_name": 255, "contact_name": 255, "phone": 50, "email": 255,
    "website": 500, "location": 255, "message_channel": 50,
}

# Legal values of the checked status columns.
SOURCE_TYPES = ["gumtree", "facebook_marketplace", "facebook_group", "directory", "other"]
CONTRACTOR_CONTACT_STATUSES = [
    "new", "contacted", "interested", "not_interested", "registered", "do_not_contact", "invalid",
]
CUSTOMER_CONTACT_STATUSES = [
    "new", "contacted", "interested", "not_interested", "job_posted", "do_not_contact", "invalid",
]
REPLY_STATUSES = ["no_reply", "replied", "interested", "not_interested", "do_not_contact"]
REGISTRATION_STATUSES = ["not_registered", "invited", "registered", "active"]
