"""Property tests on generated rows (all values are made up for the tests)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leadflow.operators import ingest, outreach
from leadflow.schemas import DO_NOT_CONTACT
from tests.test_cases import contractors

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

staged_rows = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 6), st.sampled_from(["a", "b", "c", "", None]),
                                 st.text(alphabet="xyz", max_size=3)), max_size=25,
                       unique_by=lambda r: (r[0], r[1]))


@SETTINGS
@given(rows=staged_rows, partitions=st.integers(1, 5))
def test_first_row_per_key_whatever_the_partitioning(spark, rows, partitions):
    df = spark.createDataFrame(rows, "batch_id bigint, batch_pos int, source_url string, v string") \
        .repartition(partitions)
    got = {r.source_url: (r.batch_id, r.batch_pos, r.v)
           for r in ingest.first_per_key(df, "source_url", ["batch_id", "batch_pos"]).collect()}
    expected = {}
    for b, p, url, v in sorted(rows, key=lambda r: (r[0], r[1])):
        expected.setdefault(url, (b, p, v))
    assert got == expected


phones = st.sampled_from(["07700 900001", "07700900001", "07700 900002", "", None, " 07700 900003 "])
emails = st.sampled_from(["a@x.example", "A@X.EXAMPLE", "b@x.example", "", None])


@SETTINGS
@given(leads=st.lists(st.tuples(phones, emails, st.sampled_from(["new", "contacted"])), max_size=12),
       listed=st.lists(st.tuples(phones, emails), max_size=5))
def test_no_suppressed_lead_is_queued(spark, leads, listed):
    c = contractors(spark, [{"id": f"L{i}", "phone": p, "email": e, "contact_status": s}
                            for i, (p, e, s) in enumerate(leads)])
    dnc = spark.createDataFrame([(f"D{i}", p, e, None, "r", None, None) for i, (p, e) in enumerate(listed)],
                                DO_NOT_CONTACT)
    queued = {r.lead_id for r in outreach.queue_outreach(c, dnc)["messages"].collect()}

    def norm_phone(p):
        return "".join(p.split()) if p and "".join(p.split()) else None

    def norm_email(e):
        return e.lower() if e else None

    bad_phones = {norm_phone(p) for p, _ in listed} - {None}
    bad_emails = {norm_email(e) for _, e in listed} - {None}
    expected = {f"L{i}" for i, (p, e, s) in enumerate(leads)
                if s == "new" and norm_phone(p) not in bad_phones and norm_email(e) not in bad_emails}
    assert queued == expected
