"""Duplicate groups against a union-find over the same keys, on whole tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pandas as pd

from leadflow.operators import dedup
from leadflow.sources.tables import read_table


def _phone(p):
    if p is None:
        return None
    digits = re.sub(r"[^0-9]", "", p)
    if p.strip().startswith("+44"):
        digits = "0" + digits[2:]
    return digits or None


def _email(e):
    return (e.strip().lower() or None) if e is not None else None


def _name(n):
    if n is None:
        return None
    s = n.replace("&amp;", "&").lower()
    s = re.sub(r"[^\w\s]|_", "", s)
    s = re.sub(r"\s+", " ", s).strip()
    s = re.sub(r"(?:\s*\b(?:ltd|limited|llp|plc))+$", "", s)
    return s.strip() or None


def _locality(loc):
    return loc.split(",")[0].strip(" ").lower() if isinstance(loc, str) else None


def brute_force(c: pd.DataFrame, max_share=50):
    keys = {}
    for r in c.itertuples():
        ks = []
        if _phone(r.phone):
            ks.append("p:" + _phone(r.phone))
        if _email(r.email):
            ks.append("e:" + _email(r.email))
        if _name(r.company_name) and _locality(r.location) is not None:
            ks.append("n:" + _name(r.company_name) + "|" + _locality(r.location))
        keys[r.id] = ks
    share = Counter(k for ks in keys.values() for k in set(ks))
    parent = {i: i for i in keys}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by_key = {}
    for i, ks in keys.items():
        for k in ks:
            if share[k] > max_share:
                continue
            if k in first_by_key:
                parent[find(i)] = find(first_by_key[k])
            else:
                first_by_key[k] = i
    comps = defaultdict(list)
    for i in keys:
        comps[find(i)].append(i)
    info = c.set_index("id")
    out = {}
    for members in comps.values():
        if len(members) < 2:
            continue
        survivor = min(members, key=lambda m: (info.loc[m, "created_at"], m))
        for m in members:
            st = info.loc[m, "contact_status"]
            out[m] = (survivor, m == survivor, "invalid" if m != survivor and st == "new" else st)
    return out


def test_groups_match_union_find(spark, sf001):
    c = read_table(spark, sf001, "contractor_leads")
    got = {r.id: (r.group_id, r.survivor, r.new_status) for r in dedup.duplicate_groups(c).collect()}
    expected = brute_force(pd.read_parquet(f"{sf001}/contractor_leads.parquet"))
    assert got == expected
    assert len(got) > 0


def test_long_chain_settles_in_few_iterations(spark):
    """A chain of 200 contractors, linked alternately by phone and e-mail
    (made-up values), with the smallest id at one end: one hop per iteration
    would need 199 iterations; following labels of labels needs far fewer."""
    from datetime import datetime

    from tests.test_cases import contractors

    n = 200
    rows = [{"id": f"c{i:04d}", "company_name": f"Chain Firm {i}", "phone": f"0700 {i // 2:06d}",
             "email": f"chain{(i + 1) // 2}@example.test", "contact_status": "new",
             "created_at": datetime(2025, 1, 1)} for i in range(n)]
    groups = dedup.duplicate_groups(contractors(spark, rows), max_iterations=15).collect()
    assert len(groups) == n
    assert {g["group_id"] for g in groups} == {"c0000"}
    assert sum(g["survivor"] for g in groups) == 1
    assert Counter(g["new_status"] for g in groups) == Counter({"new": 1, "invalid": n - 1})


def test_only_shared_keys_are_kept_and_no_table_is_broadcast(spark):
    """Made-up firms: two share a phone, every e-mail is its own."""
    from datetime import datetime

    from tests.test_cases import contractors

    rows = [{"id": f"c{i}", "company_name": f"Firm {i}", "phone": f"0700 00000{i // 2 if i < 2 else i}", "email": f"own{i}@example.test",
             "contact_status": "new", "created_at": datetime(2025, 1, 1 + i)} for i in range(4)]
    c = contractors(spark, rows)
    assert {tuple(r) for r in dedup.match_keys(c).collect()} == {("c0", "phone:0700000000"), ("c1", "phone:0700000000")}
    groups = dedup.duplicate_groups(c)
    assert {(r.id, r.group_id) for r in groups.collect()} == {("c0", "c0"), ("c1", "c0")}
    assert "Broadcast" not in groups._jdf.queryExecution().executedPlan().toString()
    marked = dedup.invalidate_duplicates(c, groups)
    assert {(r.id, r.contact_status) for r in marked.collect()} == {("c0", "new"), ("c1", "invalid"), ("c2", "new"), ("c3", "new")}
    assert "Broadcast" not in marked._jdf.queryExecution().executedPlan().toString()
