"""Queries without a DuckDB statement, checked against plain-Python versions on small rows."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

from pyspark.sql import functions as F

from oracle import data_root
from custlake.operators import current
from custlake.sources import inputs


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in rows:
        if r["id"] is not None:
            parent.setdefault(r["id"], r["id"])
    for r in rows:
        if r["id"] is None:
            continue
        keys = []
        if r["email"] is not None and r["email"].strip(" "):
            keys.append("e:" + r["email"].strip(" ").lower())
        if r["phone"] is not None:
            digits = re.sub("[^0-9]", "", r["phone"])
            if len(digits) == 12 and digits.startswith("1"):
                digits = digits[1:]
            if len(digits) >= 7:
                keys.append("p:" + digits)
        for key in keys:
            if key in owner:
                a, b = find(r["id"]), find(owner[key])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[key] = r["id"]
    roots = {i: find(i) for i in parent}
    sizes = Counter(roots.values())
    return {i: (roots[i], sizes[roots[i]]) for i in parent}


def test_view_changes_match_brute_force(spark):
    folder = os.path.join(data_root(), "odd")
    customers, changes = inputs.customers(spark, folder), inputs.changes(spark, folder)
    t1, t2 = "2024-07-01 00:00:00", "2025-06-30 23:59:59"
    got = {r.customer_id: (r.change_type, list(r.changed_columns))
           for r in current.customer_view_changes(customers, changes, t1, t2).collect()}
    events = current.customer_events(customers, changes, distinct=False).collect()

    def key(e):
        def k(v):
            return (v is not None, v if v is not None else 0)
        return (e.event_time, e.source_rank, k(e.change_id), k(e.name), k(e.city),
                k(e.segment), k(e.balance), k(e.email))

    def state(limit):
        cutoff = dt.datetime.fromisoformat(limit)
        last = {}
        for e in events:
            if e.event_time <= cutoff and (e.customer_id not in last
                                           or key(e) > key(last[e.customer_id])):
                last[e.customer_id] = e
        return {c: e for c, e in last.items() if not e.is_delete}

    a, b = state(t1), state(t2)
    fields = ("name", "city", "segment", "balance", "email")
    want = {}
    for c in set(a) | set(b):
        if c not in a:
            want[c] = ("added", [])
        elif c not in b:
            want[c] = ("removed", [])
        else:
            diff = [f for f in fields if getattr(a[c], f) != getattr(b[c], f)]
            if diff:
                want[c] = ("changed", diff)
    assert got == want


def test_top_k_with_ties_and_global_rank_counts(spark):
    from custlake.operators.ranking import count_beyond, top_k_with_ties

    # Made-up values: one city holds most rows, with ties at the top.
    rows = [("big", i, float(i % 50)) for i in range(500)] + [("small", 1000, 1.0),
                                                              (None, 1001, 3.0)]
    df = spark.createDataFrame(rows, "city string, customer_id bigint, v double")
    top = top_k_with_ties(df, ["city"], "v", 3, salt_column="customer_id", salts=8)
    got = Counter((r.city, r.rank) for r in top.collect())
    assert got == {("big", 1): 10, ("small", 1): 1, (None, 1): 1}
    beyond = {r.customer_id: r.n for r in
              count_beyond(df, "v", "n", ranges=4).select("customer_id", "n").collect()}
    values = [r[2] for r in rows]
    for customer, value in ((r[1], r[2]) for r in rows[::37]):
        assert beyond[customer] == sum(1 for v in values if v < value)


def test_history_of_a_busy_customer_spans_chunks(spark):
    # Made-up snapshot and change rows: many events of one customer over several days,
    # including equal times, a delete and identical snapshot values.
    snapshot = spark.createDataFrame([
        (1, "A", "c", "s", 1.0, "e", "p1", None, dt.datetime(2024, 1, 1, 9), None),
        (1, "A", "c", "s", 1.0, "e", "p2", None, dt.datetime(2024, 1, 1, 9), None),
        (2, "B", "c", "s", 2.0, "e", None, None, dt.datetime(2024, 1, 3, 0), None),
    ], inputs.CRM_CUSTOMERS_SCHEMA)
    changes = spark.createDataFrame([
        (10, 1, "U", "A2", "c", "s", "e", 1.0, dt.datetime(2024, 1, 1, 9), "crm_web"),
        (11, 1, "D", None, None, None, None, None, dt.datetime(2024, 1, 2, 23), "crm_web"),
        (12, 1, "I", "A3", "c", "s", "e", 1.0, dt.datetime(2024, 1, 4, 1), "crm_web"),
        (12, 1, "I", "A3", "c", "s", "e", 1.0, dt.datetime(2024, 1, 4, 1), "crm_web"),
        (13, 1, "U", "A4", "c", "s", "e", 1.0, dt.datetime(2024, 1, 6, 5), "crm_web"),
    ], inputs.CRM_CHANGES_SCHEMA)
    got = sorted((r.customer_id, r.version_no, r.name, r.change_id, r.valid_from, r.valid_to,
                  r.is_current) for r in current.customer_history_scd2(snapshot, changes).collect())
    t = dt.datetime
    assert got == [
        (1, 1, "A", None, t(2024, 1, 1, 9), t(2024, 1, 1, 9), False),
        (1, 2, "A", None, t(2024, 1, 1, 9), t(2024, 1, 1, 9), False),
        (1, 3, "A2", 10, t(2024, 1, 1, 9), t(2024, 1, 2, 23), False),
        (1, 4, "A3", 12, t(2024, 1, 4, 1), t(2024, 1, 6, 5), False),
        (1, 5, "A4", 13, t(2024, 1, 6, 5), None, True),
        (2, 1, "B", None, t(2024, 1, 3, 0), None, True),
    ]
