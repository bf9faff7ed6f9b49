import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadflow.operators import changes, deals
from leadflow.operators.ordering import with_positions
from tests import factory

T = factory.T0


def at(hours: float) -> dt.datetime:
    return T + dt.timedelta(hours=hours)


def _base(spark):
    raw = factory.leads(
        spark,
        [
            {"lead_id": "A", "lead_status": "Lead", "follow_up_count": 1.0},
            {"lead_id": "A", "lead_status": "Contacted", "follow_up_count": 2.0},  # later re-entry wins
            {"lead_id": "B", "lead_status": "Quote Sent"},
            {"lead_id": "C", "lead_status": None},
        ],
    )
    from leadflow.operators.cleaning import clean_leads, dedupe_leads, fill_values

    kept = dedupe_leads(raw)
    return changes.lead_base(clean_leads(kept, fill_values(kept), keep_row_no=True))


FEED = [
    # A: two status changes delivered out of order; the earlier-dated one arrives last.
    {"lead_id": "A", "changed_at": at(5), "received_at": at(6), "lead_status": "Negotiation"},
    {"lead_id": "A", "changed_at": at(2), "received_at": at(90), "lead_status": "Quote Sent", "premium_amount": 555.5},
    {"lead_id": "A", "changed_at": at(3), "received_at": at(4), "follow_up_count": 7},
    # B: deleted.
    {"lead_id": "B", "changed_at": at(1), "received_at": at(1), "op": "delete"},
    # C: a change and its redelivery, plus an equal-time change delivered between them.
    {"lead_id": "C", "changed_at": at(1), "received_at": at(1), "lead_status": "Lead"},
    {"lead_id": "C", "changed_at": at(1), "received_at": at(2), "lead_status": "Contacted"},
    {"lead_id": "C", "changed_at": at(1), "received_at": at(50), "lead_status": "Lead"},
    # Orphan.
    {"lead_id": "Z", "changed_at": at(1), "received_at": at(1), "lead_status": "Closed Won"},
]


def test_apply_changes_rules(spark):
    base = _base(spark)
    state = factory.by(changes.apply_lead_changes(base, factory.changes(spark, FEED)), "lead_id")
    assert set(state) == {"A", "C"}
    a = state["A"]
    assert a["lead_status"] == "Negotiation" and a["follow_up_count"] == 7
    assert float(a["premium_amount"]) == 555.5 and a["last_changed_at"] == at(5).replace(tzinfo=None)
    # The redelivery counts as its first delivery (change_id 5), so change 6 is last.
    assert state["C"]["lead_status"] == "Contacted"


def test_apply_changes_is_order_free_and_idempotent(spark):
    base = _base(spark)
    once = changes.apply_lead_changes(base, factory.changes(spark, FEED))
    twice = changes.apply_lead_changes(base, factory.changes(spark, FEED).unionByName(factory.changes(spark, FEED)))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    s1 = changes.summarize_changes(changes.distinct_changes(factory.changes(spark, FEED[:3])))
    s2 = changes.summarize_changes(changes.distinct_changes(factory.changes(spark, FEED[3:])))
    merged = changes.apply_summaries(base, changes.merge_summaries(s1.unionByName(s2)))
    assert merged.exceptAll(once).count() == 0 and once.exceptAll(merged).count() == 0


def test_transitions_stop_at_delete(spark):
    base = _base(spark)
    feed = FEED + [
        {"lead_id": "B", "changed_at": at(0.5), "received_at": at(1), "lead_status": "Negotiation"},
        {"lead_id": "B", "changed_at": at(9), "received_at": at(9), "lead_status": "Closed Won"},
    ]
    t = {(r["from_status"], r["to_status"]): r["transitions"] for r in changes.stage_transition_counts(base, factory.changes(spark, feed)).collect()}
    assert t[("Contacted", "Quote Sent")] == 1 and t[("Quote Sent", "Negotiation")] == 2
    assert t[(None, "Lead")] == 1 and t[("Lead", "Contacted")] == 1
    assert ("Negotiation", "Closed Won") not in t


def test_late_change_report_days(spark):
    feed = factory.changes(
        spark,
        [
            {"lead_id": "A", "changed_at": at(0), "received_at": at(23.5)},
            {"lead_id": "A", "changed_at": at(0), "received_at": at(25)},
            {"lead_id": "A", "changed_at": at(30), "received_at": at(26)},
        ],
    )
    r = {row["day"]: row for row in changes.late_change_report(feed).collect()}
    assert r[dt.date(2024, 1, 1)]["late"] == 0 and r[dt.date(2024, 1, 1)]["max_delay_hours"] == 23.5
    assert r[dt.date(2024, 1, 2)]["changes"] == 2 and r[dt.date(2024, 1, 2)]["late"] == 1


def test_deal_reconciliation_statuses(spark):
    clean = factory.cleaned(
        factory.leads(spark, [{"lead_id": i, "lead_status": "Closed Won"} for i in ("M", "N", "D")])
    )
    d = factory.deals(spark, [{"lead_id": "M"}, {"lead_id": "D"}, {"lead_id": "D"}, {"lead_id": "O"}, {"lead_id": None}, {"lead_id": "N", "stage": "Closed Lost"}])
    s = factory.by(deals.won_deal_reconciliation(clean, d), "lead_id")
    assert {k: v["status"] for k, v in s.items()} == {"M": "MATCHED", "N": "NO_DEAL", "D": "DUPLICATE_DEAL", "O": "ORPHAN_DEAL"}
    assert s["N"]["booked"] is None and s["D"]["booked"] == 20000.0


def test_booked_revenue_counts_repeated_deals_once(spark):
    d = factory.deals(
        spark,
        [
            {"lead_id": "A", "amount": 100.0, "created_time": at(1)},
            {"lead_id": "A", "amount": 900.0, "created_time": at(2)},
            {"lead_id": None, "amount": 5.0},
            {"lead_id": None, "amount": None},
            {"lead_id": "B", "closing_date": None},
        ],
    )
    r = deals.booked_revenue_by_month(d).collect()[0]
    assert (r["deals"], r["booked"], r["leads"]) == (3, 105.0, 1)


def test_only_long_leads_get_positions(spark, monkeypatch):
    placed = []

    def positions(steps, order, name):
        placed.extend(r.lead_id for r in steps.select("lead_id").distinct().collect())
        return with_positions(steps, order, name)

    monkeypatch.setattr(changes, "with_positions", positions)
    feed = factory.changes(spark, FEED)
    # Made-up changes without a lead or without a time.
    feed = feed.unionByName(feed.limit(1).withColumns({"lead_id": F.lit(None).cast("string"), "lead_status": F.lit("Lead")}))
    feed = feed.unionByName(feed.where("change_id = 2").withColumn("changed_at", F.lit(None).cast("timestamp"))).checkpoint()
    steps = lambda: sorted(changes.status_steps(_base(spark), feed).collect(), key=str)
    whole = steps()
    assert placed == []
    monkeypatch.setattr(changes, "LONG", 2)
    assert steps() == whole
    assert sorted(placed) == ["A", "C"]


@pytest.mark.parametrize("long", [1000, 1_000_000])
def test_hot_lead_sequence_spanning_partitions(spark, monkeypatch, long):
    import random

    monkeypatch.setattr(changes, "LONG", long)
    rng = random.Random(5)
    base = _base(spark)
    stages = ["Lead", "Contacted", "Quote Sent", "Negotiation"]
    feed = []
    for i in range(3000):
        feed.append(
            {
                "lead_id": "A",
                "changed_at": at(rng.randint(0, 500)),  # many equal times: change_id breaks ties
                "received_at": at(rng.randint(0, 900)),
                "lead_status": rng.choice(stages + [None]),
            }
        )
    feed.append({"lead_id": "A", "changed_at": at(400), "received_at": at(999), "op": "delete"})
    rows = factory.changes(spark, feed).repartition(16)
    got = {(r["from_status"], r["to_status"]): r["transitions"] for r in changes.stage_transition_counts(base, rows).collect()}
    # Brute force over the same rules.
    seq = ["Contacted"]  # base status of A (its latest export row)
    first_id = {}
    for i, c in enumerate(feed):
        content = (c["changed_at"], c.get("op", "update"), c.get("lead_status"))
        first_id.setdefault(content, i + 1)  # repeated content counts once, at its first change_id
    ordered = sorted(((k[0], i, {"op": k[1], "lead_status": k[2]}) for k, i in first_id.items()), key=lambda t: (t[0], t[1]))
    for _, _, c in ordered:
        if c.get("op") == "delete":
            break
        if c["lead_status"] is not None:
            seq.append(c["lead_status"])
    want = {}
    for a, b in zip(seq, seq[1:]):
        if a != b:
            want[(a, b)] = want.get((a, b), 0) + 1
    got_a = {k: v for k, v in got.items() if k[0] is not None}
    assert got_a == want
