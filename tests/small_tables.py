"""Eight made-up leads with their changes and deals, small enough to work results out by hand."""

import datetime as dt

from tests import factory

UTC = dt.timezone.utc

_COLUMNS = ("lead_status", "lead_source", "city", "age", "policy_type", "premium_amount", "follow_up_count", "agent_name", "lead_date")
LEADS = [
    ("Closed Won", "Website", "Pune", 36.0, "Individual Health", 10000.0, 2.0, "A", "2024-01-10"),
    ("Closed Won", "Website", "Pune", 40.0, "Individual Health", 20000.0, 4.0, "A", "2024-01-20"),
    ("Closed Lost", "Website", "Delhi", 50.0, "Family Floater", 30000.0, 10.0, "A", "2024-02-05"),
    ("Lead", "Referral", "Delhi", 25.0, "Family Floater", 40000.0, 9.0, "B", "2024-02-10"),
    ("Negotiation", "Referral", "Pune", 65.0, "Senior Citizen", 2500000.0, 12.0, "B", "2024-02-15"),
    ("Closed Lost", "Referral", "Delhi", 30.0, "Individual Health", 10000.0, 0.0, "B", "2024-03-01"),
    ("Contacted", "Website", "Pune", 45.0, "Individual Health", 15000.0, 3.0, "B", "2023-03-01"),
    ("Closed Won", "Referral", "Delhi", 62.0, "Senior Citizen", 50000.0, 5.0, "B", "2024-03-05"),
]


def lead_id(n: int) -> str:
    return f"LD{n:012d}"


def write(spark, folder: str) -> str:
    """Write the tables as a data folder."""
    leads = factory.leads(spark, [dict(zip(_COLUMNS, row)) for row in LEADS])
    changes = factory.changes(spark, [
        {"lead_id": lead_id(4), "lead_status": "Negotiation", "changed_at": dt.datetime(2024, 6, 1, tzinfo=UTC)},
        {"lead_id": lead_id(5), "agent_name": "A", "changed_at": dt.datetime(2024, 6, 30, tzinfo=UTC)},
    ])
    deals = factory.deals(spark, [
        {"lead_id": lead_id(1), "amount": 10000.0, "closing_date": dt.date(2024, 1, 31)},
        {"lead_id": lead_id(2), "amount": 21000.0, "closing_date": dt.date(2024, 2, 9)},
    ])
    for name, table in (("crm_leads", leads), ("lead_changes", changes), ("deals", deals)):
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
