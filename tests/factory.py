"""Small made-up lead rows for tests; every value here is invented."""

from __future__ import annotations

import datetime as dt

from leadflow.schema import DEALS_SCHEMA, LEAD_CHANGES_SCHEMA, LEAD_COSTS_SCHEMA, RAW_LEADS_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

DEFAULTS = {
    "first_name": "Asha",
    "last_name": "Rao",
    "email": None,
    "phone": None,
    "lead_source": "Website",
    "lead_status": "Lead",
    "city": "Pune",
    "state": None,
    "age": 40.0,
    "gender": "Female",
    "policy_type": "Individual Health",
    "premium_amount": 10000.0,
    "follow_up_count": 2.0,
    "agent_name": "Agent A",
    "lead_date": "2024-01-15",
    "created_time": T0,
    "modified_time": T0,
    "exported_at": T0,
    "description": None,
    "tags": None,
}


def leads(spark, rows: list[dict]):
    """Raw export rows; row_no and lead_id default to the position."""
    out = []
    for i, r in enumerate(rows):
        full = {"row_no": i + 1, "lead_id": f"LD{i + 1:012d}", **DEFAULTS, **r}
        out.append(tuple(full[f.name] for f in RAW_LEADS_SCHEMA.fields))
    return spark.createDataFrame(out, RAW_LEADS_SCHEMA)


def changes(spark, rows: list[dict]):
    out = []
    for i, r in enumerate(rows):
        full = {
            "change_id": i + 1,
            "changed_at": T0,
            "received_at": T0,
            "op": "update",
            "lead_status": None,
            "follow_up_count": None,
            "premium_amount": None,
            "agent_name": None,
            **r,
        }
        out.append(tuple(full[f.name] for f in LEAD_CHANGES_SCHEMA.fields))
    return spark.createDataFrame(out, LEAD_CHANGES_SCHEMA)


def deals(spark, rows: list[dict]):
    out = []
    for i, r in enumerate(rows):
        full = {
            "deal_id": i + 1,
            "lead_id": None,
            "deal_name": "Individual Health D1",
            "stage": "Closed Won",
            "amount": 10000.0,
            "closing_date": dt.date(2024, 2, 1),
            "policy_type": "Individual Health",
            "agent_name": "Agent A",
            "created_time": T0,
            **r,
        }
        out.append(tuple(full[f.name] for f in DEALS_SCHEMA.fields))
    return spark.createDataFrame(out, DEALS_SCHEMA)


def costs(spark, rows: list[dict]):
    out = [{"cost_id": i, "lead_source": None, "spend_month": None, "amount": None, "booked_at": T0, **r} for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r[f.name] for f in LEAD_COSTS_SCHEMA.fields) for r in out], LEAD_COSTS_SCHEMA)


def cleaned(raw):
    """Cleaned rows of made-up raw rows, with exact medians."""
    from leadflow.operators.cleaning import clean_leads, dedupe_leads, fill_values

    kept = dedupe_leads(raw)
    return clean_leads(kept, fill_values(kept))


def by(df, key: str) -> dict:
    return {r[key]: r for r in df.collect()}
