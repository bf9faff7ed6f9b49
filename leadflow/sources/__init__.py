"""Readers for the lead tables and the versioned table store jobs write to."""

from leadflow.sources.export import (
    read_deals,
    read_lead_changes,
    read_leads,
    read_leads_csv,
    write_leads_csv,
)
from leadflow.sources.store import TableStore, storage_root

__all__ = [
    "TableStore",
    "read_deals",
    "read_lead_changes",
    "read_leads",
    "read_leads_csv",
    "storage_root",
    "write_leads_csv",
]
