"""Results over eight made-up leads, worked out by hand from ``small_tables``."""

import datetime as dt
import tempfile

import pytest

from leadflow.plans import jobs
from tests import small_tables
from tests.small_tables import lead_id


@pytest.fixture(scope="module")
def folder(spark):
    return small_tables.write(spark, tempfile.mkdtemp(prefix="leadflow-small-"))


EXPECTED = {
    jobs.conversion_overall: [(8, 3, 37.5)],
    jobs.conversion_by_source: [("Referral", 4, 1, 25.0), ("Website", 4, 2, 50.0)],
    jobs.funnel_counts: [("Closed Lost", 2), ("Closed Won", 3), ("Contacted", 1), ("Lead", 1), ("Negotiation", 1)],
    # Follow-up counts are all different: one lead in each row.
    jobs.followup_status_pivot: [
        (0, 0, 0, 0, 0, 0, 1), (2, 0, 0, 0, 0, 1, 0), (3, 0, 1, 0, 0, 0, 0), (4, 0, 0, 0, 0, 1, 0),
        (5, 0, 0, 0, 0, 1, 0), (9, 1, 0, 0, 0, 0, 0), (10, 0, 0, 0, 0, 0, 1), (12, 0, 0, 0, 1, 0, 0),
    ],
    jobs.conversion_by_followup: [(n, 1, int(n in (2, 4, 5)), 100.0 * (n in (2, 4, 5))) for n in (0, 2, 3, 4, 5, 9, 10, 12)],
    jobs.agent_status_pivot: [("A", 0, 0, 0, 0, 2, 1), ("B", 1, 1, 0, 1, 1, 1)],
    jobs.agent_wins: [("A", 2, 1), ("B", 1, 2)],
    jobs.conversion_by_agent: [("A", 3, 2, 200 / 3), ("B", 5, 1, 20.0)],
    jobs.conversion_by_month_of_year: [(1, 2, 2, 100.0), (2, 3, 0, 0.0), (3, 3, 1, 100 / 3)],
    # 26 and 19 touches; 50,000 and 30,000 won.
    jobs.source_quality: [
        ("Referral", 4, 1, 25.0, 50000.0, 50000.0, 6.5, 12500.0, 1923.0, 1),
        ("Website", 4, 2, 50.0, 30000.0, 15000.0, 4.8, 7500.0, 1579.0, 2),
    ],
    # 130,000 premium in Delhi and 2,545,000 in Pune.
    jobs.city_penetration: [
        ("Delhi", 4, 1, 25.0, 32500.0, 50000.0, 50000.0, 130000.0, 2, 38.5, 80000.0, 37.5, 334375.0, "CHALLENGED"),
        ("Pune", 4, 2, 50.0, 636250.0, 15000.0, 30000.0, 2545000.0, 2, 1.2, 2515000.0, 37.5, 334375.0, "STAR"),
    ],
    jobs.loss_by_source: [("Referral", 1, 10000.0, 0), ("Website", 1, 30000.0, 10)],
    jobs.loss_by_policy: [("Family Floater", 1, 30000.0, 30000.0), ("Individual Health", 1, 10000.0, 10000.0)],
    jobs.loss_by_agent_policy: [("A", "Family Floater", 1, 30000.0, 100.0), ("B", "Individual Health", 1, 10000.0, 100.0)],
    jobs.overdue_open_leads: [(lead_id(4), "B", "Lead", 9, 40000.0), (lead_id(5), "B", "Negotiation", 12, 2500000.0)],
    jobs.heavy_followup_share: [(8, 3, 37.5, True)],
    jobs.recontact_list: [(lead_id(1), "Rao", "A", "Pune", 36, 10000.0), (lead_id(2), "Rao", "A", "Pune", 40, 20000.0)],
    # Each month has its own team means. B's leads of 2024-02 are all open, so nothing is lost yet.
    jobs.agent_tags_monthly: [
        ("2023-03", "B", 0.0, None, "AVERAGE", None, False),
        ("2024-01", "A", 100.0, 15000.0, "ELITE", None, False),
        ("2024-02", "A", 0.0, None, "CRITICAL", "ELITE", True),
        ("2024-02", "B", 0.0, None, "AVERAGE", "AVERAGE", False),
        ("2024-03", "B", 50.0, 50000.0, "ELITE", "AVERAGE", True),
    ],
    jobs.negotiation_premium_alerts: [("2024-02", 1, 2500000.0)],
    # 5 to 8 touches earn exactly the threshold of 10,000; without touches there is no yield.
    jobs.followup_stop_bands: [("1-2", 5000.0, 100.0), ("3-4", 2857.0, 50.0), ("9+", 0.0, 0.0)],
    jobs.export_batch_summary: [(dt.datetime(2024, 1, 1), 8, 0, 0, 0, 1, 8)],
    jobs.deal_premium_mismatch: [(lead_id(2), 20000.0, 21000.0, 1000.0)],
    jobs.deal_cycle_time: [("Website", "Individual Health", 2, 20.5, 20, 21)],
    # After the changes lead 4 is in Negotiation and lead 5 belongs to A; 2,675,000 premium in all.
    jobs.current_stage_premium_risk: [
        ("Closed Lost", 2, 40000.0, 20000.0, 1.5, 6.0, "LOW"),
        ("Closed Won", 3, 80000.0, 26667.0, 2.99, 8.0, "LOW"),
        ("Contacted", 1, 15000.0, 15000.0, 0.56, 4.5, "LOW"),
        ("Negotiation", 2, 2540000.0, 1270000.0, 94.95, 381.5, "HIGH"),
    ],
    jobs.agent_open_premium: [("A", 1, 2500000.0, 1), ("B", 2, 55000.0, 1)],
    jobs.agent_workload_balance: [("A", 1, 2500000.0, 1.5, 200 / 3, "LIGHT"), ("B", 2, 55000.0, 1.5, 400 / 3, "HEAVY")],
    # The last change is of 30 June: 29 days after lead 4 moved, 181 after lead 5 was created.
    jobs.negotiation_ageing: [
        (lead_id(4), "B", 40000.0, dt.datetime(2024, 6, 1), 29),
        (lead_id(5), "A", 2500000.0, dt.datetime(2024, 1, 1), 181),
    ],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_result_worked_out_by_hand(spark, folder, job):
    found = sorted((tuple(row) for row in job(spark, folder).collect()), key=lambda row: row[:2])
    assert len(found) == len(EXPECTED[job])
    for row, wanted in zip(found, EXPECTED[job]):
        assert [pytest.approx(x) if isinstance(x, float) else x for x in wanted] == list(row)


def test_call_lists_hold_each_agents_open_leads_best_first(spark, folder):
    rows = jobs.top_open_leads_per_agent(spark, folder, k=2).collect()
    assert sorted((r.agent_name, r.rank_in_agent, r.lead_id) for r in rows) == [("B", 1, lead_id(7)), ("B", 2, lead_id(5))]
