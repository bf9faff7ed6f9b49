from pyspark.sql import functions as F

from leadflow.operators import explore, reports, scoring
from leadflow.plans.cleaned import cleaned_leads
from tests import factory


def _clean(spark, rows):
    return factory.cleaned(factory.leads(spark, rows))


def test_stage_risk_zero_premium_is_null_and_low(spark):
    clean = _clean(spark, [{"lead_status": s, "premium_amount": 0.0} for s in ("Lead", "Closed Won", None)])
    rows = factory.by(reports.stage_premium_risk(clean), "lead_status")
    assert set(rows) == {"Lead", "Closed Won", None}
    assert all(r["share_pct"] is None and r["deal_quality_index"] is None and r["risk_flag"] == "LOW" for r in rows.values())


def test_stage_risk_shares_and_index(spark):
    clean = _clean(
        spark,
        [{"lead_status": "Lead", "premium_amount": 100.0}, {"lead_status": "Lead", "premium_amount": 300.0}, {"lead_status": "Closed Won", "premium_amount": 600.0}],
    )
    rows = factory.by(reports.stage_premium_risk(clean), "lead_status")
    assert rows["Lead"]["share_pct"] == 40.0 and rows["Closed Won"]["share_pct"] == 60.0
    # Stage means 200 and 600; unweighted mean of means 400.
    assert rows["Lead"]["deal_quality_index"] == 50.0 and rows["Closed Won"]["deal_quality_index"] == 150.0
    assert rows["Lead"]["risk_flag"] == "HIGH"


def test_followup_bands_edges(spark):
    touches = [-1, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, None]
    clean = _clean(spark, [{"lead_id": f"L{i}", "follow_up_count": None if t is None else float(t)} for i, t in enumerate(touches)])
    bands = factory.by(reports.followup_bands(clean), "band")
    # null became 0 in cleaning; -1 and 9 fall in 9+.
    assert bands["0"]["leads"] == 2 and bands["0"]["revenue_per_touch"] is None
    assert bands["9+"]["leads"] == 2 and bands["9+"]["min_touches"] == -1 and bands["9+"]["max_touches"] == 9
    assert [bands[b]["leads"] for b in ("1-2", "3-4", "5-6", "7-8")] == [2, 2, 2, 2]


def test_age_bins_are_right_closed_and_keep_empty_bins(spark):
    ages = [18, 24, 25, 30, 31, 34, 35, 44, 45, 54, 55, 60, 61, 80, 81]
    clean = _clean(spark, [{"lead_id": f"L{a}", "age": float(a), "lead_status": "Closed Won" if a == 30 else "Lead"} for a in ages])
    bins = factory.by(explore.conversion_by_age_bin(clean), "age_bin")
    assert [bins[b]["leads"] for b in ("18-30", "30-45", "45-60", "60+")] == [3, 5, 3, 2]
    assert bins["18-30"]["conversion_rate"] == 100.0 / 3
    empty = factory.by(explore.conversion_by_age_bin(_clean(spark, [{"age": 10.0}])), "age_bin")
    assert all(r["leads"] == 0 and r["conversion_rate"] is None for r in empty.values())
    segs = {(r["segment"]): r["leads"] for r in reports.policy_age_segments(
        _clean(spark, [{"lead_id": f"L{a}-{k}", "age": float(a)} for a in ages for k in range(5)]), min_leads=5).collect()}
    assert segs == {"Under 25": 10, "25-34": 20, "35-44": 10, "45-54": 10, "55+": 25}


def test_thin_cells_removed_before_ranking(spark):
    rows = [{"lead_id": f"A{i}", "lead_source": "Website", "lead_status": "Closed Won"} for i in range(4)]
    rows += [{"lead_id": f"B{i}", "lead_source": "Walk-in", "lead_status": "Lead"} for i in range(5)]
    m = factory.by(reports.policy_source_matrix(_clean(spark, rows)), "lead_source")
    assert set(m) == {"Walk-in"} and m["Walk-in"]["source_rank"] == 1 and m["Walk-in"]["policy_rank"] == 1


def test_cohorts_lag_previous_present_month(spark):
    rows = [
        {"lead_id": "A", "lead_date": "2024-01-05", "lead_status": "Closed Won", "premium_amount": 100.0},
        {"lead_id": "B", "lead_date": "2024-01-06", "lead_status": "Lead"},
        {"lead_id": "C", "lead_date": "2024-04-01", "lead_status": "Closed Won", "premium_amount": 50.0},
        {"lead_id": "D", "lead_date": "bad", "lead_status": None},
    ]
    c = factory.by(reports.monthly_cohorts(_clean(spark, rows)), "cohort")
    assert set(c) == {None, "2024-01", "2024-04"}
    assert c[None]["open"] == 0 and c[None]["change"] is None
    assert c["2024-01"]["change"] == 50.0  # 50 % against the null cohort's 0 %
    assert c["2024-04"]["change"] == 50.0 and c["2024-04"]["running_revenue"] == 150.0


def test_source_trend_lags_within_source(spark):
    rows = [
        {"lead_id": "A", "lead_source": "Website", "lead_date": "2024-01-05", "lead_status": "Closed Won", "premium_amount": 100.0},
        {"lead_id": "B", "lead_source": "Website", "lead_date": "2024-01-06", "lead_status": "Lead"},
        {"lead_id": "C", "lead_source": "Walk-in", "lead_date": "2024-01-07", "lead_status": "Closed Lost"},
        {"lead_id": "D", "lead_source": "Website", "lead_date": "2024-04-01", "lead_status": "Closed Won", "premium_amount": 50.0},
        {"lead_id": "E", "lead_source": None, "lead_date": "2024-04-02", "lead_status": "Lead"},
    ]
    got = {(x["lead_source"], x["cohort"]): x for x in reports.source_monthly_trend(_clean(spark, rows)).collect()}
    assert set(got) == {("Website", "2024-01"), ("Walk-in", "2024-01"), ("Website", "2024-04"), ("Unknown", "2024-04")}
    assert got[("Website", "2024-01")]["source_share"] == 66.7 and got[("Website", "2024-01")]["change"] is None
    assert got[("Website", "2024-04")]["change"] == 50.0  # 100 % against its own January 50 %, not Walk-in's
    assert got[("Walk-in", "2024-01")]["change"] is None and got[("Unknown", "2024-04")]["source_share"] == 50.0


def test_scorecard_null_rules(spark):
    rows = [
        {"lead_id": "A", "agent_name": "Trainee", "lead_status": "Lead"},
        {"lead_id": "B", "agent_name": "Closer", "lead_status": "Closed Won", "follow_up_count": 4.0},
        {"lead_id": "C", "agent_name": "Closer", "lead_status": "Closed Lost"},
        {"lead_id": "D", "agent_name": None, "lead_status": "Closed Won"},
    ]
    card = factory.by(reports.agent_scorecard(_clean(spark, rows)), "agent_name")
    t = card["Trainee"]
    assert t["avg_won_premium"] is None and t["win_loss_ratio"] is None and t["efficiency_rank"] == 1
    assert t["tag"] == "AVERAGE"
    assert card[None]["revenue_per_touch"] is None and card["Closer"]["win_loss_ratio"] == 1.0


def test_loss_share_zero_premium(spark):
    clean = _clean(spark, [{"lead_status": "Closed Lost", "premium_amount": 0.0, "agent_name": a} for a in ("X", "Y")])
    rows = reports.loss_by_agent(clean).collect()
    assert all(r["share_pct"] is None and r["severity"] == "NORMAL" for r in rows)


def test_winner_profile_ties_and_empty(spark):
    rows = [
        {"lead_id": "A", "lead_status": "Closed Won", "lead_source": "Website", "policy_type": None},
        {"lead_id": "B", "lead_status": "Closed Won", "lead_source": "Agent Referral", "policy_type": None},
        {"lead_id": "C", "lead_status": "Closed Won", "lead_source": "Website", "policy_type": "Group Health"},
        {"lead_id": "D", "lead_status": "Closed Won", "lead_source": "Agent Referral", "policy_type": "Family Floater"},
    ]
    p = scoring.winner_profile(_clean(spark, rows)).collect()[0]
    assert p["top_source"] == "Agent Referral"  # tie broken by name
    assert p["top_policy"] == "Family Floater"  # null never chosen while values exist
    e = scoring.winner_profile(_clean(spark, [{"lead_status": "Lead"}])).collect()
    assert len(e) == 1 and e[0]["top_source"] is None and e[0]["avg_won_premium"] is None and e[0]["fu_min"] == 3


def test_scores_count_pass_marks_and_skip_closed(spark):
    rows = [
        {"lead_id": "W", "lead_status": "Closed Won", "premium_amount": 500.0},
        {"lead_id": "O", "lead_status": "Lead", "follow_up_count": 4.0, "age": 40.0, "premium_amount": 600.0},
        {"lead_id": "N", "lead_status": None},
        {"lead_id": "X", "lead_status": "Quote Sent", "lead_source": "Walk-in", "age": 50.0, "premium_amount": 1.0},
    ]
    s = factory.by(scoring.active_lead_scores(_clean(spark, rows)), "lead_id")
    assert set(s) == {"O", "X"}
    assert s["O"]["score"] == 5 and s["O"]["criteria"] == "YYYYY"
    assert s["X"]["criteria"] == "NYNNN" and s["X"]["score"] == 1


def test_invariants_on_real_tables(spark, sf001):
    clean = cleaned_leads(spark, sf001).cache()
    n = clean.count()
    risk = reports.stage_premium_risk(clean).collect()
    assert sum(r["total_leads"] for r in risk) == n
    assert abs(sum(r["share_pct"] for r in risk) - 100.0) < 0.01 * len(risk)
    cohorts = reports.monthly_cohorts(clean).orderBy("cohort").collect()
    won_premium = F.when(F.col("lead_status") == "Closed Won", F.col("premium_amount")).otherwise(0)
    total_rev = float(clean.agg(F.sum(won_premium)).first()[0])
    assert abs(cohorts[-1]["running_revenue"] - total_rev) < 1e-6
    for r in cohorts:
        if r["cohort"] is not None:
            assert r["won"] + r["lost"] + r["open"] <= r["leads"]
    scores = scoring.active_lead_scores(clean).collect()
    assert all(r["score"] == r["criteria"].count("Y") for r in scores)
    clean.unpersist()


def test_lead_priority_positions_are_a_permutation(spark, sf0001):
    clean = cleaned_leads(spark, sf0001)
    pri = scoring.lead_priority(scoring.active_lead_scores(clean)).collect()
    assert sorted(r["position"] for r in pri) == list(range(1, len(pri) + 1))
    ordered = sorted(pri, key=lambda r: r["position"])
    assert all(a["score"] >= b["score"] for a, b in zip(ordered, ordered[1:]))
    assert all(r["tier"] == {5: 1, 4: 2, 3: 3, 2: 4}.get(r["score"], 5) for r in pri)


def test_lead_assignment_turns(spark):
    rows = [{"lead_id": f"L{i}", "lead_status": "Lead", "follow_up_count": 4.0, "age": 40.0, "premium_amount": 1000.0 + i} for i in range(5)]
    rows.append({"lead_id": "W", "lead_status": "Closed Won", "premium_amount": 10.0})
    pri = scoring.lead_priority(scoring.active_lead_scores(_clean(spark, rows)))
    a = {r["position"]: r["assigned_to"] for r in scoring.lead_assignment(pri, ["P", "Q"]).collect()}
    assert [a[i] for i in range(1, 6)] == ["P", "Q", "P", "Q", "P"]
    none = scoring.lead_assignment(pri, []).collect()
    assert all(r["assigned_to"] is None for r in none)


def test_upsell_gaps(spark):
    seg = spark.createDataFrame(
        [
            ("S1", "A", 10, 5.0),
            ("S1", "B", 5, 9.0),
            ("S2", "A", 5, 9.0),
            ("S2", "B", 5, 9.0),
            ("S3", None, 3, 9.0),
            ("S3", "C", 3, 9.0),
        ],
        "segment string, policy_type string, won bigint, revenue double",
    )
    g = factory.by(scoring.upsell_gaps(seg), "segment")
    assert set(g) == {"S1"}
    assert g["S1"]["revenue_policy"] == "B" and g["S1"]["most_sold_policy"] == "A"


def test_premium_outliers_match_numpy(spark, sf001):
    import numpy as np

    clean = cleaned_leads(spark, sf001)
    vals = np.array([float(r[0]) for r in clean.select("premium_amount").collect()])
    q1, q3 = np.percentile(vals, [25, 75])
    low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    out = scoring.premium_outliers(clean).collect()
    assert len(out) == int(((vals < low) | (vals > high)).sum())
    assert abs(out[0]["low"] - low) < 1e-6 and abs(out[0]["high"] - high) < 1e-6


def _leads_with_wins(leads, won, **values):
    return [{**values, "lead_status": "Closed Won" if i < won else "Lead", "last_name": f"N{i}"} for i in range(leads)]


def test_team_and_national_rates_round_ties_up(spark):
    # 10.1 % and 10.2 % average to exactly 10.15 %.
    rows = _leads_with_wins(99, 10, agent_name="A", city="Pune") + _leads_with_wins(98, 10, agent_name="B", city="Delhi")
    clean = factory.cleaned(factory.leads(spark, rows))
    assert sorted(r["conversion_rate"] for r in reports.agent_scorecard(clean).collect()) == [10.1, 10.2]
    assert {r["team_rate"] for r in reports.agent_scorecard(clean).collect()} == {10.2}
    cities = factory.by(reports.city_penetration(clean), "city")
    assert cities["Pune"]["national_rate"] == 10.2
    assert cities["Pune"]["market"] == "OPPORTUNITY"


def test_monthly_change_rounds_ties_away_from_zero(spark):
    # 7 of 100, then 187 of 2000: 7 % and 9.35 %.
    months = [("2024-01-15", 100, 7), ("2024-02-15", 2000, 187), ("2024-03-15", 100, 7)]
    rows = [row for day, leads, won in months for row in _leads_with_wins(leads, won, lead_date=day, agent_name=day)]
    clean = factory.cleaned(factory.leads(spark, rows))
    for report in (reports.monthly_cohorts, reports.source_monthly_trend):
        assert [r["change"] for r in report(clean).orderBy("cohort").collect()] == [None, 2.4, -2.4]
