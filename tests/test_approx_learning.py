import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from leadflow.operators import approx, learning
from leadflow.operators.cleaning import impute_leads
from leadflow.operators.scoring import winner_profile
from leadflow.plans.cleaned import cleaned_leads, run_cleaning
from leadflow.sources.export import read_leads


def _rank_ok(values: np.ndarray, v: float, p: float, tol: float) -> bool:
    """v is a data value whose rank lies within tol * n of p * n."""
    s = np.sort(values)
    n = len(s)
    lo, hi = np.searchsorted(s, v, "left"), np.searchsorted(s, v, "right")
    return v in set(s.tolist()) and (lo - tol * n) <= p * n <= (hi + tol * n)


def test_approx_median_fill_is_within_rank_tolerance(spark, sf001):
    run = run_cleaning(spark, sf001)
    fills = approx.approx_fill_values(run.deduped)
    ages = np.array([r[0] for r in run.deduped.select("age").collect() if r[0] is not None])
    prem = np.array([r[0] for r in run.deduped.select("premium_amount").collect() if r[0] is not None])
    assert _rank_ok(ages, fills.age, 0.5, 0.001) and _rank_ok(prem, fills.premium_amount, 0.5, 0.001)
    filled = approx.approx_median_impute(run.deduped)
    exact = impute_leads(run.deduped, run.fills)
    cols = ["row_no", "follow_up_count", "lead_source", "city"]
    assert filled.select(*cols).exceptAll(exact.select(*cols)).count() == 0


def test_quantiles_by_policy_within_tolerance(spark, sf001):
    clean = cleaned_leads(spark, sf001)
    got = {r["policy_type"]: r for r in approx.premium_quantiles_by_policy(clean).collect()}
    for pol, row in got.items():
        sel = clean.where(F.col("policy_type").eqNullSafe(F.lit(pol)))
        vals = np.array([float(r[0]) for r in sel.select("premium_amount").collect()])
        assert row["leads"] == len(vals)
        for p, c in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            assert _rank_ok(vals, row[c], p, 0.01), (pol, c)


def test_distinct_leads_within_two_percent(spark, sf001):
    raw = read_leads(spark, sf001)
    exact = {r["agent_name"]: r["n"] for r in raw.groupBy("agent_name").agg(F.countDistinct("lead_id").alias("n")).collect()}
    got = approx.approx_distinct_leads_by_agent(raw).collect()
    assert len(got) == len(exact)
    assert all(abs(r["distinct_leads"] - exact[r["agent_name"]]) <= 0.02 * exact[r["agent_name"]] + 1 for r in got)


def _auc(df, col):
    return BinaryClassificationEvaluator(rawPredictionCol=col, labelCol="label", metricName="areaUnderROC").evaluate(df)


def test_learned_weights_rank_at_least_as_well_as_equal_weights(spark, sf001):
    clean = cleaned_leads(spark, sf001)
    train, test = learning.split_by_date(clean, "2025-01-01")
    profile, model = learning.fit_profile_weights(train)
    feats = learning.profile_tests(test, profile)
    w = [float(x) for x in model.coefficients.toArray()]
    learned = sum((F.col(f"test_{n}") * wi for n, wi in zip(learning.PROFILE_FEATURES, w)), F.lit(model.intercept))
    equal = sum((F.col(f"test_{n}") for n in learning.PROFILE_FEATURES), F.lit(0.0))
    scored = feats.select("label", learned.alias("learned"), equal.alias("equal"))
    assert _auc(scored, "learned") >= _auc(scored, "equal") - 0.01
    assert winner_profile(train).count() == 1


def test_learned_scores_auc_and_range(spark, sf001):
    clean = cleaned_leads(spark, sf001)
    train, test = learning.split_by_date(clean, "2025-01-01")
    model = learning.fit_lead_model(train)
    held = learning.score_leads(model, test).join(test.select("lead_id", "label").dropDuplicates(["lead_id"]), "lead_id")
    assert _auc(held, "probability") >= 0.55
    open_scores = learning.score_leads(model, learning.open_rows(clean))
    assert open_scores.count() == learning.open_rows(clean).count()
    assert open_scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_sketch_merges_across_partitions(spark, sf001):
    raw = read_leads(spark, sf001).repartition(16)
    one = approx.approx_distinct_leads_by_agent(raw.coalesce(1)).collect()
    many = approx.approx_distinct_leads_by_agent(raw).collect()
    def key(r):
        return (r[0] is None, r[0] or "")

    assert sorted(map(tuple, one), key=key) == sorted(map(tuple, many), key=key)


def test_forecast_adds_up_and_predicts_wins_it_has_not_seen(spark, sf001):
    clean = cleaned_leads(spark, sf001)
    train, test = learning.split_by_date(clean, "2025-01-01")
    rows = learning.revenue_forecast(clean, learning.fit_lead_model(train), "2025-01-01").collect()
    dated = {r.cohort: r for r in rows}
    assert sum(r.open_leads for r in rows) == learning.open_rows(clean).count() and None in dated
    assert all(0 <= r.expected_wins <= r.open_leads and 0 <= r.expected_revenue <= r.open_premium for r in rows)
    assert all((r.actual_wins is None) == (r.predicted_wins is None) == (c is None or c < "2025-01") for c, r in dated.items())
    actual, predicted = (sum(r[c] or 0 for r in rows) for c in ("actual_wins", "predicted_wins"))
    assert actual == test.where("label = 1").count()
    assert abs(predicted - actual) <= 0.05 * actual + 3 * actual**0.5
