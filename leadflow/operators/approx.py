"""Approximate statistics for very large exports.

``percentile_approx`` and ``approx_count_distinct`` keep a fixed-size sketch
per group (a quantile summary or a HyperLogLog++ register set) that merges
map-side, so a group holding a third of all rows costs no more memory than
a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.operators.cleaning import FillValues, impute_leads

# Sketch sizes: rank error at most n / accuracy.
MEDIAN_ACCURACY = 10_000
QUANTILE_ACCURACY = 1_000
# Relative standard deviation of the distinct-count sketch: 2^14 registers,
# a standard error of 0.8 %, so 95 % of counts fall within 1.6 %.
DISTINCT_RSD = 0.01


def approx_fill_values(deduped: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> FillValues:
    row = deduped.agg(
        F.percentile_approx(F.col("age").cast("double"), 0.5, accuracy).alias("age"),
        F.percentile_approx(F.col("premium_amount").cast("double"), 0.5, accuracy).alias("premium"),
    ).first()
    return FillValues(age=row["age"], premium_amount=row["premium"])


def approx_median_impute(deduped: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """As exact imputation, but the fill values come from one sketch pass."""
    return impute_leads(deduped, approx_fill_values(deduped, accuracy))


def premium_quantiles_by_policy(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx(F.col("premium_amount").cast("double"), [0.25, 0.5, 0.75, 0.95], accuracy)
    g = clean.groupBy("policy_type").agg(F.count(F.lit(1)).alias("leads"), q.alias("_q"))
    return g.select(
        "policy_type",
        "leads",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p95"))],
    )


def approx_distinct_leads_by_agent(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return raw.groupBy("agent_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("lead_id", rsd).alias("distinct_leads"),
    )
