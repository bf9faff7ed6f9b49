"""Learned lead scores with Spark ML.

Training and scoring run as distributed Spark ML stages (a feature hasher, a
scaler and logistic regression); only the model's coefficients, whose number is
fixed, ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.measures import is_lost, is_open, is_won, sum_if
from leadflow.operators.scoring import winner_profile, winner_traits

# Names of the five winner-profile tests, in score order.
PROFILE_FEATURES = ("source", "policy", "follow_up", "age", "premium")

CATEGORICAL = ("lead_source", "policy_type", "agent_name", "city")
NUMERIC = ("age", "premium_amount", "follow_up_count")
HASHED_FEATURES = 1 << 14


def closed_rows(clean: DataFrame) -> DataFrame:
    return clean.where(is_won() | is_lost()).withColumn("label", is_won().cast("double"))


def split_by_date(clean: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Closed rows before ``cutoff`` (training) and from it on (evaluation)."""
    cut = F.to_date(F.lit(cutoff))
    closed = closed_rows(clean)
    return closed.where(F.col("lead_date") < cut), closed.where(F.col("lead_date") >= cut)


def profile_tests(rows: DataFrame, profile: DataFrame) -> DataFrame:
    """The five 0/1 winner-profile tests as columns ``test_<feature>``."""
    j = rows.crossJoin(F.broadcast(profile))
    return j.select(
        *rows.columns, *[t.cast("double").alias(f"test_{n}") for t, n in zip(winner_traits(), PROFILE_FEATURES)]
    )


def fit_profile_weights(train: DataFrame) -> tuple[DataFrame, object]:
    """Logistic weights of the five tests, with the profile fitted on ``train``.

    Returns (profile row, fitted model).
    """
    profile = winner_profile(train)
    feats = profile_tests(train, profile)
    assembled = VectorAssembler(inputCols=[f"test_{n}" for n in PROFILE_FEATURES], outputCol="features").transform(feats)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, maxIter=100).fit(assembled)
    return profile, model


def weights_frame(spark, model) -> DataFrame:
    coef = [float(c) for c in model.coefficients.toArray()]
    rows = [(n, w) for n, w in zip(PROFILE_FEATURES, coef)] + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, weight double")


def lead_model_pipeline() -> Pipeline:
    """Hashed categories, scaled numbers, logistic regression.

    Hashing needs no list of the values, so columns with millions of spellings
    cost no more than clean ones. Rare values may share a feature.
    """
    hasher = FeatureHasher(inputCols=list(CATEGORICAL), outputCol="categories", numFeatures=HASHED_FEATURES)
    numbers = VectorAssembler(inputCols=[f"{c}_num" for c in NUMERIC], outputCol="numbers", handleInvalid="keep")
    scaler = StandardScaler(inputCol="numbers", outputCol="numbers_scaled", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=["categories", "numbers_scaled"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[hasher, numbers, scaler, features, lr])


def model_inputs(rows: DataFrame) -> DataFrame:
    """Numbers as DOUBLE (null -> 0) and categories with null as their own value."""
    out = rows
    for c in NUMERIC:
        out = out.withColumn(f"{c}_num", F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    for c in CATEGORICAL:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("(none)")))
    return out


def fit_lead_model(train: DataFrame) -> PipelineModel:
    return lead_model_pipeline().fit(model_inputs(train))


def score_leads(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """lead_id, agent_name and the won probability of each row."""
    scored = model.transform(model_inputs(rows.withColumn("_agent", F.col("agent_name"))))
    return scored.select(
        "lead_id",
        F.col("_agent").alias("agent_name"),
        vector_to_array("probability")[1].alias("probability"),
    )


def revenue_forecast(clean: DataFrame, model: PipelineModel, cutoff: str) -> DataFrame:
    """Wins and revenue to expect from the open leads of each intake month, with a back-test.

    From ``cutoff`` on, where the model saw no lead, the wins predicted for
    closed leads stand next to the actual ones. Undated leads form a null month.
    """
    rows = clean.select(*CATEGORICAL, *NUMERIC, "lead_date", "lead_status")
    p, premium = vector_to_array("probability")[1], F.col("premium_amount").cast("double")
    scored = model.transform(model_inputs(rows)).select("lead_date", "lead_status", p.alias("p"), premium.alias("premium"))
    closed, tested = is_won() | is_lost(), F.trunc("lead_date", "month") >= F.to_date(F.lit(cutoff))
    return scored.groupBy(F.date_format("lead_date", "yyyy-MM").alias("cohort")).agg(
        F.count_if(is_open()).alias("open_leads"),
        sum_if(is_open(), "premium").alias("open_premium"),
        sum_if(is_open(), "p").alias("expected_wins"),
        sum_if(is_open(), F.col("p") * F.coalesce("premium", F.lit(0.0))).alias("expected_revenue"),
        F.when(F.bool_and(tested), F.count_if(is_won())).alias("actual_wins"),
        F.when(F.bool_and(tested), sum_if(closed, "p")).alias("predicted_wins"),
    )


def open_rows(clean: DataFrame) -> DataFrame:
    return clean.where(is_open())
