"""Learned models over the flat incident view, with Spark ML (distributed training and scoring).

Features are restricted to what is known when an incident opens: fault, severity,
site, vendor, technology and calendar attributes. Resolution, cost, breach,
escalation and repeat columns are never used as inputs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.functions.rules import normalized_label
from kpiloom.sources.storage import ensure_checkpoint_dir

# Opening-time attributes used as categorical features.
CATEGORICAL_FEATURES = [
    "severity_norm",
    "fault_name",
    "fault_category",
    "network_layer",
    "fault_type",
    "zone",
    "state_ut",
    "site_cluster",
    "site_type",
    "vendor",
    "technology",
    "month_name",
    "quarter",
]


def opening_features(flat: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per incident with the opening-time attributes, written once to the checkpoint folder.

    Fitting the encoders, training and scoring each read their input; reading a
    checkpointed table of just these columns is far cheaper than rebuilding the
    flat view (deduplication and joins) for every pass.
    """
    cols = ["incident_id", "date", *[c for c in CATEGORICAL_FEATURES if c != "severity_norm"], *(extra or [])]
    rows = (
        flat.dropDuplicates(["incident_id"])
        .withColumn("severity_norm", normalized_label(F.col("severity")))
        .select(*cols, "severity_norm")
    )
    ensure_checkpoint_dir(flat.sparkSession)
    return rows.checkpoint(eager=True)


def _encoder_stages(categorical: list[str]) -> list:
    idx = [c + "__idx" for c in categorical]
    vec = [c + "__vec" for c in categorical]
    return [
        StringIndexer(inputCols=categorical, outputCols=idx, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
        VectorAssembler(inputCols=vec, outputCol="features"),
    ]


def _split(rows: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    day = F.to_date(F.lit(cutoff))
    return rows.where(F.col("date") < day), rows.where(F.col("date") >= day)


def breach_risk(flat: DataFrame, cutoff: str = "2025-07-01", label: str = "sla_breach_flag") -> DataFrame:
    """Train a logistic model on incidents before ``cutoff``; score those from ``cutoff`` on.

    Output: ``incident_id, breach_probability``. Logistic regression keeps the
    probabilities calibrated on the training data, so their mean tracks the
    observed rate.
    """
    rows = opening_features(flat, [label]).withColumn("label", F.col(label).cast("double"))
    train, score = _split(rows, cutoff)
    model = Pipeline(
        stages=_encoder_stages(CATEGORICAL_FEATURES) + [LogisticRegression(maxIter=50, regParam=0.001, elasticNetParam=0.0)]
    ).fit(train)
    scored = model.transform(score)
    return scored.select("incident_id", vector_to_array(F.col("probability"))[1].alias("breach_probability"))


def resolution_estimate(flat: DataFrame, cutoff: str = "2025-07-01") -> DataFrame:
    """Learn log resolution minutes from opening attributes; predict for incidents from ``cutoff`` on.

    Output: ``incident_id, predicted_minutes`` (always > 0, as the exponential of the log prediction).
    """
    rows = (
        opening_features(flat, ["resolution_minutes"])
        .where(F.col("resolution_minutes") > 0)
        .withColumn("label", F.log(F.col("resolution_minutes")))
    )
    train, score = _split(rows, cutoff)
    model = Pipeline(
        stages=_encoder_stages(CATEGORICAL_FEATURES) + [LinearRegression(maxIter=50, regParam=0.001, elasticNetParam=0.0)]
    ).fit(train)
    return model.transform(score).select("incident_id", F.exp(F.col("prediction")).alias("predicted_minutes"))


def site_profiles(flat: DataFrame) -> DataFrame:
    """Per site: incidents (the rate over the common period), breach rate, mean resolution time and mean cost."""
    return flat.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg("sla_breach_flag").alias("breach_rate"),
        F.avg("resolution_minutes").alias("avg_resolution_time"),
        F.try_divide(F.sum("estimated_total_incident_cost").cast("double"), F.count("estimated_total_incident_cost").cast("double")).alias("avg_cost"),
    )


def risk_clusters(flat: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster sites into ``k`` risk profiles on standardised incident rate, breach rate, time and cost.

    Clusters are numbered by risk: profile 1 has the highest mean standardised
    score over the four measures.
    """
    measures = ["incidents", "breach_rate", "avg_resolution_time", "avg_cost"]
    # One row per site: small, and read by the scaler, k-means and the labelling,
    # so it is computed once and checkpointed.
    ensure_checkpoint_dir(flat.sparkSession)
    sites = site_profiles(flat).na.fill(0.0, subset=["avg_resolution_time", "avg_cost"]).checkpoint(eager=True)
    assembled = VectorAssembler(inputCols=measures, outputCol="__raw").transform(sites)
    scaler = StandardScaler(inputCol="__raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    clustered = model.transform(scaled).withColumn("__z", vector_to_array(F.col("features")))
    score = sum((F.col("__z")[i] for i in range(len(measures))), F.lit(0.0))
    with_score = clustered.withColumn("__score", score)
    order = with_score.groupBy("cluster").agg(F.avg("__score").alias("__cluster_score"))
    ranked = order.select(
        "cluster",
        F.row_number().over(Window.orderBy(F.col("__cluster_score").desc())).alias("risk_profile"),
    )
    return with_score.join(F.broadcast(ranked), "cluster").select(
        "site_id",
        "risk_profile",
        "incidents",
        "breach_rate",
        "avg_resolution_time",
        "avg_cost",
    )
