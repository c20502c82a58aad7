"""A churn classifier on what is known 60 days after the first transaction.

Training uses mature companies (past the early stage) that are churned or
retained.  Features: the 14/30/45/60-day activation counts, the 60-day
volume and the company size.  The fitted pipeline is stored and every score
comes from the stored model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from cardlife.operators.features import HORIZONS

NUMERIC_FEATURES = [*[f"activation_{h}d_txns" for h in HORIZONS], "activation_60d_volume"]


def _prepared(features: DataFrame) -> DataFrame:
    return features.select(
        "company_id",
        *[F.log1p(F.col(c).cast(DoubleType())).alias(c) for c in NUMERIC_FEATURES],
        F.coalesce(F.col("company_size"), F.lit("unknown")).alias("company_size"),
        *[c for c in ("churn_flag", "is_early_stage", "life_cycle_bucket") if c in features.columns],
    )


def training_rows(features: DataFrame) -> DataFrame:
    rows = features.where(F.col("churn_flag").isin("churned", "unchurned") & (F.col("is_early_stage") == 0))
    return _prepared(rows).withColumn("label", (F.col("churn_flag") == "churned").cast(IntegerType()))


def fit_churn_model(features: DataFrame, path: str) -> PipelineModel:
    """Fit on mature churned/retained rows and store the pipeline at ``path``."""
    stages = [
        StringIndexer(inputCol="company_size", outputCol="_size_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_size_idx"], outputCols=["_size_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "_size_vec"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    rows = training_rows(features).withColumn("label", F.col("label").cast(DoubleType()))
    model = Pipeline(stages=stages).fit(rows)
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``churn_score``, the model's churn probability."""
    scored = model.transform(rows)
    return scored.withColumn("churn_score", vector_to_array("probability")[1].cast(DoubleType()))


def churn_model_training(features: DataFrame, path: str) -> DataFrame:
    """Every mature activated row with its label and the stored model's score."""
    model = fit_churn_model(features, path)
    return score(model, training_rows(features)).select(
        "company_id", "label", F.col("churn_score").alias("score")
    )


def churn_score_new_accounts(features: DataFrame, path: str) -> DataFrame:
    """Early-stage rows scored with the stored model."""
    model = PipelineModel.load(path)
    rows = _prepared(features.where(F.col("is_early_stage") == 1))
    return score(model, rows).select("company_id", "life_cycle_bucket", "churn_score")


SEGMENT_FEATURES = ["activation_60d_txns", "activation_60d_volume", "days_since_last_txn", "tickets"]


def company_segments(profile: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Behaviour segments of activated companies by k-means on scaled, log-damped features.

    ``profile`` has one row per company with the columns of
    ``SEGMENT_FEATURES``.  Companies never activated form segment ``-1``.
    """
    activated = profile.where(F.col("days_since_last_txn").isNotNull())
    damped = [F.log1p(F.greatest(F.col(c).cast(DoubleType()), F.lit(0.0))).alias(f"_{c}") for c in SEGMENT_FEATURES]
    rows = activated.select("company_id", *damped)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"_{c}" for c in SEGMENT_FEATURES], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
        ]
    )
    segmented = pipeline.fit(rows).transform(rows).select("company_id", F.col("segment").cast(IntegerType()))
    out = profile.join(segmented, "company_id", "left").withColumn("segment", F.coalesce("segment", F.lit(-1)))
    return out.select("company_id", "segment", *SEGMENT_FEATURES)
