"""How likely active companies are to stop spending in the next 31 days.

A company's state on a day is made of what was known on that day. The scores of a day come from a
model trained on earlier days, the last of which lies so far back that its outcome was known.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from cardlife.operators.features import INACTIVE_DAYS

OUTCOME_DAYS = 31
#: Earlier days, each ``OUTCOME_DAYS`` before the next, that a model is trained on.
TRAINING_DAYS = 4
_RECENT = (7, 14, 30, 60, 90)
FEATURES = ["idle", "age", "usual_gap", "idle_in_gaps", "volume_30", *(f"{k}_{n}" for n in _RECENT for k in ("days", "transactions"))]


def company_states(daily: DataFrame, days: list[dt.date]) -> DataFrame:
    """Companies with qualifying spend in the 30 days up to each of ``days``.

    Columns: ``scored_on, company_id, churned`` (1 without spend in the ``OUTCOME_DAYS`` after it)
    and ``FEATURES``, which depend only on spend up to ``scored_on``.
    """
    on = F.explode(F.array(*[F.lit(d).cast(DateType()) for d in days]))
    rows = daily.where(F.col("company_id").isNotNull()).withColumn("scored_on", on)
    ago = F.datediff("scored_on", "transaction_date")
    rows = rows.withColumn("ago", ago).where(F.col("ago") >= -OUTCOME_DAYS)
    known = F.col("ago") >= 0
    recent = {n: known & (F.col("ago") < n) for n in _RECENT}
    states = rows.groupBy("scored_on", "company_id").agg(
        F.min(F.when(known, F.col("ago"))).alias("idle"),
        F.max(F.when(known, F.col("ago"))).alias("age"),
        F.count_if(known).alias("active_days"),
        (F.count_if(~known) == 0).cast("int").alias("churned"),
        F.sum(F.when(recent[30], F.col("volume").cast("double")).otherwise(0.0)).alias("volume_30"),
        *[F.count_if(recent[n]).alias(f"days_{n}") for n in _RECENT],
        *[F.sum(F.when(recent[n], F.col("transactions")).otherwise(0)).alias(f"transactions_{n}") for n in _RECENT],
    )
    gap = (F.col("age") - F.col("idle") + 1) / F.col("active_days")
    states = states.where(F.col("idle") <= INACTIVE_DAYS).withColumn("usual_gap", gap)
    states = states.withColumn("idle_in_gaps", F.col("idle") / F.col("usual_gap"))
    return states.select("scored_on", "company_id", "churned", *[F.log1p(F.col(c).cast("double")).alias(c) for c in FEATURES])


def _scores(states: DataFrame, day: dt.date) -> DataFrame:
    """The states of ``day`` with ``score``, from a model of the ``TRAINING_DAYS`` before it."""
    now = states.where(F.col("scored_on") == F.lit(day))
    first = day - dt.timedelta(days=OUTCOME_DAYS * TRAINING_DAYS)
    known = states.where((F.col("scored_on") >= F.lit(first)) & (F.col("scored_on") < F.lit(day)))
    if not known.take(1):  # nothing to learn from yet: the part of the allowed idle days that has passed
        return now.withColumn("score", F.expm1("idle") / (INACTIVE_DAYS + 1))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="values"),
            StandardScaler(inputCol="values", outputCol="features", withMean=True),
            LogisticRegression(labelCol="churned", regParam=0.01, maxIter=50),
        ]
    ).fit(known.withColumn("churned", F.col("churned").cast("double")))
    return model.transform(now).withColumn("score", vector_to_array("probability")[1])


def scoring_days(as_of: dt.date) -> list[dt.date]:
    """``as_of``, the scoring day before it, and all days that their models are trained on."""
    return [as_of - dt.timedelta(days=OUTCOME_DAYS * k) for k in range(TRAINING_DAYS + 2)]


def churn_forecast(states: DataFrame, as_of: dt.date) -> DataFrame:
    """``scored_on, company_id, churned, score`` for ``as_of`` and the day ``OUTCOME_DAYS`` before it.

    ``states`` are the stored ``company_states`` of ``scoring_days``. ``churned`` is null for
    ``as_of``, whose outcome is not known yet.
    """
    scored = [_scores(states, day) for day in scoring_days(as_of)[:2]]
    churned = F.when(F.col("scored_on") != F.lit(as_of), F.col("churned")).alias("churned")
    return reduce(DataFrame.unionByName, [s.select("scored_on", "company_id", churned, "score") for s in scored])
